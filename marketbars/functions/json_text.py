"""Strict JSON parsing with built-in expressions only.

These functions take and return Spark SQL expression strings, so they can be composed. Use
`pyspark.sql.functions.expr` to convert the result to a column.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

# Raise the parser limits so long numbers, long strings and deep nesting are not rejected.
PARSER_OPTIONS = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unreadable', 'maxNumLen', '{2**31 - 1}',
    'maxStringLen', '{2**31 - 1}', 'maxNestingDepth', '{2**31 - 1}')"""

_NUMBER_PREFILTER_PATTERN = r"[:,\[]\s*+[-\d]"
# Resumes at the end of the previous match, skips string literals and captures the next number
# that is not in key position.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)
# Distinguishes quoted numbers from a document's own strings, where it will not occur by chance.
_NUMBER_SENTINEL = "number-5f0c9e7a41d8b362:"


def struct_type(fields: Mapping[str, str]) -> str:
    """Build a Spark struct type string from `fields`, whose names may contain spaces and dots."""
    return (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in fields.items())
        + ">"
    )


def object_keys(text: str) -> str:
    """Return the top-level keys of `text`, or null unless it is exactly one valid JSON object."""
    parsed_map = f"from_json({text}, 'map<string, string>', {PARSER_OPTIONS})"
    return f"if({parse_object_fields(text, {})} IS NULL, NULL, map_keys({parsed_map}))"


def quote_numbers(text: str, prefix: str = "") -> str:
    """Quote every number in `text` so the parser preserves its original formatting."""
    quoted = f"""regexp_replace({text}, r'{_NEXT_NUMBER_PATTERN}', '$1"{prefix}$2"')"""
    return f"if({text} RLIKE r'{_NUMBER_PREFILTER_PATTERN}', {quoted}, {text})"


def parse_fields_as_strings(text: str, field_names: Collection[str]) -> str:
    """Parse the named fields as strings with `parse_object_fields`, keeping numbers verbatim."""

    def strip_sentinel(name: str) -> str:
        value = f"members.`{name}`"
        pattern = f'^{_NUMBER_SENTINEL}(.*)|"{_NUMBER_SENTINEL}([^"]*)"'
        stripped = f"regexp_replace({value}, r'{pattern}', '$1$2')"
        return f"if(contains({value}, '{_NUMBER_SENTINEL}'), {stripped}, {value}) AS `{name}`"

    parsed_fields = parse_object_fields("quoted", dict.fromkeys(field_names, "string"))
    stripped_fields = f"if(members IS NULL, NULL, struct({', '.join(map(strip_sentinel, field_names))}))"
    return let(
        "members",
        let("quoted", quote_numbers(text, _NUMBER_SENTINEL), parsed_fields),
        stripped_fields,
    )


def parse_object_fields(text: str, fields: Mapping[str, str]) -> str:
    """Parse the named top-level fields of `text` into a struct with the given Spark types.

    The result is null unless `text` is exactly one valid JSON object whose fields match their
    types. Names must match exactly, and duplicate keys resolve to the last value. A non-string
    value read as a string yields its compact JSON text.

    `from_json` alone stops after the first value and ignores trailing content. To detect that, the
    text is wrapped in an array and its hash appended as a sentinel, which must be the next element.
    """
    sentinel = f"CAST(xxhash64({text}) AS string)"
    wrapped_json = (
        f"""concat('{{"items":[', {text}, ',{{"seal":', {sentinel}, '}}]}}')"""
    )
    schema = (
        f"items array<{struct_type({**fields, 'seal': 'string'})}>, unreadable string"
    )
    is_valid = f"parsed.unreadable IS NULL AND get(parsed.items, 1).seal = {sentinel}"
    return let(
        "parsed",
        f"from_json({wrapped_json}, '{schema}', {PARSER_OPTIONS})",
        f"if({is_valid}, parsed.items[0], NULL)",
    )


def deduplicate_map_entries(parsed_object: str) -> str:
    """Return the entries of a map parsed from JSON, keeping the last entry for each key."""
    # The sort is stable, so entries with the same key stay in document order.
    deduplicated = let(
        "sorted",
        "array_sort(pairs, (a, b) -> CASE WHEN a.key < b.key THEN -1 ELSE int(a.key > b.key) END)",
        "filter(sorted, (pair, at) -> pair.key IS DISTINCT FROM get(sorted, at + 1).key)",
    )
    return let(
        "pairs",
        f"map_entries({parsed_object})",
        f"if(size(array_distinct(pairs.key)) = size(pairs), pairs, {deduplicated})",
    )


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
