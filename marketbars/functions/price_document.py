"""Parse the feed's price document, a JSON object whose daily series maps date keys to entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars.functions.json_text import (
    PARSER_OPTIONS,
    deduplicate_map_entries,
    let,
    parse_object_fields,
    quote_numbers,
    struct_type,
)

# JSON keys the feed uses for the series and for the five fields of an entry.
SERIES_KEY = "Time Series (Daily)"
ENTRY_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")

_ENTRY_SCHEMA = struct_type(dict.fromkeys(ENTRY_FIELDS, "string"))
_STRING_MAP_TYPE = "map<string, string>"
_QUOTED_OBJECT_START_PATTERN = r'"(?<!\\")\s*+:\s*+"(?=(?: |\\[nrt])*+\{)'


def holds_series(body: str) -> Column:
    """Check whether the body is a valid JSON object whose series is also an object."""
    return F.expr(f"{_parse_series(body, 'struct<unread: string>')} IS NOT NULL")


def series_dates(body: str) -> Column:
    """Return the series' date keys, including duplicates, or null if there is no series object."""
    return F.expr(f"map_keys({_parse_series(body, _STRING_MAP_TYPE)})")


def series_entries(body: str) -> Column:
    """Return the last entry per date key, as `key` and a `value` struct of five string fields.

    A non-object entry yields five nulls. It also makes the single-pass parse fail for the whole
    series, and that parse loses the digits of any number that overflows a double. Only those few
    documents are reparsed, entry by entry and with their numbers quoted.
    """
    # Prefix strings that contain a JSON object so they are not mistaken for one when read as text.
    marked_body = f"regexp_replace({quote_numbers(body)}, r'{_QUOTED_OBJECT_START_PATTERN}', '$0#')"
    raw_entries = let("marked", marked_body, _parse_series("marked", _STRING_MAP_TYPE))
    parsed_entry = f"from_json(text, '{_ENTRY_SCHEMA}', {PARSER_OPTIONS})"
    per_entry_parse = f"transform_values({raw_entries}, (key, text) -> {parsed_entry})"
    # The parser renders an overflowing number as Infinity wrapped in quotes.
    has_overflow = " OR ".join(
        f"""endswith(entry.`{field}`, '"')""" for field in ENTRY_FIELDS
    )
    single_pass_parse = let(
        "series",
        _parse_series(body, f"map<string, {_ENTRY_SCHEMA}>"),
        f"if(exists(map_values(series), entry -> {has_overflow}), NULL, series)",
    )
    return F.expr(
        deduplicate_map_entries(f"coalesce({single_pass_parse}, {per_entry_parse})")
    )


def _parse_series(body: str, data_type: str) -> str:
    return f"{parse_object_fields(body, {SERIES_KEY: data_type})}.`{SERIES_KEY}`"
