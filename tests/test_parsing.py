"""Tests for parsing feed text into typed values and clean bars. All malformed input is synthetic."""

from __future__ import annotations

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketbars.functions.parsing import (
    parse_date,
    parse_price,
    parse_volume,
    run_date_from_path,
    symbol_from_path,
)
from marketbars.functions.price_document import SERIES_KEY
from marketbars.operators import bars, companies, responses
from marketbars.schemas import COMPANY_RESPONSES, PRICE_RESPONSES, RAW_BARS, RAW_FILES
from tests.support import (
    day,
    make_price_document,
    make_price_entry,
    make_df,
    make_raw_entry,
    raw_file,
    make_response,
    collect_sorted,
)

FETCHED_AT = "2026-06-03 18:00"
MONDAY = "2026-06-01"


def parse_texts(spark, parse, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parse("text")).collect())


@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            parse_price,
            {
                "1.50": 1.5,
                " +1e2 ": 100,
                "-.5": -0.5,
                "7.": 7,
                "INF": math.inf,
                "1e999": math.inf,
            },
            [
                "",
                ".",
                "1.2.3",
                "n/a",
                "1.5d",
                "1f",
                "0x1p3",
                "1,50",
                "1_0",
                "1e",
                "1\n",
                "١",
                None,
            ],
        ),
        (
            parse_volume,
            {"1000": 1000, " +007 ": 7, "-5": -5, str(2**63 - 1): 2**63 - 1},
            ["", "12.0", "1e3", "1L", "1 0", "\t1", str(2**63), None],
        ),
        (
            parse_date,
            {"2024-02-29": day("2024-02-29"), "0001-01-01": day("0001-01-01")},
            [
                "2026-02-29",
                "2026-5-4",
                "2026",
                " 2026-05-04",
                "2026-05-04T00",
                "0000-01-01",
                None,
            ],
        ),
        (
            run_date_from_path,
            {"raw/2026-06-01/retry/A.json": day(MONDAY)},
            ["A.json", "raw/latest/A.json", "raw/x/2026-06-01/A.json"],
        ),
        (
            symbol_from_path,
            {
                "raw/x/BRK.B.json": "BRK.B",
                "0700.json.json": "0700",
                "a/A.json.bak": "A.bak",
            },
            [None],
        ),
    ],
)
def test_parsers_accept_valid_text_and_return_null_otherwise(
    spark, parse, accepted, refused
):
    expected = {**accepted, **dict.fromkeys(refused)}
    assert parse_texts(spark, parse, expected) == expected


def test_parse_price_accepts_nan_variants(spark):
    assert all(
        map(
            math.isnan,
            parse_texts(spark, parse_price, ["NaN", "nan", " -NAN "]).values(),
        )
    )


def status_by_python(body: str) -> str:
    try:
        value = json.loads(body)
    except ValueError:
        return "invalid_json"
    if not isinstance(value, dict):
        return "invalid_json"
    return "accepted" if SERIES_KEY in value else "no_series"


_KEYS = st.sampled_from(
    [SERIES_KEY, SERIES_KEY.lower(), "seal", "items", "unreadable", "", "é"]
)
_JSON = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('ab"\\{}[], é'),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(_KEYS, inner, max_size=3),
    max_leaves=8,
)
_OBJECTS = st.dictionaries(_KEYS, _JSON, max_size=3).map(json.dumps)
_BODIES = st.one_of(
    _OBJECTS,
    _JSON.map(json.dumps),
    st.builds(lambda text, end: text[:end], _OBJECTS, st.integers(0, 60)),
    st.builds(
        str.__add__,
        _OBJECTS,
        st.sampled_from([" \n", "}", "]}", ",", ",{}", "{}", " x"]),
    ),
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(_BODIES, min_size=15, max_size=30))
def test_status_matches_strict_json_parser(spark, bodies):
    rows = [make_response(i, "A", FETCHED_AT, body) for i, body in enumerate(bodies)]
    status_df = responses.with_status(make_df(spark, PRICE_RESPONSES, rows))
    expected = list(enumerate(map(status_by_python, bodies)))
    assert collect_sorted(status_df, "response_id", "status") == expected


def test_validation_reports_first_matching_drop_reason(spark):
    cases = [
        (None, MONDAY, {}),
        (None, "2026-01-01", {}),
        (None, MONDAY, {"high_text": "NaN", "low_text": "-1"}),
        (None, MONDAY, {"close_text": "inf"}),
        ("malformed", "2026-02-30", {"low_text": None}),
        ("bad_date", "2026-02-30", {"open_text": "0"}),
        ("weekend", "2026-05-30", {"open_text": "NaN"}),
        ("missing", MONDAY, {"close_text": "NaN", "volume_text": "0"}),
        ("non_positive", MONDAY, {"volume_text": "0"}),
        ("non_positive", MONDAY, {"open_text": "-0.0"}),
    ]
    rows = [
        make_raw_entry(i, "A", FETCHED_AT, date, **overrides)
        for i, (_, date, overrides) in enumerate(cases)
    ]
    validated_df = bars.validate_entries(make_df(spark, RAW_BARS, rows))
    assert collect_sorted(validated_df, "entry_id", "reason") == list(
        enumerate(case[0] for case in cases)
    )


def test_deduplication_keeps_first_valid_entry(spark):
    closes = ["n/a", "11", "12"]
    rows = [
        make_raw_entry(i, "A", FETCHED_AT, MONDAY, close_text=text)
        for i, text in enumerate(closes)
    ]
    entries = make_df(spark, RAW_BARS, rows * 2)
    clean = bars.clean_bars(bars.validate_entries(entries), "entry_id")
    assert collect_sorted(clean, "entry_id", "close_price") == [(1, 11)]
    dropped = bars.dropped_entries(entries)
    assert collect_sorted(dropped, "close_text", "reason") == [
        ("12", "duplicate"),
        ("n/a", "malformed"),
    ]


def test_every_entry_is_either_clean_or_dropped(spark, awkward_dir):
    entries = spark.read.parquet(f"{awkward_dir}/raw_bars.parquet")
    clean = collect_sorted(
        bars.clean_bars(bars.validate_entries(entries), "entry_id"), "entry_id"
    )
    dropped = collect_sorted(bars.dropped_entries(entries), "entry_id")
    assert clean and dropped
    assert sorted(clean + dropped) == sorted(set(collect_sorted(entries, "entry_id")))


def test_parse_daily_series_keeps_last_entry_per_date_and_isolates_malformed_entries(
    spark,
):
    body = make_price_document(
        (MONDAY, make_price_entry()),
        ("2026-06-02", "withheld"),
        ("2026-06-03", make_price_entry(10.5, 12, 9, 11.25, 1000)),
        ("2026-06-04", json.dumps(make_price_entry())),
        (MONDAY, make_price_entry(close_text="n/a")),
    )
    files = make_df(spark, RAW_FILES, [raw_file("raw/2026-06-05/A.json", body)])
    assert collect_sorted(
        bars.parse_daily_series(files), "date_text", "close_price", "parsed"
    ) == [
        (MONDAY, None, False),
        ("2026-06-02", None, False),
        ("2026-06-03", 11.25, True),
        ("2026-06-04", None, False),
    ]


def test_quoted_and_unquoted_numbers_parse_identically_without_affecting_other_entries(
    spark,
):
    highs = {
        "1e999": math.inf,
        "-1E+999": -math.inf,
        "1." + "0" * 1200: 1,
        "9" * 1200: math.inf,
    }
    rows, expected = [], []
    for text, value in highs.items():
        quoted = make_price_document(
            (MONDAY, make_price_entry(high_text=text)),
            ("2026-06-02", make_price_entry()),
        )
        for body in (quoted, quoted.replace(f'"{text}"', text)):
            rows.append(raw_file(str(len(rows)), body))
            expected += [
                (rows[-1]["path"], MONDAY, value),
                (rows[-1]["path"], "2026-06-02", 12),
            ]
    series = bars.parse_daily_series(make_df(spark, RAW_FILES, rows)).filter("parsed")
    assert collect_sorted(series, "path", "date_text", "high_price") == expected


def test_long_numbers_long_strings_and_deep_nesting_are_valid_json(spark):
    notes = ["1" * 1200, f'"{"x" * 21_000_000}"', "[" * 900 + "]" * 900]
    bodies = [f'{{"Note": {note}, "Other": 1}}' for note in notes]
    bodies.append(
        f'{{"Note": {"[" * 3000 + "]" * 3000}, {make_price_document((MONDAY, make_price_entry()))[1:]}'
    )
    rows = [make_response(i, "A", FETCHED_AT, body) for i, body in enumerate(bodies)]
    status_df = responses.with_status(make_df(spark, PRICE_RESPONSES, rows))
    expected = [("accepted", None), *[("no_series", ["Note", "Other"])] * 3]
    assert collect_sorted(status_df, "status", "top_keys") == expected


def test_large_document_is_parsed_without_truncation(spark):
    dates = [
        str(day("2000-01-01").fromordinal(730_000 + offset)) for offset in range(9000)
    ]
    files = make_df(
        spark,
        RAW_FILES,
        [
            raw_file(
                "A.json", make_price_document(*((d, make_price_entry()) for d in dates))
            )
        ],
    )
    assert collect_sorted(
        bars.parse_daily_series(files).filter("parsed"), "date_text"
    ) == list(zip(dates))


def test_company_values_are_serialized_as_compact_json_and_measured_in_code_points(
    spark,
):
    bodies = [
        '{"Symbol": 700, "Name": {"en": "A", "n": [1e3]}, "Sector": 1.50, "symbol": "other"}',
        json.dumps({"Symbol": "😀" * 10, "Name": " None ", "Sector": "x" * 101}),
        '{"Symbol": null}',
        '{"Name": "No symbol"}',
        '{"Symbol": 1e999, "Name": 12345678.90, "Sector": "say \\": 1.0, 2"}',
        '{"Symbol": 1, 2: 3}',
        '{"Symbol": 01}',
    ]
    rows = [make_response(i, "A", FETCHED_AT, body) for i, body in enumerate(bodies)]
    overviews_df = companies.overviews(
        companies.parse_responses(make_df(spark, COMPANY_RESPONSES, rows))
    )
    assert collect_sorted(
        overviews_df, "response_id", "symbol", "company_name", "sector", "violations"
    ) == [
        (0, "700", '{"en":"A","n":[1e3]}', "1.50", []),
        (1, "😀" * 10, " None ", "x" * 101, ["sector"]),
        (2, None, None, None, ["symbol"]),
        (4, "1e999", "12345678.90", 'say ": 1.0, 2', []),
    ]
