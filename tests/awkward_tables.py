"""Generators for small input tables dominated by edge cases.

All data is synthetic, including the malformed documents. The tables satisfy their key and
required-column constraints but are otherwise adversarial: IDs beyond 32 bits, symbols with
punctuation, ties, duplicates, nulls, half cents, extreme values and a hot symbol that skews the feed.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from marketbars import schemas
from tests.support import (
    date_id,
    day,
    make_price_document,
    make_price_entry,
    to_money,
    make_star_rows,
    stored_bar,
    weekdays,
)

BUSY = "BUSY"
EDGE_CASE_SYMBOLS = [
    "0700",
    "700",
    "NULL",
    "BRK.B",
    'Q"T',
    "O'N",
    "A,B",
    "A\\B",
    "#1",
    " PAD",
    "Ａ",
    "😀",
]
SYMBOLS = [BUSY, *EDGE_CASE_SYMBOLS, *(f"S{number:02d}" for number in range(12))]
UNKNOWN_SYMBOLS = ["busy", "BUSY ", "UNKNOWN"]

_TRADING_DAYS = weekdays(day("2025-03-03"), 320)
_RUN_DATES = weekdays(day("2026-05-25"), 4)
_PRICE_TEXTS = [
    *("n/a", "", "1.5d", "1,50", "0x1p3", "1e", ".", None),
    *("NaN", "-nan", "0", "-0.0", "-3", "-inf"),
    *(" 10.125 ", "+1.005", "1.015", "1e1", "2.5E-1", "7.", ".5", "0.001", "00012.50"),
]
_HUGE_TEXTS = ["inf", "+Infinity", "1e999", "99999999.995", "99999999.994"]
_VOLUME_TEXTS = [
    "12.0",
    "1e3",
    "",
    "0",
    "-5",
    " 007 ",
    "+9",
    "9223372036854775808",
    None,
]
_DATE_TEXTS = [
    "2026-02-30",
    "2026-5-4",
    "",
    "2026-05-04 16:00:00",
    "2019-01-02",
    "2062-01-02",
]
_INVALID_BODIES = [
    None,
    "",
    "null",
    "<html>",
    "[]",
    "{}",
    '{"b": 1, "a": {"Time Series (Daily)": {}}, "b": 2, "é": 3}',
    '{"time series (daily)": {}, "symbol": "X"}',
    '{"Time Series (Daily)": {}, "Symbol": "CUT',
    '{"Time Series (Daily)": {}, "Symbol": "X"} trailing',
    "{'Time Series (Daily)': {}, 'Symbol': 'X'}",
]
_EMPTY_SERIES_BODIES = [
    '{"Time Series (Daily)": null}',
    '{"Time Series (Daily)": []}',
    make_price_document(),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    star = _generate_star(rng)
    return {
        **star,
        schemas.PRICE_RESPONSES.name: _generate_price_responses(rng),
        schemas.COMPANY_RESPONSES.name: _generate_company_responses(rng),
        schemas.RAW_FILES.name: _generate_raw_files(rng),
        schemas.RAW_BARS.name: _generate_raw_bars(rng),
        schemas.STAGED_BARS.name: _generate_staged_bars(rng, star),
        schemas.PENDING_FACTS.name: _generate_pending_facts(rng, star),
        schemas.SYMBOL_SELECTIONS.name: _generate_selections(rng),
        schemas.UNCHECKED_DATES.name: _generate_unchecked_rows(
            rng, star, schemas.DIM_DATE
        ),
        schemas.UNCHECKED_COMPANIES.name: _generate_unchecked_rows(
            rng, star, schemas.DIM_COMPANY
        ),
        schemas.UNCHECKED_FACTS.name: _generate_unchecked_rows(
            rng, star, schemas.FACTS
        ),
    }


def _generate_star(rng: random.Random) -> dict[str, list[dict]]:
    trends = [{date: rng.gauss(0, 0.02) for date in _TRADING_DAYS} for _ in range(3)]
    bars = {
        symbol: _generate_price_history(rng, trends[i % 3])
        for i, symbol in enumerate(SYMBOLS)
    }
    bars["S00"] = {}
    bars["S01"] = {
        date: stored_bar(5, 5, daily_range=None) for date in _TRADING_DAYS[-70:]
    }
    bars["S02"] = {date: stored_bar(9e7, 9e7, 2**55) for date in _TRADING_DAYS[:7]}
    bars["S03"] = {day("2026-05-16"): stored_bar(0.01, 9e7)}
    attributes = {
        symbol: {
            "company_name": rng.choice(
                [None, "", "Same, Inc.", 'The "Other"', "名" * 200]
            ),
            "sector": rng.choice(
                [None, "Tech", "Tech", "Tech", "Tech ", "TECH", "None"]
            ),
            "industry": rng.choice([None, "Chips", "Chips", "Chips", "Code"]),
            "exchange": rng.choice([None, "XA", "XA", "XA", "XA", "XB"]),
        }
        for symbol in SYMBOLS
    }
    tables = make_star_rows(bars, attributes)
    # The first timestamp does not exist in time zones that start daylight saving time that night.
    timestamps = [
        dt.datetime(2026, 3, 8, 2, 30, 0, 123456),
        dt.datetime(2026, 5, 22, 23, 59, 59),
        None,
    ]
    for fact in tables[schemas.FACTS.name]:
        fact["loaded_at"] = rng.choice(timestamps)
    return tables


def _generate_price_history(
    rng: random.Random, trend: dict[dt.date, float]
) -> dict[dt.date, dict]:
    start = rng.choice([0, 100, 240, 300])
    end = rng.choice([320, 320, 320, 310])
    price, bars = rng.choice([0.4, 25.0, 3000.0]), {}
    for date in _TRADING_DAYS[start:end]:
        open_price = price * (rng.choice([0.5, 3]) if rng.random() < 0.002 else 1)
        price = open_price * math.exp(trend[date] + rng.gauss(0, 0.005))
        bar = stored_bar(open_price, price, int(rng.lognormvariate(10, 0.8)))
        if rng.random() < 0.05:
            bar[rng.choice(schemas.MEASURES)] = None
        if rng.random() < 0.02:
            bar[rng.choice(schemas.MONEY_MEASURES)] = to_money(rng.choice([0, -1]))
        if rng.random() < 0.96:
            bars[date] = bar
    return bars


def _random_symbol(rng: random.Random) -> str:
    return BUSY if rng.random() < 0.35 else rng.choice(SYMBOLS + UNKNOWN_SYMBOLS)


def _random_fetched_at(rng: random.Random, run_date: dt.date) -> dt.datetime:
    """Return a timestamp near midnight, on a grid that produces ties and exact five-minute gaps."""
    start = dt.datetime.combine(run_date, dt.time(23, 30)) + dt.timedelta(
        rng.random() < 0.1
    )
    return start + dt.timedelta(
        minutes=2.5 * rng.randrange(24), microseconds=rng.randrange(2)
    )


def _generate_entry(
    rng: random.Random, run_date: dt.date
) -> tuple[str, list[str | None]]:
    raw_values = [
        "10.004",
        "12",
        "9",
        rng.choice(["11", "11.0", "11", "10.016"]),
        "1000",
    ]
    if rng.random() < 0.3:
        raw_values[rng.randrange(4)] = rng.choice(_PRICE_TEXTS)
    if rng.random() < 0.1 and run_date == _RUN_DATES[1]:
        raw_values[rng.randrange(4)] = rng.choice(_HUGE_TEXTS)
    if rng.random() < 0.1:
        raw_values[4] = rng.choice(_VOLUME_TEXTS)
    date_text = str(run_date - dt.timedelta(rng.randrange(7)))
    return rng.choice(_DATE_TEXTS) if rng.random() < 0.1 else date_text, raw_values


def _generate_document(rng: random.Random, run_date: dt.date) -> str:
    if rng.random() < 0.1:
        return rng.choice(_EMPTY_SERIES_BODIES)
    edge_cases = [
        "withheld",
        None,
        [make_price_entry()],
        {},
        make_price_entry(10.5, 12, 9, 11, 1000),
        json.dumps(make_price_entry()),
    ]
    entries = []
    for _ in range(8):
        date_text, raw_values = _generate_entry(rng, run_date)
        entries.append(
            (
                date_text,
                (
                    rng.choice(edge_cases)
                    if rng.random() < 0.1
                    else make_price_entry(*raw_values)
                ),
            )
        )
    return rng.choice(["{}", " {}\r\n", "\t{}"]).format(
        make_price_document(*entries).replace("}, ", "},\r\n")
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = (
        rows
        + rng.choices(rows, k=len(rows) // 10)
        + [rng.choice(rows)] * (len(rows) // 3)
    )
    rng.shuffle(rows)
    return rows


def _generate_responses(
    rng: random.Random, responses: list[tuple[dt.date, str, str | None]]
) -> list[dict]:
    rows = [
        (2**33 + i, run_date, symbol, _random_fetched_at(rng, run_date), body)
        for i, (run_date, symbol, body) in enumerate(responses)
    ]
    return _with_duplicates(
        rng, [dict(zip(schemas.PRICE_RESPONSES.columns, row)) for row in rows]
    )


def _generate_price_responses(rng: random.Random) -> list[dict]:
    responses = []
    for run_date in rng.choices(_RUN_DATES, k=240):
        is_invalid = run_date == _RUN_DATES[2] or rng.random() < 0.25
        body = (
            rng.choice(_INVALID_BODIES)
            if is_invalid
            else _generate_document(rng, run_date)
        )
        symbol = (
            rng.choice(["A/BUSY", "BUSY.json", ""])
            if rng.random() < 0.05
            else _random_symbol(rng)
        )
        responses.append((run_date, symbol, body))
    return _generate_responses(rng, responses)


def _generate_company_responses(rng: random.Random) -> list[dict]:
    responses = []
    for run_date in rng.choices(_RUN_DATES, k=200):
        symbol = _random_symbol(rng)
        company = {
            "Symbol": symbol,
            "Name": rng.choice(["Same, Inc."] * 6 + [None, 1234, "😀" * 200]),
            "Sector": rng.choice(["Tech"] * 8 + ["Food", "None", "", None]),
            "Description": rng.choice(
                ["Makes chips.", "Bakes bread!", "???", "", None]
            ),
        }
        body = json.dumps(company, ensure_ascii=rng.random() < 0.5)
        responses.append(
            (
                run_date,
                symbol,
                rng.choice(_INVALID_BODIES) if rng.random() < 0.1 else body,
            )
        )
    rename_chain = [f"OLD{number}" for number in range(9)] + [BUSY]
    renames = [
        *zip(rename_chain, rename_chain[1:]),
        ("R1", "R2"),
        ("R2", "R1"),
        ("R0", "R1"),
        ("GONE", "NEW"),
    ]
    responses += [
        (_RUN_DATES[0], old, json.dumps({"Symbol": new})) for old, new in renames
    ]
    responses += [
        (_RUN_DATES[1], "NONE", '{"Symbol": null}'),
        (
            _RUN_DATES[1],
            "LONG",
            json.dumps({"Symbol": "ELEVENCHARS", "Currency": "x" * 11}),
        ),
        (_RUN_DATES[1], "SPOILT", '{"Symbol": "SPOILT"}'),
    ]
    return _generate_responses(rng, responses)


def _generate_raw_files(rng: random.Random) -> list[dict]:
    files = {}
    name_templates = ["{}.json"] * 4 + [
        "retry/{}.json",
        "1/{}.json",
        "{}.json.json",
        "{}.json.bak",
    ]
    for run_date in rng.choices(_RUN_DATES[:3], k=200):
        folder = (
            rng.choice(["2026-02-30", "latest"]) if rng.random() < 0.05 else run_date
        )
        path = f"raw/{folder}/{rng.choice(name_templates).format(_random_symbol(rng))}"
        body = (
            rng.choice(_INVALID_BODIES[1:])
            if rng.random() < 0.1
            else _generate_document(rng, run_date)
        )
        files[path] = {
            "path": path,
            "modified_at": _random_fetched_at(rng, run_date),
            "body": body,
        }
    empty_run_file = {"path": f"raw/{_RUN_DATES[3]}/BUSY.json", "body": "{}"}
    undated_file = {
        "path": "S00.json",
        "body": make_price_document(("2025-01-02", make_price_entry())),
    }
    modified_at = _random_fetched_at(rng, _RUN_DATES[3])
    return [
        *files.values(),
        {**empty_run_file, "modified_at": modified_at},
        {**undated_file, "modified_at": modified_at},
    ]


def _generate_raw_bars(rng: random.Random) -> list[dict]:
    rows = []
    for i, run_date in enumerate(rng.choices(_RUN_DATES, k=1500)):
        date_text, raw_values = _generate_entry(rng, run_date)
        row = (
            2**34 + i,
            run_date,
            _random_symbol(rng),
            _random_fetched_at(rng, run_date),
            date_text,
            *raw_values,
        )
        rows.append(dict(zip(schemas.RAW_BARS.columns, row)))
    return _with_duplicates(rng, rows)


def _generate_double_measures(rng: random.Random, may_overflow: bool) -> dict:
    values = [1.005, 2.675, -0.005, 10.125, 1e-7, 99999999.994, 12.5, math.nan]
    measures = {name: rng.choice(values) for name in schemas.MONEY_MEASURES}
    measures[rng.choice(["high_price", "low_price", "daily_range"])] = None
    if may_overflow:
        overflow_value = rng.choice([math.inf, -math.inf, 99999999.995, -1e300])
        measures[rng.choice(schemas.MONEY_MEASURES)] = overflow_value
    return {**measures, "volume": rng.randrange(-5, 2**40)}


def _generate_staged_bars(
    rng: random.Random, star: dict[str, list[dict]]
) -> list[dict]:
    symbol_by_id = {
        row["company_id"]: row["symbol"] for row in star[schemas.DIM_COMPANY.name]
    }
    facts_by_key = {
        (symbol_by_id[f["company_id"]], f["date_id"]): f
        for f in star[schemas.FACTS.name]
    }
    bars = {}
    for run_date in rng.choices(_RUN_DATES, k=900):
        symbol = (
            rng.choice(["", "L\nF", "C\r\nR", '""'])
            if rng.random() < 0.03
            else _random_symbol(rng)
        )
        date = run_date - dt.timedelta(
            rng.choice([*range(9), rng.randrange(500), 4000, -4000])
        )
        measures = _generate_double_measures(
            rng, may_overflow=run_date == _RUN_DATES[1] and rng.random() < 0.2
        )
        existing_fact = facts_by_key.get((symbol, date_id(date)), {})
        if (
            all(existing_fact.get(name) is not None for name in schemas.MEASURES)
            and rng.random() < 0.7
        ):
            measures = {
                name: float(existing_fact[name]) for name in schemas.MONEY_MEASURES
            }
            measures["volume"] = existing_fact["volume"]
        key = {"run_date": run_date, "symbol": symbol, "sale_date": date}
        bars[run_date, symbol, date] = {**key, **measures}
    return list(bars.values())


def _generate_pending_facts(
    rng: random.Random, star: dict[str, list[dict]]
) -> list[dict]:
    company_ids = [row["company_id"] for row in star[schemas.DIM_COMPANY.name]]
    date_ids = [date_id(date) for date in weekdays(_TRADING_DAYS[-3], 150)]
    return [
        {
            "pending_id": 2**36 + i,
            "batch_id": 2**37 + rng.randrange(60),
            "date_id": rng.choice([*date_ids, None, 7]),
            "company_id": rng.choice([*company_ids * 3, None, 7]),
            **_generate_double_measures(rng, may_overflow=rng.random() < 0.03),
        }
        for i in range(200)
    ]


def _generate_selections(rng: random.Random) -> list[dict]:
    selections = [
        [],
        [None],
        ["S00"],
        *([_random_symbol(rng), _random_symbol(rng), None] for _ in range(12)),
    ]
    selections += [["S02", "S02"]] * 250
    return [
        {"selection_id": 2**38 + i, "symbols": symbols}
        for i, symbols in enumerate(selections)
    ]


def _generate_unchecked_rows(
    rng: random.Random, star: dict[str, list], spec: schemas.TableSpec
) -> list[dict]:
    """Return the table's rows with injected duplicates, nulls, oversized strings and key collisions."""
    rows = list(map(dict, _with_duplicates(rng, star[spec.name])))
    for row in rng.sample(rows, len(rows) // 3):
        name = rng.choice([*spec.required, *spec.max_lengths])
        oversized_values = (
            [" " * (spec.max_lengths[name] + 1)] if name in spec.max_lengths else []
        )
        row[name] = rng.choice([None, rng.choice(rows).get(name), *oversized_values])
    return [{"row_id": 2**39 - i, **row} for i, row in enumerate(rows)]
