"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marketbars import schemas
from marketbars.functions.price_document import ENTRY_FIELDS, SERIES_KEY
from marketbars.operators.star import StarSchema
from marketbars.schemas import TableSpec

INPUT_SPECS = (
    schemas.PRICE_RESPONSES,
    schemas.COMPANY_RESPONSES,
    schemas.RAW_FILES,
    schemas.RAW_BARS,
    schemas.STAGED_BARS,
    schemas.PENDING_FACTS,
    schemas.SYMBOL_SELECTIONS,
    schemas.DIM_DATE,
    schemas.DIM_COMPANY,
    schemas.FACTS,
    schemas.UNCHECKED_DATES,
    schemas.UNCHECKED_COMPANIES,
    schemas.UNCHECKED_FACTS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    schemas.MONEY_TYPE: pa.decimal128(10, 2),
}
_SPARK_NAME_OF_SQL_TYPE = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}

day = dt.date.fromisoformat
parse_timestamp = dt.datetime.fromisoformat


def sample_folder(name: str) -> str:
    """Return the path to a sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect stage metrics for the Spark jobs run inside the block.

    The counter is populated on exit with the number of `shuffles` and the row counts
    `read`, `shuffled` and `wrote`.
    """
    jvm_context, metrics = spark._jsc.sc(), Counter()
    first_job_id = jvm_context.dagScheduler().nextJobId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, jvm_context.dagScheduler().nextJobId())
    )
    # Skipped stages may already have been evicted from Spark's status store.
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        shuffle_records = stage.shuffleWriteRecords()
        metrics.update(
            read=stage.inputRecords(),
            shuffled=shuffle_records,
            wrote=stage.outputRecords(),
        )
        metrics.update(shuffles=shuffle_records > 0)


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of `spec`. Columns missing from a row are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(spec, rows), schemas.ddl(spec.columns)
    )


def write_inputs(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables to `data_dir` as Parquet. Those missing from `tables` are empty."""
    for spec in INPUT_SPECS:
        table = make_arrow_table(spec, tables.get(spec.name, ()))
        pq.write_table(table, data_dir / f"{spec.name}.parquet")
    return str(data_dir)


def to_money(value: float | str | None) -> Decimal | None:
    return None if value is None else round(Decimal(value), 2)


def weekdays(start: dt.date, count: int) -> list[dt.date]:
    dates = (start + dt.timedelta(offset) for offset in range(2 * count + 2))
    return [date for date in dates if date.weekday() < 5][:count]


def date_id(date: dt.date) -> int:
    """Return a surrogate key that exceeds 32 bits and does not follow date order."""
    return 2**40 + date.toordinal() * 7919 % 100_003


def make_calendar_rows(start: dt.date, end: dt.date) -> list[dict]:
    dates = (start + dt.timedelta(offset) for offset in range((end - start).days + 1))
    return [
        {
            "date_id": date_id(date),
            "date": date,
            "year": date.year,
            "month": date.month,
            "month_name": f"{date:%B}".ljust(9),
            "quarter": (date.month + 2) // 3,
            "quarter_name": f"Q{(date.month + 2) // 3}",
            "day_of_week": date.isoweekday(),
            "day_of_week_name": f"{date:%A}".ljust(9),
            "is_weekend": date.isoweekday() > 5,
        }
        for date in dates
    ]


def stored_bar(
    open_price: float, close_price: float, volume: int = 1000, **changed
) -> dict:
    """Build seven consistent measures for a fact row, then apply the overrides in `changed`."""
    bar_open = to_money(open_price)
    bar_close = to_money(close_price)
    margin = to_money(close_price / 200)
    high = max(bar_open, bar_close) + margin
    low = min(bar_open, bar_close) - margin
    values = (bar_open, high, low, bar_close, volume, bar_close - bar_open, high - low)
    changed = {name: to_money(value) for name, value in changed.items()}
    return {**dict(zip(schemas.MEASURES, values)), **changed}


def make_star_rows(
    bars: Mapping[str, Mapping[dt.date, Mapping]],
    attributes: Mapping[str, Mapping] | None = None,
) -> dict[str, list[dict]]:
    """Build star schema rows from measures keyed by symbol and date, with a 2025-2026 calendar."""
    company_ids = {symbol: 2**35 - i for i, symbol in enumerate(bars)}
    facts = [
        {"date_id": date_id(date), "company_id": company_ids[symbol], **measures}
        for symbol, history in bars.items()
        for date, measures in history.items()
    ]
    return {
        schemas.FACTS.name: [
            {"price_id": 2**50 + i, **fact} for i, fact in enumerate(facts)
        ],
        schemas.DIM_COMPANY.name: [
            {
                "company_id": company_ids[symbol],
                "symbol": symbol,
                **(attributes or {}).get(symbol, {}),
            }
            for symbol in bars
        ],
        schemas.DIM_DATE.name: make_calendar_rows(day("2025-01-01"), day("2026-12-31")),
    }


def make_star(
    spark: SparkSession,
    bars: Mapping[str, Mapping[dt.date, Mapping]],
    attributes: Mapping[str, Mapping] | None = None,
) -> StarSchema:
    tables = make_star_rows(bars, attributes)
    specs = (schemas.FACTS, schemas.DIM_COMPANY, schemas.DIM_DATE)
    return StarSchema(*(make_df(spark, spec, tables[spec.name]) for spec in specs))


def make_price_history(
    closes: Sequence[float], start: dt.date = day("2025-01-06")
) -> dict[dt.date, dict]:
    """Build one bar per weekday, each opening at the previous close."""
    opens = [closes[0], *closes[:-1]]
    return dict(zip(weekdays(start, len(closes)), map(stored_bar, opens, closes)))


def make_staged_bar(run_date: str, symbol: str, sale_date: str, **changed) -> dict:
    measures = dict(zip(schemas.MEASURES, (10.0, 12.0, 9.0, 11.0, 1000, 1.0, 3.0)))
    key = {"run_date": day(run_date), "symbol": symbol, "sale_date": day(sale_date)}
    return {**key, **measures, **changed}


def make_price_entry(
    open_text="10", high_text="12", low_text="9", close_text="11", volume_text="1000"
) -> dict:
    """Build one OHLCV entry for a price document."""
    return dict(
        zip(ENTRY_FIELDS, (open_text, high_text, low_text, close_text, volume_text))
    )


def make_price_document(*entries: tuple[str, object]) -> str:
    """Build a JSON price document from (date key, entry) pairs, allowing duplicate keys."""
    members = ", ".join(
        f"{json.dumps(key)}: {json.dumps(value)}" for key, value in entries
    )
    return f'{{"{SERIES_KEY}": {{{members}}}}}'


def make_response(
    response_id: int, symbol: str, fetched_at: str, body: str | None
) -> dict:
    ts = parse_timestamp(fetched_at)
    fields = (response_id, ts.date(), symbol, ts, body)
    return dict(zip(schemas.PRICE_RESPONSES.columns, fields))


def make_company_response(response_id: int, fetched_at: str, **payload: object) -> dict:
    return make_response(
        response_id, str(payload.get("Symbol")), fetched_at, json.dumps(payload)
    )


def raw_file(path: str, body: str, modified_at: str = "2026-06-01 18:00") -> dict:
    return {"path": path, "modified_at": parse_timestamp(modified_at), "body": body}


def make_raw_entry(
    entry_id: int, symbol: str, fetched_at: str, date_text: str, **overrides
) -> dict:
    ts = parse_timestamp(fetched_at)
    fields = (
        entry_id,
        ts.date(),
        symbol,
        ts,
        date_text,
        *make_price_entry(**overrides).values(),
    )
    return dict(zip(schemas.RAW_BARS.columns, fields))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples in a canonical order."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def run_sql(data_dir: str, sql: str):
    """Return a DuckDB relation for `sql` over the input tables in `data_dir`."""
    connection = duckdb.connect()
    for spec in INPUT_SPECS:
        connection.sql(
            f"CREATE VIEW {spec.name} AS FROM '{data_dir}/{spec.name}.parquet'"
        )
    return connection.sql(sql)


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that `df` has the schema and rows of `sql`, checking row order if `ordered`."""
    expected = run_sql(data_dir, sql)
    assert df.dtypes == list(zip(expected.columns, map(_spark_type, expected.types)))
    assert_same_rows(map(tuple, df.collect()), expected.fetchall(), ordered)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], ordered=False
) -> None:
    """Assert that the rows are equal, comparing doubles to nine significant digits."""
    actual, expected = list(actual), list(expected)
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list:
    """Return a nulls-first sort key.

    Doubles are rounded to six significant digits so floating-point error does not reorder rows.
    """
    values = (
        float(f"{value:.6g}") if isinstance(value, float) else value for value in row
    )
    return [(value is not None, 0 if value is None else value) for value in values]


def _spark_type(sql_type: object) -> str:
    name = str(sql_type).lower()
    if name.endswith("[]"):
        return f"array<{_spark_type(name[:-2])}>"
    return _SPARK_NAME_OF_SQL_TYPE.get(name, name)
