"""Incrementally maintained views over a stream of raw entries.

The target table serves as the state. Entries can arrive days late, so no event-time watermark could
safely evict state, and a second copy in a state store would be redundant. Tables are sorted by
symbol bucket (`stripe`), so a batch can skip most rows for unrelated symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.functions.calendar import Period
from marketbars.operators.bars import validate_entries, valid_bars, with_measures
from marketbars.operators.keys import id_in, date_in, key_bucket, filter_new_bars
from marketbars.operators.rows import first_per_key, last_per_key
from marketbars.schemas import MEASURES, STAGED_BARS, TableSpec
from marketbars.sources.scratch import cached
from marketbars.sources.warehouse import Warehouse
from marketbars.streaming.runner import start

_BAR_KEY_COLUMNS = {"symbol": "string", "sale_date": "date"}
_QUARTER = Period.QUARTER

FIRST_BARS = TableSpec(
    "first_valid_bars",
    {
        **_BAR_KEY_COLUMNS,
        "entry_id": "bigint",
        **{name: STAGED_BARS.columns[name] for name in MEASURES},
    },
    bookkeeping={"stripe": "bigint", _QUARTER.column: "date"},
    partition=_QUARTER.column,
    sort_by=("stripe", *_BAR_KEY_COLUMNS),
)
RECENT_QUOTES = TableSpec(
    "recent_quotes",
    {
        **_BAR_KEY_COLUMNS,
        "close_price": "double",
        "volume": "bigint",
        "fetched_at": "timestamp_ntz",
        "previous_date": "date",
        "previous_close": "double",
    },
    # The previous day is stored as a separate row (recency 2) so that revisions can be applied to it.
    bookkeeping={
        "entry_id": "bigint",
        "recency": "int",
        "version": "bigint",
        "stripe": "bigint",
    },
    sort_by=("stripe", "symbol"),
)


def keep_first_bars(
    warehouse: Warehouse, entries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the first valid bar per symbol and date to `first_valid_bars`, exactly once."""
    table = warehouse.table(FIRST_BARS)

    def process_batch(bars: DataFrame, label: str) -> None:
        deduplicated_df = first_per_key(bars, list(_BAR_KEY_COLUMNS), ["entry_id"])
        layout_columns = {
            "stripe": key_bucket("symbol"),
            _QUARTER.column: _QUARTER.of("sale_date"),
        }
        with cached(deduplicated_df.withColumns(layout_columns)) as incoming_df:
            days, buckets = incoming_df.agg(
                F.collect_set("sale_date"), F.collect_set("stripe")
            ).first()
            candidates_df = table.read(set(map(_QUARTER.start, days))).filter(
                id_in("stripe", buckets)
            )
            existing_df = candidates_df.filter(date_in("sale_date", days))
            new_bars = with_measures(
                filter_new_bars(incoming_df, existing_df, "symbol")
            )
            table.append(new_bars.hint("rebalance", _QUARTER.column), label)

    stream = valid_bars(validate_entries(entries), "entry_id")
    return start(warehouse, FIRST_BARS.name, stream, process_batch, every)


def keep_quotes(
    warehouse: Warehouse,
    entries: DataFrame,
    every: str | None = None,
    most_writes: int = 100,
) -> StreamingQuery:
    """Maintain the last fetched quote for each symbol's two latest dates in `recent_quotes`.

    Each batch appends a new `version` only for the symbols it changes. The table is compacted to
    drop superseded versions once it exceeds `most_writes` writes. Entries dated after their run
    date are invalid and are ignored.
    """
    table = warehouse.table(RECENT_QUOTES)
    order_columns = ["fetched_at", "entry_id"]
    quote_columns = [
        "stripe",
        *_BAR_KEY_COLUMNS,
        *order_columns,
        "close_price",
        "volume",
    ]

    def process_batch(quotes: DataFrame, label: str) -> None:
        parts = table.parts()
        with cached(
            last_per_key(quotes, list(_BAR_KEY_COLUMNS), order_columns)
        ) as incoming_df:
            (buckets,) = incoming_df.agg(F.collect_set("stripe")).first()
            existing_df = table.read_parts(parts).filter(id_in("stripe", buckets))
            combined_df = incoming_df.withColumn("is_known", F.lit(False)).unionByName(
                existing_df.selectExpr(*quote_columns, "true AS is_known")
            )
            changed_df = _get_changed_quotes(
                last_per_key(
                    combined_df, list(_BAR_KEY_COLUMNS), [*order_columns, "is_known"]
                )
            )
            version = parts[-1].write.number if parts else 0
            table.append(changed_df.withColumn("version", F.lit(version)), label)
        if len(parts) >= most_writes:
            table.replace(_get_latest_versions(table.read()), "current-versions")

    bars = valid_bars(validate_entries(entries), "run_date", *order_columns).filter(
        "sale_date <= run_date"
    )
    stream = bars.withColumn("stripe", key_bucket("symbol")).select(*quote_columns)
    return start(warehouse, RECENT_QUOTES.name, stream, process_batch, every)


def get_latest_quotes(warehouse: Warehouse) -> DataFrame:
    """Return one row per symbol with its latest and previous closing prices."""
    latest_df = warehouse.table(RECENT_QUOTES).read().filter("recency = 1")
    return _get_latest_versions(latest_df).select(*RECENT_QUOTES.columns)


def _get_changed_quotes(days: DataFrame) -> DataFrame:
    """Return each symbol's two latest daily quotes if either is new or revised."""
    symbol_window = Window.partitionBy("symbol")
    recency_window = symbol_window.orderBy(F.desc("sale_date"))
    return (
        days.withColumn("recency", F.row_number().over(recency_window))
        .filter("recency <= 2")
        .withColumn("previous_date", F.lead("sale_date").over(recency_window))
        .withColumn("previous_close", F.lead("close_price").over(recency_window))
        .withColumn("is_known", F.min("is_known").over(symbol_window))
        .filter("NOT is_known")
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return last_per_key(versions, ["symbol", "recency"], ["version"])
