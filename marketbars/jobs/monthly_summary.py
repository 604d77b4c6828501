"""Incrementally maintain a monthly per-company summary of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.calendar import Period
from marketbars.functions.money import amount_sum
from marketbars.operators.star import StarSchema, broadcast_days
from marketbars.schemas import MONEY_TYPE, TableSpec
from marketbars.sources.table import APPEND, TablePart, TableWrite
from marketbars.sources.warehouse import Warehouse

MONTHLY_SUMMARY = TableSpec(
    "monthly_summary",
    {
        "symbol": "string",
        "year": "int",
        "month": "int",
        "bars": "bigint",
        "new_bars": "bigint",
        "total_change": "decimal(20,2)",
        "total_volume": "bigint",
        "max_range": MONEY_TYPE,
    },
    bookkeeping={"month_start": "date"},
    partition="month_start",
)

_MONTH_COLUMNS = ("year", "month", "month_start")
_ADDITIVE_COLUMNS = ("bars", "new_bars", "total_change", "total_volume")
_WATERMARK_LABEL_PREFIX = "facts-to-"


def refresh_monthly_summary(
    warehouse: Warehouse, up_to: TableWrite | None = None
) -> None:
    """Refresh `monthly_summary` through the fact table write `up_to` (default: the latest).

    Appended facts are aggregated separately, merged into their months and counted in `new_bars`;
    other months are untouched. Partitions with corrected facts are recomputed. The watermark is
    stored in the summary's own write label, so facts are never double-counted.
    """
    summary = warehouse.table(MONTHLY_SUMMARY)
    watermark = max(
        (
            int(write.label.removeprefix(_WATERMARK_LABEL_PREFIX))
            for write in summary.writes()
        ),
        default=0,
    )
    new_writes = [
        write for write in warehouse.facts.writes(up_to) if write.number > watermark
    ]
    if not new_writes:
        return
    label = f"{_WATERMARK_LABEL_PREFIX}{new_writes[-1].number}"
    parts = warehouse.facts.parts(up_to=new_writes[-1])
    new_parts = [part for part in parts if part.write in new_writes]
    period = (
        Period.QUARTER if warehouse.facts.period == Period.QUARTER else Period.MONTH
    )
    changed_periods = {
        period.start(part.partition) for part in new_parts if part.partition
    }

    def filter_affected(table_parts: list[TablePart]) -> list[TablePart]:
        return [
            part
            for part in table_parts
            if part.partition and period.start(part.partition) in changed_periods
        ]

    if watermark and all(write.mode == APPEND for write in new_writes):
        increment = _summarise(warehouse, new_parts, are_new=True)
        existing = summary.read_parts(filter_affected(summary.parts()))
        months = broadcast_days(increment.select("month_start").distinct())
        summary.rewrite(
            _merge_summaries(
                existing.join(months, "month_start").unionByName(increment)
            ),
            label,
        )
    elif new_parts == parts:
        summary.replace(
            _summarise(warehouse, parts).hint("rebalance", "month_start"), label
        )
    else:
        recomputed = _summarise(warehouse, filter_affected(parts)).hint(
            "rebalance", "month_start"
        )
        summary.rewrite(
            recomputed,
            label,
            {part.partition for part in filter_affected(summary.parts())},
        )


def _summarise(
    warehouse: Warehouse, parts: list[TablePart], are_new: bool = False
) -> DataFrame:
    dates, companies = warehouse.dimensions()
    star = StarSchema(warehouse.facts.read_parts(parts), companies, dates)
    monthly_totals = (
        star.dated_facts("year", "month", "trunc(date, 'month') AS month_start")
        .groupBy("company_id", *_MONTH_COLUMNS)
        .agg(
            F.count("*").alias("bars"),
            F.count_if(F.lit(are_new)).alias("new_bars"),
            amount_sum("price_change").alias("total_change"),
            F.sum("volume").alias("total_volume"),
            F.max("daily_range").alias("max_range"),
        )
    )
    return star.with_company(monthly_totals, "symbol").drop("company_id")


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS)
    return summaries.groupBy("symbol", *_MONTH_COLUMNS).agg(
        *sums, F.max("max_range").alias("max_range")
    )
