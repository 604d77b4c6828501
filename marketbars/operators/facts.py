"""Transform cleaned bars into fact rows: key lookups, incremental filters and schema mapping."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.money import overflows_money_type, to_money
from marketbars.operators.balance import join_aggregate
from marketbars.operators.constraints import (
    check_columns,
    check_foreign_keys,
    check_unique,
)
from marketbars.operators.keys import assign_ids, filter_to_batch_dates
from marketbars.operators.rows import last_per_key, union_all
from marketbars.operators.star import StarSchema, broadcast_days
from marketbars.schemas import (
    DIM_COMPANY,
    DIM_DATE,
    FACT_KEY,
    FACTS,
    MEASURES,
    MONEY_MEASURES,
)

HAS_KEYS = "date_id IS NOT NULL AND company_id IS NOT NULL"
MEASURES_STRUCT = f"struct({', '.join(MEASURES)})"
PENDING_ROW_KEY = ("pending_id", "batch_id")


def high_water_mark(star: StarSchema) -> DataFrame:
    """Return one row with `last_date`, the latest trading day loaded for any company, or null.

    If the fact table is partitioned, only the latest partition is read.
    """
    if period := star.period:
        latest_partition = star.facts.agg(F.max(period.column)).scalar()
        star = replace(
            star, facts=star.facts.filter(F.col(period.column) == latest_partition)
        )
    return star.dated_facts().agg(F.max("date").alias("last_date"))


def is_after(watermark: Column | dt.date | None) -> Column:
    """Check whether a bar is dated strictly after the watermark. Always true if there is none."""
    return F.coalesce(F.col("sale_date") > F.lit(watermark), F.lit(True))


def is_out_of_range() -> Column:
    """Check whether a bar has a value that overflows the fact table's money type."""
    return overflows_money_type(*MONEY_MEASURES)


def look_up_keys(bars: DataFrame, dates: DataFrame, companies: DataFrame) -> DataFrame:
    """Add `date_id` and `company_id`, each null if the date or symbol has no exact match."""
    date_ids = broadcast_days(dates.selectExpr("date AS sale_date", "date_id"))
    company_ids = companies.selectExpr("symbol", "company_id")
    return bars.join(date_ids, "sale_date", "left").join(company_ids, "symbol", "left")


def round_to_cents(bars: DataFrame) -> DataFrame:
    """Round the money columns to their stored precision. Change and range are not recomputed."""
    return bars.withColumns({name: to_money(name) for name in MONEY_MEASURES})


def to_fact_rows(bars: DataFrame) -> DataFrame:
    """Convert bars that already have a `price_id` to fact rows, adding the load timestamp."""
    timestamped = round_to_cents(bars).withColumn("loaded_at", F.localtimestamp())
    return timestamped.selectExpr(*FACTS.columns, "source", "sale_date")


def to_new_fact_rows(bars: DataFrame, id_offset: Column) -> DataFrame:
    """Convert bars that have dimension keys and a `source` to fact rows with new ids."""
    return to_fact_rows(
        assign_ids(bars, "price_id", ["company_id", "date_id"], id_offset)
    )


def find_corrections(keyed_bars: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest run's bar for each date and company, if it is new or changed.

    `price_id` identifies the fact to update, or is null if the fact does not exist yet.
    """
    columns = (*FACT_KEY, "run_date", "sale_date", *MEASURES)
    latest = round_to_cents(
        last_per_key(keyed_bars.selectExpr(*columns), FACT_KEY, ["run_date"])
    )
    existing_measures = existing.selectExpr(
        *FACT_KEY, "price_id", f"{MEASURES_STRUCT} AS stored"
    )
    return (
        latest.join(existing_measures, list(FACT_KEY), "left")
        .filter(f"NOT stored <=> {MEASURES_STRUCT}")
        .selectExpr(*columns, "price_id", "CAST(run_date AS string) AS source")
    )


def find_duplicate_keys(pending: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the (date, company) keys that loading the pending rows would duplicate."""
    return check_unique(
        pending,
        filter_to_batch_dates(existing, pending),
        FACT_KEY,
        F.count_distinct("batch_id").alias("batches"),
        F.min("pending_id").alias("first_pending_id"),
    ).selectExpr(
        *FACT_KEY, "pending_rows", "stored_rows", "batches", "first_pending_id"
    )


def find_foreign_key_violations(pending: DataFrame, star: StarSchema) -> DataFrame:
    """Return the pending rows that reference a nonexistent date or company."""
    dimensions = {
        DIM_DATE.name: broadcast_days(star.dates),
        DIM_COMPANY.name: star.companies,
    }
    return check_foreign_keys(pending, FACTS, dimensions, PENDING_ROW_KEY)


def find_invalid_values(pending: DataFrame) -> DataFrame:
    """Return the pending values that violate a NOT NULL constraint or overflow their column."""
    return check_columns(pending, FACTS, PENDING_ROW_KEY)


def all_violations(pending: DataFrame, star: StarSchema) -> DataFrame:
    """Return all constraint violations of each pending row, as `column_name` and `violation`."""
    conflicts = check_unique(pending, star.facts, FACT_KEY)
    unique_violations = join_aggregate(
        pending, conflicts, FACT_KEY, "left_semi"
    ).selectExpr(
        *PENDING_ROW_KEY,
        f"'{', '.join(FACT_KEY)}' AS column_name",
        "'repeated_key' AS violation",
    )
    fk_violations = find_foreign_key_violations(pending, star).selectExpr(
        *PENDING_ROW_KEY, "column_name", "'unknown_id' AS violation"
    )
    return union_all([find_invalid_values(pending), fk_violations, unique_violations])
