"""Distributed surrogate key generation and key lookups that minimize the data scanned."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_ID_BUCKETS = 1 << 16
NUM_KEY_BUCKETS = 4096
_DAY = "unix_date(sale_date)"


def max_id(df: DataFrame, id_column: str) -> Column:
    """Return the maximum id as a scalar subquery, or 0 if there is no positive id."""
    return df.agg(F.expr(f"greatest(max({id_column}), 0L)")).scalar()


def assign_ids(
    df: DataFrame, id_column: str, natural_key: Sequence[str], id_offset: Column
) -> DataFrame:
    """Assign each row a unique id above `id_offset` and flag duplicate keys in `repeats_key`.

    Rows are hashed into buckets by the first natural key column and numbered within each bucket,
    and the buckets' sequences are interleaved. The ids have gaps, but they need no global sort
    and depend only on the keys, so a retried task assigns the same ids.
    """
    bucket = F.expr(f"pmod(xxhash64({natural_key[0]}), {_NUM_ID_BUCKETS})")
    window = Window.partitionBy("lane").orderBy(*natural_key)
    return (
        df.withColumn("lane", bucket)
        .withColumns(
            {"place": F.row_number().over(window), "rank": F.rank().over(window)}
        )
        .withColumn(
            id_column,
            id_offset + F.expr(f"(place - 1L) * {_NUM_ID_BUCKETS} + lane + 1"),
        )
        .withColumn("repeats_key", F.expr("place > rank"))
        .drop("lane", "place", "rank")
    )


def absent_from(
    df: DataFrame, existing: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key is not in `existing` (left anti join)."""
    return df.join(existing.selectExpr(*join_keys), list(join_keys), "left_anti")


def to_day_bitmaps(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and encode `sale_date` as a single bit in a bitmap.

    `stretch` is the index of the date's 64-day block, and `stored_days` is the bitmap.
    """
    bitmap_exprs = (
        f"bigint({_DAY} >> 6) AS stretch",
        f"1L << ({_DAY} & 63) AS stored_days",
    )
    return df.selectExpr(*columns, *bitmap_exprs)


def aggregate_day_bitmaps(df: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate dates into one bitmap per group and 64-day block.

    Accepts either rows with a `sale_date` or the output of `to_day_bitmaps`.
    """
    bitmaps = to_day_bitmaps(df, *group_keys) if "sale_date" in df.columns else df
    return bitmaps.groupBy(*group_keys, "stretch").agg(
        F.bit_or("stored_days").alias("stored_days")
    )


def filter_new_bars(bars: DataFrame, existing: DataFrame, key_column: str) -> DataFrame:
    """Return the bars with no existing row for their `key_column` and `sale_date`.

    `key_column` holds a company id or a symbol. Runs overlap, so each key has many existing dates
    to compare against. Each task encodes them as bitmaps of 64 days per row, and only those rows
    are shuffled or broadcast. `existing` may also be the output of `to_day_bitmaps`.
    """
    bitmaps = aggregate_day_bitmaps(existing, key_column)
    # Bars with a null key never match, so salt the join with a hash of their symbol to avoid skew.
    block = F.expr(f"nvl2({key_column}, {_DAY} >> 6, xxhash64(symbol))")
    return (
        bars.withColumn("stretch", block)
        .join(bitmaps, [key_column, "stretch"], "left")
        .filter(f"bit_get(stored_days, {_DAY} & 63) IS DISTINCT FROM 1")
        .selectExpr(*bars.columns)
    )


def id_in(id_column: str, ids: Iterable[int]) -> Column:
    """Build an IN predicate that, unlike a join, is pushed down to skip Parquet row groups."""
    literals = ", ".join(f"{id_value:d}L" for id_value in sorted(ids))
    return F.expr(f"{id_column} IN ({literals})" if literals else "false")


def date_in(date_column: str, days: Iterable[dt.date]) -> Column:
    """Build an IN predicate on a date column that can be pushed down to the scan."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.expr(f"{date_column} IN ({literals})" if literals else "false")


def filter_to_batch_dates(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the existing facts whose `date_id` appears in the batch.

    Only ids that already exist are collected into the predicate, so its size is bounded by the
    number of calendar days, whatever the batch contains.
    """
    existing_ids, incoming_ids = (
        df.select("date_id").distinct() for df in (existing, batch)
    )
    matched = existing_ids.join(incoming_ids, "date_id").collect()
    return existing.filter(id_in("date_id", (row.date_id for row in matched)))


def key_bucket(key: str) -> Column:
    """Hash a key into a bucket, for sorting a table with too many keys for an IN predicate.

    A batch's buckets are few enough to list, and filtering on them skips the row groups of all
    other buckets.
    """
    return F.expr(f"pmod(xxhash64({key}), {NUM_KEY_BUCKETS})")
