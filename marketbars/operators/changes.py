"""Skew-resistant change detection over per-key histories of any length.

A window partitioned by key would put a hot key's entire history in one task. Instead, rows are
range-partitioned on (key, order) into similarly sized slices, so a hot key spans many slices and a
cold key fits in one. Changes are detected within each slice, and a per-key window over just one
summary row per slice resolves the changes at slice boundaries.

Slicing takes three shuffles of the rows, so `count_changes` applies it only to hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.balance import is_hot_key
from marketbars.sources.scratch import materialize


def count_changes(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    is_hot: Column | None = None,
) -> DataFrame:
    """Count each key's distinct `observations` and the `changes` between consecutive ones.

    The `first` and `last` structs hold the earliest and latest values, and `last_changed_at` is
    `order_cols[0]` at the last change. `is_hot` defaults to `is_hot_key`; pass it if the keys can
    be counted more cheaply than by computing `df`. It must be the same for all rows of a key.
    """
    if is_hot is None:
        is_hot = is_hot_key(df, keys)
    cold_counts_df = _summarise_changes(
        _flag_changes(df.filter(~is_hot), keys, order_cols, value_cols), keys
    ).selectExpr(
        *keys,
        "observations",
        "inner_changes AS changes",
        "first",
        "last",
        "last_inner_at AS last_changed_at",
    )
    slices_df = _summarise_slices(
        _flag_changes_in_slices(df.filter(is_hot), keys, order_cols, value_cols), keys
    )
    hot_counts_df = slices_df.groupBy(*keys).agg(
        F.sum("observations").alias("observations"),
        F.expr("sum(inner_changes) + count_if(changed_at_cut) AS changes"),
        F.min_by("first", "slice").alias("first"),
        F.max_by("last", "slice").alias("last"),
        F.expr(
            "max(coalesce(last_inner_at, if(changed_at_cut, opens_at, NULL)))"
        ).alias("last_changed_at"),
    )
    return cold_counts_df.unionByName(hot_counts_df)


def build_version_history(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive equal values.

    `version` starts at 1. `valid_from` and `valid_to` come from `order_cols[0]`, and `valid_to` is
    null for a key's latest version.
    """
    # Range boundaries are sampled, so materialize to give both branches the same slices.
    starts_df = materialize(
        _flag_changes_in_slices(df, keys, order_cols, value_cols).filter(
            "place = 1 OR changed"
        )
    )

    forward_window = Window.partitionBy(*keys).orderBy("slice")
    reverse_window = Window.partitionBy(*keys).orderBy(F.desc("slice"))
    preceding_rows = (Window.unboundedPreceding, -1)
    version_count = F.expr("inner_changes + CAST(opens_version AS int)")
    first_start = F.expr("if(opens_version, opens_at, first_inner_at)")
    slices_df = (
        _summarise_slices(starts_df, keys)
        .withColumn("opens_version", F.expr("changed_at_cut IS NOT FALSE"))
        .select(
            *keys,
            "slice",
            "opens_version",
            F.zeroifnull(
                F.sum(version_count).over(forward_window.rowsBetween(*preceding_rows))
            ).alias("earlier"),
            F.min(first_start)
            .over(reverse_window.rowsBetween(*preceding_rows))
            .alias("next_start"),
        )
    )

    slice_window = Window.partitionBy(*keys, "slice").orderBy("place")
    return (
        starts_df.join(slices_df, [*keys, "slice"])
        .filter("changed OR opens_version")
        .select(
            *keys,
            (F.col("earlier") + F.row_number().over(slice_window))
            .cast("int")
            .alias("version"),
            "value.*",
            F.col("at").alias("valid_from"),
            F.coalesce(F.lead("at").over(slice_window), "next_start").alias("valid_to"),
        )
    )


def _flag_changes_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Deduplicate and range-partition the rows, then flag changes within each key and `slice`."""
    sliced_df = (
        df.selectExpr(*keys, *order_cols, *value_cols)
        .distinct()
        .repartitionByRange(*keys, *order_cols)
        .withColumn("slice", F.spark_partition_id())
    )
    return _flag_changes(sliced_df, [*keys, "slice"], order_cols, value_cols)


def _flag_changes(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return each row with its dense rank in the group (`place`) and a `changed` flag."""
    window = Window.partitionBy(*group_cols).orderBy(*order_cols, *value_cols)
    value = F.struct(*value_cols)
    prev_value = F.struct(
        *(F.lag(name).over(window).alias(name) for name in value_cols)
    )
    return df.withColumns(
        {"place": F.dense_rank().over(window), "previous": prev_value}
    ).select(
        *group_cols,
        "place",
        F.col(order_cols[0]).alias("at"),
        value.alias("value"),
        # In struct comparisons, null equals null and NaN equals NaN.
        F.when(F.col("place") > 1, value != F.col("previous")).alias("changed"),
    )


def _summarise_changes(flagged_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate to one row per group, with its change statistics and first and last values."""
    return flagged_df.groupBy(*group_cols).agg(
        F.max("place").cast("bigint").alias("observations"),
        F.count_if("changed").alias("inner_changes"),
        F.min_by("value", "place").alias("first"),
        F.max_by("value", "place").alias("last"),
        F.min("at").alias("opens_at"),
        F.expr("min(if(changed, at, NULL)) AS first_inner_at"),
        F.expr("max(if(changed, at, NULL)) AS last_inner_at"),
    )


def _summarise_slices(flagged_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per key and slice. `changed_at_cut` is null for a key's first slice."""
    slices_df = _summarise_changes(flagged_df, [*keys, "slice"])
    prev_value = F.lag("last").over(Window.partitionBy(*keys).orderBy("slice"))
    return slices_df.withColumn("changed_at_cut", F.col("first") != prev_value)
