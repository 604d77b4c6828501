"""Partitioning helpers that balance task load for small scans and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.operators.keys import NUM_KEY_BUCKETS, key_bucket
from marketbars.sources.scratch import materialize

# All sizes are compressed bytes on disk.
_MIN_BYTES_PER_TASK = 96 << 10
_NUMERIC_ROW_GROUP_BYTES = 4 << 20
_DOCUMENT_ROW_GROUP_BYTES = 128 << 20


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan of narrow rows if it is too small to use all cores.

    A Parquet row group is read by a single task, however expensive its rows are to process. Scans
    with a row group per core are already parallel and are returned unchanged, as are streams.
    """
    num_partitions = _partition_count_if_small(df, _NUMERIC_ROW_GROUP_BYTES)
    return df.repartition(num_partitions) if num_partitions else df


def repartition_documents_if_small(df: DataFrame) -> DataFrame:
    """Like `repartition_if_small`, for JSON documents: one row group can take minutes to parse."""
    num_partitions = _partition_count_if_small(df, _DOCUMENT_ROW_GROUP_BYTES)
    return df.repartition(num_partitions) if num_partitions else df


def partition_by(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` so downstream windows, aggregations and joins on it share one shuffle.

    Small scans get an explicit partition count, since AQE would otherwise coalesce the partitions.
    """
    num_partitions = _partition_count_if_small(df, _NUMERIC_ROW_GROUP_BYTES)
    return (
        df.repartition(num_partitions, key) if num_partitions else df.repartition(key)
    )


def _partition_count_if_small(df: DataFrame, row_group_bytes: int) -> int | None:
    if df.isStreaming:
        return None
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        num_partitions
        if num_partitions > 1 and size_bytes < num_cores * row_group_bytes
        else None
    )


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching keys that alone would exceed an average shuffle partition.

    Rows are counted eagerly per key bucket, so the collected result is small for any input size.
    Other keys that share a bucket with a hot key also match.
    """
    bucket = key_bucket(", ".join(keys))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = sum(bucket_sizes.values()) * (1 / NUM_KEY_BUCKETS + 1 / num_partitions)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else F.lit(False)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join a potentially skewed `df` to an aggregate with one row per join key.

    AQE broadcasts the aggregate if it is small at runtime, and otherwise splits the skewed
    partition. Skew handling only applies when the join itself shuffles both sides, so the
    aggregate is rebalanced first to discard its existing partitioning.
    """
    return df.join(agg_df.hint("rebalance"), list(join_keys), how)


def salt_large_groups(
    df: DataFrame, group_cols: Sequence[str], id_col: str, block_size: int
) -> DataFrame:
    """Salt each group into `blocks` blocks of about `block_size` rows, with the salt in `block`.

    Only counts for oversized groups are joined back. They are materialized eagerly so that Spark
    knows how few there are before deciding whether to shuffle `df`.
    """
    counts_df = df.groupBy(*group_cols).agg(
        F.expr(f"CAST(ceil(count(*) / {block_size}) AS int) AS blocks")
    )
    return (
        df.join(materialize(counts_df.filter("blocks > 1")), list(group_cols), "left")
        .withColumn("blocks", F.expr("coalesce(blocks, 1)"))
        .withColumn("block", F.expr(f"CAST(pmod(xxhash64({id_col}), blocks) AS int)"))
    )
