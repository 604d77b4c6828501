"""Exact top-k inner product search using M-trees.

Vectors are hash-partitioned into shards of bounded size. The hash includes the id, so duplicate
vectors do not cause skew. Each shard is an M-tree (Ciaccia, Patella and Zezula, 1997) whose pages
store covering radii and parent distances. Each block of queries runs a best-first search on every
tree, and the per-tree top-k results are merged for each query. Nothing is broadcast, and a task
holds one tree and one query block at a time.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.kernels import mtree

_ENTRY_SCHEMA = (
    "shard bigint, vec_id bigint, vector array<bigint>, "
    "page bigint, child bigint, radius double, parent_distance double"
)
_MATCH_SCHEMA = "query_id bigint, variant bigint, vec_id bigint, score bigint"


class VectorIndex(NamedTuple):
    """Sharded M-tree index: the entries of all trees as a storable table, and the shard count."""

    entries: DataFrame
    shards: int


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each `embedding` component x to floor(scale * x).

    Drops rows with a null id or embedding, and rows with a component that is null, non-finite or
    too large for 64 bits. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = (
        F.forall(scaled, lambda x: F.abs(x) < 2.0**63) & F.col("vec_id").isNotNull()
    )
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("bigint"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def build_index(
    vectors: DataFrame, shard_rows: int = 32768, page_size: int = 128
) -> VectorIndex:
    """Index `quantize` output with one M-tree per `shard_rows` rows, and at least one per core."""
    if page_size < 2:
        raise ValueError("a page must hold two entries at least")
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(vectors.count() / shard_rows), parallelism)
    entries = (
        vectors.selectExpr(
            f"pmod(xxhash64(vec_id, vector), {n_shards}) AS shard", "vec_id", "vector"
        )
        .groupBy("shard")
        .applyInArrow(lambda rows: mtree.build_tree(rows, page_size), _ENTRY_SCHEMA)
    )
    return VectorIndex(entries, n_shards)


def search_top_k(
    index: VectorIndex, queries: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    `queries` must be `quantize` output. Scores are exact but saturate at the 64-bit limits. Ties
    are broken by ascending `vec_id`, and rows with the query's own id are excluded. A query with
    fewer than `k` candidates returns all of them, so the result is empty if either input is empty.
    Shorter vectors are treated as zero-padded. Duplicate queries are deduplicated, but duplicate
    indexed rows remain separate candidates. Distinct queries that share an id are ranked separately.
    """
    if k < 1:
        raise ValueError("k must be positive")
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)
    replicated_queries = (
        queries.select("vec_id", "vector")
        .distinct()
        .withColumn("variant", F.xxhash64("vec_id", "vector"))
        .withColumn("block", F.expr(f"pmod(variant, {n_blocks})"))
        .withColumn("shard", F.expr(f"explode(sequence(0L, {index.shards - 1}))"))
    )
    replicated_trees = index.entries.withColumn(
        "block", F.expr(f"explode(sequence(0L, {n_blocks - 1}))")
    )
    matches = (
        replicated_trees.groupBy("shard", "block")
        .cogroup(replicated_queries.groupBy("shard", "block"))
        .applyInArrow(lambda tree, block: mtree.search(tree, block, k), _MATCH_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = matches.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
