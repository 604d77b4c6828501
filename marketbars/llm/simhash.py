"""Near-duplicate detection using SimHash and exact, tiled Hamming distance comparison.

The Hamming distance between two fingerprints is at least the difference of their popcounts. This
holds for every segment of the 64 bits, so the sum of the per-segment differences is also a lower
bound. Distinct fingerprints with equal segment popcounts are grouped into tiles. Tile pairs whose
lower bound exceeds the radius are pruned, and the rest are compared in full using XOR and popcount.

Larger corpora use more segments, which keeps the work per fingerprint nearly constant without
affecting the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.frames import document_key, unique_column_name, apply_kernel
from marketbars.llm.kernels import fingerprints
from marketbars.operators.balance import join_aggregate, salt_large_groups
from marketbars.operators.graph import connected_components
from marketbars.sources.scratch import materialize

_BITS = 64
_SEED = 42
_SIDES = ("left", "right")
# Each tile is shuffled once per neighbour; above this limit, extra segments cost more than they save.
_MAX_NEIGHBOURS = 600


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes. A text with fewer than `shingle_words` words is
    treated as one shingle. A text that is null or has no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    kernel = partial(
        fingerprints.fingerprint_batches, shingle_words=shingle_words, seed=_SEED
    )
    return apply_kernel(text, kernel, "bigint")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 2048
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `fingerprint` and `component_id` for each row.

    Fingerprints are connected if their Hamming distance is at most `radius`, and `component_id` is
    the smallest `doc_id` in the connected component. Texts without words are clustered like any
    other, and duplicate rows are preserved. Rows with a null id are also clustered, but
    `component_id` is null only if every id in the component is null. Other columns are ignored, and
    empty input gives an empty result.
    """
    doc_fingerprints = _compute_fingerprints(documents, shingle_words)
    clusters = _cluster_fingerprints(doc_fingerprints, radius, tile_size)
    with_representative = join_aggregate(
        clusters, _select_representatives(clusters), ["root"], "inner"
    )
    components = with_representative.selectExpr(
        "fingerprint", "leader.doc_id AS component_id"
    )
    return doc_fingerprints.join(components, "fingerprint").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 2048
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` cluster, preserving all columns.

    The row with the smallest `doc_id` is kept, with nulls ordered last. Ties are broken by a hash
    of the text; among rows with the same id and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(documents, "key")
    clusters = _cluster_fingerprints(
        _compute_fingerprints(documents, shingle_words), radius, tile_size
    )
    representatives = _select_representatives(clusters).select(
        F.col("leader").alias(key_col)
    )
    deduplicated = documents.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(representatives, key_col, "left_semi").drop(key_col)


def find_near_duplicate_edges(
    unique_fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return edges (`one`, `other`) that connect fingerprints within Hamming distance `radius`.

    `unique_fingerprints` is scanned several times and must not have duplicate `fingerprint` values.
    """
    if radius < 0 or tile_size < 1:
        raise ValueError(
            "the radius must not be negative and a tile must hold something"
        )
    n_segments = _choose_segment_count(unique_fingerprints.count(), radius, tile_size)
    with_popcounts = unique_fingerprints.select(
        "fingerprint", _segment_popcounts(n_segments).alias("counts")
    )
    # Tiles are expensive to compare relative to their size, so Spark must not coalesce partitions.
    n_partitions = int(
        unique_fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles = materialize(
        salt_large_groups(with_popcounts, ["counts"], "fingerprint", tile_size)
        .groupBy("counts", "block")
        .agg(
            F.min("fingerprint").alias("tile_id"),
            F.collect_list("fingerprint").alias("tile"),
        )
    )
    left, right = (
        tiles.selectExpr(f"tile_id AS {side}_id", f"tile AS {side}") for side in _SIDES
    )
    return (
        _candidate_tile_pairs(tiles, n_segments, radius)
        .repartition(n_partitions, "left_id")
        .join(left, "left_id")
        .repartition(n_partitions, "right_id")
        .join(right, "right_id")
        .select(*_SIDES)
        .mapInArrow(
            partial(fingerprints.link_tiles, radius=radius), "one bigint, other bigint"
        )
    )


def _candidate_tile_pairs(tiles: DataFrame, n_segments: int, radius: int) -> DataFrame:
    """Return the unique tile pairs (`left_id`, `right_id`) whose popcounts are within `radius`."""
    zero_delta = (0,) * n_segments
    forward_deltas_sql = ", ".join(
        _array_sql(delta)
        for delta in _popcount_deltas(n_segments, radius)
        if delta >= zero_delta
    )
    probes = tiles.withColumn(
        "step", F.expr(f"explode(array({forward_deltas_sql}))")
    ).selectExpr(
        "zip_with(counts, step, (count, by) -> count + by) AS counts",
        f"if(step = {_array_sql(zero_delta)}, block, 0) AS first_block",
        "tile_id AS left_id",
    )
    pairs = probes.join(tiles, "counts").filter("block >= first_block")
    return pairs.selectExpr("left_id", "tile_id AS right_id")


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_expr = fingerprint("text", shingle_words).alias("fingerprint")
    return materialize(documents.select(document_key().alias("key"), fingerprint_expr))


def _cluster_fingerprints(
    doc_fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` document and its component's `root`."""
    first_doc = F.expr("min(struct(key.doc_id IS NULL AS unnamed, key)) AS first")
    unique_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(first_doc)
    )
    roots = connected_components(
        find_near_duplicate_edges(unique_fingerprints, radius, tile_size),
        "one",
        "other",
    )
    with_root = unique_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_root.withColumn("root", F.coalesce("root", "fingerprint"))


def _select_representatives(clusters: DataFrame) -> DataFrame:
    """For each component `root`, return the key of its first document as `leader`."""
    return clusters.groupBy("root").agg(F.expr("min(first).key AS leader"))


def _segment_bounds(n_segments: int) -> list[tuple[int, int]]:
    return list(pairwise(_BITS * i // n_segments for i in range(n_segments + 1)))


def _segment_popcounts(n_segments: int) -> Column:
    segments = (
        F.shiftleft(F.shiftrightunsigned("fingerprint", low), _BITS - (high - low))
        for low, high in _segment_bounds(n_segments)
    )
    return F.array(*map(F.bit_count, segments))


def _choose_segment_count(n_fingerprints: int, radius: int, tile_size: int) -> int:
    """Return the smallest segment count at which the expected popcount group fits in one tile.

    Stops early if adding a segment would exceed `_MAX_NEIGHBOURS`.
    """
    for n_segments in range(1, _BITS):
        widths = [high - low for low, high in _segment_bounds(n_segments)]
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        if n_fingerprints * collision_prob <= tile_size:
            return n_segments
        if sum(1 for _ in _popcount_deltas(n_segments + 1, radius)) > _MAX_NEIGHBOURS:
            return n_segments
    return _BITS


def _popcount_deltas(n_segments: int, radius: int) -> Iterator[tuple[int, ...]]:
    """Yield every tuple of per-segment popcount deltas from flipping up to `radius` bits."""
    if not n_segments:
        yield ()
        return
    for first in range(-radius, radius + 1):
        for rest in _popcount_deltas(n_segments - 1, radius - abs(first)):
            yield (first, *rest)


def _array_sql(values: tuple[int, ...]) -> str:
    return f"array({', '.join(map(str, values))})"
