"""Tests for M-tree invariants and top-k search, checked against brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketbars.llm import search
from marketbars.llm.kernels import mtree
from tests.llm.support import table, with_extra_columns
from tests.support import collect_sorted


def brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        results += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def make_vector_table(vectors):
    ids = list(range(len(vectors)))
    return pa.table(
        {
            "vec_id": ids,
            "variant": ids,
            "vector": pa.array(vectors, pa.list_(pa.int64())),
        }
    )


def make_clustered_vectors(n_rows):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-200, 200, (30, 8))
    return (rng.choice(centroids, n_rows) + rng.integers(-5, 6, (n_rows, 8))).tolist()


@given(
    st.lists(
        st.lists(st.integers(-3, 3) | st.integers(-(10**9), 10**9), max_size=3),
        min_size=1,
        max_size=40,
    ),
    st.integers(2, 5),
    st.integers(1, 4),
)
@settings(deadline=None, max_examples=150)
def test_single_tree_search_matches_brute_force(vectors, page_size, k):
    rows = make_vector_table(vectors)
    indexed_vectors = list(enumerate(vectors))
    actual = mtree.search(mtree.build_tree(rows, page_size), rows, k).to_pylist()
    assert [(row["query_id"], row["vec_id"], row["score"]) for row in actual] == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(
            indexed_vectors, indexed_vectors, k
        )
    ]


def test_page_size_is_bounded_and_search_prunes_most_candidates():
    vectors = make_clustered_vectors(5000)
    rows = make_vector_table(vectors)
    tree = mtree.build_tree(rows, 16)
    assert np.bincount(tree["page"]).max() <= 16
    assert sorted(tree["vec_id"].to_numpy()[tree["child"].to_numpy() < 0]) == list(
        range(5000)
    )
    for n in range(5):
        result = mtree.KnnSearch(tree, rows[n : n + 1], 3).run()
        expected = brute_force_top_k(list(enumerate(vectors)), [(n, vectors[n])], 3)
        assert (
            result.ids[0].tolist() == [row[2] for row in expected]
            and result.n_computed < 2500
        )


def test_sharded_search_matches_brute_force_on_skewed_data(spark):
    rows = [
        (n, vector if n % 3 else [200] * 8)
        for n, vector in enumerate(make_clustered_vectors(900))
    ]
    vectors_df = table(spark, "vec_id bigint, vector array<bigint>", rows)
    index = search.build_index(vectors_df, shard_rows=70, page_size=4)
    result = search.search_top_k(
        index, vectors_df.filter("vec_id % 20 = 0"), 5, block_rows=16
    )
    assert collect_sorted(result) == brute_force_top_k(rows, rows[::20], 5)


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [1.0, -0.001]), (1, [1.0, -0.001]), (2, [0.5]), (3, [])]
    invalid_vectors = [None, [None], [math.nan], [math.inf], [1e300]]
    rows = [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0])]
    vectors_df = search.quantize(
        with_extra_columns(table(spark, "embeddings", rows), "vector", "shard")
    )
    quantized = [(1, [256, -1]), (1, [256, -1]), (2, [128]), (3, [])]
    assert collect_sorted(vectors_df) == quantized
    index = search.build_index(vectors_df)
    assert collect_sorted(
        search.search_top_k(index, vectors_df, 5)
    ) == brute_force_top_k(quantized, quantized[1:], 5)
    assert search.search_top_k(index, vectors_df.limit(0), 5).isEmpty()


def test_scores_saturate_on_int64_overflow():
    rows = make_vector_table([[2**40], [2**41], [-(2**40)], [1]])
    result = mtree.search(mtree.build_tree(rows, 2), rows[:1], 3)
    assert result["score"].to_pylist() == [2**63 - 1, 2**40, 1 - 2**63]
