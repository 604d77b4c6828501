"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from marketbars.llm import simhash, tables
from marketbars.llm.kernels import fingerprints
from marketbars.session import settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    get_executed_plan,
    random_text,
    table,
    with_extra_columns,
)
from tests.support import collect_sorted


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def find_hamming_pairs(simhashes, radius):
    return [
        (a, b)
        for a, b in combinations(simhashes, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "same " * 70_000 + random_text(1, 50), "a b c d"]
    result = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", simhash.fingerprint("text")
    )
    assert [value % 2**64 for _, value in collect_sorted(result)] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(2, 4096), (2, 16), (2, 2), (3, 8), (0, 8)]
)
def test_edges_preserve_connected_components_for_any_tile_size(
    spark, radius, tile_size
):
    rng, simhashes = random.Random(radius), set()
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(25))]:
        for _ in range(20):
            simhashes.add(value - 2**64 * (value >> 63))
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    input_df = table(spark, "fingerprint bigint", zip(simhashes))
    edges = collect_sorted(
        simhash.find_near_duplicate_edges(input_df, radius, tile_size)
    )
    assert connected_components(simhashes, edges) == connected_components(
        simhashes, find_hamming_pairs(simhashes, radius)
    )


def test_dense_group_yields_spanning_tree_instead_of_all_pairs(spark):
    simhashes = [1 << a | 1 << b for a, b in combinations(range(40), 2)]
    edges = collect_sorted(
        simhash.find_near_duplicate_edges(
            table(spark, "fingerprint bigint", zip(simhashes)), 2, 2048
        )
    )
    assert (
        len(edges) == len(simhashes) - 1
        and len(connected_components(simhashes, edges)) == 1
    )


def test_star_forest_collapses_long_shuffled_path_to_single_root():
    nodes = np.random.default_rng(0).permutation(5000)
    leaves, roots = fingerprints.star_forest(np.stack([nodes[1:], nodes[:-1]]))
    assert sorted(leaves) == list(range(1, 5000)) and not roots.any()


def test_sample_groups_match_brute_force(spark, sample_dir):
    input_df = tables.read(spark, sample_dir, "documents")
    rows = collect_sorted(
        simhash.near_duplicate_groups(input_df, radius=6, tile_size=64)
    )
    simhashes = {value for _, value, _ in rows}
    groups = connected_components(simhashes, find_hamming_pairs(simhashes, 6))
    assert len(groups) < len(simhashes) < len(rows) == input_df.count()
    for group in groups:
        members = [row for row in rows if row[1] in group]
        assert {component_id for _, _, component_id in members} == {members[0][0]}


def test_handles_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (random_text(seed, 40) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, text_a.upper()),
        (7, text_b),
        (None, text_c),
    ]
    input_df = with_extra_columns(
        make_documents_df(spark, [*rows, (9, None), (8, " ")]), "key", "fingerprint"
    )
    groups = collect_sorted(
        simhash.near_duplicate_groups(input_df), "doc_id", "component_id"
    )
    assert groups == [
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (7, 5),
        (7, 7),
        (8, 8),
        (9, 8),
    ]

    deduped_df = simhash.drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (None, text_c),
        (5, text_a),
        (7, text_b),
        (8, " "),
    ]
    assert_extra_columns_preserved(deduped_df, "key", "fingerprint")


def test_drop_near_duplicates_shuffles_texts_once(spark, odd_corpus_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = simhash.drop_near_duplicates(
            tables.read(spark, odd_corpus_dir, "documents")
        )
        # One shuffle for the documents and one for the group representatives.
        assert (
            len(
                re.findall(
                    r"Exchange hashpartitioning\((cast\()?key",
                    get_executed_plan(deduped_df),
                )
            )
            == 2
        )
