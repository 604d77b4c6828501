"""Tests for sharding: lookup table balance and stability, and the written shard files."""

from __future__ import annotations

from collections import Counter

import pytest
import xxhash

from marketbars.llm import sharding
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    get_executed_plan,
    random_text,
    with_extra_columns,
)
from tests.support import collect_sorted


@pytest.mark.parametrize(("n_shards", "slots"), [(1, 2), (7, 7), (5, 101), (64, 65537)])
def test_slots_are_balanced_across_shards(n_shards, slots):
    slot_counts = Counter(sharding.build_lookup_table(range(n_shards), slots))
    assert (
        set(slot_counts) == set(range(n_shards))
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_adding_or_removing_shard_remaps_few_unrelated_slots():
    before = sharding.build_lookup_table(range(50))
    assert sharding.build_lookup_table(range(49, -1, -1)) == before
    for shards, changed_shard in ((range(51), 50), (set(range(50)) - {17}, 17)):
        assignments = zip(before, sharding.build_lookup_table(shards))
        n_extra_remaps = sum(
            old != new and changed_shard not in (old, new) for old, new in assignments
        )
        assert n_extra_remaps < 0.01 * len(before)


@pytest.mark.parametrize(
    ("n_shards", "slots"), [(0, 7), (3, 9), (8, 7), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_count(n_shards, slots):
    with pytest.raises(ValueError, match="prime"):
        sharding.build_lookup_table(range(n_shards), slots)


def test_distributes_duplicate_texts_using_broadcast_join(spark):
    sharded_df = sharding.with_shard(
        make_documents_df(spark, enumerate(["copy"] * 4000)), range(4), 101
    )
    lookup_table = sharding.build_lookup_table(range(4), 101)
    hashes = (xxhash.xxh64_digest(str(n), 42) for n in range(4000))
    expected = [
        lookup_table[int.from_bytes(digest, signed=True) % 101] for digest in hashes
    ]
    assert collect_sorted(sharded_df, "doc_id", "shard") == list(enumerate(expected))
    assert min(Counter(expected).values()) > 900
    plan = get_executed_plan(sharded_df)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_write_shards_preserves_all_rows(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 100_000)]),
        (4, "one"),
        (None, None),
        (None, "no id"),
    ]
    input_df = with_extra_columns(make_documents_df(spark, rows), "slot", "SHARD")
    written_df = sharding.write_shards(input_df, str(tmp_path / "shards"), [3, 5, 8])
    assert collect_sorted(written_df, "doc_id", "text") == collect_sorted(
        input_df, "doc_id", "text"
    )
    assert len(set(collect_sorted(written_df.filter("doc_id = 4"), "shard"))) == 1
    assert {shard_dir.name[6:] for shard_dir in tmp_path.glob("shards/shard=*")} == {
        "3",
        "5",
        "8",
    }
    assert_extra_columns_preserved(written_df, "slot")
