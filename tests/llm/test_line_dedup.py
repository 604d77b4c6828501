"""Tests for line deduplication against reference counts, and for the sorted-run lifecycle."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from marketbars.errors import DataError
from marketbars.llm import line_dedup
from marketbars.llm.line_dedup import LineIndex, SortedRun, hash_lines
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents_df,
    get_executed_plan,
    with_extra_columns,
)
from tests.support import collect_sorted


def make_hashed_batch(spark, *texts):
    return hash_lines(make_documents_df(spark, enumerate(texts)))


def hashes(*lines):
    return sorted((hashlib.md5(line.encode()).digest(),) for line in lines)


def test_drops_common_lines_after_normalization(spark):
    rows = [
        (1, "Menu\nÉté\nown\nown\nown\n\n \t"),
        (2, " MENU\r\nété\n\n menu"),
        (2, "menu\v\nÉTé\nmenu\n"),
        (None, "twice\nÉté"),
        (None, "twice\nÉté"),
        (5, None),
        (6, ""),
        (7, "menu"),
    ]
    input_df = with_extra_columns(
        make_documents_df(spark, rows), "key", "lines", "dropped", "n_lines", "position"
    )
    deduped_df = line_dedup.drop_common_lines(input_df, min_documents=3)
    assert collect_sorted(deduped_df, "doc_id", "text", "n_lines", "n_dropped") == [
        (None, "twice", 2, 1),
        (None, "twice", 2, 1),
        (1, "own\nown\nown\n\n \t", 7, 2),
        (2, "", 4, 3),
        (2, "été\n\n menu", 4, 1),
        (5, None, 1, 0),
        (6, "", 1, 0),
        (7, "", 1, 1),
    ]
    assert_extra_columns_preserved(deduped_df, "key", "lines", "dropped", "position")
    assert not any(
        name in get_executed_plan(deduped_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_handles_very_long_document(spark):
    long_text = "\n".join(f"own {n}\nshared" for n in range(50_000))
    input_df = make_documents_df(spark, [(1, long_text), (2, "shared")])
    deduped_df = line_dedup.drop_common_lines(input_df, min_documents=2, batches=1)
    assert collect_sorted(deduped_df, "n_dropped", "text") == [
        (1, ""),
        (50_000, long_text.replace("\nshared", "")),
    ]


def test_index_compacts_runs_by_level_and_counts_across_batches(spark, tmp_path):
    rng = random.Random(0)
    doc_counts = Counter()
    levels = []
    for batch_id in range(5):
        texts = ["\n".join(str(rng.randrange(60)) for _ in range(8)) for _ in range(5)]
        doc_counts.update(line for text in texts for line in set(text.split("\n")))
        index = LineIndex(
            spark, str(tmp_path), min_documents=4, fanout=2, buckets=2 + batch_id
        )
        index.add(batch_id, make_hashed_batch(spark, *texts))
        levels.append([run.level for run in index.runs()])
        assert collect_sorted(index.common_lines()) == hashes(
            *(k for k, n in doc_counts.items() if n >= 4)
        )
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert index.runs() == [
        SortedRun(2, 0, 3, 2, serial=6),
        SortedRun(0, 4, 4, 2, serial=7),
    ]
    assert "Exchange" not in get_executed_plan(index.common_lines())


def test_add_is_idempotent_and_skips_known_common_lines(spark, tmp_path):
    tables_before = spark.catalog.listTables()
    with LineIndex(spark, str(tmp_path), min_documents=2, buckets=2) as initial_index:
        assert initial_index.common_lines().isEmpty()
        initial_index.add(0, make_hashed_batch(spark, "common\nrare", "common"))
    assert spark.catalog.listTables() == tables_before

    index = LineIndex(spark, str(tmp_path), min_documents=2)
    partial_run_dir = (
        tmp_path / "from-2-documents" / SortedRun(0, 1, 1, 2, serial=1).name
    )
    partial_run_dir.mkdir()
    (partial_run_dir / "part-0_00000.parquet").write_text(
        "what a stopped write leaves; made up"
    )
    for _ in range(2):
        index.add(1, make_hashed_batch(spark, "common\nnew"))
    latest_run_dir = partial_run_dir.with_name(index.runs()[-1].name)
    assert collect_sorted(
        spark.read.parquet(str(latest_run_dir)), "line_hash"
    ) == hashes("new")
    assert collect_sorted(index.common_lines()) == hashes("common")
    with pytest.raises(DataError, match="batch 2"):
        index.add(3, make_hashed_batch(spark, "new"))
