"""Tests for the corpus pipeline stages on synthetic data: known bad rows, edge cases, empty input."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketbars.llm import plans, tables
from marketbars.llm.vocabulary import tokenizer_path
from marketbars.sources.scratch import materialize
from tests.llm.support import (
    assert_extra_columns_preserved,
    random_text,
    table,
    with_extra_columns,
)
from tests.support import collect_sorted

EXTRA_COLUMNS = (
    "key",
    "others",
    "found",
    "score",
    "n_lines",
    "n_dropped",
    "fingerprint",
    "ids",
)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    benchmark_item = random_text(1, 20)
    footer = random_text(2, 8)
    clean_texts = {
        n: random_text(n, 80, "etaoinshrdlu" if n % 2 else "bcfgkmpvwxyz")
        for n in range(10, 40)
    }
    clean_texts[41] = random_text(41, 30_000)
    texts = {
        n: f"{text}\n{footer}" if n < 25 else text for n, text in clean_texts.items()
    }
    texts |= {
        1: None,
        2: "12345 !!!",
        3: footer,
        51: clean_texts[11].upper(),
        53: clean_texts[41] + " more",
    }
    texts |= {55: f"{random_text(55, 50)} {benchmark_item}."}
    rows = [(n, text, "ab"[n % 2], "web", len(text or "")) for n, text in texts.items()]
    table(spark, "benchmark", [("1", benchmark_item)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs_df = table(spark, "documents", [*rows, rows[5]])
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            collect_sorted(
                docs_df.select("doc_id").exceptAll(filtered_df.select("doc_id"))
            )
        )
        docs_df = filtered_df
    assert dropped_ids == [[(1,), (2,)], [(3,)], [(15,), (51,), (53,)], [(55,)]]
    assert collect_sorted(docs_df, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in clean_texts.items()
    ]

    token_ids_by_doc = defaultdict(list)
    packed_df = corpus_pipeline.pack(spark, docs_df, str(tmp_path))
    for doc_id, _, chunk in collect_sorted(packed_df, "doc_id", "start", "ids"):
        token_ids_by_doc[doc_id] += np.frombuffer(chunk, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path(plans.PACKING_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == clean_texts


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, odd_corpus_dir, name
):
    input_df = with_extra_columns(
        tables.read(spark, odd_corpus_dir, "documents"), *EXTRA_COLUMNS
    )
    filtered_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, input_df, odd_corpus_dir)
    )
    assert filtered_df.dtypes == input_df.dtypes
    assert filtered_df.filter("text IS NULL").count() == (name != "language_id")
    assert_extra_columns_preserved(filtered_df, *EXTRA_COLUMNS)


def test_all_stages_tolerate_invalid_utf8(spark, odd_corpus_dir):
    rows = [
        (1, random_text(21, 40), "a", None, None),
        (2, random_text(22, 40, "bcfgkm"), "b", None, None),
    ]
    # Deliberately corrupted: an invalid UTF-8 byte and a truncated multi-byte sequence.
    corrupted = F.expr("concat(text, CAST(X'20FF20C3' AS string))")
    docs_df = table(spark, "documents", rows).withColumn("text", corrupted)
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, odd_corpus_dir))
    assert collect_sorted(docs_df, "doc_id") == [(1,), (2,)]


def test_pipeline_packs_each_retained_document_once(spark, corpus_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    totals = collect_sorted(packed_df.groupBy("doc_id", "doc_tokens").sum("length"))
    n_rows = tables.read(spark, corpus_dir, "documents").count()
    assert all(doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in totals)
    assert (
        n_rows / 3 <= len({doc_id for doc_id, _, _ in totals}) == len(totals) <= n_rows
    )
