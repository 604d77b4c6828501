"""Tests for corpus plans on sample, edge-case and empty tables: schemas and parity with SQL."""

from __future__ import annotations

import pytest

from marketbars.llm import plans, plans_sql, tables
from tests.llm.support import assert_equals_sql


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.deduplicated_lines, plans_sql.DEDUPLICATED_LINES),
        (plans.top_inner_products, plans_sql.TOP_INNER_PRODUCTS),
        (plans.benchmark_overlaps, plans_sql.BENCHMARK_OVERLAPS),
    ],
    ids=["lines", "search", "overlaps"],
)
def test_plan_matches_reference_sql(spark, corpus_dir, plan, sql):
    assert_equals_sql(plan(spark, corpus_dir), corpus_dir, sql)


def test_conversations_round_trip(spark, corpus_dir):
    digests_df = plans.conversation_digests(
        tables.read(spark, corpus_dir, "conversations")
    )
    assert_equals_sql(digests_df, corpus_dir, plans_sql.CONVERSATION_DIGESTS)


@pytest.mark.parametrize("folder", ["odd_corpus_dir", "empty_corpus_dir"])
@pytest.mark.parametrize(
    ("plan", "source", "columns"),
    [
        (
            plans.near_duplicate_groups,
            "documents",
            "fingerprint:string,component_id:bigint",
        ),
        (plans.page_main_texts, "pages", "url:string,text:string,n_chars:bigint"),
        (
            plans.document_shards,
            "documents",
            "shard:int,n_bytes:bigint,text_crc32:bigint",
        ),
        (
            plans.document_languages,
            "documents",
            "held_out:boolean,lang_pred:string,score:double",
        ),
        (
            plans.document_token_counts,
            "documents",
            "n_bytes:bigint,n_tokens:bigint,over_limit:",
        ),
    ],
    ids=["groups", "pages", "shards", "languages", "tokens"],
)
def test_plan_has_one_row_per_input_row(spark, request, folder, plan, source, columns):
    data_dir = request.getfixturevalue(folder)
    result = plan(spark, data_dir)
    input_df = tables.read(spark, data_dir, source)
    assert result.schema.simpleString().startswith(
        f"struct<{input_df.columns[0]}:bigint,{columns}"
    )
    assert sorted(str(row[0]) for row in result.collect()) == sorted(
        str(row[0]) for row in input_df.collect()
    )
