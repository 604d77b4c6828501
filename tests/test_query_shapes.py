"""Query plan and shuffle tests with auto-broadcast disabled to simulate large tables."""

from __future__ import annotations

import contextlib
import io
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from marketbars.analytics import audits, dashboard, reports, trends
from marketbars.jobs import publish
from marketbars.models import sectors
from marketbars.operators import balance, bars, facts, keys
from marketbars.schemas import RAW_BARS, RAW_FILES, STAGED_BARS, SYMBOL_SELECTIONS
from marketbars.session import settings
from marketbars.sources.inputs import read_input, read_star
from tests.support import (
    day,
    make_df,
    make_raw_entry,
    collect_sorted,
    make_staged_bar,
    work_done,
)


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, conf):
        yield


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_fact_scan(df: DataFrame) -> str:
    (scan,) = (
        line for line in get_query_plan(df).splitlines() if "fact_stock_prices" in line
    )
    return scan


@pytest.mark.parametrize(
    "view",
    [
        trends.daily_returns,
        trends.moving_averages,
        trends.rolling_volatility,
        trends.period_bars,
        trends.max_drawdown,
        trends.yearly_breakouts,
        trends.volume_spikes,
        trends.longest_streaks,
        trends.split_adjusted_closes,
        trends.exponential_trend,
        trends.relative_strength,
    ],
)
def test_trend_view_shuffles_facts_and_companies_once_each(stocked, view):
    plan = get_query_plan(view(stocked.star()))
    assert (
        re.findall(r"\bExchange (\w+\W\w+)", plan)
        == ["hashpartitioning(company_id"] * 2
    )
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


def test_report_prunes_partitions_and_columns_and_pushes_down_date_filter(stocked):
    scan = get_fact_scan(reports.best_performers(stocked.star(), day("2026-05-15")))
    assert re.search(r"PartitionFilters: \[.*trade_month#\d+ >= 2026-05-01", scan)
    assert re.search(r"PushedFilters: \[.*In\(date_id", scan)
    assert scan.endswith(
        "struct<date_id:bigint,company_id:bigint,price_change:decimal(10,2)>"
    )


def test_symbol_filter_is_pushed_down_to_fact_scan(stocked):
    scan = get_fact_scan(dashboard.price_history(stocked.star(), ["AAA", "BBB"]))
    assert re.search(r"PushedFilters: \[.*In\(company_id", scan)


def test_load_skips_files_in_unaffected_partitions(spark, stocked):
    late_bar_df = make_df(
        spark, STAGED_BARS, [make_staged_bar("2026-05-25", "AAA", "2025-02-03")]
    )
    assert (
        stocked.facts.read_around(late_bar_df, stocked.dates.read()).inputFiles() == []
    )


def test_existing_dates_are_aggregated_into_bitmaps_before_single_shuffle(
    spark, stocked
):
    staged_df = make_df(
        spark, STAGED_BARS, [make_staged_bar("2026-05-25", "AAA", "2026-05-22")]
    )
    dates_df, companies_df = stocked.dimensions()
    keyed_df = facts.look_up_keys(staged_df, dates_df, companies_df)
    existing_df = stocked.facts.read_around(staged_df, dates_df)
    plan = get_query_plan(keys.filter_new_bars(keyed_df, existing_df, "company_id"))
    assert plan.count("Exchange hashpartitioning(company_id") == 2
    assert re.search(r"Exchange hashpartitioning\(company_id.*\n.*partial_bit_or", plan)


def test_documents_in_single_row_group_are_parsed_once_in_parallel(
    spark, large_sample_dir
):
    validated_df = bars.validate_documents(
        read_input(spark, large_sample_dir, RAW_FILES)
    )
    num_partitions = validated_df.selectExpr("spark_partition_id()").distinct().count()
    assert num_partitions >= min(4, spark.sparkContext.defaultParallelism)
    valid_df = validated_df.filter("reason IS NULL")
    assert get_query_plan(valid_df).count("from_json") == get_query_plan(
        validated_df
    ).count("from_json")


def test_clean_bars_deduplicates_within_partitions_before_shuffle(spark):
    fetches = [make_raw_entry(n, "A", "2026-06-03", "2026-06-02") for n in range(1000)]
    entries_df = make_df(spark, RAW_BARS, fetches).coalesce(4)
    clean_df = bars.clean_bars(bars.validate_entries(entries_df), "entry_id")
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        get_query_plan(clean_df),
    )
    with work_done(spark) as metrics:
        assert collect_sorted(clean_df, "entry_id", "close_price") == [(0, 11)]
    assert metrics["shuffles"] == 1 and metrics["shuffled"] <= 4


def test_revised_bars_shuffles_unskewed_fetches_once(spark):
    fetches = [
        make_raw_entry(
            n,
            f"S{n // 40}",
            "2026-06-03",
            "2026-06-02",
            close_text=str(1 + n % 40 // 20),
        )
        for n in range(4000)
    ]
    with work_done(spark) as metrics:
        revised_df = audits.revised_bars(make_df(spark, RAW_BARS, fetches))
        assert collect_sorted(revised_df, "fetches", "revisions") == [(40, 1)] * 100
    repartitioned_rows = len(fetches) * (
        "RoundRobinPartitioning" in get_query_plan(revised_df)
    )
    assert metrics["shuffled"] - repartitioned_rows < 1.1 * len(fetches)


@pytest.mark.parametrize("different", [1, 1000])
def test_revised_bars_range_partitions_hot_key_even_if_rows_are_duplicates(
    spark, different
):
    hot_key_rows = [("busy", n % different) for n in range(1000)]
    fetches = [
        make_raw_entry(n, symbol, "2026-06-03", "2026-06-02", close_text=str(1 + n % 2))
        for symbol, n in [
            *hot_key_rows,
            *((f"S{n // 2}", n) for n in range(1000, 5000)),
        ]
    ]
    revised_df = audits.revised_bars(make_df(spark, RAW_BARS, fetches))
    assert "rangepartitioning(symbol" in get_query_plan(revised_df)
    expected = [(2, 1)] * 2000 + [(1000, 999)] * (different > 1)
    assert collect_sorted(revised_df, "fetches", "revisions") == expected


def test_hot_symbol_history_is_exploded_across_partitions_after_shuffle(spark, stocked):
    selections_df = spark.range(1000).selectExpr(
        "id AS selection_id", "array('AAA') AS symbols"
    )
    histories_df = dashboard.selection_histories(stocked.star(), selections_df)
    with work_done(spark) as metrics:
        partition_sizes = Counter(
            pid for (pid,) in histories_df.selectExpr("spark_partition_id()").collect()
        )
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) < 600
    assert metrics["shuffles"] <= 4 and metrics["shuffled"] < 50


def test_selection_histories_match_with_and_without_broadcast(spark, awkward_dir):
    star = read_star(spark, awkward_dir)
    selections_df = read_input(spark, awkward_dir, SYMBOL_SELECTIONS)
    shuffled_df = dashboard.selection_histories(star, selections_df, broadcast_bytes=0)
    assert get_query_plan(shuffled_df).count("BroadcastExchange") == 1
    assert (
        shuffled_df.collect()
        == dashboard.selection_histories(star, selections_df).collect()
        != []
    )


def test_selection_order_is_preserved_for_ids_beyond_double_precision(spark, stocked):
    ids = range(2**62 - 4000, 2**62 + 400, 100)
    ids_df = spark.range(ids.start, ids.stop, ids.step)
    selections_df = ids_df.selectExpr("id AS selection_id", "array('BBB') AS symbols")
    histories = dashboard.selection_histories(stocked.star(), selections_df).collect()
    assert [row.selection_id for row in histories] == sorted([*ids, *ids])


def test_published_reports_share_one_full_fact_scan(spark, warehouse, sample_dir):
    star = read_star(spark, sample_dir)
    with work_done(spark) as metrics:
        publish.publish_reports(warehouse, star, day("2026-05-15"))
    # The top-N scan cannot skip any rows when a file has only one row group.
    date_rows_read = 2 * star.dates.count()
    assert metrics["read"] - date_rows_read < 3 * star.facts.count()


def test_suggest_sectors_uses_skew_join_for_word_in_every_description(spark):
    body_expr = """to_json(struct(concat('S', id) AS Symbol, concat('sector', id % 3) AS Sector,
                             concat('the word', id % 500) AS Description)) AS body"""
    time_exprs = ("current_date() AS run_date", "localtimestamp() AS fetched_at")
    responses_df = spark.range(20_000).selectExpr(
        "id AS response_id", "'' AS symbol", *time_exprs, body_expr
    )
    skew_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_conf):
        suggestions_df = sectors.suggest_sectors(responses_df)
        assert len(suggestions_df.collect()) == 20_000
    assert (
        len(
            re.findall(
                r"SortMergeJoin\(skew=true\) \[word", get_query_plan(suggestions_df)
            )
        )
        == 2
    )


def test_join_aggregate_splits_skewed_partition(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "xxhash64(id)", "if(id % 9 > 0, 0, id) AS key"
    )
    joined_df = balance.join_aggregate(df, df.groupBy("key").count(), ["key"], "left")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_query_plan(joined_df)


def test_duplicate_key_check_uses_skew_join_for_hot_key(spark, sample_dir):
    pending_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "xxhash64(id) AS pending_id",
        "id DIV 100 AS batch_id",
        "-greatest(id, 19999) AS date_id",
        "-greatest(id, 19999) AS company_id",
    )
    violations_df = facts.all_violations(pending_df, read_star(spark, sample_dir))
    duplicates_df = violations_df.filter("violation = 'repeated_key'")
    assert len(duplicates_df.collect()) == 20_000
    assert re.search(
        r"SortMergeJoin\(skew=true\).*LeftSemi", get_query_plan(duplicates_df)
    )
