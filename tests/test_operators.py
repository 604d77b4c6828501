"""Compare the generic operators with plain Python reference results on data with skewed keys."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from marketbars.operators import balance, changes, graph, keys, rows
from marketbars.session import settings
from tests.support import collect_sorted

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("value_type", ["int", "string"])
def test_first_and_last_per_key_return_entire_rows_including_nulls(spark, value_type):
    data = [("a", 1, None), ("a", 2, 5), ("a", 1, None), (None, 3, 7), (None, 4, None)]
    df = spark.createDataFrame(data, "key string, at int, value int")
    df = df.withColumn("value", F.col("value").cast(value_type))
    columns = ("key", "at", "int(value)")
    first_df = rows.first_per_key(df, ["key"], ["at"])
    last_df = rows.last_per_key(df, ["key"], ["at"])
    assert collect_sorted(first_df, *columns) == [(None, 3, 7), ("a", 1, None)]
    assert collect_sorted(last_df, *columns) == [(None, 4, None), ("a", 2, 5)]


@pytest.mark.parametrize("few_repeats", [False, True])
def test_first_per_key_result_is_independent_of_few_duplicates_hint(spark, few_repeats):
    data = [
        ("a", None, 4),
        ("a", 2, 5),
        ("a", 1, None),
        (None, 3, 7),
        (None, 4, 8),
        ("", None, 9),
    ]
    df = spark.createDataFrame(data * 2, "key string, at int, value int")
    first_df = rows.first_per_key(
        df.select("value", "key", "at"), ["key"], ["at"], few_repeats
    )
    assert first_df.dtypes == [("key", "string"), ("value", "int"), ("at", "int")]
    assert collect_sorted(first_df) == [(None, 7, 3), ("", None, None), ("a", None, 1)]
    assert rows.first_per_key(df.limit(0), ["key"], ["at"], few_repeats).isEmpty()


def test_assigned_ids_are_unique_and_independent_of_partitioning(spark):
    def collect_ids(num_partitions: int) -> dict[int, int]:
        df = spark.range(0, 20_000, 1, num_partitions)
        ids_df = keys.assign_ids(df, "new_id", ["id"], F.lit(2**40))
        return dict(ids_df.filter("NOT repeats_key").select("id", "new_id").collect())

    assigned_ids = collect_ids(1)
    assert assigned_ids == collect_ids(7)
    assert (
        len(set(assigned_ids.values())) == 20_000 and min(assigned_ids.values()) > 2**40
    )


def test_filter_new_bars_excludes_only_existing_company_date_keys(spark):
    # The dates span the Unix epoch to cover both negative and positive day numbers.
    days = [dt.date(1970, 1, 1) + dt.timedelta(offset) for offset in range(-130, 130)]
    incoming = [
        (str(company_id), company_id, date)
        for company_id in (1, 2**40, None)
        for date in days
    ]
    existing = random.Random(3).sample(incoming[: 2 * len(days)], 300)
    schema = "symbol string, company_id bigint, sale_date date"
    incoming_df, existing_df = (
        spark.createDataFrame(data, schema) for data in (incoming, existing)
    )
    new_df = keys.filter_new_bars(incoming_df, existing_df, "company_id")
    assert collect_sorted(new_df) == [bar for bar in incoming if bar not in existing]


@pytest.mark.parametrize(("junk", "known"), [(0, 0), (0, 3), (60_000, 3)])
def test_filter_to_batch_dates_handles_any_number_of_invalid_ids(spark, junk, known):
    batch_df = spark.range(-1 - junk, known).selectExpr("nullif(id, -1) AS date_id")
    assert (
        keys.filter_to_batch_dates(spark.range(9000).toDF("date_id"), batch_df).count()
        == known
    )


@pytest.mark.parametrize(
    ("rows_in_scan", "is_dealt_out"), [(100_000, True), (10**9, False)]
)
def test_only_small_scans_are_repartitioned_and_rows_are_preserved(
    spark, rows_in_scan, is_dealt_out
):
    df = spark.range(0, rows_in_scan, 1, 1).filter("id < 100")
    repartitioned_df = balance.repartition_if_small(df)
    by_key_df = balance.partition_by(df, "id")
    assert (repartitioned_df is not df) == is_dealt_out
    assert (
        collect_sorted(repartitioned_df)
        == collect_sorted(by_key_df)
        == list(zip(range(100)))
    )


def test_salting_splits_large_groups_without_dropping_rows(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 1000, -1, id DIV 5) AS team")
    salted_df = balance.salt_large_groups(df, ["team"], "id", 100)
    sizes = [
        size
        for (size,) in salted_df.groupBy("team", "block")
        .count()
        .select("count")
        .collect()
    ]
    assert sum(sizes) == 3000 and max(sizes) < 150


@pytest.mark.parametrize("chance_of_change", [0, 0.01, 0.9])
def test_changes_are_detected_across_partition_boundaries(spark, chance_of_change):
    rng, observations, value = random.Random(1), [], 0
    for ts in range(900):
        value = rng.choice([0, 1, None]) if rng.random() < chance_of_change else value
        observations.append(("busy" if ts % 3 else f"key{ts % 50}", ts, value))
    df = spark.createDataFrame(observations * 2, "key string, seen int, reading int")

    expected_versions, expected_counts = [], []
    for key, history in itertools.groupby(sorted(observations), lambda row: row[0]):
        history = list(history)
        starts = [
            next(run) for _, run in itertools.groupby(history, lambda row: row[2])
        ]
        ends = [ts for _, ts, _ in starts[1:]]
        for version, (start, end) in enumerate(zip(starts, [*ends, None]), start=1):
            expected_versions.append((key, version, start[2], start[1], end))
        expected_counts.append(
            (key, len(history), len(ends), history[-1][2], max(ends, default=None))
        )

    with settings(spark, NO_COALESCE_CONF):
        assert (
            collect_sorted(
                changes.build_version_history(df, ["key"], ["seen"], ["reading"])
            )
            == expected_versions
        )
        counts_df = changes.count_changes(df, ["key"], ["seen"], ["reading"])
        columns = ("key", "observations", "changes", "last.reading", "last_changed_at")
        assert collect_sorted(counts_df, *columns) == expected_counts


@pytest.mark.parametrize("busy", ["false", "true", "key IS NULL"])
def test_hot_and_regular_keys_handle_nulls_nan_and_duplicates_identically(spark, busy):
    nan = float("nan")
    observations = [
        *((None, None, 1.0), (None, 1, None), (None, 2, None), (None, 3, 2.0)),
        *(("same", 1, nan), ("same", 2, nan), ("same", 3, 0.0), ("same", 4, -0.0)),
        *(("tied", 1, 1.0), ("tied", 2, 2.0), ("tied", 2, 3.0), ("tied", 3, 4.0)),
        ("", None, None),
    ]
    df = spark.createDataFrame(observations * 2, "key string, seen int, reading double")
    counts_df = changes.count_changes(df, ["key"], ["seen"], ["reading"], F.expr(busy))
    columns = ("key", "observations", "changes", "last.reading", "last_changed_at")
    assert collect_sorted(counts_df, *columns) == [
        (None, 4, 2, 2.0, 3),
        ("", 1, 0, None, None),
        ("same", 4, 1, 0.0, 3),
        ("tied", 4, 3, 4.0, 3),
    ]


@pytest.mark.parametrize(("size", "null_keys"), [(0, 0), (5000, 0), (5000, 1000)])
def test_is_hot_key_flags_only_keys_that_cause_partition_skew(spark, size, null_keys):
    df = spark.range(size).selectExpr(f"if(id < {null_keys}, NULL, id) AS key")
    hot_rows = collect_sorted(df.filter(balance.is_hot_key(df, ["key"])))
    assert hot_rows.count((None,)) == null_keys and len(hot_rows) <= 1.01 * null_keys


def test_resolve_chains_finds_terminal_nodes_and_returns_null_for_cycles(spark):
    chain = [(node, node + 1) for node in range(70)]
    cycles = [(100, 101), (101, 102), (102, 100), (99, 100), (200, 201), (201, 200)]
    resolved_df = graph.resolve_chains(
        spark.createDataFrame(chain + cycles, "node int, next int")
    )
    unresolved = sorted((node, None, None) for node, _ in cycles)
    assert (
        collect_sorted(resolved_df)
        == [(node, 70, 70 - node) for node, _ in chain] + unresolved
    )


def test_connected_components_on_long_path_hub_and_random_edges(spark):
    rng = random.Random(2)
    path = rng.sample(range(200), 200)
    edges = [*itertools.pairwise(path), *((399, leaf) for leaf in range(300, 400))]
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(170)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    components_df = graph.connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    expected = [
        (node, min(group)) for node, group in components.items() if node != min(group)
    ]
    assert collect_sorted(components_df) == sorted(expected)
