"""Tests for the fact table load, rollback, compaction and summary jobs."""

from __future__ import annotations

import math
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketbars.analytics import audits
from marketbars.errors import ConstraintError, DataError, MissingRunError
from marketbars.jobs import drill
from marketbars.jobs.compaction import compact_table
from marketbars.jobs.load import (
    LoadReport,
    IncrementalStrategy,
    append_batches,
    load_run,
    load_pending_runs,
)
from marketbars.jobs.monthly_summary import MONTHLY_SUMMARY, refresh_monthly_summary
from marketbars.jobs.rollback import REMOVED_FACTS, roll_back
from marketbars.jobs.setup import create_star_schema, import_star
from marketbars.operators.facts import high_water_mark
from marketbars.schemas import PENDING_FACTS, REJECTED_FACTS, STAGED_BARS
from marketbars.sources.warehouse import Warehouse
from tests.support import (
    date_id,
    day,
    make_df,
    make_price_history,
    make_star,
    parse_timestamp,
    collect_sorted,
    make_staged_bar,
    work_done,
)

FRIDAY = "2026-05-22"
MONDAY = "2026-05-25"
TUESDAY = "2026-05-26"


def stage(warehouse: Warehouse, *bars: dict) -> None:
    warehouse.processed.write(make_df(warehouse.spark, STAGED_BARS, bars))


def loaded(warehouse: Warehouse, *columns: str) -> list[tuple]:
    """Return the symbol, date and requested columns of facts written by a load job."""
    star = warehouse.star()
    loaded_df = star.with_company(star.dated_facts(), "symbol").filter(
        "loaded_at IS NOT NULL"
    )
    return collect_sorted(loaded_df, "symbol", "CAST(date AS string)", *columns)


def assert_no_integrity_violations(warehouse: Warehouse) -> None:
    assert (
        collect_sorted(
            audits.count_constraint_violations(warehouse.star()).filter(
                "violations > 0"
            )
        )
        == []
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (IncrementalStrategy.AFTER_MARK, [("AAA", MONDAY)]),
        (
            IncrementalStrategy.MISSING_KEYS,
            [("AAA", MONDAY), ("BBB", FRIDAY), ("CCC", "2025-02-03")],
        ),
    ],
)
def test_incremental_load_is_idempotent_and_preserves_existing_facts(
    stocked, rule, expected
):
    valid_keys = [
        ("AAA", FRIDAY),
        ("AAA", MONDAY),
        ("BBB", FRIDAY),
        ("CCC", "2025-02-03"),
    ]
    unmatched_keys = [("aaa", TUESDAY), ("AAA", "2062-01-02")]
    stage(
        stocked, *(make_staged_bar(MONDAY, *key) for key in valid_keys + unmatched_keys)
    )
    before = collect_sorted(stocked.facts.read())

    report = load_run(stocked, day(MONDAY), rule)
    assert report == LoadReport(day(MONDAY), day(FRIDAY), 2, len(expected), day(MONDAY))
    assert load_run(stocked, day(MONDAY), rule).loaded == 0
    assert loaded(stocked) == expected
    assert collect_sorted(stocked.facts.read().filter("loaded_at IS NULL")) == before
    assert_no_integrity_violations(stocked)


def test_load_rounds_prices_as_decimals_and_does_not_recompute_measures(stocked):
    values = {"close_price": 1.005, "high_price": math.nan, "price_change": 0.12}
    stage(stocked, make_staged_bar(MONDAY, "AAA", MONDAY, **values))
    load_run(stocked, day(MONDAY))
    assert loaded(stocked, *values) == [
        ("AAA", MONDAY, Decimal("1.01"), None, Decimal("0.12"))
    ]


@pytest.mark.parametrize(
    "spoiler",
    [
        make_staged_bar(MONDAY, "BBB", MONDAY, low_price=-99_999_999.995),
        make_staged_bar(MONDAY, "AAA", MONDAY),
    ],
)
def test_invalid_bar_fails_entire_run_without_blocking_next_run(stocked, spoiler):
    stage(
        stocked,
        make_staged_bar(MONDAY, "AAA", MONDAY),
        spoiler,
        make_staged_bar(TUESDAY, "CCC", MONDAY),
    )
    with pytest.raises(ConstraintError):
        load_run(stocked, day(MONDAY))
    assert [report.run_date for report in load_pending_runs(stocked)] == [day(TUESDAY)]
    assert loaded(stocked) == [("CCC", MONDAY)]


@pytest.mark.parametrize(
    ("rule", "added"),
    [(IncrementalStrategy.AFTER_MARK, []), (IncrementalStrategy.MISSING_KEYS, [1])],
)
def test_late_arriving_run_is_backfilled_only_by_missing_keys_strategy(
    stocked, rule, added
):
    stage(stocked, make_staged_bar(TUESDAY, "AAA", TUESDAY))
    load_pending_runs(stocked, rule)
    stage(stocked, make_staged_bar(MONDAY, "BBB", MONDAY))
    assert [report.loaded for report in load_pending_runs(stocked, rule)] == added
    assert load_pending_runs(stocked, rule) == []


def test_load_raises_if_run_was_not_transformed(warehouse):
    with pytest.raises(MissingRunError):
        load_run(warehouse, day(MONDAY))


@pytest.mark.parametrize("is_created", [False, True])
def test_load_raises_if_dimensions_are_missing(warehouse, is_created):
    if is_created:
        create_star_schema(warehouse)
    stage(warehouse, make_staged_bar(MONDAY, "AAA", MONDAY))
    with pytest.raises(DataError, match="no star schema"):
        load_run(warehouse, day(MONDAY))


def test_interrupted_write_is_not_visible_and_does_not_advance_watermark(
    spark, stocked
):
    keys = [
        (symbol, date) for symbol in ("AAA", "BBB", "CCC") for date in (MONDAY, TUESDAY)
    ]
    stage(stocked, *(make_staged_bar(date, symbol, date) for symbol, date in keys))
    drill.simulate_interrupted_load(stocked)
    orphan_files = Path(stocked.facts.folder.path).glob("write=*-append-*/*/*.parquet")
    assert 0 < sum(pq.read_metadata(path).num_rows for path in orphan_files) < 3
    assert loaded(stocked) == []

    restarted = Warehouse(spark, stocked.root)
    assert [report.loaded for report in load_pending_runs(restarted)] == [3, 3]
    assert loaded(restarted) == keys
    assert load_pending_runs(restarted) == []


def test_any_constraint_violation_rejects_entire_batch(spark, stocked):
    company_id = stocked.companies.read().filter("symbol = 'AAA'").first().company_id
    incoming = [
        (1, MONDAY, {}),
        (2, TUESDAY, {}),
        (2, FRIDAY, {}),
        (3, "2026-05-27", {"company_id": None}),
        (4, "2026-05-27", {"date_id": 7}),
        (5, "2026-05-28", {"close_price": math.inf}),
        (6, "2026-05-28", {}),
    ]
    rows = [
        {
            "pending_id": i,
            "batch_id": batch,
            "date_id": date_id(day(date)),
            "company_id": company_id,
        }
        | overrides
        for i, (batch, date, overrides) in enumerate(incoming)
    ]
    append_batches(stocked, make_df(spark, PENDING_FACTS, rows))
    assert collect_sorted(
        stocked.table(REJECTED_FACTS).read(), "batch_id", "violation"
    ) == [
        (2, "repeated_key"),
        (3, "null"),
        (4, "unknown_id"),
        (5, "out_of_range"),
        (5, "repeated_key"),
        (6, "repeated_key"),
    ]
    append_batches(stocked, make_df(spark, PENDING_FACTS, rows))
    assert loaded(stocked, "source") == [("AAA", MONDAY, "1")]


def test_rollback_empties_month_partition_and_allows_reload(spark, warehouse):
    bars = make_price_history([10, 11, 12, 13], day("2026-03-30"))
    load_times = [
        "2026-04-01 18:00",
        "2026-04-01 17:59:59.999999",
        None,
        "2026-04-02 18:00",
    ]
    for bar, load_time in zip(bars.values(), load_times):
        bar["loaded_at"] = load_time and parse_timestamp(load_time)
    import_star(warehouse, make_star(spark, {"AAA": bars}))
    refresh_monthly_summary(warehouse)
    before = collect_sorted(warehouse.facts.read().drop("trade_month"))

    for _ in range(2):
        assert roll_back(warehouse, parse_timestamp("2026-04-01 18:00")) == day(
            "2026-03-31"
        )
        assert collect_sorted(warehouse.facts.read().drop("trade_month")) == [before[1]]
        assert collect_sorted(warehouse.table(REMOVED_FACTS).read()) == [
            before[0],
            *before[2:],
        ]
    assert collect_sorted(high_water_mark(warehouse.star())) == [(day("2026-03-31"),)]
    refresh_monthly_summary(warehouse)
    assert collect_sorted(warehouse.table(MONTHLY_SUMMARY).read(), "month", "bars") == [
        (3, 1)
    ]
    stage(warehouse, make_staged_bar(MONDAY, "AAA", "2026-04-01"))
    assert load_run(warehouse, day(MONDAY)).loaded == 1


def test_load_shuffles_bars_once(stocked):
    dates = make_price_history([1] * 100, day(MONDAY))
    stage(stocked, *(make_staged_bar("2026-12-01", "AAA", str(date)) for date in dates))
    with work_done(stocked.spark) as metrics:
        assert load_run(stocked, day("2026-12-01")).loaded == 100
    assert 100 <= metrics["shuffled"] < 120


def test_compaction_rewrites_fragmented_partitions_and_preserves_facts(stocked):
    stage(
        stocked,
        make_staged_bar(MONDAY, "AAA", MONDAY),
        make_staged_bar(TUESDAY, "AAA", "2025-02-03"),
    )
    load_pending_runs(stocked, IncrementalStrategy.MISSING_KEYS)
    before = collect_sorted(stocked.facts.read())
    watermarks = stocked.facts.marks(stocked.dates.read())

    assert compact_table(stocked.facts) == {day("2026-05-01")}
    assert collect_sorted(stocked.facts.read()) == before
    assert stocked.facts.marks(stocked.dates.read()) == watermarks
    assert len(stocked.facts.parts()) == len(stocked.facts.obsolete_folders()) == 2
    assert not compact_table(stocked.facts)
