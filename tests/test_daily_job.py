"""Tests for extract, transform and the daily ETL job. Invalid response bodies are synthetic."""

from __future__ import annotations

import datetime as dt

import pytest

from marketbars.errors import MissingRunError
from marketbars.jobs import daily
from marketbars.jobs.extract import land_responses, pack_files, verify_packed
from marketbars.jobs.transform import TransformReport, transform_runs
from marketbars.schemas import (
    PRICE_RESPONSES,
    RAW_FILES,
    REJECTED_ENTRIES,
    REJECTED_RESPONSES,
)
from marketbars.sources.json_files import JsonFileSource
from tests.support import (
    day,
    make_price_document,
    make_price_entry,
    make_df,
    raw_file,
    make_response,
    collect_sorted,
    work_done,
)

MONDAY = day("2026-05-25")
TUESDAY = day("2026-05-26")
IMMEDIATE_RETRIES = daily.RetryPolicy(count=2, pause=dt.timedelta(0))


def make_document_with_close(close: str, date: dt.date = MONDAY) -> str:
    return make_price_document((str(date), make_price_entry(close_text=close)))


def make_price_responses_df(
    spark, *responses: tuple[str, str | None], run_date: dt.date = MONDAY
):
    rows = [
        make_response(i, symbol, f"{run_date} 18:{i:02d}", body)
        for i, (symbol, body) in enumerate(responses)
    ]
    return make_df(spark, PRICE_RESPONSES, rows)


def summary(outcomes: list[daily.StageOutcome]) -> list[tuple]:
    return [
        (outcome.status, outcome.attempts, outcome.row_count) for outcome in outcomes
    ]


def test_rerun_overwrites_only_successfully_fetched_symbols(spark, warehouse):
    old = make_document_with_close("1")
    new = make_document_with_close("2")
    initial_df = make_price_responses_df(spark, ("A", old), ("B", old), ("C", old))
    assert land_responses(warehouse, initial_df) == {MONDAY: 3}
    rerun_df = make_price_responses_df(
        spark, ("A", new), ("A", None), ("B", '{"Note": "slow down"}')
    )
    assert land_responses(warehouse, rerun_df) == {MONDAY: 1}
    assert collect_sorted(warehouse.raw.read(), "symbol", "body") == [
        ("A", new),
        ("B", old),
        ("C", old),
    ]
    assert collect_sorted(
        warehouse.table(REJECTED_RESPONSES).read(), "symbol", "status", "top_keys"
    ) == [
        ("A", "invalid_json", None),
        ("B", "no_series", ["Note"]),
    ]


def test_rerun_preserves_rejected_responses_without_duplicates(spark, warehouse):
    responses_df = make_price_responses_df(
        spark, ("A", None), ("B", "{}"), ("B", make_document_with_close("1"))
    )
    for symbols, expected_count in ((["A"], 0), (["B"], 1), (["A", "B"], 1)):
        batch_df = responses_df.filter(responses_df.symbol.isin(symbols))
        assert land_responses(warehouse, batch_df) == {MONDAY: expected_count}
    assert collect_sorted(warehouse.table(REJECTED_RESPONSES).read(), "symbol") == [
        ("A",),
        ("B",),
    ]


def test_extract_and_transform_count_rows_without_extra_shuffle(spark, warehouse):
    with work_done(spark) as extract_metrics:
        land_responses(
            warehouse,
            make_price_responses_df(spark, ("A", make_document_with_close("1"))),
            MONDAY,
        )
    with work_done(spark) as transform_metrics:
        assert transform_runs(warehouse, [MONDAY]) == [TransformReport(MONDAY, 1, 1, 1)]
    assert extract_metrics["shuffles"] == transform_metrics["shuffles"] == 1


def test_verification_fails_on_unread_files(spark, warehouse, tmp_path):
    (tmp_path / str(MONDAY)).mkdir()
    for name, body in {
        "A.json": "{}",
        "_B.json": "{}",
        ".INX.json": "{}",
        "E.json": "",
    }.items():
        (tmp_path / str(MONDAY) / name).write_text(body)
    source = JsonFileSource(spark, str(tmp_path), MONDAY)
    pack_files(warehouse, source.seen_by_spark())
    with pytest.raises(OSError, match="3 files"):
        verify_packed(warehouse, source.seen_by_spark(), source)
    pack_files(warehouse, files_df := source.read())
    verify_packed(warehouse, files_df, source)
    assert collect_sorted(warehouse.raw.read(), "symbol") == [
        (".INX",),
        ("A",),
        ("E",),
        ("_B",),
    ]


def test_packing_is_idempotent_and_modified_file_fails_verification(spark, warehouse):
    rows = [raw_file(f"raw/{MONDAY}/A.json", "{\r\n}"), raw_file("stray.json", "")]
    files_df = make_df(spark, RAW_FILES, rows)
    assert (
        pack_files(warehouse, files_df) == pack_files(warehouse, files_df) == [MONDAY]
    )
    verify_packed(warehouse, files_df)
    assert collect_sorted(warehouse.raw.read(), *RAW_FILES.columns) == collect_sorted(
        files_df
    )
    with pytest.raises(OSError, match="1 files"):
        verify_packed(warehouse, files_df.replace("{\r\n}", "{\n}"))


def test_transform_reports_rejects_and_overwrites_only_requested_run(spark, warehouse):
    bodies = {
        f"raw/{MONDAY}/A.json": make_price_document(
            (str(MONDAY), make_price_entry()), ("2026-05-24", make_price_entry())
        ),
        f"raw/{MONDAY}/retry/A.json": make_document_with_close("99"),
        f"raw/{MONDAY}/B.json": make_document_with_close("n/a"),
        f"raw/{MONDAY}/C.json": "<html>",
        f"raw/{MONDAY}/D.json": "{}",
        f"raw/{TUESDAY}/A.json": make_document_with_close("12", TUESDAY),
    }
    pack_files(
        warehouse, make_df(spark, RAW_FILES, map(raw_file, bodies, bodies.values()))
    )
    transform_runs(warehouse, [MONDAY, TUESDAY])
    assert transform_runs(warehouse, [MONDAY]) == [TransformReport(MONDAY, 5, 3, 1)]
    closes = collect_sorted(warehouse.processed.read(), "run_date", "close_price")
    assert closes == [(MONDAY, 11), (TUESDAY, 12)]
    reasons = collect_sorted(warehouse.table(REJECTED_ENTRIES).read(), "reason")
    assert reasons == [("invalid_json",), ("malformed",), ("no_series",), ("weekend",)]
    with pytest.raises(MissingRunError):
        transform_runs(warehouse, [day("2026-05-27")])


def test_daily_run_is_idempotent(spark, stocked):
    responses_df = make_price_responses_df(
        spark,
        ("AAA", make_document_with_close("13")),
        ("UNKNOWN", make_document_with_close("5")),
    )
    first_run, second_run = (
        daily.run_day(stocked, responses_df, MONDAY, retries=IMMEDIATE_RETRIES)
        for _ in range(2)
    )
    assert summary(first_run) == [("ok", 1, 2), ("ok", 1, 2), ("ok", 1, 1)]
    assert summary(second_run) == [("ok", 1, 2), ("ok", 1, 2), ("ok", 1, 0)]
    assert stocked.facts.read().count() == 6


def test_invalid_data_fails_its_run_without_blocking_later_runs(spark, stocked):
    wednesday = day("2026-05-27")
    responses_df = (
        make_price_responses_df(spark, ("AAA", None))
        .union(
            make_price_responses_df(
                spark,
                ("AAA", make_document_with_close("inf", TUESDAY)),
                run_date=TUESDAY,
            )
        )
        .union(
            make_price_responses_df(
                spark,
                ("AAA", make_document_with_close("13", TUESDAY)),
                run_date=wednesday,
            )
        )
    )
    outcomes_by_date = daily.run_backlog(
        stocked, responses_df, retries=IMMEDIATE_RETRIES
    )
    assert {
        run_date: summary(outcomes) for run_date, outcomes in outcomes_by_date.items()
    } == {
        MONDAY: [("ok", 1, 0), ("failed", 3, None), ("skipped", 0, None)],
        TUESDAY: [("ok", 1, 1), ("ok", 1, 1), ("failed", 3, None)],
        wednesday: [("ok", 1, 1), ("ok", 1, 1), ("ok", 1, 1)],
    }


def test_retries_only_failed_stage(spark, stocked, monkeypatch):
    failures = [OSError("storage is away")]

    def flaky_transform(*args):
        if failures:
            raise failures.pop()
        return transform_runs(*args)

    monkeypatch.setattr(daily, "transform_runs", flaky_transform)
    responses_df = make_price_responses_df(
        spark, ("AAA", make_document_with_close("13"))
    )
    outcomes = daily.run_day(stocked, responses_df, MONDAY, retries=IMMEDIATE_RETRIES)
    assert summary(outcomes) == [("ok", 1, 1), ("ok", 2, 1), ("ok", 1, 1)]
    assert len(stocked.raw.table.writes()) == 1


def test_persistent_outage_is_logged_and_raised_and_blocks_later_loads(
    spark, stocked, monkeypatch
):
    attempted_dates = []

    def failing_load(warehouse, run_date, rule):
        attempted_dates.append(run_date)
        raise OSError("storage is away")

    monkeypatch.setattr(daily, "load_run", failing_load)
    response = ("AAA", make_document_with_close("13"))
    responses_df = make_price_responses_df(spark, response).union(
        make_price_responses_df(spark, response, run_date=TUESDAY)
    )
    with pytest.raises(OSError, match="away"):
        daily.run_backlog(stocked, responses_df, retries=IMMEDIATE_RETRIES)
    assert attempted_dates == [MONDAY] * 3
    failed_df = stocked.table(daily.STAGE_LOG).read().filter("status = 'failed'")
    assert collect_sorted(failed_df, "stage", "error") == [
        ("load", "OSError: storage is away")
    ]
