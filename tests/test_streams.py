"""Tests for streaming jobs on late, duplicate and replayed input. Malformed bodies are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from marketbars.functions.calendar import Period
from marketbars.jobs.setup import import_star
from marketbars.schemas import PRICE_RESPONSES, RAW_BARS, RAW_FILES, TableSpec
from marketbars.sources.warehouse import Warehouse
from marketbars.streaming import feed_health, ingest, quotes
from marketbars.streaming.runner import read_inbox
from tests.support import (
    make_arrow_table,
    day,
    make_price_document,
    make_price_entry,
    make_df,
    make_price_history,
    make_star,
    parse_timestamp,
    make_raw_entry,
    raw_file,
    make_response,
    collect_sorted,
    work_done,
)

VALID_DOCUMENT = make_price_document()


@pytest.fixture(params=["once", "replayed"])
def deliver(request, tmp_path, monkeypatch):
    """Return a function that writes rows to the inbox and runs a streaming job to completion.

    In `replayed` mode, the job first crashes after writing the batch but before committing
    its checkpoint, so the restart replays the batch.
    """
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_job(job, warehouse: Warehouse, spec: TableSpec, *rows: dict) -> None:
        pq.write_table(
            make_arrow_table(spec, rows),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
        stream_df = read_inbox(warehouse.spark, str(inbox), spec)
        if request.param == "replayed":
            with monkeypatch.context() as patch:
                patch.setattr(DataStreamWriter, "foreachBatch", _crash_after_batch)
                with pytest.raises(StreamingQueryException, match="power cut"):
                    job(warehouse, stream_df).awaitTermination()
        job(warehouse, stream_df).awaitTermination()

    return run_job


def _crash_after_batch(writer, store, for_each_batch=DataStreamWriter.foreachBatch):
    def write_then_fail(batch_df, batch_id):
        store(batch_df, batch_id)
        raise OSError("power cut")

    return for_each_batch(writer, write_then_fail)


def test_ingest_deduplicates_bars_accepts_late_data_and_quarantines_invalid_entries(
    stocked, deliver
):
    monday, backfill_date = "2026-05-25", "2025-02-03"
    deliver(
        ingest.ingest_files,
        stocked,
        RAW_FILES,
        raw_file(
            "raw/a/AAA.json",
            make_price_document(
                (monday, make_price_entry()), ("2026-05-22", make_price_entry())
            ),
        ),
        raw_file(
            "raw/a/BBB.json",
            make_price_document((monday, make_price_entry(high_text="1e9"))),
        ),
        raw_file("raw/a/ZZZ.json", make_price_document((monday, make_price_entry()))),
    )
    deliver(
        ingest.ingest_files,
        stocked,
        RAW_FILES,
        raw_file(
            "raw/b/AAA.json",
            make_price_document(
                (monday, make_price_entry()), (backfill_date, make_price_entry())
            ),
        ),
        raw_file("raw/b/BBB.json", make_price_document((monday, make_price_entry()))),
        raw_file("raw/b/CCC.json", "<html>"),
    )
    sources = collect_sorted(
        stocked.facts.read().filter("loaded_at IS NOT NULL"), "source"
    )
    assert sources == [("raw/a/AAA.json",), ("raw/b/AAA.json",), ("raw/b/BBB.json",)]
    reasons = collect_sorted(stocked.table(ingest.QUARANTINED_ENTRIES).read(), "reason")
    assert reasons == [("invalid_json",), ("out_of_range",), ("unknown_symbol",)]


def _load_file(warehouse: Warehouse, label: str, symbol: str, *dates: str) -> None:
    file = raw_file(
        f"raw/{label}/{symbol}.json",
        make_price_document(*((date, make_price_entry()) for date in dates)),
    )
    ingest.load_files(warehouse, make_df(warehouse.spark, RAW_FILES, [file]), label)


def test_subsequent_batch_does_not_rescan_stored_history(spark, warehouse):
    bars_by_symbol = dict.fromkeys(
        (f"S{n}" for n in range(200)), make_price_history([10] * 250)
    )
    import_star(warehouse, make_star(spark, bars_by_symbol))
    stored_dates = [str(date) for date in bars_by_symbol["S0"]]
    _load_file(warehouse, "a", "S1", *stored_dates, "2026-06-01")
    with work_done(spark) as metrics:
        _load_file(warehouse, "b", "S1", *stored_dates, "2026-06-01", "2026-06-02")
    assert metrics["read"] < 0.15 * len(bars_by_symbol) * len(stored_dates)
    inserted_df = warehouse.facts.read().filter("source IS NOT NULL")
    assert collect_sorted(inserted_df, "source") == [
        ("raw/a/S1.json",),
        ("raw/b/S1.json",),
    ]


@pytest.mark.parametrize("removal", ["source IS NOT NULL", "true"])
@pytest.mark.parametrize("period", [Period.DAY, Period.MONTH])
def test_fact_deleted_between_batches_is_reloaded(spark, tmp_path, period, removal):
    warehouse = Warehouse(spark, str(tmp_path), period)
    import_star(
        warehouse, make_star(spark, {"A": make_price_history([10], day("2026-06-01"))})
    )
    _load_file(Warehouse(spark, warehouse.root), "a", "A", "2026-06-02")
    _load_file(warehouse, "b", "A", "2026-06-01", "2026-06-02")
    warehouse.facts.replace(
        warehouse.facts.read().filter(f"NOT ({removal})"), "removal"
    )
    _load_file(warehouse, "c", "A", "2026-06-01", "2026-06-02")
    _load_file(warehouse, "d", "A", "2026-06-01", "2026-06-02", "2026-06-03")
    first_day_label = "c" if removal == "true" else None
    stored_df = warehouse.facts.read().join(warehouse.dates.read(), "date_id")
    sources = collect_sorted(stored_df, "day(date)", "split_part(source, '/', 2)")
    assert sources == [(1, first_day_label), (2, "c"), (3, "d")]
    assert len(set(collect_sorted(stored_df, "price_id"))) == 3


def test_empty_batches_and_null_or_duplicate_files_do_not_duplicate_facts(
    spark, stocked
):
    body = make_price_document(
        ("2026-05-22", make_price_entry()),
        ("2026-05-25", make_price_entry()),
        ("2031-01-06", make_price_entry()),
    )
    valid_file = raw_file("raw/a/AAA.json", body)
    edge_cases = [
        valid_file,
        valid_file,
        {**valid_file, "path": None},
        {**valid_file, "path": "raw/a/BBB.json", "body": None},
    ]
    for label, files in {"none": [], "odd": edge_cases, "again": edge_cases}.items():
        ingest.load_files(stocked, make_df(spark, RAW_FILES, files), label)
    assert collect_sorted(stocked.facts.read(), "source") == [(None,)] * 5 + [
        ("raw/a/AAA.json",)
    ]
    reasons = set(
        collect_sorted(stocked.table(ingest.QUARANTINED_ENTRIES).read(), "reason")
    )
    assert reasons == {("invalid_json",), ("unknown_date",), ("unknown_symbol",)}


def test_emits_only_first_valid_bar_per_day(warehouse, deliver):
    def make_entry(entry_id: int, date: str, close: str) -> dict:
        return make_raw_entry(entry_id, "A", "2026-06-03", date, close_text=close)

    job_args = (quotes.keep_first_bars, warehouse, RAW_BARS)
    deliver(
        *job_args, make_entry(1, "2026-06-02", "11"), make_entry(2, "2020-01-02", "n/a")
    )
    deliver(
        *job_args, make_entry(3, "2026-06-02", "12"), make_entry(4, "2020-01-02", "13")
    )
    assert collect_sorted(warehouse.table(quotes.FIRST_BARS).read(), "entry_id") == [
        (1,),
        (4,),
    ]


def test_latest_quotes_apply_revisions_and_ignore_stale_or_future_entries(
    warehouse, deliver
):
    def make_entry(entry_id: int, time: str, date: str, close: str) -> dict:
        return make_raw_entry(
            entry_id, "A", f"2026-06-03 {time}", date, close_text=close
        )

    job_args = (quotes.keep_quotes, warehouse, RAW_BARS)
    deliver(
        *job_args,
        make_entry(1, "18:00", "2026-06-03", "30"),
        make_entry(2, "18:00", "2026-06-02", "20"),
    )
    deliver(
        *job_args,
        make_entry(3, "19:00", "2026-06-02", "21"),
        make_entry(4, "17:00", "2026-06-03", "29"),
        make_entry(5, "19:00", "2026-06-04", "99"),
    )
    latest_quotes = collect_sorted(
        quotes.get_latest_quotes(warehouse),
        "sale_date",
        "close_price",
        "previous_close",
    )
    assert latest_quotes == [(day("2026-06-03"), 30, 21)]


def test_response_is_counted_once_in_its_event_time_window(warehouse, deliver):
    first_response = make_response(1, "A", "2026-06-03 18:15", VALID_DOCUMENT)
    job_args = (feed_health.watch_feed, warehouse, PRICE_RESPONSES)
    deliver(*job_args, first_response, make_response(2, "B", "2026-06-03 18:30", "{}"))
    deliver(
        *job_args,
        first_response,
        make_response(3, "C", "2026-06-03 18:29:59.999999", None),
        make_response(4, "C", "2025-01-01 00:01", "[]"),
    )
    health_df = warehouse.table(feed_health.FETCH_HEALTH).read()
    assert collect_sorted(health_df, *feed_health.FETCH_HEALTH.columns) == [
        (parse_timestamp("2025-01-01 00:00"), 1, 0, 0, 1),
        (parse_timestamp("2026-06-03 18:15"), 2, 1, 0, 1),
        (parse_timestamp("2026-06-03 18:30"), 1, 0, 1, 0),
    ]


def test_restart_completes_batch_that_was_logged_but_not_aggregated(
    spark, warehouse, tmp_path
):
    def fail(*args) -> None:
        raise OSError("power cut")

    rows = [make_response(1, "A", "2026-06-03 18:15", VALID_DOCUMENT)]
    pq.write_table(
        make_arrow_table(PRICE_RESPONSES, rows), tmp_path / "responses.parquet"
    )
    stream_df = read_inbox(spark, f"{tmp_path}/*.parquet", PRICE_RESPONSES)
    monitors_with_failure = [
        feed_health.SESSION_MONITOR,
        feed_health.HEALTH_MONITOR._replace(update=fail),
    ]
    with pytest.raises(StreamingQueryException, match="power cut"):
        feed_health.watch_feed(
            warehouse, stream_df, monitors=monitors_with_failure
        ).awaitTermination()
    feed_health.watch_feed(warehouse, stream_df).awaitTermination()
    assert collect_sorted(
        warehouse.table(feed_health.FETCH_HEALTH).read(), "responses"
    ) == [(1,)]
    assert collect_sorted(
        warehouse.table(feed_health.RETRY_SESSIONS).read(), "attempts"
    ) == [(1,)]


def test_late_response_merges_sessions_across_midnight(warehouse, deliver):
    first_response = make_response(1, "A", "2026-06-03 23:56", None)
    job_args = (feed_health.watch_feed, warehouse, PRICE_RESPONSES)
    deliver(
        *job_args,
        first_response,
        make_response(2, "A", "2026-06-04 00:06", VALID_DOCUMENT),
    )
    deliver(
        *job_args,
        first_response,
        make_response(3, "A", "2026-06-04 00:01", None),
        make_response(4, "A", "2026-06-04 00:11:00.000001", None),
    )
    sessions_df = warehouse.table(feed_health.RETRY_SESSIONS).read()
    assert collect_sorted(
        sessions_df, "first_at", "attempts", "accepted", "ended_ok"
    ) == [
        (parse_timestamp("2026-06-03 23:56"), 3, 1, True),
        (parse_timestamp("2026-06-04 00:11:00.000001"), 1, 0, False),
    ]


def test_checkpoint_loss_does_not_drop_or_duplicate_responses(warehouse, deliver):
    job_args = (feed_health.watch_feed, warehouse, PRICE_RESPONSES)
    deliver(*job_args, make_response(1, "A", "2026-06-03 18:15", VALID_DOCUMENT))
    Path(warehouse.root, "_streams").rename(Path(warehouse.root, "_lost"))
    deliver(*job_args, make_response(2, "A", "2026-06-03 18:16", VALID_DOCUMENT))
    assert collect_sorted(
        warehouse.table(feed_health.FETCH_LOG).read(), "response_id"
    ) == [(1,), (2,)]
    assert collect_sorted(
        warehouse.table(feed_health.FETCH_HEALTH).read(), "responses"
    ) == [(2,)]
    assert collect_sorted(
        warehouse.table(feed_health.RETRY_SESSIONS).read(), "attempts"
    ) == [(2,)]


@pytest.mark.parametrize("deliver", ["once"], indirect=True)
@pytest.mark.parametrize(
    ("job", "written"), [(quotes.keep_first_bars, 1), (quotes.keep_quotes, 2)]
)
def test_single_symbol_batch_shuffles_and_writes_only_that_symbol(
    warehouse, deliver, job, written
):
    initial_entries = (
        make_raw_entry(n, f"S{n}", "2026-06-03", "2026-06-02") for n in range(2000)
    )
    deliver(job, warehouse, RAW_BARS, *initial_entries)
    late_entries = [
        make_raw_entry(2000 + n, "S7", "2026-06-03", f"2026-06-0{n}") for n in (2, 3)
    ]
    with work_done(warehouse.spark) as metrics:
        deliver(job, warehouse, RAW_BARS, *late_entries)
    assert metrics["wrote"] == written and metrics["shuffled"] < 40


@pytest.mark.parametrize("deliver", ["once"], indirect=True)
def test_compaction_removes_stale_quotes(warehouse, deliver):
    def start_job(warehouse: Warehouse, entries_df):
        return quotes.keep_quotes(warehouse, entries_df, most_writes=2)

    for n in (1, 2, 3):
        deliver(
            start_job,
            warehouse,
            RAW_BARS,
            make_raw_entry(n, "A", "2026-06-03", f"2026-06-0{n}"),
        )
        assert collect_sorted(
            quotes.get_latest_quotes(warehouse), "day(sale_date)"
        ) == [(n,)]
    assert warehouse.table(quotes.RECENT_QUOTES).read().count() == 2


@pytest.mark.parametrize("deliver", ["once"], indirect=True)
def test_late_response_rewrites_only_affected_session_partition(warehouse, deliver):
    def start_job(warehouse: Warehouse, responses_df):
        return feed_health.watch_feed(
            warehouse, responses_df, monitors=[feed_health.SESSION_MONITOR]
        )

    initial_responses = (
        make_response(n, f"S{n // 5}", f"2026-06-0{1 + n % 5} 18:00", None)
        for n in range(2000)
    )
    deliver(start_job, warehouse, PRICE_RESPONSES, *initial_responses)
    with work_done(warehouse.spark) as metrics:
        deliver(
            start_job,
            warehouse,
            PRICE_RESPONSES,
            make_response(2000, "S7", "2026-06-02 18:05", VALID_DOCUMENT),
        )
    assert metrics["wrote"] < 410 and metrics["shuffled"] < 40
    sessions_df = warehouse.table(feed_health.RETRY_SESSIONS).read()
    assert collect_sorted(sessions_df.groupBy("attempts", "ended_ok").count()) == [
        (1, 0, 1999),
        (2, 1, 1),
    ]
