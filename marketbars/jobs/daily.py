"""Daily ETL job: extract, transform and load one run, and log the outcome of each stage."""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.concurrency import submit
from marketbars.errors import DataError
from marketbars.jobs.extract import land_responses
from marketbars.jobs.load import IncrementalStrategy, load_run
from marketbars.jobs.transform import transform_runs
from marketbars.operators.rows import distinct_dates, literal_rows
from marketbars.schemas import TableSpec
from marketbars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGE_LOG = TableSpec(
    "stage_log",
    {
        "run_date": "date",
        "stage": "string",
        "status": "string",
        "attempts": "int",
        "row_count": "bigint",
    },
    bookkeeping={"error": "string", "seconds": "double", "logged_at": "timestamp_ntz"},
)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of retries for a failed stage, and the delay before each retry."""

    count: int = 2
    pause: dt.timedelta = dt.timedelta(minutes=5)


@dataclass(frozen=True)
class StageOutcome:
    """Result of a stage. `status` is `ok`, `failed`, or `skipped` if an upstream stage failed.

    `seconds` is the duration of the last attempt.
    """

    stage: str
    status: str
    attempts: int = 0
    row_count: int | None = None
    error: Exception | None = None
    seconds: float | None = None


def run_day(
    warehouse: Warehouse,
    responses: DataFrame,
    run_date: dt.date,
    rule: IncrementalStrategy = IncrementalStrategy.AFTER_MARK,
    retries: RetryPolicy = RetryPolicy(),
    before_load: Callable[[], object] | None = None,
) -> list[StageOutcome]:
    """Process one run from responses to facts, stopping at the first stage to exhaust its retries.

    Each stage reads the persisted output of the previous one, so only the failed stage is retried,
    and rerunning a completed run loads nothing new. Data errors are returned in the outcomes; any
    other error is raised after it is recorded in `stage_log`. The `before_load` hook may block to
    enforce load order across runs.
    """
    outcomes: list[StageOutcome] = []

    def run_stage(name: str, stage_fn: Callable[[], int]) -> None:
        if all(outcome.status == "ok" for outcome in outcomes):
            outcomes.append(_run_with_retries(name, stage_fn, retries))
        else:
            outcomes.append(StageOutcome(name, "skipped"))

    run_stage(
        "extract", lambda: land_responses(warehouse, responses, run_date)[run_date]
    )
    run_stage("transform", lambda: transform_runs(warehouse, [run_date])[0].clean_rows)
    if before_load:
        before_load()
    run_stage("load", lambda: load_run(warehouse, run_date, rule).loaded)

    _log_stage_outcomes(warehouse, run_date, outcomes)
    for outcome in outcomes:
        if outcome.error and not isinstance(outcome.error, DataError):
            raise outcome.error
    return outcomes


def run_backlog(
    warehouse: Warehouse,
    responses: DataFrame,
    rule: IncrementalStrategy = IncrementalStrategy.AFTER_MARK,
    retries: RetryPolicy = RetryPolicy(),
    max_concurrent_runs: int = 4,
    before_loads: Callable[[], object] | None = None,
) -> dict[dt.date, list[StageOutcome]]:
    """Call `run_day` for every run in `responses`. A data error in one run does not stop the rest.

    Runs are extracted and transformed concurrently. Each load depends on the facts already stored,
    so it waits for the previous run to finish; the first load waits for `before_loads`.
    """
    futures: dict[dt.date, Future] = {}
    await_previous = before_loads
    with ThreadPoolExecutor(max_concurrent_runs) as pool:
        for run_date in distinct_dates(responses, "run_date"):
            job = partial(
                run_day, warehouse, responses, run_date, rule, retries, await_previous
            )
            futures[run_date] = submit(warehouse.spark, pool, job)
            await_previous = futures[run_date].result
    return {run_date: future.result() for run_date, future in futures.items()}


def _run_with_retries(
    stage: str, stage_fn: Callable[[], int], retries: RetryPolicy
) -> StageOutcome:
    attempts = 1
    while True:
        start_time = time.monotonic()
        try:
            row_count = stage_fn()
            return StageOutcome(
                stage, "ok", attempts, row_count, None, time.monotonic() - start_time
            )
        except Exception as error:
            log.warning("%s failed on attempt %d: %s", stage, attempts, error)
            if attempts > retries.count:
                elapsed_seconds = time.monotonic() - start_time
                return StageOutcome(
                    stage, "failed", attempts, None, error, elapsed_seconds
                )
        time.sleep(retries.pause.total_seconds())
        attempts += 1


def _log_stage_outcomes(
    warehouse: Warehouse, run_date: dt.date, outcomes: list[StageOutcome]
) -> None:
    def to_row(outcome: StageOutcome) -> tuple:
        details = (
            outcome.status,
            outcome.attempts,
            outcome.row_count,
            _format_error(outcome.error),
            outcome.seconds,
        )
        return (run_date, outcome.stage, *details)

    columns = {
        name: dtype
        for name, dtype in STAGE_LOG.stored_columns.items()
        if name != "logged_at"
    }
    entries = literal_rows(warehouse.spark, map(to_row, outcomes), columns)
    timestamped = entries.withColumn("logged_at", F.localtimestamp())
    warehouse.table(STAGE_LOG).append(timestamped, f"run-{run_date}")


def _format_error(error: Exception | None) -> str | None:
    return None if error is None else f"{type(error).__name__}: {error}"
