"""Streaming health monitoring for the price response feed.

Each response is counted exactly once, however late or often it arrives, so no watermark could
safely evict its ID. IDs are therefore stored in the `fetch_log` table rather than a state store.
Duplicates share the same fetch time, so a batch is deduplicated only against its own day partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.concurrency import run_concurrently
from marketbars.operators.keys import absent_from
from marketbars.operators.responses import with_status
from marketbars.operators.rows import distinct_dates
from marketbars.schemas import TableSpec
from marketbars.sources.scratch import cached, materialized
from marketbars.sources.table import Table
from marketbars.sources.warehouse import Warehouse
from marketbars.streaming.runner import start

_STATUSES = ("accepted", "no_series", "invalid_json")
_COUNT_COLUMNS = ("responses", *_STATUSES)
_HEALTH_WINDOW = "15 minutes"
_SESSION_GAP = "5 minutes"

FETCH_LOG = TableSpec(
    "fetch_log",
    {
        "response_id": "bigint",
        "symbol": "string",
        "fetched_at": "timestamp_ntz",
        "status": "string",
    },
    bookkeeping={"day": "date"},
    partition="day",
)
FETCH_HEALTH = TableSpec(
    "fetch_health",
    {"window_start": "timestamp_ntz", **dict.fromkeys(_COUNT_COLUMNS, "bigint")},
    bookkeeping={"day": "date"},
    partition="day",
)
RETRY_SESSIONS = TableSpec(
    "retry_sessions",
    {
        "symbol": "string",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "attempts": "bigint",
        "accepted": "bigint",
        "ended_ok": "boolean",
    },
    bookkeeping={"last_id": "bigint", "last_day": "date"},
    partition="last_day",
)


def update_fetch_health(
    table: Table, new: DataFrame, days: set[dt.date], label: str
) -> None:
    """Add new responses for the given days to the status counts per 15-minute window."""
    increments_df = new.select(
        F.window("fetched_at", _HEALTH_WINDOW)["start"].alias("window_start"),
        F.lit(1).alias("responses"),
        *(F.expr(f"int(status = '{status}') AS {status}") for status in _STATUSES),
        "day",
    )
    by_window = increments_df.unionByName(table.read(days)).groupBy(
        "day", "window_start"
    )
    table.rewrite(
        by_window.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)), label
    )


def update_retry_sessions(
    table: Table, new: DataFrame, days: set[dt.date], label: str
) -> None:
    """Merge new responses for the given days into each symbol's retry sessions.

    A gap of more than five minutes ends a session, and a late response may merge two sessions. To
    limit skew, attempts are pre-aggregated into five-minute tumbling windows, so even a hot symbol
    sends at most 288 rows per day to its task. Only existing sessions near a symbol's new attempts
    are recomputed, and only the partitions for the days on which they end are rewritten.
    """
    attempts_df = new.selectExpr(
        "symbol",
        "fetched_at AS first_at",
        "fetched_at AS last_at",
        "1L AS attempts",
        "bigint(status = 'accepted') AS accepted",
        "status = 'accepted' AS ended_ok",
        "response_id AS last_id",
    )
    windowed_df = _aggregate_sessions(
        attempts_df.withColumn("burst", F.window("first_at", _SESSION_GAP))
    )
    recent_df = table.read(
        [day for day in table.partitions() if (min(days) - day).days <= 1]
    )
    candidates_df = recent_df.filter(
        f"first_at < TIMESTAMP_NTZ '{max(days)}' + INTERVAL 2 DAYS"
    )
    with materialized(_filter_nearby_sessions(candidates_df, new)) as affected_df:
        affected_days = days.union(distinct_dates(affected_df, "last_day"))
        unchanged_df = absent_from(
            table.read(affected_days), affected_df, ["symbol", "first_at"]
        )
        table.rewrite(
            unchanged_df.unionByName(
                _merge_sessions(windowed_df.unionByName(affected_df))
            ),
            label,
            affected_days,
        )


class Monitor(NamedTuple):
    """A table derived from `fetch_log` and the function that updates it for each micro-batch."""

    spec: TableSpec
    update: Callable[[Table, DataFrame, set[dt.date], str], None]


HEALTH_MONITOR = Monitor(FETCH_HEALTH, update_fetch_health)
SESSION_MONITOR = Monitor(RETRY_SESSIONS, update_retry_sessions)


def watch_feed(
    warehouse: Warehouse,
    responses: DataFrame,
    every: str | None = None,
    monitors: Collection[Monitor] = (HEALTH_MONITOR, SESSION_MONITOR),
) -> StreamingQuery:
    """Start a stream that logs each response once with its status and updates the monitor tables.

    Each table tracks its committed batches, so a replay only performs the missing writes.
    """
    fetch_log = warehouse.table(FETCH_LOG)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if not fetch_log.has_write(label):
            _log_new_responses(fetch_log, batch_df, label)
        batch_parts = [part for part in fetch_log.parts() if part.write.label == label]
        new_df = fetch_log.read_parts(batch_parts)
        days = {part.partition for part in batch_parts}

        def update_monitor(monitor: Monitor) -> None:
            table = warehouse.table(monitor.spec)
            if days and not table.has_write(label):
                monitor.update(table, new_df, days, label)

        run_concurrently(
            warehouse.spark, *(partial(update_monitor, monitor) for monitor in monitors)
        )

    return start(warehouse, FETCH_LOG.name, responses, process_batch, every)


def _log_new_responses(fetch_log: Table, responses: DataFrame, label: str) -> None:
    status_df = with_status(responses).selectExpr(
        *FETCH_LOG.columns, "date(fetched_at) AS day"
    )
    with cached(status_df.distinct()) as incoming_df:
        existing_df = fetch_log.read(distinct_dates(incoming_df, "day"))
        new_df = absent_from(incoming_df, existing_df, ["response_id"])
        fetch_log.append(new_df.hint("rebalance", "day"), label)


def _filter_nearby_sessions(sessions: DataFrame, new: DataFrame) -> DataFrame:
    """Return sessions within the session gap of the time range of their symbol's new attempts."""
    gap = F.expr(f"INTERVAL {_SESSION_GAP}")
    time_ranges_df = new.groupBy("symbol").agg(
        (F.min("fetched_at") - gap).alias("since"),
        (F.max("fetched_at") + gap).alias("until"),
    )
    nearby_df = sessions.join(time_ranges_df, "symbol").filter(
        "last_at >= since AND first_at <= until"
    )
    return nearby_df.drop("since", "until")


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each symbol's sessions that overlap or are separated by at most the session gap."""
    symbol_window = Window.partitionBy("symbol").orderBy("first_at", "last_id")
    max_previous_end = F.max("last_at").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.col("first_at") > max_previous_end + F.expr(
        f"INTERVAL {_SESSION_GAP}"
    )
    flagged_df = sessions.withColumn("opens", is_session_start)
    return _aggregate_sessions(
        flagged_df.withColumn("burst", F.count_if("opens").over(symbol_window))
    )


def _aggregate_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Aggregate partial sessions into one row per `symbol` and `burst`."""
    return (
        partial_sessions.groupBy("symbol", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.sum("attempts").alias("attempts"),
            F.sum("accepted").alias("accepted"),
            F.expr("max(struct(last_at, last_id, ended_ok)) AS ending"),
        )
        .selectExpr(
            "symbol",
            "first_at",
            "attempts",
            "accepted",
            "ending.*",
            "CAST(ending.last_at AS date) AS last_day",
        )
    )
