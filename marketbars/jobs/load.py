"""Load stage: append new bars to the fact table, atomically per run or batch."""

from __future__ import annotations

import datetime as dt
import enum
import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marketbars.concurrency import run_concurrently
from marketbars.errors import ConstraintError
from marketbars.operators import facts
from marketbars.operators.balance import join_aggregate
from marketbars.operators.keys import assign_ids, filter_new_bars
from marketbars.operators.star import broadcast_days
from marketbars.schemas import REJECTED_FACTS
from marketbars.sources.scratch import materialized
from marketbars.sources.warehouse import Warehouse
from marketbars.sources.zones import get_latest_writes

log = logging.getLogger(__name__)


class IncrementalStrategy(enum.StrEnum):
    """Strategy for selecting a run's new bars. Neither strategy updates existing facts."""

    AFTER_MARK = "after-mark"
    """Load bars after the watermark (latest stored trading day). Cheap, but skips late arrivals."""

    MISSING_KEYS = "missing-keys"
    """Load bars whose (date, company) key is not yet stored, including late arrivals."""


@dataclass(frozen=True)
class LoadReport:
    """Load result. `mark` is the watermark before the run; `dropped` bars matched no date or company."""

    run_date: dt.date
    mark: dt.date | None
    dropped: int
    loaded: int
    loaded_up_to: dt.date | None

    def __str__(self) -> str:
        summary = (
            f"{self.loaded} facts up to {self.loaded_up_to}"
            if self.loaded
            else "nothing new"
        )
        return (
            f"load {self.run_date}: the mark was {self.mark or 'unset'}, {summary},"
            f" {self.dropped} bars dropped for an unknown symbol or date"
        )


def load_run(
    warehouse: Warehouse,
    run_date: dt.date,
    rule: IncrementalStrategy = IncrementalStrategy.AFTER_MARK,
) -> LoadReport:
    """Append the new bars from one processed run. A run with no new bars succeeds.

    Raises:
        MissingRunError: The run is not in the processed zone.
        ConstraintError: A new bar has a duplicate key or a value too large to store.
    """
    writes = get_latest_writes(warehouse.processed)
    bars = warehouse.processed.read([run_date])
    return load_bars(warehouse, bars, run_date, rule, writes[run_date].number)


def load_bars(
    warehouse: Warehouse,
    bars: DataFrame,
    run_date: dt.date,
    rule: IncrementalStrategy,
    version: int = 0,
) -> LoadReport:
    """Like `load_run`, but for clean bars from any source. `version` identifies the run's delivery.

    Candidate bars are shuffled only once, both to assign ids and to colocate duplicate keys.
    """
    dates, companies = warehouse.dimensions()
    keyed_bars = facts.look_up_keys(bars, dates, companies)
    if rule == IncrementalStrategy.AFTER_MARK:
        watermarks = warehouse.facts.marks(dates)
        candidates = keyed_bars.filter(facts.is_after(watermarks.last_date))
    else:
        watermarks, existing_facts = run_concurrently(
            warehouse.spark,
            lambda: warehouse.facts.marks(dates),
            lambda: warehouse.facts.read_around(bars, dates),
        )
        candidates = filter_new_bars(keyed_bars, existing_facts, "company_id")

    observation = Observation()
    with_ids = assign_ids(
        candidates, "price_id", ["symbol", "sale_date"], F.lit(watermarks.last_id)
    )
    loadable = with_ids.observe(observation, *_validation_metrics()).filter(
        facts.HAS_KEYS
    )
    with materialized(
        facts.to_fact_rows(loadable.withColumn("source", F.lit(str(run_date))))
    ) as new_facts:
        report = _validate_new_bars(run_date, watermarks.last_date, **observation.get)
        if report.loaded:
            warehouse.facts.append(
                new_facts, _make_write_label(run_date, version, rule)
            )
    log.log(logging.WARNING if report.dropped else logging.INFO, "%s", report)
    if report.loaded and report.loaded_up_to > run_date:
        log.warning(
            "run %s stored a bar of a later day; loads by mark now skip all up to %s",
            run_date,
            report.loaded_up_to,
        )
    return report


def load_pending_runs(
    warehouse: Warehouse, rule: IncrementalStrategy = IncrementalStrategy.AFTER_MARK
) -> list[LoadReport]:
    """Load, in order, the processed runs whose current version is not yet in the fact table.

    Progress is derived entirely from storage, so this also resumes an interrupted load. A run that
    violates a constraint is logged and skipped.
    """
    reports = []
    for run_date in _get_pending_runs(warehouse, rule):
        try:
            reports.append(load_run(warehouse, run_date, rule))
        except ConstraintError as error:
            log.error("%s", error)
    return reports


def append_batches(warehouse: Warehouse, pending: DataFrame) -> None:
    """Append all batches of keyed rows that have no constraint violations in a single write.

    `refused_facts` is overwritten with the violations from the rejected batches.
    """
    star = warehouse.star()
    date_lookup = broadcast_days(star.dates.selectExpr("date_id", "date AS sale_date"))
    with_dates = pending.join(date_lookup, "date_id").withColumn(
        "source", F.col("batch_id").cast("string")
    )
    watermarks, existing_facts = run_concurrently(
        warehouse.spark,
        lambda: warehouse.facts.marks(star.dates),
        lambda: warehouse.facts.read_around(with_dates, star.dates),
    )
    rejected_table = warehouse.table(REJECTED_FACTS)
    rejected_table.replace(
        facts.all_violations(pending, replace(star, facts=existing_facts)), "batches"
    )
    rejected_batches = rejected_table.read().select("batch_id").distinct()
    accepted = join_aggregate(with_dates, rejected_batches, ["batch_id"], "left_anti")
    warehouse.facts.append(
        facts.to_new_fact_rows(accepted, F.lit(watermarks.last_id)), "batches"
    )


def _make_write_label(
    run_date: dt.date, version: int, rule: IncrementalStrategy
) -> str:
    return f"run-{run_date}-of-{version}-{rule}"


def _get_pending_runs(warehouse: Warehouse, rule: IncrementalStrategy) -> list[dt.date]:
    """Return the runs whose current CSV has added no facts under `rule` or a more thorough strategy.

    `AFTER_MARK` also excludes runs that precede a loaded run, as they are behind the watermark.
    """
    labels = {write.label for write in warehouse.facts.writes()}
    pending_runs = []
    for run_date, write in get_latest_writes(warehouse.processed).items():
        run_labels = (
            _make_write_label(run_date, write.number, strategy)
            for strategy in (rule, IncrementalStrategy.MISSING_KEYS)
        )
        if labels.isdisjoint(run_labels):
            pending_runs.append(run_date)
        elif rule == IncrementalStrategy.AFTER_MARK:
            pending_runs.clear()
    return pending_runs


def _validation_metrics() -> list[Column]:
    """Return the metrics to observe on the candidate bars for `_validate_new_bars`."""
    return [
        F.expr(f"count_if(NOT ({facts.HAS_KEYS})) AS dropped"),
        F.expr(f"count_if({facts.HAS_KEYS}) AS loadable"),
        F.expr(f"count_if(repeats_key AND {facts.HAS_KEYS}) AS repeated"),
        F.count_if(facts.is_out_of_range() & F.expr(facts.HAS_KEYS)).alias("oversized"),
        F.expr(
            f"CAST(max(if({facts.HAS_KEYS}, sale_date, NULL)) AS string) AS last_day"
        ),
    ]


def _validate_new_bars(
    run_date: dt.date,
    watermark: dt.date | None,
    dropped: int,
    loadable: int,
    repeated: int,
    oversized: int,
    last_day: str | None,
) -> LoadReport:
    """Return the load report, or raise if any new bar has a duplicate key or an out-of-range value.

    The dimension lookups already enforce the foreign keys, and both strategies exclude existing keys.
    """
    if repeated or oversized:
        raise ConstraintError(
            f"run {run_date} adds nothing: {oversized} bars have a value too large to store"
            f" and {repeated} repeat a date and company"
        )
    loaded_up_to = dt.date.fromisoformat(last_day) if last_day else None
    return LoadReport(run_date, watermark, dropped, loadable, loaded_up_to)
