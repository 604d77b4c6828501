"""Transform: turn raw documents into clean bars in the processed zone."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketbars.concurrency import run_concurrently
from marketbars.operators import bars
from marketbars.operators.rows import RunCounts, batch_run_dates
from marketbars.schemas import QUARANTINED_BARS, REJECTED_ENTRIES
from marketbars.sources.scratch import cached
from marketbars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformReport:
    """Per-run counts of raw files, parsed entries (five well-formed fields) and clean bars."""

    run_date: dt.date
    files: int
    parsed_rows: int
    clean_rows: int

    def __str__(self) -> str:
        return (
            f"transform {self.run_date}: {self.files} files, {self.parsed_rows} entries parsed,"
            f" {self.clean_rows} clean bars"
        )


def transform_runs(
    warehouse: Warehouse, run_dates: Collection[dt.date]
) -> list[TransformReport]:
    """Clean the given runs and overwrite their processed CSV, leaving other runs unchanged.

    Valid bars are deduplicated by symbol and day, keeping the one whose file path sorts first.
    Unusable files and invalid entries are recorded in `rejected_entries` and otherwise ignored.

    Raises:
        MissingRunError: One of the runs has no raw documents.
    """
    reports = [
        report
        for batch in batch_run_dates(run_dates)
        for report in _clean_runs(warehouse, batch)
    ]
    for report in reports:
        log.info("%s", report)
    return reports


def quarantine_rejected_entries(warehouse: Warehouse, entries: DataFrame) -> None:
    """Quarantine archived entries dropped by cleaning, with their raw values and rejection reason."""
    rejected_df = bars.dropped_entries(entries)
    warehouse.table(QUARANTINED_BARS).replace(rejected_df, "quarantine")


def _clean_runs(
    warehouse: Warehouse, run_dates: list[dt.date]
) -> list[TransformReport]:
    latest_raw_write = max(
        (write.number for write in warehouse.raw.table.writes()), default=0
    )
    documents_df = warehouse.raw.read(run_dates)
    input_counts = RunCounts(run_dates, files="opens_file", parsed_rows="parsed")
    output_counts = RunCounts(run_dates, clean_rows="true")
    with cached(
        bars.clear_valid_entry_texts(bars.validate_documents(documents_df))
    ) as validated_df:
        clean_df = output_counts.watch(bars.clean_bars(validated_df, "path"))
        rejected_df = input_counts.watch(validated_df).filter("reason IS NOT NULL")
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.processed.write(clean_df, run_dates, latest_raw_write),
            lambda: warehouse.table(REJECTED_ENTRIES).rewrite(
                rejected_df, "transform", run_dates
            ),
        )
    output_by_run = output_counts.result()
    return [
        TransformReport(run, **counts, **output_by_run[run])
        for run, counts in input_counts.result().items()
    ]
