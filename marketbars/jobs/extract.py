"""Extract stage: validate fetched price responses and land the accepted ones in the raw zone."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.concurrency import run_concurrently
from marketbars.operators.bars import as_documents
from marketbars.operators.keys import absent_from
from marketbars.operators.responses import (
    accepted_documents,
    response_statuses,
    with_status,
)
from marketbars.operators.rows import RunCounts, distinct_dates, batch_run_dates
from marketbars.schemas import REJECTED_RESPONSES
from marketbars.sources.json_files import JsonFileSource
from marketbars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def land_responses(
    warehouse: Warehouse, responses: DataFrame, run_date: dt.date | None = None
) -> dict[dt.date, int]:
    """Land each symbol's latest accepted response for one or all runs and return counts per run.

    A rerun overwrites only the documents of the symbols it fetched. A rejected response overwrites
    nothing and is appended to `rejected_responses` with its top-level keys. Response bodies are
    validated separately for each output table, which is cheaper than caching them.
    """
    symbol_counts: dict[dt.date, int] = {}
    for date_batch in batch_run_dates(
        [run_date] if run_date else distinct_dates(responses, "run_date")
    ):
        symbol_counts |= _land_runs(warehouse, responses, date_batch)
    for date_and_count in symbol_counts.items():
        log.info("extract %s: %d symbols saved", *date_and_count)
    return symbol_counts


def pack_files(warehouse: Warehouse, files: DataFrame) -> list[dt.date]:
    """Ingest individual raw files, valid or not, into the raw zone and return their run dates.

    Files with no run date in their path are stored in a separate partition.
    """
    documents = as_documents(files)
    run_dates = distinct_dates(documents, "run_date")
    warehouse.raw.land(documents.hint("rebalance", "run_date"), run_dates)
    return [run_date for run_date in run_dates if run_date is not None]


def compute_file_checksums(files: DataFrame) -> DataFrame:
    """Replace each file's body with the length and SHA-256 checksum of its UTF-8 bytes."""
    size = F.octet_length("body").cast("bigint")
    return files.withColumns(
        {"body_bytes": size, "body_sha256": F.sha2("body", 256)}
    ).drop("body")


def verify_packed(
    warehouse: Warehouse, files: DataFrame, file_source: JsonFileSource | None = None
) -> None:
    """Raise unless the raw zone contains exactly one byte-identical copy of every file.

    Run this before removing the original files. `file_source` is listed again, so verification also
    fails for any file that is missing from `files` or arrived after it was read.
    """
    expected = compute_file_checksums(files)
    ingested = warehouse.raw.table.read(distinct_dates(as_documents(files), "run_date"))
    copy_counts = compute_file_checksums(ingested).groupBy(*expected.columns).count()
    mismatch_count = expected.join(
        copy_counts.filter("count = 1"), expected.columns, "left_anti"
    ).count()
    mismatch_count += len(file_source.absent_from(files)) if file_source else 0
    if mismatch_count:
        raise OSError(
            f"{mismatch_count} files are missing from the raw zone, changed or doubled"
        )


def _land_runs(
    warehouse: Warehouse, responses: DataFrame, run_dates: list[dt.date]
) -> dict[dt.date, int]:
    validated = with_status(responses.filter(F.col("run_date").isin(run_dates)))
    run_counts = RunCounts(run_dates, symbols="true")
    rejected_table = warehouse.table(REJECTED_RESPONSES)

    def write_rejections() -> None:
        rejected = response_statuses(validated.filter("NOT accepted"))
        new_rejections = absent_from(
            rejected, rejected_table.read(run_dates), ["response_id"]
        )
        rejected_table.append(new_rejections, "extract")

    documents = run_counts.watch(accepted_documents(validated))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.raw.land(documents, run_dates),
        write_rejections,
    )
    return {
        run_date: counts["symbols"] for run_date, counts in run_counts.result().items()
    }
