"""Streaming ingestion of raw files into the fact table."""

from __future__ import annotations

import hashlib
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.concurrency import run_concurrently
from marketbars.operators import bars, facts
from marketbars.operators.keys import filter_new_bars
from marketbars.operators.rows import first_per_key, union_all
from marketbars.schemas import MEASURES, REJECTED_ENTRIES, TableSpec
from marketbars.sources.json_files import JsonFileSource
from marketbars.sources.scratch import cached
from marketbars.sources.warehouse import Warehouse
from marketbars.streaming.runner import start

QUARANTINED_ENTRIES = replace(
    REJECTED_ENTRIES, name="set_aside_entries", partition=None
)
SWEPT_FILES = TableSpec("swept_files", {"path": "string"})


def ingest_files(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Insert the first valid bar for each new (date, company) key, including late-arriving bars.

    A high-water mark is not enough because one day's files may span several batches. Files and
    entries that cannot be loaded are quarantined in `set_aside_entries` with a rejection reason and
    do not fail the stream.
    """
    return start(warehouse, "ingest", files, partial(load_files, warehouse), every)


def ingest_folder(
    warehouse: Warehouse, source: JsonFileSource, every: str | None = None
) -> StreamingQuery:
    """Ingest a folder like `ingest_files`, including files that Spark's file stream skips.

    Skipped files are loaded at startup and after each batch, and recorded in `swept_files`.
    """
    swept_table = warehouse.table(SWEPT_FILES)

    def load_skipped_files() -> None:
        if names := source.absent_from(
            union_all([source.seen_by_spark(), swept_table.read()])
        ):
            files = source.read_named(names)
            label = f"sweep-{hashlib.sha256(repr(names).encode()).hexdigest()[:32]}"
            load_files(warehouse, files, label)
            swept_table.append(files, label)

    def process_batch(files: DataFrame, label: str) -> None:
        load_files(warehouse, files, label)
        load_skipped_files()

    load_skipped_files()
    return start(warehouse, "ingest", source.stream(), process_batch, every)


def load_files(warehouse: Warehouse, files: DataFrame, label: str) -> None:
    """Load one batch of raw files. Idempotent for a given label."""
    dates, companies = warehouse.dimensions()
    validated_df = bars.with_measures(bars.validate_documents(bars.as_documents(files)))
    reason = F.coalesce("reason", F.when(facts.is_out_of_range(), "out_of_range"))
    entries = bars.clear_valid_entry_texts(validated_df.withColumn("reason", reason))
    valid_df = entries.filter("reason IS NULL").selectExpr(
        "symbol", "sale_date", "modified_at", "path", "run_date", *MEASURES
    )
    deduplicated_df = first_per_key(
        valid_df, ["symbol", "sale_date"], ["modified_at", "path"]
    )
    keyed_df = facts.look_up_keys(deduplicated_df, dates, companies)

    with cached(entries), cached(keyed_df):
        matched_df = keyed_df.filter(facts.HAS_KEYS).withColumnRenamed("path", "source")
        existing_df, high_water_marks = run_concurrently(
            warehouse.spark,
            lambda: warehouse.facts.read_around(matched_df, dates, packed=True),
            lambda: warehouse.facts.marks(dates, needs_date=False),
        )
        new_bars = filter_new_bars(matched_df, existing_df, "company_id")
        new_facts = facts.to_new_fact_rows(new_bars, F.lit(high_water_marks.last_id))
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.facts.append(new_facts, label),
            lambda: _quarantine_entries(warehouse, entries, keyed_df, label),
        )


def _quarantine_entries(
    warehouse: Warehouse, entries: DataFrame, keyed_df: DataFrame, label: str
) -> None:
    unmatched_df = keyed_df.filter(f"NOT ({facts.HAS_KEYS})").selectExpr(
        "run_date",
        "path",
        "CAST(sale_date AS string) AS date_text",
        "if(company_id IS NULL, 'unknown_symbol', 'unknown_date') AS reason",
    )
    table = warehouse.table(QUARANTINED_ENTRIES)
    if not table.has_write(label):
        rejected_df = union_all([entries.filter("reason IS NOT NULL"), unmatched_df])
        table.append(rejected_df.hint("rebalance"), label)
