"""Raw and processed storage zones for the daily job, each partitioned by run date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.errors import MissingRunError
from marketbars.functions.money import nan_to_null
from marketbars.schemas import MONEY_MEASURES, PROCESSED_ZONE, RAW_ZONE
from marketbars.sources.scratch import materialized
from marketbars.sources.table import Table, TableWrite

# Percent-encoding for line breaks in symbols written to CSV. "%" itself must be escaped first.
_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}
_FROM_RAW_LABEL_PREFIX = "bars-of-raw-"


class RawZone:
    """Landing zone for unmodified price documents.

    Documents are stored as rows in large Parquet files sorted by symbol, not as one file each. This
    keeps file listing cheap for millions of symbols and avoids a full scan for a symbol lookup.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = Table(spark, root, RAW_ZONE)

    def read(self, run_dates: Collection[dt.date] | None = None) -> DataFrame:
        """Read documents for the given runs (default: all). Raise if a run is missing."""
        return _read_runs(self.table, run_dates)

    def land(self, documents: DataFrame, run_dates: Collection[dt.date | None]) -> None:
        """Upsert documents for the given runs, keyed by path."""
        existing_parts = [
            part for part in self.table.parts() if part.partition in run_dates
        ]
        if not existing_parts:
            self.table.rewrite(documents, "documents")
            return
        with materialized(documents) as new_df:
            unchanged_df = self.table.read_parts(existing_parts).join(
                new_df, "path", "left_anti"
            )
            self.table.rewrite(new_df.unionByName(unchanged_df), "documents")


class ProcessedZone:
    """Staging zone for cleaned bars awaiting load, stored as CSV with a header.

    Line breaks in symbols are escaped so that each bar takes one line and files stay splittable.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = Table(spark, root, PROCESSED_ZONE)

    def read(self, run_dates: Collection[dt.date] | None = None) -> DataFrame:
        """Read bars for the given runs (default: all). Raise if a run is missing.

        A record that does not match the schema fails the job that reads it.
        """
        # CSV does not distinguish an empty string from null, and symbol is never null.
        symbol = F.expr("coalesce(symbol, '')")
        for character, escape in reversed(_ESCAPES.items()):
            symbol = F.replace(symbol, F.lit(escape), F.lit(character))
        return _read_runs(self.table, run_dates).withColumn("symbol", symbol)

    def write(
        self,
        bars: DataFrame,
        run_dates: Collection[dt.date] = (),
        raw_write_number: int = 0,
    ) -> None:
        """Overwrite the run partitions in `bars`. Runs in `run_dates` are created even if empty.

        `raw_write_number` identifies the latest raw zone write that the bars reflect.
        """
        symbol = F.col("symbol")
        for character, escape in _ESCAPES.items():
            symbol = F.replace(symbol, F.lit(character), F.lit(escape))
        measures = {name: nan_to_null(name) for name in MONEY_MEASURES}
        output_df = bars.withColumns({"symbol": symbol, **measures})
        self.table.rewrite(
            output_df, f"{_FROM_RAW_LABEL_PREFIX}{raw_write_number}", run_dates
        )

    def outdated_runs(self, raw: RawZone) -> list[dt.date]:
        """Return the runs whose raw documents have not been transformed since they last changed."""
        last_processed = {
            run_date: int(write.label.removeprefix(_FROM_RAW_LABEL_PREFIX))
            for run_date, write in get_latest_writes(self).items()
            if write.label.startswith(_FROM_RAW_LABEL_PREFIX)
        }
        return [
            run
            for run, write in get_latest_writes(raw).items()
            if write.number > last_processed.get(run, 0)
        ]


def get_latest_writes(zone: RawZone | ProcessedZone) -> dict[dt.date, TableWrite]:
    """Return the latest write for each run in a zone, ordered by run date."""
    writes = {
        part.partition: part.write for part in zone.table.parts() if part.partition
    }
    return dict(sorted(writes.items()))


def list_run_dates(zone: RawZone | ProcessedZone) -> list[dt.date]:
    """Return the run dates in a zone in ascending order."""
    return list(get_latest_writes(zone))


def _read_runs(table: Table, run_dates: Collection[dt.date] | None) -> DataFrame:
    parts = table.parts()
    if run_dates is not None:
        if missing := sorted(set(run_dates) - {part.partition for part in parts}):
            runs = ", ".join(map(str, missing))
            raise MissingRunError(f"{table.folder.path} holds nothing for {runs}")
        parts = [part for part in parts if part.partition in run_dates]
    return table.read_parts(parts)
