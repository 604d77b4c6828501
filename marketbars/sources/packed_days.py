"""Bitmaps of the days on which each company has facts, cached across an application's batches."""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame

from marketbars.operators.keys import aggregate_day_bitmaps
from marketbars.schemas import TableSpec
from marketbars.sources.scratch import create_scratch_folder
from marketbars.sources.table import TablePart, Table

_COLUMNS = dict.fromkeys(("company_id", "stretch", "stored_days"), "bigint")
# Spark estimates table size from file size; compressed bitmaps would look small enough to broadcast.
_UNCOMPRESSED = {"compression": "none", "parquet.enable.dictionary": "false"}


class PackedDaysCache:
    """A scratch table that caches `aggregate_day_bitmaps` for each requested partition of `facts`.

    Table parts are immutable, so cached bitmaps stay valid until a source part is superseded.
    """

    def __init__(self, facts: Table) -> None:
        partition_col = facts.spec.partition
        columns = {**_COLUMNS, partition_col: "date"}
        spec = TableSpec(
            "packed_days", columns, partition=partition_col, options=_UNCOMPRESSED
        )
        self._facts = facts
        self._table = Table(
            facts.spark, create_scratch_folder(facts.spark, "days"), spec
        )
        self._packed: dict[dt.date, set[TablePart]] = {}
        self._lock = threading.Lock()

    def read(
        self, partitions: set[dt.date], calendar_df: DataFrame
    ) -> tuple[DataFrame, list[TablePart]]:
        """Return the partitions' day bitmaps and the parts appended since they were cached."""
        with self._lock:
            parts = [
                part for part in self._facts.parts() if part.partition in partitions
            ]
            valid = {
                partition
                for partition, cached in self._packed.items()
                if cached.issubset(parts)
            }
            if parts_to_cache := [
                part for part in parts if part.partition not in valid
            ]:
                self._pack(parts_to_cache, calendar_df)
            bitmaps_df = self._table.read({part.partition for part in parts}).select(
                *_COLUMNS
            )
            return bitmaps_df, [
                part for part in parts if part not in self._packed[part.partition]
            ]

    def _pack(self, parts: list[TablePart], calendar_df: DataFrame) -> None:
        partitions = {part.partition for part in parts}
        facts_df = self._facts.read_parts(parts).join(calendar_df, "date_id")
        bitmaps_df = aggregate_day_bitmaps(
            facts_df, "company_id", self._facts.spec.partition
        )
        self._table.rewrite(bitmaps_df, "pack", partitions)
        for partition in partitions:
            self._packed[partition] = {
                part for part in parts if part.partition == partition
            }
