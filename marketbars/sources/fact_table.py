"""The fact table, with partition-pruned lookups for incremental loads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from marketbars.functions.calendar import Period
from marketbars.operators.keys import to_day_bitmaps, id_in
from marketbars.operators.star import broadcast_days
from marketbars.schemas import FACTS
from marketbars.sources.packed_days import PackedDaysCache
from marketbars.sources.table import APPEND, TablePart, Table


class Watermarks(NamedTuple):
    """The latest stored trading day across companies (or None) and the max `price_id` (or 0)."""

    last_date: dt.date | None
    last_id: int


class FactTable(Table):
    """The fact table, partitioned by the day, month or quarter of the trading date.

    `period` applies only to a new table; an existing table keeps its partitioning. Rows to be
    written must include either `sale_date` or the partition column.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: Period,
        after_write: Callable[[Table], None] | None = None,
    ) -> None:
        super().__init__(spark, root, FACTS, after_write)
        if stored_spec := self.definition():
            period = next(
                period for period in Period if period.column == stored_spec.partition
            )
        metadata_columns = {"source": "string", period.column: "date"}
        self.spec = replace(
            FACTS, bookkeeping=metadata_columns, partition=period.column
        )
        self.period = period

    def marks(self, dates_df: DataFrame, needs_date: bool = True) -> Watermarks:
        """Read both watermarks from the stored facts. The date may be omitted unless `needs_date`.

        The latest date is in the latest non-empty partition, and an append contains the highest ID
        so far. After any other write that ID can be in any partition, but predicate pushdown skips
        row groups whose statistics show no ID above the known maximum.
        """
        parts = self.parts()
        last_append = (
            parts[-1].write if parts and parts[-1].write.mode == APPEND else None
        )
        if last_append and not needs_date:
            return Watermarks(
                None,
                self._last_id([part for part in parts if part.write == last_append], 0),
            )
        watermarks, candidates = Watermarks(None, 0), []
        for latest in sorted({part.partition for part in parts} - {None}, reverse=True):
            candidates = [
                part
                for part in parts
                if part.partition == latest or part.write == last_append
            ]
            watermarks = self._marks_of(candidates, dates_df)
            if watermarks.last_date and watermarks.last_date >= latest:
                break
        if not last_append and candidates != parts:
            return watermarks._replace(last_id=self._last_id(parts, watermarks.last_id))
        return watermarks

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Replace `sale_date` with the partition column derived from it."""
        return df.withColumn(self.period.column, self.period.of("sale_date")).drop(
            "sale_date"
        )

    def read_around(
        self, bars_df: DataFrame, dates_df: DataFrame, packed: bool = False
    ) -> DataFrame:
        """Read the stored facts for the dates in `bars_df`, adding `sale_date`.

        Other partitions are pruned. Set `packed` when passing the result to `filter_new_bars` for
        repeated batches. This returns per-company day bitmaps (see `to_day_bitmaps`) instead and
        scans each partition only once. It is ignored for daily partitions, which gain nothing.
        """
        calendar_df = broadcast_days(
            dates_df.selectExpr("date_id", "date AS sale_date")
        )
        if "date_id" in bars_df.columns:
            days = bars_df.select("sale_date", "date_id").dropna().distinct().collect()
        else:
            days = (
                bars_df.select("sale_date")
                .distinct()
                .join(calendar_df, "sale_date")
                .collect()
            )
        partitions = {self.period.start(day.sale_date) for day in days}
        date_filter = id_in("date_id", (day.date_id for day in days))
        if not packed or self.period == Period.DAY:
            return (
                self.read(partitions).filter(date_filter).join(calendar_df, "date_id")
            )
        bitmaps_df, new_parts = self._packed_days.read(partitions, calendar_df)
        appended_df = (
            self.read_parts(new_parts).filter(date_filter).join(calendar_df, "date_id")
        )
        return bitmaps_df.unionByName(to_day_bitmaps(appended_df, "company_id"))

    @cached_property
    def _packed_days(self) -> PackedDaysCache:
        return PackedDaysCache(self)

    def _last_id(self, parts: list[TablePart], lower_bound: int) -> int:
        candidates_df = self.read_parts(parts).filter(f"price_id > {lower_bound}")
        max_row = (
            candidates_df.select("price_id")
            .orderBy("price_id", ascending=False)
            .first()
        )
        return max_row.price_id if max_row else lower_bound

    def _marks_of(self, parts: list[TablePart], dates_df: DataFrame) -> Watermarks:
        calendar_df = broadcast_days(dates_df.selectExpr("date_id", "date"))
        facts_df = self.read_parts(parts).join(calendar_df, "date_id", "left")
        return Watermarks(
            *facts_df.selectExpr("max(date)", "greatest(max(price_id), 0L)").first()
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(
            self.with_partition(df) if "sale_date" in df.columns else df
        )
