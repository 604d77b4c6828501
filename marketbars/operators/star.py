"""The star schema as three DataFrames, with helpers to join and filter them."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.calendar import Period
from marketbars.operators.balance import partition_by, repartition_if_small
from marketbars.operators.keys import id_in
from marketbars.schemas import COMPANY_ATTRIBUTES, DIM_DATE, MEASURES


def broadcast_days(daily_df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame that has at most one narrow row per calendar day.

    That is 36,525 rows per century, regardless of the number of companies and facts. DataFrames
    that grow with the number of companies get no hint, so Spark broadcasts them only while they
    are below its size threshold.
    """
    return F.broadcast(daily_df)


@dataclass(frozen=True)
class StarSchema:
    """A fact table with one row per company and trading day, and its two dimensions.

    This grain bounds each company's row count by the number of calendar days, so the company is a
    safe partition key for shuffles and windows. Sector, exchange and date have no such bound.
    """

    facts: DataFrame
    companies: DataFrame
    dates: DataFrame

    @property
    def period(self) -> Period | None:
        """The partition period of the facts, or None if they do not come from a warehouse."""
        columns = self.facts.columns
        return next((period for period in Period if period.column in columns), None)

    def between(self, start_date: dt.date, end_date: dt.date) -> StarSchema:
        """Filter to the dates from `start_date` to `end_date`, inclusive.

        Partitions outside the range are pruned. The date ids are collected eagerly, so the scan
        also skips the row groups of other dates where facts are stored in load order.
        """
        dates = self.dates.filter(F.col("date").between(start_date, end_date))
        facts = self.facts.filter(_build_id_filter(dates, "date_id"))
        if period := self.period:
            facts = facts.filter(
                F.col(period.column).between(period.start(start_date), end_date)
            )
        return StarSchema(facts, self.companies, dates)

    def in_month_of(self, day: dt.date) -> StarSchema:
        """Filter to the full calendar month containing `day`, including later days."""
        _, days_in_month = calendar.monthrange(day.year, day.month)
        return self.between(day.replace(day=1), day.replace(day=days_in_month))

    def in_year_of(self, day: dt.date) -> StarSchema:
        """Filter to the full calendar year containing `day`, including later days."""
        return self.between(dt.date(day.year, 1, 1), dt.date(day.year, 12, 31))

    def for_symbols(self, symbols: Sequence[str]) -> StarSchema:
        """Filter to the companies whose symbol exactly matches one of `symbols`."""
        return self.for_few(self.companies.filter(F.col("symbol").isin(list(symbols))))

    def for_few(self, companies: DataFrame) -> StarSchema:
        """Filter to a small set of `companies`, such as a user's selection or a top five.

        Their ids are collected eagerly. Facts are stored sorted by company, so the scan skips
        nearly all row groups.
        """
        id_filter = _build_id_filter(companies, "company_id")
        return StarSchema(
            self.facts.filter(id_filter), self.companies.filter(id_filter), self.dates
        )

    def dated_facts(self, *calendar_columns: str) -> DataFrame:
        """Join the facts to the date dimension, adding `date` and any `calendar_columns`."""
        dates = self.dates.selectExpr("date_id", "date", *calendar_columns)
        return self.facts.join(broadcast_days(dates), "date_id")

    def histories(self) -> DataFrame:
        """Return `dated_facts` partitioned by company."""
        # Joins imply this filter. Making it explicit lets all query branches reuse one shuffle.
        facts = self.facts.filter("company_id IS NOT NULL")
        return replace(self, facts=partition_by(facts, "company_id")).dated_facts()

    def with_company(self, df: DataFrame, *company_columns: str) -> DataFrame:
        """Join `df` to the company dimension, adding `company_columns`.

        Call this after aggregating or windowing by `company_id`, so the input is already reduced
        and partitioned on the join key.
        """
        return df.join(
            self.companies.selectExpr("company_id", *company_columns), "company_id"
        )

    def wide(self) -> DataFrame:
        """Denormalize the facts with all company and date attributes."""
        company_columns = ("symbol", *COMPANY_ATTRIBUTES)
        calendar_columns = [
            name for name in DIM_DATE.columns if name not in ("date_id", "date")
        ]
        dated = replace(self, facts=repartition_if_small(self.facts)).dated_facts(
            *calendar_columns
        )
        joined = self.with_company(dated, *company_columns)
        return joined.selectExpr(
            "price_id", *company_columns, "date", *calendar_columns, *MEASURES
        )

    def trading_days(self) -> DataFrame:
        """Return each `date` that has facts, with the count of later ones as `days_after`."""
        trading_dates = replace(
            self, facts=self.facts.select("date_id").distinct()
        ).dated_facts()
        dates_desc = F.sort_array(F.collect_list("date"), asc=False)
        return trading_dates.select(
            F.posexplode(dates_desc).alias("days_after", "date")
        )


def _build_id_filter(small_df: DataFrame, id_column: str) -> Column:
    return id_in(
        id_column, (id_value for (id_value,) in small_df.select(id_column).collect())
    )
