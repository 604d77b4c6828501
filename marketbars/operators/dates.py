"""Generate date dimension rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.calendar import calendar_attributes
from marketbars.operators.keys import absent_from, max_id


def date_spine(
    spark: SparkSession, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Generate one `date` row per day from `start_date` to `end_date`, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date")
    )


def missing_dates(
    existing: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Build dimension rows, with unused ids, for dates in the range missing from `existing`."""
    missing = absent_from(
        date_spine(existing.sparkSession, start_date, end_date), existing, ["date"]
    )
    date_id = max_id(existing, "date_id") + F.datediff("date", F.lit(start_date)) + 1
    return missing.withColumns({"date_id": date_id, **calendar_attributes("date")})
