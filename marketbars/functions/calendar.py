"""Calendar attributes of a date."""

from __future__ import annotations

import datetime as dt
import enum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month and weekday names are stored right-padded to the length of the longest name.
_NAME_WIDTH = 9


def is_weekend(date: Column | str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return F.weekday(date) >= 5


def calendar_attributes(date: Column | str) -> dict[str, Column]:
    """Return the date dimension's attribute columns. Weekdays run from 1 (Monday) to 7 (Sunday)."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "month_name": F.rpad(F.date_format(date, "MMMM"), _NAME_WIDTH, " "),
        "quarter": F.quarter(date),
        "quarter_name": F.concat(F.lit("Q"), F.quarter(date).cast("string")),
        "day_of_week": F.weekday(date) + 1,
        "day_of_week_name": F.rpad(F.date_format(date, "EEEE"), _NAME_WIDTH, " "),
        "is_weekend": is_weekend(date),
    }


class Period(enum.StrEnum):
    """Granularity for partitioning by trade date."""

    DAY = "day"
    MONTH = "month"
    QUARTER = "quarter"

    @property
    def column(self) -> str:
        """The name of the partition column."""
        return f"trade_{self}"

    def of(self, date: str) -> Column:
        """Return the partition value for a date column: the first day of its period."""
        return F.col(date) if self == Period.DAY else F.trunc(date, self.value)

    def start(self, day: dt.date) -> dt.date:
        """Return the partition value for a Python date: the first day of its period."""
        if self == Period.DAY:
            return day
        month_offset = (day.month - 1) % 3 if self == Period.QUARTER else 0
        return dt.date(day.year, day.month - month_offset, 1)
