"""Rounding and exact aggregation of prices and volumes.

Two rounding modes are used. Measures derived during cleaning are doubles, rounded half to even
(`rounded_difference`). Everything stored or reported is decimal, rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars.schemas import MONEY_TYPE

# The smallest magnitude that needs nine integer digits after rounding to cents.
_OVERFLOW_THRESHOLD = 99_999_999.995


def rounded_difference(minuend: str, subtrahend: str) -> Column:
    """Subtract two double columns, then multiply by 100, round half to even and divide by 100.

    `bround` uses a double's decimal representation and gives different results near half a cent.
    """
    return nan_to_null(F.expr(f"rint(({minuend} - {subtrahend}) * 100) / 100"))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null in a double column, since missing values are stored as null."""
    return F.nanvl(value, F.expr("CAST(NULL AS double)"))


def to_money(column: str) -> Column:
    """Cast a double to `MONEY_TYPE` with decimal rounding (1.005 gives 1.01); null on failure."""
    return F.expr(f"try_cast({column} AS {MONEY_TYPE})")


def overflows_money_type(*columns: str) -> Column:
    """Return whether any double column is infinite or too large to store, ignoring null and NaN."""
    magnitudes = ", ".join(f"abs(nanvl({column}, 0D))" for column in columns)
    return F.expr(f"greatest({magnitudes}, 0D) >= {_OVERFLOW_THRESHOLD}D")


def to_cents(column: str) -> Column:
    """Convert a stored amount to integer cents for fast, exact arithmetic."""
    return F.expr(f"CAST({column} * 100 AS bigint)")


def amount_sum(column: str) -> Column:
    """Sum stored amounts exactly. Intended for groups the size of one company's history.

    Summing integer cents is about twice as fast as summing a decimal wider than 64 bits.
    """
    return (F.sum(to_cents(column)) * F.expr("0.01BD")).cast("decimal(20,2)")


def volume_sum() -> Column:
    """Sum `volume` like `amount_sum`, adding high and low 32 bits separately to avoid overflow."""
    high_sum = "sum(volume >> 32)"
    low_sum = f"sum(volume & {2**32 - 1})"
    return F.expr(f"CAST({high_sum} AS decimal(20,0)) * {2**32} + {low_sum}")


def exact_mean(total: Column, count: Column, scale: int) -> Column:
    """Compute the mean of stored amounts from their sum and count, rounding once; null if empty.

    `avg` already rounds a decimal to six places, which can cause double-rounding errors.
    """
    return F.try_divide(total, count).cast(f"decimal({8 + scale},{scale})")


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Build SQL for integer division by a positive divisor, rounding half away from zero.

    A zero divisor yields null.
    """
    rounding_offset = f"if({dividend} < 0, -({divisor}), {divisor})"
    return f"((2 * ({dividend}) + {rounding_offset}) DIV nullif(2 * ({divisor}), 0))"


def mean_of_cents(total: str, count: str) -> Column:
    """Compute `exact_mean` at scale 4 from a total in integer cents, avoiding decimal division."""
    hundredths_of_a_cent = rounded_quotient(f"100 * ({total})", count)
    return F.expr(f"CAST({hundredths_of_a_cent} * 0.0001BD AS decimal(12,4))")


def in_millions(total_volume: Column) -> Column:
    """Convert a volume to millions, rounded to two decimal places."""
    return (total_volume.cast("decimal(27,0)") * F.expr("0.000001BD")).cast(
        "decimal(22,2)"
    )
