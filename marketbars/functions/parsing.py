"""Parse string columns from the feed into typed values. Malformed input yields null, never an error.

Spark's casts accept more than the feed's formats allow (`1.5d`, `0x1p3`, `2026-5-1`), so each cast
is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PRICE_PATTERN = (
    r"\A *[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity)) *\z"
)
_VOLUME_PATTERN = r"\A *+[+-]?+\d++ *+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d\z"


def parse_price(text: str) -> Column:
    """Parse a decimal number with optional sign and exponent, or case-insensitive NaN or infinity."""
    # Fast path: nearly all prices are just digits and dots, where the cast is already strict, so
    # skip the full regex. A signed NaN is the only valid format that the cast does not support.
    return F.expr(
        f"""CASE WHEN {text} NOT RLIKE '[^0123456789.]' THEN try_cast({text} AS double)
                 WHEN {text} RLIKE r'{_PRICE_PATTERN}'
                 THEN coalesce(try_cast({text} AS double), double('NaN')) END"""
    )


def parse_volume(text: str) -> Column:
    """Parse an integer that fits in 64 bits."""
    return F.expr(
        f"if({text} RLIKE r'{_VOLUME_PATTERN}', try_cast({text} AS bigint), NULL)"
    )


def parse_date(text: str) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.expr(
        f"if({text} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({text} AS date), NULL)"
    )


def symbol_from_path(path: str) -> Column:
    """Return the file name with every `.json` removed, e.g. `BRK.B` for `BRK.B.json`."""
    return F.expr(f"replace(substring_index({path}, '/', -1), '.json')")


def run_date_from_path(path: str) -> Column:
    """Return the date in `raw/<run date>/...`, or null if the second segment is not a valid date."""
    return parse_date(f"split_part({path}, '/', 2)")
