"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Kernel = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]


def apply_kernel(column: Column | str, kernel: Kernel, return_type: str) -> Column:
    """Apply `kernel` to a task's batches of `column` as an iterator Arrow UDF, one result per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return kernel(batches)

    return F.arrow_udf(apply, return_type)(column)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key() -> Column:
    """Build a join key that distinguishes documents even when `doc_id` is null or duplicated.

    Identical texts with different ids get different keys, which avoids partition skew.
    """
    # A nullable hash keeps its type through a Parquet round trip. Casting the key would force a shuffle.
    text_hash = F.expr("nvl2(text, xxhash64(text), NULL)")
    return F.struct(F.col("doc_id"), text_hash.alias("text_hash"))
