"""General-purpose DataFrame helpers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp_ntz"}
_MAX_RUNS_PER_BATCH = 16


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    few_repeats: bool = False,
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`. Only exact duplicates may tie.

    `few_repeats` hints that most keys have a single row. It affects performance, never the result.
    """
    return _deduplicate_by_key(rows, keys, order_by, "min_by", few_repeats)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`. Only exact duplicates may tie."""
    return _deduplicate_by_key(rows, keys, order_by, "max_by")


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: str,
    few_repeats: bool = False,
) -> DataFrame:
    """Keep one row per key. With every strategy, each task shuffles only one row per key."""
    value_types = {name: dtype for name, dtype in rows.dtypes if name not in keys}
    grouped = rows.groupBy(*keys)
    if len(order_by) == 1 and _FIXED_WIDTH_TYPES.issuperset(value_types.values()):
        if few_repeats:
            # Nearly every row is shuffled, and the aggregate would add `order_by` to each value.
            return _top_ranked(rows, keys, order_by[0], ascending=agg_func == "min_by")
        # Separate fixed-width columns allow a hash aggregate; a struct would force a sort.
        return grouped.agg(
            *(
                F.expr(f"{agg_func}({name}, {order_by[0]}) AS {name}")
                for name in value_types
            )
        )
    agg_expr = f"{agg_func}(struct({', '.join(value_types)}), struct({', '.join(order_by)})) AS chosen"
    return grouped.agg(F.expr(agg_expr)).selectExpr(*keys, "chosen.*")


def _top_ranked(
    rows: DataFrame, keys: Sequence[str], order_by: str, ascending: bool
) -> DataFrame:
    """Return the top row for each key. Spark also applies the row number limit before the shuffle.

    As with `min_by`, a key whose `order_by` column is always null gets null values.
    """
    sort_order = (
        F.asc_nulls_last(order_by) if ascending else F.desc_nulls_last(order_by)
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(sort_order))
    values = (
        f"nvl2({order_by}, {name}, NULL) AS {name}"
        for name in rows.columns
        if name not in keys
    )
    return (
        rows.withColumn("_place", row_number)
        .filter("_place = 1")
        .selectExpr(*keys, *values)
    )


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    Spark inlines an ordinary column's expression into every downstream filter on it. It does not
    push those filters below a generator, so the columns are produced by a single-row generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def distinct_dates(rows: DataFrame, date_column: Column | str) -> list[dt.date | None]:
    """Collect the distinct values of a date column in ascending order, null first.

    The result size is bounded by the number of calendar days.
    """
    dates = [value for (value,) in rows.select(date_column).distinct().collect()]
    return sorted(dates, key=lambda value: value or dt.date.min)


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[object]], columns: Mapping[str, str]
) -> DataFrame:
    """Build a small single-partition DataFrame from literals, without starting Python workers."""

    def to_struct(row: Sequence[object]) -> Column:
        fields = zip(row, columns.items())
        return F.struct(
            *(F.lit(value).cast(dtype).alias(name) for value, (name, dtype) in fields)
        )

    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*map(to_struct, rows))))


def batch_run_dates(run_dates: Iterable[dt.date]) -> list[list[dt.date]]:
    """Sort the run dates and split them into batches small enough for `RunCounts`."""
    runs = sorted(run_dates)
    return [
        runs[start : start + _MAX_RUNS_PER_BATCH]
        for start in range(0, len(runs), _MAX_RUNS_PER_BATCH)
    ]


class RunCounts:
    """Per-run row counts observed during an action, without an extra job or shuffle.

    Every row is tested against every run date, so keep the number of runs small.
    """

    def __init__(self, run_dates: Iterable[dt.date], **conditions: str) -> None:
        self._conditions = conditions
        self._run_dates = sorted(run_dates)
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Attach an observation so the next action counts the rows matching each SQL condition."""
        count_exprs = [
            f"count_if(run_date = DATE '{run_date}' AND ({condition}))"
            for run_date in self._run_dates
            for condition in self._conditions.values()
        ]
        return rows.observe(
            self._observation, F.expr(f"array({', '.join(count_exprs)}) AS counts")
        )

    def result(self) -> dict[dt.date, dict[str, int]]:
        """Return the counts by run date and condition name once the observed action completes."""
        counts = iter(self._observation.get["counts"])
        return {
            run: {name: next(counts) for name in self._conditions}
            for run in self._run_dates
        }
