"""Helpers for building small test corpora and checking results. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketbars.llm.tables import COLUMNS
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two words",
    "  leading,\ttabs\v\fand\r\ntrailing   ",
    "ÉCOLE École İSTANBUL ΟΔΟΣ Straße é ́x",
    "no break   wide　 space   next\u0085 line \x1c\x1f x",
    "nul\x00byte 😀 日本語のテキスト",
    "it's they'RE we'll 'd 12345 3.14 ...!!",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|ENDOFTEXT|>  <|endoftext|>",
    "a" * 1001 + " " + "ab" * 300 + " " * 40 + "!" * 77,
]


def random_text(seed: int, n_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate random words. Texts from different seeds have no substantial overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def table(spark: SparkSession, name_or_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`, given an input table name or a DDL schema string."""
    schema = StructType.fromDDL(COLUMNS.get(name_or_ddl, name_or_ddl))
    values = pa.array(list(rows), pa.struct(to_arrow_schema(schema)))
    data = pa.Table.from_struct_array(values) if len(values) else []
    return spark.createDataFrame(data, schema)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns and `odd.name` to `df`, each with its own name as a literal value."""
    return df.withColumns({name: F.lit(name) for name in (*names, "odd.name")})


def assert_extra_columns_preserved(result: DataFrame, *names: str) -> None:
    rows = result.collect()
    assert rows and all(
        row[name] == name for row in rows for name in (*names, "odd.name")
    )


def assert_equals_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the leading columns of `result` match DuckDB's columns and rows for `sql`."""
    connection = duckdb.connect()
    for name in COLUMNS:
        path = f"{data_dir}/{name}.parquet"
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    expected = connection.sql(sql)
    assert result.columns[: len(expected.columns)] == expected.columns
    assert_same_rows(
        map(tuple, result.select(expected.columns).collect()), expected.fetchall()
    )


def get_executed_plan(result: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
