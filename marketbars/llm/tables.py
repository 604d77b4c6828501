"""Readers for the corpus input tables, each stored as a `<table>.parquet` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketbars.operators.balance import repartition_if_small
from marketbars.sources.folders import escape_glob

COLUMNS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "benchmark": "item_id string, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `table` from `data_dir`, selecting and casting the columns in its declared schema."""
    raw_df = spark.read.parquet(escape_glob(f"{data_dir}/{table}.parquet"))
    schema = StructType.fromDDL(COLUMNS[table])
    return raw_df.select(*(raw_df[field.name].cast(field.dataType) for field in schema))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if the scan is too small to use all cores."""
    return repartition_if_small(read(spark, data_dir, "documents"))
