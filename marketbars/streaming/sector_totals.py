"""Streaming aggregation of monthly sector performance over appended facts."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.functions.money import exact_mean, in_millions
from marketbars.operators.star import StarSchema
from marketbars.schemas import TableSpec
from marketbars.session import settings
from marketbars.sources.warehouse import Warehouse
from marketbars.streaming.runner import start

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SECTOR_TOTALS = TableSpec(
    "sector_totals",
    {
        "sector": "string",
        "year": "int",
        "month": "int",
        "bars": "bigint",
        "avg_daily_change": "decimal(12,4)",
        "total_volume_millions": "decimal(22,2)",
    },
)


def start_sector_totals_stream(
    warehouse: Warehouse, star: StarSchema, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `sector_totals` from a star schema with streaming facts.

    The state holds exact sums and counts per sector and month, so each fact is read only once and
    late data is never dropped.
    """
    total_volume = F.sum(F.col("volume").cast("decimal(20,0)"))
    totals_df = (
        star.with_company(star.dated_facts("year", "month"), "sector")
        .groupBy("sector", "year", "month")
        .agg(
            F.count("*").alias("bars"),
            exact_mean(F.sum("price_change"), F.count("price_change"), 4).alias(
                "avg_daily_change"
            ),
            in_millions(total_volume).alias("total_volume_millions"),
        )
    )
    overwrite_totals = warehouse.table(SECTOR_TOTALS).replace

    # Cap shuffle partitions: the count is fixed at first start, and each saves state in every batch.
    spark = star.facts.sparkSession
    num_partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        spark.sparkContext.defaultParallelism,
    )
    with settings(spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}):
        return start(
            warehouse,
            SECTOR_TOTALS.name,
            totals_df,
            overwrite_totals,
            every,
            output_mode="complete",
        )
