"""Helpers for starting streaming queries and replaying a stored table as a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.operators.balance import repartition_if_small
from marketbars.schemas import TableSpec, ddl
from marketbars.sources.folders import Folder
from marketbars.sources.scratch import create_scratch_folder
from marketbars.sources.warehouse import Warehouse

_MIN_ROWS_PER_FILE = 50_000
# Spark persists this ID in the checkpoint and sets it as a local property on the micro-batch thread.
_QUERY_ID_KEY = "sql.streaming.queryId"


def read_inbox(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Stream Parquet files from `folder`, which may be a glob pattern, regardless of file age."""
    reader = spark.readStream.schema(ddl(spec.columns)).option("maxFileAge", "36500d")
    return reader.parquet(folder)


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each micro-batch and a label stable on replay.

    The query is checkpointed in the warehouse under `name` and resumes on restart. If the checkpoint
    is lost, it starts over with labels that do not collide with earlier batches. It processes the
    available data and stops, unless `every` sets a trigger interval such as `1 minute`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(_QUERY_ID_KEY)
        batch_handler(batch_df, f"{name}-{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def replay(
    df: DataFrame,
    spec: TableSpec,
    arrival_column: str,
    start_stream: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Backfill a stream from stored rows, ordered by `arrival_column`.

    Rows are moved to an input folder in batches of similar size. After each move, the stream
    resumes from its checkpoint, processes the batch and stops.
    """
    spark = df.sparkSession
    scratch_dir = Folder(spark, create_scratch_folder(spark, f"{spec.name}-replay"))
    row_count, batch_id_expr = _split_into_batches(
        df, arrival_column, spec.columns[arrival_column], num_batches
    )
    writer = (
        repartition_if_small(df)
        .withColumn("delivery", batch_id_expr)
        .write.partitionBy("delivery")
    )
    # Only a few tasks write each batch, so cap the file size to let all cores read it in parallel.
    rows_per_file = row_count // (num_batches * spark.sparkContext.defaultParallelism)
    writer.save(
        f"{scratch_dir.path}/waiting",
        "parquet",
        maxRecordsPerFile=max(rows_per_file, _MIN_ROWS_PER_FILE),
    )
    scratch_dir.make("inbox")
    for batch_id in range(num_batches):
        if scratch_dir.exists(f"waiting/delivery={batch_id}"):
            scratch_dir.rename(f"waiting/delivery={batch_id}", f"inbox/{batch_id}")
            start_stream(
                read_inbox(spark, f"{scratch_dir.path}/inbox/*", spec)
            ).awaitTermination()


def _split_into_batches(
    df: DataFrame, arrival_column: str, arrival_type: str, num_batches: int
) -> tuple[int, Column]:
    """Return the row count and a zero-based batch ID column based on `arrival_column` quantiles."""
    quantiles = F.percentile_approx(
        arrival_column, [i / num_batches for i in range(num_batches)], 100
    )
    # Collect the boundaries as strings to avoid Python and session time zone conversions.
    row_count, boundaries = df.agg(
        F.count("*"), quantiles.cast("array<string>")
    ).first()
    comparisons = (
        f"int({arrival_column} >= CAST('{boundary}' AS {arrival_type}))"
        for boundary in (boundaries or [])[1:]
    )
    return row_count, F.expr(" + ".join(["0", *comparisons]))
