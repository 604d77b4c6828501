"""JSON price documents, one per file, laid out as `<folder>/<run date>/<symbol>.json`.

Spark's readers skip empty files and names that start with a dot or an underscore. These files are
found by listing the file system directly, then copied to a scratch folder so Spark can read them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.errors import MissingRunError
from marketbars.operators.keys import absent_from
from marketbars.sources.folders import Folder, escape_glob
from marketbars.sources.scratch import create_scratch_folder

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_COPY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modificationTime": pa.timestamp("us", "UTC"),
        "content": pa.binary(),
    }
)
_MAX_BATCH_BYTES = 32 << 20


class JsonFileSource:
    """Reader for the files under `folder`, for a single run date or for all runs."""

    def __init__(
        self, spark: SparkSession, folder: str, run_date: dt.date | None = None
    ) -> None:
        self._spark = spark
        self._prefix = f"raw/{run_date}" if run_date else "raw"
        self._folder = Folder(spark, f"{folder.rstrip('/')}/{run_date or ''}")

    def read(self) -> DataFrame:
        """Read the `path`, `modified_at` and full `body` of every file.

        Raises:
            MissingRunError: No files were found.
        """
        if self._folder.exists():
            files_df = self.seen_by_spark()
            if skipped_names := self.absent_from(files_df):
                files_df = files_df.unionByName(self.read_named(skipped_names))
            if not files_df.isEmpty():
                return files_df
        raise MissingRunError(f"{self._folder.path} holds no files")

    def seen_by_spark(self) -> DataFrame:
        """Read only the files that are visible to Spark's readers."""
        path = escape_glob(self._folder.path)
        return self._as_raw(
            self._spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        )

    def stream(self, files_per_batch: int = 50_000) -> DataFrame:
        """Stream the files that are visible to Spark's readers, oldest first."""
        files_df = self._spark.readStream.load(
            escape_glob(self._folder.path),
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            # Process late-arriving files even if they are far older than the newest one.
            maxFileAge="36500d",
        )
        return self._as_raw(files_df)

    def absent_from(self, known_df: DataFrame) -> list[str]:
        """List the names of the files on the file system whose `path` is not in `known_df`."""
        names = pa.table({"name": pa.array(self._folder.leaves(), pa.string())})
        path = F.concat(F.lit(f"{self._prefix}/"), "name")
        listing_df = self._spark.createDataFrame(names).withColumn("path", path)
        missing_df = absent_from(listing_df, known_df, ["path"])
        return sorted(
            row.name for row in missing_df.collect() if self._folder.is_file(row.name)
        )

    def read_named(self, names: list[str]) -> DataFrame:
        """Read the named files, including any that Spark would skip."""
        staging_dir = create_scratch_folder(self._spark, "files")
        for batch in self._chunks(names):
            self._spark.createDataFrame(batch).write.parquet(staging_dir, mode="append")
        return self._as_raw(
            self._spark.read.schema(_BINARY_FILE_SCHEMA).parquet(
                escape_glob(staging_dir)
            )
        )

    def _chunks(self, names: list[str]) -> Iterator[pa.Table]:
        root = self._folder.uri()
        rows = []
        batch_bytes = 0
        for name in names:
            content = self._folder.read_bytes(name)
            rows.append(
                (f"{root}/{name}", 1000 * self._folder.modified_millis(name), content)
            )
            batch_bytes += len(content) + len(name)
            if batch_bytes >= _MAX_BATCH_BYTES or name == names[-1]:
                yield pa.Table.from_struct_array(
                    pa.array(rows, pa.struct(_FILE_COPY_SCHEMA))
                )
                rows, batch_bytes = [], 0

    def _as_raw(self, files_df: DataFrame) -> DataFrame:
        relative_path = F.substr("path", F.length(F.lit(self._folder.uri())) + 1)
        return files_df.select(
            F.concat(F.lit(self._prefix), relative_path).alias("path"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
            F.col("content").cast("string").alias("body"),
        )
