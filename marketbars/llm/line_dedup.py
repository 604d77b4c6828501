"""Cross-document line deduplication using LSM-style sorted runs of line hashes.

Documents are ingested in sequential batches. Each batch's line counts are anti-joined against the
stored runs with a sort-merge join to exclude lines already known to be common, and the rest are
written as a new run. Once a level has enough runs, they are compacted into one run at the next
level. All runs are bucketed and sorted by hash in the same way, so the joins do not shuffle them.
Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.errors import DataError
from marketbars.llm.frames import document_key, unique_column_name
from marketbars.sources.folders import Folder
from marketbars.sources.scratch import materialize, create_scratch_folder

_ASCII_WHITESPACE = " \t\n\v\f\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class SortedRun(NamedTuple):
    """Metadata for a sorted run holding the line counts of batches `first` through `last`.

    `serial` prevents path collisions with directories left behind by interrupted writes.
    """

    level: int
    first: int
    last: int
    buckets: int
    serial: int = 0

    @property
    def name(self) -> str:
        return "-".join(map(str, ("run", *self)))


class LineIndex:
    """Persistent index of each line's document frequency, counted until it reaches `min_documents`.

    Runs are stored under `path` and can be reused by later applications. A run is active from when
    it is committed until a compacted run supersedes it. `buckets` applies only to a new index and
    defaults to the number of shuffle partitions. Concurrent writers are not supported.

    Runs in use are registered as tables in the Spark catalog. When used as a context manager, the
    index drops those tables on exit but keeps the data files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = 10,
        fanout: int = 4,
        buckets: int | None = None,
    ) -> None:
        if min_documents < 1 or fanout < 2:
            raise ValueError(
                "a line needs at least one document, and a compaction two runs"
            )
        self._spark = spark
        self._min_documents = min_documents
        self._fanout = fanout
        # Counting stops at the threshold, so runs built with another threshold cannot be reused.
        self._folder = Folder(spark, f"{path}/from-{min_documents}-documents")
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._entries: set[str] = set()

    def __enter__(self) -> LineIndex:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._entries:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._entries.pop()}")

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first."""
        names = (path.split("/")[0] for path in self._folder.glob("run-*/_SUCCESS"))
        committed_runs = (SortedRun(*map(int, name.split("-")[1:])) for name in names)
        active_runs: list[SortedRun] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, hashed: DataFrame) -> None:
        """Index a batch of `hash_lines` output. Batch ids start at zero; replays are ignored."""
        runs = self.runs()
        next_batch_id = runs[-1].last + 1 if runs else 0
        if batch_id > next_batch_id:
            raise DataError(
                f"batch {next_batch_id} must be added before batch {batch_id}"
            )
        if batch_id == next_batch_id:
            new_run = SortedRun(
                0, batch_id, batch_id, runs[0].buckets if runs else self._buckets
            )
            # Filter after the explode so that the hashes are computed only once.
            lines = hashed.selectExpr(
                "explode_outer(array_distinct(line_hashes)) AS hex"
            )
            counts = (
                lines.filter("hex IS NOT NULL")
                .groupBy(F.unhex("hex").alias("line_hash"))
                .agg(F.count("*").alias("n_documents"))
            )
            for run in runs:
                common = self._read(run).filter(
                    F.col("n_documents") >= self._min_documents
                )
                counts = counts.join(common.hint("merge"), "line_hash", "left_anti")
            self._write(new_run, counts)
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return the `line_hash` of each line seen in at least `min_documents` documents so far."""
        runs = self.runs()
        if not runs:
            return self._spark.sql("SELECT X'' AS line_hash LIMIT 0")
        common = self._merged(runs).filter(F.col("n_documents") >= self._min_documents)
        return common.select("line_hash")

    def _compact(self) -> None:
        while len(candidates := self.runs()[-self._fanout :]) == self._fanout:
            oldest, newest = candidates[0], candidates[-1]
            if oldest.level != newest.level:
                return
            compacted_run = oldest._replace(level=oldest.level + 1, last=newest.last)
            self._write(compacted_run, self._merged(candidates))

    def _merged(self, runs: list[SortedRun]) -> DataFrame:
        """Merge runs newest (smallest) first, so that only intermediate results are shuffled."""
        return reduce(_add_counts, map(self._read, reversed(runs)))

    def _write(self, run: SortedRun, counts: DataFrame) -> None:
        run = run._replace(serial=len(self._folder.glob("run-*")))
        writer = counts.write.bucketBy(run.buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(self._table(run), "parquet", path=self._path(run))

    def _read(self, run: SortedRun) -> DataFrame:
        """Read a run as a table, since Spark only gets bucketing metadata from the catalog."""
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table(run)} (line_hash binary, n_documents bigint) "
            f"USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash) "
            f"INTO {run.buckets} BUCKETS LOCATION :path",
            args={"path": self._path(run)},
        )
        return self._spark.table(self._table(run))

    def _path(self, run: SortedRun) -> str:
        return f"{self._folder.uri()}/{run.name}"

    def _table(self, run: SortedRun) -> str:
        name = f"line_run_{hashlib.sha256(self._path(run).encode()).hexdigest()[:32]}"
        self._entries.add(name)
        return name


def hash_lines(documents: DataFrame) -> DataFrame:
    """Return each document's `key` and 128-bit `line_hashes`, with nulls for blank lines.

    Before hashing, each line is trimmed of ASCII whitespace and its ASCII letters are lowercased.
    """
    trimmed = F.transform(
        _split_lines(), lambda line: F.btrim(line, F.lit(_ASCII_WHITESPACE))
    )
    hashes = F.transform(
        trimmed, lambda line: F.when(line != "", F.md5(_lower_ascii(line)))
    )
    return documents.select(document_key().alias("key"), hashes.alias("line_hashes"))


def remove_lines(
    documents: DataFrame, hashed: DataFrame, hashes_to_drop: DataFrame
) -> DataFrame:
    """Remove the lines whose `line_hash` is in `hashes_to_drop` from each document.

    `hashed` must be the output of `hash_lines(documents)`. The line-level join uses only hashes,
    and adaptive query execution handles skew from very common lines. The text is then shuffled at
    most once, by document key.
    """
    key_col = unique_column_name(documents, "key")
    dropped_col = unique_column_name(documents, "dropped")
    dropped_positions = (
        hashed.selectExpr("key", "posexplode(line_hashes) AS (position, hex)")
        .selectExpr("key", "position", "unhex(hex) AS line_hash")
        .join(hashes_to_drop.hint("merge"), "line_hash", "left_semi")
        .groupBy(F.col("key").alias(key_col))
        .agg(F.sort_array(F.collect_set("position")).alias(dropped_col))
    )
    lines_col = unique_column_name(documents, "lines")
    retained_slices = F.zip_with(
        F.array_prepend(F.col(dropped_col), -1),
        F.array_append(F.col(dropped_col), F.size(lines_col)),
        lambda prev_pos, next_pos: F.slice(
            lines_col, prev_pos + 2, next_pos - prev_pos - 1
        ),
    )
    return (
        documents.withColumn(key_col, document_key())
        .join(dropped_positions, key_col, "left")
        .withColumns(
            {
                lines_col: _split_lines(),
                dropped_col: F.coalesce(dropped_col, F.array().cast("array<int>")),
            }
        )
        .withColumns(
            {
                "text": F.when(F.size(dropped_col) == 0, F.col("text")).otherwise(
                    F.array_join(F.flatten(retained_slices), "\n")
                ),
                "n_lines": F.size(lines_col).cast("bigint"),
                "n_dropped": F.size(dropped_col).cast("bigint"),
            }
        )
        .drop(key_col, dropped_col, lines_col)
    )


def drop_common_lines(
    documents: DataFrame, min_documents: int = 10, batches: int = 3, fanout: int = 2
) -> DataFrame:
    """Remove the lines that appear in at least `min_documents` documents.

    `text` holds the remaining lines unchanged, `n_lines` is the original line count and `n_dropped`
    is the number removed. The corpus is loaded into a new index in `batches` batches, which limits
    shuffle size and the work lost on failure. Lines are removed only after indexing completes, so
    they are also removed from the earliest documents.

    Blank lines are always kept. A null or empty text counts as one blank line and is returned
    unchanged. Every row counts as a document, even with a null or duplicate `doc_id`, and a line
    repeated within a document counts once. Empty input gives an empty result.
    """
    if batches < 1:
        raise ValueError("the corpus must enter in at least one batch")
    spark = documents.sparkSession
    hashed = materialize(hash_lines(documents))
    with LineIndex(
        spark, create_scratch_folder(spark, "lines"), min_documents, fanout
    ) as index:
        for batch_id in range(batches):
            index.add(
                batch_id,
                hashed.filter(F.pmod(F.xxhash64("key"), F.lit(batches)) == batch_id),
            )
        common = materialize(index.common_lines())
    return remove_lines(documents, hashed, common)


def _add_counts(newer: DataFrame, older: DataFrame) -> DataFrame:
    joined = newer.join(
        older.toDF("line_hash", "n_older").hint("merge"), "line_hash", "full"
    )
    return joined.selectExpr(
        "line_hash", "nvl(n_documents, 0) + nvl(n_older, 0) AS n_documents"
    )


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only.

    `lower` is much faster than `translate`, but is only correct here when all letters are ASCII.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
