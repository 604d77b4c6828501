"""A table stored as a sequence of standard Spark outputs, one new folder per write.

    fact_stock_prices/
        write=000001-replace-import/trade_month=2026-05-01/part-...parquet
        write=000002-append-batches/trade_month=2026-05-01/part-...parquet

Readers only use folders that contain Spark's `_SUCCESS` marker, so writes are atomic, even on
object stores. Files are never modified or deleted, so a DataFrame is a stable snapshot and a job
can write to the table it reads. Only one application may write to a table at a time; its threads
may write concurrently as long as they affect disjoint rows.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from marketbars.errors import DataError
from marketbars.schemas import TableSpec, ddl
from marketbars.sources.folders import Folder, escape_glob

APPEND = "append"
REWRITE = "rewrite"
REPLACE = "replace"
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_DEFINITION_FILE = "_definition.json"
_SUCCESS_FILE = "_SUCCESS"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITE_NUMBER_LOCK = threading.RLock()


@dataclass(frozen=True, order=True)
class TableWrite:
    """A single write to a table. Its label lets a restarted job detect completed work."""

    number: int
    mode: str
    label: str

    @property
    def name(self) -> str:
        return f"write={self.number:06d}-{self.mode}-{self.label}"

    @classmethod
    def from_path(cls, path: str) -> TableWrite:
        number, mode, label = path.split("/")[0].removeprefix("write=").split("-", 2)
        return cls(int(number), mode, label)


@dataclass(frozen=True)
class TablePart:
    """The folder of data files produced by one write for one partition."""

    write: TableWrite
    partition: dt.date | None
    path: str

    @classmethod
    def from_path(cls, path: str) -> TablePart:
        value = path.partition("/")[2].partition("=")[2]
        partition = (
            None if value in ("", _NULL_PARTITION) else dt.date.fromisoformat(value)
        )
        return cls(TableWrite.from_path(path), partition, path)


class Table:
    """The table described by `spec`, stored at `<root>/<spec.name>`.

    `after_write` is called with the table after each committed write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        after_write: Callable[[Table], None] | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, f"{root}/{spec.name}")
        self._after_write = after_write
        self._is_created = False

    def exists(self) -> bool:
        """Return whether the table has been created, explicitly or by its first write."""
        return self.folder.exists(_DEFINITION_FILE)

    def definition(self) -> TableSpec | None:
        """Return the spec the table was created with, or None if it does not exist."""
        return (
            TableSpec.from_json(self.folder.read_text(_DEFINITION_FILE))
            if self.exists()
            else None
        )

    def create(self) -> None:
        """Store the table's schema and constraints if the table does not exist.

        Raises:
            DataError: The table exists with a different schema, so new rows would be misread.
        """
        with _WRITE_NUMBER_LOCK:
            if not self._is_created and not self._define():
                if self.definition().stored_columns != self.spec.stored_columns:
                    raise DataError(
                        f"{self.folder.path} was created with other columns"
                    )
            self._is_created = True

    def writes(self, up_to: TableWrite | None = None) -> list[TableWrite]:
        """List committed writes, oldest first, optionally stopping at `up_to` (inclusive)."""
        return list(self._finished_writes(up_to))

    def has_write(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(write.label == label for write in self.writes())

    def path_of(self, write: TableWrite) -> str:
        """Return the output path of a write, which any tool can read as a plain dataset."""
        return f"{self.folder.path}/{write.name}"

    def parts(self, up_to: TableWrite | None = None) -> list[TablePart]:
        """List the parts in the current snapshot, or as of the write `up_to`, oldest first."""
        parts: list[TablePart] = []
        rewritten: set[dt.date | None] = set()
        for write, write_parts in reversed(self._finished_writes(up_to).items()):
            parts[:0] = [
                part for part in write_parts if part.partition not in rewritten
            ]
            if write.mode == REPLACE:
                break
            if write.mode == REWRITE:
                rewritten.update(part.partition for part in write_parts)
        return parts

    def partitions(self) -> set[dt.date | None]:
        """Return the existing partitions without scanning any data."""
        return {part.partition for part in self.parts()}

    def obsolete_folders(self) -> list[str]:
        """List the folders of failed and fully superseded writes, oldest first.

        They can be deleted in that order while no job is writing or reading an earlier snapshot.
        """
        committed = self.writes()
        if not committed:
            return []
        active_writes = {part.write for part in self.parts(up_to=committed[-1])}
        earlier_writes = (
            write for write in self._started_writes() if write < committed[-1]
        )
        return [
            self.path_of(write)
            for write in earlier_writes
            if write not in active_writes
        ]

    def read(self, partitions: Collection[dt.date | None] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        return self.read_parts(
            part
            for part in self.parts()
            if partitions is None or part.partition in partitions
        )

    def read_parts(self, parts: Iterable[TablePart]) -> DataFrame:
        """Read the given parts. With no parts, return an empty DataFrame with the full schema."""
        columns = self.spec.stored_columns
        paths = [escape_glob(f"{self.folder.path}/{part.path}") for part in parts]
        if not paths:
            null_columns = (
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")
        reader = self.spark.read.schema(ddl(columns)).options(**self.spec.options)
        rows = reader.load(paths, self.spec.file_format, basePath=self.folder.path)
        return rows.selectExpr(*columns)

    def append(self, rows: DataFrame, label: str) -> TableWrite:
        """Append `rows` to the table."""
        return self._write(rows, self._next_write(APPEND, label))

    def replace(self, rows: DataFrame, label: str) -> TableWrite:
        """Overwrite the entire table with `rows`."""
        return self._write(rows, self._next_write(REPLACE, label))

    def rewrite(
        self, rows: DataFrame, label: str, partitions: Iterable[dt.date | None] = ()
    ) -> TableWrite:
        """Overwrite the partitions present in `rows`, leaving the others unchanged.

        The given `partitions` are also overwritten, even if that leaves them empty.
        """
        write = self._next_write(REWRITE, label)
        for partition in partitions:
            self.folder.make(
                f"{write.name}/{self.spec.partition}={partition or _NULL_PARTITION}"
            )
        return self._write(rows, write)

    def _define(self) -> bool:
        """Write the definition. Return False if it exists or another application wins the race."""
        if self.exists():
            return False
        try:
            self.folder.create_text(_DEFINITION_FILE, self.spec.to_json())
        except OSError:
            if self.exists():
                return False
            raise
        return True

    def _started_writes(self) -> list[TableWrite]:
        return sorted(
            TableWrite.from_path(path) for path in self.folder.glob("write=*")
        )

    def _next_write(self, mode: str, label: str) -> TableWrite:
        # Include uncommitted writes: their folders may contain data and must never be reused.
        with _WRITE_NUMBER_LOCK:
            self.create()
            last_number = max(
                (write.number for write in self._started_writes()), default=0
            )
            write = TableWrite(last_number + 1, mode, label)
            self.folder.make(write.name)
        return write

    def _finished_writes(
        self, up_to: TableWrite | None
    ) -> dict[TableWrite, list[TablePart]]:
        """Map each committed write to its parts, using a single file listing."""
        committed, parts = [], defaultdict(list)
        for path in self.folder.glob(f"write=*/{{{_SUCCESS_FILE},*=*}}"):
            folder, _, name = path.partition("/")
            if name == _SUCCESS_FILE:
                committed.append(TableWrite.from_path(folder))
            if name != _SUCCESS_FILE or not self.spec.partition:
                part = TablePart.from_path(path if self.spec.partition else folder)
                parts[part.write].append(part)
        return {
            write: parts[write]
            for write in sorted(committed)
            if not up_to or write <= up_to
        }

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        spec = self.spec
        rows = rows.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in spec.stored_columns.items()
            )
        )
        if spec.sort_by:
            rows = rows.sortWithinPartitions(*spec.partition_columns, *spec.sort_by)
        writer = (
            rows.write.mode("append").format(spec.file_format).options(**spec.options)
        )
        return writer.option(SUCCESS_MARKER_KEY, "true").partitionBy(
            *spec.partition_columns
        )

    def _write(self, rows: DataFrame, write: TableWrite) -> TableWrite:
        self._writer(rows).save(self.path_of(write))
        if self._after_write:
            self._after_write(self)
        return write


def discover_tables(spark: SparkSession, root: str) -> dict[str, Table]:
    """Load the tables under `root` from their stored definitions, keyed by name."""
    folder = Folder(spark, root)
    definitions = map(folder.read_text, folder.glob(f"*/{_DEFINITION_FILE}"))
    return {
        spec.name: Table(spark, root, spec)
        for spec in map(TableSpec.from_json, definitions)
    }
