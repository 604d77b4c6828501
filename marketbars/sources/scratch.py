"""Working space in the shared folder named by `spark.checkpoint.dir`.

Intermediate results live there rather than on executors, so losing an executor loses nothing.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketbars.errors import SettingError
from marketbars.sources.folders import Folder, escape_glob

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local_session(spark):
            raise SettingError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="marketbars-")
        spark.conf.set(_CHECKPOINT_DIR_KEY, folder)
    return folder.rstrip("/")


class _ScratchFolder(Folder):
    """A unique subfolder of the checkpoint folder. The library never deletes any other folders."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        super().__init__(
            spark,
            f"{get_checkpoint_folder(spark)}/marketbars-{purpose}-{uuid.uuid4().hex}",
        )
        self.make()
        self._files.deleteOnExit(self._child("."))

    def keep(self, rows: DataFrame) -> DataFrame:
        path = f"{self.path}/data"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))

    def remove(self) -> None:
        self._files.delete(self._child("."), True)
        self._files.cancelDeleteOnExit(self._child("."))


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique subfolder of the checkpoint folder, deleted when the application exits."""
    return _ScratchFolder(spark, purpose).path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a scratch folder and read them back, truncating their lineage.

    Storing them as Parquet enables column pruning and gives Spark accurate sizes for join planning.
    """
    return _ScratchFolder(rows.sparkSession, "rows").keep(rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but as a context manager that deletes the data on exit."""
    folder = _ScratchFolder(rows.sparkSession, "rows")
    try:
        yield folder.keep(rows)
    finally:
        folder.remove()


class IterationCheckpointer:
    """Checkpoints the state of an iterative computation, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._latest: _ScratchFolder | None = None

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state. The previous one is deleted and can no longer be read."""
        folder = _ScratchFolder(rows.sparkSession, "state")
        state_df = folder.keep(rows)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return state_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lineage is kept, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
