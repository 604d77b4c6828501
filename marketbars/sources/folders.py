"""A minimal wrapper around the Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat paths as patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, as Spark reports it for files in this folder."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """List the paths that match `pattern`. Both are relative to this folder."""
        statuses = self._files.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        # Concatenate the paths in the JVM so that a single Py4J call fetches them all.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        depth = pattern.count("/") + 1
        return [
            "/".join(path.split("/")[-depth:])
            for path in path_seq.mkString("\0").split("\0")
        ]

    def leaves(self) -> list[str]:
        """Recursively list all files and empty folders, including hidden ones."""
        leaves, pattern = set(), "*"
        while entries := self.glob(pattern):
            leaves -= {name.rpartition("/")[0] for name in entries}
            leaves.update(entries)
            pattern += "/*"
        return sorted(leaves)

    def is_file(self, name: str) -> bool:
        return self._files.getFileStatus(self._child(name)).isFile()

    def modified_millis(self, name: str) -> int:
        return self._files.getFileStatus(self._child(name)).getModificationTime()

    def exists(self, name: str = ".") -> bool:
        """Return whether this folder, or the named entry inside it, exists."""
        return self._files.exists(self._child(name))

    def make(self, name: str = ".") -> None:
        """Create this folder, or the named subfolder, if it does not exist."""
        self._files.mkdirs(self._child(name))

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination exists."""
        src = self._child(name)
        dst = self._child(new_name)
        if self._files.exists(dst) or not self._files.rename(src, dst):
            raise OSError(f"could not create {self.path}/{new_name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
