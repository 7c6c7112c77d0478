"""File and directory helpers for any file system that Spark can read."""

import hashlib
import re
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._apache = spark._jvm.org.apache
        self._new_path = self._apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_folder(self, name: str = ".") -> bool:
        """Return whether this path, or its child ``name``, is a directory."""
        return self._system.isDirectory(self._new_path(self._path, name))

    def create_folder(self, name: str = ".") -> None:
        """Create this directory, or its child ``name``, and any parents, if they don't exist."""
        self._system.mkdirs(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small text file in this directory."""
        with closing(self._system.open(self._new_path(self._path, name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a file in this directory, overwriting any existing content."""
        with closing(self._system.create(self._new_path(self._path, name))) as stream:
            stream.write(text.encode())

    def fingerprint(self) -> str:
        """Return a hash of the path, its modification time, file count and total size."""
        status = self._system.getFileStatus(self._path)
        summary = self._system.getContentSummary(self._path)
        metadata = (
            status.getPath().toString(),
            status.getModificationTime(),
            summary.getFileCount(),
            summary.getLength(),
        )
        return hashlib.sha256(repr(metadata).encode()).hexdigest()[:20]

    def partition_names(self, column: str, subfolder: str = ".") -> list[str]:
        """List the ``<column>=<value>`` entries in this directory or ``subfolder``. Values must not contain commas."""
        folder = self._new_path(self._path, subfolder)
        if not self._system.isDirectory(folder):
            return []
        # Fetch the listing as one string: a Py4J call per entry would be slow for thousands of entries.
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(folder)
        )
        return re.findall(
            rf"/({column}=[^/,]*)[,}}]",
            self._apache.commons.lang3.ArrayUtils.toString(paths),
        )

    def rename_child(self, old_name: str, new_name: str) -> bool:
        """Rename a subdirectory. Return False if another writer created the target or moved the source first."""
        source = self._new_path(self._path, old_name)
        target = self._new_path(self._path, new_name)
        if self._system.exists(target):
            return False
        if self._system.rename(source, target):
            # If the target directory was created concurrently, Hadoop moves the source inside it.
            nested = self._new_path(target, source.getName())
            if not self._system.exists(nested):
                return True
            if self._system.rename(nested, source):
                return False
        elif self._system.exists(target) or not self._system.exists(source):
            return False
        raise OSError(f"Could not rename {source.toString()} to {new_name}.")
