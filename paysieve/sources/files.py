"""Helpers for small files, small inputs and directory listings on any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Maximum number of output partitions per input partition, to avoid creating tiny tasks.
_MAX_FAN_OUT = 8


def to_stream_glob(path: str) -> str:
    """Return a glob matching only ``path``. A streaming file source accepts a single file only as a glob."""
    parent, slash, name = str(path).rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"


def repartition_small_input(df: DataFrame, splits: int | None = None) -> DataFrame:
    """Repartition ahead of expensive work if the input splits would use at most half of the cores.

    Larger inputs are returned unchanged. For a stream, pass its expected number of file ``splits``.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = max(1, df.rdd.getNumPartitions() if splits is None else splits)
    return (
        df.repartition(min(cores, splits * _MAX_FAN_OUT)) if splits * 2 <= cores else df
    )


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration, since PySpark has no file system API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._spark = spark

    @property
    def uri(self) -> str:
        """The fully qualified URI, defaulting to the session's scheme and host."""
        return (
            self._files.makeQualified(self._new_path(self.path)).toUri().toASCIIString()
        )

    def subfolder(self, name: str) -> HadoopDirectory:
        """Return the subdirectory with the given name."""
        return HadoopDirectory(self._spark, f"{self.path}/{name}")

    @contextmanager
    def scratch(self, prefix: str, kept_once: str) -> Iterator[HadoopDirectory]:
        """Yield a uniquely named temporary subdirectory and delete it on exit.

        If the block fails after writing the marker file ``kept_once``, the subdirectory is retained.
        """
        name = f"{prefix}-{uuid.uuid4().hex}"
        temp_dir, succeeded = self.subfolder(name), False
        try:
            yield temp_dir
            succeeded = True
        finally:
            if succeeded or not temp_dir.exists(kept_once):
                # Delete the marker file first so that a partially deleted directory never looks complete.
                self._files.delete(temp_dir._child(kept_once), False)
                self._files.delete(self._child(name), True)

    def exists(self, name: str) -> bool:
        """Return whether a file or subdirectory with the given name exists."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._glob(pattern)
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last glob match, if any, without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file. A failure may leave it incomplete."""
        stream = self._files.create(self._child(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small file. Return False if it already exists."""
        temp_name = f"{name}.draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        temp_path = self._child(temp_name)
        target_path = self._child(name)
        if not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        ):
            return True
        if not self._files.exists(target_path):
            raise OSError(f"could not create {self.path}/{name}")
        return False

    def _glob(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")
