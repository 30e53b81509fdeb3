"""The working directory for a job's tables and checkpoint."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from paysieve.session import get_shared_dir
from paysieve.sources.files import HadoopDirectory
from paysieve.sources.tables import DEFAULT_BUCKETS, ParquetTable


class Workspace:
    """A working directory at ``root`` that persists a job's state between runs.

    If ``root`` is omitted, a new directory under the session's shared directory is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(
            root or f"{get_shared_dir(spark).rstrip('/')}/paysieve/{uuid.uuid4().hex}"
        ).rstrip("/")
        self.checkpoint = self.path("checkpoint")

    def path(self, name: str) -> str:
        """Return a path inside the workspace."""
        return f"{self.root}/{name}"

    def new_path(self, name: str) -> str:
        """Return a unique path inside the workspace."""
        return self.path(f"{name}-{uuid.uuid4().hex}")

    def made_once(self, name: str, materialize: Callable[[str], None]) -> str:
        """Return the path written by ``materialize(path)``, calling it only if it has not already succeeded."""
        root = HadoopDirectory(self.spark, self.root)
        marker_file = f"{name}.done"
        if not root.exists(marker_file):
            path = self.new_path(name)
            materialize(path)
            root.create_text(marker_file, path.rpartition("/")[2])
        return self.path(root.read_text(marker_file))

    def table(
        self,
        name: str,
        partition_by: str | None = None,
        bucket_by: Sequence[str] = (),
        buckets: int = DEFAULT_BUCKETS,
    ) -> ParquetTable:
        """Return a Parquet table inside the workspace."""
        return ParquetTable(
            self.spark, self.path(name), partition_by, bucket_by, buckets
        )
