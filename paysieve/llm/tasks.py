"""Helpers for processing text with Python inside Spark tasks, in batches of bounded size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

_SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 256
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Decode the texts lazily. Nulls become empty strings, and invalid UTF-8 bytes become U+FFFD."""
    return (
        (value.as_py() or b"").decode(errors="replace")
        for value in texts.cast(pa.large_binary())
    )


def make_text_udf(
    spark: SparkSession,
    func_factory: Callable[[], Callable[[str], Any]],
    return_type: str,
) -> Callable[[str], Column]:
    """Build a UDF that calls ``func_factory`` once per task and applies the result to each text from :func:`decode_texts`."""
    _set_default_batch_bytes(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for texts in batches:
            func = func or func_factory()
            yield pa.array(map(func, decode_texts(texts)), arrow_type, size=len(texts))
        _release_memory()

    return F.arrow_udf(apply, spark_type)


def map_columns(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence[Any]]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields its columns as lists, NumPy arrays or Arrow arrays."""
    _set_default_batch_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(apply, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about 1 MiB of data in ``column``. A single larger value is never split."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        slice_starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // _SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def enumerate_groups(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, for consecutive groups of the given sizes."""
    group_indices = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_indices,
        np.arange(len(group_indices))
        - (np.cumsum(group_sizes) - group_sizes)[group_indices],
    )


def _set_default_batch_bytes(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, since texts fill batches and each has several off-heap copies."""
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, _SLICE_BYTES)


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and each allocator would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
