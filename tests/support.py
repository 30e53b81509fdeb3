"""Helpers for building small test inputs and comparing results regardless of row order."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve import schemas
from paysieve.sources.datasets import DATASETS

START = datetime(2025, 3, 3, 10, tzinfo=timezone.utc)
NAN = math.nan


def timestamp_at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from ``START``, which is aligned to a window boundary."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def make_event(**overrides: Any) -> dict[str, Any]:
    """Build a synthetic payment event. The default values trigger no fraud rule."""
    defaults = {
        "transaction_id": "t",
        "user_id": "ann",
        "amount": 50.0,
        "currency": "USD",
        "merchant_id": "shop",
        "merchant_category": "dining",
        "country": "US",
        "city": "Springfield",
        "event_time": START,
        "is_fraud": False,
        "fraud_type": None,
        "user_avg_amount": 5000.0,
        "received_at": overrides.get("event_time") or START,
    }
    return {**defaults, **overrides}


def payload(**overrides: Any) -> str:
    """Serialize ``make_event(**overrides)`` as a JSON message payload."""
    content = {
        schemas.json_field_name(name): value
        for name, value in make_event(**overrides).items()
        if name != "received_at"
    }
    return json.dumps(
        content, default=lambda timestamp: str(timestamp.replace(tzinfo=None))
    )


def make_messages(
    payloads: Iterable[str | bytes | None], first_offset: int = 0, **overrides: Any
) -> list[dict[str, Any]]:
    """Build messages with consecutive offsets in one topic partition, one second apart."""
    return [
        {
            "topic_partition": 0,
            "msg_offset": offset,
            "msg_value": value.encode() if isinstance(value, str) else value,
            "broker_time": timestamp_at(seconds=offset),
            **overrides,
        }
        for offset, value in enumerate(payloads, first_offset)
    ]


def to_arrow_table(rows: Sequence[Mapping[str, Any]], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession,
    rows: Sequence[Mapping[str, Any]],
    schema: StructType = schemas.STORED_EVENT,
) -> DataFrame:
    """Create a DataFrame from rows, filling missing fields with null."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def add_parquet_file(
    directory: Path | str, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> Path:
    """Atomically add a Parquet file to a directory, so a stream never reads a partial file."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    name = f"{len(list(directory.iterdir())):04d}.parquet"
    pq.write_table(to_arrow_table(rows, schema), directory / f"_{name}")
    return (directory / f"_{name}").rename(directory / name)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return sorted(
        zip(*(result[name].to_pylist() for name in columns or result.column_names)),
        key=_sort_key,
    )


def collect_sorted_column(df: DataFrame, column: str) -> list[Any]:
    """Collect the values of one column in sorted order, nulls first."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert multiset equality. NaN equals NaN, and floats use a tolerance since summation order can vary."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for dataset in DATASETS:
            path = Path(dataset.path(data_dir))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(dataset.name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, statement: str, data_dir: str, ignored_columns: Sequence[str] = ()
) -> None:
    """Assert that ``df`` matches the result of a DuckDB query after dropping ``ignored_columns``."""
    actual = df.drop(*ignored_columns).toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def _values_equal(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return type(ours) is type(theirs) and ours == theirs


def _sort_key(row: tuple) -> tuple:
    def value_sort_key(value: Any) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9e}"))
        return (0, 0) if value is None else (1, value)

    return tuple(map(value_sort_key, row))
