"""Shared fixtures: a local Spark session and the input data directories."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from paysieve.operators.skew import HOT_KEY_ROWS
from paysieve.session import build_session, scoped_conf
from paysieve.sources.tables import ParquetTable
from tests.awkward import write_edge_case_tables

_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            # On a local disk, the default checkpoint file manager spawns several processes per state file.
            "spark.sql.streaming.checkpointFileManagerClass": _CHECKPOINT_FILE_MANAGER,
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def eager_salting(spark):
    """Treat any key with over 50 rows as hot, so that small inputs exercise the skew-handling code paths."""
    with scoped_conf(spark, {HOT_KEY_ROWS: "50"}):
        yield


@pytest.fixture
def failing_commit(monkeypatch):
    """Return a context manager that makes writes to a given table fail after writing half of the rows."""
    original_write = ParquetTable._write

    @contextmanager
    def fail_writes_to(path):
        def write_or_fail(table, df, mode):
            if table.path != path:
                return original_write(table, df, mode)
            original_write(table, df.limit(df.count() // 2), mode)
            raise OSError("disk full")

        with monkeypatch.context() as patch:
            patch.setattr(ParquetTable, "_write", write_or_fail)
            yield

    return fail_writes_to


@pytest.fixture
def foreign_time_zone(spark):
    """Use a session time zone with a half-hour UTC offset and a DST transition in March."""
    with scoped_conf(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield
