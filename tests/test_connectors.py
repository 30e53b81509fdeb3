"""Tests for Kafka and Delta connector options. Calls are mocked, so neither connector has to be installed."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from paysieve.schemas import MESSAGE
from paysieve.session import get_shared_dir
from paysieve.sources.tables import DeltaTable, IdempotencyKey, check_table_requirements
from paysieve.sources.topics import LATEST, KafkaTopic
from tests.support import collect_sorted_column

TOPIC = KafkaTopic("broker:9092", "transactions", {"kafka.retries": "9"})


@pytest.fixture
def asked(spark, monkeypatch):
    """Capture the options passed to readers and writers. ``load`` returns one stub record; ``save`` is a no-op."""
    captured_options = {}
    stub_df = spark.sql(
        "SELECT X'61' AS key, X'7B7D' AS value, 3 AS partition, 7L AS offset, now() AS timestamp, current_date() AS day"
    )

    def capture_options(self, path=None, **options):
        captured_options.update(options)
        return self

    for io_class in (DataFrameReader, DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(
            io_class, "format", lambda self, name: capture_options(self, format=name)
        )
        monkeypatch.setattr(io_class, "options", capture_options)
    monkeypatch.setattr(DataFrameReader, "load", lambda self, path=None: stub_df)
    monkeypatch.setattr(DataStreamReader, "load", lambda self: stub_df)
    monkeypatch.setattr(DataFrameWriter, "save", capture_options)
    return captured_options


def test_kafka_stream_sets_starting_offsets_and_tolerates_data_loss(spark, asked):
    assert TOPIC.stream(spark, LATEST).schema.simpleString() == MESSAGE.simpleString()
    expected = {
        "format": "kafka",
        "subscribe": "transactions",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert expected.items() <= asked.items()


def test_kafka_writes_wait_for_all_replicas(spark, asked):
    TOPIC.publish(TOPIC.read(spark))
    assert {
        "topic": "transactions",
        "kafka.acks": "all",
        "kafka.retries": "9",
    }.items() <= asked.items()


def test_delta_append_sets_idempotency_options(spark, asked):
    DeltaTable(spark, "table").append(spark.range(1), IdempotencyKey("stream", 4))
    assert asked == {
        "format": "delta",
        "mode": "append",
        "mergeSchema": True,
        "txnAppId": "stream",
        "txnVersion": 4,
    }


def test_delta_rewrite_overwrites_only_selected_partitions(spark, asked):
    DeltaTable(spark, "table", "day").rewrite(lambda df: df, [date(2025, 3, 3), None])
    assert (asked["mode"], asked["replaceWhere"]) == (
        "overwrite",
        "`day` IN ('2025-03-03') OR `day` IS NULL",
    )


def test_reports_missing_delta_requirements(spark, tmp_path):
    with pytest.raises(
        RuntimeError,
        match="delta-spark.*spark.sql.extensions=.*spark.sql.catalog.spark_catalog=",
    ):
        check_table_requirements(DeltaTable(spark, tmp_path))


def test_partition_values_are_quoted(spark):
    names = spark.sql(r"VALUES ('it\'s'), ('a\\'), ('other') AS names(name)")
    filtered = names.filter(
        DeltaTable(spark, "table", "name").predicate(["it's", "a\\"])
    )
    assert collect_sorted_column(filtered, "name") == ["a\\", "it's"]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
