"""Message topics backed by Kafka or by files.

Every topic is read with the :data:`paysieve.schemas.MESSAGE` schema and publishes rows with
``msg_key`` and ``msg_value`` columns, so jobs do not depend on the backend.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, ClassVar

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from paysieve.schemas import MESSAGE
from paysieve.sources.files import (
    HadoopDirectory,
    repartition_small_input,
    to_stream_glob,
)

EARLIEST = "earliest"
LATEST = "latest"

# The low 33 bits of monotonically_increasing_id hold the row number within a task.
_ROWS_PER_TASK = 1 << 33

# Tolerate expired offsets, and split large Kafka partitions across tasks.
_KAFKA_READ_OPTIONS = {"failOnDataLoss": "false", "maxRecordsPerPartition": "500000"}
_KAFKA_WRITE_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3"}

# Default micro-batch size limit for file sources, unless the topic's options set one.
_FILE_BATCH_BYTES = 64 << 30


class Topic(ABC):
    """A log of keyed messages."""

    # Whether a new stream can start at the latest offset. If not, the consumer must skip the backlog itself.
    can_seek: ClassVar[bool] = False

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""

    @abstractmethod
    def stream(
        self, spark: SparkSession, start_position: str = EARLIEST, at_once: bool = False
    ) -> DataFrame:
        """Read messages as a stream, skipping any that expired before they were read.

        Files are unordered, so splitting a backlog into micro-batches can put rows behind the watermark.
        Set ``at_once`` to read all available files in a single micro-batch.
        """

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Append messages."""


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package; ``options`` are passed to that connector."""

    bootstrap_servers: str
    topic: str
    options: Mapping[str, Any] = field(default_factory=dict)

    can_seek: ClassVar[bool] = True

    def read(self, spark: SparkSession) -> DataFrame:
        options = self._options({"subscribe": self.topic, **_KAFKA_READ_OPTIONS})
        return self._as_messages(spark.read.format("kafka").options(**options).load())

    def stream(
        self, spark: SparkSession, start_position: str = EARLIEST, at_once: bool = False
    ) -> DataFrame:
        options = self._options(
            {
                "subscribe": self.topic,
                "startingOffsets": start_position,
                **_KAFKA_READ_OPTIONS,
            }
        )
        return self._as_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        options = self._options({"topic": self.topic, **_KAFKA_WRITE_OPTIONS})
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**options).mode("append").save()

    def _options(self, defaults: Mapping[str, str]) -> dict[str, Any]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **defaults,
            **self.options,
        }

    @staticmethod
    def _as_messages(records: DataFrame) -> DataFrame:
        return records.select(
            F.col("partition").cast("long").alias("topic_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            F.col("timestamp").alias("broker_time"),
        )


@dataclass(frozen=True)
class _FileTopic(Topic):
    """A topic backed by a file or directory. ``options`` are passed to Spark's file source."""

    path: str
    options: Mapping[str, Any] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return repartition_small_input(
            self._load(spark.read.options(**self.options), self.path)
        )

    def stream(
        self, spark: SparkSession, start_position: str = EARLIEST, at_once: bool = False
    ) -> DataFrame:
        reader = spark.readStream.option("ignoreMissingFiles", True).options(
            **self.options
        )
        if not at_once and not any(
            name.lower().endswith("pertrigger") for name in self.options
        ):
            reader = reader.option("maxBytesPerTrigger", _FILE_BATCH_BYTES)
        return repartition_small_input(
            self._load(reader, to_stream_glob(self.path)), self._splits(spark)
        )

    def _splits(self, spark: SparkSession) -> int:
        return (
            self._load(spark.read, self.path).rdd.getNumPartitions()
            if HadoopDirectory(spark, self.path).last_name("")
            else 0
        )

    @abstractmethod
    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        """Load messages from the files at ``path``."""


class ArchiveTopic(_FileTopic):
    """Parquet files of messages with their partitions and offsets, such as a topic archive."""

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        return reader.schema(MESSAGE).parquet(path)

    def publish(self, messages: DataFrame) -> None:
        """Append messages, using one topic partition per task and offsets above the archive's current maximum."""
        spark = messages.sparkSession
        next_offset = 0
        if HadoopDirectory(spark, self.path).last_name("*.parquet"):
            next_offset = self.read(spark).agg(F.max("msg_offset") + 1).first()[0] or 0
        messages.select(
            F.spark_partition_id().cast("long").alias("topic_partition"),
            (F.monotonically_increasing_id() % _ROWS_PER_TASK + next_offset).alias(
                "msg_offset"
            ),
            F.col("msg_key").cast("binary"),
            F.col("msg_value").cast("binary"),
            F.current_timestamp().alias("broker_time"),
        ).write.parquet(self.path, mode="append")


class JsonLinesTopic(_FileTopic):
    """Text files with one payload per line. Keys, partitions and offsets are not stored."""

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        return reader.text(path).select(
            F.lit(None).cast("long").alias("topic_partition"),
            F.lit(None).cast("long").alias("msg_offset"),
            F.lit(None).cast("binary").alias("msg_key"),
            F.col("value").cast("binary").alias("msg_value"),
            F.col("_metadata.file_modification_time").alias("broker_time"),
        )

    def publish(self, messages: DataFrame) -> None:
        messages.select(F.col("msg_value").cast("string")).write.mode("append").text(
            self.path
        )


_KINDS: dict[str, type[Topic]] = {
    "kafka": KafkaTopic,
    "archive": ArchiveTopic,
    "json_lines": JsonLinesTopic,
}


def topic_from_mapping(settings: Mapping[str, Any]) -> Topic:
    """Build a topic of the given ``kind``, passing the remaining settings to its constructor."""
    kwargs = dict(settings)
    kind = kwargs.pop("kind", None)
    if kind not in _KINDS:
        raise ValueError(f"topic kind must be one of {sorted(_KINDS)}, got {kind!r}")
    return _KINDS[kind](**kwargs)
