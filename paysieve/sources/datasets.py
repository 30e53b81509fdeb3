"""Input tables, each stored as a ``<name>.parquet`` file or directory under the data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve import schemas
from paysieve.sources.files import to_stream_glob
from paysieve.sources.topics import ArchiveTopic


@dataclass(frozen=True)
class Dataset:
    """An input table with an explicit schema, so no files are read for schema inference."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read existing and newly added files as a streaming DataFrame."""
        return spark.readStream.schema(self.schema).parquet(
            to_stream_glob(self.path(data_dir))
        )


EVENTS = Dataset("txn_events", schemas.STORED_EVENT)
MESSAGES = Dataset("txn_messages", schemas.MESSAGE)
DEAD_LETTER_LOG = Dataset("dlq_backlog", schemas.DEAD_LETTER_LOG)
PROFILES = Dataset("user_profiles", schemas.PROFILE)
PROFILE_CHANGES = Dataset("profile_updates", schemas.PROFILE_CHANGE)
FRAUD_REPORTS = Dataset("fraud_reports", schemas.FRAUD_REPORT)
WATCHLIST = Dataset("country_watchlist", schemas.WATCHLIST_ENTRY)
RULE_SETTINGS = Dataset("rule_settings", schemas.RULE_SETTING)

DATASETS = (
    EVENTS,
    MESSAGES,
    DEAD_LETTER_LOG,
    PROFILES,
    PROFILE_CHANGES,
    FRAUD_REPORTS,
    WATCHLIST,
    RULE_SETTINGS,
)


def archived_topic(data_dir: str) -> ArchiveTopic:
    """Return a topic backed by the raw messages table."""
    return ArchiveTopic(MESSAGES.path(data_dir))
