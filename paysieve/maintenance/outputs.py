"""Definitions of the four output tables derived from raw messages, with batch backfill and repair jobs.

The consumer and the backfill share these definitions, so they write the same tables.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.times import utc_date
from paysieve.functions.values import is_true
from paysieve.maintenance.alerts import WINDOW_DATE, repair_windows, with_window_date
from paysieve.maintenance.merge import insert_new
from paysieve.maintenance.transactions import EVENT_DATE, with_event_date
from paysieve.operators.alerts import build_row_alerts, build_window_alerts
from paysieve.operators.dead_letters import dead_letters
from paysieve.operators.decode import decode_messages
from paysieve.operators.rules import flag_transactions
from paysieve.operators.velocity import detect_velocity_windows
from paysieve.schemas import EVENT, MESSAGE_POSITION_COLUMNS
from paysieve.sources.tables import (
    TABLE_FORMATS,
    PartitionValues,
    Table,
    check_table_requirements,
    repartition_for_write,
)
from paysieve.sources.workspace import Workspace

TRANSACTIONS = "transactions"
VELOCITY_ALERTS = "velocity_alerts"
UNIFIED_ALERTS = "unified_alerts"
DEAD_LETTERS = "dead_letters"

# Each output is partitioned by the UTC date of the underlying event, window or message.
DATE_COLUMNS = {
    TRANSACTIONS: EVENT_DATE,
    VELOCITY_ALERTS: WINDOW_DATE,
    UNIFIED_ALERTS: "alert_date",
    DEAD_LETTERS: "broker_date",
}
OUTPUT_NAMES = tuple(DATE_COLUMNS)


@dataclass(frozen=True)
class Outputs:
    """Output table configuration and the transformations that populate the tables."""

    # Maps output name to table path. Omitted outputs are not computed.
    paths: Mapping[str, str]
    table_format: str = "parquet"
    rules: RuleConfig = DEFAULT_RULES
    # Payload fields to store in addition to the twelve in the event schema. Maps name to SQL type.
    extra_fields: Mapping[str, str] = field(default_factory=dict)
    keep_raw: bool = True
    detailed_reasons: bool = False

    def __post_init__(self) -> None:
        if unknown := self.paths.keys() - DATE_COLUMNS.keys():
            raise ValueError(
                f"unknown outputs {sorted(unknown)}; there are {list(OUTPUT_NAMES)}"
            )
        if len({str(path).rstrip("/") for path in self.paths.values()}) < len(
            self.paths
        ):
            raise ValueError("each output needs a path of its own")
        if self.table_format not in TABLE_FORMATS:
            raise ValueError(f"table_format must be one of {sorted(TABLE_FORMATS)}")

    @classmethod
    def under(
        cls, root: str, names: tuple[str, ...] = OUTPUT_NAMES, **settings
    ) -> Outputs:
        """Configure each output to use the path ``<root>/<name>``."""
        return cls({name: f"{root}/{name}" for name in names}, **settings)

    def table(self, spark: SparkSession, name: str) -> Table:
        """Return the table for the named output."""
        if name not in self.paths:
            raise ValueError(f"no path is configured for the output {name}")
        return TABLE_FORMATS[self.table_format](
            spark, self.paths[name], DATE_COLUMNS[name]
        )

    def fields(self) -> StructType:
        """Return the schema used to decode payloads."""
        extra_ddl = ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.extra_fields.items()
        )
        return (
            StructType([*EVENT, *StructType.fromDDL(extra_ddl)]) if extra_ddl else EVENT
        )

    def transactions(self, decoded_df: DataFrame) -> DataFrame:
        """Return accepted messages with their rule flags, arrival time and topic position."""
        raw_columns = ["raw_value"] if self.keep_raw else []
        received_at = F.col("broker_time").alias("received_at")
        accepted_df = decoded_df.filter("accepted").select(
            *self.fields().names, *raw_columns, *MESSAGE_POSITION_COLUMNS, received_at
        )
        return with_event_date(flag_transactions(accepted_df, self.rules))

    def dead_letters(self, decoded_df: DataFrame) -> DataFrame:
        """Return rejected messages wrapped in dead-letter envelopes."""
        dead_letter_df = dead_letters(decoded_df, self.detailed_reasons)
        return dead_letter_df.withColumn(
            DATE_COLUMNS[DEAD_LETTERS], utc_date("broker_time")
        )

    def unified_alerts(self, transactions: DataFrame, windows: DataFrame) -> DataFrame:
        """Union the row-level alerts for accepted transactions with the velocity window alerts."""
        return build_row_alerts(transactions, self.rules).unionByName(
            build_window_alerts(windows)
        )


def backfill(outputs: Outputs, messages: DataFrame) -> None:
    """Rebuild all four outputs for the messages' arrival time range, treating all rows as on time and all windows as closed.

    Rows that arrived outside that range are preserved, and date partitions with no input messages are untouched.
    Payloads are decoded once and never shuffled. Alerts are derived from the stored transactions.
    """
    if missing := DATE_COLUMNS.keys() - outputs.paths.keys():
        raise ValueError(f"a backfill also needs paths for {sorted(missing)}")
    spark = messages.sparkSession
    tables = {name: outputs.table(spark, name) for name in OUTPUT_NAMES}
    check_table_requirements(*tables.values())
    decoded_df = decode_messages(messages, outputs.fields()).drop(
        "msg_key", "msg_value"
    )
    staging_path = Workspace(spark).path("decoded")
    decoded_df.write.parquet(staging_path, partitionBy="accepted")
    decoded_df = spark.read.schema(decoded_df.schema).parquet(staging_path)
    start_micros, end_micros = decoded_df.agg(
        F.unix_micros(F.min("broker_time")), F.unix_micros(F.max("broker_time"))
    ).first()

    def overwrite_range(
        name: str,
        df: DataFrame,
        dates: list[PartitionValues],
        arrival_column: str | None = None,
    ) -> DataFrame:
        def union_out_of_range_rows(existing_df: DataFrame) -> DataFrame:
            is_out_of_range = (
                is_true(
                    ~F.unix_micros(arrival_column).between(start_micros, end_micros)
                )
                if arrival_column
                else F.lit(False)
            )
            return df.unionByName(
                existing_df.filter(is_out_of_range), allowMissingColumns=True
            )

        if tables[name].exists():
            tables[name].rewrite(union_out_of_range_rows, dates)
        else:
            tables[name].append(df)
        return tables[name].read(dates)

    accepted_df = outputs.transactions(decoded_df)
    dead_letter_df = outputs.dead_letters(decoded_df)
    dates = tables[TRANSACTIONS].parts_of(accepted_df)
    transactions = overwrite_range(TRANSACTIONS, accepted_df, dates, "received_at")
    windows = with_window_date(detect_velocity_windows(transactions, outputs.rules))
    windows = overwrite_range(
        VELOCITY_ALERTS, repartition_for_write(tables[VELOCITY_ALERTS], windows), dates
    )
    overwrite_range(
        UNIFIED_ALERTS,
        repartition_for_write(
            tables[UNIFIED_ALERTS], outputs.unified_alerts(transactions, windows)
        ),
        dates,
    )
    overwrite_range(
        DEAD_LETTERS,
        dead_letter_df,
        tables[DEAD_LETTERS].parts_of(dead_letter_df),
        "broker_time",
    )


def repair_late_windows(
    spark: SparkSession, outputs: Outputs, dates: Collection[date]
) -> None:
    """Recompute window counts for past dates from the stored transactions and update both alert tables.

    The consumer must have closed all windows for these dates, or it would emit duplicate alerts.
    """
    velocity_table = outputs.table(spark, VELOCITY_ALERTS)
    alerts_table = outputs.table(spark, UNIFIED_ALERTS)
    repair_windows(
        velocity_table, outputs.table(spark, TRANSACTIONS).read(dates), outputs.rules
    )
    insert_new(
        alerts_table, build_window_alerts(velocity_table.read(dates)), ["alert_id"]
    )
