"""Producer-side operators that validate events against the event schema and serialize them as messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.values import present
from paysieve.functions.wire import serialize_event
from paysieve.schemas import EVENT_DEFAULTS, REQUIRED_FIELDS


def is_valid() -> Column:
    """Return whether all required fields are non-null. Empty strings, NaN and negative amounts are valid."""
    return present(*REQUIRED_FIELDS)


def missing_fields() -> Column:
    """Return the names of the required fields that are null, as a comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in REQUIRED_FIELDS)
    )


def split_valid(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into unchanged valid rows and invalid rows with a ``missing_fields`` column."""
    is_valid_row = is_valid()
    return events.filter(is_valid_row), events.filter(~is_valid_row).withColumn(
        "missing_fields", missing_fields()
    )


def with_defaults(events: DataFrame) -> DataFrame:
    """Fill null optional fields with the event schema's defaults. NaN is not treated as null."""
    return events.withColumns(
        {
            name: F.coalesce(name, F.lit(default))
            for name, default in EVENT_DEFAULTS.items()
        }
    )


def encode_messages(events: DataFrame) -> DataFrame:
    """Serialize each event as a JSON message keyed by ``user_id``. A null or empty id gives a null key."""
    return events.select(
        F.nullif(F.col("user_id"), F.lit("")).alias("msg_key"),
        serialize_event().alias("msg_value"),
    )
