"""The payment event model and the schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# The twelve fields of a payment event, in serialization order.
EVENT = _struct(
    transaction_id=StringType(),
    user_id=StringType(),
    amount=DoubleType(),
    currency=StringType(),
    merchant_id=StringType(),
    merchant_category=StringType(),
    country=StringType(),
    city=StringType(),
    event_time=TimestampType(),
    is_fraud=BooleanType(),
    fraud_type=StringType(),
    user_avg_amount=DoubleType(),
)
EVENT_FIELDS = tuple(EVENT.names)

# Producer defaults for the optional fields; all other fields are required.
EVENT_DEFAULTS = {"is_fraud": False, "fraud_type": None, "user_avg_amount": 0.0}
REQUIRED_FIELDS = tuple(name for name in EVENT_FIELDS if name not in EVENT_DEFAULTS)


def json_field_name(field: str) -> str:
    """Return the JSON payload key for an event field."""
    return "timestamp" if field == "event_time" else field


STORED_EVENT = StructType([*EVENT.fields, StructField("received_at", TimestampType())])

MESSAGE = _struct(
    topic_partition=LongType(),
    msg_offset=LongType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    broker_time=TimestampType(),
)
MESSAGE_POSITION_COLUMNS = ("topic_partition", "msg_offset")

DEAD_LETTER_LOG = _struct(letter_id=LongType(), envelope=StringType())

PROFILE = _struct(
    user_id=StringType(), home_country=StringType(), avg_amount=DoubleType()
)

PROFILE_CHANGE = _struct(
    change_id=LongType(),
    user_id=StringType(),
    is_deleted=BooleanType(),
    home_country=StringType(),
    avg_amount=DoubleType(),
    changed_at=TimestampType(),
)

FRAUD_REPORT = _struct(
    report_id=LongType(),
    transaction_id=StringType(),
    is_fraud=BooleanType(),
    fraud_type=StringType(),
    reported_at=TimestampType(),
)

WATCHLIST_ENTRY = _struct(
    entry_id=LongType(),
    country=StringType(),
    listed_from=TimestampType(),
    listed_until=TimestampType(),
)

RULE_SETTING = _struct(
    setting_id=LongType(),
    high_amount_threshold=DoubleType(),
    amount_spike_multiplier=DoubleType(),
    geo_risk_countries=ArrayType(StringType()),
    velocity_threshold=IntegerType(),
    velocity_window_minutes=IntegerType(),
)
