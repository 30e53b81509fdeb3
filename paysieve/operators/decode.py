"""Decode raw payloads into typed transaction fields, for batch and streaming DataFrames."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from paysieve.functions.wire import (
    wire_format_or_null,
    is_json_object,
    parse_json,
    parse_time,
    decode_utf8,
)
from paysieve.schemas import EVENT, json_field_name

# Columns for the typed and untyped parse results, and the corrupt-record field of the typed parse.
_TYPED = "_typed"
_UNTYPED = "_untyped"
_DAMAGED = "_damaged"

# Pattern that a value's JSON text must match to be valid for each type.
_VALID_VALUE_PATTERNS = {
    DoubleType(): r'^(-?\d|"(NaN|-?Infinity)"$)',
    BooleanType(): r"^(true|false)$",
}


def build_event_schema(*names: str) -> StructType:
    """Build a schema with the transaction id and the named event fields. Decoding fewer fields is faster."""
    return StructType(
        [
            field
            for field in EVENT
            if field.name == "transaction_id" or field.name in names
        ]
    )


def decode_payloads(
    df: DataFrame, json_col: str, schema: StructType = EVENT
) -> DataFrame:
    """Add one column per schema field, parsed from the JSON object in ``json_col``.

    A missing or invalid field is null and does not affect other fields; for duplicate keys, the last value
    is used. All fields are null if the text is not a single complete JSON object.
    """
    # Use a generator to block predicate pushdown. Filters would be pushed through a projection,
    # re-parsing the payload for every field that they reference.
    parsed = df.select("*", F.inline_outer(_parse_with_fallback(json_col, schema)))
    return parsed.withColumns(
        {field.name: _extract_field(field) for field in schema}
    ).drop(_TYPED, _UNTYPED)


def decode_messages(messages: DataFrame, schema: StructType = EVENT) -> DataFrame:
    """Add the payload as ``raw_value``, its decoded fields, and ``accepted`` (true if it has a transaction id)."""
    decoded = decode_payloads(
        messages.withColumn("raw_value", decode_utf8("msg_value")), "raw_value", schema
    )
    return decoded.withColumn("accepted", F.col("transaction_id").isNotNull())


def decode_accepted_transactions(
    messages: DataFrame, schema: StructType = EVENT
) -> DataFrame:
    """Decode messages and keep those that have a transaction id."""
    return (
        decode_messages(messages, schema)
        .filter("accepted")
        .drop("accepted", "msg_key", "msg_value")
    )


def _parse_with_fallback(json_col: str, schema: StructType) -> Column:
    """Return a single-struct array with the typed parse of the payload and, if needed, an untyped fallback.

    The few payloads marked as corrupt are re-parsed, for two reasons. The parser treats a syntax error
    inside a value as a type mismatch. And when the last value of a duplicate key is invalid, it keeps the
    earlier one; only an untyped parse exposes the actual last value. Payloads with an infinite value are
    also re-parsed, because the parser accepts more quoted spellings of infinity than the wire format allows.
    """
    typed_schema = StructType()
    variant_schema = StructType()
    for field in schema:
        typed_schema.add(
            json_field_name(field.name),
            StringType() if field.dataType == TimestampType() else field.dataType,
        )
        if field.dataType in _VALID_VALUE_PATTERNS:
            variant_schema.add(json_field_name(field.name), VariantType())
    double_fields = [
        json_field_name(field.name)
        for field in schema
        if field.dataType == DoubleType()
    ]

    def with_fallback_parse(payload: Column) -> Column:
        corrupt_record = payload[_DAMAGED]
        well_formed_payload = F.when(
            corrupt_record.isNull() | is_json_object(corrupt_record), payload
        )
        json_to_reparse = F.coalesce(
            corrupt_record,
            *(
                F.when(F.abs(payload[name]) == math.inf, F.col(json_col))
                for name in double_fields
            ),
        )
        return F.struct(
            well_formed_payload.alias(_TYPED),
            parse_json(json_to_reparse, variant_schema).alias(_UNTYPED),
        )

    typed_payload = parse_json(
        wire_format_or_null(json_col),
        typed_schema.add(_DAMAGED, StringType()),
        columnNameOfCorruptRecord=_DAMAGED,
    )
    return F.transform(F.array(typed_payload), with_fallback_parse)


def _extract_field(field: StructField) -> Column:
    name = json_field_name(field.name)
    payload = F.col(_TYPED)
    if field.dataType == TimestampType():
        return parse_time(payload[name])
    if field.dataType in _VALID_VALUE_PATTERNS:
        last_value_is_valid = F.to_json(F.col(_UNTYPED)[name]).rlike(
            _VALID_VALUE_PATTERNS[field.dataType]
        )
        return F.when(F.col(_UNTYPED).isNull() | last_value_is_valid, payload[name])
    return payload[name]
