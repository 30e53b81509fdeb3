"""Column expressions for parsing and serializing the topic's JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from paysieve.functions.values import lookup_value
from paysieve.schemas import EVENT_FIELDS, json_field_name

_READ_OPTIONS = {"allowSingleQuotes": "false", "timeZone": "UTC"}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_DATETIME_PATTERN = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?"
_ZONE_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"

_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_PREFIX = "s"

# Matches unquoted infinity literals that Spark's parser accepts but the wire format does not.
_UNSUPPORTED_INFINITY_PATTERN = (
    r'^(?:[^"+I]++|"(?:[^"\\]++|\\.)*+"|\+(?!I)|I(?!NF))*+[+I]'
)

# JSON types keyed by the first three letters of a variant's SQL type; all others are numbers.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
    "VOI": "null",
}

# Same-type placeholders keyed by a value's first character after string prefixing; all others are numbers.
_TYPE_PLACEHOLDERS = {
    _STRING_PREFIX: '""',
    "t": "true",
    "f": "false",
    "{": "{}",
    "[": "[]",
}


def decode_utf8(payload_col: str) -> Column:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(payload_col).cast("string"))


def parse_json(text: Column | str, schema: DataType | str, **options: str) -> Column:
    """Parse standard JSON plus unquoted NaN and infinities with ``from_json``. Never raises on malformed input."""
    return F.from_json(text, schema, {**_READ_OPTIONS, **options})


def wire_format_or_null(text: Column | str) -> Column:
    """Return the text, or null if it contains an unquoted ``+INF``, ``-INF`` or ``+Infinity``."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(
        ~(
            (text.contains("INF") | text.contains("+I"))
            & text.rlike(_UNSUPPORTED_INFINITY_PATTERN)
        ),
        text,
    )


def parse_time(text: Column) -> Column:
    """Parse a full timestamp, defaulting to UTC if it has no offset; null for any other input.

    A plain cast would also accept a bare year or time of day, and a single such value could push a
    stream's watermark far ahead.
    """
    text_with_zone = F.when(
        text.rlike(rf"{_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
    ).when(text.rlike(rf"{_DATETIME_PATTERN}{_ZONE_OFFSET_PATTERN}\z"), text)
    return text_with_zone.try_cast("timestamp")


def serialize_event() -> Column:
    """Serialize the twelve event columns to a JSON object that round-trips losslessly."""
    return F.to_json(
        F.struct(*(F.col(name).alias(json_field_name(name)) for name in EVENT_FIELDS)),
        _WRITE_OPTIONS,
    )


def is_json_object(text: Column | str) -> Column:
    """Return whether the text is one complete JSON object; never null.

    The parser tolerates syntax errors inside schema fields, so the schema has only the corrupt record column.
    """
    parsed = parse_json(
        wire_format_or_null(text),
        "_complaint string",
        columnNameOfCorruptRecord="_complaint",
    )
    return parsed.eqNullSafe(F.struct(F.lit(None).cast("string").alias("_complaint")))


def infer_field_types(text: Column | str) -> Column:
    """Map each top-level key of a JSON object to a variant of the same type as its value.

    Duplicate keys use the last occurrence. Returns null unless the text is a complete object.
    """
    values = F.try_parse_json(text).try_cast("map<string,variant>")
    return F.coalesce(
        values, F.when(is_json_object(text), _infer_field_types_fallback(text))
    )


def json_type(variant: Column | str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    sql_type_prefix = F.substring(F.schema_of_variant(variant), 1, 3)
    return F.coalesce(lookup_value(sql_type_prefix, _JSON_TYPES), F.lit("number"))


def extract_json_objects(text: Column) -> Column:
    """Extract the JSON objects in a payload as an array of strings.

    Returns the payload itself, the object elements of an array, or the contents of a JSON string.
    Entries are not guaranteed to decode as complete objects.
    """
    elements = F.zip_with(
        parse_json(text, "array<string>"),
        parse_json(_prefix_strings(text), "array<string>"),
        lambda element, prefixed: F.when(prefixed.startswith("{"), element),
    )
    unquoted = parse_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    is_complete = is_json_object(F.concat(F.lit('{"payload":'), text, F.lit("}")))
    return (
        F.when(text.rlike(r"^\s*\[") & is_complete, F.array_compact(elements))
        .when(text.rlike(rf"^\s*{_STRING_LITERAL_PATTERN}\s*\z"), unquoted)
        .otherwise(F.array(text))
    )


def _prefix_strings(text: Column | str) -> Column:
    """Prefix the content of every JSON string so that ``"1"`` and ``1`` stay distinct when parsed as strings."""
    return F.regexp_replace(text, _STRING_LITERAL_PATTERN, f'"{_STRING_PREFIX}$1')


def _infer_field_types_fallback(text: Column | str) -> Column:
    """Infer field types on a slow path for the rare objects that fail variant parsing (duplicate keys or bare NaN)."""

    def to_placeholder_entry(entry: Column) -> Column:
        placeholder = F.coalesce(
            lookup_value(F.substring(entry["value"], 1, 1), _TYPE_PLACEHOLDERS),
            F.lit("0"),
        )
        key = F.substr(entry["key"], F.lit(len(_STRING_PREFIX) + 1))
        return F.struct(
            key,
            F.parse_json(
                F.when(entry["value"].isNull(), "null").otherwise(placeholder)
            ),
        )

    def build_placeholder_map(fields: Column) -> Column:
        keys = F.map_keys(fields)

        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(keys, index + 2, F.size(keys)), entry["key"]
            )

        return F.map_from_entries(
            F.transform(
                F.filter(F.map_entries(fields), is_last_occurrence),
                to_placeholder_entry,
            )
        )

    # Bind the parsed object through a single-element array so it is parsed once, not once per reference.
    return F.transform(
        F.array(parse_json(_prefix_strings(text), "map<string,string>")),
        build_placeholder_map,
    )[0]
