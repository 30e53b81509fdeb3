"""Tests for payload encoding, decoding and rejection. The malformed payloads are synthetic."""

import json
import math

import pytest

from paysieve.operators.audit import profile_payload_fields, find_offset_gaps
from paysieve.operators.dead_letters import dead_letters
from paysieve.operators.decode import decode_messages
from paysieve.plans.consumer import publish_transactions
from paysieve.schemas import (
    EVENT_DEFAULTS,
    EVENT_FIELDS,
    MESSAGE,
    REQUIRED_FIELDS,
    json_field_name,
)
from paysieve.sources.topics import ArchiveTopic
from paysieve.streaming.sender import SendReport, send_events
from tests.support import (
    NAN,
    assert_same_rows,
    timestamp_at,
    make_event,
    frame,
    make_messages,
    payload,
    collect_sorted_rows,
    run_sql,
)

# Maps each field to (raw JSON, expected decoded value) pairs.
DECODING_CASES = {
    "amount": [
        ("12", 12.0),
        ("-1.5e2", -150.0),
        ("NaN", NAN),
        ('"NaN"', NAN),
        ("-Infinity", -math.inf),
        ('"Infinity"', math.inf),
        ('"+INF"', None),
        ('"-INF"', None),
        ('"+Infinity"', None),
        ("1e+2", 100.0),
        ('"12.5"', None),
        ("true", None),
        ("[1, 2]", None),
        ('{"city": "inner"}', None),
        ('1, "amount": 2', 2.0),
        ('"abc", "amount": 2', 2.0),
        ('1, "amount": "abc"', None),
        ('1, "amount": null', None),
        ('1, "Amount": 2', 1.0),
        ('NaN, "is_fraud": "unreadable"', NAN),
    ],
    "is_fraud": [
        ("true", True),
        ("false", False),
        ('"true"', None),
        ("1", None),
        ('true, "is_fraud": 0', None),
    ],
    "user_id": [
        ('" a "', " a "),
        ('"\\u00e9\\n"', "é\n"),
        ("123", "123"),
        ("true", "true"),
        ('{"a": [1, "b c"]}', '{"a":[1,"b c"]}'),
        ("null", None),
    ],
    "event_time": [
        ('"2025-03-03 10:00:00"', timestamp_at()),
        ('"2025-03-03 10:00:00.000001"', timestamp_at(microseconds=1)),
        ('"2025-03-03T10:00:00.5Z"', timestamp_at(seconds=0.5)),
        ('"2025-03-03T15:30:00+05:30"', timestamp_at()),
        ('"2025-03-09 02:30:00"', timestamp_at(days=6, hours=-7.5)),
        ('"2025-02-30 10:00:00"', None),
        ('"2025-03-03"', None),
        ('"10:00:00"', None),
        ('"now"', None),
    ],
}


@pytest.mark.parametrize("field", DECODING_CASES)
@pytest.mark.usefixtures("foreign_time_zone")
def test_decodes_field_by_type_without_affecting_other_fields(spark, field):
    payloads = [
        f'{{"transaction_id": "t", "{json_field_name(field)}": {raw_json}, "city": "c"}}'
        for raw_json, _ in DECODING_CASES[field]
    ]
    decoded_rows = collect_sorted_rows(
        decode_messages(frame(spark, make_messages(payloads), MESSAGE)),
        "msg_offset",
        field,
        "accepted",
        "city",
    )
    assert_same_rows(
        decoded_rows,
        [
            (offset, expected, True, "c")
            for offset, (_, expected) in enumerate(DECODING_CASES[field])
        ],
    )


def test_accepts_unquoted_infinity_only_in_wire_format_spelling(spark):
    values = [
        "+INF",
        "-INF",
        "+Infinity",
        "[1, +INF]",
        "Infinity",
        r'"a \" +INF"',
        '"INF", "n": -Infinity',
    ]
    payloads = [
        f'{{"transaction_id": "t", "{name}": {value}}}'
        for value in values
        for name in ("amount", "note")
    ]
    decoded_rows = collect_sorted_rows(
        decode_messages(frame(spark, make_messages(payloads), MESSAGE)),
        "msg_offset",
        "accepted",
    )
    assert [accepted for _, accepted in decoded_rows] == [False] * 8 + [True] * 6


def test_replaces_invalid_utf8_bytes(spark):
    decoded_df = decode_messages(
        frame(spark, make_messages([b'{"transaction_id": "a\xffb"}']), MESSAGE)
    )
    assert collect_sorted_rows(decoded_df, "transaction_id", "raw_value") == [
        ("a�b", '{"transaction_id": "a�b"}')
    ]


@pytest.mark.parametrize("detailed", [False, True])
def test_messages_without_an_id_become_dead_letters(spark, detailed):
    reason_by_payload = {
        None: "empty_payload",
        " \r\n": "empty_payload",
        "{}": "missing_transaction_id",
        '{"Transaction_ID": "t", "amount": "x"}': "missing_transaction_id",
        "null": "parse_failed",
        payload()[:-1]: "parse_failed",
        payload(amount="x")[:-1]: "parse_failed",
        f"[{payload()}]": "parse_failed",
        json.dumps(payload()): "parse_failed",
    }
    valid_payloads = ['{"transaction_id": ""}', '\n{"transaction_id": 0}\n']
    dead_letters_df = dead_letters(
        decode_messages(
            frame(spark, make_messages([*reason_by_payload, *valid_payloads]), MESSAGE)
        ),
        detailed,
    )
    envelopes = [
        json.loads(value)
        for _, value in collect_sorted_rows(dead_letters_df, "msg_offset", "value")
    ]
    assert [
        (envelope.get("raw_message"), envelope["reason"]) for envelope in envelopes
    ] == [
        (raw_message, reason if detailed else "parse_failed")
        for raw_message, reason in reason_by_payload.items()
    ]
    assert envelopes[0].keys() == {"failed_at", "reason"}


def test_field_profile_reports_json_types_using_last_duplicate_key(spark):
    raw_json = r'{"a": "1", "b": NaN, "c": "{}", "d": {"x": 1}, "e\"": [], "f": "true", "": null, "g": 1, "g": false}'
    assert dict(
        collect_sorted_rows(
            profile_payload_fields(frame(spark, make_messages([raw_json]), MESSAGE)),
            "field_name",
            "json_type",
        )
    ) == {
        "a": "string",
        "b": "number",
        "c": "string",
        "d": "object",
        'e"': "array",
        "f": "string",
        "": "null",
        "g": "boolean",
    }


def test_finds_offset_gaps_within_between_and_across_blocks(spark):
    messages = [
        message
        for message in make_messages([""] * 30)
        if message["msg_offset"] in (1, 3, 4, 6, 9, 25, 26)
    ]
    gaps_df = find_offset_gaps(frame(spark, messages, MESSAGE), block_size=4)
    assert collect_sorted_rows(gaps_df, "first_missing", "last_missing") == [
        (2, 2),
        (5, 5),
        (7, 8),
        (10, 24),
    ]


def test_send_events_reports_sent_and_refused_counts(spark, tmp_path):
    topic = ArchiveTopic(str(tmp_path))
    events_df = frame(spark, [make_event(), make_event(city=""), make_event(city=None)])
    assert [send_events(topic, events_df) for _ in range(2)] == [
        SendReport(sent=2, refused=1)
    ] * 2
    assert (
        len(
            set(collect_sorted_rows(topic.read(spark), "topic_partition", "msg_offset"))
        )
        == 4
    )


@pytest.mark.usefixtures("foreign_time_zone")
def test_published_messages_round_trip_through_independent_parser(spark, awkward_dir):
    def build_expected_row(row):
        row |= {
            name: default
            for name, default in EVENT_DEFAULTS.items()
            if row[name] is None
        }
        row["event_time"] = f"{row['event_time']:%Y-%m-%d %H:%M:%S.%f}"
        return (
            row["transaction_id"],
            row["user_id"] or None,
            *(row[name] for name in EVENT_FIELDS),
        )

    def parse_message(transaction_id, key, value):
        record = json.loads(value)
        assert list(record) == [json_field_name(name) for name in EVENT_FIELDS]
        record |= {name: float(record[name]) for name in ("amount", "user_avg_amount")}
        return (transaction_id, key, *record.values())

    source_rows = run_sql("FROM txn_events", awkward_dir).to_pylist()
    valid_rows = [
        row
        for row in source_rows
        if all(row[name] is not None for name in REQUIRED_FIELDS)
    ]
    published_messages = collect_sorted_rows(publish_transactions(spark, awkward_dir))
    assert_same_rows(
        [parse_message(*message) for message in published_messages],
        map(build_expected_row, valid_rows),
    )
