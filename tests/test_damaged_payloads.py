"""Fuzz tests comparing Spark with Python's JSON parser on thousands of randomly corrupted synthetic payloads."""

import json
from collections import Counter
from random import Random

import pytest

from paysieve.operators.audit import profile_payload_fields
from paysieve.operators.dead_letters import explain_rejections
from paysieve.operators.decode import decode_messages
from paysieve.schemas import MESSAGE
from tests.support import (
    NAN,
    assert_same_rows,
    frame,
    make_messages,
    payload,
    collect_sorted_rows,
)

VALID_PAYLOADS = [
    payload(),
    payload(amount=NAN, city='a "b", \\ é', device={"sensors": ["nfc", 1.5, None]}),
    '{"transaction_id":"t","amount":[1,{"a":"b"}],"is_fraud":"no","city":"c"}',
    '{"amount":1,"transaction_id":"t","currency":{"a":[1]},"amount":"NaN","is_fraud":true}',
    '{"transaction_id":"t","city":"c"}',
]
JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def corrupt_payload(rng, text):
    for _ in range(rng.choice([1, 1, 2])):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", *'{}[]",:\\\n 0.e-x'])
            + text[position + rng.choice([0, 1, 1, 3]) :]
        )
    return text[: rng.choice([None] * 9 + [rng.randrange(len(text))])]


@pytest.fixture(scope="module")
def objects():
    """Map each payload to its fields, or None if it is not a valid JSON object. Skip payloads with trailing data."""
    rng, parsed = Random(5), {}
    for _ in range(20_000):
        text = corrupt_payload(rng, rng.choice(VALID_PAYLOADS))
        try:
            content = json.loads(text, parse_int=float)
            parsed[text] = content if isinstance(content, dict) else None
        except json.JSONDecodeError as error:
            if error.msg != "Extra data":
                parsed[text] = None
    return parsed


@pytest.fixture(scope="module")
def topic(spark, objects):
    return frame(spark, make_messages(objects), MESSAGE)


def test_decoded_values_match_python_parser(topic, objects):
    def get_expected_values(fields):
        amount = fields.get("amount")
        label = fields.get("is_fraud")
        return (
            fields.get("transaction_id") is not None,
            float(amount) if isinstance(amount, float) or amount == "NaN" else None,
            label if isinstance(label, bool) else None,
        )

    decoded = collect_sorted_rows(
        decode_messages(topic), "raw_value", "accepted", "amount", "is_fraud"
    )
    assert_same_rows(
        decoded,
        [
            (text, *get_expected_values(fields or {}))
            for text, fields in objects.items()
        ],
    )


def test_rejection_reasons_match_python_parser(topic, objects):
    def get_expected_reason(text, fields):
        if fields is None:
            return "parse_failed" if text.strip() else "empty_payload"
        return (
            "missing_transaction_id" if fields.get("transaction_id") is None else None
        )

    reasons_by_offset = dict(
        collect_sorted_rows(explain_rejections(topic), "msg_offset", "reason")
    )
    assert_same_rows(
        [(text, reasons_by_offset.get(offset)) for offset, text in enumerate(objects)],
        [(text, get_expected_reason(text, fields)) for text, fields in objects.items()],
    )


def test_field_profile_matches_python_parser(topic, objects):
    fields = [
        field for content in objects.values() for field in (content or {}).items()
    ]
    expected = Counter((name, JSON_TYPES[type(value)]) for name, value in fields)
    field_profile = collect_sorted_rows(
        profile_payload_fields(topic), "field_name", "json_type", "message_count"
    )
    assert {
        (name, json_type): count for name, json_type, count in field_profile
    } == expected
