"""Tests for replacing PII with surrogates. All names, numbers, addresses and keys are synthetic."""

import re
import unicodedata

import pytest

from paysieve.llm.entities import GIVEN_NAMES, find_mentions
from paysieve.llm.stand_ins import generate_surrogate, format_surrogate
from paysieve.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SECRET = b"made up"

IDENTIFIERS = [
    ("email", "write to ", "Jo.Doe34@mail7.example.com"),
    ("email", "", "иван@пример.example"),
    ("phone", "call +1 ", "(017) 555-7713"),
    ("phone", "+44 ", "20 7946 0958"),
    ("phone", "", "202.555.0143"),
    ("ipv4", "from ", "192.0.2.17"),
    ("ipv6", "", "2001:db8::8a2e:370"),
    ("card", "", "4111 1111 1111 1111"),
    ("card", "", "9807915762804490"),
    ("iban", "", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "", "000-12-3456"),
    ("secret", 'token = "', "04dbebab91ab85687d33eeaa"),
]


def shape(text):
    return [
        (unicodedata.category(c), unicodedata.name(c).split()[0]) if c.isalnum() else c
        for c in text
    ]


@pytest.mark.parametrize("kind, before, mention", IDENTIFIERS)
def test_identifier_surrogate_is_keyed_and_format_preserving(kind, before, mention):
    ((start, end, detected_kind, value),) = find_mentions(f"{before}{mention}. Next")
    assert (start, end, detected_kind) == (len(before), len(before + mention), kind)
    surrogate = format_surrogate(
        kind, generate_surrogate(SECRET, kind, value, 0), mention
    )
    assert surrogate != mention and shape(surrogate) == shape(mention)
    assert [
        surrogate_mention[:3] for surrogate_mention in find_mentions(before + surrogate)
    ] == [(start, end, kind)]
    assert generate_surrogate(SECRET, kind, value, 0) != generate_surrogate(
        b"another", kind, value, 0
    )


def test_check_digits_are_valid():
    card = generate_surrogate(SECRET, "card", "4111111111111111", 0)
    iban = generate_surrogate(SECRET, "iban", "DE89370400440532013000", 0)
    assert (
        sum(
            sum(divmod(int(digit) * (2 - position % 2), 10))
            for position, digit in enumerate(card)
        )
        % 10
        == 0
    )
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1


def test_ignores_ordinary_numbers_and_capitalized_words():
    assert not find_mentions(
        "Apache License 2.0 of 2024-01-15; v1.2.3.4.5, 999.1.1.1, 3.1415926535897932. Anna is"
    )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Anna Weber met Mr. Quill. Ms Weber, or ANNA, left.",
        "Ольга Иванова и Иван Петров",
        "Dr. Klaus Weber",
    ]
    replaced = replace_personal_data(table(spark, enumerate(texts)), SECRET)
    first, second, third = (
        text for _, text in collect_sorted_rows(replaced, "doc_id", "text")
    )
    anna, weber, quill, anna_upper = re.fullmatch(
        r"(\w+) (\w+) met Mr\. (\w+)\. Ms \2, or (\w+), left\.", first
    ).groups()
    olga, ivan = re.fullmatch(
        r"([А-я]+) [А-я]+ова и ([А-я]+) [А-я]+ов", second
    ).groups()
    (klaus,) = re.fullmatch(rf"Dr\. (\w+) {weber}", third).groups()
    assert anna_upper == anna.upper() and weber != quill
    assert {anna.lower(), olga.lower()} <= set(GIVEN_NAMES["female_name"])
    assert {klaus.lower(), ivan.lower()} <= set(GIVEN_NAMES["male_name"])
    assert not re.search(
        r"\b(Anna|Weber|Quill|Klaus|Ольга|Иван|Иванова|Петров)\b",
        f"{first} {second} {third}",
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "My name is Zorba Quill. Ask Quill.",
            [("given_name", "zorba"), ("surname", "quill"), ("surname", "quill")],
        ),
        ("Bonjour, je m’appelle Claire.", [("female_name", "claire")]),
        ("my name is Dr. Quill", [("surname", "quill")]),
        ("My name is not known. The enemy name is Gloom.", []),
    ],
)
def test_detects_names_in_self_introductions(text, expected):
    assert [mention[2:] for mention in find_mentions(text)] == expected


def test_name_surrogate_preserves_uncommon_script():
    text = "Dr. Արամ Պետրոսյան"
    mentions = find_mentions(text)
    assert len(mentions) == 2
    for start, end, kind, value in mentions:
        surrogate = format_surrogate(
            kind, generate_surrogate(SECRET, kind, value, 0), text[start:end]
        )
        assert surrogate != text[start:end] and shape(surrogate) == shape(
            text[start:end]
        )


def test_entity_format_variants_share_surrogate_across_documents(spark):
    texts = [
        "4111-1111-1111-1111, A@B.example, +1 (202) 555-0143",
        "😀 4111111111111111, a@b.example, 202.555.0143",
    ]
    replaced = replace_personal_data(table(spark, enumerate(texts)), SECRET).collect()
    first_surrogates, second_surrogates = (
        [re.sub(r"\W", "", row.text[s.start : s.end]).lower() for s in row.surrogates]
        for row in replaced
    )
    assert first_surrogates == second_surrogates and len(first_surrogates) == 3


def test_surrogates_are_unique_and_disjoint_from_originals_despite_collisions(spark):
    values = [
        f"1.{number // 100}.{number // 10 % 10}.{number % 10}" for number in range(600)
    ]
    assert len(
        {generate_surrogate(SECRET, "ipv4", value, 0) for value in values}
    ) < len(values)
    mentions = table(
        spark, [("ipv4", value) for value in values * 2], "kind string, value string"
    )
    assignments = collect_sorted_rows(
        assign_surrogates(mentions, SECRET), "value", "surrogate"
    )
    assert [value for value, _ in assignments] == values
    assert len({surrogate for _, surrogate in assignments} - set(values)) == len(values)


def test_preserves_edge_case_rows_and_text_without_pii(spark):
    def make_documents(address):
        return EDGE_CASE_DOCUMENTS + [
            (8, f"{LONG_TEXT} {address}"),
            *[(6, address), (None, f"at {address}")] * 2,
        ]

    replaced = replace_personal_data(
        with_conflicting_columns(table(spark, make_documents("192.0.2.17"))), SECRET
    )
    expected = with_conflicting_columns(
        table(
            spark, make_documents(generate_surrogate(SECRET, "ipv4", "192.0.2.17", 0))
        )
    )
    assert collect_sorted_rows(replaced.drop("surrogates")) == collect_sorted_rows(
        expected
    )
    assert replace_personal_data(table(spark, []), SECRET).count() == 0
