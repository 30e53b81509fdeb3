"""Small input tables covering edge cases: nulls, ties, boundary values, mass duplicates and one hot key.

All data, including the malformed payloads, is synthetic.
"""

from __future__ import annotations

import json
import math
from datetime import timedelta
from pathlib import Path
from random import Random

from paysieve.sources import datasets
from tests.support import NAN, timestamp_at, add_parquet_file, make_event, payload

USERS = [
    None,
    "",
    "ann",
    "Ann",
    " ann",
    "zoë",
    "😀",
    "￮",
    *(f"user{i}" for i in range(40)),
]
AMOUNTS = [
    None,
    NAN,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    -40.0,
    0.01,
    0.1,
    0.3,
    10.0,
    300.0,
    999.99,
    1000.0,
    1000.01,
    1e12,
]
COUNTRIES = [None, "", " ", "US", "US", "US", "us", " US ", "NG", "ng", "RU", "DE"]
AVERAGES = [None, NAN, 0.0, 100.0, 100.0, 5000.0, 5000.0, 5000.0]
MALFORMED_PAYLOADS = [
    None,
    "",
    " \t\n",
    "null",
    "42",
    "not json",
    "{}",
    "[]",
    '{"transaction_id": null}',
    '{"id": "x"}',
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write each input table as three Parquet files."""
    rng = Random(7)
    events = _generate_events(rng)
    tables = [
        (datasets.EVENTS, events),
        (datasets.MESSAGES, _generate_messages(rng, events)),
        (datasets.DEAD_LETTER_LOG, _generate_dead_letters(rng)),
        (
            datasets.PROFILES,
            [_generate_profile(rng, user_id) for user_id in [*USERS[1:30], "whale"]],
        ),
        (datasets.PROFILE_CHANGES, _generate_profile_changes(rng)),
        (datasets.FRAUD_REPORTS, _generate_fraud_reports(rng, events)),
        (datasets.WATCHLIST, _generate_watchlist(rng)),
        (datasets.RULE_SETTINGS, _generate_rule_settings()),
    ]
    for dataset, rows in tables:
        rng.shuffle(rows)
        for part in range(3):
            add_parquet_file(dataset.path(output_dir), rows[part::3], dataset.schema)


def _random_timestamp(rng: Random):
    """Sample a timestamp, clustering on window boundaries and on a few days, some exactly weeks apart."""
    minutes = rng.choice([0, 1, 4, 5, 5, 9, 10, 30, 60, 65, 125, 839, 840])
    return timestamp_at(
        minutes,
        days=rng.choice([0, 6, 7, 14, 22]),
        microseconds=rng.choice([0, 0, 0, 1, -1, 20_000_000]),
    )


def _generate_watchlist(rng: Random) -> list[dict]:
    """Generate entries whose intervals overlap, are open-ended or end before they start."""
    return [
        {
            "entry_id": entry_id,
            "country": rng.choice(COUNTRIES),
            "listed_from": rng.choice(
                [
                    None,
                    _random_timestamp(rng),
                    _random_timestamp(rng),
                    _random_timestamp(rng),
                ]
            ),
            "listed_until": rng.choice(
                [
                    None,
                    _random_timestamp(rng),
                    _random_timestamp(rng),
                    _random_timestamp(rng),
                ]
            ),
        }
        for entry_id in range(40)
    ]


def _generate_events(rng: Random) -> list[dict]:
    rows = []
    for _ in range(900):
        event_time = _random_timestamp(rng)
        rows.append(
            make_event(
                transaction_id=f"t{rng.randrange(800)}",
                user_id=rng.choice(["whale", rng.choice(USERS[:4]), rng.choice(USERS)]),
                amount=rng.choice(
                    [
                        rng.choice(AMOUNTS),
                        round(rng.lognormvariate(4, 2), 2),
                        2.5,
                        600.0,
                    ]
                ),
                currency=rng.choice([None, "EUR", *["USD"] * 8]),
                merchant_id=rng.choice(
                    [
                        None,
                        "mall",
                        "mall",
                        *(f"shop{rng.randrange(30)}" for _ in range(3)),
                    ]
                ),
                merchant_category=rng.choice(
                    [None, "dining", "dining", "DINING", "travel"]
                ),
                country=rng.choice(COUNTRIES),
                city=rng.choice(
                    [
                        None,
                        "",
                        'Saint "Quote", \\ Upper',
                        "two\nlines\u2028",
                        "霧ヶ浜",
                        "Springfield",
                    ]
                ),
                event_time=None if rng.random() < 0.04 else event_time,
                is_fraud=rng.choice([None, True, False, False]),
                fraud_type=rng.choice([None, None, "stolen_card", "honest"]),
                user_avg_amount=rng.choice(AVERAGES),
                received_at=event_time
                + timedelta(minutes=rng.choice([0, 0, 0, -3, 15, 70, 3000, 12_000])),
            )
        )
    duplicate_event = make_event(
        transaction_id="flood",
        user_id="user1",
        amount=2000.0,
        country="NG",
        event_time=timestamp_at(4, days=7),
    )
    return [*rows, *rng.sample(rows, 60), *[duplicate_event] * 200]


def _generate_messages(rng: Random, events: list[dict]) -> list[dict]:
    payloads = [payload(**row) for row in events]
    payloads += [
        *MALFORMED_PAYLOADS * 3,
        payloads[0][:-9],
        f"[{payloads[1]}]",
        json.dumps(payloads[2]),
    ]
    payloads += [
        payload(
            transaction_id=7,
            amount="12.5",
            is_fraud="yes",
            channel="app",
            device={"build": 4},
        )
    ] * 9
    offsets = rng.sample(range(65_000, 65_000 + len(payloads) + 30), len(payloads))
    return [
        {
            "topic_partition": rng.choice([0] * 8 + [1, 5]),
            "msg_offset": offset,
            "msg_key": rng.choice(
                [None, "zoë".encode(), f"user{rng.randrange(200)}".encode()]
            ),
            "msg_value": None if text is None else text.encode(),
            "broker_time": timestamp_at(
                rng.choice([0, 59, 60]), days=rng.randrange(28, 35)
            ),
        }
        for offset, text in zip(offsets, payloads)
    ]


def _generate_dead_letters(rng: Random) -> list[dict]:
    def make_payload() -> str:
        return payload(
            transaction_id=f"lost{rng.randrange(30)}", amount=rng.choice(AMOUNTS)
        )

    payloads = list(MALFORMED_PAYLOADS)
    for _ in range(8):
        payloads += [
            make_payload(),
            f"[{make_payload()}, 3, null, {make_payload()}]",
            json.dumps(make_payload()),
            make_payload()[:-3],
        ]
        payloads += [
            json.dumps([make_payload()]),
            f"[[{make_payload()}]]",
            json.dumps(f"[{make_payload()}]"),
            json.dumps(json.dumps(make_payload())),
        ]
    envelopes = [
        json.dumps({"raw_message": text, "reason": "parse_failed"}) for text in payloads
    ]
    envelopes += [envelopes[-8], envelopes[-8][:-1], '{"reason": "parse_failed"}']
    return [
        {"letter_id": letter_id, "envelope": envelope}
        for letter_id, envelope in enumerate(envelopes)
    ]


def _generate_profile(rng: Random, user_id: str) -> dict:
    return {
        "user_id": user_id,
        "home_country": rng.choice(COUNTRIES),
        "avg_amount": rng.choice(AVERAGES),
    }


def _generate_profile_changes(rng: Random) -> list[dict]:
    changes = [
        {
            **_generate_profile(rng, rng.choice(["whale", rng.choice(USERS[1::2])])),
            "change_id": change_id,
            "is_deleted": rng.random() < 0.2,
            "changed_at": _random_timestamp(rng),
        }
        for change_id in range(200)
    ]
    return [*changes, *rng.sample(changes, 20)]


def _generate_fraud_reports(rng: Random, events: list[dict]) -> list[dict]:
    return [
        {
            "report_id": report_id,
            "transaction_id": rng.choice(
                [None, "unknown", *[rng.choice(events)["transaction_id"]] * 10]
            ),
            "is_fraud": rng.choice([None, True, True, False]),
            "fraud_type": rng.choice([None, "collusion"]),
            "reported_at": _random_timestamp(rng),
        }
        for report_id in range(300)
    ]


def _generate_rule_settings() -> list[dict]:
    return [
        {"setting_id": 1},
        {
            "setting_id": 2,
            "high_amount_threshold": NAN,
            "geo_risk_countries": [],
            "velocity_window_minutes": 0,
        },
        {
            "setting_id": 3,
            "amount_spike_multiplier": 0.5,
            "geo_risk_countries": ["us", None, "DE", "DE"],
        },
        {
            "setting_id": 4,
            "high_amount_threshold": -1.0,
            "velocity_threshold": -1,
            "velocity_window_minutes": 7,
        },
        {"setting_id": 5, "velocity_threshold": 2, "velocity_window_minutes": 100_000},
    ]
