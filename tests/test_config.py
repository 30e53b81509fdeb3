"""Tests for rule parameters and the consumer configuration file."""

from datetime import timedelta
from pathlib import Path

import pytest
import yaml

from paysieve.config import DEFAULT_RULES, RuleConfig, parse_duration
from paysieve.maintenance.outputs import OUTPUT_NAMES
from paysieve.sources.topics import LATEST, KafkaTopic
from paysieve.streaming.consumer import ConsumerConfig

MINIMAL_SETTINGS = {
    "source": {"kind": "archive", "path": "topic"},
    "checkpoint": "checkpoint",
    "outputs": {"paths": {"transactions": "transactions"}},
}


@pytest.mark.parametrize(
    "text, seconds",
    [
        ("5 minutes", 300),
        ("1 Hour", 3600),
        ("0.5 seconds", 0.5),
        ("2 weeks", 1_209_600),
    ],
)
def test_parses_valid_durations(text, seconds):
    assert parse_duration(text) == timedelta(seconds=seconds)


@pytest.mark.parametrize("text", ["", "5", "-1 day", "1 month"])
def test_rejects_invalid_durations(text):
    with pytest.raises(ValueError):
        parse_duration(text)


def test_null_rule_settings_use_defaults():
    rules = RuleConfig.from_mapping(
        {"velocity_window": "1 hour", "velocity_threshold": None}
    )
    assert rules == RuleConfig(velocity_window=timedelta(hours=1))


def test_example_config_is_valid_and_matches_default_rules():
    settings = yaml.safe_load(
        (Path(__file__).parents[1] / "conf" / "consumer.yaml").read_text()
    )
    del settings["spark"]
    config = ConsumerConfig.from_mapping(settings)
    assert config.outputs.rules == DEFAULT_RULES
    assert tuple(config.outputs.paths) == OUTPUT_NAMES
    assert config.dead_letter_topic == KafkaTopic("localhost:9092", "transactions_dlq")


def test_consumer_defaults_to_latest_offsets_and_runs_indefinitely():
    config = ConsumerConfig.from_mapping(MINIMAL_SETTINGS)
    assert (config.start_position, config.run.trigger) == (LATEST, timedelta(0))


@pytest.mark.parametrize(
    "mistake",
    [
        {"start_position": "middle"},
        {"source": {"kind": "pigeon"}},
        {"outputs": {"paths": {}}},
        {"outputs": {"paths": {"alerts": "a"}}},
        {"outputs": {"paths": {"transactions": "same", "dead_letters": "same/"}}},
        {"outputs": {"paths": {"transactions": "a"}, "table_format": "csv"}},
        {"rules": {"velocity_window": "0 minutes"}},
        {"rules": yaml.safe_load("geo_risk_countries: [SE, NO]")},
        {"rules": {"geo_risk_countries": "NG"}},
    ],
)
def test_rejects_invalid_config_on_load(mistake):
    with pytest.raises(ValueError):
        ConsumerConfig.from_mapping(MINIMAL_SETTINGS | mistake)
