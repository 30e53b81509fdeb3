"""Reprocess dead-letter records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.maintenance.merge import insert_new
from paysieve.operators.dead_letters import (
    recover_transactions,
    find_unrecoverable_dead_letters,
    decode_dead_letters,
)
from paysieve.operators.rules import flag_transactions
from paysieve.session import cached
from paysieve.sources.tables import Table


def replay_letters(
    recovered_table: Table,
    quarantine_table: Table,
    dead_letter_df: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
) -> None:
    """Insert each recoverable transaction once with its rule flags, and quarantine unrecoverable dead letters.

    Rows written by earlier replays are left unchanged.
    """
    with cached(decode_dead_letters(dead_letter_df)) as decoded_df:
        insert_new(
            recovered_table,
            flag_transactions(recover_transactions(decoded_df), rules),
            ["transaction_id"],
        )
        insert_new(
            quarantine_table, find_unrecoverable_dead_letters(decoded_df), ["letter_id"]
        )
