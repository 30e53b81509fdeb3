"""Streaming queries that check payments against user profiles and history.

Per-user state uses a streaming aggregation rather than a function over each user's rows. With
map-side partial aggregation, a hot key costs one state row and never causes a straggler task. In
update mode the aggregation emits state only for the users in the current micro-batch, and those rows
are unioned into the same stream as their payments.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.sums import AmountSums
from paysieve.functions.times import MAX_TIME_MICROS
from paysieve.functions.values import finite_or_null, is_oversized, to_money, present
from paysieve.operators.decode import decode_accepted_transactions, build_event_schema
from paysieve.operators.geography import filter_known_user_and_country
from paysieve.operators.profiles import check_against_profiles
from paysieve.operators.running import (
    TiePolicy,
    max_agg,
    sum_agg,
    with_running_aggregates,
    with_group_aggregates,
)
from paysieve.operators.skew import HotKeys
from paysieve.schemas import MESSAGE_POSITION_COLUMNS
from paysieve.session import cached, materialize
from paysieve.sources.tables import ParquetTable, IdempotencyKey, Table
from paysieve.streaming.runner import StreamRun

# For micro-batches with at most this many users, broadcast the users and then their profiles to avoid a large shuffle.
MAX_BROADCAST_USERS = 1_000_000


def start_profile_checks(
    messages: DataFrame,
    read_profiles: Callable[[], DataFrame],
    table: Table,
    run: StreamRun,
    rules: RuleConfig = DEFAULT_RULES,
    max_broadcast: int = MAX_BROADCAST_USERS,
) -> StreamingQuery:
    """Check each accepted message against the profile store, reloaded per micro-batch and filtered to its users."""
    id_columns = [*MESSAGE_POSITION_COLUMNS, "transaction_id", "user_id"]

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        with cached(batch_df):
            users, profiles, hot_keys = (
                materialize(batch_df.select("user_id").distinct()),
                read_profiles(),
                None,
            )
            if users.count() <= max_broadcast:
                profiles = F.broadcast(
                    profiles.join(F.broadcast(users), "user_id", "left_semi")
                )
                hot_keys = HotKeys(["user_id"])
            table.append(
                check_against_profiles(batch_df, profiles, rules, hot_keys).drop(
                    "amount", "country"
                ),
                idempotency_key,
            )

    transactions = decode_accepted_transactions(
        messages, build_event_schema("user_id", "amount", "country")
    )
    return run.each_batch(
        transactions.select(*id_columns, "amount", "country"), write_batch
    )


def start_home_country_alerts(
    messages: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Alert on messages whose country differs from the user's first country by arrival order."""
    columns = [*MESSAGE_POSITION_COLUMNS, "transaction_id", "user_id", "country"]

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        with cached(batch_df):
            batch_df.count()
            enriched_df = with_group_aggregates(
                batch_df, ["user_id"], {"home_country": max_agg(F.col("home_country"))}
            )
            table.append(
                enriched_df.filter(F.col("country") != F.col("home_country")),
                idempotency_key,
            )

    valid_df = filter_known_user_and_country(
        decode_accepted_transactions(messages, build_event_schema("user_id", "country"))
    )
    # Order by batch time first so that a late message from a slow partition cannot change the home country.
    arrival_order = F.struct(
        F.current_timestamp().alias("batch_time"),
        "broker_time",
        *MESSAGE_POSITION_COLUMNS,
        "country",
    )
    home_country = F.min("arrival")["country"].alias("home_country")
    home_countries = (
        valid_df.withColumn("arrival", arrival_order)
        .groupBy("user_id")
        .agg(home_country)
    )
    return run.each_batch(
        valid_df.select(*columns).unionByName(home_countries, allowMissingColumns=True),
        write_batch,
        mode="update",
    )


def start_running_average_alerts(
    events: DataFrame, table: Table, run: StreamRun, rules: RuleConfig = DEFAULT_RULES
) -> StreamingQuery:
    """Alert on amount spikes relative to the mean of the user's rows with an earlier ``received_at``.

    Rows must arrive in ``received_at`` order, with equal timestamps in the same micro-batch.
    """
    columns = ["transaction_id", "user_id", "received_at", "amount"]
    amount = F.col("amount")
    prior_count = F.col("prior_count")
    # The rare amounts that would overflow the state's decimal type are stored in a separate table.
    oversized_table = ParquetTable(
        events.sparkSession, f"{run.checkpoint}/oversized_amounts"
    )

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        with cached(batch_df):
            if (oversized_df := batch_df.filter(is_oversized(amount))).count():
                oversized_table.append(
                    oversized_df.select("user_id", "amount"), idempotency_key
                )
            changes_df, sums = batch_df.withColumn("change", -amount), AmountSums()
            if oversized_table.exists():
                sums = AmountSums.for_amounts_in(oversized_table.read())
                changes_df = changes_df.unionByName(
                    oversized_table.read().toDF("user_id", "change"),
                    allowMissingColumns=True,
                )
            # The state totals already include this batch. Subtracting payments in reverse
            # chronological order gives the exact totals before each payment.
            change_exprs = sums.parts(F.col("change"))
            change_exprs["_sum"] = F.coalesce("total_sum", change_exprs["_sum"])
            change_exprs["prior_count"] = F.coalesce(
                "total_count", F.when(present("amount"), -1)
            )
            reverse_order = -F.coalesce(
                F.unix_micros("received_at"), F.lit(MAX_TIME_MICROS)
            )
            aggregates = {name: sum_agg(expr) for name, expr in change_exprs.items()}
            spikes = with_running_aggregates(
                changes_df, ["user_id"], reverse_order, aggregates, TiePolicy.INCLUDE
            ).filter(
                sums.is_exceeded(amount, rules.amount_spike_multiplier, prior_count)
            )
            table.append(
                spikes.select(
                    *columns, prior_count, sums.mean(prior_count).alias("prior_avg")
                ),
                idempotency_key,
            )

    valid_df = events.filter(
        present("user_id") & finite_or_null(amount).isNotNull()
    ).select(*columns)
    totals = valid_df.groupBy("user_id").agg(
        F.count("*").alias("total_count"), F.sum(to_money(amount)).alias("total_sum")
    )
    return run.each_batch(
        valid_df.unionByName(totals, allowMissingColumns=True),
        write_batch,
        mode="update",
    )
