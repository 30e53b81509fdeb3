"""Graph-based fraud detection over users connected through shared merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.config import DEFAULT_RULES, RuleConfig
from paysieve.functions.values import is_true, present
from paysieve.operators.rules import is_flagged
from paysieve.operators.running import min_agg, sum_agg, with_group_aggregates
from paysieve.operators.skew import HotKeys, hot_key_rows, repeated_lookup
from paysieve.operators.velocity import window_start
from paysieve.session import materialize


def detect_fraud_rings(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Find groups of users connected by flagged payments at the same merchant in the same velocity window.

    ``ring_id`` is the ring's smallest user id. Within a merchant and window, each user is linked only to
    the smallest user id, which gives the same components as linking all pairs.
    """
    group_keys = ["merchant_id", "window_start"]
    flagged_events = (
        events.filter(present("user_id", "merchant_id", "event_time"))
        .filter(is_flagged(rules))
        .select("user_id", "merchant_id", window_start(rules))
    )
    edges = with_group_aggregates(
        flagged_events, group_keys, {"host": min_agg(F.col("user_id"))}
    ).select("user_id", "host")
    members = connected_components(edges).toDF("user_id", "ring_id")
    return with_group_aggregates(members, ["ring_id"], {"ring_size": sum_agg(F.lit(1))})


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another in the two-column edge list ``pairs``.

    A component's id is its smallest node. Uses the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which never increase the edge
    count and converge in few iterations even on long chains.
    """
    edges = materialize(_orient_edges(pairs, *pairs.columns).distinct())
    # Skip hot key detection in each step when there are too few edges for any node to be a hot key.
    hot_keys = (
        HotKeys(["node"]) if edges.count() <= hot_key_rows(edges.sparkSession) else None
    )
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges, hot_keys), hot_keys))
    roots = edges.select(F.col("neighbour").alias("node"), "neighbour").distinct()
    return edges.unionByName(roots).toDF("node", "component")


def _orient_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Direct each edge from the larger ``node`` to the smaller ``neighbour`` and drop self-loops."""
    endpoints = F.greatest(src_col, dst_col).alias("node"), F.least(
        src_col, dst_col
    ).alias("neighbour")
    return pairs.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_min_neighbour(edges: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], {"least": min_agg(F.least("node", "neighbour"))}, hot_keys
    )


def _large_star(edges: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges), hot_keys).filter(
        F.col("neighbour") > F.col("node")
    )
    return _orient_edges(larger_neighbours, "neighbour", "least")


def _small_star(edges: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    endpoints = _with_min_neighbour(edges, hot_keys).select(
        F.explode(F.array("node", "neighbour")).alias("end"), "least"
    )
    return _orient_edges(endpoints, "end", "least").distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return nodes.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def propagate_risk(
    events: DataFrame, iterations: int = 10, seed_weight: float = 0.5
) -> DataFrame:
    """Propagate risk from users with known fraud to users who share merchants with them.

    A user's risk starts at their seed score: 1 with known fraud, otherwise 0. Each iteration sets a
    merchant's risk to the mean of its users, then sets a user's risk to a weighted average of their
    seed score and their merchants' mean risk.
    """
    edges = materialize(
        events.filter(present("user_id", "merchant_id"))
        .groupBy("user_id", "merchant_id")
        .agg(F.bool_or(is_true(F.col("is_fraud"))).alias("fraud"))
    )
    known_fraud = F.bool_or("fraud").alias("known_fraud")
    seed_score = F.bool_or("fraud").cast("double")
    weighted_risk = seed_score * seed_weight + F.avg("risk") * (1 - seed_weight)
    user_risk = edges.groupBy("user_id").agg(known_fraud, seed_score.alias("risk"))
    with repeated_lookup(edges, ["user_id"]) as join_on_user, repeated_lookup(
        edges, ["merchant_id"]
    ) as join_on_merchant:
        for _ in range(iterations):
            merchant_risk = (
                join_on_user(user_risk)
                .groupBy("merchant_id")
                .agg(F.avg("risk").alias("risk"))
            )
            user_risk = materialize(
                join_on_merchant(merchant_risk)
                .groupBy("user_id")
                .agg(known_fraud, weighted_risk.alias("risk"))
            )
    return user_risk
