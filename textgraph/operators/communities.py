"""Communities in a friendship graph, by raising modularity step by step.

Modularity compares the friendships inside the groups with what chance would give users of the same
popularity. Everyone starts alone. In each round half of all users, chosen by a hash, look at the
communities of their friends and move where modularity gains most; with only half of them moving,
two friends don't keep swapping places. When few still move, each community becomes one node of a
smaller graph, and the rounds begin again there.

A round is a few joins and aggregates of the friendships with a table of one row per user. Counts
towards a community are summed before they meet, so a hub with a large share of all friendships
isn't handled in one piece. Every round is stored. A user only ever joins a friend's
community, so users without any chain of friendships between them never share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.sources.sinks import store

#: Rounds on one graph end when less than this share of its nodes still moves.
SETTLED = 0.02
MOST_ROUNDS = 12
_LEAST_GAIN = 1e-9


def friend_pairs(edges: DataFrame) -> DataFrame:
    """``(a, b)`` with ``a < b``: users of whom at least one lists the other, each pair once."""
    return edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).where("a < b").distinct()


def _after_moves(links: DataFrame, places: DataFrame, ends: float, turn: int) -> DataFrame:
    """``(node, community, strength, moved)`` after one round.

    ``links`` has both directions of every link with its ``weight``. ``places`` has every node's
    ``community`` and ``strength``, the weights of all its links; ``ends`` is the sum of strengths.
    """
    totals = places.groupBy("community").agg(F.sum("strength").alias("total"))
    placed = places.select("node", "community", "strength").join(totals, "community")
    met = placed.select(F.col("node").alias("dst"), F.col("community").alias("other"), F.col("total").alias("other_total"))
    near = links.join(met, "dst").groupBy("node", "other").agg(
        F.sum("weight").alias("weight"), F.first("other_total").alias("other_total")
    )
    may_move = F.pmod(F.xxhash64(F.lit(turn), "node"), F.lit(2)) == 0
    own = F.col("other") == F.col("community")
    # the node itself doesn't count towards the community it considers
    others = F.col("other_total") - F.when(own, F.col("strength")).otherwise(0)
    gain = F.col("weight") - F.col("strength") * others / ends
    best = (
        near.join(placed.where(may_move), "node")
        .groupBy("node")
        .agg(
            F.max(F.struct(F.round(gain, 9).alias("gain"), (-F.col("other")).alias("other"))).alias("best"),
            F.max(F.when(own, gain)).alias("staying"),
        )
    )
    alone = -F.col("strength") * (F.col("total") - F.col("strength")) / ends
    better = F.coalesce(F.col("best.gain") > F.coalesce("staying", alone) + _LEAST_GAIN, F.lit(False))
    target = F.when(better, -F.col("best.other")).otherwise(F.col("community"))
    return placed.join(best, "node", "left").select(
        "node", target.alias("community"), "strength", (target != F.col("community")).alias("moved")
    )


def _settle(links: DataFrame, nodes: DataFrame, ends: float) -> DataFrame:
    """``(node, community)`` when hardly any node of a graph gains by moving."""
    places = store(nodes.withColumn("community", F.col("node")), "community_round")
    for turn in range(MOST_ROUNDS):
        places = store(_after_moves(links, places, ends, turn), "community_round")
        moved, n = places.agg(F.count_if("moved"), F.count("*")).first()
        if turn and moved <= SETTLED * n:
            break
    return places.select("node", "community")


def find_communities(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """``(user_id, community_id)`` for every user; the id is the smallest of the community.

    ``pairs`` has each friendship once, as ``(a, b)``, and ``users`` every ``user_id`` once. Users without
    friends are alone.
    """
    pairs = store(pairs, "friend_pairs")
    both = F.explode(
        F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("dst")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("dst")),
        )
    )
    links = store(pairs.select(both.alias("l")).select("l.*", F.lit(1.0).alias("weight")), "friend_links")
    nodes = links.groupBy("node").agg(F.sum("weight").alias("strength"))
    ends, n = links.count(), None
    found = store(nodes.select(F.col("node").alias("user_id"), F.col("node").alias("community")), "communities")
    while ends:
        settled = _settle(links, nodes, float(ends))
        communities = settled.select("community").distinct().count()
        if communities == n:
            break
        n = communities
        moved = settled.select(F.col("node").alias("community"), F.col("community").alias("next"))
        found = store(found.join(moved, "community").select("user_id", F.col("next").alias("community")), "communities")
        # each community becomes a node; links inside it only count towards its strength
        nodes = store(
            nodes.join(settled, "node").groupBy(F.col("community").alias("node")).agg(F.sum("strength").alias("strength")),
            "community_nodes",
        )
        links = store(
            links.join(settled, "node")
            .join(settled.select(F.col("node").alias("dst"), F.col("community").alias("other")), "dst")
            .where("community <> other")
            .groupBy(F.col("community").alias("node"), F.col("other").alias("dst"))
            .agg(F.sum("weight").alias("weight")),
            "community_links",
        )
    smallest = found.groupBy("community").agg(F.min("user_id").alias("community_id"))
    named = found.join(smallest, "community").select("user_id", "community_id")
    return users.select("user_id").join(named, "user_id", "left").select(
        "user_id", F.coalesce("community_id", "user_id").alias("community_id")
    )


def modularity(pairs: DataFrame, communities: DataFrame) -> float:
    """Modularity of a grouping: 0 for chance, towards 1 for groups that keep to themselves."""
    first = communities.select(F.col("user_id").alias("a"), F.col("community_id").alias("of_a"))
    second = communities.select(F.col("user_id").alias("b"), F.col("community_id").alias("of_b"))
    grouped = store(pairs.join(first, "a").join(second, "b").select("of_a", "of_b"), "grouped_pairs")
    m = grouped.count()
    if not m:
        return 0.0
    ends = grouped.select(F.explode(F.array("of_a", "of_b")).alias("c")).groupBy("c").agg(F.count("*").alias("n"))
    chance = ends.agg(F.sum(F.pow(F.col("n") / (2 * m), 2))).first()[0]
    return grouped.where("of_a = of_b").count() / m - chance
