"""Mutual-friend recommendation over a directed friendship graph.

Edges are directed and never symmetrised. The two-hop expansion has as many rows as the
sum over users ``v`` of in-degree times out-degree, which grows with the square of a hub's
friends. It is an equi-join on ``v`` in which hubs are split into shares, so that no task makes
all paths through one. Recommendations don't need these rows: they are the best matches of a user
by common friends. Degrees are never capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgraph.functions.hashing import unit_hash
from textgraph.operators.matches import best_matches
from textgraph.operators.ordering import top_k
from textgraph.sources.sinks import store

DECIMAL_ID = r"^[0-9]+$"
#: Paths that a task may have to make, those through one user as well as all together.
PATHS_PER_SHARE = 20_000_000


def _pieces(friends: Column) -> Column:
    return F.split(friends, ",", -1)


def parse_friend_lists(adj: DataFrame) -> DataFrame:
    """``(user_id, friends array<bigint>)``: trimmed decimal ids, self and repeats removed.

    A null list gives an empty array; the first occurrence of each id is kept in
    list order.
    """
    ids = F.transform(
        F.filter(
            F.transform(_pieces(F.coalesce(F.col("friends"), F.lit(""))), lambda p: F.trim(p)),
            lambda p: p.rlike(DECIMAL_ID),
        ),
        lambda p: p.try_cast("bigint"),
    )
    valid = F.filter(ids, lambda i: i.isNotNull())
    return adj.select(
        "user_id", F.array_remove(F.array_distinct(valid), F.col("user_id")).alias("friends")
    )


def explode_edges(parsed: DataFrame) -> DataFrame:
    """Directed edges ``(src, dst)``, one per cleaned list entry."""
    return parsed.select(F.col("user_id").alias("src"), F.explode("friends").alias("dst"))


def reverse_adjacency(edges: DataFrame) -> DataFrame:
    """For each listed id, the ids that list it: ``(dst, sources, n_sources)``."""
    return edges.groupBy("dst").agg(
        F.array_sort(F.collect_list("src")).alias("sources"), F.count("*").alias("n_sources")
    )


def _paths_through(edges: DataFrame) -> DataFrame:
    """``(via_id, paths)``: how many paths lead over each user."""
    into = edges.groupBy(F.col("dst").alias("via_id")).agg(F.count("*").alias("n_in"))
    out = edges.groupBy(F.col("src").alias("via_id")).agg(F.count("*").alias("n_out"))
    return into.join(out, "via_id").select("via_id", (F.col("n_in") * F.col("n_out")).alias("paths"))


def path_tasks(edges: DataFrame) -> int:
    """Into how many tasks all paths are dealt: more where there are more paths, never longer tasks."""
    paths = _paths_through(edges).agg(F.sum("paths")).first()[0] or 0
    return max(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-paths // PATHS_PER_SHARE))


def two_hop_paths(edges: DataFrame, users: DataFrame | None = None, user_tasks: int | None = None) -> DataFrame:
    """``(user_id, via_id, candidate_id)`` for every path u -> v -> w with w != u.

    With ``users``, only paths starting at those users are built; the filter is
    applied to the first hop before the expansion. With ``user_tasks``, all paths of a user lie in
    one of so many partitions, and counting them by user needs no further shuffle. Friends
    travel as lists, and become a row each only in the last step.
    """
    first = edges
    if users is not None:
        first = edges.join(users.select(F.col("user_id").alias("src")), "src", "left_semi")
    a = first.select(F.col("src").alias("user_id"), F.col("dst").alias("via_id"))
    b = edges.groupBy(F.col("src").alias("via_id")).agg(F.collect_list("dst").alias("candidates"))
    shares, one = _hub_shares(edges), F.coalesce("shares", F.lit(1))
    a = a.join(shares, "via_id", "left").withColumn("share", F.pmod(F.xxhash64("user_id"), one)).drop("shares")
    b = b.join(shares, "via_id", "left").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), one - 1)))
    # Both sides are dealt by middle user and share, so that a hub stays spread whichever join Spark picks.
    tasks, keys = user_tasks or path_tasks(edges), ["via_id", "share"]
    met = a.repartition(tasks, *keys).join(b.drop("shares").repartition(tasks, *keys), keys)
    if user_tasks is not None:
        met = met.repartition(user_tasks, "user_id")
    return met.select("user_id", "via_id", F.explode("candidates").alias("candidate_id")).where(
        F.col("user_id") != F.col("candidate_id")
    )


def _hub_shares(edges: DataFrame) -> DataFrame:
    """``(via_id, shares)`` of users with too many paths through them for one task."""
    shares = F.ceil(F.col("paths") / PATHS_PER_SHARE)
    return store(_paths_through(edges).select("via_id", shares.alias("shares")).where("shares > 1"), "hub_shares")


def mutual_counts(paths: DataFrame) -> DataFrame:
    """``(user_id, candidate_id, mutual_count)``; paths are distinct, so count = distinct vias."""
    return paths.groupBy("user_id", "candidate_id").agg(F.count("*").alias("mutual_count"))


def exclude_friends(counts: DataFrame, edges: DataFrame, user_tasks: int | None = None) -> DataFrame:
    """Drop pairs where the user already lists the candidate (exact id match).

    If the counts lie in ``user_tasks`` partitions by user, the edges are brought to them.
    """
    listed = edges.select(F.col("src").alias("user_id"), F.col("dst").alias("candidate_id"))
    if user_tasks is None:
        return counts.join(listed, ["user_id", "candidate_id"], "left_anti")
    listed = listed.repartition(user_tasks, "user_id").withColumn("mutual_count", F.lit(None).cast("long"))
    both = counts.withColumn("listed", F.lit(0)).unionByName(listed.withColumn("listed", F.lit(1)))
    pairs = both.groupBy("user_id", "candidate_id").agg(
        F.max("mutual_count").alias("mutual_count"), F.max("listed").alias("listed")
    )
    return pairs.where("listed = 0").drop("listed")


def top_recommendations(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` candidates per user by mutual count, then candidate id."""
    return top_k(
        counts, ["user_id"], [F.col("mutual_count").desc(), F.col("candidate_id")], k
    ).select("user_id", F.col("rank").cast("int").alias("rank"), "candidate_id", "mutual_count")


def recommend(edges: DataFrame, users: DataFrame | None = None, k: int = 10) -> DataFrame:
    """Recommendations ``(user_id, rank, candidate_id, mutual_count)``; all users if none given."""
    one = F.lit(1.0).alias("weight")
    users_friends = edges.select(F.col("src").alias("key"), F.col("dst").alias("item"), one)
    listed = edges.select(F.col("dst").alias("match"), F.col("src").alias("item"), one)
    if users is not None:
        users_friends = users_friends.join(users.select(F.col("user_id").alias("key")), "key", "left_semi")
        listed = listed.join(users_friends.select("item").distinct(), "item", "left_semi")
        listed = listed.select("match", "item", "weight")
    found = best_matches(users_friends, listed, k, strangers=True)
    counts = found.select(
        F.col("key").alias("user_id"),
        F.col("match").alias("candidate_id"),
        F.col("score").cast("long").alias("mutual_count"),
    )
    return top_recommendations(counts, k)


def hide_friendships(edges: DataFrame, share: float = 0.1, seed: int = 1) -> DataFrame:
    """Add ``hidden`` to each edge: true for about ``share`` of all friendships.

    The choice is a hash of the two ids, so both directions of a friendship are hidden together.
    """
    pair = F.concat_ws(":", F.least("src", "dst"), F.greatest("src", "dst"))
    return edges.withColumn("hidden", unit_hash(pair, seed) < share)


def recommendation_quality(recs: DataFrame, hidden: DataFrame, k: int = 10) -> DataFrame:
    """How many hidden edges are recommended, for list lengths 1 to ``k``.

    Returns ``(k, n_recommended, n_hits, precision, recall)``; a share of nothing is null. Hits are
    counted by rank first, so the totals over ranks are sums of ``k`` rows.
    """
    edges = hidden.select(
        F.col("src").alias("user_id"), F.col("dst").alias("candidate_id"), F.lit(True).alias("_hit")
    )
    by_rank = recs.join(edges, ["user_id", "candidate_id"], "left").groupBy("rank").agg(
        F.count("*").alias("n"), F.count("_hit").alias("hits")
    )
    lengths = recs.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias("k"))
    counted = lengths.join(F.broadcast(by_rank), F.col("rank") <= F.col("k"), "left").groupBy("k").agg(
        F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("n_recommended"),
        F.coalesce(F.sum("hits"), F.lit(0).cast("long")).alias("n_hits"),
    )
    return counted.select(
        "*",
        F.try_divide("n_hits", "n_recommended").alias("precision"),
        F.try_divide("n_hits", hidden.agg(F.count("*")).scalar()).alias("recall"),
    )


def recommendation_lists(users: DataFrame, recs: DataFrame) -> DataFrame:
    """Every user with candidate ids in rank order; an empty list when there are none."""
    lists = recs.groupBy("user_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "candidate_id"))),
            lambda r: r["candidate_id"],
        ).alias("_c")
    )
    return users.select("user_id").join(lists, "user_id", "left").select(
        "user_id", F.coalesce(F.col("_c"), F.array().cast("array<bigint>")).alias("candidates")
    )


def sample_users(adj: DataFrame, n: int = 10, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Up to ``n`` users with the smallest ``u(seed, id)`` below ``fraction``.

    The hash makes the sample independent of row order and partitioning; the limit
    is planned as a distributed top-n.
    """
    scored = adj.select("user_id", unit_hash("user_id", seed).alias("u")).where(
        F.col("u") < fraction
    )
    picked = scored.orderBy("u", "user_id").limit(n)
    return top_k(picked, [], [F.col("u"), F.col("user_id")], n, rank_col="pick").select(
        F.col("pick").cast("int").alias("pick"), "user_id", "u"
    )


def mutual_friend_lists(recs: DataFrame, edges: DataFrame) -> DataFrame:
    """For each recommended pair, the ascending ids of the mutual friends behind it.

    Built from the recommendations outward (user's friends, then a semi join on the
    friend's edge to the candidate) instead of from the full path table.
    """
    out = edges.select(F.col("src").alias("user_id"), F.col("dst").alias("via_id"))
    second = edges.select(F.col("src").alias("via_id"), F.col("dst").alias("candidate_id"))
    vias = (
        recs.select("user_id", "candidate_id", "rank")
        .join(out, "user_id")
        .join(second, ["via_id", "candidate_id"], "left_semi")
    )
    return vias.groupBy("user_id", "candidate_id", "rank").agg(
        F.array_sort(F.collect_list("via_id")).alias("mutual_ids")
    )


def most_listed(adj: DataFrame, parsed: DataFrame, edges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` ids listed by the most users, with whether they have a row and their degree."""
    listed = edges.groupBy(F.col("dst").alias("user_id")).agg(F.count("*").alias("n_listed_by"))
    top = top_k(listed, [], [F.col("n_listed_by").desc(), F.col("user_id")], k)
    own = parsed.select("user_id", F.size("friends").cast("long").alias("_deg"))
    return top.join(own, "user_id", "left").select(
        F.col("rank").cast("int").alias("rank"),
        "user_id",
        "n_listed_by",
        F.col("_deg").isNotNull().alias("has_row"),
        F.coalesce(F.col("_deg"), F.lit(0).cast("long")).alias("n_friends"),
    )


def validate_friend_lists(adj: DataFrame) -> DataFrame:
    """Per row: the distinct valid friends and the sorted codes of everything malformed.

    Codes: ``no_list``, ``empty``, ``spaces``, ``blank_piece``, ``bad_id``, ``self``,
    ``repeat`` and ``unknown_friend`` (a listed id with no row of its own).
    """
    pieces = _pieces(F.col("friends"))
    trimmed = F.transform(pieces, lambda p: F.trim(p))
    is_id = lambda p: p.rlike(DECIMAL_ID) & p.try_cast("bigint").isNotNull()
    ids = F.transform(F.filter(trimmed, is_id), lambda p: p.cast("bigint"))
    has_list = F.col("friends").isNotNull()
    checks = adj.select(
        "user_id",
        F.coalesce(ids, F.array().cast("array<bigint>")).alias("_ids"),
        F.array_compact(
            F.array(
                F.when(~has_list, F.lit("no_list")),
                F.when(has_list & ~F.exists(pieces, lambda p: p != ""), F.lit("empty")),
                F.when(F.exists(pieces, lambda p: p != F.trim(p)), F.lit("spaces")),
                F.when(
                    (F.size(pieces) > 1) & F.exists(pieces, lambda p: p == ""), F.lit("blank_piece")
                ),
                F.when(
                    F.exists(trimmed, lambda p: (p != "") & ~is_id(p)), F.lit("bad_id")
                ),
                F.when(F.array_contains(ids, F.col("user_id")), F.lit("self")),
                F.when(F.size(ids) > F.size(F.array_distinct(ids)), F.lit("repeat")),
            )
        ).alias("_issues"),
    )
    listed = checks.select("user_id", F.explode(F.array_distinct("_ids")).alias("friend"))
    known = adj.select(F.col("user_id").alias("friend"))
    unknown = (
        listed.join(known, "friend", "left_anti")
        .select("user_id")
        .distinct()
        .withColumn("_unknown", F.lit("unknown_friend"))
    )
    return checks.join(unknown, "user_id", "left").select(
        "user_id",
        F.size(F.array_remove(F.array_distinct("_ids"), F.col("user_id"))).cast("long").alias("n_friends"),
        F.array_sort(
            F.array_distinct(F.array_compact(F.concat("_issues", F.array(F.col("_unknown")))))
        ).alias("issues"),
    )


def user_influence(
    adj: DataFrame, damping: float = 0.85, tolerance: float = 0.0015, most_steps: int = 100
) -> DataFrame:
    """``(user_id, score)``: PageRank of every user and listed id; the scores sum to one.

    A user passes ``damping`` of their score on to those they list, in equal parts; what users
    without a list hold is spread over everybody. Steps repeat until no score changes by more
    than ``tolerance`` of itself, which leaves every score within 1% of the exact one. Each
    step's scores are stored, and only the largest change reaches the driver. A user's friends meet
    their score as one list, since every step shuffles them again. Shares add up before they are
    shuffled, so users listed by very many others need no special care.
    """
    edges = explode_edges(parse_friend_lists(adj)).distinct()
    lists = store(edges.groupBy(F.col("src").alias("user_id")).agg(F.collect_list("dst").alias("friends")), "influence_lists")
    users = adj.select("user_id").unionByName(edges.select(F.col("dst").alias("user_id"))).distinct()
    users = store(
        users.where(F.col("user_id").isNotNull()).join(
            lists.select("user_id", F.size("friends").alias("listed")), "user_id", "left"
        ),
        "influence_users",
    )
    n = users.count()
    if not n:
        return users.select("user_id", F.lit(0.0).alias("score"))
    scores = users.withColumn("score", F.lit(1.0 / n))
    for _ in range(most_steps):
        received = (
            lists.join(scores.select("user_id", (F.col("score") / F.col("listed")).alias("part")), "user_id")
            .select(F.explode("friends").alias("user_id"), "part")
            .groupBy("user_id")
            .agg(F.sum("part").alias("received"))
        )
        idle = scores.agg(F.coalesce(F.sum(F.when(F.col("listed").isNull(), F.col("score"))), F.lit(0.0)))
        score = F.lit((1 - damping) / n) + damping * (
            F.coalesce("received", F.lit(0.0)) + idle.scalar() / n
        )
        change = F.abs(F.col("score") / F.col("before") - 1)
        scores = store(
            scores.withColumnRenamed("score", "before")
            .join(received, "user_id", "left")
            .select("user_id", "listed", "before", score.alias("score"))
            .select("user_id", "listed", "score", change.alias("change")),
            "influence_scores",
        )
        if scores.agg(F.max("change")).first()[0] <= tolerance:
            break
        scores = scores.drop("change")
    return scores.select("user_id", "score")
