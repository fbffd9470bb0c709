"""Keep stored friend recommendations current as users add and remove friends.

Layout under the root:

- ``v=<n>/edges``: the friendships of version n
- ``v=<n>/counts``: the best mutual-friend counts that the refresh to version n worked out anew
- ``v=<n>/recommendations``: the ranked recommendations of version n
- ``manifest/v=<n>``: one row written last; a version exists once its manifest does

A changed friendship u -> v changes only the paths through it: those from u over v to v's friends,
and those from users who list u over u to v. So a refresh ranks only u and the users who list u
again. Counts are stored for recommended pairs alone: the counts of all pairs grow with the square
of a hub's friends.

A refresh that fails before its manifest is written leaves the current version as it was, and
running it again overwrites the partial folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.operators import graph as G
from textgraph.plans.index_refresh import current_version
from textgraph.sources.sinks import store, write_table


def _commit(spark: SparkSession, root: str, version: int) -> DataFrame:
    row = spark.createDataFrame([(version,)], "version int")
    row.write.mode("overwrite").parquet(f"{root}/manifest/v={version}")
    return read_recommendations(spark, root)


def read_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """``(user_id, rank, candidate_id, mutual_count)`` of the current version."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no stored recommendations under {root}")
    return spark.read.parquet(f"{root}/v={version}/recommendations")


def build_recommendations(spark: SparkSession, edges: DataFrame, root: str) -> DataFrame:
    """Work out all recommendations of a graph and store them as the next version."""
    current = current_version(spark, root)
    version = 0 if current is None else current + 1
    folder = f"{root}/v={version}"
    edges = write_table(edges.select("src", "dst").distinct(), f"{folder}/edges")
    write_table(G.recommend(edges), f"{folder}/recommendations")
    return _commit(spark, root, version)


def refresh_recommendations(
    spark: SparkSession, added: DataFrame, removed: DataFrame, root: str
) -> DataFrame:
    """Bring the stored recommendations up to date; equals a build from the changed graph.

    ``added`` and ``removed`` hold friendships ``(src, dst)``. Adding one that exists or removing one
    that doesn't changes nothing, so the same changes can be applied again. A friendship in both
    tables exists afterwards.
    """
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no stored recommendations under {root}")
    edge = ["src", "dst"]
    old, new = f"{root}/v={version}", f"{root}/v={version + 1}"
    before = spark.read.parquet(f"{old}/edges")
    wanted = added.select(*edge).where("src <> dst").distinct()
    gone = removed.select(*edge).distinct().join(wanted, edge, "left_anti").join(before, edge, "left_semi")
    come = wanted.join(before, edge, "left_anti")
    changes = store(
        come.withColumn("change", F.lit(1)).unionByName(gone.withColumn("change", F.lit(-1))), "edge_changes"
    )
    kept = before.join(changes.where("change < 0"), edge, "left_anti")
    after = write_table(kept.unionByName(changes.where("change > 0").select(*edge)), f"{new}/edges")
    changed = changes.select("src").distinct()
    listing = after.join(changed.withColumnRenamed("src", "dst"), "dst", "left_semi").select("src")
    affected = store(changed.union(listing).distinct().withColumnRenamed("src", "user_id"), "affected_users")
    ranked = write_table(G.recommend(after, affected), f"{new}/counts")
    same = spark.read.parquet(f"{old}/recommendations").join(affected, "user_id", "left_anti")
    write_table(same.unionByName(ranked), f"{new}/recommendations")
    return _commit(spark, root, version + 1)
