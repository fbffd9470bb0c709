"""Connected components of a link table, as repeated joins.

Each round hangs every node under the smallest neighbour it knows (first the larger
neighbours of a node, then the node and its smaller ones), so that chains halve and each
component ends as a star around its smallest id. The number of rounds grows with the
logarithm of the longest chain. Links stay in tables throughout; the driver reads one count
and checksum per round. Every round is checkpointed, so lost executors cost one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.sources.sinks import materialize


def _state(links: DataFrame) -> tuple:
    row = links.agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("src", "dst") % 1_000_003).alias("sum")
    ).first()
    return row["n"], row["sum"]


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``(id, component)``, the smallest id reachable.

    ``links`` has two integer columns, ``src`` and ``dst``, in either direction and with
    repeats; links of a node with itself are ignored. Nodes without links aren't returned.
    """
    links = materialize(
        links.where("src <> dst")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )
    before = _state(links)
    while before[0]:
        both = links.union(links.select("dst", "src"))
        least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("least"))
        # larger neighbours move to the smallest known neighbour
        large = (
            both.where("dst > src")
            .join(least, "src")
            .select(F.col("dst").alias("src"), F.col("least").alias("dst"))
            .distinct()
        )
        # a node and its smaller neighbours meet at the smallest of them
        lowest = large.groupBy("src").agg(F.min("dst").alias("least"))
        small = large.join(lowest, "src").select(
            F.explode(
                F.array(
                    F.struct(F.col("src"), F.col("least").alias("dst")),
                    F.struct(F.col("dst").alias("src"), F.col("least").alias("dst")),
                )
            ).alias("link")
        )
        links = materialize(small.select("link.*").where("src <> dst").distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("src").alias("id"), F.col("dst").alias("component")).union(
        links.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
    )
