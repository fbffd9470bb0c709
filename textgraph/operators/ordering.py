"""Order-dependent building blocks that stay distributed when one group is huge.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into one task.
That is fine for top-k (Spark prunes each map task to k rows per key before the
shuffle), but not for running sums or full rankings over a key that may hold a third
of the data. The helpers here split such keys into ordered blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgraph.sources.sinks import materialize

_LOCAL_BITS = 33


def top_k(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_by`` order, numbered from 1.

    Spark plans the filter on ``row_number`` as a group limit on both sides of the
    shuffle, so a hot group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def running_sum(
    df: DataFrame,
    partition_by: Sequence[str],
    block: Column,
    order_by: Sequence[Column],
    values: Mapping[str, Column],
    inclusive: bool = False,
    freeze_input: bool = True,
) -> DataFrame:
    """Add, for each named value, its running sum within ``partition_by`` in order.

    ``block`` must be non-decreasing along ``order_by`` (for example ``line_no`` divided
    by a block length). Sums run inside each ``(partition, block)`` group, and the totals
    of earlier blocks, a table with one row per block, are added as an offset. The
    sum excludes the current row unless ``inclusive``.

    The rows feed two branches (the windowed sums and the block totals). Unless the
    caller passes an input that is already stored (``freeze_input=False``), the staged
    rows are checkpointed so that the input is computed once.
    """
    blk, names = "_block", list(values)
    staged = df.withColumn(blk, block)
    for name, value in values.items():
        staged = staged.withColumn(f"_v_{name}", value)
    if freeze_input:
        staged = materialize(staged)
    end = 0 if inclusive else -1
    group = Window.partitionBy(*partition_by, blk)
    within = group.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, end)
    summed = staged.select(
        "*",
        *[
            F.coalesce(F.sum(f"_v_{n}").over(within), F.lit(0)).alias(f"_in_{n}")
            for n in names
        ],
    )
    totals = summed.groupBy(*partition_by, blk).agg(
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names]
    )
    earlier = Window.partitionBy(*partition_by).orderBy(blk).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *partition_by,
        blk,
        *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in names],
    )
    out = summed.join(offsets, [*partition_by, blk])
    for n in names:
        out = out.withColumn(n, F.col(f"_in_{n}") + F.col(f"_o_{n}"))
    return out.drop(blk, *[f"_{p}_{n}" for n in names for p in ("v", "in", "o")])


def rank_in_order(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, ... in ``order_by`` order, within ``partition_by`` if given.

    Rows are range-partitioned on the full order and sorted inside each range; the
    range layout is then checkpointed so that counting rows per range and numbering
    them read the same frozen assignment even if tasks are retried. A row's number is
    the count of its group's rows in earlier ranges plus its place in its own range.
    The order must be total (break ties with a unique column) for a stable result.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in partition_by] + list(order_by)
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mark", F.monotonically_increasing_id())
    )
    tagged = (
        materialize(tagged)
        .withColumn("_range", F.shiftright("_mark", _LOCAL_BITS))
        .withColumn("_local", F.col("_mark").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    per_range = tagged.groupBy(*partition_by, "_range").agg(
        F.count("*").alias("_n"), F.min("_local").alias("_first")
    )
    earlier = Window.partitionBy(*partition_by).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_range.select(
        *partition_by,
        "_range",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    return (
        tagged.join(offsets, [*partition_by, "_range"])
        .withColumn(rank_col, F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(1))
        .drop("_mark", "_range", "_local", "_first", "_offset")
    )
