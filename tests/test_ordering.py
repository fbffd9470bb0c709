"""Block-wise running sums and range-based ranking against plain Python."""

from __future__ import annotations

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textgraph.operators.ordering import rank_in_order, running_sum, top_k

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40), st.integers(-3, 9)),
    min_size=1,
    max_size=60,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=15, deadline=None)
@given(rows=ROWS, bits=st.integers(0, 4), inclusive=st.booleans())
def test_running_sum_matches_cumulative_sum(spark, rows, bits, inclusive):
    df = spark.createDataFrame(rows, "k string, o long, v long")
    out = running_sum(df, ["k"], F.shiftright("o", bits), [F.col("o")], {"s": F.col("v")}, inclusive)
    got = {(r.k, r.o): r.s for r in out.collect()}
    expected = {}
    for key, group in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        total = 0
        for _, o, v in group:
            expected[(key, o)] = total + v if inclusive else total
            total += v
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(rows=ROWS)
def test_rank_in_order_is_a_dense_numbering(spark, rows):
    df = spark.createDataFrame(rows, "k string, o long, v long")
    ranked = rank_in_order(df, [F.col("v").desc(), F.col("o")], partition_by=["k"], num_partitions=3)
    got = {(r.k, r.o): r.rank for r in ranked.collect()}
    expected = {}
    for key, group in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        for i, (_, o, _) in enumerate(sorted(group, key=lambda r: (-r[2], r[1]))):
            expected[(key, o)] = i + 1
    assert got == expected


def test_global_rank_over_many_ranges(spark):
    df = spark.range(1000).select((F.col("id") % 17).alias("v"), F.col("id"))
    ranked = rank_in_order(df, [F.col("v").desc(), F.col("id")], num_partitions=7).collect()
    expected = sorted(range(1000), key=lambda i: (-(i % 17), i))
    assert [r.id for r in sorted(ranked, key=lambda r: r["rank"])] == expected


def test_top_k_keeps_k_per_group(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("g"), F.col("id"))
    out = top_k(df, ["g"], [F.col("id").desc()], 4).collect()
    assert sorted((r.g, r.id) for r in out) == sorted(
        (g, i) for g in range(3) for i in sorted([j for j in range(100) if j % 3 == g])[-4:]
    )
