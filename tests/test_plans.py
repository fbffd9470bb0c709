"""Shape of the physical plans: JVM-only expressions, no pair explosions, pruned scans."""

from __future__ import annotations

import pytest

from compare import data_dir
from textgraph.operators import classify as C
from textgraph.operators import entities as E
from textgraph.operators import graph as G
from textgraph.operators import search as S
from textgraph.sources import tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _plans(spark):
    d = data_dir("sf0.001")
    summaries = tables.plot_summaries(spark, d)
    queries = tables.search_queries(spark, d)
    titles = S.title_lookup(tables.movie_metadata(spark, d))
    hits, _ = S.answer_queries(S.build_index(summaries), queries, titles)
    edges = G.explode_edges(G.parse_friend_lists(tables.friend_lists(spark, d)))
    examples = C.assign_split(C.prepare_examples(tables.sms_messages(spark, d)))
    train = examples.where("split = 'train'")
    scores = C.score(examples.where("split = 'test'"), C.likelihoods(train), C.class_priors(train))
    lines, lexicon = tables.book_lines(spark, d), tables.tag_lexicon(spark, d)
    return {
        "search": hits,
        "recommend": G.recommend(edges),
        "classify": scores,
        "entities": E.rank_entities(E.book_mentions(lines, lexicon)),
    }


@pytest.fixture(scope="module")
def plans(spark):
    return {name: _plan(df) for name, df in _plans(spark).items()}


@pytest.mark.parametrize("name", ["search", "recommend", "classify", "entities"])
def test_no_python_or_cartesian_nodes(plans, name):
    for node in FORBIDDEN:
        assert node not in plans[name], (name, node)


def test_title_scan_reads_two_columns(spark):
    titles = S.title_lookup(tables.movie_metadata(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<movie_id:bigint,title:string>" in _plan(titles)


def test_top_k_is_a_group_limit(plans):
    assert "WindowGroupLimit" in plans["recommend"]


def test_recommendations_reuse_the_first_hop_partitioning(plans):
    # After the first hop is spread by user, counting and ranking per user need no
    # further shuffle when the second hop is small enough to broadcast.
    plan = plans["recommend"]
    if "SortMergeJoin" not in plan:
        assert plan.count("hashpartitioning(") == 1
