"""Friend-graph jobs over the ``friend_lists`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.operators import graph as G
from textgraph.operators.communities import find_communities, friend_pairs
from textgraph.sources import tables
from textgraph.sources.sinks import run_folder, store, write_table


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.explode_edges(G.parse_friend_lists(tables.friend_lists(spark, data_dir)))


def parse_friend_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.parse_friend_lists(tables.friend_lists(spark, data_dir))


def explode_friend_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _edges(spark, data_dir)


def reverse_adjacency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.reverse_adjacency(_edges(spark, data_dir))


def two_hop_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.two_hop_paths(_edges(spark, data_dir))


def mutual_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = _edges(spark, data_dir)
    return G.mutual_counts(G.two_hop_paths(edges, user_tasks=G.path_tasks(edges)))


def exclude_friends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = _edges(spark, data_dir)
    tasks = G.path_tasks(edges)
    return G.exclude_friends(G.mutual_counts(G.two_hop_paths(edges, user_tasks=tasks)), edges, tasks)


def recommend_friends_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten non-friends for every user, written as the recommendations table."""
    folder = run_folder(spark, "friend_recommendations")
    return write_table(G.recommend(_edges(spark, data_dir)), f"{folder}/recommendations")


def recommendation_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    adj = tables.friend_lists(spark, data_dir)
    return G.recommendation_lists(adj, G.recommend(G.explode_edges(G.parse_friend_lists(adj))))


def sample_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.sample_users(tables.friend_lists(spark, data_dir))


def recommend_friends_sampled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations for a hashed sample of users, written as ordered lists."""
    adj = tables.friend_lists(spark, data_dir)
    seeds = G.sample_users(adj)
    edges = G.explode_edges(G.parse_friend_lists(adj))
    lists = G.recommendation_lists(seeds, G.recommend(edges, users=seeds))
    folder = run_folder(spark, "sampled_recommendations")
    return write_table(lists, f"{folder}/recommendation_lists")


def mutual_friend_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = _edges(spark, data_dir)
    return G.mutual_friend_lists(G.recommend(edges), edges)


def most_listed_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    adj = tables.friend_lists(spark, data_dir)
    parsed = G.parse_friend_lists(adj)
    return G.most_listed(adj, parsed, G.explode_edges(parsed))


def validate_friend_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed adjacency rows and write them to a quarantine table."""
    report = G.validate_friend_lists(tables.friend_lists(spark, data_dir))
    folder = run_folder(spark, "friend_list_checks")
    written = write_table(report, f"{folder}/report")
    write_table(written.where(F.size("issues") > 0), f"{folder}/quarantine")
    return written


def rank_influential_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every user, to suggest someone to users without recommendations."""
    return G.user_influence(tables.friend_lists(spark, data_dir))


def evaluate_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the recommendations for a tenth of all friendships, hidden from them."""
    edges = store(G.hide_friendships(_edges(spark, data_dir)), "partly_hidden_edges")
    recs = store(G.recommend(edges.where("NOT hidden").drop("hidden")), "trial_recommendations")
    return G.recommendation_quality(recs, edges.where("hidden"))


def find_friend_communities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community of every user and listed id."""
    edges = _edges(spark, data_dir)
    users = tables.friend_lists(spark, data_dir).select("user_id").union(edges.select("dst")).distinct()
    return find_communities(friend_pairs(edges), users)
