"""URL filters: given host rules first, mined association rules for the rest.

URLs that a given rule covers are the labelled examples. Each URL becomes a set of tokens
(host labels, path segments, file ending, query keys), and FP-growth finds the token combinations that go
with a verdict. Rules are pruned by support and confidence, and a longer rule stays only if it
is surer than every shorter one inside it. They are matched through an inverted index from token
to rule, once per distinct token combination instead of once per page.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgraph.operators.ordering import top_k

LEAST_SUPPORT = 0.002
LEAST_CONFIDENCE = 0.6
ALLOW, BLOCK = "allow", "block"


class HostRule(NamedTuple):
    """A verdict for a host, its subdomains, and the paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


HOST_RULES = (
    HostRule("com", "/", ALLOW),
    HostRule("example.com", "/en/", BLOCK),
    HostRule("www.example.com", "/en/", ALLOW),
    HostRule("net", "/es/", BLOCK),
    HostRule("net", "/fr/", BLOCK),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def given_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> Column:
    """The longest given rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL; numbers in path segments become ``#``."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(
        F.split(path, "/"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(F.lower(x), "[0-9]+", "#"))
    )
    keys = F.transform(
        F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)="), F.lit(1)),
        lambda x: F.concat(F.lit("query:"), F.lower(x)),
    )
    tokens = F.array_distinct(F.concat(labels, segments, keys))
    return F.filter(tokens, lambda x: ~x.isin("host:", "path:"))


def frequent_tokens(labelled: DataFrame) -> dict[str, str]:
    """All tokens that reach ``LEAST_SUPPORT``, each with the one that stands for it.

    No rule can hold any other token. Tokens that always occur together make the same rules, and
    together every combination of them, so the first of them stands for all. Which pages hold a
    token is told by their number and the sum of their hashes. The number of frequent tokens is at
    most that of the tokens in a usual URL, divided by the support.
    """
    total = labelled.agg(F.count("*").alias("total"))
    page = F.xxhash64("tokens").cast("decimal(20,0)")
    counts = labelled.select(F.explode("tokens").alias("token"), page.alias("page")).groupBy("token").agg(
        F.count("*").alias("n"), F.sum("page").alias("pages")
    )
    frequent = counts.join(F.broadcast(total)).where(F.col("n") >= LEAST_SUPPORT * F.col("total"))
    together = frequent.groupBy("n", "pages").agg(F.collect_list("token").alias("tokens")).collect()
    return {token: min(r["tokens"]) for r in together for token in r["tokens"]}


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Association rules from ``(tokens, verdict)`` rows.

    Returns ``(rule_id, needs, verdict, confidence, support)``, with ``needs`` the tokens that
    must all be there.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit("="), "verdict")).alias("items"))
    model = FPGrowth(minSupport=LEAST_SUPPORT, minConfidence=LEAST_CONFIDENCE).fit(baskets)
    rules = model.associationRules.where(
        F.element_at("consequent", 1).startswith("=") & ~F.exists("antecedent", lambda x: x.startswith("="))
    ).select(
        F.array_sort("antecedent").alias("needs"),
        F.substring(F.element_at("consequent", 1), 2, 9).alias("verdict"),
        "confidence",
        "support",
    )
    shorter = rules.select(
        F.col("needs").alias("fewer"), "verdict", F.col("confidence").alias("sure")
    )
    # a rule is dropped if one token less is as sure
    fewer = F.transform("needs", lambda x: F.array_remove("needs", x))
    beaten = (
        rules.select("needs", "verdict", "confidence", F.explode(fewer).alias("fewer"))
        .join(shorter, ["fewer", "verdict"])
        .where(F.col("sure") >= F.col("confidence"))
        .select("needs", "verdict")
    )
    kept = rules.join(beaten, ["needs", "verdict"], "left_anti")
    return kept.withColumn("rule_id", F.concat_ws(" ", "needs", "verdict"))


def match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest rule for each distinct token set: ``(tokens, verdict)``.

    Tokens look up their rules in an inverted index; a rule holds if all its tokens did.
    """
    index = rules.select(
        F.explode("needs").alias("token"), "rule_id", F.size("needs").alias("size"), "verdict",
        "confidence", "support",
    )
    hits = (
        baskets.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .groupBy("tokens", "rule_id", "size", "verdict", "confidence", "support")
        .agg(F.count("*").alias("hits"))
        .where(F.col("hits") == F.col("size"))
    )
    order = [F.desc("confidence"), F.desc("support"), F.desc("size"), F.col("rule_id")]
    return top_k(hits, ["tokens"], order, 1).select("tokens", "verdict")


def judge_urls(pages: DataFrame, rules: Sequence[HostRule] = HOST_RULES) -> DataFrame:
    """Allow or block every URL: ``(page_id, host, path, rule, verdict)``.

    ``pages`` has unique ``page_id`` and ``url``; further columns are ignored. A given rule
    decides where one fits. Otherwise the surest mined rule does, and pages without any get the
    commoner verdict of the labelled ones, or ``allow`` if there are none. A null URL has an
    empty host and path.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path")).select(
        "page_id",
        "host",
        "path",
        url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"),
        given_rule(F.col("host"), F.col("path"), rules).alias("given"),
    )
    labelled = parts.where("given IS NOT NULL").select("tokens", F.col("given.verdict").alias("verdict"))
    first = frequent_tokens(labelled)
    standing = F.create_map(*[F.lit(t) for pair in sorted(first.items()) for t in pair]).cast("map<string,string>")
    known = F.array_sort(F.array_distinct(F.array_compact(F.transform("tokens", lambda t: F.try_element_at(standing, t)))))
    mined = mine_rules(labelled.select(known.alias("tokens"), "verdict"))
    usual = labelled.groupBy("verdict").count().orderBy(F.desc("count"), "verdict").limit(1)
    usual = usual.agg(F.coalesce(F.first("verdict"), F.lit(ALLOW)).alias("usual"))
    open_parts = parts.select("page_id", "host", "path", "given", known.alias("tokens"))
    baskets = open_parts.where("given IS NULL").select("tokens").distinct()
    verdicts = match_rules(baskets, mined).withColumnRenamed("verdict", "mined")
    return (
        open_parts.join(verdicts, "tokens", "left")
        .join(F.broadcast(usual))
        .select(
            "page_id",
            "host",
            "path",
            F.col("given.rule").alias("rule"),
            F.coalesce("given.verdict", "mined", "usual").alias("verdict"),
        )
    )
