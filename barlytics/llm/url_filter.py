"""Allows or blocks pages by rules, and elsewhere by the reputation of their host. Uses built-in functions only.

Reputation is personalised PageRank over the graph of hosts, run twice at once. *Trust* flows from trusted seeds along
the links (Gyongyi, Garcia-Molina and Pedersen, 2004). *Distrust* flows from blocked seeds against them, because it is
linking to a bad host that taints, not being linked from one (Krishnan and Raj, 2006).
"""

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.skew import aggregate_by_key
from barlytics.llm.text import text_or_empty, unique_column_name
from barlytics.parallelism import broadcast_if_small
from barlytics.workspace import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"

DAMPING = 0.85
ITERATIONS = 20
TOLERANCE = 0.01
THRESHOLD = 0.5

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
PARENT_DOMAIN_PATTERN = r"^[^.]+\.(.+\.[a-z][^.]*)$"


class Rule(NamedTuple):
    """``verdict`` for the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        """Whether the rule applies to the columns ``host`` and ``path``."""
        return F.concat(F.lit("."), "host").endswith(f".{self.host}") & F.col(
            "path"
        ).startswith(self.path)


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _url_part(url_column: str, group: int) -> Column:
    return F.regexp_extract(text_or_empty(url_column), HOST_AND_PATH_PATTERN, group)


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` that fits with its ``verdict``; both are null if none does.

    The longest rule wins, and of two equally long ones the blocking one.
    """
    ranked = sorted(rules, key=lambda rule: (len(rule.name), rule), reverse=True)
    unruled = F.lit(None).cast("string")
    name = F.coalesce(*(F.when(rule.fits(), rule.name) for rule in ranked), unruled)
    verdict = F.coalesce(
        *(F.when(rule.fits(), rule.verdict) for rule in ranked), unruled
    )
    parts = {
        "host": _ascii_lower(_url_part(url_column, 1)),
        "path": _url_part(url_column, 2),
    }
    return pages.withColumns(parts).withColumns({"rule": name, "verdict": verdict})


def seeds_from_rules(ruled: DataFrame) -> DataFrame:
    """Each ``host`` with the shares of its pages that rules allow, as its ``trust``, and block, as its ``distrust``."""
    allowed, blocked = (
        F.count_if(F.col("verdict") == verdict) / F.count("*")
        for verdict in (ALLOW, BLOCK)
    )
    return (
        ruled.filter("host != ''")
        .groupBy("host")
        .agg(allowed.alias("trust"), blocked.alias("distrust"))
    )


def host_edges(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """The distinct ``source`` and ``target`` hosts of links between different hosts.

    A page's host and its parent domain also count as linking to each other, so that a fresh subdomain cannot shed the
    reputation of its siblings. A top-level domain is nobody's parent.
    """
    linked = F.array_distinct(
        F.regexp_extract_all(text_or_empty(html_column), F.lit(LINKED_HOST_PATTERN))
    )
    links = pages.select(
        _url_part(url_column, 1).alias("host"), F.explode_outer(linked).alias("linked")
    ).distinct()
    links = links.select(
        _ascii_lower("host").alias("host"), _ascii_lower("linked").alias("linked")
    )
    links = links.withColumn(
        "parent", F.regexp_extract("host", PARENT_DOMAIN_PATTERN, 1)
    )
    edges = links.selectExpr(
        "stack(3, host, linked, host, parent, parent, host) AS (source, target)"
    )
    return edges.filter("source != target AND source != '' AND target != ''").distinct()


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of every host that a seed reaches, from ``seeds`` with the same columns.

    A score is the host's own seed weight plus ``damping`` times what its neighbours pass on, each dividing its score
    evenly. That is personalised PageRank times a constant, chosen so that a score means the same in a graph of any
    size. Each round passes on only what arrived in the one before; they end after ``iterations``, or once no host
    received ``tolerance``. ``edges`` has distinct ``source`` and ``target`` hosts.
    """
    flows = materialize_as_parquet(
        edges.select("source", "target"), "host-edges"
    ).selectExpr(
        "stack(2, true, source, target, false, target, source) AS (is_trust, host, receiver)"
    )
    shares = aggregate_by_key(
        flows, ["is_trust", "host"], (damping / F.count("*")).alias("share")
    )
    flows = materialize_as_parquet(
        flows.join(shares, ["is_trust", "host"]), "host-flows"
    )
    arrived = seeds.selectExpr(
        "host",
        "stack(2, true, double(trust), false, double(distrust)) AS (is_trust, amount)",
    )
    rounds = [materialize_as_parquet(arrived.filter("amount > 0"), "reputation")]
    for _ in range(iterations):
        n_rows, greatest = rounds[-1].agg(F.count("*"), F.max("amount")).first()
        if (greatest or 0) <= tolerance:
            break
        passed = flows.join(
            broadcast_if_small(rounds[-1], n_rows), ["is_trust", "host"]
        )
        arrived = passed.groupBy("receiver", "is_trust").agg(
            F.expr("sum(amount * share) AS amount")
        )
        rounds.append(
            materialize_as_parquet(
                arrived.withColumnRenamed("receiver", "host"), "reputation"
            )
        )
    return (
        reduce(lambda left, right: left.unionByName(right), rounds)
        .groupBy("host")
        .agg(
            F.expr("sum(if(is_trust, amount, 0)) AS trust"),
            F.expr("sum(if(is_trust, 0, amount)) AS distrust"),
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    threshold: float = THRESHOLD,
    iterations: int = ITERATIONS,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add to every page ``host``, ``path``, ``rule``, ``verdict``, and its host's ``trust`` and ``distrust``.

    A rule decides where one fits. Any other page is blocked if its host's distrust exceeds its trust by more than
    ``threshold``, and allowed otherwise. ``seeds`` default to ``seeds_from_rules``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z in lower case, and the path from
    there to a ``?`` or ``#``. A url that is null or has no ``://`` has both empty, and is allowed. A null ``html`` has
    no links. Repeated rows repeat and count in the seeds, but add no edges. An empty table gives an empty one.
    """
    ruled = apply_rules(pages, rules, url_column)
    edges = host_edges(pages, url_column, html_column)
    reputation = propagate_trust(
        edges,
        seeds_from_rules(ruled) if seeds is None else seeds,
        iterations=iterations,
    )
    rated = unique_column_name(ruled, "rated_host")
    reputation = materialize_as_parquet(
        reputation.withColumnRenamed("host", rated), "reputation"
    )
    by_reputation = F.when(
        F.col("distrust") - F.col("trust") > threshold, BLOCK
    ).otherwise(ALLOW)
    return (
        ruled.drop("trust", "distrust")
        .join(
            broadcast_if_small(reputation, reputation.count()),
            F.col("host") == F.col(rated),
            "left",
        )
        .fillna(0.0, ["trust", "distrust"])
        .withColumn("verdict", F.coalesce("verdict", by_reputation))
        .drop(rated)
    )
