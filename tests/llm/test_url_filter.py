"""Test URL rules and host reputation on a synthetic web graph."""

import random
import re

import numpy as np

from barlytics.llm.queries import URL_RULES
from barlytics.llm.url_filter import (
    ALLOW,
    BLOCK,
    DAMPING,
    Rule,
    apply_rules,
    host_edges,
    classify_urls,
    propagate_trust,
)
from tests.llm.support import conflicting_columns_preserved, make_documents_df
from tests.support import assert_rows, get_executed_plan

SCHEMA = "url string, html string"


def make_links_html(*hosts):
    return "".join(
        f'<p><A class="x" HREF="https://{host}/page">link</a>' for host in hosts
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://A.Example.COM/en/1?x=/es/",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://m.www.example.com/en/#top",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com?next=http://net/es/", "example.com", "", None, None),
        ("x\n://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/", BLOCK),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, None),
        ("example.com/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    result_df = apply_rules(
        make_documents_df(spark, [(row[0], None) for row in expected], SCHEMA),
        URL_RULES,
    )
    assert_rows(result_df.select("url", "host", "path", "rule", "verdict"), expected)


def test_builds_edges_from_absolute_links_and_parent_domains(spark):
    html = (
        make_links_html("B", "b", "m.site.org")
        + "<a href=//c><a href='/local'><img src='http://d/'>"
    )
    html += "x" * 10**6 + make_links_html("e")
    pages_df = make_documents_df(
        spark,
        [
            ("http://m.site.org/", html),
            ("http://10.0.0.1/", None),
            (None, make_links_html("f")),
        ],
        SCHEMA,
    )
    expected = [("m.site.org", target) for target in ("b", "c", "e", "site.org")] + [
        ("site.org", "m.site.org")
    ]
    assert_rows(host_edges(pages_df), expected)


def test_scores_match_power_iteration(spark):
    rng = random.Random(1)
    edges = {(rng.randrange(30), rng.choice([0, rng.randrange(30)])) for _ in range(90)}
    seeds = np.zeros((30, 2))
    seeds[[1, 2], 0], seeds[[0, 2], 1] = (1, 0.5), (1, 0.25)
    adjacency = np.zeros((30, 30))
    adjacency[tuple(zip(*edges))] = 1
    scores = seeds.copy()
    for _ in range(4):
        for signal, matrix in enumerate((adjacency, adjacency.T)):
            scores[:, signal] = (
                seeds[:, signal]
                + DAMPING * (scores[:, signal] / matrix.sum(axis=1).clip(1)) @ matrix
            )

    seeds = spark.createDataFrame(
        [(host, *row) for host, row in enumerate(seeds.tolist())],
        ["host", "trust", "distrust"],
    )
    result_df = propagate_trust(
        spark.createDataFrame(list(edges), ["source", "target"]),
        seeds,
        iterations=4,
        tolerance=0,
    )
    assert_rows(
        result_df,
        [(host, *row) for host, row in enumerate(scores.tolist()) if any(row)],
    )


def test_blocks_hosts_linking_to_blocked_hosts_unless_sufficiently_trusted(spark):
    expected = [
        ("http://good/", make_links_html("vouched"), ALLOW),
        ("http://spam/", make_links_html("victim"), BLOCK),
        ("http://scam/", None, BLOCK),
        ("http://farm/", make_links_html("spam"), BLOCK),
        ("http://farm/", make_links_html("spam"), BLOCK),
        ("http://farm/other", None, BLOCK),
        ("http://farm/ruled", None, ALLOW),
        ("http://feeder/", make_links_html("farm"), BLOCK),
        ("http://vouched/", make_links_html("scam"), ALLOW),
        ("http://victim/", "", ALLOW),
        (None, make_links_html("spam"), ALLOW),
    ]
    rules = [
        Rule(ALLOW, "good"),
        Rule(BLOCK, "spam"),
        Rule(BLOCK, "scam"),
        Rule(ALLOW, "farm", "/ruled"),
    ]
    classified_df = classify_urls(
        make_documents_df(spark, [row[:2] for row in expected], SCHEMA), rules
    )
    assert_rows(classified_df.select("url", "html", "verdict"), expected)
    assert conflicting_columns_preserved(classified_df.collect()) and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(classified_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(make_documents_df(spark, [], SCHEMA), URL_RULES).collect() == []
    )
