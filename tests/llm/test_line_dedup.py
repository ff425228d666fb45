"""Test boilerplate removal on synthetic pages."""

import re

import pytest

from barlytics.llm.line_dedup import find_boilerplate_lines, remove_boilerplate
from tests.llm.support import conflicting_columns_preserved, make_documents_df
from tests.support import assert_rows, get_executed_plan

SCHEMA = "doc_id long, host string, text string"
LONG_TEXT = "\n".join(f"line {n}" for n in range(50_000))

# Each case pairs an input page with its expected (cleaned text, original line count, removed line count).
PAGE_CASES = [
    ((1, "a", "menu\none\n\nhalf"), ("one\n\nhalf", 4, 1)),
    ((2, "a", " menu\r\ntwo\n\nhalf\nmenu"), ("two\n\nhalf", 5, 2)),
    ((3, "a", "menu"), ("", 1, 1)),
    (
        (3, "a", f"Menu\n\nhalf\n{LONG_TEXT}\nmenu"),
        (f"Menu\n\nhalf\n{LONG_TEXT}", 50_004, 1),
    ),
    ((5, "a", "often\noften\n\noften\noften"), ("often\noften\n\noften\noften", 5, 0)),
    ((6, "a", None), (None, 0, 0)),
    ((1, "b", "menu\nalone"), ("menu\nalone", 2, 0)),
    ((None, None, "footer\nx"), ("x", 2, 1)),
    ((None, None, "y\nfooter"), ("y", 2, 1)),
    ((9, None, ""), ("", 1, 0)),
    ((10, "c", "twice"), ("", 1, 1)),
    ((10, "c", "twice"), ("", 1, 1)),
]


@pytest.mark.parametrize("broadcast_lines", [0, 100], ids=["joined", "broadcast"])
def test_removes_lines_above_per_host_frequency_threshold(spark, broadcast_lines):
    pages_df = make_documents_df(spark, [page for page, _ in PAGE_CASES], SCHEMA)
    result_df = remove_boilerplate(
        pages_df, "host", ratio=0.5, min_pages=2, broadcast_lines=broadcast_lines
    )
    expected = [
        (doc_id, host, *expected_values)
        for (doc_id, host, _), expected_values in PAGE_CASES
    ]
    assert_rows(
        result_df.select("doc_id", "host", "text", "n_lines", "n_removed"), expected
    )
    assert conflicting_columns_preserved(result_df.collect()) and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(result_df)
    )


def test_line_frequency_is_relative_to_host_page_count(spark):
    boilerplate_df = find_boilerplate_lines(
        make_documents_df(spark, [page for page, _ in PAGE_CASES], SCHEMA),
        "host",
        ratio=0.5,
        min_pages=2,
    )
    assert_rows(
        boilerplate_df.drop("line_key"),
        [("a", 4, 4 / 6), (None, 2, 2 / 3), ("c", 2, 1.0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_boilerplate(make_documents_df(spark, [], SCHEMA), "host").collect() == []
    )
