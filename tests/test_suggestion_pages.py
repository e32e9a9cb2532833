"""Tests that link candidates are shuffled in pages and ranked in the receiving partition."""

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.graphs import cliques
from tests.support.plans import measure_shuffle_writes
from tidegraph.algorithms.link_prediction import suggest_links
from tidegraph.operators.graph import Graph
from tidegraph.plans import skew


@pytest.mark.parametrize("all_frequent", [False, True])
def test_suggestions_skip_full_page_of_existing_targets_with_bounded_shuffle(
    spark, monkeypatch, all_frequent
):
    if all_frequent:
        monkeypatch.setattr(skew, "MAX_GATHERED_ROWS", 0)
    graph = Graph(*cliques(spark, 10, 20))
    edge_count = 10 * 20 * 19
    result, shuffle_writes = measure_shuffle_writes(
        spark, lambda: suggest_links(graph).drop("score").collect()
    )
    expected = [
        (src, position + 1, position + 20 * (src < 20))
        for src in range(200)
        for position in range(10)
    ]
    assert_rows_equal(result, expected)
    assert shuffle_writes.records < (20 if all_frequent else 16) * edge_count
