"""Tests that topic scores are averaged at the receiving vertex and stay co-partitioned with their edges."""

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.graphs import cliques
from tests.support.plans import shuffled_columns, capture_written_plans
from tidegraph.algorithms.diffusion import propagate_topics
from tidegraph.operators.graph import Graph


@pytest.mark.parametrize(("topics", "shuffles"), [(3, 1), (11, 2)])
def test_only_messages_are_shuffled_when_all_topics_fit_in_one_row(
    spark, monkeypatch, topics, shuffles
):
    anchors = spark.range(topics).selectExpr("id", "string(id) AS topic")
    plans = capture_written_plans(monkeypatch, shuffled_columns)
    scores = propagate_topics(
        Graph(*cliques(spark, 1, topics + 2)), anchors, iterations=2
    )
    mean = (1 + 1 / (topics + 1)) / (topics + 1)
    propagated_scores = [
        (vertex, str(topic), mean)
        for vertex in (topics, topics + 1)
        for topic in range(topics)
    ]
    assert_rows_equal(
        scores,
        [*propagated_scores, *((topic, str(topic), 1.0) for topic in range(topics))],
    )
    assert len(plans[-1]) == shuffles
