"""Tests that fitting edge weights does not reshuffle the edges."""

import pytest

from tests.support.graphs import cliques
from tests.support.plans import measure_shuffle_writes
from tidegraph.algorithms.learning import predict_weights


def test_edges_are_not_reshuffled_every_iteration(spark):
    edges = cliques(spark, 1, 60)[1].selectExpr(
        "src", "dst", "if(dst < 30, 2, 8) AS weight"
    )
    edge_count = 60 * 59
    pairs = spark.range(1).selectExpr(
        "0L AS src", "explode(array(1L, 59L, 99L)) AS dst"
    )
    predictions, shuffle_writes = measure_shuffle_writes(
        spark, lambda: predict_weights(edges, pairs).drop("src").collect()
    )
    assert dict(predictions) == pytest.approx({1: 2, 59: 8, 99: 4}, rel=0.01)
    assert shuffle_writes.records < 4 * edge_count
