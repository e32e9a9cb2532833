"""Tests that communities are scored and contracted with few shuffles."""

from tests.support.compare import assert_rows_equal
from tests.support.graphs import cliques
from tests.support.plans import shuffled_columns, capture_written_plans
from tidegraph.algorithms.communities import modularity_communities
from tidegraph.operators.graph import Graph


def test_sweep_uses_three_shuffles_and_contraction_preserves_inter_community_edges(
    spark, monkeypatch
):
    vertices, edges = cliques(spark, 2, 5)
    graph = Graph(vertices, edges.union(spark.range(1).selectExpr("0L", "5L", "1L")))
    exchanges_per_plan = capture_written_plans(monkeypatch, shuffled_columns)
    modularity = 2 * (10 / 21 - 0.5**2)
    assert_rows_equal(
        modularity_communities(graph),
        [(vertex, vertex // 5 * 5, modularity) for vertex in range(10)],
    )
    assert max(map(len, exchanges_per_plan)) == 3
