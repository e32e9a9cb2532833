"""Tests that the classifier's two predictors share a single encoding of the edges."""

from tests.support.compare import assert_rows_equal
from tests.support.graphs import cliques
from tidegraph.algorithms.learning import classify_vertices
from tidegraph.operators.graph import Graph


def test_edge_ids_are_encoded_once(spark, monkeypatch):
    encoded_columns = []
    original_encode = Graph.encode

    def spy_encode(graph, df, *columns):
        encoded_columns.append(columns)
        return original_encode(graph, df, *columns)

    monkeypatch.setattr(Graph, "encode", spy_encode)
    vertices, edges = cliques(spark, 3, 6)
    labels = vertices.selectExpr("id", "string(id DIV 6) AS topic")
    vectors = vertices.selectExpr("id", "array(double(id DIV 6)) AS vector")
    assert_rows_equal(
        classify_vertices(
            Graph(vertices, edges), vectors, labels.filter("id % 3 = 0"), size=1
        ),
        labels,
    )
    assert encoded_columns.count(("src", "dst")) == 1
