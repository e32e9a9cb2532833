"""Tests that strongly connected component labels are shuffled as packed buffers."""

from tests.support.compare import assert_rows_equal
from tests.support.graphs import graph_frames
from tests.support.plans import shuffled_columns, capture_written_plans
from tidegraph.algorithms.directed import strongly_connected_components
from tidegraph.operators.graph import Graph


def test_labels_are_not_shuffled_as_one_row_per_vertex(spark, monkeypatch):
    edges = [(0, 1), (0, 1), (1, 0), (1, 2), (2, 2), (2, 3), (3, 4), (4, 3)]
    exchanges_per_plan = capture_written_plans(monkeypatch, shuffled_columns)
    result = strongly_connected_components(Graph(*graph_frames(spark, range(6), edges)))
    non_sink_rows = [(0, 0, 2, False), (1, 0, 2, False), (2, 2, 1, False)]
    assert_rows_equal(
        result, [*non_sink_rows, (3, 3, 2, True), (4, 3, 2, True), (5, 5, 1, True)]
    )
    assert exchanges_per_plan and all(
        exchanges == [["dst", "buf", "count"]] for exchanges in exchanges_per_plan
    )
