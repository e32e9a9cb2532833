"""Tests that random walk visits are written once instead of being rewritten at every later step."""

from itertools import pairwise

from tests.support.compare import assert_rows_equal
from tests.support.graphs import graph_frames
from tidegraph.algorithms.walks import related_vertices
from tidegraph.operators.graph import Graph
from tidegraph.plans import lineage


def test_long_walk_does_not_rewrite_finished_walks(spark, monkeypatch):
    short_walk_edges = [(vertex, vertex + 1) for vertex in range(100, 4100, 2)]
    graph = Graph(
        *graph_frames(spark, range(4100), [*pairwise(range(15)), *short_walk_edges])
    )
    written_row_counts = []
    original_measuring = lineage._measuring

    def record_written_rows(*args):
        materialized_df, metrics = original_measuring(*args)
        written_row_counts.append(metrics["rows"] if "walking" in metrics else 0)
        return materialized_df, metrics

    monkeypatch.setattr(lineage, "_measuring", record_written_rows)
    assert_rows_equal(
        related_vertices(graph).filter("id >= 100"),
        [(*edge, 0.85) for edge in short_walk_edges],
    )
    assert len(short_walk_edges) < sum(written_row_counts) < 1.1 * len(short_walk_edges)
