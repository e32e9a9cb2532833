"""Tests that vertices are pruned from the graph once their colour is final."""

from random import Random

from tests.support.compare import assert_rows_equal
from tests.support.graphs import graph_frames
from tidegraph.algorithms import selection
from tidegraph.operators.graph import Graph


def test_pruning_reduces_edge_count_without_changing_colours(spark, monkeypatch):
    rng = Random(1)
    edges = [rng.sample(range(100), 2) for _ in range(160)]
    graph = Graph(*graph_frames(spark, range(100), edges))
    unpruned_result = selection.greedy_coloring(graph).collect()
    edge_counts = []
    original_hold_bids = selection._hold_bids

    def spy_hold_bids(index, *args):
        edge_counts.append(index.count)
        return original_hold_bids(index, *args)

    monkeypatch.setattr(selection, "_hold_bids", spy_hold_bids)
    monkeypatch.setattr(selection, "MIN_PARTITION_ROWS", 0)
    assert_rows_equal(selection.greedy_coloring(graph), unpruned_result)
    assert edge_counts[-1] < edge_counts[0] / 2
