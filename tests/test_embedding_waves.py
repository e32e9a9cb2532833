"""Tests that sending vectors along edges in batches (waves) does not accumulate shuffle files."""

import pytest

from tests.support.graphs import SAMPLE_EDGES, SAMPLE_VERTICES, graph_frames
from tests.support.scratch import track_shuffles
from tidegraph.algorithms.learning import embed_vertices
from tidegraph.operators import waves
from tidegraph.operators.graph import Graph


def test_batching_cleans_up_shuffles_and_preserves_embeddings(spark, monkeypatch):
    graph = Graph(*graph_frames(spark, SAMPLE_VERTICES, SAMPLE_EDGES))
    unbatched = dict(embed_vertices(graph, size=8).collect())
    monkeypatch.setattr(waves, "MIN_WAVE_MESSAGES", 1)
    count_remaining_shuffles = track_shuffles(spark, monkeypatch)
    batched_df = embed_vertices(graph, size=8)
    assert count_remaining_shuffles() <= 2
    assert dict(batched_df.collect()) == {
        vertex: pytest.approx(unbatched[vertex], abs=1e-6) for vertex in SAMPLE_VERTICES
    }
