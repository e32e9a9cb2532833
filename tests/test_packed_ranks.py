"""Tests that running PageRank to convergence shuffles one row per block pair rather than per edge."""

from datetime import datetime

import numpy as np
from tests.support.plans import measure_shuffle_writes
from tests.support.tables import write_tables
from tidegraph.algorithms.stationary import converged_pagerank
from tidegraph.queries.ranking import pagerank_refresh


def solve_pagerank(vertex_count, edges):
    adjacency = np.zeros((vertex_count, vertex_count))
    np.add.at(adjacency, tuple(np.transpose(edges)), 1)
    ranks = np.linalg.solve(
        np.eye(vertex_count) - 0.85 * adjacency.T / np.maximum(adjacency.sum(1), 1),
        np.ones(vertex_count),
    )
    return ranks / ranks.sum()


def test_refresh_does_not_shuffle_one_row_per_message(spark, tmp_path):
    vertex_count = 600
    edges = [(vertex, vertex + 1) for vertex in range(vertex_count - 1)]
    write_tables(
        tmp_path,
        graph_vertices=[
            (f"{vertex:03}", None, None, True, None, None)
            for vertex in range(vertex_count)
        ],
        graph_edges=[
            (f"{src:03}", f"{dst:03}", 1, None)
            for src, dst in [*edges, (590, 591), (595, 598)]
        ],
        edge_changes=[
            (1, datetime(2024, 7, 1), "put", "590", "591", None),
            (2, datetime(2024, 7, 1), "put", "590", "599", 4),
            (3, datetime(2024, 7, 1), "drop", "595", "598", None),
            (4, datetime(2024, 7, 1), "put", "592", "unknown", 1),
        ],
    )
    result, shuffle_writes = measure_shuffle_writes(
        spark, lambda: sorted(pagerank_refresh(spark, str(tmp_path)).collect())
    )
    np.testing.assert_allclose(
        [row.old_rank for row in result],
        solve_pagerank(vertex_count, [*edges, (590, 591), (595, 598)]),
        1e-3,
    )
    np.testing.assert_allclose(
        [row.new_rank for row in result],
        solve_pagerank(vertex_count, [*edges, (590, 599)]),
        1e-3,
    )
    assert shuffle_writes.records < 45 * vertex_count
