"""Compare distance and path queries with sequential reference implementations."""

import math

import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tidegraph.queries import graph_text, streams


def seed_distances(tables, edges=None):
    edges = tables["graph_edges"] if edges is None else edges
    return brute_force.distances(
        tables.ids, brute_force.nonnegative_edges(edges), tables["start_vertices"]
    )


def landmark_index(tables):
    forward = brute_force.nonnegative_edges(tables.known_edges)
    backward = [(dst, src, weight) for src, dst, weight in forward]
    return {
        landmark: [
            brute_force.distances(tables.ids, edges, [(landmark, 0)])
            for edges in (forward, backward)
        ]
        for landmark in tables.starts
    }


@pytest.mark.query(run=graph_text.shortest_paths)
def test_shortest_paths(result, tables):
    distances = brute_force.distances(
        *brute_force.parse_graph_text(tables["graph_lines"])
    )
    expected = [
        (vertex, dist, f"{vertex}\t{'inf' if dist is None else dist}")
        for vertex, dist in distances.items()
    ]
    assert_rows_equal(result, expected)


@pytest.mark.query(run=streams.stream_shortest_paths)
def test_stream_shortest_paths(result, tables):
    expected = brute_force.distances(
        *brute_force.parse_graph_text(tables["graph_lines"])
    )
    assert_rows_equal(result, expected)


@pytest.mark.query(run=graph_text.shortest_path_routes)
def test_shortest_path_routes(result, tables):
    paths = brute_force.shortest_paths(
        *brute_force.parse_graph_text(tables["graph_lines"])
    )
    expected = [
        (vertex, cost, hops, rev_path[-1], rev_path[::-1])
        for vertex, (cost, hops, rev_path) in paths.items()
    ]
    assert_rows_equal(result, expected)
