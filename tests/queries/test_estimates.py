"""Check that approximate queries stay within their error bounds. On large tables, a vertex sample is checked."""

import random
from collections import Counter

import pytest
from tidegraph.queries import structure
from tidegraph.queries.tables import approx_hub_targets

CHECKED_VERTICES = 200


def sample_vertex_ids(tables):
    return random.Random(1).sample(
        sorted(tables.ids), min(CHECKED_VERTICES, len(tables.ids))
    )


def is_mostly_true(flags):
    flags = list(flags)
    return sum(flags) >= 0.95 * len(flags)


@pytest.mark.query(run=structure.approx_triangle_total)
def test_approx_triangle_total(result, tables):
    neighbours = tables.neighbours
    exact = (
        sum(
            len(neighbours[a] & neighbours[b])
            for a in neighbours
            for b in neighbours[a]
        )
        // 6
    )
    ((wedges, triangles, transitivity),) = result
    assert wedges == sum(
        len(adjacent) * (len(adjacent) - 1) // 2 for adjacent in neighbours.values()
    )
    assert triangles == pytest.approx(exact, rel=0.1)
    assert transitivity == pytest.approx(3 * triangles / wedges)


@pytest.mark.query(run=structure.approx_densest_subgraph)
def test_approx_densest_subgraph(result, tables):
    members = {row.id for row in result}
    assert all(
        row.inner_degree == len(tables.neighbours[row.id] & members) for row in result
    )
    density = sum(row.inner_degree for row in result) / 2 / len(members)
    assert list({row.density for row in result}) == [pytest.approx(density)]
    # With each edge split between its endpoints, the maximum vertex load is an upper bound on subgraph density.
    edges = [
        (a, b)
        for a, adjacent in sorted(tables.neighbours.items())
        for b in sorted(adjacent)
        if a < b
    ]
    loads, num_passes = Counter(), 5
    for edge in edges * num_passes:
        loads[min(edge, key=loads.__getitem__)] += 1 / num_passes
    assert density >= max(loads.values()) / 2


@pytest.mark.query(run=approx_hub_targets)
def test_approx_hub_targets(result, sample):
    edges = sample["graph_edges"]
    in_degrees = Counter(edge.dst for edge in edges)
    sender_counts = Counter(dst for _, dst in {edge[:2] for edge in edges})
    assert {row.dst: row.edges for row in result} == {
        dst: n for dst, n in in_degrees.items() if 1000 * n >= len(edges)
    }
    assert all(
        row.senders == pytest.approx(sender_counts[row.dst], rel=0.1, abs=2)
        for row in result
    )
