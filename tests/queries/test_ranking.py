"""Tests for ranking and vertex program queries whose superstep count depends on the data."""

from itertools import count

import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tidegraph.queries import programs, ranking


@pytest.mark.query(run=ranking.superstep_stats)
def test_superstep_stats(result, tables):
    links = brute_force.out_links(tables.ids, tables["graph_edges"])
    expected = [
        (superstep, sum(len(links[vertex]) for vertex in active), len(active))
        for superstep, (_, active) in enumerate(
            brute_force.pagerank_supersteps(links, len(links))
        )
    ]
    assert_rows_equal([row[:3] for row in result], expected)
    assert all(row.seconds >= 0 for row in result)


@pytest.mark.query(run=ranking.pagerank_converged)
def test_pagerank_converged(result, tables):
    expected = brute_force.RandomWalk(tables.ids, tables["graph_edges"]).stationary()
    assert_rows_equal(result, expected, tolerance=1e-3)


@pytest.mark.query(run=ranking.pagerank_refresh)
def test_pagerank_refresh(result, tables):
    updated_edges = brute_force.apply_edge_changes(
        tables["graph_edges"], tables["edge_changes"]
    )
    old, new = (
        brute_force.RandomWalk(tables.ids, edges).stationary()
        for edges in (tables["graph_edges"], updated_edges)
    )
    expected = [(vertex, old[vertex], new[vertex]) for vertex in tables.ids]
    assert_rows_equal(result, expected, tolerance=1e-3)


@pytest.mark.query(run=ranking.approx_rank_quantiles)
def test_approx_rank_quantiles(result, tables):
    num_vertices = len(tables.ids)
    ranks = brute_force.pagerank_after_ten_updates(
        brute_force.out_links(tables.ids, tables["graph_edges"]), num_vertices
    ).values()
    quantiles = dict(result)
    assert sorted(quantiles) == [100, 250, 500, 750, 900, 990, 999]
    for permille, value in quantiles.items():
        assert (
            sum(rank < value * (1 - 1e-9) for rank in ranks)
            <= (permille + 0.5) / 1000 * num_vertices
        )
        assert (
            sum(rank <= value * (1 + 1e-9) for rank in ranks)
            >= (permille - 0.5) / 1000 * num_vertices
        )


@pytest.mark.query(run=programs.vertex_program_until_halt)
def test_vertex_program_until_halt(result, tables):
    links = brute_force.out_links(tables.ids, tables["graph_edges"])
    max_values = {vertex.id: vertex.score for vertex in tables["graph_vertices"]}
    last_updated = {}
    messages = [
        (message.dst, message.msg)
        for message in tables["vertex_messages"]
        if message.msg is not None
    ]
    senders = {vertex.id for vertex in tables["graph_vertices"] if vertex.active}
    for superstep in count():
        for dst, value in messages:
            if dst in max_values and (
                max_values[dst] is None or value > max_values[dst]
            ):
                max_values[dst], last_updated[dst] = value, superstep
                senders.add(dst)
        messages = [
            (dst, max_values[src])
            for src in senders
            if max_values[src] is not None
            for dst in links[src]
        ]
        senders = set()
        if not messages and all(step < superstep - 1 for step in last_updated.values()):
            break
    expected = [
        (vertex, value, last_updated.get(vertex), superstep + 1)
        for vertex, value in max_values.items()
    ]
    assert_rows_equal(result, expected)
