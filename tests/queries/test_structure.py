"""Check structure queries against sequential algorithms or the invariants their results must satisfy."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tidegraph.queries import streams, structure


def index_by_id(rows, tables):
    assert sorted(row.id for row in rows) == sorted(tables.ids)
    return {row.id: row for row in rows}


@pytest.mark.query(run=structure.connected_components)
def test_connected_components(result, tables):
    labels = brute_force.components(tables.neighbours)
    sizes = Counter(labels.values())
    expected = [(vertex, label, sizes[label]) for vertex, label in labels.items()]
    assert_rows_equal(result, expected)


@pytest.mark.query(run=streams.stream_connected_components)
def test_stream_connected_components(result, tables):
    neighbours = defaultdict(set)
    for edge in tables["graph_edges"]:
        neighbours[edge.src].add(edge.dst)
        neighbours[edge.dst].add(edge.src)
    assert_rows_equal(result, brute_force.components(neighbours))


@pytest.mark.query(run=structure.strongly_connected_components)
def test_strongly_connected_components(result, tables):
    labels = brute_force.strong_components(tables.successors, tables.predecessors)
    sizes = Counter(labels.values())
    non_sink_labels = {
        labels[src] for src, dst in tables.arcs if labels[src] != labels[dst]
    }
    expected = [
        (vertex, label, sizes[label], label not in non_sink_labels)
        for vertex, label in labels.items()
    ]
    assert_rows_equal(result, expected)


@pytest.mark.query(run=structure.bow_tie_regions)
def test_bow_tie_regions(result, tables):
    sizes = Counter(
        brute_force.strong_components(tables.successors, tables.predecessors).values()
    )
    pivot = min(sizes, key=lambda label: (-sizes[label], label))
    out_set, in_set = (
        brute_force.bfs_distances(edges, pivot).keys()
        for edges in (tables.successors, tables.predecessors)
    )
    regions = {
        "core": out_set & in_set,
        "in": in_set,
        "out": out_set,
        "attached": brute_force.bfs_distances(tables.neighbours, pivot),
    }
    expected = {
        v: next((name for name, members in regions.items() if v in members), "separate")
        for v in tables.ids
    }
    assert_rows_equal(result, expected)


@pytest.mark.query(run=structure.topological_levels)
def test_topological_levels(result, tables):
    levels, level = {}, 0
    while ready := [
        v
        for v in tables.ids - levels.keys()
        if all(u in levels for u in tables.predecessors[v])
    ]:
        levels.update(dict.fromkeys(ready, level))
        level += 1
    assert_rows_equal(result, {vertex: levels.get(vertex) for vertex in tables.ids})


@pytest.mark.query(run=structure.core_numbers)
def test_core_numbers(result, tables):
    assert_rows_equal(result, brute_force.core_numbers(tables.neighbours))


@pytest.mark.query(run=structure.minimum_spanning_forest)
def test_minimum_spanning_forest(result, tables):
    trees = {vertex: {vertex} for vertex in tables.ids}
    expected = []
    for weight, a, b in sorted(
        (e.weight, *sorted(e[:2])) for e in tables.known_edges if e.weight is not None
    ):
        if trees[a] is not trees[b]:
            smaller, larger = sorted([trees[a], trees[b]], key=len)
            larger |= smaller
            trees.update(dict.fromkeys(smaller, larger))
            expected.append((a, b, weight))
    assert_rows_equal(result, expected)


@pytest.mark.query(run=structure.maximal_independent_set)
def test_maximal_independent_set(result, tables):
    rows = index_by_id(result, tables)
    for vertex, row in rows.items():
        chosen_neighbours = [
            neighbour
            for neighbour in tables.neighbours[vertex]
            if rows[neighbour].chosen
        ]
        assert row.chosen == (not chosen_neighbours)
        assert row.leader == min(chosen_neighbours, default=vertex)


@pytest.mark.query(run=structure.graph_coloring)
def test_graph_coloring(result, tables):
    rows = index_by_id(result, tables)
    for vertex, row in rows.items():
        neighbour_colors = {
            rows[neighbour].color for neighbour in tables.neighbours[vertex]
        }
        assert row.color >= 0 and row.color not in neighbour_colors
        assert neighbour_colors >= set(range(row.color))


@pytest.mark.query(run=structure.bipartite_matching)
def test_bipartite_matching(result, tables):
    matched = [tuple(row) for row in result]
    matched_srcs = {src for src, _ in matched}
    matched_dsts = {dst for _, dst in matched}
    assert set(matched) <= tables.arcs
    assert len(matched_srcs) == len(matched_dsts) == len(matched)
    assert all(src in matched_srcs or dst in matched_dsts for src, dst in tables.arcs)


@pytest.mark.query(run=structure.modularity_communities)
def test_modularity_communities(result, tables):
    rows = index_by_id(result, tables)
    labels = {vertex: row.community for vertex, row in rows.items()}
    components = brute_force.components(tables.neighbours)
    assert all(
        labels[label] == label <= v and components[label] == components[v]
        for v, label in labels.items()
    )
    modularity = brute_force.modularity(tables.neighbours, labels)
    assert list({row.modularity for row in rows.values()}) == [
        pytest.approx(modularity, abs=1e-9)
    ]
    assert (
        modularity
        >= brute_force.modularity(
            tables.neighbours, brute_force.louvain(tables.neighbours)
        )
        - 0.05
    )


@pytest.mark.query(run=structure.balanced_partition)
def test_balanced_partition(result, sample):
    rows = index_by_id(result, sample)
    sizes = Counter(row.shard for row in rows.values())
    assert sorted(sizes) == list(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for vertex, neighbours in sample.neighbours.items():
        cut_count = sum(
            rows[neighbour].shard != rows[vertex].shard for neighbour in neighbours
        )
        assert (rows[vertex].neighbours, rows[vertex].cut_neighbours) == (
            len(neighbours),
            cut_count,
        )
    cut_ratio = sum(row.cut_neighbours for row in rows.values()) / sum(
        row.neighbours for row in rows.values()
    )
    assert cut_ratio < 0.5 * 7 / 8, "random shards would cut seven edges in eight"


@pytest.mark.query(run=structure.semi_clusters)
def test_semi_clusters(result, tables):
    weights, weighted_degrees = Counter(), Counter()
    for edge in tables.known_edges:
        if edge.src != edge.dst and (edge.weight or 0) > 0:
            weights[frozenset(edge[:2])] += edge.weight
            weighted_degrees.update(dict.fromkeys(edge[:2], edge.weight))
    assert len({tuple(cluster.members) for cluster in result}) == len(result)
    assert (
        max(
            Counter(member for cluster in result for member in cluster.members).values()
        )
        > 1
    ), "groups overlap"
    for members, size, inner_weight, boundary_weight, score in result:
        assert size == len(set(members)) and size in (3, 4)
        adjacency = {
            a: [b for b in members if weights[frozenset((a, b))]] for a in members
        }
        assert len(brute_force.bfs_distances(adjacency, members[0])) == size
        assert inner_weight == sum(
            weights[frozenset(pair)] for pair in combinations(members, 2)
        )
        assert (
            boundary_weight
            == sum(weighted_degrees[member] for member in members) - 2 * inner_weight
        )
        assert score == pytest.approx(
            (inner_weight - 0.01 * boundary_weight) / (size * (size - 1) / 2)
        )
