"""Compare queries with sequential reference implementations that are independent of their SQL."""

import math
from collections import Counter, defaultdict
from itertools import count, islice

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tidegraph.queries import (
    graph_text,
    learning,
    messages,
    programs,
    ranking,
    structure,
)
from tidegraph.queries import tables as reports


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def sum_by_key(pairs):
    return Counter({key: sum(values) for key, values in group_by_key(pairs).items()})


def known(values):
    return [value for value in values if value is not None]


def get_out_links(tables):
    return brute_force.out_links(tables.ids, tables["graph_edges"])


@pytest.mark.query(run=ranking.pagerank_weighted)
def test_pagerank_weighted(result, tables):
    edges = [
        edge[:3]
        for edge in tables["graph_edges"]
        if edge.src in tables.ids and (edge.weight or 0) > 0
    ]
    out_weights = sum_by_key((src, weight) for src, _, weight in edges)
    num_vertices = len(tables.ids)
    ranks = dict.fromkeys(tables.ids, 1 / num_vertices)
    for _ in range(10):
        inbox = sum_by_key(
            (dst, ranks[src] * weight / out_weights[src]) for src, dst, weight in edges
        )
        ranks = {
            v: 0.15 / num_vertices + 0.85 * inbox[v] if v in inbox else rank
            for v, rank in ranks.items()
        }
    assert_rows_equal(result, ranks)


@pytest.mark.query(run=ranking.rank_contributors)
def test_rank_contributors(result, tables):
    links = get_out_links(tables)
    (prev_ranks, _), (ranks, _) = islice(
        brute_force.pagerank_supersteps(links, len(links)), 9, 11
    )
    top_ids = {vertex for vertex, rank in ranks.items() if rank >= 1.7 / len(links)}
    contribs = sum_by_key(
        ((dst, src), prev_ranks[src] / len(links[src]))
        for src in links
        for dst in links[src]
        if dst in top_ids
    )
    totals = sum_by_key((dst, amount) for (dst, _), amount in contribs.items())
    assert_rows_equal(
        result,
        [
            (dst, src, amount, amount / totals[dst])
            for (dst, src), amount in contribs.items()
        ],
    )


@pytest.mark.query(run=ranking.top_ranked_per_zone)
def test_top_ranked_per_zone(result, tables):
    ranks = brute_force.pagerank_after_ten_updates(
        get_out_links(tables), len(tables.ids)
    )
    expected = []
    for zone, ids in group_by_key(
        (vertex.zone_name, vertex.id) for vertex in tables["graph_vertices"]
    ).items():
        top_ids = sorted(
            ids, key=lambda vertex: (-float(f"{ranks[vertex]:.9e}"), vertex)
        )[:10]
        expected += [
            (vertex, zone, position, ranks[vertex])
            for position, vertex in enumerate(top_ids, 1)
        ]
    assert_rows_equal(result, expected)


@pytest.mark.query(run=ranking.personalized_pagerank)
def test_personalized_pagerank(result, tables):
    links, expected = get_out_links(tables), []
    for start in tables.starts:
        scores = {start: 1.0}
        for _ in range(10):
            contribs = [
                (dst, 0.85 * scores[v] / len(links[v]))
                for v in scores
                for dst in links[v]
                if dst in links
            ]
            scores = sum_by_key([*contribs, (start, 0.15)])
        expected += [(start, *entry) for entry in scores.items()]
    assert_rows_equal(result, expected)


@pytest.mark.query(run=ranking.hubs_and_authorities)
def test_hubs_and_authorities(result, tables):
    def sum_and_normalize(scores, adjacency):
        raw = {
            vertex: sum(scores[neighbour] for neighbour in adjacency[vertex])
            for vertex in tables.ids
        }
        total = sum(raw.values())
        return {vertex: value / total for vertex, value in raw.items()}

    hubs = dict.fromkeys(tables.ids, 1.0)
    for _ in range(10):
        authorities = sum_and_normalize(hubs, tables.predecessors)
        hubs = sum_and_normalize(authorities, tables.successors)
    assert_rows_equal(
        result, [(vertex, hubs[vertex], authorities[vertex]) for vertex in tables.ids]
    )


def distance_supersteps(tables):
    """Yield the distances, the improved vertices and the messages sent after every superstep."""
    ids, edges, pending = brute_force.parse_graph_text(tables["graph_lines"])
    distances = dict.fromkeys(ids)
    while True:
        candidates = {
            vertex: min(values)
            for vertex, values in group_by_key(pending).items()
            if vertex in ids
        }
        improved = {
            v: dist
            for v, dist in candidates.items()
            if distances[v] is None or dist < distances[v]
        }
        distances |= improved
        pending = [
            (dst, improved[src] + weight)
            for src, dst, weight in edges
            if src in improved
        ]
        yield distances, improved, pending


@pytest.mark.query(run=graph_text.shortest_paths_ten_hops)
def test_shortest_paths_ten_hops(result, tables):
    assert_rows_equal(result, next(islice(distance_supersteps(tables), 10, None))[0])


@pytest.mark.query(run=graph_text.distance_job_log)
def test_distance_job_log(result, tables):
    expected = []
    for superstep, (distances, improved, sent) in zip(
        count(), distance_supersteps(tables)
    ):
        expected.append(
            (superstep, len(sent), len(improved), len(known(distances.values())))
        )
        if not sent:
            break
    assert_rows_equal([row[:4] for row in result], expected)
    assert all(row.seconds > 0 for row in result)


@pytest.mark.query(run=graph_text.road_weak_points)
def test_road_weak_points(result, tables):
    ids, edges, _ = brute_force.parse_graph_text(tables["graph_lines"])
    blocks = {
        road: road
        for road in {
            tuple(sorted(edge[:2])) for edge in edges if edge[1] in ids - {edge[0]}
        }
    }
    adjacency = group_by_key(arc for a, b in blocks for arc in ((a, b), (b, a)))
    is_cut_vertex = {}
    for vertex, neighbours in adjacency.items():
        components = brute_force.components(
            {v: [w for w in adjacency[v] if vertex not in (v, w)] for v in adjacency}
        )
        roads_by_component = group_by_key(
            (components[u], tuple(sorted((vertex, u)))) for u in neighbours
        )
        is_cut_vertex[vertex] = len(roads_by_component) > 1
        for roads in roads_by_component.values():
            labels = {blocks[road] for road in roads}
            blocks = {
                road: min(labels) if label in labels else label
                for road, label in blocks.items()
            }
    sizes = Counter(blocks.values())
    assert_rows_equal(
        result,
        [
            (a, b, *label, sizes[label] == 1, is_cut_vertex[a], is_cut_vertex[b])
            for (a, b), label in blocks.items()
        ],
    )


@pytest.mark.query(run=structure.hierarchy_rollup)
def test_hierarchy_rollup(result, tables):
    links = [
        edge
        for edge in tables.known_edges
        if edge.weight is not None and edge.src != edge.dst
    ]
    parents = {
        src: min(candidates)[1]
        for src, candidates in group_by_key(
            (e.src, (-e.weight, e.dst)) for e in links
        ).items()
    }

    def get_ancestor_path(vertex):
        return list(
            brute_force.bfs_distances(
                {v: known([parents.get(v)]) for v in tables.ids}, vertex
            )
        )

    cycle_roots = {
        vertex
        for vertex, parent in parents.items()
        if min(get_ancestor_path(parent)) == vertex
    }
    parents = {
        vertex: parent
        for vertex, parent in parents.items()
        if vertex not in cycle_roots
    }
    subtree_scores = group_by_key(
        (ancestor, v.score or 0)
        for v in tables["graph_vertices"]
        for ancestor in get_ancestor_path(v.id)
    )
    expected = [
        (
            v,
            parents.get(v),
            v in cycle_roots,
            get_ancestor_path(v)[-1],
            len(get_ancestor_path(v)) - 1,
            len(scores),
            sum(scores),
        )
        for v, scores in subtree_scores.items()
    ]
    assert cycle_roots
    assert_rows_equal(result, expected)


@pytest.mark.query(run=reports.graph_simplify)
def test_graph_simplify(result, tables):
    edges_by_pair = group_by_key(
        (tuple(sorted(edge[:2])), edge)
        for edge in tables.known_edges
        if edge.src != edge.dst
    )
    expected = [
        (
            *pair,
            len(edges),
            min(known(e.weight for e in edges), default=None),
            len({e.src for e in edges}) == 2,
        )
        for pair, edges in edges_by_pair.items()
    ]
    assert_rows_equal(result, expected)


@pytest.mark.query(run=reports.degree_distribution)
def test_degree_distribution(result, tables):
    expected = []
    for direction, endpoint in (("out", 0), ("in", 1)):
        counts = Counter(edge[endpoint] for edge in tables["graph_edges"])
        degrees = [counts[vertex] for vertex in tables.ids]
        expected += [
            (direction, d, degrees.count(d), sum(degree >= d for degree in degrees))
            for d in set(degrees)
        ]
    assert_rows_equal(result, expected)


@pytest.mark.query(run=reports.zone_graph)
def test_zone_graph(result, tables):
    zones = {vertex.id: vertex.zone_name for vertex in tables["graph_vertices"]}
    out_counts = Counter(zones[edge.src] for edge in tables.known_edges)
    expected = []
    for pair, edges in group_by_key(
        ((zones[edge.src], zones[edge.dst]), edge) for edge in tables.known_edges
    ).items():
        weight = sum(known(edge.weight for edge in edges))
        expected.append(
            (
                *pair,
                len(edges),
                len({edge.src for edge in edges}),
                weight,
                len(edges) / out_counts[pair[0]],
            )
        )
    assert_rows_equal(result, expected)


@pytest.mark.query(run=structure.triangle_counts)
def test_triangle_counts(result, tables):
    expected = []
    for vertex, neighbours in tables.neighbours.items():
        triangles = (
            sum(
                len(neighbours & tables.neighbours[neighbour])
                for neighbour in neighbours
            )
            // 2
        )
        expected.append(
            (
                vertex,
                len(neighbours),
                triangles,
                triangles / max(math.comb(len(neighbours), 2), 1),
            )
        )
    assert_rows_equal(result, expected)


@pytest.mark.query(run=structure.label_propagation)
def test_label_propagation(result, tables):
    labels = {vertex: vertex for vertex in tables.ids}
    for _ in range(10):
        votes = {
            v: Counter(labels[u] for u in {v, *neighbours})
            for v, neighbours in tables.neighbours.items()
        }
        labels = {
            vertex: max(sorted(counts), key=counts.get)
            for vertex, counts in votes.items()
        }
    sizes = Counter(labels.values())
    assert_rows_equal(
        result, [(vertex, label, sizes[label]) for vertex, label in labels.items()]
    )


@pytest.mark.query(run=learning.topic_spreading)
def test_topic_spreading(result, tables):
    labels = {
        row.id: row
        for row in sorted(tables["vertex_topics"], reverse=True)
        if row.topic is not None
    }
    seeds = {
        vertex: row.topic
        for vertex, row in labels.items()
        if vertex in tables.ids and not row.held_out
    }
    scores = seed_scores = dict.fromkeys(seeds.items(), 1.0)
    for _ in range(10):
        inbox = [
            (dst, *key)
            for key in scores
            for dst in tables.neighbours[key[0]]
            if dst not in seeds
        ]
        scores = {
            **sum_by_key(
                ((v, topic), scores[u, topic] / len(tables.neighbours[v]))
                for v, u, topic in inbox
            ),
            **seed_scores,
        }
    assert_rows_equal(result, [(*key, score) for key, score in scores.items()])


@pytest.mark.query(run=learning.feature_smoothing)
def test_feature_smoothing(result, tables):
    features = {
        vertex.id: np.array(vertex.features or [], float)
        for vertex in tables["graph_vertices"]
    }
    vectors = {
        vertex: values
        for vertex, values in features.items()
        if len(values) == 8 and np.isfinite(values).all()
    }
    for _ in range(2):
        inbox = group_by_key(
            (dst, vectors[v]) for v in vectors for dst in {v, *tables.neighbours[v]}
        )
        vectors = {vertex: np.mean(values, axis=0) for vertex, values in inbox.items()}
    assert_rows_equal(
        result,
        [
            (vertex, *entry)
            for vertex in vectors
            for entry in enumerate(vectors[vertex].tolist())
        ],
    )


@pytest.mark.query(run=programs.vertex_program_fixed)
def test_token_sharing(result, tables):
    links = get_out_links(tables)
    vertices = tables["graph_vertices"]
    tokens = {vertex.id: vertex.score or 0 for vertex in vertices}
    inbox = sum_by_key(
        (message.dst, message.msg or 0) for message in tables["vertex_messages"]
    )
    for _ in range(11):
        shares = {
            v: max(0, (tokens[v] + inbox[v]) // (len(links[v]) + 1)) if links[v] else 0
            for v in links
        }
        tokens = {v: tokens[v] + inbox[v] - shares[v] * len(links[v]) for v in links}
        inbox = sum_by_key((dst, shares[src]) for src in links for dst in links[src])
    assert_rows_equal(
        result, [(v.id, v.zone_name, tokens[v.id], shares[v.id] > 0) for v in vertices]
    )


@pytest.mark.query(run=programs.vertex_program_resume)
def test_token_sharing_resumes_after_restart(result, tables):
    links, tokens = get_out_links(tables), {
        vertex.id: vertex.score or 0 for vertex in tables["graph_vertices"]
    }
    inbox = sum_by_key(
        (message.dst, message.msg or 0) for message in tables["vertex_messages"]
    )
    for superstep in range(4, 11):
        shares = {
            v: max((tokens[v] + inbox[v]) // (len(links[v]) + superstep), 0)
            for v in links
        }
        tokens = {v: tokens[v] + inbox[v] - shares[v] * len(links[v]) for v in links}
        inbox = sum_by_key((dst, shares[src]) for src in links for dst in links[src])
    assert_rows_equal(
        result, [(vertex, tokens[vertex], inbox[vertex]) for vertex in links]
    )


@pytest.mark.query(run=ranking.pagerank_until_halt)
def test_pagerank_until_halt(result, tables):
    steps = list(
        brute_force.pagerank_supersteps(get_out_links(tables), len(tables.ids))
    )
    last_active = {
        vertex: superstep
        for superstep, (_, active) in enumerate(steps)
        for vertex in active
    }
    assert_rows_equal(
        result,
        [(vertex, rank, last_active[vertex]) for vertex, rank in steps[-1][0].items()],
    )


@pytest.mark.query(run=graph_text.adjacency_build)
def test_adjacency_build(result, tables):
    ids, edges, _ = brute_force.parse_graph_text(tables["graph_lines"])
    adjacency = group_by_key((src, (dst, weight)) for src, dst, weight in edges)
    actual = [(row.id, row.out_edges, row.out_degree) for row in result]
    assert_rows_equal(
        actual,
        [(vertex, sorted(adjacency[vertex]), len(adjacency[vertex])) for vertex in ids],
    )


@pytest.mark.query(run=programs.vertex_program_python)
def test_mutual_links(result, tables):
    mutual_neighbours = {
        vertex: tables.successors[vertex] & tables.predecessors[vertex]
        for vertex in tables.ids
    }
    weights = group_by_key((edge[:2], edge.weight) for edge in tables.known_edges)
    expected = []
    for vertex, neighbours in mutual_neighbours.items():
        weight = sum(min(known(weights[vertex, u]), default=0) for u in neighbours)
        expected.append(
            (
                vertex,
                len(neighbours),
                weight,
                sum(len(mutual_neighbours[u]) for u in neighbours),
            )
        )
    assert_rows_equal(result, expected)


@pytest.mark.query(run=messages.combine_python_fold)
def test_top_three_distinct_messages(result, tables):
    inboxes = group_by_key(
        (message.dst, message.msg) for message in tables["vertex_messages"]
    )
    top_values = {
        dst: sorted(set(known(values)), reverse=True) + [None] * 3
        for dst, values in inboxes.items()
    }
    assert_rows_equal(
        result, [(dst, *values[:3]) for dst, values in top_values.items()]
    )
