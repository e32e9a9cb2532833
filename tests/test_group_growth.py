"""Tests that candidate semi-clusters are scored at the receiving vertex."""

import random
from itertools import combinations

from tests.support.compare import assert_rows_equal
from tests.support.graphs import cliques, graph_frames
from tests.support.plans import measure_shuffle_writes
from tidegraph.algorithms import semi_clusters
from tidegraph.operators.graph import Graph


def test_candidate_cluster_is_shuffled_once(spark):
    graph = Graph(*cliques(spark, 20, 16))
    edge_count = 20 * 16 * 15
    clusters, shuffle_writes = measure_shuffle_writes(
        spark, lambda: semi_clusters.semi_clusters(graph).collect()
    )
    assert {member for cluster in clusters for member in cluster.members} == set(
        range(20 * 16)
    )
    assert {
        (cluster.size, cluster.inner_weight, cluster.boundary_weight)
        for cluster in clusters
    } == {(3, 6, 78), (4, 12, 96)}
    assert shuffle_writes.records < 12 * edge_count


def test_clusters_are_independent_of_hub_threshold(spark, monkeypatch):
    rng = random.Random(3)
    edges = [
        (*pair, rng.randint(1, 9))
        for pair in combinations(range(30), 2)
        if rng.random() < 0.3
    ]
    graph = Graph(*graph_frames(spark, range(30), edges))
    result_without_hubs = semi_clusters.semi_clusters(graph).collect()
    monkeypatch.setattr(semi_clusters, "LISTED_LINKS", 8)
    assert_rows_equal(semi_clusters.semi_clusters(graph), result_without_hubs)
