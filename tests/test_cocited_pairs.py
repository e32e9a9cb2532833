"""Tests that co-cited pairs are counted in the partition that generates them."""

from tests.support.compare import assert_rows_equal
from tests.support.graphs import cliques
from tests.support.plans import measure_shuffle_writes
from tidegraph.algorithms.similarity import most_cocited
from tidegraph.operators.graph import Graph
from tidegraph.plans import skew


def expected_clique_top_k(size):
    top_k_by_vertex = {
        vertex: [other for other in range(size) if other != vertex][:5]
        for vertex in range(size)
    }
    return [
        (vertex, other, rank, size - 2, (size - 2) / size)
        for vertex, top_k in top_k_by_vertex.items()
        for rank, other in enumerate(top_k, 1)
    ]


def test_pairs_with_single_referrer_are_not_shuffled(spark):
    # Every cell of a grid is cited by its row and by its column, so no two cells share both.
    grid_size, (_, clique_edges) = 60, cliques(spark, 1, 8)
    src_expr = f"explode(array(10 + id DIV {grid_size}, 100 + id % {grid_size})) AS src"
    graph = Graph(
        spark.range(200 + grid_size**2),
        clique_edges.union(
            spark.range(grid_size**2).selectExpr(src_expr, "id + 200", "1")
        ),
    )
    result, shuffle_writes = measure_shuffle_writes(
        spark, lambda: most_cocited(graph).collect()
    )
    assert_rows_equal(result, expected_clique_top_k(8))
    assert shuffle_writes.records < grid_size**2 * (grid_size - 1) / 2


def test_hot_key_handling_gives_same_pair_counts(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_GATHERED_ROWS", 0)
    assert_rows_equal(
        most_cocited(Graph(*cliques(spark, 1, 8))), expected_clique_top_k(8)
    )
