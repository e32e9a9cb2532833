"""Tests that the leaves of a hierarchy are excluded from pointer doubling."""

from tests.support.compare import assert_rows_equal
from tests.support.plans import measure_shuffle_writes
from tidegraph.algorithms.forests import strongest_link_hierarchy
from tidegraph.operators.graph import Graph


def test_leaves_of_long_chain_are_not_shuffled_every_iteration(spark):
    vertex_count, chain_end = 2000, 8
    # Vertices 0 and 1 form a cycle at the root of the chain.
    edges = spark.range(vertex_count).selectExpr(
        "id AS src", f"least(abs(id - 1), {chain_end}) AS dst", "1L AS weight"
    )
    graph = Graph(spark.range(vertex_count), edges)
    scores = spark.range(vertex_count).selectExpr("id", "2L AS score")
    result, shuffle_writes = measure_shuffle_writes(
        spark, lambda: strongest_link_hierarchy(graph, scores).collect()
    )
    chain_rows = [
        (
            v,
            v - 1 if v else None,
            v == 0,
            0,
            v,
            vertex_count - v,
            2 * (vertex_count - v),
        )
        for v in range(chain_end + 1)
    ]
    assert_rows_equal(
        result,
        chain_rows
        + [
            (leaf, chain_end, False, 0, chain_end + 1, 1, 2)
            for leaf in range(chain_end + 1, vertex_count)
        ],
    )
    assert shuffle_writes.records < 25 * vertex_count
