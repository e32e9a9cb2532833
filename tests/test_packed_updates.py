"""Tests that the ten PageRank iterations after each batch of article edits use packed edges and give the same ranks."""

from tests.support.compare import assert_rows_equal
from tests.support.plans import measure_shuffle_writes
from tidegraph.algorithms.pagerank import pagerank, run_pagerank


def test_ten_iterations_do_not_shuffle_one_row_per_message(spark):
    vertex_count, edge_count = 3000, 9000
    # Includes sinks, sources, duplicate edges, self-loops and unknown ids in both src and dst.
    endpoint_exprs = (
        f"pmod(xxhash64(id % 8000), {vertex_count}) - 50 AS src",
        f"pmod(xxhash64(id % 8000, 1), {vertex_count}) + 50 AS dst",
    )
    vertices = spark.range(vertex_count)
    edges = (
        spark.range(edge_count)
        .selectExpr(*endpoint_exprs)
        .union(spark.range(5).select("id", "id"))
    )
    result, shuffle_writes = measure_shuffle_writes(
        spark, lambda: pagerank(vertices, edges).collect()
    )
    assert_rows_equal(
        result, run_pagerank(vertices, edges).vertices.select("id", "rank")
    )
    assert shuffle_writes.records < 3 * edge_count + 10 * vertex_count
