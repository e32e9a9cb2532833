"""Tests that ring detection shuffles each edge and partial path only a few times."""

from datetime import timedelta

from tests.support.compare import assert_rows_equal
from tests.support.plans import measure_shuffle_writes
from tidegraph.algorithms.rings import find_temporal_rings


def test_rings_spanning_time_frames_are_found_once_with_bounded_shuffle(spark):
    ring_count = 400
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id DIV 5 + id % 5 * 7)) AS made"
    edges = spark.range(5 * ring_count).selectExpr(
        "id AS src", "id - id % 5 + (id + 1) % 5 AS dst", timestamp_expr
    )
    vertices = spark.range(5 * ring_count)
    result, shuffle_writes = measure_shuffle_writes(
        spark,
        lambda: find_temporal_rings(
            vertices, edges, "made", timedelta(days=30)
        ).collect(),
    )
    assert_rows_equal(
        [ring.members for ring in result],
        [[*range(5 * ring, 5 * ring + 5)] for ring in range(ring_count)],
    )
    assert shuffle_writes.records < 25 * 5 * ring_count
