"""Tests for temporal rings: a depth-first reference on dense graphs with tied timestamps, and window boundaries."""

from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import Tables, frame, write_tables
from tidegraph.algorithms import rings
from tidegraph.algorithms.rings import find_temporal_rings
from tidegraph.queries import structure

EDGE_SCHEMA = "src bigint, dst bigint, made timestamp_ntz"

# The test session's time zone has a daylight saving transition within a month of this date.
START = datetime(2024, 3, 20)


def brute_force_rings(vertex_ids, edges, window, sizes):
    earliest_by_edge = {}
    for src, dst, created_at in edges:
        if created_at and src != dst and src in vertex_ids and dst in vertex_ids:
            earliest_by_edge[src, dst] = min(
                created_at, earliest_by_edge.get((src, dst), created_at)
            )

    def extend_path(path, current, start_time, last_time):
        if current == path[0] and len(path) in sizes:
            yield path, len(path), start_time, last_time
        if current not in path and len(path) < max(sizes):
            for (src, dst), created_at in earliest_by_edge.items():
                if src == current and last_time < created_at <= start_time + window:
                    yield from extend_path(
                        [*path, current], dst, start_time, created_at
                    )

    return [
        ring
        for (src, dst), created_at in earliest_by_edge.items()
        for ring in extend_path([src], dst, created_at, created_at)
    ]


def test_rings_of_two_to_six_edges_match_brute_force_on_dense_graph(spark):
    rng = Random(1)
    window = timedelta(hours=14)
    sizes = range(2, 7)
    timestamps = [None, *(START + timedelta(hours=hour) for hour in range(40))]
    edges = [
        (rng.randrange(22), rng.randrange(22), rng.choice(timestamps))
        for _ in range(600)
    ]
    expected = brute_force_rings(range(21), edges, window, sizes)
    assert {size for _, size, *_ in expected} == set(sizes)
    assert_rows_equal(
        find_temporal_rings(
            spark.range(21), frame(spark, edges, EDGE_SCHEMA), "made", window, sizes
        ),
        expected,
    )


def test_window_ordering_and_size_boundaries(spark, tmp_path):
    month = timedelta(hours=720)
    microsecond = timedelta(microseconds=1)
    day = timedelta(days=1)
    cycles = {
        "cab": [0 * day, microsecond, month],
        "def": [0 * day, microsecond, month + microsecond],
        "ghi": [0 * day, day, day],
        "jk": [0 * day, day],
        "lmnop": [3 * day, 4 * day, 0 * day, day, 2 * day],
        "qrstuv": [step * day for step in range(6)],
    }
    edges = [
        (*edge, None, START + offset)
        for members, offsets in cycles.items()
        for edge, offset in zip(pairwise(members + members[0]), offsets, strict=True)
    ]
    edges += [*edges[:3], ("i", "g", None, START + 2 * day), ("c", "a", None, None)]
    vertices = [(vertex, None, None, True, None, None) for vertex in "".join(cycles)]
    write_tables(tmp_path, graph_vertices=vertices, graph_edges=edges)

    result = structure.timed_link_rings(spark, str(tmp_path))
    assert [dtype for _, dtype in result.dtypes] == [
        "array<string>",
        "int",
        "timestamp_ntz",
        "timestamp_ntz",
    ]
    assert_rows_equal(
        result,
        [
            (list("cab"), 3, START, START + month),
            (list("noplm"), 5, START, START + 4 * day),
        ],
    )
    assert_rows_equal(
        result, Tables(str(tmp_path)).sql(structure.TIMED_LINK_RINGS_SQL)[1]
    )


def test_hub_in_edges_are_not_cross_joined_with_its_out_edges(spark, monkeypatch):
    join_row_counts = []
    original_join = rings.join_in_tiles

    def join_and_count(*args):
        joined = original_join(*args)
        join_row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(rings, "join_in_tiles", join_and_count)
    t0, t1, t2 = (START + timedelta(hours=hour) for hour in range(3))
    edges = [
        *((spoke, 0, t0) for spoke in range(1, 2000)),
        *((0, spoke, t1) for spoke in range(1, 2000)),
        (5, 9, t2),
    ]
    result = find_temporal_rings(
        spark.range(2000), frame(spark, edges, EDGE_SCHEMA), "made", timedelta(days=1)
    )
    assert_rows_equal(result, [([9, 0, 5], 3, t0, t2)])
    assert sum(join_row_counts) < 3 * len(edges)


def test_rejects_zero_length_window(spark):
    with pytest.raises(ValueError, match="two links"):
        find_temporal_rings(
            spark.range(1), frame(spark, [], EDGE_SCHEMA), "made", timedelta(0)
        )
