"""Tests for PageRank on graphs with known results."""

import pytest
from hypothesis import settings
from tests.support.compare import assert_rows_equal
from tests.support.graphs import SAMPLE_EDGES, SAMPLE_VERTICES, graph_frames
from tests.support.tables import frame
from tidegraph.algorithms.pagerank import (
    FIXED_ITERATION_OPTIONS,
    CONVERGENCE_OPTIONS,
    pagerank,
)
from tidegraph.errors import InvalidVerticesError


def test_vertex_without_incoming_messages_keeps_its_rank(spark):
    expected_ranks = [
        1 / 7,
        0.061904761905,
        0.088214285714,
        0.099395833333,
        0.047738095238,
        0.183983482143,
        1 / 7,
    ]
    assert_rows_equal(
        pagerank(*graph_frames(spark, SAMPLE_VERTICES, SAMPLE_EDGES)),
        zip(SAMPLE_VERTICES, expected_ranks, strict=True),
    )


@pytest.mark.parametrize(
    ("options", "x", "y"),
    [
        (FIXED_ITERATION_OPTIONS, 1.153341449021, 1.030340231668),
        (CONVERGENCE_OPTIONS, 0.365116463383, 0.360348993875),
    ],
)
def test_ranks_when_not_converged_by_superstep_ten(spark, options, x, y):
    graph = graph_frames(spark, "xyz", [("x", "y"), ("y", "x"), ("z", "x")])
    assert_rows_equal(pagerank(*graph, options=options), {"x": x, "y": y, "z": 1 / 3})


def test_rejects_duplicate_vertex_ids(spark):
    with pytest.raises(InvalidVerticesError, match="'a'"):
        pagerank(*graph_frames(spark, "aba", SAMPLE_EDGES))
