"""The learned models keep their shape on odd rows, and beat simple baselines on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice
from statistics import fmean

import numpy as np
import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import write_tables
from tidegraph.queries import learning

CUTOFF = datetime(2024, 6, 1)


def split_edges_at_cutoff(edges):
    dated = [edge for edge in edges if edge.created_at]
    return [edge for edge in dated if edge.created_at < CUTOFF], [
        edge for edge in dated if edge.created_at >= CUTOFF
    ]


def old_and_new_pairs(tables, pair=tuple):
    old, new = (
        {pair(e[:2]) for e in part if e.src != e.dst}
        for part in split_edges_at_cutoff(tables.known_edges)
    )
    return old, new - old


def check_predictions(rows, tables):
    labels = {
        row.id: row
        for row in sorted(tables["vertex_topics"], reverse=True)
        if row.topic is not None
    }
    expected = [
        (
            (v, "test" if labels[v].held_out else "train", labels[v].topic)
            if v in labels
            else (v, "none", None)
        )
        for v in tables.ids
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert {row.predicted for row in rows} <= {
        row.topic for row in rows if row.usage == "train"
    }


def check_suggestions(result, tables):
    old, _ = old_and_new_pairs(tables)
    suggestions = defaultdict(list)
    for row in sorted(result):
        assert (
            row.dst in tables.ids
            and row.dst != row.src
            and (row.src, row.dst) not in old
        )
        suggestions[row.src].append(row)
    degrees = Counter(src for src, _ in old)
    assert suggestions.keys() <= degrees.keys()
    for src, degree in degrees.items():
        rows, wanted = suggestions[src], min(10, len(tables.ids) - 1 - degree)
        assert [row.place for row in rows] == list(range(1, wanted + 1))
        assert len({row.dst for row in rows}) == wanted
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def check_embeddings(rows, tables):
    assert sorted(row.id for row in rows) == sorted(
        {vertex for pair in old_and_new_pairs(tables)[0] for vertex in pair}
    )
    assert all(
        len(vector) == 32 and abs(np.linalg.norm(vector) - 1) < 1e-3
        for _, vector in rows
    )


def check_weights(rows, tables):
    weights = defaultdict(list)
    for edge in split_edges_at_cutoff(
        edge for edge in tables.known_edges if (edge.weight or 0) > 0
    )[1]:
        weights[edge[:2]].append(edge.weight)
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*pair, fmean(values)) for pair, values in weights.items()],
    )
    assert all(math.isfinite(row.predicted) for row in rows)


@pytest.mark.parametrize(
    "check",
    [
        pytest.param(
            check_predictions,
            marks=pytest.mark.query(run=learning.vertex_topic_classifier),
        ),
        pytest.param(
            check_suggestions, marks=pytest.mark.query(run=learning.link_prediction)
        ),
        pytest.param(
            check_embeddings, marks=pytest.mark.query(run=learning.vertex_embeddings)
        ),
        pytest.param(
            check_weights, marks=pytest.mark.query(run=learning.edge_weight_prediction)
        ),
    ],
)
def test_results_are_well_formed(result, tables, check):
    check(result, tables)


@pytest.mark.parametrize(
    ("query", "learned"),
    [
        pytest.param(
            query, learned, id=query.__name__, marks=pytest.mark.query(run=query)
        )
        for query, learned in [
            (learning.vertex_topic_classifier, lambda row: (row.id, row.predicted)),
            (learning.link_prediction, tuple),
            (
                learning.vertex_embeddings,
                lambda row: (row.id, *(round(value, 3) + 2 for value in row.embedding)),
            ),
            (
                learning.edge_weight_prediction,
                lambda row: (row.src, row.dst, row.predicted),
            ),
        ]
    ],
)
def test_held_out_topics_and_later_edges_influence_nothing(
    spark, result, tables, tmp_path, query, learned
):
    def altered(edge):
        if not edge.created_at or edge.created_at < CUTOFF:
            return [edge]
        return [
            edge._replace(weight=edge.weight and 3 * edge.weight),
            (edge.dst, edge.src, None, edge.created_at),
        ]

    topics = [
        row._replace(topic=row.topic and "other") if row.held_out else row
        for row in tables["vertex_topics"]
    ]
    edges = [row for edge in tables["graph_edges"] for row in altered(edge)]
    write_tables(
        tmp_path,
        graph_vertices=tables["graph_vertices"],
        graph_edges=edges,
        vertex_topics=topics,
    )
    assert_rows_equal(
        map(learned, query(spark, str(tmp_path)).collect()),
        map(learned, result),
        tolerance=1e-3,
    )


@pytest.mark.query(run=learning.vertex_topic_classifier)
def test_classifier_beats_the_commonest_topic(result, sample):
    check_predictions(result, sample)
    held_out = [row for row in result if row.usage == "test"]
    commonest = max(Counter(row.topic for row in held_out).values()) / len(held_out)
    assert fmean(row.predicted == row.topic for row in held_out) >= commonest + 0.3


@pytest.mark.query(run=learning.link_prediction)
def test_suggestions_beat_popularity(result, sample):
    check_suggestions(result, sample)
    old, new = old_and_new_pairs(sample)
    fame = Counter(dst for _, dst in old)
    popular = sorted(sample.ids, key=lambda vertex: (-fame[vertex], vertex))
    baseline = {
        pair
        for src in {src for src, _ in old}
        for pair in islice(
            ((src, dst) for dst in popular if dst != src and (src, dst) not in old), 10
        )
    }
    assert sum((row.src, row.dst) in new for row in result) >= 2 * len(baseline & new)


@pytest.mark.query(run=learning.vertex_embeddings)
def test_embeddings_put_future_neighbours_close(result, sample):
    check_embeddings(result, sample)
    vectors = {vertex: np.array(values) for vertex, values in result}
    _, new = old_and_new_pairs(sample, frozenset)
    linked = [vectors[a] @ vectors[b] for a, b in new if a in vectors and b in vectors]
    matrix = np.array([vectors[vertex] for vertex in sorted(vectors)])
    left, right = np.random.default_rng(0).integers(len(matrix), size=(2, 20_000))
    unrelated = np.sort((matrix[left] * matrix[right]).sum(axis=1)[left != right])
    assert np.searchsorted(unrelated, linked).mean() / len(unrelated) >= 0.75


@pytest.mark.query(run=learning.edge_weight_prediction)
def test_weight_model_beats_the_mean(result, sample):
    check_weights(result, sample)
    training, _ = split_edges_at_cutoff(
        edge for edge in sample.known_edges if (edge.weight or 0) > 0
    )
    mean = fmean(edge.weight for edge in training)
    error = fmean(abs(row.predicted - row.actual) for row in result)
    assert error <= 0.7 * fmean(abs(mean - row.actual) for row in result)
