"""Test list decoding against exhaustive filter evaluation, and near-duplicate links against all-pairs comparison."""

import numpy as np
import pytest

from tests.llm import support
from tests.llm.support import min_component_labels
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tidegraph.llm import queries
from tidegraph.llm.cap_filters import (
    NUM_BLOCKS,
    ProductCode,
    plan_filters,
    normalize_rows,
)
from tidegraph.llm.embedding_dedup import near_duplicate_vectors
from tidegraph.plans.layout import session_settings

SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_to_cosine(rng, unit_vectors, cosine):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decode_returns_all_filters_above_bound():
    code = ProductCode(64, 12, (1,))
    unit_vectors = normalize_rows(np.random.default_rng(1).normal(size=(200, 64)))
    scores_a, scores_b, scores_c = (
        code.rotate(unit_vectors)
        .reshape(len(unit_vectors), NUM_BLOCKS, -1)
        .transpose(1, 0, 2)
        @ code.words
    )
    scores = (
        scores_a[:, :, None, None]
        + scores_b[:, None, :, None]
        + scores_c[:, None, None, :]
    ).reshape(len(unit_vectors), -1)
    passed = scores >= np.minimum(code.bound, scores.max(axis=1, keepdims=True))
    assert np.array_equal(code.decode(unit_vectors), np.nonzero(passed))
    assert 2 < passed.sum(axis=1).mean() < 5


@pytest.mark.parametrize(
    ("dimension", "vectors"), [(8, 100), (64, 1_000_000), (300, 10_000)]
)
def test_pairs_at_threshold_share_a_filter(dimension, vectors):
    rng = np.random.default_rng(2)
    plan = plan_filters(vectors, dimension, 0.93, 0.99, 0)
    # Unlike the pairs used to calibrate the plan, these vectors are concentrated in a few dimensions.
    left = normalize_rows(rng.normal(size=(500, dimension)) ** 5)
    right = rotate_to_cosine(rng, left, 0.93)
    matched_rows = set()
    for code_index in range(plan.codes):
        code = ProductCode(dimension, plan.words, (plan.seed, code_index))
        filter_hits = [
            set(zip(*code.decode(unit_vectors), strict=True))
            for unit_vectors in (left, right)
        ]
        matched_rows |= {row for row, _ in filter_hits[0] & filter_hits[1]}
    assert len(matched_rows) >= 0.98 * len(left)


@pytest.mark.parametrize(
    ("block_vectors", "batch_rows"), [(12, 10_000), (500, 10_000), (12, 40)]
)
def test_links_and_groups_match_brute_force(spark, block_vectors, batch_rows):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.normal(size=(100, 64)))
    chain = [normalize_rows(rng.normal(size=(1, 64)))]
    for _ in range(10):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.94))
    cluster = rotate_to_cosine(rng, base[[0] * 120], rng.uniform(0.95, 1, (120, 1)))
    borderline = [
        rotate_to_cosine(rng, base[10:30], 0.93001),
        rotate_to_cosine(rng, base[30:50], 0.92999),
    ]
    unit_vectors = rng.permutation(
        np.vstack([base, *chain, cluster, cluster[:3], cluster[:3], *borderline])
    )
    labels = (rng.random(len(unit_vectors)) < 0.1).astype(int)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    group_ids = min_component_labels(
        len(unit_vectors), zip(*np.nonzero(adjacency), strict=True)
    )
    rows = [
        (i, list(vector * (1 + i % 2)), labels[i])
        for i, vector in enumerate(unit_vectors)
    ]
    expected = [
        (i, int(adjacency[i].sum()) - 1, group_ids[i], group_ids[i] == i)
        for i in range(len(unit_vectors))
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual = near_duplicate_vectors(
            frame(spark, rows, SCHEMA), recall=0.999999, block_vectors=block_vectors
        )
    assert_rows_equal(actual, expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    singleton_rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    singleton_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (40, [1.0, 2.0, 0.0], 0),
    ]
    duplicate_rows = [
        (31, [1.0, 2.0], 0),
        (31, [1.0, 2.0], 0),
        (None, [1e300, 2e300], 0),
        (30, [1e-300, 2e-300], 0),
    ]
    expected = [
        (31, 3, 30, False),
        (31, 3, 30, False),
        (None, 3, 30, False),
        (30, 3, 30, True),
    ]
    actual = near_duplicate_vectors(
        support.with_clashing_columns(
            frame(spark, singleton_rows + duplicate_rows, SCHEMA)
        )
    )
    assert_rows_equal(
        actual, [(row[0], 0, row[0], True) for row in singleton_rows] + expected
    )


def test_adjacent_cores_merge_into_one_group(spark):
    # Unit vectors along an arc that spans several cluster cores.
    angles = np.radians(np.arange(0, 120, 2.5))
    unit_vectors = np.column_stack((np.cos(angles), np.sin(angles)))
    link_counts = (unit_vectors @ unit_vectors.T >= 0.93).sum(axis=1) - 1
    vectors_df = frame(
        spark, [(i, list(vector), 0) for i, vector in enumerate(unit_vectors)], SCHEMA
    )
    actual = near_duplicate_vectors(vectors_df, recall=0.999999, block_vectors=3)
    assert_rows_equal(
        actual, [(i, int(link_counts[i]), 0, i == 0) for i in range(len(unit_vectors))]
    )


def test_report_finds_injected_near_duplicates_in_float32_vectors(spark, tmp_path):
    rng = np.random.default_rng(4)
    base = normalize_rows(rng.normal(size=(400, 64)))
    injected = rotate_to_cosine(
        rng, base[np.arange(300) // 3], rng.uniform(0.9, 1, (300, 1))
    )
    vectors = (3 * np.vstack([base, injected])).astype(np.float32)
    labels = (rng.random(700) < 0.1).astype(int)
    unit_vectors = normalize_rows(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    group_ids = min_component_labels(700, zip(*np.nonzero(adjacency), strict=True))
    data_dir = support.write_documents(
        tmp_path,
        embeddings=list(zip(range(700), vectors.tolist(), labels, strict=True)),
    )
    assert adjacency.sum() > 1000
    expected = [
        (i, int(adjacency[i].sum()) - 1, group_ids[i], group_ids[i] == i)
        for i in range(700)
    ]
    assert_rows_equal(queries.embedding_groups(spark, data_dir), expected)
