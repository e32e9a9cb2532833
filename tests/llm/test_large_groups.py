"""Test that join keys are not skewed when a third of the rows are exact duplicates and a third are near duplicates."""

from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    document_rows,
    documents,
    min_component_labels,
    random_text,
)
from tests.support.compare import assert_rows_equal
from tests.support.plans import capture_join_key_sizes
from tests.support.tables import frame
from tidegraph.llm import embedding_dedup, jaccard_join
from tidegraph.plans.layout import session_settings

GROUP = 400
VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def sequential_roots(edges):
    """Compute connected components on the driver, replacing the graph library so only the operator's joins are measured."""
    edge_list = [
        tuple(row) for row in edges.select("src", "dst").filter("src != dst").collect()
    ]
    ids = sorted({vertex for edge in edge_list for vertex in edge})
    labels = min_component_labels(
        len(ids), [(ids.index(src), ids.index(dst)) for src, dst in edge_list]
    )
    roots = [(ids[index], ids[root]) for index, root in enumerate(labels)]
    return frame(edges.sparkSession, roots, "id long, root long")


@pytest.fixture
def key_sizes(spark, monkeypatch):
    for module in (jaccard_join, embedding_dedup):
        monkeypatch.setattr(module, "component_roots", sequential_roots)
    return capture_join_key_sizes(spark, monkeypatch)


def test_duplicate_texts_do_not_skew_join_keys(spark, key_sizes):
    random = Random(5)
    duplicate = random_text(random, 40)
    prefix = random_text(random, 40)
    texts = (
        [duplicate] * GROUP
        + [f"{prefix} {row}" for row in range(GROUP)]
        + [random_text(random, 40) for _ in range(GROUP)]
    )
    result_df = jaccard_join.find_near_duplicate_groups(
        documents(spark, document_rows(texts)), block_items=20_000
    )
    duplicate_rows = [(row, row - row % GROUP, GROUP) for row in range(2 * GROUP)]
    assert_rows_equal(
        result_df.drop("n_shingles"),
        duplicate_rows + [(row, row, 1) for row in range(2 * GROUP, 3 * GROUP)],
    )
    assert max(key_sizes) < GROUP / 2


def test_duplicate_vectors_do_not_skew_join_keys(spark, key_sizes):
    vectors = np.random.default_rng(5).normal(size=(3 * GROUP, 64))
    vectors[:GROUP] = vectors[0]
    vectors[GROUP : 2 * GROUP] = vectors[GROUP] + 0.01 * vectors[GROUP : 2 * GROUP]
    rows = [(row, vector, 0) for row, vector in enumerate(vectors.tolist())]
    # A representative collects the rows of its Arrow batch, so the group must span several batches, as in a large table.
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": GROUP // 4}
    ):
        result_df = embedding_dedup.near_duplicate_vectors(
            frame(spark, rows, VECTOR_SCHEMA)
        )
    duplicate_rows = [(row, GROUP - 1, row - row % GROUP) for row in range(2 * GROUP)]
    assert_rows_equal(
        result_df.drop("kept"),
        duplicate_rows + [(row, 0, row) for row in range(2 * GROUP, 3 * GROUP)],
    )
    assert max(key_sizes) < GROUP / 2
