"""Test exact deduplication against an in-memory group-by on the text. All texts are synthetic."""

from collections import defaultdict
from random import Random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import broadcast, input_file_name

from tests.llm import support
from tests.llm.plain import sha256
from tests.llm.support import EDGE_CASE_TEXTS, document_rows, documents, random_text
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tidegraph.llm import queries
from tidegraph.llm.bloom import KEY_BITS, BloomFilter, may_hold
from tidegraph.llm.exact_dedup import (
    drop_duplicates,
    find_duplicate_groups,
    flag_duplicate_candidates,
    build_duplicate_filters,
)
from tidegraph.plans.layout import pinned_partitions


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").encode().lower().decode()].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    ]


def test_bloom_filter_has_no_false_negatives_and_matches_jvm_lookup(spark):
    keys = np.random.default_rng(0).integers(0, 1 << KEY_BITS, 30_000)
    bloom = BloomFilter(10_000)
    bloom.add(keys[:10_000])
    hits = bloom.may_hold(keys)
    assert hits[:10_000].all() and hits[10_000:].mean() < 0.01

    bloom_df = frame(
        spark, [(0, bloom.words.tolist())], "shard int, words array<bigint>"
    )
    probe_df = frame(
        spark, [(0, key) for key in keys.tolist()], "shard int, key bigint"
    ).join(broadcast(bloom_df), "shard")
    assert_rows_equal(
        probe_df.filter(may_hold("words", "key")).select("key"),
        zip(keys[hits].tolist()),
    )


@pytest.mark.parametrize(
    "settings", [{}, {"bits_per_key": 0.01}, {"section_bytes": 150}], ids=str
)
def test_groups_are_exact_with_undersized_or_partitioned_bloom_filter(spark, settings):
    rng = Random(12)
    texts = [random_text(rng, rng.randint(1, 20)) for _ in range(600)] + [
        random_text(rng, 200_000)
    ]
    duplicates = [
        *rng.choices(texts, k=200),
        texts[-1],
        texts[-1] + "!",
        *["same"] * 300,
    ]
    rows = document_rows(
        [
            *EDGE_CASE_TEXTS,
            *texts,
            *duplicates,
            "Ünï",
            "ünï",
            "ÜNï",
            "a b",
            "a  b",
            "\N{KELVIN SIGN}",
            "k",
        ]
    )
    assert_rows_equal(
        find_duplicate_groups(documents(spark, rows).repartition(5), **settings),
        expected_duplicate_groups(rows),
    )


def test_few_unique_rows_are_shuffled(spark):
    hashes_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "id", "shiftrightunsigned(xxhash64(id % 55000), 4) AS hash"
    )
    candidates_df = flag_duplicate_candidates(
        hashes_df, build_duplicate_filters(hashes_df, 60_000, 8), 8
    ).filter("suspect")
    assert candidates_df.filter("id % 55000 < 5000").count() == 10_000
    assert candidates_df.filter("id % 55000 >= 5000").count() < 500


def test_large_duplicate_group_does_not_cause_partition_skew(spark):
    docs = spark.range(0, 32_000, 1, 32).selectExpr(
        "id AS doc_id", "'the same' AS text"
    )
    with pinned_partitions(spark, 16):
        groups_df = find_duplicate_groups(docs)
    counts_df = groups_df.groupBy("keep_id", "group_size", "kept").count()
    assert_rows_equal(
        counts_df, [(31_999, 32_000, False, 31_999), (31_999, 32_000, True, 1)]
    )
    assert (
        max(
            row["count"]
            for row in groups_df.groupBy(input_file_name()).count().collect()
        )
        < 10_000
    )


@pytest.mark.parametrize("settings", [{}, {"section_bytes": 24}], ids=str)
def test_drop_duplicates_keeps_one_full_row_for_identical_rows_and_null_ids(
    spark, settings
):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (3, ""),
        (4, None),
        (4, "c"),
    ]
    docs = support.with_clashing_columns(
        documents(spark, [(*row, None, None, None) for row in rows])
    )
    docs = docs.selectExpr(
        "*",
        *(
            f"0 AS {name}"
            for name in "digest hash place shard section suspect block".split()
        ),
    )
    deduped_df = drop_duplicates(docs, **settings)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(2, "A"), (None, "b"), (4, None), (4, "c")],
    )
    assert support.clashing_columns_survive(deduped_df.collect())


def test_report_matches_python_and_sql_references(spark, sample):
    actual = queries.exact_duplicates(spark, sample.folder).collect()
    assert_rows_equal(actual, expected_duplicate_groups(sample["documents"]))
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{sample.folder}/documents.parquet'"
        )
        assert_rows_equal(
            actual, connection.execute(queries.EXACT_DUPLICATES_SQL).fetchall()
        )
