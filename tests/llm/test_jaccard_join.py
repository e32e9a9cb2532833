"""Test the trie-based Jaccard similarity join against brute-force all-pairs comparison."""

import re
from fractions import Fraction
from itertools import combinations, product
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document_rows,
    documents,
    mutate_text,
    min_component_labels,
    random_text,
    words_of,
)
from tests.support.compare import assert_rows_equal
from tidegraph.llm import queries, shingle_order
from tidegraph.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tidegraph.llm.set_trie import SetTrie
from tidegraph.llm.tiles import assign_tiles


def shingles(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def meets_jaccard_threshold(left, right, threshold=Fraction(3, 4)):
    overlap = len(left & right)
    return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)


def brute_force_similar_pairs(texts):
    sets = [shingles(text) for text in texts]
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a], sets[b])
    ]


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    base = random_text(rng, 120)
    passage = random_text(rng, 80)
    edit_chain = [random_text(rng, 100)]
    long_text = random_text(rng, 20_000)
    for _ in range(12):
        edit_chain.append(mutate_text(rng, edit_chain[-1], 2))
    borderline = [mutate_text(rng, base, rng.randint(0, 4)) for _ in range(150)]
    shared_prefix_texts = [
        f"{passage} {random_text(rng, rng.randint(1, 40))}" for _ in range(40)
    ]
    short_texts = [
        "a b c d e f g",
        "a b c d e f g h",
        "A B C D E F G H I",
        "q r s t u v",
        "q r s t u v w",
        "É b c",
        "é b c",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *borderline,
        *shared_prefix_texts,
        *short_texts,
    ]
    texts += [long_text, mutate_text(rng, long_text, 300), "la " * 500, "la " * 9]
    rng.shuffle(texts)
    return texts


small_set_lists = st.lists(
    st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=12
)


@settings(deadline=None)
@given(
    small_set_lists,
    small_set_lists,
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
def test_set_trie_matches_brute_force(indexed, probes, threshold):
    def to_arrays(sets):
        return [np.array(sorted(items)) for items in sets], np.array(
            [len(items) for items in sets]
        )

    trie = SetTrie(*to_arrays(indexed))
    pairs = product(range(len(indexed)), range(len(probes)))
    expected = [
        (a, b)
        for a, b in pairs
        if meets_jaccard_threshold(indexed[a], probes[b], threshold)
    ]
    assert (
        sorted(zip(*trie.matches(*to_arrays(probes), threshold), strict=True))
        == expected
    )
    expected_self_join = [
        (a, b)
        for a, b in combinations(range(len(indexed)), 2)
        if meets_jaccard_threshold(indexed[a], indexed[b], threshold)
    ]
    assert (
        sorted(
            zip(
                *trie.matches(*to_arrays(indexed), threshold, own_sets=True),
                strict=True,
            )
        )
        == expected_self_join
    )


@pytest.mark.parametrize("block_items", [2_000, 100_000])
def test_groups_match_connected_components_of_similar_pairs(spark, texts, block_items):
    group_ids = min_component_labels(len(texts), brute_force_similar_pairs(texts))
    expected = [
        (i, len(shingles(text)), group_ids[i], group_ids.count(group_ids[i]))
        for i, text in enumerate(texts)
    ]
    assert_rows_equal(
        find_near_duplicate_groups(
            documents(spark, document_rows(texts)), block_items=block_items
        ),
        expected,
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark, texts):
    pairs_df, classes_df = find_similar_pairs(
        documents(spark, document_rows(texts)), block_items=5_000
    )
    class_by_doc = dict(classes_df.collect())
    assert len(set(class_by_doc.values())) == len({text or "" for text in texts})
    assert_rows_equal(
        pairs_df,
        {
            tuple(sorted((class_by_doc[a], class_by_doc[b])))
            for a, b in brute_force_similar_pairs(texts)
            if texts[a] != texts[b]
        },
    )


def test_keeps_one_row_per_group_with_duplicate_ids_null_ids_and_extra_columns(spark):
    rng = Random(2)
    text_a, text_b, text_c = (random_text(rng, 200) for _ in range(3))
    ids_and_texts = [
        (5, text_a),
        (5, text_a),
        (7, mutate_text(rng, text_a, 1)),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (5, text_c),
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*ids_and_texts, (8, None), (9, ""), (9, "")]
    ]
    deduped_rows = drop_near_duplicates(
        support.with_clashing_columns(documents(spark, rows))
    ).collect()
    assert_rows_equal(
        [row[:2] for row in deduped_rows],
        [(5, text_a), (None, text_b), (5, text_c), (8, None), (9, "")],
    )
    assert support.clashing_columns_survive(deduped_rows)


def test_large_settled_group_is_partitioned_into_few_small_tiles(spark):
    members_df = spark.range(5000).selectExpr(
        "0L AS home", "id AS member", "1 AS weight", "id >= 5 AS settled"
    )
    tile_sizes = [
        row["count"]
        for row in assign_tiles(members_df, 100)
        .groupBy("home", "low", "high")
        .count()
        .collect()
    ]
    assert max(tile_sizes) < 150
    assert sum(tile_sizes) < 5500


@pytest.mark.parametrize("corpus_bytes", [10**9, 10**12, 10**14])
def test_shard_output_row_count_is_bounded_for_any_corpus_size(corpus_bytes):
    bits = (corpus_bytes // shingle_order.BUCKET_BYTES).bit_length()
    shard = pa.record_batch({"shard": [7], "text": [random_text(Random(3), 50_000)]})
    assert (
        8
        <= len(
            shingle_order.count_cells(
                shard, 5, 32 - bits, shingle_order.Hop.following(bits)
            )
        )
        <= 1024
    )


@pytest.mark.parametrize("bits", [11, 12, 21])
def test_blocks_stay_small_just_above_extra_hop_threshold(bits):
    shard = pa.record_batch({"shard": [7], "text": [random_text(Random(3), 50_000)]})
    blocks = shingle_order.count_cells(
        shard, 5, 32 - bits, shingle_order.Hop.following(bits)
    )
    block_sizes = [len(cells) for cells in blocks["cells"].to_pylist()]
    assert max(block_sizes) < sum(block_sizes) / 32
    assert sum(block_sizes) <= 4 * 50_000


def test_three_hop_counting_matches_single_hop_shingle_order(spark, texts, monkeypatch):
    def collect_ordered_sets():
        sets_df = shingle_order.build_ordered_shingle_sets(
            documents(spark, document_rows(texts)), "text", 5, Fraction(3, 4)
        )
        return sets_df.drop("member").collect()

    single_hop_rows = collect_ordered_sets()
    monkeypatch.setattr(shingle_order, "HOP_BITS", 2)
    monkeypatch.setattr(shingle_order, "SHARD_BYTES", 20_000)
    assert_rows_equal(collect_ordered_sets(), single_hop_rows)


def test_report_matches_sql_and_brute_force_references(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{sample.folder}/documents.parquet'"
        )
        expected = connection.execute(queries.JACCARD_GROUPS_SQL).fetchall()
    actual = queries.jaccard_groups(spark, sample.folder).collect()
    assert_rows_equal(actual, expected)

    ids, texts = zip(*sorted(row[:2] for row in sample["documents"]), strict=True)
    component_labels = min_component_labels(len(ids), brute_force_similar_pairs(texts))
    assert_rows_equal(
        [row[:3] for row in actual],
        [
            (ids[i], len(shingles(texts[i])), ids[label])
            for i, label in enumerate(component_labels)
        ],
    )
