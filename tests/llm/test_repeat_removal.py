"""Test the run-length index and repeated substring removal against a brute-force count of every window."""

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document_rows,
    documents,
    mutate_text,
    random_text,
)
from tests.support.compare import assert_rows_equal
from tidegraph.llm import queries
from tidegraph.llm.arrays import lengths_to_offsets
from tidegraph.llm.repeat_removal import (
    find_repeats,
    find_repeats_by_length,
    remove_repeats,
)
from tidegraph.llm.run_length_index import RunLengthIndex
from tidegraph.plans.layout import pinned_partitions


def build_index(texts):
    return RunLengthIndex(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets([len(text) for text in texts]),
    )


def repeated_spans(texts, length):
    encoded = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [hash(data[start : start + length]) for start in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    for data, doc_hashes in zip(encoded, hashes_by_doc, strict=True):
        repeat_mask = bytearray(len(data))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                repeat_mask[start : start + length] = b"x" * length
        yield [match.span() for match in re.finditer(b"x+", repeat_mask)]


@pytest.fixture(scope="module")
def texts():
    random = Random(3)
    base_text = random_text(random, 1500)
    passage = random_text(random, 110)
    long_text = random_text(random, 30_000)
    boundary_text = "".join(random.choices("abcdefgh", k=799))
    return [
        *EDGE_CASE_TEXTS,
        *(mutate_text(random, base_text, random.randint(0, 20)) for _ in range(12)),
        *(
            f"{random_text(random, random.randint(0, 50))}{passage}{random_text(random, random.randint(0, 50))}"
            for _ in range(60)
        ),
        f"{long_text} {long_text[70_000:71_000]}",
        long_text[131_000:132_000],
        *(
            f"{marker}{boundary_text[:400]}{marker}{boundary_text[400:]}{marker}"
            for marker in "<>"
        ),
        *["short copy"] * 2,
        "ab" * 200,
        "cd" * 201,
        f"ä{boundary_text[::-1]}ä",
        f"¤{boundary_text[::-1]}ö",
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00é", max_size=30).map(str.encode), min_size=1, max_size=5),
    st.integers(1, 40),
)
def test_matching_statistics_equal_longest_repeated_prefix_lengths(texts, max_length):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    counts = Counter(
        suffix[:size] for suffix in suffixes for size in range(1, len(suffix) + 1)
    )
    match_lengths = [
        sum(counts[suffix[:size]] > 1 for size in range(1, len(suffix) + 1))
        for suffix in suffixes
    ]
    assert build_index(texts).matching_statistics(max_length).tolist() == [
        min(length, max_length) for length in match_lengths
    ]


def test_duplicate_texts_add_few_runs_to_index():
    text = random_text(Random(4), 300).encode()
    assert (
        len(build_index([text] * 100).symbols) <= len(build_index([text]).symbols) + 3
    )


@pytest.mark.parametrize(
    ("length", "home_bytes"), [(400, 200_000), (400, 1_500), (24, 3_000)]
)
def test_spans_are_exact_regardless_of_bucket_splitting(
    spark, texts, length, home_bytes
):
    repeats_df = find_repeats(
        documents(spark, document_rows(texts)), length, home_bytes=home_bytes
    )
    assert_rows_equal(
        repeats_df.select("doc_id", "repeats"),
        list(enumerate(repeated_spans(texts, length))),
    )


def test_lengths_searched_together_give_independent_results(spark, texts):
    lengths = {"long": 400, "nearly": 399, "short": 24, "again": 400}
    repeats_df = find_repeats_by_length(
        documents(spark, document_rows(texts)), lengths, home_bytes=1_500
    )
    expected = zip(
        range(len(texts)),
        *(repeated_spans(texts, length) for length in lengths.values()),
        strict=True,
    )
    assert_rows_equal(repeats_df.select("doc_id", *lengths), list(expected))


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    passage = "".join(Random(5).choices("abcdefgh", k=400))
    duplicate = random_text(Random(6), 200)
    ids_and_texts = [
        (1, f"1ä{passage}ä1"),
        (None, f"2¤{passage}ö2"),
        (3, duplicate),
        (3, duplicate),
    ]
    ids_and_texts += [(4, None), (5, ""), (6, "hi"), (6, "hi")]
    docs = documents(
        spark, [(doc_id, text, None, None, None) for doc_id, text in ids_and_texts]
    )
    result_rows = remove_repeats(support.with_clashing_columns(docs)).collect()
    assert_rows_equal(
        [row[:2] for row in result_rows], [(1, "11"), (None, "22"), *ids_and_texts[4:]]
    )
    assert support.clashing_columns_survive(result_rows)


def test_join_spreads_duplicate_texts_across_partitions(spark):
    text_expr = "CASE id % 3 WHEN 0 THEN repeat('one text ', 50) WHEN 1 THEN sha2(string(id), 256) END AS text"
    with pinned_partitions(spark, 16):
        repeats_df = find_repeats(
            spark.range(0, 6000, 1, 24).selectExpr("id", text_expr)
        )
        result_rows = repeats_df.selectExpr(
            "spark_partition_id() AS task", "repeats"
        ).collect()
    duplicates_per_partition = Counter(
        row.task for row in result_rows if row.repeats == [(0, 450)]
    )
    assert (
        duplicates_per_partition.total()
        == 2000
        == sum(bool(row.repeats) for row in result_rows)
    )
    assert max(duplicates_per_partition.values()) < 800


def test_report_hashes_remaining_bytes(spark, sample):
    rows, expected = sample["documents"], []
    texts = [row.text for row in rows]
    for row, spans, passage_spans in zip(
        rows, repeated_spans(texts, 400), repeated_spans(texts, 200), strict=True
    ):
        data = bytearray((row.text or "").encode())
        size, passages = len(data), [data[start:end] for start, end in passage_spans]
        passage_bytes = sum(
            len(passage)
            for passage in passages
            if len(passage) >= 400 or len(passage.split()) > 50
        )
        for start, end in reversed(spans):
            del data[start:end]
        expected.append(
            (
                row.doc_id,
                size,
                size - len(data),
                len(spans),
                hashlib.sha256(data).hexdigest(),
                passage_bytes,
            )
        )
    assert_rows_equal(queries.repeated_strings(spark, sample.folder), expected)
