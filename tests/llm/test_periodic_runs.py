"""Test periodic run detection against a brute-force search of every period at every word. All texts are synthetic."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.plain import collapse_repeats, summarize_periodic_runs, periodic_runs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document_rows,
    documents,
    random_text,
    words_of,
)
from tests.support.compare import assert_rows_equal
from tidegraph.llm.periodic_runs import (
    collapse_runs,
    earlier_occurrences,
    find_runs,
    find_diagonal_runs,
)
from tidegraph.llm.queries import build_periodic_run_report
from tidegraph.llm.words import split_words


def repeating(parts):
    return st.lists(st.builds(str.__mul__, parts, st.integers(1, 5)), max_size=3).map(
        "".join
    )


def find_earlier_occurrences(words):
    return earlier_occurrences(split_words(pa.array([" ".join(words)])), len(words))


@pytest.fixture(scope="module")
def texts():
    random = Random(11)
    passage = random_text(random, 300)
    return [
        *EDGE_CASE_TEXTS,
        *[
            "no no no no no",
            "no no no no no no",
            "No no no no no no",
            "a b a b a b a",
            "a b a b a b a b",
        ]
        * 2,
        "x x x x x x y y y y y y",
        "a b " * 6 + "c " * 6,
        "intro:\n" + ("la " * 7 + "hey\n") * 4 + "\tend ",
        f"{random_text(random, 40)} {f'{passage} ' * 5}{random_text(random, 40)}",
        *(" ".join(random.choices("01", k=400)) for _ in range(5)),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.recursive(st.text("abc", max_size=4), repeating, max_leaves=8),
    st.integers(3, 5),
    st.integers(1, 9),
)
def test_finds_each_run_once_with_its_smallest_period(letters, min_repeats, min_length):
    runs = find_diagonal_runs(
        find_earlier_occurrences(letters), min_repeats, min_length
    )
    assert sorted(runs) == sorted(periodic_runs(list(letters), min_repeats, min_length))


def test_runs_are_yielded_lazily():
    occurrences = iter(list(find_earlier_occurrences("aaaaaa" + "bb" + "cccccc")))
    assert next(find_diagonal_runs(occurrences, 4, 6)) == (0, 6, 1)
    assert [position for position, _, _ in occurrences] == [10, 11, 12, 13]


@pytest.mark.parametrize(
    "letters",
    ["a" * 60_000, ("a" * 5999 + "b") * 10, Random(1).choices("ab", k=60_000)],
    ids=len,
)
def test_small_vocabulary_does_not_cause_quadratic_work(letters):
    assert sum(1 for _ in find_earlier_occurrences(letters)) < 3 * len(letters)


def test_runs_and_collapsed_text_match_reference(spark, texts):
    result_rows = find_runs(
        documents(spark, document_rows(texts)).repartition(2)
    ).collect()
    expected = [
        (doc_id, periodic_runs(words), collapse_repeats(words))
        for doc_id, words in enumerate(map(words_of, texts))
    ]
    assert_rows_equal(
        [(row.doc_id, row.runs, words_of(row.collapsed)) for row in result_rows],
        expected,
    )


def test_report_selects_most_repeated_run_and_hashes_remaining_text(spark, texts):
    expected = [
        (doc_id, *summarize_periodic_runs(words_of(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        build_periodic_run_report(documents(spark, document_rows(texts))), expected
    )


def test_collapse_preserves_whitespace_nulls_and_other_columns(spark):
    periodic_text = " Go\n\nround and round and round and round and\tround\nstop. "
    long_text = "ha " * 500_000 + "!"
    rows = [
        (1, periodic_text),
        (1, periodic_text),
        (None, None),
        (2, ""),
        (3, "left\r\n  alone"),
        (4, long_text),
    ]
    docs = support.with_clashing_columns(
        documents(spark, [(*row, None, None, None) for row in rows])
    )
    docs = docs.selectExpr(
        "*", "'mine' AS runs", "'mine' AS collapsed", "'mine' AS found"
    )
    collapsed_rows = collapse_runs(docs).collect()
    assert_rows_equal(
        [row[:2] for row in collapsed_rows],
        [*[(1, " Go\n\nround and\nstop. ")] * 2, *rows[2:5], (4, "ha !")],
    )
    assert support.clashing_columns_survive(collapsed_rows)
    assert {(row.runs, row.collapsed, row.found) for row in collapsed_rows} == {
        ("mine",) * 3
    }
    assert find_runs(docs).filter("doc_id = 4").select("found", "runs").first() == (
        "mine",
        [(0, 500_000, 1)],
    )


def test_handles_empty_table_and_rejects_min_repeats_below_three(spark):
    assert build_periodic_run_report(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 3 periods"):
        find_runs(documents(spark, []), min_repeats=2)
