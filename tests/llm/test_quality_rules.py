"""Test counts against a pure Python reference, sketches against exact quantiles, and per-group outlier fences."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document_rows,
    documents,
    random_text,
    words_of,
)
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tidegraph.llm import queries
from tidegraph.llm.quality_rules import (
    fit_outlier_fences,
    evaluate_quality,
    filter_by_quality_rules,
)
from tidegraph.llm.quantile_sketch import (
    RELATIVE_ERROR,
    estimate_quantiles,
    build_sketches,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_row(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference(spark):
    random, five_gram = Random(1), "a b c d e"
    fillers = [" ".join(f"w{index}" for index in range(count)) for count in (39, 40)]
    texts = [*EDGE_CASE_TEXTS, five_gram, "a " * 6, "x\nx\n \n \nx\r\nx", "<a> #b*"]
    texts += [f"{five_gram} {filler} {five_gram}" for filler in fillers]
    rows = [
        *document_rows([*texts, random_text(random, 400_000)]),
        *[(None, five_gram, None, None, None)] * 2,
    ]
    assert_rows_equal(
        evaluate_quality(documents(spark, rows)).select(BASE_COLUMNS),
        [expected_base_row(*row[:2]) for row in rows],
    )


def test_merged_sketches_estimate_quantiles_within_error_bound(spark):
    values = np.r_[np.zeros(100), np.random.default_rng(1).lognormal(0, 3, 900)]
    dfs = (
        frame(spark, zip(half), "value double") for half in (values[::2], values[1::2])
    )
    sketches = [build_sketches(df, [], "value") for df in dfs]
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    estimates = estimate_quantiles(
        sketches[0].union(sketches[1]), [], **probabilities
    ).first()
    assert estimates.weight == len(values)
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert estimates[1:] == pytest.approx(exact, rel=RELATIVE_ERROR)


def test_filters_outliers_relative_to_language_and_source(spark):
    random = Random(2)

    def random_code_text():
        return " ".join(f"${word}" for word in random_text(random, 80).split())

    def random_compound_text():
        return " ".join(
            random_text(random, 3).replace(" ", "").replace("\n", "") for _ in range(60)
        )

    inliers = [
        (random_text(random, 80), "en", source)
        for source in ("web", None)
        for _ in range(150)
    ]
    inliers += [(random_code_text(), "en", "code") for _ in range(60)] + [
        (random_compound_text(), "de", "web") for _ in range(60)
    ]
    inliers += [
        (random_compound_text(), "de", "tiny source"),
        (random_text(random, 80), None, None),
    ]
    outliers = [
        (random_code_text(), "en", "web"),
        (random_code_text(), "en", None),
        (random_compound_text(), "en", "tiny source"),
    ]
    outliers += [("too short", "en", "web"), (None, "fr", "x")]
    docs = documents(
        spark, [(doc_id, *row, None) for doc_id, row in enumerate(inliers + outliers)]
    )
    filtered_rows = filter_by_quality_rules(
        support.with_clashing_columns(docs)
    ).collect()
    assert sorted(row.doc_id for row in filtered_rows) == list(range(len(inliers)))
    assert support.clashing_columns_survive(filtered_rows)


def test_fences_shift_smoothly_toward_source_quantiles_as_sample_grows(spark):
    def make_source_rows(source, center, count):
        return [
            ("en", source, "word_length", value)
            for value in np.linspace(center - 2, center + 2, count)
        ]

    rows = make_source_rows("web", 5, 5000) + make_source_rows("terse", 4, 20)
    rows += [
        row
        for count in (20, 49, 50, 200)
        for row in make_source_rows(f"wordy {count}", 6, count)
    ]
    signals_df = frame(
        spark, rows, "lang string, source string, signal string, value double"
    )
    fences_df = fit_outlier_fences(
        build_sketches(signals_df, ["lang", "source", "signal"], "value"), spreads=0
    )
    upper_fences = {
        row.group.source: row.fences["word_length"].high for row in fences_df.collect()
    }
    assert (
        upper_fences["terse"]
        < upper_fences["web"]
        < upper_fences["wordy 20"]
        <= upper_fences["wordy 50"]
        <= upper_fences["wordy 200"]
    )
    assert upper_fences["wordy 49"] == pytest.approx(
        upper_fences["wordy 50"], rel=3 * RELATIVE_ERROR
    )


def test_report_keeps_high_quality_and_drops_low_quality_documents(spark, sample):
    report_df = queries.quality_rules(spark, sample.folder)
    assert_rows_equal(
        report_df.select(BASE_COLUMNS),
        [expected_base_row(row.doc_id, row.text) for row in sample["documents"]],
    )
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    good_rows, bad_rows = (
        [
            rows_by_id[label.doc_id]
            for label in sample["labels"]
            if label.quality == quality
        ]
        for quality in (1, 0)
    )
    assert np.mean([row.kept for row in good_rows if not row.base_failed]) > 0.99
    assert np.mean([row.kept for row in bad_rows]) < 0.05
