"""Test that dual coordinate descent minimizes its objective, and evaluate the classifier on held-out documents."""

import math
import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document_rows,
    documents,
    random_text,
    write_documents,
)
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tidegraph.llm import queries
from tidegraph.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_quality_model,
    filter_high_quality,
    ngram_features,
    quality_score,
)


def random_spam_text(random):
    # Synthetic, deliberately corrupted text.
    return " ".join(f"{word.upper()}!!" for word in random_text(random, 50).split())


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss():
    random = np.random.default_rng(1)
    feature_mask = random.random((120, 12)) < 0.4
    ratios = random.normal(size=12).astype(np.float32)
    features = (
        feature_mask
        * ratios
        / np.maximum(np.linalg.norm(feature_mask * ratios, axis=1, keepdims=True), 1e-9)
    )
    features = np.c_[features, np.ones(len(features))]
    signs = np.sign(
        features @ random.normal(size=13) + 0.3 * random.normal(size=len(features))
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + np.maximum(0, 1 - signs * (features @ weights)).sum()
        )

    reference_weights = np.zeros(13)
    for step in range(1, 20_000):
        reference_weights -= (
            reference_weights
            - (signs * (signs * (features @ reference_weights) < 1)) @ features
        ) / step
    fitted_weights = np.append(
        *dual_coordinate_descent(
            [np.flatnonzero(row) for row in feature_mask], signs, ratios, 1.0
        )
    )
    assert objective(fitted_weights) == pytest.approx(
        objective(reference_weights), rel=0.01
    )


def reference_ngrams(text):
    words = text.split()
    shapes = [
        re.sub("[0-9]+", "0", re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", word)))
        for word in words
    ]
    shapes = [
        "again" if words[index - 1 : index] == [words[index]] else shape
        for index, shape in enumerate(shapes)
    ]
    return {
        (kind, width, *tokens[start : start + width])
        for kind, tokens, widths in (
            ("word", words, (1, 2)),
            ("shape", shapes, (1, 2, 3, 4, 6)),
        )
        for width in widths
        for start in range(len(tokens) - width + 1)
    }


def test_features_ratios_and_scores_match_explicit_ngram_reference(spark):
    random, labels = Random(3), np.arange(30) % 3 // 2
    vocabularies = ["BUY now!! 24h the a".split(), "The river, ran the a by.".split()]
    texts = [" ".join(random.choices(vocabularies[label], k=8)) for label in labels]
    ngram_sets = [reference_ngrams(text) for text in texts]
    assert ngram_features(pa.array(texts))[1].tolist() == [
        len(ngrams) for ngrams in ngram_sets
    ]

    neg_counts, pos_counts = (
        Counter(
            ngram
            for row in np.flatnonzero(labels == label)
            for ngram in ngram_sets[row]
        )
        for label in (0, 1)
    )
    ratios = {
        ngram: math.log(
            (pos_counts[ngram] / 10 + 2 / 30) / (neg_counts[ngram] / 20 + 2 / 30)
        )
        for ngram in neg_counts | pos_counts
    }
    train_df = frame(
        spark, zip(texts, labels.tolist(), strict=True), "text string, label int"
    )
    model = fit_quality_model(train_df)
    assert sorted(filter(None, model.ratios)) == pytest.approx(
        sorted(filter(None, ratios.values())), abs=1e-6
    )

    features = np.array(
        [
            [ratio * (ngram in ngrams) for ngram, ratio in ratios.items()]
            for ngrams in ngram_sets
        ]
    )
    features = np.c_[
        features / np.linalg.norm(features, axis=1, keepdims=True), np.ones(30)
    ]
    signs = 2 * labels - 1
    reference_weights = np.zeros(features.shape[1])
    for step in range(1, 5000):
        reference_weights -= (
            reference_weights
            - (signs * (signs * (features @ reference_weights) < 1)) @ features
        ) / step
    scores = [row[0] for row in train_df.select(quality_score("text", model)).collect()]
    assert scores == pytest.approx(
        1 / (1 + np.exp(-3 * features @ reference_weights)), abs=0.01
    )


def test_model_trained_on_small_sample_filters_unseen_texts(spark):
    random = Random(1)
    train_rows = [(random_text(random, 50), 1) for _ in range(200)] + [
        (random_spam_text(random), 0) for _ in range(50)
    ] * 2
    train_rows += [(None, 0), ("no label", None), ("odd label", 7)]
    model = fit_quality_model(
        frame(spark, train_rows, "text string, label int"), max_examples=60
    )
    docs = documents(
        spark,
        document_rows(
            [
                random_text(random, 20),
                random_text(random, 400_000),
                random_spam_text(random),
                random_spam_text(random),
            ]
        )
        * 2,
    )
    filtered_rows = filter_high_quality(
        support.with_clashing_columns(docs), model
    ).collect()
    assert sorted(row.doc_id for row in filtered_rows) == [0, 0, 1, 1]
    assert support.clashing_columns_survive(filtered_rows)
    edge_case_df = documents(spark, document_rows(EDGE_CASE_TEXTS))
    scores = [
        score
        for (score,) in edge_case_df.select(quality_score("text", model)).collect()
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2]


@pytest.mark.parametrize(
    ("labelled", "kept"), [([], 1), ([("a", 1)], 1), ([("a", 0)], 0)]
)
def test_fewer_than_two_classes_give_constant_prediction(spark, labelled, kept):
    model = fit_quality_model(frame(spark, labelled, "text string, label int"))
    assert (
        filter_high_quality(
            documents(spark, document_rows(["anything"])), model
        ).count()
        == kept
    )


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    report = queries.quality_scores(spark, sample.folder).collect()
    rows_by_id = {row.doc_id: row for row in report}
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in report
    )
    held_out = [
        label for label in sample["labels"] if rows_by_id[label.doc_id].held_out
    ]
    for quality in (0, 1):
        predictions = [
            rows_by_id[label.doc_id].predicted
            for label in held_out
            if label.quality == quality
        ]
        assert predictions.count(quality) > 0.9 * len(predictions)

    flipped_labels = [
        row._replace(quality=int(not row.quality)) if row in held_out else row
        for row in sample["labels"]
    ]
    masked_docs = [row._replace(lang=None, source=None) for row in sample["documents"]]
    assert_rows_equal(
        queries.quality_scores(
            spark,
            write_documents(tmp_path, documents=masked_docs, labels=flipped_labels),
        ),
        report,
    )
