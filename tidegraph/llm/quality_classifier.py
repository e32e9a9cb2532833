"""Text quality classifier: a support vector machine on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by its set of hashed word and word-shape n-grams. Each binary feature is scaled by its
log-count ratio between the two classes, the vector is L2-normalised, and a linear model with
hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008).

Spark computes the feature counts over all labelled rows. The solver is sequential and runs on a
sample of at most `max_examples` rows and about `max_ngrams` n-grams. Scoring reads only the text column and
does not shuffle; the model sent to the executors has a fixed size.

Null text is treated as empty and scored by the intercept alone. Rows whose label is not 0 or 1 are excluded
from training. Duplicate rows all count towards the ratios but are deduplicated for the solver. With no training
examples every score is 0.5, which passes the default threshold; with a single class, every text is assigned that
class. Other columns do not affect the result. Texts are never truncated, and scoring empty input produces empty output.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidegraph.functions.chance import uniform
from tidegraph.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack_binary,
    splitmix64,
    sorted_distinct,
    unpack,
)
from tidegraph.llm.corpus import corpus_job, map_texts
from tidegraph.llm.words import ngram_hashes, split_words, string_hashes
from tidegraph.plans.lineage import stage_with_metrics

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS
WORD_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (1, 2, 3, 4, 6)

MAX_EXAMPLES = 20_000
MAX_NGRAMS = 10_000_000

# The solver has converged once no example's projected gradient exceeds this value.
TOLERANCE = 0.05

# Sigmoid slope: a text on the margin (decision value 1) scores 0.95.
SCORE_SLOPE = 3.0


class QualityModel(NamedTuple):
    """Per-feature log-count `ratios` and fitted `weights`, plus the `intercept`."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_quality_model(
    labelled_df: DataFrame,
    *,
    text: str = "text",
    label: str = "label",
    cost: float = 1.0,
    smoothing: float = 1.0,
    max_examples: int = MAX_EXAMPLES,
    max_ngrams: int = MAX_NGRAMS,
) -> QualityModel:
    """Train the classifier on labelled texts (1 = high quality). `cost` is the SVM's inverse regularisation strength, C."""
    valid_df = labelled_df.select(
        col(text).alias("text"), col(label).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    with corpus_job(labelled_df.sparkSession):
        features = map_texts("text", _packed_features, "binary").alias("features")
        examples_df, metrics = stage_with_metrics(
            valid_df.select("label", uniform(0, "text").alias("draw"), features),
            ngrams="coalesce(sum(length(features)) DIV 4, 0)",
            good="count_if(label = 1)",
        )
        partial_counts_df = examples_df.mapInArrow(
            _count_features, "feature int, bad bigint, good bigint"
        )
        counts = (
            partial_counts_df.groupBy("feature")
            .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
            .toArrow()
        )
        sample_fraction = min(
            max_examples / max(metrics["rows"], 1),
            max_ngrams / max(metrics["ngrams"], 1),
        )
        sample = (
            examples_df.filter(col("draw") < sample_fraction)
            .dropDuplicates(["draw", "label"])
            .toArrow()
        )

    ratios = _log_count_ratios(
        counts, metrics["good"], metrics["rows"] - metrics["good"], smoothing
    )
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])[
        :max_examples
    ]
    features, offsets = unpack(sample["features"], np.int32)
    signs = 2 * sample["label"].to_numpy() - 1
    return QualityModel(
        ratios,
        *dual_coordinate_descent(
            np.split(features, offsets[1:])[:-1], signs, ratios, cost
        ),
    )


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return a score between 0 and 1, where 0.5 or above means the text is classified as high quality."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            0.5 + 0.5 * np.tanh(SCORE_SLOPE / 2 * _decision_values(texts, model))
        )

    return map_texts(text, score_batch, "double")


def filter_high_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5, *, text: str = "text"
) -> DataFrame:
    """Return the rows of `docs` that score at least `min_score`."""
    return docs.filter(quality_score(text, model) >= min_score)


def dual_coordinate_descent(
    examples: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise half their squared L2 norm plus `cost` times the hinge loss.

    Each step solves exactly for one example's dual variable. Examples that already meet the optimality
    condition are removed from the active set (shrinking), and all examples are rechecked before returning.
    `TOLERANCE` is the only stopping criterion. It is always reached, because the dual objective is bounded
    and at least every other pass decreases it.
    """
    weights = np.zeros(len(ratios), np.float32)
    intercept = 0.0
    duals = np.zeros(len(examples))
    norms = [float(np.linalg.norm(ratios[features])) for features in examples]
    rng = np.random.default_rng(0)
    all_indices = list(range(len(examples)))
    active = all_indices
    while True:
        violators, max_violation = [], 0.0
        for i in rng.permutation(active).tolist():
            features, sign, dual = examples[i], float(signs[i]), float(duals[i])
            values = ratios.take(features) / (norms[i] or 1.0)
            gradient = sign * (float(weights.take(features) @ values) + intercept) - 1
            if (dual == 0 and gradient >= 0) or (dual == cost and gradient <= 0):
                continue
            violators.append(i)
            max_violation = max(max_violation, abs(gradient))
            duals[i] = min(max(dual - gradient / (2 if norms[i] else 1), 0.0), cost)
            step = sign * (float(duals[i]) - dual)
            weights[features] += step * values
            intercept += step
        if max_violation <= TOLERANCE and len(active) == len(all_indices):
            return weights, intercept
        active = violators if max_violation > TOLERANCE else all_indices


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as one flat array, and the feature count per text.

    A word's shape preserves its punctuation and its pattern of letter case and digits: "Cheap$$$" becomes
    "Aa$$$". A word that repeats the previous word gets a reserved shape. Shape features let a model
    trained on a few hundred labels generalise to unseen words.
    """
    words = split_words(texts)
    shapes = words.vocabulary
    for pattern, replacement in (
        (r"\p{Lu}+", "A"),
        (r"[\p{Ll}\p{Lo}]+", "a"),
        (r"\p{N}+", "0"),
    ):
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    word_hashes = string_hashes(words.vocabulary)[words.ids]
    shape_hashes = splitmix64(string_hashes(shapes))[words.ids]
    text_indices = parent_indices(words.counts)
    shape_hashes[1:][
        (words.ids[1:] == words.ids[:-1]) & (text_indices[1:] == text_indices[:-1])
    ] = 1

    feature_keys = []
    for hashes, ngram_sizes in (
        (word_hashes, WORD_NGRAM_SIZES),
        (shape_hashes, SHAPE_NGRAM_SIZES),
    ):
        for ngram_size in ngram_sizes:
            ngrams, counts = ngram_hashes(hashes, words.counts, ngram_size)
            feature_keys.append(
                parent_indices(counts) << FEATURE_BITS
                | (ngrams >> 64 - FEATURE_BITS).view(np.int64)
            )
    distinct_keys = sorted_distinct(np.concatenate(feature_keys))
    return (distinct_keys & NUM_FEATURES - 1).astype(np.int32), np.bincount(
        distinct_keys >> FEATURE_BITS, minlength=len(texts)
    )


def _packed_features(texts: pa.Array) -> pa.Array:
    features, counts = ngram_features(texts)
    return pack_binary(features, lengths_to_offsets(counts))


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency per class within one partition."""
    counts = np.zeros((2, NUM_FEATURES), np.int64)
    for batch in batches:
        features, offsets = unpack(batch["features"], np.int32)
        np.add.at(
            counts.reshape(-1),
            np.repeat(batch["label"].to_numpy(), np.diff(offsets)) * NUM_FEATURES
            + features,
            1,
        )
    seen_features = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [seen_features.astype(np.int32), *counts[:, seen_features]],
        ["feature", "bad", "good"],
    )


def _log_count_ratios(
    counts: pa.Table, num_positive: int, num_negative: int, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each feature's relative document frequency in the positive class to that in the negative.

    `smoothing` is split between the classes in proportion to their size, so an unseen feature has a log ratio of 0.
    """
    ratios = np.zeros(NUM_FEATURES, np.float32)
    if num_positive and num_negative:
        prior = 2 * smoothing / (num_positive + num_negative)
        positive_freq = counts["good"].to_numpy() / num_positive
        negative_freq = counts["bad"].to_numpy() / num_negative
        ratios[counts["feature"].to_numpy()] = np.log(
            (positive_freq + prior) / (negative_freq + prior)
        )
    return ratios


def _decision_values(texts: pa.Array, model: QualityModel) -> np.ndarray:
    features, counts = ngram_features(texts)
    text_indices = parent_indices(counts)
    values = model.ratios[features].astype(np.float64)
    norms = np.sqrt(np.bincount(text_indices, values * values, len(texts)))
    dot_products = np.bincount(
        text_indices, values * model.weights[features], len(texts)
    )
    return dot_products / np.where(norms > 0, norms, 1) + model.intercept
