"""Quality rules with thresholds fitted to the corpus, per language and source.

Long words are normal in German and symbols are normal in source code, so a fixed threshold is too
strict for some groups and too lenient for others. Instead, a document is an outlier when one of its `SIGNALS`
lies far outside the quartiles of its own group (Tukey's outer fences).

`compute_text_stats` computes the counts, `sketch_signals` builds quantile sketches, `fit_outlier_fences` derives
the thresholds and `apply_quality_rules` joins them back to the documents. Sketches from several batches can be
stored and unioned before fitting. `evaluate_quality` and `filter_by_quality_rules` run all four steps.

Null text is treated as empty and fails the base rule. A null language or source forms its own group.
Duplicate rows are each counted, and a value exactly on a fence passes. Input columns may have the same
names as computed columns: `filter_by_quality_rules` returns them unchanged. Texts are never truncated,
and empty input produces empty output.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    when,
)

from tidegraph.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
    sorted_distinct,
)
from tidegraph.llm.corpus import corpus_job, map_texts, pack_row
from tidegraph.llm.quantile_sketch import (
    estimate_quantiles,
    rescale_sketches,
    build_sketches,
)
from tidegraph.llm.words import WORD_PATTERN, TokenizedBatch, ngram_hashes, split_words
from tidegraph.plans.lineage import stage

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_shouted",
    "n_letterless",
)

# Documents matching this condition are rejected regardless of their group's fences.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

FENCE_IQR_MULTIPLIER = 3.0

# Weight, in documents, of the language prior in each source's sketch and of the corpus prior in each language's sketch.
PRIOR_DOCUMENTS = 12


class QualitySignal(NamedTuple):
    """A ratio of counts. `least_spread` is a floor on the IQR, so the fences do not collapse in near-constant groups."""

    formula: str
    least_spread: float
    low_is_bad: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars / n_words", 0.75, low_is_bad=True),
    "symbols": QualitySignal("n_symbols / n_words", 0.04),
    "duplicate_lines": QualitySignal("n_dup_lines / n_lines", 0.2),
    "repeated_words": QualitySignal("n_repeat_words / n_words", 0.06),
    "shouted_words": QualitySignal("n_shouted / n_words", 0.1),
    "letterless_words": QualitySignal("n_letterless / n_words", 0.1),
}


def evaluate_quality(
    docs: DataFrame, *, key: str = "doc_id", spreads: float = FENCE_IQR_MULTIPLIER
) -> DataFrame:
    """Return the key, `COUNT_COLUMNS`, `base_failed`, `kept` and `outliers` for each `(key, text, lang, source)` row."""
    with corpus_job(docs.sparkSession) as materialize:
        stats_df = stage(compute_text_stats(docs, col(key).alias("id")))
        evaluated_df = apply_quality_rules(
            stats_df, fit_outlier_fences(sketch_signals(stats_df), spreads)
        )
        return materialize(
            evaluated_df.select(
                col("id").alias(key), *COUNT_COLUMNS, "base_failed", "kept", "outliers"
            )
        )


def filter_by_quality_rules(
    docs: DataFrame, *, spreads: float = FENCE_IQR_MULTIPLIER
) -> DataFrame:
    """Return the rows of `docs` that pass the quality rules. Text statistics are computed twice to avoid storing the texts."""
    with corpus_job(docs.sparkSession) as materialize:
        fences_df = materialize(
            fit_outlier_fences(sketch_signals(compute_text_stats(docs)), spreads)
        )
    return (
        apply_quality_rules(compute_text_stats(docs, pack_row(docs.columns)), fences_df)
        .filter("kept")
        .select("row.*")
    )


def compute_text_stats(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return `passthrough_cols`, `lang`, `source` and the `COUNT_COLUMNS` for every row.

    Only lines containing a word are counted, and a line is a duplicate if it equals an earlier line.
    `n_repeat_words` counts words covered by a 5-gram that occurs more than once in the text.
    `n_shouted` counts all-caps words of two or more characters.
    """
    counts_col = map_texts(
        "text",
        _compute_counts,
        f"struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}>",
    )
    stats_df = docs.select(
        *passthrough_cols, "lang", "source", counts_col.alias("counts")
    )
    return stats_df.select(*stats_df.columns[:-1], "counts.*")


def sketch_signals(stats_df: DataFrame) -> DataFrame:
    """Build a quantile sketch per language, source and signal from all documents with at least one word."""
    stack_args = ", ".join(
        f"'{name}', {signal.formula}" for name, signal in SIGNALS.items()
    )
    unpivot_expr = expr(f"stack({len(SIGNALS)}, {stack_args}) AS (signal, value)")
    signals_df = stats_df.filter("n_words > 0").select("lang", "source", unpivot_expr)
    return build_sketches(signals_df, ["lang", "source", "signal"], "value")


def fit_outlier_fences(
    sketches: DataFrame,
    spreads: float = FENCE_IQR_MULTIPLIER,
    prior: int = PRIOR_DOCUMENTS,
) -> DataFrame:
    """Return a staged table of each `group` and its per-signal `fences`, set `spreads` IQRs beyond the quartiles.

    Each group's sketch is first smoothed by merging in its language's sketch, rescaled to the weight of `prior`
    documents. Each language's sketch is smoothed with the corpus sketch in the same way. This stops a lone outlier
    from setting its own thresholds, while each additional document shifts the fences towards the group's distribution.
    """
    sketches = stage(
        sketches.selectExpr(
            "struct(lang, source) AS group", "struct(lang) AS language", "*"
        )
    )

    def add_prior(keys: list[str], parent_df: DataFrame) -> DataFrame:
        child_df = sketches.select(*keys, "bucket", "weight")
        return child_df.unionByName(
            child_df.select(keys)
            .distinct()
            .join(stage(rescale_sketches(parent_df, keys[1:], prior)), keys[1:])
        )

    smoothed_df = add_prior(
        ["group", "language", "signal"], add_prior(["language", "signal"], sketches)
    )
    quartiles_df = estimate_quantiles(
        smoothed_df, ["group", "signal"], lower=0.25, upper=0.75
    )
    min_iqrs = map_from_arrays(
        lit(list(SIGNALS)), lit([signal.least_spread for signal in SIGNALS.values()])
    )
    margin = spreads * greatest(col("upper") - col("lower"), min_iqrs[col("signal")])
    fence = struct(
        (col("lower") - margin).alias("low"), (col("upper") + margin).alias("high")
    )
    fences_by_signal = map_from_entries(collect_list(struct("signal", fence)))
    return stage(quartiles_df.groupBy("group").agg(fences_by_signal.alias("fences")))


def apply_quality_rules(stats_df: DataFrame, fences_df: DataFrame) -> DataFrame:
    """Add `base_failed`, `outliers` (the signals outside their fences) and `kept`. Unknown groups get only the base rule.

    Spark broadcasts the staged fences only if their measured size is within the broadcast threshold. Otherwise
    it uses a shuffle join, and adaptive query execution splits the skewed partition of a hot source.
    """
    outlier_flags = []
    for name, signal in SIGNALS.items():
        value = expr(signal.formula)
        fence = col("fences")[name]
        is_outlier = (value > fence["high"]) | (
            lit(signal.low_is_bad) & (value < fence["low"])
        )
        outlier_flags.append(when(col("n_words") > 0, when(is_outlier, name)))
    joined_df = stats_df.withColumn("group", struct("lang", "source")).join(
        fences_df, "group", "left"
    )
    flagged_df = joined_df.withColumns(
        {
            "base_failed": expr(BASE_FAILURE_CONDITION),
            "outliers": array_compact(array(*outlier_flags)),
        }
    )
    return flagged_df.withColumn(
        "kept", expr("NOT base_failed AND size(outliers) = 0")
    ).drop("group", "fences")


def _compute_counts(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary)
    line_counts, distinct_line_counts = _count_lines(texts)
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(word_lengths),
        "n_symbols": words.total(pc.count_substring_regex(words.vocabulary, SYMBOLS)),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": line_counts,
        "n_shouted": words.total(
            pc.and_(pc.utf8_is_upper(words.vocabulary), pc.greater(word_lengths, 1))
        ),
        "n_letterless": words.total(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines per text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = np.asarray(pc.match_substring_regex(lines.flatten(), WORD_PATTERN))
    text_indices = parent_indices(lines.value_lengths().to_numpy())[has_word]
    distinct_keys = sorted_distinct(
        text_indices << 32
        | lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedBatch) -> np.ndarray:
    offsets = lengths_to_offsets(words.counts)
    ngrams, counts = ngram_hashes(
        splitmix64(parent_indices(words.counts) + 1 << 32 | words.ids),
        words.counts,
        REPEAT_WINDOW,
    )
    sorted_ngrams = np.sort(ngrams)
    repeated, _ = find_sorted(
        sorted_distinct(sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]),
        ngrams,
    )
    starts = concat_ranges(offsets[:-1], counts)[repeated]
    is_covered = np.zeros(len(words.ids), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[starts + shift] = True
    return np.diff(lengths_to_offsets(is_covered)[offsets])
