"""Detect and collapse periodic runs in text: a word, phrase or passage repeated several times in a row.

A *run* is a maximal word sequence with a smallest `period` q, meaning that words q apart are identical. It is
reported if it spans at least `min_repeats` periods and `min_length` words. Runs may overlap or be nested.

The search is an online dynamic program over the sparse diagonals of a text's match matrix. Words are processed
in order. Each earlier occurrence of the current word, `lag` words back, increments the match length for that
lag. A diagonal that the current word does not extend has ended, and is emitted immediately if it is long enough.

Visiting every earlier occurrence would take quadratic time on repetitive texts. However, a diagonal matters only
once it is as long as its lag, and only while no closer occurrence matches as well; otherwise the lag would
be a multiple of the period. Each word therefore visits at most one occurrence per power of two, and no run is missed.

Each text is processed independently and in full, in O(n log n) time for n words, with no shuffle. Null and
empty texts have no runs and are left unchanged. Duplicate rows get identical results, and empty input produces
empty output. Existing columns with the same names as the output columns are replaced; other columns do not
affect the result.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, compress, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, get, when

from tidegraph.llm.arrays import lengths_to_offsets, parent_indices
from tidegraph.llm.corpus import map_texts, pack_row
from tidegraph.llm.words import WORD_PATTERN, TokenizedBatch, split_words

MIN_REPEATS = 4
MIN_LENGTH = 6

RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"

#: A word's position, the lag to an earlier occurrence, and the known length of the match ending at both positions.
Occurrence = tuple[int, int, int]


class PeriodicRun(NamedTuple):
    """A run of `length` words that begins at word index `start` and repeats every `period` words."""

    start: int
    length: int
    period: int


def find_runs(
    docs: DataFrame,
    *,
    text: str = "text",
    min_repeats: int = MIN_REPEATS,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Add the `runs` and `collapsed` columns.

    `runs` holds `(start, length, period)` structs, measured in words and sorted by start, then period.
    `collapsed` is the text with every word after the first period of any run removed, along with the
    whitespace preceding that word. All other whitespace is preserved.
    """
    if min_repeats < 3:
        raise ValueError(f"A run must have at least 3 periods, not {min_repeats}.")
    scan_batch = partial(_scan_texts, min_repeats=min_repeats, min_length=min_length)
    result_col = map_texts(
        text, scan_batch, f"struct<runs: {RUNS_TYPE}, collapsed: string>"
    ).alias("found")
    scanned_df = docs.select(
        pack_row(docs.drop("runs", "collapsed").columns),
        col(text).alias("text"),
        result_col,
    )
    return scanned_df.select(
        "row.*", "found.runs", coalesce("found.collapsed", "text").alias("collapsed")
    )


def collapse_runs(
    docs: DataFrame,
    *,
    text: str = "text",
    min_repeats: int = MIN_REPEATS,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Return `docs` with every run in the text column truncated to its first period."""
    packed_df = docs.select(pack_row(docs.columns), col(text).alias("text"))
    runs_df = find_runs(packed_df, min_repeats=min_repeats, min_length=min_length)
    return runs_df.select(
        col("row").withField(f"`{text}`", col("collapsed")).alias("row")
    ).select("row.*")


def most_repeated_run(runs: Column | str) -> Column:
    """Return the first run with the highest length / period ratio (compared exactly), or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def find_diagonal_runs(
    occurrences: Iterable[Occurrence], min_repeats: int, min_length: int
) -> Iterator[PeriodicRun]:
    """Yield a run as each sufficiently long diagonal ends. `occurrences` must be sorted by word position."""
    active: dict[int, int] = {}
    end = 0
    for position, matches in chain(groupby(occurrences, itemgetter(0)), [(-1, ())]):
        extendable = active if position == end else {}
        next_active = {
            lag: extendable.pop(lag) + 1 if lag in extendable else known_length
            for _, lag, known_length in matches
        }
        for lag, match_length in active.items():
            if match_length + lag >= max(min_length, min_repeats * lag):
                yield PeriodicRun(end - match_length - lag, match_length + lag, lag)
        active, end = next_active, position + 1


def earlier_occurrences(words: TokenizedBatch, max_lag: int) -> Iterator[Occurrence]:
    """Return, in word order, each word's earlier occurrences in the same text that could be part of a run.

    For lags in `(width / 2, width]`, the candidate is the nearest occurrence with the same last `width` words.
    These contexts are assigned IDs by prefix doubling, and a word is pruned as soon as its context is unique.
    """
    num_words, width, chunks = len(words.ids), 1, []
    positions = np.arange(num_words)
    contexts = parent_indices(words.counts) * len(words.vocabulary) + words.ids
    while len(positions) and width < 2 * max_lag:
        order = np.argsort(contexts, kind="stable")
        sorted_values = positions[order]
        same_context = np.diff(contexts[order]) == 0
        earlier = sorted_values[:-1][same_context]
        later = sorted_values[1:][same_context]
        lags = later - earlier
        chunks.append(
            np.stack((later, lags, np.full(len(lags), width)))[
                :, (lags <= width) & (2 * lags > width)
            ]
        )

        context_ids = np.zeros(num_words, np.int64)
        context_ids[earlier] = context_ids[later] = (
            1 + np.cumsum(~same_context)[same_context]
        )
        positions = width + np.flatnonzero(
            (context_ids[:-width] > 0) & (context_ids[width:] > 0)
        )
        contexts = (
            context_ids[positions - width] * (num_words + 1) + context_ids[positions]
        )
        width = 2 * width
    columns = np.concatenate([np.empty((3, 0), np.int64), *chunks], axis=1)
    sorted_values = np.ascontiguousarray(
        columns[:, np.argsort(columns[0], kind="stable")]
    )
    return zip(*map(memoryview, sorted_values), strict=True)


def _scan_texts(texts: pa.Array, min_repeats: int, min_length: int) -> pa.Array:
    """Return each text's runs and its collapsed form, which is null if the text is unchanged."""
    words = split_words(texts)
    occurrences = earlier_occurrences(words, words.counts.max(initial=0) // min_repeats)
    runs = np.array(
        list(find_diagonal_runs(occurrences, min_repeats, min_length)), np.int64
    ).reshape(-1, 3)
    starts, lengths, periods = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T

    offsets = lengths_to_offsets(words.counts)
    start_counts, end_counts = (
        np.bincount(bounds, minlength=offsets[-1] + 1)
        for bounds in (starts + periods, starts + lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts) == 0
    run_offsets = np.searchsorted(starts, offsets)
    collapsed = [None] * len(texts)
    for i in np.flatnonzero(np.diff(run_offsets)):
        collapsed[i] = _filter_words(
            texts[i].as_py(), keep_mask[offsets[i] : offsets[i + 1]]
        )
    structs = pa.StructArray.from_arrays(
        [starts - offsets[parent_indices(np.diff(run_offsets))], lengths, periods],
        PeriodicRun._fields,
    )
    run_lists = pa.ListArray.from_arrays(run_offsets.astype(np.int32), structs)
    return pa.StructArray.from_arrays(
        [run_lists, pa.array(collapsed, pa.string())], ["runs", "collapsed"]
    )


def _filter_words(text: str, keep_mask: np.ndarray) -> str:
    *spaces_and_words, trailing_space = re.split(f"({WORD_PATTERN})", text)
    return (
        "".join(compress(spaces_and_words, keep_mask.repeat(2).tolist()))
        + trailing_space
    )
