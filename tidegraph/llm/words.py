"""Word tokenization and n-gram hashing for batches of texts. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidegraph.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    splitmix64,
    sort_segments,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd hash multiplier with well-mixed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class TokenizedBatch(NamedTuple):
    """A batch's words in order, dictionary-encoded as `ids` into `vocabulary`, with word `counts` per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum `vocab_values`, which holds one value per vocabulary entry, over the words of each text."""
        return np.diff(
            lengths_to_offsets(np.asarray(vocab_values)[self.ids])[
                lengths_to_offsets(self.counts)
            ]
        )


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts into words. The texts must not be null."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(non_empty).dictionary_encode()
    counts = np.diff(
        lengths_to_offsets(non_empty)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
    )
    return TokenizedBatch(encoded.dictionary, encoded.indices.to_numpy(), counts)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash per string, stable across batches and processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def ngram_hashes(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash for every n-gram of `width` words, and the n-gram count per text.

    A text with fewer than `width` words yields a single hash, and a text with no words yields none.
    """
    starts = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    ngrams = padded[: starts[-1]]
    for shift in range(1, width):
        ngrams = ngrams * GOLDEN_RATIO_64 + padded[shift : starts[-1] + shift]
    ngram_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return splitmix64(ngrams[concat_ranges(starts[:-1], ngram_counts)]), ngram_counts


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct `ngram_hashes` of each ASCII-lowercased text, and their count per text."""
    words = split_words(pc.ascii_lower(texts))
    shingles, counts = ngram_hashes(
        string_hashes(words.vocabulary)[words.ids], words.counts, width
    )
    sort_segments(shingles, lengths_to_offsets(counts))
    text_indices = parent_indices(counts)
    run_starts = run_offsets(text_indices, shingles)[:-1]
    return shingles[run_starts], np.bincount(
        text_indices[run_starts], minlength=len(counts)
    )
