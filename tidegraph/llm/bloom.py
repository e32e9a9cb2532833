"""Blocked Bloom filters that are built with NumPy and can be queried from NumPy or in the JVM.

All bits of a key fall in one 64-bit word (Putze, Sanders and Singler, 2007), so a lookup costs one read.
Keys are uniform hashes of `KEY_BITS` bits. The low half selects the bits and the high half selects the word.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

KEY_BITS = 60
MASK_BITS = 30

# Setting five bits per key, with sixteen allocated, gives a false positive rate of about 1 in 250 at capacity.
BIT_SHIFTS = range(0, MASK_BITS, 6)
BITS_PER_KEY = 16


class BloomFilter:
    """A Bloom filter sized for about `capacity` keys. Lookups may give false positives but never false negatives."""

    def __init__(self, capacity: int, bits_per_key: float = BITS_PER_KEY):
        self.words = np.zeros(1 + int(capacity * bits_per_key) // 64, np.int64)

    def add(self, keys: np.ndarray) -> None:
        """Add the keys to the filter."""
        np.bitwise_or.at(self.words, *self._cells(keys))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means the key is definitely absent."""
        word_indices, masks = self._cells(keys)
        return self.words[word_indices] & masks == masks

    def _cells(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        masks = np.bitwise_or.reduce(
            [np.int64(1) << (keys >> shift & 63) for shift in BIT_SHIFTS]
        )
        return (keys >> MASK_BITS) % len(self.words), masks


def may_hold(words_col: str, key: str) -> Column:
    """Apply `BloomFilter.may_hold` to a column of filter `words` and a key column. A null filter matches nothing."""
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))" for shift in BIT_SHIFTS
    )
    word_expr = f"{words_col}[int(shiftright({key}, {MASK_BITS}) % size({words_col}))]"
    return expr(f"(~{word_expr} & ({mask_expr})) <=> 0")
