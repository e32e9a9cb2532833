"""A run-length compressed Burrows-Wheeler transform (BWT) index for computing matching statistics.

Based on the r-index of Gagie, Navarro and Prezza (2018). The suffix array is only needed during
construction; the index stores a few numbers per BWT run, so repetitive text produces a small index.
"""

import numpy as np

from tidegraph.llm.arrays import sliding_uint64, lengths_to_offsets, run_offsets

# Sentinel bytes that never occur in UTF-8. SEPARATOR follows each text; TERMINATOR ends the concatenation.
SEPARATOR = 0xFF
TERMINATOR = 0xFE

# Two ranks and a position are packed into one 64-bit sort key.
POSITION_BITS = 21
MAX_INDEX_BYTES = 1 << POSITION_BITS
FIRST_SORT_BYTES = (63 - POSITION_BITS) // 8


class RunLengthIndex:
    """An index over UTF-8 texts that are concatenated in `data` and start at `offsets`.

    A *row* is a suffix's rank in sorted order. For each BWT run, the index stores its symbol, its
    starting row, and suffix array samples (text positions) for its first and last rows.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.offsets = offsets
        self.text = np.append(
            np.insert(data, offsets[1:], SEPARATOR), np.uint8(TERMINATOR)
        )
        suffixes, rows = suffix_array(self.text)
        bwt = self.text[suffixes - 1]
        self.run_starts = run_offsets(bwt).astype(np.int32)
        self.symbols = bwt[self.run_starts[:-1]]
        self.first_samples = suffixes[self.run_starts[:-1]]
        self.last_samples = suffixes[self.run_starts[1:] - 1]
        self.end_rows = rows[offsets[1:] + np.arange(len(offsets) - 1)]

    def matching_statistics(self, max_length: int) -> np.ndarray:
        """For each byte of `data`, return the length of the longest substring starting there that also occurs elsewhere.

        Matches do not cross text boundaries, and lengths are capped at `max_length`.

        All texts are scanned backwards in lockstep using the LF mapping. The longest match of a suffix
        is with the row directly above or below it. Within a run, that neighbour is preceded by the
        same byte, so the match grows by one. At a run boundary, the neighbour is replaced by the
        sampled end of the nearest run with the same symbol.
        """
        symbol_order = np.argsort(self.symbols, kind="stable")
        same_symbol = self.symbols[symbol_order[:-1]] == self.symbols[symbol_order[1:]]
        upper_runs = symbol_order[:-1][same_symbol]
        lower_runs = symbol_order[1:][same_symbol]
        runs = np.zeros((len(self.symbols), 5), np.int32)
        first_row, last_row, lf_offset, boundary_lcp_above, boundary_lcp_below = runs.T
        first_row[:], last_row[:] = self.run_starts[:-1], self.run_starts[1:] - 1
        lf_offset[symbol_order] = (
            lengths_to_offsets(np.diff(self.run_starts)[symbol_order])[:-1]
            - first_row[symbol_order]
        )
        cross_run_lcp = 1 + self._common_lengths(
            self.last_samples[upper_runs], self.first_samples[lower_runs], max_length
        )
        boundary_lcp_below[upper_runs], boundary_lcp_above[lower_runs] = (
            cross_run_lcp,
            cross_run_lcp,
        )

        lengths = np.diff(self.offsets)
        longest_first = np.argsort(-lengths)
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        rows = self.end_rows[longest_first]
        text_ends = self.offsets[1:][longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        statistics = np.empty(self.offsets[-1], np.int32)
        run_ends = self.run_starts[1:]
        for bytes_read, num_active in enumerate(active_counts.tolist(), 1):
            rows = rows[:num_active]
            current_runs = runs.take(run_ends.searchsorted(rows, "right"), axis=0)
            first_row, last_row, lf_offset, boundary_lcp_above, boundary_lcp_below = (
                current_runs.T
            )
            lcp_above = np.where(
                rows == first_row, boundary_lcp_above, lcp_above[:num_active] + 1
            )
            lcp_below = np.where(
                rows == last_row, boundary_lcp_below, lcp_below[:num_active] + 1
            )
            statistics[text_ends[:num_active] - bytes_read] = np.minimum(
                np.maximum(lcp_above, lcp_below), min(bytes_read, max_length)
            )
            rows = rows + lf_offset
        return statistics

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length for pairs of distinct suffixes, exact up to `max_length`."""
        words = sliding_uint64(self.text)
        lengths = np.full(len(left), max_length)
        active_pairs = np.arange(len(left))
        for offset in range(0, max_length, 8):
            difference = words[left + offset] ^ words[right + offset]
            lengths[active_pairs] = (
                np.bitwise_count(~difference & difference - 1).astype(np.int32) // 8
                + offset
            )
            is_equal = difference == 0
            active_pairs = active_pairs[is_equal]
            left = left[is_equal]
            right = right[is_equal]
        return lengths


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse (the row of each position). The last byte must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied.
    """
    if len(text) > MAX_INDEX_BYTES:
        raise ValueError(
            f"One index holds at most {MAX_INDEX_BYTES} bytes, not {len(text)}."
        )
    suffixes = np.empty(len(text), np.int32)
    rank = np.empty(len(text), np.int32)
    rows = np.arange(len(text))
    prefix_length = FIRST_SORT_BYTES
    keys = (
        sliding_uint64(text).astype(np.uint64).byteswap() >> 64 - 8 * prefix_length
    ).view(np.int64) << POSITION_BITS | rows
    keys.sort()
    while len(keys):
        positions = keys & MAX_INDEX_BYTES - 1
        prefixes = keys >> POSITION_BITS
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(prefixes[1:], prefixes[:-1], out=is_group_start[1:-1])
        group_ranks = np.maximum.accumulate(rows * is_group_start[:-1])
        suffixes[rows], rank[positions] = positions, group_ranks
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows, positions = rows[tied], positions[tied]
        keys = (
            group_ranks[tied] << POSITION_BITS | rank[positions + prefix_length]
        ) << POSITION_BITS | positions
        # Most ties persist across rounds, so the keys are nearly sorted, which the stable merge sort exploits.
        keys.sort(kind="stable")
        prefix_length *= 2
    return suffixes, rank
