"""A prefix tree for Jaccard similarity search over sets whose items share a global order."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tidegraph.llm.arrays import lengths_to_offsets, parent_indices, sorted_distinct

# Probes are searched in batches, sized so that the membership matrix fits in this many bytes.
MEMBERSHIP_BYTES = 32 << 20


class _Node(NamedTuple):
    label: np.ndarray  # Items on the edge from the parent, as vocabulary indices.
    first: int  # Minimum set index in the subtree; at a leaf, the index of its set.
    smallest: int  # Minimum set size in the subtree.
    longest_rest: (
        int  # Maximum number of items after the label for any set in the subtree.
    )
    children: list


class SetTrie:
    """A path-compressed trie of `sets`, each an array sorted in ascending order.

    `sizes` may exceed the array lengths: items known to be unique to a set are counted but not stored.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.vocabulary = sorted_distinct(np.concatenate(sets))
        paths = [np.searchsorted(self.vocabulary, items) for items in sets]
        order = np.array(
            sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
        )
        paths, sizes = [paths[i] for i in order], sizes[order]
        lengths = np.array([len(path) for path in paths])
        prefix_lengths = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(paths)], np.int64
        )

        self.roots = []
        stack = [(self.roots, 0, len(paths), 0)]
        while stack:
            siblings, start, end, depth = stack.pop()
            if end - start == 1:
                siblings.append(
                    _Node(paths[start][depth:], order[start], sizes[start], 0, [])
                )
                continue
            subtree, branch_depth = (
                slice(start, end),
                prefix_lengths[start : end - 1].min(),
            )
            label = paths[start][depth:branch_depth]
            siblings.append(
                _Node(
                    label,
                    order[subtree].min(),
                    sizes[subtree].min(),
                    lengths[subtree].max() - branch_depth,
                    [],
                )
            )
            split_points = (
                start
                + 1
                + np.flatnonzero(prefix_lengths[start : end - 1] == branch_depth)
            )
            stack += [
                (siblings[-1].children, *bounds, branch_depth)
                for bounds in pairwise([start, *split_points, end])
            ]

    def matches(
        self,
        probes: list[np.ndarray],
        sizes: np.ndarray,
        threshold: Fraction,
        own_sets: bool = False,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set and probe indices of all pairs whose Jaccard similarity is at least `threshold`.

        Set `own_sets` for a self-join: the probes are the stored sets and each pair is reported once.
        """
        set_indices = []
        probe_indices = [np.empty(0, np.int64)]
        batch_size = max(1, MEMBERSHIP_BYTES // len(self.vocabulary))
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            for set_index, matched in self._walk(
                probes[batch], sizes[batch], threshold, start if own_sets else None
            ):
                set_indices.append(set_index)
                probe_indices.append(start + matched)
        return np.repeat(
            np.array(set_indices, np.int64),
            [len(matched) for matched in probe_indices[1:]],
        ), np.concatenate(probe_indices)

    def _walk(
        self,
        probes: list[np.ndarray],
        sizes: np.ndarray,
        threshold: Fraction,
        self_join_offset: int | None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Search the trie depth-first, computing the overlap with each label once for its whole subtree."""
        lengths = [len(probe) for probe in probes]
        items = np.concatenate(probes)
        probe_indices = parent_indices(lengths)
        probe_ends = lengths_to_offsets(lengths)[1:]
        vocab_indices = np.searchsorted(self.vocabulary, items)
        in_vocab = self.vocabulary.take(vocab_indices, mode="clip") == items
        membership = np.zeros((len(self.vocabulary), len(probes)), np.uint8)
        membership[vocab_indices[in_vocab], probe_indices[in_vocab]] = 1
        stride = len(self.vocabulary) + 1
        sorted_keys = probe_indices * stride + vocab_indices
        # Jaccard similarity is at least p / q when overlap * (p + q) >= p * (probe size + set size).
        size_factor = threshold.numerator
        overlap_factor = threshold.numerator + threshold.denominator

        stack = [
            (root, np.arange(len(probes)), np.zeros(len(probes), np.int64))
            for root in self.roots
        ]
        while stack:
            node, candidates, overlap = stack.pop()
            overlap = (
                overlap + membership[node.label].sum(axis=0, dtype=np.int32)[candidates]
            )
            max_remaining = node.longest_rest
            if max_remaining and len(node.label):
                suffix_starts = np.searchsorted(
                    sorted_keys, candidates * stride + node.label[-1], "right"
                )
                max_remaining = np.minimum(
                    max_remaining, probe_ends[candidates] - suffix_starts
                )
            can_match = (overlap + max_remaining) * overlap_factor >= size_factor * (
                sizes[candidates] + node.smallest
            )
            if self_join_offset is not None:
                can_match &= self_join_offset + candidates > node.first
            candidates, overlap = candidates[can_match], overlap[can_match]
            if len(candidates) and node.children:
                stack += [(child, candidates, overlap) for child in node.children]
            elif len(candidates):
                yield node.first, candidates


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
