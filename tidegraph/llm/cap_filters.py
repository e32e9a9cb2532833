"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds a threshold. Similar
vectors tend to pass the same filters. A product code has `words ** NUM_BLOCKS` directions, each formed by
choosing one random unit codeword per block of coordinates. The filters that a vector passes can then be
enumerated from its `words * NUM_BLOCKS` inner products with the codewords, without scanning the others.
"""

import math
from typing import NamedTuple

import numpy as np

from tidegraph.llm.arrays import lengths_to_offsets, concat_ranges

NUM_BLOCKS = 3
MIN_DIMENSION = 48

# Average number of filters that a vector passes in one code.
FILTERS_PASSED_PER_CODE = 3

# Each code has this many filters per vector, so that unrelated vectors rarely collide.
FILTERS_PER_VECTOR = 200
MIN_CODEWORDS = 32

TRIAL_PAIRS = 1000
TRIAL_CODES = 4
MAX_CODES = 1000


class FilterPlan(NamedTuple):
    """The number of independent codes (`codes`) and of codewords per block (`words`)."""

    codes: int
    words: int
    seed: int


class ProductCode:
    """A product code for vectors of a given dimension. It can be rebuilt from its seed wherever it is needed."""

    def __init__(self, dimension: int, words: int, seed: tuple[int, ...]):
        rng = np.random.default_rng((*seed, dimension))
        block_size = math.ceil(max(dimension, MIN_DIMENSION) / NUM_BLOCKS)
        self.signs = rng.choice([-1.0, 1.0], (2, NUM_BLOCKS * block_size))
        codewords = rng.standard_normal((NUM_BLOCKS, block_size, words))
        codewords /= np.linalg.norm(codewords, axis=1, keepdims=True) * math.sqrt(
            NUM_BLOCKS
        )
        self.words = codewords.astype(np.float32)
        self.bound = _spherical_cap_threshold(
            NUM_BLOCKS * block_size, FILTERS_PASSED_PER_CODE / words**NUM_BLOCKS
        )

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Apply a random rotation (sign flips and Hartley transforms) to spread each vector evenly over the blocks."""
        for signs in self.signs:
            spectrum = np.fft.fft(
                unit_vectors * signs[: unit_vectors.shape[1]], len(signs), norm="ortho"
            )
            unit_vectors = spectrum.real - spectrum.imag
        return unit_vectors

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id of each match. A vector that passes no filter gets its best one.

        Filters are enumerated block by block, and a prefix is pruned as soon as it cannot reach the
        threshold even with the best codewords of the remaining blocks.
        """
        num_vectors = len(unit_vectors)
        num_codewords = self.words.shape[2]
        scores = (
            self.rotate(unit_vectors)
            .astype(np.float32)
            .reshape(num_vectors, NUM_BLOCKS, -1)
            .transpose(1, 0, 2)
            @ self.words
        )
        max_scores = scores.max(axis=2)
        rows = np.arange(num_vectors)
        filter_ids = np.zeros(num_vectors, np.int64)
        slack = initial_slack = np.maximum(max_scores.sum(axis=0) - self.bound, 0)
        for block in range(NUM_BLOCKS):
            score_gaps = max_scores[block, :, None] - scores[block]
            row_idx, codeword_idx = np.nonzero(score_gaps <= initial_slack[:, None])
            candidate_counts = np.bincount(row_idx, minlength=num_vectors)
            selected = concat_ranges(
                lengths_to_offsets(candidate_counts)[rows], candidate_counts[rows]
            )
            fanout = candidate_counts[rows]
            slack = (
                np.repeat(slack, fanout)
                - score_gaps[row_idx[selected], codeword_idx[selected]]
            )
            filter_ids = (
                np.repeat(filter_ids, fanout) * num_codewords + codeword_idx[selected]
            )
            rows = row_idx[selected][slack >= 0]
            filter_ids = filter_ids[slack >= 0]
            slack = slack[slack >= 0]
        return rows, filter_ids


def plan_filters(
    num_vectors: int, dimension: int, threshold: float, recall: float, seed: int
) -> FilterPlan:
    """Choose the code size for `num_vectors`, and enough codes to reach `recall` at cosine similarity `threshold`.

    The collision probability of one code is estimated from random pairs at that similarity. Codes are randomly
    rotated, so the estimate holds for any data, and more similar pairs have higher recall.
    """
    num_codewords = max(
        MIN_CODEWORDS, math.ceil((FILTERS_PER_VECTOR * num_vectors) ** (1 / NUM_BLOCKS))
    )
    anchors, orthogonal = np.random.default_rng(seed).standard_normal(
        (2, TRIAL_PAIRS, max(dimension, MIN_DIMENSION))
    )
    anchors = normalize_rows(anchors)
    orthogonal = normalize_rows(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    neighbors = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
    num_collisions = 0
    for trial in range(TRIAL_CODES):
        code = ProductCode(anchors.shape[1], num_codewords, (seed, trial))
        match_keys = (
            filter_ids * TRIAL_PAIRS + rows
            for rows, filter_ids in map(code.decode, (anchors, neighbors))
        )
        num_collisions += len(np.unique(np.intersect1d(*match_keys) % TRIAL_PAIRS))
    # Use a conservative estimate, three standard errors below the measured collision rate.
    collision_prob = (num_collisions - 3 * math.sqrt(num_collisions)) / (
        TRIAL_CODES * TRIAL_PAIRS
    )
    if (
        collision_prob <= 0
        or (num_codes := math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)))
        > MAX_CODES
    ):
        raise ValueError(
            f"A cosine of {threshold} is too low to be found among {num_vectors} vectors with filters."
        )
    return FilterPlan(num_codes, num_codewords, seed)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision without overflow. Rows must be finite and nonzero."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _spherical_cap_threshold(dimension: int, area_fraction: float) -> float:
    """Return the inner product with a fixed direction that `area_fraction` of the unit sphere exceeds."""
    heights = np.linspace(1, -1, 20_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )
