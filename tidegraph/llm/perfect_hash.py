"""Minimal perfect hashing using hash-and-displace: maps n distinct keys to slots 0 to n - 1.

Keys are hashed into buckets of about two. Each bucket stores a *pilot*: either the seed of a second hash that
maps its keys to free slots or, if negative, the bitwise complement of its only key's slot. A lookup reads one pilot.
"""

import numpy as np

from tidegraph.llm.arrays import lengths_to_offsets, splitmix64

KEYS_PER_BUCKET = 2
PILOT_DTYPE = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for `num_keys` keys."""
    return num_keys // KEYS_PER_BUCKET + 1


def get_bucket_indices(keys: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's index into the pilot array of a hash function built for `num_keys` keys."""
    return (splitmix64(keys) % bucket_count(num_keys)).astype(np.int64)


def get_slot_indices(keys: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's slot, given its pilot. A key outside the original key set collides with one inside it."""
    displaced_slots = (
        splitmix64(keys.astype(np.uint64) ^ splitmix64(pilots + 1)) % num_keys
    )
    return np.where(pilots < 0, ~pilots, displaced_slots.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Compute the pilots for distinct 64-bit `keys`. Buckets are placed in batches of equal size, largest first."""
    num_keys = len(keys)
    if not np.diff(np.sort(keys)).all():
        raise ValueError("A perfect hash function needs distinct keys.")
    buckets = get_bucket_indices(keys, num_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    keys_by_bucket = keys[np.argsort(buckets, kind="stable")]
    offsets = lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(num_keys, bool)
    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        while len(pending):
            slots = get_slot_indices(
                keys_by_bucket[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                num_keys,
            )
            candidates = np.flatnonzero(~occupied[slots].any(axis=1))
            is_first_occurrence = np.zeros((len(candidates), size), bool)
            is_first_occurrence.flat[
                np.unique(slots[candidates], return_index=True)[1]
            ] = True
            placed = candidates[is_first_occurrence.all(axis=1)]
            occupied[slots[placed]] = True
            pending = np.delete(pending, placed)
            pilots[pending] += 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
