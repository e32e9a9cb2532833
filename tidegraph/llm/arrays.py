"""NumPy and Arrow helpers for the work that tasks do on batches of rows.

Lists of varying length are kept flat: all items in one array, and `offsets` where each list begins.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit integers: the finaliser of SplitMix64, with its published constants."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each list of the given length begins, and lastly the total."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray | list[int]) -> np.ndarray:
    """For every item, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start .. start + length - 1`, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Offsets of the runs in which all `columns` keep their value."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, which is several times slower on random integers."""
    ordered = np.sort(values)
    return ordered[run_offsets(ordered)[:-1]]


def find_sorted(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which `values` occur in the ascending array `known`, and the places of those that do."""
    places = np.searchsorted(known, values)
    found = places < len(known)
    found[found] = known[places[found]] == values[found]
    return found, places[found]


def sort_segments(items: np.ndarray, offsets: np.ndarray) -> None:
    """Sort every list in place."""
    for start, end in pairwise(offsets.tolist()):
        items[start:end].sort()


def bounded_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices, each of which exceeds `budget` by its last size at most."""
    return (
        slice(*ends)
        for ends in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // budget).tolist()
        )
    )


def pack_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value per list, holding the bytes of its items."""
    buffers = [
        None,
        pa.py_buffer((offsets * items.itemsize).astype(np.int32)),
        pa.py_buffer(items.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    values: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The items and offsets of binary or string values without nulls; the reverse of `pack`."""
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    items = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return items, (offsets - offsets[0]) // items.itemsize


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position, the eight bytes that begin there as a little-endian number; zeros follow the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """One batch per run of rows with equal `keys`. The caller must have bounded the size of a run."""
    parts, current = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(run_offsets(*columns).tolist()):
            key = [column[start] for column in columns]
            if parts and key != current:
                yield _concat_batches(parts)
                parts = []
            current = key
            parts.append(batch.slice(start, end - start))
    if parts:
        yield _concat_batches(parts)


def _concat_batches(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)
