"""Pairwise comparison within candidate groups, split into tiles of bounded size.

Each group, keyed by `home`, is hash-partitioned into blocks. A tile `(home, low, high)` compares block `low`
with block `high`, or a block with itself if they are equal. Pairs are only generated inside a tile's task.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidegraph.functions.expressions import named
from tidegraph.llm.arrays import iter_group_batches
from tidegraph.plans.lineage import stage
from tidegraph.plans.skew import salted_join_by_frequency

TILE_KEYS = ("home", "low", "high")
OUTPUT_BATCH_ROWS = 10_000

# Takes a tile's rows and the row count of its first block (None for a single-block tile). Returns bigint columns.
TileComparator = Callable[[pa.RecordBatch, int | None], tuple[np.ndarray, ...]]


def assign_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Assign `(home, member, weight, settled)` rows to tiles, returning `(home, low, high, block, member)`.

    Each block has a total weight of about `capacity`. Every pair in a group is compared in exactly one
    tile, unless both members are `settled`, meaning the caller already knows their result. A very large
    group of near-duplicates is mostly settled, so its cost is linear.
    """
    size_aggs = named(
        loose=f"ceil(sum(if(settled, 0, weight)) / {capacity})",
        firm=f"ceil(sum(if(settled, weight, 0)) / {capacity})",
        members="count(*)",
    )
    group_sizes = stage(members.groupBy("home").agg(*size_aggs))
    members_to_compare = salted_join_by_frequency(
        members, group_sizes, "home", "members", "member"
    ).filter("loose > 0")
    block_pairs = members_to_compare.selectExpr(
        "home",
        "member",
        "if(settled, loose + pmod(xxhash64(member), firm), pmod(xxhash64(member), loose)) AS block",
        "explode(sequence(0, if(settled, loose, loose + firm) - 1)) AS other",
    )
    return block_pairs.select(
        "home",
        *named(low="least(block, other)", high="greatest(block, other)"),
        "block",
        "member",
    )


def compare_tiles(
    tiles: DataFrame, payloads: DataFrame, compare: TileComparator, *output_cols: str
) -> DataFrame:
    """Join `tiles` to their members' `payloads` and apply `compare` to each tile, naming the results `output_cols`."""

    def iter_tile_results(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for tile in iter_group_batches(batches, *TILE_KEYS):
            low = tile["low"][0].as_py()
            high = tile["high"][0].as_py()
            split_index = (
                None
                if low == high
                else int(np.searchsorted(tile["block"].to_numpy(), high))
            )
            if len(tile) > 1 and split_index not in (0, len(tile)):
                yield compare(tile, split_index)

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for columns in iter_tile_results(batches):
            if len(columns[0]):
                buffer.append(columns)
                buffered_rows += len(columns[0])
            if buffered_rows >= OUTPUT_BATCH_ROWS:
                yield pa.record_batch(list(np.hstack(buffer)), names=output_cols)
                buffer, buffered_rows = [], 0
        if buffer:
            yield pa.record_batch(list(np.hstack(buffer)), names=output_cols)

    partitioned = (
        tiles.join(payloads, "member")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "block", "member")
    )
    return partitioned.mapInArrow(
        compare_partition, ", ".join(f"{name} bigint" for name in output_cols)
    )


def label_components(num_rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each row of a tile with the smallest row index in its connected component, given edges `(left, right)`."""
    roots = np.arange(num_rows)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
