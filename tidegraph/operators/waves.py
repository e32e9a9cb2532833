"""Batched supersteps that limit shuffle disk usage for wide messages, such as vectors or sketches.

A superstep's messages are larger than the state by a factor of the average degree, so destination vertices are
processed in batches. Each batch is a job that writes its part of the next state; its shuffle files are then deleted.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tidegraph.operators.edge_index import EdgeIndex, edge_index
from tidegraph.plans.layout import eager_shuffle_cleanup, session_settings
from tidegraph.plans.lineage import LoopState, FrameWithMetrics

# Every batch scans the full state, so batch size scales with it. Batches below the minimum are not worth a job.
WAVE_MESSAGES_PER_VERTEX = 2
MIN_WAVE_MESSAGES = 1_000_000

# Spark would treat the batch predicate as selective and spend a job building a Bloom filter that prunes few rows.
WAVE_SETTINGS = {"spark.sql.optimizer.runtime.bloomFilter.enabled": False}

# Sketch registers have low cardinality, so they compress well only under a codec with entropy coding.
COMPRESSED_STATE = {"spark.sql.parquet.compression.codec": "zstd"}


class VertexBatch(NamedTuple):
    """One of `total` hash buckets of the numbered vertices."""

    number: int
    total: int

    def holds(self, vertex_col: str) -> Column:
        """Return a predicate for whether the vertex in `vertex_col` belongs to this batch."""
        return pmod(xxhash64(vertex_col), lit(self.total)) == self.number


class VertexBatchLoop:
    """Manages loop state for batched supersteps over the edges of `index`. Created by `wave_loop`."""

    def __init__(self, index: EdgeIndex, capacity: int, compressed: bool):
        self.index = index
        self._capacity = capacity
        self._loop = LoopState(bucket_by="id" if compressed else None)

    def advance(
        self, step: Callable[[VertexBatch], DataFrame], messages: float, /, **sums: str
    ) -> FrameWithMetrics:
        """Write the next state, calling `step` for each batch's rows. `messages` only determines the batch count."""
        num_batches = max(1, math.ceil(messages / self._capacity))
        return self._loop.advance_in_parts(
            (step(VertexBatch(i, num_batches)) for i in range(num_batches)), **sums
        )


@contextmanager
def wave_loop(
    edges: DataFrame, vertex_count: int, message_width: int, compressed: bool = False
) -> Iterator[VertexBatchLoop]:
    """Yield a loop over an `edge_index` with partitions sized for one batch, valid within the `with` block.

    If `compressed`, the state is stored as Parquet bucketed by `id` instead of as a checkpoint.
    """
    capacity = max(MIN_WAVE_MESSAGES, WAVE_MESSAGES_PER_VERTEX * vertex_count)
    with (
        eager_shuffle_cleanup(edges.sparkSession),
        session_settings(
            edges.sparkSession, WAVE_SETTINGS | (COMPRESSED_STATE if compressed else {})
        ),
        edge_index(
            edges,
            vertex_count=vertex_count,
            message_width=message_width,
            messages_per_job=capacity,
        ) as index,
    ):
        yield VertexBatchLoop(index, capacity, compressed)
