"""Sort shingle sets in a global order of ascending document frequency across the corpus.

One row per shingle would shuffle about ten times the corpus size. Instead, each shard of texts sends its
counts as packed arrays, one per hash bucket, and receives the frequencies of shingles that occur in more
than one text. Counts are keyed by *cell*, a hash truncated to 32 bits within its bucket. Cell collisions
only overestimate frequencies, which is safe because any consistent global order is valid.

The numbers of shards and buckets both grow with the corpus, so counts are routed in hops of bounded fan-out,
as in a butterfly network. Each hop resolves more bits of the bucket ID, and each intermediate *relay* sums the
counts it receives and passes the responses back. One hop handles up to 8 GB of text, two 8 TB and three 8 PB.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tidegraph.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    pack_binary,
    run_offsets,
    splitmix64,
    sort_segments,
    unpack,
    iter_group_batches,
)
from tidegraph.llm.corpus import distinct_texts, null_to_empty, get_shuffle_partitions
from tidegraph.llm.words import shingle_sets
from tidegraph.plans.lineage import scratch_scope, stage, stage_with_metrics

# Target bytes of input text per shard and per hash bucket.
SHARD_BYTES = 3 << 20
BUCKET_BYTES = 8 << 20

# An item is a positive bigint: the bit length of the shingle's document frequency, followed by this many hash bits.
ITEM_HASH_BITS = 57

# Maximum fan-out: a shard or relay sends at most 2^10 rows.
HOP_BITS = 10

BLOCK_COLUMNS = ["receiver", "sender", "buckets", "cells", "counts"]
BLOCK_SCHEMA = (
    "receiver bigint, sender bigint, buckets binary, cells binary, counts binary"
)


class Hop(NamedTuple):
    """A routing step after which the low `open_bits` bits of the bucket ID are still unresolved.

    A receiver ID consists of the resolved bits of its cells' bucket IDs, followed by the low
    `open_bits` bits of the sender's address.
    """

    open_bits: int

    @staticmethod
    def following(open_bits: int) -> "Hop":
        """Return the next hop, given the number of bits that are still unresolved.

        The bits are split evenly across the remaining hops. A hop that resolved only one or two bits
        would send megabyte-sized blocks, and each relay would have too few senders to balance the load.
        """
        num_hops = math.ceil(open_bits / HOP_BITS)
        return Hop(open_bits - math.ceil(open_bits / num_hops))

    def packed(
        self, cells: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Pack each block's cells as bucket IDs (omitted if implied by the receiver ID) and low 32 bits.

        The sorted bucket IDs compress very well when stored separately from the random low bits.
        """
        bucket_offsets = offsets if self.open_bits else np.zeros_like(offsets)
        buckets = (cells[: bucket_offsets[-1]] >> 32).astype(np.uint32)
        return pack_binary(buckets, bucket_offsets), pack_binary(
            cells.astype(np.uint32), offsets
        )

    def send(
        self, sender: int, address: int, cells: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Partition sorted, distinct cells and their counts into one block per receiver."""
        prefixes = (cells >> 32 + self.open_bits).astype(np.int64)
        block_offsets = run_offsets(prefixes)
        receivers = prefixes[block_offsets[:-1]] << self.open_bits | address % (
            1 << self.open_bits
        )
        counts = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)
        packed = *self.packed(cells, block_offsets), pack_binary(counts, block_offsets)
        return pa.record_batch(
            [receivers, np.full(len(receivers), sender), *packed], BLOCK_COLUMNS
        )

    def cells(self, blocks: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Unpack `blocks` into full cell values and block offsets."""
        cells, offsets = unpack(blocks["cells"], np.uint32)
        if self.open_bits:
            buckets = unpack(blocks["buckets"], np.uint32)[0]
        else:
            buckets = np.repeat(blocks["receiver"].to_numpy(), np.diff(offsets))
        return buckets.astype(np.uint64) << 32 | cells, offsets

    def reply(
        self,
        blocks: pa.Table | pa.RecordBatch,
        shared: np.ndarray,
        log_counts: np.ndarray,
    ) -> pa.RecordBatch:
        """Filter `blocks` to their `shared` cells, replacing counts with `log_counts`, the bit lengths of the totals."""
        cells, offsets = self.cells(blocks)
        offsets = lengths_to_offsets(shared)[offsets]
        endpoints = (blocks[name].to_numpy() for name in BLOCK_COLUMNS[:2])
        columns = [
            *endpoints,
            *self.packed(cells[shared], offsets),
            pack_binary(log_counts, offsets),
        ]
        return pa.record_batch(columns, BLOCK_COLUMNS).filter(np.diff(offsets) > 0)

    def look_up(
        self, responses: pa.Table, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the `cells` that `responses` report as shared, and the bit lengths of their totals."""
        shared_cells = self.cells(responses)[0]
        log_counts = unpack(responses["counts"])[0]
        order = np.argsort(shared_cells, kind="stable")
        shared, indices = find_sorted(shared_cells[order], cells)
        return shared, log_counts[order][indices]


def build_ordered_shingle_sets(
    docs: DataFrame, text: str, width: int, threshold: Fraction
) -> DataFrame:
    """Return a materialized `(member, fingerprint, size, items)` table with one row per distinct text.

    `size` is the number of distinct shingles. `items` lists, in global order, those that also occur in
    another text, and is empty if there are too few for any similarity to reach `threshold`.
    """
    with scratch_scope() as persist:
        texts_with_ids = distinct_texts(docs, null_to_empty(text)).withColumn(
            "member", monotonically_increasing_id()
        )
        texts, metrics = stage_with_metrics(
            texts_with_ids, bytes="coalesce(sum(n_bytes + 8), 1)"
        )
        rows_per_shard = math.ceil(metrics["rows"] * SHARD_BYTES / metrics["bytes"])
        texts = texts.selectExpr(
            f"member DIV {max(1, rows_per_shard)} AS shard",
            "member",
            "fingerprint",
            "text",
        )
        bucket_bits = max(
            metrics["bytes"] // BUCKET_BYTES, 2 * get_shuffle_partitions(docs)
        ).bit_length()
        hop = Hop.following(bucket_bits)
        shift = 32 - bucket_bits

        def count_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                count_cells(shard, width, shift, hop)
                for shard in iter_group_batches(batches, "shard")
            )

        def sort_shingles(shard: pa.Table, responses: pa.Table) -> pa.Table:
            return _order_shard(
                shard, partial(hop.look_up, responses), width, shift, threshold
            )

        shared_counts = _aggregate_cell_counts(
            texts.select("shard", "text").mapInArrow(count_shingles, BLOCK_SCHEMA), hop
        )
        cogrouped = texts.groupBy("shard").cogroup(shared_counts.groupBy("sender"))
        return persist(
            cogrouped.applyInArrow(
                sort_shingles,
                "member bigint, fingerprint binary, size bigint, items array<bigint>",
            )
        )


def count_cells(
    shard: pa.RecordBatch, width: int, shift: int, hop: Hop
) -> pa.RecordBatch:
    """Count each cell's document frequency within a shard and return the counts as outgoing blocks."""
    cells = np.sort(shingle_sets(shard["text"], width)[0] >> shift)
    shard_id = shard["shard"][:1].to_numpy()
    runs = run_offsets(cells)
    return hop.send(
        shard_id.item(), splitmix64(shard_id).item(), cells[runs[:-1]], np.diff(runs)
    )


def _aggregate_cell_counts(blocks: DataFrame, hop: Hop) -> DataFrame:
    """Materialize `blocks` filtered to cells with a total count of at least two, with the bit lengths of the totals."""
    next_hop = Hop.following(hop.open_bits) if hop.open_bits else None

    def sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _sum_received_counts(received, hop, next_hop)
            for received in iter_group_batches(batches, "receiver")
        )

    def relay_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.table(
            hop.reply(received, *next_hop.look_up(responses, hop.cells(received)[0]))
        )

    with scratch_scope() as persist:
        blocks = blocks if next_hop is None else stage(blocks)
        aggregated = (
            blocks.repartition("receiver")
            .sortWithinPartitions("receiver")
            .mapInArrow(sum_counts, BLOCK_SCHEMA)
        )
        if next_hop is None:
            return persist(aggregated)
        cogrouped = blocks.groupBy("receiver").cogroup(
            _aggregate_cell_counts(aggregated, next_hop).groupBy("sender")
        )
        return persist(cogrouped.applyInArrow(relay_responses, BLOCK_SCHEMA))


def _sum_received_counts(
    received: pa.RecordBatch, hop: Hop, next_hop: Hop | None
) -> pa.RecordBatch:
    """Sum one receiver's counts by cell. A relay forwards them to `next_hop`; a final bucket replies to its senders."""
    cells = hop.cells(received)[0]
    counts = unpack(received["counts"], np.uint32)[0]
    order = np.argsort(cells)
    runs = run_offsets(cells[order])
    sums = np.diff(lengths_to_offsets(counts[order])[runs])
    if next_hop is not None:
        relay_id = received["receiver"][0].as_py()
        return next_hop.send(relay_id, relay_id, cells[order[runs[:-1]]], sums)
    totals = np.empty(len(cells), np.int64)
    totals[order] = np.repeat(sums, np.diff(runs))
    return hop.reply(
        received, totals > 1, np.frexp(totals[totals > 1])[1].astype(np.uint8)
    )


def _order_shard(
    shard: pa.Table, look_up: Callable, width: int, shift: int, threshold: Fraction
) -> pa.Table:
    shingles, sizes = shingle_sets(shard["text"].combine_chunks(), width)
    shared, log_counts = look_up(shingles >> shift)
    items = (
        log_counts.astype(np.uint64) << ITEM_HASH_BITS
        | shingles[shared] >> 64 - ITEM_HASH_BITS
    )

    num_shared = np.diff(lengths_to_offsets(shared)[lengths_to_offsets(sizes)])
    can_match = num_shared * threshold.denominator >= sizes * threshold.numerator
    items = items[np.repeat(can_match, num_shared)].view(np.int64)
    offsets = lengths_to_offsets(num_shared * can_match)
    sort_segments(items, offsets)
    item_lists = pa.ListArray.from_arrays(offsets, items)
    return pa.table(
        {
            "member": shard["member"],
            "fingerprint": shard["fingerprint"],
            "size": sizes,
            "items": item_lists,
        }
    )
