"""Exact deduplication in which only the rows that may have a copy are shuffled.

Texts are equal if their SHA-256 digests are, taken after A to Z are put in lower case. They are hashed once,
whole however long they are, and the hashes are then read twice:

1. The first pass sends eight bytes of each hash through a sharded Bloom filter of the hashes seen so far.
   Those that it may have seen go into a second and much smaller filter, of the possibly repeated hashes.
2. The second pass asks that filter where the rows lie. A row that it denies is unique and passes straight
   through. The others are grouped by their whole digest, which also clears the false alarms.

The second filter takes two bytes per repeated text and is broadcast only in sections of about
`section_bytes`, one after the other. A large group of copies is counted where its rows lie, so that just
one subtotal per block of rows meets in a task.

Of equal texts the row with the largest id stays; a null id counts as the smallest. Of rows that repeat both
id and text, exactly one stays. A null text equals an empty one, and an empty table gives an empty table.
Other columns play no part, whatever their names.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    sha2,
    shiftright,
    struct,
    translate,
    unhex,
)

from tidegraph.functions.expressions import named
from tidegraph.llm.arrays import pack_binary, run_offsets, sorted_distinct, unpack
from tidegraph.llm.bloom import BITS_PER_KEY, KEY_BITS, BloomFilter, may_hold
from tidegraph.llm.corpus import (
    corpus_job,
    null_to_empty,
    get_shuffle_partitions,
    pack_row,
)
from tidegraph.plans.lineage import stage, stage_with_metrics

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# One shard of the filters answers for this many rows at most, and a task sends as many hashes at a time.
SHARD_ROWS = 1 << 22

# Enough for 64 million different repeated texts.
SECTION_BYTES = 128 << 20

# Copies are counted per block of 2^20 consecutive rows first.
BLOCK_BITS = 20


def find_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    bits_per_key: float = BITS_PER_KEY,
    section_bytes: int = SECTION_BYTES,
) -> DataFrame:
    """For every row its `key`, the `keep_id` that stays of its group, `group_size`, `kept` and `text_sha256`.

    `bits_per_key` and `section_bytes` decide how many rows are shuffled in how many jobs, never the result.
    """
    result = [
        col("id").alias(key),
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    ]
    hashed = docs.select(col(key).alias("id"), text_digest(text).alias("digest"))
    with corpus_job(docs.sparkSession) as keep:
        parts = _deduplicate_by_section(hashed, bits_per_key, section_bytes)
        return reduce(DataFrame.union, [keep(part) for part in parts]).select(result)


def drop_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    bits_per_key: float = BITS_PER_KEY,
    section_bytes: int = SECTION_BYTES,
) -> DataFrame:
    """The rows of `docs` that stay, unchanged."""
    hashed = docs.select(
        col(key).alias("id"), text_digest(text).alias("digest"), pack_row(docs.columns)
    )
    with corpus_job(docs.sparkSession) as keep:
        parts = _deduplicate_by_section(hashed, bits_per_key, section_bytes)
        return reduce(
            DataFrame.union, [keep(part.filter("kept").select("row")) for part in parts]
        ).select("row.*")


def text_digest(text: Column | str) -> Column:
    """The 32 bytes by which texts are compared."""
    return unhex(
        sha2(translate(null_to_empty(text), UPPER_CASE, UPPER_CASE.lower()), 256)
    )


def build_duplicate_filters(
    hashes: DataFrame, count: int, shards: int, bits_per_key: float = BITS_PER_KEY
) -> DataFrame:
    """`(shard, words)`: Bloom filters that hold every `hash` which occurs twice among `count` rows."""
    packed = hashes.select("hash").mapInArrow(
        partial(_pack_hashes, shards=shards), "shard bigint, hashes binary"
    )
    sift = partial(
        _build_shard_filters,
        capacity=math.ceil(count / shards),
        bits_per_key=bits_per_key,
    )
    by_shard = packed.repartition("shard").sortWithinPartitions("shard")
    return by_shard.mapInArrow(sift, "shard bigint, words array<bigint>")


def flag_duplicate_candidates(
    rows: DataFrame, filters: DataFrame, shards: int
) -> DataFrame:
    """Add `suspect`, which is false only if the row's `hash` is unique. The `filters` are broadcast."""
    located = rows.withColumn("shard", col("hash") % shards).join(
        broadcast(filters), "shard", "left"
    )
    return located.select(*rows.columns, may_hold("words", "hash").alias("suspect"))


def _deduplicate_by_section(
    hashed: DataFrame, bits_per_key: float, section_bytes: int
) -> Iterator[DataFrame]:
    """All `(id, digest, ...)` rows with `keep_id`, `group_size` and `kept`, in one frame per section of the filter."""
    rows, totals = stage_with_metrics(
        hashed.withColumn("place", monotonically_increasing_id())
    )
    rows = rows.withColumn(
        "hash",
        expr(f"bigint(conv(substring(hex(digest), 1, {KEY_BITS // 4}), 16, 10))"),
    )
    shards = max(get_shuffle_partitions(rows), math.ceil(totals["rows"] / SHARD_ROWS))
    filters, measured = stage_with_metrics(
        build_duplicate_filters(rows, totals["rows"], shards, bits_per_key),
        largest="coalesce(8 * max(size(words)), 1)",
    )
    sections = math.ceil(shards / max(1, section_bytes // measured["largest"]))
    rows = rows.withColumn("section", col("hash") % shards % sections)
    if sections > 1:
        # Written apart, still without a shuffle, so that no row is read once per section.
        rows = stage(rows, partition_by="section")
    for section in range(sections):
        own_rows = rows.filter(f"section = {section}")
        own_filters = filters.filter(f"shard % {sections} = {section}")
        yield _assign_duplicate_groups(
            flag_duplicate_candidates(own_rows, own_filters, shards).drop(
                "hash", "section"
            )
        ).drop("place")


def _assign_duplicate_groups(rows: DataFrame) -> DataFrame:
    alone = {
        "keep_id": col("id"),
        "group_size": lit(1).cast("bigint"),
        "kept": lit(True),
    }
    suspects = rows.filter("suspect").withColumn(
        "block", shiftright("place", BLOCK_BITS)
    )
    subtotals = suspects.groupBy("digest", "block").agg(
        *named(last="max(struct(id, place))", copies="count(*)")
    )
    group = Window.partitionBy("digest")
    totals = subtotals.select(
        "digest",
        "block",
        F.max("last").over(group).alias("last"),
        F.sum("copies").over(group).alias("group_size"),
    )
    # With one struct as the key, the layout of the totals is never reused, which would gather all copies.
    slot = struct("digest", "block").alias("slot")
    grouped = suspects.select("*", slot).join(
        totals.select(slot, "last", "group_size").hint("shuffle_hash"), "slot"
    )
    grouped = grouped.withColumns(
        {"keep_id": col("last.id"), "kept": col("last.place") == col("place")}
    )
    unique = rows.filter("NOT suspect").drop("suspect").withColumns(alone)
    return unique.union(grouped.select(unique.columns))


def _pack_hashes(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """A task's hashes, packed into one row per shard. None is sent more than twice."""
    for hashes in _coalesce_arrays(batch["hash"].to_numpy() for batch in batches):
        hashes.sort()
        hashes = np.concatenate((hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]]))
        hashes = hashes[np.argsort(hashes % shards, kind="stable")]
        offsets = run_offsets(hashes % shards)
        yield pa.record_batch(
            [hashes[offsets[:-1]] % shards, pack_binary(hashes, offsets)],
            ["shard", "hashes"],
        )


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    held, size = [], 0
    for array in arrays:
        held.append(array)
        size += len(array)
        if size >= SHARD_ROWS:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def _build_shard_filters(
    batches: Iterable[pa.RecordBatch], capacity: int, bits_per_key: float
) -> Iterator[pa.RecordBatch]:
    """Stream each shard's hashes through its filter of seen ones, and make a filter of those that it knew."""
    for shard, portions in groupby(_iter_shard_hashes(batches), itemgetter(0)):
        seen = BloomFilter(capacity, bits_per_key)
        again = []
        for _, hashes in portions:
            distinct, copies = np.unique(hashes, return_counts=True)
            again.append(distinct[(copies > 1) | seen.may_hold(distinct)])
            seen.add(distinct)
        suspects = sorted_distinct(np.concatenate(again))
        repeated = BloomFilter(len(suspects), bits_per_key)
        repeated.add(suspects)
        yield pa.record_batch([[shard], pa.array([repeated.words])], ["shard", "words"])


def _iter_shard_hashes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, end in pairwise(run_offsets(batch["shard"].to_numpy()).tolist()):
            yield batch["shard"][start].as_py(), unpack(
                batch["hashes"][start:end], np.int64
            )[0]
