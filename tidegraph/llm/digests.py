"""Checksums of id lists that may be too large to fit in one row."""

import hashlib
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_set, lit, shiftright, sort_array

from tidegraph.plans.python_rows import map_tuples

# Ids that differ only in this many low bits are serialized as one chunk.
CHUNK_BITS = 12


def member_digests(df: DataFrame, keys: list[str], member_col: str) -> DataFrame:
    """Return `(*keys, sha256)`, hashing each group's distinct integer `member_col` values, ascending and comma-joined.

    Chunks of a large group are sorted and serialized in parallel across tasks. SHA-256 must be computed
    sequentially, so the serialized chunks are then streamed through a single hash, a few at a time.
    """
    serialized_ids = array_join(
        sort_array(collect_set(member_col)).cast("array<string>"), ","
    ).alias("listing")
    chunks = df.groupBy(*keys, shiftright(member_col, CHUNK_BITS).alias("chunk")).agg(
        serialized_ids
    )
    sorted_chunks = (
        chunks.repartition(*keys).sortWithinPartitions(*keys, "chunk").drop("chunk")
    )
    return map_tuples(
        sorted_chunks, _hash_groups, df.select(*keys, lit("").alias("sha256")).schema
    )


def _hash_groups(chunks: Iterator[tuple]) -> Iterator[tuple]:
    for keys, group_chunks in groupby(chunks, lambda chunk: chunk[:-1]):
        digest = hashlib.sha256(next(group_chunks)[-1].encode())
        for *_, serialized_ids in group_chunks:
            digest.update(f",{serialized_ids}".encode())
        yield *keys, digest.hexdigest()
