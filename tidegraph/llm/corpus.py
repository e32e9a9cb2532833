"""Shared utilities for corpus operators: text functions, exact deduplication and scratch tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
)

from tidegraph.llm.arrays import bounded_slices
from tidegraph.plans.layout import session_settings
from tidegraph.plans.lineage import scratch_scope

# Arrays derived from text are many times larger than the text, so tasks process this many bytes at a time.
SLICE_BYTES = 2 << 20

CORPUS_SETTINGS = {
    # Every step is materialized to a table, so its shuffle files can be cleaned up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.columnarReaderBatchSize": 512,
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 * SLICE_BYTES,
}


@contextmanager
def corpus_job(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` with settings tuned for wide rows. Yields the function that retains a result."""
    with session_settings(spark, CORPUS_SETTINGS), scratch_scope() as keep_result:
        yield keep_result


def cache_per_worker(spark: SparkSession, factory: Callable, *args: object) -> Callable:
    """Return a function for tasks to call that computes `factory(*args)` once per Python worker and caches it.

    `args` must be plain data. They are broadcast, and the cached result lives as long as the broadcast does.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> object:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def fingerprint(text: Column | str) -> Column:
    """Return a 128-bit hash of the text, for use as a join key that avoids shuffling the text itself."""
    return unhex(substring(sha2(text, 256), 1, 32))


def distinct_texts(df: DataFrame, text: Column, *keys: str) -> DataFrame:
    """Deduplicate to `(text, *keys, copies, fingerprint, n_bytes)`, combining duplicates before the shuffle."""
    counts_df = df.groupBy(text.alias("text"), *keys).agg(count("*").alias("copies"))
    return counts_df.withColumns(
        {"fingerprint": fingerprint("text"), "n_bytes": octet_length("text")}
    )


def pack_row(columns: list[str]) -> Column:
    """Pack the columns into a `row` struct to avoid name collisions with temporary columns. `row.*` unpacks them."""
    return struct(*(col(f"`{name.replace('`', '``')}`") for name in columns)).alias(
        "row"
    )


def map_texts(
    text: Column | str, batch_fn: Callable[[pa.Array], pa.Array], dtype: str
) -> Column:
    """Apply `batch_fn`, which returns one value per text, to slices of about `SLICE_BYTES`. Null counts as empty."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = bounded_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        return pa.concat_arrays([batch_fn(texts[text_slice]) for text_slice in slices])

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF in every filter on its result.
    return arrow_udf(apply_in_slices, dtype).asNondeterministic()(null_to_empty(text))
