"""Joins and per-group operations that keep partitions balanced under data skew."""

import math
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tidegraph.plans.lineage import stage, stage_with_metrics

RANGE_PIECE = 10_000
PAIR_BLOCK = 256
PROBES_PER_BLOCK = 16

# Hot keys are split into salt buckets of a quarter of a partition, with a minimum target size of MIN_LANE_ROWS rows.
LANES_PER_PARTITION = 4
MIN_LANE_ROWS = 100

# Maximum number of rows per key to process in a single task.
MAX_GATHERED_ROWS = 20_000


def top_per_group(
    df: DataFrame,
    keys: list[str],
    order_by: list[str | Column],
    count: int,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top `count` rows per group, ranked from 1 in `place`. With `keep_ties`, ties share a dense rank.

    Spark also applies a constant limit on a ranking function before the shuffle, so each input
    partition contributes at most `count` ranks per group.
    """
    rank = (dense_rank() if keep_ties else row_number()).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return df.withColumn("place", rank).filter(col("place") <= count)


def with_group_total(
    df: DataFrame, key: str, value: Column, output_col: str, spread_by: str = "id"
) -> DataFrame:
    """Add the group's sum of `value` to each row as `output_col`. Null keys form their own group.

    Groups are salted with a hash of `spread_by`. Only a group's subtotals are shuffled to a single
    task; the total is joined back to the rows on the salted key.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Wrap the key in a struct to make the join null-safe.
    salted = df.selectExpr(
        "*",
        f"struct(`{key}` AS key, pmod(xxhash64(`{spread_by}`), {num_salts}) AS salt) AS _slice",
    )
    totals = (
        salted.groupBy("_slice")
        .agg(F.sum(value).alias("_subtotal"))
        .selectExpr(
            "_slice", f"sum(_subtotal) OVER (PARTITION BY _slice.key) AS `{output_col}`"
        )
    )
    return salted.join(totals, "_slice").drop("_slice")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    spread_by: Column | str,
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a lookup `table` with one or a few rows per key.

    Rows are salted with a hash of `spread_by`. Each distinct (key, salt) pair is looked up once, and the
    matches are joined back on the salted key. `rows` is read twice, so it should be materialized.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(table, keys)
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def salted_join_by_frequency(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    count: str,
    spread_by: str,
    how: Literal["inner", "left", "left_anti"] = "inner",
) -> DataFrame:
    """Join `rows` to a materialized `table` with one row per key, whose `count` column is the key's frequency.

    Hot keys are salted with a hash of `spread_by`, and their `table` row is replicated to every salt bucket.
    Unlike `salted_join`, this reads and shuffles `rows` only once. Inaccurate counts affect balance, not correctness.
    Keys missing from `table` are not salted, so filter out hot keys after the join rather than before.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows, max_key_rows = (
        value or 0 for value in table.agg(F.sum(count), F.max(count)).first()
    )
    rows_per_bucket = max(
        MIN_LANE_ROWS, math.ceil(total_rows / (num_partitions * LANES_PER_PARTITION))
    )
    if max_key_rows <= rows_per_bucket:
        return rows.join(table, key, how)
    num_salts = greatest(ceil(col(count) / rows_per_bucket), lit(1))
    # Safe to broadcast: each hot key exceeds one bucket, so there are at most LANES_PER_PARTITION per partition.
    hot_keys = broadcast(
        table.filter(col(count) > rows_per_bucket).select(
            key, num_salts.alias("_lanes")
        )
    )
    salt = pmod(xxhash64(spread_by), coalesce("_lanes", lit(1)))
    salted = rows.join(hot_keys, key, "left").withColumn("_lane", salt).drop("_lanes")
    replicated = table.withColumn("_lane", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_lane"], how).drop("_lane")


def find_hot_keys(table: DataFrame, key: str, count: str) -> DataFrame | None:
    """Return the keys whose row `count` is too high for one task, or None. Used with `aggregate_skewed_by_key`."""
    hot_keys, metrics = stage_with_metrics(
        table.filter(col(count) > MAX_GATHERED_ROWS).select(key)
    )
    return hot_keys if metrics["rows"] else None


def aggregate_skewed_by_key(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    hot_keys: DataFrame | None,
    table: DataFrame | None = None,
) -> DataFrame:
    """Run a multi-step `aggregate` in one shuffle. Each step must group by `key`, optionally with more columns.

    The few `hot_keys` skip the repartition by key and are shuffled at each step, which spreads them across tasks.
    An inaccurate list affects balance, not correctness. If given, `table` (one row per key) is joined first.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    non_skewed = (
        rows if hot_keys is None else rows.join(broadcast(hot_keys), key, "left_anti")
    )
    repartitioned = non_skewed.repartition(num_partitions, key)
    aggregated = aggregate(
        repartitioned if table is None else repartitioned.join(table, key)
    )
    if hot_keys is None:
        return aggregated
    hot_key_lookup = hot_keys if table is None else table.join(broadcast(hot_keys), key)
    return aggregated.unionByName(aggregate(rows.join(broadcast(hot_key_lookup), key)))


def join_in_tiles(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two materialized tables on a `key` that may be skewed on both sides.

    Each side of a key is hashed into blocks, and every pair of blocks (a tile) gets its own join key, so a
    hot key is spread across tasks. The partition count is fixed because the input is far smaller than the output.
    Keys that need more than one block are detected by sampling, which affects partitioning but not the result.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_keys = [key, "_row", "_column"]

    def estimate_block_counts(df: DataFrame, count_col: str) -> DataFrame:
        sampled = (
            df.select(key).sample(PROBES_PER_BLOCK / PAIR_BLOCK, seed=0).groupBy(key)
        )
        return sampled.agg(
            ceil(F.count("*") / PROBES_PER_BLOCK).alias(count_col)
        ).filter(col(count_col) > 1)

    block_counts = stage(
        estimate_block_counts(left, "_rows").join(
            estimate_block_counts(right, "_columns"), key, "full"
        )
    )

    def assign_tiles(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        block = pmod(xxhash64(*df.columns), col(f"{block_col}s")).alias(block_col)
        other_blocks = expr(
            f"explode(sequence(0, {other_block_col}s - 1)) AS {other_block_col}"
        )
        with_counts = df.join(block_counts, key, "left").fillna(
            1, ["_rows", "_columns"]
        )
        return with_counts.select(*df.columns, block, other_blocks).repartition(
            num_partitions, *tile_keys
        )

    return (
        assign_tiles(left, "_row", "_column")
        .join(assign_tiles(right, "_column", "_row"), tile_keys)
        .drop("_row", "_column")
    )


def expand_ranges(df: DataFrame, first: str, last: str, output_col: str) -> DataFrame:
    """Emit one row per integer from `first` to `last`, inclusive. Long ranges are chunked and repartitioned first."""
    chunks = df.withColumn(
        "_start", expr(f"explode(sequence({first}, {last}, {RANGE_PIECE}L))")
    )
    numbers = expr(
        f"explode(sequence(_start, least({last}, _start + {RANGE_PIECE - 1})))"
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(output_col, numbers)
        .drop("_start", first, last)
    )
