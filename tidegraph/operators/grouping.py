"""Grouping records by key: deduplication and one-to-many cogrouping."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from tidegraph.operators.combiners import Combiner
from tidegraph.operators.messaging import attach_inboxes


def keep_first(
    df: DataFrame, keys: list[str], order_by: list[str | Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order_by`. Rows are partially aggregated before the shuffle."""
    return _keep_one_per_key(df, keys, order_by, min_by)


def keep_last(
    df: DataFrame, keys: list[str], order_by: list[str | Column]
) -> DataFrame:
    """Deduplicate by key, keeping the last row by `order_by`."""
    return _keep_one_per_key(df, keys, order_by, max_by)


def tagged_union(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Union all rows of two different schemas as `(id, is_left, left, right)`; one struct per row is null."""
    return _tag_side(left, left_key, "left").unionByName(
        _tag_side(right, right_key, "right"), allowMissingColumns=True
    )


def group_asymmetric(
    tagged_df: DataFrame,
    combiner: Combiner,
    order_by: list[str],
    partitions: int | None = None,
) -> DataFrame:
    """For each key of a `tagged_union`, return one left record and the aggregate of all right records.

    The first left record by the `order_by` fields is kept, and the combiner receives each right
    record as a struct. Keys present on only one side are retained, with a null `left` or the combiner's
    default. Returns `(id, left, inbox, inbox_size)`, hash-partitioned by key into `partitions` if given.
    """
    sort_cols = [col("left")[field] for field in order_by]
    left_records = keep_first(
        tagged_df.filter("is_left").select("id", "left"), ["id"], sort_cols
    )
    messages = tagged_df.filter("NOT is_left").select(
        col("id").alias("dst"), col("right").alias("msg")
    )
    grouped = attach_inboxes(
        left_records, combiner.combine(messages), combiner, how="full"
    )
    return grouped.repartition(partitions, "id") if partitions else grouped


def _keep_one_per_key(
    df: DataFrame, keys: list[str], order_by: list[str | Column], agg_func: Callable
) -> DataFrame:
    record = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(keys)
        .agg(agg_func(record, struct(*order_by)).alias("_kept"))
        .select(*keys, "_kept.*")
    )


def _tag_side(df: DataFrame, key: str, side: str) -> DataFrame:
    return df.select(
        col(key).alias("id"),
        lit(side == "left").alias("is_left"),
        struct("*").alias(side),
    )
