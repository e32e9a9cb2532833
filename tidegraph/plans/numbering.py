"""Consecutive row numbers without a single-partition window."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
)

from tidegraph.plans.lineage import stage_with_metrics

# `monotonically_increasing_id` stores the row's offset within its partition in this many low bits.
ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame, order_by: list[str | Column], output_col: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers in the given order as `output_col`. Return the result and the row count.

    The sort is range-partitioned, so `order_by` must uniquely identify each row; a skewed leading key
    is then split across many tasks. Only one count per partition is collected to the driver.
    """
    sorted_df, metrics = stage_with_metrics(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id()),
        span=f"coalesce(max(`{output_col}`) + 1, 0)",
    )
    if metrics["span"] == metrics["rows"]:
        return sorted_df, metrics["rows"]

    partition_id = shiftright(output_col, ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(max(partition_sizes))),
        initial=0,
    )
    offset = get(expr(f"array({', '.join(map(str, offsets))})"), partition_id)
    return (
        sorted_df.withColumn(
            output_col, offset + col(output_col) % (1 << ROW_OFFSET_BITS)
        ),
        metrics["rows"],
    )
