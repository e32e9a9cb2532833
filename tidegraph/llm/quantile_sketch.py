"""Relative-error quantile sketches, stored as DataFrame rows of `(*keys, bucket, weight)`.

Values are counted in logarithmic buckets (DDSketch; Masson, Rim and Lee, 2019). Sketches are merged
by summing weights, so the result does not depend on partitioning or merge order, and a stored sketch
can be updated incrementally without rereading the original rows. Values must be non-negative.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, isnotnull, lit, log, when

RELATIVE_ERROR = 0.01
BUCKET_WIDTH = 2 * math.log1p(RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Build one sketch per group. Zeros are counted in the null bucket, and null values are ignored."""
    bucket = F.round(log(value_col) / BUCKET_WIDTH).cast("int").alias("bucket")
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, bucket)
        .agg(count("*").alias("weight"))
    )


def merge(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Merge all sketches that have the same `keys`."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def rescale_sketches(
    sketches: DataFrame, keys: list[str], target_weight: int
) -> DataFrame:
    """Merge sketches by `keys` and resample each at evenly spaced quantiles to a total weight of `target_weight`."""
    window = Window.partitionBy(*keys)
    cumulative = F.sum("weight").over(window.orderBy("bucket"))
    total = F.sum("weight").over(window)
    scaled_weight = F.round(target_weight * cumulative / total) - F.round(
        target_weight * (cumulative - col("weight")) / total
    )
    return (
        merge(sketches, keys)
        .withColumn("weight", scaled_weight.cast("bigint"))
        .filter("weight > 0")
    )


def estimate_quantiles(
    sketches: DataFrame, keys: list[str], **probabilities: float
) -> DataFrame:
    """Return each group's total `weight` and one quantile column per named probability.

    A quantile is the smallest bucket value whose cumulative fraction of the weight is at least that probability.
    """
    window = Window.partitionBy(*keys)
    cdf_df = merge(sketches, keys).withColumns(
        {
            "share": F.sum("weight").over(window.orderBy("bucket"))
            / F.sum("weight").over(window),
            "value": coalesce(exp(col("bucket") * BUCKET_WIDTH), lit(0.0)),
        }
    )
    quantile_cols = (
        F.min(when(col("share") >= p, col("value"))).alias(name)
        for name, p in probabilities.items()
    )
    return cdf_df.groupBy(*keys).agg(F.sum("weight").alias("weight"), *quantile_cols)
