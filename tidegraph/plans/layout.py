"""Partition sizing and session settings scoped to a loop."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Below the lower bound, task startup overhead dominates; above the upper bound, tasks spill to disk.
MIN_PARTITION_ROWS = 25_000
MAX_PARTITION_ROWS = 2_000_000


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count for narrow rows: one per core given enough data, and more for large inputs."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / MIN_PARTITION_ROWS)
    )
    return max(2, usable_cores, math.ceil(row_count / MAX_PARTITION_ROWS))


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce before a global sketch aggregation, so that the final task merges one partial sketch per core.

    With dynamic allocation, few cores may be available yet, so the target is at least the shuffle partition count.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(max(spark.sparkContext.defaultParallelism, shuffle_partitions))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Apply SQL settings inside a `with` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def pinned_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Use a fixed partition count for every shuffle in a `with` block, so that DataFrames stay co-partitioned.

    Adaptive query execution is disabled because checkpointing an adaptive plan loses its output
    partitioning. Automatic broadcast joins and constraint propagation are disabled because the estimates
    they rely on become less accurate with every superstep.
    """
    return session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.constraintPropagation.enabled": False,
        },
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete the shuffle files of each job in a `with` block as soon as the job ends.

    Otherwise they remain until driver garbage collection. Every step in the block must be materialized, not deferred.
    """
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )
