"""SparkSession builder with the recommended settings for this library. Any other session also works."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Let Spark delete the checkpoints of earlier supersteps once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative algorithms rerun the same plans, so keep all their generated classes in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With artifact isolation, executors send a request for every class name that the compiler tries to resolve.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every sort and aggregation in a task first zeroes a memory page, which is up to 64 MB on a large heap.
    "spark.buffer.pageSize": "2m",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Under `spark-submit`, omit `master` so that the launcher sets it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
