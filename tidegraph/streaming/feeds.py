"""Helpers for reading file streams and replaying a table as a file stream."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidegraph.sources.text import choose_line_separator


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str | int
) -> DataFrame:
    """Stream files as they arrive in `path`. For the `text` format, `schema` names the single string column."""
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(path)
    )


def replay_as_stream(
    df: DataFrame, path: str, batches: int, file_format: str = "parquet"
) -> DataFrame:
    """Write `df` to files in a new folder and stream them back in approximately `batches` micro-batches.

    Use this to backfill a streaming job from a feed that was stored as a table.
    """
    spark = df.sparkSession
    options = {"lineSep": choose_line_separator(df)} if file_format == "text" else {}
    rows_per_file = max(1, math.ceil(df.count() / batches))
    df.write.format(file_format).options(
        maxRecordsPerFile=rows_per_file, **options
    ).save(path)
    num_files = len(
        spark.read.format(file_format).schema(df.schema).load(path).inputFiles()
    )
    files_per_batch = max(1, round(num_files / batches))
    return read_file_stream(
        spark,
        path,
        df.schema,
        file_format,
        maxFilesPerTrigger=files_per_batch,
        **options
    )
