"""Read and write plain text files as `(line_no, line)` DataFrames."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    monotonically_increasing_id,
    struct,
    substr,
    substring_index,
)

from tidegraph.functions.fields import TAB, join_fields
from tidegraph.operators.checks import exists

LINE_FEED = "\n"


class TextCopy(NamedTuple):
    """The output path, line separator and line count of a table written as text."""

    path: str
    line_sep: str
    lines: int


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None, numbered: bool = False
) -> DataFrame:
    """Read the lines of the text files at `path`. By default LF, CR and CRLF all end a line.

    `line_no` is a struct of file, block offset and a monotonically increasing row id. Like a line number,
    it orders lines by file name and then by position in the file, but needs no second pass to count them.
    With `numbered`, each line starts with its line number and a tab, and that number is used instead.
    """
    raw_lines = spark.read.text(path, lineSep=line_sep)
    if numbered:
        prefix = substring_index("value", TAB, 1)
        return raw_lines.select(
            prefix.cast("bigint"), substr("value", length(prefix) + 2)
        ).toDF("line_no", "line")
    file_path = col("_metadata.file_path")
    line_no = struct(
        # Sort part numbers by digit count first, so that part-100000 follows part-99999.
        substring_index(file_path, "/part-", 1).alias("stem"),
        length(substring_index(substring_index(file_path, "/part-", -1), "-", 1)).alias(
            "digits"
        ),
        file_path.alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    return raw_lines.select(line_no.alias("line_no"), col("value").alias("line"))


def write_lines(lines: DataFrame, path: str, line_sep: str = LINE_FEED) -> None:
    """Write the `line` column to a new text folder in parallel, failing if the folder already exists.

    If the input is sorted, `read_lines` recovers that order.
    """
    lines.select("line").write.text(path, lineSep=line_sep)


def copy_to_text(lines: DataFrame, output_dir: str, numbered: bool = False) -> TextCopy:
    """Write a table's lines under `output_dir` without a shuffle.

    With `numbered`, each line is prefixed with its `line_no` and a tab. The write takes a single pass,
    unless a line contains a line feed and the data must be rewritten with a different separator.
    """
    if numbered:
        lines = lines.select(join_fields("line_no", "line").alias("line"))
    metrics = Observation()
    multiline_count = count_if(col("line").contains(LINE_FEED))
    write_lines(
        lines.observe(
            metrics, count("*").alias("lines"), multiline_count.alias("broken")
        ),
        f"{output_dir}/lines",
    )
    text_copy = TextCopy(f"{output_dir}/lines", LINE_FEED, metrics.get["lines"])
    if metrics.get["broken"]:
        text_copy = text_copy._replace(
            path=f"{output_dir}/records", line_sep=choose_line_separator(lines)
        )
        write_lines(lines, text_copy.path, text_copy.line_sep)
    return text_copy


def choose_line_separator(lines: DataFrame) -> str:
    """Return a separator that lets the lines round-trip: LF, prefixed with a UUID if any line contains an LF."""
    return (
        f"{uuid.uuid4()}{LINE_FEED}"
        if exists(lines, col("line").contains(LINE_FEED))
        else LINE_FEED
    )
