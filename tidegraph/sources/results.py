"""Read and write ranks and distances as text: one `id<TAB>value` line per vertex, in no particular order."""

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    left,
    length,
    lit,
    nullif,
    substring_index,
)

from tidegraph.errors import UnwritableIdsError
from tidegraph.functions.fields import TAB, join_fields
from tidegraph.sources.files import create_marker, path_exists, rename_folder
from tidegraph.sources.text import LINE_FEED, read_lines, write_lines
from tidegraph.sources.versioned import publish

log = logging.getLogger(__name__)

# The distance written for a vertex that is unreachable from every seed.
UNREACHABLE = "inf"


class ExportResult(NamedTuple):
    """The written and quarantined row counts of an export, plus the quarantined rows (`aside`)."""

    written: int
    quarantined: int
    aside: DataFrame

    def account(self, written_rows: DataFrame) -> DataFrame:
        """Union the rows read back from the export with the quarantined rows, adding a `quarantined` flag."""
        quarantined_rows = self.aside.select(*written_rows.columns, lit(True))
        return written_rows.withColumn("quarantined", lit(False)).union(
            quarantined_rows
        )


def format_ranks(ranks: DataFrame) -> DataFrame:
    """Add a `line` column to `(id, rank)` rows. The rank round-trips to exactly the same double."""
    return ranks.withColumn("line", join_fields("id", "rank"))


def format_distances(distances: DataFrame) -> DataFrame:
    """Add a `line` column to `(id, dist)` rows."""
    return distances.withColumn(
        "line",
        join_fields("id", coalesce(col("dist").cast("string"), lit(UNREACHABLE))),
    )


def unwritable() -> Column:
    """Return a predicate for ids that would not round-trip: null, containing a line feed or starting with a BOM."""
    id_str = col("id").cast("string")
    return (
        id_str.isNull()
        | id_str.contains(LINE_FEED)
        | id_str.startswith("\N{ZERO WIDTH NO-BREAK SPACE}")
    )


def write_results(
    rows: DataFrame, path: str, quarantine: str | None = None, marker: str | None = None
) -> ExportResult:
    """Write formatted rows to a staging folder and rename it to `path` once all are written or quarantined.

    An interrupted write leaves a `<path>.partial-*` folder behind and is safe to retry.

    Args:
        quarantine: the path of a `VersionedTable` for the `unwritable` rows. It is created only if there are
            any. An existing table is refreshed, so it never shows stale rows from an earlier export.
        marker: the name of an empty marker file to create in the output folder.

    Raises:
        UnwritableIdsError: if there are unwritable rows and no `quarantine`. Nothing is written in that case.
        FileExistsError: if `path` exists.
    """
    spark = rows.sparkSession
    metrics = Observation()
    staging_path = f"{path.rstrip('/')}.partial-{uuid.uuid4().hex}"
    if path_exists(spark, path):
        raise FileExistsError(f"The output folder {path} exists already.")
    if quarantine is None:
        _validate_no_unwritable_ids(rows, path)
    observed_rows = rows.observe(
        metrics,
        count_if(~unwritable()).alias("written"),
        count_if(unwritable()).alias("aside"),
    )
    write_lines(observed_rows.filter(~unwritable()), staging_path)

    quarantined_rows = rows.limit(0)
    if metrics.get["aside"] or (quarantine and path_exists(spark, quarantine)):
        quarantined_rows = publish(rows.filter(unwritable()), quarantine)
    if metrics.get["aside"]:
        log.warning(
            "Set aside %s rows in %s because a line cannot hold their ids.",
            metrics.get["aside"],
            quarantine,
        )
    if marker:
        create_marker(spark, f"{staging_path}/{marker}")
    rename_folder(spark, staging_path, path)
    return ExportResult(metrics.get["written"], metrics.get["aside"], quarantined_rows)


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read `(id, rank)` rows from a folder of `id<TAB>rank` lines."""
    return read_lines(spark, path, LINE_FEED).select(
        _extract_id(), _extract_value().cast("double").alias("rank")
    )


def read_distances(spark: SparkSession, path: str) -> DataFrame:
    """Read `(id, dist)` rows from a folder of `id<TAB>dist` lines."""
    dist = nullif(_extract_value(), lit(UNREACHABLE)).cast("bigint")
    return read_lines(spark, path, LINE_FEED).select(_extract_id(), dist.alias("dist"))


def _validate_no_unwritable_ids(rows: DataFrame, path: str) -> None:
    unwritable_count, example_id = (
        rows.filter(unwritable()).agg(count("*"), F.min("id")).first()
    )
    if unwritable_count:
        raise UnwritableIdsError(
            f"{unwritable_count} ids cannot be written as lines of {path}, such as {example_id!r}, and there is no quarantine."
        )


def _extract_value() -> Column:
    return substring_index("line", TAB, -1)


def _extract_id() -> Column:
    return left("line", length("line") - length(_extract_value()) - 1).alias("id")
