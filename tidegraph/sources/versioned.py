"""Versioned Parquet tables with atomic writes.

Each write creates a plain Parquet folder under the table path, named with an increasing version number.
Readers only use folders that Spark has marked as committed, so an interrupted write leaves the previous
version intact. Nothing is overwritten or deleted; `superseded_folders` lists what a retention job can remove.

Full snapshots of a keyed table are partitioned into buckets by a hash of the first key column, so a
lookup reads only the matching buckets and the deltas written since the snapshot.
"""

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    inline,
    lit,
    pmod,
    xxhash64,
)

from tidegraph.plans.lineage import scratch_scope, stage_with_metrics
from tidegraph.sources.files import list_committed_folders, write_with_success_marker

# After this many deltas, the next upsert compacts the table into a full snapshot to keep reads fast.
# Large tables cost more to compact, so the threshold rises to the square root of the bucket count.
MAX_DELTAS = 8

# Target rows per bucket. Buckets only grow beyond this once their count reaches MAX_BUCKETS.
BUCKET_ROWS = 1_000_000
MAX_BUCKETS = 1 << 16


class _Version(NamedTuple):
    number: int
    whole: bool
    path: str
    buckets: int = 1


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as snapshots and deltas. The `keys` columns identify the group of rows an upsert replaces.

    Writes accept an optional `version`. Writing an existing version is a no-op, which makes replaying
    a micro-batch idempotent.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...] = ()
    newest_visible: int | None = None

    def as_of(self, version: int) -> "VersionedTable":
        """Return a time-travel view for reading the table as of `version`."""
        return replace(self, newest_visible=version)

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((version.number for version in self._versions()), default=-1)

    def read(self) -> DataFrame:
        """Read the latest snapshot, merged with the most recent subsequent delta for each key."""
        snapshot, *deltas = self._live_versions()
        return self._with_changes(self.spark.read.parquet(snapshot.path), deltas)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching `keys_df`, which must contain the first key column and may contain the others.

        The scan is pruned to the matching buckets and, within their sorted files, to the range of the first key.
        """
        df, _, range_filter = self._open_buckets(keys_df)
        join_keys = [key for key in self.keys if key in keys_df.columns]
        return (
            df.filter(range_filter)
            .join(keys_df, join_keys, "left_semi")
            .select(df.columns)
        )

    def around(self, keys_df: DataFrame) -> tuple[DataFrame, Callable[[str], Column]]:
        """Return all rows in the buckets `lookup` would scan, and a function to filter a column to those buckets."""
        df, in_buckets, _ = self._open_buckets(keys_df)
        return df.filter(in_buckets(self.keys[0])), in_buckets

    def create(self, schema: str) -> None:
        """Create an empty table with the given DDL schema as version 0, if the table does not exist."""
        empty_df = self.spark.range(0).select(
            inline(array().cast(f"array<struct<{schema}>>"))
        )
        self.replace(empty_df, version=0)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table contents with `rows`."""
        version = self._unwritten(version)
        if version is not None:
            self._write_whole(rows, version)

    def upsert(
        self, rows: DataFrame, delete_where: str = "false", version: int | None = None
    ) -> None:
        """Replace the existing rows for each key in `rows`, treating rows that match `delete_where` as deletes.

        Only changed keys are written, so the cost scales with the size of the change.
        """
        version = self._unwritten(version)
        if version is None:
            return
        delta_df = rows.withColumn("_deleted", expr(f"({delete_where}) IS TRUE"))
        upserts_df = delta_df.filter("NOT _deleted").drop("_deleted")
        if self.latest_version() < 0:
            self._write_whole(upserts_df, version)
        elif self._rewrite_due():
            existing_df = self.read()
            unchanged_df = existing_df.join(rows, list(self.keys), "left_anti").select(
                existing_df.columns
            )
            self._write_whole(unchanged_df.unionByName(upserts_df), version)
        else:
            write_with_success_marker(
                delta_df.sortWithinPartitions(*self.keys),
                self._new_folder(version, "delta"),
            )

    def superseded_folders(self) -> list[str]:
        """List the folders used by neither the latest version nor the previous one, which a replay needs."""
        versions = self._versions()
        min_retained_version = max(
            (version.number for version in versions[:-1] if version.whole), default=-1
        )
        return [
            version.path
            for version in versions
            if version.number < min_retained_version
        ]

    def _open_buckets(
        self, keys_df: DataFrame
    ) -> tuple[DataFrame, Callable[[str], Column], Column]:
        snapshot, *deltas = self._live_versions()
        snapshot_df, key = self.spark.read.parquet(snapshot.path), self.keys[0]

        def bucket_expr(column: str) -> Column:
            return _bucket(
                col(column).cast(snapshot_df.schema[key].dataType), snapshot.buckets
            )

        min_key, max_key, bucket_ids = keys_df.agg(
            F.min(key), F.max(key), collect_set(bucket_expr(key))
        ).first()
        if snapshot.buckets > 1:
            snapshot_df = snapshot_df.filter(
                f"_bucket IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
            )
        df = self._with_changes(snapshot_df, deltas)
        return (
            df,
            lambda column: bucket_expr(column).isin(bucket_ids),
            col(key).between(min_key, max_key),
        )

    def _unwritten(self, version: int | None) -> int | None:
        latest = self.latest_version()
        if version is None:
            return latest + 1
        return version if version > latest else None

    def _with_changes(
        self, snapshot_df: DataFrame, deltas: list[_Version]
    ) -> DataFrame:
        snapshot_df = snapshot_df.drop("_bucket")
        keys = list(self.keys)
        if not deltas:
            return snapshot_df
        reader = self.spark.read.schema(
            snapshot_df.withColumn("_deleted", lit(False)).schema
        )
        delta_dfs = [
            reader.parquet(delta.path).withColumn("_version", lit(delta.number))
            for delta in deltas
        ]
        changes = latest = reduce(DataFrame.union, delta_dfs)
        if len(deltas) > 1:
            latest = changes.join(
                changes.groupBy(keys).agg(F.max("_version").alias("_version")),
                [*keys, "_version"],
            )
        unchanged = snapshot_df.join(changes, keys, "left_anti")
        return unchanged.select(snapshot_df.columns).union(
            latest.filter("NOT _deleted").select(snapshot_df.columns)
        )

    def _rewrite_due(self) -> bool:
        snapshot, *deltas = self._live_versions()
        return len(deltas) >= max(MAX_DELTAS, math.isqrt(snapshot.buckets))

    def _new_folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:010d}-{kind}-{uuid.uuid4().hex}"

    def _write_whole(self, rows: DataFrame, version: int) -> None:
        folder = self._new_folder(version, "whole")
        if not self.keys:
            write_with_success_marker(rows, folder)
            return
        with scratch_scope():
            rows, metrics = stage_with_metrics(rows)
            num_buckets = min(MAX_BUCKETS, math.ceil(metrics["rows"] / BUCKET_ROWS))
            if num_buckets <= 1:
                write_with_success_marker(rows.sortWithinPartitions(*self.keys), folder)
                return
            # Range partition on all key columns so a bucket with a skewed first key is split across tasks.
            df = rows.withColumn("_bucket", _bucket(col(self.keys[0]), num_buckets))
            sort_cols = ["_bucket", *self.keys]
            sorted_df = df.repartitionByRange(
                num_buckets, *sort_cols
            ).sortWithinPartitions(*sort_cols)
            write_with_success_marker(
                sorted_df, f"{folder}-{num_buckets}", partition_by="_bucket"
            )

    def _versions(self) -> list[_Version]:
        versions = []
        for path in list_committed_folders(
            self.spark, self.path, "[0-9]*-{whole,delta}-*"
        ):
            number, kind, _, *bucket_suffix = path.rpartition("/")[2].split("-")
            if self.newest_visible is None or int(number) <= self.newest_visible:
                versions.append(
                    _Version(
                        int(number), kind == "whole", path, *map(int, bucket_suffix)
                    )
                )
        return versions

    def _live_versions(self) -> list[_Version]:
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"No complete version of a table at {self.path}.")
        return versions[
            max(index for index, version in enumerate(versions) if version.whole) :
        ]


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new snapshot of the table at `path` and read it back."""
    table = VersionedTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


def _bucket(key: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets))
