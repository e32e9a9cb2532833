"""Snapshots of a vertex program's state between supersteps, so that another application can resume the run."""

import json
import uuid
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidegraph.sources.files import list_committed_folders, write_with_success_marker


class SuperstepStats(NamedTuple):
    """Metrics for one superstep. `messages_sent` is counted before combining; `aggregates` are program-defined.

    Supersteps in the same job split its duration evenly, and only the last one has counts.
    Snapshots preserve numeric aggregates and serialize the others as text.
    """

    superstep: int
    messages_sent: int | None
    active_vertices: int | None
    seconds: float
    aggregates: Mapping[str, Any] = {}


class Snapshot(NamedTuple):
    """The state needed to resume a run: vertices, pending messages, the next superstep and the stats log."""

    vertices: DataFrame
    inboxes: DataFrame
    superstep: int
    halted: bool = False
    log: tuple[SuperstepStats, ...] = ()


def save_snapshot(snapshot: Snapshot, progress_dir: str) -> Snapshot:
    """Write a snapshot to a new subdirectory of `progress_dir` and return a copy backed by the written files."""
    spark = snapshot.vertices.sparkSession
    path = f"{progress_dir}/superstep-{snapshot.superstep:010d}-{uuid.uuid4().hex}"
    snapshot.vertices.write.parquet(f"{path}/vertices")
    snapshot.inboxes.write.parquet(f"{path}/messages")
    # Write `progress` last as the commit marker: a snapshot without a complete `progress` table is ignored.
    meta = {
        "superstep": snapshot.superstep,
        "halted": snapshot.halted,
        "log": json.dumps(snapshot.log, default=str),
    }
    progress = spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in meta.items())
    )
    write_with_success_marker(progress, f"{path}/progress")
    return snapshot._replace(
        vertices=spark.read.schema(snapshot.vertices.schema).parquet(
            f"{path}/vertices"
        ),
        inboxes=spark.read.schema(snapshot.inboxes.schema).parquet(f"{path}/messages"),
    )


def latest_snapshot(spark: SparkSession, progress_dir: str) -> Snapshot | None:
    """Load the committed snapshot with the highest superstep in `progress_dir`, or return None if there is none."""
    committed_paths = list_committed_folders(
        spark, progress_dir, "superstep-*/progress"
    )
    if not committed_paths:
        return None
    path = committed_paths[-1].removesuffix("/progress")
    vertices, inboxes, progress = (
        spark.read.parquet(f"{path}/{table}")
        for table in ("vertices", "messages", "progress")
    )
    meta = progress.first().asDict()
    log = tuple(SuperstepStats(*entry) for entry in json.loads(meta.get("log", "[]")))
    return Snapshot(vertices, inboxes, meta["superstep"], meta["halted"], log)
