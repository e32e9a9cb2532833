"""Lineage truncation that tolerates executor loss.

Every method materializes data in the shared directory set by `spark.checkpoint.dir`:

* `checkpoint` preserves a DataFrame's partitioning. It suits loop state that is read once or twice.
* `stage` writes Parquet. The result is compressed, supports column pruning and has accurate size statistics,
  so Spark chooses join strategies from its actual size instead of an estimate.
* A `LoopState` with `bucket_by` writes bucketed Parquet. Use it for state that has passed through Python:
  the rows are still partitioned correctly, but Spark has lost that metadata and would shuffle them again.

`LoopState` and `scratch_scope` delete materializations that are no longer needed. They only ever delete
paths written by this module.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from tidegraph.functions.expressions import named
from tidegraph.plans.layout import session_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Checkpointing every iteration to shared storage costs about a third more than checkpointing every fourth.
STEPS_PER_JOB = 4

# A checkpoint inherits its plan's size estimate, and a loop that self-joins its state squares the estimate
# in every iteration, until big-integer arithmetic stalls planning. A Parquet round trip resets it.
MAX_ESTIMATE_BITS = 4096

FrameWithMetrics = tuple[DataFrame, dict[str, Any]]


class _Materialization(NamedTuple):
    frame: DataFrame
    path: str


_scoped_materializations: ContextVar[list[_Materialization]] = ContextVar("scoped_cuts")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, initializing it if needed.

    The setting is optional only in local mode, where it defaults to a subdirectory of the warehouse directory.
    """
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if root is None and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(
        root or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    )
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly write `frame` to a reliable checkpoint and return the checkpointed DataFrame."""
    return _write_checkpoint(frame).frame


def stage(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `frame` to Parquet, optionally partitioned by `partition_by`, and read it back."""
    return _write_table(frame, partition_by).frame


def checkpoint_with_metrics(frame: DataFrame, **aggregates: str) -> FrameWithMetrics:
    """Checkpoint `frame`, collecting the row count (`rows`) and the named SQL aggregates in the same pass."""
    materialized, metrics = _measuring(_write_checkpoint, frame, aggregates)
    return materialized.frame, metrics


def stage_with_metrics(frame: DataFrame, **aggregates: str) -> FrameWithMetrics:
    """Stage `frame` as Parquet, collecting the row count (`rows`) and the named SQL aggregates in the same pass."""
    materialized, metrics = _measuring(_write_table, frame, aggregates)
    return materialized.frame, metrics


class LoopState:
    """Manages the state of an iterative job. Writing a state deletes earlier ones, so storage stays bounded.

    With `bucket_by`, Spark treats each written state as hash-partitioned by that column, matching session shuffles.
    """

    def __init__(self, bucket_by: str | None = None):
        self._write = (
            partial(_write_bucketed_table, key=bucket_by)
            if bucket_by
            else _write_checkpoint
        )
        self._written: list[_Materialization] = []
        self._cached: list[DataFrame] = []

    def defer(self, frame: DataFrame, cache: bool = True) -> DataFrame:
        """Truncate the plan without running a job; the state is computed as part of the next `advance`.

        Until then, lost blocks are recomputed from the last written state. `cache` is needed only
        if the state is read more than once.
        """
        get_checkpoint_dir(frame.sparkSession)
        if not cache:
            return frame.checkpoint(eager=False)
        # The optimizer drops an alias such as `id AS id`, and Spark 4.1 then fails to cache a
        # checkpoint that is sorted by it. Aliases to new names are never dropped.
        columns = frame.columns
        self._cached.append(
            frame.toDF(*(f"_cached_{name}" for name in columns))
            .checkpoint(eager=False)
            .persist()
        )
        return self._cached[-1].toDF(*columns)

    def advance(
        self, frame: DataFrame, /, *, staged: bool = False, **aggregates: str
    ) -> FrameWithMetrics:
        """Like `checkpoint_with_metrics`, or `stage_with_metrics` if `staged`. Earlier states become unreadable."""
        try:
            materialized, metrics = _measuring(
                _write_table if staged else self._write, frame, aggregates
            )
        finally:
            while self._cached:
                self._cached.pop().unpersist()
        return self._continue_from([materialized]), metrics

    def advance_in_parts(
        self, parts: Iterable[DataFrame], /, **sums: str
    ) -> FrameWithMetrics:
        """Advance to the union of `parts`, writing each in a separate job and totaling `sums` across them."""
        outputs, metrics = zip(
            *(_measuring(self._write, part, sums) for part in parts), strict=True
        )
        return self._continue_from(list(outputs)), {
            name: sum(m[name] or 0 for m in metrics) for name in metrics[0]
        }

    def _continue_from(self, outputs: list[_Materialization]) -> DataFrame:
        self._replace_written(outputs)
        if any(
            _size_estimate_bit_length(output.frame) > MAX_ESTIMATE_BITS
            for output in outputs
        ):
            self._replace_written([_write_table(output.frame) for output in outputs])
        return reduce(DataFrame.union, (output.frame for output in self._written))

    def _replace_written(self, outputs: list[_Materialization]) -> None:
        for previous in self._written:
            _delete_materialization(previous)
        self._written = outputs


def repeat(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, times: int
) -> DataFrame:
    """Apply `step` for `times` iterations, checkpointing periodically and at the end. It should read its input once."""
    loop = LoopState()
    for remaining in reversed(range(times)):
        state = (
            loop.defer(step(state), cache=False)
            if remaining % STEPS_PER_JOB
            else loop.advance(step(state))[0]
        )
    return state


def repeat_while(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, condition: str
) -> DataFrame:
    """Apply `step` until no row matches the SQL `condition`. A few extra steps may run and must be no-ops."""
    loop = LoopState()
    while True:
        for _ in range(STEPS_PER_JOB - 1):
            state = loop.defer(step(state))
        state, metrics = loop.advance(step(state), unfinished=f"count_if({condition})")
        if not metrics["unfinished"]:
            return state


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete every materialization created in a `with` block on exit.

    Write or collect results inside the block, or pass them to the yielded function, which
    stages a DataFrame so that it outlives the block.
    """
    outer_context = copy_context()
    materializations = []
    token = _scoped_materializations.set(materializations)
    try:
        yield lambda frame: outer_context.run(stage, frame)
    finally:
        _scoped_materializations.reset(token)
        for materialized in materializations:
            _delete_materialization(materialized)


def _write_checkpoint(frame: DataFrame) -> _Materialization:
    get_checkpoint_dir(frame.sparkSession)
    written = frame.checkpoint()
    # Spark chooses the checkpoint path and exposes it only through the JVM API.
    return _register_in_scope(
        _Materialization(
            written, written._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    )


def _write_table(frame: DataFrame, partition_by: str | None = None) -> _Materialization:
    spark = frame.sparkSession
    path = new_checkpoint_path(spark, "stage")
    # Without this, Spark does not split a skewed join key when the next operator could reuse the partitioning.
    with session_settings(spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": True}):
        frame.write.parquet(path, partitionBy=partition_by)
    return _register_in_scope(
        _Materialization(spark.read.schema(frame.schema).parquet(path), path)
    )


def _write_bucketed_table(frame: DataFrame, key: str) -> _Materialization:
    spark = frame.sparkSession
    table_name = f"loop_state_{uuid.uuid4().hex}"
    path = new_checkpoint_path(spark, "buckets")
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Bucketing uses the same hash as shuffles, so pre-partitioned data is written as one file per task, unshuffled.
    with session_settings(
        spark, {"spark.sql.sources.bucketing.maxBuckets": num_buckets}
    ):
        frame.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, "parquet", path=path
        )
    try:
        return _register_in_scope(_Materialization(spark.table(table_name), path))
    finally:
        # Bucketing requires a catalog table. Dropping it is safe: the DataFrame retains the bucket spec,
        # and an external table's files are not deleted.
        spark.sql(f"DROP TABLE {table_name}")


def _size_estimate_bit_length(frame: DataFrame) -> int:
    return frame._jdf.logicalPlan().stats().sizeInBytes().bit_length()


def _register_in_scope(materialized: _Materialization) -> _Materialization:
    _scoped_materializations.get([]).append(materialized)
    return materialized


def _delete_materialization(materialized: _Materialization) -> None:
    spark = materialized.frame.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(materialized.path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _measuring(
    write: Callable[[DataFrame], _Materialization],
    frame: DataFrame,
    aggregates: dict[str, str],
) -> tuple[_Materialization, dict[str, Any]]:
    # The observation runs in the job's final stage, where Spark accepts one attempt per partition,
    # so retried tasks are never double-counted.
    observation = Observation()
    return (
        write(frame.observe(observation, *named(rows="count(*)", **aggregates))),
        observation.get,
    )
