"""Vertex programs: synchronous supersteps of receive, update and send (Malewicz et al., SIGMOD 2010).

A superstep combines the pending messages, joins them to the vertices and applies the program. Every
vertex runs in every superstep, active or not; `active` is only its vote on whether the run should continue.
"""

import logging
import sys
import time
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession

from tidegraph.errors import InvalidVerticesError
from tidegraph.operators.combiners import Combiner
from tidegraph.operators.graph import ID_CHECKSUM, validate_ids
from tidegraph.operators.messaging import VertexCreatingJoin, attach_inboxes
from tidegraph.operators.pages import PageReader, Pages, SpreadPages
from tidegraph.operators.snapshots import (
    Snapshot,
    SuperstepStats,
    latest_snapshot,
    save_snapshot,
)
from tidegraph.plans.layout import pinned_partitions, session_settings
from tidegraph.plans.lineage import STEPS_PER_JOB, LoopState

log = logging.getLogger(__name__)

HaltMode = Literal["fixed", "vote"]

# By default, a `fixed` run ends after superstep 10 and a `vote` run has no limit.
DEFAULT_LAST_SUPERSTEP = {"fixed": 10, "vote": sys.maxsize}


@dataclass(frozen=True)
class VertexProgram:
    """A vertex program defined by two DataFrame transforms, each of which also receives the superstep number.

    The input DataFrames are valid only during that superstep.

    Attributes:
        update: takes the vertices with `inbox` and `inbox_size`, and returns their new state with a
            boolean `active`. It must return every vertex exactly once, with its id unchanged.
        send: takes the new state and returns `(dst, msg)` messages for the next superstep.
        sent: optional SQL expression over the new state for the number of messages a vertex
            sends. It allows counting messages without an extra job.
        reads: optionally, the columns other than `id` that the program reads or writes. All other columns
            bypass the loop and are joined back at the end instead of being rewritten in every superstep.
        aggregates: named SQL aggregates over the new state, computed for `monitor` without an extra pass.
        monitor: callback invoked after every job with the superstep number and the aggregate values. It may raise.
        reader: for a run with `SpreadPages`, how the program aggregates its uncombined messages into `inbox`.
        opaque: whether `update` preserves partitioning in a way that Spark cannot track, as with
            `mapInArrow`. The state is then written as a bucketed table after every superstep to avoid a shuffle.
        sparse: if set, a vertex has no row until its first message. These columns are then the only state passed
            to `update`, and start as null. Any destination id creates a row, so send only to existing vertices.
    """

    update: Callable[[DataFrame, int], DataFrame]
    send: Callable[[DataFrame, int], DataFrame]
    sent: str | None = None
    reads: tuple[str, ...] | None = None
    aggregates: Mapping[str, str] = field(default_factory=dict)
    monitor: Callable[[int, dict[str, Any]], None] | None = None
    reader: PageReader | None = None
    opaque: bool = False
    sparse: tuple[str, ...] = ()


@dataclass(frozen=True)
class RunOptions:
    """Termination, execution and snapshot options for a run.

    Attributes:
        halt: `vote` stops after the first superstep with no messages sent and no active vertices;
            `fixed` always runs through `last_superstep`.
        last_superstep: 10 by default for `fixed`; an optional safety limit for `vote`, after which the
            result is not `halted`. A run that starts past it still executes one superstep.
        partitions: the number of shuffle partitions; defaults to that of the session or edge index.
        count_messages: record counts and timing for every superstep. Each then runs as a separate job.
        steps_per_job: the number of supersteps batched into one job and one checkpoint. Votes and counts are
            collected only in the last of them, so a `vote` run may execute a few more supersteps than needed.
        progress_dir: the snapshot directory. A run resumes from an existing snapshot there, so use
            a separate directory per input and program.
        save_every: the number of supersteps between snapshots. The final state is also saved.
        ids_checked: whether the ids are already known to be unique and non-null, as in a `Graph`.
    """

    halt: HaltMode = "vote"
    last_superstep: int | None = None
    partitions: int | None = None
    count_messages: bool = False
    steps_per_job: int = 1
    progress_dir: str | None = None
    save_every: int = 8
    ids_checked: bool = False

    def __post_init__(self):
        if self.halt not in DEFAULT_LAST_SUPERSTEP:
            raise ValueError(f"halt must be 'fixed' or 'vote', not {self.halt!r}.")
        if min(self.steps_per_job, self.save_every) < 1:
            raise ValueError("steps_per_job and save_every must be at least 1.")

    @property
    def end(self) -> int:
        """The number of the last superstep that may run."""
        return (
            DEFAULT_LAST_SUPERSTEP[self.halt]
            if self.last_superstep is None
            else self.last_superstep
        )


#: For programs guaranteed to converge to a fixed point, where extra supersteps have no effect.
FIXED_POINT_OPTIONS = RunOptions(steps_per_job=STEPS_PER_JOB)


@dataclass(frozen=True)
class RunResult:
    """The result of a vertex program run.

    Attributes:
        vertices: the state after the last superstep.
        pending: undelivered messages from the last superstep, as the combiner's `(id, inbox, inbox_size)` rows.
        next_superstep: the number of the superstep that would run next.
        halted: true if the run ended by vote, false if it reached its last superstep first.
        stats: one entry per superstep executed by this call.
        earlier_stats: stats for the supersteps before the snapshot that this call resumed from.
    """

    vertices: DataFrame
    pending: DataFrame
    next_superstep: int
    halted: bool
    stats: list[SuperstepStats]
    earlier_stats: tuple[SuperstepStats, ...] = ()

    def stats_frame(self, *agg_names: str) -> DataFrame:
        """Return per-superstep stats across restarts, with a bigint column for each aggregate in `agg_names`."""
        schema = "superstep int, messages_sent bigint, active_vertices bigint, seconds double"
        schema += "".join(f", {name} bigint" for name in agg_names)
        rows = [
            (*step[:4], *map(step.aggregates.get, agg_names))
            for step in (*self.earlier_stats, *self.stats)
        ]
        return self.vertices.sparkSession.createDataFrame(rows, schema)


def run_vertex_program(
    vertices: DataFrame,
    messages: DataFrame,
    program: VertexProgram,
    combiner: Combiner,
    options: RunOptions = RunOptions(),
    first_superstep: int = 0,
) -> RunResult:
    """Run `program` starting at `first_superstep`, in which the initial `messages` are delivered.

    Messages to unknown ids are counted as sent and then dropped. Vertex columns that the program
    does not modify are returned unchanged.

    Raises:
        InvalidVerticesError: if an id is null or duplicated, or if the program changes the ids.
    """
    snapshot = options.progress_dir and latest_snapshot(
        vertices.sparkSession, options.progress_dir
    )
    if snapshot:
        return _run_supersteps(snapshot, program, combiner, options)

    # A snapshot must contain every vertex column, so column pruning is disabled when snapshots are enabled.
    can_prune = (
        program.reads is not None
        and not program.sparse
        and options.progress_dir is None
    )
    passthrough_cols = (
        [name for name in vertices.columns if name not in ("id", *program.reads)]
        if can_prune
        else []
    )
    start = Snapshot(
        vertices.drop(*passthrough_cols), combiner.combine(messages), first_superstep
    )
    result = _run_supersteps(
        start,
        program,
        combiner,
        replace(options, last_superstep=max(options.end, first_superstep)),
    )
    if passthrough_cols:
        return replace(
            result,
            vertices=vertices.select("id", *passthrough_cols).join(
                result.vertices, "id"
            ),
        )
    return result


def resume_vertex_program(
    spark: SparkSession, program: VertexProgram, combiner: Combiner, options: RunOptions
) -> RunResult:
    """Resume from the latest committed snapshot in `options.progress_dir`, without the original run's inputs."""
    snapshot = options.progress_dir and latest_snapshot(spark, options.progress_dir)
    if not snapshot:
        raise FileNotFoundError(f"No complete snapshot in {options.progress_dir}.")
    return _run_supersteps(snapshot, program, combiner, options)


def _run_supersteps(
    state: Snapshot, program: VertexProgram, combiner: Combiner, options: RunOptions
) -> RunResult:
    _validate_message_delivery(program, combiner)
    earlier_stats = state.log
    stats = []
    deferred_stats = []
    steps_per_job = (
        1 if options.count_messages or program.opaque else options.steps_per_job
    )
    spark = state.vertices.sparkSession
    page_settings = combiner.settings if isinstance(combiner, Pages) else {}
    with _partition_settings(spark, program, options), session_settings(
        spark, page_settings
    ):
        runner = _SuperstepRunner(state, program, combiner, options)
        while not _is_finished(state, options):
            step_count = len(stats) + len(deferred_stats) + 1
            snapshot_due = options.progress_dir and step_count % options.save_every == 0
            if (
                snapshot_due
                or step_count % steps_per_job == 0
                or state.superstep == options.end
            ):
                state, step_stats = runner.run(state)
                stats, deferred_stats = (
                    stats + _log_superstep_stats([*deferred_stats, step_stats]),
                    [],
                )
            else:
                state, step_stats = runner.defer(state)
                deferred_stats.append(step_stats)
            if snapshot_due or (options.progress_dir and _is_finished(state, options)):
                snapshot = save_snapshot(
                    state._replace(log=(*earlier_stats, *stats)), options.progress_dir
                )
                # Vertices read back from a snapshot lose their partitioning, so an unfinished run keeps the originals.
                state = (
                    snapshot
                    if _is_finished(state, options)
                    else snapshot._replace(vertices=state.vertices)
                )
    if options.halt == "vote" and not state.halted:
        log.warning(
            "The run reached its cap at superstep %s without halting.", options.end
        )
    return RunResult(
        state.vertices,
        state.inboxes,
        state.superstep,
        state.halted,
        stats,
        earlier_stats,
    )


def _validate_message_delivery(program: VertexProgram, combiner: Combiner) -> None:
    """Fail fast on a program/combiner mismatch, which would otherwise surface only when an inbox exceeds one page."""
    if bool(program.reader) != isinstance(combiner, SpreadPages) or (
        program.reader and program.sparse
    ):
        raise ValueError(
            "SpreadPages and a program with a reader need each other, and it cannot be sparse."
        )
    if isinstance(combiner, Pages) and not (program.reader or program.opaque):
        raise ValueError(
            "Pages are for a streamed Python program; use SpreadPages and a reader."
        )


def _partition_settings(
    spark: SparkSession, program: VertexProgram, options: RunOptions
) -> AbstractContextManager[None]:
    conf_key = "spark.sql.shuffle.partitions"
    if program.opaque:
        return pinned_partitions(
            spark, options.partitions or int(spark.conf.get(conf_key))
        )
    return session_settings(
        spark, {conf_key: options.partitions} if options.partitions else {}
    )


def _log_superstep_stats(steps: list[SuperstepStats]) -> list[SuperstepStats]:
    """Log the supersteps of one job and return their stats with the job's duration split evenly among them."""
    seconds = sum(step.seconds for step in steps)
    last = steps[-1]
    prefix = f"Supersteps {steps[0].superstep} to" if len(steps) > 1 else "Superstep"
    suffix = (
        "" if last.messages_sent is None else f", {last.messages_sent} messages sent"
    )
    log.info(
        "%s %s: %.2f s, %s vertices active%s.",
        prefix,
        last.superstep,
        seconds,
        last.active_vertices,
        suffix,
    )
    return [step._replace(seconds=seconds / len(steps)) for step in steps]


def _is_finished(state: Snapshot, options: RunOptions) -> bool:
    return state.halted or state.superstep > options.end


class _SuperstepRunner:
    """Runs the supersteps of one program, retaining only the latest checkpoint."""

    def __init__(
        self,
        start: Snapshot,
        program: VertexProgram,
        combiner: Combiner,
        options: RunOptions,
    ):
        self._program = program
        self._combiner = combiner
        self._options = options
        self._identity = None if options.ids_checked else validate_ids(start.vertices)
        self._deliver = (
            program.reader.deliver
            if program.reader
            else partial(attach_inboxes, combiner=combiner)
        )
        if program.sparse:
            self._deliver = VertexCreatingJoin(
                program.sparse, start.inboxes.schema["inbox"].dataType, combiner
            ).deliver
        self._vertices = LoopState(bucket_by="id" if program.opaque else None)
        self._inboxes = LoopState()
        self._aggregates = {
            **program.aggregates,
            "_checksum": ID_CHECKSUM,
            "_active": "count_if(active)",
        }
        if program.sent:
            self._aggregates["_sent"] = f"coalesce(sum({program.sent}), 0)"

    def defer(self, state: Snapshot) -> tuple[Snapshot, SuperstepStats]:
        """Plan a superstep lazily; it executes as part of the next `run` call."""
        start_time = time.monotonic()
        superstep = state.superstep
        vertices = self._vertices.defer(self._update(state))
        stats = SuperstepStats(superstep, None, None, time.monotonic() - start_time)
        return Snapshot(vertices, self._send(vertices, superstep), superstep + 1), stats

    def run(self, state: Snapshot) -> tuple[Snapshot, SuperstepStats]:
        """Execute a superstep, checkpoint its result and evaluate the halt condition."""
        start_time = time.monotonic()
        superstep = state.superstep
        vertices, metrics = self._vertices.advance(
            self._update(state), **self._aggregates
        )
        id_fingerprint = metrics["rows"], metrics["_checksum"]
        self._identity = self._identity or id_fingerprint
        if id_fingerprint != self._identity and not self._program.sparse:
            raise InvalidVerticesError(
                f"The program added, dropped or renamed vertices by superstep {superstep}."
            )
        aggregates = {name: metrics[name] for name in self._program.aggregates}
        if self._program.monitor:
            self._program.monitor(superstep, aggregates)

        # Messages are computed lazily in the next superstep's job, unless their count is needed now.
        inboxes = self._send(vertices, superstep)
        sent_count = metrics.get("_sent")
        voted_to_halt = self._options.halt == "vote" and metrics["_active"] == 0
        if sent_count is None and (voted_to_halt or self._options.count_messages):
            inboxes, inbox_metrics = self._inboxes.advance(
                inboxes, sent="coalesce(sum(inbox_size), 0)"
            )
            sent_count = inbox_metrics["sent"]

        stats = SuperstepStats(
            superstep,
            sent_count,
            metrics["_active"],
            time.monotonic() - start_time,
            aggregates,
        )
        return (
            Snapshot(
                vertices,
                inboxes,
                superstep + 1,
                halted=voted_to_halt and sent_count == 0,
            ),
            stats,
        )

    def _update(self, state: Snapshot) -> DataFrame:
        vertices_with_inbox = self._deliver(state.vertices, state.inboxes)
        return self._program.update(vertices_with_inbox, state.superstep).drop(
            "inbox", "inbox_size"
        )

    def _send(self, vertices: DataFrame, superstep: int) -> DataFrame:
        return self._combiner.combine(self._program.send(vertices, superstep))
