"""Shared support for the file-to-file jobs: settings, quarantine handling and restart state."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64

from tidegraph.errors import RejectedLinesError
from tidegraph.functions.expressions import named
from tidegraph.plans.layout import session_settings
from tidegraph.plans.lineage import FrameWithMetrics
from tidegraph.sources.files import glob_exists, path_exists
from tidegraph.sources.results import write_results
from tidegraph.sources.text import read_lines
from tidegraph.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobSettings:
    """Input paths, output paths and execution options for a job.

    Attributes:
        input_path: a text file, directory or glob.
        output_path: the text output directory. It must not exist, unless an earlier run of the same job created it.
        partitions: the partition count for all shuffles. Defaults to the session setting while reading, and
            is derived from the graph size during supersteps.
        strict: fail on unparseable lines and unwritable ids instead of only quarantining them.
        work_dir: stores the quarantine, reports, parsed input and superstep checkpoints. Defaults to
            `<output_path>.work`. An interrupted job resumes from here when rerun on the same input.
        line_sep: the input line separator. Defaults to any of LF, CR and CRLF.
        numbered: each input line is prefixed with its line number and a tab, so file order does not matter.
        log_supersteps: record timings and counts per superstep instead of per batch of supersteps.
    """

    input_path: str
    output_path: str
    partitions: int | None = None
    strict: bool = False
    work_dir: str | None = None
    line_sep: str | None = None
    numbered: bool = False
    log_supersteps: bool = False

    def work_path(self, name: str) -> str:
        """Return the path of `name` in the work directory."""
        return f"{self.work_dir or self.output_path.rstrip('/') + '.work'}/{name}"


@dataclass(frozen=True)
class JobRun:
    """Idempotent steps that let a job resume after an interruption at any point. Created by `job_run`.

    `key` is a hash of the job parameters and input files, so state saved for other data is never reused.
    """

    spark: SparkSession
    settings: JobSettings
    key: str

    @property
    def published(self) -> bool:
        """Whether this job's output has been fully written."""
        return path_exists(self.spark, f"{self.settings.output_path}/_JOB_{self.key}")

    def lines(self) -> DataFrame:
        """Read the input as `(line_no, line)`."""
        return read_lines(
            self.spark,
            self.settings.input_path,
            self.settings.line_sep,
            self.settings.numbered,
        )

    def parsed_once(self, parsed: DataFrame, **aggregates: str) -> FrameWithMetrics:
        """Checkpoint the parsed input in the work directory and compute its metrics. A restart reuses the checkpoint."""
        table = VersionedTable(
            self.spark, self.settings.work_path(f"parsed/{self.key}")
        )
        metric_exprs = named(rows="count(*)", **aggregates)
        observation = Observation()
        if table.latest_version() >= 0:
            return table.read(), table.read().agg(*metric_exprs).first().asDict()
        table.replace(parsed.observe(observation, *metric_exprs))
        return table.read(), observation.get

    def publish(self, df: DataFrame) -> None:
        """Write formatted rows to the output directory, unless an earlier run of this job already did.

        Rows whose ids cannot be written as text go to `unwritable` in the work directory; in strict mode they fail the job.
        """
        if not self.published:
            quarantine_path = (
                None if self.settings.strict else self.settings.work_path("unwritable")
            )
            write_results(
                df, self.settings.output_path, quarantine_path, f"_JOB_{self.key}"
            )


@contextmanager
def job_run(
    spark: SparkSession, settings: JobSettings, *parameters: object
) -> Iterator[JobRun]:
    """Validate the paths up front, then yield a `JobRun` with the partition count applied inside the `with` block."""
    if not glob_exists(spark, settings.input_path):
        raise FileNotFoundError(f"There is no input at {settings.input_path}.")
    input_files = spark.read.format("binaryFile").load(settings.input_path)
    params_repr = lit(repr((*parameters, settings.line_sep, settings.numbered)))
    files_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
    run = JobRun(
        spark,
        settings,
        key=input_files.agg(F.hex(xxhash64(files_hash, params_repr))).first()[0],
    )
    if path_exists(spark, settings.output_path) and not run.published:
        raise FileExistsError(
            f"The output folder {settings.output_path} exists already."
        )
    with session_settings(
        spark,
        (
            {"spark.sql.shuffle.partitions": settings.partitions}
            if settings.partitions
            else {}
        ),
    ):
        yield run


def fingerprint(*columns: str) -> str:
    """Return a SQL aggregate that hashes a graph, so that a job never resumes from another graph's checkpoints."""
    return f"coalesce(sum(CAST(xxhash64({', '.join(columns)}) AS decimal(20, 0))), 0)"


def quarantine_rejected_lines(
    rejected: DataFrame, count: int, settings: JobSettings
) -> None:
    """Write the `count` rejected lines to the work directory. In strict mode, raise if there are any."""
    path = settings.work_path("rejected")
    VersionedTable(rejected.sparkSession, path).replace(rejected)
    if count and settings.strict:
        example = rejected.orderBy("line_no").first()["line"]
        raise RejectedLinesError(
            f"{count} input lines cannot be read. The first is {example!r}; all are in {path}."
        )
    if count:
        log.warning("Set aside %s unreadable lines in %s.", count, path)
