"""Job that computes each vertex's shortest distance from the seeds in a graph text file."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidegraph.algorithms.shortest_paths import logged_shortest_paths, shortest_paths
from tidegraph.jobs.common import (
    JobSettings,
    fingerprint,
    job_run,
    quarantine_rejected_lines,
)
from tidegraph.operators.vertex_program import FIXED_POINT_OPTIONS
from tidegraph.plans.lineage import stage_with_metrics
from tidegraph.sources.graph_text import parse_graph_text, build_seeded_graph
from tidegraph.sources.results import format_distances

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DistanceReport:
    """The `(id, dist, line)` output rows, input counts and, if requested, the superstep log."""

    distances: DataFrame
    vertices: int
    seeds: int
    rejected: int
    supersteps: DataFrame | None


def find_distances(spark: SparkSession, settings: JobSettings) -> DistanceReport:
    """Write `id<TAB>distance` for every vertex in a graph text file, with `inf` for unreachable vertices."""
    with job_run(spark, settings, "distances") as job:
        quarantine_columns = {
            name: expr(f"if(kind = 'rejected', {name}, NULL)")
            for name in ("line_no", "line")
        }
        parsed, input_metrics = job.parsed_once(
            parse_graph_text(job.lines()).withColumns(quarantine_columns),
            rejected="count_if(kind = 'rejected')",
            seeds="count_if(kind = 'seed')",
            fingerprint=fingerprint("kind", "id", "dst", "amount"),
        )
        quarantine_rejected_lines(
            parsed.filter("kind = 'rejected'").select("line_no", "line"),
            input_metrics["rejected"],
            settings,
        )

        vertices, edges, seeds = build_seeded_graph(parsed)
        vertices, vertex_metrics = stage_with_metrics(vertices)
        log.info(
            "Read %s vertices and %s seed messages.",
            vertex_metrics["rows"],
            input_metrics["seeds"],
        )

        progress_dir = settings.work_path(
            f"supersteps/graph_{input_metrics['fingerprint']}_{settings.log_supersteps:d}"
        )
        options = replace(
            FIXED_POINT_OPTIONS,
            partitions=settings.partitions,
            progress_dir=progress_dir,
        )
        if settings.log_supersteps:
            distances, supersteps = logged_shortest_paths(
                vertices, edges, seeds, options
            )
        else:
            distances, supersteps = (
                shortest_paths(vertices, edges, seeds, options=options),
                None,
            )
        output_df = format_distances(distances)
        job.publish(output_df)
    return DistanceReport(
        output_df,
        vertex_metrics["rows"],
        input_metrics["seeds"],
        input_metrics["rejected"],
        supersteps,
    )
