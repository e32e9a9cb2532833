"""Job that runs PageRank on an article dump and writes the top-ranked articles."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidegraph.algorithms.pagerank import (
    FIXED_ITERATION_OPTIONS,
    filter_by_min_rank,
    run_pagerank,
)
from tidegraph.functions.links import parse_links
from tidegraph.jobs.common import (
    JobRun,
    JobSettings,
    fingerprint,
    job_run,
    quarantine_rejected_lines,
)
from tidegraph.operators.grouping import keep_first
from tidegraph.plans.lineage import FrameWithMetrics, stage_with_metrics
from tidegraph.sources.articles import (
    decode_body,
    build_link_graph,
    split_article_lines,
)
from tidegraph.sources.results import format_ranks
from tidegraph.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ArticleRanking:
    """The `(title, rank)` output rows, input counts and, if requested, the superstep log."""

    ranks: DataFrame
    lines: int
    articles: int
    malformed: int
    rejected: int
    supersteps: DataFrame | None


def rank_article_dump(
    spark: SparkSession, settings: JobSettings, threshold: float, combine: bool = True
) -> ArticleRanking:
    """Rank the articles in a dump and write `title<TAB>rank` for those at or above `threshold`.

    Titles are deduplicated by keeping the first line, and PageRank's N is the total line count. Articles
    with malformed XML stay in the graph without outgoing links, and are reported under `malformed` in the
    work directory. The dump is parsed only once, even across restarts, and the bodies are never shuffled.
    """
    with job_run(spark, settings, "ranks", threshold, combine) as job:
        lines, input_metrics = _read_and_report(job)
        deduplicated = keep_first(lines, ["title"], ["line_no"]).drop("line_no")
        articles, article_metrics = stage_with_metrics(
            deduplicated, fingerprint=fingerprint("title", "targets")
        )
        log.info(
            "Read %s lines with %s articles.",
            input_metrics["rows"],
            article_metrics["rows"],
        )

        mode = "combined" if combine else "uncombined"
        options = replace(
            FIXED_ITERATION_OPTIONS,
            partitions=settings.partitions,
            progress_dir=settings.work_path(
                f"supersteps/{mode}_{input_metrics['rows']}_{article_metrics['fingerprint']}"
            ),
            count_messages=settings.log_supersteps,
        )
        result = run_pagerank(
            *build_link_graph(articles),
            population=input_metrics["rows"],
            combine=combine,
            options=options,
        )
        top_ranks = filter_by_min_rank(result.vertices.select("id", "rank"), threshold)
        job.publish(format_ranks(top_ranks))
    counts = (
        input_metrics["rows"],
        article_metrics["rows"],
        input_metrics["malformed"],
        input_metrics["rejected"],
    )
    return ArticleRanking(
        top_ranks.toDF("title", "rank"),
        *counts,
        result.stats_frame() if settings.log_supersteps else None,
    )


def _read_and_report(job: JobRun) -> FrameWithMetrics:
    """Write the rejected and malformed reports. Returns the accepted `(title, line_no, targets)` rows and input metrics."""
    lines, metrics = job.parsed_once(
        _parse_and_validate_lines(job.lines()),
        rejected="count_if(rejected)",
        malformed="count(reason)",
    )
    quarantine_rejected_lines(
        lines.filter("rejected").select("line_no", "line"),
        metrics["rejected"],
        job.settings,
    )

    malformed_table = VersionedTable(job.spark, job.settings.work_path("malformed"))
    malformed_table.replace(
        lines.filter("reason IS NOT NULL").select("line_no", "title", "body", "reason")
    )
    if metrics["malformed"]:
        log.warning(
            "%s lines have malformed XML and give no links; see %s.",
            metrics["malformed"],
            malformed_table.path,
        )
    return lines.filter("NOT rejected").select("title", "line_no", "targets"), metrics


def _parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse every line, retaining the text only for the rejected and malformed reports."""
    decoded = split_article_lines(lines).withColumn("body", decode_body())
    parsed = decoded.withColumn("parsed", parse_links(col("body")))
    return parsed.selectExpr(
        "line_no",
        "title",
        "rejected",
        "parsed.targets",
        "parsed.error AS reason",
        "if(rejected, line, NULL) AS line",
        "if(parsed.error IS NULL, NULL, body) AS body",
    )
