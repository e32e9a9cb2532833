"""Command-line interface for the two file-to-file jobs."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidegraph.errors import NegativeCycleError, RejectedLinesError, UnwritableIdsError
from tidegraph.jobs.common import JobSettings
from tidegraph.jobs.find_distances import find_distances
from tidegraph.jobs.rank_articles import rank_article_dump
from tidegraph.plans.lineage import scratch_scope
from tidegraph.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by the arguments and print a one-line summary."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidegraph").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"tidegraph {arguments.job}", arguments.master
    )
    settings = JobSettings(
        arguments.input,
        arguments.output,
        arguments.partitions,
        arguments.strict,
        arguments.work_dir,
        log_supersteps=arguments.log_supersteps,
    )
    try:
        with scratch_scope():
            print(arguments.run(spark, settings, arguments))
    except (
        FileExistsError,
        FileNotFoundError,
        NegativeCycleError,
        RejectedLinesError,
        UnwritableIdsError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_rank_articles(
    spark: SparkSession, settings: JobSettings, arguments: argparse.Namespace
) -> str:
    report = rank_article_dump(
        spark, settings, arguments.threshold, combine=not arguments.no_combiner
    )
    return f"{report.lines} lines, {report.articles} articles, {report.malformed} malformed, {report.rejected} rejected"


def _run_shortest_paths(
    spark: SparkSession, settings: JobSettings, _arguments: argparse.Namespace
) -> str:
    report = find_distances(spark, settings)
    return (
        f"{report.vertices} vertices, {report.seeds} seeds, {report.rejected} rejected"
    )


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("input", help="text file, folder or glob to read")
    common_parser.add_argument("output", help="text folder to create")
    common_parser.add_argument(
        "--partitions",
        type=_positive_int,
        help="partitions per shuffle (default: sized from the graph)",
    )
    common_parser.add_argument(
        "--log-supersteps",
        action="store_true",
        help="time and count every superstep on its own",
    )
    common_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on unreadable lines and unwritable ids",
    )
    common_parser.add_argument(
        "--work-dir",
        help="folder for rejected lines and saved supersteps (default: OUTPUT.work)",
    )
    common_parser.add_argument(
        "--master", help="Spark master, if not given to spark-submit"
    )

    parser = argparse.ArgumentParser(
        prog="tidegraph", description="Graph jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    rank_parser = subparsers.add_parser(
        "rank-articles",
        parents=[common_parser],
        help="rank the articles of a dump by their links",
    )
    rank_parser.add_argument(
        "--threshold", type=float, required=True, help="least rank to write"
    )
    rank_parser.add_argument(
        "--no-combiner", action="store_true", help="deliver every message singly"
    )
    rank_parser.set_defaults(run=_run_rank_articles)
    paths_parser = subparsers.add_parser(
        "shortest-paths",
        parents=[common_parser],
        help="find least distances in a graph text file",
    )
    paths_parser.set_defaults(run=_run_shortest_paths)
    return parser
