"""Load raw input into tables and export it again. Tables are written as `VersionedTable`s under a base directory."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by

from tidegraph.operators.checks import count_rows
from tidegraph.operators.graph import Graph
from tidegraph.plans.lineage import stage_with_metrics
from tidegraph.sources.articles import decode_articles, get_rejected_article_lines
from tidegraph.sources.graph_text import (
    SeededGraph,
    format_graph_text,
    parse_graph_text,
    build_seeded_graph,
)
from tidegraph.sources.text import write_lines
from tidegraph.sources.versioned import VersionedTable, publish

log = logging.getLogger(__name__)


class GraphTextLoadResult(NamedTuple):
    """The parsed lines, excluding blanks and comments, and the row counts of the load."""

    parsed: DataFrame
    counts: dict[str, int]


def load_articles(lines: DataFrame, base_dir: str) -> DataFrame:
    """Write one decoded `(title, line_no, body, copies)` row per title to the `articles` table and return it.

    Titles are deduplicated by keeping the first line. Lines that are too short go to the `rejected` table.
    """
    VersionedTable(lines.sparkSession, f"{base_dir}/rejected").replace(
        get_rejected_article_lines(lines)
    )
    articles = (
        decode_articles(lines)
        .groupBy("title")
        .agg(
            F.min("line_no").alias("line_no"),
            min_by("body", "line_no").alias("body"),
            count("*").alias("copies"),
        )
    )
    return publish(articles, f"{base_dir}/articles")


def load_graph_text(lines: DataFrame, base_dir: str) -> GraphTextLoadResult:
    """Load graph text into the typed tables `vertices`, `edges` and `seeds`. Invalid lines go to `rejected`."""
    kinds = {"edges": "edge", "seeds": "seed", "rejected": "rejected"}
    parsed, counts = stage_with_metrics(
        parse_graph_text(lines),
        **{name: f"count_if(kind = '{kind}')" for name, kind in kinds.items()},
    )
    graph = build_seeded_graph(parsed)
    observation = Observation()
    tables = {
        "vertices": graph.vertices.observe(observation, count("*").alias("vertices")),
        "edges": graph.edges,
        "seeds": graph.seeds,
        "rejected": parsed.filter("kind = 'rejected'").select(lines.columns),
    }
    for name, df in tables.items():
        VersionedTable(lines.sparkSession, f"{base_dir}/{name}").replace(df)
    counts = {"lines": counts.pop("rows"), **observation.get, **counts}
    log.info("Loaded graph text: %s", counts)
    return GraphTextLoadResult(parsed.drop("line"), counts)


def export_graph_text(graph: SeededGraph, path: str) -> dict[str, int]:
    """Write a graph to a new directory as graph text. Returns the number of skipped vertices, edges and seeds."""
    kinds = {"vertices": "vertex", "edges": "edge", "seeds": "seed"}
    observation = Observation()
    count_exprs = [
        count_if(col("kind") == kind).alias(name) for name, kind in kinds.items()
    ]
    write_lines(format_graph_text(graph).observe(observation, *count_exprs), path)
    input_counts = count_rows(**graph._asdict()).first()
    skipped_counts = {
        name: input_counts[name] - observation.get[name] for name in kinds
    }
    log.info("Rows that graph text cannot express: %s", skipped_counts)
    return skipped_counts


def store_numbered_graph(graph: Graph, base_dir: str, *edge_columns: str) -> DataFrame:
    """Write the `(id, number)` `dictionary` table and the dictionary-encoded `edges` table, and return the edges."""
    VersionedTable(graph.spark, f"{base_dir}/dictionary").replace(graph.dictionary)
    edges = graph.edges(*edge_columns).withColumnsRenamed(
        {"src": "src_no", "dst": "dst_no"}
    )
    return publish(edges, f"{base_dir}/edges")
