"""Queries that read or write the graph text format."""

from pyspark.sql import DataFrame, SparkSession

from tidegraph.algorithms import shortest_paths as paths
from tidegraph.algorithms.blocks import biconnected_blocks
from tidegraph.jobs.common import JobSettings
from tidegraph.jobs.find_distances import find_distances
from tidegraph.jobs.loads import export_graph_text, load_graph_text
from tidegraph.operators.checks import count_rows
from tidegraph.operators.graph import Graph, adjacency
from tidegraph.plans.layout import choose_partition_count
from tidegraph.plans.lineage import new_checkpoint_path, stage
from tidegraph.queries.articles import ARTICLE_SCAN_SQL
from tidegraph.queries.fragments import build_iteration_ctes
from tidegraph.sources.articles import scan_articles
from tidegraph.sources.graph_text import (
    SeededGraph,
    parse_graph_text,
    scan_graph_text,
    build_seeded_graph,
)
from tidegraph.sources.tables import read_graph, read_table
from tidegraph.sources.text import copy_to_text, read_lines


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full distance job on the graph text and return each vertex's shortest distance from the seeds."""
    work_dir = new_checkpoint_path(spark, "distances")
    text = copy_to_text(_read_graph_lines(spark, data_dir), work_dir)
    return find_distances(
        spark, JobSettings(text.path, f"{work_dir}/distances", line_sep=text.line_sep)
    ).distances


def distance_job_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the distance job and return the duration, message count and progress of each superstep."""
    work_dir = new_checkpoint_path(spark, "distances")
    text = copy_to_text(_read_graph_lines(spark, data_dir), work_dir)
    num_partitions = choose_partition_count(spark, text.lines)
    settings = JobSettings(
        text.path,
        f"{work_dir}/distances",
        num_partitions,
        line_sep=text.line_sep,
        log_supersteps=True,
    )
    return find_distances(spark, settings).supersteps


def road_weak_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bridges, articulation points and biconnected components of the road network."""
    network = _materialize_seeded_graph(spark, data_dir)
    return biconnected_blocks(Graph(network.vertices, network.edges))


def shortest_path_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reachable vertex with its nearest seed and the shortest path from that seed."""
    return paths.shortest_routes(*_materialize_seeded_graph(spark, data_dir))


def graph_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into fields, skipping blank lines and comments."""
    return scan_graph_text(_read_graph_lines(spark, data_dir)).select(
        "line_no", "fields"
    )


GRAPH_TEXT_SCAN_SQL = r"""
SELECT line_no, string_split(rtrim(line, chr(9)), chr(9)) AS fields FROM graph_lines
WHERE NOT regexp_matches(line, '^[ \t\n\v\f\r]*(#|$)')"""


def graph_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text into vertex, edge and seed tables, and return the parsed lines with their record types."""
    return load_graph_text(
        _read_graph_lines(spark, data_dir), new_checkpoint_path(spark, "graph")
    ).parsed


GRAPH_TEXT_LOAD_SQL = f"""
SELECT line_no, kind, fields[1] AS id, CASE WHEN kind = 'edge' THEN fields[2] END AS dst, amount
FROM (
    SELECT *,
        CASE WHEN len(fields) IN (2, 3) AND regexp_full_match(fields[-1], ' *[+-]?[0-9]+ *')
            THEN try_cast(fields[-1] AS BIGINT) END AS amount,
        CASE WHEN len(fields) NOT IN (2, 3) THEN 'vertex' WHEN amount IS NULL THEN 'rejected'
            WHEN len(fields) = 3 THEN 'edge' ELSE 'seed' END AS kind
    FROM ({GRAPH_TEXT_SCAN_SQL}))"""

_PARSED_GRAPH_CTE = f"""parsed AS MATERIALIZED ({GRAPH_TEXT_LOAD_SQL}),
declared AS (SELECT DISTINCT id FROM parsed WHERE kind <> 'rejected')"""


def weighted_edge_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the weighted edges from the graph text."""
    return build_seeded_graph(
        parse_graph_text(_read_graph_lines(spark, data_dir))
    ).edges


WEIGHTED_EDGE_PARSE_SQL = f"WITH {_PARSED_GRAPH_CTE} SELECT id AS src, dst, amount AS weight FROM parsed WHERE kind = 'edge'"


def seed_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the seeds from the graph text as initial messages."""
    return build_seeded_graph(
        parse_graph_text(_read_graph_lines(spark, data_dir))
    ).seeds.toDF("dst", "msg")


SEED_MESSAGE_PARSE_SQL = f"WITH {_PARSED_GRAPH_CTE} SELECT id AS dst, amount AS msg FROM parsed WHERE kind = 'seed'"


def adjacency_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an adjacency list from the graph text, with one row per vertex holding its weighted out-edges."""
    graph = build_seeded_graph(parse_graph_text(_read_graph_lines(spark, data_dir)))
    return adjacency(graph.vertices, graph.edges)


ADJACENCY_BUILD_SQL = f"""
WITH {_PARSED_GRAPH_CTE}
SELECT id,
    coalesce(list(struct_pack(dst, weight := amount) ORDER BY dst, amount) FILTER (kind = 'edge'), []) AS out_edges,
    count(dst) AS out_degree
FROM parsed WHERE kind <> 'rejected' GROUP BY id"""


def shortest_paths_ten_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest distances within ten hops, equivalent to stopping the run after superstep 10."""
    return paths.shortest_paths(
        *_materialize_seeded_graph(spark, data_dir), max_hops=10
    )


_RELAXATION_STEP = """
SELECT id, min(dist) AS dist FROM (
    SELECT * FROM {before}
    UNION ALL SELECT e.dst, dist + amount FROM {before} JOIN parsed e USING (id) WHERE kind = 'edge')
GROUP BY id"""

SHORTEST_PATHS_TEN_HOPS_SQL = f"""
WITH {_PARSED_GRAPH_CTE}, s0 AS (SELECT id, amount AS dist FROM parsed WHERE kind = 'seed'), {build_iteration_ctes(_RELAXATION_STEP, range(1, 11))}
SELECT id, dist FROM declared LEFT JOIN s10 USING (id)"""


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and articles in the dump, and the vertices and seeds in the graph text."""
    dump = read_table(spark, data_dir, "article_lines")
    graph = build_seeded_graph(parse_graph_text(_read_graph_lines(spark, data_dir)))
    titles = scan_articles(dump).select("title").distinct()
    return count_rows(
        lines=dump, articles=titles, vertices=graph.vertices, seeds=graph.seeds
    )


GRAPH_COUNTS_SQL = f"""
WITH {_PARSED_GRAPH_CTE}
SELECT (SELECT count(*) FROM article_lines) AS lines,
    (SELECT count(DISTINCT title) FROM ({ARTICLE_SCAN_SQL})) AS articles,
    (SELECT count(*) FROM declared) AS vertices,
    (SELECT count(*) FROM parsed WHERE kind = 'seed') AS seeds"""


def graph_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored graph and its start vertices as graph text, then read the output back."""
    path = new_checkpoint_path(spark, "graph-text")
    export_graph_text(
        SeededGraph(
            *read_graph(spark, data_dir), read_table(spark, data_dir, "start_vertices")
        ),
        path,
    )
    return parse_graph_text(read_lines(spark, path).select("line")).select(
        "kind", "line"
    )


GRAPH_TEXT_EXPORT_SQL = r"""
WITH written AS (SELECT id FROM graph_vertices WHERE NOT regexp_matches(id, '^[ \v\f]*(#|$)|[\t\n\r]'))
SELECT 'vertex' AS kind, id AS line FROM written
UNION ALL
SELECT 'edge', concat_ws(chr(9), src, dst, weight) FROM graph_edges JOIN written ON src = id
WHERE weight IS NOT NULL AND NOT regexp_matches(dst, '^[ \v\f]*(#|$)|[\t\n\r]')
UNION ALL
SELECT 'seed', concat_ws(chr(9), id, coalesce(cost, 0)) FROM start_vertices JOIN written USING (id)"""


def _read_graph_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_lines")


def _materialize_seeded_graph(spark: SparkSession, data_dir: str) -> SeededGraph:
    """Build the graph from materialized records so the text is parsed only once for vertices, edges and seeds."""
    return build_seeded_graph(
        stage(
            parse_graph_text(_read_graph_lines(spark, data_dir)).drop("line_no", "line")
        )
    )
