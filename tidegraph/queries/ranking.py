"""Queries that rank the vertices of the stored graph."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tidegraph.algorithms import diffusion, stationary
from tidegraph.algorithms import pagerank as ranking
from tidegraph.jobs.refresh import refresh_ranks
from tidegraph.operators.graph import Graph
from tidegraph.plans.lineage import new_checkpoint_path, stage
from tidegraph.queries.fragments import (
    SIMPLE_EDGES_CTE,
    OUT_DEGREES_CTE,
    START_VERTICES_CTE,
    VERTEX_COUNT_SUBQUERY,
    build_iteration_ctes,
)
from tidegraph.sources.results import format_ranks, read_ranks, write_results
from tidegraph.sources.tables import read_graph, read_table
from tidegraph.sources.versioned import VersionedTable

#: Minimum rank of a high-ranking vertex, as a multiple of 1/N.
RELATIVE_RANK_THRESHOLD = 1.7
RANK_PERMILLES = [100, 250, 500, 750, 900, 990, 999]


def _build_pagerank_ctes(iterations: int, weight_expr: str = "1") -> str:
    """Build CTEs `s0` to `s<iterations>`, which hold the PageRank state after each superstep."""
    step_sql = f"""
    SELECT id, coalesce(15e-2 / n + 85e-2 * total, old_rank) AS rank, coalesce(messages, 0) AS inbox_size,
        {{n}} < 10 OR {{n}} < 30 AND abs(rank - old_rank) >= 1e-2 / n AS active,
        CASE WHEN active THEN {{n}} ELSE was_active END AS last_active
    FROM (SELECT id, rank AS old_rank, last_active AS was_active, {VERTEX_COUNT_SUBQUERY} AS n FROM {{before}}) LEFT JOIN (
        SELECT dst AS id, sum(rank * part) AS total, count(*) AS messages
        FROM {{before}} sender JOIN parts ON src = sender.id WHERE active GROUP BY dst) USING (id)"""
    return f"""
    parts AS MATERIALIZED (
        SELECT src, dst, {weight_expr} / sum({weight_expr}) OVER (PARTITION BY src) AS part FROM graph_edges WHERE {weight_expr} > 0),
    s0 AS (SELECT id, 1 / {VERTEX_COUNT_SUBQUERY} AS rank, true AS active, 0 AS last_active FROM graph_vertices),
    {build_iteration_ctes(step_sql, range(1, iterations + 1))}"""


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's PageRank after ten iterations."""
    return ranking.run_pagerank(*read_graph(spark, data_dir)).vertices.select(
        "id", "out_degree", "rank"
    )


PAGERANK_SQL = f"""
WITH {OUT_DEGREES_CTE}, {_build_pagerank_ctes(10)}
SELECT id, degree AS out_degree, rank FROM s10 JOIN out_degrees USING (id)"""


def pagerank_no_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank without a message combiner, returning the same ranks plus each vertex's final inbox size."""
    result = ranking.run_pagerank(*read_graph(spark, data_dir), combine=False)
    return result.vertices.selectExpr("id", "rank", "received AS inbox_size")


PAGERANK_NO_COMBINER_SQL = (
    f"WITH {_build_pagerank_ctes(10)} SELECT id, rank, inbox_size FROM s10"
)


def pagerank_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank with each vertex distributing its rank in proportion to its out-edge weights."""
    return ranking.pagerank(*read_graph(spark, data_dir), weight="weight")


PAGERANK_WEIGHTED_SQL = (
    f"WITH {_build_pagerank_ctes(10, 'weight')} SELECT id, rank FROM s10"
)


def pagerank_until_halt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank with converged vertices halting, and return each vertex's rank and last active superstep."""
    result = ranking.run_pagerank(
        *read_graph(spark, data_dir), options=ranking.CONVERGENCE_OPTIONS
    )
    return result.vertices.select("id", "rank", "last_active")


PAGERANK_UNTIL_HALT_SQL = (
    f"WITH {_build_pagerank_ctes(30)} SELECT id, rank, last_active FROM s30"
)


def superstep_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages sent, active vertices and elapsed seconds for each superstep of `pagerank_until_halt`."""
    single_step_options = replace(ranking.CONVERGENCE_OPTIONS, steps_per_job=1)
    return ranking.run_pagerank(
        *read_graph(spark, data_dir), options=single_step_options
    ).stats_frame()


def rank_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices with a rank of at least 1.7/N."""
    vertices, edges = read_graph(spark, data_dir)
    return ranking.filter_by_min_rank(
        ranking.pagerank(vertices, edges), _compute_rank_threshold(vertices)
    )


RANK_THRESHOLD_SQL = f"WITH {_build_pagerank_ctes(10)} SELECT id, rank FROM s10 WHERE rank >= {RELATIVE_RANK_THRESHOLD} / {VERTEX_COUNT_SUBQUERY}"


def rank_export(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Export each vertex's rank as an `id<TAB>rank` line and read the result back.

    Ids that the text format cannot represent are read back from the quarantine table and flagged as
    `quarantined`. With `strict`, they raise an error instead.
    """
    export_dir = new_checkpoint_path(spark, "ranks")
    ranks = ranking.pagerank(*read_graph(spark, data_dir))
    export = write_results(
        format_ranks(ranks),
        f"{export_dir}/lines",
        None if strict else f"{export_dir}/unwritable",
    )
    return export.account(read_ranks(spark, f"{export_dir}/lines"))


RANK_EXPORT_SQL = f"""
WITH {_build_pagerank_ctes(10)} SELECT id, rank, contains(id, chr(10)) OR starts_with(id, chr(65279)) AS quarantined FROM s10"""


def rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's contribution to each high-ranking vertex in the final iteration."""
    vertices, edges = read_graph(spark, data_dir)
    return ranking.rank_contributions(
        ranking.run_pagerank(vertices, edges).vertices,
        edges,
        _compute_rank_threshold(vertices),
    )


RANK_CONTRIBUTORS_SQL = f"""
WITH {_build_pagerank_ctes(10)}
SELECT *, amount / sum(amount) OVER (PARTITION BY id) AS share FROM (
    SELECT dst AS id, src AS sender, sum(s9.rank * part) AS amount
    FROM parts JOIN s9 ON s9.id = src JOIN s10 ON s10.id = dst
    WHERE s10.rank >= {RELATIVE_RANK_THRESHOLD} / {VERTEX_COUNT_SUBQUERY} GROUP BY dst, src)"""


def top_ranked_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-ranked vertices per zone, with ranks computed over the whole graph."""
    vertices, edges = read_graph(spark, data_dir)
    ranks = ranking.pagerank(vertices, edges).join(
        vertices.select("id", "zone_name"), "id"
    )
    return ranking.top_ranked(ranks, "zone_name", 10).select(
        "id", "zone_name", "place", "rank"
    )


TOP_RANKED_PER_ZONE_SQL = f"""
WITH {_build_pagerank_ctes(10)}
SELECT id, zone_name,
    (row_number() OVER (PARTITION BY zone_name ORDER BY round(ln(rank), 9) DESC, id))::INT AS place, rank
FROM s10 JOIN graph_vertices USING (id) QUALIFY place <= 10"""


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate rank quantiles, for use in choosing a threshold."""
    return ranking.rank_quantiles(
        ranking.pagerank(*read_graph(spark, data_dir)), RANK_PERMILLES
    )


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard PageRank to within 0.1% for every vertex."""
    return stationary.converged_pagerank(Graph(*read_graph(spark, data_dir)))


def pagerank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard PageRank as stored before the edge changes and as refreshed after them."""
    vertices, edges = read_graph(spark, data_dir)
    ranks_table = VersionedTable(spark, new_checkpoint_path(spark, "ranks"))
    graph = Graph(vertices, edges)
    graph = graph.with_edges(stage(graph.edges()))
    ranks_table.replace(stationary.converged_pagerank(graph))
    return refresh_ranks(
        ranks_table,
        vertices,
        edges,
        read_table(spark, data_dir, "edge_changes"),
        numbered=graph,
    )


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank scores for each start vertex."""
    return diffusion.personalized_pagerank(
        Graph(*read_graph(spark, data_dir)),
        read_table(spark, data_dir, "start_vertices"),
    )


_PERSONALIZED_PAGERANK_STEP = """
SELECT start_id, id, sum(score) AS score FROM (
    SELECT start_id, dst AS id, 85e-2 * score / degree AS score
    FROM {before} JOIN out_degrees d USING (id) JOIN graph_edges ON src = d.id
    WHERE dst IN (SELECT id FROM graph_vertices)
    UNION ALL SELECT id, id, 15e-2 FROM starts)
GROUP BY start_id, id"""

PERSONALIZED_PAGERANK_SQL = f"""
WITH {START_VERTICES_CTE}, {OUT_DEGREES_CTE}, s0 AS (SELECT id AS start_id, id, 1e0 AS score FROM starts),
{build_iteration_ctes(_PERSONALIZED_PAGERANK_STEP, range(1, 11))}
SELECT * FROM s10"""


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's HITS hub and authority scores."""
    return stationary.hubs_and_authorities(Graph(*read_graph(spark, data_dir)))


_HITS_STEP = """
WITH cited AS MATERIALIZED (
    SELECT dst AS id, sum(hub) / sum(sum(hub)) OVER () AS authority
    FROM {before} b JOIN arcs ON src = b.id GROUP BY dst),
citing AS (
    SELECT src AS id, sum(authority) / sum(sum(authority)) OVER () AS hub
    FROM cited JOIN arcs ON dst = cited.id GROUP BY src)
SELECT id, coalesce(hub, 0) AS hub, coalesce(authority, 0) AS authority
FROM graph_vertices LEFT JOIN citing USING (id) LEFT JOIN cited USING (id)"""

HUBS_AND_AUTHORITIES_SQL = f"""
WITH {SIMPLE_EDGES_CTE}, s0 AS (SELECT id, 1e0 AS hub FROM graph_vertices), {build_iteration_ctes(_HITS_STEP, range(1, 11))}
SELECT * FROM s10"""


def _compute_rank_threshold(vertices: DataFrame) -> float:
    return RELATIVE_RANK_THRESHOLD / max(vertices.count(), 1)
