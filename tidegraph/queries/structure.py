"""Queries about the components, dense subgraphs and communities of the stored graph."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidegraph.algorithms import (
    communities,
    components,
    density,
    directed,
    forests,
    selection,
)
from tidegraph.algorithms import semi_clusters as semi_clustering
from tidegraph.algorithms.rings import find_temporal_rings
from tidegraph.algorithms.similarity import most_cocited
from tidegraph.operators.graph import Graph
from tidegraph.queries.fragments import (
    SIMPLE_EDGES_CTE,
    VALID_EDGES_CTE,
    UNDIRECTED_EDGES_CTE,
    build_iteration_ctes,
)
from tidegraph.sources.tables import read_graph


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's weakly connected component and the component's size."""
    return components.connected_components(_load_graph(spark, data_dir))


def minimum_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum-weight set of edges that keeps every component connected."""
    return components.minimum_spanning_forest(_load_graph(spark, data_dir))


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strongly connected components and whether each has an outgoing edge."""
    return directed.strongly_connected_components(_load_graph(spark, data_dir))


def bow_tie_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vertex a bow-tie region relative to the largest strongly connected component."""
    return directed.bow_tie_decomposition(_load_graph(spark, data_dir))


def topological_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's topological level, or null if it is on or downstream of a cycle."""
    return directed.topological_levels(_load_graph(spark, data_dir))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's triangle count and local clustering coefficient."""
    return density.triangle_counts(_load_graph(spark, data_dir))


TRIANGLE_COUNTS_SQL = f"""
WITH {UNDIRECTED_EDGES_CTE}, up AS (SELECT * FROM neighbours WHERE src < dst),
corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS id
    FROM up a JOIN up b ON b.src = a.dst JOIN up c ON c.src = a.src AND c.dst = b.dst)
SELECT *, CASE WHEN degree < 2 THEN 0 ELSE 2 * triangles / (degree * (degree - 1)) END AS clustering FROM (
    SELECT id, (SELECT count(*) FROM neighbours WHERE src = v.id) AS degree,
        (SELECT count(*) FROM corners WHERE corners.id = v.id) AS triangles
    FROM graph_vertices v)"""


def approx_triangle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the graph's total triangle count and global clustering coefficient."""
    return density.estimate_triangles(_load_graph(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's core number in the k-core decomposition."""
    return density.core_numbers(_load_graph(spark, data_dir))


def approx_densest_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a subgraph with at least half the maximum density, to help detect link farms."""
    return density.densest_subgraph(_load_graph(spark, data_dir))


def cocited_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's five most similar vertices by co-citation (Jaccard similarity of in-neighbours)."""
    return most_cocited(_load_graph(spark, data_dir), count=5)


COCITED_VERTICES_SQL = f"""
WITH {SIMPLE_EDGES_CTE}, cited AS (SELECT *, count(*) OVER (PARTITION BY dst) AS degree FROM arcs),
scored AS (
    SELECT a.dst AS id, b.dst AS other_id, count(*) AS shared, count(*) / (a.degree + b.degree - count(*)) AS similarity
    FROM cited a JOIN cited b ON a.src = b.src AND a.dst <> b.dst
    GROUP BY a.dst, b.dst, a.degree, b.degree HAVING count(*) >= 2)
SELECT id, other_id, (row_number() OVER (PARTITION BY id ORDER BY similarity DESC, other_id))::INT AS place,
    shared, similarity
FROM scored QUALIFY place <= 5"""


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities cheaply: for ten iterations, each vertex adopts its neighbourhood's most frequent label."""
    return communities.label_propagation(_load_graph(spark, data_dir), iterations=10)


_LABEL_PROPAGATION_STEP = """
SELECT dst AS id, community FROM {before} b JOIN voters ON src = b.id GROUP BY dst, community
QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, community) = 1"""

LABEL_PROPAGATION_SQL = f"""
WITH {UNDIRECTED_EDGES_CTE}, s0 AS (SELECT id, id AS community FROM graph_vertices),
voters AS MATERIALIZED (SELECT * FROM neighbours UNION ALL SELECT * FROM s0), {build_iteration_ctes(_LABEL_PROPAGATION_STEP, range(1, 11))}
SELECT id, community, count(*) OVER (PARTITION BY community) AS size FROM s10"""


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities by optimizing modularity."""
    return communities.modularity_communities(_load_graph(spark, data_dir))


def balanced_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the vertices into eight equal-sized shards with a small edge cut."""
    return communities.balanced_partition(_load_graph(spark, data_dir), shards=8)


def semi_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping clusters of three or four strongly linked vertices."""
    return semi_clustering.semi_clusters(_load_graph(spark, data_dir), max_size=4)


def maximal_independent_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select pairwise non-adjacent vertices such that every other vertex has a selected neighbour."""
    return selection.maximal_independent_set(_load_graph(spark, data_dir))


def graph_coloring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour the vertices greedily, using few colours, so that no two neighbours share a colour."""
    return selection.greedy_coloring(_load_graph(spark, data_dir))


def bipartite_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a maximal matching between source and target vertices."""
    return selection.maximal_matching(_load_graph(spark, data_dir))


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up vertex counts and scores by subtree, where a vertex's parent is the target of its strongest link."""
    vertices, edges = read_graph(spark, data_dir)
    return forests.strongest_link_hierarchy(
        Graph(vertices, edges), vertices.select("id", "score")
    )


def timed_link_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles of three to five edges created in chronological order within 30 days."""
    return find_temporal_rings(
        *read_graph(spark, data_dir),
        "created_at",
        within=timedelta(days=30),
        sizes=range(3, 6),
    )


TIMED_LINK_RINGS_SQL = f"""
WITH RECURSIVE {VALID_EDGES_CTE},
links AS MATERIALIZED (SELECT src, dst, min(created_at) AS made FROM known WHERE src <> dst GROUP BY src, dst),
trails AS (
    SELECT [src] AS members, dst AS tip, made AS opened_at, made AS closed_at FROM links
    UNION ALL SELECT list_append(members, tip), dst, opened_at, made FROM trails JOIN links ON src = tip
    WHERE len(members) < 5 AND NOT list_contains(members, tip)
        AND made > closed_at AND made <= opened_at + INTERVAL 720 HOUR)
SELECT members, len(members)::INT AS size, opened_at, closed_at FROM trails WHERE tip = members[1] AND size >= 3"""


def _load_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph(*read_graph(spark, data_dir))
