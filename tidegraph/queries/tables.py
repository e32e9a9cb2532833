"""Queries that reshape, update or profile the stored graph's tables."""

from pyspark.sql import DataFrame, SparkSession

from tidegraph.algorithms import profiles
from tidegraph.jobs.loads import store_numbered_graph
from tidegraph.jobs.stores import EdgeStore
from tidegraph.operators.graph import Graph
from tidegraph.plans.lineage import new_checkpoint_path
from tidegraph.queries.fragments import VALID_EDGES_CTE
from tidegraph.sources.tables import read_graph, read_table
from tidegraph.sources.versioned import publish


def edge_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored edge table and return the result."""
    store = EdgeStore(spark, new_checkpoint_path(spark, "edges"))
    store.load(read_table(spark, data_dir, "graph_edges"))
    store.merge(read_table(spark, data_dir, "edge_changes"))
    return store.edges()


EDGE_CHANGES_MERGE_SQL = """
WITH winners AS (
    SELECT * FROM edge_changes WHERE change_kind IN ('put', 'drop')
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT src, dst, weight, created_at FROM graph_edges ANTI JOIN winners USING (src, dst)
UNION ALL SELECT src, dst, weight, changed_at FROM winners WHERE change_kind = 'put'"""


def graph_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the multigraph to a simple undirected graph and publish it."""
    return publish(
        profiles.simplify_graph(*read_graph(spark, data_dir)),
        new_checkpoint_path(spark, "simple-graph"),
    )


GRAPH_SIMPLIFY_SQL = f"""
WITH {VALID_EDGES_CTE}
SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS edges, min(weight) AS min_weight,
    count(DISTINCT src) = 2 AS mutual
FROM known WHERE src <> dst GROUP BY a, b"""


def vertex_id_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode vertex ids as dense integers and store the encoded edges with the dictionary that decodes them."""
    return store_numbered_graph(
        Graph(*read_graph(spark, data_dir)),
        new_checkpoint_path(spark, "numbered-graph"),
        "weight",
    )


VERTEX_ID_ENCODE_SQL = """
WITH numbered AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS number FROM graph_vertices)
SELECT a.number AS src_no, b.number AS dst_no, weight
FROM graph_edges JOIN numbered a ON a.id = src JOIN numbered b ON b.id = dst"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices with each in-degree and each out-degree."""
    return profiles.degree_distribution(*read_graph(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = """
SELECT direction, degree, count(*) AS vertices,
    (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS at_least
FROM (
    SELECT 'out' AS direction, count(src) AS degree FROM graph_vertices LEFT JOIN graph_edges ON src = id GROUP BY id
    UNION ALL SELECT 'in', count(dst) FROM graph_vertices LEFT JOIN graph_edges ON dst = id GROUP BY id)
GROUP BY direction, degree"""


def zone_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the edges within and between zones."""
    zone_edges = profiles.contract_by(*read_graph(spark, data_dir), "zone_name")
    return zone_edges.withColumnsRenamed(
        {"src_group": "src_zone", "dst_group": "dst_zone"}
    )


ZONE_GRAPH_SQL = """
SELECT a.zone_name AS src_zone, b.zone_name AS dst_zone, count(*) AS edges, count(DISTINCT src) AS senders,
    coalesce(sum(weight), 0)::BIGINT AS total_weight, count(*) / sum(count(*)) OVER (PARTITION BY a.zone_name) AS share
FROM graph_edges JOIN graph_vertices a ON a.id = src JOIN graph_vertices b ON b.id = dst
GROUP BY a.zone_name, b.zone_name"""


def approx_hub_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter targets that receive at least 0.1% of all edges, and therefore of all messages."""
    return profiles.find_heavy_hitter_targets(
        read_table(spark, data_dir, "graph_edges"), share=0.001
    )
