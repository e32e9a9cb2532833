"""Machine learning queries over the stored graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr, posexplode

from tidegraph.algorithms.diffusion import smooth_vectors, propagate_topics
from tidegraph.algorithms.learning import (
    classify_vertices,
    embed_vertices,
    predict_weights,
)
from tidegraph.algorithms.link_prediction import suggest_links
from tidegraph.operators.graph import Graph
from tidegraph.operators.grouping import keep_first
from tidegraph.plans.lineage import stage
from tidegraph.queries.fragments import UNDIRECTED_EDGES_CTE, build_iteration_ctes
from tidegraph.sources.tables import read_graph, read_table

FEATURE_COUNT = 8

#: Models train on edges that match this filter; later edges are held out for evaluation.
TRAINING_PERIOD_FILTER = "created_at < TIMESTAMP_NTZ '2024-06-01'"


def topic_spreading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score topics for unlabelled vertices with ten iterations of label propagation, excluding held-out labels."""
    return propagate_topics(
        Graph(*read_graph(spark, data_dir)),
        _read_first_topic_labels(spark, data_dir).filter("NOT held_out"),
    )


_TOPIC_PROPAGATION_STEP = """
SELECT * FROM s0 UNION ALL
SELECT dst, topic, sum(score) / degree FROM {before} JOIN listeners ON src = id GROUP BY dst, topic, degree"""

TOPIC_SPREADING_SQL = f"""
WITH {UNDIRECTED_EDGES_CTE},
s0 AS MATERIALIZED (
    SELECT id, topic, 1e0 AS score FROM vertex_topics WHERE topic IS NOT NULL AND id IN (SELECT id FROM graph_vertices)
    QUALIFY label_id = min(label_id) OVER (PARTITION BY id) AND NOT held_out),
listeners AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY dst) AS degree FROM neighbours WHERE dst NOT IN (SELECT id FROM s0)),
{build_iteration_ctes(_TOPIC_PROPAGATION_STEP, range(1, 11))}
SELECT * FROM s10"""


def feature_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each vertex's features with its neighbours' twice, returning one row per vertex and dimension."""
    vertices, edges = read_graph(spark, data_dir)
    smoothed = smooth_vectors(
        Graph(vertices, edges),
        vertices.selectExpr("id", "features AS vector"),
        FEATURE_COUNT,
    )
    return smoothed.select("id", posexplode("vector").alias("dim", "value"))


_SMOOTHING_STEP = """
SELECT id, dim, avg(value) AS value
FROM (SELECT * FROM {before} UNION ALL SELECT dst, dim, value FROM {before} JOIN neighbours ON src = id)
GROUP BY id, dim"""

FEATURE_SMOOTHING_SQL = f"""
WITH {UNDIRECTED_EDGES_CTE},
s0 AS (
    SELECT id, unnest(range({FEATURE_COUNT}))::INT AS dim, unnest(features)::DOUBLE AS value FROM graph_vertices
    WHERE len(features) = {FEATURE_COUNT} AND len([x FOR x IN features IF isfinite(x)]) = {FEATURE_COUNT}),
{build_iteration_ctes(_SMOOTHING_STEP, range(1, 3))}
SELECT * FROM s2"""


def vertex_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a topic for each vertex and return it with the true label and its train/test split."""
    vertices, edges = read_graph(spark, data_dir)
    labels = stage(_read_first_topic_labels(spark, data_dir))
    training_labels = labels.filter("NOT held_out").select("id", "topic")
    vectors = vertices.selectExpr("id", "features AS vector")
    predictions = classify_vertices(
        Graph(vertices, edges), vectors, training_labels, FEATURE_COUNT
    )
    split_expr = "CASE held_out WHEN true THEN 'test' WHEN false THEN 'train' ELSE 'none' END AS usage"
    return predictions.join(labels, "id", "left").selectExpr(
        "id", split_expr, "topic", "predicted"
    )


def link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten new link targets for each vertex with an out-edge in the training period."""
    return suggest_links(_read_training_graph(spark, data_dir), count=10)


def vertex_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 32-dimensional embedding for each vertex with a neighbour in the training period."""
    return embed_vertices(_read_training_graph(spark, data_dir), size=32)


def edge_weight_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted weights for vertex pairs with a positive weight after the training period."""
    vertices, edges = read_graph(spark, data_dir)
    weighted_edges = edges.filter("weight > 0").withColumn(
        "training", expr(TRAINING_PERIOD_FILTER)
    )
    graph = Graph(vertices.select("id").dropna().distinct(), weighted_edges)
    valid_edges = stage(graph.edges("weight", "training"))
    test_pairs = (
        valid_edges.filter("NOT training")
        .groupBy("src", "dst")
        .agg(avg("weight").alias("actual"))
    )
    return graph.decode(
        predict_weights(valid_edges.filter("training"), test_pairs), "src", "dst"
    )


def _read_first_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's first label with a non-null topic, ordered by `label_id`."""
    return keep_first(
        read_table(spark, data_dir, "vertex_topics").filter("topic IS NOT NULL"),
        ["id"],
        ["label_id"],
    )


def _read_training_graph(spark: SparkSession, data_dir: str) -> Graph:
    vertices, edges = read_graph(spark, data_dir)
    return Graph(vertices, edges.filter(TRAINING_PERIOD_FILTER))
