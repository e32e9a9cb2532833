"""Queries that replay a stored feed through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from tidegraph.plans.layout import choose_partition_count, session_settings
from tidegraph.plans.lineage import new_checkpoint_path
from tidegraph.queries.ranking import RELATIVE_RANK_THRESHOLD
from tidegraph.queries.tables import EDGE_CHANGES_MERGE_SQL
from tidegraph.sources.tables import read_graph, read_table
from tidegraph.streaming.articles import ArticleBacklinks, ArticleRanks
from tidegraph.streaming.counters import DailyInlinks, EdgeDegrees, MessageInboxes
from tidegraph.streaming.feeds import replay_as_stream
from tidegraph.streaming.job import StreamJob
from tidegraph.streaming.paths import IncrementalComponents, IncrementalDistances

NUM_BATCHES = 3


def stream_article_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stream of edits to the article dump and return the high-ranking articles."""
    job = ArticleRanks(
        spark,
        new_checkpoint_path(spark, "stream"),
        read_table(spark, data_dir, "article_lines"),
        RELATIVE_RANK_THRESHOLD,
    )
    return _backfill(job, read_table(spark, data_dir, "article_updates"))


def stream_article_backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count backlinks using the latest version of each edited article."""
    return _backfill(
        ArticleBacklinks(spark, new_checkpoint_path(spark, "stream")),
        read_table(spark, data_dir, "article_updates"),
    )


def stream_message_inboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each vertex's incoming messages, deduplicating redeliveries."""
    job = MessageInboxes(
        spark,
        new_checkpoint_path(spark, "stream"),
        read_table(spark, data_dir, "graph_vertices"),
    )
    messages = read_table(spark, data_dir, "vertex_messages").drop("sender")
    # A streaming query keeps one state store per shuffle partition for its lifetime and commits each in every batch.
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": choose_partition_count(
                spark, messages.count()
            )
        },
    ):
        return _backfill(job, messages)


STREAM_MESSAGE_INBOXES_SQL = """
SELECT id, count(*) AS messages, coalesce(sum(msg), 0)::BIGINT AS inbox_sum, min(msg) AS inbox_min,
    max(sent_at) AS last_sent_at
FROM (SELECT DISTINCT * FROM vertex_messages) JOIN graph_vertices ON dst = id GROUP BY id"""


def stream_daily_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the targets that gained at least three in-edges in a single day."""
    job = DailyInlinks(spark, new_checkpoint_path(spark, "stream"), min_edges=3)
    return _backfill(job, read_table(spark, data_dir, "graph_edges").drop("src"))


STREAM_DAILY_INLINKS_SQL = """
SELECT dst, created_at::DATE AS day, count(*) AS edges, coalesce(sum(weight), 0)::BIGINT AS total_weight
FROM graph_edges WHERE created_at IS NOT NULL GROUP BY dst, day HAVING count(*) >= 3"""


def stream_edge_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's in-degree and out-degree after streaming all edge changes."""
    job = EdgeDegrees(
        spark, new_checkpoint_path(spark, "stream"), *read_graph(spark, data_dir)
    )
    return _backfill(job, read_table(spark, data_dir, "edge_changes"))


STREAM_EDGE_DEGREES_SQL = f"""
WITH merged AS MATERIALIZED ({EDGE_CHANGES_MERGE_SQL})
SELECT id, (SELECT count(*) FROM merged WHERE src = id) AS out_degree,
    (SELECT count(*) FROM merged WHERE dst = id) AS in_degree
FROM graph_vertices"""


def stream_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each id after streaming all edges."""
    job = IncrementalComponents(spark, new_checkpoint_path(spark, "stream"))
    return _backfill(
        job, read_table(spark, data_dir, "graph_edges").select("src", "dst")
    )


def stream_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's shortest-path distance after streaming all graph text."""
    job = IncrementalDistances(spark, new_checkpoint_path(spark, "stream"))
    return _backfill(
        job, read_table(spark, data_dir, "graph_lines").select("line"), "text"
    )


def _backfill(
    job: StreamJob, feed: DataFrame, file_format: str = "parquet"
) -> DataFrame:
    return job.catch_up(
        replay_as_stream(feed, f"{job.folder}/arrivals", NUM_BATCHES, file_format)
    )
