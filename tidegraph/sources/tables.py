"""Schemas and readers for the tables in a graph data folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # A raw article dump, and whole-article edits to it.
    "article_lines": "line_no bigint, line string",
    "article_updates": "update_id bigint, edited_at timestamp_ntz, line string",
    # A weighted graph and its seeds as raw graph text.
    "graph_lines": "line_no bigint, line string",
    # A stored directed multigraph, and the tables that reference its vertices.
    "graph_vertices": (
        "id string, zone_name string, score bigint, active boolean, features array<float>, "
        "profile struct<joined_at: timestamp_ntz, credit: decimal(12,2), tags: array<string>>"
    ),
    "graph_edges": "src string, dst string, weight bigint, created_at timestamp_ntz",
    "edge_changes": (
        "change_id bigint, changed_at timestamp_ntz, change_kind string, src string, dst string, weight bigint"
    ),
    "vertex_messages": "msg_id bigint, dst string, sender string, msg bigint, sent_at timestamp_ntz",
    "vertex_topics": "label_id bigint, id string, topic string, held_out boolean",
    "route_requests": "request_id bigint, src string, dst string",
    "start_vertices": "id string, cost bigint",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the vertices and edges of the stored graph."""
    return read_table(spark, data_dir, "graph_vertices"), read_table(
        spark, data_dir, "graph_edges"
    )
