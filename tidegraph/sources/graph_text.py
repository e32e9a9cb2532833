"""Graph text: a tab-separated file that mixes vertices, seeds and weighted edges.

# a comment
id                      declares a vertex
id <TAB> cost           is a seed
id <TAB> dst <TAB> weight   is a directed edge
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, element_at, lit, size, when

from tidegraph.functions.fields import join_fields, parse_integer, split_fields

# Text format: lines to skip, field counts, and the delimiters that a field must not contain.
BLANK_OR_COMMENT_PATTERN = r"^\s*+(#|\z)"
SEED_FIELD_COUNT = 2
EDGE_FIELD_COUNT = 3
SEPARATOR_PATTERN = r"[\t\n\r]"


class SeededGraph(NamedTuple):
    """A graph and its seeds: `vertices(id)`, `edges(src, dst, weight)` and `seeds(id, cost)`."""

    vertices: DataFrame
    edges: DataFrame
    seeds: DataFrame


def scan_graph_text(lines: DataFrame) -> DataFrame:
    """Drop blank lines and comments, and split the remaining lines into `fields`."""
    return lines.filter(~col("line").rlike(BLANK_OR_COMMENT_PATTERN)).withColumn(
        "fields", split_fields("line")
    )


def parse_graph_text(lines: DataFrame) -> DataFrame:
    """Add `kind`, `id`, `dst` and `amount` to every line that is neither blank nor a comment.

    `kind` is `edge` for three fields and `seed` for two, or `rejected` if the last field of such a line
    is not a 64-bit integer. It is `vertex` for any other field count.
    """
    field_count = size("fields")
    has_amount = field_count.isin(SEED_FIELD_COUNT, EDGE_FIELD_COUNT)
    kind = (
        when(~has_amount, "vertex")
        .when(col("amount").isNull(), "rejected")
        .when(field_count == EDGE_FIELD_COUNT, "edge")
        .otherwise("seed")
    )
    return (
        scan_graph_text(lines)
        .withColumn("amount", when(has_amount, parse_integer(element_at("fields", -1))))
        .withColumn("kind", kind)
        .selectExpr(
            *lines.columns,
            "kind",
            "fields[0] AS id",
            "if(kind = 'edge', fields[1], NULL) AS dst",
            "amount",
        )
    )


def build_seeded_graph(parsed_lines: DataFrame) -> SeededGraph:
    """Build a graph from parsed lines. The first field of each valid line declares a vertex; edge targets do not."""
    return SeededGraph(
        vertices=parsed_lines.filter("kind != 'rejected'").select("id").distinct(),
        edges=parsed_lines.filter("kind = 'edge'").selectExpr(
            "id AS src", "dst", "amount AS weight"
        ),
        seeds=parsed_lines.filter("kind = 'seed'").selectExpr("id", "amount AS cost"),
    )


def format_graph_text(graph: SeededGraph) -> DataFrame:
    """Serialize a graph as `(kind, line)` rows, dropping anything that the format cannot represent.

    This drops ids that would not round-trip, edges with a null weight, and edges and seeds that would
    declare a vertex that is not in the graph. A null cost is written as 0.
    """
    vertices = graph.vertices.select("id").filter(_is_writable_id("id"))
    edges = (
        graph.edges.filter(_is_writable_id("dst") & col("weight").isNotNull())
        .withColumnRenamed("src", "id")
        .join(vertices, "id", "left_semi")
    )
    seeds = graph.seeds.join(vertices, "id", "left_semi").fillna({"cost": 0})
    return (
        _format_lines(vertices, "vertex", "id")
        .union(_format_lines(edges, "edge", "id", "dst", "weight"))
        .union(_format_lines(seeds, "seed", "id", "cost"))
    )


def _is_writable_id(column: str) -> Column:
    return ~col(column).rlike(f"{BLANK_OR_COMMENT_PATTERN}|{SEPARATOR_PATTERN}")


def _format_lines(df: DataFrame, kind: str, *fields: str) -> DataFrame:
    return df.select(lit(kind).alias("kind"), join_fields(*fields).alias("line"))
