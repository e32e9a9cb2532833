"""Graphs with dictionary-encoded vertex ids, and basic vertex and edge transformations."""

from copy import copy
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from tidegraph.errors import InvalidVerticesError
from tidegraph.functions.expressions import named
from tidegraph.plans.numbering import number_rows

ID_CHECKSUM = "bit_xor(xxhash64(id))"


class Graph:
    """A directed multigraph whose vertices are numbered from 0 in id order.

    Iterative algorithms use the vertex numbers: they are cheap to shuffle, hash and compare regardless
    of id length, and the smallest number maps to the smallest id. `vertices` must be unique on `id`;
    `edges` has `src`, `dst` and any other columns, and may reference unknown ids.

    The id dictionary is a materialized table of known size. Spark broadcasts it only if it is below
    the broadcast threshold; otherwise adaptive query execution splits partitions skewed by hot ids.
    """

    def __init__(
        self, vertices: DataFrame, edges: DataFrame, number_by: str | None = None
    ):
        """Number the vertices, sorting by the optional `number_by` column and then by id."""
        self.spark = vertices.sparkSession
        self.raw_edges = edges
        self._numbered_edges: DataFrame | None = None
        sort_cols = [number_by, "id"] if number_by else ["id"]
        numbered, self.size = number_rows(
            vertices.select(sort_cols), sort_cols, "number"
        )
        self.dictionary = numbered.select("id", "number")
        validate_ids(self.dictionary)

    def with_edges(self, encoded_edges: DataFrame) -> "Graph":
        """Return a copy of the graph with already encoded edges, so that multiple steps encode ids only once."""
        graph = copy(self)
        graph.raw_edges, graph._numbered_edges = (
            self.decode(encoded_edges, "src", "dst"),
            encoded_edges,
        )
        return graph

    def encode(self, df: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
        """Map the ids in `columns` to vertex numbers. Unknown ids drop the row, or become null if `how` is `left`."""
        return _remap_ids(df, columns, self.dictionary.toDF("_from", "_to"), how)

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Map the vertex numbers in `columns`, which must not be null, back to ids."""
        return _remap_ids(df, columns, self.dictionary.toDF("_to", "_from"), "inner")

    def vertices(self) -> DataFrame:
        """Return the number of every vertex, as `id`."""
        return self.dictionary.selectExpr("number AS id")

    def edges(self, *columns: str) -> DataFrame:
        """Return encoded `(src, dst, *columns)` edges between known vertices, including duplicates and self-loops."""
        if self._numbered_edges is not None:
            return self._numbered_edges.select("src", "dst", *columns)
        return self.encode(self.raw_edges.select("src", "dst", *columns), "src", "dst")

    def arcs(self) -> DataFrame:
        """Return the simple directed graph: distinct `(src, dst)` edges without self-loops."""
        return self.edges().filter("src != dst").distinct()

    def pairs(self) -> DataFrame:
        """Return the simple undirected graph: one row per pair of neighbours, with `src < dst`."""
        return canonicalize_edges(self.edges()).distinct()

    def neighbours(self) -> DataFrame:
        """Return the simple undirected graph with each edge in both directions."""
        return symmetrize_edges(self.pairs())

    def for_all_vertices(self, values: DataFrame, **defaults: Any) -> DataFrame:
        """Decode `id` in a DataFrame with at most one row per vertex, filling in missing vertices with defaults."""
        joined = self.dictionary.join(
            values.withColumnRenamed("id", "number"), "number", "left"
        ).drop("number")
        return joined.withColumns(
            {name: coalesce(name, lit(value)) for name, value in defaults.items()}
        )


def _remap_ids(
    df: DataFrame, columns: tuple[str, ...], mapping: DataFrame, how: str
) -> DataFrame:
    output_cols = df.columns
    for column in columns:
        joined = df.withColumnRenamed(column, "_from").join(mapping, "_from", how)
        df = joined.selectExpr(
            *(
                f"_to AS `{name}`" if name == column else f"`{name}`"
                for name in output_cols
            )
        )
    return df


def validate_ids(vertices: DataFrame) -> tuple[int, int | None]:
    """Raise on null or duplicate ids. Return the id count and `ID_CHECKSUM`, for detecting later changes."""
    is_invalid = "id IS NULL OR count > 1"
    agg_exprs = named(
        rows="count(*)",
        checksum=ID_CHECKSUM,
        faults=f"count_if({is_invalid})",
        example=f"min(if({is_invalid}, id, NULL))",
    )
    id_count, checksum, invalid_count, example = (
        vertices.groupBy("id").count().agg(*agg_exprs).first()
    )
    if invalid_count:
        raise InvalidVerticesError(
            f"Vertex ids must be unique and not null; {invalid_count} are not, such as {example!r}."
        )
    return id_count, checksum


def init_vertices(vertices: DataFrame, **state: Any) -> DataFrame:
    """Mark every vertex active and initialize its state from the given constants or Columns."""
    return vertices.withColumns(
        {name: lit(value) for name, value in {**state, "active": True}.items()}
    )


def known_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edges whose endpoints both exist in `vertices`."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            vertices.selectExpr(f"id AS {endpoint}"), endpoint, "left_semi"
        ).select(edges.columns)
    return edges


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge so that `src < dst`."""
    return edges.filter("src != dst").withColumns(
        {"src": least("src", "dst"), "dst": greatest("src", "dst")}
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, in a single scan."""
    attribute_cols = [
        f"`{name}`" for name in edges.columns if name not in ("src", "dst")
    ]
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))",
        *attribute_cols,
    )


def adjacency(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each vertex's sorted `out_edges` adjacency list and its `out_degree`.

    Vertex programs need this representation to modify their own edges. Each list must fit in one
    row, so the rest of the library uses flat edge tables.
    """
    edge = struct(
        "dst", *(name for name in edges.columns if name not in ("src", "dst"))
    )
    edge_lists = edges.groupBy(col("src").alias("id")).agg(
        sort_array(collect_list(edge)).alias("out_edges")
    )
    return (
        vertices.join(edge_lists, "id", "left")
        .withColumn("out_edges", coalesce("out_edges", array()))
        .withColumn("out_degree", size("out_edges").cast("bigint"))
    )
