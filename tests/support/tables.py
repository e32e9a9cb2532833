"""Helpers for reading and writing a directory of Parquet tables without Spark."""

from collections import namedtuple
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from tidegraph.sources.tables import SCHEMAS


def arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark, rows, schema: str):
    """Create a DataFrame from literal rows via Arrow, so that reading it needs no Python worker."""
    return spark.createDataFrame(arrow_table(rows, schema), DataType.fromDDL(schema))


def write_tables(directory: Path, **rows_by_table) -> None:
    """Write every table in `SCHEMAS` as Parquet. Tables with no rows given are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), schema),
            directory / f"{name}.parquet",
        )


class Tables:
    """In-memory access to rows by table name, and to the simple graphs derived from them."""

    def __init__(self, folder: str):
        self.folder = folder
        self._rows = {}

    def __getitem__(self, name: str) -> list:
        if name not in self._rows:
            table = pq.read_table(f"{self.folder}/{name}.parquet")
            row_cls = namedtuple(name, table.column_names)
            self._rows[name] = [row_cls(**row) for row in table.to_pylist()]
        return self._rows[name]

    def sql(self, query: str) -> tuple[list[str], list[tuple]]:
        """Run a query in DuckDB and return the column names and rows."""
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{self.folder}/{name}.parquet'"
                )
            result = connection.execute(query)
            return [column[0] for column in result.description], result.fetchall()

    @cached_property
    def ids(self) -> set[str]:
        return {vertex.id for vertex in self["graph_vertices"]}

    @cached_property
    def starts(self) -> set[str]:
        return {start.id for start in self["start_vertices"]} & self.ids

    @cached_property
    def known_edges(self) -> list:
        return [
            edge
            for edge in self["graph_edges"]
            if edge.src in self.ids and edge.dst in self.ids
        ]

    @cached_property
    def arcs(self) -> set[tuple[str, str]]:
        return {
            (edge.src, edge.dst) for edge in self.known_edges if edge.src != edge.dst
        }

    @cached_property
    def successors(self) -> dict[str, set[str]]:
        return self._grouped(self.arcs)

    @cached_property
    def predecessors(self) -> dict[str, set[str]]:
        return self._grouped((dst, src) for src, dst in self.arcs)

    @cached_property
    def neighbours(self) -> dict[str, set[str]]:
        return {
            vertex: self.successors[vertex] | self.predecessors[vertex]
            for vertex in self.ids
        }

    def _grouped(self, pairs) -> dict[str, set[str]]:
        groups = {vertex: set() for vertex in self.ids}
        for key, value in pairs:
            groups[key].add(value)
        return groups
