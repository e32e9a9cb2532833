"""Vertex programs defined by a per-vertex Python function."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tidegraph.operators.messaging import route_outbox
from tidegraph.operators.vertex_program import VertexProgram
from tidegraph.plans.python_rows import map_tuples

Vertex = dict[str, Any]
Outbox = Iterable[tuple[Any, Any]]


def python_program(
    compute: Callable[[Vertex, Any, int], tuple[Vertex, Outbox]],
    message_type: str,
    streamed: bool = False,
) -> VertexProgram:
    """Build a program from `compute(vertex, inbox, superstep)`, which returns `(vertex, [(dst, msg), ...])`.

    A vertex is a dict of its columns, which must include `active`. The function may modify any
    value except `id`, including an `out_edges` list, and may send to any id. `message_type` is the DDL
    type of `msg`. The messages a vertex sent most recently are kept in its `outbox` column.

    Vertices and their edge lists stay in the same partitions across supersteps; only messages
    are shuffled.

    A `streamed` program must be run with `Pages`. Its inbox is an iterator over the uncombined messages,
    with only a few pages in memory at a time regardless of inbox size. A single call still has to read
    the whole inbox. If that is too slow, use a `FoldCombiner` to distribute the aggregation across tasks.

    Rows are transferred to Python in Arrow batches. Programs written with Column expressions stay in
    the JVM and are several times faster.
    """

    def update(vertices_with_inbox: DataFrame, superstep: int) -> DataFrame:
        state_schema = vertices_with_inbox.drop(
            "inbox", "inbox_size", "outbox"
        ).schema.toNullable()
        columns = state_schema.names
        msg_schema = (
            StructType()
            .add("dst", state_schema["id"].dataType)
            .add("msg", DataType.fromDDL(message_type))
        )

        def compute_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for inbox, *values in (
                _merge_message_pages(rows, 1 + columns.index("id"))
                if streamed
                else rows
            ):
                vertex = dict(zip(columns, values, strict=True))
                original_id = vertex["id"]
                vertex, outbox = compute(vertex, inbox, superstep)
                if vertex["id"] != original_id:
                    raise ValueError(
                        f"Vertex ids are read-only, but {original_id!r} became {vertex['id']!r}."
                    )
                yield *(vertex[name] for name in columns), [
                    (dst, msg) for dst, msg in outbox
                ]

        output_schema = StructType(
            [*state_schema, StructField("outbox", ArrayType(msg_schema))]
        )
        input_df = (
            vertices_with_inbox.sortWithinPartitions("id")
            if streamed
            else vertices_with_inbox
        )
        return map_tuples(
            input_df.select("inbox", *columns), compute_partition, output_schema
        )

    return VertexProgram(
        update,
        send=lambda vertices, _: route_outbox(vertices),
        sent="size(outbox)",
        opaque=True,
    )


def _merge_message_pages(rows: Iterator[tuple], id_index: int) -> Iterator[tuple]:
    """Merge each vertex's consecutive rows into one, lazily chaining the message pages in their first field."""
    for _, vertex_rows in groupby(rows, itemgetter(id_index)):
        first_page, *values = next(vertex_rows)
        yield chain(
            first_page, chain.from_iterable(map(itemgetter(0), vertex_rows))
        ), *values
