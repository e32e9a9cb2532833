"""Example vertex programs and combiners that demonstrate each of the library's extension points."""

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidegraph.operators.combiners import FoldCombiner
from tidegraph.operators.edge_index import EdgeIndex
from tidegraph.operators.messaging import send_along_edges
from tidegraph.operators.python_program import Outbox, Vertex, python_program
from tidegraph.operators.vertex_program import VertexProgram


def token_sharing_program(
    index: EdgeIndex, growing_reserve: bool = False
) -> VertexProgram:
    """Build a program that splits each vertex's integer `tokens` evenly among its `degree` out-edges and a reserve.

    The reserve is one share, or `superstep` shares if `growing_reserve` is set. Use with `SUM`.
    """

    def update(state_with_inbox: DataFrame, superstep: int) -> DataFrame:
        reserve = superstep if growing_reserve else 1
        share = (
            f"if(degree > 0, greatest((tokens + inbox) DIV (degree + {reserve}), 0), 0)"
        )
        updates = {
            "share": share,
            "tokens": f"tokens + inbox - {share} * degree",
            "active": f"{share} > 0",
        }
        return state_with_inbox.withColumns(
            {name: F.expr(expr) for name, expr in updates.items()}
        )

    return VertexProgram(
        update,
        send=lambda state, _: send_along_edges(
            state, index, col("share"), where="active"
        ),
        sent="if(active, degree, 0)",
        reads=("tokens", "degree", "share", "active"),
    )


def max_value_program(index: EdgeIndex) -> VertexProgram:
    """Build a program that tracks the maximum value seen in `best` and propagates each increase. Use with `MAX`.

    Initially active vertices also send their value in superstep 0. `last_rise` is the last superstep in
    which `best` increased; the vertex stays active for that superstep and the next.
    """

    def update(state_with_inbox: DataFrame, superstep: int) -> DataFrame:
        increased = "greatest(best, inbox) IS DISTINCT FROM best"
        updates = {
            "best": "greatest(best, inbox)",
            "last_rise": f"if({increased}, {superstep}, last_rise)",
            "speaks": (
                f"{increased} OR active AND best IS NOT NULL"
                if superstep == 0
                else increased
            ),
            "active": f"{increased} OR last_rise <=> {superstep - 1}",
        }
        return state_with_inbox.withColumns(
            {name: F.expr(expr) for name, expr in updates.items()}
        )

    return VertexProgram(
        update,
        send=lambda state, _: send_along_edges(
            state, index, col("best"), where="speaks"
        ),
    )


def _keep_mutual_links(
    vertex: Vertex, inbox: Iterator[dict[str, Any]], superstep: int
) -> tuple[Vertex, Outbox]:
    if superstep == 0:
        message = {"caller": vertex["id"]}
    elif superstep == 1:
        targets = {edge["dst"] for edge in vertex["out_edges"]} - {vertex["id"]}
        mutual_ids = targets.intersection(msg["caller"] for msg in inbox)
        weights_by_dst = {
            edge["dst"]: [] for edge in vertex["out_edges"] if edge["dst"] in mutual_ids
        }
        for edge in vertex["out_edges"]:
            if edge["dst"] in weights_by_dst and edge["weight"] is not None:
                weights_by_dst[edge["dst"]].append(edge["weight"])
        vertex["out_edges"] = [
            {"dst": dst, "weight": min(ws, default=None)}
            for dst, ws in weights_by_dst.items()
        ]
        message = {"degree": len(weights_by_dst)}
    else:
        return {
            **vertex,
            "received": sum(msg["degree"] for msg in inbox),
            "active": False,
        }, []
    return vertex, [(edge["dst"], message) for edge in vertex["out_edges"]]


def _merge_top_three(values: list[int], more: list[int | None]) -> list[int]:
    return sorted({*values, *more} - {None}, reverse=True)[:3]


MUTUAL_LINKS_MESSAGE_SCHEMA = "struct<caller: string, degree: bigint>"

#: Each vertex reduces its `out_edges` to one edge per mutual link and sums those neighbours' new degrees in
#: `received`. Halts after superstep 2. Use with `Pages`.
MUTUAL_LINKS_PROGRAM = python_program(
    _keep_mutual_links, MUTUAL_LINKS_MESSAGE_SCHEMA, streamed=True
)

#: Keeps the three largest distinct payloads, in descending order.
TOP_THREE_COMBINER = FoldCombiner(
    default=list,
    add=lambda values, msg: _merge_top_three(values, [msg]),
    merge=_merge_top_three,
    dtype="array<bigint>",
)
