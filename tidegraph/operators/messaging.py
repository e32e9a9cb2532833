"""Message creation and delivery. Messages are `(dst, msg)` DataFrames, where `msg` can be any type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, nvl2
from pyspark.sql.types import DataType, StructType

from tidegraph.operators.combiners import Combiner
from tidegraph.operators.edge_index import EdgeIndex


def no_messages(vertices: DataFrame, message_type: str) -> DataFrame:
    """Return an empty message DataFrame for these vertices, with payloads of the given DDL type."""
    return vertices.selectExpr(
        "id AS dst", f"CAST(NULL AS {message_type}) AS msg"
    ).limit(0)


def send_along_edges(
    vertices: DataFrame,
    edges: DataFrame | EdgeIndex,
    msg: Column,
    where: Column | str | None = None,
) -> DataFrame:
    """Emit one message per out-edge matching `where`. Both expressions can reference vertex and edge columns.

    Programs that send in every superstep should pass an `EdgeIndex`, so the edges are shuffled only once.
    """
    if isinstance(edges, EdgeIndex):
        joined = edges.expand(vertices)
    else:
        joined = edges.withColumnRenamed("src", "id").join(vertices, "id")
    return (joined if where is None else joined.filter(where)).select(
        "dst", msg.alias("msg")
    )


def route_outbox(vertices: DataFrame, outbox: Column | str = "outbox") -> DataFrame:
    """Explode an `array<struct<dst, msg>>` outbox into `(src, dst, msg)` rows. `dst` can be any id.

    A vertex's outbox may be split across several rows.
    """
    return vertices.select(col("id").alias("src"), inline(outbox))


def deliver(vertices: DataFrame, messages: DataFrame, combiner: Combiner) -> DataFrame:
    """Add each vertex's combined `inbox` and its `inbox_size`. Messages to unknown ids are dropped."""
    return attach_inboxes(vertices, combiner.combine(messages), combiner)


def attach_inboxes(
    vertices: DataFrame, inboxes: DataFrame, combiner: Combiner, how: str = "left"
) -> DataFrame:
    """Join combined inboxes on `id`. Only vertices with no messages get the default; null inboxes are preserved."""
    default = combiner.empty_inbox(inboxes.schema["inbox"].dataType)
    return vertices.join(inboxes, "id", how).withColumns(
        {
            "inbox": nvl2("inbox_size", "inbox", default),
            "inbox_size": F.expr("coalesce(inbox_size, 0)"),
        }
    )


class VertexCreatingJoin:
    """Like `attach_inboxes`, but creates a vertex with all-null state for each unknown id that receives a message.

    Unlike a full outer join, this keeps the output partitioned by `id` and does not reshuffle inputs that
    already are. Its expressions are built once and reused in every superstep.
    """

    def __init__(
        self, state_cols: Sequence[str], inbox_type: DataType, combiner: Combiner
    ):
        state_cols, part_exprs, inbox_expr = (
            [f"`{name}`" for name in state_cols],
            ["inbox_size", "inbox"],
            "_part_1",
        )
        if isinstance(inbox_type, StructType):
            # Flatten the struct: numeric fields allow hash aggregation, while a struct forces sort aggregation.
            part_exprs = [
                "inbox_size",
                "inbox IS NOT NULL",
                *(f"inbox.`{name}`" for name in inbox_type.names),
            ]
            fields = ", ".join(
                f"_part_{i} AS `{name}`" for i, name in enumerate(inbox_type.names, 2)
            )
            inbox_expr = f"if(_part_1, struct({fields}), NULL)"
        part_cols = [f"_part_{i}" for i in range(len(part_exprs))]
        self._held = [
            F.expr(expr)
            for expr in ("id", *state_cols, *(f"NULL AS {name}" for name in part_cols))
        ]
        self._received = [
            F.expr(expr) for expr in ("id", *["NULL"] * len(state_cols), *part_exprs)
        ]
        self._merged = [
            F.expr(f"first({name}, true) AS {name}") for name in state_cols + part_cols
        ]
        self._delivered = [
            F.expr(expr)
            for expr in ("id", *state_cols, "coalesce(_part_0, 0L) AS inbox_size")
        ]
        self._delivered.append(
            nvl2("_part_0", F.expr(inbox_expr), combiner.empty_inbox(inbox_type)).alias(
                "inbox"
            )
        )

    def deliver(self, vertices: DataFrame, inboxes: DataFrame) -> DataFrame:
        """Return `id`, the state columns, `inbox_size` and `inbox` for every vertex and every message recipient."""
        unioned = vertices.select(self._held).union(inboxes.select(self._received))
        return unioned.groupBy("id").agg(*self._merged).select(self._delivered)
