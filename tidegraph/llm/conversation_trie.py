"""The prefix trie of a set of conversations: where they branch, and how much their shared openings save.

Every distinct sequence of first turns is a node, from the root, which has no turns. A conversation is a
*member* of all nodes that it starts with. A node is named by its `depth` and its smallest member, `conv_id`.

Texts are read once, whole however long they are, and never shuffled: a node is known by a 128-bit fingerprint
of its turns. Openings that a large share of the conversations have, and conversations with a large share of the
turns, are spread over all tasks. Totals over subtrees come from `centroid_rollup`.

Turns are ordered by `turn`, null first. Rows with the same number are all turns, repeated rows too, ordered by
their fingerprints. A null role or text counts as empty, and rows without a `conv_id` belong to no conversation.
Without conversations there is no node, not even a root. Other columns play no part, whatever their names.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
    row_number,
    shiftright,
    struct,
    zeroifnull,
)

from tidegraph.functions.expressions import named
from tidegraph.llm.centroid_rollup import TASK_NODES, Tree, subtree_totals
from tidegraph.llm.corpus import corpus_job, fingerprint, null_to_empty
from tidegraph.plans.lineage import stage
from tidegraph.plans.skew import salted_join

# One task orders the turns of a conversation that share all but the low bits of their number.
SECTION_BITS = 16


class PrefixTrie(NamedTuple):
    """The trie as two stored tables.

    Attributes:
        nodes: `conv_id` and `depth`; `parent_conv_id`, null at the root; `n_convs`, the members; `n_children`;
            `n_leaves`, the childless nodes of the subtree; and `saved_tokens`, what storing each turn of the
            subtree once saves: the sum of its nodes' `n_convs - 1` times the tokens of their last text.
        ends: for every conversation, as `member`, the `conv_id` and `depth` of the node at which it ends.
            Members of one node are copies; a node with children is the opening of longer conversations.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    tokens: Callable[[Column], Column] = octet_length,
    task_nodes: int = TASK_NODES,
) -> PrefixTrie:
    """The trie of `(conv_id, turn, role, text)` rows.

    Args:
        conversations: further `conv_id`s. Those without any turn end at the root.
        tokens: the size of a text; by default its UTF-8 bytes.
        task_nodes: the most nodes that one task should hold. It does not change the result.
    """
    with corpus_job(turns.sparkSession) as keep:
        steps = stage(_build_path_steps(turns, conversations, tokens))
        nodes = stage(_build_nodes(steps))
        totals = subtree_totals(
            Tree(nodes, steps), ["n_leaves", "saved_tokens"], task_nodes
        )

        names = nodes.selectExpr(
            "node", "parent", "path AS conv_id", "depth", "n_convs", "n_children"
        )
        linked = salted_join(
            names,
            nodes.selectExpr("node AS parent", "path AS parent_conv_id"),
            ["parent"],
            "node",
        )
        counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
        last_steps = steps.filter("depth = length").selectExpr("path AS member", "node")
        return PrefixTrie(
            keep(
                linked.join(totals, "node").select(
                    "conv_id", "depth", "parent_conv_id", *counts
                )
            ),
            keep(
                salted_join(
                    last_steps,
                    names.select("node", "conv_id", "depth"),
                    ["node"],
                    "member",
                ).drop("node")
            ),
        )


def _build_path_steps(
    turns: DataFrame,
    conversations: DataFrame | None,
    tokens: Callable[[Column], Column],
) -> DataFrame:
    """`(path, depth, length, tokens, node, parent)`: every conversation's way through the trie, from the root."""
    role = null_to_empty("role")
    text = null_to_empty("text")
    hashed = stage(
        turns.filter("conv_id IS NOT NULL").select(
            col("conv_id").alias("path"),
            "turn",
            struct(shiftright("turn", SECTION_BITS).alias("number")).alias("section"),
            fingerprint(concat_ws(":", octet_length(role), role, text)).alias(
                "content"
            ),
            tokens(text).cast("bigint").alias("tokens"),
        )
    )
    numbered = stage(_number_turns(hashed))
    walked = _prefix_fingerprints(numbered)

    roots = numbered.filter("depth = 1").select("path", "length")
    if conversations is not None:
        listed = conversations.filter("conv_id IS NOT NULL").selectExpr("conv_id", "0L")
        roots = roots.union(listed).groupBy("path").agg(F.max("length").alias("length"))
    return walked.union(
        roots.selectExpr(
            "path", "0L", "length", "0L", _concat_longs_expr("0L", "0L"), "NULL"
        )
    )


def _number_turns(turns: DataFrame) -> DataFrame:
    """Replace `turn` by `depth`, which counts from 1, and add the conversation's `length`."""
    sections = turns.groupBy("path", "section").count()
    sections = sections.select(
        _section_key(),
        coalesce(F.sum("count").over(_preceding_sections_window()), lit(0)).alias(
            "before"
        ),
        F.sum("count").over(Window.partitionBy("path")).alias("length"),
    )
    place = row_number().over(Window.partitionBy("slot").orderBy("turn", "content"))
    numbered = (
        turns.select("*", _section_key())
        .join(sections, "slot")
        .withColumn("depth", col("before") + place)
    )
    return numbered.drop("slot", "turn", "before")


def _prefix_fingerprints(turns: DataFrame) -> DataFrame:
    """A node's fingerprint is the exclusive or of one hash per turn and depth, so it is a running aggregate."""
    digest = "sha2(concat(content, binary(string(depth))), 256)"
    halves = {
        half: expr(f"bigint(conv(substring({digest}, {start}, 16), 16, -10))")
        for half, start in (("high", 1), ("low", 17))
    }
    turns = turns.withColumns(halves).drop("content")
    sections = turns.groupBy("path", "section").agg(
        *(bit_xor(half).alias(half) for half in halves)
    )
    before = (
        bit_xor(half).over(_preceding_sections_window()).alias(f"{half}_before")
        for half in halves
    )
    later_sections = sections.select(_section_key(), *before).dropna()

    so_far = Window.partitionBy("slot").orderBy("depth")
    running = {
        half: bit_xor(half).over(so_far).bitwiseXOR(zeroifnull(f"{half}_before"))
        for half in halves
    }
    summed = turns.select("*", _section_key()).join(later_sections, "slot", "left")
    return summed.withColumns(
        {f"{half}_sum": value for half, value in running.items()}
    ).selectExpr(
        "path",
        "depth",
        "length",
        "tokens",
        f"{_concat_longs_expr('high_sum', 'low_sum')} AS node",
        f"{_concat_longs_expr('high_sum ^ high', 'low_sum ^ low')} AS parent",
    )


def _build_nodes(steps: DataFrame) -> DataFrame:
    """The nodes of the `Tree`, each with its own part of `n_leaves` and `saved_tokens`.

    Choosing centroids needs subtree sizes. Every node counts for its smallest member, so the nodes that count
    for a conversation are the last ones of its path, and each member knows how many it brings to a subtree.
    """
    owned = steps.groupBy("node").agg(*named(path="min(path)", depth="min(depth)"))
    ranges = owned.groupBy("path").agg(*named(first="min(depth)", last="max(depth)"))
    stretches = ranges.selectExpr(
        "path",
        "first",
        f"explode(sequence(0, shiftright(last, {SECTION_BITS}))) AS stretch",
    )
    members = steps.withColumn("stretch", shiftright("depth", SECTION_BITS))
    members = members.join(stretches, ["path", "stretch"], "left")
    nodes = members.groupBy("node", "parent", "depth", "tokens").agg(
        *named(
            path="min(path)",
            n_convs="count(*)",
            n_children="count_if(first <= depth + 1 AND depth < length)",
            size="sum(nvl2(first, length - greatest(first, depth) + 1, 0))",
        )
    )
    own_parts = named(
        n_leaves="if(n_children = 0, 1L, 0L)", saved_tokens="(n_convs - 1) * tokens"
    )
    return nodes.select(
        "*", *own_parts, *named(top=_concat_longs_expr("0L", "0L"))
    ).drop("tokens")


def _section_key() -> Column:
    # With one struct as the key, no layout by conversation is ever reused, which would gather all its sections.
    return struct("path", "section").alias("slot")


def _preceding_sections_window() -> WindowSpec:
    return (
        Window.partitionBy("path")
        .orderBy("section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _concat_longs_expr(high: str, low: str) -> str:
    return f"unhex(concat(lpad(hex({high}), 16, '0'), lpad(hex({low}), 16, '0')))"
