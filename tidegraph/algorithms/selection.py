"""Maximal independent set, maximal matching and greedy graph colouring.

Ties are broken by vertex hashes, so results depend on `seed` but not on partitioning.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, min_by, struct

from tidegraph.algorithms.directed import with_predecessor_counts
from tidegraph.functions.chance import random_bits
from tidegraph.operators.combiners import AggregateCombiner
from tidegraph.operators.edge_index import EdgeIndex, edge_index
from tidegraph.operators.graph import Graph, init_vertices, known_edges
from tidegraph.operators.messaging import no_messages, send_along_edges
from tidegraph.operators.vertex_program import (
    FIXED_POINT_OPTIONS,
    VertexProgram,
    run_vertex_program,
)
from tidegraph.plans.layout import MIN_PARTITION_ROWS
from tidegraph.plans.lineage import LoopState, stage

UNCOLORED = 2**31 - 1
NO_COLORS = "CAST(array() AS array<int>)"
CAN_FALL = "NOT settled AND size(taken) < color"


def maximal_independent_set(graph: Graph, seed: int = 0) -> DataFrame:
    """Return `(id, chosen, leader)`. No two chosen vertices are adjacent; all others have an adjacent chosen `leader`.

    Runs the greedy algorithm in a random vertex order, which converges in a logarithmic number of supersteps
    (Blelloch, Fineman and Shun, 2012). Each vertex sends its decision once, to its neighbours later in that order.
    """
    neighbours = stage(graph.neighbours())
    decision = "coalesce(chosen, CASE WHEN inbox THEN false WHEN waiting = inbox_size THEN true END)"
    update_exprs = [
        "waiting - inbox_size AS waiting",
        f"{decision} AS chosen",
        f"{decision} IS DISTINCT FROM chosen AS active",
    ]
    oriented_edges = neighbours.filter(
        random_bits(seed, "src") < random_bits(seed, "dst")
    )
    with edge_index(oriented_edges, vertex_count=graph.size) as index:
        initial = init_vertices(
            with_predecessor_counts(graph, index), chosen=lit(None).cast("boolean")
        )
        program = VertexProgram(
            update=lambda state_with_inbox, _: state_with_inbox.selectExpr(
                "id", *update_exprs
            ),
            send=lambda state, _: send_along_edges(
                state, index, col("chosen"), where="active"
            ),
        )
        any_chosen = AggregateCombiner(F.max, default=False)
        final = run_vertex_program(
            initial,
            no_messages(initial, "boolean"),
            program,
            any_chosen,
            FIXED_POINT_OPTIONS,
        ).vertices
    chosen = stage(final.filter("chosen").selectExpr("id AS src"))
    leader_candidates = neighbours.join(chosen, "src", "left_semi").union(
        chosen.select("src", "src")
    )
    leaders = leader_candidates.groupBy(expr("dst AS id")).agg(
        F.min("src").alias("leader")
    )
    return graph.decode(
        leaders.selectExpr("id", "id = leader AS chosen", "leader"), "id", "leader"
    )


def maximal_matching(graph: Graph, seed: int = 0) -> DataFrame:
    """Return a maximal set of `(src, dst)` edges in which each source and each destination appears at most once.

    In each round, every unmatched source proposes along a random edge and every destination accepts one proposal.
    Edges with a matched source or destination are then removed, so each round is smaller than the previous one.
    """
    loop = LoopState()
    edges, metrics = loop.advance(graph.arcs(), staged=True)
    matches = [edges.limit(0)]
    while metrics["rows"]:
        priority = random_bits(seed + len(matches), "src", "dst")
        proposals = edges.groupBy("src").agg(min_by("dst", priority).alias("dst"))
        accepted = stage(
            proposals.groupBy("dst").agg(min_by("src", priority).alias("src"))
        )
        matches.append(accepted)
        unmatched = edges.join(accepted.select("src"), "src", "left_anti").join(
            accepted.select("dst"), "dst", "left_anti"
        )
        edges, metrics = loop.advance(unmatched, staged=True)
    return graph.decode(reduce(DataFrame.unionByName, matches), "src", "dst")


def greedy_coloring(graph: Graph, seed: int = 0) -> DataFrame:
    """Return `(id, color)`. Adjacent vertices differ, and each vertex has a neighbour of every lower colour.

    In each round, every vertex with an available colour below its own bids for one. A bidder with r
    higher-priority adjacent bidders picks its available colour at index r, so a whole clique is coloured
    in one round. If neighbours bid for the same colour, the higher priority wins. Colours only decrease,
    and the algorithm stops when no colour can decrease further.

    A vertex is settled once its settled neighbours hold all colours below its own. It notifies its neighbours
    once and is then pruned from the graph, so the cost of later rounds depends only on the unsettled vertices.
    """
    neighbours = stage(graph.neighbours())
    loop = LoopState()
    # Prioritise by degree, so that no vertex has more than sqrt(2m) higher-priority neighbours.
    priority = struct("count", random_bits(seed, "src").alias("luck"), "src").alias(
        "rank"
    )
    priorities = stage(neighbours.groupBy("src").count().select("src", priority))
    ranked_edges = neighbours.join(priorities.toDF("src", "own"), "src").join(
        priorities.toDF("dst", "other"), "dst"
    )
    edges = ranked_edges.selectExpr("src", "dst", "own > other AS outranks")
    settled_batches = []
    state = priorities.selectExpr(
        "src AS id",
        f"{UNCOLORED} AS color",
        "false AS settled",
        f"{NO_COLORS} AS fixed",
        f"{NO_COLORS} AS taken",
    )
    while True:
        with edge_index(edges) as index:
            state, num_bidders = _run_coloring_rounds(
                index, loop.defer(state.repartition("id")), loop
            )
        if not num_bidders:
            return graph.for_all_vertices(
                reduce(DataFrame.union, settled_batches, state.select("id", "color")),
                color=0,
            )
        settled_batches.append(stage(state.filter("settled").select("id", "color")))
        state = stage(state.filter("NOT settled"))
        edges = known_edges(state, index.edges)


def _run_coloring_rounds(
    index: EdgeIndex, state: DataFrame, loop: LoopState
) -> tuple[DataFrame, int]:
    """Run rounds until no bidders remain or the index is worth shrinking. Return the state and the bidder count."""
    while True:
        colors = loop.defer(_hold_bids(index, state, loop))
        state, metrics = loop.advance(
            _collect_neighbour_colors(index, colors),
            bidders=f"count_if({CAN_FALL})",
            settled="count_if(settled)",
        )
        if not metrics["bidders"] or (
            2 * metrics["settled"] >= metrics["rows"]
            and index.count > MIN_PARTITION_ROWS
        ):
            return state, metrics["bidders"]


def _hold_bids(index: EdgeIndex, state: DataFrame, loop: LoopState) -> DataFrame:
    """Run one round of bidding and return `(id, color, settled, fixed, settling)`."""
    bidders = state.filter(CAN_FALL)
    outranking_edges = index.expand(bidders).filter("outranks")
    rival_counts = outranking_edges.groupBy(expr("dst AS id")).agg(
        expr("int(count(*)) AS rivals")
    )
    available_colors = (
        "array_except(sequence(0, least(color - 1, size(taken) + rivals)), taken)"
    )
    bids = bidders.join(rival_counts, "id", "left").fillna({"rivals": 0})
    bids = loop.defer(
        bids.selectExpr(
            "id", f"{available_colors}[rivals % size({available_colors})] AS bid"
        )
    )
    higher_priority_bids = (
        index.expand(bids).filter("outranks").groupBy(expr("dst AS id"))
    )
    bids_with_claims = bids.join(
        higher_priority_bids.agg(collect_set("bid").alias("claimed")), "id", "left"
    )
    winning_bids = bids_with_claims.filter(
        "array_contains(claimed, bid) IS NOT TRUE"
    ).select("id", "bid")
    colors = state.join(winning_bids, "id", "left").selectExpr(
        "id", "coalesce(bid, color) AS color", "settled", "fixed"
    )
    return colors.selectExpr(
        "*",
        "NOT settled AND size(filter(fixed, other -> other < color)) = color AS settling",
    )


def _collect_neighbour_colors(index: EdgeIndex, colors: DataFrame) -> DataFrame:
    """Return `(id, color, settled, fixed, taken)`: lower colours of settled (`fixed`) and all (`taken`) neighbours."""
    # Encode a final colour as its bitwise complement, so that a negative value marks it as final.
    colors_agg = expr("collect_set(if(settling, ~color, color)) AS news")
    neighbour_colors = (
        index.expand(colors)
        .filter("NOT settled")
        .groupBy(expr("dst AS id"))
        .agg(colors_agg)
    )
    received = f"coalesce(news, {NO_COLORS})"

    def filter_lower(colors_expr: str) -> str:
        return f"if(settled, {NO_COLORS}, filter({colors_expr}, other -> other >= 0 AND other < color))"

    return (
        colors.join(neighbour_colors, "id", "left")
        .withColumn("settled", expr("settled OR settling"))
        .withColumn(
            "fixed",
            expr(
                filter_lower(
                    f"array_union(fixed, transform({received}, other -> ~other))"
                )
            ),
        )
        .selectExpr(
            "id",
            "color",
            "settled",
            "fixed",
            f"{filter_lower(f'array_union(fixed, {received})')} AS taken",
        )
    )
