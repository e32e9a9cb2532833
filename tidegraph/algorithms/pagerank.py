"""The library's standard PageRank, implemented as a vertex program.

Ranks start at 1/N. In each superstep, a vertex that received messages sets its rank to 0.15/N + 0.85
times their sum, and every other vertex keeps its rank. Rank held by a sink or sent to an unknown id is
not redistributed and ranks are not normalised, so the total may be above or below 1. For ranks that
sum to 1, see `stationary`.
"""

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    inline,
    lit,
    log,
    percentile_approx,
    when,
)

from tidegraph.functions.expressions import named
from tidegraph.operators.combiners import SUM
from tidegraph.operators.edge_index import EdgeIndex, edge_index
from tidegraph.operators.graph import Graph, init_vertices
from tidegraph.operators.messaging import no_messages
from tidegraph.operators.packed import Arrays, packed_edges, send_amounts
from tidegraph.operators.pages import PAGE_MESSAGES, PageReader, SpreadPages
from tidegraph.operators.vertex_program import (
    RunOptions,
    RunResult,
    VertexProgram,
    run_vertex_program,
)
from tidegraph.plans.layout import coalesce_to_cores
from tidegraph.plans.lineage import stage, stage_with_metrics
from tidegraph.plans.skew import top_per_group

# Rank update weights, and the thresholds at which a vertex may or must vote to halt.
RESET_PROBABILITY = 0.15
DAMPING = 0.85
RELATIVE_EPSILON = 0.01
MIN_HALT_SUPERSTEP = 10
MAX_HALT_SUPERSTEP = 30

FIXED_ITERATION_OPTIONS = RunOptions(halt="fixed", steps_per_job=6, save_every=6)
CONVERGENCE_OPTIONS = RunOptions(
    halt="vote", last_superstep=MAX_HALT_SUPERSTEP, steps_per_job=6, save_every=6
)


def pagerank(vertices: DataFrame, edges: DataFrame, **kwargs) -> DataFrame:
    """Return `(id, rank)` for every vertex. Keyword arguments are forwarded to `run_pagerank`.

    Without keyword arguments, halt votes and message counts cannot affect the ranks, so the ten
    iterations run on packed edges.
    """
    if kwargs:
        return run_pagerank(vertices, edges, **kwargs).vertices.select("id", "rank")
    graph = Graph(vertices, edges)
    # Map all unknown targets to one sentinel id, so that their edges still count towards the out-degree.
    encoded_edges = graph.encode(
        graph.encode(edges.select("src", "dst"), "src"), "dst", how="left"
    ).fillna({"dst": graph.size})
    with packed_edges(encoded_edges, graph.size + 1) as index:
        ranks = index.run(
            index.degrees,
            partial(_update_ranks, max(graph.size, 1)),
            "rank double",
            options=FIXED_ITERATION_OPTIONS,
        )
    return graph.decode(ranks, "id")


def run_pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    *,
    population: int | None = None,
    weight: str | None = None,
    combine: bool = True,
    page_size: int = PAGE_MESSAGES,
    epsilon: float | None = None,
    options: RunOptions = FIXED_ITERATION_OPTIONS,
) -> RunResult:
    """Run PageRank. Duplicate edges, self-loops and edges to unknown ids are all counted.

    Args:
        population: N in the rank formula. Defaults to the number of vertices.
        weight: edge column used to split each rank. Only edges with a positive weight are counted.
        combine: if false, messages are sent individually and summed by the program. The ranks are the same.
        page_size: maximum number of messages per list passed to the program when `combine` is false.
        epsilon: convergence tolerance, 0.01/N by default. From superstep 10 on, a vertex whose rank
            changed by less than this sends no messages and votes to halt.
        options: `FIXED_ITERATION_OPTIONS` stops before halt votes take effect. `CONVERGENCE_OPTIONS`
            lets them end the run, at superstep 30 at the latest. It is not more accurate: once
            some vertices halt, their neighbours recompute their ranks from partial sums.

    Returns:
        The run result, whose vertices have `id`, `out_degree`, `out_weight`, `rank`, `previous_rank`,
        `received` (message count of the last inbox) and `last_active` (a superstep number).
    """
    graph = Graph(vertices, edges)
    population = max(graph.size if population is None else population, 1)
    epsilon = RELATIVE_EPSILON / population if epsilon is None else epsilon
    encoded_edges = _links(graph, weight, merge_repeats=combine)
    combiner = SUM
    if not combine:
        combiner = SpreadPages(page_size)
        encoded_edges = combiner.number(stage(encoded_edges))
    with edge_index(
        encoded_edges, partitions=options.partitions, vertex_count=graph.size
    ) as index:
        out_totals = index.per_source(
            out_degree="sum(copies)", out_weight="sum(weight)"
        )
        vertex_stats = (
            graph.vertices().join(out_totals, "id", "left").fillna({"out_degree": 0})
        )
        initial_state = init_vertices(
            vertex_stats, rank=1 / population, last_active=0, superstep=-1
        )
        program = _program(index, population, epsilon, combine)
        options = replace(options, ids_checked=True)
        result = run_vertex_program(
            initial_state,
            no_messages(initial_state, "double"),
            program,
            combiner,
            options,
        )
    ranked = graph.decode(result.vertices.drop("superstep"), "id")
    return replace(result, vertices=ranked, pending=graph.decode(result.pending, "id"))


def filter_by_min_rank(ranks: DataFrame, threshold: float) -> DataFrame:
    """Return the rows whose `rank` is at least `threshold`."""
    return ranks.filter(col("rank") >= threshold)


def top_ranked(ranks: DataFrame, group_col: str, count: int) -> DataFrame:
    """Return the top `count` ranks per value of `group_col`, with their position as `place`.

    Ranks that agree to nine digits differ only by summation order, so they are treated as ties and ordered by id.
    """
    return top_per_group(
        ranks, [group_col], [F.round(log("rank"), 9).desc(), "id"], count
    )


def rank_quantiles(
    ranks: DataFrame, permilles: list[int], accuracy: int = 20_000
) -> DataFrame:
    """Return approximate `(permille, rank)` quantiles from a mergeable sketch.

    Each quantile's position is off by at most 1/`accuracy` of the vertices.
    """
    quantiles = percentile_approx(
        "rank", [permille / 1000 for permille in permilles], accuracy
    )
    sketch = coalesce_to_cores(ranks).agg(
        lit(permilles).alias("permille"), quantiles.alias("rank")
    )
    return sketch.select(inline(arrays_zip("permille", "rank")))


def rank_contributions(
    ranked: DataFrame, edges: DataFrame, threshold: float
) -> DataFrame:
    """Return the last iteration's `(id, sender, amount, share)` contributions to ranks of at least `threshold`.

    `ranked` must hold the vertices of an unweighted `run_pagerank` with `FIXED_ITERATION_OPTIONS`.
    """
    ranked = stage(ranked.select("id", "rank", "previous_rank", "out_degree"))
    contributions = stage(
        edges.groupBy("dst", "src")
        .count()
        .join(filter_by_min_rank(ranked, threshold).selectExpr("id AS dst"), "dst")
        .join(ranked.withColumnRenamed("id", "src"), "src")
        .selectExpr(
            "dst AS id", "src AS sender", "count * previous_rank / out_degree AS amount"
        )
    )
    totals = stage(contributions.groupBy("id").agg(F.sum("amount").alias("total")))
    return contributions.join(totals, "id").selectExpr(
        "id", "sender", "amount", "amount / total AS share"
    )


def _links(graph: Graph, weight: str | None, merge_repeats: bool) -> DataFrame:
    """Return encoded `(src, dst, weight, copies)` edges.

    Edges to unknown targets have a null `dst` but still count towards the source's outgoing weight.
    """
    edge_weight = col(weight).cast("double") if weight else lit(1.0)
    edges = graph.raw_edges.select("src", "dst", edge_weight.alias("weight")).filter(
        "weight > 0"
    )
    edges = graph.encode(graph.encode(edges, "src"), "dst", how="left")
    if merge_repeats:
        return edges.groupBy("src", "dst").agg(
            *named(weight="sum(weight)", copies="count(*)")
        )
    return edges.withColumn("copies", lit(1))


def _update_ranks(
    population: int, size: int, edges: Arrays, state: Arrays, inbox: Arrays
) -> tuple[Arrays, Arrays]:
    if state:
        ranks = state["rank"].copy()
        degrees = state["out_degree"]
        ranks[inbox["id"]] = (
            RESET_PROBABILITY / population
            + DAMPING * np.bincount(inbox["id"], inbox["amount"])[inbox["id"]]
        )
    else:
        ranks = np.full(size, 1 / population)
        degrees = np.bincount(inbox["id"], inbox["degree"], size)
    return {"rank": ranks, "out_degree": degrees}, send_amounts(
        edges, ranks / np.maximum(degrees, 1)
    )


def _sum_messages(messages: Column) -> Column:
    return aggregate(messages, lit(0.0), lambda total, msg: total + msg)


def _program(
    index: EdgeIndex, population: int, epsilon: float, combine: bool
) -> VertexProgram:
    new_rank = when(
        col("inbox_size") > 0, RESET_PROBABILITY / population + DAMPING * col("inbox")
    ).otherwise(col("rank"))
    # Track the superstep in a column so that all supersteps reuse the same generated code.
    state_updates = {
        "rank": new_rank,
        "previous_rank": col("rank"),
        "received": col("inbox_size"),
        "superstep": col("superstep") + 1,
    }
    not_converged = F.abs(col("rank") - col("previous_rank")) >= epsilon
    is_active = (col("superstep") < MAX_HALT_SUPERSTEP) & (
        (col("superstep") < MIN_HALT_SUPERSTEP) | not_converged
    )
    vote_updates = {
        "active": is_active,
        "last_active": when(is_active, col("superstep")).otherwise(col("last_active")),
    }
    message_exprs = [
        "dst",
        "rank * weight / out_weight AS msg",
        *([] if combine else ["page"]),
    ]
    return VertexProgram(
        update=lambda delivered, _: delivered.withColumns(state_updates).withColumns(
            vote_updates
        ),
        send=lambda state, _: index.expand(state)
        .filter("active AND dst IS NOT NULL")
        .selectExpr(*message_exprs),
        sent="if(active, out_degree, 0)",
        reader=None if combine else PageReader(read=_sum_messages, merge=F.sum),
    )
