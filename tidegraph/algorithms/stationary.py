"""Standard PageRank, run to convergence, and HITS hub and authority scores."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tidegraph.algorithms.pagerank import DAMPING
from tidegraph.operators.edge_index import EdgeIndex, edge_index
from tidegraph.operators.graph import Graph
from tidegraph.operators.packed import Arrays, packed_edges, send_amounts
from tidegraph.plans.lineage import (
    LoopState,
    checkpoint_with_metrics,
    stage_with_metrics,
)

RESCALE_THRESHOLD = 1e200


def converged_pagerank(
    graph: Graph, tolerance: float = 1e-3, start_from: DataFrame | None = None
) -> DataFrame:
    """Return `(id, rank)`, the stationary distribution of the random surfer model. The ranks sum to 1.

    Ranks are proportional to the solution of `mass = 1 + 0.85 * inflow`. Each vertex tracks its
    `residual` in that equation and pushes it only while it exceeds a threshold, so converged regions of
    the graph stop sending messages. When no residual exceeds r, the relative error of every mass is at
    most r, which guarantees the relative `tolerance` for each vertex.

    `start_from` is an optional warm start: the `(id, rank)` of an earlier version of the graph. Residuals
    then arise only around the edges that changed.
    """
    # Normalising can double the relative error.
    residual_limit = tolerance / (2 + tolerance)
    with packed_edges(graph.edges(), graph.size) as index:
        initial = graph.vertices().join(
            index.degrees.toDF("id", "out_degree"), "id", "left"
        )
        if start_from is None:
            initial = initial.withColumn("mass", lit(1.0))
        else:
            initial = _with_mass(
                initial, graph.encode(start_from.select("id", "rank"), "id")
            )
        masses = index.run(
            initial.fillna({"out_degree": 0}),
            partial(_push_residuals, residual_limit),
            "mass double",
        )
        masses, metrics = stage_with_metrics(masses, total="sum(mass)")
    return graph.decode(
        masses.select("id", (col("mass") / metrics["total"]).alias("rank")), "id"
    )


def hubs_and_authorities(graph: Graph, iterations: int = 10) -> DataFrame:
    """Return `(id, hub, authority)` from Kleinberg's HITS algorithm, with each score column normalised to sum to 1."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1.")
    with edge_index(graph.arcs()) as forward:
        backward, loop = forward.reversed(), LoopState()
        hubs = forward.per_source(score="1D")
        for _ in range(iterations - 1):
            authorities = loop.defer(_propagate_scores(forward, hubs), cache=False)
            hubs, metrics = loop.advance(
                _propagate_scores(backward, authorities),
                total="coalesce(sum(score), 1)",
            )
            # Scaling commutes with summation, so rescale only when the scores risk overflowing.
            if metrics["total"] > RESCALE_THRESHOLD:
                hubs = hubs.withColumn("score", col("score") / metrics["total"])
        authorities = _normalize_scores(_propagate_scores(forward, hubs))
        hubs = _normalize_scores(_propagate_scores(backward, authorities))
    scores = hubs.toDF("id", "hub").join(
        authorities.toDF("id", "authority"), "id", "full"
    )
    return graph.for_all_vertices(scores, hub=0.0, authority=0.0)


def _push_residuals(
    limit: float, size: int, edges: Arrays, state: Arrays, inbox: Arrays
) -> tuple[Arrays, Arrays]:
    if state:
        residual = state["residual"] + np.bincount(inbox["id"], inbox["amount"], size)
        pushed = np.where(abs(residual) > limit, residual, 0)
        state = state | {"mass": state["mass"] + pushed, "residual": residual - pushed}
    else:
        pushed = inbox["mass"]
        state = {
            "out_degree": inbox["out_degree"],
            "mass": pushed,
            "residual": 1 - pushed,
        }
    return state, send_amounts(
        edges, DAMPING * pushed / np.maximum(state["out_degree"], 1)
    )


def _propagate_scores(index: EdgeIndex, scores: DataFrame) -> DataFrame:
    return (
        index.expand(scores).groupBy(expr("dst AS id")).agg(expr("sum(score) AS score"))
    )


def _normalize_scores(scores: DataFrame) -> DataFrame:
    scores, metrics = checkpoint_with_metrics(scores, total="sum(score)")
    return scores.withColumn("score", col("score") / metrics["total"])


def _with_mass(vertices: DataFrame, ranks: DataFrame) -> DataFrame:
    """Convert normalised ranks to masses. The scale factor comes from summing the mass equation over all vertices."""
    ranked, metrics = checkpoint_with_metrics(
        vertices.join(ranks, "id", "left").fillna({"rank": 0.0}),
        leaving=f"sum(if(out_degree IS NULL, rank, (1 - {DAMPING}D) * rank))",
    )
    scale = metrics["rows"] / metrics["leaving"] if metrics["leaving"] else 0.0
    return ranked.withColumn("mass", col("rank") * scale).drop("rank")
