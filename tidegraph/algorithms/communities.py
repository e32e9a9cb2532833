"""Community detection and balanced partitioning for undirected graphs."""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tidegraph.algorithms.components import label_groups, relabel_edges
from tidegraph.functions.chance import random_bits, uniform
from tidegraph.functions.expressions import named
from tidegraph.operators.edge_index import EdgeIndex, edge_index
from tidegraph.operators.graph import Graph, symmetrize_edges
from tidegraph.plans.lineage import (
    LoopState,
    checkpoint,
    repeat,
    stage,
    stage_with_metrics,
)
from tidegraph.plans.numbering import number_rows
from tidegraph.plans.skew import (
    aggregate_skewed_by_key,
    salted_join_by_frequency,
    with_group_total,
)

# Fraction of vertices allowed to move per sweep, so that neighbours do not keep swapping communities.
MOVE_FRACTION = 0.6
# Factor applied to the move fraction after a level that reduced modularity.
MOVE_DAMPING = 0.7
# A level ends once the total potential modularity gain of all moves falls below this threshold.
LEVEL_TOLERANCE = 0.02
# A sweep that gains less than this ends its level. The search stops if a new level's expected gain is below it.
MIN_MODULARITY_GAIN = 0.0025


def label_propagation(graph: Graph, iterations: int = 10) -> DataFrame:
    """Return `(id, community, size)` after each vertex repeatedly adopts its neighbourhood's most frequent label."""
    labels = with_group_total(
        propagate_labels(graph, iterations), "community", lit(1), "size"
    )
    return graph.decode(labels, "id", "community")


def propagate_labels(graph: Graph, iterations: int) -> DataFrame:
    """Return `(id, community)` with encoded ids. A vertex also counts its own label, and the smallest label wins ties.

    Votes are shuffled once. Only votes for hub vertices are pre-aggregated per label, which spreads
    them across all tasks.
    """
    vote_count = expr("count(*) AS votes")
    top_label = expr("min(struct(-votes, community)).community AS community")
    initial_labels = graph.vertices().selectExpr("id", "id AS community")

    def select_most_frequent_label(ballots: DataFrame) -> DataFrame:
        return (
            ballots.groupBy("id", "community")
            .agg(vote_count)
            .groupBy("id")
            .agg(top_label)
        )

    with edge_index(graph.neighbours().union(initial_labels)) as index:

        def update_labels(labels: DataFrame) -> DataFrame:
            return aggregate_skewed_by_key(
                index.expand(labels).selectExpr("dst AS id", "community"),
                "id",
                select_most_frequent_label,
                index.hubs,
            )

        return repeat(update_labels, initial_labels, iterations)


def modularity_communities(graph: Graph) -> DataFrame:
    """Return `(id, community, modularity)` using parallel Louvain. Each community is labelled with its smallest id."""
    levels, modularity = _louvain(graph.pairs())
    communities = label_groups(
        graph,
        _community_hierarchy(graph, levels).selectExpr("id", "ancestors[0] AS root"),
        "community",
    )
    return communities.select("id", "community", lit(modularity).alias("modularity"))


def balanced_partition(graph: Graph, shards: int) -> DataFrame:
    """Return `(id, shard, neighbours, cut_neighbours)` for shards with a small edge cut and sizes within one vertex.

    Vertices are ordered so that every Louvain community, at every level, is a contiguous range. This
    linear embedding is then split into equal parts (based on Aydin, Bateni and Mirrokni, 2016).
    `cut_neighbours` counts a vertex's neighbours in other shards.
    """
    pairs = stage(graph.pairs())
    ordered_vertices, vertex_count = number_rows(
        _community_hierarchy(graph, _louvain(pairs)[0]), ["ancestors"], "place"
    )
    assignments = stage(
        ordered_vertices.selectExpr(
            "id", f"int(place * {shards} DIV {max(vertex_count, 1)}) AS shard"
        )
    )
    edges_with_shards = pairs.join(assignments.toDF("src", "shard"), "src").join(
        assignments.toDF("dst", "other"), "dst"
    )
    neighbour_counts = (
        symmetrize_edges(edges_with_shards)
        .groupBy(expr("src AS id"))
        .agg(*named(neighbours="count(*)", cut_neighbours="count_if(shard != other)"))
    )
    return graph.for_all_vertices(
        assignments.join(neighbour_counts, "id", "left"), neighbours=0, cut_neighbours=0
    )


def _louvain(pairs: DataFrame) -> tuple[list[DataFrame], float]:
    """Return the `(id, root)` community assignments of each level and the exact final modularity."""
    edges, metrics = stage_with_metrics(
        symmetrize_edges(pairs).withColumn("weight", lit(1).cast("bigint"))
    )
    total = metrics["rows"]
    if not total:
        return [], 0.0
    strengths, modularity = _compute_strengths_and_modularity(edges, total)
    levels, move_fraction = [], MOVE_FRACTION
    for attempt in count():
        with edge_index(_build_vote_edges(edges, strengths)) as index:
            roots = _move_vertices(index, strengths, total, move_fraction, attempt)
        if roots is None:
            break
        contracted_edges = stage(_contract_communities(edges, roots))
        contracted_strengths, new_modularity = _compute_strengths_and_modularity(
            contracted_edges, total
        )
        # Simultaneous moves can conflict. If modularity does not improve, discard the level and retry with a new seed.
        if new_modularity > modularity:
            levels.append(roots)
            edges = contracted_edges
            strengths = contracted_strengths
            modularity = new_modularity
        elif new_modularity < modularity:
            move_fraction *= MOVE_DAMPING
    return levels, modularity


def _contract_communities(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return symmetric edges between the communities in `roots`. Each pair is relabelled once for both directions."""
    pairs = edges.filter("src <= dst").withColumn(
        "weight", expr("if(src = dst, weight, 2 * weight)")
    )
    ordered_endpoints = named(src="least(src, dst)", dst="greatest(src, dst)")
    contracted_edges = (
        relabel_edges(pairs, roots)
        .groupBy(*ordered_endpoints)
        .agg(F.sum("weight").alias("weight"))
    )
    return contracted_edges.selectExpr(
        "inline(array_distinct(array(struct(src, dst), struct(dst AS src, src AS dst))))",
        "if(src = dst, weight, weight DIV 2) AS weight",
    )


def _compute_strengths_and_modularity(
    edges: DataFrame, total: int
) -> tuple[DataFrame, float]:
    """Return each vertex's `strength` (weighted degree) and the modularity with every vertex in its own community."""
    weight_sums = edges.groupBy(expr("src AS id")).agg(
        *named(strength="sum(weight)", inside="sum(if(src = dst, weight, 0))")
    )
    weight_sums, metrics = stage_with_metrics(
        weight_sums, modularity=f"sum(inside / {total} - pow(strength / {total}, 2))"
    )
    return weight_sums.drop("inside"), metrics["modularity"]


def _build_vote_edges(edges: DataFrame, strengths: DataFrame) -> DataFrame:
    """Return the non-loop edges plus a zero-weight self-loop per vertex, which sends the vertex its own community."""
    return edges.filter("src != dst").unionByName(
        strengths.selectExpr("id AS src", "id AS dst", "0L AS weight")
    )


def _move_vertices(
    index: EdgeIndex,
    strengths: DataFrame,
    total: int,
    move_fraction: float,
    attempt: int,
) -> DataFrame | None:
    """Move vertices to the neighbouring community with the highest gain. Return None if the expected gain is too low."""
    strengths = checkpoint(strengths.repartition("id"))
    state = strengths.selectExpr("id", "id AS community", "strength AS mass")
    loop, previous_gain = LoopState(), 0.0
    for sweep in count():
        seed = attempt << 32 | sweep
        ballots = index.expand(state).selectExpr(
            "dst AS id", "community", "mass", "weight"
        )
        best_communities = aggregate_skewed_by_key(
            ballots,
            "id",
            partial(_find_best_communities, total, seed),
            index.hubs,
            strengths,
        )
        can_move = uniform(seed, "id", "strength") < move_fraction
        next_community = when(can_move, col("best.community")).otherwise(
            col("stay.community")
        )
        gain_columns = named(promise="best.gain - stay.gain", held="stay.gain")
        assignments, metrics = loop.advance(
            best_communities.select(
                "id", "strength", next_community.alias("community"), *gain_columns
            ),
            promise=f"2 * sum(promise) / {total}",
            gained=f"sum(held) / {total}",
        )
        if sweep == 0 and move_fraction * metrics["promise"] < MIN_MODULARITY_GAIN:
            return None
        if sweep > 0 and (
            metrics["promise"] < LEVEL_TOLERANCE
            or metrics["gained"] - previous_gain < MIN_MODULARITY_GAIN
        ):
            break
        previous_gain = metrics["gained"]
        community_totals = checkpoint(
            assignments.groupBy("community").agg(
                *named(mass="sum(strength)", size="count(*)")
            )
        )
        state = salted_join_by_frequency(
            assignments, community_totals, "community", "size", "id"
        ).select("id", "community", "mass")
    return stage(assignments.selectExpr("id", "community AS root"))


def _find_best_communities(total: int, seed: int, ballots: DataFrame) -> DataFrame:
    """Return `(id, strength, best, stay)`: each vertex's highest-gain community and its current community."""
    gain_expr = f"link - strength / {total} * (mass - if(own, strength, 0))"
    candidates = (
        ballots.groupBy("id", "strength", "community", "mass")
        .agg(*named(link="sum(weight)", own="max(weight = 0)"))
        .withColumns({"gain": expr(gain_expr), "luck": random_bits(seed, "community")})
    )
    return candidates.groupBy("id", "strength").agg(
        *named(
            best="max(struct(gain, own, luck, community))",
            stay="max(if(own, struct(gain, community), NULL))",
        )
    )


def _community_hierarchy(graph: Graph, levels: list[DataFrame]) -> DataFrame:
    """Return `(id, ancestors)`, listing each vertex's communities from the coarsest level down to the vertex itself."""
    hierarchy = None
    for level in reversed([graph.vertices().selectExpr("id", "id AS root"), *levels]):
        if hierarchy is None:
            level = level.selectExpr("id", "array(root) AS ancestors")
        else:
            level = level.join(hierarchy.toDF("root", "ancestors"), "root", "left")
            level = level.selectExpr(
                "id", "array_append(coalesce(ancestors, array()), root) AS ancestors"
            )
        hierarchy = level
    return hierarchy
