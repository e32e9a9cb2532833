"""Directed graph algorithms: strongly connected components (SCCs), bow-tie decomposition and topological levels."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from tidegraph.algorithms.components import component_roots, label_groups, relabel_edges
from tidegraph.functions.chance import random_bits
from tidegraph.operators.combiners import MAX
from tidegraph.operators.edge_index import EdgeIndex, edge_index
from tidegraph.operators.graph import Graph, init_vertices
from tidegraph.operators.messaging import no_messages, send_along_edges
from tidegraph.operators.packed import packed_edges
from tidegraph.operators.packed_search import least_packed_labels
from tidegraph.operators.search import (
    merge_mirrored_labels,
    propagate_min_labels,
    add_mirrored_seeds,
    add_mirrored_edges,
)
from tidegraph.operators.vertex_program import (
    FIXED_POINT_OPTIONS,
    VertexProgram,
    run_vertex_program,
)
from tidegraph.plans.lineage import stage, stage_with_metrics

# Sentinel id for the contracted core, in and out regions. Encoded vertex ids are never negative.
BOW_TIE = -1


def strongly_connected_components(graph: Graph) -> DataFrame:
    """Return `(id, component, size, closed)` for every vertex. A `closed` component has no outgoing edges."""
    edges = stage(graph.edges().filter("src != dst"))
    roots = _find_scc_roots(graph, edges)
    open_components = stage(
        relabel_edges(edges, roots)
        .filter("src != dst")
        .selectExpr("src AS root", "false AS closed")
        .distinct()
    )
    flagged = roots.join(open_components, "root", "left").fillna({"closed": True})
    return label_groups(graph, flagged, "component").select(
        "id", "component", "size", "closed"
    )


def bow_tie_decomposition(graph: Graph) -> DataFrame:
    """Return `(id, region)`: `core` for the largest SCC, otherwise `in`, `out`, `attached` or `separate`.

    The vertex that maximises min(in-degree, out-degree) is almost always in the core, so it is the first
    pivot. Every other SCC lies within a single region around the pivot's SCC, so the region sizes can
    confirm that it is the largest. All SCCs are computed only if this check is inconclusive.
    """
    edges = stage(graph.arcs())
    regions, sizes = _classify_by_pivot_reachability(edges, pivot=None)
    if graph.size and sizes["core"] <= max(
        sizes["in"], sizes["out"], graph.size - sizes["rows"]
    ):
        components = (
            _find_scc_roots(graph, edges)
            .groupBy("root")
            .agg(F.count("*").alias("size"), F.min("id").alias("id"))
        )
        regions, _ = _classify_by_pivot_reachability(
            edges, components.orderBy(desc("size"), "id").limit(1)
        )

    vertex_regions = graph.vertices().join(regions, "id", "left")
    contracted_ids = stage(
        vertex_regions.selectExpr("id", f"if(region IS NULL, id, {BOW_TIE}) AS root")
    )
    roots = stage(component_roots(relabel_edges(edges, contracted_ids)))
    bow_tie_row = roots.filter(f"id = {BOW_TIE}").first()
    if bow_tie_row:
        attached = roots.filter(
            f"root = {bow_tie_row.root} AND id != {BOW_TIE}"
        ).selectExpr("id", "'attached'")
        regions = regions.union(attached)
    return graph.for_all_vertices(regions, region="separate")


def topological_levels(graph: Graph) -> DataFrame:
    """Return `(id, level)`, where `level` is the length of the longest path ending at the vertex.

    The level is null for vertices on or downstream of a cycle. A vertex is assigned its level once all
    its predecessors have sent theirs, so every edge carries at most one message.
    """
    is_ready = "level IS NULL AND waiting = inbox_size"
    update_exprs = [
        "waiting - inbox_size AS waiting",
        f"if({is_ready}, coalesce(inbox, 0), level) AS level",
        f"{is_ready} AS active",
    ]
    next_level = expr("level + 1")
    with edge_index(graph.arcs(), vertex_count=graph.size) as index:
        initial_state = init_vertices(
            with_predecessor_counts(graph, index), level=lit(None).cast("int")
        )
        program = VertexProgram(
            update=lambda delivered, _: delivered.selectExpr("id", *update_exprs),
            send=lambda state, _: send_along_edges(
                state, index, next_level, where="active"
            ),
        )
        levels = run_vertex_program(
            initial_state,
            no_messages(initial_state, "int"),
            program,
            MAX,
            FIXED_POINT_OPTIONS,
        ).vertices
    return graph.decode(levels.select("id", "level"), "id")


def with_predecessor_counts(graph: Graph, index: EdgeIndex) -> DataFrame:
    """Return every vertex with its in-degree in `index` as the `waiting` column."""
    in_degrees = index.edges.groupBy(expr("dst AS id")).agg(expr("count(*) AS waiting"))
    return graph.vertices().join(in_degrees, "id", "left").fillna({"waiting": 0})


def _find_scc_roots(graph: Graph, edges: DataFrame) -> DataFrame:
    """Return a materialised `(id, root)` for every vertex. Mutually reachable vertices share a root.

    Every vertex is labelled with the minimum hash that reaches it and the minimum hash that it reaches.
    If the labels are equal, it is in the SCC of the vertex with that hash. Otherwise its SCC lies among
    the vertices with the same label pair, so all other edges are dropped and the search is repeated.
    """
    assignments = [edges.toDF("id", "root").limit(0)]
    for iteration in count():
        # Trim vertices that lack in-edges or out-edges, as they cannot be on a cycle.
        candidates, metrics = stage_with_metrics(_vertices_with_in_and_out_edges(edges))
        if not metrics["rows"]:
            break
        seeds = add_mirrored_seeds(
            candidates.select(
                "id",
                lit(0).alias("search"),
                random_bits(iteration, "id").alias("label"),
            )
        )
        with packed_edges(edges, graph.size, distinct=True, mirrored=True) as index:
            labels = stage(
                merge_mirrored_labels(least_packed_labels(index, seeds).drop("search"))
            )
        resolved = labels.filter("forward = backward")
        label_roots = resolved.filter(
            col("forward") == random_bits(iteration, "id")
        ).selectExpr("forward", "id AS root")
        assignments.append(resolved.join(label_roots, "forward").select("id", "root"))
        unresolved = labels.filter("forward != backward")
        edges = stage(
            edges.join(unresolved.withColumnRenamed("id", "src"), "src")
            .join(
                unresolved.withColumnRenamed("id", "dst"),
                ["dst", "forward", "backward"],
                "left_semi",
            )
            .select("src", "dst")
        )
    roots = graph.vertices().join(reduce(DataFrame.union, assignments), "id", "left")
    return stage(roots.selectExpr("id", "coalesce(root, id) AS root"))


def _vertices_with_in_and_out_edges(edges: DataFrame) -> DataFrame:
    """Return the `id` of every vertex that has both incoming and outgoing edges."""
    endpoints = edges.selectExpr(
        "stack(2, src, true, dst, false) AS (id, leaves)"
    ).groupBy("id")
    return (
        endpoints.agg(expr("min(leaves) != max(leaves) AS passed"))
        .filter("passed")
        .select("id")
    )


def _min_in_out_degree(mirrored_index: EdgeIndex) -> DataFrame:
    """Return `(id, traffic)`, where `traffic` is min(in-degree, out-degree), for vertices where both are positive."""
    degrees = merge_mirrored_labels(
        mirrored_index.degrees.withColumnRenamed("degree", "label")
    ).dropna()
    return degrees.selectExpr("id", "least(forward, backward) AS traffic")


def _classify_by_pivot_reachability(
    edges: DataFrame, pivot: DataFrame | None
) -> tuple[DataFrame, dict[str, int]]:
    """Return `(id, region)` for vertices that reach or are reachable from the pivot, and the region sizes.

    The pivot defaults to the vertex that maximises min(in-degree, out-degree).
    """
    with edge_index(add_mirrored_edges(edges)) as index:
        if pivot is None:
            pivot = _min_in_out_degree(index).orderBy(desc("traffic"), "id").limit(1)
        reached = merge_mirrored_labels(
            propagate_min_labels(
                index, add_mirrored_seeds(pivot.selectExpr("id", "0 AS label"))
            )
        )
        region_expr = "CASE WHEN forward IS NULL THEN 'in' WHEN backward IS NULL THEN 'out' ELSE 'core' END AS region"
        size_exprs = {
            name: f"count_if(region = '{name}')" for name in ("core", "in", "out")
        }
        return stage_with_metrics(reached.selectExpr("id", region_expr), **size_exprs)
