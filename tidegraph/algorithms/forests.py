"""Algorithms on parent-pointer trees. Pointer doubling processes a tree of depth d in log d iterations.

Doubling concentrates pointers on a few ancestors, so the joins are salted to spread these hot keys across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tidegraph.functions.expressions import named
from tidegraph.operators.graph import Graph
from tidegraph.plans.lineage import LoopState, stage
from tidegraph.plans.skew import salted_join


def strongest_link_hierarchy(graph: Graph, scores: DataFrame) -> DataFrame:
    """Return `(id, parent, cycle_broken, root, depth, members, total_score)` for every vertex.

    A vertex's parent is the target of its highest-weight out-edge, ignoring self-loops and breaking ties
    by minimum id. Cycles are broken by removing the parent of their minimum id. `members` and
    `total_score` aggregate the vertex and its descendants. `scores` must hold one `(id, score)` row
    per vertex; null scores count as 0.
    """
    edges = graph.encode(
        graph.raw_edges.filter("weight IS NOT NULL AND src != dst"), "dst"
    )
    pointers = edges.groupBy(expr("src AS id")).agg(
        expr("max_by(dst, struct(weight, -dst)) AS parent")
    )
    pointers = stage(graph.encode(pointers, "id"))
    # Only vertices with children can be on a cycle or forward totals, so leaves are excluded from pointer doubling.
    parent_ids = stage(pointers.selectExpr("parent AS id", "true AS inner").distinct())
    cycle_roots = _find_cycle_min_ids(
        stage(pointers.join(parent_ids, "id", "left_semi"))
    ).withColumn("broken", lit(True))
    nodes = (
        graph.encode(scores, "id")
        .join(pointers, "id", "left")
        .join(cycle_roots, "id", "left")
        .join(parent_ids, "id", "left")
    )
    state_cols = named(
        parent="if(broken, NULL, parent)",
        cycle_broken="broken IS TRUE",
        total_score="coalesce(score, 0)",
    )
    tree = stage(
        nodes.select(
            "id",
            *state_cols,
            *named(members="1L", leaf="inner IS NULL AND parent IS NOT NULL"),
        )
    )
    non_leaves = tree.filter("NOT leaf")
    leaves = tree.filter("leaf")

    depths = path_totals(
        non_leaves.selectExpr("id", "parent", "int(parent IS NOT NULL) AS total")
    )
    agg_exprs = named(
        parent="max(if(leaf, NULL, parent))",
        members="sum(members)",
        total_score="sum(total_score)",
    )
    leaf_rollup = tree.groupBy(expr("if(leaf, parent, id) AS id")).agg(*agg_exprs)
    subtree_sums = subtree_totals(leaf_rollup, members="sum", total_score="sum")
    result = (
        non_leaves.select("id", "cycle_broken")
        .join(depths.withColumnRenamed("total", "depth"), "id")
        .join(subtree_sums, "id")
    )
    child_depths = depths.selectExpr("id AS parent", "root", "total + 1 AS depth")
    result = result.union(
        salted_join(leaves, child_depths, ["parent"], "id", "inner").select(
            result.columns
        )
    )
    parents = graph.decode(tree.select("id", "parent").dropna(), "parent")
    return graph.decode(
        result.join(parents, "id", "left").select("id", "parent", *result.columns[1:]),
        "id",
        "root",
    )


def path_totals(tree: DataFrame) -> DataFrame:
    """Map `(id, parent, total)` to `(id, root, total)`, summing `total` along each vertex's path to its root."""
    loop = LoopState()
    state = tree.selectExpr("id", "id AS root", "total", "parent AS above")
    while True:
        state, metrics = loop.advance(state, staged=True, climbing="count(above)")
        if not metrics["climbing"]:
            return state.drop("above")
        jumped = salted_join(
            state,
            state.toDF("above", "top", "rest", "further"),
            ["above"],
            "id",
            "inner",
        )
        state = state.filter("above IS NULL").union(
            jumped.selectExpr("id", "top", "total + rest", "further")
        )


def subtree_totals(tree: DataFrame, **aggregations: str) -> DataFrame:
    """Aggregate the named columns of `(id, parent, ...)` over each vertex's subtree and return them with `id`.

    `aggregations` maps each column to `sum`, `min` or `max`. After k iterations a vertex has aggregated
    2^k levels, and sends the result to its ancestor that many levels up.
    """
    loop = LoopState()
    state = tree.selectExpr("id", "parent AS above", *aggregations)
    agg_exprs = named(
        above="max(above)",
        **{name: f"{func}({name})" for name, func in aggregations.items()},
    )
    while True:
        state, metrics = loop.advance(state, staged=True, climbing="count(above)")
        if not metrics["climbing"]:
            return state.drop("above")
        pointers = state.select("id", "above").toDF("above", "further")
        jumped = salted_join(state, pointers, ["above"], "id", "inner").select(
            "id", "further", *aggregations
        )
        ancestor_updates = state.filter("above IS NOT NULL").selectExpr(
            "above", "NULL", *aggregations
        )
        state = (
            state.filter("above IS NULL")
            .union(jumped)
            .union(ancestor_updates)
            .groupBy("id")
            .agg(*agg_exprs)
        )


def _find_cycle_min_ids(pointers: DataFrame) -> DataFrame:
    """Return the minimum id of each cycle: the ids that equal the minimum reachable via their `parent` pointers."""
    loop = LoopState()
    state = pointers.selectExpr("id", "parent AS ahead", "parent AS least")
    while True:
        # The inner join drops chains that terminate.
        jumped = salted_join(
            state, state.toDF("ahead", "further", "later"), ["ahead"], "id", "inner"
        )
        jumped = jumped.selectExpr(
            "id",
            "further AS ahead",
            "least(least, later) AS least",
            "later < least AS fell",
        )
        state, metrics = loop.advance(jumped, staged=True, falling="count_if(fell)")
        state = state.drop("fell")
        if not metrics["falling"]:
            return state.filter("least = id").select("id")
