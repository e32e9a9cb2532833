"""Biconnected blocks, bridges and cut vertices, without a depth-first search (Tarjan and Vishkin, 1985)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tidegraph.algorithms.components import component_roots
from tidegraph.algorithms.forests import path_totals, subtree_totals
from tidegraph.functions.expressions import named
from tidegraph.operators.edge_index import edge_index
from tidegraph.operators.graph import Graph, symmetrize_edges
from tidegraph.operators.search import propagate_min_labels
from tidegraph.plans.lineage import scratch_scope, stage

# Number of window partitions that a vertex's children are split into when numbering them, to limit skew.
SIBLING_SLICES = 1024


def biconnected_blocks(graph: Graph) -> DataFrame:
    """Return `(a, b, block_a, block_b, bridge, a_critical, b_critical)` for each undirected edge, with `a < b`.

    Two edges share a block if they lie on a common simple cycle, and a block is identified by its smallest edge.
    A bridge is the only edge in its block. An endpoint is critical (a cut vertex) if it is in several blocks.

    Each edge of a BFS tree is identified by its child vertex. Two tree edges are in the same block if a
    non-tree edge connects their child vertices, or if they are consecutive and some edge leads from the lower
    one's subtree out of the upper one's subtree. Blocks are the connected components of that relation.
    """
    with scratch_scope() as keep:
        pairs = stage(graph.pairs())
        tree = _add_preorder_index(_bfs_spanning_forest(pairs))
        annotated_edges = pairs.join(
            tree.selectExpr("id AS src", "parent AS src_parent", "place AS src_place"),
            "src",
        )
        annotated_edges = stage(
            annotated_edges.join(
                tree.selectExpr(
                    "id AS dst", "parent AS dst_parent", "place AS dst_place"
                ),
                "dst",
            )
        )
        non_tree_edges = annotated_edges.filter(
            "NOT (src_parent <=> dst OR dst_parent <=> src)"
        )
        roots = stage(
            component_roots(
                non_tree_edges.select("src", "dst").union(
                    _same_block_tree_edges(tree, non_tree_edges)
                )
            )
        )

        edges_with_root = annotated_edges.selectExpr(
            "src", "dst", "if(dst_parent <=> src, dst, src) AS id"
        ).join(roots, "id", "left")
        block_edges = stage(
            edges_with_root.selectExpr("src", "dst", "coalesce(root, id) AS block")
        )
        blocks = stage(
            block_edges.groupBy("block").agg(
                *named(least="min(struct(src, dst))", bridge="count(*) = 1")
            )
        )
        cut_vertex_flags = stage(
            symmetrize_edges(block_edges)
            .groupBy("src")
            .agg(expr("min(block) != max(block) AS critical"))
        )
        result = (
            block_edges.join(blocks, "block")
            .join(cut_vertex_flags.toDF("src", "a_critical"), "src")
            .join(cut_vertex_flags.toDF("dst", "b_critical"), "dst")
        )
        id_columns = {
            "a": "src",
            "b": "dst",
            "block_a": "least.src",
            "block_b": "least.dst",
        }
        return keep(
            graph.decode(
                result.select(
                    *named(**id_columns), "bridge", "a_critical", "b_critical"
                ),
                *id_columns
            )
        )


def _bfs_spanning_forest(pairs: DataFrame) -> DataFrame:
    """Return `(id, parent)` for a BFS tree of each component. No non-tree edge connects a vertex to its ancestor."""
    roots = stage(
        component_roots(pairs).selectExpr("root AS id", "0 AS label").distinct()
    )
    with edge_index(symmetrize_edges(pairs)) as index:
        depths = propagate_min_labels(index, roots, {"label": "label + 1"})
        parents = (
            index.expand(depths)
            .groupBy(expr("dst AS id"))
            .agg(expr("min(struct(label, id)).id AS above"))
        )
        return stage(
            depths.join(parents, "id").selectExpr(
                "id", "if(label > 0, above, NULL) AS parent"
            )
        )


def _add_preorder_index(tree: DataFrame) -> DataFrame:
    """Add `place` (preorder index within the component) and `size`, so a subtree spans `[place, place + size)`."""
    tree = stage(
        tree.join(subtree_totals(tree.withColumn("size", expr("1L")), size="sum"), "id")
    )
    children = tree.dropna().withColumn("slice", col("id") % SIBLING_SLICES)
    slice_sizes = children.groupBy("parent", "slice").agg(F.sum("size").alias("weight"))
    slice_offset = F.sum("weight").over(
        Window.partitionBy("parent").orderBy("slice")
    ) - col("weight")
    offset_in_slice = F.sum("size").over(
        Window.partitionBy("parent", "slice").orderBy("id")
    ) - col("size")
    children_with_offset = children.join(
        slice_sizes.withColumn("before", slice_offset), ["parent", "slice"]
    )
    offsets_from_parent = children_with_offset.select(
        "id", "parent", (1 + col("before") + offset_in_slice).alias("total")
    )
    preorder = path_totals(
        offsets_from_parent.union(
            tree.filter("parent IS NULL").selectExpr("id", "parent", "0L")
        )
    )
    return stage(tree.join(preorder.selectExpr("id", "total AS place"), "id"))


def _same_block_tree_edges(tree: DataFrame, non_tree_edges: DataFrame) -> DataFrame:
    """Return `(id, parent)` where a non-tree edge leads from the subtree of `id` out of the subtree of `parent`."""
    neighbour_positions = non_tree_edges.selectExpr(
        "stack(2, src, dst_place, dst, src_place) AS (id, seen)"
    )
    vertex_bounds = neighbour_positions.groupBy("id").agg(
        *named(low="min(seen)", high="max(seen)")
    )
    subtree_bounds = subtree_totals(
        tree.join(vertex_bounds, "id", "left"), low="min", high="max"
    )
    parents = tree.selectExpr("id AS parent", "place", "size")
    edges_with_bounds = (
        tree.select("id", "parent").join(subtree_bounds, "id").join(parents, "parent")
    )
    return edges_with_bounds.filter("low < place OR high >= place + size").select(
        "id", "parent"
    )
