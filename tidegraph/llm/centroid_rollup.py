"""Subtree totals by centroid decomposition of the parent edges, with balanced work for any tree depth or width.

A component's *centroid* is its deepest node whose subtree contains more than half of the component. A split
sums that subtree, adds the total to every node on the path from the centroid to the component's root, and
removes the centroid. The remaining components are at most half the size. Each node's value is therefore
added to each of its ancestors exactly once, at the split that separates the two.

All components larger than the per-task node count are split together using joins. This takes at most log2 of
the number of tasks in rounds, and usually one or two. Smaller components are decomposed the same way within tasks.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tidegraph.llm.arrays import parent_indices, run_offsets
from tidegraph.llm.corpus import get_shuffle_partitions
from tidegraph.plans.lineage import stage, stage_with_metrics
from tidegraph.plans.skew import salted_join

# Upper bound on the target number of nodes per task.
TASK_NODES = 250_000


class Tree(NamedTuple):
    """A tree or forest, stored as two materialized tables.

    Attributes:
        nodes: `(node, parent, top, depth, size, path)` plus the value columns. `top` is the root, `size` is the
            subtree's node count, and `path` identifies one path from the root that passes through the node.
        steps: `(path, depth, node, parent)` for all nodes on those paths, so any ancestor lookup takes one join.
    """

    nodes: DataFrame
    steps: DataFrame


def subtree_totals(
    tree: Tree, values: list[str], task_nodes: int = TASK_NODES
) -> DataFrame:
    """Return `(node, *values)` for every node, with each integer value column summed over the node's subtree."""
    num_nodes = tree.nodes.count()
    num_tasks = max(
        get_shuffle_partitions(tree.nodes), math.ceil(num_nodes / task_nodes)
    )
    active_df = tree.nodes.select(
        "node", "parent", "depth", "size", "path", "top", *values
    )
    partial_totals = []
    small_components = []
    while True:
        centroids, metrics = stage_with_metrics(
            find_centroids(active_df, math.ceil(num_nodes / num_tasks))
        )
        if not metrics["rows"]:
            break
        # Safe to broadcast: each of these components exceeds the per-task node count, so there are fewer than tasks.
        small_components.append(
            active_df.join(broadcast(centroids), "top", "left_anti")
        )
        path_totals, active_df = split_components(
            active_df.join(broadcast(centroids), "top"), tree.steps, values
        )
        partial_totals.append(path_totals)

    partitioned_df = (
        reduce(DataFrame.unionByName, small_components, active_df)
        .repartition(num_tasks, "top")
        .sortWithinPartitions("depth")
    )
    schema = active_df.select("node", *values).schema.toNullable()
    local_totals = partitioned_df.select("node", "parent", *values).mapInArrow(
        partial(_rollup_partition, values=values), schema
    )
    return (
        reduce(DataFrame.union, partial_totals, local_totals)
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in values))
    )


def find_centroids(nodes: DataFrame, share: int) -> DataFrame:
    """Return `(top, centroid)` for components with more than `share` nodes. `size` counts within the component."""
    heavy_nodes = nodes.filter(f"2 * size > {share}")
    large_components = (
        heavy_nodes.groupBy("top")
        .agg(F.max("size").alias("members"))
        .filter(f"members > {share}")
    )
    candidates = heavy_nodes.join(broadcast(large_components), "top").filter(
        "2 * size > members"
    )
    return candidates.groupBy("top").agg(
        expr("max(struct(depth, node, path, size)) AS centroid")
    )


def split_components(
    members: DataFrame, steps: DataFrame, values: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split each component at its `centroid`. Return the totals for centroid-to-root paths and the new components."""
    # A node deeper than the centroid looks up its own ancestor one level below the centroid. Any other
    # node looks up the centroid's ancestor at the node's own depth.
    keyed_df = members.selectExpr(
        "*",
        "if(depth > centroid.depth, path, centroid.path) AS via",
        "least(depth, centroid.depth + 1) AS level",
    )
    ancestors = steps.selectExpr(
        "path AS via", "depth AS level", "node AS ancestor", "parent AS above"
    )
    classified_df = stage(
        salted_join(keyed_df, ancestors, ["via", "level"], "node").selectExpr(
            "node",
            "parent",
            "depth",
            "path",
            *values,
            "top AS old_top",
            "depth <= centroid.depth AND ancestor = node AS on_path",
            "above <=> centroid.node OR node = centroid.node AS in_subtree",
            "if(above <=> centroid.node, ancestor, top) AS top",
            "if(on_path, size - centroid.size, size) AS size",
        )
    )
    totals = (
        classified_df.filter("in_subtree")
        .groupBy("old_top")
        .agg(*(F.sum(name).alias(name) for name in values))
    )
    path_totals = (
        classified_df.filter("on_path")
        .select("node", "old_top")
        .join(broadcast(totals), "old_top")
    )
    return path_totals.drop("old_top"), classified_df.filter("size > 0").drop(
        "old_top", "on_path", "in_subtree"
    )


def centroid_decomposition_totals(
    parents: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the subtree totals of `values` (one row per node) and the number of decomposition rounds.

    `parents` holds each node's parent index, or -1 for a root. Parents must precede their children.
    """
    num_nodes = len(parents)
    entry_times, exit_times = _preorder_intervals(parents)
    totals, num_rounds = np.zeros_like(values), 0
    # Active nodes stay sorted by component root, then by preorder entry time.
    active = np.argsort(entry_times)
    roots = np.maximum.accumulate(np.where(parents[active] < 0, entry_times[active], 0))
    while len(active):
        positions = np.arange(len(active))
        offsets = run_offsets(roots)
        component = parent_indices(np.diff(offsets))
        ends = np.searchsorted(
            roots * num_nodes + entry_times[active],
            roots * num_nodes + exit_times[active],
        )
        is_heavy = 2 * (ends - positions) > np.diff(offsets)[component]
        centroid = np.maximum.reduceat(positions * is_heavy, offsets[:-1])[component]

        in_subtree = (positions >= centroid) & (positions < ends[centroid])
        on_path = (positions <= centroid) & (ends > centroid)
        subtree_sums = np.add.reduceat(
            values[active] * in_subtree[:, None], offsets[:-1]
        )
        totals[active[on_path]] += subtree_sums[component[on_path]]

        child_root = np.maximum.accumulate(
            positions * (parents[active] == active[centroid])
        )
        roots = np.where(in_subtree, entry_times[active[child_root]], roots)
        remaining = positions[positions != centroid]
        remaining = remaining[np.argsort(roots[remaining], kind="stable")]
        active = active[remaining]
        roots = roots[remaining]
        num_rounds = num_rounds + 1
    return totals, num_rounds


def _preorder_intervals(parents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return preorder entry and exit times, such that each node's subtree spans exactly `[entry, exit)`."""
    # The extra last element, addressed by index -1, is a virtual parent of all roots.
    parent_list = parents.tolist()
    sizes = [1] * (len(parents) + 1)
    for node in reversed(range(len(parent_list))):
        sizes[parent_list[node]] += sizes[node]
    entry_times, next_entry = [], [0] * len(sizes)
    for node, parent in enumerate(parent_list):
        entry_times.append(next_entry[parent])
        next_entry[node] = next_entry[parent] + 1
        next_entry[parent] += sizes[node]
    return np.array(entry_times, np.int64), np.add(entry_times, sizes[:-1]).astype(
        np.int64
    )


def _rollup_partition(
    batches: Iterable[pa.RecordBatch], values: list[str]
) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        partition = pa.concat_batches(batch_list)
        parents = (
            pc.index_in(partition["parent"], partition["node"]).fill_null(-1).to_numpy()
        )
        totals, _ = centroid_decomposition_totals(
            parents, np.column_stack([partition[name].to_numpy() for name in values])
        )
        yield pa.record_batch([partition["node"], *totals.T], ["node", *values])
