"""Semi-clustering: small overlapping clusters of strongly linked vertices (Malewicz et al., SIGMOD 2010, sec. 5.4)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    sort_array,
)

from tidegraph.functions.expressions import named
from tidegraph.operators.graph import Graph, symmetrize_edges, canonicalize_edges
from tidegraph.plans.layout import choose_partition_count, pinned_partitions
from tidegraph.plans.lineage import checkpoint, scratch_scope, stage, stage_with_metrics
from tidegraph.plans.skew import salted_join, top_per_group

SMALLEST_GROUP = 3

# A vertex with a higher degree than this is a hub. The threshold is raised if there could be too many to broadcast.
LISTED_LINKS = 512
MAX_HUBS = 1_000_000

# Used to size partitions: one candidate cluster is about as large as this many narrow rows.
GROUP_WIDTH = 2


def semi_clusters(
    graph: Graph, max_size: int = 4, per_vertex: int = 2, boundary_factor: float = 0.01
) -> DataFrame:
    """Return `(members, size, inner_weight, boundary_weight, score)` for clusters ranked among a member's best.

    The link weight between two vertices is the sum of their positive edge weights, in either direction.
    A cluster's score is `(inner_weight - boundary_factor * boundary_weight)` divided by its number of member
    pairs. In each superstep, every vertex sends its top `per_vertex` clusters to its neighbours, which add
    themselves and keep their own top clusters, so the work is linear in the number of edges. Returned
    clusters have 3 to `max_size` members and a positive score.
    """
    if max_size < SMALLEST_GROUP:
        raise ValueError(f"max_size must be at least {SMALLEST_GROUP}.")
    positive_edges = canonicalize_edges(graph.edges("weight").filter("weight > 0"))
    pairs, metrics = stage_with_metrics(
        positive_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )
    # Member arrays make up most of the shuffle data, and 32-bit ids halve their size.
    id_type = "int" if graph.size <= 2**31 else "bigint"
    pairs = pairs.selectExpr(
        f"{id_type}(src) AS src", f"{id_type}(dst) AS dst", "weight"
    )
    score = expr(
        f"(inner - {boundary_factor}D * (touching - 2 * inner)) / (size(members) * (size(members) - 1) / 2)"
    )

    def select_top(clusters: DataFrame) -> DataFrame:
        # Deduplicate, since a vertex can receive the same cluster from each adjacent member.
        ranked = top_per_group(
            clusters, ["src"], [score.desc(), "members"], per_vertex, keep_ties=True
        )
        return ranked.drop("place").distinct()

    num_partitions = choose_partition_count(
        graph.spark, 2 * metrics["rows"] * per_vertex * GROUP_WIDTH
    )
    # Hub lookups are salted into one bucket per partition, so small graphs keep the session's partition count.
    num_partitions = max(
        num_partitions, int(graph.spark.conf.get("spark.sql.shuffle.partitions"))
    )
    with scratch_scope() as retain, pinned_partitions(graph.spark, num_partitions):
        adjacency = _WeightedAdjacency(
            symmetrize_edges(pairs), max(LISTED_LINKS, 2 * metrics["rows"] // MAX_HUBS)
        )
        current_clusters, clusters_by_size = adjacency.singletons(), []
        for size in range(2, max_size + 1):
            current_clusters = [
                checkpoint(select_top(clusters))
                for clusters in adjacency.grow(size, *current_clusters)
            ]
            if size >= SMALLEST_GROUP:
                clusters_by_size.append(current_clusters)
        top_clusters = (
            select_top(reduce(DataFrame.union, dfs))
            for dfs in zip(*clusters_by_size, strict=True)
        )
        selected = retain(
            reduce(DataFrame.union, top_clusters)
            .filter(score > 0)
            .drop("src")
            .distinct()
        )

    decoded = graph.decode(selected.withColumn("id", explode("members")), "id").groupBy(
        "members", "inner", "touching"
    )
    return decoded.agg(sort_array(collect_list("id")).alias("ids")).select(
        col("ids").alias("members"),
        F.size("ids").alias("size"),
        col("inner").alias("inner_weight"),
        expr("touching - 2 * inner AS boundary_weight"),
        score.alias("score"),
    )


class _WeightedAdjacency:
    """Symmetric weighted adjacency used to extend `(src, members, inner, touching)` clusters, each owned by `src`.

    A non-hub vertex stores its adjacency list in one row, so a candidate cluster is shuffled once and its weights are
    computed at the destination. Hub links are stored one per row, so lookups are spread across all tasks. Clusters are
    therefore split into two DataFrames: one for non-hub vertices and, if there are any, one for hubs.
    """

    def __init__(self, links: DataFrame, hub_threshold: int):
        hubs, metrics = stage_with_metrics(
            links.groupBy("src")
            .count()
            .filter(col("count") > hub_threshold)
            .select("src")
        )
        self._hubs = broadcast(hubs)
        self._hub_links = (
            stage(links.join(self._hubs, "src")) if metrics["rows"] else None
        )
        adjacency_aggs = named(
            weights="map_from_entries(collect_list(struct(dst, weight)))",
            strength="sum(weight)",
        )
        non_hub_links = links.join(self._hubs, "src", "left_anti")
        self._lists = checkpoint(
            non_hub_links.repartition("src").groupBy("src").agg(*adjacency_aggs)
        )

    def singletons(self) -> list[DataFrame]:
        """Return one single-member cluster per vertex."""
        vertex_dfs = [self._lists]
        if self._hub_links is not None:
            vertex_dfs.append(
                self._hub_links.groupBy("src").agg(F.sum("weight").alias("strength"))
            )
        singleton_exprs = (
            "src",
            "array(src) AS members",
            "0L AS inner",
            "strength AS touching",
        )
        return [vertices.selectExpr(*singleton_exprs) for vertices in vertex_dfs]

    def grow(
        self, size: int, clusters: DataFrame, hub_clusters: DataFrame | None = None
    ) -> list[DataFrame]:
        """Extend each cluster to `size` members by adding one neighbour of its owner, which becomes the new owner."""
        candidates = self._lists.join(clusters, "src").selectExpr(
            *clusters.columns, "explode(weights) AS (dst, weight)"
        )
        if hub_clusters is not None:
            candidates = candidates.unionByName(
                self._hub_links.join(broadcast(hub_clusters), "src")
            )
        candidates = candidates.filter("NOT array_contains(members, dst)")
        hubs = broadcast(self._hubs.toDF("dst"))
        extended = [
            self._weigh_in_lists(candidates.join(hubs, "dst", "left_anti"), size)
        ]
        if hub_clusters is not None:
            extended.append(self._weigh_at_hubs(candidates, size))
        members_expr = "sort_array(array_append(members, src)) AS members"
        return [
            df.selectExpr(
                "src", members_expr, "inner", "touching + strength AS touching"
            )
            for df in extended
        ]

    def _weigh_in_lists(self, candidates: DataFrame, size: int) -> DataFrame:
        added_weight = " + ".join(
            f"coalesce(try_element_at(weights, members[{i}]), 0)"
            for i in range(size - 1)
        )
        joined = candidates.selectExpr(
            "dst AS src", "members", "inner", "touching"
        ).join(self._lists, "src")
        return joined.withColumn("inner", expr(f"inner + {added_weight}"))

    def _weigh_at_hubs(self, candidates: DataFrame, size: int) -> DataFrame:
        sender_pos = "int(array_position(members, src)) AS sender"
        extended = candidates.selectExpr(
            "dst AS src", "members", sender_pos, "inner + weight AS inner", "touching"
        )
        extended = extended.join(self._hubs, "src")
        for offset in range(size - 2):
            # Salt the join: all common neighbours of two hubs look up the same link, which skews that key.
            lookups = stage(extended).withColumn(
                "dst", expr(f"members[(sender + {offset}) % {size - 1}]")
            )
            joined = salted_join(lookups, self._hub_links, ["src", "dst"], "members")
            extended = joined.withColumn(
                "inner", expr("inner + coalesce(weight, 0)")
            ).drop("dst", "weight")
        return extended.join(
            broadcast(
                self._hub_links.groupBy("src").agg(F.sum("weight").alias("strength"))
            ),
            "src",
        )
