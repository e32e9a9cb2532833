"""Incrementally refresh stored ranks and distances after edge changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidegraph.algorithms.shortest_paths import non_negative, repair_distances
from tidegraph.algorithms.stationary import converged_pagerank
from tidegraph.jobs.stores import apply_changes, get_latest_changes
from tidegraph.operators.graph import Graph
from tidegraph.plans.lineage import stage
from tidegraph.sources.versioned import VersionedTable


def refresh_ranks(
    table: VersionedTable,
    vertices: DataFrame,
    edges: DataFrame,
    changes: DataFrame,
    numbered: Graph | None = None,
) -> DataFrame:
    """Overwrite the converged `(id, rank)` table after applying `changes` to `edges`, warm-starting from the stored ranks.

    Returns `(id, old_rank, new_rank)`. To reuse an existing `Graph` of the vertices and edges, pass it
    as `numbered`.
    """
    old_ranks = table.read()
    graph = numbered or Graph(vertices, edges)
    latest_changes = stage(graph.encode(get_latest_changes(changes), "src", "dst"))
    # Join edges to changes on encoded ids. Weights and timestamps do not affect ranks.
    unweighted_edges = graph.edges().withColumns(
        {"weight": lit(None), "created_at": lit(None)}
    )
    table.replace(
        converged_pagerank(
            graph.with_edges(apply_changes(unweighted_edges, latest_changes)),
            start_from=old_ranks,
        )
    )
    return old_ranks.toDF("id", "old_rank").join(
        table.read().toDF("id", "new_rank"), "id", "right"
    )


def refresh_distances(
    table: VersionedTable,
    vertices: DataFrame,
    edges: DataFrame,
    seeds: DataFrame,
    changes: DataFrame,
    numbered: Graph | None = None,
) -> DataFrame:
    """Upsert the `(id, dist)` rows affected by applying `changes` to `edges`. Only non-negative weights are used.

    Returns `(id, old_dist, new_dist)` for vertices whose distance changed. To reuse an existing `Graph` of the
    vertices and the non-negative edges, pass it as `numbered`.
    """
    graph = numbered or Graph(vertices, non_negative(edges))
    latest_changes = stage(graph.encode(get_latest_changes(changes), "src", "dst"))
    # Join the full edge set to the changes only once, on encoded ids. Timestamps do not affect distances.
    flagged_edges = graph.edges("weight").join(
        latest_changes.selectExpr("src", "dst", "true AS touched"),
        ["src", "dst"],
        "left",
    )
    flagged_edges = stage(flagged_edges).withColumn("created_at", lit(None))
    removed_edges = flagged_edges.filter("touched")
    unchanged_edges = flagged_edges.filter("touched IS NULL").drop("touched")
    updated_graph = graph.with_edges(
        unchanged_edges.unionByName(
            non_negative(apply_changes(removed_edges, latest_changes))
        )
    )
    distance_updates = stage(
        repair_distances(
            updated_graph,
            graph.decode(removed_edges, "src", "dst"),
            seeds,
            table.read(),
        )
    )
    table.upsert(distance_updates.selectExpr("id", "new_dist AS dist"))
    return distance_updates
