"""Non-iterative graph summary statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
)

from tidegraph.functions.expressions import named
from tidegraph.operators.graph import known_edges
from tidegraph.plans.layout import coalesce_to_cores
from tidegraph.plans.lineage import stage
from tidegraph.plans.skew import with_group_total

SENDER_SKETCH_PRECISION = 12
# The minimum support that Spark's freqItems accepts.
MIN_SUPPORT = 1e-4


def degree_changes(edges: DataFrame, change: str = "1") -> DataFrame:
    """Return `(id, out_degree, in_degree)` for every endpoint, summing the SQL expression `change` over its edges."""
    endpoints = edges.selectExpr(
        f"stack(2, src, {change}, 0, dst, 0, {change}) AS (id, leaving, entering)"
    )
    return endpoints.groupBy("id").agg(
        F.sum("leaving").alias("out_degree"), F.sum("entering").alias("in_degree")
    )


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `(id, out_degree, in_degree)` for every vertex, including duplicate and dangling edges in the counts."""
    return (
        vertices.select("id")
        .join(degree_changes(edges), "id", "left")
        .fillna(0, ["out_degree", "in_degree"])
    )


def degree_distribution(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `(direction, degree, vertices, at_least)`: the vertex counts with exactly, and at least, each degree."""
    stacked = degrees(vertices, edges).selectExpr(
        "stack(2, 'out', out_degree, 'in', in_degree) AS (direction, degree)"
    )
    histogram = stacked.groupBy("direction", "degree").agg(count("*").alias("vertices"))
    # A graph with m edges has at most about sqrt(2m) distinct degrees, so the window partitions stay small.
    degree_desc_window = Window.partitionBy("direction").orderBy(desc("degree"))
    return histogram.withColumn("at_least", F.sum("vertices").over(degree_desc_window))


def simplify_graph(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one `(a, b, edges, min_weight, mutual)` row per pair of adjacent vertices, with `a < b`."""
    pairs = (
        edges.filter("src != dst")
        .selectExpr(
            "least(src, dst) AS src",
            "greatest(src, dst) AS dst",
            "weight",
            "src < dst AS upward",
        )
        .groupBy("src", "dst")
        .agg(
            *named(
                edges="count(*)",
                min_weight="min(weight)",
                mutual="min(upward) != max(upward)",
            )
        )
    )
    return known_edges(vertices, pairs).withColumnsRenamed({"src": "a", "dst": "b"})


def contract_by(vertices: DataFrame, edges: DataFrame, attribute: str) -> DataFrame:
    """Group vertices by `attribute` and aggregate the edges between groups. Null forms its own group.

    Returns `(src_group, dst_group, edges, senders, total_weight, share)`, where `share` is the fraction
    of all edges from `src_group` that go to `dst_group`.
    """
    groups = vertices.select("id", attribute)
    per_sender = (
        edges.join(groups.toDF("dst", "dst_group"), "dst")
        .groupBy("src", "dst_group")
        .agg(*named(edges="count(*)", weight="sum(weight)"))
    )
    flows = (
        per_sender.join(groups.toDF("src", "src_group"), "src")
        .groupBy("src_group", "dst_group")
        .agg(
            *named(
                edges="sum(edges)",
                senders="count(*)",
                total_weight="coalesce(sum(weight), 0)",
            )
        )
    )
    with_totals = with_group_total(
        stage(flows), "src_group", col("edges"), "leaving", spread_by="dst_group"
    )
    return with_totals.withColumn("share", expr("edges / leaving")).drop("leaving")


def find_heavy_hitter_targets(edges: DataFrame, share: float = 0.001) -> DataFrame:
    """Return `(dst, edges, senders)` for targets that receive at least `share` of all edges. `senders` is approximate.

    A frequent-items sketch with 2/`share` counters finds the candidates in one pass. A second pass
    counts only those candidates, so the edges are never shuffled.
    """
    if share / 2 < MIN_SUPPORT:
        raise ValueError(f"share must be at least {2 * MIN_SUPPORT}.")
    frequent_items = coalesce_to_cores(edges).freqItems(["dst"], support=share / 2)
    candidates = frequent_items.selectExpr("explode(dst_freqItems) AS dst")
    # Hash the ids first, because the HLL sketch ignores empty strings.
    approx_senders = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("src"), SENDER_SKETCH_PRECISION)
    )
    candidate_edges = edges.join(broadcast(candidates), "dst")
    counts = candidate_edges.groupBy("dst").agg(
        count("*").alias("edges"), approx_senders.alias("senders")
    )
    return counts.filter(col("edges") / max(edges.count(), 1) >= share)


def link_profile(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `(id, out_links, broken_links, in_links, referrers)` for every vertex.

    A link is broken if its target is not in `vertices`. `referrers` counts distinct sources, excluding self-loops.
    """
    pairs = (
        edges.groupBy("src", "dst")
        .count()
        .join(vertices.selectExpr("id AS dst", "true AS known"), "dst", "left")
    )
    count_cols = ["out_links", "broken_links", "in_links", "referrers"]
    endpoints = pairs.selectExpr(f"""stack(2,
            src, count, if(known, 0L, count), 0L, 0L,
            dst, 0L, 0L, count, bigint(src != dst)) AS (id, {', '.join(count_cols)})""")
    totals = endpoints.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return vertices.select("id").join(totals, "id", "left").fillna(0, count_cols)


def backlinks(edges: DataFrame) -> DataFrame:
    """Return `(target, links, referrers)`: the number of incoming edges and distinct sources per target."""
    pairs = edges.groupBy("src", col("dst").alias("target")).count()
    return pairs.groupBy("target").agg(
        F.sum("count").alias("links"), count("*").alias("referrers")
    )


def missing_targets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the `backlinks` of targets that are not in `vertices`. Rank sent to these targets is lost."""
    return backlinks(edges).join(
        vertices.selectExpr("id AS target"), "target", "left_anti"
    )
