"""Link prediction: recommend the most likely new out-edges for each vertex."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from tidegraph.algorithms.communities import propagate_labels
from tidegraph.functions.expressions import named
from tidegraph.operators.graph import Graph, canonicalize_edges
from tidegraph.plans.lineage import stage, stage_with_metrics
from tidegraph.plans.numbering import number_rows
from tidegraph.plans.skew import (
    aggregate_skewed_by_key,
    find_hot_keys,
    salted_join_by_frequency,
    top_per_group,
)

COMMUNITY_ITERATIONS = 5
# Sentinel id for the candidate pool of all vertices. Community ids are never negative.
GLOBAL_POOL_ID = -1
# Weight of a source's edges in the global pool, relative to a weight of 1 in a community pool.
GLOBAL_POOL_WEIGHT = 0.5
# Pseudocount added to each pool's edge count, so that very small pools do not get overconfident scores.
PRIOR_LINKS = 5
# Pool members are joined to the sources in pages of this size.
CANDIDATES_PER_PAGE = 16


def suggest_links(graph: Graph, count: int = 10) -> DataFrame:
    """Return `(src, place, dst, score)` with the top `count` new targets for every vertex with an out-edge.

    A source is modelled as choosing a candidate pool (a community or the whole graph) based on its
    existing edges, then a member by in-degree. It also reciprocates incoming edges at the graph's
    reciprocity rate. A target's score is the maximum over these signals. Within a pool, scores decrease
    with in-degree, so the exact top results are among the first `count` members not already linked to.
    """
    edges, metrics = stage_with_metrics(graph.arcs())
    communities = propagate_labels(graph.with_edges(edges), COMMUNITY_ITERATIONS).toDF(
        "dst", "community"
    )
    target_stats = communities.join(edges.groupBy("dst").count(), "dst", "left")
    target_stats = stage(
        target_stats.selectExpr("dst", "community", "coalesce(count, 0) AS fame")
    )
    out_degrees = stage(edges.groupBy("src").agg(expr("count(*) AS degree")))

    def select_top_targets(candidates: DataFrame) -> DataFrame:
        targets = candidates.selectExpr(
            "src", "pull", "inline(arrays_zip(targets, fames)) AS (dst, fame)"
        )
        scores = targets.groupBy("src", "dst").agg(
            *named(score="max(pull * fame)", linked="max(pull IS NULL)")
        )
        return top_per_group(
            scores.filter("src != dst AND NOT linked"),
            ["src"],
            [desc("score"), "dst"],
            count,
        )

    # A null `pull` marks an existing edge and excludes its target from the suggestions.
    exclusions = edges.selectExpr("src", "NULL", "array(dst)", "array(0L)")
    candidates = (
        _popularity_candidates(edges, target_stats, out_degrees, count)
        .union(_reciprocal_candidates(edges, metrics["rows"], out_degrees, count))
        .union(exclusions)
    )
    suggestions = aggregate_skewed_by_key(
        candidates,
        "src",
        select_top_targets,
        find_hot_keys(out_degrees, "src", "degree"),
    )
    return graph.decode(
        suggestions.select("src", "place", "dst", "score"), "src", "dst"
    )


def _popularity_candidates(
    edges: DataFrame, target_stats: DataFrame, out_degrees: DataFrame, count: int
) -> DataFrame:
    """Return `(src, pull, targets, fames)` pages with the most popular members of each pool a source links to."""
    # Salt the joins: high-degree targets, large pools and the first pages of those pools are all hot keys.
    edges_by_pool = salted_join_by_frequency(
        edges, target_stats, "dst", "fame", "src"
    ).groupBy("src", expr("community AS pool"))
    pool_usage = edges_by_pool.agg(expr("count(*) AS used")).join(out_degrees, "src")
    pool_usage = stage(
        pool_usage.union(
            out_degrees.selectExpr("src", f"{GLOBAL_POOL_ID}L", "degree", "degree")
        )
    )
    page_requests = pool_usage.withColumn(
        "number",
        expr(f"explode(sequence(0L, (used + {count}) DIV {CANDIDATES_PER_PAGE}))"),
    )
    page_requests = page_requests.selectExpr(
        "src", "used", "degree", "struct(pool, number) AS page"
    )
    pages = stage(
        _paginate_pools(target_stats).join(
            page_requests.groupBy("page").count(), "page"
        )
    )
    slice_length = f"int(least({CANDIDATES_PER_PAGE}, used + {count} + 1 - page.number * {CANDIDATES_PER_PAGE}))"
    return salted_join_by_frequency(
        page_requests, pages, "page", "count", "src"
    ).selectExpr(
        "src",
        f"if(page.pool = {GLOBAL_POOL_ID}, {GLOBAL_POOL_WEIGHT}D, pow(used / degree, 2)) / (links + {PRIOR_LINKS}) AS pull",
        f"slice(targets, 1, {slice_length}) AS targets",
        f"slice(fames, 1, {slice_length}) AS fames",
    )


def _paginate_pools(target_stats: DataFrame) -> DataFrame:
    """Split each pool into `(page, links, targets, fames)` rows, ordered by descending in-degree (`fame`).

    `links` is the total in-degree of the whole pool.
    """
    memberships = target_stats.selectExpr(
        "dst", f"explode(array(community, {GLOBAL_POOL_ID}L)) AS pool", "fame"
    )
    ranked, _ = number_rows(memberships, ["pool", desc("fame"), "dst"], "seat")
    pool_stats = stage(
        ranked.groupBy("pool").agg(
            *named(first="min(seat)", size="count(*)", links="sum(fame)")
        )
    )
    page_key = expr(
        f"struct(pool, (seat - first) DIV {CANDIDATES_PER_PAGE} AS number) AS page"
    )
    members = expr("sort_array(collect_list(struct(seat, dst, fame))) AS members")
    pages = (
        salted_join_by_frequency(ranked, pool_stats, "pool", "size", "dst")
        .groupBy(page_key, "links")
        .agg(members)
    )
    return pages.selectExpr(
        "page", "links", "members.dst AS targets", "members.fame AS fames"
    )


def _reciprocal_candidates(
    edges: DataFrame, edge_count: int, out_degrees: DataFrame, count: int
) -> DataFrame:
    """Return `(src, pull, targets, fames)` candidates for unreciprocated incoming edges.

    All candidates of a source have the same score, so only the first `count` by id are kept.
    """
    pairs = canonicalize_edges(edges.withColumn("caller", col("src"))).groupBy(
        "src", "dst"
    )
    one_way = pairs.agg(*named(caller="min(caller)", ways="count(*)")).filter(
        "ways = 1"
    )
    unreciprocated, metrics = stage_with_metrics(
        one_way.selectExpr("if(caller = src, dst, src) AS src", "caller AS dst")
    )
    reciprocity = 1 - metrics["rows"] / max(edge_count, 1)
    candidate_counts = (
        unreciprocated.groupBy("src").count().join(out_degrees, "src", "left_semi")
    )
    top_candidates = top_per_group(unreciprocated, ["src"], ["dst"], count).join(
        candidate_counts, "src"
    )
    candidate_lists = top_candidates.groupBy("src", "count").agg(
        *named(targets="collect_list(dst)", fames="collect_list(1L)")
    )
    return candidate_lists.select(
        "src", (reciprocity / (col("count") + 1)).alias("pull"), "targets", "fames"
    )
