"""Exact co-citation similarity that scales to referrers with very high out-degree."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tidegraph.functions.expressions import named
from tidegraph.operators.graph import Graph, symmetrize_edges
from tidegraph.plans.lineage import stage, stage_with_metrics
from tidegraph.plans.skew import (
    aggregate_skewed_by_key,
    find_hot_keys,
    join_in_tiles,
    top_per_group,
)

MIN_SHARED_REFERRERS = 2

# Prefix filter: two lists with two common referrers still share one after each drops its highest-degree referrer.
EXPLODE_PREFIX_EXPR = "posexplode(slice(broad, 1, size(broad) - 1)) AS (pos, referrer)"


def most_cocited(graph: Graph, count: int = 5, broad_degree: int = 256) -> DataFrame:
    """Return `(id, other_id, place, shared, similarity)`: each vertex's top `count` by Jaccard similarity of referrers.

    Only vertices with at least two common referrers are compared. A referrer with more than
    `broad_degree` targets is high-degree, and its targets are never expanded into all pairs. The result
    is exact for any threshold, because every pair falls into one of two cases:

    * The vertices share a low-degree referrer. These pairs are enumerated directly, at a cost of at most
      `broad_degree` rows per edge, and the overlap of their high-degree referrer lists is then added.
    * They share only high-degree referrers. Vertices with the same list then differ only in degree, so only
      the few with the lowest degree can appear in any top-k result. Each list is first compared with a few
      likely matches, and then only with lists that could still outscore those. The most promising lists
      are processed first, and their results tighten the pruning threshold for the rest.
    """
    arcs = stage(graph.arcs())
    high_degree = stage(
        arcs.groupBy("src")
        .agg(F.count("*").alias("reach"))
        .filter(col("reach") > broad_degree)
    )
    arcs = stage(arcs.join(high_degree, "src", "left"))
    referrer_list_expr = (
        "sort_array(collect_list(if(reach > 0, struct(reach, src), NULL))).src AS broad"
    )
    targets = arcs.groupBy(expr("dst AS id")).agg(
        expr("count(*) AS degree"), expr(referrer_list_expr)
    )
    targets = stage(targets.filter(f"degree >= {MIN_SHARED_REFERRERS}"))

    lists = _HighDegreeReferrerLists(targets, count)
    low_degree_pairs = _pairs_with_low_degree_referrer(
        arcs.filter("reach IS NULL"), targets
    )
    top_k = stage(
        _top_k_by_similarity(
            low_degree_pairs.unionByName(lists.candidates(lists.likely_pairs())), count
        )
    )
    for magnitudes in lists.rounds():
        pairs = lists.pairs_reaching(top_k.filter(col("place") == count), magnitudes)
        if pairs is None:
            break
        candidates = lists.candidates(pairs)
        top_k = stage(
            _top_k_by_similarity(
                top_k.select(candidates.columns).union(candidates), count
            )
        )
    ranked = top_k.selectExpr(
        "src AS id", "dst AS other_id", "place", "shared", "similarity"
    )
    return graph.decode(ranked, "id", "other_id")


def _top_k_by_similarity(candidates: DataFrame, count: int) -> DataFrame:
    """Return the top `count` `(src, dst, shared, degrees)` rows per source, adding `similarity` and `place`."""
    # If a pair shares both kinds of referrer, its low-degree row is exact and its high-degree row undercounts.
    # A pair appears at most twice, so it is safe to keep 2 * count rows and deduplicate after the shuffle.
    similarity = expr("shared / (degrees - shared)")
    order = [desc("similarity"), "dst"]
    top_candidates = top_per_group(
        candidates.withColumn("similarity", similarity), ["src"], order, 2 * count
    )
    deduplicated = top_candidates.groupBy("src", "dst").agg(
        *named(shared="max(shared)", degrees="max(degrees)")
    )
    return top_per_group(
        deduplicated.withColumn("similarity", similarity), ["src"], order, count
    )


def _pairs_with_low_degree_referrer(
    low_degree_arcs: DataFrame, targets: DataFrame
) -> DataFrame:
    # Put the less cited vertex first in each pair, so that hubs' long referrer lists are not shuffled with the pairs.
    # A target with no high-degree referrers is encoded as `~dst`, a negative number.
    cited = expr(
        "sort_array(collect_list(struct(degree, if(size(broad) > 0, dst, ~dst) AS dst))).dst AS cited"
    )
    cited_lists = stage(
        low_degree_arcs.join(targets.withColumnRenamed("id", "dst"), "dst")
        .groupBy("src")
        .agg(cited)
    )
    exploded = cited_lists.selectExpr(
        "cited", "posexplode(slice(cited, 1, size(cited) - 1)) AS (pos, src)"
    )
    suffixes = exploded.selectExpr(
        "greatest(src, ~src) AS src", "slice(cited, pos + 2, size(cited)) AS later"
    )

    def count_pairs(df: DataFrame) -> DataFrame:
        pairs = (
            df.selectExpr("src", "explode(later) AS dst").groupBy("src", "dst").count()
        )
        return pairs.filter(f"count >= {MIN_SHARED_REFERRERS} OR dst >= 0").join(
            targets.toDF("src", "degree", "broad"), "src"
        )

    hot_keys = find_hot_keys(targets.withColumnRenamed("id", "src"), "src", "degree")
    overlaps = (
        aggregate_skewed_by_key(suffixes, "src", count_pairs, hot_keys)
        .filter(f"count + size(broad) >= {MIN_SHARED_REFERRERS}")
        .withColumn("dst", expr("greatest(dst, ~dst)"))
        .join(targets.toDF("dst", "other_degree", "other_broad"), "dst")
        .selectExpr(
            "src",
            "dst",
            "count + size(array_intersect(broad, other_broad)) AS shared",
            "degree + other_degree AS degrees",
        )
    )
    return symmetrize_edges(overlaps.filter(f"shared >= {MIN_SHARED_REFERRERS}"))


class _HighDegreeReferrerLists:
    """Candidate pair generation over distinct high-degree referrer lists, each identified by its lowest vertex id.

    All lists use the same sort order, so two lists have no overlap before their first common referrer. At that
    position, `unshared` is a lower bound on a list's non-shared referrers: the preceding entries plus the
    low-degree referrers of its vertices.
    """

    def __init__(self, targets: DataFrame, count: int):
        # Keep one extra candidate, since a vertex cannot be paired with itself.
        self._enough = count + 1
        members = targets.filter(f"size(broad) >= {MIN_SHARED_REFERRERS}")
        list_aggs = named(
            list="min(id)",
            narrow="min(degree) - size(broad)",
            delegates="collect_list(struct(id AS dst, degree AS other_degree))",
        )
        representatives = top_per_group(
            members, ["broad"], ["degree", "id"], self._enough
        )
        self._lists = stage(representatives.groupBy("broad").agg(*list_aggs))
        self._members = stage(
            members.join(self._lists.select("broad", "list"), "broad")
        )
        entries = self._lists.selectExpr("list", "narrow", EXPLODE_PREFIX_EXPR)
        entries = entries.selectExpr("list", "referrer", "narrow + pos AS unshared")
        self._entries, metrics = stage_with_metrics(
            entries, most="coalesce(max(unshared), 0)"
        )
        self._most_unshared = metrics["most"]

    def likely_pairs(self) -> DataFrame:
        """Return `(list, other_list)`, pairing each list with itself and the lowest-`unshared` lists per referrer."""
        top_entries = stage(
            top_per_group(
                self._entries, ["referrer"], ["unshared", "list"], self._enough
            )
        )
        pairs = self._entries.join(
            top_entries.selectExpr("referrer", "list AS other_list"), "referrer"
        )
        return pairs.select("list", "other_list").union(
            self._lists.select("list", "list")
        )

    def rounds(self) -> list[range]:
        """Return the bucket magnitudes to process in each round, in ascending order: 0-1, 2-3, 4-7, and so on."""
        num_magnitudes = (self._most_unshared + 1).bit_length()
        boundaries = [
            0,
            *(2 << step for step in range(max(1, (num_magnitudes - 1).bit_length()))),
        ]
        return [range(*bounds) for bounds in pairwise(boundaries)]

    def pairs_reaching(
        self, thresholds: DataFrame, magnitudes: range
    ) -> DataFrame | None:
        """Return the `(list, other_list)` pairs in which a vertex could reach its similarity threshold.

        `thresholds` holds the `(src, shared, degrees)` of each vertex's current k-th best match. With `remaining`
        referrers left in its own list, a vertex's similarity is at most remaining / (degree + unshared). This
        gives an upper bound, `room`, on `unshared`. Lists are bucketed (`shelf`) by the log2 magnitude of `unshared`,
        so buckets above the bound are never joined. A vertex without a threshold probes all buckets.

        Only buckets in `magnitudes` are considered. Returns None if no vertex can match in these or any higher buckets.
        """
        members = self._members.join(
            thresholds.selectExpr("src AS id", "shared", "degrees"), "id", "left"
        )
        prefixes = members.selectExpr(
            "list",
            "degree",
            "shared",
            "degrees",
            "size(broad) AS length",
            EXPLODE_PREFIX_EXPR,
        )
        bound_expr = f"max(least((length - pos) * (degrees - shared) DIV shared - degree, {self._most_unshared})) AS room"
        probes = (
            prefixes.groupBy("list", "referrer")
            .agg(expr(bound_expr))
            .filter(f"room + 1 >= {1 << magnitudes[0]}")
        )
        buckets_expr = f"explode(sequence({magnitudes[0]}, least({magnitudes[-1]}, length(bin(room + 1)) - 1)))"
        probes = probes.withColumn("magnitude", expr(buckets_expr))
        probes, metrics = stage_with_metrics(
            probes.selectExpr("struct(referrer, magnitude) AS shelf", "list", "room")
        )
        if not metrics["rows"]:
            return None
        bucketed_entries = self._entries.selectExpr(
            "struct(referrer, length(bin(unshared + 1)) - 1 AS magnitude) AS shelf",
            "list AS other_list",
            "unshared",
        )
        return (
            join_in_tiles(probes, bucketed_entries, "shelf")
            .filter("unshared <= room")
            .select("list", "other_list")
        )

    def candidates(self, pairs: DataFrame) -> DataFrame:
        """Return `(src, dst, shared, degrees)` for each vertex's best matches in the lists paired with its own."""
        overlaps = (
            pairs.distinct()
            .join(
                self._lists.selectExpr(
                    "list AS other_list", "broad AS other_broad", "delegates"
                ),
                "other_list",
            )
            .join(self._lists.select("list", "broad"), "list")
            .selectExpr(
                "list",
                "bigint(size(array_intersect(broad, other_broad))) AS shared",
                "delegates",
            )
        )
        matches = overlaps.filter(f"shared >= {MIN_SHARED_REFERRERS}").selectExpr(
            "list", "shared", "inline(delegates)"
        )
        matches = stage(
            top_per_group(
                matches, ["list", "shared"], ["other_degree", "dst"], self._enough
            )
        )
        vertex_pairs = self._members.join(matches, "list").filter("id != dst")
        return vertex_pairs.selectExpr(
            "id AS src", "dst", "shared", "degree + other_degree AS degrees"
        )
