"""Detection of short temporal cycles (rings), such as link exchanges and circular trading.

Enumerating all time-ordered paths would produce the cross product of a hub's in-links and out-links. Instead, each
ring is found from its *anchor*, its highest-degree member (following Chiba and Nishizeki, 1985). A bidirectional
search extends one path forwards and one backwards from the anchor, only through lower-degree vertices, and joins
them at the midpoint. A hub is therefore an interior vertex of a path only if the anchor is an even larger hub.

The anchor can be at any position in the ring's time order, so a path may break that order once, where the ring wraps
around. Links are joined only within time buckets (the `frame` column) of a few windows each, so the cost is linear in
the length of the history.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, expr

from tidegraph.functions.expressions import named
from tidegraph.operators.graph import Graph
from tidegraph.plans.lineage import scratch_scope, stage
from tidegraph.plans.skew import join_in_tiles

# A time bucket covers rings that start in this many windows. Only links in the next window fall into two buckets.
WINDOWS_PER_FRAME = 4


def find_temporal_rings(
    vertices: DataFrame,
    edges: DataFrame,
    time: str,
    within: timedelta,
    sizes: range = range(3, 6),
) -> DataFrame:
    """Return `(members, size, opened_at, closed_at)` for every ring whose size is in `sizes`.

    A link is an ordered pair of distinct vertices, with the timestamp of its earliest edge; edges with a null
    timestamp are ignored. A ring visits distinct vertices over links with strictly increasing timestamps, and its
    last link is at most `within` after its first. `members` starts with the source of the first link.

    Args:
        time: name of an edge column of type `timestamp_ntz`, so that results do not depend on the session time zone.
    """
    if not sizes or min(sizes) < 2 or within <= timedelta(0):
        raise ValueError("Rings need two links or more, and a window longer than zero.")
    with scratch_scope() as retain:
        valid_edges = edges.filter(col(time).isNotNull()).filter("src != dst")
        graph = _number_by_degree(
            vertices, valid_edges.select("src", "dst", col(time).alias("at"))
        )
        links = stage(
            graph.edges("at").groupBy("src", "dst").agg(F.min("at").alias("at"))
        )
        links = links.withColumn(
            "frame", expr(_candidate_time_buckets_expr("at", within))
        )
        forward = _build_partial_paths(
            links, (max(sizes) + 1) // 2, within, backward=False
        )
        backward = _build_partial_paths(links, max(sizes) // 2, within, backward=True)
        forward_paths = reduce(
            DataFrame.union,
            (forward[length] for length in {(size + 1) // 2 for size in sizes}),
        )
        backward_paths = reduce(
            DataFrame.union,
            (backward[length] for length in {size // 2 for size in sizes}),
        )
        return retain(
            _decode_ring_ids(
                graph, stage(_close(forward_paths, backward_paths, within, sizes))
            )
        )


def _number_by_degree(vertices: DataFrame, links: DataFrame) -> Graph:
    """Build a graph of the vertices that have both in-links and out-links, numbered by ascending degree."""
    endpoints = links.selectExpr(
        "inline(array(struct(src AS id, true AS out), struct(dst AS id, false AS out)))"
    )
    degrees = endpoints.groupBy("id").agg(
        *named(degree="count(*)", outgoing="count_if(out)")
    )
    candidates = degrees.filter("outgoing BETWEEN 1 AND degree - 1").join(
        vertices, "id", "left_semi"
    )
    return Graph(stage(candidates), links, number_by="degree")


def _time_bucket_expr(time: str, within: timedelta, windows_earlier: int = 0) -> str:
    seconds = within // timedelta(seconds=1) + 1
    return f"(bigint({time} - TIMESTAMP_NTZ '0001-01-01') DIV {seconds} - {windows_earlier}) DIV {WINDOWS_PER_FRAME}"


def _candidate_time_buckets_expr(time: str, within: timedelta) -> str:
    """Return SQL that explodes a link into the buckets of its own and the previous window, where its rings start."""
    return f"explode(array_distinct(array({_time_bucket_expr(time, within)}, {_time_bucket_expr(time, within, windows_earlier=1)})))"


def _build_partial_paths(
    links: DataFrame, max_length: int, within: timedelta, backward: bool
) -> dict[int, DataFrame]:
    """Return `(anchor, tip, passed, times)` paths keyed by length. Arrays are ordered from the anchor to the tip."""
    from_col, to_col, order_op = (
        ("dst", "src", "<") if backward else ("src", "dst", ">")
    )
    next_key = f"struct(frame, {to_col} AS vertex)"
    one_hop = links.filter(f"{to_col} < {from_col}").selectExpr(
        f"{from_col} AS anchor",
        f"{next_key} AS tip",
        f"array({to_col}) AS passed",
        "array(at) AS times",
        "0 AS wraps",
    )
    hops = links.selectExpr(
        f"struct(frame, {from_col} AS vertex) AS tip", f"{next_key} AS next", "at"
    )
    paths = {1: one_hop}
    for length in range(2, max_length + 1):
        joined = join_in_tiles(paths[length - 1], hops, "tip")
        extended = joined.filter(
            "next.vertex < anchor AND NOT array_contains(passed, next.vertex)"
        ).selectExpr(
            "anchor",
            "next AS tip",
            "concat(passed, array(next.vertex)) AS passed",
            "concat(times, array(at)) AS times",
            f"wraps + if(at {order_op} element_at(times, -1), 0, 1) AS wraps",
        )
        # After wrapping around, a path must not reach or pass the timestamp of its first link.
        valid_paths = extended.filter(
            f"wraps = 0 OR wraps = 1 AND times[0] {order_op} element_at(times, -1)"
        )
        valid_paths = valid_paths.filter(
            array_max("times") - array_min("times") <= within
        )
        paths[length] = stage(valid_paths) if length < max_length else valid_paths
    return paths


def _close(
    forward: DataFrame, backward: DataFrame, within: timedelta, sizes: range
) -> DataFrame:
    """Join paths into `(numbers, opened_at, closed_at)` rings, emitting each only in the bucket where it starts."""
    return_paths = backward.selectExpr(
        "anchor", "tip", "reverse(passed) AS way_back", "reverse(times) AS times_back"
    )
    path_pairs = forward.join(return_paths, ["anchor", "tip"]).filter(
        "size(passed) - size(way_back) IN (0, 1)"
    )
    cycles = path_pairs.filter(
        (F.size("passed") + F.size("way_back")).isin(*sizes)
    ).selectExpr(
        "tip.frame",
        "array_distinct(concat(array(anchor), passed, way_back)) AS numbers",
        "concat(times, times_back) AS times",
    )
    earliest_pos = "int(array_position(times, array_min(times)))"
    rotated = {
        name: f"slice(concat({name}, {name}), {earliest_pos}, size(times))"
        for name in ("numbers", "times")
    }
    rings = cycles.filter("size(numbers) = size(times)").select(
        "frame",
        *named(**rotated, opened_at="array_min(times)", closed_at="array_max(times)"),
    )
    time_ordered = rings.filter(
        f"times = array_distinct(sort_array(times)) AND frame = {_time_bucket_expr('opened_at', within)}"
    )
    return time_ordered.filter(col("closed_at") - col("opened_at") <= within).drop(
        "frame", "times"
    )


def _decode_ring_ids(graph: Graph, rings: DataFrame) -> DataFrame:
    ring_vertices = graph.decode(
        rings.selectExpr("*", "posexplode(numbers) AS (place, id)"), "id"
    )
    members = expr("sort_array(collect_list(struct(place, id))).id AS members")
    decoded_rings = ring_vertices.groupBy(*rings.columns).agg(members)
    return decoded_rings.selectExpr(
        "members", "size(members) AS size", "opened_at", "closed_at"
    )
