"""Random walks from all vertices in parallel.

Edges are numbered so that the out-edges of each vertex form a contiguous range. Given the start and
length of that range, a walker samples an edge number and advances with a single join on it. No
adjacency lists are built, so out-degree is unbounded.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    expr,
    floor,
    least,
    lit,
    pmod,
    xxhash64,
)

from tidegraph.algorithms.pagerank import DAMPING, RESET_PROBABILITY
from tidegraph.functions.chance import random_bits, uniform
from tidegraph.functions.expressions import named
from tidegraph.operators.edge_index import EdgeIndex, edge_index
from tidegraph.operators.graph import Graph, known_edges
from tidegraph.plans.layout import (
    choose_partition_count,
    eager_shuffle_cleanup,
    session_settings,
)
from tidegraph.plans.lineage import scratch_scope, stage, stage_with_metrics
from tidegraph.plans.numbering import number_rows

# Visits are retained until all walks finish, so they are compressed and compacted, this many steps per table.
STEPS_PER_TABLE = 12
VISIT_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}

# The origin vertex, a vertex reached by its walks, and the out-edge range of the reached vertex.
POSITION_COLUMNS = ["id", "dst", "first", "degree", "sinks"]


def random_walks(
    vertices: DataFrame, edges: DataFrame, steps: int = 10, seed: int = 0
) -> DataFrame:
    """Return `(id, walk)` with one walk per vertex over distinct out-neighbours. Walks end early only at a sink."""
    arcs = known_edges(
        vertices, stage(edges.select("src", "dst").filter("src != dst").distinct())
    )
    edge_ranges, transitions = _number_edges(arcs.withColumn("to_sink", lit(False)))
    walkers = (
        vertices.select("id")
        .join(edge_ranges, "id", "left")
        .selectExpr("id", "array(id) AS walk", "first", "degree")
    )
    # Give each walker at a sink its own negative join key, so that finished walks do not create a hot key.
    sink_join_key = expr("xxhash64(id) | shiftleft(1L, 63)")
    for step in range(steps):
        sampled_edge = col("first") + floor(
            uniform(seed, "id", lit(str(step))) * col("degree")
        )
        advanced = walkers.select(
            "id", "walk", coalesce(sampled_edge, sink_join_key).alias("edge")
        ).join(transitions, "edge", "left")
        walkers = advanced.selectExpr(
            "id",
            "if(dst IS NULL, walk, array_append(walk, dst)) AS walk",
            "first",
            "degree",
        )
    return walkers.select("id", "walk")


def related_vertices(
    graph: Graph, min_score: float = 0.03, resolution: int = 48, seed: int = 0
) -> DataFrame:
    """Estimate personalized PageRank from every vertex. Returns `(id, other_id, score)` for scores >= `min_score`.

    The score is the probability that a walk from `id` ends at `other_id`, given that it stops with
    probability 0.15 before each step and always at a sink. Probability mass is pushed along all edges
    while each share stays above 1/`resolution`, and along a systematic sample of edges after that, which
    is unbiased and bounds the rows per origin. Walk length is unbounded: iteration ends when no walk is active.
    """
    spark = graph.spark
    with eager_shuffle_cleanup(spark), session_settings(
        spark, VISIT_SETTINGS
    ), scratch_scope() as keep:
        arcs = stage(graph.arcs())
        non_sinks = stage(arcs.selectExpr("src AS dst", "false AS to_sink").distinct())
        edge_ranges, transitions = _number_edges(
            arcs.join(non_sinks, "dst", "left").fillna({"to_sink": True})
        )
        partitions = choose_partition_count(spark, graph.size * resolution)
        with edge_index(
            transitions.withColumnRenamed("edge", "src"), partitions=partitions
        ) as transition_index:
            visits, row_counts = _simulate_visits(
                edge_ranges, transition_index, graph.size, resolution, seed
            )
        # Aggregate one hash bucket of origins at a time, so no pass moves more rows than the largest step's two shuffles.
        num_buckets = max(1, math.ceil(sum(row_counts) / max(1, 2 * max(row_counts))))
        scores = []
        score = expr(f"if(sink, 1, {RESET_PROBABILITY}D) * sum(mass) AS score")
        for bucket in range(num_buckets):
            bucket_visits = visits.filter(
                pmod(xxhash64("id"), lit(num_buckets)) == bucket
            )
            bucket_scores = (
                bucket_visits.repartition(partitions, "id")
                .groupBy("id", "other_id", "sink")
                .agg(score)
            )
            scores.append(
                stage(bucket_scores.filter(col("score") >= min_score).drop("sink"))
            )
        return keep(graph.decode(reduce(DataFrame.union, scores), "id", "other_id"))


def _simulate_visits(
    edge_ranges: DataFrame,
    transition_index: EdgeIndex,
    num_origins: int,
    resolution: int,
    seed: int,
) -> tuple[DataFrame, list[int]]:
    """Run all walks to completion. Returns the materialized `(id, other_id, sink, mass)` visits and each step's row count."""
    walkers = edge_ranges.selectExpr(
        "id", "id AS dst", "first", "degree", "sinks", "1D AS mass"
    )
    tables = []
    row_counts = []
    active_mass = max(1, num_origins)
    while active_mass:
        with scratch_scope() as keep:
            step_dfs = []
            while active_mass and len(step_dfs) < STEPS_PER_TABLE:
                seeded_walkers = walkers.withColumn(
                    "luck", random_bits(seed, lit(str(len(row_counts))), "id", "dst")
                )
                advanced = transition_index.expand(
                    _distribute_mass(seeded_walkers, resolution).toDF(
                        "origin", "id", "mass"
                    )
                )
                partitions = choose_partition_count(
                    edge_ranges.sparkSession, math.ceil(active_mass * resolution)
                )
                advanced = advanced.selectExpr(
                    "origin AS id", *POSITION_COLUMNS[1:], "mass"
                ).repartition(partitions, "id")
                aggregated = advanced.groupBy(POSITION_COLUMNS).agg(
                    F.sum("mass").alias("mass")
                )
                walkers, metrics = stage_with_metrics(
                    aggregated, walking="sum(if(degree > 0, mass, 0))"
                )
                active_mass = metrics["walking"]
                step_dfs.append(walkers)
                row_counts.append(metrics["rows"])
            visits = reduce(DataFrame.union, step_dfs).filter("id != dst")
            tables.append(
                keep(
                    visits.selectExpr(
                        "id", "dst AS other_id", "degree IS NULL AS sink", "mass"
                    )
                )
            )
            walkers = keep(walkers)
    return reduce(DataFrame.union, tables), row_counts


def _number_edges(arcs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each source's edge range `(id, first, degree, sinks)`, and each `edge` with its `dst` and that vertex's range.

    Edges flagged `to_sink` come first in a range, and `sinks` is their count.
    """
    numbered, _ = number_rows(arcs, ["src", desc("to_sink"), "dst"], "edge")
    range_aggs = named(first="min(edge)", degree="count(*)", sinks="count_if(to_sink)")
    edge_ranges = stage(numbered.groupBy(expr("src AS id")).agg(*range_aggs))
    return edge_ranges, stage(
        numbered.select("edge", "dst").join(
            edge_ranges.withColumnRenamed("id", "dst"), "dst", "left"
        )
    )


def _distribute_mass(walkers: DataFrame, resolution: int) -> DataFrame:
    """Distribute each walker's damped mass over a sample of its out-edges. Returns `(id, edge, mass)`."""
    # Mass entering a sink has weight 1 in the score instead of 0.15, so it is sampled at a proportionally higher resolution.
    strata = walkers.filter("degree > 0").selectExpr(
        "id",
        f"{DAMPING}D * mass / degree AS per_edge",
        f"""stack(2,
            first, sinks, {resolution / RESET_PROBABILITY}D, luck,
            first + sinks, degree - sinks, {resolution}D, ~luck) AS (start, edges, grain, luck)""",
    )
    expected_samples = expr("per_edge * edges * grain")
    sampled = strata.filter(uniform(0, "luck") < expected_samples).withColumns(
        {
            "parts": least("edges", ceil(expected_samples)),
            "mass": expr("greatest(per_edge * edges, 1 / grain)"),
            "offset": uniform(1, "luck"),
        }
    )
    return sampled.selectExpr(
        "*", "explode(sequence(0L, parts - 1)) AS part"
    ).selectExpr(
        "id",
        "start + least(floor((part + offset) * edges / parts), edges - 1) AS edge",
        "mass / parts AS mass",
    )
