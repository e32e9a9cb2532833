"""Tests that multi-step aggregations per key use a single shuffle and spread hot keys across tasks."""

from tests.support.compare import assert_rows_equal
from tests.support.graphs import cliques
from tests.support.plans import (
    measure_shuffle_writes,
    shuffled_columns,
    capture_written_plans,
)
from tidegraph.algorithms.communities import balanced_partition
from tidegraph.operators.graph import Graph
from tidegraph.plans.skew import aggregate_skewed_by_key


def test_hot_key_is_pre_aggregated_before_shuffle(spark):
    skewed_df = spark.range(0, 3000, 1, 4).selectExpr(
        "greatest(id - 2900, 0) AS team", "id % 3 AS kind"
    )
    bonuses = spark.range(90).selectExpr("id AS team", "id + 1 AS bonus")

    def compute_max_kind_total(joined):
        return (
            joined.groupBy("team", "kind")
            .sum("bonus")
            .toDF("team", "kind", "total")
            .groupBy("team")
            .max("total")
        )

    result, shuffle_writes = measure_shuffle_writes(
        spark,
        aggregate_skewed_by_key(
            skewed_df,
            "team",
            compute_max_kind_total,
            spark.range(1).toDF("team"),
            bonuses,
        ).collect,
    )
    assert_rows_equal(result, compute_max_kind_total(skewed_df.join(bonuses, "team")))
    assert shuffle_writes.records < 300


def test_louvain_sweep_shuffles_votes_but_not_candidate_communities(spark, monkeypatch):
    plans = capture_written_plans(monkeypatch, shuffled_columns)
    shards = balanced_partition(Graph(*cliques(spark, 4, 5)), shards=2)
    assert_rows_equal(
        shards.groupBy("shard").sum("neighbours", "cut_neighbours"),
        [(0, 40, 0), (1, 40, 0)],
    )
    assert {tuple(exchanges[0]) for exchanges in plans} == {
        ("id", "community", "mass", "weight")
    }
