"""Tests for the properties that let the library scale: few shuffles, no partition skew, no local state."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    input_file_name,
    lit,
    spark_partition_id,
)

from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tidegraph.operators.combiners import SUM
from tidegraph.operators.edge_index import edge_index
from tidegraph.operators.graph import Graph
from tidegraph.operators.messaging import deliver, send_along_edges
from tidegraph.plans.layout import (
    MAX_PARTITION_ROWS,
    choose_partition_count,
    pinned_partitions,
    session_settings,
)
from tidegraph.plans.lineage import (
    LoopState,
    checkpoint,
    scratch_scope,
    get_checkpoint_dir,
    stage,
)
from tidegraph.plans.numbering import number_rows
from tidegraph.plans.skew import (
    expand_ranges,
    salted_join_by_frequency,
    join_in_tiles,
    salted_join,
    top_per_group,
    with_group_total,
)
from tidegraph.queries.messages import message_deliver


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def max_partition_fraction(df, partition_col):
    row_counts = [
        row["count"]
        for row in df.select(partition_col.alias("unit"))
        .groupBy("unit")
        .count()
        .collect()
    ]
    return max(row_counts) / sum(row_counts)


def test_superstep_shuffles_only_combined_messages_and_stays_in_jvm(spark, plan_of):
    with edge_index(
        spark.range(100).selectExpr("id % 10 AS src", "id % 7 AS dst")
    ) as index:
        state = checkpoint(index.degrees)
        plan = plan_of(
            deliver(state, send_along_edges(state, index, col("degree")), SUM)
        )
    assert plan.count("ENSURE_REQUIREMENTS") == 1
    assert "partial_sum" in plan
    assert not any(operator in plan for operator in ("Python", "Arrow", "Broadcast"))


def test_deferred_state_is_read_from_cache_without_shuffle(spark, plan_of):
    with edge_index(spark.range(9).selectExpr("id % 3 AS src", "id AS dst")) as index:
        loop = LoopState()
        expanded = index.expand(
            loop.defer(index.degrees.sortWithinPartitions("id").toDF("id", "size"))
        )
        plan = plan_of(expanded)
        assert loop.advance(expanded, total="sum(size)")[1]["total"] == 27
    assert plan.count("InMemoryTableScan") == 2
    assert "ENSURE_REQUIREMENTS" not in plan


def test_hub_edges_are_distributed_across_partitions(spark):
    edges = spark.range(240_000).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS src", "id % 3 AS dst"
    )
    senders = spark.range(1000).selectExpr("id", "id + 1 AS value")
    with edge_index(edges, partitions=8) as index:
        expanded = index.expand(senders)
        assert max_partition_fraction(expanded, spark_partition_id()) < 0.3
        assert_rows_equal(
            expanded.groupBy("dst").sum("value"),
            edges.groupBy("dst").agg(expr("sum(src + 1)")),
        )
        assert_rows_equal(index.degrees, edges.groupBy("src").count())


def test_edge_encoding_splits_skewed_dst_when_broadcast_is_disabled(spark):
    edges = spark.range(0, 120_000, 1, 8).selectExpr(
        "id % 40000 AS src", "if(id % 3 = 0, id % 40000, 7) AS dst", "rand(1) AS w"
    )
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with session_settings(spark, large_input_conf):
        encoded_edges = stage(Graph(spark.range(40_000), edges).edges("w"))
    assert max_partition_fraction(encoded_edges, input_file_name()) < 0.3


def test_edge_index_cleans_up_after_failure(spark):
    conf_keys = [
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.enabled",
        "spark.sql.autoBroadcastJoinThreshold",
    ]
    original_values = [spark.conf.get(key, None) for key in conf_keys]
    with pytest.raises(ZeroDivisionError), edge_index(
        spark.range(9).selectExpr("id AS src", "id AS dst")
    ) as index:
        assert index.degrees.count() == 9
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in conf_keys] == original_values
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_lost_cache_blocks_are_recomputed(spark):
    with edge_index(spark.range(30).selectExpr("id % 3 AS src", "id AS dst")) as index:
        state = checkpoint(index.degrees)
        spark.catalog.clearCache()
        assert index.expand(state).count() == 30


def test_loop_retains_one_state_and_scratch_scope_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    state = initial_state = stage(spark.range(3))
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch_scope():
        loop = LoopState()
        for staged in (False, True, False):
            state, metrics = loop.advance(
                state.selectExpr("id + 1 AS id"), staged=staged, total="sum(id)"
            )
            assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert metrics == {"rows": 3, "total": 12}
    assert set(checkpoint_dir.iterdir()) <= existing_paths
    assert initial_state.count() == 3


def test_partition_count_scales_with_row_count(spark):
    assert choose_partition_count(spark, 0) == 2
    assert choose_partition_count(spark, 10**12) == 10**12 // MAX_PARTITION_ROWS


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("size", [0, 3, 500])
def test_rows_are_numbered_across_partitions(spark, size):
    with pinned_partitions(spark, 7):
        numbered_df, row_count = number_rows(spark.range(size), [desc("id")], "place")
    assert row_count == size
    assert_rows_equal(numbered_df, [(value, size - 1 - value) for value in range(size)])


def test_group_totals_avoid_partition_skew(spark):
    df = spark.range(3000).selectExpr(
        "id", "nullif(greatest(id - 2000, 0) % 3, 0) AS team"
    )
    with pinned_partitions(spark, 16):
        totals = checkpoint(with_group_total(df, "team", lit(1), "size"))
    assert_rows_equal(
        totals.groupBy("team", "size").count(),
        [(None, 2334, 2334), (1, 333, 333), (2, 333, 333)],
    )
    assert max_partition_fraction(totals, spark_partition_id()) < 0.3


def test_salted_join_distributes_hot_key(spark):
    df = spark.range(3000).selectExpr("id", "nullif(greatest(id - 2000, 0), 5) AS team")
    lookup_df = spark.range(900).selectExpr("id AS team", "string(id) AS name")
    with pinned_partitions(spark, 16):
        joined = checkpoint(salted_join(df, lookup_df, ["team"], "id"))
    assert_rows_equal(joined, df.join(lookup_df, "team", "left"))
    assert max_partition_fraction(joined, spark_partition_id()) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_by_frequency_distributes_hot_key_and_tolerates_inaccurate_counts(
    spark, how
):
    df = spark.range(3000).selectExpr("id", "nullif(greatest(id - 2000, 0), 5) AS team")
    key_counts = spark.range(900).selectExpr(
        "id AS team", "if(id < 4, array(2001, NULL, 0, 500)[id], 1) AS size"
    )
    with pinned_partitions(spark, 16):
        joined = checkpoint(
            salted_join_by_frequency(df, key_counts, "team", "size", "id", how)
        )
    assert_rows_equal(joined, df.join(key_counts, "team", how))
    assert max_partition_fraction(joined, spark_partition_id()) < 0.3


def test_tiled_join_distributes_large_group_across_tasks(spark):
    with pinned_partitions(spark, 8):
        members = stage(spark.range(1500).selectExpr("id", "0 AS team"))
        pairs = join_in_tiles(members, members.toDF("other", "team"), "team")
        assert max_partition_fraction(pairs, spark_partition_id()) < 0.3
        assert pairs.selectExpr("count(*)", "sum(id * other)").first() == (
            1500**2,
            sum(range(1500)) ** 2,
        )


def test_top_per_group_applies_partial_limit_before_shuffle(spark, plan_of):
    top_df = top_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS team"), ["team"], [desc("id")], 1
    )
    assert "Partial" in plan_of(top_df)
    assert_rows_equal(top_df, [(98, 0, 1), (99, 1, 1)])


def test_long_ranges_are_fully_expanded(spark):
    ranges = frame(
        spark,
        [("long", 5, 25_004), ("short", 3, 3)],
        "name string, first bigint, last bigint",
    )
    summary = (
        expand_ranges(ranges, "first", "last", "n")
        .groupBy("name")
        .agg(count("n"), F.sum("n"))
    )
    assert_rows_equal(
        summary, [("long", 25_000, sum(range(5, 25_005))), ("short", 1, 3)]
    )


def test_scans_prune_unused_columns(spark, tables, plan_of):
    plan = plan_of(message_deliver(spark, tables.folder))
    assert "ReadSchema: struct<id:string,score:bigint>" in plan
    assert "ReadSchema: struct<dst:string,msg:bigint>" in plan
