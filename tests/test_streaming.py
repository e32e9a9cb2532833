"""Tests that streaming jobs recover from a mid-batch failure without losing or double-counting records."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tidegraph.errors import NegativeCycleError
from tidegraph.operators.graph import Graph
from tidegraph.sources import versioned
from tidegraph.sources.tables import SCHEMAS
from tidegraph.sources.versioned import VersionedTable
from tidegraph.streaming.articles import ArticleBacklinks, ArticleRanks
from tidegraph.streaming.counters import DailyInlinks, EdgeDegrees, MessageInboxes
from tidegraph.streaming.feeds import replay_as_stream, read_file_stream
from tidegraph.streaming.paths import IncrementalComponents, IncrementalDistances

EARLY = datetime(2024, 7, 1, 23)
LATE = datetime(2024, 7, 20)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def run_with_a_stop(spark, tmp_path, monkeypatch):
    """Run a job on two batches, inject a failure after the second batch's first write, then restart it."""
    original_upsert = VersionedTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError("made-up stop")

    def run(job, schema, first_batch, second_batch):
        input_dir = str(tmp_path / "arrivals")
        frame(spark, first_batch, schema).coalesce(1).write.parquet(input_dir)
        job.catch_up(read_file_stream(spark, input_dir, schema))
        frame(spark, second_batch, schema).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up stop"
        ):
            patch.setattr(VersionedTable, "upsert", upsert_then_fail)
            job.catch_up(read_file_stream(spark, input_dir, schema))
        return job.catch_up(read_file_stream(spark, input_dir, schema))

    return run


def article(title, *targets):
    return f"1\t{title}\t-\t<link>{''.join(f'<target>{target}</target>' for target in targets)}</link>"


def test_message_inboxes(spark, folder, run_with_a_stop):
    first_batch = [(1, "a", None, 5, LATE), (2, "ghost", None, 1, LATE)]
    second_batch = [
        first_batch[0],
        (3, "a", None, -2, EARLY),
        (4, "b", None, None, EARLY),
    ]
    job = MessageInboxes(
        spark, folder, frame(spark, [("a",), ("b",), ("c",)], "id string")
    )
    result = run_with_a_stop(job, SCHEMAS["vertex_messages"], first_batch, second_batch)
    assert_rows_equal(result, [("a", 2, 3, -2, LATE), ("b", 1, 0, None, EARLY)])


def test_daily_inlinks(spark, folder, run_with_a_stop):
    first_batch = [("x", "a", 1, EARLY), ("x", "a", 1, LATE)]
    second_batch = [("x", "a", None, EARLY), ("x", "a", 1, None)]
    result = run_with_a_stop(
        DailyInlinks(spark, folder, min_edges=2),
        SCHEMAS["graph_edges"],
        first_batch,
        second_batch,
    )
    assert_rows_equal(result, [("a", date(2024, 7, 1), 2, 1)])


def test_edge_degrees(spark, folder, run_with_a_stop):
    edges = frame(
        spark, [("a", "b", 1, None), ("b", "a", 1, None)] * 2, SCHEMAS["graph_edges"]
    )
    job = EdgeDegrees(spark, folder, frame(spark, [("a",), ("b",)], "id string"), edges)
    first_batch = [(1, LATE, "drop", "a", "b", None)]
    second_batch = [
        (2, EARLY, "put", "a", "b", 1),
        (3, EARLY, "put", "b", "a", 1),
        (4, EARLY, "put", "b", "ghost", 1),
    ]
    assert_rows_equal(
        run_with_a_stop(job, SCHEMAS["edge_changes"], first_batch, second_batch),
        [("a", 0, 1), ("b", 2, 0)],
    )


def test_article_backlinks(spark, folder, run_with_a_stop):
    first_batch = [(1, EARLY, article("A", "X", "Y")), (2, LATE, article("B", "X"))]
    second_batch = [(3, LATE, article("A", "X", "X")), (4, EARLY, article("B", "Z"))]
    result = run_with_a_stop(
        ArticleBacklinks(spark, folder),
        SCHEMAS["article_updates"],
        first_batch,
        second_batch,
    )
    assert_rows_equal(result, [("X", 3, 2)])


def test_article_ranks(spark, folder, run_with_a_stop):
    job = ArticleRanks(
        spark,
        folder,
        frame(spark, [(0, article("A", "B"))], SCHEMAS["article_lines"]),
        1.7,
    )
    first_batch = [(1, LATE, article("B"))]
    second_batch = [(2, EARLY, article("B", "A")), (3, EARLY, article("C", "B"))]
    assert_rows_equal(
        run_with_a_stop(job, SCHEMAS["article_updates"], first_batch, second_batch),
        {"B": (0.15 + 0.85 * 2) / 3},
    )


def test_incremental_components(spark, folder, run_with_a_stop):
    result = run_with_a_stop(
        IncrementalComponents(spark, folder),
        "src string, dst string",
        ["bc", "de", "zz"],
        ["ec", "ca"],
    )
    assert_rows_equal(result, {**dict.fromkeys("abcde", "a"), "z": "z"})


def test_component_is_relabelled_repeatedly_in_bucketed_tables(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(versioned, "BUCKET_ROWS", 2)
    monkeypatch.setattr(versioned, "MAX_DELTAS", 1)
    job = IncrementalComponents(spark, folder)
    job.prepare()
    for version, edges in enumerate([["cd", "xy"], ["bd"], ["ca"]], 1):
        job.apply(frame(spark, edges, "src string, dst string"), version)
    expected = dict.fromkeys("abcd", "a") | dict.fromkeys("xy", "x")
    assert_rows_equal(job.result(), expected)
    assert_rows_equal(job.members.read().drop("gone"), expected)


def test_incremental_distances(spark, folder, run_with_a_stop):
    first_batch = ["a\t0", "a\tb\t9", "a\tlate\t1", "b\tc\t1", "c"]
    second_batch = ["late", "a\tb\t2", "b\tc\t7", "new"]
    result = run_with_a_stop(
        IncrementalDistances(spark, folder),
        "line string",
        zip(first_batch),
        zip(second_batch),
    )
    assert_rows_equal(result, {"a": 0, "b": 2, "c": 3, "late": 1, "new": None})


@pytest.fixture
def opened_rows(monkeypatch):
    """Shrink the bucket size and record the number of stored rows scanned by each table read."""
    row_counts = []
    original_with_changes = VersionedTable._with_changes

    def record_row_count(table, stored, deltas):
        row_counts.append(stored.count())
        return original_with_changes(table, stored, deltas)

    monkeypatch.setattr(versioned, "BUCKET_ROWS", 20)
    monkeypatch.setattr(VersionedTable, "_with_changes", record_row_count)
    return row_counts


def test_small_distance_batch_reads_few_buckets_without_building_a_graph(
    spark, folder, opened_rows, monkeypatch
):
    monkeypatch.delattr(Graph, "__init__")
    job = IncrementalDistances(spark, folder)
    ids = spark.range(600)
    job.distances.replace(
        ids.selectExpr("string(id) AS id", "50 + id % 3 AS dist", "true AS declared")
    )
    edges = ids.filter("id % 3 < 2").selectExpr(
        "string(id) AS src", "string(id + 1) AS dst", "1L AS weight"
    )
    job.cheapest_edges.replace(edges)
    job.apply(
        job.transform(
            frame(
                spark, [("new\t1",), ("new\t30\t2",), ("32\tghost\t1",)], "line string"
            )
        ),
        1,
    )
    assert max(opened_rows) < 200
    expected = {str(i): 50 + i % 3 for i in range(600)}
    assert_rows_equal(job.result(), expected | {"new": 1, "30": 3, "31": 4, "32": 5})


def test_negative_cycle_completed_in_later_batch_raises(spark, folder):
    job = IncrementalDistances(spark, folder)
    job.prepare()
    job.apply(job.transform(frame(spark, [("a\t0",), ("a\tb\t1",)], "line string")), 1)
    with pytest.raises(NegativeCycleError):
        job.apply(job.transform(frame(spark, [("b\ta\t-2",)], "line string")), 2)


def test_small_message_and_change_batches_avoid_full_vertex_scan(
    spark, folder, opened_rows
):
    vertices = spark.range(400).selectExpr("string(id) AS id")
    empty_edges = frame(spark, [], SCHEMAS["graph_edges"])
    cases = [
        (
            MessageInboxes(spark, folder, vertices),
            "vertex_messages",
            [(1, "7", None, 5, LATE), (2, "x", "7", 1, LATE)],
        ),
        (
            EdgeDegrees(spark, folder, vertices, empty_edges),
            "edge_changes",
            [(1, LATE, "put", "7", "x", 1)],
        ),
    ]
    for job, table_name, rows in cases:
        job.prepare()
        opened_rows.clear()
        replace(job, vertices=None).apply(
            job.transform(frame(spark, rows, SCHEMAS[table_name])), 1
        )
        assert max(opened_rows) < 100
        assert [
            row[:2] for row in job.result().filter("id IN ('7', 'x')").collect()
        ] == [("7", 1)]


def test_replay_splits_all_rows_across_micro_batches(spark, tmp_path):
    batch_sizes = []
    stream = replay_as_stream(
        spark.range(0, 30, 1, 1), str(tmp_path / "arrivals"), batches=3
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: batch_sizes.append(batch.count())
    ).trigger(availableNow=True)
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert batch_sizes == [10, 10, 10]
