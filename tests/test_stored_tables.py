"""Tests for versioned tables and for merges that tolerate late or duplicate changes."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tidegraph.jobs.stores import EdgeStore, LinkStore
from tidegraph.sources import versioned
from tidegraph.sources.tables import SCHEMAS
from tidegraph.sources.versioned import VersionedTable

EARLY = datetime(2024, 7, 1)
LATE = datetime(2024, 7, 2)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), keys=("key",))


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, values, "key string, value int")


@pytest.mark.parametrize("bucket_rows", [1, 1000])
def test_upserts_replace_all_rows_per_key_and_are_compacted(
    table, rows, monkeypatch, bucket_rows
):
    monkeypatch.setattr(versioned, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(versioned, "MAX_DELTAS", 2)
    steps = [
        ([("a", 1), ("a", 2), ("b", 3)], [("a", 1), ("a", 2), ("b", 3)]),
        ([("a", 4), ("c", 5), ("c", 5)], [("a", 4), ("b", 3), ("c", 5), ("c", 5)]),
        ([("a", 0), ("b", None)], [("b", None), ("c", 5), ("c", 5)]),
        ([("a", 6), ("c", 0)], [("a", 6), ("b", None)]),
        ([("d", 7)], [("a", 6), ("b", None), ("d", 7)]),
    ]
    for updates, _ in steps:
        table.upsert(rows(*updates), delete_where="value = 0")
    for version, (_, expected) in enumerate(steps):
        assert_rows_equal(table.as_of(version).read(), expected)
    assert len(table.superseded_folders()) == 3


def test_failed_write_leaves_table_unchanged(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(("a", 1)))
    failing_df = rows(("a", 2), ("b", 3)).withColumn(
        "value", expr("if(key = 'b', raise_error('stopped'), value)")
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing_df.repartition(2))
    assert_rows_equal(table.read(), [("a", 1)])


def test_lookup_pushes_down_key_range_filter(table, rows, capsys):
    table.replace(rows(("a", 1), ("b", 2), ("c", 3)))
    result = table.lookup(rows(("b", None)))
    result.explain("formatted")
    assert (
        "GreaterThanOrEqual(key,b), LessThanOrEqual(key,b)" in capsys.readouterr().out
    )
    assert_rows_equal(result, [("b", 2)])


def test_lookup_prunes_buckets_without_matching_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "BUCKET_ROWS", 20)
    table = VersionedTable(spark, str(tmp_path), keys=("key", "part"))
    table.replace(
        spark.range(200).selectExpr("id DIV 2 AS key", "id % 2 AS part", "id AS value")
    )
    table.upsert(
        frame(
            spark, [(99, 1, -1), (50, 1, -1)], "key bigint, part bigint, value bigint"
        )
    )
    assert_rows_equal(
        table.read(),
        [(n // 2, n % 2, -1 if n in (101, 199) else n) for n in range(200)],
    )

    files = list(tmp_path.glob("*-whole-*/*/*.parquet"))
    unmatched_files = [
        file
        for file in files
        if not {0, 99} & set(pq.ParquetFile(file).read()["key"].to_pylist())
    ]
    pruned_buckets = {file.parent for file in files} - {
        file.parent for file in files if file not in unmatched_files
    }
    assert len(pruned_buckets) >= 8
    result = table.lookup(frame(spark, [(0,), (99,)], "key int"))
    empty_result = table.lookup(frame(spark, [], "key int"))
    for file in files:
        if file.parent in pruned_buckets:
            # Deliberately corrupt the file so that the test fails if a lookup reads it.
            file.write_bytes(b"unreadable")
    assert_rows_equal(result, [(0, 0, 0), (0, 1, 1), (99, 0, 198), (99, 1, -1)])
    assert_rows_equal(empty_result, [])


def test_upsert_skips_already_committed_version(table, rows):
    table.create("key string, value int")
    for value in (1, 2):
        table.upsert(rows(("a", value)), version=1)
    assert_rows_equal(table.read(), [("a", 1)])


def test_stale_edit_does_not_restore_removed_links(spark, tmp_path):
    line_with_link = "1\tA\t-\t<link><target>B</target></link>"
    store = LinkStore(spark, str(tmp_path))
    store.load(frame(spark, [(0, line_with_link)], SCHEMAS["article_lines"]))
    clearing_edit = (5, LATE, "1\tA\t-\t\\N")
    stale_edit = (9, EARLY, line_with_link)
    removed = [
        store.merge(frame(spark, [edit], SCHEMAS["article_updates"])).removed
        for edit in (clearing_edit, clearing_edit, stale_edit)
    ]
    assert [links.count() for links in removed] == [1, 0, 0]
    assert store.links().isEmpty()
    assert_rows_equal(store.graph()[0], [("A",)])


def test_stale_put_does_not_restore_dropped_edge(spark, tmp_path):
    store = EdgeStore(spark, str(tmp_path))
    store.load(frame(spark, [("a", "b", 1, None)] * 2, SCHEMAS["graph_edges"]))
    changes = [
        (1, LATE, "drop", "a", "b", None),
        (2, LATE, "put", "b", "a", 7),
        (3, LATE, None, "b", "a", 8),
    ]
    for batch in (changes, [*changes[1:], (4, EARLY, "put", "a", "b", 9)]):
        store.merge(frame(spark, batch, SCHEMAS["edge_changes"]))
        assert_rows_equal(store.edges(), [("b", "a", 7, LATE)])
        assert_rows_equal(store.rejected.read(), changes[2:])
