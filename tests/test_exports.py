"""Tests that exports never silently drop a vertex.

Each vertex is written, is quarantined on request, or raises an error. All ids are synthetic.
"""

import pytest
from pyspark.sql.functions import lit

from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame, write_tables
from tidegraph.errors import UnwritableIdsError
from tidegraph.jobs.common import JobSettings
from tidegraph.jobs.find_distances import find_distances
from tidegraph.queries.ranking import rank_export
from tidegraph.sources import results
from tidegraph.sources.results import format_distances, read_distances, write_results
from tidegraph.sources.versioned import VersionedTable

WRITABLE_IDS = [
    "plain",
    "",
    " padded ",
    "tab\tinside",
    "return\r",
    "#hash",
    "mark\N{ZERO WIDTH NO-BREAK SPACE}",
    "inf",
]
UNWRITABLE_IDS = ["line\nfeed", "\N{ZERO WIDTH NO-BREAK SPACE}mark"]


def ranks_of(ids, edges):
    return brute_force.pagerank_after_ten_updates(
        brute_force.out_links(ids, edges), len(ids)
    )


def expected_distances(ids, edges):
    return brute_force.distances(set(ids), edges, [(ids[0], 0)])


def write_star_graph(directory, ids):
    edges = [(ids[0], dst, len(dst)) for dst in ids[2:]]
    vertices = [(vertex, None, None, True, None, None) for vertex in ids]
    write_tables(
        directory,
        graph_vertices=vertices,
        graph_edges=[(*e, None) for e in edges],
        start_vertices=[(ids[0], 0)],
    )
    return edges


def formatted(spark, *ids):
    return format_distances(
        frame(spark, zip(ids), "id string").withColumn("dist", lit(1))
    )


@pytest.mark.parametrize(("export", "values_of"), [(rank_export, ranks_of)])
class TestExportQueries:
    def test_exports_all_writable_edge_case_ids(
        self, spark, tmp_path, export, values_of
    ):
        expected = values_of(WRITABLE_IDS, write_star_graph(tmp_path, WRITABLE_IDS))
        assert_rows_equal(
            export(spark, str(tmp_path), strict=True),
            [(*row, False) for row in expected.items()],
        )

    def test_unwritable_ids_are_quarantined_or_rejected(
        self, spark, tmp_path, export, values_of
    ):
        expected = values_of(
            WRITABLE_IDS + UNWRITABLE_IDS,
            write_star_graph(tmp_path, WRITABLE_IDS + UNWRITABLE_IDS),
        )
        assert_rows_equal(
            export(spark, str(tmp_path)),
            [(*row, row[0] in UNWRITABLE_IDS) for row in expected.items()],
        )
        with pytest.raises(
            UnwritableIdsError,
            match=r"2 ids cannot be written .* such as 'line\\nfeed'",
        ):
            export(spark, str(tmp_path), strict=True)


def test_rejected_export_writes_nothing_and_existing_directory_is_not_overwritten(
    spark, tmp_path
):
    with pytest.raises(UnwritableIdsError):
        write_results(formatted(spark, "a", None), str(tmp_path / "out"))
    assert not list(tmp_path.iterdir())
    with pytest.raises(FileExistsError):
        write_results(formatted(spark, "a"), str(tmp_path))


def test_output_is_published_only_after_quarantine_is_written(
    spark, tmp_path, monkeypatch
):
    df = formatted(spark, "a", *UNWRITABLE_IDS)
    output_path = str(tmp_path / "out")
    quarantine_path = str(tmp_path / "aside")

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(results, "publish", raise_interrupted)
        write_results(df, output_path, quarantine_path)
    assert not (tmp_path / "out").exists()

    assert write_results(df, output_path, quarantine_path)[:2] == (1, 2)
    assert_rows_equal(read_distances(spark, output_path), {"a": 1})
    assert_rows_equal(
        VersionedTable(spark, quarantine_path).read().select("id"), zip(UNWRITABLE_IDS)
    )
    write_results(formatted(spark, "a"), f"{output_path}-later", quarantine_path)
    assert VersionedTable(spark, quarantine_path).read().isEmpty()


def test_job_fails_on_unwritable_ids_in_strict_mode_and_quarantines_them_otherwise(
    spark, tmp_path
):
    (tmp_path / "input.txt").write_text("a\t0;a\tb\nc\t4;b\nc")
    paths = str(tmp_path / "input.txt"), str(tmp_path / "out")
    with pytest.raises(UnwritableIdsError):
        find_distances(spark, JobSettings(*paths, line_sep=";", strict=True))
    assert not (tmp_path / "out").exists()
    find_distances(spark, JobSettings(*paths, line_sep=";"))
    assert_rows_equal(read_distances(spark, paths[1]), {"a": 0})
    assert_rows_equal(
        VersionedTable(spark, f"{paths[1]}.work/unwritable")
        .read()
        .select("id", "dist"),
        {"b\nc": 4},
    )
