"""Tests that vertex state is not shuffled between supersteps, in Python programs and in searches."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import size

from tests.support.compare import assert_rows_equal
from tests.support.graphs import graph_frames
from tests.support.plans import shuffled_columns, capture_written_plans
from tidegraph.algorithms.programs import (
    MUTUAL_LINKS_PROGRAM,
    MUTUAL_LINKS_MESSAGE_SCHEMA,
)
from tidegraph.operators.combiners import SUM
from tidegraph.operators.graph import adjacency, init_vertices
from tidegraph.operators.messaging import no_messages
from tidegraph.operators.pages import Pages
from tidegraph.operators.python_program import python_program
from tidegraph.operators.vertex_program import RunOptions, run_vertex_program
from tidegraph.plans.lineage import get_checkpoint_dir

# Every spoke links to the hub, and the hub links back to every tenth spoke.
SPOKE_IDS = [f"fan {i}" for i in range(200)]
EDGES = [
    *((spoke, "hub") for spoke in SPOKE_IDS),
    *(("hub", spoke) for spoke in SPOKE_IDS[::10] * 2),
]
EXPECTED_MUTUAL_LINKS = [
    ("hub", 20, 20),
    *(
        (spoke, 1, 20) if spoke in SPOKE_IDS[::10] else (spoke, 0, 0)
        for spoke in SPOKE_IDS
    ),
]


def run_mutual_links(spark, options):
    vertices = init_vertices(
        adjacency(*graph_frames(spark, ["hub", *SPOKE_IDS], EDGES)), received=0
    )
    return run_vertex_program(
        vertices,
        no_messages(vertices, MUTUAL_LINKS_MESSAGE_SCHEMA),
        MUTUAL_LINKS_PROGRAM,
        Pages(16),
        options,
    )


@pytest.mark.parametrize("saving", [False, True])
def test_python_supersteps_shuffle_only_messages(spark, monkeypatch, tmp_path, saving):
    shuffles = capture_written_plans(monkeypatch, shuffled_columns)
    options = RunOptions(
        partitions=3,
        steps_per_job=4,
        progress_dir=str(tmp_path) if saving else None,
        save_every=1,
    )
    run = run_mutual_links(spark, options)
    expected_columns = ["id", "inbox", "inbox_size"] if saving else ["id", "msg"]
    assert shuffles[1:] == [[expected_columns]] * 2
    assert_rows_equal(
        run.vertices.select("id", size("out_edges"), "received"), EXPECTED_MUTUAL_LINKS
    )


def test_python_run_leaves_one_file_per_partition_and_no_catalog_table(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_paths = set(checkpoint_dir.iterdir())
    run_mutual_links(spark, RunOptions(partitions=3))
    (state_dir,) = set(checkpoint_dir.iterdir()) - existing_paths
    assert len(list(state_dir.glob("part-*"))) == 3
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_updated_edge_lists_survive_restart_with_different_partition_count(
    spark, tmp_path
):
    run_mutual_links(
        spark, RunOptions(last_superstep=1, partitions=2, progress_dir=str(tmp_path))
    )
    run = run_mutual_links(spark, RunOptions(partitions=5, progress_dir=str(tmp_path)))
    assert_rows_equal(
        run.vertices.select("id", size("out_edges"), "received"), EXPECTED_MUTUAL_LINKS
    )
    assert_rows_equal(
        run.stats_frame().select("superstep", "messages_sent"), {0: 240, 1: 40, 2: 0}
    )


def test_failed_python_task_leaves_no_partial_output(spark):
    def accumulate_with_failure(vertex, inbox, superstep):
        if (
            vertex["id"] == 4999
            and superstep == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("made-up loss of an executor")
        return vertex | {"total": vertex["total"] + inbox}, [(vertex["id"] ^ 1, 1)]

    vertices = init_vertices(spark.range(5000), total=0)
    options = RunOptions("fixed", last_superstep=2, partitions=2)
    run = run_vertex_program(
        vertices,
        no_messages(vertices, "bigint"),
        python_program(accumulate_with_failure, "bigint"),
        SUM,
        options,
    )
    assert_rows_equal(run.vertices.groupBy("total").count(), {2: 5000})
    assert [step.messages_sent for step in run.stats] == [5000] * 3
