"""Tests that the README code examples run as written."""

import re
from pathlib import Path

from pyspark.sql import functions as F

import tidegraph
from tests.support.compare import assert_rows_equal
from tests.support.graphs import graph_frames


def find_readme_example(keyword):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    (example,) = (
        code
        for code in re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
        if keyword in code
    )
    return example


def test_page_reader_example_counts_messages_above_vertex_score(spark):
    vertices = spark.range(2).selectExpr("id", "6 AS score")
    namespace = {
        "tg": tidegraph,
        "F": F,
        "vertices": vertices,
        "messages": spark.range(9).selectExpr("0L dst", "id msg"),
    }
    exec(find_readme_example("PageReader"), namespace)
    assert_rows_equal(namespace["run"].vertices.select("id", "beaten"), {0: 2, 1: 0})


def test_vertex_program_example_propagates_min_id(spark):
    vertices, edges = graph_frames(spark, "abcd", ["ab", "bc", "dc"])
    namespace = {"tg": tidegraph, "vertices": vertices, "edges": edges}
    exec(find_readme_example("edge_index"), namespace)
    assert_rows_equal(
        namespace["labels"].select("id", "label"),
        {"a": "a", "b": "a", "c": "a", "d": "d"},
    )
