"""Tests for XML link parsing, integer parsing in graph text and line ordering. The malformed input is synthetic."""

import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tidegraph.functions.fields import parse_integer
from tidegraph.functions.links import parse_links
from tidegraph.plans.layout import session_settings
from tidegraph.sources.results import format_ranks, read_ranks, write_results
from tidegraph.sources.text import (
    copy_to_text,
    choose_line_separator,
    read_lines,
    write_lines,
)

WELL_FORMED_BODIES = {
    None: [],
    "<link><target>A</target></link>": ["A"],
    "<a><link><target>New <b>York</b> City</target></link></a>": ["New York City"],
    "<a><link><target/></link></a>": [""],
    "<a><link><target> b </target><target>C</target></link></a>": [" b ", "C"],
    "<a><link><x><target>no</target></x></link><LINK><target>no</target></LINK></a>": [],
    '<a xmlns:w="u"><w:link><w:target>B</w:target></w:link></a>': ["B"],
    "<link><link><target>inner</target></link><target>outer</target></link>": [
        "outer",
        "inner",
    ],
    "<link><target>a<!-- b --><?c d?>&amp;&#65;<![CDATA[<e>]]></target>tail</link>": [
        "a&A<e>"
    ],
    '<?xml version="1.0" encoding="Shift_JIS"?><link><target>é</target></link>': ["é"],
    "<link><target>"
    + "<b>" * 5000
    + "deep"
    + "</b>" * 5000
    + "</target></link>": ["deep"],
}
MALFORMED_BODIES = [
    "",
    "text",
    "<a>&nbsp;</a>",
    "<a>&</a>",
    "<a/><a/>",
    "<w:a/>",
    "<a>\0</a>",
    "<a><link><target>A</target></link>",
]


def parsed(spark, bodies):
    df = frame(spark, [(body,) for body in bodies], "body string").withColumn(
        "found", parse_links(col("body"))
    )
    return df.selectExpr("body", "found.targets", "found.error IS NOT NULL")


def test_parse_links_extracts_targets_and_flags_malformed_xml(spark):
    expected = [(body, targets, False) for body, targets in WELL_FORMED_BODIES.items()]
    expected += [(body, [], True) for body in MALFORMED_BODIES]
    assert_rows_equal(parsed(spark, [*WELL_FORMED_BODIES, *MALFORMED_BODIES]), expected)


def test_external_entities_are_never_fetched(spark, tmp_path):
    (tmp_path / "entity.txt").write_text("fetched")
    body = f'<!DOCTYPE link [<!ENTITY e SYSTEM "file://{tmp_path}/entity.txt">]><link><target>&e;T</target></link>'
    undeclared_entity_body = "<!DOCTYPE link><link>&e;</link>"
    assert_rows_equal(
        parsed(spark, [body, undeclared_entity_body]),
        [(body, ["T"], False), (undeclared_entity_body, [], True)],
    )


def test_unwritable_ids_are_counted_as_quarantined_and_excluded_from_output(
    spark, tmp_path
):
    ids = ["7\nb", "\N{ZERO WIDTH NO-BREAK SPACE}c", "a\tb\r"]
    ranks = frame(spark, [(vertex, 0.5) for vertex in ids], "id string, rank double")
    path = str(tmp_path / "ranks")
    assert (
        write_results(format_ranks(ranks), path, quarantine=f"{path}.aside").quarantined
        == 2
    )
    assert_rows_equal(read_ranks(spark, path), {ids[2]: 0.5})


def test_parse_integer_accepts_only_plain_64_bit_integers(spark):
    expected = {
        "7": 7,
        " +007 ": 7,
        "-0": 0,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    expected |= dict.fromkeys(
        [
            "",
            " ",
            "1.0",
            "1.",
            "1e3",
            "1L",
            "- 1",
            "1\n",
            "1\r",
            "\x0b1",
            "١",
            str(2**63),
        ]
    )
    df = frame(spark, [(text,) for text in expected], "text string")
    assert_rows_equal(df.select("text", parse_integer(col("text"))), expected)


@pytest.mark.parametrize(
    ("first", "second"),
    [("aa.txt", "b.txt"), ("part-99999-x.txt", "part-100000-x.txt")],
)
def test_line_numbers_preserve_order_across_files_and_splits(
    spark, tmp_path, first, second
):
    lines = [f"line {i}" for i in range(60)]
    (tmp_path / first).write_text("\n".join(lines[:10]))
    (tmp_path / second).write_text("\r\n".join(lines[10:]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        assert [
            row.line
            for row in read_lines(spark, str(tmp_path)).orderBy("line_no").collect()
        ] == lines


@pytest.mark.parametrize("odd_line", ["ends in\r", "holds\na line feed"])
def test_lines_round_trip_through_text_files(spark, tmp_path, odd_line):
    lines = frame(spark, [("",), (odd_line,), ('"quoted"',)], "line string")
    path = str(tmp_path / "text")
    separator = choose_line_separator(lines)
    write_lines(lines, path, separator)
    assert_rows_equal(read_lines(spark, path, separator).select("line"), lines)

    numbered_df = lines.selectExpr("-length(line) AS line_no", "line")
    text_copy = copy_to_text(numbered_df, str(tmp_path), numbered=True)
    assert_rows_equal(
        read_lines(spark, text_copy.path, text_copy.line_sep, numbered=True),
        numbered_df,
    )
