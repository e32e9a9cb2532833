"""Test the prefix trie and its centroid rollup against a dictionary of all prefixes. All chat turns are synthetic."""

import math
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from tests.llm import support
from tests.llm.plain import sha256, trie_nodes
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tidegraph.llm import centroid_rollup
from tidegraph.llm.centroid_rollup import centroid_decomposition_totals
from tidegraph.llm.conversation_trie import build_prefix_trie
from tidegraph.llm.digests import member_digests
from tidegraph.llm.queries import build_trie_report
from tidegraph.llm.tables import SCHEMAS


def make_turns_df(spark, conversations, step=1):
    rows = [
        (conv_id, step * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns, -2)
    ]
    return frame(spark, Random(0).sample(rows, len(rows)), SCHEMAS["conversations"])


def with_alternating_roles(texts):
    return [(("user", "assistant")[i % 2], text) for i, text in enumerate(texts)]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.one_of(st.just(1), st.integers(1, 60)), max_size=60))
def test_centroid_decomposition_computes_subtree_totals_in_logarithmic_rounds(
    parent_offsets,
):
    parents = np.maximum(
        np.arange(len(parent_offsets)) - np.array(parent_offsets, np.int64), -1
    )
    values = np.column_stack(
        (np.ones(len(parents), np.int64), 1 << np.arange(len(parents)))
    )
    expected = values.copy()
    for node in reversed(np.flatnonzero(parents >= 0)):
        expected[parents[node]] += expected[node]
    totals, rounds = centroid_decomposition_totals(parents, values)
    assert totals.tolist() == expected.tolist()
    assert rounds <= len(parents).bit_length()


def test_wide_trie_with_duplicates_prefixes_and_shared_first_turn(spark):
    rng = Random(13)
    texts = [
        ["hello"] * (n % 3 == 0) + rng.choices(["ä", "bb", ""], k=rng.randint(0, 6))
        for n in range(300)
    ]
    conversations = {
        7 * i - 900: with_alternating_roles(turn_texts)
        for i, turn_texts in enumerate(texts)
    }
    conv_ids_df = frame(spark, zip(conversations), "conv_id bigint")
    assert_rows_equal(
        build_trie_report(make_turns_df(spark, conversations), conv_ids_df),
        trie_nodes(conversations),
    )


def test_deep_trie_component_size_halves_each_round(spark, monkeypatch):
    max_sizes = []
    original_split = centroid_rollup.split_components

    def split_spy(members, steps, values):
        paths, state = original_split(members, steps, values)
        components = (
            state.groupBy("top")
            .agg(count("*").alias("nodes"), F.max("size").alias("size"))
            .collect()
        )
        assert all(component.nodes == component.size for component in components)
        max_sizes.append(max(component.nodes for component in components))
        return paths, state

    monkeypatch.setattr(centroid_rollup, "split_components", split_spy)
    shared_turns = [f"turn {i}" for i in range(400)]
    conversations = {
        depth: with_alternating_roles([*shared_turns[:depth], "aside", "end"])
        for depth in range(400, 0, -23)
    }
    # Widely spaced turn numbers spread each conversation across many sections.
    trie = build_prefix_trie(
        make_turns_df(spark, conversations, step=9000), task_nodes=30
    )
    expected = trie_nodes(conversations)
    assert_rows_equal(trie.nodes, [row[:-1] for row in expected])
    assert 2 < len(max_sizes) <= math.log2(len(expected) / 30) + 1
    assert all(
        size <= len(expected) >> rounds for rounds, size in enumerate(max_sizes, 1)
    )


def test_handles_nulls_ties_duplicate_rows_long_texts_and_extra_columns(spark):
    long_text = "x" * 3_000_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
    ]
    rows += [(None, 0, "user", "belongs to no conversation")]
    rows += [
        (3, 0, "a", "b"),
        (3, 0, "a", "b"),
        (4, 0, "ab", ""),
        (5, 0, "", "ab"),
        (6, 0, "a", "b"),
    ]
    turns_df = support.with_clashing_columns(
        frame(spark, rows, SCHEMAS["conversations"])
    )
    turns_df = turns_df.selectExpr(
        "*",
        *(
            f"0 AS {name}"
            for name in "path depth node parent tokens length section".split()
        ),
    )
    shared_turns = [("", ""), ("user", long_text)]
    conversations = {
        1: shared_turns,
        2: shared_turns,
        3: [("a", "b")] * 2,
        4: [("ab", "")],
        5: [("", "ab")],
        6: [("a", "b")],
    }
    assert_rows_equal(build_trie_report(turns_df), trie_nodes(conversations))


def test_deterministic_tie_breaking_and_custom_token_counter(spark):
    rows = [
        (1, 0, "user", "éé"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "éé"),
    ]
    trie = build_prefix_trie(
        frame(spark, rows, SCHEMAS["conversations"]), tokens=length
    )
    assert_rows_equal(trie.ends, [(1, 1, 2), (2, 1, 2)])
    assert trie.nodes.filter("depth = 0").first().saved_tokens == 3


@pytest.mark.parametrize("listed", [[], [4, 9]])
def test_empty_turns_yield_at_most_root_node(spark, listed):
    report = build_trie_report(
        make_turns_df(spark, {}), frame(spark, zip(listed), "conv_id bigint")
    )
    assert_rows_equal(report, trie_nodes({conv_id: [] for conv_id in listed}))


def test_digest_preserves_numeric_order_across_chunks(spark):
    members_df = spark.range(-9000, 30_000).selectExpr("id", "int(id = 5) AS team")
    serialized_ids = ",".join(
        str(member_id) for member_id in range(-9000, 30_000) if member_id != 5
    )
    assert_rows_equal(
        member_digests(members_df, ["team"], "id"),
        {0: sha256(serialized_ids), 1: sha256("5")},
    )
