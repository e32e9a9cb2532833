"""Tests for combining, delivering and grouping messages, and for DataFrame-level checks."""

import pytest
from pyspark.sql.functions import col, sort_array

from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tidegraph.operators import combiners
from tidegraph.operators.checks import any_row, every_row, exists, forall, run_checks
from tidegraph.operators.combiners import COLLECT, MIN, MOMENTS, SUM, FoldCombiner
from tidegraph.operators.grouping import group_asymmetric, tagged_union
from tidegraph.operators.messaging import deliver, route_outbox


@pytest.fixture
def vertices(spark):
    return frame(spark, [("p",), ("q",), ("r",)], "id string")


@pytest.fixture
def messages(spark):
    return frame(
        spark,
        [("p", 1), ("p", 2), ("ghost", 9), ("p", 2), ("r", None)],
        "dst string, msg bigint",
    )


@pytest.mark.parametrize(
    ("combiner", "inboxes"), [(SUM, (5, 0, None)), (MIN, (1, None, None))]
)
def test_default_applies_only_to_vertices_without_messages(
    vertices, messages, combiner, inboxes
):
    assert_rows_equal(
        deliver(vertices, messages, combiner),
        zip("pqr", inboxes, (3, 0, 1), strict=True),
    )


def test_collect_preserves_duplicates_and_nulls(vertices, messages):
    delivered = deliver(vertices, messages, COLLECT).select("id", sort_array("inbox"))
    assert_rows_equal(delivered, {"p": [1, 2, 2], "q": [], "r": [None]})


@pytest.mark.parametrize("open_folds", [1, 1000])
def test_fold_combiner_supports_nested_accumulator_type(
    vertices, messages, monkeypatch, open_folds
):
    def merge(a, b):
        counts = {
            key: a["tally"].get(key, 0) + b["tally"].get(key, 0)
            for key in {*a["tally"], *b["tally"]}
        }
        return {"seen": a["seen"] + b["seen"], "tally": counts}

    monkeypatch.setattr(combiners, "MAX_OPEN_FOLDS", open_folds)
    combiner = FoldCombiner(
        default=lambda: {"seen": 0, "tally": {}},
        add=lambda acc, msg: merge(acc, {"seen": 1, "tally": {str(msg): 1}}),
        merge=merge,
        dtype="struct<seen: int, tally: map<string, int>>",
    )
    inboxes = {
        row.id: tuple(row.inbox)
        for row in deliver(vertices, messages.repartition(2), combiner).collect()
    }
    assert inboxes == {"p": (3, {"1": 1, "2": 2}), "q": (0, {}), "r": (1, {"None": 1})}


def test_moments_are_exact_for_large_payloads(spark):
    payloads = {
        "close": [10**17, 10**17 + 2],
        "equal": [2**63 - 1] * 3,
        "apart": [2**63 - 1, -(2**63) + 1],
    }
    messages = frame(
        spark,
        [(dst, msg) for dst, values in payloads.items() for msg in values],
        "dst string, msg bigint",
    )
    variances = MOMENTS.combine(messages).select("id", "inbox.variance")
    assert_rows_equal(variances, {"close": 1.0, "equal": 0.0, "apart": 2.0**126})


def test_route_outbox_allows_any_destination_id(spark):
    rows = [("p", [("ghost", 1), ("p", 2)]), ("q", []), ("r", None)]
    vertices = frame(
        spark, rows, "id string, outbox array<struct<dst: string, msg: int>>"
    )
    assert_rows_equal(route_outbox(vertices), [("p", "ghost", 1), ("p", "p", 2)])


def test_group_asymmetric_preserves_keys_from_both_sides(spark, messages):
    records = frame(
        spark,
        [("p", 2, "second"), ("p", 1, None), ("q", 3, "only")],
        "key string, rank int, name string",
    )
    tagged = tagged_union(records, messages, "key", "dst")
    assert tagged.count() == 8
    combiner = FoldCombiner(
        int,
        lambda acc, record: acc + (record["msg"] or 0),
        lambda a, b: a + b,
        "bigint",
    )
    grouped = group_asymmetric(tagged, combiner, order_by=["rank"]).select(
        "id", "left.rank", "left.name", "inbox"
    )
    assert_rows_equal(
        grouped,
        [
            ("p", 1, None, 5),
            ("q", 3, "only", 0),
            ("r", None, None, 0),
            ("ghost", None, None, 9),
        ],
    )


@pytest.mark.parametrize(
    ("values", "some", "every"),
    [
        ([], False, True),
        ([None], False, False),
        ([1, None], True, False),
        ([1, 2], True, True),
    ],
)
def test_checks_treat_null_as_false_and_handle_empty_input(spark, values, some, every):
    df = frame(spark, [(value,) for value in values], "value int")
    is_positive = col("value") > 0
    assert (exists(df, is_positive), forall(df, is_positive)) == (some, every)
    assert_rows_equal(
        run_checks(df, some=any_row(is_positive), every=every_row(is_positive)),
        {"some": some, "every": every},
    )
