"""Test source targets against a sequential reference allocation, and that word budgets are met to the nearest word."""

from collections import Counter, defaultdict
from random import Random

import pytest

from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, words_of
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tidegraph.llm import queries
from tidegraph.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix


def expected_source_targets(sizes, scale=1.5, max_epochs=2):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: [5, 2, 1][index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        words_per_weight = (scale * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            del weights[source]
    return targets


def assert_budgets_are_met(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in expected_source_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= 0.5
        epochs = [row.taken / row.size for row in rows if row.size]
        assert all(0 <= doc_epochs <= 2 for doc_epochs in epochs)
        assert max(epochs, default=0) - min(epochs, default=0) <= 1
        assert sum(not doc_epochs.is_integer() for doc_epochs in epochs) <= 1


@pytest.fixture(scope="module")
def rows():
    random = Random(1)
    sources = ["hot"] * 12 + ["B", "a", "a", "é", "～", "🙂", "🙂", None, None]
    rows = [
        (
            doc_id,
            random_text(random, random.randint(1, 60)),
            "en",
            random.choice(sources),
            None,
        )
        for doc_id in range(400)
    ]
    edge_case_rows = [
        (None, text, None, "a", None)
        for text in [*EDGE_CASE_TEXTS, random_text(random, 5_000)]
    ]
    return [*rows, *rows[:5], *edge_case_rows, (400, "", "en", "wordless", 0)]


def test_budgets_are_met_regardless_of_partitioning(spark, rows):
    docs = documents(spark, rows)
    weights = assign_round_robin_weights(docs, [5, 2, 1])
    plan = plan_mix(docs, weights, 1.5, 2).collect()
    assert_rows_equal(
        [(row.doc_id, row.size) for row in plan],
        [(row[0], len(words_of(row[1]))) for row in rows],
    )
    assert_budgets_are_met(plan)
    assert_rows_equal(plan_mix(docs.repartition(5), weights, 1.5, 2), plan)

    mixed_rows = mix_sources(
        support.with_clashing_columns(docs), weights, 1.5, 2
    ).collect()
    actual_counts = Counter()
    planned_counts = Counter()
    for row in mixed_rows:
        actual_counts[row.doc_id] += len(words_of(row.text))
    for row in plan:
        planned_counts[row.doc_id] += row.taken
    assert actual_counts == planned_counts
    assert all(
        rows[row.doc_id][1].startswith(row.text)
        for row in mixed_rows
        if row.doc_id is not None
    )
    assert support.clashing_columns_survive(mixed_rows)


def test_drops_unlisted_sources_and_caps_epochs(spark):
    docs = documents(
        spark,
        [
            (1, "a b c d", None, "listed", None),
            (2, "e f g h i j", None, "unlisted", None),
        ],
    )
    weights = frame(spark, [("listed", 1), ("absent", 9)], "source string, weight int")
    mixed_df = mix_sources(docs, weights, 10, 2.5)
    assert_rows_equal(
        mixed_df.select("doc_id", "text"), [(1, "a b c d"), (1, "a b c d"), (1, "a b")]
    )


def test_report_meets_every_budget(spark, sample):
    plan = queries.source_mix(spark, sample.folder).collect()
    assert len(plan) == len(sample["documents"])
    assert_budgets_are_met(plan)
