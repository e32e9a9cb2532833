"""Helpers for inspecting a loop's physical plans, join key skew and shuffle sizes."""

from types import SimpleNamespace

from tidegraph.plans.layout import session_settings
from tidegraph.plans.lineage import LoopState


def capture_written_plans(monkeypatch, describe=lambda plan: plan.toString()) -> list:
    """Return a list that records `describe(plan)` for the physical plan of each state a loop writes."""
    plans, original_advance = [], LoopState.advance

    def spy_advance(loop, state, **kwargs):
        plans.append(describe(state._jdf.queryExecution().executedPlan()))
        return original_advance(loop, state, **kwargs)

    monkeypatch.setattr(LoopState, "advance", spy_advance)
    return plans


def capture_join_key_sizes(spark, monkeypatch) -> list[int]:
    """Return a list that records the row count of each join's most frequent key, across both sides.

    Joins with a broadcast hint are skipped.
    """
    dataframe_cls = type(spark.range(0))
    max_key_counts = []
    original_join = dataframe_cls.join

    def spy_join(left, right, on, how=None):
        if (
            "strategy=broadcast"
            not in right._jdf.queryExecution().analyzed().simpleString(1)
        ):
            join_keys = left.select(on).union(right.select(on)).dropna()
            max_key_counts.append(
                join_keys.groupBy(on).count().agg({"count": "max"}).first()[0] or 0
            )
        return original_join(left, right, on, how)

    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    return max_key_counts


def shuffled_columns(plan) -> list[list[str]]:
    """Return the column names of each exchange in a non-adaptive physical plan."""
    children = plan.children()
    node_columns = (
        [list(plan.schema().fieldNames())]
        if plan.nodeName().endswith("Exchange")
        else []
    )
    return node_columns + [
        columns
        for i in range(children.size())
        for columns in shuffled_columns(children.apply(i))
    ]


def measure_shuffle_writes(spark, action) -> tuple:
    """Run `action` with auto-broadcast disabled and return its result and shuffle write metrics (`records`, `bytes`)."""
    registry = (
        spark._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .metricRegistry()
    )
    counters = {
        unit: registry.counter(f"shuffle{unit.title()}Written")
        for unit in ("records", "bytes")
    }
    baseline = {unit: counter.getCount() for unit, counter in counters.items()}
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = action()
    return result, SimpleNamespace(
        **{
            unit: counter.getCount() - baseline[unit]
            for unit, counter in counters.items()
        }
    )
