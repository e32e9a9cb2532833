"""Combiners reduce all messages for one vertex to a single inbox value.

Messages are `(dst, msg)` DataFrames. Combining returns `(id, inbox, inbox_size)`, where `inbox_size`
is the number of messages combined. Every combiner aggregates in two phases, before and after the shuffle,
so even a hot vertex that receives a third of all messages costs at most one partial result per task.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    struct,
    try_divide,
    try_multiply,
    try_sum,
    var_pop,
    when,
)
from pyspark.sql.types import DataType, LongType, StructType

from tidegraph.functions.literals import typed_literal
from tidegraph.plans.python_rows import map_tuples

# A task flushes its partial aggregates once it holds this many, to bound memory usage.
MAX_OPEN_FOLDS = 100_000


class Combiner(Protocol):
    """The combiner interface required by the message operators."""

    def combine(self, messages: DataFrame) -> DataFrame:
        """Return one `(id, inbox, inbox_size)` row per distinct `dst`."""

    def empty_inbox(self, dtype: DataType) -> Column:
        """Return the default inbox for a vertex that received no messages."""


@dataclass(frozen=True)
class AggregateCombiner:
    """Combines messages with Spark aggregates. `default` is a Python value or a Column of the result type."""

    aggregate: Callable[[Column], Column]
    default: Any = None

    def combine(self, messages: DataFrame) -> DataFrame:
        return messages.groupBy(expr("dst AS id")).agg(*self.results)

    def empty_inbox(self, dtype: DataType) -> Column:
        return typed_literal(self.default, dtype)

    @cached_property
    def results(self) -> list[Column]:
        """The `inbox` and `inbox_size` aggregate expressions over `msg`."""
        return [
            self.aggregate(col("msg")).alias("inbox"),
            expr("count(*) AS inbox_size"),
        ]


@dataclass(frozen=True)
class FoldCombiner:
    """Combines messages with three Python functions, for logic that Spark's aggregates cannot express.

    `default()` creates an empty inbox, `add(inbox, msg)` accumulates one message and `merge(a, b)` merges
    two inboxes; `dtype` is the inbox's Spark type as a DDL string. Message order and grouping are
    nondeterministic, so `merge` must be associative and commutative, with `default()` as its
    identity element.
    """

    default: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    dtype: str

    def combine(self, messages: DataFrame) -> DataFrame:
        schema = (
            StructType()
            .add("id", messages.schema["dst"].dataType)
            .add("inbox", DataType.fromDDL(self.dtype))
            .add("inbox_size", LongType())
        )
        partials = map_tuples(messages.select("dst", "msg"), self._add_messages, schema)
        return map_tuples(
            partials.repartition("id").sortWithinPartitions("id"),
            self._merge_sorted,
            schema,
        )

    def empty_inbox(self, dtype: DataType) -> Column:
        return typed_literal(self.default(), dtype)

    def _add_messages(self, messages: Iterable[tuple]) -> Iterator[tuple]:
        accumulators = {}
        for dst, msg in messages:
            _, inbox, size = accumulators.get(dst) or (dst, self.default(), 0)
            accumulators[dst] = (dst, self.add(inbox, msg), size + 1)
            if len(accumulators) >= MAX_OPEN_FOLDS:
                yield from accumulators.values()
                accumulators = {}
        yield from accumulators.values()

    def _merge_sorted(self, partials: Iterable[tuple]) -> Iterator[tuple]:
        for dst, group in groupby(partials, itemgetter(0)):
            inbox, size = self.default(), 0
            for _, partial_inbox, partial_size in group:
                inbox = self.merge(inbox, partial_inbox)
                size = size + partial_size
            yield dst, inbox, size


def _collect_all_messages(msg: Column) -> Column:
    # `collect_list` drops null payloads, so count them and append them to the result.
    return concat(
        collect_list(msg), array_repeat(lit(None), count_if(msg.isNull()).cast("int"))
    )


def _moments(msg: Column) -> Column:
    # Exact integer arithmetic makes the result independent of message order. Fall back to the
    # floating-point variance when the sum of squares overflows 38 digits.
    decimal_msg = msg.cast("decimal(19,0)")
    count = F.count(msg)
    total = F.sum(decimal_msg.cast("decimal(38,0)"))
    numerator = try_multiply(count, try_sum(decimal_msg * decimal_msg)) - try_multiply(
        total, total
    )
    variance = when(F.min(msg) == F.max(msg), 0.0).otherwise(
        coalesce(try_divide(numerator.cast("double"), F.pow(count, 2)), var_pop(msg))
    )
    mean = try_divide(total.cast("double"), count)
    return struct(count.alias("n"), mean.alias("mean"), variance.alias("variance"))


SUM = AggregateCombiner(F.sum, default=0)
MIN = AggregateCombiner(F.min)
MAX = AggregateCombiner(F.max)

#: Count, mean and population variance of the non-null messages, which must be integers.
MOMENTS = AggregateCombiner(_moments, default=(0, None, None))

#: Collects all messages into an unordered list. This is the only built-in inbox that grows with the
#: vertex's in-degree, and it must fit in one row, so see `pages` for graphs with very large hubs.
COLLECT = AggregateCombiner(_collect_all_messages, default=())
