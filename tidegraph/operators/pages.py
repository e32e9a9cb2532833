"""Paged message delivery: messages reach the program uncombined, in pages of bounded size.

The inbox of a high-degree vertex may not fit in a single row, so every inbox is stored as one or more
`(id, inbox, inbox_size)` rows of at most `size` messages each. A run uses the same format for snapshots
and for the pending messages it returns.

* `SpreadPages` distributes a vertex's pages across tasks, where the program's `PageReader` processes them.
* `Pages` co-locates all pages with their vertex, for a Python function that iterates over its inbox.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, nvl2
from pyspark.sql.types import DataType

from tidegraph.operators.combiners import COLLECT
from tidegraph.plans.skew import salted_join

# Spread pages are small to balance skewed inboxes. Streamed pages are large because each duplicates its vertex row.
PAGE_MESSAGES = 1_000
STREAMED_MESSAGES = 50_000

# A task builds pages in memory up to this total message capacity, then falls back to sort-based aggregation.
OPEN_MESSAGES = 5_000_000


@dataclass(frozen=True)
class PageReader:
    """Aggregates a vertex program's uncombined messages into the `inbox` passed to `update`.

    Attributes:
        read: maps one page (an array of messages) to a partial result. It receives every message
            exactly once, and an empty array for a vertex with no messages.
        merge: the aggregate function that merges a vertex's partial results.
        sees: vertex columns that `read` may reference. Their pre-update values are joined to the pages.
    """

    read: Callable[[Column], Column]
    merge: Callable[[Column], Column]
    sees: tuple[str, ...] = ()

    def deliver(self, vertices: DataFrame, pages: DataFrame) -> DataFrame:
        """Aggregate the `SpreadPages` of each vertex and join the result to it as `inbox` and `inbox_size`."""
        default_inbox = self.read(COLLECT.empty_inbox(pages.schema["inbox"].dataType))
        if self.sees:
            pages = salted_join(
                pages, vertices.select("id", *self.sees), ["id"], "page"
            )
        inbox_agg = self.merge(self.read(col("inbox"))).alias("inbox")
        inboxes = pages.groupBy("id").agg(
            inbox_agg, expr("sum(inbox_size) AS inbox_size")
        )
        return vertices.join(inboxes, "id", "left").withColumns(
            {
                "inbox": nvl2("inbox_size", "inbox", default_inbox),
                "inbox_size": expr("coalesce(inbox_size, 0)"),
            }
        )


@dataclass(frozen=True)
class Pages:
    """Message pages co-partitioned with their vertex, for a `python_program` with `streamed=True`."""

    size: int = STREAMED_MESSAGES

    def __post_init__(self):
        if self.size < 1:
            raise ValueError(f"A page must hold at least one message, not {self.size}.")

    @property
    def settings(self) -> dict[str, int]:
        """The session settings to apply while building these pages."""
        return {
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": max(
                1, OPEN_MESSAGES // self.size
            )
        }

    def combine(self, messages: DataFrame) -> DataFrame:
        sorted_df = (
            messages.selectExpr("dst AS id", "msg")
            .repartition("id")
            .sortWithinPartitions("id")
        )
        return (
            self._cut(sorted_df)
            .groupBy("id", "page")
            .agg(*COLLECT.results)
            .drop("page")
        )

    def empty_inbox(self, dtype: DataType) -> Column:
        return COLLECT.empty_inbox(dtype)

    def _cut(self, sorted_df: DataFrame) -> DataFrame:
        return sorted_df.withColumn(
            "page", expr(f"monotonically_increasing_id() DIV {self.size}")
        )


@dataclass(frozen=True)
class SpreadPages(Pages):
    """Message pages shuffled independently to spread a skewed inbox across tasks. Requires a `PageReader`.

    Messages that already have a `page` column keep it. A program that sends along static edges should call
    `number` on them once and include `page` in its messages, which avoids sorting all messages in every superstep.
    """

    size: int = PAGE_MESSAGES

    def number(self, df: DataFrame) -> DataFrame:
        """Add `page` to materialized edges or messages, so that each `(dst, page)` group has at most `size` rows.

        Rows are sorted by destination and split every `size` rows. No degree counts or special handling of
        hot keys are needed, because a range partition boundary can fall within an inbox as well as between two.
        """
        indexed_df = df.withColumn("_place", monotonically_increasing_id())
        sorted_df = indexed_df.repartitionByRange("dst", "_place").sortWithinPartitions(
            "dst", "_place"
        )
        return self._cut(sorted_df).drop("_place")

    def combine(self, messages: DataFrame) -> DataFrame:
        if "page" not in messages.columns:
            # Sort by content hash first, so that a retried task assigns its messages to the same range partitions.
            content_hash = expr("xxhash64(dst, string(msg))")
            messages = self.number(
                messages.select("dst", "msg").sortWithinPartitions(content_hash)
            )
        return (
            messages.repartition("dst", "page")
            .groupBy(expr("dst AS id"), "page")
            .agg(*COLLECT.results)
        )
