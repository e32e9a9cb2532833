"""Pre-partitioned, cached edges, so that a superstep shuffles only its combined messages."""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from tidegraph.functions.expressions import named
from tidegraph.plans.layout import choose_partition_count, pinned_partitions
from tidegraph.plans.lineage import checkpoint_with_metrics, stage, stage_with_metrics
from tidegraph.plans.skew import LANES_PER_PARTITION

# A source with fewer out-edges than this cannot cause a straggler task, however small the graph is.
MIN_HUB_DEGREE = 20_000
PROBES_PER_SALT = 100


class EdgeIndex:
    """Cached `(src, dst, ...)` edges, partitioned and sorted by source. Created by `edge_index`.

    Vertex state that was grouped or joined by `id` is co-partitioned with the edges and joins them
    without a shuffle. The exception is a hub, a source whose edges alone would fill much of a partition:
    its edges are salted across several buckets (`_lane`), and its state is replicated to each.

    Attributes:
        edges: the materialized edges, for use in ordinary joins.
        count: the number of edges.
    """

    def __init__(
        self, edges: DataFrame, count: int, partitions: int, exit_stack: ExitStack
    ):
        self.edges = edges
        self.count = count
        self._partitions = partitions
        self._cleanup = exit_stack

        out_edges = edges.withColumnRenamed("src", "id")
        self._hubs = self._find_hubs()
        self._hub_edges = None
        if self._hubs is not None:
            # Materialize before the shuffle, so that a retried task cannot assign different salts.
            salted = out_edges.join(self._hubs, "id").withColumn(
                "_lane", expr("monotonically_increasing_id() % _lanes")
            )
            self._hub_edges = self._cache(stage(salted.drop("_lanes")), "id", "_lane")
            out_edges = out_edges.join(self._hubs, "id", "left_anti")
        self._plain_edges = self._cache(out_edges, "id")

    @property
    def degrees(self) -> DataFrame:
        """The out-degree of every source, as `(id, degree)`."""
        return self.per_source(degree="count(*)")

    @property
    def hubs(self) -> DataFrame | None:
        """The `id` of every hub, or None if there are no hubs."""
        return None if self._hubs is None else self._hubs.select("id")

    def per_source(self, **aggregates: str) -> DataFrame:
        """Compute the named SQL aggregates over the edges of each source `id`."""
        agg_exprs = named(**aggregates)
        aggregated = self._plain_edges.groupBy("id").agg(*agg_exprs)
        return (
            aggregated
            if self._hubs is None
            else aggregated.union(self._hub_edges.groupBy("id").agg(*agg_exprs))
        )

    def expand(self, senders: DataFrame) -> DataFrame:
        """Join `senders` to their out-edges on `id`, adding `dst` and the other edge columns."""
        expanded = self._plain_edges.join(senders, "id")
        if self._hubs is None:
            return expanded
        replicas = senders.join(self._hubs, "id").withColumn(
            "_lane", expr("explode(sequence(0L, _lanes - 1))")
        )
        return expanded.unionByName(
            self._hub_edges.join(replicas, ["id", "_lane"]).drop("_lane", "_lanes")
        )

    def reversed(self) -> "EdgeIndex":
        """Return an index of the reversed edges, with the same partition count and lifetime."""
        return EdgeIndex(
            reverse_edges(self.edges), self.count, self._partitions, self._cleanup
        )

    def _find_hubs(self) -> DataFrame | None:
        """Return `(id, _lanes)` per hub, or None if there are none. Sampling affects partitioning, not results."""
        edges_per_salt = max(
            MIN_HUB_DEGREE,
            math.ceil(self.count / (self._partitions * LANES_PER_PARTITION)),
        )
        if self.count <= edges_per_salt:
            return None
        sample_counts = (
            self.edges.select("src")
            .sample(PROBES_PER_SALT / edges_per_salt, seed=0)
            .groupBy("src")
            .count()
        )
        salt_counts = sample_counts.selectExpr(
            "src AS id", f"ceil(count / {PROBES_PER_SALT}) AS _lanes"
        )
        hubs, metrics = checkpoint_with_metrics(salt_counts.filter("_lanes > 1"))
        # Each hub fills more than one salt bucket, so there are at most LANES_PER_PARTITION hubs per partition.
        return broadcast(hubs) if metrics["rows"] else None

    def _cache(self, edges: DataFrame, *keys: str) -> DataFrame:
        cached = (
            edges.repartition(self._partitions, *keys)
            .sortWithinPartitions(*keys)
            .persist()
        )
        self._cleanup.callback(cached.unpersist)
        return cached


@contextmanager
def edge_index(
    edges: DataFrame,
    *,
    partitions: int | None = None,
    vertex_count: int = 0,
    message_width: int = 1,
    messages_per_job: float = math.inf,
) -> Iterator[EdgeIndex]:
    """Index `edges` for the duration of a `with` block, in which all shuffles use the index's partition count.

    By default, the partition count is derived from the edge count, `vertex_count` and `message_width`,
    the number of values sent per edge per superstep. Callers that send along only a subset of edges
    at a time should pass an upper bound as `messages_per_job`. Cached blocks lost to an executor failure
    are recomputed from the materialized edges. Checkpoint results before exiting the block.
    """
    spark = edges.sparkSession
    staged_edges, metrics = stage_with_metrics(edges)
    message_count = min(metrics["rows"], messages_per_job)
    partitions = partitions or superstep_partitions(
        spark, message_count, vertex_count, message_width
    )
    with pinned_partitions(spark, partitions), ExitStack() as exit_stack:
        yield EdgeIndex(staged_edges, metrics["rows"], partitions, exit_stack)


def superstep_partitions(
    spark: SparkSession, message_count: int, vertex_count: int, message_width: int
) -> int:
    """Return a partition count sized for both the messages and the vertex state of a superstep."""
    return choose_partition_count(
        spark, max(message_count, vertex_count) * message_width
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap `src` and `dst` on every edge."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})
