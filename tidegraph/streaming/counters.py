"""Streaming jobs that maintain per-vertex counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tidegraph.algorithms.profiles import degree_changes, degrees
from tidegraph.functions.expressions import named
from tidegraph.jobs.stores import EdgeStore
from tidegraph.operators.merging import increment_counters
from tidegraph.plans.layout import session_settings
from tidegraph.plans.lineage import stage
from tidegraph.sources.versioned import VersionedTable
from tidegraph.streaming.job import StreamJob

ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


@dataclass(frozen=True)
class MessageInboxes(StreamJob):
    """Aggregates a stream of messages into `(id, messages, inbox_sum, inbox_min, last_sent_at)` per vertex.

    Messages are deduplicated by `msg_id` no matter how late they are redelivered, so there is no watermark
    and the state store retains one key per message. RocksDB keeps this state on disk rather than on the heap.

    The ids in `vertices` are persisted once, on the first start, so each batch can look up just its own targets.
    """

    vertices: DataFrame

    @property
    def inboxes(self) -> VersionedTable:
        return self.table("inboxes", "id")

    @property
    def known_ids(self) -> VersionedTable:
        return self.table("vertices", "id")

    def prepare(self) -> None:
        self.known_ids.replace(self.vertices.select("id"), version=0)
        self.inboxes.create(
            "id string, messages bigint, inbox_sum bigint, inbox_min bigint, last_sent_at timestamp_ntz"
        )

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        with session_settings(stream.sparkSession, ROCKSDB_STATE_STORE_SETTINGS):
            return super().start(stream, **trigger)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.dropDuplicates(["msg_id"])
            .groupBy(col("dst").alias("id"))
            .agg(
                *named(
                    messages="count(*)",
                    inbox_sum="coalesce(sum(msg), 0)",
                    inbox_min="min(msg)",
                    last_sent_at="max(sent_at)",
                )
            )
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        # Materialize first, even if the upsert is skipped: the state store only advances when the batch is computed.
        batch = stage(batch)
        self.inboxes.upsert(
            batch.join(self.known_ids.lookup(batch), "id", "left_semi"), version=version
        )

    def result(self) -> DataFrame:
        return self.inboxes.read()


@dataclass(frozen=True)
class DailyInlinks(StreamJob):
    """Counts streamed edges by target and day, and reports the groups with at least `min_edges` edges.

    Edges can arrive arbitrarily late, so a day is never finalized. Counts are therefore kept only in the
    table rather than in the state store, and each batch reads only the days it affects.
    """

    min_edges: int = 3

    @property
    def counts(self) -> VersionedTable:
        return self.table("daily_counts", "day", "dst")

    def prepare(self) -> None:
        self.counts.create("dst string, day date, edges bigint, total_weight bigint")

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter("created_at IS NOT NULL").selectExpr(
            "dst", "CAST(created_at AS date) AS day", "weight"
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        agg_exprs = named(edges="count(*)", total_weight="coalesce(sum(weight), 0)")
        increment_counters(
            self.counts, batch.groupBy("dst", "day").agg(*agg_exprs), version
        )

    def result(self) -> DataFrame:
        return self.counts.read().filter(col("edges") >= self.min_edges)


@dataclass(frozen=True)
class EdgeDegrees(StreamJob):
    """Applies a stream of edge changes to `edges` and maintains `(id, out_degree, in_degree)` for `vertices`.

    Degrees are updated incrementally: each batch looks up the affected vertices and adds its deltas.
    """

    vertices: DataFrame
    edges: DataFrame

    @property
    def degree_table(self) -> VersionedTable:
        return self.table("degrees", "id")

    def prepare(self) -> None:
        EdgeStore(self.spark, self.folder).load(self.edges)
        self.degree_table.replace(degrees(self.vertices, self.edges), version=0)

    def apply(self, batch: DataFrame, version: int) -> None:
        diff = EdgeStore(self.spark, self.folder).merge(batch, version)
        increment_counters(
            self.degree_table,
            degree_changes(diff.signed(), "sign"),
            version,
            new_keys=False,
        )

    def result(self) -> DataFrame:
        return self.degree_table.read()
