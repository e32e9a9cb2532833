"""Base class for streaming jobs that persist their results in versioned tables."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegraph.plans.layout import session_settings
from tidegraph.plans.lineage import scratch_scope
from tidegraph.sources.versioned import VersionedTable


@dataclass(frozen=True)
class StreamJob(ABC):
    """Maintains versioned tables under `folder`, alongside the streaming checkpoint.

    Batch n reads the tables as of version n and writes version n + 1. A batch replayed after a restart
    therefore sees the same input and skips any writes it already committed. This gives exactly-once
    semantics, even when a batch updates multiple tables.
    """

    spark: SparkSession
    folder: str

    @abstractmethod
    def prepare(self) -> None:
        """Initialize each table at version 0 if it does not exist."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Apply one transformed micro-batch to the tables, committing it as `version`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint. `trigger` is passed to `DataStreamWriter.trigger`."""
        self.prepare()
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=f"{self.folder}/progress"
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def table(self, name: str, *keys: str) -> VersionedTable:
        """Return the table `name` under this job's folder, keyed by `keys`."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", keys)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # This runs as a regular batch job in the stream's own session. Streaming disables adaptive query
        # execution (AQE) for its own operators, so re-enable it here to handle skewed join keys.
        with session_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": True}
        ), scratch_scope():
            replace(self, spark=batch.sparkSession).apply(batch, batch_id + 1)
