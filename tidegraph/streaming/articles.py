"""Streaming jobs that process a feed of article edits."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidegraph.algorithms.pagerank import pagerank, filter_by_min_rank
from tidegraph.algorithms.profiles import backlinks
from tidegraph.jobs.stores import LinkStore
from tidegraph.operators.merging import increment_counters
from tidegraph.plans.lineage import stage_with_metrics
from tidegraph.sources.versioned import VersionedTable
from tidegraph.streaming.job import StreamJob


class ArticleBacklinks(StreamJob):
    """Maintains `(target, links, referrers)` counts. An edit retracts the links of the revision it replaces."""

    @property
    def counts(self) -> VersionedTable:
        return self.table("backlinks", "target")

    def prepare(self) -> None:
        LinkStore(self.spark, self.folder).create()
        self.counts.create("target string, links bigint, referrers bigint")

    def apply(self, batch: DataFrame, version: int) -> None:
        diff = LinkStore(self.spark, self.folder).merge(batch, version)
        deltas = backlinks(diff.added).union(
            backlinks(diff.removed).selectExpr("target", "-links", "-referrers")
        )
        increment_counters(self.counts, deltas, version, delete_where="links = 0")

    def result(self) -> DataFrame:
        return self.counts.read()


@dataclass(frozen=True)
class ArticleRanks(StreamJob):
    """Applies edits to a dump and maintains `(title, rank)` for articles with rank >= `relative_threshold` / N.

    N is the number of titles. Only edited articles are reparsed, but any edit can affect every
    rank, so each batch recomputes PageRank over all stored links.
    """

    dump_lines: DataFrame
    relative_threshold: float

    def prepare(self) -> None:
        LinkStore(self.spark, self.folder).load(self.dump_lines)

    def apply(self, batch: DataFrame, version: int) -> None:
        LinkStore(self.spark, self.folder).merge(batch, version)
        self._publish_ranks(version)

    def result(self) -> DataFrame:
        # If no batch has been processed yet, compute ranks from the initial dump alone.
        self._publish_ranks(version=0)
        return self.table("ranks").read()

    def _publish_ranks(self, version: int) -> None:
        table = self.table("ranks")
        if table.latest_version() >= version:
            return
        titles, links = LinkStore(self.spark, self.folder).graph()
        titles, metrics = stage_with_metrics(titles)
        ranks = filter_by_min_rank(
            pagerank(titles, links), self.relative_threshold / max(metrics["rows"], 1)
        )
        table.replace(ranks.withColumnRenamed("id", "title"), version)
