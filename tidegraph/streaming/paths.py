"""Streaming jobs that maintain connected components and shortest-path distances as a graph grows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tidegraph.algorithms.components import (
    component_roots,
    get_group_min_ids,
    relabel_edges,
)
from tidegraph.algorithms.shortest_paths import EXTENDED_DIST, lower_distances
from tidegraph.functions.expressions import named
from tidegraph.operators.merging import upsert_if_newer
from tidegraph.plans.lineage import stage, stage_with_metrics
from tidegraph.sources.graph_text import parse_graph_text, build_seeded_graph
from tidegraph.sources.versioned import VersionedTable
from tidegraph.streaming.job import StreamJob


class IncrementalComponents(StreamJob):
    """Maintains `(id, component)` for every vertex in a stream of edges.

    Earlier edges are not retained. Each batch only merges the components connected by its own edges
    and rewrites only the vertices whose label changed. Labels are stored both by id and by component,
    so a batch can look up both its edge endpoints and the members of the components it relabels.
    """

    @property
    def labels(self) -> VersionedTable:
        return self.table("components", "id")

    @property
    def members(self) -> VersionedTable:
        return self.table("members", "component", "id")

    def prepare(self) -> None:
        self.labels.create("id string, component string")
        if self.members.latest_version() < 0:
            self.members.replace(
                self.labels.read().withColumn("gone", lit(False)),
                self.labels.latest_version(),
            )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("src", "dst")

    def apply(self, batch: DataFrame, version: int) -> None:
        ids = stage(batch.selectExpr("explode(array(src, dst)) AS id").distinct())
        endpoints = stage(
            ids.join(
                self.labels.as_of(version - 1).lookup(ids), "id", "left"
            ).selectExpr(
                "id", "coalesce(component, id) AS root", "component IS NULL AS new"
            )
        )
        merged_components = get_group_min_ids(
            component_roots(relabel_edges(batch, endpoints.drop("new")))
        )
        label_map = stage(
            merged_components.filter("id != least").selectExpr(
                "id AS component", "least"
            )
        )
        old_members = stage(self.members.as_of(version - 1).lookup(label_map))
        new_labels = (
            endpoints.filter("new")
            .join(label_map.toDF("root", "least"), "root", "left")
            .selectExpr("id", "coalesce(least, id)")
        )
        updates = stage(
            old_members.join(label_map, "component")
            .selectExpr("id", "least AS component")
            .union(new_labels)
        )
        self.labels.upsert(updates, version=version)
        member_diff = updates.withColumn("gone", lit(False)).unionByName(
            old_members.withColumn("gone", lit(True))
        )
        self.members.upsert(member_diff, delete_where="gone", version=version)

    def result(self) -> DataFrame:
        return self.labels.read()


class IncrementalDistances(StreamJob):
    """Maintains shortest-path distances `(id, dist)` over a stream of graph text `line`s.

    New lines can only decrease distances, so each batch starts from the stored distances and propagates only
    from its seeds and along new or lower-weight edges. It searches just the distance and edge buckets that
    contain the candidate vertices, and reads more buckets only when an improvement propagates outside them.

    A target vertex that has not been declared yet has no out-edges, so its distance can safely be stored early.
    It appears in the result once it is `declared`, without a scan for its incoming edges.
    """

    @property
    def distances(self) -> VersionedTable:
        return self.table("distances", "id")

    @property
    def cheapest_edges(self) -> VersionedTable:
        return self.table("edges", "src", "dst")

    def prepare(self) -> None:
        self.distances.create("id string, dist bigint, declared boolean")
        self.cheapest_edges.create("src string, dst string, weight bigint")

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_graph_text(stream).drop("line")

    def apply(self, batch: DataFrame, version: int) -> None:
        batch_graph = build_seeded_graph(stage(batch))
        candidate_edges = batch_graph.edges.groupBy("src", "dst").agg(
            F.min("weight").alias("weight")
        )
        # The bitwise complement reverses the ordering, so the lower-weight edge counts as "newer".
        new_edges = upsert_if_newer(
            self.cheapest_edges, candidate_edges, "~weight", version
        ).added

        previous_table = self.distances.as_of(version - 1)
        declared = stage(batch_graph.vertices)
        existing = stage(previous_table.lookup(declared))
        improved = self._spread(
            batch_graph.seeds.union(_compute_candidate_distances(existing, new_edges)),
            version,
        )
        newly_declared = declared.join(
            existing.filter("declared"), "id", "left_anti"
        ).selectExpr("id", "NULL", "true")
        updates = stage(
            improved.withColumn("declared", lit(False)).union(newly_declared)
        )
        grouped = previous_table.lookup(updates).union(updates).groupBy("id")
        self.distances.upsert(
            grouped.agg(*named(dist="min(dist)", declared="max(declared)")),
            version=version,
        )

    def result(self) -> DataFrame:
        return self.distances.read().filter("declared").drop("declared")

    def _spread(self, candidates: DataFrame, version: int) -> DataFrame:
        """Propagate `(id, cost)` candidates and return `(id, dist)` for every vertex whose stored distance improves."""
        improved = candidates.toDF("id", "dist").limit(0)
        visited_ids = candidates.select("id").limit(0)
        while True:
            candidates, metrics = stage_with_metrics(candidates)
            if not metrics["rows"]:
                return improved
            visited_ids = visited_ids.union(candidates.select("id"))
            distances, in_dist_buckets = self.distances.as_of(version - 1).around(
                visited_ids
            )
            edges, in_edge_buckets = self.cheapest_edges.as_of(version).around(
                visited_ids.toDF("src")
            )
            stored = distances.select("id", "dist").dropna()
            dst_loaded = in_dist_buckets("dst") & in_edge_buckets("dst")

            best_distances = (
                stored.union(improved).groupBy("id").agg(F.min("dist").alias("dist"))
            )
            relaxed_distances = lower_distances(
                best_distances, edges.filter(dst_loaded), candidates
            )
            improved = stage(
                relaxed_distances.join(stored, ["id", "dist"], "left_anti")
            )
            candidates = _compute_candidate_distances(
                improved, edges.filter(~dst_loaded)
            )


def _compute_candidate_distances(distances: DataFrame, edges: DataFrame) -> DataFrame:
    edges_with_dist = edges.join(distances.selectExpr("id AS src", "dist"), "src")
    return edges_with_dist.selectExpr("dst AS id", f"{EXTENDED_DIST} AS cost").dropna()
