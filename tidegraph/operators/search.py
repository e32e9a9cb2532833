"""Frontier search: propagate minimum labels along edges until convergence."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tidegraph.functions.expressions import named
from tidegraph.operators.edge_index import EdgeIndex
from tidegraph.plans.lineage import checkpoint, repeat_while

IDENTITY_LABEL_UPDATE = {"label": "label"}


def propagate_min_labels(
    index: EdgeIndex,
    seeds: DataFrame,
    label_updates: Mapping[str, str] = IDENTITY_LABEL_UPDATE,
    where: str = "true",
    known_labels: DataFrame | None = None,
) -> DataFrame:
    """Return the minimum labels that reach each vertex. Only reached vertices hold state; only improved ones send.

    Args:
        seeds: `id` and the initial label columns. Any additional columns identify independent searches,
            which all run in the same supersteps.
        label_updates: maps each label column to a SQL expression for its value after traversing an edge. The
            value must never decrease, so that the search terminates. By default, one `label` is propagated unchanged.
        where: SQL predicate that determines whether labels propagate along an edge.
        known_labels: previously computed labels, which propagate only if they improve.
    """
    label_cols = list(label_updates)
    search_keys = [name for name in seeds.columns if name not in ("id", *label_cols)]
    state_exprs = [
        *label_cols,
        *(f"{label} AS earlier_{label}" for label in label_cols),
    ]
    min_aggs = named(**{label: f"min({label})" for label in label_cols})
    null_padding = ["NULL"] * len(label_cols)
    merge_aggs = named(
        **{label: f"min({label})" for label in label_cols},
        improved=" OR ".join(
            f"min({label}) IS DISTINCT FROM min(earlier_{label})"
            for label in label_cols
        ),
    )

    def merge_candidates(state: DataFrame, candidates: DataFrame) -> DataFrame:
        # After aggregation, the candidates are co-partitioned with the state, so the state is not shuffled.
        best_df = (
            candidates.toDF("id", *search_keys, *label_cols)
            .groupBy("id", *search_keys)
            .agg(*min_aggs)
        )
        union_df = state.selectExpr("id", *search_keys, *state_exprs).union(
            best_df.selectExpr("*", *null_padding)
        )
        return union_df.groupBy("id", *search_keys).agg(*merge_aggs)

    def expand_frontier(state: DataFrame) -> DataFrame:
        frontier_edges = index.expand(state).filter(f"improved AND ({where})")
        return merge_candidates(
            state,
            frontier_edges.selectExpr("dst", *search_keys, *label_updates.values()),
        )

    seed_labels = seeds.selectExpr("id", *search_keys, *label_cols)
    initial_state = checkpoint(
        merge_candidates(
            seeds.limit(0) if known_labels is None else known_labels, seed_labels
        )
    )
    return repeat_while(expand_frontier, initial_state, "improved").select(
        seeds.columns
    )


def add_mirrored_edges(edges: DataFrame) -> DataFrame:
    """Return the numbered edges plus a reversed copy in which vertex `v` has the negative id `~v`.

    A single search over the result runs forward and backward at once, halving the number of supersteps.
    """
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(~dst AS src, ~src AS dst)))",
        *attribute_cols,
    )


def add_mirrored_seeds(seeds: DataFrame) -> DataFrame:
    """Emit each seed for both its vertex `id` and the mirrored id `~id`."""
    return seeds.withColumn("id", expr("explode(array(id, ~id))"))


def merge_mirrored_labels(labels: DataFrame) -> DataFrame:
    """Merge the labels of each vertex and its mirrored id into one row, as `forward` and `backward`."""
    search_keys = [name for name in labels.columns if name not in ("id", "label")]
    return labels.groupBy(original_vertex_id("id").alias("id"), *search_keys).agg(
        *named(
            forward="min(if(id >= 0, label, NULL))",
            backward="min(if(id < 0, label, NULL))",
        )
    )


def original_vertex_id(column: str) -> Column:
    """Return the original, non-negative vertex id for an id that may be mirrored."""
    return expr(f"greatest({column}, ~{column})")
