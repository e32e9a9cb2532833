"""Embedding near-duplicate detection using a join on spherical-cap filters and exact verification.

1. Identical vectors are deduplicated, and each is list-decoded to the filters it matches (`cap_filters`).
2. The join on filters carries only IDs, and only one representative (`delegate`) per batch and filter:
   the matching vector with the smallest ID. The smallest ID across all batches identifies the filter's
   bucket (`home`). A vector is sent to each of its buckets once, however many filters map to that bucket.
3. The vectors in a bucket are compared in double precision, in tiles of bounded size. A pair that
   shares several buckets is counted only in the first.

Vectors within half the threshold angle of the same centre are all near-duplicates of each other. In large
buckets such a dense core (`core`) is counted in aggregate, so a tight cluster of any size takes linear time.

Vectors are compared only if they have the same non-null label and the same dimension. Vectors that are
null, empty or zero, or contain a null or non-finite component, never match. Each row is treated as a
separate vector, even if its id is null or duplicated. Other columns are ignored, and empty input
produces empty output.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    monotonically_increasing_id,
    size,
)
from pyspark.sql.types import LongType, StructField, StructType

from tidegraph.algorithms.components import component_roots
from tidegraph.functions.expressions import named
from tidegraph.llm.arrays import parent_indices, run_offsets
from tidegraph.llm.cap_filters import (
    NUM_BLOCKS,
    FilterPlan,
    ProductCode,
    plan_filters,
    normalize_rows,
)
from tidegraph.llm.corpus import corpus_job
from tidegraph.llm.tiles import compare_tiles, assign_tiles, label_components
from tidegraph.plans.lineage import stage
from tidegraph.plans.skew import salted_join_by_frequency, salted_join

COSINE = 0.93
RECALL = 0.999
BLOCK_VECTORS = 200

# Approximate number of vector-codeword dot products per decoding chunk.
DECODE_PRODUCTS = 1 << 21

# Prevents rounding errors from admitting a below-threshold pair into a core.
CORE_MARGIN = 1e-9
NO_CORE = -1

COMPARABLE = "label IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> (abs(x) < double('inf')) IS TRUE)"

# 128-bit hash of the label and vector, used as the key for joining results back to the input rows.
DIGEST = "struct(xxhash64(0, label, vector) AS high, xxhash64(1, label, vector) AS low)"
PASS_COLUMNS = ("filter", "delegate", "holders")


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE,
    recall: float = RECALL,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    seed: int = 0,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Find near-duplicate vectors and return `(key, n_links, component_id, kept)` for every row.

    Pairs with cosine similarity below `threshold` are never linked; every other pair is found with
    probability at least `recall`. `component_id` is the smallest key in the row's connected
    component, and `kept` is true for the row with that key.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold and the recall must lie strictly between 0 and 1."
        )
    rows = vectors.select(key, label, vector).toDF("id", "label", "vector")
    comparable = rows.filter(COMPARABLE).withColumn("digest", expr(DIGEST))
    with corpus_job(vectors.sparkSession) as persist_result:
        distinct = comparable.groupBy("digest", "label", "vector").agg(
            *named(copies="count(*)", first_id="min(id)")
        )
        points = stage(
            distinct.withColumns(
                {"member": monotonically_increasing_id(), "length": size("vector")}
            )
        )
        max_group_size, min_dim = (
            points.groupBy("label", "length")
            .count()
            .agg(F.max("count"), F.min("length"))
            .first()
        )
        plan = plan_filters(max_group_size or 1, min_dim or 1, threshold, recall, seed)
        groups = _build_duplicate_groups(
            points,
            _link(points, _assign_buckets(points, plan), threshold, block_vectors),
        )

        result_cols = named(
            n_links="coalesce(n_links, 0)", component_id="coalesce(component_id, id)"
        )
        non_comparable = rows.filter(f"({COMPARABLE}) IS NOT TRUE").selectExpr(
            "id", "0L", "id"
        )
        labelled = (
            salted_join_by_frequency(
                comparable, groups, "digest", "copies", "id", "left"
            )
            .select("id", *result_cols)
            .union(non_comparable)
        )
        return persist_result(
            labelled.withColumn("kept", expr("id <=> component_id")).withColumnRenamed(
                "id", key
            )
        )


def _assign_buckets(points: DataFrame, plan: FilterPlan) -> DataFrame:
    """Return `(member, homes)`, the bucket IDs of every point that shares a filter with another.

    Each filter match is shuffled once: by filter for representatives, and by representative for all other
    points. This limits skew to one row per batch for a filter, and one batch's rows for a representative.
    """
    points = points.select("label", "length", "member", "vector")
    match_fields = [StructField(name, LongType()) for name in PASS_COLUMNS]
    schema = StructType([*points.drop("vector").schema, *match_fields])
    matches = stage(points.mapInArrow(partial(_decode_vectors, plan=plan), schema))
    filter_window = Window.partitionBy("label", "length", "filter")
    window_cols = F.min("delegate").over(filter_window).alias("home"), F.sum(
        "holders"
    ).over(filter_window).alias("total")
    shared_filters = (
        matches.filter("member = delegate")
        .select("delegate", "filter", *window_cols)
        .filter("total > 1")
    )
    assignments = shared_filters.join(
        matches.filter("member != delegate"), ["delegate", "filter"], "left"
    )
    assignments = assignments.selectExpr(
        "explode(array_compact(array(delegate, member))) AS member", "home"
    )
    return assignments.groupBy("member").agg(collect_set("home").alias("homes"))


def _link(
    points: DataFrame, buckets: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Compare points within buckets and return a staged `(member, links, node, root)` table.

    `links` is a partial count to be summed per member. `node` is the member's core, or the member
    itself if it has none, and is in the same connected component as `root`.
    """
    bucketed = stage(
        points.select("member", "copies", "vector").join(buckets, "member")
    )
    members = bucketed.selectExpr("explode(homes) AS home", "member")
    dense_buckets = members.groupBy("home").count().filter(col("count") > block_vectors)
    dense_buckets = stage(
        dense_buckets.join(
            bucketed.selectExpr("member AS home", "vector AS centre"), "home"
        )
    )
    dense_members = salted_join_by_frequency(
        members, dense_buckets, "home", "count", "member"
    )
    cores = _assign_dense_cores(
        dense_members.join(bucketed.drop("homes"), "member"), threshold
    )

    sparse_members = salted_join_by_frequency(
        members, dense_buckets, "home", "count", "member", "left_anti"
    )
    single_tiles = sparse_members.selectExpr("home", "0L", "0L", "0L", "member")
    tiles = _build_dense_bucket_tiles(cores, block_vectors).union(single_tiles)
    payloads = bucketed.join(cores.select("member", "core"), "member", "left").fillna(
        {"core": NO_CORE}
    )
    verified = compare_tiles(
        tiles,
        payloads,
        partial(_verify_tile_candidates, threshold=threshold),
        "member",
        "links",
        "node",
        "root",
    )

    core_stats = stage(
        cores.filter("core IS NOT NULL")
        .groupBy("core")
        .agg(*named(total="sum(copies)", size="count(*)"))
    )
    core_members = salted_join_by_frequency(cores, core_stats, "core", "size", "member")
    return stage(
        verified.union(
            core_members.selectExpr("member", "total - copies", "core", "core")
        )
    )


def _assign_dense_cores(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return a staged `(member, copies, crowds, core)` table from dense-bucket members paired with bucket centres.

    `crowds` lists a member's dense buckets. `core` is the first whose centre is within half the threshold angle, or null.
    """
    is_near_centre = (
        arrow_udf(_cosine_similarities, "double")("vector", "centre")
        >= math.sqrt((1 + threshold) / 2) + CORE_MARGIN
    )
    aggregations = named(
        crowds="collect_list(home)", core="min(home) FILTER (WHERE near)"
    )
    return stage(
        pairs.withColumn("near", is_near_centre)
        .groupBy("member", "copies")
        .agg(*aggregations)
    )


def _build_dense_bucket_tiles(cores: DataFrame, block_vectors: int) -> DataFrame:
    """Split dense buckets into tiles, skipping comparisons within each bucket's largest core."""
    members = cores.selectExpr("explode(crowds) AS home", "member", "core")
    aggregations = named(
        main="max_by(core, count) FILTER (WHERE core IS NOT NULL)", size="sum(count)"
    )
    largest_cores = stage(
        members.groupBy("home", "core").count().groupBy("home").agg(*aggregations)
    )
    tiling_cols = named(weight="1", settled="(core = main) IS TRUE")
    flagged_members = salted_join_by_frequency(
        members, largest_cores, "home", "size", "member"
    ).select("home", "member", *tiling_cols)
    return assign_tiles(flagged_members, block_vectors)


def _build_duplicate_groups(points: DataFrame, links: DataFrame) -> DataFrame:
    """Return a staged `(digest, copies, n_links, component_id)` table of points with near or exact duplicates."""
    roots = component_roots(
        links.selectExpr("node AS src", "root AS dst")
    ).withColumnRenamed("id", "node")
    degrees = links.groupBy("member").agg(*named(links="sum(links)", node="min(node)"))
    link_cols = named(
        n_links="coalesce(links, 0) + copies - 1", node="coalesce(node, member)"
    )
    with_counts = points.join(degrees, "member", "left").select(
        "digest", "copies", "first_id", *link_cols
    )
    linked = stage(with_counts.filter("n_links > 0"))
    with_roots = stage(
        salted_join(linked, roots, ["node"], "digest").withColumn(
            "root", coalesce("root", "node")
        )
    )
    components = stage(
        with_roots.groupBy("root").agg(
            *named(component_id="min(first_id)", size="count(*)")
        )
    )
    labelled = salted_join_by_frequency(
        with_roots, components, "root", "size", "digest"
    )
    return stage(labelled.select("digest", "copies", "n_links", "component_id"))


def _decode_vectors(
    batches: Iterable[pa.RecordBatch], plan: FilterPlan
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["length"].to_numpy()
        for length in np.unique(lengths).tolist():
            points = batch.filter(lengths == length)
            unit_vectors = _to_unit_vectors(points["vector"])
            points = points.drop_columns("vector")
            chunk_size = max(1, DECODE_PRODUCTS // (NUM_BLOCKS * plan.words + length))
            for code_index in range(plan.codes):
                code = ProductCode(length, plan.words, (plan.seed, code_index))
                matches = []
                for start in range(0, len(unit_vectors), chunk_size):
                    rows, filters = code.decode(
                        unit_vectors[start : start + chunk_size]
                    )
                    matches.append((start + rows, filters * plan.codes + code_index))
                yield _add_representatives(points, *np.hstack(matches))


def _add_representatives(
    points: pa.RecordBatch, rows: np.ndarray, filters: np.ndarray
) -> pa.RecordBatch:
    """Return one row per filter match, with the smallest member ID and the size of its (label, filter) group."""
    labels = points["label"].dictionary_encode().indices.to_numpy()
    members = points["member"].to_numpy()
    order = np.lexsort((members[rows], filters, labels[rows]))
    rows, filters = rows[order], filters[order]
    offsets = run_offsets(labels[rows], filters)
    group_sizes = np.diff(offsets)
    columns = [
        filters,
        np.repeat(members[rows[offsets[:-1]]], group_sizes),
        np.repeat(group_sizes, group_sizes),
    ]
    return pa.record_batch(
        [*points.take(rows).columns, *columns], [*points.column_names, *PASS_COLUMNS]
    )


def _verify_tile_candidates(
    tile: pa.RecordBatch, split: int | None, threshold: float
) -> tuple[np.ndarray, ...]:
    unit_vectors = _to_unit_vectors(tile["vector"])
    cores = tile["core"].to_numpy()
    left_slice = slice(split)
    right_slice = slice(split, None)
    linked = unit_vectors[left_slice] @ unit_vectors[right_slice].T >= threshold
    linked &= (cores[left_slice, None] != cores[right_slice]) | (
        cores[right_slice] == NO_CORE
    )
    if split is None:
        linked = np.triu(linked, 1)
    if linked.any():
        buckets = tile["homes"].flatten().to_numpy()
        row_indices = parent_indices(tile["homes"].value_lengths().to_numpy())
        is_earlier = buckets < tile["home"][0].as_py()
        earlier_buckets, col_indices = np.unique(
            buckets[is_earlier], return_inverse=True
        )
        membership = np.zeros((len(tile), len(earlier_buckets)), np.float32)
        membership[row_indices[is_earlier], col_indices] = 1
        linked &= membership[left_slice] @ membership[right_slice].T == 0

    left, right = np.nonzero(linked)
    right = right + (split or 0)
    members = tile["member"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(
        np.r_[left, right], copies[np.r_[right, left]], len(tile)
    ).astype(np.int64)
    nodes = np.where(cores == NO_CORE, members, cores)
    return tuple(
        column[link_counts > 0]
        for column in (
            members,
            link_counts,
            nodes,
            nodes[label_components(len(tile), left, right)],
        )
    )


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return normalize_rows(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _cosine_similarities(vectors: pa.Array, centres: pa.Array) -> pa.Array:
    lengths = vectors.value_lengths().to_numpy()
    cosines = np.empty(len(vectors))
    for length in np.unique(lengths):
        mask = lengths == length
        cosines[mask] = (
            _to_unit_vectors(vectors.filter(mask))
            * _to_unit_vectors(centres.filter(mask))
        ).sum(axis=1)
    return pa.array(cosines)
