"""Exact Jaccard similarity self-join on word shingles, using prefix filtering and tries.

1. Identical texts are deduplicated, and each text's shingles are sorted in a global order, rarest first.
2. Similar sets share an item in their prefixes. Each such item maps to a bucket (`home`), identified by
   the first set that contains it, and a set is shuffled once to each bucket of its prefix. Near-duplicates
   share almost all their buckets, so a set is replicated a few times rather than once per item.
3. The sets in each bucket are indexed and searched in a trie (`set_trie`), in tiles of bounded size.

A document's set is its distinct shingles of `width` words, with ASCII letters lowercased; a shorter text
is a single shingle. Shingles are identified by a 57-bit hash. A null text, or one without words, has an
empty set and matches nothing. Every row is a separate document, even if its id is null or duplicated;
a null id is never the component id of a group that has a non-null id. Other columns are ignored.
Texts are never truncated, and empty input produces empty output.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    min_by,
    struct,
)

from tidegraph.algorithms.components import component_roots
from tidegraph.functions.expressions import named
from tidegraph.llm.arrays import lengths_to_offsets
from tidegraph.llm.corpus import corpus_job, fingerprint, null_to_empty, pack_row
from tidegraph.llm.set_trie import SetTrie
from tidegraph.llm.shingle_order import build_ordered_shingle_sets
from tidegraph.llm.tiles import compare_tiles, assign_tiles, label_components
from tidegraph.plans.lineage import stage, stage_with_metrics
from tidegraph.plans.skew import MIN_LANE_ROWS, salted_join_by_frequency, salted_join

SHINGLE_WORDS = 5
SIMILARITY = 0.75

# Target number of items per block. Each set adds a fixed overhead, which also bounds the sets per block.
BLOCK_ITEMS = 100_000
SET_WEIGHT = 200


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = SIMILARITY,
    width: int = SHINGLE_WORDS,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return `(key, n_shingles, component_id, component_size)` for every row.

    Two documents are connected when their Jaccard similarity is at least `threshold`. `component_id`
    is the minimum key in the document's connected component, including its own.
    """
    with corpus_job(docs.sparkSession) as materialize:
        clustered = _cluster_rows(
            docs, key, text, width, _to_fraction(threshold), block_items
        )
        non_empty = clustered.filter("size > 0")
        groups = stage(
            non_empty.groupBy("root").agg(
                F.min("id").alias("least"), count("*").alias("rows")
            )
        )
        empty_docs = clustered.filter("size = 0").selectExpr("id", "size", "id", "1L")
        labelled = salted_join_by_frequency(
            non_empty, groups, "root", "rows", "id"
        ).select("id", "size", "least", "rows")
        return materialize(
            labelled.union(empty_docs).toDF(
                key, "n_shingles", "component_id", "component_size"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY,
    width: int = SHINGLE_WORDS,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the minimum key (nulls last) in each near-duplicate group.

    Rows without words are deduplicated only on exact key and text.
    """
    with corpus_job(docs.sparkSession) as materialize:
        clustered = _cluster_rows(
            docs, key, text, width, _to_fraction(threshold), BLOCK_ITEMS
        )
        row_key = struct("id", "fingerprint")
        min_row_key = min_by(row_key, struct(isnull("id"), row_key)).alias("identity")
        representatives = (
            clustered.filter("size > 0")
            .groupBy("root")
            .agg(min_row_key)
            .select("identity")
        )
        retained_keys = materialize(
            representatives.union(
                clustered.filter("size = 0").select(row_key).distinct()
            )
        )
    row_key = struct(
        col(key).alias("id"), fingerprint(null_to_empty(text)).alias("fingerprint")
    ).alias("identity")
    retained_docs = docs.select(row_key, pack_row(docs.columns)).join(
        retained_keys, "identity", "left_semi"
    )
    return retained_docs.dropDuplicates(["identity"]).select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = SIMILARITY,
    width: int = SHINGLE_WORDS,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_items: int = BLOCK_ITEMS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs `(a, b)`, `a < b`, of classes of identical texts, and `(key, text_class)` per row.

    The number of pairs is quadratic in the size of a near-duplicate group. Use
    `find_near_duplicate_groups` if only the groups are needed.
    """
    exact_threshold = _to_fraction(threshold)
    with corpus_job(docs.sparkSession) as materialize:
        sets = build_ordered_shingle_sets(docs, text, width, exact_threshold)
        tiles = assign_tiles(
            _assign_prefix_buckets(sets, exact_threshold).withColumn(
                "settled", lit(False)
            ),
            block_items,
        )
        edges = compare_tiles(
            tiles,
            _select_payloads(sets),
            partial(_find_all_edges, threshold=exact_threshold),
            "a",
            "b",
        )
        text_classes = (
            _rows(docs, key, text, sets).select("id", "member").toDF(key, "text_class")
        )
        return materialize(
            edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        ), materialize(text_classes)


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The similarity threshold must be above 0 and at most 1, not {threshold}."
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _cluster_rows(
    docs: DataFrame,
    key: str,
    text: str,
    width: int,
    threshold: Fraction,
    block_items: int,
) -> DataFrame:
    """Return a materialized `(id, fingerprint, size, root)` table of all rows; connected texts share a root."""
    sets = build_ordered_shingle_sets(docs, text, width, threshold)
    roots = _find_components(
        sets, _assign_prefix_buckets(sets, threshold), threshold, block_items
    )
    return stage(_rows(docs, key, text, _with_root(sets, roots, "member", "root")))


def _rows(docs: DataFrame, key: str, text: str, sets: DataFrame) -> DataFrame:
    """Join each row's `id` to its text's set metadata. Salting spreads duplicate texts across tasks."""
    fingerprints = stage(
        docs.select(
            col(key).alias("id"), fingerprint(null_to_empty(text)).alias("fingerprint")
        )
    )
    return salted_join(fingerprints, sets.drop("items"), ["fingerprint"], "id", "inner")


def _select_payloads(sets: DataFrame) -> DataFrame:
    return sets.filter("size(items) > 0").select("member", "size", "items")


def _assign_prefix_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a materialized `(home, member, weight, shared)` table in which any two similar sets share a bucket.

    Positional filter: from their first common item onwards, both sets must have enough items `left` to
    reach the minimum overlap for their sizes. The bound is stricter for the smaller set, and only sets
    that meet this stricter bound can serve as the bucket id (`home`).
    """
    numerator = threshold.numerator
    ratio_sum = threshold.numerator + threshold.denominator
    min_overlap = f"(size * {numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    prefixes = (
        _select_payloads(sets)
        .selectExpr(
            "member",
            "size",
            "bigint(size(items)) AS listed",
            f"posexplode(slice(items, 1, int(size(items) - {min_overlap} + 1))) AS (place, item)",
        )
        .withColumn("left", expr("listed - place"))
    )
    can_be_smaller = f"left * {ratio_sum} >= {2 * numerator} * size"
    item_aggs = named(
        holders="count(*)",
        home=f"min(member) FILTER (WHERE {can_be_smaller})",
        smallest=f"min(size) FILTER (WHERE {can_be_smaller})",
    )
    # A frequent item with no bucket yields no candidates, but is kept so that the join can salt that hot key.
    item_buckets = stage(
        prefixes.groupBy("item")
        .agg(*item_aggs)
        .filter(f"holders > if(home IS NULL, {MIN_LANE_ROWS}, 1)")
    )
    candidates = salted_join_by_frequency(
        prefixes, item_buckets, "item", "holders", "member"
    )
    candidates = candidates.filter(
        f"left * {ratio_sum} >= {numerator} * (size + smallest)"
    )
    members = candidates.selectExpr(
        "home", "member", f"listed + {SET_WEIGHT} AS weight", "listed / size AS shared"
    )
    return stage(members.distinct())


def _find_components(
    sets: DataFrame, members: DataFrame, threshold: Fraction, block_items: int
) -> DataFrame:
    """Return `(id, root)` for every set that is similar to another.

    The first pass searches each block independently, together with its bucket's representative set
    (`typical`), which connects most of a large near-duplicate group. The second pass compares only the
    sets outside the representative's component with the other blocks; an edge between two sets already
    in that component (`settled`) cannot change the result.
    """
    payloads = _select_payloads(sets)
    compare = partial(_find_spanning_edges, threshold=threshold)
    bucket_aggs = named(
        blocks=f"ceil(sum(weight) / {block_items})",
        typical="max_by(member, shared)",
        sets="count(*)",
    )
    buckets = members.groupBy("home").agg(*bucket_aggs).filter("sets > 1")
    buckets, metrics = stage_with_metrics(buckets, split="count_if(blocks > 1)")
    bucket_members = salted_join_by_frequency(
        members, buckets, "home", "sets", "member"
    )
    block_members = bucket_members.filter("member != typical").selectExpr(
        "home", "pmod(xxhash64(member), blocks) AS block", "member"
    )
    blocks = block_members.union(
        buckets.selectExpr("home", "explode(sequence(0, blocks - 1))", "typical")
    )
    tiles = blocks.withColumns({"low": col("block"), "high": col("block")})
    roots = stage(
        component_roots(compare_tiles(tiles, payloads, compare, "src", "dst"))
    )
    if not metrics["split"]:
        return roots

    split_buckets = stage(
        _with_root(buckets.filter("blocks > 1"), roots, "typical", "main_root")
    )
    member_roots = _with_root(
        salted_join_by_frequency(members, split_buckets, "home", "sets", "member"),
        roots,
        "member",
        "root",
    )
    flagged_members = member_roots.selectExpr(
        "home", "member", "weight", "root = main_root AS settled"
    )
    flagged_members, metrics = stage_with_metrics(
        flagged_members, apart="count_if(NOT settled)"
    )
    if not metrics["apart"]:
        return roots
    second_pass_edges = compare_tiles(
        assign_tiles(flagged_members, block_items), payloads, compare, "src", "dst"
    )
    return stage(component_roots(second_pass_edges.union(roots.select("id", "root"))))


def _with_root(
    df: DataFrame, roots: DataFrame, member: str, root_col: str
) -> DataFrame:
    joined = df.join(roots.select("id", "root").toDF(member, root_col), member, "left")
    return joined.withColumn(root_col, coalesce(root_col, member))


def _find_similar_rows(
    tile: pa.RecordBatch, split: int | None, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    items = tile["items"].flatten().to_numpy()
    sizes = tile["size"].to_numpy()
    sets = [
        items[start:end]
        for start, end in pairwise(
            lengths_to_offsets(tile["items"].value_lengths().to_numpy())
        )
    ]
    trie = SetTrie(sets[:split], sizes[:split])
    build_indices, probe_indices = trie.matches(
        sets[split:], sizes[split:], threshold, own_sets=split is None
    )
    return build_indices, probe_indices + (split or 0)


def _find_all_edges(
    tile: pa.RecordBatch, split: int | None, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    members = tile["member"].to_numpy()
    return tuple(
        members[indices] for indices in _find_similar_rows(tile, split, threshold)
    )


def _find_spanning_edges(
    tile: pa.RecordBatch, split: int | None, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per set, preserving the tile's connected components."""
    members = tile["member"].to_numpy()
    roots = members[
        label_components(len(tile), *_find_similar_rows(tile, split, threshold))
    ]
    return members[members != roots], roots[members != roots]
