"""Exact substring deduplication, using run-length indexes over the repetitive part of a corpus.

A *window* is a substring of `length` bytes of one text's UTF-8 encoding. A byte is removed if it lies in a
window that also occurs at another position, in the same text or another; all occurrences are removed.

A whole corpus does not fit in one index, so equal windows are first routed to the same index:

1. Every window selects an *anchor*, a substring chosen only by its content; adjacent windows
   usually select the same one. An anchor that occurs once rules out all its windows.
2. Every other anchor is assigned a *bucket* (the `home` column), identified by the text range of its
   first occurrence. Consecutive windows in one bucket form a *segment*, so a near-duplicate is
   shuffled in one piece and co-located with its original.
3. The segments of a few buckets are indexed together, and the matching statistics identify the repeated windows.

Identical texts and segments are indexed once. An oversized bucket, such as a passage quoted by a third
of all documents, is split recursively by the same steps with longer anchors and shorter text ranges.
Multiple window lengths are processed in the same jobs, but never share a bucket or an index.

Null texts are treated as empty and stay null. Duplicate rows count as repeats of each other's text.
Texts are searched in full regardless of length, and empty input produces empty output.
IDs are not used, and existing columns with the same names as the output columns are replaced.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lag,
    lit,
    regexp_count,
    sort_array,
    transform,
    when,
)

from tidegraph.functions.expressions import named
from tidegraph.llm.arrays import (
    bounded_slices,
    sliding_uint64,
    lengths_to_offsets,
    parent_indices,
    pack_binary,
    concat_ranges,
    run_offsets,
    splitmix64,
    sorted_distinct,
    unpack,
    iter_group_batches,
)
from tidegraph.llm.corpus import (
    SLICE_BYTES,
    corpus_job,
    distinct_texts,
    fingerprint,
    null_to_empty,
    get_shuffle_partitions,
    pack_row,
)
from tidegraph.llm.run_length_index import RunLengthIndex
from tidegraph.llm.words import GOLDEN_RATIO_64, WORD_PATTERN
from tidegraph.plans.lineage import scratch_scope, stage, stage_with_metrics

REPEAT_BYTES = 400

# A passage has over 50 words. The window is short enough to detect one if its words average at least three bytes.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 200

# Whole buckets are added to an index until it reaches INDEX_BYTES. Buckets over MAX_BUCKET_BYTES are split further.
INDEX_BYTES = 1 << 20
MAX_BUCKET_BYTES = 200_000

# Indexing is CPU-bound, so limit the amount of text per task.
TASK_BYTES = 64 << 20

# Shuffle overhead per row, excluding its text.
ROW_BYTES = 100

# Anchors are selected for 2^17 windows at a time, which keeps the arrays in the CPU cache.
SCAN_BITS = 17

MATCH_RANGE_SCHEMA = "fingerprint binary, length bigint, first bigint, last bigint"
SEGMENT_SPAN_TYPE = "struct<start: bigint, size: bigint, length: bigint, home: bigint>"
SEGMENT_SCHEMA = (
    "fingerprint binary, start bigint, length bigint, home bigint, text binary"
)


class BucketingConfig(NamedTuple):
    """Bucketing parameters: `choices` candidate anchors per window and `stretch` windows per bucket's text range."""

    choices: int
    stretch: int


# At the last level each window is its own anchor, so a bucket has only 16 distinct windows and few distinct segments.
BUCKETING_CONFIGS = (
    BucketingConfig(256, 4096),
    BucketingConfig(16, 256),
    BucketingConfig(1, 16),
)


def find_repeats(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    *,
    text: str = "text",
    home_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Add a `repeats` column with the sorted, maximal `[start, end)` spans of repeated bytes."""
    return find_repeats_by_length(
        docs, {"repeats": length}, text=text, home_bytes=home_bytes
    )


def find_repeats_by_length(
    docs: DataFrame,
    lengths: Mapping[str, int],
    *,
    text: str = "text",
    home_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Run `find_repeats` for several lengths, adding one named column each, without extra shuffles of full texts."""
    return _with_repeats(
        docs, lengths, text, home_bytes, docs.drop(*lengths).columns
    ).select("row.*", *lengths)


def remove_repeats(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    *,
    text: str = "text",
    only_passages: bool = False,
) -> DataFrame:
    """Remove repeated spans from each text, or with `only_passages`, just those selected by `filter_passages`.

    Partially removed UTF-8 characters are dropped, as are rows whose entire text is removed.
    """
    annotated_df = _with_repeats(
        docs, {"repeats": length}, text, MAX_BUCKET_BYTES, docs.columns
    )
    if only_passages:
        annotated_df = annotated_df.withColumn(
            "repeats", filter_passages(col("row")[text], "repeats")
        )
    retained_text = arrow_udf(_join_retained_text, "string").asNondeterministic()(
        null_to_empty(col("row")[text]), "repeats"
    )
    cleaned_df = annotated_df.withColumn("remainder", retained_text).filter(
        "remainder != '' OR size(repeats) = 0"
    )
    row = when(
        F.size("repeats") > 0, col("row").withField(f"`{text}`", col("remainder"))
    ).otherwise(col("row"))
    return cleaned_df.select(row.alias("row")).select("row.*")


def filter_passages(text: Column | str, repeats: Column | str) -> Column:
    """Keep the `repeats` with at least `PASSAGE_WORDS` words or `REPEAT_BYTES` bytes, to exclude stock sentences."""

    def filter_spans(data: Column) -> Column:
        def is_passage(span: Column) -> Column:
            size = span["end"] - span["start"]
            span_text = data.substr(
                (span["start"] + 1).cast("int"), size.cast("int")
            ).cast("string")
            return (size >= REPEAT_BYTES) | (
                regexp_count(span_text, lit(WORD_PATTERN)) >= PASSAGE_WORDS
            )

        return F.filter(repeats, is_passage)

    # Wrap the text in a single-element array so that it is encoded once rather than once per span.
    return transform(array(null_to_empty(text).cast("binary")), filter_spans)[0]


def strip_repeated_bytes(text: Column | str, repeats: Column | str) -> Column:
    """Return exactly the bytes of a text that lie outside its `repeats`. The result may not be valid UTF-8."""
    return arrow_udf(_join_retained_bytes, "binary")(null_to_empty(text), repeats)


def _with_repeats(
    docs: DataFrame,
    lengths: Mapping[str, int],
    text: str,
    home_bytes: int,
    columns: list[str],
) -> DataFrame:
    """Return a `row` struct of the given columns, plus one column of repeated spans per length."""
    if min(lengths.values()) < 8:
        raise ValueError(
            f"Repeats must be at least 8 bytes long, not {min(lengths.values())}."
        )
    with corpus_job(docs.sparkSession) as persist:
        weight = f"copies * (n_bytes + {ROW_BYTES})"
        texts, metrics = stage_with_metrics(
            distinct_texts(docs, null_to_empty(text).cast("binary")),
            weight=f"sum({weight})",
        )
        # Salt the join key (with `lane`) for texts whose duplicates exceed an average partition. There are
        # fewer such hot keys than partitions, so they can be broadcast.
        partition_bytes = math.ceil(
            (metrics["weight"] or 1) / get_shuffle_partitions(docs)
        )
        salt_counts = texts.selectExpr(
            "fingerprint", f"least(copies, ceil({weight} / {partition_bytes})) AS lanes"
        )
        hot_keys = broadcast(persist(salt_counts.filter("lanes > 1")))

        texts = texts.withColumn(
            "lengths", lit(sorted(set(lengths.values()))).cast("array<bigint>")
        )
        merged_spans = _merge_match_ranges(
            _match_duplicate_texts(texts).union(
                _find_repeated_windows(texts, BUCKETING_CONFIGS, home_bytes)
            )
        )
        pivot_exprs = {
            name: f"first(spans) FILTER (WHERE length = {length})"
            for name, length in lengths.items()
        }
        spans_by_text = merged_spans.groupBy("fingerprint").agg(*named(**pivot_exprs))
        all_salts = expr("explode(sequence(0L, coalesce(lanes, 1) - 1))")
        spans = persist(
            spans_by_text.join(hot_keys, "fingerprint", "left")
            .withColumn("lane", all_salts)
            .drop("lanes")
        )

    rows = docs.select(
        pack_row(columns), fingerprint(null_to_empty(text)).alias("fingerprint")
    )
    row_salt = expr("coalesce(spark_partition_id() % lanes, 0)")
    rows = rows.join(hot_keys, "fingerprint", "left").withColumn("lane", row_salt)
    # The spans grow with the corpus, so they are never broadcast; a shuffle hash join avoids sorting the texts.
    joined = rows.join(spans.hint("shuffle_hash"), ["fingerprint", "lane"], "left")
    return joined.select(
        "row", *(coalesce(name, array()).alias(name) for name in lengths)
    )


def _match_duplicate_texts(texts: DataFrame) -> DataFrame:
    """Return match ranges covering all windows of the texts that occur more than once."""
    duplicates = texts.withColumn("length", explode("lengths")).filter(
        "copies > 1 AND n_bytes >= length"
    )
    return duplicates.selectExpr(
        "fingerprint", "length", "0L AS first", "n_bytes - length AS last"
    )


def _find_repeated_windows(
    texts: DataFrame, configs: tuple[BucketingConfig, ...], home_bytes: int
) -> DataFrame:
    """Return match ranges covering the repeats in `texts`, which must be materialized and distinct per window length."""
    occurrences = stage(
        _build_candidate_segments(texts, configs[0]).withColumn(
            "piece", fingerprint("text")
        )
    )
    deduplicated = distinct_texts(
        occurrences, col("text"), "length", "home"
    ).withColumn("lengths", array("length"))
    segments, segment_metrics = stage_with_metrics(
        deduplicated, bytes="coalesce(sum(n_bytes), 0)"
    )
    matches = _match_duplicate_texts(segments)
    if finer_configs := configs[1:]:
        bucket_sizes = segments.groupBy("home").agg(F.sum("n_bytes").alias("bytes"))
        oversized_buckets, oversized_metrics = stage_with_metrics(
            bucket_sizes.filter(col("bytes") > home_bytes).select("home")
        )
        if oversized_metrics["rows"]:
            overflow = stage(segments.join(oversized_buckets, "home", "left_semi"))
            matches = matches.union(
                _find_repeated_windows(overflow, finer_configs, home_bytes)
            )
            segments = segments.join(oversized_buckets, "home", "left_anti")

    num_partitions = (
        max(
            min(get_shuffle_partitions(texts), segment_metrics["bytes"] // home_bytes),
            segment_metrics["bytes"] // TASK_BYTES,
        )
        + 1
    )
    partitioned = (
        segments.drop("copies", "lengths")
        .repartition(num_partitions, "home")
        .sortWithinPartitions("length", "home")
    )
    matches = matches.union(
        partitioned.mapInArrow(_find_bucket_matches, MATCH_RANGE_SCHEMA)
    )
    # Merge before the join, so that a segment shared by many texts contributes a single match range to each.
    spans = stage(_merge_match_ranges(matches)).withColumnRenamed(
        "fingerprint", "piece"
    )
    occurrence_spans = occurrences.join(spans, ["piece", "length"]).withColumn(
        "span", explode("spans")
    )
    return occurrence_spans.selectExpr(
        "fingerprint",
        "length",
        "start + span.start AS first",
        "start + span.end - length AS last",
    )


def _build_candidate_segments(texts: DataFrame, routing: BucketingConfig) -> DataFrame:
    """Return `(fingerprint, start, length, home, text)` segments.

    Equal windows are assigned the same bucket, and no window belongs to two segments.
    """
    texts = texts.select("fingerprint", "lengths", "text")
    range_index = f"first DIV {routing.stretch}"
    choose_anchors = partial(_choose_anchors, routing=routing)
    anchors = stage(
        texts.mapInArrow(
            choose_anchors, f"{MATCH_RANGE_SCHEMA}, anchor bigint, times bigint"
        )
    )
    anchor_aggs = named(
        home=f"min(shiftright(xxhash64(fingerprint, length), 1) + {range_index})",
        total="sum(times)",
    )
    anchor_buckets = stage(
        anchors.groupBy("anchor").agg(*anchor_aggs).filter("total > 1").drop("total")
    )

    window_spec = Window.partitionBy("fingerprint").orderBy("length", "first")
    segment_key = expr(f"struct(length, home, {range_index} AS stretch)")
    gap = col("first") - lag("last").over(window_spec)
    continues_previous = (segment_key == lag(segment_key).over(window_spec)) & (
        gap < col("length")
    )
    islands = _assign_island_ids(
        anchors.drop("times").join(anchor_buckets, "anchor"),
        continues_previous,
        window_spec,
    )
    span_expr = (
        "struct(min(first), max(last + length) - min(first), min(length), min(home))"
    )
    # A text has one row per length at which it is a segment, so each row extracts only the spans for its own lengths.
    spans_filter = (
        "filter(spans, span -> array_contains(lengths, span.length)) AS spans"
    )
    texts_with_spans = texts.join(
        _collect_island_spans(
            islands, f"CAST({span_expr} AS {SEGMENT_SPAN_TYPE})", "fingerprint"
        ),
        "fingerprint",
    )
    return texts_with_spans.selectExpr("fingerprint", "text", spans_filter).mapInArrow(
        _extract_segments, SEGMENT_SCHEMA
    )


def _merge_match_ranges(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matched windows into byte spans, returning `(fingerprint, length, spans)`."""
    window_spec = Window.partitionBy("fingerprint", "length").orderBy("first")
    max_previous_end = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    ) + col("length")
    islands = _assign_island_ids(matches, col("first") <= max_previous_end, window_spec)
    return _collect_island_spans(
        islands,
        "struct(min(first) AS start, max(last + length) AS end)",
        "fingerprint",
        "length",
    )


def _assign_island_ids(
    matches: DataFrame, continues_previous: Column, window_spec: WindowSpec
) -> DataFrame:
    """Add a gaps-and-islands ID, `island`, that increments at every row that does not continue the previous one."""
    flagged = matches.withColumn("opens", ~coalesce(continues_previous, lit(False)))
    return flagged.withColumn("island", count_if("opens").over(window_spec))


def _collect_island_spans(islands: DataFrame, span_expr: str, *keys: str) -> DataFrame:
    spans = islands.groupBy(*keys, "island").agg(expr(span_expr).alias("span"))
    return spans.groupBy(*keys).agg(sort_array(collect_list("span")).alias("spans"))


def _choose_anchors(
    batches: Iterable[pa.RecordBatch], routing: BucketingConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["lengths"].flatten().to_numpy()
        row_indices = parent_indices(batch["lengths"].value_lengths().to_numpy())
        for length in np.unique(lengths).tolist():
            yield from _anchored_ranges(
                batch.take(row_indices[lengths == length]), length, routing
            )


def _anchored_ranges(
    texts: pa.RecordBatch, length: int, routing: BucketingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield ranges of windows that share an anchor; `times` counts the anchor's occurrences in the range."""
    num_candidates = min(routing.choices, (length - 7) * 2 // 3 + 1)
    data, offsets = unpack(texts["text"])
    text_boundaries = sorted_distinct(
        np.concatenate((offsets, offsets[1:] - length + 1))
    )
    for base in range(0, len(data) - length + 1, 1 << SCAN_BITS):
        words = sliding_uint64(data[base : base + (1 << SCAN_BITS) + length - 1])
        anchor_positions = _min_hash_positions(
            words, len(words) - length + 1, num_candidates
        )
        chunk_boundaries = text_boundaries[
            slice(
                *np.searchsorted(text_boundaries, (base, base + len(anchor_positions)))
            )
        ]
        edges = sorted_distinct(
            np.concatenate((base + run_offsets(anchor_positions), chunk_boundaries))
        )
        text_indices = np.searchsorted(offsets, edges[:-1], "right") - 1
        in_bounds = edges[:-1] + length <= offsets[text_indices + 1]
        text_indices = text_indices[in_bounds]
        starts = edges[:-1][in_bounds]
        ends = edges[1:][in_bounds]
        anchors = (
            _hash_substrings(
                words, anchor_positions[starts - base], length - num_candidates + 1
            )
            ^ length
        )
        first = starts - offsets[text_indices]
        last = ends - 1 - offsets[text_indices]
        runs = run_offsets(text_indices, anchors, first // routing.stretch)
        run_starts = runs[:-1]
        columns = _build_match_columns(
            texts["fingerprint"].take(text_indices[run_starts]),
            length,
            first[run_starts],
            last[runs[1:] - 1],
        )
        yield pa.record_batch(
            {**columns, "anchor": anchors[run_starts], "times": np.diff(runs)}
        )


def _build_match_columns(
    fingerprints: pa.Array, length: int, first: np.ndarray, last: np.ndarray
) -> dict:
    """Build `MATCH_RANGE_SCHEMA` columns for the `length`-byte windows starting at offsets `first` through `last`."""
    return {
        "fingerprint": fingerprints,
        "length": np.full(len(first), length),
        "first": first,
        "last": last,
    }


def _min_hash_positions(
    words: np.ndarray, num_windows: int, num_candidates: int
) -> np.ndarray:
    """Return each window's minimizer: the lowest-hash position among its first `num_candidates`, leftmost on ties."""
    position_mask = (2 << SCAN_BITS) - 1
    min_keys = (words[: num_windows + num_candidates - 1] * GOLDEN_RATIO_64).view(
        np.int64
    ) & ~position_mask | np.arange(num_windows + num_candidates - 1)
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step
    return min_keys & position_mask


def _hash_substrings(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size` bytes at each start offset. A collision only causes a window to be indexed unnecessarily."""
    hashes = words[starts + size - 8]
    for offset in range(0, size - 8, 8):
        hashes = splitmix64(hashes) + words[starts + offset]
    return splitmix64(hashes).view(np.int64)


def _extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = unpack(batch["text"])
        text_indices = parent_indices(batch["spans"].value_lengths().to_numpy())
        starts, sizes, lengths, buckets = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        for chunk in bounded_slices(sizes, SLICE_BYTES):
            segments = pack_binary(
                data[
                    concat_ranges(
                        offsets[text_indices[chunk]] + starts[chunk], sizes[chunk]
                    )
                ],
                lengths_to_offsets(sizes[chunk]),
            )
            columns = [
                batch["fingerprint"].take(text_indices[chunk]),
                starts[chunk],
                lengths[chunk],
                buckets[chunk],
                segments,
            ]
            yield pa.record_batch(
                columns, ["fingerprint", "start", "length", "home", "text"]
            )


def _find_bucket_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Index each length separately: segments for two lengths may come from the same position and would match each other.
    for length, buckets in groupby(
        iter_group_batches(batches, "length", "home"),
        lambda bucket: bucket["length"][0].as_py(),
    ):
        buffer, buffered_bytes = [], 0
        for bucket in buckets:
            buffer.append(bucket)
            buffered_bytes += pc.sum(bucket["n_bytes"]).as_py() + len(bucket)
            if buffered_bytes >= INDEX_BYTES:
                yield _find_long_matches(pa.concat_batches(buffer), length)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _find_long_matches(pa.concat_batches(buffer), length)


def _find_long_matches(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = unpack(segments["text"])
    is_repeated = RunLengthIndex(data, offsets).matching_statistics(length) == length
    starts, ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    first = starts - offsets[segment_indices]
    last = ends - 1 - offsets[segment_indices]
    return pa.record_batch(
        _build_match_columns(
            segments["fingerprint"].take(segment_indices), length, first, last
        )
    )


def _iter_retained_chunks(texts: pa.Array, repeats: pa.Array) -> Iterator[list[bytes]]:
    for text, spans in zip(
        texts.cast(pa.large_binary()), repeats.to_pylist(), strict=True
    ):
        data = text.as_py()
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(data),
        ]
        yield [data[start:end] for start, end in batched(boundaries, 2)]


def _join_retained_bytes(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _iter_retained_chunks(texts, repeats)), pa.binary())


def _join_retained_text(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    retained_texts = (
        "".join(chunk.decode(errors="ignore") for chunk in chunks)
        for chunks in _iter_retained_chunks(texts, repeats)
    )
    return pa.array(retained_texts, pa.string())
