"""Weighted mixing of data sources with exact word budgets, using built-in Spark functions.

Each document gets a pseudorandom sort key from a hash of its id and text. A source is sampled in key order,
repeating until its word budget is reached: zero or more full epochs, then a partial epoch whose last
document is truncated to fit. No global sort is needed. Keys are uniformly distributed, so equal-width
key ranges partition even the largest source evenly, and only the per-range totals are aggregated
across tasks. Results are deterministic regardless of partitioning.

A null text has no words and is never sampled. A null source is treated as a separate source. Rows with null
or duplicate ids are ordinary documents; those with the same id and text are interchangeable. Input columns
may share a name with a result column: `mix_sources` returns them unchanged. Word counts cover the full
text regardless of length, and empty input produces an empty mix.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    get,
    least,
    lit,
    regexp_count,
    shiftright,
    split,
    struct,
    when,
)

from tidegraph.functions.chance import random_bits
from tidegraph.functions.expressions import named
from tidegraph.llm.corpus import (
    corpus_job,
    null_to_empty,
    get_shuffle_partitions,
    pack_row,
)
from tidegraph.llm.words import WORD_PATTERN
from tidegraph.plans.lineage import stage
from tidegraph.plans.numbering import number_rows

# Each source's key space is split into about this many ranges per shuffle partition.
RANGES_PER_PARTITION = 8
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def assign_round_robin_weights(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Return `(source, weight)`, assigning `weights` round-robin to the sources in code point order, nulls last."""
    with corpus_job(docs.sparkSession) as materialize:
        sources, _ = number_rows(
            docs.select("source").distinct(), [col("source").asc_nulls_last()], "place"
        )
        weight = get(
            lit([float(weight) for weight in weights]),
            (col("place") % len(weights)).cast("int"),
        )
        return materialize(sources.select("source", weight.alias("weight")))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 4.0,
    *,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return `(key, source, size, source_size, target, taken)` per row: `size` words available, `taken` sampled.

    The total budget, `scale` times the corpus word count, is split among the sources in proportion to
    the `(source, weight)` table; unlisted sources have zero weight. Each target is capped at `max_epochs`
    times the source's size, and the excess is redistributed to the other sources by weight.
    """
    with corpus_job(docs.sparkSession) as materialize:
        sized_docs = stage(_add_sampling_columns(docs, key, seed, col(key).alias("id")))
        mix_plan = _add_sampled_word_counts(
            sized_docs,
            stage(_compute_range_budgets(sized_docs, weights, scale, max_epochs)),
        )
        return materialize(
            mix_plan.select(
                col("id").alias(key),
                "origin.source",
                "size",
                "source_size",
                "target",
                "taken",
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 4.0,
    *,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by `plan_mix`, emitting each row of `docs` once per time it is sampled.

    At most one row per source has its text truncated, after the last word that fits the budget.
    """
    with corpus_job(docs.sparkSession) as materialize:
        budgets = materialize(
            _compute_range_budgets(
                _add_sampling_columns(docs, key, seed), weights, scale, max_epochs
            )
        )
    mix_plan = _add_sampled_word_counts(
        _add_sampling_columns(docs, key, seed, pack_row(docs.columns)), budgets
    ).filter("taken > 0")
    copies = mix_plan.selectExpr(
        "row", "size", "explode(sequence(taken, 1, -size)) AS words"
    )
    truncated_text = array_join(
        F.slice(split("row.text", WORD_END), 1, col("words").cast("int")), ""
    )
    row = when(
        expr("words < size"), col("row").withField("text", truncated_text)
    ).otherwise(col("row"))
    return copies.select(row.alias("row")).select("row.*")


def _add_sampling_columns(
    docs: DataFrame, key: str, seed: int, *passthrough_cols: Column
) -> DataFrame:
    """Return `(*passthrough_cols, origin, size, draw, range)`. `origin` wraps the source for null-safe joins."""
    range_bits = (RANGES_PER_PARTITION * get_shuffle_partitions(docs)).bit_length()
    sized_docs = docs.select(
        *passthrough_cols,
        struct("source").alias("origin"),
        regexp_count(null_to_empty("text"), lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
        random_bits(seed, key, "text").alias("draw"),
    )
    return sized_docs.withColumn("range", shiftright("draw", 64 - range_bits))


def _compute_range_budgets(
    sized_docs: DataFrame, weights: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    """Return `(origin, range, words_before, source_size, target)` for every non-empty key range."""
    range_totals = stage(
        sized_docs.groupBy("origin", "range").agg(F.sum("size").alias("words"))
    )
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        range_totals.groupBy("origin")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights, "origin", "left")
    )
    targets = _allocate_source_targets(
        stage(sources.fillna({"weight": 0.0})), scale, max_epochs
    )
    words_before = F.sum("words").over(
        Window.partitionBy("origin").orderBy("range")
    ) - col("words")
    return range_totals.select(
        "origin", "range", words_before.alias("words_before")
    ).join(targets, "origin")


def _allocate_source_targets(
    sources: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    """Return `(origin, source_size, target)` by water-filling.

    The words per unit of weight increase until no additional source reaches its cap.
    """
    if scale < 0 or max_epochs <= 0:
        raise ValueError(
            "The scale must not be negative, and max_epochs must be positive."
        )
    word_cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    prev_capped_count = None
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * words_per_weight >= word_cap)
        flagged_sources = sources.withColumns({"limit": word_cap, "full": is_capped})
        totals = flagged_sources.agg(
            *named(
                full="count_if(full)",
                negative="count_if(weight < 0)",
                words="sum(source_size)",
                spent="sum(if(full, limit, 0))",
                open_weight="sum(if(full, 0, weight))",
            )
        ).first()
        if totals.negative:
            raise ValueError("Weights must not be negative.")
        if totals.full == prev_capped_count or not totals.open_weight:
            return sources.select(
                "origin",
                "source_size",
                least(word_cap, col("weight") * words_per_weight).alias("target"),
            )
        words_per_weight = max(
            words_per_weight, (scale * totals.words - totals.spent) / totals.open_weight
        )
        prev_capped_count = totals.full


def _add_sampled_word_counts(sized_docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add `taken`, the number of words sampled from each document.

    A document's offset is the word count of all earlier ranges plus the preceding documents in its own range.
    """
    cumulative_window = (
        Window.partitionBy("origin", "range")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start_offset = (
        col("words_before") + F.sum("size").over(cumulative_window) - col("size")
    )
    budget = F.round("target").cast("bigint")
    with_offsets = sized_docs.join(budgets, ["origin", "range"]).withColumns(
        {"start": start_offset, "budget": budget}
    )
    sampled_words_expr = "size * (budget DIV source_size) + greatest(0, least(size, budget % source_size - start))"
    return with_offsets.withColumn(
        "taken", expr(f"if(size = 0, 0, {sampled_words_expr})")
    )
