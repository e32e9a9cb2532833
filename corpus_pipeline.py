"""Pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages
but the last return the documents table schema; extra input columns are dropped regardless of their
names. Empty input produces empty output, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from tidegraph.llm import bpe
from tidegraph.llm.corpus import CORPUS_SETTINGS, null_to_empty
from tidegraph.llm.jaccard_join import drop_near_duplicates
from tidegraph.llm.mixing import assign_round_robin_weights, mix_sources
from tidegraph.llm.quality_classifier import filter_high_quality
from tidegraph.llm.queries import (
    BYTE_TOKENIZER,
    MIX_EPOCHS,
    MIX_SCALE,
    SOURCE_WEIGHTS,
    train_on_labels,
)
from tidegraph.llm.repeat_removal import PASSAGE_BYTES, remove_repeats
from tidegraph.llm.tables import read_table
from tidegraph.plans.layout import session_settings
from tidegraph.plans.lineage import LoopState

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.5 by a classifier trained on the labels table in `sf_dir`.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return filter_high_quality(
        docs, train_on_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group; null ids sort last.

    Texts that are null or contain no words never match other documents and are kept once per id.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages longer than 50 words or 400 bytes, and drop documents that become empty.

    A passage is a span covered by 200-byte substrings that occur at least twice. Shorter boilerplate is kept.
    Null, empty and shorter texts are unchanged. Text in duplicate rows counts as repeated.
    """
    return _update_char_counts(
        remove_repeats(docs.select(DOCUMENT_COLUMNS), PASSAGE_BYTES, only_passages=True)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source up to its word budget. A document sampled twice yields two rows with the same id.

    A null source is assigned its weight last. Texts that are null or contain no words are never sampled.
    Duplicate rows are counted separately.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return _update_char_counts(
        mix_sources(
            docs,
            assign_round_robin_weights(docs, SOURCE_WEIGHTS),
            MIX_SCALE,
            MIX_EPOCHS,
        )
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `(doc_id, lang, source, ids, n_tokens, round_trips)`.

    Null text yields no token ids. `round_trips` is true if decoding the ids reproduces the text.
    """
    round_trip_col = bpe.round_trip("text", bpe.load_bpe(BYTE_TOKENIZER)).alias("trip")
    return docs.select("doc_id", "lang", "source", "text", round_trip_col).select(
        "doc_id",
        "lang",
        "source",
        "trip.ids",
        size("trip.ids").cast("bigint").alias("n_tokens"),
        (col("trip.decoded") == null_to_empty("text")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_dedup", drop_near_copies),
    ("repeat_removal", cut_repeats),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    loop_state = LoopState()
    for _, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        with session_settings(spark, CORPUS_SETTINGS):
            docs, _ = loop_state.advance(stage_df, staged=True)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )
