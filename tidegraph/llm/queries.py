"""Predefined report queries that apply each corpus operator to its full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    expr,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tidegraph.llm import bpe
from tidegraph.llm.conversation_trie import build_prefix_trie
from tidegraph.llm.corpus import corpus_job, null_to_empty
from tidegraph.llm.digests import member_digests
from tidegraph.llm.embedding_dedup import near_duplicate_vectors
from tidegraph.llm.exact_dedup import find_duplicate_groups
from tidegraph.llm.html_extraction import fit_block_labeller, extract_main_text
from tidegraph.llm.jaccard_join import find_near_duplicate_groups
from tidegraph.llm.licenses import scan_licenses
from tidegraph.llm.mixing import assign_round_robin_weights, plan_mix
from tidegraph.llm.periodic_runs import find_runs, most_repeated_run
from tidegraph.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    quality_score,
)
from tidegraph.llm.quality_rules import evaluate_quality
from tidegraph.llm.repeat_removal import (
    PASSAGE_BYTES,
    REPEAT_BYTES,
    find_repeats_by_length,
    strip_repeated_bytes,
    filter_passages,
)
from tidegraph.llm.tables import read_table
from tidegraph.llm.token_store import write_token_store
from tidegraph.plans.lineage import new_checkpoint_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

SOURCE_WEIGHTS = [5, 2, 1]
MIX_SCALE = 1.5
MIX_EPOCHS = 2


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard similarity of at least 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE
    words AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1 : i + 5], ' '))) AS shingle
        FROM words WHERE len(words) > 0),
    sizes AS MATERIALIZED (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 75 * (x.size + y.size - common)),
    reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other),
    components AS (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size
FROM components LEFT JOIN sizes USING (doc_id)
"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the base rule and its language and source's fences."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).drop(
        "n_lines", "n_shouted", "n_letterless"
    )


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back through its index, and report their offsets and checksums."""
    docs = read_table(spark, data_dir, "documents")
    store = write_token_store(
        docs, new_checkpoint_path(spark, "tokens"), WORD_TOKENIZER, END_ID
    )
    stored_df = store.read_all(spark, packed=True)
    return stored_df.selectExpr(
        "key AS doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report digests of each document's byte-level BPE token IDs and of the text they decode to."""
    round_trip_col = bpe.round_trip("text", bpe.load_bpe(BYTE_TOKENIZER)).alias("trip")
    encoded_df = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip_col)
        .select("doc_id", "trip.*")
    )
    digests_df = encoded_df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
    with corpus_job(spark) as materialize:
        return materialize(digests_df)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences declared in each document, their most restrictive terms, and the matching sentences."""
    return scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to a data mix of 150% of the corpus, capped at two epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_SCALE, MIX_EPOCHS
    )
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained with one third of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(
        "text", train_on_labels(docs, read_table(spark, data_dir, "labels"))
    )
    scored_df = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", expr("int(score >= 0.5)"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's near-duplicate edges and group within its label, using a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages_df = read_table(spark, data_dir, "pages")
    texts_df = pages_df.select(
        "page_id",
        "url",
        extract_main_text("html", fit_block_labeller(pages_df)).alias("text"),
    )
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes covered by duplicated 400-byte substrings, and a digest of the remaining text.

    `n_removed_passages` is the number of bytes removed by the pipeline, which also detects shorter passages of over 50 words.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_repeats_by_length(
        docs, {"repeats": REPEAT_BYTES, "shorter": PASSAGE_BYTES}
    ).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        _count_covered_bytes("repeats").alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2(strip_repeated_bytes("text", "repeats"), 256).alias("kept_sha256"),
        _count_covered_bytes(filter_passages("text", "shorter")).alias(
            "n_removed_passages"
        ),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring ASCII case, and the row that deduplication retains."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
        AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       text_sha256
FROM hashed WINDOW copies AS (PARTITION BY text_sha256)
"""


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, its most repeated run, and digests of its runs and collapsed text."""
    serialized_runs_sql = "concat_ws('', transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, char(10))))"
    # Normalise whitespace. Single spaces are already normalised, so the pattern skips them.
    normalized_text = trim(
        regexp_replace(null_to_empty("collapsed"), r"\s{2,}|[\x09-\x0D]", " ")
    )
    runs_df = find_runs(docs.select("doc_id", "text")).withColumn(
        "best", most_repeated_run("runs")
    )
    return runs_df.select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        expr("1000 * best.length DIV best.period AS exponent_milli"),
        sha2(expr(serialized_runs_sql), 256).alias("runs_sha256"),
        sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def build_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Report each node of the conversation prefix trie with its counts and a digest of the members that end at it."""
    trie = build_prefix_trie(turns, conversations)
    node_keys = ["conv_id", "depth"]
    joined_df = trie.nodes.join(
        member_digests(trie.ends, node_keys, "member"), node_keys, "left"
    )
    return joined_df.select(
        *trie.nodes.columns, coalesce("sha256", sha2(lit(""), 256)).alias("ends_sha256")
    )


def train_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality model on the labelled documents, excluding the held-out split."""
    train_labels_df = (
        labels.filter(~_is_held_out())
        .select("doc_id", col("quality").alias("label"))
        .distinct()
    )
    # The labels grow with the corpus, so they are never broadcast; a shuffle hash join avoids sorting the texts.
    train_df = (
        docs.filter(~_is_held_out())
        .select("doc_id", "text")
        .join(train_labels_df.hint("shuffle_hash"), "doc_id")
    )
    return fit_quality_model(train_df)


def _count_covered_bytes(spans: Column | str) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 3 <=> 1")
