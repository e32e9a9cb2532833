"""Test the output of each pipeline stage, and that the pipeline and every report handle empty tables."""

import inspect
from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document_rows,
    mutate_text,
    load_reference_tokenizer,
    random_text,
    words_of,
    write_documents,
)
from tests.support.compare import assert_rows_equal
from tidegraph.llm import queries

CLEAN = range(60)
JUNK = range(60, 90)
COPIES = range(90, 94)
QUOTING = range(94, 97)
EDGE_CASE_DOC_IDS = range(97, 97 + len(EDGE_CASE_TEXTS))


def test_each_stage_produces_expected_output(spark, tmp_path):
    random = Random(1)
    clean = [random_text(random, 20_000 if doc_id == 5 else 150) for doc_id in CLEAN]
    passage = random_text(random, 100)
    # Synthetic, deliberately corrupted text.
    junk = [random_text(random, 80).replace(" ", "$$$ ") for _ in JUNK]
    duplicates = [
        clean[0],
        clean[0].upper().lower(),
        mutate_text(random, clean[1], 1),
        mutate_text(random, clean[5], 50),
    ]
    texts_with_passage = [
        f"{random_text(random, 100)} {passage} {random_text(random, 100)}"
        for _ in QUOTING
    ]
    rows = document_rows(
        [*clean, *junk, *duplicates, *texts_with_passage, *EDGE_CASE_TEXTS],
        sources=("a", "b", "c", None),
    )
    rows += [rows[7], (None, random_text(random, 150), None, None, None)]
    labels = [(doc_id, int(doc_id in CLEAN), None) for doc_id in [*CLEAN, *JUNK]] + [
        (None, None, None),
        (7, 1, 0),
    ]
    data_dir = write_documents(tmp_path, documents=rows, labels=labels)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, support.with_clashing_columns(docs), data_dir).write.parquet(
            f"{data_dir}/{name}"
        )
        docs = spark.read.parquet(f"{data_dir}/{name}")
        results.append(docs.collect())
    filtered, deduplicated, trimmed, mixed, encoded = results

    def count_doc_ids(result):
        return Counter(
            row.doc_id for row in result if row.doc_id not in EDGE_CASE_DOC_IDS
        )

    def count_words(result):
        return sum(len(words_of(row.text)) for row in result)

    assert all(
        list(result[0].asDict()) == support.DOCUMENT_COLUMNS for result in results[:-1]
    )
    assert count_doc_ids(filtered) == Counter([*CLEAN, *COPIES, *QUOTING, 7, None])
    assert (
        count_doc_ids(deduplicated)
        == count_doc_ids(trimmed)
        == Counter([*CLEAN, *QUOTING, None])
    )
    assert all(row.text == clean[row.doc_id] for row in trimmed if row.doc_id in CLEAN)
    assert all(
        row.n_chars == len(row.text) and passage[:50] not in row.text
        for row in trimmed + mixed
        if row.text
    )
    assert count_words(mixed) == pytest.approx(1.5 * count_words(trimmed), abs=2)
    tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER)
    expected = [(row.doc_id, tokenizer.encode(row.text).ids) for row in mixed]
    assert_rows_equal([(row.doc_id, row.ids) for row in encoded], expected)
    assert all(row.round_trips for row in encoded)
    assert_rows_equal(corpus_pipeline.run(spark, data_dir), encoded)


def test_removes_shared_passages_just_over_fifty_words_and_preserves_clean_texts(spark):
    random = Random(2)
    passages = [random_text(random, n_words) for n_words in range(51, 61)]
    clean = [random_text(random, 200) for _ in range(40)]
    boilerplate = random_text(random, 45)
    clean += [f"{random_text(random, 60)} {boilerplate}" for _ in range(3)]
    assert (
        200
        < len(boilerplate.encode())
        < min(len(passage.encode()) for passage in passages)
        < 400
    )
    contexts = [
        (f"{random_text(random, 60)}{marker}", f"{marker}{random_text(random, 60)}")
        for marker in "12"
        for _ in passages
    ]
    texts_with_passage = [
        f"{prefix} {passage} {suffix}"
        for (prefix, suffix), passage in zip(contexts, passages * 2, strict=True)
    ]
    trimmed_df = corpus_pipeline.cut_repeats(
        spark, support.documents(spark, document_rows(clean + texts_with_passage)), ""
    )
    assert_rows_equal(
        trimmed_df.select("doc_id", "text"),
        enumerate([*clean, *map("".join, contexts)]),
    )


REPORTS = [
    report
    for _, report in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(report).parameters) == ["spark", "data_dir"]
]


@pytest.mark.parametrize(
    "report", [*REPORTS, corpus_pipeline.run], ids=lambda report: report.__name__
)
def test_empty_tables_return_empty_results(spark, tmp_path, report):
    assert report(spark, write_documents(tmp_path)).collect() == []
