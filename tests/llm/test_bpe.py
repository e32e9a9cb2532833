"""Test the streaming BPE encoder and decoder against the `tokenizers` library."""

import hashlib
import json
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document_rows,
    documents,
    load_reference_tokenizer,
    random_text,
)
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tidegraph.llm import bpe, queries
from tidegraph.llm.bpe_stream import (
    ByteBpe,
    StreamDecoder,
    StreamEncoder,
    sufficient_lookahead,
)
from tidegraph.llm.vocabulary import BYTE_TO_UNICODE, read_tokenizer

FRAGMENTS = [
    *"abl1 \n\t'.!é漢🙂²𐐀\x1c\x85\xa0",
    chr(0x88F),
    "'ll",
    "'re",
    "'s",
    "  ",
    "<|endoftext|>",
    "<|end",
    "====",
]


@pytest.fixture(scope="module")
def tables():
    return bpe.load_bpe(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer(queries.BYTE_TOKENIZER)


def feed_in_chunks(transducer, data, chunk_size):
    outputs = [
        transducer.feed(data[start : start + chunk_size])
        for start in range(0, len(data), chunk_size)
    ]
    return [*outputs, transducer.feed(data[:0], final=True)]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
        "".join
    ),
    st.integers(1, 30),
)
def test_encoder_matches_reference_for_any_chunk_size(
    tables, library, text, chunk_size
):
    assert (
        np.concatenate(feed_in_chunks(StreamEncoder(tables), text, chunk_size)).tolist()
        == library.encode(text).ids
    )


@pytest.mark.parametrize(
    "alphabet", ["etaoinshr", "=", "-=_", "ÃÂ", " ", "0123456789", "漢字かな"]
)
def test_encoder_streams_long_word_in_constant_memory(tables, library, alphabet):
    text = "".join(Random(1).choices(alphabet, k=20_000))
    encoder = StreamEncoder(tables)
    ids = []
    for start in range(0, len(text), 700):
        ids += encoder.feed(text[start : start + 700]).tolist()
        assert len(encoder.unfinished) + len(encoder.undecided) < tables.window
    assert ids + encoder.feed("", final=True).tolist() == library.encode(text).ids


def test_lookahead_covers_merge_chain_where_last_letter_determines_first_token():
    letters = "abcdefghijklmnopqrstuvwxyz"
    merges = [[letters[i], letters[i + 1]] for i in reversed(range(len(letters) - 1))]
    config = json.loads(read_tokenizer(queries.BYTE_TOKENIZER)) | {"added_tokens": []}
    tokens = [*BYTE_TO_UNICODE, *map("".join, merges)]
    config["model"] |= {
        "merges": merges,
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
    }
    chain_bpe = ByteBpe(json.dumps(config))
    reference = Tokenizer.from_str(json.dumps(config))
    assert reference.encode(letters).ids[0] != reference.encode(letters[:-1]).ids[0]
    assert chain_bpe.lookahead == len(letters) - 1
    for text, chunk_size in product((letters * 5, letters[:-1] * 5), (1, 7)):
        assert (
            np.concatenate(
                feed_in_chunks(StreamEncoder(chain_bpe), text, chunk_size)
            ).tolist()
            == reference.encode(text).ids
        )


def test_rejects_non_streamable_tokenizers():
    with pytest.raises(ValueError, match="earlier ones"):
        sufficient_lookahead([["ab", "a"], ["a", "b"]])
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_bpe(queries.WORD_TOKENIZER)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(90, 260) | st.integers(0, 50_300), max_size=30),
    st.integers(1, 5),
)
def test_decoder_matches_reference_for_arbitrary_ids(tables, library, ids, chunk_size):
    decoded = feed_in_chunks(
        StreamDecoder(tables.token_bytes), np.array(ids, np.int32), chunk_size
    )
    assert "".join(decoded) == library.decode(ids, skip_special_tokens=False)


def test_columns_round_trip(spark, tables, library):
    rows = (
        document_rows(
            [*EDGE_CASE_TEXTS, random_text(Random(2), 40_000), "a<|endoftext|>b"]
        )
        * 2
    )
    docs = support.with_clashing_columns(documents(spark, rows)).withColumn(
        "ids", bpe.encode("text", tables)
    )
    expected = [
        (row[0], library.encode(row[1] or "").ids, row[1] or "") for row in rows
    ]
    assert_rows_equal(docs.select("doc_id", "ids", bpe.decode("ids", tables)), expected)
    edge_case_df = frame(
        spark, [(None,), ([],), ([64, None, -1, 99_999, 65],)], "ids array<int>"
    )
    assert_rows_equal(
        edge_case_df.select(bpe.decode("ids", tables)), [("",), ("",), ("ab",)]
    )


def test_round_trip_uses_single_python_udf_evaluation(spark, tables, library, capsys):
    rows = document_rows([*EDGE_CASE_TEXTS, random_text(Random(3), 40_000)]) * 2
    docs = support.with_clashing_columns(documents(spark, rows))
    round_trip_df = docs.select(
        "doc_id", bpe.round_trip("text", tables).alias("trip")
    ).select("doc_id", "trip.*")
    round_trip_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert_rows_equal(
        round_trip_df,
        [(row[0], library.encode(row[1] or "").ids, row[1] or "") for row in rows],
    )


def test_report_contains_digests_of_ids_and_text(spark, sample, library):
    def build_expected_row(row):
        ids = library.encode(row.text or "").ids
        hash_inputs = ",".join(map(str, ids)), row.text or ""
        return (
            row.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    assert_rows_equal(
        queries.bpe_round_trip(spark, sample.folder),
        list(map(build_expected_row, sample["documents"])),
    )
