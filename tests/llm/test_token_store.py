"""Test the token store's perfect hash, raw shard files and lookups by key."""

import zlib
from array import array
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, load_reference_tokenizer, random_text
from tests.support.compare import assert_rows_equal
from tests.support.tables import frame
from tidegraph.llm import queries, token_store
from tidegraph.llm.perfect_hash import get_bucket_indices, find_pilots, get_slot_indices
from tidegraph.llm.text_encoder import text_encoder
from tidegraph.llm.token_store import TokenStore, write_token_store
from tidegraph.llm.vocabulary import read_tokenizer

COMBINING_MARKS = "\N{COMBINING ACUTE ACCENT}\N{COMBINING CEDILLA}"
FRAGMENTS = [
    *"aZ1 \n'.,!$%&-/;?<>|éÉßÿİΣ漢\x1c\x85\xa0",
    *COMBINING_MARKS,
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def encode():
    return text_encoder(read_tokenizer(queries.WORD_TOKENIZER), "I")


@pytest.fixture(scope="module")
def texts():
    random = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(random, 50_000),
        *(random_text(random, 30) for _ in range(200)),
    ]
    return dict(
        zip(random.sample(range(-(10**17), 10**17), len(texts)), texts, strict=True)
    )


@pytest.fixture(scope="module")
def store(spark, texts, tmp_path_factory):
    docs = support.with_clashing_columns(
        frame(spark, texts.items(), "doc_id long, text string")
    )
    path = f"{tmp_path_factory.mktemp('stores')}/with space"
    return write_token_store(docs, path, queries.WORD_TOKENIZER, 1, shards=3)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100, 50_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.arange(size) * 7919 - 5
    assert sorted(
        get_slot_indices(keys, find_pilots(keys)[get_bucket_indices(keys, size)], size)
    ) == list(range(size))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20).map("".join)
)
def test_per_word_encoding_matches_reference_tokenizer(encode, library, text):
    texts = [text, "", text[::-1]]
    encoded = [
        array("I", packed).tolist() for packed in encode(pa.array(texts)).to_pylist()
    ]
    assert encoded == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_shards_contain_only_token_ids_in_key_order(store, texts, library):
    assert len(store.shards) == 3
    stored_ids = np.concatenate(
        [
            np.fromfile(f"{store.path}/{shard['file']}", "<u2")
            for shard in store.shards.values()
        ]
    )
    assert stored_ids.tolist() == [
        token
        for key in sorted(texts)
        for token in [*library.encode(texts[key] or "").ids, 1]
    ]


def test_point_lookup_works_without_spark(store, texts, library):
    reopened = TokenStore(store.path)
    assert all(
        reopened.get(key).tolist() == [*library.encode(text or "").ids, 1]
        for key, text in texts.items()
    )
    assert all(reopened.get(key) is None for key in range(300))


def test_batch_lookup_reads_keys_through_index(spark, store, texts):
    lookup_keys = [*list(texts)[:12], next(iter(texts))]
    result_df = store.read(
        frame(spark, [(key,) for key in [*lookup_keys, None, 3]], "doc_id long")
    )
    assert_rows_equal(
        result_df.select("key", "ids"),
        [(key, store.get(key).tolist()) for key in lookup_keys],
    )


def test_stores_rows_with_null_and_duplicate_keys(spark, tmp_path):
    rows = [(2, "b"), (None, "last"), (1, "a a"), (2, "b"), (3, None)]
    docs = frame(spark, rows, "doc_id long, text string")
    store = write_token_store(
        docs, f"file:{tmp_path}/store", queries.BYTE_TOKENIZER, 70_000
    )
    ids = {
        text: [
            *load_reference_tokenizer(queries.BYTE_TOKENIZER).encode(text or "").ids,
            70_000,
        ]
        for _, text in rows
    }
    expected = [
        (1, 0, ids["a a"]),
        (2, 3, ids["b"]),
        (2, 5, ids["b"]),
        (3, 7, ids[None]),
        (None, 8, ids["last"]),
    ]
    assert_rows_equal(store.read_all(spark).select("key", "start", "ids"), expected)
    with pytest.raises(FileExistsError):
        write_token_store(docs, store.path, queries.BYTE_TOKENIZER, 1)


def test_failed_write_can_be_retried_but_unrelated_directory_is_rejected(
    spark, tmp_path, monkeypatch
):
    def write_store(text, path):
        return write_token_store(
            frame(spark, [(1, text)], "doc_id long, text string"),
            path,
            queries.BYTE_TOKENIZER,
            9,
        )

    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(token_store, "_by_part")
        write_store("from the stopped write", str(tmp_path / "store"))
    store = write_store("", str(tmp_path / "store"))
    assert_rows_equal(store.read_all(spark).select("key", "ids"), [(1, [9])])
    with pytest.raises(FileExistsError):
        write_store("", str(tmp_path))


def test_path_without_scheme_resolves_to_default_filesystem(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        token_store, "qualified_path", lambda _, path: f"file:{tmp_path}/default/{path}"
    )
    write_token_store(
        frame(spark, [(1, "a")], "doc_id long, text string"),
        "store",
        queries.BYTE_TOKENIZER,
        9,
    )
    assert len(list(tmp_path.glob("default/store/ids/*.bin"))) == 1


def test_report_returns_offsets_and_checksums(spark, sample, library):
    expected, offset = [], 0
    for row in sorted(sample["documents"]):
        ids = np.array([*library.encode(row.text or "").ids, 1], "<u4")
        expected.append((row.doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert_rows_equal(queries.token_store(spark, sample.folder), expected)
