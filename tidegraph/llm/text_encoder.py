"""Encode text as token IDs using any tokenizer file supported by the `tokenizers` library."""

import json
import re
from array import array
from collections.abc import Callable
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidegraph.llm.arrays import lengths_to_offsets, pack_binary, unpack
from tidegraph.llm.vocabulary import BYTE_TO_UNICODE, WordCache
from tidegraph.llm.words import split_words

# Normalizers and pre-tokenizers of tokenizers that lowercase text, drop whitespace and merge bytes within words.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# For words matching this pattern, the steps above only lowercase the letters and split off trailing punctuation.
LATIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:;?]*)$"
LOWER_LATIN = re.compile("[a-zß-öø-ÿ]+")


def text_encoder(definition: str, type_code: str) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes each text as a packed `type_code` array of token IDs, without special tokens.

    If the tokenizer handles each word independently, words are deduplicated per batch, frequent words are
    cached, and plain Latin words are passed directly to the model. This fast path produces identical IDs.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode_text(text: str) -> bytes:
        return array(
            type_code, tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def encode_word_part(part: str) -> bytes:
        if not LOWER_LATIN.fullmatch(part):
            return encode_text(part)
        byte_level_text = (
            part
            if part.isascii()
            else part.encode().decode("latin-1").translate(BYTE_TO_UNICODE)
        )
        return array(
            type_code, [token.id for token in model.tokenize(byte_level_text)]
        ).tobytes()

    if _supports_wordwise_encoding(json.loads(definition)):
        return partial(_encode_by_words, memo=WordCache(encode_word_part))
    return lambda texts: pa.array(map(encode_text, texts.to_pylist()), pa.binary())


def _encode_by_words(texts: pa.Array, memo: WordCache) -> pa.Array:
    def encode_parts(parts: pa.Array) -> pa.Array:
        dict_array = parts.dictionary_encode()
        packed_ids = list(
            map(memo.__getitem__, dict_array.dictionary.to_numpy(zero_copy_only=False))
        )
        return pa.array(packed_ids, pa.binary()).take(dict_array.indices)

    words = split_words(texts)
    letters, punctuation = pc.extract_regex(words.vocabulary, LATIN_WORD).flatten()
    base_words = pc.coalesce(pc.utf8_lower(letters), words.vocabulary)
    suffixes = punctuation.fill_null("")
    data, offsets = unpack(
        pc.binary_join_element_wise(
            encode_parts(base_words), encode_parts(suffixes), b""
        ).take(words.ids)
    )
    return pack_binary(data, offsets[lengths_to_offsets(words.counts)])


def _supports_wordwise_encoding(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == WORD_SPLITTERS
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )
