"""Column functions for byte-level BPE encoding and decoding. Neither requires a shuffle.

Token ids match the `tokenizers` library without added special tokens, truncation or padding; a special
token that appears in the text is encoded as its id. The streaming encoder and decoder in `bpe_stream`
process input in chunks, so even an arbitrarily long word needs only one window of working memory.

Rows are processed independently: duplicate rows give duplicate results and other columns are ignored.
Null or empty text produces no ids, and an empty DataFrame produces an empty DataFrame.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tidegraph.llm.arrays import lengths_to_offsets
from tidegraph.llm.bpe_stream import ByteBpe, StreamDecoder, StreamEncoder
from tidegraph.llm.corpus import map_texts
from tidegraph.llm.vocabulary import read_tokenizer

CHUNK_SIZE = 1 << 16


def load_bpe(path: str) -> ByteBpe:
    """Load a tokenizer file and compute its lookahead. Executors do not need access to the file."""
    return ByteBpe(read_tokenizer(path))


def encode(text: Column | str, bpe: ByteBpe) -> Column:
    """Encode text as an `array<int>` of token ids. Null or empty text gives an empty array."""
    return map_texts(text, _batch_encoder(bpe), "array<int>")


def decode(ids: Column | str, bpe: ByteBpe) -> Column:
    """Decode token ids to text. A null array gives an empty string; null and unknown ids are skipped."""
    return arrow_udf(_batch_decoder(bpe), "string")(ids)


def round_trip(text: Column | str, bpe: ByteBpe) -> Column:
    """Return a struct of the token `ids` and the text `decoded` from them. Both are empty for null text.

    This uses one Python worker per task, whereas selecting the results of both `encode` and `decode` uses two.
    """
    encode_batch = _batch_encoder(bpe)
    decode_batch = _batch_decoder(bpe)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = encode_batch(texts)
        return pa.StructArray.from_arrays([ids, decode_batch(ids)], ["ids", "decoded"])

    return map_texts(text, round_trip_batch, "struct<ids: array<int>, decoded: string>")


def _batch_encoder(bpe: ByteBpe) -> Callable[[pa.Array], pa.Array]:
    encoders = []

    def encode_batch(texts: pa.Array) -> pa.Array:
        # Create the encoder lazily in the task, so all its batches share one cache of frequent pre-tokens.
        if not encoders:
            encoders.append(StreamEncoder(bpe))
        ids = [
            np.concatenate(_feed_in_chunks(encoders[0], text))
            for text in texts.to_pylist()
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(row_ids) for row_ids in ids]), np.concatenate(ids)
        )

    return encode_batch


def _batch_decoder(bpe: ByteBpe) -> Callable[[pa.Array], pa.Array]:
    decoder = StreamDecoder(bpe.token_bytes)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        ids_by_row = np.split(id_lists.flatten().fill_null(-1).to_numpy(), end_offsets)[
            :-1
        ]
        return pa.array(
            ("".join(_feed_in_chunks(decoder, row_ids)) for row_ids in ids_by_row),
            pa.string(),
        )

    return decode_batch


def _feed_in_chunks(
    codec: StreamEncoder | StreamDecoder, data: str | np.ndarray
) -> list:
    starts = range(0, len(data) or 1, CHUNK_SIZE)
    return [
        codec.feed(data[start : start + CHUNK_SIZE], final=start == starts[-1])
        for start in starts
    ]
