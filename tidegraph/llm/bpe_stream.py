"""A streaming byte-level BPE encoder and decoder whose memory use does not grow with the input length."""

import codecs
import json
import re
import sys
from array import array
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import tokenizers

from tidegraph.llm.arrays import run_offsets, unpack
from tidegraph.llm.vocabulary import BYTE_TO_UNICODE, WordCache

# The byte-level pre-tokenization regex, with placeholders for the letter, number and whitespace classes.
PRETOKENIZE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
MAX_CONTRACTION_LENGTH = len("'re")
NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")

NO_MERGE = sys.maxsize


class ByteBpe:
    """Lookup tables parsed from a byte-level BPE tokenizer's JSON. Raises ValueError for other tokenizer types."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        self.byte_ids = [vocab[char] for char in BYTE_TO_UNICODE]
        self.ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self.merged_ids = [vocab[left + right] for left, right in merges]
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * (self.lookahead + max(map(len, vocab)))

        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.longest_special = max(map(len, self.special_ids), default=1)

        char_to_byte = {char: byte for byte, char in enumerate(BYTE_TO_UNICODE)}
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token, token_id in (vocab | self.special_ids).items()
        }
        self.token_bytes = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        )

        # Python regexes are much faster without code points above U+FFFF, which most texts do not contain.
        char_classes = {
            name: _code_points(pattern) for name, pattern in CHARACTER_CLASSES.items()
        }
        self._basic_pieces = _compile_pretokenize_pattern(char_classes, 0xFFFF)
        self._all_pieces = _compile_pretokenize_pattern(char_classes, sys.maxunicode)

    def pieces(self, text: str) -> list[str]:
        """Split `text` into pre-tokens, each of which is merged independently."""
        return (
            self._all_pieces if NON_BMP_PATTERN.search(text) else self._basic_pieces
        ).findall(text)

    def merge(self, data: bytes) -> list[int]:
        """Return the token ids of `data`, assuming no input follows. Pairs are merged by rank, leftmost first."""
        get_rank = self.ranks.get
        ids = [self.byte_ids[byte] for byte in data]
        ranks = [get_rank(pair, NO_MERGE) for pair in pairwise(ids)]
        while ranks and (min_rank := min(ranks)) != NO_MERGE:
            pos = ranks.index(min_rank)
            merged_id = ids[pos] = self.merged_ids[min_rank]
            del ids[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((ids[pos - 1], merged_id), NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged_id, ids[pos + 1]), NO_MERGE)
        return ids


def sufficient_lookahead(merges: list[list[str]]) -> int:
    """Return a lookahead in bytes such that further input cannot change a token followed by that many bytes.

    Future input affects earlier tokens only through a chain of merges of increasing rank, each consuming
    the token to the left of the previous one (Berglund and van der Merwe, 2023). `max_lookback[token]` is
    how many bytes before the future input that token can start while it is still unstable.
    """
    max_lookback = {}
    for left, right in merges:
        if left + right in max_lookback or any(
            len(part) > 1 and part not in max_lookback for part in (left, right)
        ):
            raise ValueError(
                f"Every merge must make a new token of earlier ones, unlike {left!r} + {right!r}."
            )
        max_lookback[left] = max_lookback[left + right] = max(
            max_lookback.get(left, 0), max_lookback.get(right, 0) + len(left)
        )
    return max(max_lookback.values(), default=0)


class StreamEncoder:
    """Incrementally encodes chunks of text, emitting each token id as soon as it is stable.

    Between chunks it buffers a few characters not yet assigned to a pre-token, and less than one `window`
    of bytes from an incomplete pre-token. After a `final` chunk it can be reused for the next text.
    """

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.undecided, self.unfinished = "", b""
        self._packed_ids = WordCache(
            lambda pretoken: self._advance(pretoken.encode(), closed=True)[0]
        )

    def feed(self, chunk: str, final: bool = False) -> np.ndarray:
        """Consume `chunk` and return the token ids that are now stable."""
        *segments, tail = self.bpe.specials.split(self.undecided + chunk)
        packed = []
        for text, special_token in batched(segments, 2):
            packed += self._close(self.bpe.pieces(text)), array(
                "i", [self.bpe.special_ids[special_token]]
            )
        if final:
            packed.append(self._close(self.bpe.pieces(tail)))
            self.undecided = ""
        else:
            packed.append(self._leave_open(tail))
        return np.frombuffer(b"".join(packed), np.int32)

    def _leave_open(self, text: str) -> bytes:
        # The trailing characters could be the prefix of a special token.
        safe_end = max(0, len(text) - self.bpe.longest_special + 1)
        pretokens = self.bpe.pieces(text[:safe_end])
        pending = pretokens.pop() if pretokens else ""
        if len(pending) == 1 and pretokens[-1:] == ["'"]:
            pending = pretokens.pop() + pending
        packed = self._close(pretokens)
        if len(pending) > MAX_CONTRACTION_LENGTH:
            # Two characters are enough for the regex to resume matching the same kind of pre-token.
            stable_ids, self.unfinished = self._advance(
                self.unfinished + pending[:-2].encode(), closed=False
            )
            packed = packed + stable_ids
            pending = pending[-2:]
        self.undecided = pending + text[safe_end:]
        return packed

    def _close(self, pretokens: list[str]) -> bytes:
        """Return the packed ids of complete pre-tokens. The first one completes any buffered partial pre-token."""
        head = b""
        if pretokens and self.unfinished:
            head, self.unfinished = self._advance(
                self.unfinished + pretokens.pop(0).encode(), closed=True
            )
        return head + b"".join(map(self._packed_ids.__getitem__, pretokens))

    def _advance(self, data: bytes, closed: bool) -> tuple[bytes, bytes]:
        """Encode one pre-token with a sliding window. Return the packed stable ids and the remaining bytes."""
        bpe, ids, consumed = self.bpe, array("i"), 0
        while len(data) - consumed > (bpe.window if closed else bpe.lookahead):
            start = consumed
            end = min(len(data), consumed + bpe.window)
            for token_id in bpe.merge(data[start:end]):
                token_end = consumed + len(bpe.token_bytes[token_id].as_py())
                if token_end > end - bpe.lookahead:
                    break
                ids.append(token_id)
                consumed = token_end
            if end == len(data):
                break
        if not closed:
            return ids.tobytes(), data[consumed:]
        ids.fromlist(bpe.merge(data[consumed:]))
        return ids.tobytes(), b""


class StreamDecoder:
    """Incrementally decodes chunks of token ids, buffering up to three bytes of an incomplete UTF-8 character.

    Invalid byte sequences are replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, token_bytes: pa.Array):
        self.token_bytes = token_bytes
        self.incomplete = b""

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Consume `ids` and return the characters that are now complete."""
        valid_ids = ids[(ids >= 0) & (ids < len(self.token_bytes))]
        data = self.incomplete + unpack(self.token_bytes.take(valid_ids))[0].tobytes()
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self.incomplete = data[consumed:]
        return text


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    uses_standard_split = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if "merges" not in model or not uses_standard_split or any(unsupported_options):
        raise ValueError(
            "Only byte-level BPE with the standard split pattern and no normaliser can be streamed."
        )


def _code_points(char_class: str) -> np.ndarray:
    """Return a character class's code points per `tokenizers`, whose Unicode version may differ from Python's."""
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    class_filter = tokenizers.normalizers.Replace(
        tokenizers.Regex(f"[^{char_class}]+"), ""
    )
    matched = "".join(
        class_filter.normalize_str(all_chars[start : start + 0x10000])
        for start in range(0, len(all_chars), 0x10000)
    )
    return np.frombuffer(matched.encode("utf-32-le"), "<u4")


def _compile_pretokenize_pattern(
    char_classes: dict[str, np.ndarray], max_code_point: int
) -> re.Pattern:
    class_ranges = {
        name: _to_regex_ranges(code_points[code_points <= max_code_point])
        for name, code_points in char_classes.items()
    }
    return re.compile(PRETOKENIZE_PATTERN.format(**class_ranges))


def _to_regex_ranges(code_points: np.ndarray) -> str:
    offsets = run_offsets(code_points - np.arange(len(code_points)))
    return "".join(
        f"\\U{code_points[start]:08x}-\\U{code_points[end - 1]:08x}"
        for start, end in pairwise(offsets)
    )
