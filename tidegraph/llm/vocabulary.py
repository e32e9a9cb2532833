"""Tokenizer files in the JSON format of the `tokenizers` library."""

import os
from collections.abc import Callable
from pathlib import Path

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at U+0100.
PRINTABLE_BYTES = [
    *range(ord("!"), ord("~") + 1),
    *range(ord("¡"), ord("¬") + 1),
    *range(ord("®"), ord("ÿ") + 1),
]
OTHER_BYTES = sorted(set(range(256)) - set(PRINTABLE_BYTES))
BYTE_TO_UNICODE = "".join(
    chr(256 + OTHER_BYTES.index(byte) if byte in OTHER_BYTES else byte)
    for byte in range(256)
)

CACHE_MAX_ENTRIES = 650_000
CACHE_MAX_KEY_LENGTH = 40
CACHE_RESET_THRESHOLD = 10 * CACHE_MAX_ENTRIES


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file as a JSON string. Relative paths are resolved against `TOKENIZER_DIR`, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


class WordCache(dict):
    """A bounded, dict-like cache of `encode` results for frequent words.

    Frequent words tend to appear early, so a full cache rejects new entries instead of evicting. It is
    cleared only every `CACHE_RESET_THRESHOLD` rejections, in case the word distribution has drifted.
    """

    __slots__ = ("encode", "turned_away")

    def __init__(self, encode: Callable):
        super().__init__()
        self.encode, self.turned_away = encode, 0

    def __missing__(self, word: str | bytes) -> bytes:
        ids = self.encode(word)
        if len(self) < CACHE_MAX_ENTRIES and len(word) <= CACHE_MAX_KEY_LENGTH:
            self[word] = ids
        else:
            self.turned_away += 1
            if self.turned_away % CACHE_RESET_THRESHOLD == 0:
                self.clear()
        return ids
