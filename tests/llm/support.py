"""Helpers for building small test corpora. All texts are synthetic, either handwritten or generated from a seed."""

import os
import re
from random import Random

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tests.support.tables import arrow_table, frame
from tidegraph.llm.tables import SCHEMAS

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SYLLABLES = "ka lo mi nu pe ra si to vu we ä ñé".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "a\x00b  c\x1fd",
    "Ünï çödé 漢字 🙂",
    "x" * 3000,
]

# Intermediate and output column names used by the operators, for testing name collisions.
CLASHING_NAMES = "row size kept score fingerprint identity member group fences counts ids first words range id".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: Random, num_words: int) -> str:
    def random_word() -> str:
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(
            [""] * 12 + [",", ".", ".\n"]
        )

    return " ".join(random_word() for _ in range(num_words))


def mutate_text(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"z{rng.randrange(10**6)}"
    return " ".join(words)


def document_rows(texts, sources=("web",), lang="en") -> list[tuple]:
    return [
        (doc_id, text, lang, sources[doc_id % len(sources)], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def documents(spark, rows):
    return frame(spark, rows, SCHEMAS["documents"])


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in [*CLASHING_NAMES, "dotted.name"])
    )


def clashing_columns_survive(rows) -> bool:
    return all(
        row[name] == name for row in rows for name in [*CLASHING_NAMES, "dotted.name"]
    )


def write_documents(output_dir, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def min_component_labels(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
