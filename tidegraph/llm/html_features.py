"""Feature extraction for the block labeller: each block's tag path, hashed bag of words and numeric features."""

import math
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidegraph.llm.arrays import parent_indices
from tidegraph.llm.html_blocks import (
    BLOCK_TAGS,
    CONTENT_ROLES,
    BOILERPLATE_ROLES,
    HEADINGS,
    ROLES,
    Page,
    subtree_text_lengths,
)
from tidegraph.llm.words import split_words, string_hashes

# Maps informative tags to feature categories. Tags such as `nav` and `article` are encoded as roles instead.
TAG_KINDS = {
    "h1": "headline",
    **dict.fromkeys(sorted(HEADINGS - {"h1"}), "heading"),
    "p": "paragraph",
    "a": "link",
    **dict.fromkeys(("li", "dd", "dt"), "item"),
    **dict.fromkeys(("td", "th", "caption"), "cell"),
    **dict.fromkeys(("blockquote", "pre", "figure"), "exhibit"),
    **dict.fromkeys(("small", "time", "label", "address"), "remark"),
}

# Declared roles and class-name hints are separate features. An element is `disputed` if a class suggests
# boilerplate (the `furniture` feature) while its tag or another class suggests content.
ROLE_FEATURES = (*ROLES, "furniture")
HINT_FEATURES = (*(f"{role}?" for role in ROLE_FEATURES), "disputed")
PATH_FEATURES = (*dict.fromkeys(TAG_KINDS.values()), *ROLE_FEATURES, *HINT_FEATURES)
PATH_BITS = {name: 1 << index for index, name in enumerate(PATH_FEATURES)}
BOILERPLATE_BITS = PATH_BITS["furniture"] | PATH_BITS["furniture?"]

# Headings that start a comment section, in English, German, French and Spanish.
TITLE_TAGS = HEADINGS - {"h1"}
COMMENT_WORDS_REGEX = "(?:comments?|repl(?:y|ies)|responses?|thoughts?|kommentare?|commentaires?|comentarios?)"
COMMENT_HEADING_PATTERN = re.compile(
    rf"(?:\d+|no|one) {COMMENT_WORDS_REGEX}(?: (?:on|to) .*)?|(?:readers?'? |user |your |leave a )?{COMMENT_WORDS_REGEX}(?: \(?\d+\)?)?:?",
    re.IGNORECASE,
)

LANDMARKS = ("article", "main", "headline")
WORD_BUCKETS = 32
NUM_NUMERIC_FEATURES = 14
NUM_FEATURES = len(PATH_BITS) + NUM_NUMERIC_FEATURES + WORD_BUCKETS


def block_paths(page: Page) -> np.ndarray:
    """Return a bitmask per block, combining the `PATH_BITS` of all its enclosing elements."""
    paths = [0]
    for tag, role, hints, parent in page.elements[1:]:
        paths.append(paths[parent] | _element_bits(tag, role, hints))
    return np.array([paths[block.element] for block in page.blocks], np.int64)


def block_features(pages: Sequence[Page]) -> np.ndarray:
    """Return a feature matrix with `NUM_FEATURES` columns and one row per block of `pages`, in order."""
    texts = pa.array(
        [block.text for page in pages for block in page.blocks], pa.string()
    )
    if not len(texts):
        return np.empty((0, NUM_FEATURES), np.float32)
    paths = [block_paths(page) for page in pages]
    numeric_features = [
        row
        for page, path in zip(pages, paths, strict=True)
        for row in _numeric_features(page, path)
    ]
    words = split_words(pc.utf8_lower(texts))
    buckets = (string_hashes(words.vocabulary) % WORD_BUCKETS).astype(np.int64)[
        words.ids
    ]
    bucket_counts = np.bincount(
        parent_indices(words.counts) * WORD_BUCKETS + buckets,
        minlength=len(texts) * WORD_BUCKETS,
    )
    path_vectors = np.concatenate(paths)[:, None] >> np.arange(len(PATH_BITS)) & 1
    word_vectors = bucket_counts.reshape(-1, WORD_BUCKETS) / (words.counts[:, None] + 4)
    return np.hstack((path_vectors, numeric_features, word_vectors), dtype=np.float32)


@lru_cache(4096)
def _element_bits(tag: str, role: str | None, hints: tuple[str, ...]) -> int:
    features = [
        TAG_KINDS.get(tag),
        role,
        *(f"{hint}?" for hint in hints),
        role in BOILERPLATE_ROLES and "furniture",
    ]
    if any(hint in BOILERPLATE_ROLES for hint in hints):
        features.append(
            "disputed"
            if any(other in CONTENT_ROLES for other in (role, *hints))
            else "furniture?"
        )
    return sum(PATH_BITS[name] for name in set(features) if name)


def _find_headline_parent(page: Page) -> int | None:
    """Return the parent index of the first `h1` outside boilerplate. An `h1` in a sidebar or menu is the site name."""
    in_boilerplate = [False]
    for tag, role, hints, parent in page.elements[1:]:
        if tag == "h1" and not in_boilerplate[parent]:
            return parent
        in_boilerplate.append(
            in_boilerplate[parent]
            or _element_bits(tag, role, hints) & BOILERPLATE_BITS > 0
        )
    return None


def _numeric_features(page: Page, paths: np.ndarray) -> Iterator[tuple[float, ...]]:
    """Yield each block's length, link density, end punctuation, DOM position and page landmark features."""
    parents = [element.parent for element in page.elements]
    text_lengths = subtree_text_lengths(page)
    headline_parent = _find_headline_parent(page)
    under_headline_parent = [False]
    nearest_block = [0]
    disputed_share = [0.0]
    for index, (tag, role, hints, parent) in enumerate(page.elements[1:], 1):
        under_headline_parent.append(
            parent == headline_parent or under_headline_parent[parent]
        )
        nearest_block.append(index if tag in BLOCK_TAGS else nearest_block[parent])
        disputed = _element_bits(tag, role, hints) & PATH_BITS["disputed"]
        disputed_share.append(
            text_lengths[index] / max(text_lengths[0], 1)
            if disputed
            else disputed_share[parent]
        )
    landmark_bits = int(np.bitwise_or.reduce(paths[paths & BOILERPLATE_BITS == 0]))
    landmark_flags = [
        landmark_bits & (PATH_BITS[name] | PATH_BITS.get(f"{name}?", 0)) > 0
        for name in LANDMARKS
    ]
    last_descendant = list(range(len(parents)))
    for index in range(len(parents) - 1, 0, -1):
        last_descendant[parents[index]] = max(
            last_descendant[parents[index]], last_descendant[index]
        )

    previous, comment_range = 0, range(0)
    for text, enclosing_element, link_share in page.blocks:
        element = nearest_block[enclosing_element]
        container = parents[element]
        steps_up, steps_down, current = 0, 0, container
        while previous != current:
            if previous > current:
                previous = parents[previous]
                steps_up = steps_up + 1
            else:
                current = parents[current]
                steps_down = steps_down + 1
        previous = container
        if (
            link_share < 0.5
            and page.elements[element].tag in TITLE_TAGS
            and COMMENT_HEADING_PATTERN.fullmatch(text)
        ):
            section = container
            while section and text_lengths[section] == text_lengths[element]:
                section = parents[section]
            comment_range = range(
                section, max(last_descendant[section] + 1, comment_range.stop)
            )
        yield (
            min(math.log(len(text)), 7) / 3 - 1,
            link_share,
            text[-1] in ".!?",
            min(steps_up, 4) / 2,
            min(steps_down, 4) / 2,
            text_lengths[container] / text_lengths[0],
            text_lengths[parents[container]] / text_lengths[0],
            "article" in (page.elements[element].role, page.elements[container].role),
            under_headline_parent[element],
            disputed_share[enclosing_element],
            enclosing_element in comment_range,
            *landmark_flags,
        )
