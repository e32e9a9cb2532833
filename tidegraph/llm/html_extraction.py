"""Main-text extraction with a recurrent block labeller (based on Leonhardt, Anand and Khosla, 2020).

Each page is split into leaf blocks (`html_blocks`), each block is encoded as a feature vector of its tag
path and hashed words (`html_features`), and a bidirectional LSTM (`bilstm`) classifies every block in the
sequence. The labeller is trained on a bounded sample (`html_lessons`); extraction then processes
every page in full, without a shuffle.

Malformed markup never raises an error. Pages that are null, empty or have no main text produce an empty string,
and empty input produces empty output. Rows are processed independently, so duplicate rows give duplicate results
and other columns are ignored. If the input has no usable pages, the labeller is trained on synthetic layouts only.
"""

from collections.abc import Sequence
from itertools import batched, chain, compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tidegraph.functions.chance import uniform
from tidegraph.llm import bilstm
from tidegraph.llm.arrays import bounded_slices
from tidegraph.llm.corpus import map_texts
from tidegraph.llm.html_blocks import Page, parse_page
from tidegraph.llm.html_features import NUM_FEATURES, block_features
from tidegraph.llm.html_lessons import (
    Composer,
    parse_synthetic_example,
    infer_labels_from_markup,
    augment_markup,
)

SAMPLE_PAGES = 300
SYNTHETIC_PAGES = 1500
SYNTHETIC_SNIPPETS = 150
FEATURE_BATCH_PAGES = 100
EPOCHS = 7
EMBEDDING_DIM = 32
HIDDEN_DIM = 16

# Target number of blocks per inference batch of pages.
BATCH_BLOCKS = 20_000


def fit_block_labeller(
    pages: DataFrame,
    *,
    html: str = "html",
    sample_pages: int = SAMPLE_PAGES,
    seed: int = 0,
) -> bilstm.Weights:
    """Train the labeller on at most `sample_pages` full pages, sampled by content hash regardless of size."""
    hashed = pages.select(uniform(seed, html).alias("draw"), col(html).alias("html"))
    sample = hashed.filter(col("draw") * pages.count() < sample_pages).dropna()
    return fit_on_sample(
        [row.html for row in sorted(sample.distinct().collect())[:sample_pages]], seed
    )


def fit_on_sample(sample: list[str], seed: int = 0) -> bilstm.Weights:
    """Train on the sample pages whose markup identifies the main text, plus synthetic layouts built from sample words."""
    py_rng = Random(seed)
    np_rng = np.random.default_rng(seed)
    parsed_pages = [
        (page, infer_labels_from_markup(page)) for page in map(parse_page, sample)
    ]
    labelled_pages = [
        (page, labels) for page, labels in parsed_pages if labels is not None
    ]
    content_blocks = (
        page.blocks if labels is None else compress(page.blocks, labels)
        for page, labels in parsed_pages
    )
    composer = Composer(
        [
            word
            for blocks in content_blocks
            for block in blocks
            for word in block.text.split()
        ],
        py_rng,
    )
    synthetic_pages = (
        parse_synthetic_example(composer.page()) for _ in range(SYNTHETIC_PAGES)
    )
    training_pages = chain(
        labelled_pages,
        (
            (augment_markup(page, labels, py_rng), labels)
            for page, labels in chain(labelled_pages, synthetic_pages)
        ),
        (
            parse_synthetic_example(composer.snippet())
            for _ in range(SYNTHETIC_SNIPPETS)
        ),
    )

    examples = []
    for batch in batched(training_pages, FEATURE_BATCH_PAGES):
        pages, labels = zip(*batch, strict=True)
        examples += zip(
            np.split(block_features(pages), np.cumsum(_count_blocks(pages))[:-1]),
            labels,
            strict=True,
        )
    weights = bilstm.initial_weights(NUM_FEATURES, EMBEDDING_DIM, HIDDEN_DIM, np_rng)
    bilstm.train(weights, examples, EPOCHS, np_rng)
    return weights


def extract_main_text(html: Column | str, labeller: bilstm.Weights) -> Column:
    """Return the blocks classified as main text, in document order and separated by blank lines."""

    def extract_batch(documents: pa.Array) -> pa.Array:
        pages = [parse_page(document) for document in documents.to_pylist()]
        batch_slices = bounded_slices(_count_blocks(pages), BATCH_BLOCKS)
        labels = chain.from_iterable(
            label_blocks(pages[batch_slice], labeller) for batch_slice in batch_slices
        )
        main_blocks = (
            compress(page.blocks, mask)
            for page, mask in zip(pages, labels, strict=True)
        )
        return pa.array(
            ["\n\n".join(block.text for block in blocks) for blocks in main_blocks],
            pa.string(),
        )

    return map_texts(html, extract_batch, "string")


def label_blocks(pages: list[Page], labeller: bilstm.Weights) -> list[np.ndarray]:
    """Return a boolean mask of the main-text blocks for each page."""
    lengths = _count_blocks(pages)
    return np.split(
        bilstm.ForwardPass(labeller, block_features(pages), lengths).scores > 0,
        np.cumsum(lengths)[:-1],
    )


def _count_blocks(pages: Sequence[Page]) -> np.ndarray:
    return np.array([len(page.blocks) for page in pages])
