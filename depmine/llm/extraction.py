"""Main text extraction from web pages, using a conditional random field (CRF) over each page's block tree.

Each node is labelled as content, boilerplate, or a frame that contains both the article and other elements.
Parent-child potentials let a short line inherit the label of its article, and a long comment that of its thread.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from depmine.llm.arrays import segment_bounds
from depmine.llm.crf import TreeCRF, Forest, fit_crf
from depmine.llm.fitting import collect_sample
from depmine.llm.frames import add_computed_columns, text_column
from depmine.llm.html_tree import extract_page_features, parse_page

BOILERPLATE, CONTENT, FRAME = STATES = range(3)
BLOCK_SEPARATOR = "\n\n"

L2_PENALTY = 1.0
TRAINING_STEPS = 120


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 1_500, max_bytes: int = 16 << 20
) -> TreeCRF:
    """Train the CRF on a sample of (html, main_text) rows, limited to `max_pages` and `max_bytes`.

    A page block is labelled as content if it matches one of the blank-line-separated blocks of main_text. Nulls are
    treated as empty strings. A model trained on no pages extracts nothing.
    """
    texts = labelled_pages.select(
        text_column("html").alias("html"), text_column("main_text").alias("main_text")
    )
    sample = collect_sample(texts, max_pages, max_bytes)
    pages = list(map(parse_page, sample["html"].to_pylist()))
    is_main = []
    for page, main_text in zip(pages, sample["main_text"].to_pylist()):
        main_block_texts = {
            " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
        }
        is_main += [text in main_block_texts for text in page.texts]
    forest, block_indices = extract_page_features(pages)
    states = _label_nodes(forest, block_indices[np.array(is_main, bool)])
    return fit_crf(forest, states, len(STATES), L2_PENALTY, TRAINING_STEPS)


def extract_main_text(pages: DataFrame, model: TreeCRF) -> DataFrame:
    """Add a `text` column with the main text extracted from `html`, replacing any column of that name.

    Blocks with a content probability above 0.5 are joined by blank lines in document order, with character references
    decoded and whitespace collapsed. Null or empty HTML, or a page with no such block, produces an empty string.
    Malformed markup is parsed on a best-effort basis.
    """
    return add_computed_columns(
        pages,
        [text_column("html")],
        lambda html_pages: {"text": extract_texts_from_html(html_pages, model)},
        "text string",
    )


def extract_texts_from_html(html_pages: pa.Array, model: TreeCRF) -> list[str]:
    """Return the main text of each page."""
    pages = list(map(parse_page, html_pages.to_pylist()))
    forest, block_indices = extract_page_features(pages)
    is_content = model.infer(forest).marginals[block_indices, CONTENT] > 0.5
    page_masks = np.split(
        is_content, segment_bounds([len(page.texts) for page in pages])[1:-1]
    )
    return [
        BLOCK_SEPARATOR.join(compress(page.texts, mask))
        for page, mask in zip(pages, page_masks)
    ]


def _label_nodes(forest: Forest, main_block_indices: np.ndarray) -> np.ndarray:
    """Label nodes with main text CONTENT, or FRAME if above its lowest common ancestor, and the rest BOILERPLATE."""
    n_main, is_main = np.zeros((2, len(forest.parents)), np.int64)
    n_main[main_block_indices] = is_main[main_block_indices] = 1
    for nodes in reversed(forest.levels()[1:]):
        np.add.at(n_main, forest.parents[nodes], n_main[nodes])
    states = np.where(n_main > 0, CONTENT, BOILERPLATE)

    roots = np.maximum.accumulate(
        np.where(forest.depths == 0, np.arange(len(states)), 0)
    )
    is_common_ancestor = (
        (n_main > 0) & (n_main == n_main[roots]) & (forest.depths > 0) & (is_main == 0)
    )
    states[forest.parents[is_common_ancestor]] = FRAME
    return states
