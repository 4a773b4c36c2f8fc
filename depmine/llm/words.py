"""Tokenize batches of text into words, represented as 64-bit hashes."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from depmine.llm.arrays import (
    GOLDEN_GAMMA,
    segment_bounds,
    uint64_windows,
    segment_positions,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Byte translation table that lowercases A-Z and maps ASCII whitespace to a space, the word delimiter.
WORD_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode(),
    (string.ascii_lowercase + " " * len(string.whitespace)).encode(),
)

BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts. The words of text i are hashes[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray

    def of(self, text_idx: int) -> np.ndarray:
        """Return the word hashes of the text at the given index."""
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]


def hash_words(
    texts: Sequence[bytes], translation_table: bytes = WORD_NORMALIZATION_TABLE
) -> HashedWords:
    """Apply the translation table, split on spaces and hash each word. Every byte of a word contributes to its hash."""
    joined = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(joined, np.uint8) != ord(" ")
    word_bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = word_bounds[::2]
    lengths = word_bounds[1::2] - word_bounds[::2]
    blocks = uint64_windows(joined)

    def hash_blocks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        masked_blocks = (
            blocks[positions] & BYTE_PREFIX_MASKS[np.minimum(n_remaining, 8)]
        )
        return mix64(mix64(masked_blocks) + n_remaining.view(np.uint64))

    hashes = hash_blocks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_blocks)
    offsets = 8 * segment_positions(n_extra_blocks) + 8
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(starts[word_idx] + offsets, lengths[word_idx] - offsets),
    )
    return HashedWords(
        hashes,
        np.searchsorted(starts, segment_bounds([len(text) + 1 for text in texts])),
    )


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash per word n-gram, in order."""
    ngrams = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[offset : offset + len(ngrams)]
    return mix64(ngrams)
