"""Find documents that contain an exact or approximate match of a benchmark item.

An item that allows k edits is split into k + 1 n-grams, so any passage within that distance contains at least one of
them unchanged. One scan of the corpus finds all exact n-gram matches, and Myers' bit-parallel algorithm computes the
edit distance around each match. No passage within the maximum distance is missed, and the corpus is not shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from depmine.llm.frames import add_computed_columns, temp_column_name, text_column
from depmine.llm.words import HashedWords, hash_ngrams, hash_words

# The benchmark is indexed and sent to the executors in blocks of about this size.
BLOCK_BYTES = 16 << 20

# Byte translation table that maps non-alphanumeric ASCII characters to a space, the word separator.
LETTERS_AND_DIGITS = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)
OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"

# In scripts that are written without spaces, each character counts as a word.
UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
) -> DataFrame:
    """Add a `leaks` column listing the benchmark items (item_id, distance) that match a passage of each row's `text`.

    A passage matches an item of n words if their word-level edit distance (insertions, deletions and substitutions) is
    at most `error_rate` * n. Case, spacing and punctuation are ignored. Items (item_id, text) that are null or have
    fewer than `min_words` words are skipped to avoid false positives; null or empty texts match nothing. Items with the
    same id, including null, are reported once with their minimum distance. Any existing `leaks` column is replaced.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be at least 0 and below 1, and min_words positive"
        )
    items_df = benchmark_df.select(
        "item_id", text_column("text").alias("text")
    ).distinct()
    n_bytes = items_df.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / BLOCK_BYTES)
    leak_type = f"array<struct<item_id: {items_df.schema['item_id'].dataType.simpleString()}, distance: int>>"

    temp_columns = [temp_column_name() for _ in range(n_blocks)]
    for block_id, name in enumerate(temp_columns):
        block = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).toArrow()
        index = NgramIndex(
            block["item_id"].to_pylist(),
            tokenize_words(block["text"]),
            error_rate,
            min_words,
        )
        docs_df = add_computed_columns(
            docs_df,
            [text_column("text")],
            partial(_search_index, index=index, name=name),
            f"{name} {leak_type}",
        )

    matches_df = docs_df.withColumn("leaks", sort_array(concat(*temp_columns))).drop(
        *temp_columns
    )
    dedup_expr = "filter(leaks, (leak, place) -> place = 0 OR NOT leak.item_id <=> leaks[place - 1].item_id)"
    return matches_df.withColumn("leaks", expr(dedup_expr))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
) -> DataFrame:
    """Drop the rows flagged by find_contamination and return the rest unchanged."""
    wrapped_df = docs_df.select(struct("*").alias("row"), "text")
    return (
        find_contamination(wrapped_df, benchmark_df, error_rate, min_words)
        .where(size("leaks") == 0)
        .select("row.*")
    )


def tokenize_words(texts: pa.Array | pa.ChunkedArray) -> HashedWords:
    """Split texts into case-folded alphanumeric words and hash them."""
    normalised = pc.replace_substring_regex(texts, OTHER_SEPARATORS, " ")
    normalised = pc.replace_substring_regex(normalised, UNSPACED_SCRIPTS, r" \0 ")
    return hash_words(
        [text.casefold().encode() for text in normalised.to_pylist()],
        LETTERS_AND_DIGITS,
    )


def least_distance(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text (Myers, 1999).

    A column of the edit matrix is stored as two bit vectors that mark its +1 and -1 vertical deltas.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


class NgramIndex:
    """An index of benchmark item n-grams, sorted by hash."""

    def __init__(
        self, item_ids: list, items: HashedWords, error_rate: float, min_words: int
    ) -> None:
        self._item_ids, self._items = item_ids, items
        n_words = np.diff(items.bounds)
        self._budgets = np.floor(n_words * error_rate + 1e-9).astype(np.int64)

        hashes, postings, self._lengths = [], [], set()
        for item_idx in np.flatnonzero(n_words >= min_words):
            n_ngrams = self._budgets[item_idx] + 1
            for start, stop in pairwise(
                np.arange(n_ngrams + 1) * n_words[item_idx] // n_ngrams
            ):
                hashes.append(
                    hash_ngrams(items.of(item_idx)[start:stop], stop - start)[0]
                )
                postings.append((item_idx, start))
                self._lengths.add(int(stop - start))
        order = np.argsort(np.array(hashes, np.uint64))
        self._hashes = np.array(hashes, np.uint64)[order]
        self._origins = np.array(postings, np.int64)[order]

        # Prefilter with a sparse bitmap of hash prefixes to skip the binary search for nearly all corpus positions.
        self._shift = 64 - (len(hashes).bit_length() + 5)
        self._occupied = np.zeros(1 << (64 - self._shift), bool)
        self._occupied[self._hashes >> self._shift] = True

    def search(self, texts: HashedWords) -> list[list[tuple]]:
        """Return, for each text, the (id, distance) of every item that matches within its maximum edit distance."""
        matches: list[list[tuple]] = [[] for _ in texts.bounds[1:]]
        for (text_idx, item_idx), starts in self._hits(texts).items():
            pattern, max_edits, words = (
                self._items.of(item_idx).tolist(),
                int(self._budgets[item_idx]),
                texts.of(text_idx),
            )
            intervals = _merge_intervals(
                (max(start - max_edits, 0), start + len(pattern) + max_edits)
                for start in sorted(starts)
            )
            distance = min(
                least_distance(pattern, words[start:stop].tolist())
                for start, stop in intervals
            )
            if distance <= max_edits:
                matches[text_idx].append((self._item_ids[item_idx], distance))
        return matches

    def _hits(self, texts: HashedWords) -> dict[tuple[int, int], set[int]]:
        """Return candidate start offsets in words per (text, item), assuming no edits before the matched n-gram."""
        hits = defaultdict(set)
        for length in self._lengths:
            ngrams = hash_ngrams(texts.hashes, length)
            positions = np.flatnonzero(
                self._occupied[(ngrams >> self._shift).view(np.int64)]
            )
            lower, upper = (
                np.searchsorted(self._hashes, ngrams[positions], side)
                for side in ("left", "right")
            )
            text_indices = np.searchsorted(texts.bounds, positions, "right") - 1
            is_match = (lower < upper) & (
                positions + length <= texts.bounds[text_indices + 1]
            )
            offsets = positions - texts.bounds[text_indices]
            for text_idx, offset, start, stop in np.column_stack(
                [text_indices, offsets, lower, upper]
            )[is_match].tolist():
                for item_idx, ngram_start in self._origins[start:stop].tolist():
                    hits[text_idx, item_idx].add(offset - ngram_start)
        return hits


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Merge overlapping intervals, which must be in ascending order."""
    (start, stop), *rest = intervals
    for next_start, next_stop in rest:
        if next_start > stop:
            yield start, stop
            start = next_start
        stop = next_stop
    yield start, stop


def _search_index(texts: pa.Array, index: NgramIndex, name: str) -> dict[str, list]:
    return {name: index.search(tokenize_words(texts))}
