"""Token counting with a cache keyed by content digest, so content is tokenized only once within and across runs.

The cache is an append-only Parquet table (digest, n_tokens), partitioned by the tokenizer's version digest.
Concurrent runs may append duplicate entries, which are harmless.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import cached_property
from importlib import import_module
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, struct, trim

from depmine.llm.arrays import segment_sums
from depmine.llm.frames import (
    add_computed_columns,
    content_digest,
    temp_column_name,
    text_column,
    flatten_struct,
)
from depmine.llm.staging import eager_shuffle_cleanup
from depmine.operators.joins import Lookup
from depmine.sources.folders import Folder
from depmine.sources.workspace import output_folder

TOKENIZER_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# Probe text whose token count reveals whether a tokenizer is sensitive to whitespace.
SPACING_PROBE = "  It's 12 o'clock ,\tnaïve\r\n\n\x0b\x0c reader !  "

# Larger batches have a higher fraction of duplicate words.
ENCODING_BATCH_BYTES = 16 << 20
WORDS_PER_CALL = 2_000


class Vocabulary:
    """A tokenizer file (.json for `tokenizers`, .model for `sentencepiece`), sent to executors by value, not by path.

    Counts exclude BOS, EOS and other added tokens, with no truncation or padding. Set `by_word` if the tokenizer
    discards whitespace and never merges across words: texts that differ only in whitespace then share a cache entry,
    and each distinct word in a batch is encoded once.
    """

    def __init__(self, path: str, by_word: bool = False) -> None:
        if Path(path).suffix not in TOKENIZER_LIBRARIES:
            raise ValueError(f"{path} ends in none of {', '.join(TOKENIZER_LIBRARIES)}")
        self.library = TOKENIZER_LIBRARIES[Path(path).suffix]
        self.content = Path(path).read_bytes()
        self.by_word = by_word
        if by_word and self._count_text(SPACING_PROBE) != sum(
            map(self._count_text, SPACING_PROBE.split())
        ):
            raise ValueError(
                f"{path} does not drop white space, so it cannot count by word"
            )

    def __getstate__(self) -> dict:
        return {
            "library": self.library,
            "content": self.content,
            "by_word": self.by_word,
        }

    @property
    def version(self) -> str:
        """A digest of everything other than the text that affects a cached count."""
        config = f"{self.library} {import_module(self.library).__version__} by_word={self.by_word}\n"
        return hashlib.sha256(config.encode() + self.content).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Collapse and trim whitespace when `by_word` is set, since it cannot affect the token count."""
        return (
            trim(regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " "))
            if self.by_word
            else text
        )

    def count(self, texts: pa.Array) -> Sequence[int]:
        """Return the number of tokens in each text."""
        if not self.by_word:
            return [self._count_text(text.as_py()) for text in texts]
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        word_batches = batched(words.dictionary.to_pylist(), WORDS_PER_CALL)
        counts = np.concatenate([self._count_words(batch) for batch in word_batches])
        return segment_sums(
            counts[words.indices.to_numpy()], word_lists.offsets.to_numpy()
        )

    @cached_property
    def _tokenizer(self) -> object:
        library = import_module(self.library)
        if self.library == "sentencepiece":
            return library.SentencePieceProcessor(model_proto=self.content)
        tokenizer = library.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _count_text(self, text: str) -> int:
        if self.library == "sentencepiece":
            return len(self._tokenizer.encode(text))
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def _count_words(self, words: Sequence[str]) -> Sequence[int]:
        if self.library == "sentencepiece":
            return list(map(self._count_text, words))
        tokens = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.bincount(np.array(tokens.word_ids, np.int64), minlength=len(words))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, cache_dir: str | None = None
) -> DataFrame:
    """Add or overwrite an `n_tokens` column with the token count of `text`. Null text is treated as empty.

    Each distinct text not yet cached for this tokenizer is encoded once, and its count is appended to the cache in
    `cache_dir`. If no directory is given, a new cache is created under spark.checkpoint.dir.
    """
    spark = docs.sparkSession
    content = vocabulary.normalised(text_column("text"))
    folder = Folder(spark, output_folder(spark, cache_dir, "token-counts"))
    partition = f"tokenizer={vocabulary.version}"
    folder.make(partition)
    path = f"{folder.path}/{partition}"

    contents = docs.select(content.alias("content")).withColumn(
        "digest", content_digest(col("content"))
    )
    cache_misses = _distinct_cache_misses(contents, _read_cached_counts(spark, path))

    def count_batch(texts: pa.Array) -> dict[str, Sequence[int]]:
        return {"n_tokens": vocabulary.count(texts)}

    with eager_shuffle_cleanup(spark):
        new_counts = add_computed_columns(
            cache_misses,
            [col("content")],
            count_batch,
            "n_tokens long",
            ENCODING_BATCH_BYTES,
        )
        new_counts.select("digest", "n_tokens").write.mode("append").parquet(path)

    digest_col = temp_column_name()
    result_col = temp_column_name()
    counts = _read_cached_counts(spark, path).select(
        col("digest").alias(digest_col), struct("n_tokens").alias(result_col)
    )
    return flatten_struct(
        docs.withColumn(digest_col, content_digest(content))
        .join(counts, digest_col, "left")
        .drop(digest_col),
        result_col,
    )


def _distinct_cache_misses(contents: DataFrame, cached_counts: DataFrame) -> DataFrame:
    """Return one row per uncached digest. When there are few misses, cache hits are filtered out before the shuffle."""
    if not cached_counts.inputFiles():
        return contents.dropDuplicates(["digest"])
    missing_digests = Lookup(
        contents.select("digest").distinct().join(cached_counts, "digest", "left_anti"),
        ["digest"],
    )
    if missing_digests.is_small():
        return missing_digests.join(contents, "left_semi").dropDuplicates(["digest"])
    return contents.dropDuplicates(["digest"]).join(
        missing_digests.entries, "digest", "left_semi"
    )


def _read_cached_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read and deduplicate the current cache entries."""
    return spark.read.schema("digest binary, n_tokens long").parquet(path).distinct()
