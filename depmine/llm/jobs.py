"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, crc32, length, lit, row_number

from depmine.llm.decontamination import find_contamination
from depmine.llm.embedding_dedup import link_embeddings
from depmine.llm.extraction import extract_main_text, train_extractor
from depmine.llm.frames import text_bytes_column
from depmine.llm.html_layouts import compose_labelled_pages
from depmine.llm.jaccard_join import jaccard_join
from depmine.llm.kneser_ney import score_texts, train_language_model
from depmine.llm.mixing import plan_mix
from depmine.llm.quality import score_quality, train_quality_model
from depmine.llm.suffix_dedup import remove_duplicate_substrings
from depmine.llm.token_counts import Vocabulary, count_tokens
from depmine.llm.toxicity import score_toxicity, train_toxicity_model
from depmine.operators.partitions import spread
from depmine.sources.tables import load

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity of at least 0.85 on four-word shingles."""
    linked = jaccard_join(
        load(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on synthetic layouts built from the pages' words."""
    pages = load(spark, data_dir, "pages")
    extracted = extract_main_text(
        spread(pages), train_extractor(compose_labelled_pages(pages))
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Kneser-Ney model, holding out one of seven folds from training."""
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(2, of=7).alias("held_out")
    )
    model = train_language_model(docs.where("NOT held_out"))
    scored = score_texts(spread(docs), model).withColumn(
        "train_tokens", lit(model.n_tokens).cast("long")
    )
    count_columns = "n_tokens", "n_known", "train_tokens"
    return scored.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "perplexity"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out the labels of one of five folds from training."""
    docs = load(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(score_toxicity(spread(docs), model), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality, holding out the labels of one of five folds from training."""
    docs = load(spark, data_dir, "documents")
    model = train_quality_model(docs, read_training_labels(spark, data_dir, "quality"))
    return _select_predictions(score_quality(spread(docs), model), QUALITY_THRESHOLD)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag those over the context length. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = load(spark, data_dir, "documents").withColumn(
        "n_bytes", length(text_bytes_column("text")).cast("long")
    )
    counted = count_tokens(docs, Vocabulary(path, by_word=True), cache)
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, allowing edits to up to 20% of an item's words."""
    contamination = find_contamination(
        spread(load(spark, data_dir, "documents")), load(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_min(leaks.distance) AS least_distance",
        "leaks.item_id AS item_ids",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors by cosine similarity of at least 0.93 and mark the first per cluster as kept."""
    linked = link_embeddings(
        load(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )
    return linked.select("vec_id", "n_links", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix the same size as the corpus, with source weights cycling through 1, 2 and 3."""
    docs = load(spark, data_dir, "documents")
    plan = plan_mix(docs, alternating_weights(docs), share=1.0, max_repeats=3)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing substrings of 50 or more bytes found in an earlier document."""
    return remove_duplicate_substrings(
        load(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def in_fold(fold: int, of: int) -> Column:
    """Return whether a row's doc_id hashes to the given fold. Rows with a null doc_id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one label column as (doc_id, label), excluding the held-out fold (one of five)."""
    return (
        load(spark, data_dir, "labels")
        .where(~in_fold(0, of=5))
        .select("doc_id", col(column).alias("label"))
    )


def alternating_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source")))
    return docs.select("source").distinct().withColumn("weight", (rank - 1) % 3 + 1)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        in_fold(0, of=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
