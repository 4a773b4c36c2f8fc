"""Build a training mix from raw documents: quality filtering, two deduplication passes, decontamination and mixing.

Each stage takes (spark, docs, sf_dir), where sf_dir is the data directory containing the labels and the benchmark, and
returns the retained documents. The first stage drops null and blank texts, and the second drops duplicate rows. Nulls
in other columns and any extra columns are passed through. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from depmine.llm.decontamination import drop_contaminated
from depmine.llm.jaccard_join import drop_near_duplicates
from depmine.llm.jobs import (
    QUALITY_THRESHOLD,
    alternating_weights,
    read_training_labels,
)
from depmine.llm.mixing import materialize_mix, plan_mix
from depmine.llm.quality import drop_low_quality, train_quality_model
from depmine.llm.staging import eager_shuffle_cleanup
from depmine.llm.suffix_dedup import remove_duplicate_substrings
from depmine.llm.words import WORD_PATTERN
from depmine.operators.partitions import spread
from depmine.sources.tables import load, write_table
from depmine.sources.workspace import output_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents in `sf_dir` and use it to drop low-quality documents."""
    model = train_quality_model(
        load(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir, "quality")
    )
    return drop_low_quality(spread(docs), model, QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 or more bytes seen in an earlier document, and drop documents that lose all words."""
    deduplicated = remove_duplicate_substrings(
        _wrapped(docs, "doc_id", "text"), min_bytes=50
    )
    is_unchanged = size("removed") == 0
    retained = deduplicated.where(is_unchanged | col("text").rlike(WORD_PATTERN))
    return _unpack_rows(
        retained.withColumn(
            "text", when(is_unchanged, col("row.text")).otherwise(col("text"))
        )
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, including fuzzy matches with up to 20% of its words edited."""
    return drop_contaminated(spread(docs), load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same word count with source weights cycling through 1, 2 and 3, one row per document copy."""
    plan = plan_mix(
        _wrapped(docs, "doc_id", "source", "text"),
        alternating_weights(docs),
        share=1.0,
        max_repeats=3,
    )
    return _unpack_rows(materialize_mix(plan), "copy")


STAGES: list[tuple[str, Stage]] = [
    ("quality", filter_by_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage writes Parquet, which the next one reads.

    Tables are written to the new directory `output`, which defaults to one under spark.checkpoint.dir.
    """
    docs = load(spark, sf_dir, "documents")
    output_dir = output_folder(spark, output, "corpus")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_output = stage(spark, docs, sf_dir)
        with eager_shuffle_cleanup(spark):
            docs = write_table(stage_output, f"{output_dir}/{stage_number}_{name}")
    return docs


def _wrapped(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select the required columns plus a `row` struct that protects the original columns from being overwritten."""
    return docs.select(struct("*").alias("row"), *required_columns)


def _unpack_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the `row` struct with the updated text and extra columns, recomputing n_chars if present."""
    row = col("row")
    for name in ("text", *extra_columns):
        row = row.withField(name, col(name))
    if "n_chars" in df.schema["row"].dataType.names:
        row = row.withField("n_chars", length("text").cast("long"))
    return df.select(row.alias("row")).select("row.*")
