"""Tests for the built-in jobs and the pipeline, on the corpus tables and on empty tables."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from depmine.llm import jobs
from depmine.llm.staging import open_scratch
from depmine.sources.tables import table_path
from tests.llm import (
    test_jaccard_join,
    test_mixing,
    test_suffix_dedup,
    test_token_counts,
)
from tests.llm.corpus import apply_random_edits, prose, tokenize
from tests.support import read_table_rows

SCORES_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
LEADING_COLUMNS = {
    jobs.similar_documents: "doc_id bigint, n_shingles bigint, component_id bigint, n_links bigint",
    jobs.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    jobs.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double",
    jobs.toxicity_scores: SCORES_SCHEMA,
    jobs.quality_scores: SCORES_SCHEMA,
    jobs.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    jobs.benchmark_leaks: "doc_id bigint, contaminated boolean",
    jobs.similar_embeddings: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    jobs.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    jobs.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    corpus_pipeline.run: "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


@pytest.fixture(scope="module")
def docs(small_data) -> list[dict]:
    return sorted(
        read_table_rows(small_data, "documents"), key=lambda row: row["doc_id"]
    )


@pytest.fixture(scope="module")
def texts(docs) -> list[str]:
    return [row["text"] for row in docs]


@pytest.mark.parametrize("job", LEADING_COLUMNS)
def test_empty_input_returns_empty_result_with_expected_schema(spark, empty_data, job):
    result_df = job(spark, empty_data)
    assert (
        ", ".join(map(" ".join, result_df.dtypes)).startswith(LEADING_COLUMNS[job])
        and result_df.collect() == []
    )


def test_similar_documents(spark, small_data, docs, texts):
    expected = [
        (n_shingles, docs[root_index]["doc_id"], n_links)
        for n_shingles, n_links, root_index in test_jaccard_join.brute_force_jaccard_join(
            texts, 4, 85
        )
    ]
    assert [
        row[1:] for row in sorted(jobs.similar_documents(spark, small_data).collect())
    ] == expected


def test_page_texts_match_article_content(spark, medium_data):
    expected = {}
    for page in read_table_rows(medium_data, "pages"):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected[page["page_id"]] = "\n\n".join(filter(None, block_texts))
    assert {
        row.page_id: row.text for row in jobs.page_texts(spark, medium_data).collect()
    } == expected


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, small_data, docs
):
    scored_rows = sorted(jobs.language_model_scores(spark, small_data).collect())
    assert [row.held_out for row in scored_rows] == [
        zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2 for row in docs
    ]
    assert {row.train_tokens for row in scored_rows} == {
        sum(row.n_known for row in scored_rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_data_without_label_leakage(
    spark, medium_data, tmp_path, job, label
):
    predictions = {row.doc_id: row for row in job(spark, medium_data).collect()}
    labels = read_table_rows(medium_data, "labels")
    held_out = [row for row in labels if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0]
    assert all(predictions[row["doc_id"]].held_out for row in held_out)
    assert sum(
        predictions[row["doc_id"]].predicted == row[label] for row in held_out
    ) >= 0.95 * len(held_out)

    for row in held_out:
        row[label] = 1 - row[label]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(table_path(medium_data, "documents"))
    assert {
        row.doc_id: row for row in job(spark, str(tmp_path)).collect()
    } == predictions


def test_byte_and_token_counts(spark, small_data, texts):
    counts = test_token_counts.reference_token_counts(test_token_counts.WORD_BPE, texts)
    expected = [
        (len(text.encode()), count, count > 2_048) for text, count in zip(texts, counts)
    ]
    assert [
        row[1:] for row in sorted(jobs.token_counts(spark, small_data).collect())
    ] == expected


def test_benchmark_leaks(spark, small_data, texts):
    items = read_table_rows(small_data, "benchmark")
    expected = [
        [
            item["item_id"]
            for item in items
            if item["text"].casefold() in text.casefold()
        ]
        for text in texts
    ]
    assert [
        row.item_ids
        for row in sorted(jobs.benchmark_leaks(spark, small_data).collect())
    ] == expected
    assert any(expected)


def test_source_mix(spark, small_data, docs):
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc, row in zip(
        docs, sorted(jobs.source_mix(spark, small_data).collect()), strict=True
    ):
        source_sizes[doc["source"]] += len(tokenize(doc["text"]))
        sampled_sizes[doc["source"]] += row.taken
    assert dict(sampled_sizes) == pytest.approx(
        test_mixing.reference_capped_targets(source_sizes), abs=64
    )


def test_repeated_passages(spark, small_data, docs, texts):
    deduplicated = test_suffix_dedup.brute_force_suffix_dedup(
        texts, [row["doc_id"] for row in docs], 50
    )
    expected = [
        (size, size - len(retained), n_spans, hashlib.sha256(retained).hexdigest())
        for size, n_spans, retained in deduplicated
    ]
    assert [
        row[1:] for row in sorted(jobs.repeated_passages(spark, small_data).collect())
    ] == expected


def test_pipeline_applies_every_stage(spark, small_data, docs, tmp_path):
    random = Random(0)
    benchmark_text = read_table_rows(small_data, "benchmark")[0]["text"]
    original = prose(random, 400)
    unique_text = prose(random, 300)
    # These documents, including the garbled one, are synthetic test data.
    synthetic_docs = {
        -9: original,
        -8: original.replace(" ", "$$$ "),
        -7: None,
        -6: original,
        -5: apply_random_edits(random, original, 2),
        -4: f"{unique_text}\t{original[:600]}",
        -3: f"{prose(random, 200)} {benchmark_text}",
        None: prose(random, 50),
    }
    rows = (
        docs
        + [{"doc_id": doc_id, "text": text} for doc_id, text in synthetic_docs.items()]
        * 2
    )
    table = pa.Table.from_pylist(
        [row | {"kept": "own", "row": 1, "size": 2} for row in rows]
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(table_path(small_data, name))

    mixed_rows = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "stages")
    ).collect()
    *stages, _ = [
        pq.read_table(stage_dir)
        for stage_dir in sorted((tmp_path / "stages").iterdir())
    ]
    for stage in stages:
        assert stage.column_names == table.column_names and set(
            stage["kept"].to_pylist()
        ) == {"own"}
    id_counts = [
        Counter(
            doc_id for doc_id in stage["doc_id"].to_pylist() if doc_id in synthetic_docs
        )
        for stage in stages
    ]
    assert id_counts[0] == Counter([-9, -6, -5, -4, -3, None] * 2)
    assert id_counts[1] == id_counts[2] == Counter([-9, -4, -3, None]) and id_counts[
        3
    ] == Counter([-9, -4, None])

    cleaned = {row["doc_id"]: row for row in stages[3].to_pylist()}
    assert (cleaned[-9]["text"], cleaned[-4]["text"], cleaned[-4]["n_chars"]) == (
        original,
        unique_text + "\t",
        len(unique_text) + 1,
    )
    n_words = sum(len(tokenize(row["text"])) for row in cleaned.values())
    assert sum(len(tokenize(row.text)) for row in mixed_rows) == pytest.approx(
        n_words, rel=0.01
    )
    assert {row.doc_id for row in mixed_rows} < cleaned.keys() and max(
        row["copy"] for row in mixed_rows
    ) > 0


def test_scratch_cleanup_deletes_staged_tables_and_preserves_results(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with open_scratch(spark) as scratch:
        result_df = scratch.keep(scratch.stage(spark.range(5).repartition(2)))
        assert list(checkpoint_dir.glob("*/scratch-*"))
    assert result_df.count() == 5 and not list(checkpoint_dir.glob("*/scratch-*"))
