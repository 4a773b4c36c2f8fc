"""Exact substring deduplication across documents, using a distributed sparse suffix array.

1. Sample the suffixes to choose splitters that range-partition them into buckets of roughly equal size.
2. Assign each suffix to a bucket by its prefix. Keys are salted, so a frequent substring is spread over many buckets.
3. Sort each bucket with multikey quicksort and find the duplicates within it.
4. Compare the windows of the suffixes at each end of a bucket across buckets, since they may have duplicates there.

Duplicates are detected by comparing bytes; hashes only select anchors and salt keys. See suffix_sort for terminology.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import ArrayLike
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from depmine.llm.arrays import mix64
from depmine.llm.frames import add_computed_columns, text_bytes_column, temp_column_name
from depmine.llm.staging import ScratchSpace, open_scratch
from depmine.llm.suffix_sort import (
    Segment,
    WindowShape,
    Suffixes,
    build_anchored_suffixes,
    common_prefix_lengths,
    concat_suffixes,
    context_mask,
    multikey_quicksort,
    find_duplicate_windows,
)
from depmine.operators.joins import Lookup
from depmine.operators.partitions import spread

# Target suffixes per bucket, estimated from one excerpt of EXCERPT_WINDOWS windows per SAMPLE_STRIDE bytes of text.
BUCKET_SUFFIXES = 150_000
EXCERPT_WINDOWS = 128
SAMPLE_STRIDE = 32_768

# Maximum splitters per broadcast. A corpus that needs more is sorted in multiple passes, one key range at a time.
SPLITTERS_PER_PASS = 1 << 20

# A task scans SCAN_BYTES of text at a time and flushes its buffer once it holds HELD_SUFFIXES suffixes.
SCAN_BYTES = 1 << 16
HELD_SUFFIXES = 300_000

LOT_BYTES = 8
FINDINGS = "doc_id long, variant long, start long, stop long, window binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, prefix_bytes: int = 16
) -> DataFrame:
    """Remove from `text` every substring of `min_bytes` bytes that also occurs in a document with a smaller `doc_id`.

    Matches are found in the original text, may overlap, and never span documents. All rows are returned, with:
    - n_bytes: the original text size; removed: the merged byte ranges (start, stop) that were removed;
    - kept: the remaining bytes; text: the remaining bytes decoded, dropping any partially removed characters.
    Existing columns with these names are overwritten. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. `prefix_bytes` only affects
    performance: a larger value produces more suffixes but fewer cross-bucket comparisons.
    """
    if min_bytes < 1 or prefix_bytes < 1:
        raise ValueError("min_bytes and leading_bytes must be positive")
    shape = WindowShape(min_bytes, min(prefix_bytes, min_bytes))
    variant = temp_column_name()
    spans_col = temp_column_name()
    docs, texts = _distinct_texts(docs, variant)
    with open_scratch(docs.sparkSession) as scratch:
        pass_results = [
            scratch.stage(_search_buckets(texts, bounds, shape))
            for bounds in _sample_splitters(texts, shape, scratch)
        ]
        spans = _resolve_cross_bucket_spans(reduce(DataFrame.union, pass_results))
        spans_agg = collect_list(struct("start", "stop")).alias(spans_col)
        spans_by_text = scratch.keep(
            spans.groupBy("doc_id", col("variant").alias(variant)).agg(spans_agg)
        )

    docs_with_spans = docs.join(spans_by_text, ["doc_id", variant], "left")
    output_schema = "n_bytes long, removed array<struct<start: long, stop: long>>, kept binary, text string"
    return add_computed_columns(
        docs_with_spans,
        [text_bytes_column("text"), col(spans_col)],
        _remove_spans,
        output_schema,
    ).drop(variant, spans_col)


def _distinct_texts(docs: DataFrame, variant: str) -> tuple[DataFrame, DataFrame]:
    """Return `docs` with a variant id for texts sharing a doc_id, and the distinct (doc_id, variant, data) rows.

    A unique doc_id gets variant 0, which adds no transfer cost. Only rows with duplicate ids are shuffled here.
    """
    duplicate_ids = Lookup(
        docs.groupBy("doc_id").agg((count("*") > 1).alias(variant)).where(variant),
        ["doc_id"],
    )
    variant_id = when(col(variant), xxhash64("text").bitwiseOR(1)).otherwise(0)
    docs = duplicate_ids.join(docs, "left").withColumn(variant, variant_id)
    texts = docs.select(
        col("doc_id").cast("long"),
        col(variant).alias("variant"),
        text_bytes_column("text").alias("data"),
    )
    if not duplicate_ids.is_empty():
        texts = texts.where("variant = 0").union(texts.where("variant != 0").distinct())
    return docs, texts.where("doc_id IS NOT NULL")


def _sample_splitters(
    texts: DataFrame, shape: WindowShape, scratch: ScratchSpace
) -> Iterator[np.ndarray]:
    """Yield the sorted bucket boundary keys for each pass.

    Every window is sampled with equal probability, and long texts are always sampled, whatever their suffix count.
    """
    first_end = pmod(xxhash64("doc_id", "variant"), lit(SAMPLE_STRIDE)).cast("int")
    last_end = length("data") + EXCERPT_WINDOWS
    end = explode(
        when(first_end < last_end, sequence(first_end, last_end, lit(SAMPLE_STRIDE)))
    )
    start = greatest(col("end") - EXCERPT_WINDOWS, lit(0))
    excerpt_columns = {
        "variant": xxhash64("variant", "end"),
        "data": substring("data", start + 1, col("end") - start + shape.window - 1),
    }

    def sample_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_suffix_batches(batches, shape):
            yield pa.record_batch(
                {
                    "key": pa.array(
                        _partition_keys(suffixes, shape).tolist(), pa.binary()
                    )
                }
            )

    excerpts = texts.withColumn("end", end).withColumns(excerpt_columns).drop("end")
    sample = scratch.stage(excerpts.mapInArrow(sample_keys, "key binary"))
    indexed_sample = sample.orderBy("key").withColumn(
        "place", monotonically_increasing_id() + 1
    )
    samples_per_bucket = math.ceil(BUCKET_SUFFIXES * EXCERPT_WINDOWS / SAMPLE_STRIDE)
    splitters = scratch.stage(
        indexed_sample.where(col("place") % samples_per_bucket == 0).select("key")
    )
    lower_bound = b""
    max_key = b"\xff" * (shape.leading + LOT_BYTES)
    while lower_bound < max_key:
        next_splitters = (
            splitters.where(col("key") > lower_bound)
            .orderBy("key")
            .limit(SPLITTERS_PER_PASS)
        )
        keys = [*next_splitters.toArrow()["key"].to_pylist(), max_key][
            :SPLITTERS_PER_PASS
        ]
        yield np.array([lower_bound, *keys], f"S{len(max_key)}")
        lower_bound = keys[-1]


def _search_buckets(
    texts: DataFrame, bounds: np.ndarray, shape: WindowShape
) -> DataFrame:
    """Search the buckets defined by `bounds` for duplicates and return rows with the FINDINGS schema."""
    partition_fn = partial(
        _partition_suffixes,
        bounds=texts.sparkSession.sparkContext.broadcast(bounds),
        shape=shape,
    )
    bucketed_suffixes = spread(texts).mapInArrow(
        partition_fn, "bucket int, places binary, contexts binary"
    )
    buckets = bucketed_suffixes.repartitionById(len(bounds) - 1, "bucket").groupBy(
        "bucket"
    )

    def search(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in bucket
            for chunk in zip(batch["places"].to_pylist(), batch["contexts"].to_pylist())
        )
        return _search_bucket(
            concat_suffixes(
                [
                    _decompress_suffixes(metadata, contexts, shape)
                    for metadata, contexts in chunks
                ]
            ),
            shape,
        )

    return buckets.applyInArrow(search, FINDINGS)


def _resolve_cross_bucket_spans(bucket_results: DataFrame) -> DataFrame:
    """Union the within-bucket spans with the boundary windows that match an earlier document in another bucket."""
    boundary_windows = bucket_results.where("window IS NOT NULL")
    first_occurrences = boundary_windows.groupBy("window").agg(
        F.min("doc_id").alias("earliest")
    )
    duplicates = boundary_windows.join(first_occurrences, "window").where(
        "doc_id > earliest"
    )
    return bucket_results.where("window IS NULL").union(
        duplicates.select(bucket_results.columns)
    )


def _iter_suffix_batches(
    batches: Iterable[pa.RecordBatch], shape: WindowShape
) -> Iterator[Suffixes]:
    """Yield the anchored suffixes of (doc_id, variant, data) rows in batches of about HELD_SUFFIXES."""
    buffer, n_buffered = [], 0
    for segments in _iter_segment_batches(batches, shape):
        buffer.append(build_anchored_suffixes(segments, shape))
        n_buffered += len(buffer[-1].position)
        if n_buffered >= HELD_SUFFIXES:
            suffixes = concat_suffixes(buffer)
            buffer = []
            n_buffered = 0
            yield suffixes
    if buffer:
        yield concat_suffixes(buffer)


def _iter_segment_batches(
    batches: Iterable[pa.RecordBatch], shape: WindowShape
) -> Iterator[list[Segment]]:
    """Yield text segments in batches of about SCAN_BYTES. Segments overlap so each window falls in exactly one."""
    segments, n_bytes = [], 0
    for batch in batches:
        for row in zip(*batch.columns):
            doc_id, variant, data = (cell.as_py() for cell in row)
            for start in range(0, len(data) - shape.window + 1, SCAN_BYTES):
                segments.append(
                    Segment(
                        doc_id,
                        variant,
                        start,
                        data[start : start + SCAN_BYTES + shape.window - 1],
                    )
                )
                n_bytes += len(segments[-1].data)
                if n_bytes >= SCAN_BYTES:
                    yield segments
                    segments, n_bytes = [], 0
    if segments:
        yield segments


def _partition_keys(suffixes: Suffixes, shape: WindowShape) -> np.ndarray:
    """Build range partition keys from the suffix prefix and a salt, bounded so that keys stay below the maximum key."""
    salts = (
        mix64(
            mix64(suffixes.doc_id ^ suffixes.variant)
            + suffixes.position.view(np.uint64)
        )
        >> 1
    )
    prefixes = suffixes.context[:, shape.reach : shape.window]
    keys = np.hstack(
        [prefixes, salts.astype(">u8").view(np.uint8).reshape(-1, LOT_BYTES)]
    )
    return keys.view(f"S{keys.shape[1]}").ravel()


def _partition_suffixes(
    batches: Iterable[pa.RecordBatch], bounds: Broadcast, shape: WindowShape
) -> Iterator[pa.RecordBatch]:
    """Emit one row per bucket and suffix batch. Rows are compressed because contexts are four times the text size."""
    for suffixes in _iter_suffix_batches(batches, shape):
        buckets = (
            np.searchsorted(bounds.value, _partition_keys(suffixes, shape), "right") - 1
        )
        order = np.argsort(buckets, kind="stable")
        bucket_ids, starts = np.unique(buckets[order], return_index=True)
        rows = [
            (bucket_id, *_compress_suffixes(suffixes.take(indices), shape))
            for bucket_id, indices in zip(
                bucket_ids.astype(np.int32), np.split(order, starts[1:])
            )
            if 0 <= bucket_id < len(bounds.value) - 1
        ]
        if rows:
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))), ["bucket", "places", "contexts"]
            )


def _compress_suffixes(suffixes: Suffixes, shape: WindowShape) -> tuple[bytes, bytes]:
    """Compress the integer columns (byte-shuffled to group bytes of equal significance) and the window bytes."""
    metadata = np.concatenate(suffixes[:-1]).view(np.uint8).reshape(-1, 8).T
    contexts = suffixes.context[
        context_mask(suffixes.least_lead, suffixes.most_lead, shape)
    ]
    return zstandard.compress(metadata.tobytes(), 1), zstandard.compress(
        contexts.tobytes(), 1
    )


def _decompress_suffixes(
    metadata: bytes, contexts: bytes, shape: WindowShape
) -> Suffixes:
    int_columns = (
        np.frombuffer(zstandard.decompress(metadata), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
    )
    doc_id, variant, position, min_lead, max_lead = int_columns.reshape(5, -1)
    mask = context_mask(min_lead, max_lead, shape)
    context = np.zeros(mask.shape, np.uint8)
    context[mask] = np.frombuffer(zstandard.decompress(contexts), np.uint8)
    return Suffixes(doc_id, variant, position, min_lead, max_lead, context)


def _search_bucket(suffixes: Suffixes, shape: WindowShape) -> Iterator[pa.RecordBatch]:
    """Yield one span per suffix with duplicate windows, then the unmatched windows at the bucket boundaries."""
    suffixes = suffixes.take(multikey_quicksort(suffixes.context[:, shape.reach :]))
    lcp = common_prefix_lengths(suffixes.context[:, shape.reach :])
    is_duplicate = find_duplicate_windows(suffixes, lcp, shape)

    def build_result_batch(
        rows: np.ndarray, start_lead: ArrayLike, stop_lead: ArrayLike, windows: pa.Array
    ) -> pa.RecordBatch:
        starts = suffixes.position[rows] - start_lead
        stops = suffixes.position[rows] - stop_lead + shape.window
        columns = [
            suffixes.doc_id[rows],
            suffixes.variant[rows],
            starts,
            stops,
            windows.cast(pa.binary()),
        ]
        return pa.record_batch(
            columns, ["doc_id", "variant", "start", "stop", "window"]
        )

    # Every window of a suffix contains its anchor, so the duplicate windows form one contiguous span.
    rows = np.flatnonzero(is_duplicate.any(axis=1))
    max_lead = shape.reach - is_duplicate[rows, ::-1].argmax(axis=1)
    min_lead = is_duplicate[rows].argmax(axis=1)
    yield build_result_batch(rows, max_lead, min_lead, pa.nulls(len(rows)))

    # Only the prefixes of the first and last suffixes can also occur in another bucket.
    prefix_group = np.cumsum(lcp < shape.leading)
    boundary_rows = np.flatnonzero(
        (prefix_group == prefix_group[0]) | (prefix_group == prefix_group[-1])
    )
    for lead in range(shape.reach + 1):
        has_window = (suffixes.least_lead[boundary_rows] <= lead) & (
            lead <= suffixes.most_lead[boundary_rows]
        )
        if len(rows := boundary_rows[has_window & ~is_duplicate[boundary_rows, lead]]):
            windows = suffixes.context[rows, shape.reach - lead :][:, : shape.window]
            yield build_result_batch(
                rows, lead, lead, pa.array(map(np.ndarray.tobytes, windows))
            )


def _remove_spans(texts: pa.Array, found: pa.Array) -> dict[str, list]:
    columns: dict[str, list] = {"n_bytes": [], "removed": [], "kept": [], "text": []}
    for data, spans in zip(texts.to_pylist(), found):
        merged_spans = (
            _merge_spans(*map(np.asarray, spans.values.flatten()))
            if spans.is_valid
            else []
        )
        fragments = [
            data[start:stop]
            for (_, start), (stop, _) in pairwise(
                [(0, 0), *merged_spans, (len(data), len(data))]
            )
        ]
        columns["n_bytes"].append(len(data))
        columns["removed"].append(merged_spans)
        columns["kept"].append(b"".join(fragments))
        columns["text"].append(
            "".join(fragment.decode(errors="ignore") for fragment in fragments)
        )
    return columns


def _merge_spans(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent spans."""
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = starts[1:] > stops[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(),
            stops[np.append(gaps, True)].tolist(),
        )
    )
