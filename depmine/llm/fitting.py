"""Shared classifier training utilities: bounded, deterministic sampling of labelled rows and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from depmine.llm.frames import text_column
from depmine.session import core_count
from depmine.sources.tables import create_literal_table
from depmine.sources.workspace import materialise

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

SAMPLE_HASH_RANGE = 1 << 62
LBFGS_HISTORY_SIZE = 10


def sample_rows_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the distinct rows with the lowest hashes (added as `lot`), independent of row order and partitioning."""
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    sampled = df.withColumn(
        "lot", pmod(xxhash64(*df.columns), lit(SAMPLE_HASH_RANGE))
    ).where(col("lot") < int(fraction * SAMPLE_HASH_RANGE))
    return sampled.dropDuplicates(["lot"]).orderBy("lot").limit(max_rows)


def collect_sample(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect untruncated rows of text columns, up to `max_rows` and `max_bytes`, ordered by sampling hash (`lot`)."""
    row_bytes = sum(coalesce(octet_length(name), lit(0)) for name in df.columns)
    hashed = df.withColumn("mark", xxhash64(*df.columns))
    selected, remaining_bytes = [], max_bytes
    for row in sample_rows_by_hash(
        hashed.select("mark", row_bytes.alias("size")), max_rows
    ).collect():
        if row.size <= remaining_bytes:
            selected.append((row.mark, row.lot))
            remaining_bytes -= row.size
    sample_keys = broadcast(
        create_literal_table(df.sparkSession, selected, "mark long, lot long")
    )
    return (
        hashed.join(sample_keys, "mark")
        .dropDuplicates(["lot"])
        .drop("mark")
        .toArrow()
        .sort_by("lot")
    )


def collect_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect a shuffled, stratified sample of distinct texts from `docs` (doc_id, text) with `labels` (doc_id, label).

    Labels 0 and 1 each get half of the row and byte limits; other labels are ignored. A text with both labels counts
    for both classes. The documents are scanned once.
    """
    ids_by_label = [
        sample_rows_by_hash(
            labels.where(col("label").cast("int") == label).select(
                "doc_id", lit(label)
            ),
            max_rows // 2,
        )
        for label in (0, 1)
    ]
    sampled_ids = broadcast(
        reduce(DataFrame.union, ids_by_label).toDF("doc_id", "label", "lot")
    )
    examples = (
        docs.select("doc_id", text_column("text").alias("text"))
        .join(sampled_ids, "doc_id")
        .select("text", "label")
    )
    examples = materialise(
        examples.distinct().repartition(core_count(docs.sparkSession))
    )
    samples = []
    for label in (0, 1):
        sample = collect_sample(
            examples.where(col("label") == label).drop("label"),
            max_rows // 2,
            max_bytes // 2,
        )
        samples.append(
            sample.append_column("label", pa.array(np.full(len(sample), label)))
        )
    combined = pa.concat_tables(samples).sort_by("lot")
    return combined["text"].combine_chunks(), combined["label"].to_numpy()


def softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax probabilities and the log-sum-exp of each row."""
    columns = np.ascontiguousarray(scores.T)
    max_scores = columns.max(axis=0)
    weights = np.exp(columns - max_scores)
    total = weights.sum(axis=0)
    return (weights / total).T, max_scores + np.log(total)


def minimise(
    objective: Objective, initial_params: np.ndarray, n_steps: int
) -> np.ndarray:
    """Minimise an objective that returns (loss, gradient), using L-BFGS with a backtracking line search."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(n_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while abs(gradient @ step) > 1e-9 * (1 + abs(loss)):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent (step, gradient delta) pairs."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ gradient / (step @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    gradient = gradient * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        gradient = (
            gradient + (alpha - grad_delta @ gradient / (step @ grad_delta)) * step
        )
    return gradient
