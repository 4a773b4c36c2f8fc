"""Mix corpus sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

1. Each source gets a target proportional to its weight, capped by the repeat limit. Any excess goes to the others.
2. The mix's blocks are apportioned to the sources, and each source's blocks to its shards.
3. Each shard arranges its documents in a seeded order, as a circular sequence of words. It samples its quota of
   consecutive blocks from a seeded start block, wrapping around as often as needed. Only the documents at the two ends
   of the sampled range are truncated.

Large sources are split into many shards, so no task processes more than a few thousand of their documents at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from depmine.llm.frames import temp_column_name, text_column, flatten_struct
from depmine.llm.words import WORD_PATTERN
from depmine.operators.joins import Lookup, attach
from depmine.sources.workspace import materialise

SHARD_DOCUMENTS = 4_096


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Plan what to sample from each row (doc_id, source, text) for a mix of `share` times the total word count.

    `weights` has the columns source and weight. Weights for the same source are summed, and sources without a positive
    weight are not sampled. Null is a valid source, a null text has no words, and duplicate rows are separate documents.
    The result depends on the rows and the seed, not on row order. These columns are added or replaced:
    - size: the document's word count; source_size and target: its source's available and target word counts;
    - passages: the sampled word ranges (start, stop), one per occurrence in the mix; taken: their total word count.
    """
    if block_words < 1 or max_repeats < 1 or share < 0:
        raise ValueError(
            "block_words and max_repeats must be positive, and share must not be negative"
        )
    n_shards_col, shard_col, position_col, size_col, quota_col, result_col = (
        temp_column_name() for _ in range(6)
    )
    shard_counts = docs.groupBy("source").agg(
        ceil(count("*") / SHARD_DOCUMENTS).alias(n_shards_col)
    )
    doc_columns = {
        size_col: regexp_count(text_column("text"), lit(WORD_PATTERN)).cast("long"),
        position_col: xxhash64(lit(seed), "doc_id", "text"),
    }
    sharded = (
        attach(docs, shard_counts, ["source"])
        .withColumns(doc_columns)
        .withColumn(shard_col, pmod(position_col, n_shards_col))
    )

    shards = materialise(
        sharded.groupBy("source", col(shard_col).alias("shard")).agg(
            F.sum(size_col).alias("shard_size")
        )
    )
    sources = compute_source_targets(shards, weights, share, max_repeats)
    quotas = _compute_shard_quotas(shards, sources, max_repeats, block_words, seed)
    quota_lookup = quotas.select(
        "source", col("shard").alias(shard_col), struct("*").alias(quota_col)
    )
    with_quotas = Lookup(quota_lookup, ["source", shard_col]).join(sharded)

    shard_window = (
        Window.partitionBy("source", shard_col)
        .orderBy(position_col, "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = with_quotas.withColumn(
        position_col, F.sum(size_col).over(shard_window) - col(size_col)
    )
    passages = _passage_spans(
        col(position_col), col(size_col), col(quota_col), max_repeats
    )
    n_sampled_words = aggregate(
        passages,
        lit(0).cast("long"),
        lambda acc, passage: acc + passage.stop - passage.start,
    )
    fields = struct(
        col(size_col).alias("size"),
        col(quota_col).source_size.alias("source_size"),
        col(quota_col).target.alias("target"),
        n_sampled_words.alias("taken"),
        passages.alias("passages"),
    )
    return flatten_struct(with_offsets.withColumn(result_col, fields), result_col).drop(
        n_shards_col, shard_col, position_col, size_col, quota_col
    )


def materialize_mix(plan: DataFrame) -> DataFrame:
    """Explode a plan_mix result into one row per passage, with the passage in `text` and its index in `copy`."""
    index_col = temp_column_name()
    passage_col = temp_column_name()
    exploded = plan.select("*", posexplode("passages").alias(index_col, passage_col))
    start = col(passage_col).start
    n_words = col(passage_col).stop - col(passage_col).start
    words_with_whitespace = regexp_extract_all(
        text_column("text"), lit(WORD_PATTERN + r"\s*"), 0
    )
    excerpt = array_join(
        F.slice(words_with_whitespace, (start + 1).cast("int"), n_words.cast("int")), ""
    )
    text = when(n_words == col("size"), col("text")).otherwise(excerpt)
    return exploded.withColumns(
        {"text": text, "copy": col(index_col), "taken": n_words}
    ).drop(index_col, passage_col, "passages")


def compute_source_targets(
    shards: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute source_size and the target word count for each source in `shards` (source, shard_size).

    Uses water-filling: sources reach their limits in order of limit / weight. For each source, assuming that all
    earlier ones are capped gives a candidate rate of words per unit weight for the rest. The highest is the true rate.
    """
    valid_weight = when(
        (col("weight") > 0) & ~isnan("weight"), col("weight").cast("double")
    )
    combined = shards.unionByName(
        weights.select("source", valid_weight.alias("weight")), allowMissingColumns=True
    )
    sources = combined.groupBy("source").agg(
        F.sum("shard_size").alias("source_size"), F.sum("weight").alias("weight")
    )
    sources = sources.where("source_size IS NOT NULL")

    limit = when(
        col("weight").isNotNull(), col("source_size") * float(max_repeats)
    ).otherwise(0.0)
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(limit / col("weight"), "source")
    capped_words = (
        F.sum(limit).over(saturation_window.rowsBetween(Window.unboundedPreceding, 0))
        - limit
    )
    remaining_weight = F.sum("weight").over(
        Window.orderBy((limit / col("weight")).desc(), desc("source"))
    )
    with_rates = sources.withColumn(
        "rate",
        (F.sum("source_size").over(global_window) * share - capped_words)
        / remaining_weight,
    )
    target = least(limit, F.max("rate").over(global_window) * col("weight"))
    return with_rates.select("source", "source_size", target.alias("target"))


def apportion(parties: DataFrame, name: str, within: Sequence[str] = ()) -> DataFrame:
    """Add each party's `quota` by allocating its group's `seats` to the highest quotients `votes` / (2 s + 1).

    The column `name` identifies a party within its group and breaks ties. With n parties, the last winning quotient
    lies between those for seats - n/2 and seats + n/2 in exact proportion, so only about 4 n quotients need ranking.
    """
    group_window = Window.partitionBy(*within)
    vote_share = coalesce(
        try_divide("votes", F.sum("votes").over(group_window)), lit(0.0)
    )
    margin = count("*").over(group_window) / 2
    min_seats = greatest(floor(vote_share * (col("seats") - margin) - 0.5), lit(0))
    with_bounds = parties.withColumns(
        {
            "sure": min_seats,
            "possible": ceil(vote_share * (col("seats") + margin) + 0.5),
        }
    )
    with_bounds = with_bounds.withColumn(
        "vacant", col("seats") - F.sum("sure").over(group_window)
    )

    candidate_seats = with_bounds.withColumn(
        "held", explode(sequence("sure", col("possible") - 1))
    )
    quotient = col("votes") / (2 * col("held") + 1)
    rank = row_number().over(
        group_window.orderBy(quotient.desc(), asc_nulls_last(name))
    )
    ranked = candidate_seats.withColumn(
        "wins", (rank <= col("vacant")) & (col("votes") > 0)
    )
    return ranked.groupBy(parties.columns).agg(
        (F.min("sure") + count_if("wins")).alias("quota")
    )


def _compute_shard_quotas(
    shards: DataFrame, sources: DataFrame, max_repeats: int, block_words: int, seed: int
) -> DataFrame:
    """Compute each shard's sampled word range [`first`, `last`). Offsets beyond the shard size wrap around."""
    n_blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast(
        "long"
    )
    by_source = apportion(
        sources.withColumns({"votes": col("target"), "seats": n_blocks}), "source"
    )
    source_seats = by_source.select(
        "source", "source_size", "target", col("quota").alias("seats")
    )
    shard_votes = attach(shards, source_seats, ["source"]).withColumn(
        "votes", col("shard_size")
    )
    by_shard = apportion(shard_votes, "shard", within=["source"])

    n_shard_blocks = greatest(ceil(col("shard_size") / block_words), lit(1))
    start = pmod(xxhash64(lit(seed), "source", "shard"), n_shard_blocks) * block_words
    stop = start + least(col("quota") * block_words, col("shard_size") * max_repeats)
    return by_shard.drop("votes", "seats").withColumns({"first": start, "last": stop})


def _passage_spans(
    offset: Column, size: Column, quota: Column, max_repeats: int
) -> Column:
    """Intersect the sampled range with the document at word `offset`, once per pass over the shard."""

    def get_epoch_span(epoch: Column) -> Column:
        doc_start = offset + epoch * quota.shard_size
        start = greatest(quota.first - doc_start, lit(0))
        stop = least(quota.last - doc_start, size)
        return struct(start.alias("start"), stop.alias("stop"))

    spans = transform(sequence(lit(0), lit(max_repeats)), get_epoch_span)
    return F.filter(spans, lambda passage: passage.start < passage.stop)
