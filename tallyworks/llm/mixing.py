"""Weighted source mixing using hash-threshold sampling.

Each document has a deterministic hash. A source is repeated for as many full epochs as its target
allows, and the remainder is sampled with a threshold on that hash. The threshold comes from a
histogram of word counts by hash bucket. Only the boundary bucket is refined, so documents are never
sorted. Larger budgets only raise thresholds, so each mix is a superset of all smaller ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.columns import split_words, row_struct, normalized_text
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.ranking import with_global_row_number, with_running_totals
from tallyworks.storage.scratch import materialize

_HASH_BITS = 60
_BUCKET_BITS = 10


def _sample_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _HASH_BITS
    )


def _join_on_source(df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source`` using null-safe equality."""
    lookup = broadcast_if_small(lookup.withColumnRenamed("source", "listed"))
    return df.join(lookup, F.col("source").eqNullSafe(F.col("listed")), how).drop(
        "listed"
    )


def cyclic_weights(docs: DataFrame, pattern: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Return ``(source, weight)`` by cycling through ``pattern``.

    Sources are ordered by code point, with null last.
    """
    sources = materialize(docs.select("source").distinct())
    pattern_index = (F.col("position") - 1) % len(pattern)
    numbered = with_global_row_number(sources, [F.asc_nulls_last("source")])
    return numbered.select(
        "source", F.lit(list(pattern))[pattern_index].alias("weight")
    )


def _allocate_targets(
    doc_sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Allocate each budget by weight, capping each source and redistributing the excess.

    Returns ``(source, source_size, budget, target)``.
    """
    raw_weight = F.col("weight").cast("double")
    weights = weights.filter((raw_weight > 0) & (raw_weight < float("inf")))
    sources = _join_on_source(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        materialize(weights.groupBy("source").agg(F.max(raw_weight).alias("weight"))),
        "left",
    )
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    sources = materialize(
        sources.withColumn("cap", F.when(weight > 0, cap).otherwise(0))
    )
    corpus_size, capacity = (
        sources.agg(F.sum("source_size"), F.sum("cap")).fillna(0).first()
    )
    # Water-filling: sources reach their caps in order of cap / weight. Each row assumes all later
    # rows are capped, and the true rate (words per unit weight) is the maximum over all rows.
    cumulative = with_running_totals(
        sources.filter(weight > 0),
        [F.desc(cap / weight), "source"],
        open_weight=weight,
        open_cap=cap,
    )
    remaining_words = (
        budget * corpus_size - (capacity - F.col("open_cap")) for budget in budgets
    )
    rates = cumulative.agg(
        *(F.max(words / F.col("open_weight")) for words in remaining_words)
    ).first()
    targets = (
        F.struct(
            F.lit(float(budget)).alias("budget"),
            F.least("cap", F.zeroifnull(weight * (rate or 0.0))).alias("target"),
        )
        for budget, rate in zip(budgets, rates)
    )
    return sources.select("source", "source_size", F.inline(F.array(*targets)))


def _with_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``epochs`` (full passes) and ``threshold`` (rows hashing below it get an extra copy)."""
    target_size = F.round("target").cast("bigint")
    source_size = F.col("source_size")
    remaining = F.col("missing")
    passthrough_cols = [*targets.columns, "epochs"]
    boundaries = targets.filter(source_size > 0).withColumns(
        {
            "epochs": F.call_function("div", target_size, source_size),
            "missing": target_size % source_size,
            "bucket": F.lit(0),
        }
    )
    bucket_window = Window.partitionBy("source", "budget").orderBy("bucket")
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        histogram = (
            _join_on_source(doc_sizes, boundaries)
            .filter(F.shiftright("draw", shift + _BUCKET_BITS) == F.col("bucket"))
            .groupBy(
                *passthrough_cols,
                "missing",
                F.shiftright("draw", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
        )
        preceding_words = F.sum("words").over(bucket_window) - F.col("words")
        histogram = histogram.withColumn("missing", remaining - preceding_words)
        boundaries = materialize(
            histogram.filter((remaining >= 0) & (remaining < F.col("words")))
        )
        if boundaries.filter(F.col("low") < F.col("high")).isEmpty():
            break
    # Include the boundary document if it brings the total closer to the target.
    threshold = F.col("low") + (2 * remaining > F.col("words")).cast("bigint")
    empty_sources = targets.filter(source_size == 0).withColumns(
        {"epochs": F.lit(0), "threshold": F.lit(0)}
    )
    return boundaries.select(
        *passthrough_cols, threshold.alias("threshold")
    ).unionByName(empty_sources)


def _measure_documents(docs: DataFrame, seed: int) -> DataFrame:
    size = F.size(split_words(normalized_text())).cast("bigint").alias("size")
    return materialize(
        docs.select("doc_id", "source", size, _sample_hash(seed).alias("draw"))
    )


def _copy_count(max_epochs: int) -> Column:
    extra_copy = (F.col("draw") < F.col("threshold")).cast("int")
    return F.least(F.col("epochs") + extra_copy, F.lit(max_epochs)).cast("int")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to sample for each budget.

    Returns ``(doc_id, size, source_size, target, taken, copies, source, budget)``.

    Sizes are in words, and a budget is a multiple of the corpus size, allocated according to the
    ``(source, weight)`` table. Targets are capped at ``max_epochs`` times the source size, and the
    excess is redistributed to the other sources by weight. A source's total ``taken`` words differ
    from its target by at most half a document.

    Null is treated as a separate source. Sources without words or without a positive finite weight
    get no allocation, and a source listed twice uses its larger weight. Null and empty texts have
    size 0. Rows with the same ID and text share a hash, so they all count and are included or
    excluded together.
    """
    if (
        not budgets
        or min(budgets) < 0
        or len(set(budgets)) < len(budgets)
        or max_epochs < 1
    ):
        raise ValueError(
            "budgets must be distinct and not negative, and max_epochs at least 1"
        )
    doc_sizes = _measure_documents(docs, seed)
    thresholds = _with_sampling_thresholds(
        doc_sizes, _allocate_targets(doc_sizes, weights, budgets, max_epochs)
    )
    copies = _copy_count(max_epochs)
    return _join_on_source(doc_sizes, thresholds).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "budget",
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row according to ``plan_mix``, numbering its copies from 1 in ``epoch``.

    An existing ``epoch`` column is overwritten.
    """
    doc_sizes = _measure_documents(docs, seed)
    thresholds = _with_sampling_thresholds(
        doc_sizes, _allocate_targets(doc_sizes, weights, [budget], max_epochs)
    )
    joined = _join_on_source(
        docs.select(row_struct(), "source", _sample_hash(seed).alias("draw")),
        thresholds,
    )
    copies = _copy_count(max_epochs)
    replicated = joined.filter(copies > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), copies))
    )
    row_with_epoch = F.col("row").withField("epoch", F.col("epoch"))
    return replicated.select(row_with_epoch.alias("row")).select("row.*")
