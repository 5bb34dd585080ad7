"""Mix sources to target weights by repeating and sampling documents. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    try_subtract,
    when,
    xxhash64,
    zeroifnull,
)

from chartmill.errors import ConfigurationError
from chartmill.llm.corpus import wrap_in_struct, read_table, unwrap_struct, word_count
from chartmill.operators.joins import lookup, size_aware_lookup
from chartmill.operators.ordered import OrderedGroups, WindowFrame, running_sum
from chartmill.sources.scratch import spill_to_parquet

MAX_EPOCHS = 3


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Plan a mix by adding ``size``, ``source_size``, ``target`` and ``copies`` to each document.

    The budget is ``share`` times the corpus size, measured in words or by ``size``. ``weights``
    maps each ``source`` to a ``weight``; null is treated as a regular source. Each source is capped
    at ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight. If every
    source reaches its cap, the mix may fall short of the budget.

    Each document gets one copy per full epoch. For the fractional epoch, a source's documents are
    ordered by a seeded hash and the prefix closest to the target is selected, so the target is met
    to within half a document. The result is independent of input partitioning.

    Null and empty texts have size 0 and are never selected, nor are sources without a positive
    weight. Rows with the same ID and text each count toward the size but are sampled as one unit.
    """
    if share < 0 or max_epochs < 1:
        raise ConfigurationError(
            "A mix needs a share of at least 0 and at least one epoch."
        )
    size = word_count() if size is None else greatest(size.cast("long"), lit(0))
    sample_hash = xxhash64(lit(seed), "doc_id", "text")
    sized_docs = wrap_in_struct(
        documents, source=col("source"), size=size, draw=sample_hash
    )
    sizes = spill_to_parquet(sized_docs.drop("row"))
    quotas = spill_to_parquet(_compute_quotas(sizes, weights, share, max_epochs))
    plans = lookup(
        quotas, _find_draw_thresholds(sizes, quotas), ["source"], match_nulls=True
    )
    extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
    copies = when(col("size") > 0, col("epochs") + extra_copy).otherwise(0).cast("int")
    planned = size_aware_lookup(sized_docs, plans, ["source"], match_nulls=True)
    return unwrap_struct(
        planned.withColumn("copies", copies), "size", "source_size", "target", "copies"
    )


def explode_epochs(plan: DataFrame) -> DataFrame:
    """Repeat each row of the plan ``copies`` times, adding a zero-based ``epoch`` column."""
    epochs = explode(sequence(lit(0), col("copies") - 1))
    return unwrap_struct(
        wrap_in_struct(plan.where(col("copies") > 0), epoch=epochs), "epoch"
    )


def _compute_quotas(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` size, split into full ``epochs`` and a ``remainder``."""
    source_stats = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), ceil(sqrt(count("*"))).alias("strata")
    )
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = spill_to_parquet(
        lookup(source_stats, source_weights, ["source"], match_nulls=True).withColumns(
            {
                "weight": greatest("weight", lit(0.0)),
                "cap": col("source_size") * max_epochs,
            }
        )
    )
    target = least(
        col("cap").cast("double"), col("weight") * _solve_water_filling(weighted, share)
    )
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    return weighted.select(
        "source",
        "source_size",
        "strata",
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * col("source_size")).alias("remainder"),
    )


def _solve_water_filling(sources: DataFrame, share: float) -> float:
    """Find the size per unit of weight that fills the budget without exceeding any source's cap.

    Each iteration clamps sources to their caps and redistributes the remaining budget among the
    others, until the level converges.
    """
    level = 0.0
    while True:
        is_capped = col("weight") * level >= col("cap")
        budget = F.sum("source_size") * share - F.sum(
            when(is_capped, col("cap")).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _find_draw_thresholds(sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find each source's largest sampling hash (``draw``) that gets an extra copy.

    The hashes of a source's n documents are bucketed into sqrt(n) strata. Only the stratum that
    contains the cutoff is scanned per document, limiting window partitions to about sqrt(n) rows.
    """
    stratum = floor((col("draw") / 2.0**64 + 0.5) * col("strata")).alias("stratum")
    stratified = size_aware_lookup(sizes, quotas, ["source"], match_nulls=True).select(
        "source", "draw", "size", "remainder", stratum
    )
    strata = _compute_remainders(stratified, "stratum")
    cutoff_strata = strata.where(
        (col("remainder") > 0) & (col("remainder") <= col("size"))
    )
    candidates = size_aware_lookup(
        stratified.drop("remainder"),
        cutoff_strata.drop("size"),
        ["source", "stratum"],
        "inner",
        match_nulls=True,
    )
    selected_hash = when(col("remainder") * 2 >= col("size"), col("draw"))
    cutoff = coalesce(F.max(selected_hash), try_subtract(F.min("draw"), lit(1)))
    return (
        _compute_remainders(candidates, "draw")
        .groupBy("source")
        .agg(cutoff.alias("last_draw"))
    )


def _compute_remainders(df: DataFrame, key: str) -> DataFrame:
    """Sum ``size`` by source and ``key``, subtracting preceding keys' sizes from ``remainder``."""
    preceding = (
        Window.partitionBy("source")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy("source", key)
        .agg(F.sum("size").alias("size"), F.max("remainder").alias("remainder"))
        .withColumn(
            "remainder", col("remainder") - zeroifnull(F.sum("size").over(preceding))
        )
    )


def cycling_weights(documents: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights 1 to ``period`` round-robin to sources in code point order, nulls last."""
    sources = spill_to_parquet(documents.select("source").distinct())
    ordered = OrderedGroups.of(sources, [], [asc_nulls_last("source")])
    indexed = ordered.scan(place=running_sum(lit(1), WindowFrame.BEFORE)).rows
    return indexed.select("source", (col("place") % period + 1).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document adds to a corpus-sized mix with round-robin weights."""
    documents = read_table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(documents, cycling_weights(documents)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
