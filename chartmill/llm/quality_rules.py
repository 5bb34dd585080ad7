"""Quality filters with per-language, per-source thresholds, using only built-in Spark functions.

Typical symbol ratios differ between prose and code, and typical word lengths differ between
languages. Thresholds are therefore derived from each group's quartiles, estimated over all of its
documents with mergeable KLL sketches. Unlike a percentile cutoff, this rejects nothing from a
group that contains only clean documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    flatten,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from chartmill.llm.corpus import (
    WORD_PATTERN,
    wrap_in_struct,
    read_table,
    text_digest,
    unwrap_struct,
    words,
)
from chartmill.operators.joins import lookup, size_aware_lookup
from chartmill.sources.scratch import spill_to_parquet

# Base rules, applied to every group.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL = "[#*$%&|<>]"

# Limits lie this many interquartile ranges beyond the quartiles (Tukey's outer fences).
IQR_MULTIPLIER = 3.0
MIN_GROUP_SIZE = 100

# A sketch is exact up to this many values; beyond that, its rank error is about 0.1%.
_SKETCH_SIZE = 2048
_MERGE_PARTITIONS = 64

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualitySignal:
    """A SQL expression over a document's columns and metrics, checked for outliers per group.

    ``tolerance`` widens the IQR bounds, for signals that are constant across most clean documents.
    """

    name: str
    value: str
    tolerance: float
    two_sided: bool = False


SIGNALS = (
    QualitySignal(
        "word_length", "try_divide(word_chars, n_words)", 1.0, two_sided=True
    ),
    QualitySignal("symbols", "try_divide(n_symbols, n_words)", 0.1),
    QualitySignal("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.4),
    QualitySignal("repeated_words", "try_divide(n_repeat_words, n_words)", 0.35),
)


def add_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add metrics computed over the full text, and a ``base_failed`` flag for the base rules.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    * ``n_lines`` (lines containing a word) and ``n_dup_lines`` (those duplicating an earlier one);
    * ``n_repeat_words``: words covered by a trigram that occurs more than once.

    Null and empty texts get 0 for every metric and fail. Runs in O(n log n) in the text length.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized_df = wrap_in_struct(
        documents, words=words(), lines=lines, symbols=regexp_count(text, lit(SYMBOL))
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    metrics_df = tokenized_df.select(
        "row", *(c.cast("long").alias(name) for name, c in metrics.items())
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )
    return unwrap_struct(
        metrics_df.withColumn("base_failed", base_failed), *metrics, "base_failed"
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""
    n_trigrams = size(tokens) - 2
    shifted = (
        F.slice(tokens, 1 + shift, n_trigrams).alias(name)
        for shift, name in enumerate("abc")
    )
    sorted_trigrams = sort_array(
        arrays_zip(*shifted, sequence(lit(1), n_trigrams).alias("at"))
    )

    def positions_if_equal(x: Column, y: Column) -> Column:
        return when((x.c == y.c) & (x.b == y.b) & (x.a == y.a), array(x["at"], y["at"]))

    def count_covered_words(trigrams: Column) -> Column:
        pairs = zip_with(
            F.slice(trigrams, 1, n_trigrams - 1),
            F.slice(trigrams, 2, n_trigrams - 1),
            positions_if_equal,
        )
        positions = transform(
            flatten(array_compact(pairs)), lambda pos: sequence(pos, pos + 2)
        )
        return size(array_distinct(flatten(positions)))

    return when(n_trigrams > 1, _let(sorted_trigrams, count_covered_words)).otherwise(0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def apply_quality_rules(
    metrics_df: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Add ``unusual`` (names of outlier signals) and a ``kept`` flag to documents with metrics.

    A document is kept if it passes the base rules and every signal is within its group's limits.
    Limits are inclusive, and null signals pass. A null language or source is a regular group key,
    and duplicate rows are counted individually. The input is materialized once, so drop ``text``
    first if it is not needed.
    """
    signals_df = spill_to_parquet(
        wrap_in_struct(
            metrics_df,
            lang=col("lang"),
            source=col("source"),
            passed=~col("base_failed"),
            values=array(*(expr(signal.value).cast("double") for signal in signals)),
        )
    )
    limits_df = _compute_group_limits(
        signals_df.where("passed").drop("row"), signals, iqr_multiplier, min_group_size
    )
    outlier_signals = [
        when(
            ~col("values")[i].between(
                col("limits")[i]["low"], col("limits")[i]["high"]
            ),
            lit(signal.name),
        )
        for i, signal in enumerate(signals)
    ]
    flagged_df = (
        size_aware_lookup(signals_df, limits_df, ["lang", "source"], match_nulls=True)
        .withColumn("unusual", array_compact(array(*outlier_signals)))
        .withColumn("kept", col("passed") & (size("unusual") == 0))
    )
    return unwrap_struct(flagged_df, "unusual", "kept")


def drop_rejected(
    documents: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with the schema unchanged.

    The text column is never materialized.
    """
    join_keys = {"digest": text_digest(), "lang": col("lang"), "source": col("source")}
    metrics_df = add_quality_metrics(
        documents.withColumns(join_keys).select(*join_keys, "text")
    ).drop("text")
    rejected_df = (
        apply_quality_rules(metrics_df, signals)
        .where(~col("kept"))
        .select(*join_keys)
        .distinct()
    )
    keyed_df = wrap_in_struct(documents, **join_keys)
    return unwrap_struct(
        size_aware_lookup(
            keyed_df, rejected_df, list(join_keys), "anti", match_nulls=True
        )
    )


def _compute_group_limits(
    passed_df: DataFrame,
    signals: Sequence[QualitySignal],
    iqr_multiplier: float,
    min_group_size: int,
) -> DataFrame:
    """Compute the ``limits`` for each language and source.

    Groups that are too small fall back to language-level limits, then to corpus-level limits.
    The fallbacks merge the group sketches, which avoids rescanning the documents.
    """
    sketch_cols = [f"sketch_{i}" for i in range(len(signals))]

    def merge_sketches(df: DataFrame, *group_cols: str) -> DataFrame:
        merge_aggs = (
            kll_merge_agg_double(name, _SKETCH_SIZE).alias(name) for name in sketch_cols
        )
        return df.groupBy(*group_cols).agg(F.sum("size").alias("size"), *merge_aggs)

    def compute_limits(df: DataFrame, output_col: str, min_size: int) -> DataFrame:
        limits = array(
            *(
                _iqr_bounds(name, signal, iqr_multiplier)
                for name, signal in zip(sketch_cols, signals)
            )
        )
        limits_or_null = when(col("size") >= min_size, limits)
        return df.withColumn(output_col, limits_or_null).drop("size", *sketch_cols)

    # A large group gets a sketch from every task, so merge them in two stages.
    sketch_aggs = (
        kll_sketch_agg_double(col("values")[i], _SKETCH_SIZE).alias(name)
        for i, name in enumerate(sketch_cols)
    )
    partial_sketches = (
        passed_df.withColumn("merger", spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy("lang", "source", "merger")
        .agg(count("*").alias("size"), *sketch_aggs)
    )
    group_sketches = spill_to_parquet(
        merge_sketches(partial_sketches, "lang", "source")
    )
    language_sketches = merge_sketches(group_sketches, "lang")
    corpus_limits = compute_limits(
        merge_sketches(language_sketches), "of_corpus", 1
    ).scalar()
    return lookup(
        compute_limits(group_sketches, "of_group", min_group_size),
        compute_limits(language_sketches, "of_language", min_group_size),
        ["lang"],
        match_nulls=True,
    ).select(
        "lang",
        "source",
        coalesce("of_group", "of_language", corpus_limits).alias("limits"),
    )


def _iqr_bounds(
    sketch_col: str, signal: QualitySignal, iqr_multiplier: float
) -> Column:
    q1, q3 = (
        kll_sketch_get_quantile_double(sketch_col, lit(rank)) for rank in (0.25, 0.75)
    )
    margin = (q3 - q1) * iqr_multiplier + signal.tolerance
    low = q1 - margin if signal.two_sided else lit(float("-inf"))
    limits = struct(low.alias("low"), (q3 + margin).alias("high"))
    return when(kll_sketch_get_n_double(sketch_col) > 0, limits)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    metrics_df = add_quality_metrics(read_table(spark, data_dir, "documents")).drop(
        "text"
    )
    return apply_quality_rules(metrics_df).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "unusual"
    )
