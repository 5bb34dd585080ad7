"""Match rows against a table of code and keyword rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    from_json,
    lit,
    lower,
    regexp_extract_all,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from chartmill.operators.joins import size_aware_lookup
from chartmill.operators.tables import pushdown_barrier

# Maximum number of distinct rules to evaluate inline on every row. Larger rule sets use joins.
INLINE_RULE_LIMIT = 256

_PREFIX_LENGTH = 4


def with_matches(
    df: DataFrame, rules: DataFrame, code: str, description: str, labels: Sequence[str]
) -> DataFrame:
    """Add ``matches``: the distinct ``labels`` of the rules that match each row, as structs.

    A rule has a ``match_kind`` and a ``term``. A ``code`` rule matches if the row's code equals the
    term. A ``keyword`` rule matches if the term is a case-insensitive literal substring of the
    description. Other kinds are ignored.
    """
    is_code = col("match_kind") == "code"
    normalized_rules = (
        rules.where(col("match_kind").isin("code", "keyword"))
        .select(
            is_code.alias("is_code"),
            when(is_code, col("term")).otherwise(lower("term")).alias("term"),
            struct(*labels).alias("label"),
        )
        .distinct()
    )
    probe_df = df.withColumns({"_code": col(code), "_text": lower(description)})
    head = normalized_rules.select(to_json(struct("*"))).take(INLINE_RULE_LIMIT + 1)
    if len(head) <= INLINE_RULE_LIMIT:
        rule_array = from_json(
            lit(f"[{','.join(row[0] for row in head)}]"),
            ArrayType(normalized_rules.schema),
        )
        matched = pushdown_barrier(probe_df, ["_text"]).withColumn(
            "matches", _match_inline(rule_array)
        )
    else:
        matched = _match_with_joins(probe_df, normalized_rules)
    deduplicated = matched.select(
        *df.columns, array_distinct("matches").alias("matches")
    )
    return pushdown_barrier(deduplicated, ["matches"])


def _match_inline(rules: Column) -> Column:
    def is_match(rule: Column) -> Column:
        return when(rule["is_code"], col("_code") == rule["term"]).otherwise(
            col("_text").contains(rule["term"])
        )

    return F.filter(rules, is_match)["label"]


def _match_with_joins(probe_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Match codes with an equi-join, and keywords using their prefix as a blocking key."""
    labels_by_code = (
        rules.where("is_code")
        .groupBy(col("term").alias("_code"))
        .agg(collect_list("label").alias("_by_code"))
    )
    keyword_rules = rules.where(~col("is_code")).withColumn(
        "anchor", substring("term", 1, _PREFIX_LENGTH)
    )
    ngrams = [
        regexp_extract_all("_text", lit(f"(?s)(?=(.{{{length}}}))"), 1)
        for length in range(_PREFIX_LENGTH + 1)
    ]
    labels_by_text = (
        probe_df.select("_text")
        .distinct()
        .withColumn("anchor", explode(array_distinct(concat(*ngrams))))
        .join(keyword_rules, "anchor")
        .where(col("_text").contains(col("term")))
        .groupBy("_text")
        .agg(collect_list("label").alias("_by_keyword"))
    )
    with_code_labels = size_aware_lookup(probe_df, labels_by_code, ["_code"])
    return size_aware_lookup(with_code_labels, labels_by_text, ["_text"]).withColumn(
        "matches", flatten(array_compact(array("_by_code", "_by_keyword")))
    )
