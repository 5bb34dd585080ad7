"""Measures driven by a site-specific ``concept_rules`` table, and reports for maintaining it.

Each rule belongs to a ``concept`` and matches either encounter reasons or observations, depending
on ``applies_to``. It may also specify a risk ``weight`` or a screening's ``lookback_years``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from chartmill.errors import ConfigurationError
from chartmill.functions.logic import flag, null_as_false
from chartmill.functions.temporal import subtract_years
from chartmill.models.entities import (
    ENCOUNTERS,
    OBSERVATIONS,
    OBSERVATION_CODE_COLUMNS,
    PATIENTS,
    REASON_COLUMNS,
    Model,
)
from chartmill.operators.cleaning import deduplicate_by_digest
from chartmill.operators.matching import with_matches
from chartmill.operators.tables import union_all
from chartmill.rules import EXTRACT_DATE
from chartmill.sources.extracts import Extracts
from chartmill.sources.scratch import checkpoint

MAX_LOOKBACK_YEARS = 100
MAX_SCREENINGS = 10_000

_RULE_TARGET_COLUMNS = (
    (ENCOUNTERS, REASON_COLUMNS),
    (OBSERVATIONS, OBSERVATION_CODE_COLUMNS),
)
_RULE_COLUMNS = ["concept", "applies_to", "match_kind", "term"]


def _filter_rules_for_model(rules: DataFrame, model: Model) -> DataFrame:
    return rules.where(col("applies_to") == model.table)


def site_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each patient using the site's concepts instead of the built-in code lists.

    A concept's weight counts once per encounter, however many of its rules match. If a concept's
    rules have different weights, the maximum is used.
    """
    extracts = Extracts(spark, data_dir)
    rules = _filter_rules_for_model(extracts.raw("concept_rules"), ENCOUNTERS)
    weights = rules.groupBy("concept").agg(zeroifnull(F.max("weight")).alias("points"))
    encounters = extracts.digested(ENCOUNTERS, "patient_id", *REASON_COLUMNS).dropna(
        subset="patient_id"
    )
    weighted_rules = rules.join(weights, "concept")
    matched = with_matches(
        encounters, weighted_rules, *REASON_COLUMNS, labels=["concept", "points"]
    )
    return (
        deduplicate_by_digest(matched.drop(*REASON_COLUMNS), only=size("matches") > 0)
        .select("patient_id", posexplode_outer("matches").alias("place", "match"))
        .groupBy("patient_id")
        .agg(
            zeroifnull(F.sum("match.points")).alias("risk_score"),
            count_if(col("place") == 0).alias("matched_encounters"),
            sort_array(collect_set("match.concept")).alias("concepts"),
        )
    )


def site_care_gaps(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute the latest date and a gap flag for every patient and site-defined screening."""
    extracts = Extracts(spark, data_dir)
    rules = _filter_rules_for_model(extracts.raw("concept_rules"), OBSERVATIONS)
    screenings = (
        rules.where(col("lookback_years").between(1, MAX_LOOKBACK_YEARS))
        .groupBy("concept")
        .agg(F.max("lookback_years").alias("years"))
    )
    observations = extracts.cleaned(
        OBSERVATIONS, "patient_id", "observation_timestamp", *OBSERVATION_CODE_COLUMNS
    )
    screening_rules = rules.join(screenings, "concept", "semi")
    latest_screenings = (
        with_matches(
            observations, screening_rules, *OBSERVATION_CODE_COLUMNS, labels=["concept"]
        )
        .select("patient_id", "observation_timestamp", inline("matches"))
        .groupBy("patient_id", "concept")
        .agg(F.max("observation_timestamp").cast("date").alias("last_done"))
    )
    # The full list is replicated per patient. Its size depends on the rules, not on data volume.
    if screenings.count() > MAX_SCREENINGS:
        raise ConfigurationError(
            f"A site may define at most {MAX_SCREENINGS} screenings."
        )
    schedule = screenings.agg(collect_list(struct("concept", "years"))).scalar()
    required_screenings = (
        extracts.cleaned(PATIENTS, "patient_id")
        .dropna()
        .distinct()
        .withColumn("schedule", schedule)
        .select("patient_id", inline("schedule"))
    )
    is_within_lookback = null_as_false(
        col("last_done") >= subtract_years(lit(as_of), col("years"))
    )
    return required_screenings.join(
        latest_screenings, ["patient_id", "concept"], "left"
    ).select(
        "patient_id",
        "concept",
        "last_done",
        flag(~is_within_lookback).alias("gap_flag"),
    )


def concept_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each site rule, to identify unused and redundant rules.

    ``sole_rows`` counts the rows matched by this rule and by no other rule of the same concept.
    """
    extracts = Extracts(spark, data_dir)
    rules = extracts.raw("concept_rules").select(*_RULE_COLUMNS).distinct()
    matched = union_all(
        with_matches(
            extracts.as_delivered(model, "patient_id", *match_columns),
            _filter_rules_for_model(rules, model),
            *match_columns,
            labels=_RULE_COLUMNS,
        ).select(
            "patient_id", col("matches.concept").alias("concepts"), inline("matches")
        )
        for model, match_columns in _RULE_TARGET_COLUMNS
    )
    concept_match_count = size("concepts") - size(
        array_remove("concepts", col("concept"))
    )
    coverage = matched.groupBy(*_RULE_COLUMNS).agg(
        count("*").alias("matched_rows"),
        count_distinct("patient_id").alias("matched_patients"),
        count_if(concept_match_count == 1).alias("sole_rows"),
    )
    return rules.join(coverage, _RULE_COLUMNS, "left").fillna(0)


def unlisted_concept_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest codes that match a concept by keyword but are missing from the site's code list."""
    extracts = Extracts(spark, data_dir)
    rules = extracts.raw("concept_rules")
    keyword_matches = union_all(
        _find_codes_by_keyword(
            extracts.as_delivered(model, *match_columns).toDF("code", "description"),
            _filter_rules_for_model(rules, model).where(col("match_kind") == "keyword"),
        )
        for model, match_columns in _RULE_TARGET_COLUMNS
    )
    join_keys = ["concept", "applies_to", "code"]
    listed_codes = rules.where(col("match_kind") == "code").withColumnRenamed(
        "term", "code"
    )
    return keyword_matches.join(listed_codes, join_keys, "anti").select(
        *join_keys,
        "hit_rows",
        "code_rows",
        (col("hit_rows") / col("code_rows")).alias("hit_share"),
        "top_description",
    )


def _find_codes_by_keyword(df: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    description_counts = checkpoint(
        df.dropna(subset="code").groupBy("code", "description").count()
    )
    frequency_sort_key = struct(-col("count"), "description")
    match_counts = (
        with_matches(
            description_counts,
            keyword_rules,
            "code",
            "description",
            ["concept", "applies_to"],
        )
        .select("code", "description", "count", inline("matches"))
        .groupBy("concept", "applies_to", "code")
        .agg(
            F.sum("count").alias("hit_rows"),
            F.min(frequency_sort_key)["description"].alias("top_description"),
        )
    )
    return match_counts.join(
        description_counts.groupBy("code").agg(F.sum("count").alias("code_rows")),
        "code",
    )
