"""Detect duplicate registrations by exact birth date and fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    lower,
)

from chartmill.models.entities import PATIENTS
from chartmill.operators.graph import connected_components
from chartmill.operators.joins import lookup, salted_lookup, tiled_join
from chartmill.operators.similarity import find_similar_texts
from chartmill.sources.extracts import Extracts
from chartmill.sources.scratch import checkpoint, spill_to_parquet


def full_name() -> Column:
    """Return the lowercase full name with accents preserved, or null if either part is null."""
    return lower(concat("first_name", lit(" "), "last_name")).alias("name")


def _read_patient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    patients = Extracts(spark, data_dir).cleaned(
        PATIENTS, "patient_id", "birth_date", "first_name", "last_name"
    )
    return patients.select("birth_date", full_name(), "patient_id")


def duplicate_patient_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all patient ID pairs with the same birth date and a name edit distance of at most 2.

    Distinct names are matched first, then IDs are joined only to the matched names.
    """
    patient_names = checkpoint(_read_patient_names(spark, data_dir).dropna().distinct())
    exact_matches = (
        patient_names.groupBy("birth_date", "name").count().where(col("count") > 1)
    )
    matches = find_similar_texts(patient_names, ["birth_date"], "name").union(
        exact_matches.select("birth_date", "name", "name", lit(0))
    )
    for side in "ab":
        side_patients = patient_names.toDF("birth_date", f"text_{side}", f"id_{side}")
        matches = tiled_join(side_patients, matches, ["birth_date", f"text_{side}"])
    return (
        matches.where(col("id_a") != col("id_b"))
        .groupBy(
            least("id_a", "id_b").alias("patient_id_a"),
            greatest("id_a", "id_b").alias("patient_id_b"),
        )
        .agg(F.min("distance").alias("name_distance"))
    )


def duplicate_patient_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient ID to a group by transitive matches on birth date and fuzzy name.

    Patients with the same name and birth date all match, so one representative is enough.
    A placeholder name then produces one edge per patient instead of one per pair.
    """
    patients = _read_patient_names(spark, data_dir)
    patient_names = spill_to_parquet(patients.dropna().distinct())
    match_key = ["birth_date", "name"]
    representatives = spill_to_parquet(
        patient_names.groupBy(*match_key).agg(F.min("patient_id").alias("first_id"))
    )
    fuzzy_matches = find_similar_texts(representatives, ["birth_date"], "name")
    for side in "ab":
        join_key = ["birth_date", f"text_{side}"]
        fuzzy_matches = lookup(
            fuzzy_matches, representatives.toDF(*join_key, side), join_key
        )
    exact_matches = salted_lookup(patient_names, representatives, match_key).select(
        "patient_id", "first_id"
    )
    components = connected_components(
        fuzzy_matches.select("a", "b").union(exact_matches)
    ).toDF("patient_id", "root")
    patient_ids = patients.select("patient_id").dropna().distinct()
    group_id = coalesce("root", "patient_id").alias("group_id")
    members = spill_to_parquet(
        patient_ids.join(components, "patient_id", "left").select(
            "patient_id", group_id
        )
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return salted_lookup(members, group_sizes, ["group_id"])
