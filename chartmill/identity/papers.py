"""Deterministic linkage of registrations that share ID documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, zeroifnull

from chartmill.models.entities import PATIENTS
from chartmill.operators.graph import connected_components
from chartmill.operators.joins import salted_lookup
from chartmill.operators.tables import unpivot_cells
from chartmill.sources.extracts import Extracts
from chartmill.sources.scratch import checkpoint

ID_DOCUMENT_COLUMNS = ("ssn", "drivers_license", "passport")

# Placeholders entered by staff when a document is missing. These are excluded from matching.
PLACEHOLDER_VALUES = ("NULL", "000-00-0000")

ID_DOCUMENT_KEY = ["paper_kind", "paper_number"]


def get_id_documents(patients: DataFrame) -> DataFrame:
    """Return one row per ``patient_id`` and ID document, checkpointed for reuse."""
    documents = unpivot_cells(patients, ID_DOCUMENT_COLUMNS, ids=["patient_id"]).toDF(
        "patient_id", *ID_DOCUMENT_KEY
    )
    return checkpoint(
        documents.dropna()
        .where(~col("paper_number").isin(*PLACEHOLDER_VALUES))
        .distinct()
    )


def link_by_id_document(documents: DataFrame) -> DataFrame:
    """Link each patient to ``first_holder``, the smallest patient ID with the same document.

    This gives the same connected components as linking all pairs, with one edge per holder.
    """
    shared_documents = (
        documents.groupBy(*ID_DOCUMENT_KEY)
        .agg(F.min("patient_id").alias("first_holder"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    links = salted_lookup(documents, shared_documents, ID_DOCUMENT_KEY, "inner").select(
        "first_holder", "patient_id"
    )
    return links.where(col("first_holder") != col("patient_id"))


def resolve_master_ids(patients: DataFrame) -> DataFrame:
    """Return the ``master_id`` for each ``patient_id`` linked to a smaller ID by ID documents."""
    links = link_by_id_document(get_id_documents(patients))
    return connected_components(links).toDF("patient_id", "master_id")


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IDs transitively linked by ID documents, using the smallest as ``master_id``."""
    extracts = Extracts(spark, data_dir)
    master_id_map = resolve_master_ids(
        extracts.cleaned(PATIENTS, "patient_id", *ID_DOCUMENT_COLUMNS)
    )
    duplicate_counts = master_id_map.groupBy("master_id").agg(
        count("*").alias("others")
    )
    resolved_patients = (
        extracts.cleaned(PATIENTS, "patient_id")
        .dropna()
        .distinct()
        .join(master_id_map, "patient_id", "left")
        .withColumn("master_id", coalesce("master_id", "patient_id"))
    )
    return salted_lookup(
        resolved_patients, duplicate_counts, ["master_id"], keys=master_id_map
    ).select(
        "patient_id", "master_id", (zeroifnull("others") + 1).alias("cluster_size")
    )
