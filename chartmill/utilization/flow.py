"""Patient flow: provider handoffs and active patient counts per organization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    hll_union_agg,
    lit,
    struct,
    trunc,
    when,
)

from chartmill.functions.sketches import distinct_estimate, distinct_sketch
from chartmill.models.entities import ENCOUNTERS
from chartmill.operators.graph import page_rank
from chartmill.operators.ordered import OrderedGroups, WindowFrame, running_max
from chartmill.sources.extracts import Extracts
from chartmill.sources.scratch import checkpoint


def count_provider_transitions(encounters: DataFrame) -> DataFrame:
    """Count consecutive visits from provider ``source`` to ``target`` as the edge ``weight``.

    Each patient's visits are ordered by start time, then provider. The first has a null ``source``.
    """
    order_by = ["start_timestamp", "provider_id"]
    visits = encounters.select("patient_id", *order_by).dropna().distinct()
    timeline = OrderedGroups.of(visits, ["patient_id"], order_by).scan(
        previous=running_max(struct(*order_by), WindowFrame.BEFORE)
    )
    return timeline.rows.groupBy(
        col("previous.provider_id").alias("source"), col("provider_id").alias("target")
    ).agg(count("*").alias("weight"))


def provider_handoff_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the patient handoff graph to identify the most central providers."""
    encounters = Extracts(spark, data_dir).cleaned(
        ENCOUNTERS, "patient_id", "provider_id", "start_timestamp"
    )
    edges = checkpoint(count_provider_transitions(encounters))
    is_handoff = col("source") != col("target")
    handoffs = F.sum(when(is_handoff, col("weight")))
    inbound = edges.groupBy(col("target").alias("node")).agg(
        handoffs.alias("handoffs_in")
    )
    outbound = edges.groupBy(col("source").alias("node")).agg(
        handoffs.alias("handoffs_out")
    )
    scores = page_rank(inbound, edges.where(is_handoff), iterations, damping)
    return (
        inbound.join(outbound, "node", "left")
        .fillna(0)
        .join(scores, "node")
        .withColumnRenamed("node", "provider_id")
    )


def approx_active_patients(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Estimate each organization's distinct patients per month and over the trailing ``months``.

    Encounters are scanned once to build monthly HLL sketches, which are merged for rolling counts.
    """
    encounters = Extracts(spark, data_dir).as_delivered(
        ENCOUNTERS, "organization_id", "patient_id", "start_timestamp"
    )
    monthly = (
        encounters.dropna(subset=["patient_id", "start_timestamp"])
        .groupBy("organization_id", trunc("start_timestamp", "month").alias("month"))
        .agg(
            count("*").alias("visits"),
            distinct_sketch(col("patient_id")).alias("patients"),
        )
    )
    is_same_month = col("months_later") == 0
    month_patients = distinct_estimate(col("patients"), at_most=col("visits"))
    active_patients = distinct_estimate(
        hll_union_agg("patients"), at_most=F.sum("visits")
    )
    return (
        monthly.withColumn("months_later", explode(lit(list(range(months)))))
        .groupBy(
            "organization_id", add_months("month", "months_later").alias("visit_month")
        )
        .agg(
            F.max(when(is_same_month, col("visits"))).alias("own_visits"),
            F.max(when(is_same_month, month_patients)).alias("month_patients"),
            active_patients.alias("active_patients"),
        )
        .dropna(subset="own_visits")
        .withColumnRenamed("own_visits", "visits")
    )
