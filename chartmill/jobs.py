"""Registry of jobs that run on a directory of input tables, keyed by job name.

Each job takes ``(spark, data_dir)`` and optional keyword arguments, and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from chartmill.clinical import (
    comorbidity,
    mart,
    measures,
    risk,
    screenings,
    site_rules,
    stays,
)
from chartmill.identity import duplicates, linkage, papers, people
from chartmill.ingest import downloads, transforming
from chartmill.learning import length_of_stay, readmission, risk_weights, segments
from chartmill.measurements import readings, visits
from chartmill.models import tables
from chartmill.plans import history, merging, publishing, review
from chartmill.quality import integrity, plausibility, profiling
from chartmill.streaming import loading as streamed_loading
from chartmill.streaming import measures as streamed_measures
from chartmill.streaming import stays as streamed_stays
from chartmill.utilization import admissions, costs, flow, occupancy

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        downloads.csv_records,
        downloads.normalize_headers,
        downloads.extract_load_audit,
        downloads.multi_source_ingest,
        downloads.extract_type_drift,
        transforming.clean_staging_layer,
        transforming.coerce_to_schema,
        transforming.clean_declared_types,
        tables.model_patients,
        tables.model_encounters,
        tables.model_observations,
        profiling.column_profile,
        profiling.type_inference_losses,
        profiling.date_format_census,
        profiling.strict_cast_failures,
        profiling.approx_column_distincts,
        profiling.approx_heavy_keys,
        integrity.primary_key_violations,
        integrity.foreign_key_orphans,
        integrity.observation_link_check,
        plausibility.conflicting_observations,
        plausibility.conflicting_observation_values,
        plausibility.timeline_violations,
        risk.readmission_risk,
        risk.risk_score_at_encounter,
        stays.los_variance,
        stays.stay_los_scores,
        stays.last_visit_outlier,
        stays.los_procedure_benchmarks,
        stays.los_trimmed_baseline,
        measures.quality_measures,
        measures.hospice_exclusion_evidence,
        measures.chart_review_sample,
        screenings.care_gaps,
        screenings.screenings_due_soon,
        screenings.screening_rates,
        screenings.care_gap_trend,
        screenings.screening_intervals,
        mart.patient_mart,
        mart.outreach_worklist,
        mart.rule_set_differences,
        site_rules.site_risk_score,
        site_rules.site_care_gaps,
        site_rules.concept_rule_coverage,
        site_rules.unlisted_concept_codes,
        comorbidity.reason_code_pairs,
        admissions.readmissions_30_day,
        admissions.risk_score_backtest,
        admissions.organization_scorecard,
        occupancy.care_episodes,
        occupancy.daily_inpatient_census,
        costs.monthly_claim_costs,
        costs.patient_cost_ranking,
        flow.provider_handoff_rank,
        flow.approx_active_patients,
        readings.latest_measurements,
        readings.measurement_outliers,
        readings.approx_measurement_percentiles,
        visits.measurements_before_encounter,
        visits.encounter_observation_summary,
        duplicates.duplicate_patient_pairs,
        duplicates.duplicate_patient_groups,
        papers.patient_identity_clusters,
        people.person_level_measures,
        linkage.probabilistic_patient_linkage,
        publishing.publish_with_quarantine,
        publishing.schema_preserving_reload,
        merging.merge_encounter_updates,
        merging.merge_patient_updates,
        merging.incremental_risk_refresh,
        history.patient_history,
        review.mart_changes_between_refreshes,
        streamed_loading.stream_extract_ingest,
        streamed_loading.stream_clean_observations,
        streamed_loading.stream_encounter_upserts,
        streamed_measures.stream_readmission_risk,
        streamed_measures.stream_care_gaps,
        streamed_measures.stream_weekly_visits,
        streamed_stays.stream_los_alerts,
        streamed_stays.stream_inpatient_observations,
        risk_weights.risk_weight_fit,
        readmission.readmission_model,
        length_of_stay.expected_los_model,
        segments.patient_segments,
    )
}
