"""Full refresh pipelines (detail and mart), from CSV extracts to published tables.

Both write different contents to the same table names, so use a separate database for each.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from chartmill.clinical import mart, measures, risk, screenings, stays
from chartmill.errors import SchemaError
from chartmill.ingest import staging
from chartmill.ingest.staging import InferredColumns, TextColumns
from chartmill.ingest.transforming import build_transformed_layer
from chartmill.models.entities import (
    ENCOUNTERS,
    LIFE_DATE_COLUMNS,
    OBSERVATIONS,
    OBSERVATION_CODE_COLUMNS,
    PATIENTS,
    REASON_COLUMNS,
    STAY_COLUMNS,
)
from chartmill.models.tables import typed_patients
from chartmill.operators.tables import union_with_label, literal_table, table_summary
from chartmill.plans.progress import RunProgress
from chartmill.plans.publishing import KeyCheck, check_keys, get_candidate_tables
from chartmill.rules import DETAIL, MART, RuleSet
from chartmill.session import map_concurrently
from chartmill.sources.extracts import CORE_TABLES
from chartmill.sources.warehouse import (
    STAGING,
    STRUCTURED,
    TRANSFORMED,
    TableDraft,
    Warehouse,
)


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a refresh.

    ``attempts`` maps each table in the run to the attempt that wrote it, or None if it was not
    published. ``signals`` maps each clinical table to its score and flag columns.
    """

    warehouse: Warehouse
    attempts: dict[str, int | None]
    signals: dict[str, list[str]]
    key_check: KeyCheck | None = None

    def summary(self) -> DataFrame:
        """Return one row per table with the size, null count and signal total of its stored data.

        A sudden change in ``signal_total`` between refreshes should be investigated.
        """
        summaries = {
            name: table_summary(self.warehouse.read(name), self._signal_total(name))
            for name, attempt in self.attempts.items()
            if attempt
        }
        schema = "table_name string, written_in_attempt int"
        attempts_df = literal_table(self.warehouse.spark, self.attempts.items(), schema)
        return attempts_df.join(union_with_label(summaries), "table_name", "left")

    def _signal_total(self, table: str) -> Column:
        sums = [zeroifnull(F.sum(column)) for column in self.signals.get(table, ())]
        return (sum(sums) if sums else lit(None)).cast("bigint").alias("signal_total")


def refresh_detail(
    locations: Mapping[str, str],
    warehouse: Warehouse,
    as_of: date,
    *,
    rules: RuleSet = DETAIL,
    typing: InferredColumns | None = None,
    run_id: str | None = None,
    on_table: Callable[[str], None] | None = None,
) -> RefreshResult:
    """Stage the CSV sources with inferred types, then clean, analyse and publish them.

    ``locations`` maps source names to CSV files or directories, and must include patients,
    encounters and observations. The structured tables are published only if key validation passes;
    see ``key_check``. Pass an interrupted run's ``run_id`` to resume after its last completed step.
    """
    sources = _validate_sources(locations)
    typing = typing or InferredColumns()
    run = RunProgress(
        warehouse, run_id, repr((sources, as_of, rules, typing)), on_table
    )
    _load_sources(run, warehouse, sources, typing)
    run.step(
        "transform", lambda: warehouse.write_all(build_transformed_layer(warehouse))
    )
    run.step(
        "analyse", lambda: warehouse.write_all(clinical_tables(warehouse, as_of, rules))
    )
    candidates = get_candidate_tables(warehouse)
    key_check = check_keys(candidates)
    if key_check.passed:
        run.step("publish", lambda: warehouse.write_all(candidates), atomic=True)
    signals = {
        risk.RISK_TABLE: ["readmission_risk_score"],
        stays.VARIANCE_TABLE: ["los_outlier_flag"],
        measures.MEASURES_TABLE: ["in_denominator", "excluded_flag"],
        screenings.GAPS_TABLE: [
            f"{screening.name}_gap_flag" for screening in rules.screenings
        ],
    }
    return RefreshResult(
        warehouse,
        dict.fromkeys(candidates) | run.attempts_by_table(),
        signals,
        key_check,
    )


def clinical_tables(
    warehouse: Warehouse, as_of: date, rules: RuleSet
) -> dict[str, DataFrame]:
    """Build the four clinical tables from the transformed layer, regardless of inferred types."""
    patients, encounters, observations = (
        warehouse.read(TRANSFORMED + t) for t in CORE_TABLES
    )
    patients = PATIENTS.select(patients, ["patient_id", *LIFE_DATE_COLUMNS])
    encounters = ENCOUNTERS.select(
        encounters, ["patient_id", "procedure_code", *STAY_COLUMNS, *REASON_COLUMNS]
    )
    observations = OBSERVATIONS.select(
        observations, ["patient_id", "screening_day", *OBSERVATION_CODE_COLUMNS]
    )
    return {
        risk.RISK_TABLE: risk.compute_risk_scores(
            risk.with_condition_flags(encounters, rules), rules
        ),
        stays.VARIANCE_TABLE: stays.compute_los_variance(encounters, rules),
        measures.MEASURES_TABLE: measures.measure_eligibility(
            patients, observations, as_of, rules
        ),
        screenings.GAPS_TABLE: screenings.compute_screening_gaps(
            observations, as_of, rules
        ),
    }


def refresh_mart(
    locations: Mapping[str, str],
    warehouse: Warehouse,
    as_of: date,
    *,
    rules: RuleSet = MART,
    strict: bool = False,
    run_id: str | None = None,
    on_table: Callable[[str], None] | None = None,
) -> RefreshResult:
    """Stage the CSV sources as text, build the three models and the mart, and publish the models.

    Duplicate rows are kept and keys are not validated. With ``strict``, an unparseable value fails
    the run before any model is replaced. See ``refresh_detail`` for the other arguments.
    """

    def read_layer(prefix: str) -> list[DataFrame]:
        return [warehouse.read(prefix + table) for table in CORE_TABLES]

    def write_layer(prefix: str, tables: Sequence[DataFrame]) -> list[TableDraft]:
        return warehouse.write_all(
            {prefix + t: df for t, df in zip(CORE_TABLES, tables)}
        )

    def write_models() -> list[TableDraft]:
        patients, encounters, observations = read_layer(STAGING)
        models = [
            typed_patients(patients, as_of, strict=strict),
            ENCOUNTERS.select(encounters, strict=strict),
            OBSERVATIONS.select(observations, strict=strict),
        ]
        return write_layer(TRANSFORMED, models)

    def write_mart() -> list[TableDraft]:
        mart_df = mart.build_mart(*read_layer(TRANSFORMED), as_of, rules)
        return [warehouse.write(mart.MART_TABLE, mart_df)]

    sources = _validate_sources(locations)
    run = RunProgress(
        warehouse, run_id, repr((sources, as_of, rules, strict)), on_table
    )
    _load_sources(run, warehouse, sources, TextColumns())
    run.step("transform", write_models, atomic=True)
    run.step("analyse", write_mart)
    run.step(
        "publish", lambda: write_layer(STRUCTURED, read_layer(TRANSFORMED)), atomic=True
    )
    flags = [
        "is_los_outlier_last_visit",
        "is_in_denominator_65_plus",
        "is_hospice_excluded",
    ]
    signals = {
        mart.MART_TABLE: ["readmission_risk_score", *flags, *mart.gap_columns(rules)]
    }
    return RefreshResult(warehouse, run.attempts_by_table(), signals)


def _validate_sources(locations: Mapping[str, str]) -> dict[str, str]:
    sources = staging.named_sources(locations)
    missing = [table for table in CORE_TABLES if table not in sources]
    if missing:
        raise SchemaError(f"A refresh needs these sources too: {missing}")
    return dict(sorted(sources.items()))


def _load_sources(
    run: RunProgress,
    warehouse: Warehouse,
    sources: Mapping[str, str],
    typing: staging.Typing,
) -> None:
    """Load the sources concurrently, one step each, so a restart retries only the failed loads."""

    def write_staging(source: str) -> list[TableDraft]:
        return [
            staging.write_csv_staging(warehouse, source, sources[source], typing).draft
        ]

    def load_source(source: str) -> None:
        run.step(f"load {source}", lambda: write_staging(source))

    map_concurrently(warehouse.spark, load_source, sources)
