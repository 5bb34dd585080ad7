"""Screening measures: current care gaps, historical gaps and screening intervals."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    grouping_id,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from chartmill.clinical.measures import is_in_denominator
from chartmill.functions.logic import any_of, flag, null_as_false
from chartmill.functions.parsing import parse_screening_day
from chartmill.functions.temporal import age_in_years, subtract_years
from chartmill.models.entities import (
    LIFE_DATE_COLUMNS,
    OBSERVATIONS,
    OBSERVATION_CODE_COLUMNS,
    PATIENTS,
)
from chartmill.operators.joins import salted_lookup
from chartmill.operators.tables import literal_table
from chartmill.rules import DETAIL, EXTRACT_DATE, MART, RuleSet, Screening
from chartmill.sources.extracts import Extracts
from chartmill.sources.warehouse import Warehouse, store

GAPS_TABLE = "clinical_care_gaps"
EVIDENCE_COLUMNS = ("patient_id", "observation_timestamp", *OBSERVATION_CODE_COLUMNS)

DateParser = Callable[[Column], Column]


def compute_screening_gaps(
    observations: DataFrame, as_of: date, rules: RuleSet
) -> DataFrame:
    """Compute a gap flag and the latest ``screening_day`` per patient and screening.

    Includes every patient with an observation, regardless of age, gender or death. Future-dated
    screenings count.
    """
    last_dates = [
        F.max(when(s.concept.is_observed(), col("screening_day"))).alias(
            f"last_{s.name}"
        )
        for s in rules.screenings
    ]
    gap_flags = [
        flag(s.is_overdue(last_date, lit(as_of))).alias(f"{s.name}_gap_flag")
        for s, last_date in zip(rules.screenings, last_dates)
    ]
    return observations.groupBy("patient_id").agg(*gap_flags, *last_dates)


def compute_cleaned_gaps(
    extracts: Extracts,
    as_of: date,
    rules: RuleSet,
    read_day: DateParser = parse_screening_day,
) -> DataFrame:
    """Run ``compute_screening_gaps`` on the cleaned extract, parsing only screening dates."""
    observations = extracts.cleaned(
        OBSERVATIONS, "patient_id", "date_as_written", *OBSERVATION_CODE_COLUMNS
    )
    is_screening = any_of(
        screening.concept.is_observed() for screening in rules.screenings
    )
    screening_date = when(is_screening, read_day(col("date_as_written")).cast("date"))
    return compute_screening_gaps(
        observations.withColumn("screening_day", screening_date), as_of, rules
    )


def last_done_at(screening: Screening) -> str:
    """Return the screening's latest-timestamp column name in ``aggregate_care_evidence``."""
    return f"last_{screening.name}_at"


def aggregate_care_evidence(observations: DataFrame, rules: RuleSet) -> DataFrame:
    """Compute each patient's latest screening timestamps and ``is_hospice_excluded`` in one scan.

    Patients with no screening or hospice observations are omitted.
    """
    observed_at = col("observation_timestamp")
    return (
        _filter_relevant_observations(observations, rules)
        .groupBy("patient_id")
        .agg(
            *(
                F.max(when(s.concept.is_observed(), observed_at)).alias(last_done_at(s))
                for s in rules.screenings
            ),
            F.max(flag(rules.hospice.is_observed())).alias("is_hospice_excluded"),
        )
    )


def has_gap(screening: Screening, as_of: date) -> Column:
    """Return whether the screening is due. Requires ``gender`` and the care evidence columns."""
    is_overdue = screening.is_overdue(col(last_done_at(screening)), lit(as_of))
    return screening.applies_to(col("gender")) & is_overdue


def _filter_relevant_observations(observations: DataFrame, rules: RuleSet) -> DataFrame:
    concepts = [rules.hospice, *(screening.concept for screening in rules.screenings)]
    return observations.where(
        isnotnull("patient_id") & any_of(c.is_observed() for c in concepts)
    )


def compute_gaps_over_time(
    patients: DataFrame, observations: DataFrame, dates: Sequence[date], rules: RuleSet
) -> DataFrame:
    """Compute point-in-time denominator, exclusion and gap counts for each date.

    Observations are aggregated into the dates they cover for each patient, so all dates are
    evaluated with one scan and one join.
    """
    as_of = col("as_of")
    exploded_dates = explode(lit(list(dates)))
    coverage = _get_covered_dates(
        _filter_relevant_observations(observations, rules).withColumn(
            "as_of", exploded_dates
        ),
        rules,
    )

    def is_covered(name: str) -> Column:
        return null_as_false(array_contains(f"{name}_dates", as_of))

    def count_gaps(screening: Screening) -> Column:
        is_due = screening.applies_to(col("gender")) & ~is_covered(screening.name)
        return count_if(is_due).alias(f"{screening.name}_gaps")

    meets_min_age = age_in_years(col("birth_date"), as_of) >= rules.denominator_age
    counts = (
        salted_lookup(patients, coverage, ["patient_id"])
        .withColumn("as_of", exploded_dates)
        .where(meets_min_age & ~null_as_false(col("death_date") <= as_of))
        .groupBy("as_of")
        .agg(
            count("*").alias("denominator"),
            count_if(is_covered("hospice")).alias("excluded"),
            *map(count_gaps, rules.screenings),
        )
    )
    date_spine = literal_table(
        patients.sparkSession, [(day,) for day in dates], "as_of date"
    )
    return date_spine.join(counts, "as_of", "left").fillna(0)


def _get_covered_dates(observations: DataFrame, rules: RuleSet) -> DataFrame:
    """Collect the ``as_of`` dates covered by an unexpired observation, per patient and concept."""
    as_of = col("as_of")
    observation_date = col("observation_timestamp").cast("date")
    coverage_conditions = {"hospice": rules.hospice.is_observed()} | {
        screening.name: screening.concept.is_observed()
        & ~screening.is_overdue(observation_date, as_of)
        for screening in rules.screenings
    }
    date_sets = [
        collect_set(when(condition, as_of)).alias(f"{name}_dates")
        for name, condition in coverage_conditions.items()
    ]
    return (
        observations.where(observation_date <= as_of)
        .groupBy("patient_id")
        .agg(*date_sets)
    )


def care_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    rules: RuleSet = DETAIL,
    read_day: DateParser = parse_screening_day,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Replace ``clinical_care_gaps`` with each patient's gap flags and latest screening dates.

    By default, a date with no time component closes a gap only if it is in day-first format. Pass
    a different ``read_day`` parser, such as ``parsing.parse_any_time``, to accept other formats.
    """
    gaps = compute_cleaned_gaps(Extracts(spark, data_dir), as_of, rules, read_day)
    return store(gaps, GAPS_TABLE, warehouse)


def screenings_due_soon(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    rules: RuleSet = MART,
    within_days: int = 180,
) -> DataFrame:
    """List screenings that will become gaps in the mart within ``within_days``, for outreach.

    Only includes screenings still valid on ``as_of``, for non-excluded denominator patients.
    """
    extracts = Extracts(spark, data_dir)
    patients = extracts.as_delivered(
        PATIENTS, "patient_id", "gender", *LIFE_DATE_COLUMNS
    )
    evidence = aggregate_care_evidence(
        extracts.as_delivered(OBSERVATIONS, *EVIDENCE_COLUMNS), rules
    )
    horizon_date = as_of + timedelta(days=within_days)

    def build_expiring_entry(screening: Screening) -> Column:
        last_done = col(last_done_at(screening)).alias("last_done_at")
        entry = struct(lit(screening.name).alias("screening"), last_done)
        return when(
            ~has_gap(screening, as_of) & has_gap(screening, horizon_date), entry
        )

    expiring_screenings = array_compact(
        array(*map(build_expiring_entry, rules.screenings))
    )
    return (
        salted_lookup(
            patients.where(is_in_denominator(as_of, rules)), evidence, ["patient_id"]
        )
        .where(col("is_hospice_excluded") == 0)
        .select("patient_id", inline(expiring_screenings))
        .distinct()
    )


def screening_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    rules: RuleSet = MART,
) -> DataFrame:
    """Report screening rates of the denominator by state, race and gender, with all subtotals.

    Excluded patients are counted but omitted from the rates. ``grouping_level`` is a bitmask of
    the rolled-up dimensions: 4 for state, 2 for race and 1 for gender.
    """
    extracts = Extracts(spark, data_dir)
    dimensions = ("state", "race", "gender")
    patients = extracts.as_delivered(
        PATIENTS, "patient_id", *dimensions, *LIFE_DATE_COLUMNS
    )
    evidence = aggregate_care_evidence(
        extracts.as_delivered(OBSERVATIONS, *EVIDENCE_COLUMNS), rules
    )
    is_excluded = null_as_false(col("is_hospice_excluded") == 1)

    def compute_rate(screening: Screening) -> Column:
        is_eligible = ~is_excluded & screening.applies_to(col("gender"))
        return avg(when(is_eligible, flag(~has_gap(screening, as_of))))

    rates = {
        f"{screening.name}_rate": compute_rate(screening)
        for screening in rules.screenings
    }
    return (
        salted_lookup(
            patients.where(is_in_denominator(as_of, rules)), evidence, ["patient_id"]
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("grouping_level"),
            count("*").alias("denominator"),
            count_if(is_excluded).alias("excluded"),
            *(column.alias(name) for name, column in rates.items()),
        )
        .select("grouping_level", *dimensions, "denominator", "excluded", *rates)
    )


def care_gap_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    rules: RuleSet = MART,
    years: int = 10,
) -> DataFrame:
    """Backfill year-end denominator, exclusion and gap counts for the years before ``as_of``."""
    extracts = Extracts(spark, data_dir)
    return compute_gaps_over_time(
        extracts.as_delivered(PATIENTS, "patient_id", "gender", *LIFE_DATE_COLUMNS),
        extracts.as_delivered(OBSERVATIONS, *EVIDENCE_COLUMNS),
        [date(year, 12, 31) for year in range(as_of.year - years, as_of.year)],
        rules,
    )


def screening_intervals(
    spark: SparkSession, data_dir: str, *, rules: RuleSet = DETAIL
) -> DataFrame:
    """Measure how regularly each patient was screened and how often a screening lapsed."""
    observations = Extracts(spark, data_dir).cleaned(OBSERVATIONS, *EVIDENCE_COLUMNS)
    screening_structs = [
        struct(
            lit(s.name).alias("screening"),
            lit(s.years).alias("years"),
            s.concept.is_observed().alias("is_done"),
        )
        for s in rules.screenings
    ]
    screening_dates = (
        _filter_relevant_observations(observations, rules)
        .select("*", inline(array(*screening_structs)))
        .where(col("is_done") & isnotnull("observation_timestamp"))
        .select(
            "patient_id",
            "screening",
            "years",
            to_date("observation_timestamp").alias("day"),
        )
        .distinct()
    )
    # One row per calendar day keeps window partitions small, even for a skewed placeholder ID.
    previous_date = lag("day").over(
        Window.partitionBy("patient_id", "screening").orderBy("day")
    )
    is_lapsed = col("previous") < subtract_years(col("day"), col("years"))
    return (
        screening_dates.withColumn("previous", previous_date)
        .groupBy("patient_id", "screening")
        .agg(
            count("*").alias("screening_days"),
            F.min("day").alias("first_done"),
            F.max("day").alias("last_done"),
            F.max(datediff("day", "previous")).alias("longest_gap_days"),
            count_if(is_lapsed).alias("lapses"),
        )
    )
