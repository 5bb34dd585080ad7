"""Tests for model accuracy on held-out data and handling of degenerate training data."""

import math
import math
import random
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from chartmill.identity import linkage
from chartmill.identity.linkage import probabilistic_patient_linkage
from chartmill.learning.length_of_stay import expected_los_model
from chartmill.learning.readmission import readmission_model
from chartmill.learning.risk_weights import fit_logistic, risk_weight_fit
from chartmill.learning.segments import COUNT_FEATURES, patient_segments
from chartmill.operators.tables import literal_table
from tests.support import (
    index_rows_by_key,
    run_sql_definition,
    collect_sorted,
    write_tables,
)

FUTURE_INPATIENT_ENCOUNTER = {
    "start": "2030-01-01",
    "stop": "2030-01-09",
    "encounterclass": "Inpatient",
}


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def fit(spark, *groups):
    df = literal_table(spark, groups, "x double, positives bigint, negatives bigint")
    return fit_logistic(df, [col("x")])


def test_logistic_fit_recovers_log_odds(spark):
    assert fit(spark, (0, 1, 9), (1, 6, 2)) == pytest.approx(
        [math.log(1 / 9), math.log(27)]
    )


@pytest.mark.parametrize(
    "groups",
    [
        pytest.param([], id="no rows"),
        pytest.param([(0, 0, 5), (1, 0, 5)], id="one outcome"),
        pytest.param([(2, 3, 5)], id="constant feature"),
        pytest.param([(0, 0, 5), (1, 5, 0)], id="separated"),
        pytest.param([(0, 3, 5), (1, 5, 0)], id="separated but for a tie"),
    ],
)
def test_logistic_fit_returns_none_for_degenerate_data(spark, groups):
    assert fit(spark, *groups) is None


def test_risk_weights_maximize_likelihood(spark, awkward_dir):
    encounters = run_sql_definition("cleaned_encounters", awkward_dir).to_pandas()
    admissions = run_sql_definition("followed_admissions", awkward_dir).to_pandas()
    histories = [
        encounters[(encounters.patient == a.patient) & (encounters.began <= a.began)]
        for a in admissions.itertuples()
    ]
    features = np.array(
        [[1, np.log1p(e.chronic.sum()), np.log1p(e.acute.sum())] for e in histories]
    )
    rows_by_term = index_rows_by_key(risk_weight_fit(spark, awkward_dir), "term")
    weights = [rows_by_term[term].weight for term in ("intercept", "chronic", "acute")]
    residuals = admissions.readmitted - 1 / (1 + np.exp(-features @ weights))
    assert features.T @ residuals == pytest.approx([0, 0, 0], abs=1e-8)
    assert rows_by_term["acute"][2:] == (len(admissions), admissions.readmitted.sum())


def test_readmission_model_auc_on_holdout_discharges(spark, large_dir, warehouse):
    scored = readmission_model(spark, large_dir, warehouse=warehouse).toPandas()
    admissions = run_sql_definition("readmissions_30_day", large_dir).to_pandas()
    holdout = admissions[admissions.discharged_at >= "2023-01-01"]
    assert (len(scored), scored.readmitted.sum()) == (
        len(holdout),
        holdout.readmitted.sum(),
    )
    pos_scores, neg_scores = (
        scored.probability[scored.readmitted == n].to_numpy() for n in (1, 0)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc > 0.7
    assert collect_sorted(warehouse.read("readmission_model_metrics")) == [
        ("area_under_roc", pytest.approx(auc, abs=0.005))
    ]


def test_future_records_do_not_leak_into_readmission_predictions(
    spark, sample_dir, tmp_path
):
    def collect_predictions():
        scored_df = readmission_model(spark, str(tmp_path)).where(
            "year(discharged_at) < 2030"
        )
        return collect_sorted(scored_df.drop("readmitted"))

    for name in ("patients", "encounters", "observations"):
        write_tables(
            tmp_path,
            **{name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()},
        )
    baseline = collect_predictions()
    observation = {"date": "2030-01-01", "code": "7101-1", "value": "240"}
    write_tables(
        tmp_path,
        encounters=[
            FUTURE_INPATIENT_ENCOUNTER | {"patient": row[1], "reasoncode": "A41"}
            for row in baseline
        ],
        observations=[observation | {"patient": row[1]} for row in baseline],
    )
    assert [row[-1] for row in collect_predictions()] == pytest.approx(
        [row[-1] for row in baseline]
    )


def test_expected_los_model_outperforms_median_baseline(spark, large_dir, warehouse):
    scored = expected_los_model(spark, large_dir, warehouse=warehouse).toPandas()
    admissions = run_sql_definition("followed_admissions", large_dir).to_pandas()
    assert len(scored) == (admissions.began >= "2023-01-01").sum()
    median_los = admissions.micros[admissions.ended < "2023-01-01"].median() / 864e8
    model_error = np.log(scored.los_days / scored.predicted_los_days).abs().mean()
    baseline_error = np.log(scored.los_days / median_los).abs().mean()
    assert model_error < 0.85 * baseline_error
    assert dict(
        collect_sorted(warehouse.read("expected_los_model_metrics"))
    ) == pytest.approx(
        {"mean_log_error": model_error, "median_baseline_log_error": baseline_error},
        rel=0.01,
    )


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    patients = patient_segments(spark, sample_dir).toPandas()
    points = np.column_stack(
        [patients.age_years, np.log1p(patients[list(COUNT_FEATURES)])]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert sorted(set(patients.segment)) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [points[patients.segment == label].mean(axis=0) for label in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[patients.segment]) ** 2).sum() < 0.42 * (
        points**2
    ).sum()
    assert (distances.argmin(axis=1) == patients.segment).mean() > 0.97


def test_models_return_defaults_without_usable_training_data(spark, tmp_path):
    patients = [{"id": patient_id, "birthdate": "1950-01-01"} for patient_id in "ab"]
    data_dir = write_tables(tmp_path, observations=[], patient_updates=[])
    write_tables(
        tmp_path,
        patients=patients,
        encounters=[FUTURE_INPATIENT_ENCOUNTER | {"patient": "p"}],
    )
    assert readmission_model(spark, data_dir).first().probability == 0.5
    assert expected_los_model(spark, data_dir).first().predicted_los_days == 1
    assert {row.segment for row in patient_segments(spark, data_dir).collect()} == {0}
    assert {row.weight for row in risk_weight_fit(spark, data_dir).collect()} == {None}
    assert probabilistic_patient_linkage(spark, data_dir).isEmpty()


def test_linkage_finds_duplicates_without_shared_identifiers(spark, tmp_path):
    # All patients are synthetic. Every tenth has a duplicate record; half of those share the SSN.
    rng = random.Random(8)

    def random_name():
        return "".join(rng.choices("aeiklmnorstu", k=7))

    def random_address():
        return {
            "address": f"{rng.randrange(999)} {random_name()} Way",
            "zip": str(rng.randrange(60)),
        }

    first_names = [random_name() for _ in range(150)]
    last_names = [random_name() for _ in range(400)]
    patients = [
        {
            "id": f"a{n}",
            "ssn": f"paper{n}",
            "first": rng.choice(first_names),
            "last": rng.choice(last_names),
            "birthdate": f"19{rng.randint(30, 99)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}",
            **random_address(),
        }
        for n in range(2_000)
    ]
    duplicates = [
        patient
        | {"id": f"b{n}", "ssn": patient["ssn"] if n % 2 else None}
        | rng.choice([{}, random_address()])
        | rng.choice(
            [
                {},
                {"last": patient["last"][1:]},
                {"first": patient["first"].upper() + "e"},
            ]
        )
        for n, patient in enumerate(patients[::10])
    ]
    placeholder = {"first": "Unknown", "last": "Unknown", "birthdate": "1900-01-01"}
    unidentified = [placeholder | {"id": f"c{n}"} for n in range(900)]
    updated = patients[1] | {"last": random_name(), **random_address()}
    data_dir = write_tables(
        tmp_path,
        patients=[
            *patients,
            *duplicates,
            *unidentified,
            updated | {"id": "d", "ssn": None},
            {},
        ],
        patient_updates=[updated],
    )
    expected_pairs = {
        (a["id"], b["id"]) for a, b in zip(patients[::10], duplicates) if not b["ssn"]
    }
    links_df = probabilistic_patient_linkage(spark, data_dir)
    actual_pairs = set(collect_sorted(links_df.select("master_id", "patient_id_b")))
    assert ("a1", "d") in actual_pairs
    assert len(actual_pairs & expected_pairs) >= 0.95 * len(expected_pairs)
    assert len(actual_pairs & expected_pairs) >= 0.95 * len(actual_pairs)


def test_true_match_is_linked_despite_sparse_record_in_its_only_block(spark, tmp_path):
    # All patients are synthetic. SSN matches teach the model that duplicates share a birth date.
    def make_patient(n):
        name = f"{n * 7919**3:x}"
        birth_date = date(1930, 1, 1) + timedelta(days=n * 97)
        return {
            "first": name,
            "last": name[::-1],
            "birthdate": str(birth_date),
            "ssn": f"paper{n}",
        }

    ssn_matches = [
        make_patient(n) | {"id": f"{prefix}{n}"}
        for n in range(1, 200)
        for prefix in "ab"
    ]
    shared_fields = {"first": "Ann", "last": "Quill", "address": "1 Elm Way"}
    block = [
        shared_fields | {"id": "p1", "birthdate": "1991-12-30"},
        shared_fields | {"id": "p2", "birthdate": "1950-03-04"},
        shared_fields | {"id": "p3", "birthdate": "1950-03-05"},
        shared_fields | {"id": "p0"},
    ]
    data_dir = write_tables(tmp_path, patients=ssn_matches + block, patient_updates=[])
    links_df = probabilistic_patient_linkage(spark, data_dir)
    assert ("p2", "p3") in collect_sorted(
        links_df.select("patient_id_a", "patient_id_b")
    )


def test_placeholder_names_do_not_inflate_candidate_pairs(spark):
    registrations_df = spark.range(3_000).selectExpr(
        "string(id) AS patient_id",
        "'Unknown' AS first_name",
        "'Unknown' AS last_name",
        "DATE '1900-01-01' AS birth_date",
        "concat(id div 2, ' Elm Way') AS address",
        "string(id div 2) AS zip",
    )
    profiles_df = linkage.build_profiles(registrations_df)
    weights = linkage.MatchWeights.learn(
        profiles_df, spark.createDataFrame([], "a string, b string")
    )
    assert (
        linkage.generate_candidate_pairs(profiles_df, weights, math.log2(1_500)).count()
        <= 1_500
    )
