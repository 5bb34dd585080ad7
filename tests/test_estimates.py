"""Tests that approximate aggregations match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from chartmill.measurements.readings import approx_measurement_percentiles
from chartmill.quality.profiling import approx_column_distincts, find_heavy_hitters
from chartmill.utilization.flow import approx_active_patients
from tests.support import index_rows_by_key, run_sql_definition, collect_sorted


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def pair_with_exact(estimates_df, exact, *key_cols):
    rows_by_key = index_rows_by_key(estimates_df, *key_cols)
    assert len(rows_by_key) == exact.num_rows
    return [
        (rows_by_key[tuple(row[name] for name in key_cols)], row)
        for row in exact.to_pylist()
    ]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_distincts(spark, folder):
    estimates_df = approx_column_distincts(spark, folder)
    exact = run_sql_definition("exact_column_distincts", folder)
    for estimate, expected in pair_with_exact(
        estimates_df, exact, "table_name", "column_name"
    ):
        assert estimate.filled_count == expected["filled_count"]
        assert estimate.distinct_estimate == approx_count(expected["distinct_count"])
        assert (
            min(estimate.filled_count, 1)
            <= estimate.distinct_estimate
            <= estimate.filled_count
        )


def test_active_patients(spark, folder):
    estimates_df = approx_active_patients(spark, folder)
    exact = run_sql_definition("exact_active_patients", folder)
    for estimate, expected in pair_with_exact(
        estimates_df, exact, "organization_id", "visit_month"
    ):
        assert estimate.visits == expected["visits"]
        for name in ("month_patients", "active_patients"):
            assert 1 <= estimate[name] == approx_count(expected[name])


def test_measurement_percentiles(spark, folder):
    estimates_df = approx_measurement_percentiles(spark, folder)
    exact = run_sql_definition("sorted_measurements", folder)
    for estimate, expected in pair_with_exact(estimates_df, exact, "code", "units"):
        values = expected["ascending"]
        assert estimate.value_count == len(values)
        for value, quantile in [
            (estimate.p05, 0.05),
            (estimate.p50, 0.5),
            (estimate.p95, 0.95),
        ]:
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            rank_error = min(abs(rank - quantile * len(values)) for rank in ranks)
            assert rank_error <= 0.01 * len(values) + 1


@pytest.mark.parametrize("placed", ["id < 500", "id >= 49500", "id % 100 = 0"])
def test_finds_heavy_hitter_at_threshold_among_unique_values(spark, placed):
    key_expr = f"if({placed}, 'heavy', if(id % 250 = 1, 'light', string(id))) AS key"
    df = spark.range(50_000, numPartitions=7).selectExpr(key_expr)
    assert collect_sorted(find_heavy_hitters(df, share=0.01)) == [("key", "heavy", 500)]
