"""Tests for type inference, coercion, cleaning and schema alignment."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, collate
from pyspark.sql.types import StructType

from chartmill.errors import SchemaError
from chartmill.functions.parsing import YES_NO
from chartmill.operators import joins
from chartmill.operators.cleaning import clean_table, distinct_rows
from chartmill.operators.tables import align_to_schema, literal_table
from tests.support import get_executed_plan, collect_sorted, count_shuffled_rows

TYPE_INFERENCE_CASES = [
    ([None, " ", "NA"], "VARCHAR(10)"),
    (["0", "1"], "BOOLEAN"),
    (["M", "f ", "m", "Female", "male"], "BOOLEAN"),
    (["y", "n", "yes", "no", "true"], "VARCHAR(10)"),
    (["32767", "-32768", "+007"], "SMALLINT"),
    (["32768"], "INTEGER"),
    (["-2147483649"], "BIGINT"),
    (["9223372036854775808", "2"], "VARCHAR(19)"),
    (["1", "2.5", "1e-3"], "DOUBLE PRECISION"),
    (["1", "NULL"], "VARCHAR(10)"),
    (["2024-01-01", "02-01-2024", "1/3/2024", "2024-01-04T00:00:00Z"], "DATE"),
    (["2024-01-01T00:00:00.5"], "TIMESTAMP"),
    (["2024-01-01"] * 9 + ["bad"], "TIMESTAMP"),
    (["2024-01-01"] * 8 + ["bad"] * 2, "VARCHAR(10)"),
    (["8302-2", "24606-6"], "VARCHAR(10)"),
    ([" " + "\N{GRINNING FACE}" * 11], "VARCHAR(11)"),
]


def test_clean_table_deduplicates_normalised_rows_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [
            (" a ", "1969-12-31 23:59:59.9", [1]),
            ("a", "1969-12-31 23:59:59", [1]),
            ("A\t", "1969-12-31 23:59:59", [1]),
            (" ", None, None),
            (None, None, None),
        ],
        "`odd.name` string, time string, other array<int>",
    ).withColumn("time", col("time").cast("timestamp_ntz"))
    cleaned_df = clean_table(df)
    assert collect_sorted(
        cleaned_df.withColumn("time", col("time").cast("string"))
    ) == [
        (None, None, None),
        ("A\t", "1969-12-31 23:59:59", [1]),
        ("a", "1969-12-31 23:59:59", [1]),
    ]
    assert collect_sorted(clean_table(cleaned_df)) == collect_sorted(cleaned_df)


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_distinct_rows_is_exact_despite_hash_collisions(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    colliding_rows = [("a", None, None), (None, "a", None)]
    equivalent_rows = [
        ("b", "b", number)
        for number in (0.0, -0.0, float("nan"), -float("nan"), None, None)
    ]
    bulk_rows = [(str(n % 200), "c", 1.0) for n in range(300)]
    df = spark.createDataFrame(
        [*colliding_rows, *equivalent_rows, *bulk_rows],
        "hash string, count string, n double",
    )
    actual = distinct_rows(df).collect()
    expected = df.distinct().collect()
    assert len(actual) == 205 and sorted(map(str, actual)) == sorted(map(str, expected))


def test_distinct_rows_handles_wide_table(spark):
    df = spark.range(5).selectExpr(
        *(f"nullif(trim(id % 4 + {n}), '-') c{n}" for n in range(60))
    )
    assert collect_sorted(distinct_rows(df)) == [
        tuple(map(str, range(n, n + 60))) for n in range(4)
    ]


def test_distinct_rows_respects_collation(spark):
    df = literal_table(spark, [("a",), ("A",), ("b",)], "text string")
    assert (
        distinct_rows(df.select(collate("text", "UTF8_LCASE").alias("text"))).count()
        == 2
    )


def test_distinct_rows_skips_shuffle_for_unique_rows_and_counts_hashes_once(spark):
    distinct_df = distinct_rows(
        spark.range(1_000, numPartitions=2).selectExpr("string(id % 990) AS note")
    )
    assert count_shuffled_rows(distinct_df, "note") == 20
    assert get_executed_plan(distinct_df).count("Exchange hashpartitioning(hash#") == 1


def test_clean_table_shuffles_only_duplicate_rows(spark):
    notes_df = spark.range(1_000, numPartitions=2).selectExpr(
        "rpad(id % 990, 3 + id % 7) AS note"
    )
    cleaned_df = clean_table(notes_df)
    assert count_shuffled_rows(cleaned_df, "note") == 20
    assert collect_sorted(cleaned_df) == sorted((str(n),) for n in range(990))


def test_align_to_schema_drops_adds_and_casts_columns(spark):
    df = literal_table(spark, [("1", "a", "b")], "ID string, a string, b string")
    aligned_df = align_to_schema(df, StructType.fromDDL("id int, b string, c date"))
    assert collect_sorted(aligned_df) == [(1, "b", None)]


def test_align_to_schema_raises_on_data_loss(spark, settings):
    settings("spark.sql.ansi.enabled", False)
    df = literal_table(spark, [("p1",)], "id string")
    with pytest.raises(SchemaError):
        align_to_schema(df, StructType.fromDDL("other string"))
    with pytest.raises(PySparkException, match="A value of id is no int"):
        align_to_schema(df, StructType.fromDDL("id int")).collect()
