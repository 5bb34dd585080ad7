"""Tests for CSV I/O, scratch storage and the warehouse."""

import csv
import io
import random
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from chartmill.errors import ConfigurationError, MalformedSourceError, SchemaError
from chartmill.plans.cleanup import clean_up, find_stale_versions, storage_report
from chartmill.sources.csv_files import read_csv, write_csv
from chartmill.sources.scratch import create_scratch_folder, shared_folder
from chartmill.sources.warehouse import Warehouse
from tests.support import sort_rows, collect_sorted

SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Synthetic values that expose common bugs in CSV and database handling.
CSV_EDGE_CASE_VALUES = [
    '"',
    '""',
    ' "a" ',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\\",
    'a\\"b',
    "#1",
    " x ",
    "007",
]
CSV_EDGE_CASE_VALUES.append("é😀" * 20_000)


def write_csv_file(folder, content, name="source.csv"):
    path = folder / name
    path.write_bytes(content.encode())
    return str(path)


@pytest.fixture(params=["whole files", "tiny blocks"])
def read(request, spark, settings):
    if request.param == "tiny blocks":
        settings("spark.sql.files.maxPartitionBytes", 5)
    return lambda path: read_csv(spark, path)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [*zip(CSV_EDGE_CASE_VALUES, reversed(CSV_EDGE_CASE_VALUES)), (None, None)]
    write_csv(spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "out"))
    assert collect_sorted(read_csv(spark, str(tmp_path / "out"))) == sort_rows(rows)


def test_gzipped_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [*zip(CSV_EDGE_CASE_VALUES, reversed(CSV_EDGE_CASE_VALUES)), (None, None)]
    folder = tmp_path / "out"
    df = spark.createDataFrame(rows, "a string, b string").coalesce(1)
    write_csv(df, str(folder), rows_per_file=5, gzip=True)
    assert [file.suffix for file in folder.glob("part-*")] == [".gz"] * 3
    assert collect_sorted(read_csv(spark, str(folder))) == sort_rows(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_handles_values_spanning_input_splits(
    spark, settings, tmp_path, line_end
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    settings("spark.sql.files.openCostInBytes", 1)
    settings("spark.sql.files.maxPartitionBytes", 97)
    rng = random.Random(1)
    values = [
        *CSV_EDGE_CASE_VALUES[:-1],
        None,
        "plain",
        "x,y\n" * 80,
        '\n\n"\n',
        "ends\r\n",
    ]
    rows = [(str(number), *rng.choices(values, k=2)) for number in range(150)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [("n", "two\nlines", "b"), *rows]
    )
    assert collect_sorted(
        read_csv(spark, write_csv_file(tmp_path, buffer.getvalue()))
    ) == sort_rows(rows)


@pytest.mark.parametrize(
    "records",
    [
        '1,x\n2,"cut\n3,y\n4,z\n',
        '1,5" nail\n',
        '1,5" nail\n2,x\n3,6" nail\n',
        '1,"a"b\n',
        "1,x\r2,y\n",
    ],
)
def test_read_csv_rejects_malformed_file(read, tmp_path, records):
    with pytest.raises(MalformedSourceError, match="stray or unclosed quote"):
        read(write_csv_file(tmp_path, "a,b\n" + records))


@pytest.mark.parametrize(
    ("content", "rows"),
    [
        ('a,b\r\n1,"x\r\ny"\r\n', [("1", "x\r\ny")]),
        ("a,b\n1,NA\r\n2,y\r\n", [("1", "NA"), ("2", "y")]),
        (
            '\n\r\n\n\n\n\n\na,b\n1,"\n\n\n\n\n\n\n\n"\n\n2',
            [("1", "\n" * 8), ("2", None)],
        ),
    ],
)
def test_read_csv_handles_mixed_line_endings_and_quoted_newlines(
    read, tmp_path, content, rows
):
    assert collect_sorted(read(write_csv_file(tmp_path, content))) == rows


def test_read_csv_normalises_headers_and_pads_short_records(read, tmp_path):
    content = '\N{ZERO WIDTH NO-BREAK SPACE}"Cost, $",,Select\r\n1,2,3\r\n\r\n"4,5"\r\n'
    df = read(write_csv_file(tmp_path, content))
    assert df.columns == ["cost", "col", "select"]
    assert collect_sorted(df) == [("1", "2", "3"), ("4,5", None, None)]


def test_read_csv_rejects_extra_fields_despite_column_pruning(read, tmp_path):
    with pytest.raises(MalformedSourceError, match="more fields than its header"):
        read(write_csv_file(tmp_path, "a,b\n1,2\n1,2,\n")).select("b").collect()


def test_read_csv_rejects_files_with_different_column_order(read, tmp_path):
    write_csv_file(tmp_path, "a,b,\n1,2\n", "first.csv")
    write_csv_file(tmp_path, "A,B,\n3,4\n", "second.csv")
    assert collect_sorted(read(str(tmp_path))) == [("1", "2", None), ("3", "4", None)]
    write_csv_file(tmp_path, "b,a,\n6,5\n", "third.csv")
    with pytest.raises(MalformedSourceError, match="different headers"):
        read(str(tmp_path))


def test_read_csv_reports_colliding_headers(spark, tmp_path):
    with pytest.raises(SchemaError, match=r"\['a b', 'a-b'\]"):
        read_csv(spark, write_csv_file(tmp_path, "a b,c,a-b\n1,2,3\n"))


def test_scratch_folders_are_created_under_checkpoint_dir(spark, settings, tmp_path):
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    settings("spark.checkpoint.dir", str(tmp_path))
    assert create_scratch_folder(spark, "trial").startswith(f"file:{tmp_path}/trial-")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_compression_defaults_to_zstd_unless_session_overrides(
    warehouse, settings, tmp_path
):
    def write_and_get_codecs():
        df = read_csv(warehouse.spark, write_csv_file(tmp_path, "a\n1\n"))
        files = [*df.inputFiles(), *warehouse.replace("t", df).inputFiles()]
        return {file.split(".")[-2] for file in files}

    assert write_and_get_codecs() == {"zstd"}
    settings("spark.sql.parquet.compression.codec", "snappy")
    assert write_and_get_codecs() == {"snappy"}


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.replace_all({"a": spark.range(1), "b": spark.range(2)})
    failing_df = spark.range(1).select(
        raise_error(lit("disk full")).cast("int").alias("id")
    )
    with pytest.raises(SPARK_ERRORS):
        warehouse.replace_all(
            {"a": spark.range(5), "b": failing_df, "c": spark.range(5)}
        )
    assert {name: warehouse.read(name).count() for name in warehouse.names()} == {
        "a": 1,
        "b": 2,
    }


def test_replacing_table_from_itself_keeps_old_version_readable(spark, warehouse):
    before_df = warehouse.replace("t", spark.range(2))
    after_df = warehouse.replace("t", before_df.select((col("id") + 10).alias("id")))
    assert (collect_sorted(before_df), collect_sorted(after_df)) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )
    (stale_version,) = find_stale_versions(warehouse)
    assert collect_sorted(spark.read.parquet(stale_version.folder)) == [(0,), (1,)]


def test_clean_up_deletes_own_stale_versions_and_reports_others(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    warehouse.write("t", spark.range(2))
    second_run = Warehouse(spark, warehouse.database)
    second_run.replace("t", spark.range(10))
    second_run.replace("t", spark.range(20))
    second_run.write("t", spark.range(40))
    assert collect_sorted(storage_report(second_run)) == [("t", 20, 0, 73)]
    for _ in range(2):
        assert sorted(version.state for version in clean_up(second_run)) == [
            "abandoned",
            "superseded",
        ]
    assert collect_sorted(storage_report(second_run)) == [("t", 20, 0, 23)]
    assert clean_up(warehouse) == []
    assert collect_sorted(storage_report(second_run)) == [("t", 20, 0, 20)]


def test_reopening_warehouse_completes_interrupted_commit(
    spark, warehouse, monkeypatch
):
    warehouse.replace_all({"a": spark.range(1), "b": spark.range(1)})
    original_point_at = warehouse._point_at

    def interrupt_on_table_b(staged_table):
        if staged_table.name == "b":
            raise KeyboardInterrupt
        original_point_at(staged_table)

    monkeypatch.setattr(warehouse, "_point_at", interrupt_on_table_b)
    with pytest.raises(KeyboardInterrupt):
        warehouse.replace_all({"a": spark.range(2), "b": spark.range(2)})
    reopened = Warehouse(spark, warehouse.database)
    assert [reopened.read(name).count() for name in "ab"] == [2, 2]


def test_tables_are_recovered_without_metastore(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    recovered = Warehouse(spark, f"{warehouse.database}_again", warehouse.location)
    assert recovered.read("t").count() == 3


def test_interleaved_writers_preserve_each_others_tables(spark, warehouse):
    warehouse.replace("a", spark.range(1))
    other_writer = Warehouse(spark, warehouse.database)
    warehouse.replace("a", spark.range(2))
    other_writer.replace("b", spark.range(3))
    reopened = Warehouse(spark, warehouse.database)
    assert [reopened.read(name).count() for name in "ab"] == [2, 3]


def test_replace_backs_up_externally_created_table(spark, warehouse):
    spark.range(4).write.saveAsTable(warehouse.qualified("t"))
    with pytest.raises(SchemaError, match="not made by a stream"):
        warehouse.growing_table("t", spark.range(1).schema)
    assert warehouse.replace("t", spark.range(1)).count() == 1
    (backup_name,) = warehouse.names("superseded_t_")
    assert warehouse.read(backup_name).count() == 4


def test_warehouse_location_supports_spaces_and_quotes(spark, tmp_path):
    folder = tmp_path / "St Mary's 100%"
    Warehouse(spark, "oddly_placed", str(folder)).replace("t", spark.range(2))
    assert spark.table("oddly_placed.t").count() == 2
    assert [path.name for path in tmp_path.iterdir()] == [folder.name]


def test_table_name_prefix_is_matched_literally(spark, warehouse):
    names = ["staging_a", "stagingxb", "old_staging_c"]
    warehouse.replace_all(dict.fromkeys(names, spark.range(1)))
    assert warehouse.names("staging_") == ["staging_a"]
