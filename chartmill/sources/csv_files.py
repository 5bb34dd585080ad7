"""Lossless reading and writing of CSV files with a header row."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    raise_error,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from chartmill.errors import MalformedSourceError, SchemaError
from chartmill.functions.csv_text import is_well_formed, split_fields
from chartmill.functions.text import normalize_name, normalized_name, quoted
from chartmill.operators.tables import pushdown_barrier
from chartmill.session import table_codec
from chartmill.sources.csv_blocks import (
    MALFORMED_QUOTE_REASON,
    fixed_file_splits,
    scan_files,
)
from chartmill.sources.files import Journal, list_names, make_folder, move, unique_name
from chartmill.sources.scratch import spill_to_parquet

_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def read_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read a CSV file, or a folder of files sharing a header, as strings with normalised column names.

    Files of any size are parsed in parallel using the grammar in ``functions.csv_text``. Empty
    values and missing trailing fields become null. Malformed text, a record with more fields than
    the header, or mismatched headers raise ``MalformedSourceError``.
    The files are parsed once, eagerly, and the result is materialised on shared storage.
    """
    with open_csv(spark, location) as df:
        return df


@contextmanager
def open_csv(
    spark: SparkSession, location: str, *, one_pass: bool = False
) -> Iterator[DataFrame]:
    """Yield the same DataFrame as ``read_csv``, for use inside the ``with`` block.

    Set ``one_pass`` to skip materialisation when the caller makes a single full scan. Malformed
    input is then detected during that scan.
    """
    try:
        with fixed_file_splits(spark):
            raw_names, segments_df, fragments_df = scan_files(spark, location)
            column_names = normalise_column_names(raw_names)
            parsed_df = _parsed(segments_df, column_names)
            df = parsed_df.drop("_fragment") if fragments_df is None else parsed_df
            if not one_pass:
                df = spill_to_parquet(df, compression=table_codec(spark))
            if fragments_df is not None:
                df = _with_reassembled_records(
                    df,
                    _parsed(fragments_df, column_names) if one_pass else df,
                    column_names,
                )
            yield df
    except SparkRuntimeException as error:
        if reason := (error.getMessageParameters() or {}).get("errorMessage"):
            raise MalformedSourceError(f"{location} has {reason}.") from None
        raise


def _with_reassembled_records(
    parsed_df: DataFrame, fragments_df: DataFrame, column_names: list[str]
) -> DataFrame:
    """Union the complete records with those reassembled from ``fragments_df``."""
    merged_df = spill_to_parquet(
        _parsed(
            _merge_fragments(fragments_df.select("_fragment.*").dropna(subset="text")),
            column_names,
        )
    )
    return (
        parsed_df.where(isnull("_fragment"))
        .drop("_fragment")
        .union(merged_df.drop("_fragment"))
    )


def _parsed(segments_df: DataFrame, column_names: list[str]) -> DataFrame:
    """Validate and parse data records into columns, passing partial ones through in ``_fragment``."""
    text, fields = col("text"), col("fields")
    is_complete = ~col("starts_inside") & ~col("ends_inside")
    open_quote, close_quote = (
        when(col(f"{e}_inside"), '"').otherwise("") for e in ("starts", "ends")
    )
    is_plain = ~text.contains('"') & ~text.contains("\r")
    header_mismatch = transform(
        fields, lambda raw_name: normalized_name(raw_name)
    ) != _names_array(column_names)
    error_reason = (
        when(
            ~(is_plain | is_well_formed(concat(open_quote, text, close_quote))),
            MALFORMED_QUOTE_REASON,
        )
        .when(col("is_header") & header_mismatch, "files with different headers")
        .when(
            array_size(fields) > len(column_names),
            "a record with more fields than its header",
        )
    )
    is_data = when(error_reason.isNull(), ~(is_complete & col("is_header")))
    split_df = pushdown_barrier(
        segments_df.withColumn("fields", when(is_complete, split_fields(text))),
        ["fields"],
    )
    return (
        split_df.where(is_data.otherwise(raise_error(error_reason)))
        .withColumn("_fragment", when(~is_complete, struct(*segments_df.columns)))
        .selectExpr(
            *(
                f"nullif(get(fields, {i}), '') AS {quoted(name)}"
                for i, name in enumerate(column_names)
            ),
            "_fragment",
        )
    )


def _names_array(column_names: list[str]) -> Column:
    return split(lit(" ".join(column_names)), " ")


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records that span block boundaries, returning one row per record."""
    sorted_fragments = sort_array(collect_list(struct("block", "text")))
    return (
        fragments_df.groupBy("first_block")
        .agg(
            array_join(sorted_fragments.text, "\n").alias("text"),
            F.max("is_header").alias("is_header"),
        )
        .withColumns({"starts_inside": lit(False), "ends_inside": lit(False)})
    )


def normalise_column_names(raw_names: Sequence[str]) -> list[str]:
    """Normalise column names, raising ``SchemaError`` if any of them collide."""
    names = [normalize_name(raw_name) for raw_name in raw_names]
    name_counts = Counter(names)
    colliding = [
        raw_name for raw_name, name in zip(raw_names, names) if name_counts[name] > 1
    ]
    if colliding:
        raise SchemaError(f"These names collide once normalised: {colliding}")
    return names


def write_csv(
    df: DataFrame,
    folder: str,
    *,
    partition_by: Sequence[str] = (),
    rows_per_file: int = 0,
    gzip: bool = False,
) -> None:
    """Write CSV files with headers to a new folder. Values round-trip through ``read_csv``.

    ``gzip`` files are not splittable, so limit their size with ``rows_per_file``.
    """
    df.write.partitionBy(*partition_by).options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=rows_per_file,
        **(_FAST_GZIP if gzip else {}),
    ).csv(folder)


def replace_export(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Export ``df`` to ``folder`` as CSV, replacing the previous export.

    The new files are staged in a hidden folder first, so a failed write leaves the previous export
    in place. The previous files are then archived under ``_superseded``, which Spark, Hive and
    Arrow ignore. Files not created by an export are left untouched.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    export_id = unique_name("export")
    staging_folder = f"{folder}/_new/{export_id}"
    archive_folder = f"{folder}/_superseded/{export_id}"
    write_csv(df, staging_folder, partition_by=partition_by)
    journal = Journal(spark, f"{folder}/_exports")
    staged_names = list_names(spark, staging_folder)
    existing_names = set(list_names(spark, folder))
    previous_names = existing_names.intersection(journal.last().get("names", ()))
    if conflicts := sorted(existing_names.intersection(staged_names) - previous_names):
        raise FileExistsError(f"{folder} holds {conflicts}, which no export made.")
    make_folder(spark, archive_folder)
    for name in previous_names:
        move(spark, f"{folder}/{name}", f"{archive_folder}/{name}")
    journal.append({"names": staged_names})
    for name in staged_names:
        move(spark, f"{staging_folder}/{name}", f"{folder}/{name}")
