"""Column profiling for the extracts: value types, date formats, cardinality and skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    map_from_arrays,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from chartmill.errors import ConfigurationError
from chartmill.functions import parsing
from chartmill.functions.sketches import distinct_estimate, distinct_sketch
from chartmill.functions.text import (
    TEXT_NULL_TOKENS,
    TYPED_NULL_TOKENS,
    named,
    strip_to_null,
)
from chartmill.models.entities import AMOUNT, DAY, MODELS, TIME, FieldParser
from chartmill.operators.cleaning import nullify_tokens
from chartmill.operators.inference import infer_column_types, with_readings
from chartmill.operators.joins import MAX_SLICES, estimate_hash_skew
from chartmill.operators.tables import (
    unpivot_cells,
    union_with_label,
    partial_sketches,
    union_all,
)
from chartmill.session import map_concurrently
from chartmill.sources.extracts import Extracts

_COLUMN_KEY = ["table_name", "column_name"]


def profile_cells(cells_df: DataFrame) -> DataFrame:
    """Profile each ``table_name`` and ``column_name`` from its raw ``cell`` values.

    Cells are pre-aggregated by value, which gives the exact distinct count and means that each
    value is parsed only once.
    """
    raw_value = col("cell")
    value_count = col("count")
    kind = (
        when(isnotnull("text"), "filled")
        .when(raw_value.isNull() | (raw_value == ""), "null")
        .when(raw_value.isin(*TYPED_NULL_TOKENS), "token")
        .otherwise("blank")
    )
    value_counts_df = (
        cells_df.withColumn("text", strip_to_null("cell"))
        .groupBy(*_COLUMN_KEY, kind.alias("kind"), col("text").alias("cell"))
        .count()
    )
    kind_conditions = {
        name: col("kind") == name for name in ("null", "token", "blank", "filled")
    }
    type_conditions = {
        "boolean": col("boolean_word") > 0,
        "integer": col("is_integer"),
        "number": isnotnull("number"),
        "temporal": isnotnull("time"),
    }
    count_exprs = {
        name: F.sum(when(condition, value_count).otherwise(0)).alias(f"{name}_count")
        for name, condition in (kind_conditions | type_conditions).items()
    }
    return (
        with_readings(value_counts_df)
        .groupBy(*_COLUMN_KEY)
        .agg(
            *(count_exprs[name] for name in kind_conditions),
            count("cell").alias("distinct_count"),
            *(count_exprs[name] for name in type_conditions),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.max(length("cell")).alias("max_length"),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every extract column: missing values by kind, distinct values, types and ranges."""
    tables = Extracts(spark, data_dir).core_tables()
    return profile_cells(
        union_with_label({name: unpivot_cells(df) for name, df in tables.items()})
    )


def type_inference_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lossy conversions under type inference, to identify columns that need a type override.

    ``loss`` is ``unreadable`` (an unparseable value becomes null), ``leading_zeros`` (dropped from
    a number), ``zone`` (a timestamp loses its UTC offset) or ``sex`` (stored as a boolean). F is a
    sex code only in a column that also contains M, male or female; alongside T it means false.
    """
    tables = Extracts(spark, data_dir).core_tables()
    return union_with_label(
        dict(zip(tables, map_concurrently(spark, inference_losses, tables.values())))
    )


def inference_losses(rows: DataFrame) -> DataFrame:
    """Return the ``row_count`` per ``loss`` for each string column inferred as a non-string type."""
    inferred_types = infer_column_types(rows)
    typed_columns = [
        name
        for name, inferred in inferred_types.items()
        if not inferred.startswith("VARCHAR")
    ]
    type_by_name = map_from_arrays(
        lit(list(inferred_types)), lit(list(inferred_types.values()))
    )
    sql_type, cell = col("sql_type"), col("cell")
    is_temporal = sql_type.isin("DATE", "TIMESTAMP")
    is_boolean = sql_type == "BOOLEAN"
    sex_tokens = sorted(set(parsing.YES_NO_OR_SEX.all) - set(parsing.YES_NO.all))
    loss_type = (
        when(
            is_temporal & cell.isNotNull() & parsing.parse_any_time(cell).isNull(),
            "unreadable",
        )
        .when(is_temporal & cell.rlike(r"[+-](?!00:00)\d\d:\d\d\z"), "zone")
        .when(is_boolean & lower(cell).isin(*sex_tokens, "f"), "sex")
        .when(~is_temporal & cell.rlike(r"\A[+-]?0\d"), "leading_zeros")
    )
    return (
        unpivot_cells(rows, typed_columns)
        .where(col("column_name").isin(typed_columns))
        .withColumns(
            {
                "cell": strip_to_null("cell"),
                "sql_type": type_by_name[col("column_name")],
            }
        )
        .groupBy("column_name", "sql_type", loss_type.alias("loss"))
        .agg(
            count("*").alias("row_count"),
            bool_or(lower(cell).isin(sex_tokens)).alias("sexes"),
        )
        .where((col("loss") != "sex") | col("sexes"))
        .drop("sexes")
    )


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per format in each date column, to show what a given parser would silently lose."""
    text = col("text")
    format_conditions = {
        "missing": text.isNull(),
        "iso_date": isnotnull("iso") & (length(text) == 10),
        "iso_t": isnotnull("iso") & text.contains("T"),
        "iso_space": isnotnull("iso"),
        "unreadable": isnull("day"),
        "month_first": substring(text, 3, 1) != "-",
        "day_first": length(text) == 10,
        "day_first_prefix": lit(True),
    }
    detected_format = coalesce(
        *(when(condition, name) for name, condition in format_conditions.items())
    )
    parsed_date = coalesce(
        "iso", parsing.parse_leading_day_first(text), parsing.parse_month_first(text)
    )
    return (
        _cells_for_parsers(Extracts(spark, data_dir).core_tables(), DAY, TIME)
        .withColumn("text", strip_to_null("cell", TEXT_NULL_TOKENS))
        .withColumn("iso", parsing.parse_time(text).cast("date"))
        .withColumn("day", parsed_date)
        .groupBy(*_COLUMN_KEY, detected_format.alias("shape"))
        .agg(
            count("*").alias("row_count"),
            F.min("day").alias("earliest"),
            F.max("day").alias("latest"),
        )
    )


def strict_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value that would fail the models' strict casts, so all can be fixed at once."""
    raw_tables = Extracts(spark, data_dir).core_tables()
    staged_tables = {name: nullify_tokens(df) for name, df in raw_tables.items()}
    failures_df = union_all(
        _cells_for_parsers(staged_tables, parser)
        .where(parser.rejects(col("cell")))
        .withColumn("expected", lit(parser.expected))
        for parser in (DAY, TIME, AMOUNT)
    )
    return failures_df.groupBy(
        *_COLUMN_KEY, col("cell").alias("bad_value"), "expected"
    ).agg(count("*").alias("row_count"))


def _cells_for_parsers(
    tables: dict[str, DataFrame], *parsers: FieldParser
) -> DataFrame:
    """Unpivot all source columns that the models parse with one of the given parsers."""
    columns_by_table = {
        m.table: [f.source for f in m.fields if f.reading in parsers] for m in MODELS
    }
    return union_with_label(
        {
            name: unpivot_cells(tables[name], cols)
            for name, cols in columns_by_table.items()
            if cols
        }
    )


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each extract column's cardinality, to distinguish keys from categorical columns."""
    tables = Extracts(spark, data_dir).core_tables()
    return union_with_label(
        {
            name: _estimate_distinct_counts(nullify_tokens(df))
            for name, df in tables.items()
        }
    )


def _estimate_distinct_counts(rows: DataFrame) -> DataFrame:
    def build_sketch(name: str) -> Column:
        value = named(name)
        return struct(
            count(value).alias("n"), distinct_sketch(value).alias("hll")
        ).alias(name)

    def estimate_cardinality(name: str) -> Column:
        non_null_count = zeroifnull(F.sum(named(name).n))
        return struct(
            lit(name).alias("column_name"),
            non_null_count.alias("filled_count"),
            distinct_estimate(hll_union_agg(named(name).hll), non_null_count).alias(
                "distinct_estimate"
            ),
        )

    return (
        partial_sketches(rows, *map(build_sketch, rows.columns))
        .agg(array(*map(estimate_cardinality, rows.columns)).alias("columns"))
        .select(inline("columns"))
    )


def find_heavy_hitters(rows: DataFrame, share: float) -> DataFrame:
    """Return each string column's values that occur in at least ``share`` of rows, with counts.

    The first scan finds a bounded number of candidates per column, down to a fifth of ``share``.
    The second scan counts only those candidates, so the long tail is never shuffled.
    """
    if not 5 / MAX_SLICES <= share <= 1:
        raise ConfigurationError(f"The share must lie between {5 / MAX_SLICES} and 1.")
    hash_exprs = [xxhash64(named(name)) for name in rows.columns]
    total_rows, candidates = estimate_hash_skew(rows, hash_exprs, round(5 / share))
    candidates_df = rows.select(
        *(
            when(hash_expr.isin(list(candidate_hashes)), named(name)).alias(name)
            for name, hash_expr, candidate_hashes in zip(
                rows.columns, hash_exprs, candidates
            )
        )
    )
    return (
        unpivot_cells(candidates_df)
        .dropna()
        .groupBy("column_name", col("cell").alias("key_value"))
        .agg(count("*").alias("estimated_rows"))
        .where(col("estimated_rows") / max(total_rows, 1) >= share)
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find skewed keys: patients, encounters and codes with at least ``share`` of observations."""
    observations_df = Extracts(spark, data_dir).raw("observations")
    return find_heavy_hitters(
        nullify_tokens(observations_df.select("patient", "encounter", "code")), share
    )
