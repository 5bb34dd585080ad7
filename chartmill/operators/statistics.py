"""Group means, standard deviations, outlier detection and exact percentiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    desc,
    floor,
    lit,
    stddev_samp,
    when,
)

from chartmill.functions.logic import null_as_false
from chartmill.operators.joins import lookup, size_aware_lookup
from chartmill.operators.ordered import OrderedGroups, WindowFrame, running_sum
from chartmill.operators.ranking import first_rows
from chartmill.operators.tables import union_all
from chartmill.sources.scratch import checkpoint

# A value exactly at the threshold is not an outlier. This relative tolerance prevents floating-point
# error in the standard deviation, which varies with row order, from changing that result.
_TIE_TOLERANCE = 1e-11


def group_statistics(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``size``, ``lowest``, ``highest``, ``mean`` and ``deviation``.

    ``deviation`` is the sample standard deviation, which is null for a single value. A group of equal
    values has exactly that value as its mean and a deviation of exactly 0, so it never has outliers.
    """
    is_constant = F.min(value_col) == F.max(value_col)
    return df.groupBy(*group_cols).agg(
        count(value_col).alias("size"),
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
        when(is_constant, F.min(value_col).cast("double"))
        .otherwise(avg(value_col))
        .alias("mean"),
        when(is_constant & (count(value_col) > 1), 0.0)
        .otherwise(stddev_samp(value_col))
        .alias("deviation"),
    )


def with_group_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *,
    null_is_group: bool = True,
) -> DataFrame:
    """Add the ``mean`` and ``deviation`` of each row's group, including the row itself.

    Equivalent to a window over the group, but aggregates and joins back so that the rows of a
    skewed group stay distributed across tasks.
    """
    stats = group_statistics(df, group_cols, value_col).select(
        *group_cols, "mean", "deviation"
    )
    return size_aware_lookup(df, stats, group_cols, match_nulls=null_is_group)


def is_high(value_col: str, num_stddevs: float) -> Column:
    """Check if the value is strictly more than ``num_stddevs`` standard deviations above ``mean``."""
    return _exceeds_threshold(col(value_col) - col("mean"), num_stddevs)


def is_low(value_col: str, num_stddevs: float) -> Column:
    """Check if the value is strictly more than ``num_stddevs`` standard deviations below ``mean``."""
    return _exceeds_threshold(col("mean") - col(value_col), num_stddevs)


def is_outlier(value_col: str, num_stddevs: float) -> Column:
    """Check if the value is strictly more than ``num_stddevs`` standard deviations from ``mean``."""
    return _exceeds_threshold(F.abs(col(value_col) - col("mean")), num_stddevs)


def _exceeds_threshold(distance: Column, num_stddevs: float) -> Column:
    return null_as_false(
        distance > col("deviation") * (num_stddevs * (1 + _TIE_TOLERANCE))
    )


def upper_limit(num_stddevs: float) -> Column:
    """Return the upper outlier threshold, or null for a group with a single value."""
    return col("mean") + col("deviation") * num_stddevs


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated percentiles per group, with one column per named quantile.

    Spark's ``percentile`` collects all distinct values of a group in one task. This function ranks
    values with a distributed running count instead, and keeps only those at the required ranks.
    """
    value_counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("copies"))
    ranked = OrderedGroups.of(value_counts, group_cols, [value_col]).scan(
        below=running_sum("copies", WindowFrame.BEFORE),
        above=running_sum("copies", WindowFrame.AFTER),
    )
    last_rank = col("below") + col("copies") + col("above") - 1

    def get_value_at(rank: Column) -> Column:
        return F.max(when(rank >= col("below"), col(value_col)))

    def compute_percentile(quantile: float) -> Column:
        position = last_rank * quantile
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked.rows.groupBy(*group_cols).agg(
        *(
            compute_percentile(quantile).alias(name)
            for name, quantile in quantiles.items()
        )
    )


def trimmed_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    num_stddevs: float,
    max_passes: int,
) -> DataFrame:
    """Compute group statistics after iteratively removing outliers (sigma clipping).

    Returns each group's ``initial_size``, the number of ``passes`` that removed values, and the
    ``size``, ``mean`` and ``deviation`` of the remaining values. ``df`` is read once per pass, so it
    should be materialized. It is never rewritten: the bounds ``lowest`` and ``highest`` identify a
    group's remaining values, and the group has converged when neither bound is an outlier.
    """
    has_outliers = is_outlier("lowest", num_stddevs) | is_outlier(
        "highest", num_stddevs
    )
    in_bounds = col(value_col).between(col("lowest"), col("highest"))
    stats_by_pass = [checkpoint(group_statistics(df, group_cols, value_col))]
    for _ in range(max_passes):
        unconverged_groups = stats_by_pass[-1].where(has_outliers)
        if unconverged_groups.isEmpty():
            break
        inliers = size_aware_lookup(
            df, unconverged_groups, group_cols, "inner", match_nulls=True
        ).where(in_bounds & ~is_outlier(value_col, num_stddevs))
        stats_by_pass.append(
            checkpoint(
                group_statistics(
                    inliers.select(*group_cols, value_col), group_cols, value_col
                )
            )
        )
    all_stats = union_all(
        stats.withColumn("passes", lit(n)) for n, stats in enumerate(stats_by_pass)
    )
    initial_sizes = stats_by_pass[0].select(
        *group_cols, col("size").alias("initial_size")
    )
    return lookup(
        first_rows(all_stats, group_cols, [desc("passes")]),
        initial_sizes,
        group_cols,
        match_nulls=True,
    )
