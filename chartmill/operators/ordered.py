"""Skew-tolerant running aggregates over ordered groups.

A window partitioned by patient sends all of that patient's rows to one task, so it is used only for
non-skewed groups. Hot groups are sorted and split into range partitions of about equal size. Each
range is scanned independently, and one summary row per range carries the result across boundaries.

Sums, minima and maxima are enough to implement as-of joins, trailing windows, ranks, lag and lead,
and interval merging.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from chartmill.operators.joins import hot_key_hashes, lookup
from chartmill.operators.tables import union_all
from chartmill.sources.scratch import checkpoint, spill_to_parquet


class WindowFrame(Enum):
    """The rows of a group to aggregate, relative to the current row."""

    BEFORE = "strictly earlier rows"
    THROUGH = "earlier rows and the row itself"
    AFTER = "strictly later rows"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results over two row ranges can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    reach: WindowFrame


def running_sum(value: Column | str, frame: WindowFrame) -> RunningAggregate:
    """Define a running sum, which is 0 for an empty frame."""
    return RunningAggregate(
        value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b), frame
    )


def running_max(value: Column | str, frame: WindowFrame) -> RunningAggregate:
    """Define a running maximum, which is null for an empty frame.

    For a struct whose first field is the sort key, this gives the latest value.
    """
    return RunningAggregate(value, F.max, greatest, frame)


def running_min(value: Column | str, frame: WindowFrame) -> RunningAggregate:
    """Define a running minimum, which is null for an empty frame."""
    return RunningAggregate(value, F.min, least, frame)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows that are sorted once and can then be scanned repeatedly."""

    _by: tuple[str, ...]
    _ordinary: DataFrame | None
    _ranged: DataFrame | None
    _is_scanned: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedGroups:
        """Sort each group, breaking ties deterministically. An empty ``by`` gives one group."""
        # The hash also allows a partition boundary to fall between tied rows.
        order_by = [*order_by, xxhash64(*df.columns)]
        if not by:
            return cls(
                ("_all",),
                None,
                _range_partition(df, order_by).withColumn("_all", lit(0)),
            )
        regular_df, skewed_df = spill_to_parquet(df), None
        if hot_hashes := hot_key_hashes(regular_df, by):
            is_hot = F.hash(*by).isin(hot_hashes)
            regular_df, skewed_df = regular_df.where(~is_hot), _range_partition(
                regular_df.where(is_hot), [*by, *order_by]
            )
        position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        return cls(tuple(by), regular_df.withColumn("_position", position), skewed_df)

    @property
    def rows(self) -> DataFrame:
        """All rows, including the aggregate columns added by ``scan``."""
        dfs = (df for df in (self._ordinary, self._ranged) if df is not None)
        return union_all(df.drop("_range", "_position", "_all") for df in dfs)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows for subsequent scans."""
        return self._changed(
            lambda df: df.where(condition), lambda df: df.where(condition)
        )

    def scan(self, **aggs: RunningAggregate) -> OrderedGroups:
        """Add one column per running aggregate."""
        scanned = self._changed(
            lambda df: df.withColumns(_window_aggregates(self._by, aggs)),
            lambda df: self._across_ranges(
                spill_to_parquet(df) if self._is_scanned else df, aggs
            ),
        )
        return replace(scanned, _is_scanned=True)

    def _changed(self, *transforms: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        pairs = zip((self._ordinary, self._ranged), transforms)
        regular_df, skewed_df = (
            None if df is None else transform(df) for df, transform in pairs
        )
        return replace(self, _ordinary=regular_df, _ranged=skewed_df)

    def _across_ranges(
        self, df: DataFrame, aggs: dict[str, RunningAggregate]
    ) -> DataFrame:
        range_keys = ["_range", *self._by]
        partials = df.withColumns(
            {
                f"_within_{name}": value
                for name, value in _window_aggregates(range_keys, aggs).items()
            }
        )
        # Only groups that cross a partition boundary have a carry-over: at most two rows per range.
        carry_over = broadcast(self._carried(df, aggs))
        return lookup(partials, carry_over, range_keys, match_nulls=True).select(
            *df.columns,
            *(
                agg.combine(col(f"_within_{name}"), col(f"_carried_{name}")).alias(name)
                for name, agg in aggs.items()
            ),
        )

    def _carried(self, df: DataFrame, aggs: dict[str, RunningAggregate]) -> DataFrame:
        """For groups that span several ranges, compute each range's carry-over from the others."""
        summaries = df.groupBy("_range", *self._by).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
        )
        carry_over_cols = [
            agg.aggregate(name)
            .over(_window_spec(self._by, "_range", _exclude_current_row(agg.reach)))
            .alias(f"_carried_{name}")
            for name, agg in aggs.items()
        ]
        range_count = count("*").over(Window.partitionBy(*self._by)).alias("_ranges")
        return (
            summaries.select("_range", *self._by, *carry_over_cols, range_count)
            .where(col("_ranges") > 1)
            .drop("_ranges")
        )


def _range_partition(df: DataFrame, sort_key: Sequence[Column | str]) -> DataFrame:
    partitioned = (
        df.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumn("_range", spark_partition_id())
        .withColumn("_position", monotonically_increasing_id())
    )
    # Range boundaries are sampled, so checkpoint to keep them stable across reads and retries.
    return checkpoint(partitioned)


def _window_aggregates(
    by: Sequence[str], aggs: dict[str, RunningAggregate]
) -> dict[str, Column]:
    return {
        name: agg.combine(
            agg.aggregate(agg.value).over(_window_spec(by, "_position", agg.reach)),
            lit(None),
        )
        for name, agg in aggs.items()
    }


def _exclude_current_row(frame: WindowFrame) -> WindowFrame:
    return WindowFrame.BEFORE if frame is WindowFrame.THROUGH else frame


def _window_spec(by: Sequence[str], order_col: str, frame: WindowFrame) -> WindowSpec:
    # Spark recomputes an unbounded-following frame for every row, so reverse the sort instead.
    order_by = desc(order_col) if frame is WindowFrame.AFTER else asc(order_col)
    end = Window.currentRow if frame is WindowFrame.THROUGH else -1
    return (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, end)
    )


def as_of(
    df: DataFrame,
    facts: DataFrame,
    *,
    by: Sequence[str],
    row_time: str,
    fact_time: str,
    **aggs: RunningAggregate,
) -> DataFrame:
    """As-of join each row to aggregates of its group's facts before, through or after its time.

    All aggregates must use the same window frame. Rows and facts are unioned into one timeline, so
    the cost grows with the sum of their counts, whereas a join on the group grows with the product.
    """
    (frame,) = {agg.reach for agg in aggs.values()}
    facts_by_time = facts.groupBy(*by, col(fact_time).alias("_time")).agg(
        *(agg.aggregate(agg.value).alias(f"_fact_{name}") for name, agg in aggs.items())
    )
    # On equal timestamps, a row sorts ahead of the facts only for BEFORE, which must exclude them.
    tie_breaker = -1 if frame is WindowFrame.BEFORE else 1
    timeline = union_all(
        [
            df.withColumns({"_time": col(row_time), "_turn": lit(tie_breaker)}),
            facts_by_time.withColumn("_turn", lit(0)),
        ]
    )
    fact_aggs = {
        name: replace(agg, value=f"_fact_{name}") for name, agg in aggs.items()
    }
    scanned = OrderedGroups.of(timeline, by, ["_time", "_turn"]).scan(**fact_aggs)
    return scanned.rows.where(col("_turn") != 0).select(*df.columns, *aggs)
