"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, least

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    return hll_sketch_agg(value, _REGISTER_BITS)


def distinct_estimate(sketch: Column, at_most: Column) -> Column:
    """Return the estimated distinct count, capped at ``at_most`` (the number of input values)."""
    return least(hll_sketch_estimate(sketch), at_most)
