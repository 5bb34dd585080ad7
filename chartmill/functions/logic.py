"""Boolean helpers for nullable conditions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return when(condition, 1).otherwise(0)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))
