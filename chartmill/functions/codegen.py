"""Codegen and optimizer barriers that keep wide projections fast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, greatest


def codegen_barrier(column: Column) -> Column:
    """Return the same value, forcing its evaluation into a separate generated method.

    Spark generates one Java method for a whole projection, and the JVM does not JIT-compile methods
    over 8,000 bytes, making them about five times slower. A dozen parsed columns reach that limit.
    Repeating the expression triggers subexpression elimination, which evaluates it once in a
    separate method and keeps the main method small.
    """
    return greatest(column, column)


def constraint_propagation_barrier(column: Column) -> Column:
    """Return the same value while blocking constraint propagation. Use only as a top-level column.

    For an expression over many computed columns, such as a row hash, the number of inferred
    constraints would otherwise double with each column, and query planning would take minutes.
    """
    return explode(array(column))
