"""Prevent the optimiser from duplicating an expensive expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse the value instead of recomputing it.

    Spark pushes a filter towards the scan by inlining a column's definition at every reference.
    For a validation result that depends on parsing and cleaning, this multiplies the work and can
    make the generated code too large to compile. A filter cannot be pushed past a generator, and
    this one yields exactly one row. Use it only as a top-level expression in a projection.
    """
    return explode(array(value))
