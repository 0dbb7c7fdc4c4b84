"""Column helpers that keep an operator's intermediate values from colliding with input columns."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, make_valid_utf8, transform


def private(name: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{name}_{uuid4().hex[:12]}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if lambdas in `body` reuse it."""
    return transform(array(value), body)[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing columns with the same names."""
    temp_column = private("fields")
    df = df.withColumn(temp_column, struct)
    field_names = df.schema[temp_column].dataType.names
    return df.withColumns({name: col(temp_column)[name] for name in field_names}).drop(
        temp_column
    )


def to_valid_utf8(column: str | Column) -> Column:
    """Sanitize text for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))
