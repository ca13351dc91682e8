"""Building blocks for column expressions."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` or its nested lambdas reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, overwriting columns of the same name.

    Wrapping the struct in ``explode`` keeps the optimizer from inlining and re-evaluating it in downstream filters.
    """
    temp_name = unique_column_name()
    return unpack(
        df.withColumn(temp_name, F.explode(F.array(struct_column))), temp_name
    )


def unpack(df: DataFrame, name: str) -> DataFrame:
    """Flatten a struct column into top-level columns, overwriting columns of the same name."""
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)
