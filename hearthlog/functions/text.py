"""Dotted names, such as ``Laundry.Washer.Program.Wool``, and SQL literals."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_segment(name: Column | str) -> Column:
    """Return the part after the last dot, or the whole name if it has no dots."""
    return F.substring_index(name, ".", -1)


def to_sql_literals(*values: str) -> str:
    """Format the values as a comma-separated list of SQL string literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
