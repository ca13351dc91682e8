"""Salted join for skewed data with a few hot keys and a long tail of rare ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.llm.columns import unique_column_name


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    facts_df: DataFrame, lookup_df: DataFrame, on: str, spread_by: Column
) -> DataFrame:
    """Left-join ``facts_df`` to a lookup table with unique keys, salting each key across the shuffle partitions.

    Lookup rows are replicated only for the salts present in their fact rows, so a rare key costs one row. This scans
    ``facts_df`` twice, so it should be materialized first.
    """
    salt_col = unique_column_name()
    salted_df = facts_df.withColumn(
        salt_col, F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(facts_df)))
    )
    salted_lookup_df = salted_df.select(on, salt_col).distinct().join(lookup_df, on)
    return salted_df.join(salted_lookup_df, [on, salt_col], "left").drop(salt_col)
