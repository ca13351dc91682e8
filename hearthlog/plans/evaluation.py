"""Control how expressions and SQL queries are added to a query plan."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame

# Takes the name of an input relation and returns a SQL query that reads it.
SqlStep = Callable[[str], str]


def evaluate_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns from expensive SQL expressions, such as JSON parsing, evaluating each once per row.

    Predicate pushdown inlines a projected column's expression into every filter that references it, which would parse
    the same text repeatedly. The optimizer never pushes a filter below the generator that produces the column.
    """
    struct_fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(named_struct({struct_fields})))")


def apply_sql_steps(df: DataFrame, *steps: SqlStep) -> DataFrame:
    """Apply the SQL steps to ``df`` in order.

    Each step is analysed separately, because every later DataFrame operation rechecks a plan with a WITH clause.
    """
    spark = df.sparkSession
    for step in steps:
        view_name = f"rows_{uuid4().hex}"
        # Dropping a view uncaches its plan, so register a projection rather than the DataFrame itself.
        df.select("*").createTempView(view_name)
        try:
            df = spark.sql(step(view_name))
        finally:
            spark.catalog.dropTempView(view_name)
    return df


def compose_query(source_sql: str, *steps: SqlStep) -> str:
    """Chain ``source_sql`` and the steps into a single query using CTEs, for use in a view definition."""
    queries = [source_sql, *(step(f"step_{i}") for i, step in enumerate(steps))]
    ctes = ", ".join(f"step_{i} AS ({query})" for i, query in enumerate(queries[:-1]))
    return f"WITH {ctes} {queries[-1]}"
