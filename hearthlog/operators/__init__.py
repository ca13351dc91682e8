"""Analytics operators: DataFrame transformations that do not write to storage."""
