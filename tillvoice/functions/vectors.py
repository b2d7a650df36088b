"""Array arithmetic, and accessors that read sparse vectors without converting them to dense."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.columns import with_columns_evaluated_once


def sparse_indices(vector_col: str) -> Column:
    """Return a sparse vector's active indices in ascending order."""
    return F.unwrap_udt(vector_col)["indices"]


def sparse_values(vector_col: str) -> Column:
    """Return the values at a sparse vector's active indices."""
    return F.unwrap_udt(vector_col)["values"]


def array_sum(values: Column) -> Column:
    """Sum an array of doubles from left to right, so that the result is deterministic."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def l2_normalize(df: DataFrame, array_col: str) -> DataFrame:
    """Scale an array column to unit L2 norm, dropping rows where it is all zeros."""
    norm = F.sqrt(array_sum(F.transform(array_col, lambda x: x * x)))
    with_norm = with_columns_evaluated_once(df, {"_length": norm}).filter(
        F.col("_length") > 0
    )
    normalized = F.transform(array_col, lambda x: x / F.col("_length"))
    return with_norm.withColumn(array_col, normalized).drop("_length")
