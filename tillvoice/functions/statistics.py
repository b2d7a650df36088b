"""Aggregates that safely handle empty or degenerate groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(values: Column | str) -> Column:
    """Sum integer values, returning zero if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def pearson_sql(x: str, y: str) -> str:
    """Build a SQL aggregate for the Pearson correlation of two non-null columns; null if undefined.

    Spark's ``corr`` raises on a constant column in ANSI mode. Constant columns are detected with
    min and max, since the floating-point variance of equal values may not be exactly zero.
    """
    corr = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"CASE WHEN {has_variance} THEN sign({corr}) * least(abs({corr}), 1D) END"


def pearson(x: str, y: str) -> Column:
    """Return :func:`pearson_sql` as a column expression."""
    return F.expr(pearson_sql(x, y))
