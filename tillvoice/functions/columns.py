"""Helpers for building projections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its backtick-quoted name, since header names may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_columns_evaluated_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row, even when filtered on.

    A single-row generator blocks predicate pushdown. With a plain projection, the optimizer would
    inline the expressions into every downstream filter.
    """
    aliased_cols = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline_outer(F.array(F.struct(*aliased_cols))))


def with_empty_groups(df: DataFrame, column: str, groups: Sequence) -> DataFrame:
    """Add a null-filled placeholder row per group, so that aggregations include empty groups."""
    placeholders = df.sparkSession.tvf.explode(F.lit(list(groups))).toDF(column)
    return df.unionByName(placeholders, allowMissingColumns=True)
