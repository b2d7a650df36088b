"""Least-squares regression of true spend on review count and positive review count."""

from fractions import Fraction
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

_RESULT_COLUMNS = ("intercept", "per_review", "per_positive", "r_squared")

# Split spend into whole billions and a remainder, as squaring it directly can overflow a decimal.
_BILLION = 10**9
_RECOMBINE_MATRIX = np.array(
    [[1, 0, 0, 0], [0, 1, 0, 0], [0, 0, _BILLION, 1]], dtype=object
)


def fit_spend_regression(totals: DataFrame) -> DataFrame:
    """Fit the regression and return a single row with its coefficients and R-squared.

    Spark aggregates the customers into exact sums, and the normal equations are solved in rational
    arithmetic. The two counts are often collinear, always so if every review is positive. Exact
    arithmetic detects this and returns nulls; a floating-point solver would give arbitrary values.
    """
    integer_cols = {
        "reviews": F.col("reviews"),
        "positives": F.col("positives"),
        "billions": F.expr(f"spend div {_BILLION}"),
    }
    customers = totals.dropna(subset="spend").select(
        *[
            expr.cast("decimal(19,0)").alias(name)
            for name, expr in integer_cols.items()
        ],
        (F.col("spend") % _BILLION).alias("rest"),
    )
    product_aggs = [
        F.sum(F.col(a) * F.col(b)) for a, b in product(customers.columns, repeat=2)
    ]
    count, sums, product_sums = customers.agg(
        F.count("*"), F.struct(*map(F.sum, customers.columns)), F.struct(*product_aggs)
    ).first()

    solution = {
        name: float(value)
        for name, value in _solve_normal_equations(count, sums, product_sums).items()
    }
    return totals.sparkSession.range(1, numPartitions=1).select(
        F.lit(count).cast("long").alias("num_customers"),
        *[
            F.lit(solution.get(name)).cast("double").alias(name)
            for name in _RESULT_COLUMNS
        ],
    )


def _solve_normal_equations(
    count: int, sums: Row, product_sums: Row
) -> dict[str, Fraction]:
    """The results that are defined: none without a unique fit, no r-squared for constant spend."""
    if not count:
        return {}
    means, product_means = (
        np.array([Fraction(total) / count for total in totals])
        for totals in (sums, product_sums)
    )
    means = _RECOMBINE_MATRIX @ means
    covariances = _RECOMBINE_MATRIX @ product_means.reshape(
        4, 4
    ) @ _RECOMBINE_MATRIX.T - np.outer(means, means)

    # Covariance matrix entries: r = reviews, p = positives, s = spend.
    (rr, rp, rs), (_, pp, ps), (_, _, ss) = covariances
    determinant = rr * pp - rp * rp
    if not determinant:
        return {}
    per_review = (rs * pp - ps * rp) / determinant
    per_positive = (ps * rr - rs * rp) / determinant
    intercept = means @ [-per_review, -per_positive, 1]
    solution = {
        "intercept": intercept,
        "per_review": per_review,
        "per_positive": per_positive,
    }
    if ss:
        solution["r_squared"] = (per_review * rs + per_positive * ps) / ss
    return solution
