"""Exact money arithmetic. Amounts stay decimals from the source to the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillvoice.schemas import MONEY_TYPE


def line_amount() -> Column:
    """Return the signed amount of a purchase line, or null if the quantity or price is null."""
    return F.col("quantity") * F.col("unit_price")


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning zero if there are none."""
    return F.coalesce(money_sum(amount), F.lit(0).cast(MONEY_TYPE))


def is_sale() -> Column:
    """Return whether a purchase line is a sale (positive quantity)."""
    return F.col("quantity") > 0


def is_return() -> Column:
    """Return whether a purchase line is a return (negative quantity)."""
    return F.col("quantity") < 0
