"""Aggregate daily and hourly revenue, and match returns to sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.functions.clock import hour_start
from tillvoice.functions.money import (
    is_return,
    is_sale,
    line_amount,
    money_sum,
    money_sum_or_zero,
)
from tillvoice.operators.asof import asof_join
from tillvoice.scratch import materialize


def daily_revenue(purchases: DataFrame) -> DataFrame:
    """Aggregate net and returned amounts and distinct customers per country and day.

    ``net_amount_7d`` is the trailing seven-day sum of the net amount.
    """
    daily_totals = (
        _filter_dated_purchases(purchases)
        .groupBy("country", F.to_date("invoice_date").alias("sale_day"))
        .agg(
            money_sum_or_zero(line_amount()).alias("net_amount"),
            money_sum_or_zero(F.when(is_return(), line_amount())).alias(
                "returned_amount"
            ),
            F.count_distinct("customer_id").alias("num_customers"),
        )
    )
    window_7d = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("sale_day"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.withColumn("net_amount_7d", F.sum("net_amount").over(window_7d))


def hourly_revenue(purchases: DataFrame) -> DataFrame:
    """Aggregate line count, return count and amount per hour and country, in batch or streaming."""
    return (
        _filter_dated_purchases(purchases)
        .groupBy(hour_start("invoice_date").alias("hour_start"), "country")
        .agg(
            F.count("*").alias("num_lines"),
            F.count_if(is_return()).alias("num_returns"),
            money_sum(line_amount()).alias("amount"),
        )
    )


def match_returns(purchases: DataFrame) -> DataFrame:
    """As-of join each return to the customer's latest purchase of that product, if any."""
    columns = [
        "invoice_number",
        "customer_id",
        "stock_code",
        "quantity",
        "invoice_date",
    ]
    # Materialize the returns: they are a small subset, and the join reads them several times.
    returns = materialize(purchases.filter(is_return()).select(columns), "returns")
    sales = purchases.filter(is_sale())
    join_keys = ["customer_id", "stock_code"]
    return asof_join(
        returns, sales, join_keys, "invoice_date", ["invoice_number"]
    ).select(
        *returns.columns,
        F.col("match.invoice_number").alias("bought_invoice"),
        F.col("match.invoice_date").alias("bought_at"),
    )


def _filter_dated_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.filter(F.col("invoice_date").isNotNull())
