"""Standard reports on the customer metrics.

Reports are written in SQL because the daily refresh publishes them as views. The same queries also
run against DataFrames, so each report is defined only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.statistics import pearson_sql
from tillvoice.operators.metrics import METRICS
from tillvoice.operators.ranking import top_overall
from tillvoice.scratch import materialize

TOP_SIZE = 5


def top_customers_query(source: str, metric: str, k: int = TOP_SIZE) -> str:
    """Build SQL for the top ``k`` customers by ``metric``; nulls last, ties broken by lowest id."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose one of {METRICS}")
    order_by = f"{metric} DESC NULLS LAST, customer_id"
    return f"SELECT customer_id, {metric} FROM {source} ORDER BY {order_by} LIMIT {k:d}"


def correlation_query(source: str) -> str:
    """Build SQL for the Pearson correlation of spend and review count; null if undefined."""
    correlation = pearson_sql("amount_spent", "num_reviews")
    return f"SELECT {correlation} AS correlation FROM {source} WHERE amount_spent IS NOT NULL"


def top_customers(metrics: DataFrame, metric: str, k: int = TOP_SIZE) -> DataFrame:
    """Run :func:`top_customers_query` on a DataFrame."""
    return metrics.sparkSession.sql(
        top_customers_query("{metrics}", metric, k), metrics=metrics
    )


def correlation(metrics: DataFrame) -> DataFrame:
    """Run :func:`correlation_query` on a DataFrame."""
    return metrics.sparkSession.sql(correlation_query("{metrics}"), metrics=metrics)


def with_top_position(metrics: DataFrame, metric: str, k: int = TOP_SIZE) -> DataFrame:
    """Add ``top_pos``: 1 to ``k`` for the top customers by ``metric``, otherwise null."""
    metrics = materialize(metrics, "metrics")
    top_df = top_overall(metrics, _ranking_order(metric), k)
    ranks = top_df.select("customer_id", F.col("pos").alias("top_pos"))
    return metrics.join(F.broadcast(ranks), "customer_id", "left")


def combine_reports(
    top_spend: DataFrame, top_positive_reviews: DataFrame, spend_correlation: DataFrame
) -> DataFrame:
    """Union the three reports into ``report``, ``pos``, ``customer_id`` and ``figure`` columns."""

    def format_report(name: str, df: DataFrame, value_col: str) -> DataFrame:
        value = F.col(value_col).cast("double").alias("figure")
        return df.select(F.lit(name).alias("report"), "pos", "customer_id", value)

    def format_ranked_report(name: str, df: DataFrame, metric: str) -> DataFrame:
        return format_report(
            name, top_overall(df, _ranking_order(metric), TOP_SIZE), metric
        )

    default_cols = {"pos": F.lit(1), "customer_id": F.lit(None).cast("long")}
    return (
        format_ranked_report("top_spend", top_spend, "amount_spent")
        .union(
            format_ranked_report(
                "top_positive_reviews", top_positive_reviews, "num_positive_reviews"
            )
        )
        .union(
            format_report(
                "correlation",
                spend_correlation.withColumns(default_cols),
                "correlation",
            )
        )
    )


def _ranking_order(metric: str) -> list[Column]:
    return [F.desc_nulls_last(metric), F.asc("customer_id")]
