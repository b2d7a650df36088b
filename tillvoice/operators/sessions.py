"""Sessionize each customer's purchases using an inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.functions.clock import minute_of_day
from tillvoice.functions.money import line_amount, money_sum

SESSION_GAP_MINUTES = 30


def gap_interval(gap_minutes: int) -> Column:
    """Return the maximum inactivity gap within a session as an interval."""
    return F.make_dt_interval(mins=F.lit(gap_minutes))


def build_partial_sessions(
    purchases: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate lines with a customer id and invoice date into ``gap_minutes`` time buckets.

    A customer's lines in one bucket always belong to the same session. The number of partial
    sessions is bounded by the time range regardless of line count, and they are aggregated before
    the shuffle.
    """
    time_bucket = [
        F.to_date("invoice_date"),
        F.floor(minute_of_day("invoice_date") / gap_minutes),
    ]
    agg_exprs = {
        "session_start": F.min("invoice_date"),
        "session_end": F.max("invoice_date"),
        "num_lines": F.count("*"),
        "amount": money_sum(line_amount()),
    }
    return (
        purchases.dropna(subset=["customer_id", "invoice_date"])
        .groupBy("customer_id", *time_bucket)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .select("customer_id", *agg_exprs)
    )


def merge_sessions(
    sessions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge partial or existing sessions that overlap or are at most ``gap_minutes`` apart."""
    window = Window.partitionBy("customer_id").orderBy("session_start", "session_end")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > max_prev_end + gap_interval(gap_minutes)
    return (
        sessions.withColumn("_opens_visit", is_new_session)
        .withColumn("_visit", F.count_if("_opens_visit").over(window))
        .groupBy("customer_id", "_visit")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("num_lines").alias("num_lines"),
            money_sum("amount").alias("amount"),
        )
        .drop("_visit")
    )
