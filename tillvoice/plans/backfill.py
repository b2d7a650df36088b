"""Backfill point-in-time metrics for past run dates."""

import calendar
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.operators.metrics import (
    merge_purchase_totals,
    filter_known_customers,
    pair_metrics,
    purchase_totals,
    review_totals,
)
from tillvoice.sources.snapshots import DatePartitionedDataset


def month_ends(year: int) -> list[date]:
    """Return the last day of each month in ``year``."""
    return [
        date(year, month, calendar.monthrange(year, month)[1]) for month in range(1, 13)
    ]


def metrics_as_of(
    purchases: DataFrame, scored_reviews: DataFrame, run_dates: Collection[date]
) -> DataFrame:
    """Compute metrics per ``ds`` from purchases on or before that date and from all reviews.

    All dates share one scan: each line is aggregated under the earliest run date that includes it,
    and only those partial aggregates are carried forward to later dates.
    """
    if not run_dates:
        raise ValueError("at least one run date is needed")
    days = sorted(set(run_dates))
    sale_day = F.to_date("invoice_date")
    first_run_date = F.coalesce(*[F.when(sale_day <= day, day) for day in days])
    eligible_df = (
        filter_known_customers(purchases)
        .filter(sale_day <= days[-1])
        .withColumn("first_seen", first_run_date)
    )
    partial_totals = purchase_totals(eligible_df, "first_seen").join(
        review_totals(scored_reviews), "customer_id"
    )

    applicable_dates = F.filter(F.lit(days), lambda day: day >= F.col("first_seen"))
    exploded_df = partial_totals.withColumn("ds", F.explode(applicable_dates))
    return pair_metrics(
        merge_purchase_totals(exploded_df, "ds", "reviews", "positives"), "ds"
    )


def backfill_metrics(
    purchases: DataFrame,
    scored_reviews: DataFrame,
    run_dates: Collection[date],
    history: DatePartitionedDataset,
) -> None:
    """Write one metrics snapshot per run date, overwriting only those partitions."""
    history.replace_dates(
        metrics_as_of(purchases, scored_reviews, run_dates), run_dates
    )
