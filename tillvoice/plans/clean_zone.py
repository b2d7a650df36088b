"""The clean zone: snapshots of each run's published data in ``clean/<dataset>/ds=<run date>``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.plans.publish import PURCHASE_TABLE, REVIEW_TABLE
from tillvoice.schemas import SCORED_REVIEW, USER_PURCHASE
from tillvoice.sources.snapshots import DatePartitionedDataset


class CleanZone:
    """Date-partitioned snapshots of purchases and scored reviews under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.purchases = DatePartitionedDataset(
            spark, f"{root}/clean/{PURCHASE_TABLE}", USER_PURCHASE
        )
        self.reviews = DatePartitionedDataset(
            spark, f"{root}/clean/{REVIEW_TABLE}", SCORED_REVIEW
        )

    def replace_run(
        self, purchases: DataFrame, scored_reviews: DataFrame, run_date: date
    ) -> None:
        """Overwrite the ``run_date`` partition of both datasets with the run's output."""
        self.purchases.replace_date(purchases, run_date)
        self.reviews.replace_date(scored_reviews, run_date)

    def inventory(self) -> DataFrame:
        """Count rows and distinct customers per dataset and run date."""
        purchases = self.purchases.read().select(
            F.lit(PURCHASE_TABLE), "ds", "customer_id"
        )
        reviews = self.reviews.read().select(F.lit(REVIEW_TABLE), "ds", "cid")
        return (
            purchases.union(reviews)
            .toDF("dataset", "ds", "customer_id")
            .groupBy("dataset", "ds")
            .agg(
                F.count("*").alias("num_rows"),
                F.count_distinct("customer_id").alias("num_customers"),
            )
        )
