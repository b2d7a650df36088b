"""Persistent storage for daily distinct-buyer sketches."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from tillvoice.operators.estimates import active_customers, daily_buyer_sketches
from tillvoice.schemas import build_schema
from tillvoice.scratch import materialize
from tillvoice.sizing import get_shuffle_partitions
from tillvoice.sources.snapshots import DatePartitionedDataset

_SKETCH_SCHEMA = build_schema(num_lines=LongType(), buyers=BinaryType())


class BuyerSketchStore:
    """Date-partitioned sketches. Days update independently and estimates never rescan purchases."""

    def __init__(self, spark: SparkSession, path: str):
        self._days = DatePartitionedDataset(spark, path, _SKETCH_SCHEMA)

    def update(self, purchases: DataFrame, days: Collection[date] = ()) -> None:
        """Overwrite the sketches for ``days``, defaulting to every day in ``purchases``."""
        if days:
            start, end = (
                F.lit(day).cast("timestamp_ntz")
                for day in (min(days), max(days) + timedelta(1))
            )
            invoice_date = F.col("invoice_date")
            purchases = purchases.filter((invoice_date >= start) & (invoice_date < end))
        sketches = daily_buyer_sketches(purchases).withColumnRenamed("day", "ds")
        sketches = materialize(sketches, "buyer-sketches")
        if days := days or [row.ds for row in sketches.select("ds").collect()]:
            max_partitions = get_shuffle_partitions(purchases.sparkSession)
            self._days.replace_dates(
                sketches.repartition(min(max_partitions, len(days)), "ds"), days
            )

    def active_customers(self) -> DataFrame:
        """Estimate distinct buyers by day, by month and overall."""
        return active_customers(self._days.read().withColumnRenamed("ds", "day"))
