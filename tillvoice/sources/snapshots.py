"""Parquet datasets partitioned by run date as ``<folder>/ds=YYYY-MM-DD``."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tillvoice.schemas import build_schema
from tillvoice.sources.files import Location
from tillvoice.sources.tables import create_empty_df, read_parquet_folder


@dataclass(frozen=True)
class DatePartitionedDataset:
    """A dataset where each run overwrites only its own date partitions, even if it has no rows."""

    spark: SparkSession
    folder: str
    schema: StructType

    def replace_date(self, df: DataFrame, run_date: date) -> None:
        """Overwrite the partition for ``run_date`` with ``df``."""
        folder = self._date_folder(run_date)
        folder.check_replaceable_by(df)
        df.select(self.schema.names).write.mode("overwrite").parquet(folder.path)

    def replace_dates(self, df: DataFrame, run_dates: Collection[date]) -> None:
        """Overwrite the partitions for ``run_dates`` in a single write partitioned by ``ds``.

        Rows are not shuffled by date first, so multiple tasks can write a large partition.
        """
        existing_dates = set(run_dates).intersection(self.dates())
        files_before = {
            day: self._date_folder(day).child_names() for day in existing_dates
        }
        filtered_df = df.filter(F.col("ds").isin(list(run_dates))).select(
            "ds", *self.schema.names
        )
        writer = filtered_df.write.partitionBy("ds").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.folder)

        # Dynamic partition overwrite skips dates with no rows, which would leave stale files.
        stale_dates = {
            day
            for day in existing_dates
            if self._date_folder(day).child_names() == files_before[day]
        }
        for day in stale_dates | set(run_dates).difference(self.dates()):
            self.replace_date(create_empty_df(self.spark, self.schema), day)

    def dates(self) -> list[date]:
        """Return the dates of all partitions, including empty ones."""
        names = Location(self.spark.sparkContext, self.folder).child_names()
        return [
            date.fromisoformat(name[3:]) for name in names if name.startswith("ds=")
        ]

    def read(self) -> DataFrame:
        """Read all partitions with their ``ds`` column, which supports partition pruning."""
        df = read_parquet_folder(
            self.spark, self.folder, build_schema(self.schema, ds=DateType())
        )
        return df.select("ds", *self.schema.names)

    def _date_folder(self, run_date: date) -> Location:
        return Location(
            self.spark.sparkContext, f"{self.folder}/ds={run_date.isoformat()}"
        )
