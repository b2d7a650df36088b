"""An append-only Parquet table with one partition per micro-batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillvoice.sources.tables import read_parquet_folder


@dataclass(frozen=True)
class AppendTable:
    """A table with idempotent appends: a replayed batch overwrites its own partition."""

    spark: SparkSession
    folder: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        writer = df.select(self.schema.names).write.mode("overwrite")
        writer.parquet(f"{self.folder}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        return read_parquet_folder(self.spark, self.folder, self.schema)
