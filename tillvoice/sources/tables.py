"""Batch and streaming readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillvoice.schemas import INPUT_TABLES
from tillvoice.sources.files import Location


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, input_dir: str, name: str, max_bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they arrive in ``input_dir``.

    A backlog is processed in micro-batches of about ``max_bytes_per_batch`` each.
    """
    reader = spark.readStream.schema(INPUT_TABLES[name])
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(input_dir)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def read_parquet_folder(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a folder of Parquet files, or return an empty DataFrame if it does not exist."""
    if not Location(spark.sparkContext, folder).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(folder).select(schema.names)
