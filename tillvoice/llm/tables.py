"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillvoice.sizing import ensure_min_parallelism
from tillvoice.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text`` and any metadata columns."""
    return ensure_min_parallelism(spark.read.parquet(table_path(data_dir, "documents")))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: ``page_id``, ``url`` and ``html``."""
    return ensure_min_parallelism(spark.read.parquet(table_path(data_dir, "pages")))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id``, ``quality`` and ``toxic`` for the labelled subset of documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (``item_id``, ``text``) that must be excluded from training."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))
