"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tillvoice.sources.files import Location

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared storage that is cleaned up when the application exits."""
    root = _create_application_folder(spark.sparkContext, _get_checkpoint_dir(spark))
    return f"{root}/{purpose}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame, purpose: str = "step") -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame that reads them back.

    The materialized data survives executor loss, supports column pruning and gives downstream
    joins accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillvoice-"))
    return context.getCheckpointDir()


@cache
def _create_application_folder(context: SparkContext, shared: str) -> str:
    """Create this application's scratch folder, the only path the library ever deletes."""
    return (
        Location(context, shared).make_temporary_child(f"tillvoice-{uuid4().hex}").path
    )
