"""SparkSession setup for the command-line interface."""

from pyspark.sql import SparkSession


def build_session(job_name: str) -> SparkSession:
    """Get or create a session with the Spark UI disabled, since jobs run unattended.

    Master, memory, catalogs and credentials are configured through ``spark-submit``.
    """
    builder = SparkSession.builder.appName(f"tillvoice {job_name}")
    return builder.config("spark.ui.enabled", "false").getOrCreate()
