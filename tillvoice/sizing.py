"""Query plan inspection and partition sizing helpers that do not execute the query."""

import math

from pyspark.sql import DataFrame, SparkSession

# This many narrow rows use about 100 MB in a sort or aggregation.
ROWS_PER_TASK = 1_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and overestimates joins."""
    return int(_get_optimized_plan(df).stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a file scan with only row-wise, order-preserving transformations."""
    plan = _get_optimized_plan(df)
    while plan.nodeName() in ("Project", "Filter", "Generate"):
        plan = plan.child()
    is_relation = plan.nodeName() == "LogicalRelation"
    return (
        is_relation and plan.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )


def is_deterministic_scan(df: DataFrame) -> bool:
    """Return whether ``df`` depends only on its input files, making reads repeatable."""
    plan = _get_optimized_plan(df)
    return is_file_scan(df) and plan.deterministic() and plan.subqueriesAll().isEmpty()


def get_normalized_plan(df: DataFrame) -> str:
    """Return the canonicalized logical plan of ``df`` as a session-independent string."""
    return df._jdf.queryExecution().analyzed().canonicalized().toString()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count for ``num_rows`` that uses all cores and limits rows per task."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(math.ceil(num_rows / (ROWS_PER_TASK * num_cores)), 1)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    An input that already has a split per core is returned unchanged to avoid a shuffle.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        estimate_size_bytes(df)
        < num_cores * _get_sql_conf(spark).filesOpenCostInBytes()
    )
    return (
        df.repartition(num_cores)
        if is_small and len(df.inputFiles()) < num_cores
        else df
    )


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
