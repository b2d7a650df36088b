"""Erase customer data from the published tables and their date-partitioned snapshots."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.concurrency import run_concurrently
from tillvoice.functions.statistics import sum_or_zero
from tillvoice.operators.joins import lookup_join
from tillvoice.plans.publish import METRICS_TABLE, PURCHASE_TABLE, REVIEW_TABLE
from tillvoice.scratch import materialize
from tillvoice.sources.snapshots import DatePartitionedDataset
from tillvoice.sources.warehouse import Namespace

TABLES = (PURCHASE_TABLE, REVIEW_TABLE, METRICS_TABLE)


def inactive_customers(purchases: DataFrame, since: Column) -> DataFrame:
    """Return the customers whose latest non-null invoice date is before ``since``."""
    last_purchases = purchases.groupBy("customer_id").agg(
        F.max("invoice_date").alias("latest")
    )
    return last_purchases.filter(F.col("latest") < since).select("customer_id").dropna()


def erase_customers(
    customers: DataFrame,
    namespace: Namespace,
    snapshots: Mapping[str, DatePartitionedDataset],
) -> DataFrame:
    """Physically delete all rows for the given ``customer_id``s and return an audit report.

    The report gives row and customer counts per table and snapshot partition, for both the erased
    data and the data read back afterwards. Metrics are independent across customers, so the result
    matches a full rebuild. Erasure is idempotent, and rerunning it completes an interrupted run.
    """
    for name in TABLES:
        if store := namespace.store_of(name):
            raise ValueError(
                f"{name} is served by {store}, whose files erasure cannot rewrite"
            )
    ids = materialize(
        customers.select("customer_id").dropna().distinct(), "erased-customers"
    )
    tasks = [partial(_erase_table, ids, namespace, name) for name in TABLES]
    tasks += [
        partial(_erase_from_partitions, ids, name, dataset)
        for name, dataset in snapshots.items()
    ]
    report = reduce(DataFrame.unionByName, run_concurrently(namespace.spark, tasks))
    return materialize(report, "erasure")


def _erase_table(ids: DataFrame, namespace: Namespace, name: str) -> DataFrame:
    null_date = F.lit(None).cast("date")
    erased = materialize(
        _count_by_date(
            _join_customer_ids(namespace.read(name), ids, "left_semi"), null_date
        ),
        "erased",
    )
    if not erased.isEmpty():
        namespace.overwrite(
            name, _join_customer_ids(namespace.read(name), ids, "left_anti")
        )
    namespace.forget_previous(name)
    return _build_erasure_report(
        name,
        F.array(null_date),
        erased,
        _count_by_date(namespace.read(name), null_date),
    )


def _erase_from_partitions(
    ids: DataFrame, name: str, dataset: DatePartitionedDataset
) -> DataFrame:
    """Delete the customers' rows, rewriting only the affected date partitions."""
    ds = F.col("ds")
    erased = materialize(
        _count_by_date(_join_customer_ids(dataset.read(), ids, "left_semi"), ds),
        "erased",
    )
    if affected_dates := [row.ds for row in erased.select(ds).collect()]:
        remaining = _join_customer_ids(
            dataset.read().filter(ds.isin(affected_dates)), ids, "left_anti"
        )
        dataset.replace_dates(materialize(remaining, "remaining"), affected_dates)
    dates = F.lit(dataset.dates()).cast("array<date>")
    return _build_erasure_report(
        name, dates, erased, _count_by_date(dataset.read(), ds)
    )


def _customer_id_column(df: DataFrame) -> str:
    return "customer_id" if "customer_id" in df.columns else "cid"


def _join_customer_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        df, ids.toDF(_customer_id_column(df)), [_customer_id_column(df)], how
    ).select(df.columns)


def _count_by_date(df: DataFrame, ds: Column) -> DataFrame:
    counts = F.count("*").alias("rows"), F.count_distinct(
        _customer_id_column(df)
    ).alias("customers")
    return df.groupBy(ds.alias("ds")).agg(*counts)


def _build_erasure_report(
    name: str, dates: Column, erased: DataFrame, remaining: DataFrame
) -> DataFrame:
    erased = erased.toDF("ds", "rows_erased", "customers_erased")
    remaining = remaining.toDF("ds", "rows_left", "customers_left")
    dfs = [erased.sparkSession.tvf.explode(dates).toDF("ds"), erased, remaining]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    totals = combined.groupBy("ds").agg(
        *[sum_or_zero(c).alias(c) for c in combined.columns[1:]]
    )
    return totals.select(F.lit(name).alias("dataset"), "*")
