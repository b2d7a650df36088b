"""Queries for incremental deliveries, date-partitioned snapshots and backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.operators.deliveries import reconcile_deliveries, delivery_metric_changes
from tillvoice.plans.backfill import backfill_metrics, month_ends
from tillvoice.plans.clean_zone import CleanZone
from tillvoice.plans.delivery_merge import MetricsStore, PurchaseStore
from tillvoice.plans.publish import METRICS_TABLE, PURCHASE_TABLE
from tillvoice.queries import shared_sql as sql
from tillvoice.queries.inputs import RUN_DATE, Inputs
from tillvoice.schemas import BEHAVIOUR_METRICS
from tillvoice.scratch import scratch_folder
from tillvoice.sources.snapshots import DatePartitionedDataset
from tillvoice.sources.warehouse import create_scratch_namespace


def dated_clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write snapshots by dataset and run date, rerun the latest date, and return the inventory."""
    inputs = Inputs(spark, data_dir)
    zone = CleanZone(spark, scratch_folder(spark, "zones"))
    if run_dates := inputs.delivery_dates():
        latest_date = run_dates[-1]
        zone.purchases.replace_dates(inputs.deliveries, run_dates)
        zone.reviews.replace_date(inputs.flagged_reviews, latest_date)
        latest_delivery = inputs.deliveries.filter(F.col("ds") == latest_date)
        zone.replace_run(latest_delivery, inputs.flagged_reviews, latest_date)
    return zone.inventory()


DATED_CLEAN_SNAPSHOTS_SQL = """
SELECT 'user_purchase' AS dataset, ds, count(*) AS num_rows,
       count(DISTINCT customer_id) AS num_customers
FROM purchase_delivery GROUP BY ds
UNION ALL
SELECT 'movie_review', ds, count(*), count(DISTINCT cid)
FROM movie_review, (SELECT max(ds) AS ds FROM purchase_delivery) WHERE ds IS NOT NULL GROUP BY ds"""


def purchase_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into the published purchases, replacing all lines of re-sent invoices."""
    inputs = Inputs(spark, data_dir)
    store = PurchaseStore(spark, scratch_folder(spark, "store"))
    store.load(inputs.purchases)
    namespace = create_scratch_namespace(spark)
    for batch in _delivery_batches_with_replay(inputs):
        store.merge(batch)
        store.publish(namespace)
    return namespace.read(PURCHASE_TABLE)


PURCHASE_DELIVERY_UPSERT_SQL = f"WITH {sql.MERGED_PURCHASES_CTE} FROM merged"


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new and re-sent invoice counts and net line and amount changes per run date."""
    inputs = Inputs(spark, data_dir)
    return reconcile_deliveries(inputs.purchases, inputs.deliveries)


DELIVERY_RECONCILIATION_SQL = """
WITH versions AS (
    SELECT invoice_number, coalesce(ds, '-infinity') AS ds, count(*) AS lines,
           coalesce(sum(quantity::DECIMAL(19, 0) * unit_price), 0) AS amount
    FROM (FROM user_purchase UNION ALL BY NAME FROM purchase_delivery) GROUP BY ALL)
SELECT sent.ds, count(sent.invoice_number) - count(old.ds) AS new_invoices,
       count(old.ds) AS resent_invoices, sum(sent.lines)::BIGINT AS delivered_lines,
       sum(sent.lines - coalesce(old.lines, 0))::BIGINT AS net_lines,
       sum(sent.amount - coalesce(old.amount, 0)) AS net_amount
FROM versions sent
ASOF LEFT JOIN versions old ON sent.invoice_number = old.invoice_number AND sent.ds > old.ds
WHERE isfinite(sent.ds) GROUP BY sent.ds"""


def metrics_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries into the published metrics, updating only the affected customers."""
    inputs = Inputs(spark, data_dir)
    store = MetricsStore(spark, scratch_folder(spark, "store"))
    store.load(inputs.purchases, inputs.flagged_reviews)
    namespace = create_scratch_namespace(spark)
    for batch in _delivery_batches_with_replay(inputs):
        store.merge(batch)
        store.publish(namespace)
    return namespace.read(METRICS_TABLE)


METRICS_INCREMENTAL_MERGE_SQL = f"""
WITH {sql.MERGED_PURCHASES_CTE}, {sql.PLACEHOLDER_SCORED_CTE}, {sql.behaviour_metrics_cte(purchases="merged")} FROM metrics"""


def metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the metrics for each month end of the previous year, partitioned by run date."""
    inputs = Inputs(spark, data_dir)
    history = DatePartitionedDataset(
        spark, scratch_folder(spark, "history"), BEHAVIOUR_METRICS
    )
    run_dates = month_ends(RUN_DATE.year - 1)
    backfill_metrics(inputs.purchases, inputs.flagged_reviews, run_dates, history)
    backfill_metrics(inputs.purchases, inputs.flagged_reviews, run_dates[:1], history)
    return history.read()


METRICS_BACKFILL_SQL = f"""
WITH {sql.PURCHASE_LINES_CTE}, {sql.PLACEHOLDER_SCORED_CTE}, {sql.REVIEWER_TOTALS_CTE}
SELECT ds, customer_id, sum(amount * reviews) AS amount_spent,
       sum(positives)::BIGINT AS num_positive_reviews, sum(reviews)::BIGINT AS num_reviews
FROM lines JOIN authors USING (customer_id)
JOIN (SELECT last_day(make_date({RUN_DATE.year - 1}, m, 1)) AS ds FROM range(1, 13) months(m))
    ON invoice_date::DATE <= ds
GROUP BY ds, customer_id"""


def metrics_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers whose metrics are inserted, updated or deleted by the deliveries."""
    inputs = Inputs(spark, data_dir)
    return delivery_metric_changes(
        inputs.purchases, inputs.deliveries, inputs.flagged_reviews
    )


METRICS_SNAPSHOT_CHANGES_SQL = f"""
WITH {sql.MERGED_PURCHASES_CTE}, {sql.PLACEHOLDER_SCORED_CTE},
{sql.behaviour_metrics_cte("a")}, {sql.behaviour_metrics_cte("b", "merged")}
SELECT customer_id,
       CASE WHEN a.num_reviews IS NULL THEN 'inserted' WHEN b.num_reviews IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       a.amount_spent AS old_amount_spent, b.amount_spent AS new_amount_spent,
       a.num_positive_reviews AS old_num_positive_reviews,
       b.num_positive_reviews AS new_num_positive_reviews,
       a.num_reviews AS old_num_reviews, b.num_reviews AS new_num_reviews
FROM a FULL JOIN b USING (customer_id) WHERE a IS DISTINCT FROM b"""


def _delivery_batches_with_replay(inputs: Inputs) -> list[DataFrame]:
    """Split deliveries into two batches by run date, repeating the second to simulate a retry."""
    run_dates = inputs.delivery_dates()
    is_early = F.col("ds").isin(run_dates[: len(run_dates) // 2])
    first_batch = inputs.deliveries.filter(is_early)
    second_batch = inputs.deliveries.filter(~is_early)
    return [first_batch, second_batch, second_batch]
