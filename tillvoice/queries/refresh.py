"""The daily refresh job and its stages, each writing to a scratch namespace."""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillvoice import cli
from tillvoice.concurrency import run_concurrently
from tillvoice.operators import metrics
from tillvoice.operators.reports import combine_reports
from tillvoice.plans import publish
from tillvoice.plans.daily_refresh import DailyRefresh, RefreshStopped
from tillvoice.plans.file_refresh import refresh_from_files
from tillvoice.plans.review_sources import ReviewTable, ReviewUploads
from tillvoice.queries import shared_sql as sql
from tillvoice.queries.inputs import RUN_DATE, Inputs
from tillvoice.schemas import BEHAVIOUR_METRICS, REVIEW_FILE, USER_PURCHASE
from tillvoice.scratch import materialize, scratch_folder
from tillvoice.sizing import ensure_min_parallelism
from tillvoice.sources.raw_csv import CsvFiles, write_csv
from tillvoice.sources.tables import create_empty_df, table_path
from tillvoice.sources.warehouse import create_scratch_namespace


def behaviour_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both inputs as catalog tables and build the per-customer metrics table from them."""
    inputs = Inputs(spark, data_dir)
    namespace = create_scratch_namespace(spark)
    namespace.attach(
        publish.PURCHASE_TABLE, table_path(data_dir, "user_purchase"), USER_PURCHASE
    )
    namespace.overwrite(
        publish.REVIEW_TABLE, inputs.flagged_reviews["cid", "positive_review"]
    )
    return publish.build_metrics(namespace)


BEHAVIOUR_METRICS_SQL = (
    f"WITH {sql.PLACEHOLDER_SCORED_CTE}, {sql.behaviour_metrics_cte()} FROM metrics"
)


def daily_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job end to end and return the refreshed metrics view."""
    refresh = _create_scratch_refresh(spark, data_dir)
    refresh.run()
    return refresh.namespace.read(publish.METRICS_VIEW)


DAILY_FULL_REFRESH_SQL = BEHAVIOUR_METRICS_SQL


def daily_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the daily job between its two table writes, restart it and return its three reports."""
    refresh = _create_scratch_refresh(spark, data_dir)
    with suppress(RefreshStopped):
        refresh.run(stop_before=lambda step: step == "publish_purchases")
    refresh.run()
    return combine_reports(*map(refresh.namespace.read, publish.REPORT_VIEWS))


DAILY_REFRESH_RESTART_SQL = f"""
WITH {sql.PLACEHOLDER_SCORED_CTE}, {sql.behaviour_metrics_cte()}
SELECT 'top_spend' AS report,
       row_number() OVER (ORDER BY amount_spent DESC NULLS LAST, customer_id)::INT AS pos,
       customer_id, amount_spent::DOUBLE AS figure
FROM metrics QUALIFY pos <= 5
UNION ALL
SELECT 'top_positive_reviews',
       row_number() OVER (ORDER BY num_positive_reviews DESC, customer_id)::INT AS pos,
       customer_id, num_positive_reviews::DOUBLE
FROM metrics QUALIFY pos <= 5
UNION ALL
SELECT 'correlation', 1, NULL, {sql.correlation("amount_spent", "num_reviews")}
FROM metrics WHERE amount_spent IS NOT NULL"""


def file_refresh_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job from purchase files and review uploads, and return its manifest."""
    inputs = Inputs(spark, data_dir)
    root_dir = scratch_folder(spark, "refresh")
    csv_lines = inputs.table("retail_csv")
    uploads = ReviewUploads(inputs.table("review_upload"))
    return refresh_from_files(
        csv_lines, uploads, root_dir, create_scratch_namespace(spark), RUN_DATE
    )


FILE_REFRESH_MANIFEST_SQL = f"""
WITH {sql.VALIDATED_LINES_CTE}, {sql.UPLOADED_REVIEWS_CTE},
loaded AS (FROM checked QUALIFY count(reason) OVER (PARTITION BY file_id) = 0),
scored AS (SELECT cid, review_str IS NOT NULL AS positive_review FROM uploaded),
{sql.behaviour_metrics_cte(purchases="loaded")}
SELECT 'raw' AS zone, object_key AS name, sha256(csv_text) AS sha256, count(review_id) AS num_rows,
       NULL::DECIMAL(38, 3) AS amount, NULL::BIGINT AS num_positive
FROM current_files LEFT JOIN uploaded USING (object_key) GROUP BY ALL
UNION ALL
SELECT 'table', 'movie_review', NULL, count(*), NULL, count(*) FILTER (positive_review) FROM scored
UNION ALL
SELECT 'table', 'user_purchase', NULL, count(*),
       coalesce(sum(quantity::DECIMAL(19, 0) * unit_price), 0), NULL
FROM loaded
UNION ALL
SELECT 'table', 'user_behaviour_metrics', NULL, count(*), coalesce(sum(amount_spent), 0),
       coalesce(sum(num_positive_reviews), 0)::BIGINT
FROM metrics"""


def score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features from the reviews in the latest uploads, then score and publish them."""
    reviews = materialize(Inputs(spark, data_dir).uploaded_reviews, "review-records")
    namespace = create_scratch_namespace(spark)
    publish.publish_reviews(reviews, namespace)
    return namespace.read(publish.REVIEW_TABLE)


SCORE_REVIEWS_SQL = f"""
WITH {sql.UPLOADED_REVIEWS_CTE} SELECT cid, review_str IS NOT NULL AS positive_review FROM uploaded"""


def publish_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw purchase export twice to one table; the second write overwrites the first."""
    export = CsvFiles.open(spark, _export_to_scratch(Inputs(spark, data_dir).purchases))
    namespace = create_scratch_namespace(spark)
    for _ in range(2):
        publish.publish_purchases(export, namespace)
    return namespace.read(publish.PURCHASE_TABLE)


PUBLISH_PURCHASES_SQL = """
SELECT * REPLACE (
    nullif(invoice_number, '') AS invoice_number, nullif(stock_code, '') AS stock_code,
    nullif(detail, '') AS detail, nullif(country, '') AS country)
FROM user_purchase"""


def process_inputs_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``process-inputs`` command on both raw exports and reconcile the row counts."""
    inputs = Inputs(spark, data_dir)
    namespace = create_scratch_namespace(spark)
    run_id = RUN_DATE.isoformat()
    sources = inputs.reviews.select(REVIEW_FILE.names), inputs.purchases
    review_dir, purchase_dir = run_concurrently(
        spark, [partial(_export_to_scratch, df) for df in sources]
    )
    command = [
        "process-inputs",
        f"--review-input={review_dir}",
        f"--purchase-input={purchase_dir}",
        f"--catalog={namespace.catalog}",
        f"--database={namespace.database}",
        f"--run-id={run_id}",
    ]
    reconciliations = [
        publication.reconcile(run_id) for publication in cli.run(command, spark)
    ]
    return reduce(DataFrame.union, reconciliations)


PROCESS_INPUTS_COMMAND_SQL = f"""
SELECT 'movie_review' AS table_name, '{RUN_DATE}' AS run_id, count(*) AS rows_read,
       count(*) AS rows_written, count(*) FILTER (review_str <> '') AS positive_rows
FROM movie_review
UNION ALL
SELECT 'user_purchase', '{RUN_DATE}', count(*), count(*), NULL FROM user_purchase"""


def metrics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the view over an empty metrics table, overwrite the table, and read the view."""
    inputs = Inputs(spark, data_dir)
    namespace = create_scratch_namespace(spark)
    namespace.overwrite(
        publish.METRICS_TABLE, create_empty_df(spark, BEHAVIOUR_METRICS)
    )
    publish.publish_metrics_view(namespace)
    metrics_df = metrics.behaviour_metrics(inputs.purchases, inputs.flagged_reviews)
    namespace.overwrite(publish.METRICS_TABLE, metrics_df)
    return namespace.read(publish.METRICS_VIEW)


METRICS_VIEW_SQL = BEHAVIOUR_METRICS_SQL


def _create_scratch_refresh(spark: SparkSession, data_dir: str) -> DailyRefresh:
    inputs = Inputs(spark, data_dir)
    root_dir = scratch_folder(spark, "refresh")
    review_source = ReviewTable(inputs.reviews)
    return DailyRefresh(
        inputs.purchases,
        review_source,
        root_dir,
        create_scratch_namespace(spark),
        RUN_DATE,
    )


def _export_to_scratch(rows: DataFrame) -> str:
    export_dir = scratch_folder(rows.sparkSession, "export")
    write_csv(ensure_min_parallelism(rows), export_dir)
    return export_dir
