"""Publish tables from raw files, then build the metrics table and its views."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.concurrency import run_concurrently
from tillvoice.operators.metrics import behaviour_metrics
from tillvoice.operators.reports import correlation_query, top_customers_query
from tillvoice.operators.sentiment import Scorer, score_by_features
from tillvoice.schemas import SCORED_REVIEW
from tillvoice.sources.raw_csv import CsvFiles
from tillvoice.sources.warehouse import Destination, Namespace

# Published table and view names that dashboards depend on.
REVIEW_TABLE = "movie_review"
PURCHASE_TABLE = "user_purchase"
METRICS_TABLE = "user_behaviour_metrics"
METRICS_VIEW = "user_behaviour_metrics_view"
TOP_SPEND_VIEW = "top_5_customers_by_amount_spent_view"
TOP_POSITIVE_REVIEWS_VIEW = "top_5_customers_by_positive_reviews_view"
CORRELATION_VIEW = "correlation_amount_spent_vs_reviews_view"

REPORT_VIEWS = (TOP_SPEND_VIEW, TOP_POSITIVE_REVIEWS_VIEW, CORRELATION_VIEW)
PREVIEW_ROWS = 5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """A published table and its input record count."""

    name: str
    rows_read: int
    table: DataFrame

    def reconcile(self, run_id: str) -> DataFrame:
        """Return one row comparing the input record count with the table's current row count."""
        is_scored = self.name == REVIEW_TABLE
        positive_count = (
            F.count_if("positive_review") if is_scored else F.lit(None).cast("long")
        )
        return self.table.agg(
            F.lit(self.name).alias("table_name"),
            F.lit(run_id).alias("run_id"),
            F.lit(self.rows_read).cast("long").alias("rows_read"),
            F.count("*").alias("rows_written"),
            positive_count.alias("positive_rows"),
        )


@dataclass(frozen=True)
class _PreparedTable:
    name: str
    rows_read: int
    rows: DataFrame


def publish_reviews(
    reviews: DataFrame | CsvFiles,
    target: Destination,
    scorer: Scorer = score_by_features,
) -> PublishResult:
    """Score the reviews and overwrite the review table with ``cid`` and ``positive_review``."""
    return _publish_tables(target, [_prepare_reviews(reviews, scorer)])[0]


def publish_purchases(
    purchases: DataFrame | CsvFiles, target: Destination
) -> PublishResult:
    """Overwrite the purchase table without cleaning, keeping returns, duplicates and guest rows."""
    return _publish_tables(target, [_prepare_purchases(purchases)])[0]


def publish_reviews_and_purchases(
    reviews: DataFrame | CsvFiles,
    purchases: DataFrame | CsvFiles,
    target: Destination,
    scorer: Scorer = score_by_features,
) -> list[PublishResult]:
    """Overwrite both the review and purchase tables, or neither if an input is invalid."""
    tasks = [
        partial(_prepare_reviews, reviews, scorer),
        partial(_prepare_purchases, purchases),
    ]
    return _publish_tables(target, run_concurrently(target.spark, tasks))


def process_inputs(
    review_input: str, purchase_input: str, target: Destination, run_id: str
) -> list[PublishResult]:
    """Publish both raw CSV inputs. ``run_id`` is only used for logging; exceptions propagate."""
    log.info("run %s: processing %s and %s", run_id, review_input, purchase_input)
    paths = review_input, purchase_input
    tasks = [partial(CsvFiles.open, target.spark, path) for path in paths]
    return publish_reviews_and_purchases(*run_concurrently(target.spark, tasks), target)


def build_reports(namespace: Namespace) -> None:
    """Rebuild the metrics table and its views using only the published tables."""
    build_metrics(namespace)
    publish_views(namespace)


def build_metrics(namespace: Namespace) -> DataFrame:
    """Rebuild the metrics table from the published purchases and reviews, and read it back."""
    metrics = behaviour_metrics(
        namespace.read(PURCHASE_TABLE), namespace.read(REVIEW_TABLE)
    )
    namespace.overwrite(METRICS_TABLE, metrics)
    return namespace.read(METRICS_TABLE)


def publish_metrics_view(namespace: Namespace) -> None:
    """Create or replace the pass-through view that dashboards and reports read."""
    namespace.replace_view(
        METRICS_VIEW, f"SELECT * FROM {namespace.qualified(METRICS_TABLE)}"
    )


def publish_views(namespace: Namespace) -> None:
    """Create or replace the metrics view and its dependent top-five and correlation views."""
    publish_metrics_view(namespace)
    source = namespace.qualified(METRICS_VIEW)
    queries = {
        TOP_SPEND_VIEW: top_customers_query(source, "amount_spent"),
        TOP_POSITIVE_REVIEWS_VIEW: top_customers_query(source, "num_positive_reviews"),
        CORRELATION_VIEW: correlation_query(source),
    }
    for view, query in queries.items():
        namespace.replace_view(view, query)


def _prepare_reviews(source: DataFrame | CsvFiles, scorer: Scorer) -> _PreparedTable:
    records = source.reviews() if isinstance(source, CsvFiles) else source
    rows_read = _log_input(REVIEW_TABLE, source, records)
    return _PreparedTable(
        REVIEW_TABLE, rows_read, scorer(records).select(SCORED_REVIEW.names)
    )


def _prepare_purchases(source: DataFrame | CsvFiles) -> _PreparedTable:
    records = source.purchases() if isinstance(source, CsvFiles) else source
    return _PreparedTable(
        PURCHASE_TABLE, _log_input(PURCHASE_TABLE, source, records), records
    )


def _log_input(name: str, source: DataFrame | CsvFiles, records: DataFrame) -> int:
    """Log the input's record count and a preview, and return the count.

    CSV sources reuse the count computed when they were opened, avoiding an extra scan.
    """
    count = source.num_records if isinstance(source, CsvFiles) else source.count()
    log.info("read %d records for %s", count, name)
    for record in records.take(PREVIEW_ROWS):
        log.info("input of %s: %.200r", name, record.asDict())
    return count


def _publish_tables(
    target: Destination, tables: list[_PreparedTable]
) -> list[PublishResult]:
    target.overwrite_all({table.name: table.rows for table in tables})
    results = [PublishResult(t.name, t.rows_read, target.read(t.name)) for t in tables]
    for result in results:
        log.info(
            "published %d rows as %s",
            result.table.count(),
            target.qualified(result.name),
        )
    return results
