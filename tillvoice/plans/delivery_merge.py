"""Incrementally merge daily deliveries into the published purchase and metrics tables.

Write volume scales with the size of the deliveries, not the tables. Runs are idempotent and may be
interrupted or executed out of order, because an invoice is only replaced by a later delivery of
that invoice. All rows for a given run date must be processed in the same run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType

from tillvoice.functions.money import line_amount, money_sum_or_zero
from tillvoice.functions.statistics import sum_or_zero
from tillvoice.operators.deliveries import (
    INVOICE_KEY,
    as_initial_load,
    latest_deliveries,
    with_invoice_key,
)
from tillvoice.operators.metrics import (
    filter_known_customers,
    pair_metrics,
    review_totals,
)
from tillvoice.plans.publish import (
    METRICS_TABLE,
    PURCHASE_TABLE,
    REVIEW_TABLE,
    publish_views,
)
from tillvoice.schemas import (
    BEHAVIOUR_METRICS,
    MONEY_TYPE,
    PURCHASE_DELIVERY,
    build_schema,
)
from tillvoice.scratch import materialize
from tillvoice.sources.keyed_table import KeyedTable
from tillvoice.sources.warehouse import Namespace

# Count priced lines so that spend reverts to null, not zero, when the last one is removed.
_PURCHASE_SUM_TYPES = {
    "lines": LongType(),
    "priced_lines": LongType(),
    "spend": MONEY_TYPE,
}
_REVIEW_SUM_TYPES = {"reviews": LongType(), "positives": LongType()}
_INVOICE_SCHEMA = build_schema(
    invoice_number=StringType(), unnumbered_on=DateType(), ds=DateType()
)

_LINES_SCHEMA = build_schema(PURCHASE_DELIVERY, unnumbered_on=DateType())
_LEDGER_SCHEMA = build_schema(
    _INVOICE_SCHEMA, customer_id=LongType(), **_PURCHASE_SUM_TYPES
)
_TOTALS_SCHEMA = build_schema(
    customer_id=LongType(), **_PURCHASE_SUM_TYPES, **_REVIEW_SUM_TYPES
)
_PENDING_SCHEMA = build_schema(
    _LEDGER_SCHEMA, **_REVIEW_SUM_TYPES, is_total=BooleanType()
)


def merge_deliveries(
    deliveries: DataFrame, folder: str, namespace: Namespace, compact: bool = False
) -> None:
    """Merge deliveries into the stores in ``folder`` and publish purchases, metrics and reports.

    The stores are initialized from the published tables, and reinitialized after a full refresh.
    """
    spark = namespace.spark
    purchase_store = PurchaseStore(spark, folder)
    metrics_store = MetricsStore(spark, folder)
    if not purchase_store.table.is_published(namespace, PURCHASE_TABLE):
        purchase_store.load(namespace.read(PURCHASE_TABLE))
        metrics_store.load(namespace.read(PURCHASE_TABLE), namespace.read(REVIEW_TABLE))
    for store in (purchase_store, metrics_store):
        store.merge(deliveries)
        if compact:
            store.table.compact()
    purchase_store.publish(namespace)
    metrics_store.publish(namespace)
    publish_views(namespace)


class PurchaseStore:
    """Store of purchase lines and their delivery date ``ds`` (null for the initial load)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/user_purchase", _LINES_SCHEMA, INVOICE_KEY
        )

    def load(self, purchases: DataFrame) -> None:
        """Overwrite the store with a full snapshot of the source."""
        self.table.overwrite(with_invoice_key(as_initial_load(purchases)))

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert invoices, replacing all lines of any re-sent invoice."""
        updates = latest_deliveries(
            deliveries, _read_competing_versions(deliveries, self.table)
        )
        updates = materialize(updates, "fresh-invoices")
        if not updates.isEmpty():
            self.table.upsert(updates)

    def read(self) -> DataFrame:
        return self.table.read().select(PURCHASE_DELIVERY.names)

    def publish(self, namespace: Namespace) -> None:
        """Publish the store's current snapshot as the purchase table."""
        self.table.publish(namespace, PURCHASE_TABLE, PURCHASE_DELIVERY.names)


class MetricsStore:
    """Store of behaviour metrics, updated incrementally from each delivery.

    Also maintains running totals per customer and a ledger of each invoice's contribution to
    those totals.
    """

    def __init__(self, spark: SparkSession, folder: str):
        key_cols = ["customer_id"]
        self.table = KeyedTable(spark, f"{folder}/metrics", BEHAVIOUR_METRICS, key_cols)
        self.totals = KeyedTable(
            spark, f"{folder}/customer_totals", _TOTALS_SCHEMA, key_cols
        )
        self.ledger = KeyedTable(
            spark, f"{folder}/invoice_ledger", _LEDGER_SCHEMA, INVOICE_KEY
        )
        self._pending = KeyedTable(
            spark, f"{folder}/pending", _PENDING_SCHEMA, key_cols
        )

    def load(self, purchases: DataFrame, scored_reviews: DataFrame) -> None:
        """Rebuild the ledger, totals and metrics from a full snapshot of the source."""
        self._apply_pending()
        self.ledger.overwrite(
            with_invoice_key(_build_ledger_entries(as_initial_load(purchases)))
        )
        self.totals.overwrite(
            _merge_totals(self.ledger.read(), review_totals(scored_reviews))
        )
        self.table.overwrite(
            _metrics_from_totals(self.totals.read()).filter(F.col("num_reviews") > 0)
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Insert, update or delete metrics for the customers whose invoices changed.

        The ledger, totals and metrics must stay consistent. Changes are staged in a single write
        before they are applied, so the next run can finish applying them after an interruption.
        """
        self._apply_pending()
        updates = latest_deliveries(
            _build_ledger_entries(deliveries),
            _read_competing_versions(deliveries, self.ledger),
        )
        updates = materialize(updates, "fresh-invoices")
        if updates.isEmpty():
            return
        negated_cols = {name: -F.col(name) for name in _PURCHASE_SUM_TYPES}
        reversals = self.ledger.find(updates).withColumns(negated_cols)
        deltas = materialize(_merge_totals(updates, reversals), "customer-changes")
        totals = _merge_totals(deltas, self.totals.find(deltas)).withColumn(
            "is_total", F.lit(True)
        )
        entries = updates.withColumn("is_total", F.lit(False))
        self._pending.overwrite(entries.unionByName(totals, allowMissingColumns=True))
        self._apply_pending()

    def read(self) -> DataFrame:
        return self.table.read()

    def publish(self, namespace: Namespace) -> None:
        """Publish the store's current snapshot as the metrics table."""
        self.table.publish(namespace, METRICS_TABLE, BEHAVIOUR_METRICS.names)

    def _apply_pending(self) -> None:
        pending = self._pending.read()
        if pending.isEmpty():
            return
        totals = pending.filter(F.col("is_total"))
        self.ledger.upsert(pending.filter(~F.col("is_total")))
        self.totals.upsert(totals)
        self.table.upsert(
            _metrics_from_totals(totals), remove_if=F.col("num_reviews") == 0
        )
        self._pending.overwrite(pending.limit(0))


def _build_ledger_entries(lines: DataFrame) -> DataFrame:
    return lines.groupBy("invoice_number", "ds", "customer_id").agg(
        F.count("*").alias("lines"),
        F.count(line_amount()).alias("priced_lines"),
        money_sum_or_zero(line_amount()).alias("spend"),
    )


def _merge_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two DataFrames and sum the measures present in either, per customer."""
    combined = filter_known_customers(left.unionByName(right, allowMissingColumns=True))
    sum_cols = [
        name
        for name in _PURCHASE_SUM_TYPES | _REVIEW_SUM_TYPES
        if name in combined.columns
    ]
    return combined.groupBy("customer_id").agg(
        *[sum_or_zero(name).alias(name) for name in sum_cols]
    )


def _metrics_from_totals(totals: DataFrame) -> DataFrame:
    spend = F.when(F.col("priced_lines") > 0, F.col("spend"))
    return pair_metrics(totals.withColumn("spend", spend))


def _read_competing_versions(deliveries: DataFrame, table: KeyedTable) -> DataFrame:
    """Read stored rows that may supersede the deliveries, pruning others via Parquet statistics.

    Including superseded rows is safe because their replacements have an even later ``ds``.
    """
    min_ds = deliveries.agg(F.min("ds")).first()[0]
    return table.read_with_replaced().filter(F.col("ds") >= F.lit(min_ds))
