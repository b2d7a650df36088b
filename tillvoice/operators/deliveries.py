"""Upsert deliveries into the purchase table, replacing each invoice with its latest version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.functions.money import line_amount, money_sum_or_zero
from tillvoice.operators.joins import lookup_join
from tillvoice.operators.metrics import (
    merge_purchase_totals,
    filter_known_customers,
    diff_metrics,
    pair_metrics,
    purchase_totals,
    review_totals,
)
from tillvoice.operators.versions import latest_versions
from tillvoice.scratch import materialize

# Upsert key: a delivery replaces all lines that share it.
INVOICE_KEY = ("invoice_number", "unnumbered_on")


def with_invoice_key(lines: DataFrame) -> DataFrame:
    """Add ``unnumbered_on``, set to ``ds`` for lines that have no invoice number.

    These lines cannot be re-sent. They are treated as one invoice per run date, so they do not
    overwrite lines from other dates and are not duplicated when their own date is rerun.
    """
    return lines.withColumn(
        "unnumbered_on", F.when(F.col("invoice_number").isNull(), F.col("ds"))
    )


def as_initial_load(purchases: DataFrame) -> DataFrame:
    """Add a null ``ds``, which sorts before every delivery, unless the column already exists."""
    ds = F.col("ds") if "ds" in purchases.columns else F.lit(None)
    return purchases.withColumn("ds", ds.cast("date"))


def latest_deliveries(
    deliveries: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return each invoice's latest delivery with its key, unless ``existing`` is up to date."""
    return latest_versions(with_invoice_key(deliveries), INVOICE_KEY, ["ds"], existing)


def apply_deliveries(purchases: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert ``deliveries`` into ``purchases``, given as purchase lines or per-invoice totals."""
    delivered_keys = deliveries.select("invoice_number").distinct()
    unchanged = lookup_join(purchases, delivered_keys, ["invoice_number"], "left_anti")
    return unchanged.unionByName(
        latest_deliveries(deliveries).select(purchases.columns)
    )


def delivery_metric_changes(
    purchases: DataFrame, deliveries: DataFrame, scored_reviews: DataFrame
) -> DataFrame:
    """Return the customers whose metrics are inserted, updated or deleted by the deliveries.

    The two large inputs are scanned once, and invoices are pre-aggregated before the shuffle.
    """
    invoice_totals = materialize(
        purchase_totals(filter_known_customers(purchases), "invoice_number"), "invoices"
    )
    reviewer_totals = materialize(review_totals(scored_reviews), "authors")
    merged_totals = apply_deliveries(
        invoice_totals, purchase_totals(deliveries, "invoice_number", "ds")
    )

    def compute_metrics(subtotals: DataFrame) -> DataFrame:
        return pair_metrics(
            merge_purchase_totals(subtotals).join(reviewer_totals, "customer_id")
        )

    return diff_metrics(
        old=compute_metrics(invoice_totals), new=compute_metrics(merged_totals)
    )


def reconcile_deliveries(purchases: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Summarise changes to the purchase table per run date, applying the deliveries in order.

    An invoice is re-sent if it exists in the table or an earlier delivery, and new otherwise. Net
    figures subtract the replaced version; lines without an invoice number are append-only.
    """
    delivered_keys = deliveries.select("invoice_number").distinct()
    replaced = lookup_join(purchases, delivered_keys, ["invoice_number"], "left_semi")
    versions = (
        with_invoice_key(as_initial_load(replaced).unionByName(deliveries))
        .groupBy(*INVOICE_KEY, "ds")
        .agg(
            F.count("*").alias("lines"),
            money_sum_or_zero(line_amount()).alias("amount"),
        )
    )
    invoice_window = Window.partitionBy(*INVOICE_KEY).orderBy("ds")
    lag_cols = {
        f"old_{name}": F.lag(name, 1, 0).over(invoice_window)
        for name in ("lines", "amount")
    }
    is_resent = F.col("old_lines") > 0
    return (
        versions.withColumns(lag_cols)
        .filter(F.col("ds").isNotNull())
        .groupBy("ds")
        .agg(
            F.count(F.when(~is_resent, F.col("invoice_number"))).alias("new_invoices"),
            F.count_if(is_resent).alias("resent_invoices"),
            F.sum("lines").alias("delivered_lines"),
            F.sum(F.col("lines") - F.col("old_lines")).alias("net_lines"),
            money_sum_or_zero(F.col("amount") - F.col("old_amount")).alias(
                "net_amount"
            ),
        )
    )
