"""Model the flat purchase table as a sales fact table with product and customer dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.concurrency import run_concurrently
from tillvoice.functions.columns import with_empty_groups
from tillvoice.functions.money import line_amount
from tillvoice.operators.joins import lookup_join
from tillvoice.operators.metrics import filter_known_customers, review_counts
from tillvoice.operators.ranking import top_per_group, with_offset
from tillvoice.scratch import materialize
from tillvoice.sources.warehouse import Namespace

PRODUCT_TABLE = "dim_product"
CUSTOMER_TABLE = "dim_customer"
SALES_TABLE = "fact_sales"

# Surrogate key of each dimension's unknown member, for purchases with no stock code or customer ID.
UNKNOWN_KEY = 0

_FACT_COLUMNS = ("invoice_number", "invoice_date", "quantity", "line_amount")


def build_star_schema(
    purchases: DataFrame, reviews: DataFrame, namespace: Namespace
) -> None:
    """Overwrite the fact and dimension tables together, preserving existing surrogate keys."""
    products = _most_frequent_value(purchases, "stock_code", "detail", "product_name")
    buyers = _most_frequent_value(purchases, "customer_id", "country", "home_country")
    customers = buyers.join(
        filter_known_customers(review_counts(reviews)), "customer_id", "full"
    ).select(
        "customer_id", "home_country", F.zeroifnull("reviews").alias("num_reviews")
    )
    tasks = [
        lambda: _with_surrogate_keys(products, "product_key", namespace, PRODUCT_TABLE),
        lambda: _with_surrogate_keys(
            customers, "customer_key", namespace, CUSTOMER_TABLE
        ),
    ]
    products, customers = run_concurrently(namespace.spark, tasks)
    dimensions = {PRODUCT_TABLE: products, CUSTOMER_TABLE: customers}

    sales = purchases.withColumn("line_amount", line_amount())
    sales = sales.select(*_FACT_COLUMNS, "stock_code", "customer_id")
    for dimension in dimensions.values():
        surrogate_key, natural_key = dimension.columns[:2]
        sales = lookup_join(
            sales,
            dimension[surrogate_key, natural_key],
            [natural_key],
            nulls_match=True,
        ).drop(natural_key)
    namespace.overwrite_all(dimensions | {SALES_TABLE: sales})


def read_sales(namespace: Namespace) -> DataFrame:
    """Read the sales fact table joined to both dimensions."""
    products = namespace.read(PRODUCT_TABLE)
    customers = namespace.read(CUSTOMER_TABLE)
    sales = lookup_join(namespace.read(SALES_TABLE), products, ["product_key"])
    sales = lookup_join(sales, customers, ["customer_key"])
    return sales.select(*_FACT_COLUMNS, *products.columns, *customers.columns)


def _most_frequent_value(
    purchases: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return the most frequent non-empty value per key, or null if there is none.

    Ties resolve to the smallest value.
    """
    value = F.nullif(value_col, F.lit("")).alias(output_col)
    counts = purchases.dropna(subset=key_col).groupBy(key_col, value).count()
    order_by = [F.col(output_col).isNull(), F.desc("count"), output_col]
    return top_per_group(counts, [key_col], order_by, 1).select(key_col, output_col)


def _with_surrogate_keys(
    dimension: DataFrame, surrogate_key: str, namespace: Namespace, table: str
) -> DataFrame:
    """Assign surrogate keys, reusing those in the stored dimension, and add the unknown member.

    New keys continue from the stored maximum, ordered by natural key (the first column).
    """
    natural_key = dimension.columns[0]
    null_key = F.lit(None).cast("long").alias(surrogate_key)
    empty = dimension.select(natural_key, null_key).limit(0)
    existing = namespace.read(table) if namespace.exists(table) else empty
    joined = materialize(
        dimension.join(existing[natural_key, surrogate_key], natural_key, "left"),
        "members",
    )
    next_key = (existing.agg(F.max(surrogate_key)).first()[0] or UNKNOWN_KEY) + 1
    new_members = with_offset(
        joined.filter(F.col(surrogate_key).isNull()), [natural_key]
    ).rows
    new_members = new_members.withColumn(
        surrogate_key, F.col("offset") + next_key
    ).drop("offset")
    all_members = with_empty_groups(
        joined.dropna(subset=surrogate_key).unionByName(new_members),
        surrogate_key,
        [UNKNOWN_KEY],
    )
    return materialize(
        all_members.select(surrogate_key, *dimension.columns), "dimension"
    )
