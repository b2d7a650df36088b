"""Warehouse queries: publishing to external sinks and building a star schema."""

from pyspark.sql import DataFrame, SparkSession

from tillvoice.operators.profiling import customer_control_totals
from tillvoice.operators.sentiment import score_by_presence
from tillvoice.plans import publish
from tillvoice.plans.star_schema import build_star_schema, read_sales
from tillvoice.queries import shared_sql as sql
from tillvoice.queries.inputs import Inputs
from tillvoice.scratch import scratch_folder
from tillvoice.sources.warehouse import Connector, create_scratch_namespace


def connector_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both tables twice via a connector and return the sink's totals per customer."""
    inputs = Inputs(spark, data_dir)
    output_dir = scratch_folder(spark, "outside")
    table_names = publish.PURCHASE_TABLE, publish.REVIEW_TABLE
    table_options = {name: {"path": f"{output_dir}/{name}"} for name in table_names}
    connector = Connector(spark, "parquet", {"compression": "zstd"}, table_options)
    for _ in range(2):
        publish.publish_reviews_and_purchases(
            inputs.reviews, inputs.purchases, connector, score_by_presence
        )
    return customer_control_totals(*map(connector.read, table_names))


CONNECTOR_PUBLISH_SQL = f"""
WITH {sql.PURCHASE_LINES_CTE}, {sql.PLACEHOLDER_SCORED_CTE}
SELECT coalesce(customer_id, cid) AS customer_id,
       count(*) - count(positive_review) AS num_lines, coalesce(sum(amount), 0) AS amount,
       coalesce(sum(length(detail)), 0)::BIGINT AS detail_chars, max(invoice_date) AS last_purchase,
       count(positive_review) AS num_reviews,
       count(*) FILTER (positive_review) AS num_positive_reviews
FROM (FROM lines UNION ALL BY NAME FROM scored) GROUP BY 1"""


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table and its two dimension tables twice, and return them joined."""
    inputs = Inputs(spark, data_dir)
    namespace = create_scratch_namespace(spark)
    for _ in range(2):
        build_star_schema(inputs.purchases, inputs.reviews, namespace)
    return read_sales(namespace)


SALES_STAR_SCHEMA_SQL = f"""
WITH {sql.PURCHASE_LINES_CTE},
products AS (
    SELECT row_number() OVER (ORDER BY stock_code) AS product_key, stock_code,
           first(detail ORDER BY n DESC, detail) FILTER (detail <> '') AS product_name
    FROM (SELECT stock_code, detail, count(*) AS n FROM user_purchase GROUP BY ALL)
    WHERE stock_code IS NOT NULL GROUP BY stock_code),
customers AS (
    SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id,
           first(country ORDER BY n DESC, country) FILTER (country <> '') AS home_country,
           count(*) - count(n) AS num_reviews
    FROM (SELECT customer_id, country, count(*) AS n FROM user_purchase GROUP BY ALL
          UNION ALL SELECT cid, NULL, NULL FROM movie_review)
    WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT invoice_number, invoice_date, quantity, amount::DECIMAL(19, 3) AS line_amount,
       coalesce(product_key, 0) AS product_key, stock_code, product_name,
       coalesce(customer_key, 0) AS customer_key, customer_id, home_country, num_reviews
FROM lines LEFT JOIN products USING (stock_code) LEFT JOIN customers USING (customer_id)"""
