"""Product queries: buyer sentiment and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillvoice.operators import products
from tillvoice.operators.baskets import Baskets
from tillvoice.queries import shared_sql as sql
from tillvoice.queries.inputs import Inputs

_BASKETS_CTE = """
items AS (
    SELECT DISTINCT invoice_number, stock_code FROM user_purchase
    WHERE quantity > 0 AND invoice_number IS NOT NULL AND stock_code IS NOT NULL),
total AS (SELECT count(DISTINCT invoice_number) AS all_baskets FROM items),
codes AS (SELECT stock_code, count(*) AS baskets FROM items GROUP BY stock_code),
pairs AS (
    SELECT a.stock_code, b.stock_code AS other_code, a.baskets, b.baskets AS other_baskets,
           count(*) AS shared
    FROM (FROM items JOIN codes USING (stock_code)) a
    JOIN (FROM items JOIN codes USING (stock_code)) b USING (invoice_number)
    WHERE a.stock_code <> b.stock_code GROUP BY ALL)"""


def product_buyer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's buyer and reviewer counts and its buyers' positive review share."""
    inputs = Inputs(spark, data_dir)
    return products.buyer_sentiment(inputs.purchases, inputs.lexicon_reviews)


PRODUCT_BUYER_SENTIMENT_SQL = f"""
WITH {sql.LEXICON_SCORED_CTE}, {sql.REVIEWER_TOTALS_CTE}
SELECT stock_code, count(*) AS num_buyers, count(reviews) AS num_reviewers,
       coalesce(sum(reviews), 0)::BIGINT AS num_reviews,
       coalesce(sum(positives), 0)::BIGINT AS num_positive_reviews,
       sum(positives) / sum(reviews) AS positive_share
FROM (SELECT DISTINCT stock_code, customer_id FROM user_purchase WHERE quantity > 0)
LEFT JOIN authors USING (customer_id)
WHERE stock_code IS NOT NULL AND customer_id IS NOT NULL GROUP BY stock_code"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-purchased products by number of shared invoices."""
    return products.bought_together(Baskets.of(Inputs(spark, data_dir).purchases))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_BASKETS_CTE}
SELECT stock_code,
       row_number() OVER (PARTITION BY stock_code ORDER BY shared DESC, other_code)::INT AS pos,
       other_code, shared AS num_baskets, shared * all_baskets / (baskets * other_baskets) AS lift
FROM pairs, total QUALIFY pos <= 5"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of two or more products, treating each invoice as a basket."""
    return products.frequent_sets(Baskets.of(Inputs(spark, data_dir).purchases))


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE {_BASKETS_CTE},
held(invoice_number, members, n) AS (
    SELECT invoice_number, [stock_code], baskets FROM items JOIN codes USING (stock_code)
    UNION ALL
    SELECT invoice_number, members || [stock_code], count(*) OVER (PARTITION BY members, stock_code)
    FROM held JOIN items USING (invoice_number), total
    WHERE stock_code > members[-1] AND n >= 10 AND n * 500 >= all_baskets)
SELECT array_to_string(members, '|') AS stock_codes, len(members)::INT AS set_size,
       n AS num_baskets, n / all_baskets AS support
FROM (SELECT DISTINCT members, n FROM held), total
WHERE len(members) > 1 AND n >= 10 AND n * 500 >= all_baskets"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive product families as the connected components of the co-purchase graph."""
    return products.product_families(Baskets.of(Inputs(spark, data_dir).purchases))


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE {_BASKETS_CTE},
links AS MATERIALIZED (
    FROM pairs WHERE shared >= 3 AND shared * 20 >= greatest(baskets, other_baskets)),
reached(stock_code, origin) AS (
    SELECT stock_code, stock_code FROM codes
    UNION
    SELECT other_code, origin FROM reached JOIN links USING (stock_code) WHERE origin < other_code)
SELECT stock_code, min(origin) AS family_code,
       count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached GROUP BY stock_code"""
