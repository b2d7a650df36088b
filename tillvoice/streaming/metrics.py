"""Behaviour metrics, updated incrementally from the purchase and review streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.functions.money import line_amount, money_sum
from tillvoice.operators.metrics import filter_known_customers, pair_metrics
from tillvoice.operators.sentiment import Scorer, score_by_presence
from tillvoice.schemas import BEHAVIOUR_METRICS
from tillvoice.sources.keyed_table import KeyedTable
from tillvoice.streaming.job import StreamJob


class StreamingMetrics(StreamJob):
    """Unions both streams into a single aggregation with four state values per customer.

    A stream-stream join would have to retain every row from both sides indefinitely.
    """

    def __init__(
        self, spark: SparkSession, folder: str, scorer: Scorer = score_by_presence
    ):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/metrics", BEHAVIOUR_METRICS, ["customer_id"]
        )
        self.scorer = scorer

    def transform(self, purchases_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
        amounts_df = purchases_df.select("customer_id", line_amount().alias("amount"))
        scored_df = self.scorer(reviews_df).select(
            F.col("cid").alias("customer_id"), "positive_review"
        )
        events_df = filter_known_customers(
            amounts_df.unionByName(scored_df, allowMissingColumns=True)
        )
        is_review = F.col("positive_review").isNotNull()
        totals_df = events_df.groupBy("customer_id").agg(
            F.count_if(~is_review).alias("lines"),
            money_sum("amount").alias("spend"),
            F.count_if(is_review).alias("reviews"),
            F.count_if("positive_review").alias("positives"),
        )
        return pair_metrics(totals_df).filter(F.col("num_reviews") > 0)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)
