"""Source tables in a data directory and the derived DataFrames that queries use as inputs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillvoice.operators.review_files import latest_uploads, review_records
from tillvoice.operators.sentiment import score_by_lexicon, score_by_presence
from tillvoice.sizing import ensure_min_parallelism
from tillvoice.sources.tables import read_table

# The first run date after the year that the purchase table covers.
RUN_DATE = date(2023, 1, 1)


@dataclass(frozen=True)
class Inputs:
    """Accessors for the input tables. Nothing is cached, so each access creates a new scan."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def purchases(self) -> DataFrame:
        return self.table("user_purchase")

    @property
    def deliveries(self) -> DataFrame:
        return self.table("purchase_delivery")

    @property
    def votes(self) -> DataFrame:
        return self.table("review_label")

    @property
    def reviews(self) -> DataFrame:
        return self.table("movie_review")

    @property
    def texts(self) -> DataFrame:
        """The reviews, with enough partitions for parallel text processing."""
        return ensure_min_parallelism(self.reviews)

    @property
    def flagged_reviews(self) -> DataFrame:
        """The reviews scored with the placeholder rule: any non-empty text is positive."""
        return score_by_presence(self.reviews)

    @property
    def lexicon_reviews(self) -> DataFrame:
        """The reviews scored with the curated sentiment lexicon."""
        return score_by_lexicon(self.texts, self.table("sentiment_term"))

    @property
    def uploaded_reviews(self) -> DataFrame:
        """``upload_id``, ``cid`` and ``review_str`` from the latest upload per object key."""
        uploads = latest_uploads(self.table("review_upload"))
        return review_records(uploads.select("upload_id", "csv_text"))

    def delivery_dates(self) -> list[date]:
        """Return the distinct run dates that have a delivery, in ascending order."""
        return sorted(
            row.ds for row in self.deliveries.select("ds").distinct().collect()
        )
