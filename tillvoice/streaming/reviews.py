"""Streaming jobs that score reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tillvoice.models.sentiment import SentimentModel
from tillvoice.operators.review_files import UPLOAD_ORDER, review_records
from tillvoice.operators.sentiment import Scorer, score_by_presence
from tillvoice.operators.versions import latest_versions
from tillvoice.schemas import build_schema
from tillvoice.sources.append_table import AppendTable
from tillvoice.sources.keyed_table import KeyedTable
from tillvoice.streaming.job import StreamJob, cached

_UPLOADS_SCHEMA = build_schema(
    object_key=StringType(), uploaded_at=TimestampNTZType(), upload_id=LongType()
)
_SCORED_RECORDS_SCHEMA = build_schema(
    object_key=StringType(),
    cid=LongType(),
    sentiment=StringType(),
    positive_review=BooleanType(),
)
_PREDICTIONS_SCHEMA = build_schema(
    review_id=LongType(),
    cid=LongType(),
    probability=DoubleType(),
    positive_review=BooleanType(),
)


class UploadScoring(StreamJob):
    """Upserts scored records from the latest upload per object key, ignoring stale uploads.

    A small metadata table tracks the current upload for each key. It is written last, so a
    partially written batch is still treated as new when it is replayed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, scorer: Scorer = score_by_presence
    ):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/scored", _SCORED_RECORDS_SCHEMA, ["object_key"]
        )
        self.uploads = KeyedTable(
            spark, f"{folder}/uploads", _UPLOADS_SCHEMA, ["object_key"]
        )
        self.scorer = scorer

    def transform(self, uploads_df: DataFrame) -> DataFrame:
        return uploads_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as incoming_df, cached(
            self._newer_than_held(incoming_df)
        ) as latest_df:
            scored_df = self.scorer(
                review_records(latest_df.select("object_key", "csv_text"))
            )
            # Add a tombstone per key so old records are deleted even if the new file is empty.
            tombstones_df = latest_df.select(
                "object_key", F.lit(True).alias("clears_key")
            )
            changes_df = scored_df.unionByName(tombstones_df, allowMissingColumns=True)
            self.table.upsert(changes_df, remove_if=F.col("clears_key"))
            self.uploads.upsert(latest_df)

    def _newer_than_held(self, incoming_df: DataFrame) -> DataFrame:
        return latest_versions(
            incoming_df, ["object_key"], UPLOAD_ORDER, self.uploads.find(incoming_df)
        )


class ModelScoring(StreamJob):
    """Scores incoming reviews with a saved sentiment model and appends the predictions."""

    def __init__(self, spark: SparkSession, folder: str, model_folder: str):
        super().__init__(spark, folder)
        self.table = AppendTable(spark, f"{folder}/scored", _PREDICTIONS_SCHEMA)
        self.model_folder = model_folder

    def transform(self, reviews_df: DataFrame) -> DataFrame:
        model = SentimentModel.load(self.spark, self.model_folder)
        return model.score(reviews_df).select(_PREDICTIONS_SCHEMA.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, batch_id)
