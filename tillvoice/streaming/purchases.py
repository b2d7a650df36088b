"""Streaming jobs for purchases. None uses a watermark, so late invoices are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from tillvoice.operators.joins import lookup_join
from tillvoice.operators.purchase_lines import (
    LINE_ID,
    validate_lines,
    rejected_lines,
    valid_lines,
)
from tillvoice.operators.revenue import hourly_revenue
from tillvoice.operators.sessions import (
    SESSION_GAP_MINUTES,
    gap_interval,
    merge_sessions,
    build_partial_sessions,
)
from tillvoice.schemas import MONEY_TYPE, RETAIL_CSV, USER_PURCHASE, build_schema
from tillvoice.sources.append_table import AppendTable
from tillvoice.sources.keyed_table import KeyedTable
from tillvoice.streaming.job import StreamJob, cached

_LOADED_LINES_SCHEMA = StructType(
    [*(RETAIL_CSV[name] for name in LINE_ID), *USER_PURCHASE]
)
_REJECTED_LINES_SCHEMA = build_schema(RETAIL_CSV, reason=StringType())
_HOURLY_REVENUE_SCHEMA = build_schema(
    hour_start=TimestampNTZType(),
    country=StringType(),
    num_lines=LongType(),
    num_returns=LongType(),
    amount=MONEY_TYPE,
)
_SESSIONS_SCHEMA = build_schema(
    customer_id=LongType(),
    session_start=TimestampNTZType(),
    session_end=TimestampNTZType(),
    num_lines=LongType(),
    amount=MONEY_TYPE,
)


class PurchaseIngest(StreamJob):
    """Casts and validates incoming CSV lines, loading the valid ones and quarantining the rest."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = AppendTable(spark, f"{folder}/loaded", _LOADED_LINES_SCHEMA)
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", _REJECTED_LINES_SCHEMA
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return validate_lines(lines_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as validated_df:
            self.table.append(valid_lines(validated_df), batch_id)
            self.quarantine.append(rejected_lines(validated_df), batch_id)


class HourlyRevenue(StreamJob):
    """Aggregates revenue by hour and country, updating past hours when late invoices arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/hours", _HOURLY_REVENUE_SCHEMA, ["hour_start", "country"]
        )

    def transform(self, purchases_df: DataFrame) -> DataFrame:
        return hourly_revenue(purchases_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)


class CustomerSessions(StreamJob):
    """Sessionizes purchases by customer; a late purchase may extend a session or merge two.

    Spark's session windows need a watermark, which would drop late rows. The output table serves
    as the state instead, and each batch is merged with the stored sessions it could affect.
    """

    _KEY = ("customer_id", "session_start")

    def __init__(
        self, spark: SparkSession, folder: str, gap_minutes: int = SESSION_GAP_MINUTES
    ):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/visits", _SESSIONS_SCHEMA, self._KEY)
        self.gap_minutes = gap_minutes

    def transform(self, purchases_df: DataFrame) -> DataFrame:
        return purchases_df.select(
            "customer_id", "invoice_date", "quantity", "unit_price"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(
                build_partial_sessions(batch_df, self.gap_minutes)
            ) as partial_sessions_df,
            cached(self._visits_in_reach(partial_sessions_df)) as existing_df,
        ):
            merged_df = merge_sessions(
                existing_df.unionByName(partial_sessions_df), self.gap_minutes
            )
            # A session changes only by gaining lines or by merging into one that starts earlier.
            previous_counts_df = existing_df.select(
                *self._KEY, F.col("num_lines").alias("lines_before")
            )
            joined_df = merged_df.join(previous_counts_df, list(self._KEY), "full")
            changes_df = joined_df.filter(
                ~F.col("num_lines").eqNullSafe(F.col("lines_before"))
            )
            self.table.upsert(
                changes_df, remove_if=F.col("num_lines").isNull(), batch_id=batch_id
            )

    def _visits_in_reach(self, partial_sessions_df: DataFrame) -> DataFrame:
        """Return stored sessions ending at or after the customer's first new line minus the gap."""
        cutoff = (F.min("session_start") - gap_interval(self.gap_minutes)).alias(
            "reach"
        )
        earliest_cutoff = partial_sessions_df.agg(cutoff.cast("string")).first()[0]
        is_recent = F.col("session_end") >= F.lit(earliest_cutoff).cast("timestamp_ntz")
        customer_cutoffs_df = partial_sessions_df.groupBy("customer_id").agg(cutoff)

        def filter_merge_candidates(sessions_df: DataFrame) -> DataFrame:
            joined_df = lookup_join(
                sessions_df.filter(is_recent), customer_cutoffs_df, ["customer_id"]
            )
            return joined_df.filter(F.col("session_end") >= F.col("reach"))

        return self.table.read(filter_merge_candidates)
