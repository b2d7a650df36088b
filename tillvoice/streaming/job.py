"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillvoice.sources.append_table import AppendTable
from tillvoice.sources.keyed_table import KeyedTable

_STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Base class for streaming jobs that write micro-batches with ``foreachBatch``.

    The checkpoint and the tables share ``folder`` and must be kept together. On restart, Spark
    replays the uncommitted batch with the same batch ID, so :meth:`store` must be idempotent.
    """

    table: KeyedTable | AppendTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams. Aggregations emit only changed groups (update mode)."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of :meth:`transform`."""

    def read(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on an interval such as ``"5 minutes"``, or ``availableNow`` if unset."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.transform(*streams).writeStream.outputMode("update").trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with _default_to_rocksdb_state_store(self.spark):
            return writer.foreachBatch(self.store).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(*streams).awaitTermination()


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to the RocksDB state store, since unbounded state would outgrow the heap.

    A query copies the session config when it starts, so the original config is restored on exit.
    """
    if spark.conf.get(_STATE_STORE_CONFIG_KEY, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_CONFIG_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_CONFIG_KEY)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a micro-batch, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
