"""Parquet folders bucketed by key, so that a join against a set of keys shuffles only the keys.

The bucket column, or *slot*, combines a salt with the key serialized as a null-safe string.
The salt is 0 except for hot keys, whose rows are spread across several buckets to reduce skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillvoice.functions.sql_text import quoted_name, quote_sql_string
from tillvoice.operators.joins import GROUPS_PER_PARTITION, compute_salt_counts
from tillvoice.scratch import materialize
from tillvoice.sizing import is_file_scan, get_shuffle_partitions
from tillvoice.sources.files import Location

SLOT = "_slot"


class BucketSpec(NamedTuple):
    """A folder's bucket layout. ``hot`` holds (hash group, salt count) pairs for skewed keys."""

    key: Sequence[str]
    buckets: int
    hot: Sequence[Sequence[int]]

    @classmethod
    def write(cls, df: DataFrame, key: Sequence[str], folder: Location) -> BucketSpec:
        """Write ``df`` to a new folder with one bucket per shuffle partition."""
        spark = df.sparkSession
        df = df if is_file_scan(df) else materialize(df, "snapshot")
        unsalted = cls(key, get_shuffle_partitions(spark), [])
        (salt_counts,) = compute_salt_counts(
            df, F.expr(unsalted._group_sql()), unsalted.buckets
        ).first()
        spec = unsalted._replace(
            hot=[[group, n] for group, n in enumerate(salt_counts) if n > 1]
        )

        salt_sql = f"pmod(monotonically_increasing_id(), {spec._salts_sql()})"
        salted_df = df.withColumn(SLOT, F.expr(spec._slot_sql(salt_sql)))
        writer = salted_df.repartition(unsalted.buckets, SLOT).write.bucketBy(
            unsalted.buckets, SLOT
        )
        writer.saveAsTable(table_name(folder), format="parquet", path=folder.absolute)
        return spec

    def registration(self, folder: Location, schema: StructType) -> str:
        """Return DDL to register the folder, since only catalog tables carry bucket metadata."""
        return (
            f"CREATE TABLE IF NOT EXISTS {table_name(folder)} ({schema.toDDL()}, {SLOT} STRING) "
            f"USING parquet CLUSTERED BY ({SLOT}) INTO {self.buckets} BUCKETS "
            f"LOCATION {quote_sql_string(folder.absolute)}"
        )

    def read(
        self, spark: SparkSession, folder: Location, schema: StructType
    ) -> DataFrame:
        spark.sql(self.registration(folder, schema))
        return spark.table(table_name(folder))

    def join(self, bucketed_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        """Semi- or anti-join ``bucketed_df`` with ``keys_df``, whose keys must be distinct."""
        salted_keys_df = keys_df.selectExpr(self.slots_sql())
        return bucketed_df.join(salted_keys_df.hint("shuffle_hash"), SLOT, how)

    def slots_sql(self) -> str:
        """Return a SQL expression that explodes a key into all of its salted values."""
        salts_sql = f"sequence(0, {self._salts_sql()} - 1)"
        return f"explode(transform({salts_sql}, salt -> {self._slot_sql('salt')})) AS {SLOT}"

    def _key_sql(self) -> str:
        return f"to_json(array({', '.join(f'string({quoted_name(name)})' for name in self.key)}))"

    def _slot_sql(self, salt_sql: str) -> str:
        return f"concat(string({salt_sql}), {self._key_sql()})"

    def _group_sql(self) -> str:
        return (
            f"pmod(xxhash64({self._key_sql()}), {self.buckets * GROUPS_PER_PARTITION})"
        )

    def _salts_sql(self) -> str:
        entries = ", ".join(f"{group}L, {salt_count}" for group, salt_count in self.hot)
        return f"coalesce(map({entries})[{self._group_sql()}], 1)" if entries else "1"


def table_name(folder: Location) -> str:
    digest = sha256(folder.absolute.encode()).hexdigest()[:24]
    return quoted_name("spark_catalog", "default", f"tillvoice_snapshot_{digest}")
