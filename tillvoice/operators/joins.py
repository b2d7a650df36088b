"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.scratch import materialize
from tillvoice.sizing import fits_broadcast, is_file_scan, get_shuffle_partitions

# Number of hash buckets per shuffle partition used to detect skew. With more buckets, fewer cold
# keys share a bucket with a hot key and get replicated along with it.
GROUPS_PER_PARTITION = 16

_SKEW_JOIN_CONFIGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Join ``df`` on ``keys`` to a ``lookup`` table with few rows per key, usually one.

    A lookup within the session's broadcast threshold is broadcast. Otherwise, hot keys are salted
    across several tasks and their lookup rows are replicated to each. Adaptive query execution
    (AQE) is not enough: it does not split a skewed join whose other side comes directly from an
    aggregation. Detecting hot keys takes an extra pass over the key columns of ``df``, which should
    therefore be cheap to rescan. ``partitions`` sets the partition count for the salted join and
    defaults to the session's setting.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be {how!r}")
    keys = list(keys)
    if fits_broadcast(lookup):
        return _join(df, F.broadcast(lookup), keys, how, nulls_match)
    salted_sides = _with_salt(df, lookup, keys, partitions)
    if partitions:
        salted_sides = [
            side.repartition(partitions, *keys, "_salt") for side in salted_sides
        ]
    return _join(*salted_sides, [*keys, "_salt"], how, nulls_match).drop("_salt")


def materialized_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Eagerly materialize ``lookup`` to shared storage before joining, to keep the plan small.

    Salting in ``lookup_join`` duplicates the plan of ``df`` on both sides, so a job with many such
    joins fills driver memory with plans and their metrics. A materialized lookup needs no salting
    because AQE can split the skewed partitions. Salting is used only if AQE skew handling is off.
    """
    materialized_lookup = materialize(lookup, "lookup")
    if all(
        df.sparkSession.conf.get(name).lower() == "true" for name in _SKEW_JOIN_CONFIGS
    ):
        return df.join(materialized_lookup, list(keys), how)
    return lookup_join(df, materialized_lookup, keys, how)


def _join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, nulls_match: bool
) -> DataFrame:
    if not nulls_match:
        return df.join(lookup, keys, how)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _with_salt(
    df: DataFrame, lookup: DataFrame, keys: list[str], partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each ``df`` row and replicate each lookup row for every salt of its key."""
    partitions = partitions or get_shuffle_partitions(df.sparkSession)
    # Equal numbers of different types hash differently, so cast both sides to their common type.
    key_schema = df.select(keys).union(lookup.select(keys)).schema
    key_hash = F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in key_schema]
    )
    bucket = F.pmod(key_hash, F.lit(partitions * GROUPS_PER_PARTITION))
    salt_counts = compute_salt_counts(df, bucket, partitions).scalar()
    num_salts = F.col("_ways")

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = side.withColumn("_ways", salt_counts[bucket.cast("int")])
        return with_salt_count.select("*", salt.alias("_salt")).drop("_ways")

    # The salt must spread even identical rows and be deterministic across task retries. Row
    # position is deterministic in a file scan; after a shuffle, only the partition ID is.
    salt_source = (
        F.monotonically_increasing_id() if is_file_scan(df) else F.spark_partition_id()
    )
    salted = add_salt(
        df.withColumn("_origin", salt_source), F.col("_origin") % num_salts
    ).drop("_origin")
    return salted, add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))


def compute_salt_counts(df: DataFrame, bucket: Column, partitions: int) -> DataFrame:
    """Compute how many salts each hash bucket needs to hold at most half a partition per salt.

    The result is a single array with one entry per bucket, regardless of key cardinality. Fewer
    than ``2 * partitions`` entries exceed 1.
    """
    all_buckets = df.sparkSession.range(
        partitions * GROUPS_PER_PARTITION, numPartitions=1
    )
    bucket_rows = all_buckets.withColumn("n", F.lit(0)).union(
        df.select(bucket, F.lit(1))
    )
    bucket_sizes = bucket_rows.groupBy("id").agg(F.sum("n").alias("n"))
    histogram = bucket_sizes.agg(
        F.sort_array(F.collect_list(F.struct("id", "n")))["n"].alias("sizes"),
        F.sum("n").alias("total"),
    )

    def get_salt_count(bucket_size: Column) -> Column:
        num_salts = F.ceil(F.try_divide(bucket_size * (2 * partitions), "total"))
        return F.greatest(num_salts, F.lit(1)).cast("int")

    return histogram.select(F.transform("sizes", get_salt_count))
