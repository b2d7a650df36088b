"""Global ranking and top-k selection without a single-partition sort of the whole table."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.operators.joins import lookup_join
from tillvoice.scratch import materialize


class Ranked(NamedTuple):
    """Ranked rows and their total weight (the row count if unweighted)."""

    rows: DataFrame
    total: int


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``pos``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("pos", position).filter(F.col("pos") <= k)


def top_overall(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows of the table, numbered from 1 in ``pos``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("pos", F.row_number().over(Window.orderBy(*order_by)))


def with_offset(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column | None = None
) -> Ranked:
    """Add ``offset``: the count, or total ``weight``, of the rows that sort before each row.

    ``order_by`` must not have ties. Rows are range-partitioned, then materialized to shared storage
    because the partition bounds are sampled. Only one total per partition is collected.
    """
    weight = F.lit(1) if weight is None else weight
    ranged_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    ranged_df = materialize(ranged_df, "ranges")
    totals = dict(ranged_df.groupBy("_range").agg(F.sum(weight)).collect())
    ordered_totals = (
        totals.get(index, 0) for index in range(max(totals, default=0) + 1)
    )
    start_offsets = list(accumulate(ordered_totals, initial=0))

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.lit(start_offsets)[F.col("_range")] + F.sum(weight).over(window) - weight
    return Ranked(
        ranged_df.withColumn("offset", offset).drop("_range"), start_offsets[-1]
    )


def with_rank_counts(df: DataFrame, measures: Sequence[str]) -> Ranked:
    """Add ``<measure>_below`` and ``<measure>_above``: counts of rows with lower and higher values.

    Ranks, average ranks and quantile scores can all be derived from these counts. Rows must be
    distinct and the measures numeric and non-null. Ties are aggregated before sorting, so a
    heavily skewed value costs no more than a rare one.
    """
    df = materialize(df, "measures")
    measure_cols = [
        F.col(name).alias(str(index)) for index, name in enumerate(measures)
    ]
    unpivoted_df = df.unpivot(df.columns, measure_cols, "_measure", "_value")
    unpivoted_df = unpivoted_df.withColumn("_measure", F.col("_measure").cast("int"))

    # All measures share one sort, in which each occupies num_rows consecutive offsets.
    keys = ["_measure", "_value"]
    tie_counts = unpivoted_df.groupBy(keys).agg(F.count("*").alias("_ties"))
    offsets_df, num_values = with_offset(tie_counts, keys, F.col("_ties"))
    num_rows = num_values // len(measures)
    num_below = F.col("offset") - F.col("_measure").cast("long") * num_rows
    rank_counts = {"below": num_below, "above": num_rows - num_below - F.col("_ties")}

    agg_exprs = [
        F.max(F.when(F.col("_measure") == index, count)).alias(f"{name}_{suffix}")
        for index, name in enumerate(measures)
        for suffix, count in rank_counts.items()
    ]
    joined_df = lookup_join(unpivoted_df, offsets_df, keys)
    return Ranked(joined_df.groupBy(df.columns).agg(*agg_exprs), num_rows)
