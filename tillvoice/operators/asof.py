"""As-of join, which Spark's DataFrame API does not provide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.operators.joins import lookup_join
from tillvoice.scratch import materialize


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    payload: Sequence[str],
) -> DataFrame:
    """Join each probe row to the latest event with the same keys at or before its timestamp.

    Returns all rows of ``probes`` plus a ``match`` struct with the event's time and payload, or
    null if there is no match. Ties on time resolve to the greatest payload, nulls last. Null keys
    and timestamps never match.

    To avoid a range join, both sides are merged into one timeline, deduplicated by key and time,
    and forward-filled. The window is partitioned by key and day to spread hot keys across tasks.
    """
    join_cols = [*keys, time]
    probe_times = probes.select(join_cols).dropna()
    valid_events = events.dropna(subset=join_cols).select(
        *join_cols, F.struct(time, *payload).alias("match")
    )
    candidates = lookup_join(
        valid_events, probe_times.select(*keys).distinct(), keys, "left_semi"
    )
    timeline = (
        candidates.unionByName(
            probe_times.withColumn("_asked", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(join_cols)
        .agg(F.max("match").alias("match"), F.max("_asked").alias("_asked"))
    )
    timeline = materialize(timeline, "timeline").withColumn("_day", F.to_date(time))

    partition_cols = [*keys, "_day"]
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_latest = timeline.groupBy(partition_cols).agg(F.max("match").alias("match"))
    carryover = daily_latest.select(
        *partition_cols, F.max("match").over(prior_days_window).alias("match")
    )

    # Seed each day with the latest match from earlier days. That row's null time sorts first.
    intraday_window = Window.partitionBy(partition_cols).orderBy(
        F.asc_nulls_first(time)
    )
    seeded = timeline.unionByName(carryover, allowMissingColumns=True)
    matches = seeded.withColumn("match", F.max("match").over(intraday_window)).filter(
        "_asked"
    )
    return lookup_join(probes, matches.select(*join_cols, "match"), join_cols, "left")
