"""Tests for scalable alternatives to plain joins, global windows and graph traversal."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_INPUT_SETTINGS,
    collect_multiset,
    create_df,
    settings,
    collect_tuples,
)
from tillvoice.operators.asof import asof_join
from tillvoice.operators.components import connected_components
from tillvoice.operators.joins import lookup_join, materialized_lookup_join
from tillvoice.operators.ranking import with_offset, with_rank_counts
from tillvoice.scratch import materialize
from tillvoice.sizing import is_file_scan, is_deterministic_scan


class TestLookupJoin:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_matches_plain_join(self, spark, either_plan, how):
        keys = [1] * 300 + [None] * 200 + [999] * 200 + list(range(100))
        df = create_df(spark, "k int, n int", [(key, 0) for key in keys]).repartition(5)
        lookup = create_df(
            spark, "k long, v int", [(None, 0), (1, -1), *[(n, n) for n in range(60)]]
        )
        assert collect_multiset(
            lookup_join(df, lookup, ["k"], how)
        ) == collect_multiset(df.join(lookup, "k", how))

    @pytest.mark.parametrize("hot_key", [7, None])
    @pytest.mark.parametrize("from_one_file", [False, True])
    def test_distributes_duplicate_hot_key_rows_across_partitions(
        self, spark, hot_key, from_one_file
    ):
        key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id"))
        df = spark.range(64_000, numPartitions=32).select(key.alias("k"))
        if from_one_file:
            df = materialize(df.coalesce(1))
        lookup = spark.range(64_000).select(
            F.col("id").alias("k"), F.col("id").alias("v")
        )
        with settings(
            spark, {**LARGE_INPUT_SETTINGS, "spark.sql.shuffle.partitions": "32"}
        ):
            joined = lookup_join(df, lookup, ["k"], "left")
            partition_sizes = Counter(
                partition_id
                for partition_id, _ in collect_tuples(
                    joined.select(F.spark_partition_id(), "v")
                )
            )
        assert partition_sizes.total() == 64_000
        assert max(partition_sizes.values()) < 64_000 / 8

    def test_is_file_scan_excludes_shuffles_and_joins(self, spark):
        materialized = materialize(spark.range(10))
        assert is_file_scan(
            materialized.filter("id > 1").selectExpr("explode(array(id, 0))")
        )
        for shuffled in (
            materialized.distinct(),
            materialized.repartition(2),
            materialized.join(materialized, "id"),
        ):
            assert not is_file_scan(shuffled)

    def test_deterministic_scan_depends_only_on_input_files(self, spark):
        materialized = materialize(spark.range(10))
        assert is_deterministic_scan(materialized.filter("id > 1"))
        with_subquery = materialized.filter(
            materialized["id"] > spark.range(3).selectExpr("max(id)").scalar()
        )
        for df in (spark.range(10), materialized.filter("rand() < 0.5"), with_subquery):
            assert not is_deterministic_scan(df)

    def test_rejects_full_outer_join(self, spark):
        with pytest.raises(ValueError, match="full"):
            lookup_join(spark.range(1), spark.range(1), ["id"], "full")


class TestStoredJoin:
    @pytest.mark.parametrize("how", ["inner", "left"])
    def test_matches_plain_join(self, spark, either_plan, how):
        df = create_df(
            spark, "k int", [(key,) for key in [1] * 30 + [None] * 20 + list(range(10))]
        )
        lookup = df.groupBy("k").count().filter("count > 1")
        assert collect_multiset(
            materialized_lookup_join(df, lookup, ["k"], how)
        ) == collect_multiset(df.join(lookup, "k", how))

    @pytest.mark.parametrize("session_splits", ["true", "false"])
    def test_distributes_hot_key_across_partitions(self, spark, session_splits):
        key = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id"))
        df = spark.range(64_000, numPartitions=32).select(
            key.alias("k"), F.xxhash64("id")
        )
        conf_overrides = LARGE_INPUT_SETTINGS | {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.enabled": session_splits,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
        with settings(spark, conf_overrides):
            joined = materialized_lookup_join(df, df.groupBy("k").count(), ["k"])
            partition_sizes = Counter(
                row[0]
                for row in collect_tuples(joined.select(F.spark_partition_id(), "*"))
            )
        assert partition_sizes.total() == 64_000
        assert max(partition_sizes.values()) < 64_000 / 8


class TestRanking:
    def test_offsets_are_running_totals(self, spark, either_plan):
        df = spark.range(500).select((F.col("id") * 7 % 500).alias("n"))
        offsets, total = with_offset(df, [F.desc("n")], weight=F.col("n"))
        assert total == sum(range(500))
        assert dict(collect_tuples(offsets)) == {
            n: sum(range(n + 1, 500)) for n in range(500)
        }

    def test_counts_smaller_and_larger_values(self, spark, either_plan):
        rng = random.Random(5)
        rows = [
            (n, rng.choice([1, 1, 1, n]), rng.randrange(-50, 50)) for n in range(300)
        ]
        ranked, total = with_rank_counts(
            create_df(spark, "id int, a long, b int", rows), ["a", "b"]
        )
        assert total == ranked.count() == 300
        for row in ranked.collect():
            for name, values in (
                ("a", [r[1] for r in rows]),
                ("b", [r[2] for r in rows]),
            ):
                assert row[f"{name}_below"] == sum(
                    value < row[name] for value in values
                )
                assert row[f"{name}_above"] == sum(
                    value > row[name] for value in values
                )


def test_asof_join_matches_brute_force_search(spark, either_plan):
    rng = random.Random(6)
    times = [None, *(datetime(2022, 3, 1) + timedelta(hours=7 * n) for n in range(90))]
    probes = [
        (rng.choice([None, 1, 1, 2, 3, 4]), rng.choice(times)) for _ in range(300)
    ]
    events = [
        (
            rng.choice([None, *[1] * 20, 2, 3]),
            rng.choice(times),
            rng.choice([None, "a", "b"]),
        )
        for _ in range(150)
    ]

    def find_latest_event(key, time):
        candidates = [
            (t, v) for k, t, v in events if k and t and time and k == key and t <= time
        ]
        return max(
            candidates,
            key=lambda event: (event[0], event[1] or ""),
            default=(None, None),
        )

    joined = asof_join(
        create_df(spark, "k int, t timestamp_ntz", probes),
        create_df(spark, "k int, t timestamp_ntz, v string", events),
        keys=["k"],
        time="t",
        payload=["v"],
    )
    matches = joined.select("k", "t", F.col("match.t").alias("at"), "match.v")
    assert collect_multiset(matches) == Counter(
        (*probe, *find_latest_event(*probe)) for probe in probes
    )


@pytest.mark.parametrize("tail_edges", [0, 300])
def test_connected_components_on_chain_star_and_small_graphs(spark, tail_edges):
    edges = [(n, n + 1) for n in range(999)] + [(2000, n) for n in range(2001, 2500)]
    edges += [(3000, 3001), (3001, 3000), (4000, 4000), (None, 5)]
    labelled = connected_components(create_df(spark, "a int, b int", edges), tail_edges)
    component_stats = labelled.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert sorted(collect_tuples(component_stats.drop("component"))) == [
        (0, 999, 1000),
        (2000, 2499, 500),
        (3000, 3001, 2),
        (4000, 4000, 1),
    ]
