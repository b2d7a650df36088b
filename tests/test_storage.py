"""Tests for keyed tables, date-partitioned datasets, the raw zone, namespaces and scratch space."""

import random
from collections import Counter
from datetime import date, datetime
from hashlib import sha256
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from tests.support import (
    LARGE_INPUT_SETTINGS,
    collect_multiset,
    create_df,
    settings,
    shuffled_scans,
    collect_tuples,
)
from tillvoice.schemas import REVIEW_UPLOAD, build_schema
from tillvoice.scratch import materialize, scratch_folder
from tillvoice.sources.keyed_table import KeyedTable
from tillvoice.sources.raw_zone import RawZone
from tillvoice.sources.snapshots import DatePartitionedDataset
from tillvoice.sources.warehouse import Namespace, create_scratch_namespace

KEY_VALUE_SCHEMA = build_schema(k=StringType(), v=IntegerType())


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], compact_after=3
        )

    def test_matches_reference_dict_across_upserts_and_compactions(
        self, spark, table, either_plan
    ):
        rng, expected = random.Random(0), {}
        assert not table.exists() and table.read().isEmpty()
        for _ in range(8):
            changes = {
                key: [rng.randrange(3) for _ in range(rng.randrange(3))]
                for key in rng.sample([None, "", *"abcd"], 3)
            }
            rows = [
                (key, value)
                for key, values in changes.items()
                for value in values or [None]
            ]
            table.upsert(
                create_df(spark, KEY_VALUE_SCHEMA, rows), remove_if=F.col("v").isNull()
            )
            expected |= changes
            expected_rows = Counter(
                (key, value) for key in expected for value in expected[key]
            )
            assert collect_multiset(table.read()) == expected_rows
            matches = table.find(
                create_df(
                    spark, KEY_VALUE_SCHEMA, [(None, 0), ("a", 0), ("a", 1), ("x", 0)]
                )
            )
            assert collect_multiset(matches) == {
                row: n for row, n in expected_rows.items() if row[0] in (None, "a")
            }
        assert table.superseded_folders()

    def test_merges_small_upserts_without_rewriting_snapshot(
        self, spark, table, tmp_path
    ):
        table.overwrite(
            spark.range(20_000).selectExpr("md5(string(id)) AS k", "id AS v")
        )
        deleted_key = table.read().first().k
        table.upsert(
            create_df(spark, KEY_VALUE_SCHEMA, [(deleted_key, 0)]),
            remove_if=F.lit(True),
        )
        for value in range(5):
            table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [("a", value)]))
        assert len(list(tmp_path.glob("*-snapshot"))) == 1 and list(
            tmp_path.glob("*-merged")
        )
        assert collect_tuples(
            table.read().filter(F.col("k").isin("a", deleted_key))
        ) == [("a", 4)]

    def test_large_snapshot_is_evenly_partitioned_and_read_without_shuffle(
        self, spark, table
    ):
        key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'hot' ELSE md5(string(id)) END AS k"
        namespace = create_scratch_namespace(spark)
        lookup_keys = create_df(spark, KEY_VALUE_SCHEMA, [(None, 0), ("hot", 0)])
        with settings(
            spark, LARGE_INPUT_SETTINGS | {"spark.sql.shuffle.partitions": "32"}
        ):
            table.overwrite(spark.range(30_000).selectExpr(key_expr, "id AS v"))
        rows_per_file = table.read().groupBy(F.input_file_name()).count()
        assert max(row_count for _, row_count in collect_tuples(rows_per_file)) < 3_500

        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [("hot", -1)]))
        with settings(spark, LARGE_INPUT_SETTINGS):
            table.publish(namespace, "t", KEY_VALUE_SCHEMA.names)
            reads = [table.read(), namespace.read("t"), table.find(lookup_keys)]
            assert [df.count() for df in reads] == [20_001, 20_001, 10_001]
            for scans in map(shuffled_scans, reads):
                assert scans and not [
                    scan for scan in scans if "tillvoice_snapshot" in scan
                ]

    def test_filtered_read_excludes_superseded_rows(self, spark, table):
        table.overwrite(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1)]))
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [("a", 2)]))
        assert collect_tuples(table.read(lambda df: df.filter("v = 1"))) == [("b", 1)]

    def test_failed_write_is_not_committed(self, spark, table):
        table.overwrite(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
        failing_df = spark.range(1).select(
            F.lit("a").alias("k"), F.raise_error("lost").alias("v")
        )
        with pytest.raises(Exception, match="lost"):
            table.overwrite(failing_df)
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
        assert sorted(collect_tuples(table.read())) == [("a", 1), ("b", 2)]

    def test_upsert_is_idempotent_per_batch_id(self, spark, table):
        for batch_id in range(5):
            table.upsert(
                create_df(spark, KEY_VALUE_SCHEMA, [("a", batch_id)]), batch_id=batch_id
            )
            table.upsert(
                create_df(spark, KEY_VALUE_SCHEMA, [("a", -1)]), batch_id=batch_id
            )
            assert collect_tuples(table.read()) == [("a", batch_id)]

    def test_read_is_isolated_from_later_writes(self, spark, table):
        table.overwrite(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
        before_upsert = table.read()
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [("a", 2)]))
        table.compact()
        assert (collect_tuples(before_upsert), collect_tuples(table.read())) == (
            [("a", 1)],
            [("a", 2)],
        )


class TestDatedDataset:
    DAYS = [date(2023, 1, day) for day in (1, 2, 3)]

    @pytest.fixture
    def dataset(self, spark, tmp_path):
        dataset = DatePartitionedDataset(
            spark, str(tmp_path / "set"), build_schema(v=IntegerType())
        )
        dataset.replace_dates(
            self.rows(spark, [(day, 1) for day in self.DAYS]), self.DAYS
        )
        return dataset

    @staticmethod
    def rows(spark, rows):
        return create_df(spark, "ds date, v int", rows)

    def test_rerun_overwrites_or_clears_only_target_partitions(self, spark, dataset):
        first, second, third = self.DAYS
        dataset.replace_dates(
            self.rows(spark, [(first, 9), (second, 2)]), [second, third]
        )
        assert sorted(collect_tuples(dataset.read())) == [(first, 1), (second, 2)]

    def test_rejects_overwriting_source_partition(self, dataset):
        with pytest.raises(ValueError, match="own source"):
            dataset.replace_date(dataset.read(), self.DAYS[0])
        assert dataset.read().count() == 3

    def test_empty_input_clears_partition(self, spark, dataset):
        dataset.replace_date(self.rows(spark, []), self.DAYS[0])
        assert sorted(collect_tuples(dataset.read())) == [
            (day, 1) for day in self.DAYS[1:]
        ]


class TestRawZone:
    EARLY, LATE = datetime(2023, 1, 1), datetime(2023, 1, 2)

    def test_maps_each_object_key_to_unique_file_inside_zone(self, spark, tmp_path):
        # Synthetic object keys covering unsafe paths and name collisions.
        keys = [
            "r/desk-1/a.csv",
            "r/desk-1/A.csv",
            "r/desk-1/a.csv/b",
            "r",
            "r/",
            "r//",
            "/r",
            "",
        ]
        keys += ["../out.csv", "..", ".", "_index/x", "%", "%2E", "a b", "a+b", "s3:x*"]
        keys += ["é", "x.gz", "n" * 300, "n" * 301, "two\nlines"]
        uploads = [(n, key, self.EARLY, f"é {key}\r\n") for n, key in enumerate(keys)]
        zone = RawZone(spark, str(tmp_path / "raw zone"))
        zone.land(create_df(spark, REVIEW_UPLOAD, uploads))
        checksums = dict(collect_tuples(zone.inventory()["object_key", "sha256"]))
        assert checksums == {
            key: sha256(text.encode()).hexdigest() for _, key, _, text in uploads
        }
        assert (tmp_path / "raw zone" / keys[0]).read_bytes() == uploads[0][3].encode()
        assert [path.name for path in tmp_path.iterdir()] == ["raw zone"]

    def test_files_with_encoded_names_are_read_as_csv(self, spark, tmp_path):
        keys = ["a b", "a+b", "%2E", "é/_x.csv", "", "n" * 300]
        zone = RawZone(spark, str(tmp_path / "raw zoné+1"))
        zone.land(
            create_df(
                spark, REVIEW_UPLOAD, [(0, key, self.EARLY, "name\n1") for key in keys]
            )
        )
        assert zone.open_csv().num_records == len(keys)

    @pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
    def test_keeps_latest_upload_regardless_of_arrival_order(
        self, spark, tmp_path, order
    ):
        uploads = [
            (9, "k.csv", self.EARLY, "old"),
            (2, "k.csv", self.LATE, ""),
            (1, "k.csv", self.LATE, "tie"),
        ]
        for index in order:
            RawZone(spark, str(tmp_path)).land(
                create_df(spark, REVIEW_UPLOAD, [uploads[index]])
            )
        inventory = RawZone(spark, str(tmp_path)).inventory()
        assert collect_tuples(inventory["upload_id", "size_bytes"]) == [(2, 0)]


def test_view_reflects_overwritten_orc_table(spark, tmp_path):
    namespace = Namespace(spark, "spark_catalog", "select", table_format="orc")
    namespace.create(str(tmp_path / "it's here"))
    namespace.overwrite("t", create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    namespace.replace_view("v", f"SELECT * FROM {namespace.qualified('t')}")
    assert collect_tuples(namespace.read("v")) == [("a", 1)]
    namespace.overwrite("t", create_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    assert collect_tuples(namespace.read("v")) == [("b", 2)]
    assert list(tmp_path.glob("it's here/t/*/*.orc"))


def test_recovers_and_overwrites_tables_from_previous_session(spark, tmp_path):
    old_namespace = Namespace(spark, "spark_catalog", "yesterday").create(str(tmp_path))
    old_namespace.overwrite("whole", create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    (tmp_path / "cut_short" / "_temporary").mkdir(parents=True)

    new_namespace = Namespace(spark, "spark_catalog", "today").create(str(tmp_path))
    assert collect_tuples(new_namespace.read("whole")) == [
        ("a", 1)
    ] and not new_namespace.exists("cut_short")
    for name in ("whole", "cut_short"):
        new_namespace.overwrite(name, create_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
        assert collect_tuples(new_namespace.read(name)) == [("b", 2)]


class TestScratch:
    def test_materialize_writes_to_checkpoint_dir(self, spark):
        checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
        files = materialize(spark.range(3)).inputFiles()
        assert files and all(name.startswith(checkpoint_uri) for name in files)

    def test_requires_checkpoint_dir_on_cluster(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "step")
