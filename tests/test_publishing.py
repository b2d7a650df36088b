"""Tests for publishing: header mapping, connectors and failures. Invalid input is synthetic."""

import logging
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    collect_multiset,
    create_df,
    line,
    create_purchases_df,
    create_reviews_df,
    collect_tuples,
)
from tillvoice import cli
from tillvoice.plans import publish, star_schema
from tillvoice.plans.buyer_sketches import BuyerSketchStore
from tillvoice.plans.erasure import erase_customers
from tillvoice.schemas import USER_PURCHASE
from tillvoice.sources.snapshots import DatePartitionedDataset
from tillvoice.sources.warehouse import Namespace

HEADER = ",".join(USER_PURCHASE.names)
PURCHASES_CSV = f"{HEADER}\n" + "1,A,,2,2022-03-13 02:30:00,1.5,500,X\n" * 10
REVIEWS_CSV = "cid,review_str\n500,fine\n500,\n"
TABLE_NAMES = [publish.REVIEW_TABLE, publish.PURCHASE_TABLE, publish.METRICS_TABLE]


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace(spark, "spark_catalog", tmp_path.name).create(str(tmp_path / "db"))


@pytest.fixture
def raw(tmp_path):
    def write_csv_files(
        reviews_csv: str = REVIEWS_CSV, purchases_csv: str = PURCHASES_CSV
    ) -> tuple[str, str]:
        (tmp_path / "r.csv").write_text(reviews_csv)
        (tmp_path / "p.csv").write_text(purchases_csv)
        return str(tmp_path / "r.csv"), str(tmp_path / "p.csv")

    return write_csv_files


def collect_tables(namespace: Namespace, names: list[str]) -> list:
    return [collect_multiset(namespace.read(name)) for name in names]


def test_columns_are_resolved_by_name(namespace, raw, caplog):
    publish.process_inputs(*raw(), namespace, "1")
    reviews, purchases = collect_tables(namespace, TABLE_NAMES[:2])

    reordered_csv = "Code," + ",".join(USER_PURCHASE.names[::-1]).upper() + "\r\n"
    reordered_csv += f"{'9' * 20},X,500.0,1.5,2022-03-13 02:30:00,2,,A,1\n" * 10
    with caplog.at_level(logging.INFO, "tillvoice"):
        paths = raw("review_id,review_str,cid\n1,fine,500\n2,,500", reordered_csv)
        publish.process_inputs(*paths, namespace, "2")
    table = namespace.read(publish.PURCHASE_TABLE)
    assert (
        collect_multiset(namespace.read(publish.REVIEW_TABLE))
        == reviews
        == {(500, True): 1, (500, False): 1}
    )
    assert collect_multiset(table.drop("code")) == purchases and collect_multiset(
        table.select("code")
    ) == {(10**20 - 1,): 10}
    assert "read 2 records for movie_review" in caplog.text
    assert "read 10 records for user_purchase" in caplog.text


def test_build_reports_requires_source_tables_and_does_not_rewrite_them(
    spark, namespace, raw
):
    command = [
        "build-reports",
        "--catalog=spark_catalog",
        f"--database={namespace.database}",
    ]
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        cli.run(command, spark)
    assert not namespace.exists(publish.METRICS_TABLE)

    publish.process_inputs(*raw(), namespace, "1")
    files = [namespace.read(name).inputFiles() for name in TABLE_NAMES[:2]]
    cli.run([*command, "--option=compression=gzip"], spark)
    assert [namespace.read(name).inputFiles() for name in TABLE_NAMES[:2]] == files
    assert collect_tuples(namespace.read(publish.TOP_SPEND_VIEW)) == [(500, 60)]
    assert ".gz." in namespace.read(publish.METRICS_TABLE).inputFiles()[0]


def test_connector_receives_options_and_propagates_errors(spark, raw, tmp_path):
    reviews_path, purchases_path = raw()
    command = [
        "publish-outside",
        f"--review-input={reviews_path}",
        f"--purchase-input={purchases_path}",
    ]
    command += ["--run-id=1", "--option=sep=;", f"--purchase-option=path={tmp_path}/p"]
    command += [f"--review-option=path={tmp_path}/r", "--review-option=sep=|"]
    for _ in range(2):
        cli.run([*command, "--connector=csv"], spark)
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        cli.run([*command, "--connector=missing"], spark)
    assert collect_multiset(spark.read.text(f"{tmp_path}/r")) == {
        ("500|true",): 1,
        ("500|false",): 1,
    }
    assert spark.read.text(f"{tmp_path}/p").filter("value LIKE '1;A;%'").count() == 10


def test_star_schema_surrogate_keys_are_stable_when_dimension_members_change(
    spark, namespace
):
    lines = [line(7, code="M", detail=text) for text in ("", "", "b", "a")] + [
        line(None, code="Z")
    ]
    star_schema.build_star_schema(
        create_purchases_df(spark, lines), create_reviews_df(spark, []), namespace
    )
    updated_purchases = create_purchases_df(
        spark, [*lines[:4], line(2, code="A"), line(None, code=None)]
    )
    star_schema.build_star_schema(
        updated_purchases, create_reviews_df(spark, ["x"], [7]), namespace
    )

    products = sorted(collect_tuples(namespace.read(star_schema.PRODUCT_TABLE)))
    assert products == [(0, None, None), (1, "M", "a"), (3, "A", None)]
    sales = star_schema.read_sales(namespace)[
        "product_key", "customer_key", "num_reviews"
    ]
    assert collect_multiset(sales) == {(1, 1, 1): 4, (3, 2, 0): 1, (0, 0, None): 1}


def test_erasure_purges_rows_from_all_files_and_is_idempotent(
    spark, namespace, tmp_path
):
    purchases = create_purchases_df(spark, [line(1), line(1), line(2), line(None)])
    for _ in range(2):
        publish.publish_reviews_and_purchases(
            create_reviews_df(spark, ["a", "b"], [1, 2]), purchases, namespace
        )
        publish.build_metrics(namespace)
    snapshots = {
        "copy": DatePartitionedDataset(spark, str(tmp_path / "copy"), USER_PURCHASE)
    }
    snapshots["copy"].replace_date(purchases, date(2023, 1, 1))

    customer_ids = create_df(spark, "customer_id long", [(1,), (1,), (99,), (None,)])
    first_report, second_report = (
        erase_customers(customer_ids, namespace, snapshots).orderBy("dataset")
        for _ in range(2)
    )
    assert collect_tuples(first_report["rows_erased", "rows_left"]) == [
        (2, 2),
        (1, 1),
        (1, 1),
        (2, 2),
    ]
    assert collect_tuples(second_report["rows_erased", "rows_left"]) == [
        (0, 2),
        (0, 1),
        (0, 1),
        (0, 2),
    ]
    files = [str(path) for path in tmp_path.rglob("part-*.parquet")]
    stored_df = spark.read.schema("customer_id long, cid long").parquet(*files)
    assert stored_df.filter(F.coalesce("customer_id", "cid") == 1).isEmpty()


def test_incremental_sketch_update_does_not_require_or_rewrite_other_partitions(
    spark, tmp_path
):
    first_batch = [line(1, at="2022-06-01 23:59"), line(2, at="2022-06-01 10:00")]
    BuyerSketchStore(spark, str(tmp_path)).update(
        create_purchases_df(spark, first_batch)
    )
    file_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("ds=2022-06-01/*")
    }

    second_batch = [
        line(9, at="2022-06-01 12:00"),
        line(2, at="2022-06-02"),
        line(3, at="2022-06-02"),
    ]
    sketches = BuyerSketchStore(spark, str(tmp_path))
    sketches.update(create_purchases_df(spark, second_batch), [date(2022, 6, 2)])
    assert file_mtimes == {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("ds=2022-06-01/*")
    }
    assert collect_tuples(sketches.active_customers().filter("grain = 'all'")) == [
        ("all", None, 4, 3)
    ]
