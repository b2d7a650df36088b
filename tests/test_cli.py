"""Tests for the CLI commands, invoked as a scheduler would invoke them."""

import os
import shutil

import pytest

from tests.support import assert_equals_sql, collect_tuples
from tillvoice import cli
from tillvoice.plans import publish, purchase_load, star_schema
from tillvoice.queries import customers, deliveries
from tillvoice.sources.warehouse import create_scratch_namespace
from tillvoice.streaming.reviews import ModelScoring


@pytest.fixture
def namespace(spark):
    return create_scratch_namespace(spark)


@pytest.fixture
def target(namespace):
    return {"catalog": namespace.catalog, "database": namespace.database}


@pytest.fixture
def call(spark):
    def run_cli(*args: str, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return cli.run([*args, *flags], spark)

    return run_cli


@pytest.mark.parametrize(
    "name", ["review_input", "purchase_input", "catalog", "database", "run_id"]
)
def test_rejects_missing_or_empty_argument_before_writing(
    call, namespace, target, name
):
    options = {"review_input": "r", "purchase_input": "p", "run_id": "1", **target}
    del options[name]
    for invalid_options in (options, {**options, name: ""}):
        with pytest.raises(SystemExit):
            call("process-inputs", **invalid_options)
    assert not namespace.exists(publish.REVIEW_TABLE)


def test_load_purchases_rejects_invalid_files_or_quarantines_lines(
    call, namespace, target, tmp_path
):
    (tmp_path / "good.csv").write_text("header\n1,A,,2,,,,\n")
    # The second data line is intentionally malformed.
    (tmp_path / "bad.csv").write_text("header\n2,A,,3,,,,\n2,A,,three,,,,\n")

    call("load-purchases", input=tmp_path, **target)
    assert collect_tuples(
        namespace.read(purchase_load.LOADED_TABLE).select("quantity")
    ) == [(2,)]
    ((path, *failure),) = collect_tuples(
        namespace.read(purchase_load.FAILED_FILES_TABLE)
    )
    assert path.endswith("bad.csv") and failure == [1, 3, "quantity"]

    call("load-purchases", "--quarantine", input=tmp_path, **target)
    assert namespace.read(purchase_load.LOADED_TABLE).count() == 2
    assert namespace.read(purchase_load.QUARANTINE_TABLE).count() == 1


def test_publish_csv_infers_schema(call, namespace, target, tmp_path):
    (tmp_path / "stock.csv").write_text("code,count,price\n0702D,3,1.5\n7,,2\n")
    call("publish-csv", input=tmp_path, table="stock", **target)
    assert collect_tuples(namespace.read("stock")) == [
        ("0702D", 3, 1.5),
        ("7", None, 2.0),
    ]


def test_file_refresh_supports_customer_erasure_and_star_schema_build(
    spark, call, namespace, target, tmp_path
):
    (tmp_path / "p.csv").write_text("header\n1,A,,2,,3,7,\n2,A,,1,,1,8,\n")
    (tmp_path / "r.csv").write_text("cid,review_str\n7,fine\n")
    inputs = {"purchase_input": tmp_path / "p.csv", "review_input": tmp_path / "r.csv"}
    manifest_df = call(
        "file-refresh", root=tmp_path, run_date="2023-01-01", **inputs, **target
    )
    assert sorted(collect_tuples(manifest_df["name", "num_rows", "amount"])) == [
        ("movie_review", 1, None),
        ("r.csv", 1, None),
        ("user_behaviour_metrics", 1, 6),
        ("user_purchase", 2, 7),
    ]

    spark.sql("SELECT 7L AS customer_id").write.parquet(str(tmp_path / "ids"))
    erasure_paths = {
        "customers": tmp_path / "ids",
        "root": tmp_path,
        "output": tmp_path / "account",
    }
    call("erase-customers", **erasure_paths, **target)
    call("build-star-schema", **target)
    assert collect_tuples(star_schema.read_sales(namespace).select("customer_id")) == [
        (8,)
    ]


def test_trained_model_scores_streaming_reviews(spark, call, awkward_dir, tmp_path):
    reviews_path, votes_path = (
        f"{awkward_dir}/{name}.parquet" for name in ("movie_review", "review_label")
    )
    model_path = str(tmp_path / "model")
    output_dir = str(tmp_path / "job")
    (tmp_path / "movie_review").mkdir()
    shutil.copy(reviews_path, tmp_path / "movie_review")
    call("train-sentiment", reviews=reviews_path, votes=votes_path, output=model_path)
    call("stream", "model-scoring", inbox=tmp_path, output=output_dir, model=model_path)
    assert ModelScoring(spark, output_dir, model_path).read().count() == 100


def test_land_uploads_writes_files_by_object_key(call, awkward_dir, tmp_path):
    call("land-uploads", input=f"{awkward_dir}/review_upload.parquet", output=tmp_path)
    assert list(tmp_path.glob("desk/*.csv"))


def test_plain_files_are_copied_unchanged_and_overwritten_by_newer_versions(
    call, tmp_path
):
    source_path = tmp_path / "out box" / "desk" / "reviews.csv"
    source_path.parent.mkdir(parents=True)
    # The second version is intentionally invalid UTF-8.
    for version, content in enumerate([b"", b"1,\xff\xfe" * 999_999, b""]):
        source_path.write_bytes(content)
        os.utime(source_path, (0, 1_700_000_000 + version / 2))
        call(
            "land-uploads",
            "--plain-files",
            input=tmp_path / "out box",
            output=tmp_path / "raw",
        )
        assert (tmp_path / "raw" / "desk" / "reviews.csv").read_bytes() == content


def test_query_writes_result_to_parquet(spark, call, awkward_dir, tmp_path):
    call("query", "customer_spend", data_dir=awkward_dir, output=tmp_path / "spend")
    result_df = spark.read.parquet(str(tmp_path / "spend"))
    assert_equals_sql(result_df, awkward_dir, customers.CUSTOMER_SPEND_SQL)
