"""Run the daily job from raw files and write a manifest of its inputs and outputs."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tillvoice.functions.money import line_amount, money_sum_or_zero
from tillvoice.functions.statistics import sum_or_zero
from tillvoice.plans import publish, purchase_load
from tillvoice.plans.daily_refresh import DailyRefresh
from tillvoice.plans.review_sources import ReviewFiles, ReviewUploads
from tillvoice.schemas import MONEY_TYPE, build_schema
from tillvoice.sources.raw_zone import RawZone
from tillvoice.sources.snapshots import DatePartitionedDataset
from tillvoice.sources.warehouse import Namespace

MANIFEST_SCHEMA = build_schema(
    zone=StringType(),
    name=StringType(),
    sha256=StringType(),
    num_rows=LongType(),
    amount=MONEY_TYPE,
    num_positive=LongType(),
)


def refresh_from_files(
    purchase_lines: DataFrame,
    reviews: ReviewFiles | ReviewUploads,
    root: str,
    namespace: Namespace,
    run_date: date,
) -> DataFrame:
    """Load the purchase files, run the daily job and return the manifest stored for ``run_date``.

    The manifest is built from the stored data: one row with a checksum for each raw review file,
    and one row with control totals for each published table.
    """
    spark = namespace.spark
    purchase_load.load_whole_files(purchase_lines, namespace)
    purchases = namespace.read(purchase_load.LOADED_TABLE)
    refresh = DailyRefresh(purchases, reviews, root, namespace, run_date)
    refresh.run()

    entries = [
        _raw_manifest_entries(RawZone(spark, refresh.raw_reviews)),
        *_table_manifest_entries(namespace),
    ]
    manifest = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), entries)
    manifests = DatePartitionedDataset(spark, f"{root}/manifest", MANIFEST_SCHEMA)
    manifests.replace_date(manifest, run_date)
    return manifests.read().filter(F.col("ds") == run_date).drop("ds")


def _raw_manifest_entries(zone: RawZone) -> DataFrame:
    counts = (
        zone.open_csv()
        .records.groupBy("file")
        .agg(F.count("record"))
        .toDF("path", "records")
    )
    files = zone.inventory().join(counts, "path", "left")
    return files.select(
        F.lit("raw").alias("zone"),
        F.col("object_key").alias("name"),
        "sha256",
        F.zeroifnull("records").alias("num_rows"),
    )


def _table_manifest_entries(namespace: Namespace) -> list[DataFrame]:
    control_totals = {
        publish.REVIEW_TABLE: [F.count_if("positive_review").alias("num_positive")],
        publish.PURCHASE_TABLE: [money_sum_or_zero(line_amount()).alias("amount")],
        publish.METRICS_TABLE: [
            money_sum_or_zero("amount_spent").alias("amount"),
            sum_or_zero("num_positive_reviews").alias("num_positive"),
        ],
    }
    zone = F.lit("table").alias("zone")
    num_rows = F.count("*").alias("num_rows")
    return [
        namespace.read(name).agg(zone, F.lit(name).alias("name"), num_rows, *agg_exprs)
        for name, agg_exprs in control_totals.items()
    ]
