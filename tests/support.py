"""Shared test helpers for Spark sessions, test data and result assertions."""

import math
import os
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillvoice.schemas import INPUT_TABLES, MOVIE_REVIEW, USER_PURCHASE

# Disable automatic broadcast joins and partition coalescing to simulate a large input.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def get_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def start_session(scratch_dir: Path) -> SparkSession:
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # Plan construction and codegen dominate the runtime of thousands of small queries.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.checkpoint.dir", str(scratch_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        # Use a time zone with daylight saving to expose unintended timestamp conversions.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_arrow_table(schema: StructType, rows: list) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def line(
    customer=1,
    quantity=1,
    price="1",
    at="2022-06-01 12:00",
    invoice="1",
    code="A",
    **extra_fields,
):
    """Build a purchase line record, using defaults for unspecified fields."""
    return {
        "invoice_number": invoice,
        "stock_code": code,
        "quantity": quantity,
        "invoice_date": at and datetime.fromisoformat(at),
        "unit_price": price and Decimal(price),
        "customer_id": customer,
        **extra_fields,
    }


def create_purchases_df(spark: SparkSession, lines: list[dict]) -> DataFrame:
    return create_df(spark, USER_PURCHASE, lines)


def create_reviews_df(
    spark: SparkSession, texts: list, customer_ids: list | None = None
) -> DataFrame:
    """Create reviews with sequential IDs from 0. ``customer_ids`` defaults to 1 for every row."""
    customer_ids = customer_ids or [1] * len(texts)
    return create_df(
        spark, MOVIE_REVIEW, list(zip(range(len(texts)), customer_ids, texts))
    )


def collect_tuples(rows: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in rows.toArrow().columns)))


def collect_multiset(rows: DataFrame) -> Counter:
    return Counter(collect_tuples(rows))


def get_max_stage_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the maximum task count across its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


def shuffled_scans(rows: DataFrame) -> list[str]:
    """Return the FileScan nodes that have an Exchange ancestor in the physical plan."""
    scans, exchange_depths = [], []
    for plan_line in rows._jdf.queryExecution().executedPlan().toString().splitlines():
        node = plan_line.lstrip(" :+-")
        depth = len(plan_line) - len(node)
        exchange_depths = [
            exchange_depth
            for exchange_depth in exchange_depths
            if exchange_depth < depth
        ]
        if node.startswith("FileScan") and exchange_depths:
            scans.append(node)
        exchange_depths += [depth] * ("Exchange" in node.partition(" ")[0])
    return scans


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    conn = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return conn


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(query).fetchall()


def assert_equals_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match a DuckDB query, within float tolerance."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(query)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types)), (
            result_df.dtypes,
            expected_types,
        )
        assert_same_rows(collect_tuples(result_df), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    float_mask = [isinstance(value, float) for value in row]
    return (
        float_mask,
        non_float_keys,
        [value for value in row if isinstance(value, float)],
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


class Interrupted(Exception):
    """A simulated failure injected by a test."""


def fail_once(target: object, method_name: str, after_call: bool = False) -> None:
    """Patch a method to raise ``Interrupted`` once, running it first if ``after_call`` is set."""
    original = getattr(target, method_name)

    def inject_failure(*args, **kwargs):
        object.__delattr__(target, method_name)
        if after_call:
            original(*args, **kwargs)
        raise Interrupted

    object.__setattr__(target, method_name, inject_failure)
