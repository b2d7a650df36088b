"""Ingestion queries: typed CSV loads, exports, raw zone landing and data profiling."""

from pyspark.sql import DataFrame, SparkSession

from tillvoice.operators.profiling import (
    profile_columns,
    control_totals,
    infer_column_types,
)
from tillvoice.plans import purchase_load
from tillvoice.queries import shared_sql as sql
from tillvoice.queries.inputs import Inputs
from tillvoice.schemas import PURCHASE_TEXT_WIDTHS, USER_PURCHASE
from tillvoice.scratch import scratch_folder
from tillvoice.sizing import ensure_min_parallelism
from tillvoice.sources.raw_csv import CsvFiles, write_csv
from tillvoice.sources.raw_zone import RawZone
from tillvoice.sources.warehouse import create_scratch_namespace


def purchase_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchase files into the typed table, rejecting any file with an invalid line."""
    namespace = create_scratch_namespace(spark)
    purchase_load.load_whole_files(
        Inputs(spark, data_dir).table("retail_csv"), namespace
    )
    return namespace.read(purchase_load.LOADED_TABLE).drop("line_no")


PURCHASE_CSV_LOAD_SQL = f"""
WITH {sql.VALIDATED_LINES_CTE}
SELECT * EXCLUDE (line_no, line_text, reason) FROM checked
QUALIFY count(reason) OVER (PARTITION BY file_id) = 0"""


def purchase_csv_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that fail validation, with the first invalid line and its failure reason."""
    namespace = create_scratch_namespace(spark)
    purchase_load.load_whole_files(
        Inputs(spark, data_dir).table("retail_csv"), namespace
    )
    return namespace.read(purchase_load.FAILED_FILES_TABLE)


PURCHASE_CSV_FAILED_FILES_SQL = f"""
WITH {sql.VALIDATED_LINES_CTE}
SELECT file_id, count(*) AS bad_lines, min(line_no) AS first_bad_line,
       arg_min(reason, line_no) AS first_reason
FROM checked WHERE reason IS NOT NULL GROUP BY file_id"""


def purchase_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of every purchase file and return the quarantined lines."""
    namespace = create_scratch_namespace(spark)
    purchase_load.load_valid_lines(
        Inputs(spark, data_dir).table("retail_csv"), namespace
    )
    return namespace.read(purchase_load.QUARANTINE_TABLE)


PURCHASE_CSV_REJECTS_SQL = f"""
WITH {sql.VALIDATED_LINES_CTE}
SELECT file_id, line_no, line_text, reason FROM checked WHERE reason IS NOT NULL"""


def purchase_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the purchases twice to one directory and compute control totals from the files."""
    export_dir = scratch_folder(spark, "export")
    for _ in range(2):
        write_csv(ensure_min_parallelism(Inputs(spark, data_dir).purchases), export_dir)
    return control_totals(CsvFiles.open(spark, export_dir).purchases())


PURCHASE_CSV_EXPORT_SQL = f"""
WITH {sql.PURCHASE_LINES_CTE}
SELECT nullif(country, '') AS country, count(*) AS num_rows,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(amount), 0) AS total_amount,
       coalesce(sum(length(detail)), 0)::BIGINT AS detail_chars,
       min(invoice_date) AS first_date, max(invoice_date) AS last_date
FROM lines GROUP BY 1"""


def purchase_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw purchase export without a schema and infer the type of each column."""
    export_dir = scratch_folder(spark, "export")
    write_csv(ensure_min_parallelism(Inputs(spark, data_dir).purchases), export_dir)
    return infer_column_types(CsvFiles.open(spark, export_dir).untyped())


PURCHASE_SCHEMA_INFERENCE_SQL = "UNION ALL".join(rf"""
SELECT '{name}' AS column_name, {position} AS pos,
       CASE WHEN bool_and(regexp_full_match(v, '[+-]?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN 'number'
            WHEN bool_and(regexp_full_match(v, '\d+-\d+-\d+ \d+:\d+:[\d.]+')) THEN 'timestamp'
            ELSE 'string' END AS kind,
       count(v) AS num_values
FROM (SELECT nullif({name}::VARCHAR, '') AS v FROM user_purchase)
""" for position, name in enumerate(USER_PURCHASE.names, start=1))


def purchase_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the purchase table, which enforces no constraints."""
    return profile_columns(ensure_min_parallelism(Inputs(spark, data_dir).purchases))


PURCHASE_COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
SELECT '{name}' AS column_name, count(*) AS num_rows, count(*) - count({name}) AS num_nulls,
       count(DISTINCT {name}) AS num_distinct,
       (SELECT coalesce(max(n), 0)
        FROM (SELECT count({name}) AS n FROM user_purchase GROUP BY {name})) AS top_count,
       CASE WHEN {name in PURCHASE_TEXT_WIDTHS}
            THEN count(*) FILTER (trim({name}::VARCHAR, ' ') = '') END AS num_blank,
       CASE WHEN {name in PURCHASE_TEXT_WIDTHS}
            THEN coalesce(max(length({name}::VARCHAR)), 0)::INT END AS max_length
FROM user_purchase
""" for name in USER_PURCHASE.names)


def review_file_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the uploads in a raw zone and return the size and checksum of each stored object."""
    raw_zone = RawZone(spark, scratch_folder(spark, "raw"))
    raw_zone.land(Inputs(spark, data_dir).table("review_upload"))
    return raw_zone.inventory().select(
        "object_key", "upload_id", "size_bytes", "sha256"
    )


REVIEW_FILE_LANDING_SQL = f"""
WITH {sql.LATEST_UPLOADS_CTE}
SELECT object_key, upload_id, strlen(csv_text) AS size_bytes, sha256(csv_text) AS sha256
FROM current_files"""


def review_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest review files into typed records, preserving quoted multi-line fields."""
    return Inputs(spark, data_dir).uploaded_reviews


REVIEW_CSV_SCAN_SQL = (
    f"WITH {sql.UPLOADED_REVIEWS_CTE} SELECT upload_id, cid, review_str FROM uploaded"
)
