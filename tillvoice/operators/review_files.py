"""Parse uploaded review files into typed review records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillvoice.functions.csv_text import strict_cast
from tillvoice.operators.csv_records import bind_fields, parse_csv_documents
from tillvoice.operators.ranking import top_per_group
from tillvoice.schemas import REVIEW_FILE

# Version columns for deduplication: the upload with the greatest values is kept for each key.
UPLOAD_ORDER = ("uploaded_at", "upload_id")


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each ``object_key``."""
    latest_first = [F.desc(name) for name in UPLOAD_ORDER]
    return top_per_group(uploads, ["object_key"], latest_first, 1).drop("pos")


def review_records(files: DataFrame) -> DataFrame:
    """Parse each file's ``csv_text`` into one row per record, keeping the file's other columns.

    Fields are mapped by header name. Missing and empty fields are null and extra fields are
    ignored. Text is unchanged apart from removing enclosing quotes and unescaping doubled quotes.
    """
    passthrough_cols = [name for name in files.columns if name != "csv_text"]
    records = parse_csv_documents(files, "csv_text")
    return parse_customer_ids(
        bind_fields(records, REVIEW_FILE, strict=False, keep=passthrough_cols)
    )


def parse_customer_ids(records: DataFrame) -> DataFrame:
    """Cast ``cid`` to a long customer id; anything but a plain integer becomes null."""
    return records.withColumn("cid", strict_cast(F.col("cid"), LongType()))
