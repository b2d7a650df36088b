"""Parse CSV records into typed columns.

Each row holds the raw ``record`` text and its file's ``header``, an array of column names.
Whether records come from a text column, a small file or a split of a large file, they are
tokenized with the same pattern and parsed by :func:`bind_fields`. Each file has one extra row
with a null ``record``, so that the header of a file with no data rows is preserved.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tillvoice.functions.columns import quoted_col, with_columns_evaluated_once
from tillvoice.functions.csv_text import (
    parse_header,
    split_document,
    split_record,
    unquote,
)


def parse_csv_documents(documents: DataFrame, text_col: str) -> DataFrame:
    """Split each CSV document in ``text_col`` into one row per record, keeping other columns."""
    other_cols = [name for name in documents.columns if name != text_col]
    files = with_columns_evaluated_once(
        documents, {"_records": _apply_to_column(split_document, text_col)}
    )
    files = files.select(
        *other_cols, "_records", _parse_header("_records").alias("header")
    )
    records = files.select(
        *other_cols, "header", F.posexplode("_records").alias("_place", "record")
    )
    return records.withColumn(
        "record", F.when(F.col("_place") > 0, F.col("record"))
    ).drop("_place")


def bind_fields(
    records: DataFrame, schema: StructType, strict: bool, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns followed by the ``schema`` columns, resolved by header name.

    Name matching is case-insensitive. Empty fields, quoted or not, become null, as do columns
    missing from the header. A value that cannot be cast to its type raises an error. If ``strict``,
    so does a record whose field count differs from its header's; otherwise missing fields are null
    and extra fields are ignored.
    """
    data_rows = records.filter(F.col("record").isNotNull())
    fields = with_columns_evaluated_once(
        data_rows, {"_fields": _apply_to_column(split_record, "record")}
    )
    if strict:
        error_message = F.format_string(
            "a record does not fit its header: %.80s", "record"
        )
        matches_header = F.size("_fields") == F.size("header")
        fields = fields.filter(
            F.when(matches_header, True).otherwise(F.raise_error(error_message))
        )

    for transform, columns in (
        (_extract_field, schema.names),
        (_unquote_column, schema.names),
        (_cast_column, schema),
    ):
        fields = fields.select(*keep, *map(transform, columns))
    return fields


# Cache these expressions because each takes hundreds of JVM calls to build.
@cache
def _apply_to_column(function: Callable[[Column], Column], name: str) -> Column:
    return function(quoted_col(name))


@cache
def _parse_header(records: str) -> Column:
    return parse_header(F.get(records, 0))


@cache
def _extract_field(name: str) -> Column:
    field_index = F.array_position("header", name.lower()) - 1
    return F.get("_fields", field_index.cast("int")).alias(name)


@cache
def _unquote_column(name: str) -> Column:
    return unquote(quoted_col(name)).alias(name)


@cache
def _cast_column(column: StructField) -> Column:
    text = quoted_col(column.name)
    if column.dataType == StringType():
        return text
    candidates = [text]
    if isinstance(column.dataType, IntegralType):
        # Tools without nullable integers export 17850 as 17850.0.
        candidates.append(F.regexp_replace(text, r"\.0*\z", ""))
    error_message = F.format_string("%s cannot be '%.80s'", F.lit(column.name), text)
    casts = [candidate.try_cast(column.dataType) for candidate in candidates]
    value = F.coalesce(*casts, F.raise_error(error_message))
    return F.when(text.isNotNull(), value).alias(column.name)
