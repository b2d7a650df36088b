"""Validate and parse the lines of purchase CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillvoice.functions.columns import with_columns_evaluated_once
from tillvoice.functions.csv_text import strict_cast, split_line, unquote
from tillvoice.schemas import PURCHASE_TEXT_WIDTHS, USER_PURCHASE

LINE_ID = ("file_id", "line_no")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into eight typed columns and a rejection ``reason``.

    Fields are mapped by position, since header names vary. The reason is null for a valid line,
    ``fields`` if the line does not have eight correctly quoted fields, and otherwise the name of
    the first invalid column. Values are not trimmed. Validation is stateless, so it also works on
    streaming DataFrames.
    """
    fields = split_line(F.col("line_text"), len(USER_PURCHASE))
    split_df = with_columns_evaluated_once(
        lines.filter(F.col("line_no") != 1), {"_fields": fields}
    )

    raw_cols = {
        f"_{field.name}": unquote(F.get("_fields", position))
        for position, field in enumerate(USER_PURCHASE)
    }
    typed_cols = {
        field.name: _parse_field(F.col(f"_{field.name}"), field)
        for field in USER_PURCHASE
    }
    typed_df = with_columns_evaluated_once(split_df.withColumns(raw_cols), typed_cols)

    parse_errors = [
        F.when(F.col(f"_{name}").isNotNull() & F.col(name).isNull(), name)
        for name in typed_cols
    ]
    reason = F.coalesce(F.when(F.col("_fields").isNull(), "fields"), *parse_errors)
    return typed_df.select(*lines.columns, *typed_cols, reason.alias("reason"))


def valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the valid, typed rows from the output of :func:`validate_lines`."""
    return validated_df.filter(F.col("reason").isNull()).select(
        *LINE_ID, *USER_PURCHASE.names
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines rejected by :func:`validate_lines`, with their rejection reason."""
    return validated_df.filter(F.col("reason").isNotNull()).select(
        *LINE_ID, "line_text", "reason"
    )


def failed_files(validated_df: DataFrame) -> DataFrame:
    """Return each failed file's invalid line count and its first error's line number and reason."""
    return (
        rejected_lines(validated_df)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("bad_lines"),
            F.min("line_no").alias("first_bad_line"),
            F.min_by("reason", "line_no").alias("first_reason"),
        )
    )


def _parse_field(text: Column, field: StructField) -> Column:
    if field.name in PURCHASE_TEXT_WIDTHS:
        return F.when(F.length(text) <= PURCHASE_TEXT_WIDTHS[field.name], text)
    return strict_cast(text, field.dataType)
