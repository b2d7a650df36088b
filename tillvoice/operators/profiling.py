"""Column profiling, control totals and type inference, each computed in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillvoice.functions.columns import quoted_col, with_empty_groups
from tillvoice.functions.csv_text import (
    TIMESTAMP_PATTERN,
    DECIMAL_PATTERN,
    INTEGER,
    is_full_match,
)
from tillvoice.functions.money import line_amount, money_sum_or_zero
from tillvoice.functions.statistics import sum_or_zero

# Each value gets a bitmask of candidate types; a column's mask is the bitwise AND of those masks.
_TYPE_BITS = {"integer": 1, "number": 2, "timestamp": 4}
_DATE_BIT, _LONG_BIT, _DECIMAL_BIT = 8, 16, 32


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null, distinct and most-frequent-value counts per column.

    String columns also get a blank count and a maximum length.
    """
    value_counts = (
        _unpivot_columns(df)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
    )

    value, row_count = F.col("value"), F.col("rows")
    string_cols = [field.name for field in df.schema if field.dataType == StringType()]
    is_string = F.col("column_name").isin(string_cols)
    return (
        with_empty_groups(value_counts, "column_name", df.columns)
        .groupBy("column_name")
        .agg(
            sum_or_zero(row_count).alias("num_rows"),
            sum_or_zero(F.when(value.isNull(), row_count)).alias("num_nulls"),
            F.count(value).alias("num_distinct"),
            _max_or_zero(F.when(value.isNotNull(), row_count)).alias("top_count"),
            F.when(
                is_string, sum_or_zero(F.when(F.trim(value) == "", row_count))
            ).alias("num_blank"),
            F.when(is_string, _max_or_zero(F.length(value))).alias("max_length"),
        )
    )


def control_totals(purchases: DataFrame) -> DataFrame:
    """Compute control totals per country to detect missing, duplicated or corrupted rows."""
    return purchases.groupBy("country").agg(
        F.count("*").alias("num_rows"),
        sum_or_zero("quantity").alias("total_quantity"),
        money_sum_or_zero(line_amount()).alias("total_amount"),
        sum_or_zero(F.length("detail")).alias("detail_chars"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )


def customer_control_totals(
    purchases: DataFrame, scored_reviews: DataFrame
) -> DataFrame:
    """Compute control totals for each customer in either published table; guests form one row."""
    reviews = scored_reviews.select(
        F.col("cid").alias("customer_id"), "positive_review"
    )
    lines = purchases.withColumn("is_line", F.lit(True))
    combined = lines.unionByName(reviews, allowMissingColumns=True)
    return combined.groupBy("customer_id").agg(
        F.count("is_line").alias("num_lines"),
        money_sum_or_zero(line_amount()).alias("amount"),
        sum_or_zero(F.length("detail")).alias("detail_chars"),
        F.max("invoice_date").alias("last_purchase"),
        F.count_if(F.col("is_line").isNull()).alias("num_reviews"),
        F.count_if("positive_review").alias("num_positive_reviews"),
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every non-null value of each string column.

    Spark's schema inference follows Java's number syntax, which parses a product code such as
    ``0702D`` as a number. Here, numbers are limited to digits, a decimal point and an exponent.
    """
    type_mask = F.bit_and(_candidate_type_bits(F.col("value")))
    matching_types = [
        F.when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return (
        with_empty_groups(_unpivot_columns(df), "column_name", df.columns)
        .groupBy("column_name")
        .agg(
            F.array_position(F.lit(df.columns), F.col("column_name"))
            .cast("int")
            .alias("pos"),
            F.coalesce(*matching_types, F.lit("string")).alias("kind"),
            F.count("value").alias("num_values"),
        )
    )


def with_inferred_types(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast the string ``columns`` (default: all) to the narrowest type that holds their values."""
    columns = df.columns if columns is None else columns
    if not columns:
        return df
    value = F.col("value")
    long_bits = F.when(value.try_cast("long").isNotNull(), _LONG_BIT | _DECIMAL_BIT)
    width_bits = long_bits.when(F.length(value) <= 38, _DECIMAL_BIT).otherwise(0)
    unpivoted = _unpivot_columns(df.select([quoted_col(name) for name in columns]))
    type_masks = (
        unpivoted.groupBy("column_name")
        .agg(F.bit_and(_candidate_type_bits(value) + width_bits))
        .collect()
    )
    return df.withColumns(
        {
            name: quoted_col(name).cast(_narrowest_type(mask))
            for name, mask in type_masks
        }
    )


def _narrowest_type(type_mask: int | None) -> str:
    """Return the narrowest Spark SQL type allowed by ``type_mask``.

    Integers too long for any exact type are treated as identifiers and stay strings, since a
    double would lose precision.
    """
    type_mask = type_mask or 0
    if type_mask & _TYPE_BITS["integer"]:
        types_by_bit = {_LONG_BIT: "long", _DECIMAL_BIT: "decimal(38, 0)"}
    else:
        types_by_bit = {
            _TYPE_BITS["number"]: "double",
            _TYPE_BITS["timestamp"]: "timestamp_ntz",
        }
        types_by_bit[_DATE_BIT] = "date"
    return next(
        (name for bit, name in types_by_bit.items() if type_mask & bit), "string"
    )


def _unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot all columns into ``column_name`` and ``value`` rows, casting values to strings."""
    string_cols = [quoted_col(name).cast("string").alias(name) for name in df.columns]
    return df.unpivot([], string_cols, "column_name", "value")


def _candidate_type_bits(text: Column) -> Column:
    is_timestamp = is_full_match(
        text, TIMESTAMP_PATTERN.replace(" ", "[ T]") + r"(?:\.[0-9]++)?"
    )
    is_date = is_full_match(text, TIMESTAMP_PATTERN.partition(" ")[0])
    return (
        F.when(
            is_full_match(text, INTEGER), _TYPE_BITS["integer"] | _TYPE_BITS["number"]
        )
        .when(
            is_full_match(text, f"{DECIMAL_PATTERN}(?:[eE]{INTEGER})?"),
            _TYPE_BITS["number"],
        )
        .when(
            is_timestamp & text.try_cast("timestamp_ntz").isNotNull(),
            _TYPE_BITS["timestamp"],
        )
        .when(is_date & text.try_cast("date").isNotNull(), _DATE_BIT)
        .when(text.isNotNull(), 0)
    )


def _max_or_zero(values: Column) -> Column:
    return F.coalesce(F.max(values), F.lit(0))
