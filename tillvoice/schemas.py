"""Schemas for the input tables and the output tables published by the jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY_TYPE = DecimalType(38, 3)
PRICE_TYPE = DecimalType(8, 3)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable ``columns``, appended to the fields of ``base`` if given."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


USER_PURCHASE = build_schema(
    invoice_number=StringType(),
    stock_code=StringType(),
    detail=StringType(),
    quantity=IntegerType(),
    invoice_date=TimestampNTZType(),
    unit_price=PRICE_TYPE,
    customer_id=LongType(),
    country=StringType(),
)

# Maximum lengths of the string columns in the source purchase table, in characters.
PURCHASE_TEXT_WIDTHS = {
    "invoice_number": 10,
    "stock_code": 20,
    "detail": 1000,
    "country": 20,
}

PURCHASE_DELIVERY = build_schema(USER_PURCHASE, ds=DateType())
RETAIL_CSV = build_schema(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)
MOVIE_REVIEW = build_schema(
    review_id=LongType(), cid=LongType(), review_str=StringType()
)
REVIEW_LABEL = build_schema(
    review_id=LongType(), rater=StringType(), is_positive=BooleanType()
)
SENTIMENT_TERM = build_schema(term=StringType(), weight=IntegerType())
REVIEW_UPLOAD = build_schema(
    upload_id=LongType(),
    object_key=StringType(),
    uploaded_at=TimestampNTZType(),
    csv_text=StringType(),
)

# Read the author ID as a string so that a malformed ID does not invalidate the whole record.
REVIEW_FILE = build_schema(cid=StringType(), review_str=StringType())

SCORED_REVIEW = build_schema(cid=LongType(), positive_review=BooleanType())
BEHAVIOUR_METRICS = build_schema(
    customer_id=LongType(),
    amount_spent=MONEY_TYPE,
    num_positive_reviews=LongType(),
    num_reviews=LongType(),
)

INPUT_TABLES = {
    "user_purchase": USER_PURCHASE,
    "purchase_delivery": PURCHASE_DELIVERY,
    "retail_csv": RETAIL_CSV,
    "movie_review": MOVIE_REVIEW,
    "review_upload": REVIEW_UPLOAD,
    "review_label": REVIEW_LABEL,
    "sentiment_term": SENTIMENT_TERM,
}
