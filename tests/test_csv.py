"""Tests for parsing CSV from files and string columns. The malformed lines are synthetic."""

import csv
import gzip
import random
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.awkward_tables import generate_review_file
from tests.support import collect_multiset, create_df, settings, collect_tuples
from tillvoice.operators.profiling import infer_column_types, with_inferred_types
from tillvoice.operators.purchase_lines import validate_lines
from tillvoice.operators.review_files import review_records
from tillvoice.schemas import RETAIL_CSV, USER_PURCHASE
from tillvoice.sources.text_files import read_numbered_lines

EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text('",\r\n\\ \t#\0aé🎬\ufeff\uffff', max_size=6), min_size=40, max_size=80
)
MULTI_SPLIT_SETTINGS = {
    "spark.sql.files.minPartitionNum": "30",
    "spark.sql.files.openCostInBytes": "1",
}
few_examples = hypothesis_settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)


class TestRawFiles:

    def test_line_numbers_are_continuous_across_file_splits(self, spark, tmp_path):
        lines = [
            "" if number % 7 == 0 else f"line {number}" for number in range(1, 3001)
        ]
        for name in ("one.csv", "two.csv"):
            (tmp_path / name).write_text("\n".join(lines))
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
            numbered_df = read_numbered_lines(spark, str(tmp_path))
            assert collect_multiset(numbered_df.drop("file_id")) == dict.fromkeys(
                enumerate(lines, start=1), 2
            )


class TestReviewFiles:
    def test_parses_records_from_generated_files(self, spark):
        rng = random.Random(3)
        files = [generate_review_file(rng) for _ in range(300)]
        uploads_df = create_df(
            spark, "n int, csv_text string", [(n, f[0]) for n, f in enumerate(files)]
        )
        expected = Counter(
            (n, *record) for n, file in enumerate(files) for record in file[1]
        )
        assert collect_multiset(review_records(uploads_df)) == expected

    @few_examples
    @given(EDGE_CASE_TEXTS_STRATEGY)
    def test_preserves_quoted_text(self, spark, texts):
        records = ['1,"' + text.replace('"', '""') + '"' for text in texts]
        upload_df = create_df(
            spark, "csv_text string", [("\r\n".join(["cid,review_str", *records]),)]
        )
        assert collect_multiset(review_records(upload_df)) == Counter(
            (1, text or None) for text in texts
        )

    def test_long_field_is_not_truncated(self, spark):
        text = 'cid,review_str\n1,"' + 'a""\n' * 200_000 + '"'
        upload_df = create_df(spark, "csv_text string", [(text,)])
        assert collect_tuples(review_records(upload_df)) == [(1, 'a"\n' * 200_000)]


class TestPurchaseLines:
    @staticmethod
    def check(spark, text: str):
        return validate_lines(
            create_df(spark, RETAIL_CSV, [(1, 1, "header"), (1, 2, text)])
        ).first()

    @pytest.mark.parametrize(
        ("column", "field", "value"),
        [
            ("invoice_number", "🎬" * 10, "🎬" * 10),
            ("detail", '" a, ""b"" \\"', ' a, "b" \\'),
            ("detail", '""""', '"'),
            ("detail", '""', None),
            ("detail", "NULL", "NULL"),
            ("quantity", '"-2147483648"', -(2**31)),
            ("quantity", "+007", 7),
            ("invoice_date", "2022-03-13 02:30:00", datetime(2022, 3, 13, 2, 30)),
            ("unit_price", "1.2345", Decimal("1.235")),
            ("unit_price", "-0.0005", Decimal("-0.001")),
            ("unit_price", "99999.99949", Decimal("99999.999")),
            ("unit_price", "0." + "3" * 60, Decimal("0.333")),
            ("customer_id", str(2**63 - 1), 2**63 - 1),
        ],
    )
    def test_parses_valid_values(self, spark, column, field, value):
        row = self.check(
            spark, ",".join(field * (name == column) for name in USER_PURCHASE.names)
        )
        assert (row.reason, row[column]) == (None, value)

    @pytest.mark.parametrize(
        ("text", "reason"),
        [
            ("", "fields"),
            (",,,,,,", "fields"),
            (",,,,,,,,", "fields"),
            (',,,,,,,"open', "fields"),
            ("12345678901,,,x,,,,", "invoice_number"),
            (",,,2.0,,,,", "quantity"),
            (",,, 2,,,,", "quantity"),
            (",,,2147483648,,,,", "quantity"),
            (",,,,2022-02-29 00:00:00,,,", "invoice_date"),
            (",,,,2022-02-28 23:59:60,,,", "invoice_date"),
            (",,,,2022-02-28,,,", "invoice_date"),
            (",,,,,99999.9995,,", "unit_price"),
            (",,,,,1e2,,", "unit_price"),
            (",,,,,,９,", "customer_id"),
            (",,,,,,," + " " * 21, "country"),
        ],
    )
    def test_reports_rejection_reason(self, spark, text, reason):
        assert self.check(spark, text).reason == reason


def test_single_nonconforming_value_changes_inferred_type(spark):
    timestamp = "2022-01-01 12:00:00"
    columns = {
        "whole": (["1", "-007", None], "integer", "bigint"),
        "mixed.numbers": (["1", ".5", "1e3"], "number", "double"),
        "codes": (["1", "2", "0702D"], "string", "string"),
        "times": (
            [timestamp, "2022-01-01T10:00:00.5", None],
            "timestamp",
            "timestamp_ntz",
        ),
        "time_or_number": ([timestamp, "3", None], "string", "string"),
        "wide": (["1", "9" * 20, None], "integer", "decimal(38,0)"),
        "too_wide": (["1", "9" * 39, None], "integer", "string"),
        "days": (["2022-02-28", None, None], "string", "date"),
        "unfilled": ([None, None, None], "string", "string"),
    }
    schema = ", ".join(f"`{name}` string" for name in columns)
    raw_df = create_df(
        spark, schema, list(zip(*(values for values, _, _ in columns.values())))
    )
    inferred_types = infer_column_types(raw_df).orderBy("pos").collect()
    assert [row.kind for row in inferred_types] == [
        spec[1] for spec in columns.values()
    ]
    assert with_inferred_types(raw_df).dtypes == [
        (name, spec[2]) for name, spec in columns.items()
    ]
