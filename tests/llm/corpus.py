"""Small test corpora. All text is synthetic, including toxic content, credentials and addresses."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """component_id count counts digest failed_rules found high kept label length
    n_words offset piece rank score sequence_id set_id spans start votes""".split()
)

_SYLLABLES = "ba de fi go ku la me ni or pu ré sa ti ün vo".split()

_TABLE_SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    """Generate random sentences with about ``count`` words in total."""
    sentences = (
        " ".join(words(rng, 10)).capitalize() + "." for _ in range(count // 10)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


REPEATED_TEXT = prose(random.Random(1), 60)
LONG_TEXT = prose(random.Random(2), 450_000)

# Null and blank texts, null and duplicate ids, duplicate rows, and a text larger than 2 MB.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, REPEATED_TEXT),
    (5, REPEATED_TEXT),
    (None, "A text without an id."),
    (None, None),
    (-(2**63), "日本語 😀 e\u0301 \0 \u00a0 İ"),
    (2**63 - 1, LONG_TEXT),
]


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples or plain texts, numbered from 0."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return create_df(spark, "doc_id long, text string", rows_with_ids)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("unrelated")))


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables; omitted tables are written empty."""
    for name, columns in _TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_corpus_sql(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in _TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).fetchall()
