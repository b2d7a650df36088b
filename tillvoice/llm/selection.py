"""Document selection: holdout split, training labels, joins by id and hash-based sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.operators.joins import lookup_join
from tillvoice.scratch import materialize

NUM_FOLDS = 5

# A million ids with one label each fit in a hash table of under 100 MB.
MAX_BROADCAST_IDS = 1_000_000


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether a document is in the fold held out for evaluation."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return (F.crc32(column.cast("string")) % NUM_FOLDS).eqNullSafe(0)


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` (0 or 1) for documents outside the held-out fold.

    Null ids, null labels and documents with conflicting labels are dropped.
    """
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    train_labels = int_labels.dropna().filter(
        ~is_held_out() & F.col("label").isin(0, 1)
    )
    label_ranges = train_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    return label_ranges.filter(F.col("label") == F.col("top")).drop("top")


def join_by_id(
    docs: DataFrame,
    lookup: DataFrame,
    how: str,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Join documents to a narrow lookup table on ``doc_id``, using null-safe equality.

    ``lookup`` is counted eagerly. If it has at most ``max_broadcast_ids`` rows, it is broadcast to
    avoid shuffling the document text. Otherwise both sides are shuffled.
    """
    lookup = materialize(lookup, "marks")
    if lookup.count() > max_broadcast_ids:
        return lookup_join(docs, lookup, ["doc_id"], how, nulls_match=True)
    joined = docs.join(
        F.broadcast(lookup), docs["doc_id"].eqNullSafe(lookup["doc_id"]), how
    )
    return joined.drop(lookup["doc_id"])


def sample_by_hash(df: DataFrame, limit: int, *keys: Column | str) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``keys``, independently of partitioning.

    A prefilter reduces the input to slightly more than ``limit`` rows, so only those are sorted.
    """
    normalized_hash = F.xxhash64(F.lit("sample"), *keys) / 2.0**64 + 0.5
    fraction = (1.1 * limit + 100) / max(df.count(), 1)
    return df.filter(normalized_hash <= fraction).orderBy(normalized_hash).limit(limit)
