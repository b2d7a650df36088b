"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

The corpus is far larger than any benchmark, so its text is not shuffled. The first pass counts the
corpus frequency of each benchmark shingle to order the shingles by rarity. The second joins corpus
shingles with the window prefixes and verifies the candidates. See ``window_index`` for the filters.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.batches import map_batches, apply_text_udf, sanitize_text
from tillvoice.llm.selection import join_by_id
from tillvoice.llm.window_index import (
    Windows,
    build_index,
    distinct_shingles,
    build_item_windows,
)
from tillvoice.operators.joins import lookup_join
from tillvoice.operators.ranking import with_offset
from tillvoice.scratch import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

_OVERLAP_SCHEMA = "n_words long, hit_words array<long>, item_ids array<string>"


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A window is any ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``),
    or the entire item if it is shorter. A window matches where at least a ``containment`` fraction
    of its shingles align by position; 1 requires an exact match. ``hit_words`` lists the zero-based
    positions of matched words, and ``item_ids`` the distinct matched item ids as sorted strings.

    Each input row produces one output row, regardless of its id. Null texts have no words. Items
    without words never match. Items with a null id produce hits but are omitted from ``item_ids``.

    The index is sent to the executors for about ``block_bytes`` of item text at a time. A larger
    benchmark is searched block by block, with the same result.
    """
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window_words must be positive and containment must lie in (0, 1]"
        )
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))

    def search_block(block: DataFrame) -> DataFrame:
        items = block.toArrow()
        windows = build_item_windows(
            *(column.combine_chunks() for column in items.columns), window_words
        )
        index = build_index(
            windows, _count_corpus_shingles(texts, windows), containment
        )
        overlap_col = apply_text_udf(index.search, _OVERLAP_SCHEMA, "text").alias(
            "found"
        )
        digest = F.sha2("text", 256).alias("digest")
        return texts.select("doc_id", digest, overlap_col).select(
            "doc_id", "digest", "found.*"
        )

    first_block, *remaining_blocks = _split_benchmark(benchmark, block_bytes)
    overlap = search_block(first_block)
    if remaining_blocks:
        extra_overlaps = (
            materialize(search_block(block), "overlap") for block in remaining_blocks
        )
        overlap = _merge_hits(
            materialize(overlap, "overlap"), reduce(DataFrame.union, extra_overlaps)
        )
    return overlap.select("doc_id", "n_words", "hit_words", "item_ids")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the documents with no benchmark overlap, preserving all columns.

    Rows that share a ``doc_id``, including null, are kept or dropped together. ``options`` are
    passed to ``compute_benchmark_overlap``.
    """
    contaminated = compute_benchmark_overlap(docs, benchmark, **options).filter(
        F.size("hit_words") > 0
    )
    return join_by_id(docs, contaminated.select("doc_id"), "left_anti")


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the items into one or more blocks of at most ``block_bytes`` plus one item each."""
    item_id = F.col("item_id").cast("string").alias("item_id")
    items = benchmark.select(item_id, sanitize_text("text").alias("text"))
    item_bytes = (F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1).cast("long")
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items]
    items_with_offset, total_bytes = with_offset(
        items.distinct(), items.columns, item_bytes
    )
    items_with_offset = materialize(items_with_offset, "items")
    return [
        items_with_offset.filter(
            F.col("offset").between(start, start + block_bytes - 1)
        ).select(items.columns)
        for start in range(0, total_bytes, block_bytes)
    ]


def _count_corpus_shingles(texts: DataFrame, windows: Windows) -> dict[int, np.ndarray]:
    """Count the occurrences of each window shingle across the corpus."""
    shingles = distinct_shingles(windows)

    def init_counts() -> dict[int, np.ndarray]:
        return {
            width: np.zeros(len(keys), np.int64) for width, keys in shingles.items()
        }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = init_counts()
        for batch in batches:
            encoded = windows.encode(batch["text"])
            for width, keys in shingles.items():
                counts[width] += np.bincount(
                    encoded.find(width, keys)[1], minlength=len(keys)
                )
        for width, occurrences in counts.items():
            indices = np.flatnonzero(occurrences)
            widths = np.full(len(indices), width)
            yield pa.record_batch(
                {"width": widths, "place": indices, "seen": occurrences[indices]}
            )

    frequencies = init_counts()
    if shingles:
        partial_counts = map_batches(
            texts.select("text"), count_partition, "width long, place long, seen long"
        )
        totals = partial_counts.groupBy("width", "place").sum("seen").toArrow()
        widths, indices, occurrences = (column.to_numpy() for column in totals.columns)
        for width, counts in frequencies.items():
            counts[indices[widths == width]] = occurrences[widths == width]
    return frequencies


def _merge_hits(overlap: DataFrame, extra_overlaps: DataFrame) -> DataFrame:
    """Merge in hits from other blocks. Hits depend only on the text, so its digest is the join key."""
    array_columns = ("hit_words", "item_ids")
    hits = (
        extra_overlaps.filter(F.size("hit_words") > 0)
        .select("digest", *array_columns)
        .distinct()
    )
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(f"more_{name}") for name in array_columns
    ]
    joined = lookup_join(
        overlap, hits.groupBy("digest").agg(*agg_exprs), ["digest"], "left"
    )

    def merge_arrays(name: str) -> Column:
        return F.array_sort(F.array_union(name, F.coalesce(f"more_{name}", name)))

    return joined.withColumns({name: merge_arrays(name) for name in array_columns})
