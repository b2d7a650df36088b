"""Pack documents into training sequences with a fixed token capacity.

Only documents longer than a sequence are split, following Ding et al., "Fewer truncations improve
language modeling", ICML 2024. A single packing plan is built from the corpus-wide length histogram,
so no capacity is wasted at partition boundaries.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.llm.batches import map_batches, sanitize_text
from tillvoice.llm.best_two_fit import PackingPattern, best_two_fit
from tillvoice.llm.ragged import bounds_from_lengths, segment_ids, ranges
from tillvoice.llm.tokens import build_fragment_encoder
from tillvoice.llm.vocabularies import Vocabulary
from tillvoice.scratch import materialize
from tillvoice.sizing import get_shuffle_partitions

SEQUENCE_TOKENS = 2048

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "sequence_id",
    "offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``token_ids`` (little-endian uint32). Only the first piece can be shorter than ``capacity``.
    Null or empty text yields one piece containing only ``end_id``. Each row is treated as a
    separate document, even if its ID is null or duplicated.
    """
    encoder = build_fragment_encoder(vocabulary)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, bounds = encoder.ids(batch["text"])
            token_ids = np.insert(token_ids, bounds[1:], end_id).astype("<u4")
            doc_lengths = np.diff(bounds) + 1
            piece_counts = (doc_lengths - 1) // capacity + 1
            row_idx = segment_ids(bounds_from_lengths(piece_counts))
            piece_idx = ranges(0, piece_counts)
            ends = (
                doc_lengths[row_idx]
                - (piece_counts[row_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            byte_offsets = (bounds_from_lengths(lengths) * token_ids.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "token_ids": pa.Array.from_buffers(
                        pa.binary(), len(row_idx), buffers
                    ),
                }
            )

    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, token_ids binary"
    return map_batches(texts, chunk_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both zero-based with no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other
    columns pass through, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    Duplicate rows are packed separately, and empty input yields no rows. Only the length histogram
    is collected to the driver, and the broadcast packing plan has a few rows per length.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(best_two_fit(histogram, capacity))
    )

    relative_rank = F.col("rank") - F.col("first_rank")
    assignments = _rank_within_length(pieces, histogram).join(
        F.broadcast(slots), "length"
    )
    assignments = assignments.filter(
        (relative_rank >= 0) & (F.col("rank") < F.col("end_rank"))
    )
    return assignments.select(
        "carried.*",
        F.expr("sequence_id + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        (
            F.col("offset") + relative_rank % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def build_packing_manifest(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return packed pieces, replacing the token IDs with ``ids_crc32`` to avoid shuffling them."""
    pieces = tokenize_and_chunk(docs, vocabulary, end_id, capacity)
    checksummed = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(checksummed, capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``token_ids`` and per-piece ``doc_ids`` and ``offsets``.

    The offsets mark document boundaries so that a trainer can mask cross-document attention.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _build_slot_table(patterns: Iterable[PackingPattern]) -> pa.Table:
    """Build one row per (pattern, length) with its rank range and first sequence ID and offset."""
    slots, next_rank, sequence_id = [], {}, 0
    for piece_counts, num_sequences in patterns:
        offset = 0
        for length, count in sorted(piece_counts.items(), reverse=True):
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + count * num_sequences
            slots.append(
                (length, first_rank, next_rank[length], count, sequence_id, offset)
            )
            offset += length * count
        sequence_id += num_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Assign each piece a unique zero-based rank among pieces of the same length.

    To handle skew, each length is salted in proportion to its piece count. This yields at most one
    group per length plus four per shuffle partition, so the group offsets can be broadcast.
    """
    spark = pieces.sparkSession
    lengths, counts = np.array(list(histogram.items()), np.int64).reshape(-1, 2).T
    salt_counts = 1 + 4 * get_shuffle_partitions(spark) * counts // max(counts.sum(), 1)
    salt_counts = F.broadcast(
        spark.createDataFrame(pa.table({"length": lengths, "salts": salt_counts}))
    )
    salted = pieces.select(F.struct("*").alias("carried"), "length").join(
        salt_counts, "length"
    )
    key_columns = "carried.doc_id", "carried.piece"
    salted = salted.withColumn("salt", F.pmod(F.xxhash64(*key_columns), "salts"))

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    group_offsets = (
        salted.groupBy("length", "salt").count().withColumn("earlier", preceding_count)
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy(*key_columns)
    )
    with_offsets = salted.join(F.broadcast(group_offsets), ["length", "salt"])
    return with_offsets.select(
        "carried", "length", (F.col("earlier") + row_number - 1).alias("rank")
    )
