"""Helpers for passing text to Python in evenly sized Arrow batches.

By default, Spark fills a batch with up to 64 MB of text, and a task holds several off-heap copies
of it. The batch size is therefore lowered unless the session sets it explicitly. Incoming batches
are then sliced again by byte size to bound the Python worker's memory usage.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.llm.ragged import runs

BATCH_BYTES = 1 << 20
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It must return one ``return_type`` value per input text."""

    def text_function(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts):
                yield func(texts[chunk])
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(text_function, return_type)(sanitize_text(text))


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with batches sliced by the byte size of their ``text`` column."""

    def transform_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
        )
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(transform_in_chunks, schema)


def slice_by_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    return runs(pc.binary_length(texts).to_numpy(), batch_bytes)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_string_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and offsets."""
    buffers = pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert to a list of Python strings, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def contains(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the texts containing a match for an RE2 pattern, in linear time."""
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def bytes_isin(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``members``."""
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured.

    Arrow buffers grow by doubling, so the limit is just under a power of two.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_SETTING, int(1.9 * BATCH_BYTES))
