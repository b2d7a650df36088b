"""Raw zone that stores uploaded files byte for byte under their object keys.

Spark's writers generate their own file names and its readers skip empty files, so executors list,
read and write these files directly through Arrow's file systems (local, HDFS, S3 or GCS, with
credentials from the executor environment).
"""

import hashlib
import re
from collections.abc import Iterator
from functools import reduce
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from tillvoice.operators.joins import lookup_join
from tillvoice.operators.review_files import UPLOAD_ORDER
from tillvoice.operators.versions import latest_versions
from tillvoice.schemas import build_schema
from tillvoice.scratch import materialize
from tillvoice.sizing import get_shuffle_partitions, ensure_min_parallelism
from tillvoice.sources.files import Location
from tillvoice.sources.keyed_table import KeyedTable
from tillvoice.sources.raw_csv import CsvFiles

_INDEX_SCHEMA = build_schema(
    object_key=StringType(),
    upload_id=LongType(),
    uploaded_at=TimestampNTZType(),
    path=StringType(),
)
_MAX_PATH_LENGTH = 240
_CHUNK_BYTES = 1 << 20


def encode_object_path(key: Column) -> Column:
    """Encode an object key as a unique relative path.

    Typical keys such as ``reviews/desk-1/batch-7.csv`` are unchanged. Others are percent-encoded
    to prevent path traversal, hidden names (``_name`` or ``.name``) and collisions between files
    and folders: encoded file names always contain a dot, and folder names never do.
    """
    path = F.replace(F.url_encode(key), F.lit("%2F"), F.lit("/"))
    for pattern, replacement in (
        (r"\*", "%2A"),  # Glob wildcard
        (
            r"\.(?=.*/)|(?<![^/])\.",
            "%2E",
        ),  # Dot in a folder name, or leading dot in any segment
        (r"(?<![^/])_", "%5F"),  # Leading underscore in a path segment
        (r"(?<![^/])(?![^/])", "%"),  # Empty path segment
        (r"\A[^.]*\z", "$0.%"),  # File name without a dot
    ):
        path = F.regexp_replace(path, pattern, replacement)
    hashed_path = F.concat(F.lit("%long/"), F.sha2(key, 256), F.lit(".%"))
    return F.when(F.length(path) <= _MAX_PATH_LENGTH, path).otherwise(hashed_path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files at or under ``path`` breadth-first, including empty files.

    Returns ``object_key`` (the relative path), ``source``, ``size`` and ``modified`` (in UTC). As
    in Spark, names starting with a dot or an underscore are treated as hidden and skipped.
    """
    uri = _to_arrow_uri(Location(spark.sparkContext, path))

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        root_info = fs.get_file_info(root)
        for folder in (key for batch in batches for key in batch["folder"].to_pylist()):
            entries = (
                [root_info]
                if root_info.is_file
                else fs.get_file_info(FileSelector(f"{root}/{folder}"))
            )
            entries = [
                entry for entry in entries if not entry.base_name.startswith((".", "_"))
            ]
            mtimes_us = [entry.mtime_ns and entry.mtime_ns // 1000 for entry in entries]
            yield pa.record_batch(
                {
                    "object_key": pa.array(
                        [folder + e.base_name for e in entries], pa.string()
                    ),
                    "source": pa.array([entry.path for entry in entries], pa.string()),
                    "size": pa.array([entry.size for entry in entries], pa.int64()),
                    "modified": pa.array(mtimes_us, pa.timestamp("us")),
                }
            )

    schema = "object_key string, source string, size long, modified timestamp_ntz"
    listing_dfs = []
    folders_df = spark.sql("SELECT '' AS folder")
    while not folders_df.isEmpty():
        listing_dfs.append(
            materialize(folders_df.mapInArrow(list_entries, schema), "listing")
        )
        subfolders_df = (
            listing_dfs[-1]
            .filter("size IS NULL")
            .selectExpr("concat(object_key, '/') AS folder")
        )
        folders_df = subfolders_df.repartition(get_shuffle_partitions(spark), "folder")
    return reduce(DataFrame.union, listing_dfs).filter("size IS NOT NULL")


class RawZone:
    """A folder holding the latest upload for each object key, with an index of those uploads.

    The index is committed only after all files are written, so a failed run can safely be retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = Location(spark.sparkContext, folder)
        self._uri = _to_arrow_uri(self._root)
        self._index = KeyedTable(
            spark, (self._root / "_index").path, _INDEX_SCHEMA, ["object_key"]
        )

    def land(self, uploads_df: DataFrame) -> None:
        """Write the latest upload for each key if it is newer than the stored version."""
        latest_df = latest_versions(
            uploads_df, ["object_key"], UPLOAD_ORDER, self._index.find(uploads_df)
        )
        files_df = latest_df.withColumn(
            "path", encode_object_path(F.col("object_key"))
        ).select(*_INDEX_SCHEMA.names, F.col("csv_text").cast("binary").alias("source"))
        self._index.upsert(_write_files(ensure_min_parallelism(files_df), self._uri))

    def land_files(self, path: str, mirror: bool = False) -> None:
        """Copy the files under ``path`` that are new or whose modification time or size changed.

        Files are streamed, so they can be any size. The file size is used as the ``upload_id``.
        With ``mirror``, keys missing from the source are deleted from the index and no longer read.
        """
        source_df = list_files(self._spark, path)
        source_df = source_df.withColumnsRenamed(
            {"size": "upload_id", "modified": "uploaded_at"}
        )
        source_df = source_df.withColumn(
            "path", encode_object_path(F.col("object_key"))
        )
        changed_df = source_df.join(
            self._index.read(), _INDEX_SCHEMA.names, "left_anti"
        )
        source_uri = _to_arrow_uri(Location(self._spark.sparkContext, path))
        updates_df = _write_files(self._spread(changed_df), self._uri, source_uri)
        if mirror:
            deleted_df = (
                self._index.read()
                .join(source_df, "object_key", "left_anti")
                .select("object_key")
            )
            updates_df = updates_df.unionByName(deleted_df, allowMissingColumns=True)
        self._index.upsert(updates_df, remove_if=F.col("path").isNull())

    def inventory(self) -> DataFrame:
        """Return the index with ``size_bytes`` and ``sha256`` computed from each stored file."""
        return _compute_file_checksums(self._spread(self._index.read()), self._uri)

    def open_csv(self) -> CsvFiles:
        """Open the indexed files as CSV. Each record's ``file`` matches a ``path`` in the index."""
        stored_df = list_files(self._spark, self._root.path).select(
            F.col("object_key").alias("file")
        )
        unindexed_df = materialize(
            stored_df.subtract(self._index.read().select("path")), "stray-files"
        )

        def exclude_unindexed(df: DataFrame) -> DataFrame:
            return lookup_join(df, unindexed_df, ["file"], "left_anti")

        return CsvFiles.open(self._spark, self._root.path, only=exclude_unindexed)

    def _spread(self, files_df: DataFrame) -> DataFrame:
        """Repartition a file listing, since each small row triggers I/O on an entire file."""
        return files_df.repartition(get_shuffle_partitions(self._spark), "object_key")


def _to_arrow_uri(location: Location) -> str:
    return re.sub(r"^s3[an]:", "s3:", location.uri)


def _iter_chunks(stream: pa.NativeFile) -> Iterator[pa.Buffer]:
    with stream:
        while len(chunk := stream.read_buffer(_CHUNK_BYTES)):
            yield chunk


def _write_files(
    files_df: DataFrame, target_uri: str, source_uri: str | None = None
) -> DataFrame:
    """Return a DataFrame of index rows that writes the files under ``target_uri`` when evaluated.

    The ``source`` column holds the file content or, if ``source_uri`` is given, the file's path on
    that file system.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs, root = FileSystem.from_uri(target_uri)
        source_fs = FileSystem.from_uri(source_uri)[0] if source_uri else None
        for batch in batches:
            for path, source in zip(batch["path"].to_pylist(), batch["source"]):
                if source_fs is None:
                    input_stream = pa.BufferReader(source.as_buffer())
                else:
                    input_stream = source_fs.open_input_stream(
                        source.as_py(), compression=None
                    )
                target_path = f"{root}/{path}"
                folder = target_path.rpartition("/")[0]
                # Use a temp file so failed or concurrent task attempts never leave a partial target.
                temp_path = f"{folder}/.{uuid4().hex}"
                target_fs.create_dir(folder)
                with target_fs.open_output_stream(
                    temp_path, compression=None
                ) as output_stream:
                    for chunk in _iter_chunks(input_stream):
                        output_stream.write(chunk)
                target_fs.move(temp_path, target_path)
            yield batch.select(_INDEX_SCHEMA.names)

    return files_df.mapInArrow(write_partition, _INDEX_SCHEMA)


def _compute_file_checksums(index_df: DataFrame, uri: str) -> DataFrame:
    def add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            sizes, checksums = [], []
            for path in batch["path"].to_pylist():
                size, hasher = 0, hashlib.sha256()
                for chunk in _iter_chunks(
                    fs.open_input_stream(f"{root}/{path}", compression=None)
                ):
                    size += len(chunk)
                    hasher.update(chunk)
                sizes.append(size)
                checksums.append(hasher.hexdigest())
            batch = batch.append_column("size_bytes", pa.array(sizes, pa.int64()))
            yield batch.append_column("sha256", pa.array(checksums, pa.string()))

    return index_df.mapInArrow(
        add_checksums, f"{_INDEX_SCHEMA.toDDL()}, size_bytes long, sha256 string"
    )
