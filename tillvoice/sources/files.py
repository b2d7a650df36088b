"""Helpers for small metadata files on any file system configured for the session."""

from __future__ import annotations

import json
from contextlib import suppress
from copy import copy
from urllib.parse import unquote, urlsplit

from pyspark import SparkContext
from pyspark.sql import DataFrame


class Location:
    """A path or URI on a Hadoop-compatible file system. Not used to read or write table data."""

    def __init__(self, context: SparkContext, path: str):
        self.path = str(path)
        self._path = context._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._path.getFileSystem(context._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child.path, child._path = f"{self.path}/{name}", self._path.suffix(f"/{name}")
        return child

    @property
    def absolute(self) -> str:
        """The path qualified with the working directory and the session's default file system."""
        return self._file_system.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The absolute path as a percent-encoded URI."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def check_replaceable_by(self, df: DataFrame) -> None:
        """Raise if ``df`` reads from this folder, as an overwrite would delete its input first."""
        prefix = _normalize_uri(self.uri) + "/"
        if self.exists() and any(
            _normalize_uri(uri).startswith(prefix) for uri in df.inputFiles()
        ):
            raise ValueError(
                f"replacing {self.path} would destroy the rows' own source"
            )

    def may_hold_source_of(self, df: DataFrame) -> bool:
        """Return whether any file under this path has the same name as an input file of ``df``.

        Comparing names detects inputs that are read through a symlink or mount.
        """
        input_names = {unquote(uri.rpartition("/")[2]) for uri in df.inputFiles()}
        files = self._file_system.listFiles(self._path, True)
        while files.hasNext():
            if files.next().getPath().getName() in input_names:
                return True
        return False

    def child_names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_temporary_child(self, name: str) -> Location:
        """Create a subfolder that is deleted on application exit. Raise if it already exists."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        self._file_system.mkdirs(child._path)
        self._file_system.deleteOnExit(child._path)
        return child


class StateFile:
    """A small JSON state record that is updated atomically on any file system.

    Writes alternate between two files, so an interrupted write leaves the previous version
    readable. Concurrent writers are not supported.
    """

    def __init__(self, folder: Location):
        self._files = [folder / f"_state-{index}.json" for index in (0, 1)]

    def read(self) -> dict:
        """Return the latest state, or an empty dict if none has been written."""
        return self._latest()[1]

    def write(self, state: dict) -> None:
        version = self._latest()[0] + 1
        self._files[version % 2].write_text(json.dumps([version, state]))

    def _latest(self) -> tuple[int, dict]:
        versions = [(0, {})]
        for file in filter(Location.exists, self._files):
            with suppress(ValueError):
                versions.append(json.loads(file.read_text()))
        return max(versions, key=lambda entry: entry[0])


def _normalize_uri(uri: str) -> str:
    """Normalize a URI, since Hadoop and Spark encode and abbreviate URIs differently."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"
