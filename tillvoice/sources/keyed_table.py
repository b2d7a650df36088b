"""Merge-on-read upserts on plain Parquet, with cost proportional to the size of the change.

Changed keys are scattered across the table, so overwriting only the affected partitions would
still rewrite all of them on every run. Instead, a table consists of a snapshot and subsequent
change sets, each in an immutable folder and merged at read time. A snapshot too large to broadcast
is bucketed by key, so only the changes are shuffled. A state file lists the committed folders, so
readers never see partial writes. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tillvoice.functions.sql_text import quoted_name
from tillvoice.operators.joins import lookup_join
from tillvoice.schemas import build_schema
from tillvoice.sizing import fits_broadcast
from tillvoice.sources.bucketed import SLOT, BucketSpec, table_name
from tillvoice.sources.files import Location, StateFile
from tillvoice.sources.tables import create_empty_df
from tillvoice.sources.warehouse import Namespace

# Rewrite the snapshot once the change sets reach this fraction of its size in bytes.
_REWRITE_RATIO_THRESHOLD = 0.25


class _TableState(NamedTuple):
    snapshot: str | None = None
    bucketing: BucketSpec | None = None
    changes: Sequence[str] = ()
    last_batch: int = -1


class KeyedTable:
    """A table whose upserts replace all rows sharing a ``key``, using null-safe key matching."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        compact_after: int = 16,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.compact_after = compact_after
        self._root = Location(spark.sparkContext, folder)
        self._state_file = StateFile(self._root)

    def exists(self) -> bool:
        return self._state().snapshot is not None

    def read(
        self, row_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows, optionally filtered by ``row_filter``.

        The filter is pushed down to the Parquet scans, so excluded rows are never joined.
        """
        state = self._state()
        snapshot_df = row_filter(self._snapshot(state))
        if not state.changes:
            return snapshot_df.select(self.schema.names)
        changes_df = self._changes(state)
        versions_df = self._last_changes(changes_df)
        unchanged_df = self._match(state, snapshot_df, versions_df, "left_anti")
        return unchanged_df.union(
            self._present(self._written_in(row_filter(changes_df), versions_df))
        )

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Look up the current rows for the keys in ``keys_df``, joining the snapshot only once."""
        state = self._state()
        requested_df = keys_df.select(self.key)
        if not state.changes:
            return self._match(
                state, self._snapshot(state), requested_df.distinct(), "left_semi"
            )
        changes_df = self._changes(state)
        all_keys_df = changes_df.select(*self.key, "_number").union(
            requested_df.select("*", F.lit(0))
        )
        versions_df = all_keys_df.groupBy(self.key).agg(
            F.max("_number").alias("_number"), (F.min("_number") == 0).alias("_asked")
        )
        unchanged_keys_df = versions_df.filter("_number = 0")
        unchanged_df = self._match(
            state, self._snapshot(state), unchanged_keys_df, "left_semi"
        )
        return unchanged_df.union(
            self._present(self._written_in(changes_df, versions_df.filter("_asked")))
        )

    def read_with_replaced(self) -> DataFrame:
        """Return the current rows plus any superseded rows not yet compacted, avoiding a join."""
        state = self._state()
        snapshot_df = self._snapshot(state).select(self.schema.names)
        return (
            snapshot_df.union(self._present(self._changes(state)))
            if state.changes
            else snapshot_df
        )

    def overwrite(self, df: DataFrame) -> None:
        """Replace the entire table with ``df``."""
        df = df.select(self._columns())
        name = _generate_unique_name("snapshot")
        bucket_spec = None
        if fits_broadcast(df):
            df.write.parquet((self._root / name).path)
        else:
            bucket_spec = BucketSpec.write(df, self.key, self._root / name)
        self._record(
            self._state()._replace(snapshot=name, bucketing=bucket_spec, changes=())
        )

    def upsert(
        self,
        df: DataFrame,
        remove_if: Column | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically insert or replace the rows for every key in ``df``.

        Rows matching ``remove_if`` are tombstones that delete their key's existing rows. Streaming
        callers pass ``batch_id`` so that a batch replayed after a restart is applied only once.
        """
        state = self._state()
        if batch_id is not None:
            if batch_id <= state.last_batch:
                return
            state = state._replace(last_batch=batch_id)
        is_removed = (
            F.lit(False) if remove_if is None else F.coalesce(remove_if, F.lit(False))
        )
        changes_df = df.select(*self._columns(), is_removed.alias("_removed"))
        if state.snapshot is None:
            self._record(
                state._replace(
                    snapshot=self._write(self._present(changes_df), "snapshot")
                )
            )
            return
        state = state._replace(
            changes=[*state.changes, self._write(changes_df, "changes")]
        )
        self._record(state)
        if len(state.changes) >= self.compact_after:
            self._tidy(state)

    def compact(self) -> None:
        """Merge the change sets into a new snapshot that any Parquet reader can read directly."""
        self.overwrite(self.read())

    def publish(self, namespace: Namespace, name: str, columns: Sequence[str]) -> None:
        """Expose the current table version as ``name`` in the catalog without copying the data."""
        if len((state := self._state()).changes) > 1:
            self._tidy(state)
            state = self._state()
        snapshot = self._root / state.snapshot
        select_list = ", ".join(map(quoted_name, columns))
        if state.bucketing:
            snapshot_table = table_name(snapshot)
            keys_sql = state.bucketing.slots_sql()
            hint = "/*+ SHUFFLE_HASH(changed) */"
            join_condition = f"stored.{SLOT} = changed.{SLOT}"
            setup = [state.bucketing.registration(snapshot, self.schema)]
        else:
            snapshot_table = quoted_name("parquet", snapshot.absolute)
            keys_sql = "*"
            hint = ""
            setup = []
            key_names = map(quoted_name, self.key)
            join_condition = " AND ".join(
                f"stored.{name} <=> changed.{name}" for name in key_names
            )

        query = f"SELECT {select_list} FROM {snapshot_table}"
        for folder in state.changes:
            changes_table = quoted_name("parquet", (self._root / folder).absolute)
            changed_keys_sql = f"SELECT DISTINCT {', '.join(map(quoted_name, self.key))} FROM {changes_table}"
            query = f"""
                SELECT {hint} {select_list} FROM {snapshot_table} stored
                LEFT ANTI JOIN (SELECT {keys_sql} FROM ({changed_keys_sql})) changed ON {join_condition}
                UNION ALL SELECT {select_list} FROM {changes_table} WHERE NOT _removed"""
        namespace.redirect(name, self._root.absolute, query, setup)

    def is_published(self, namespace: Namespace, name: str) -> bool:
        """Return whether the catalog entry ``name`` points to any version of this table."""
        return self.exists() and namespace.store_of(name) == self._root.absolute

    def superseded_folders(self) -> list[str]:
        """List the folders not referenced by the current version, for a retention job to delete."""
        state = self._state()
        unreferenced = set(self._root.child_names()) - {state.snapshot, *state.changes}
        return [
            (self._root / name).path
            for name in sorted(unreferenced)
            if name[0].isalnum()
        ]

    def _tidy(self, state: _TableState) -> None:
        """Merge the change sets into one, or into the snapshot if they reach the size threshold."""
        changed_bytes = sum((self._root / name).size() for name in state.changes)
        if (
            changed_bytes
            >= _REWRITE_RATIO_THRESHOLD * (self._root / state.snapshot).size()
        ):
            self.compact()
            return
        changes_df = self._changes(state)
        merged_df = self._written_in(changes_df, self._last_changes(changes_df))
        self._record(state._replace(changes=[self._write(merged_df, "merged")]))

    def _columns(self) -> list[Column]:
        return [F.col(field.name).cast(field.dataType) for field in self.schema]

    def _state(self) -> _TableState:
        state = _TableState(**self._state_file.read())
        return state._replace(
            bucketing=state.bucketing and BucketSpec(*state.bucketing)
        )

    def _record(self, state: _TableState) -> None:
        self._state_file.write(state._asdict())

    def _snapshot(self, state: _TableState) -> DataFrame:
        if state.snapshot is None:
            return create_empty_df(self.spark, self.schema)
        if state.bucketing:
            return state.bucketing.read(
                self.spark, self._root / state.snapshot, self.schema
            )
        return self.spark.read.schema(self.schema).parquet(
            f"{self._root.path}/{state.snapshot}"
        )

    def _changes(self, state: _TableState) -> DataFrame:
        """Read all change sets with their ``_removed`` flag and 1-based version ``_number``."""
        reader = self.spark.read.schema(
            build_schema(self.schema, _removed=BooleanType())
        )
        change_dfs = [
            reader.parquet(f"{self._root.path}/{name}").withColumn(
                "_number", F.lit(version)
            )
            for version, name in enumerate(state.changes, 1)
        ]
        return reduce(DataFrame.union, change_dfs)

    def _last_changes(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy(self.key).agg(F.max("_number").alias("_number"))

    def _written_in(self, changes_df: DataFrame, versions_df: DataFrame) -> DataFrame:
        """Return each key's rows from the change set version specified in ``versions_df``."""
        matched_df = lookup_join(
            changes_df,
            versions_df,
            [*self.key, "_number"],
            "left_semi",
            nulls_match=True,
        )
        return matched_df.select(*self.schema.names, "_removed")

    def _present(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter("NOT _removed").select(self.schema.names)

    def _match(
        self, state: _TableState, snapshot_df: DataFrame, keys_df: DataFrame, how: str
    ) -> DataFrame:
        if state.bucketing:
            return state.bucketing.join(snapshot_df, keys_df, how).select(
                self.schema.names
            )
        joined_df = lookup_join(snapshot_df, keys_df, self.key, how, nulls_match=True)
        return joined_df.select(self.schema.names)

    def _write(self, df: DataFrame, suffix: str) -> str:
        name = _generate_unique_name(suffix)
        df.write.parquet(f"{self._root.path}/{name}")
        return name


def _generate_unique_name(suffix: str) -> str:
    return f"{uuid4().hex[:16]}-{suffix}"
