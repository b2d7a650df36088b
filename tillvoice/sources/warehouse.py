"""Output destinations: a database in a session catalog, or an external connector."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillvoice.concurrency import run_concurrently
from tillvoice.functions.sql_text import quoted_name, quote_sql_string
from tillvoice.scratch import materialize, scratch_folder
from tillvoice.sources.files import Location, StateFile

# Writes alternate between these two subfolders, so the active version is never overwritten.
_VERSION_SLOTS = ("version-a", "version-b")


@dataclass(frozen=True)
class Namespace:
    """A database in one of the session's catalogs.

    ``table_format`` and ``write_options`` are passed to Spark's writer unchanged. A new table
    version is staged alongside the active one, and the catalog is updated only once the write
    completes.

    Without a metastore, catalog entries are lost when the session ends. Each table's folder
    therefore records its current version, which :meth:`create` re-registers.
    """

    spark: SparkSession
    catalog: str
    database: str
    table_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)

    def create(self, location: str | None = None) -> Namespace:
        """Create the database if it does not exist, at ``location`` or the catalog's default."""
        statement = (
            f"CREATE NAMESPACE IF NOT EXISTS {quoted_name(self.catalog, self.database)}"
        )
        if location is not None:
            statement += f" LOCATION {quote_sql_string(location)}"
        self.spark.sql(statement)
        if (
            self._folder
            and self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        ):
            for name in self._folder.child_names():
                if not self.exists(name):
                    self._register_again(name)
        return self

    def qualified(self, name: str) -> str:
        """Return the fully qualified name of a table or view, quoted for use in SQL."""
        return quoted_name(self.catalog, self.database, name)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Create or replace a table. A failed write leaves the existing table unchanged."""
        self._stage(name, df)()

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace several tables, committing only after all have been staged."""
        for commit in run_concurrently(
            self.spark, [partial(self._stage, *t) for t in tables.items()]
        ):
            commit()

    def forget_previous(self, name: str) -> None:
        """Purge a table's previous version from storage by overwriting it with an empty one."""
        if self._folder:
            self._write_spare(name, self.read(name).limit(0))

    def attach(self, name: str, path: str, schema: StructType | None = None) -> None:
        """Register existing files as an external table without copying them."""
        absolute_path = Location(self.spark.sparkContext, path).absolute
        self.spark.catalog.createTable(
            self.qualified(name), absolute_path, self.table_format, schema
        )

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace a non-materialized view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def redirect(
        self, name: str, store: str, query: str, setup_statements: Sequence[str] = ()
    ) -> None:
        """Replace a table with a view over the files in ``store``, until the next overwrite.

        ``setup_statements`` register the query's sources. Catalogs other than ``spark_catalog``
        cannot reference these files, so the query result is copied into a table instead.
        """
        for statement in setup_statements:
            self.spark.sql(statement)
        if not self._folder:
            self.overwrite(name, self.spark.sql(query))
            return
        self._commit(
            name, {"store": store, "query": query, "setup": list(setup_statements)}
        )

    def store_of(self, name: str) -> str | None:
        """Return the store that a table is redirected to, if any."""
        return self._state(name).read().get("store") if self._folder else None

    @cached_property
    def _folder(self) -> Location | None:
        """The database location, or None for external catalogs, which manage their own storage."""
        if self.catalog != "spark_catalog":
            return None
        database = self.spark.catalog.getDatabase(
            quoted_name(self.catalog, self.database)
        )
        return Location(self.spark.sparkContext, unquote(database.locationUri))

    def _state(self, name: str) -> StateFile:
        return StateFile(self._folder / name)

    def _entry(self, name: str) -> dict:
        """Return the catalog metadata for a table or view, or an empty dict if it is missing."""
        statement = f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON"
        return (
            json.loads(self.spark.sql(statement).collect()[0][0])
            if self.exists(name)
            else {}
        )

    def _stage(self, name: str, df: DataFrame) -> Callable[[], None]:
        """Write ``df`` to a staging location and return a callback that commits it."""
        if self._folder:
            slot = self._write_spare(name, df)
            version = {
                "slot": slot,
                "format": self.table_format,
                "schema": df.schema.jsonValue(),
            }
            return partial(self._commit, name, version)
        writer = (
            materialize(df, "staged").write.format(self.table_format).mode("overwrite")
        )
        return partial(
            writer.options(**self.write_options).saveAsTable, self.qualified(name)
        )

    def _write_spare(self, name: str, df: DataFrame) -> str:
        slot = _VERSION_SLOTS[
            self._entry(name).get("location", "").endswith(f"/{_VERSION_SLOTS[0]}")
        ]
        staging_location = self._folder / name / slot
        staging_location.check_replaceable_by(df)
        writer = df.write.format(self.table_format).options(**self.write_options)
        writer.mode("overwrite").save(staging_location.path)
        return slot

    def _commit(self, name: str, version: dict) -> None:
        self._state(name).write(version)
        self._register(name, version)

    def _register(self, name: str, version: dict) -> None:
        """Register a version, atomically unless the object type, format or schema changes."""
        table = self.qualified(name)
        metadata = self._entry(name)
        object_type = "VIEW" if metadata.get("type") == "VIEW" else "TABLE"
        if "query" in version:
            if metadata and object_type == "TABLE":
                self.spark.sql(f"DROP TABLE {table}")
            self.replace_view(name, version["query"])
            return

        path = (self._folder / name / version["slot"]).absolute
        provider = version["format"]
        schema = StructType.fromJson(version["schema"])
        dtypes = [(column.name, column.dataType.simpleString()) for column in schema]
        if metadata.get("provider") == provider and self.read(name).dtypes == dtypes:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {quote_sql_string(path)}")
            return
        if metadata:
            self.spark.sql(f"DROP {object_type} {table}")
        self.spark.catalog.createTable(
            table, path, provider, schema, **self.write_options
        )

    def _register_again(self, name: str) -> None:
        if version := self._state(name).read():
            for statement in version.get("setup", ()):
                self.spark.sql(statement)
            self._register(name, version)
        elif (self._folder / name / "_SUCCESS").exists():
            self.attach(name, (self._folder / name).path)


@dataclass(frozen=True)
class Connector:
    """A destination outside the session's catalogs, accessed through any Spark data source.

    A table's target is determined entirely by its options. They are passed to the connector
    unchanged, with per-table options overriding shared ones.
    """

    spark: SparkSession
    connector: str
    options: Mapping[str, str]
    table_options: Mapping[str, Mapping[str, str]]

    def qualified(self, name: str) -> str:
        return f"{name} through {self.connector}"

    def read(self, name: str) -> DataFrame:
        return (
            self.spark.read.format(self.connector)
            .options(**self._options_of(name))
            .load()
        )

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite tables, staging all of them first so bad input never reaches the connector."""
        options_per_table = [self._options_of(name) for name in tables]
        staging_tasks = [partial(materialize, df, "staged") for df in tables.values()]
        staged_dfs = run_concurrently(self.spark, staging_tasks)
        for df, options in zip(staged_dfs, options_per_table):
            df.write.format(self.connector).options(**options).mode("overwrite").save()

    def _options_of(self, name: str) -> dict[str, str]:
        if not self.table_options.get(name):
            raise ValueError(f"{name} needs options of its own that say where it goes")
        return {**self.options, **self.table_options[name]}


Destination = Namespace | Connector


def create_scratch_namespace(spark: SparkSession) -> Namespace:
    """Create a scratch database for trial runs that must not modify published tables."""
    namespace = Namespace(
        spark, spark.catalog.currentCatalog(), f"trial_{uuid4().hex[:12]}"
    )
    return namespace.create(scratch_folder(spark, "warehouse"))
