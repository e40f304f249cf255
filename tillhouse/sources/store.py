"""A Parquet table store with atomic multi-table commits.

Overwriting four tables in sequence leaves the warehouse inconsistent if the job fails partway. Instead, data
is always written to new directories and becomes visible only when a numbered manifest listing every table's
directories is renamed into place. Readers use the highest-numbered manifest. Existing data is never modified
or deleted, so a failed job can safely be rerun.

    <location>/releases/000000007.json
    <location>/data/dim_customer-<random>/*.parquet
    <location>/data/fact_orders-<random>/part=202103/*.parquet

A store supports one writer at a time. If the release number already exists, the commit fails with no visible changes.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillhouse.operators.layout import conform_to_schema, empty_table
from tillhouse.schemas import WAREHOUSE_SCHEMAS
from tillhouse.session import run_in_parallel
from tillhouse.sources.files import SharedPath, escape_glob
from tillhouse.warehouse import Warehouse

# The fact table is partitioned by order month.
_PARTITION_EXPRESSIONS = {"fact_orders": "coalesce(date_key div 100, 0)"}


class MissingTableError(LookupError):
    """The requested table, or the store itself, does not exist."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed a release after this job read the store."""


@dataclass(frozen=True)
class StoredTable:
    """A table's definition and its Parquet data directories.

    If set, `split_by` is a low-cardinality integer SQL expression, and each directory written holds one partition.
    """

    schema: StructType
    folders: tuple[str, ...] = ()
    split_by: str | None = None

    def to_entry(self, location: str) -> dict[str, Any]:
        """Serialize to a manifest entry. Paths inside the store are relative so that the store can be moved."""
        folders = [folder.removeprefix(f"{location}/") for folder in self.folders]
        return {
            "schema": self.schema.jsonValue(),
            "folders": folders,
            "split_by": self.split_by,
        }

    @classmethod
    def from_entry(cls, entry: Mapping[str, Any], location: str) -> StoredTable:
        """Deserialize a manifest entry from `to_entry`, resolving relative paths against `location`."""
        folders = (
            folder if urlsplit(folder).scheme else f"{location}/{folder}"
            for folder in entry["folders"]
        )
        return cls(
            StructType.fromJson(entry["schema"]), tuple(folders), entry["split_by"]
        )


@dataclass(frozen=True)
class Release:
    """An immutable snapshot of a store. Publishing returns the next release."""

    spark: SparkSession
    location: str
    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Read a table from this release."""
        if name not in self.tables:
            raise MissingTableError(
                f"There is no table {name} in the store at {self.location}."
            )
        return self._read(name, self.tables[name].folders)

    def written_since(self, base_release: Release, name: str) -> DataFrame:
        """Read the rows written to a table after `base_release`, without scanning older data."""
        base_folders = set(base_release.tables[name].folders)
        return self._read(
            name,
            [
                folder
                for folder in self.tables[name].folders
                if folder not in base_folders
            ],
        )

    def parts_of(self, name: str, df: DataFrame) -> list[int]:
        """Return the distinct partition values of `df` under the table's partition expression."""
        return [
            partition
            for (partition,) in df.select(expr(self.tables[name].split_by))
            .distinct()
            .collect()
        ]

    def take_out(
        self, name: str, partitions: Iterable[int]
    ) -> tuple[Release, DataFrame]:
        """Detach partitions from a table so that only they need to be read or rewritten.

        Returns a copy of this release without those partitions, and their rows. Appending the updated rows to that
        copy overwrites the partitions atomically. Adopted data is not yet partitioned, so it matches every partition.
        """
        table = self.tables[name]
        suffixes = tuple(f"/part={partition}" for partition in partitions)
        selected = [
            path
            for path in table.folders
            if path.endswith(suffixes) or suffixes and "/part=" not in path
        ]
        rest = StoredTable(
            table.schema,
            tuple(sorted(set(table.folders) - set(selected))),
            table.split_by,
        )
        return Release(
            self.spark, self.location, self.number, {**self.tables, name: rest}
        ), self._read(name, selected)

    def warehouse(self) -> Warehouse:
        """Read all four warehouse tables from this release."""
        return Warehouse(**{name: self.table(name) for name in WAREHOUSE_SCHEMAS})

    def define(
        self, schemas: Mapping[str, StructType], split_by: str | None = None
    ) -> Release:
        """Create an empty table for each schema, leaving existing tables unchanged."""
        return self._add_absent(
            {
                name: StoredTable(schema, (), split_by)
                for name, schema in schemas.items()
            }
        )

    def adopt(self, paths: Mapping[str, str]) -> Release:
        """Register external Parquet data for any missing warehouse tables, without copying or modifying it."""
        folders = {
            name: SharedPath(self.spark, path).qualified()
            for name, path in paths.items()
        }
        tables = {
            name: StoredTable(
                WAREHOUSE_SCHEMAS[name],
                (folders[name],),
                _PARTITION_EXPRESSIONS.get(name),
            )
            for name in paths
        }
        return self._add_absent(tables)

    def publish(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        keep_others: bool = True,
    ) -> Release:
        """Overwrite some tables and append to others in a single atomic commit.

        The four warehouse tables always use their declared schemas, and appended rows are conformed to the target's.
        If `keep_others` is false, the new release contains only the tables written by this call.
        """
        write_tasks = {}
        for name, df in (replace or {}).items():
            new_table = StoredTable(
                WAREHOUSE_SCHEMAS.get(name, df.schema),
                (),
                _PARTITION_EXPRESSIONS.get(name),
            )
            write_tasks[name] = partial(self._extend, name, new_table, df)
        for name, df in (append or {}).items():
            write_tasks[name] = partial(self._extend, name, self.tables[name], df)
        written_tables = dict(
            zip(write_tasks, run_in_parallel(self.spark, *write_tasks.values()))
        )
        return self._commit(
            {**self.tables, **written_tables} if keep_others else written_tables
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories from earlier releases and failed jobs, for retention cleanup."""
        referenced = {
            folder.partition("/part=")[0]
            for table in self.tables.values()
            for folder in table.folders
        }
        data_dir = f"{self.location}/data"
        return sorted(
            {
                f"{data_dir}/{name}"
                for name in SharedPath(self.spark, data_dir).child_names()
            }
            - referenced
        )

    def _add_absent(self, tables: Mapping[str, StoredTable]) -> Release:
        return (
            self
            if tables.keys() <= self.tables.keys()
            else self._commit({**tables, **self.tables})
        )

    def _extend(self, name: str, table: StoredTable, df: DataFrame) -> StoredTable:
        path = f"{self.location}/data/{name}-{uuid4().hex}"
        df = conform_to_schema(df, table.schema)
        if table.split_by is None:
            df.write.parquet(path)
            return StoredTable(table.schema, (*table.folders, path))
        partitioned_df = df.withColumn(
            "part", expr(table.split_by)
        ).sortWithinPartitions("part", df.columns[0])
        partitioned_df.write.parquet(path, partitionBy="part")
        subdirs = sorted(
            child
            for child in SharedPath(self.spark, path).child_names()
            if child.startswith("part=")
        )
        return StoredTable(
            table.schema,
            (*table.folders, *(f"{path}/{subdir}" for subdir in subdirs)),
            table.split_by,
        )

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = self.tables[name].schema
        if not folders:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(escape_glob, folders))

    def _commit(self, tables: Mapping[str, StoredTable]) -> Release:
        number = self.number + 1
        manifest = {
            name: table.to_entry(self.location) for name, table in tables.items()
        }
        temp_path = SharedPath(
            self.spark, f"{self.location}/releases/{uuid4().hex}.draft"
        )
        temp_path.create_text(json.dumps(manifest))
        if not temp_path.rename_to_new(
            _release_manifest_path(self.spark, self.location, number)
        ):
            raise ConcurrentWriteError(
                f"Release {number} of {self.location} already exists."
            )
        return Release(self.spark, self.location, number, tables)


def _release_manifest_path(
    spark: SparkSession, location: str, number: int
) -> SharedPath:
    return SharedPath(spark, f"{location}/releases/{number:09d}.json")


def open_store(spark: SparkSession, location: str) -> Release:
    """Return the latest release of the store at `location`, or an empty release if none exists."""
    location = SharedPath(spark, location).qualified()
    file_names = SharedPath(spark, f"{location}/releases").child_names()
    number = max(
        (
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ),
        default=0,
    )
    if number == 0:
        return Release(spark, location)
    manifest = json.loads(_release_manifest_path(spark, location, number).read_text())
    tables = {
        name: StoredTable.from_entry(entry, location)
        for name, entry in manifest.items()
    }
    return Release(spark, location, number, tables)
