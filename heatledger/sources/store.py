"""Parquet tables with merge-on-read upserts and atomic multi-table commits.

Plain Parquet has no MERGE, and a directory cannot be overwritten while it is being read. Every write
therefore goes to a new directory, and a versioned commit file lists the directories of each table::

    <root>/_commits/00000003.json
    <root>/trend_readings/<id>/units    keys of the series-days affected by an upsert
    <root>/trend_readings/<id>/held     for large upserts, the subset that exists in older directories
    <root>/trend_readings/<id>/rows     all rows of the affected series-days after the merge

An upsert rewrites only the affected *units*, groups of rows that are replaced together; for readings, a
unit is one day of one series. The merged table is that patch plus the unaffected units of older
directories. Late readings and new alias points affect nearly every date, so overwriting date partitions
would rewrite the whole table every night.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from heatledger.functions.clock import month_start
from heatledger.operators.joins import KeySet
from heatledger.operators.layout import repartition_by_date_range
from heatledger.operators.upsert import insert_rows, merge_rows
from heatledger.schemas import INPUT_TABLES, Table
from heatledger.settings import require
from heatledger.sources.files import HadoopFileSystem
from heatledger.sources.tables import TableFolder, TableSource
from heatledger.sources.workspace import (
    default_settings,
    write_and_measure,
    write_and_read,
)

# Each patch adds a join on read, so the newest patches are compacted into one above this limit.
MAX_PATCHES = 8

# A reading takes 3 bytes in Parquet but 100 in the shuffle buffer, so larger input splits would spill.
_COMPACTION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer committed first. Reopen the store and retry."""


class Patch(NamedTuple):
    """Paths to an upsert's rows and replaced unit keys, with statistics on the affected units in ``extent``.

    Units that do not exist in older directories may be omitted from the keys. ``extent["listed"]`` then
    holds the size in bytes of the remaining keys.
    """

    rows: str
    units: str
    extent: dict[str, Any]

    def may_hold(self, keys: KeySet) -> bool:
        patch_months = set(self.extent.get("months", "").split())
        key_months = set(keys.months.split())
        return (
            not patch_months
            or not key_months
            or not patch_months.isdisjoint(key_months)
        )


# Data directories, paired with the later patches that supersede some of their units.
Layer = tuple[Sequence[str], Sequence[Patch]]


class Store(TableSource):
    """A snapshot of the tables under ``root`` at the latest commit, plus this instance's uncommitted writes.

    Writes are invisible to other readers until :meth:`commit`. Files are never modified or deleted, so
    previously read DataFrames stay valid.
    """

    def __init__(self, spark: SparkSession, root: str, known_version: int = 0) -> None:
        require(store_folder=root)
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.absolute("")
        self.version = known_version or int(
            (self._files.last_match("_commits/*.json") or "0").removesuffix(".json")
        )
        while self._files.exists(_commit_file(self.version + 1)):
            self.version += 1
        state = (
            json.loads(self._files.read_text(_commit_file(self.version)))
            if self.version
            else {}
        )
        self._bases: dict[str, list[str]] = state.get("bases", {})
        self._patches = {
            name: [Patch(*item) for item in items]
            for name, items in state.get("patches", {}).items()
        }
        self.progress: dict[str, Any] = state.get("progress", {})

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        root: str,
        input_folder: str,
        tables: Sequence[Table] = INPUT_TABLES,
    ) -> Store:
        """Open a store and initialize any missing ``tables`` from ``input_folder``.

        The input is either a directory of ``<table>.parquet`` datasets or another store. Its files are read
        in place, never copied or modified, and must be retained until the table is compacted.
        """
        require(store_folder=root, input_folder=input_folder)
        store = cls(spark, root)
        input_store = cls(spark, input_folder)
        for table in (table for table in tables if not store.has(table)):
            if input_store.has(table):
                store._bases[table.name] = input_store._bases.get(table.name, [])
                store._patches[table.name] = input_store._patches.get(table.name, [])
            elif input_store._files.exists(f"{table.name}.parquet"):
                store.adopt(table, f"{input_store.root}/{table.name}.parquet")
        return store

    def reopen(self) -> Store:
        """Return a new snapshot of the store at the latest commit by any writer."""
        return Store(self.spark, self.root, self.version)

    def has(self, table: Table) -> bool:
        return table.name in self._bases or bool(self._patches.get(table.name))

    def require(self, *tables: Table) -> None:
        """Raise ``FileNotFoundError`` for missing input tables, which would otherwise be read as empty."""
        if missing := [table.name for table in tables if not self.has(table)]:
            raise FileNotFoundError(
                f"neither {self.root} nor its input folder has {', '.join(missing)}"
            )

    def read(
        self, table: Table, only: KeySet | None = None, exact: bool = True
    ) -> DataFrame:
        """Return the current rows of a table, or an empty DataFrame if it was never written.

        Args:
            only: Keys to filter by. Directories for other months are pruned.
            exact: If false, rows for other keys may be included. This saves a shuffle when a join follows.
        """
        df = self._union(table, self._table_layers(table, only), only)
        return (
            only.confirm(df).select(*df.columns) if only is not None and exact else df
        )

    def held_units(self, table: Table, candidate_keys: KeySet) -> DataFrame:
        """Return the candidate unit keys found in any of the table's directories, including in superseded rows."""
        layers = [(paths, []) for paths, _ in self._table_layers(table, candidate_keys)]
        units = (
            self._union(table, layers, candidate_keys).select(*table.unit).distinct()
        )
        return candidate_keys.confirm(units).select(*table.unit)

    def read_input(self, table: Table) -> DataFrame:
        self.require(table)
        return self.read(table)

    def read_patched(self, table: Table) -> DataFrame:
        """Return the current rows of only the units rewritten since the table was last replaced."""
        return self._union(table, _layers(self._patches.get(table.name, [])))

    def unused_folders(self) -> list[str]:
        """List the store's data directories that this version does not reference.

        Running jobs and stores initialized from this one may still need them.
        """
        referenced = {path for paths in self._bases.values() for path in paths}
        referenced |= {
            patch.rows.removesuffix("/rows")
            for patches in self._patches.values()
            for patch in patches
        }
        return [
            path
            for path in self._files.matches("*/" + "[0-9a-f]" * 32)
            if path not in referenced
        ]

    def new_path(self, table: Table) -> str:
        """Return a unique directory path for a table's data files."""
        return f"{self.root}/{table.name}/{uuid.uuid4().hex}"

    def adopt(self, table: Table, path: str) -> None:
        """Register the Parquet files at ``path`` as the table's entire contents."""
        self._bases[table.name], self._patches[table.name] = [path], []

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows, including any extra columns."""
        path = self.new_path(table)
        stored_df = write_and_read(df, path)
        self.adopt(table, path)
        return stored_df

    def replace_by_month(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, partitioned by month and sorted by date within each file.

        Rebalancing lets Spark split a skewed date across tasks and coalesce small dates into one file.
        """
        self._write_by_month(table, df.hint("rebalance", "date_value"))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append to a table that is never upserted and return the stored rows. Empty input leaves no directory."""
        if self._patches.get(table.name):
            raise ValueError(f"{table.name} has been upserted; add to it with upsert")
        with self._files.trial_folder(table.name) as folder:
            stored_df, metrics = write_and_measure(df, folder.path, count=count("*"))
            folder.keep = metrics["count"] > 0
        self._bases.setdefault(table.name, []).extend(
            [folder.path] if folder.keep else []
        )
        return stored_df if folder.keep else stored_df.limit(0)

    def append_new(self, table: Table, df: DataFrame) -> DataFrame:
        """Append only rows whose unit key is not yet in the table, making redelivery idempotent."""
        if self.has(table):
            # The leading unit key column is an increasing id, so the scan can skip nearly all older files.
            recent_df = self.read(table).filter(
                col(table.unit[0]) >= df.select(F.min(table.unit[0])).scalar()
            )
            df = df.join(recent_df, list(table.unit), "left_anti")
        return self.append(table, df)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        overwrite_if: str = "true",
        units: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, into a table using :func:`merge_rows`.

        Args:
            units: A DataFrame containing every unit key in ``df``. If omitted, ``df`` is evaluated an extra time.

        Returns:
            All stored rows of the affected units, with their ``action``.
        """
        if not self.has(table):
            return self.rewrite(
                table, insert_rows(df, table.stored_types, table.measure)
            )
        path = self.new_path(table)
        keys_df, stats = self._write_units(table, df if units is None else units, path)
        affected = KeySet(keys_df, **stats)
        if affected.few:
            merged_df = merge_rows(
                self.read(table, only=affected),
                df,
                table.key,
                overwrite_if,
                table.measure,
            )
            patch = Patch(f"{path}/rows", f"{path}/units", stats)
        else:
            # Rows of new units can skip the merge, and readers have no older rows to filter out for them.
            existing = KeySet.write(self.held_units(table, affected), f"{path}/held")
            candidate_df, new_df = existing.sieve.split(df)
            merged_df = merge_rows(
                self.read(table, only=existing),
                candidate_df,
                table.key,
                overwrite_if,
                table.measure,
            )
            merged_df = merged_df.unionByName(
                insert_rows(new_df, table.stored_types, table.measure)
            )
            patch = Patch(
                f"{path}/rows", f"{path}/held", stats | {"listed": existing.size}
            )
        stored_df = write_and_read(merged_df, patch.rows)
        self._add_patch(table, patch)
        return stored_df

    def rewrite(
        self, table: Table, df: DataFrame, units: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite the entire contents of each unit in ``df`` and return the stored rows.

        Args:
            units: A DataFrame containing the unit keys in ``df``, plus those of any units to delete.
        """
        stored_df, patch = self._write_patch(table, df, units)
        self._add_patch(table, patch)
        return stored_df

    def compact(self, table: Table) -> None:
        """Compact a table into one store directory, partitioned by month if its key includes ``date_value``."""
        if "date_value" in table.key:
            all_versions_df = self._union(
                table, [(paths, []) for paths, _ in self._table_layers(table, None)]
            )
            df = repartition_by_date_range(
                table, self.read(table), dates=all_versions_df
            )
            with default_settings(self.spark, _COMPACTION_SETTINGS):
                self._write_by_month(table, df)
        else:
            self.replace(table, self.read(table).hint("rebalance"))

    def commit(self, progress: dict[str, Any] | None = None) -> None:
        """Atomically commit all pending writes together with the job's progress metadata.

        Raises:
            ConcurrentCommitError: If another writer has committed since this store was opened.
        """
        self.progress |= progress or {}
        state = {
            "bases": self._bases,
            "patches": self._patches,
            "progress": self.progress,
        }
        try:
            self._files.publish_text(
                _commit_file(self.version + 1), json.dumps(state, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"another writer has committed to {self.root}"
            ) from error
        self.version += 1

    def _table_layers(self, table: Table, only: KeySet | None) -> list[Layer]:
        bases, patches = self._bases.get(table.name, []), self._patches.get(
            table.name, []
        )
        if only is not None:
            patches = [patch for patch in patches if patch.may_hold(only)]
        # The first directory may be partitioned, and partition discovery only works if it is read on its own.
        return [(bases[:1], patches), (bases[1:], patches), *_layers(patches)]

    def _read_layer(self, table: Table, layer: Layer, only: KeySet | None) -> DataFrame:
        paths, later_patches = layer
        df = self.spark.read.schema(table.stored_schema).parquet(*paths)
        df = df if only is None else only.candidates(df)
        return self._units(table, later_patches).drop(df) if later_patches else df

    def _union(
        self, table: Table, layers: Sequence[Layer], only: KeySet | None = None
    ) -> DataFrame:
        non_empty_layers = (layer for layer in layers if layer[0])
        layer_dfs = [
            self._read_layer(table, layer, only).selectExpr(*table.stored_types)
            for layer in non_empty_layers
        ]
        if layer_dfs:
            return reduce(DataFrame.union, layer_dfs)
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in table.stored_types.items()
        )
        return self.spark.sql(f"SELECT {null_columns} WHERE false")

    def _units(self, table: Table, patches: Sequence[Patch]) -> KeySet:
        keys_df = self.spark.read.schema(table.unit_schema).parquet(
            *(patch.units for patch in patches)
        )
        return KeySet(
            keys_df,
            sum(patch.extent.get("listed", patch.extent["size"]) for patch in patches),
        )

    def _write_by_month(self, table: Table, df: DataFrame) -> None:
        path = self.new_path(table)
        (
            df.withColumn("month", month_start())
            .sortWithinPartitions(
                "month",
                "date_value",
                *(name for name in table.key if name != "date_value"),
            )
            .write.partitionBy("month")
            .parquet(path)
        )
        self.adopt(table, path)

    def _write_units(
        self, table: Table, df: DataFrame, path: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        units = df.selectExpr(*table.unit).distinct()
        return write_and_measure(units, f"{path}/units", **KeySet.extent(units))

    def _write_patch(
        self, table: Table, df: DataFrame, units: DataFrame | None
    ) -> tuple[DataFrame, Patch]:
        path = self.new_path(table)
        if units is None and table.unit == table.key:
            stored_df, stats = write_and_measure(
                df, path, **KeySet.extent(df.select(*table.unit))
            )
            return stored_df, Patch(path, path, stats)
        stored_df = write_and_read(df, f"{path}/rows")
        _, stats = self._write_units(table, stored_df if units is None else units, path)
        return stored_df, Patch(f"{path}/rows", f"{path}/units", stats)

    def _add_patch(self, table: Table, patch: Patch) -> None:
        patches = self._patches.setdefault(table.name, [])
        if patch.extent["size"]:
            patches.append(patch)
        if len(patches) > MAX_PATCHES:
            recent = patches[
                _compaction_start_index([patch.extent["size"] for patch in patches]) :
            ]
            _, merged = self._write_patch(
                table,
                self._union(table, _layers(recent)),
                self._units(table, recent).keys,
            )
            patches[-len(recent) :] = [merged]


def open_tables(spark: SparkSession, folder: str) -> TableSource:
    """Open ``folder`` as a store if it has commits, otherwise as a directory of ``<table>.parquet`` datasets."""
    store = Store(spark, folder)
    return store if store.version else TableFolder(spark, folder)


def _layers(patches: Sequence[Patch]) -> list[Layer]:
    return [([patch.rows], patches[index + 1 :]) for index, patch in enumerate(patches)]


def _compaction_start_index(sizes: Sequence[int]) -> int:
    """Return the index of the first patch to compact.

    Start with the newest two and extend backwards until a patch exceeds twice the size of all later ones combined.
    """
    start = len(sizes) - 2
    while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
        start -= 1
    return start


def _commit_file(version: int) -> str:
    return f"_commits/{version:08d}.json"
