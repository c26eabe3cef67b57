"""Versioned Parquet storage with atomic multi-table commits.

Parquet cannot be updated in place, and overwriting a directory exposes readers to partial data.
Every write therefore goes to a new directory, and a numbered JSON manifest then lists the current
directories. A run that fails before writing its manifest has no effect. Files are never deleted.

Small upserts and deletes are appended as merge-on-read deltas (*amendments*), which override
older rows with the same key.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.types import StructType

from ledgersync.operators.changes import ChangeSet
from ledgersync.operators.joins import last_per_key
from ledgersync.session import run_concurrently, new_temp_path
from ledgersync.sources.files import HadoopStorage

# Compact this many deltas into one, or into the base table if they exceed this fraction of its rows.
AMENDMENTS_BEFORE_FOLDING = 16
_COMPACTION_THRESHOLD = 0.25


class Snapshot(Mapping[str, DataFrame]):
    """A consistent view of a store's tables and the job metadata (``notes``) saved with them."""

    def __init__(
        self, spark: SparkSession, root: str, tables: dict, notes: dict
    ) -> None:
        self.spark = spark
        self.root = root
        self.tables = tables
        self.notes = notes

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"{self.root} holds no table {name}")
        base_df = self._unamended(name)
        if not self.is_amended(name):
            return base_df
        unchanged_df = base_df.join(
            self._amendments(name), self.tables[name]["key"], "left_anti"
        )
        upserts_df = (
            self._latest_amendments(name).filter(isnotnull("row")).select("row.*")
        )
        return unchanged_df.select(base_df.columns).union(upserts_df)

    def existing(self, *names: str) -> list[DataFrame]:
        """Return the named tables, skipping any that do not exist."""
        return [self[name] for name in names if name in self]

    def is_amended(self, name: str) -> bool:
        """Return whether a table has deltas and must be compacted before other tools can read it."""
        return "amendments" in self.tables[name]

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's base and delta Parquet directories."""
        return self._paths(name, "folders") + self._paths(name, "amendments")

    def _paths(self, name: str, manifest_key: str) -> list[str]:
        return [
            f"{self.root}/tables/{dir_name}"
            for dir_name in self.tables[name].get(manifest_key, [])
        ]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def _unamended(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._schema(name)).parquet(
            *self._paths(name, "folders")
        )

    def _amendments(self, name: str) -> DataFrame:
        row_schema = self._schema(name)
        schema = StructType([row_schema[column] for column in self.tables[name]["key"]])
        reader = self.spark.read.schema(
            schema.add("row", row_schema).add("amendment", "integer")
        )
        return reader.parquet(*self._paths(name, "amendments"))

    def _latest_amendments(self, name: str) -> DataFrame:
        return last_per_key(
            self._amendments(name), self.tables[name]["key"], ["amendment"]
        )


class Transaction(Snapshot):
    """The uncommitted next version of a store. Its writes are visible only to itself."""

    def replace(self, **tables: DataFrame) -> None:
        """Overwrite the contents of the given tables."""
        self._for_each(self._replace, tables)

    def append(self, **tables: DataFrame) -> None:
        """Append rows to tables without rewriting existing data."""
        self._for_each(self._append, tables)

    def amend(self, **change_sets: ChangeSet) -> None:
        """Apply updates, inserts and deletes to existing tables, writing only the changed rows."""
        self._for_each(self._amend, change_sets)

    def forget(self, *names: str) -> None:
        """Drop tables, if they exist, from this and later versions. Their files are retained."""
        for name in names:
            self.tables.pop(name, None)

    def _for_each(
        self, write_fn: Callable[..., None], data_by_table: Mapping[str, object]
    ) -> None:
        run_concurrently(
            self.spark, *(partial(write_fn, *item) for item in data_by_table.items())
        )

    def _replace(self, name: str, rows: DataFrame) -> None:
        dir_name = self._write(name, rows)
        self.tables[name] = {"schema": rows.schema.jsonValue(), "folders": [dir_name]}

    def _append(self, name: str, rows: DataFrame) -> None:
        if name in self:
            self.tables[name]["folders"].append(self._write(name, rows))
        else:
            self._replace(name, rows)

    def _amend(self, name: str, change_set: ChangeSet) -> None:
        self.tables[name]["key"] = list(change_set.key)
        delta_dirs = self.tables[name].setdefault("amendments", [])
        delta_df = change_set.differences(self._schema(name).names)
        delta_dirs.append(
            self._write(name, delta_df.withColumn("amendment", lit(len(delta_dirs))))
        )
        if len(delta_dirs) < AMENDMENTS_BEFORE_FOLDING:
            return
        if (
            self._amendments(name).count()
            > _COMPACTION_THRESHOLD * self._unamended(name).count()
        ):
            self._replace(name, self[name])
        else:
            compacted_df = self._latest_amendments(name).withColumn("amendment", lit(0))
            delta_dirs[:] = [self._write(name, compacted_df)]

    def _write(self, name: str, rows: DataFrame) -> str:
        dir_name = f"{name}-{uuid.uuid4().hex}"
        # Use zstd: all versions are retained, and Snappy cannot compress their many hex GUIDs.
        rows.write.parquet(f"{self.root}/tables/{dir_name}", compression="zstd")
        return dir_name


class Store:
    """The versioned output location of a job or stream. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._storage = HadoopStorage(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store under the session's shared temporary directory."""
        return cls(spark, new_temp_path(spark, label))

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one if there is none."""
        return Snapshot(self.spark, self.root, **self._content(self._latest_number()))

    @contextmanager
    def publish(self) -> Iterator[Transaction]:
        """Yield a transaction and commit its writes atomically, unless the block raises."""
        number = self._latest_number()
        old_manifest = self._content(number)
        new_manifest = copy.deepcopy(old_manifest)
        yield Transaction(self.spark, self.root, **new_manifest)
        if new_manifest != old_manifest:
            self._storage.publish_text(
                self._version_file(number + 1), json.dumps(new_manifest)
            )

    def compact(self) -> None:
        """Rewrite each table fragmented by appends or deltas into a single directory."""
        with self.publish() as txn:
            fragmented_tables = [name for name in txn if len(txn.folders(name)) > 1]
            txn.replace(**{name: txn[name] for name in fragmented_tables})

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed runs, for cleanup while no job runs."""
        snapshot = self.current()
        tables_dir = f"{self.root}/tables"
        referenced_paths = {
            path for name in snapshot for path in snapshot.folders(name)
        }
        names = (
            self._storage.names_in(tables_dir)
            if self._storage.exists(tables_dir)
            else []
        )
        return [
            path
            for name in names
            if (path := f"{tables_dir}/{name}") not in referenced_paths
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.root}/versions/{number:010d}.json"

    def _content(self, number: int) -> dict:
        if not number:
            return {"tables": {}, "notes": {}}
        return json.loads(self._storage.read_text(self._version_file(number)))

    def _latest_number(self) -> int:
        """Find the latest version by exponential search; consecutive numbering avoids a listing."""
        number, step = 0, 1
        while step:
            if self._storage.exists(self._version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number
