"""A warehouse of Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before its replacement exists. Here every write is an
ordinary Parquet write to a new folder, and a job commits by adding a small manifest that lists
each table's folders. A job that fails partway therefore leaves no changes visible to readers and
can safely be rerun.
"""

import json
import threading
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallhouse.operators.joins import anti_join, union_all
from stallhouse.operators.sieve import (
    hash_keys,
    build_bloom_filter,
    split_by_bloom_filter,
)
from stallhouse.session import TABLE_CODEC
from stallhouse.storage.files import HadoopFileSystem

# A table's name prefix determines its layer, and therefore its folder.
LAYERS = {
    "raw": "raw",
    "stg": "staging",
    "dim": "warehouse",
    "fact": "warehouse",
    "mart": "mart",
    "audit": "audit",
    "quarantine": "quarantine",
}
# All other tables hold internal job state.
STATE_LAYER = "state"

MANIFESTS = "manifests"

# Once a table has this many patches, the next upsert first compacts them into one.
MAX_PATCHES = 12

_publish_lock = threading.Lock()


class ConcurrentWriteError(Exception):
    """Another job published the same table while this one was running."""


def get_layer(table_name: str) -> str:
    """Return the layer that a table belongs to."""
    return LAYERS.get(table_name.partition("_")[0], STATE_LAYER)


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry. Rows in a patch supersede all earlier rows with the same key.

    `version` changes whenever the rows may have changed.
    """

    columns: dict[str, str]
    folders: list[str]
    patches: list[str] = field(default_factory=list)
    patch_key: list[str] = field(default_factory=list)
    version: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    @property
    def is_partitioned(self) -> bool:
        """Whether the table's partitions can be overwritten individually."""
        return all("/part=" in folder for folder in self.folders)


class Snapshot(Mapping[str, DataFrame]):
    """The tables and job progress `markers` as of one manifest."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: dict[str, StoredTable],
        markers: dict,
    ):
        self.spark = spark
        self.root = root
        self.tables = tables
        self.markers = markers

    def _read(self, columns: Mapping[str, str], *folders: str) -> DataFrame:
        schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
        paths = [
            path if urlparse(path).scheme else f"{self.root}/{path}" for path in folders
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _patched_rows(self, table: StoredTable) -> DataFrame:
        """Return the rows for each patched key from the latest patch that contains it.

        A patch holds one row per key, or per version of a key, which keeps window partitions small.
        """
        if len(table.patches) == 1:
            return self._read(table.columns, *table.patches)
        patches = union_all(
            self._read(table.columns, patch).withColumn("_patch", F.lit(patch_index))
            for patch_index, patch in enumerate(table.patches)
        )
        latest_patch = F.max("_patch").over(Window.partitionBy(*table.patch_key))
        return (
            patches.withColumn("_last", latest_patch)
            .filter("_patch = _last")
            .drop("_patch", "_last")
        )

    def versions(self, names: Sequence[str]) -> list[str]:
        """Return the version IDs of the named tables that exist, for change detection."""
        return [self.tables[name].version for name in names if name in self]

    def with_replaced_rows(self, name: str) -> DataFrame:
        """Read a table including rows superseded by upserts, avoiding the merge-on-read join."""
        table = self.tables[name]
        return self._read(table.columns, *table.folders, *table.patches)

    def __getitem__(self, name: str) -> DataFrame:
        table = self.tables[name]
        df = self._read(table.columns, *table.folders)
        if not table.patches:
            return df
        key_cols = table.patch_key
        patches = self._read(table.columns, *table.patches)
        dfs = [self._patched_rows(table)]
        if get_layer(name) == "raw":
            # Raw patches soon get too large to broadcast; prefilter to avoid a full shuffle per read.
            df, unpatched_df = split_by_bloom_filter(
                df, build_bloom_filter(hash_keys(patches, key_cols)), key_cols
            )
            dfs.append(unpatched_df)
        return union_all([anti_join(df, patches, *key_cols), *dfs])

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)


class Commit(Snapshot):
    """A writable snapshot. It reads its own writes, which are invisible to others until published.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot):
        super().__init__(base.spark, base.root, dict(base.tables), dict(base.markers))
        self.base = base
        self.started_at = datetime.now(timezone.utc)

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        folder = f"{get_layer(name)}/{name}/{self.started_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        writer = df.write.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{folder}", compression=TABLE_CODEC)
        return folder

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with `df`. Like `append` and `upsert`, return the rows as stored."""
        self.tables[name] = StoredTable(
            dict(df.dtypes), [self._write(name, df, *partition_by)]
        )
        return self[name]

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed. New columns are null for existing rows."""
        if name not in self:
            return self.replace(name, df)
        if self.tables[name].patches:
            self.compact(name)
        table = self.tables[name]
        folder = self._write(name, df)
        columns = table.columns | dict(df.dtypes)
        self.tables[name] = StoredTable(columns, [*table.folders, folder])
        return self._read(columns, folder)

    def upsert(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Replace all rows matching the non-null keys in `df`, writing only `df` as a patch."""
        if name not in self:
            return self.replace(name, df)
        table = self.tables[name]
        if table.patches and table.patch_key != list(key_cols):
            raise ValueError(
                f"{name} is merged by {table.patch_key}, not by {list(key_cols)}"
            )
        patches = table.patches
        if len(patches) >= MAX_PATCHES:
            patches = [self._write(name, self._patched_rows(table))]
        columns = table.columns | dict(df.dtypes)
        patch = self._write(name, df)
        self.tables[name] = StoredTable(
            columns, table.folders, [*patches, patch], list(key_cols)
        )
        return self._read(columns, patch)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition: Column,
        only: Collection[int] | None = None,
    ) -> None:
        """Write one folder per integer `partition` value, overwriting all or just those in `only`.

        An overwritten partition with no rows in `df` is dropped.
        """
        retained_folders = []
        if only is not None:
            if not self.tables[name].is_partitioned:
                raise ValueError(f"{name} is not stored in partitions")
            replaced_suffixes = tuple(f"/part={value}" for value in only)
            retained_folders = [
                folder
                for folder in self.tables[name].folders
                if not folder.endswith(replaced_suffixes)
            ]
        rebalanced_df = df.withColumn("part", partition).hint("rebalance", "part")
        folder = self._write(name, rebalanced_df, "part")
        partition_dirs = HadoopFileSystem(self.spark, self.root).names(
            f"{self.root}/{folder}"
        )
        new_folders = [f"{folder}/{partition_dir}" for partition_dir in partition_dirs]
        self.tables[name] = StoredTable(dict(df.dtypes), retained_folders + new_folders)

    def compact(self, name: str) -> None:
        """Rewrite a table's appends and patches as one folder of evenly sized files."""
        folder = self._write(name, self[name].hint("rebalance"))
        self.tables[name] = replace(
            self.tables[name], folders=[folder], patches=[], patch_key=[]
        )

    def link(self, name: str, path: str, columns: Mapping[str, str]) -> None:
        """Register external Parquet data as the table's entire contents, without copying it."""
        self.tables[name] = StoredTable(
            dict(columns), [HadoopFileSystem(self.spark, path).qualified(path)]
        )


class Warehouse:
    """A warehouse folder on any file system that Spark can write to, created on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.qualified(root)

    def _latest(self) -> tuple[int, Snapshot]:
        """Return the latest manifest's sequence number and snapshot."""
        path = self.files.last_match(f"{self.root}/{MANIFESTS}/*.json")
        if path is None:
            return 0, Snapshot(self.spark, self.root, {}, {})
        manifest = json.loads(self.files.read(path))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return manifest["number"], Snapshot(
            self.spark, self.root, tables, manifest["markers"]
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all published tables, isolated from later commits."""
        return self._latest()[1]

    def table(self, name: str) -> DataFrame:
        """Read the latest published version of a table."""
        return self.snapshot()[name]

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Atomically publish all writes made in the block, or none if it raises."""
        commit = Commit(self.snapshot())
        yield commit
        with _publish_lock:
            sequence, latest = self._latest()
            tables = _apply_diff(latest.tables, commit.base.tables, commit.tables)
            markers = _apply_diff(latest.markers, commit.base.markers, commit.markers)
            if (tables, markers) != (latest.tables, latest.markers):
                entries = {name: asdict(table) for name, table in tables.items()}
                manifest_json = json.dumps(
                    {"number": sequence + 1, "tables": entries, "markers": markers}
                )
                self.files.create(
                    f"{self.root}/{MANIFESTS}/{sequence + 1:012d}.json", manifest_json
                )


def _apply_diff(latest: dict, before: dict, after: dict) -> dict:
    """Apply the changes from `before` to `after` on top of `latest`, raising on write conflicts."""
    changed = {name for name in after if before.get(name) != after[name]}
    conflicts = sorted(name for name in changed if latest.get(name) != before.get(name))
    if conflicts:
        raise ConcurrentWriteError(
            f"Changed by another job meanwhile: {', '.join(conflicts)}"
        )
    return latest | {name: after[name] for name in sorted(changed)}
