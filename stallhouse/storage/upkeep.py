"""Warehouse maintenance: compact fragmented tables and find unreferenced paths."""

from functools import partial

from stallhouse.session import run_in_parallel
from stallhouse.storage.audit import RUN_EVENTS_TABLE, logged_run
from stallhouse.storage.warehouse import (
    LAYERS,
    MANIFESTS,
    STATE_LAYER,
    StoredTable,
    Warehouse,
)


def _is_fragmented(table: StoredTable) -> bool:
    return len(table.folders) + len(table.patches) > 1 and not table.is_partitioned


def compact(warehouse: Warehouse) -> list[str]:
    """Compact the tables fragmented by appends or upserts and return their names.

    Compaction does not change any rows, so downstream tables do not need to be rebuilt.
    """
    with logged_run(warehouse, "compact"), warehouse.commit() as commit:
        names = sorted(
            name for name, table in commit.tables.items() if _is_fragmented(table)
        )
        run_in_parallel(
            warehouse.spark, [partial(commit.compact, name) for name in names]
        )
    return names


def find_unused_paths(warehouse: Warehouse) -> list[str]:
    """Return folders left by replaced tables or aborted jobs, and all manifests but the latest.

    Nothing is deleted here: only the operator knows when no job or reader is still using them.
    """
    referenced_paths = {
        folder.partition("/part=")[0]
        for table in warehouse.snapshot().tables.values()
        for folder in (*table.folders, *table.patches)
    }
    root = warehouse.root
    list_dir = warehouse.files.names
    data_paths = [
        f"{layer}/{table}/{write_dir}"
        for layer in sorted({*LAYERS.values(), STATE_LAYER})
        for table in list_dir(f"{root}/{layer}")
        if table != RUN_EVENTS_TABLE
        for write_dir in list_dir(f"{root}/{layer}/{table}")
    ]
    old_manifests = [
        f"{MANIFESTS}/{name}" for name in list_dir(f"{root}/{MANIFESTS}")[:-1]
    ]
    return [
        f"{root}/{path}"
        for path in (*data_paths, *old_manifests)
        if path not in referenced_paths
    ]
