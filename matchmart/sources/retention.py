"""Find unreferenced warehouse data. Deleting it is left to the storage administrator."""

from collections.abc import Iterator

from matchmart.sources.warehouse import Warehouse


def unused_folders(warehouse: Warehouse) -> list[str]:
    """List the table folders and replaced partitions that the latest version does not reference.

    Older snapshots and unpublished loads may still use them, so call this only when none is active.
    """
    referenced_paths = warehouse.snapshot().paths()
    ancestors = {
        path[:i]
        for path in referenced_paths
        for i, char in enumerate(path)
        if char == "/"
    }

    def find_unused(folder: str) -> Iterator[str]:
        for name in warehouse.files.names(warehouse.locate(folder)):
            if (path := f"{folder}/{name}") in ancestors:
                yield from find_unused(path)
            elif path not in referenced_paths:
                yield warehouse.locate(path)

    tables = warehouse.files.names(f"{warehouse.root}/tables")
    return [path for table in tables for path in find_unused(f"tables/{table}")]
