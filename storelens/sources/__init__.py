"""Reading the store's tables and writing new snapshots of them."""

from storelens.sources.store import (
    CUSTOMER_COLUMNS,
    TABLES,
    SchemaMismatch,
    Store,
    load_store,
    new_output_folder,
    read_table,
    shared_folder,
    store_row_counts,
    table_path,
    write_snapshot,
)

__all__ = [
    "CUSTOMER_COLUMNS",
    "TABLES",
    "SchemaMismatch",
    "Store",
    "load_store",
    "new_output_folder",
    "read_table",
    "shared_folder",
    "store_row_counts",
    "table_path",
    "write_snapshot",
]
