"""Table storage: Parquet directories registered in the session catalog.

Tables are plain Parquet folders, optionally exposed as ``layer.table`` external tables. The
writer validates columns before writing, enforces the table schema on appends, lays files out
by partition columns, and appends an audit row per write. Replacing a table that a plan also
reads (merges, compaction) always goes through a staged copy, so the old files stay readable
until the new ones are complete. This assumes one writer per table at a time.
"""

from ledgerline.tables.audit import WriteAudit, recent_writes
from ledgerline.tables.storage import Warehouse, data_files, has_data, path_exists
from ledgerline.tables.writer import (
    MissingColumnsError,
    SchemaMismatchError,
    compact_table,
    export_extract,
    export_parquet,
    read_table,
    register_table,
    replace_table,
    require_columns,
    snapshot_table,
    stage,
    write_table,
)

__all__ = [
    "MissingColumnsError",
    "SchemaMismatchError",
    "Warehouse",
    "WriteAudit",
    "compact_table",
    "data_files",
    "export_extract",
    "export_parquet",
    "has_data",
    "path_exists",
    "read_table",
    "recent_writes",
    "register_table",
    "replace_table",
    "require_columns",
    "snapshot_table",
    "stage",
    "write_table",
]
