"""Table reads and writes: typed scans, versioned tables, line files."""

from lotscope.sources.tables import (
    TableStore,
    path_exists,
    read_table,
    run_folder,
    scan_tables,
    shared_folder,
)
from lotscope.sources.key_files import read_key_set, write_key_set

__all__ = [
    "TableStore",
    "path_exists",
    "read_key_set",
    "read_table",
    "run_folder",
    "scan_tables",
    "shared_folder",
    "write_key_set",
]
