"""Reading the input tables and writing reports and stored tables."""

from marketlens.sources.readers import (
    import_purchases,
    load_tables,
    read_hour_windows,
    read_merchants,
    read_merchants_csv,
    read_purchases,
)
from marketlens.sources.schemas import (
    HOUR_WINDOWS_SCHEMA,
    MERCHANTS_SCHEMA,
    PURCHASES_SCHEMA,
    SchemaError,
    conform,
)
from marketlens.sources.sinks import (
    new_work_dir,
    shared_dir,
    write_csv_report,
    write_merchants_csv,
    write_table,
)

__all__ = [
    "HOUR_WINDOWS_SCHEMA",
    "MERCHANTS_SCHEMA",
    "PURCHASES_SCHEMA",
    "SchemaError",
    "conform",
    "import_purchases",
    "load_tables",
    "new_work_dir",
    "read_hour_windows",
    "read_merchants",
    "read_merchants_csv",
    "read_purchases",
    "shared_dir",
    "write_csv_report",
    "write_merchants_csv",
    "write_table",
]
