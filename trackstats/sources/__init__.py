"""Where data comes from and goes to: landing export lines and the table store."""

from trackstats.sources.exports import (
    check_lines,
    data_lines,
    read_csv_records,
    read_export_lines,
    typed_records,
    validate_lines,
)
from trackstats.sources.store import CatalogStore, JdbcStore, ParquetStore, TableStore

__all__ = [
    "CatalogStore",
    "check_lines",
    "JdbcStore",
    "ParquetStore",
    "TableStore",
    "data_lines",
    "read_csv_records",
    "read_export_lines",
    "typed_records",
    "validate_lines",
]
