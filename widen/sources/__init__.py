"""Reading tables and shaping them for the jobs."""

from widen.sources.tables import (
    BANK_TABLES,
    MOVIE_TABLES,
    SCHEMAS,
    read_table,
    read_tables,
    scan_table,
    table_location,
)

__all__ = [
    "BANK_TABLES",
    "MOVIE_TABLES",
    "SCHEMAS",
    "read_table",
    "read_tables",
    "scan_table",
    "table_location",
]
