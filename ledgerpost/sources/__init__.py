"""Input sources: Parquet, a catalog, a relational database, or directories of raw files."""

from ledgerpost.sources.billing import billing_tables
from ledgerpost.sources.database import Database
from ledgerpost.sources.folders import LogFolder, StatementFolder
from ledgerpost.sources.tables import (
    Catalog,
    Parquet,
    Source,
    Stored,
    has_table,
    read_table,
    read_tables,
    stream_table,
)

__all__ = [
    "Catalog",
    "Database",
    "LogFolder",
    "Parquet",
    "Source",
    "StatementFolder",
    "Stored",
    "billing_tables",
    "has_table",
    "read_table",
    "read_tables",
    "stream_table",
]
