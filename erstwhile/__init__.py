"""System-versioned tables, backups and restores for PySpark."""

from erstwhile.session import build_session
from erstwhile.sources.store import Store
from erstwhile.sources.table_store import TableStore
from erstwhile.spec import Identity, Retention, TableSpec
from erstwhile.table import VersionedTable

__all__ = [
    "Identity",
    "Retention",
    "Store",
    "TableSpec",
    "TableStore",
    "VersionedTable",
    "build_session",
]
