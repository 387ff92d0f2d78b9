"""Source tables: declared schemas, reading, ingest and versioned storage."""

from dimforge.sources.reader import Sources, read_source, source_path
from dimforge.sources.schemas import (
    ADDRESS_STATUS,
    MILESTONE_NAMES,
    MILESTONE_STATUS,
    SOURCE_KEYS,
    SOURCE_SCHEMAS,
)
from dimforge.sources.store import TableStore

__all__ = [
    "ADDRESS_STATUS",
    "MILESTONE_NAMES",
    "MILESTONE_STATUS",
    "SOURCE_KEYS",
    "SOURCE_SCHEMAS",
    "Sources",
    "TableStore",
    "read_source",
    "source_path",
]
