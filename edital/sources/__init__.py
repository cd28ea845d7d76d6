"""Sources and sinks: collected notices, line exports and stored tables."""
from edital.sources.notices import (
    SchemaMismatch,
    extract_by_state,
    extract_first_n,
    read_lines,
    read_source,
    read_source_jdbc,
    read_stored,
    sort_by_id,
)
from edital.sources.store import LoadReport, NoticeStore

__all__ = [
    "LoadReport",
    "NoticeStore",
    "SchemaMismatch",
    "extract_by_state",
    "extract_first_n",
    "read_lines",
    "read_source",
    "read_source_jdbc",
    "read_stored",
    "sort_by_id",
]
