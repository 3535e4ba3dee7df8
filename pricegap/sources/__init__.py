"""Readers and writers: the catalog API source, response envelopes and stored tables."""

from pricegap.sources.api import api_source, fetch_bodies
from pricegap.sources.tables import (
    append_table,
    is_complete,
    overwrite_merge_schema,
    overwrite_table,
    replace_table,
    restore_version,
    scan_table,
    sql_over_files,
    table_versions,
)

__all__ = [
    "api_source",
    "append_table",
    "fetch_bodies",
    "is_complete",
    "overwrite_merge_schema",
    "overwrite_table",
    "replace_table",
    "restore_version",
    "scan_table",
    "sql_over_files",
    "table_versions",
]
