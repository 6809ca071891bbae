"""Reading the raw tables and writing curated, staged and quarantine tables."""

from tidewater.sources.tables import (
    CASE_DAILY,
    DEATH_COUNT_TEXT,
    PARCEL_SALE,
    SCHEMAS,
    VACCINE_DAILY,
    read_table,
    stream_table,
    table_path,
)
from tidewater.sources.sinks import (
    AppendLog,
    SnapshotTable,
    create_view,
    fresh_dir,
    insert_select,
    publish_sql_view,
    recreate_table,
    scratch_root,
    write_new_table,
)

__all__ = [
    "AppendLog",
    "CASE_DAILY",
    "DEATH_COUNT_TEXT",
    "PARCEL_SALE",
    "SCHEMAS",
    "VACCINE_DAILY",
    "SnapshotTable",
    "create_view",
    "insert_select",
    "fresh_dir",
    "publish_sql_view",
    "read_table",
    "recreate_table",
    "scratch_root",
    "stream_table",
    "table_path",
    "write_new_table",
]
