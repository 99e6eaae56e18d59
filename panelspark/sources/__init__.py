"""Declared schemas, readers, writers and the shared work folder."""

from panelspark.sources.readers import (
    StudyTables,
    files_tag,
    nan_to_null,
    prune_text_columns,
    read_csv,
    read_source,
    text_columns,
)
from panelspark.sources.schemas import STUDY_SCHEMAS
from panelspark.sources.writers import (
    csv_to_parquet,
    shared_root,
    source_tag,
    table_exists,
    work_path,
    write_and_reload,
    write_table,
)

__all__ = [
    "STUDY_SCHEMAS",
    "StudyTables",
    "csv_to_parquet",
    "files_tag",
    "nan_to_null",
    "prune_text_columns",
    "read_csv",
    "read_source",
    "shared_root",
    "source_tag",
    "table_exists",
    "text_columns",
    "work_path",
    "write_and_reload",
    "write_table",
]
