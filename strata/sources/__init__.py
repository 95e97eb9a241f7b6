"""Reading and writing tables: the delivered inputs, the layer tables, CSV files and uploaded text."""

from strata.sources.tables import (
    SCREENING_ANSWER_COLUMNS,
    SCREENING_SCHEMA,
    UPLOAD_FILES_SCHEMA,
    UPLOAD_LINES_SCHEMA,
    AGE_BANDS_SCHEMA,
    InputTables,
)
from strata.sources.storage import Workspace, read_table, write_table

__all__ = [
    "SCREENING_ANSWER_COLUMNS",
    "SCREENING_SCHEMA",
    "UPLOAD_FILES_SCHEMA",
    "UPLOAD_LINES_SCHEMA",
    "AGE_BANDS_SCHEMA",
    "InputTables",
    "Workspace",
    "read_table",
    "write_table",
]
