"""Readers: named tables, line files, score records and cell tables."""

from linemill.sources.tables import TABLE_SCHEMAS, read_table, table_path
from linemill.sources.text_files import read_lines, union_inputs
from linemill.sources.score_records import (
    RECORD_SCHEMA,
    parse_record_fields,
    valid_records,
    invalid_records,
    read_score_files,
)
from linemill.sources.cells import CELL_COLUMNS, open_cells

__all__ = [
    "TABLE_SCHEMAS",
    "read_table",
    "table_path",
    "read_lines",
    "union_inputs",
    "RECORD_SCHEMA",
    "parse_record_fields",
    "valid_records",
    "invalid_records",
    "read_score_files",
    "CELL_COLUMNS",
    "open_cells",
]
