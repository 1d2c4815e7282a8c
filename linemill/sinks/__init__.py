"""Sinks: key<TAB>value text output with an overlap guard and safe replace."""

from linemill.sinks.text import (
    OutputOverlapError,
    check_no_overlap,
    key_value_line,
    write_band_files,
    write_key_value,
    write_lines,
)

__all__ = [
    "OutputOverlapError",
    "check_no_overlap",
    "key_value_line",
    "write_band_files",
    "write_key_value",
    "write_lines",
]
