"""Column-level building blocks; every function returns a Spark ``Column``."""

from linemill.functions.text import (
    TOKEN_PATTERN,
    epoch_micros,
    epoch_millis,
    event_time,
    hour_start,
    lower_case,
    token_count,
    tokens,
)
from linemill.functions.records import (
    FIELD_SEPARATOR,
    age_band,
    field,
    field_of,
    format_report,
    separator_count,
    split_fields,
    strict_int,
)
from linemill.functions.sql import register_sql_function, register_sql_functions

__all__ = [
    "TOKEN_PATTERN",
    "tokens",
    "token_count",
    "lower_case",
    "hour_start",
    "epoch_micros",
    "epoch_millis",
    "event_time",
    "FIELD_SEPARATOR",
    "split_fields",
    "field",
    "field_of",
    "separator_count",
    "strict_int",
    "age_band",
    "format_report",
    "register_sql_function",
    "register_sql_functions",
]
