"""Named Parquet tables in a data folder, read with fixed schemas.

Schemas are fixed in code and never inferred, so a drifted file fails at
read time instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    # Lines of text files as a line reader delivers them.
    "text_lines": "file_path STRING, byte_offset BIGINT, line STRING, ingest_ts TIMESTAMP_NTZ",
    # Raw lines of headerless comma-separated person records.
    "score_lines": "file_path STRING, byte_offset BIGINT, line STRING",
    # One row per stored version of a cell of the keyed table.
    "blog_cells": "row_key STRING, family STRING, qualifier STRING, version BIGINT, value STRING",
    # Requested row keys for batch and streaming lookups.
    "lookup_keys": "request_id BIGINT, row_key STRING, requested_at TIMESTAMP_NTZ",
    # Tag strings attached to rows of the keyed table.
    "tag_terms": "term_id BIGINT, row_key STRING, term STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its fixed schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
