"""Versioned wide-column cell tables.

A keyed table is stored as one row per cell version:
``row_key, family, qualifier, version, value``.  Versions are write times
in epoch milliseconds; the newest version of a column is its current value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CELL_COLUMNS = ("row_key", "family", "qualifier", "version", "value")
CELL_SCHEMA = "row_key STRING, family STRING, qualifier STRING, version BIGINT, value STRING"


def open_cells(spark: SparkSession, source: str) -> DataFrame:
    """Open a cell table by catalog name or by Parquet path.

    Only the cell columns are selected, so scans prune everything else and
    equality filters on ``row_key`` reach the Parquet reader.
    """
    if "/" in source or source.endswith(".parquet"):
        df = spark.read.schema(CELL_SCHEMA).parquet(source)
    else:
        df = spark.table(source)
    return df.select(*CELL_COLUMNS)
