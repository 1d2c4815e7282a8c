"""Add columns to a DataFrame with a function over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from linemill.session import ship_package


#: Rows handled at once: bounds what a task holds beside the batch itself.
ROWS = 1000


def add_columns(df: DataFrame, added: str, function: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """``df`` plus the columns of the DDL string ``added``.

    ``function`` gets a batch and returns one Arrow array per added column,
    each as long as the batch.
    """
    ship_package(df.sparkSession)
    extra = StructType.fromDDL(added)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *function(part)], names=[*part.schema.names, *extra.names])

    return df.mapInArrow(each, StructType([*df.schema.fields, *extra.fields]))
