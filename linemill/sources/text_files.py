"""Line-oriented text inputs.

``read_lines`` reads files, directories or globs the way a classic line
reader does: LF, CR and CRLF end a line, a leading byte-order mark is not
part of the first line, ``.gz`` and other compressed files are decoded by
extension, and files whose names start with ``_`` or ``.`` are skipped.
Invalid UTF-8 bytes are replaced by U+FFFD so equal-looking text compares
equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, *paths: str, recursive: bool = False,
               with_path: bool = True) -> DataFrame:
    """One row per line of every input; a path given twice is read twice.

    Columns: ``file_path`` (the file the line came from, when
    ``with_path``) and ``line``.  ``recursive`` also descends into
    sub-folders.
    """
    if not paths:
        raise ValueError("read_lines needs at least one input path")
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    # A path listed twice is scanned twice (no de-duplication of inputs).
    df = reader.load(list(paths))
    cols = [F.make_valid_utf8(F.col("value")).alias("line")]
    if with_path:
        cols.insert(0, F.col("_metadata.file_path").alias("file_path"))
    return df.select(*cols)


def union_inputs(*frames: DataFrame) -> DataFrame:
    """Concatenate inputs by column name, keeping every row (UNION ALL)."""
    if not frames:
        raise ValueError("union_inputs needs at least one input")
    return reduce(lambda a, b: a.unionByName(b), frames)
