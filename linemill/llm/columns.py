"""Input columns by position, so that no column name can clash.

Input tables may carry any further columns, also names that differ only
in case or equal a name an operator adds.  Operators therefore rename the
columns by position first, work on those, and give the names back last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def by_position(df: DataFrame, *needed: str) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with columns ``_0, _1, ...`` and the new name of each needed column."""
    names = df.columns
    missing = [n for n in needed if n not in names]
    if missing:
        raise ValueError(f"missing columns {missing}; the input has {names}")
    renamed = df.toDF(*[f"_{i}" for i in range(len(names))])
    return renamed, {n: f"_{names.index(n)}" for n in needed}


def with_names(df: DataFrame, names: list[str], **added: Column) -> DataFrame:
    """Undo ``by_position`` and add columns; an input column of an added name is replaced."""
    new = {n.lower() for n in added}
    kept = [(i, n) for i, n in enumerate(names) if n.lower() not in new]
    return df.select(*[F.col(f"_{i}") for i, _ in kept], *[c for c in added.values()]).toDF(
        *[n for _, n in kept], *added)


def only(df: DataFrame, *needed: str) -> DataFrame:
    """Just the needed columns, each under its own name."""
    frame, at = by_position(df, *needed)
    return frame.select(*[F.col(at[n]).alias(n) for n in needed])
