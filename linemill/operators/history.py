"""Which values of several columns were current together, and from when to when."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Versions of one row are dealt to tasks by slices of time this long, in milliseconds.
SLICE_MS = 86_400_000


def row_history(cells: DataFrame, columns: Mapping[str, tuple[str, str]], slice_ms: int = SLICE_MS) -> DataFrame:
    """Periods without a change: ``row_key, valid_from, valid_to`` and the named columns.

    ``columns`` maps an output name to (family, qualifier).  At any time a column
    has the value of its newest version so far, null before the first.  A row's
    history begins with the first version of any of the columns; ``valid_to`` is
    the first moment after the period, null for the last one.  Writing the same
    value again starts no period; repeated cells change nothing.

    A row with very many versions isn't sorted by one task.  Each slice of time is
    worked on by itself and starts with the last values of the slices before it.
    Only those, one row per slice, are put in order over the whole history.
    """
    written = {name: (F.col("family") == family) & (F.col("qualifier") == qualifier)
               for name, (family, qualifier) in columns.items()}
    any_written = F.lit(False)
    for condition in written.values():
        any_written |= condition
    # A struct tells a null that was written from a column not written at all.
    writes = cells.where(any_written).groupBy("row_key", "version").agg(*[
        F.max(F.when(condition, F.struct("value"))).alias(name) for name, condition in written.items()
    ]).withColumn("slice", F.floor(F.col("version") / slice_ms))

    slices = Window.partitionBy("row_key").orderBy("slice")
    earlier = slices.rowsBetween(Window.unboundedPreceding, -1)
    carried = writes.groupBy("row_key", "slice").agg(*[
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("version"))).alias(name) for name in columns
    ]).select("row_key", "slice", *[F.last(name, ignorenulls=True).over(earlier).alias(f"old_{name}") for name in columns])

    inside = Window.partitionBy("row_key", "slice").orderBy("version")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    now = F.struct(*[F.coalesce(F.last(name, ignorenulls=True).over(so_far), F.col(f"old_{name}"))["value"].alias(name)
                     for name in columns])
    old = F.struct(*[F.col(f"old_{name}")["value"].alias(name) for name in columns])
    begun = F.coalesce(*[F.col(f"old_{name}") for name in columns]).isNotNull()
    changes = (
        writes.join(carried, ["row_key", "slice"]).withColumn("now", now)
        .withColumn("before", F.coalesce(F.lag("now").over(inside), F.when(begun, old)))
        .where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
        .select("row_key", "slice", F.col("version").alias("valid_from"), "now"))
    following = changes.groupBy("row_key", "slice").agg(F.min("valid_from").alias("first")).select(
        "row_key", "slice", F.lead("first").over(slices).alias("later"))
    then = F.lead("valid_from").over(Window.partitionBy("row_key", "slice").orderBy("valid_from"))
    return changes.join(following, ["row_key", "slice"]).select(
        "row_key", "valid_from", F.coalesce(then, F.col("later")).alias("valid_to"), "now.*")
