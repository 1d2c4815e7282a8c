"""Approximate aggregates with stated error bounds.

* ``approx_distinct``: HyperLogLog++ (``approx_count_distinct``); the
  relative standard deviation is a parameter.
* ``heavy_hitters``: two passes.  Pass one runs Spark's frequent-items
  sketch (Karp, Schenker and Papadimitriou), which returns a superset of
  every item above the support with at most ``1/support`` candidates - a
  size bound independent of the data.  Pass two counts only those
  candidates (an ``IN`` set against a bounded literal list) together with
  the total, in one aggregation whose shuffle holds at most one row per
  candidate per task.  The long tail of rare tokens is never shuffled.
* ``approx_quantiles``: Greenwald-Khanna via ``percentile_approx``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.005, by: Sequence[str] = (),
                    alias: str = "estimate") -> DataFrame:
    """Estimated number of distinct ``col`` values (per ``by`` groups) as a double."""
    agg = F.approx_count_distinct(col, rsd=rsd).cast("double").alias(alias)
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def heavy_hitters(items: DataFrame, col: str, support: float = 0.001,
                  slack: float = 0.9, count: str = "est_cnt") -> DataFrame:
    """Items whose count is at least ``support`` of all items, with their counts.

    Every item at or above the support is reported; none below it is.
    Candidates come from a frequent-items sketch run at ``support * slack``
    so that no qualifying item can be missed; counts are then exact.
    """
    sketch = items.select(col).stat.freqItems([col], support * slack)
    # The sketch keeps at most 1 / (support * slack) items, so this list is
    # bounded by a constant, whatever the size of the data.
    candidates = [v for v in sketch.first()[0] if v is not None]
    is_candidate = F.col(col).isin(candidates) if candidates else F.lit(False)
    tallies = items.groupBy(F.when(is_candidate, F.col(col)).alias("__item")).agg(
        F.count(F.lit(1)).alias("__n"))
    total = F.sum("__n").over(_whole())
    ranked = tallies.select("__item", "__n", total.alias("__total"))
    return (ranked.where(F.col("__item").isNotNull() & (F.col("__n") >= F.col("__total") * support))
            .select(F.col("__item").alias(col), F.col("__n").cast("double").alias(count)))


def _whole():
    from pyspark.sql import Window

    # The tallies hold at most one row per candidate plus one for the rest.
    return Window.partitionBy()


def approx_quantiles(df: DataFrame, col: str, by: Sequence[str],
                     probabilities: Sequence[float] = (0.5, 0.9),
                     names: Sequence[str] = ("p50", "p90"), accuracy: int = 10000) -> DataFrame:
    """Per group: exact count ``n`` and approximate quantiles of ``col``.

    With accuracy A the rank error is at most n / A (0.01% by default).
    """
    q = F.percentile_approx(col, list(probabilities), accuracy)
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return out.select(*by, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])
