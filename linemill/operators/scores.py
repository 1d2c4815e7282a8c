"""Operators over typed person records ``name, age, sex, score``.

The best record of a group is picked with ``row_number()`` over a window
ordered by score (descending) and deterministic tie-breakers.  Spark plans
a ``row_number() <= k`` filter as a WindowGroupLimit on both sides of the
exchange, so every task forwards at most k rows per group: a group holding
a third of all rows still ships only k rows per task through the shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.records import BAND_STARTS, age_band


def _order(by: str, ties: Sequence[str]) -> list[Column]:
    return [F.col(by).desc()] + [F.col(t).asc() for t in ties]


def top_per_group(df: DataFrame, keys: Sequence[str], by: str, ties: Sequence[str],
                  n: int = 1, rank: str | None = None) -> DataFrame:
    """The ``n`` rows with the highest ``by`` in each group of ``keys``.

    Ties go to the smallest ``ties`` values, in order; rows equal in all of
    them are interchangeable.  With ``rank`` the 1-based rank is kept as an
    int column.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(by, ties))
    ranked = df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= n)
    if rank:
        return ranked.withColumnRenamed("__rank", rank).withColumn(rank, F.col(rank).cast("int"))
    return ranked.drop("__rank")


def with_band(records: DataFrame, age: str = "age", band: str = "band",
              starts: tuple[int, ...] = BAND_STARTS) -> DataFrame:
    """Add the age band column (see ``linemill.functions.age_band``)."""
    return records.withColumn(band, age_band(age, starts))


def positive_scores(records: DataFrame, score: str = "score", floor: int = 0) -> DataFrame:
    """Records whose score is above ``floor`` (0 by default)."""
    return records.where(F.col(score) > floor)


def top_scorers(records: DataFrame, n: int = 1, floor: int = 0,
                rank: str | None = None) -> DataFrame:
    """Best ``n`` records per (age band, sex) among scores above ``floor``.

    Ties go to the smallest name, then the smallest age.  Groups without a
    score above the floor give no row.  Columns: band, sex, [rank,] name,
    age, score.
    """
    banded = with_band(positive_scores(records, floor=floor))
    top = top_per_group(banded, ["band", "sex"], "score", ["name", "age"], n=n, rank=rank)
    cols = ["band", "sex"] + ([rank] if rank else []) + ["name", "age", "score"]
    return top.select(*cols)


def best_record_per_name(records: DataFrame) -> DataFrame:
    """Highest-scoring record per exact name, with no score floor.

    Ties go to the smallest age, then the smallest sex.
    """
    top = top_per_group(records, ["name"], "score", ["age", "sex"])
    return top.select("name", "age", "sex", "score")


def sum_score_by_name(records: DataFrame) -> DataFrame:
    """Per exact name: 64-bit sum of scores and number of records."""
    return records.groupBy("name").agg(
        F.sum(F.col("score").cast("bigint")).alias("total"),
        F.count(F.lit(1)).alias("n"),
    )


def sum_scores_by(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """64-bit score totals per arbitrary key columns."""
    from linemill.operators.wordcount import sum_by_key

    return sum_by_key(records, keys, "score")


def band_sex_summary(records: DataFrame) -> DataFrame:
    """Per (age band, sex): count, 64-bit total, min, max and positive count."""
    return with_band(records).groupBy("band", "sex").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("score").cast("bigint")).alias("total"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.count(F.when(F.col("score") > 0, 1)).alias("n_positive"),
    )


def score_file_quality(lines: DataFrame, path: str = "file_path", line: str = "line") -> DataFrame:
    """Per file: lines, valid, invalid and positive-scoring valid lines."""
    from linemill.sources.score_records import parse_record_fields

    p = parse_record_fields(line)
    return lines.groupBy(path).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(p["valid"], 1)).alias("n_valid"),
        F.count(F.when(~p["valid"], 1)).alias("n_invalid"),
        F.count(F.when(p["valid"] & (p["score"] > 0), 1)).alias("n_positive"),
    )
