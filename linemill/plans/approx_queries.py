"""Approximate queries over tokens and score records, each with an error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.operators import sketches as sk
from linemill.operators.scores import with_band
from linemill.operators.wordcount import token_rows
from linemill.sources.score_records import valid_records
from linemill.sources.tables import read_table


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_rows(read_table(spark, data_dir, "text_lines"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tokens, within 2% (HLL++, rsd 0.7%)."""
    return sk.approx_distinct(_tokens(spark, data_dir), "word", rsd=0.007)


def approx_heavy_hitter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens above 0.1% of all tokens, with their counts."""
    return sk.heavy_hitters(_tokens(spark, data_dir), "word", support=0.001)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of scores per (age band, sex)."""
    recs = with_band(valid_records(read_table(spark, data_dir, "score_lines")))
    return sk.approx_quantiles(recs, "score", ["band", "sex"])


def approx_distinct_names_per_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct names per age band, within 2%."""
    recs = with_band(valid_records(read_table(spark, data_dir, "score_lines")))
    return sk.approx_distinct(recs, "name", rsd=0.007, by=["band"], alias="est_names")
