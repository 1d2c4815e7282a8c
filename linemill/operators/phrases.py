"""Phrase search over lines of text with a stored index of word positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import lower_case, tokens
from linemill.operators.skew import hot_keys, salted_join
from linemill.operators.wordcount import dedup_deliveries
from linemill.session import new_work_dir

#: What identifies a line.
LINE = ("file_path", "byte_offset")


def folded_tokens(text: str) -> F.Column:
    """Tokens in order, each lower-cased by itself."""
    return F.transform(tokens(text), lower_case)


def with_next(words: F.Column) -> F.Column:
    """Each word with the one after it, null after the last: an array of ``token, next``."""
    return F.arrays_zip(words, F.slice(words, 2, F.size(words))).cast("array<struct<token: string, next: string>>")


def write_phrase_index(lines: DataFrame, path: str) -> None:
    """Write one row per token of every line: ``token, next, file_path, byte_offset, position``.

    ``next`` is the token after it in the line.  Each file covers some of the lines and
    is sorted by both, so a search reads only the parts that hold the tokens it asks
    for, and tokens are never sent between tasks.  Lines delivered again are indexed once.
    """
    (dedup_deliveries(lines).select(*LINE, F.posexplode(with_next(folded_tokens("line"))).alias("position", "pair"))
     .select("pair.*", *LINE, "position").sortWithinPartitions("token", "next", *LINE, "position").write.parquet(path))


def find_phrases(spark: SparkSession, index: str, phrases: DataFrame, text: str = "phrase") -> DataFrame:
    """Lines that hold the phrases: ``phrase, file_path, byte_offset, n``.

    A phrase is the tokens of a text, whatever their case and the blanks between
    them; texts without tokens and null give none.  ``n`` counts the places in
    the line where it starts, overlaps included.  Only the index is read.

    Each phrase is looked up by its rarest pair of neighbouring tokens, which gives
    the places where it could start; then all of its pairs must stand where they
    would have to.  Only the places of pairs that some phrase has are kept for that.
    """
    words = F.col("words")
    index_rows = spark.read.parquet(index).dropna(subset=list(LINE))
    work = new_work_dir(spark, "phrase-search")
    # Stored, the distinct phrases have a known size: if small, they go to the index and not the index to them.
    phrases.select(folded_tokens(text).alias("words")).where(F.size("words") > 0).distinct().write.parquet(f"{work}/asked")
    asked = spark.read.parquet(f"{work}/asked")
    several, n_pairs = asked.where(F.size("words") > 1), F.size("words") - 1
    pairs = F.posexplode(F.slice(with_next(words), 1, n_pairs)).alias("at", "pair")
    wanted = several.select("words", pairs)

    (index_rows.where("next is not null").join(wanted.select("pair.*").distinct(), ["token", "next"], "left_semi")
     .select(F.struct("token", "next").alias("pair"), *LINE, "position").write.parquet(f"{work}/pairs"))
    places = spark.read.parquet(f"{work}/pairs")
    counts = places.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    rarest = wanted.join(counts, "pair").groupBy("words").agg(
        F.min(F.struct("n", "at", "pair")).alias("rarest"), F.count(F.lit(1)).alias("known"))
    # A phrase with a pair that no line has is nowhere.
    anchors = rarest.where(F.col("known") == n_pairs).select("words", "rarest.at", "rarest.pair")
    starts = (
        salted_join(places, anchors, "pair", [*LINE, "position"], hot_keys(places, "pair"))
        .select("words", *LINE, (F.col("position") - F.col("at")).alias("start")).where("start >= 0"))
    expected = starts.select("words", *LINE, "start", pairs).withColumn("position", F.col("start") + F.col("at"))
    whole = (
        expected.join(places, ["pair", *LINE, "position"])
        .groupBy("words", *LINE, "start").agg(F.count(F.lit(1)).alias("met"))
        .where(F.col("met") == n_pairs))
    found = whole.select("words", *LINE)

    single = asked.where(F.size("words") == 1).select("words", words[0].alias("token"))
    if not single.isEmpty():
        found = found.unionByName(salted_join(
            index_rows, single, "token", [*LINE, "position"], hot_keys(index_rows, "token")).select("words", *LINE))
    return found.groupBy(F.array_join("words", " ").alias("phrase"), *LINE).agg(F.count(F.lit(1)).alias("n"))
