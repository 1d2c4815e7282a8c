"""Word counts and token statistics over line DataFrames.

All counts are 64-bit.  Tokens come from ``linemill.functions.tokens``;
exploding and counting stays JVM-side, and every aggregation here is
algebraic, so Spark combines partial counts on the map side before the
shuffle: a very frequent word costs one row per task in the exchange, not
one row per occurrence.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.text import hour_start, lower_case, token_count, tokens
from linemill.session import require_checkpoint_dir


def token_rows(lines: DataFrame, text: str = "line", keep: tuple[str, ...] = (),
               position: str | None = None, word: str = "word") -> DataFrame:
    """One row per token: ``keep`` columns, optional 1-based ``position``, token.

    Empty or blank lines and null text give no rows.
    """
    if position is None:
        return lines.select(*keep, F.explode(tokens(text)).alias(word))
    exploded = lines.select(*keep, F.posexplode(tokens(text)).alias("_pos", word))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias(position), word)


def sum_by_key(df: DataFrame, keys: Sequence[str] | str, value: str,
               total: str = "total") -> DataFrame:
    """64-bit sum of ``value`` per key; partial sums are combined map-side.

    Integers are widened to bigint before summing, so totals never wrap.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(total))


def word_count(lines: DataFrame, text: str = "line", by: tuple[str, ...] = (),
               word: str = "word", count: str = "cnt",
               normalize=None) -> DataFrame:
    """Occurrences of every token, optionally per ``by`` columns.

    ``normalize`` maps the token column before grouping (for example
    ``lower_case`` for case-insensitive counts).  Every input row counts,
    repeats included.
    """
    toks = token_rows(lines, text=text, keep=by, word=word)
    if normalize is not None:
        toks = toks.select(*by, normalize(F.col(word)).alias(word))
    return toks.groupBy(*by, word).agg(F.count(F.lit(1)).alias(count))


def case_folded_word_count(lines: DataFrame, text: str = "line") -> DataFrame:
    """Word count where tokens are lower-cased (Unicode full mapping) first."""
    return word_count(lines, text=text, normalize=lower_case)


def dedup_deliveries(lines: DataFrame, identity: tuple[str, ...] = ("file_path", "byte_offset"),
                     text: str = "line") -> DataFrame:
    """Keep one copy of each line identified by ``identity`` columns.

    Copies of a line are identical, so de-duplicating the (identity, text)
    rows keeps exactly one per identity; as a plain ``distinct`` it is a
    hash aggregation that drops copies inside each task before the
    shuffle.
    """
    return lines.select(*identity, text).distinct()


def hourly_word_count(lines: DataFrame, ts: str = "ingest_ts", text: str = "line",
                      hour: str = "hour_start") -> DataFrame:
    """Token counts per hour of ``ts``; rows with a null time are left out.

    A late row counts in the hour of its own timestamp.
    """
    hourly = (lines.where(F.col(ts).isNotNull())
              .select(hour_start(ts).alias(hour), text))
    return word_count(hourly, text=text, by=(hour,))


def file_line_stats(lines: DataFrame, path: str = "file_path", text: str = "line") -> DataFrame:
    """Per file: lines, tokens and UTF-8 bytes (terminators excluded), 64-bit.

    Token counts use ``size`` of the token array, so nothing is exploded.
    """
    return lines.groupBy(path).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(token_count(text)).cast("bigint").alias("n_tokens"),
        F.sum(F.octet_length(F.col(text))).cast("bigint").alias("n_bytes"),
    )


def distinct_word_total(lines: DataFrame, text: str = "line") -> DataFrame:
    """One row: lines, tokens and exact distinct tokens, in a single pass.

    Each line explodes with ``explode_outer`` so that token-less lines still
    produce one row; the first row of each line carries its line count.
    Per-word partial sums go through one shuffle, then a global sum.
    """
    exploded = lines.select(F.posexplode_outer(tokens(text)).alias("_pos", "_word"))
    per_word = exploded.groupBy("_word").agg(
        F.count("_word").alias("_cnt"),
        F.sum(F.when(F.coalesce(F.col("_pos"), F.lit(0)) == 0, 1).otherwise(0)).alias("_lines"),
    )
    return per_word.agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("_cnt"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count("_word").cast("bigint").alias("n_distinct"),
    )


def word_file_frequency(lines: DataFrame, path: str = "file_path", text: str = "line") -> DataFrame:
    """Per token, the number of distinct files holding it.

    Planned as a single-distinct aggregate: (word, file) pairs are
    de-duplicated map-side, then one exchange on ``word``.
    """
    toks = token_rows(lines, text=text, keep=(path,))
    return toks.groupBy("word").agg(F.countDistinct(path).alias("n_files"))


def top_words(counts: DataFrame, n: int = 100, word: str = "word", count: str = "cnt",
              rank: str = "rank") -> DataFrame:
    """The ``n`` most frequent tokens, ties by word in UTF-8 byte order.

    ``orderBy(...).limit(n)`` plans as a per-task top-n followed by a merge
    of at most n rows per task (TakeOrderedAndProject), so no task ever
    sorts the whole vocabulary; the rank window then runs over n rows.
    """
    top = counts.orderBy(F.col(count).desc(), F.col(word)).limit(n)
    w = Window.orderBy(F.col(count).desc(), F.col(word))
    return top.select(F.row_number().over(w).cast("int").alias(rank), word, count)


def file_keywords(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` tokens of each file with the highest cnt * ln(files / files holding it).

    Repeated deliveries of a line count once.  Ties go to the smaller word.
    Only token counts are joined and ranked, and each task keeps its best
    ``n`` per file before the shuffle.
    """
    files = lines.select("file_path").distinct().count()
    counts = word_count(dedup_deliveries(lines), by=("file_path",))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    weight = F.round(F.col("cnt") * F.log(F.lit(float(files)) / F.col("n_files")), 6)
    best = Window.partitionBy("file_path").orderBy(F.col("weight").desc(), "word")
    return (
        counts.join(spread, "word").withColumn("weight", weight)
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
        .select("file_path", "rank", "word", "cnt", "n_files", "weight"))


def word_collocations(lines: DataFrame, text: str = "line") -> DataFrame:
    """Pairs of neighbouring tokens, whatever their case: ``first_word, second_word, cnt, lift``.

    ``lift`` is how many times more often the two meet than they would by chance.
    Pairs are counted before anything else is joined, and stored once; a frequent
    word then has a row per different neighbour only.
    """
    words = F.transform(tokens(text), lower_case)
    pairs = F.arrays_zip(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))).alias("first_word"),
                         F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))).alias("second_word"))
    require_checkpoint_dir(lines.sparkSession)
    counts = (lines.select(words.alias("words")).select(F.explode(pairs).alias("pair")).select("pair.*")
              .groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("cnt")).checkpoint())
    firsts = counts.groupBy("first_word").agg(F.sum("cnt").alias("n_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("cnt").alias("n_second"))
    total = float(firsts.agg(F.coalesce(F.sum("n_first"), F.lit(0))).first()[0])
    return counts.join(firsts, "first_word").join(seconds, "second_word").select(
        "first_word", "second_word", "cnt",
        (F.col("cnt") * total / (F.col("n_first").cast("double") * F.col("n_second"))).alias("lift"))
