"""Drop lines that many documents share.

Lines are exploded with their position, normalised and hashed.  Counting
the distinct documents of each hash tells which lines are boilerplate
(menus, licences, footers); those lines go from every document but the one
with the largest id, and the rest of each document is put together again
by position.

Everything is a built-in Spark expression.  Only hashes travel for the
counting: two exchanges of (hash, document) pairs.  A line that a third of
all documents share is counted by partial sums, and the join that finds its
occurrences is an ordinary equi-join that adaptive execution splits.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.columns import by_position, with_names

#: ASCII white space: space, tab, LF, VT, FF, CR.
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What makes two lines equal: ASCII blanks stripped at both ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    ``docs`` needs ``doc_id`` and ``text``; all other columns are kept.  A
    line counts when its key has at least ``min_chars`` code points.  The
    document with the largest id that holds a common line keeps all its
    occurrences.  Adds ``n_lines`` (before dropping) and ``n_dropped``.

    A null or empty text is one empty line and comes back empty.  Rows
    without ``doc_id`` are not counted as documents and keep all lines.
    Repeated rows count as one document and lose the same lines.
    """
    frame, at = by_position(docs, "doc_id", "text")
    doc, text = F.col(at["doc_id"]), F.coalesce(F.col(at["text"]), F.lit(""))
    frame = frame.withColumns({
        "doc": doc, "print": F.xxhash64(text), "lines": F.split(text, "\n", -1)})

    # Two 64-bit hashes: one alone would collide among 10^10 lines.
    key = F.col("key")
    placed = (
        frame.where(F.col("doc").isNotNull())
        .select("doc", "print", F.posexplode("lines").alias("pos", "line"))
        .select("doc", "print", "pos", line_key(F.col("line")).alias("key"))
        .where(F.char_length(key) >= min_chars)
        .select("doc", "print", "pos", F.xxhash64(key).alias("h1"),
                F.xxhash64(F.lit(1), key).alias("h2")))
    common = (
        placed.select("h1", "h2", "doc").distinct()
        .groupBy("h1", "h2").agg(F.count("*").alias("n"), F.max("doc").alias("keeper"))
        .where(F.col("n") >= min_docs))
    drops = (
        placed.join(common, ["h1", "h2"]).where(F.col("doc") != F.col("keeper"))
        .groupBy("doc", "print").agg(F.collect_set("pos").alias("drops")))

    drops_at = F.coalesce(F.col("drops"), F.array().cast("array<int>"))
    # array_except looks numbers up in a hash set, so long texts take no longer per line.
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("drops"))
    kept = F.when(F.col("drops").isNull(), F.col("lines")).otherwise(
        F.transform(places, lambda i: F.get("lines", i)))
    joined = frame.join(drops, ["doc", "print"], "left")
    names = docs.columns
    result = joined.withColumn(at["text"], F.array_join(kept, "\n"))
    return with_names(result, names, n_lines=F.size("lines").cast("long"),
                      n_dropped=F.size(drops_at).cast("long"))
