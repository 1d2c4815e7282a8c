"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words.  A document's expected number
of copies is its source's target over its source's size.  The documents of
a source are laid end to end by those expected copies, one random offset is
added, and a document is emitted once for each whole number its stretch
crosses.  So the copies of a document differ from the expectation by less
than one, and the totals of any run of neighbours do too.

Documents lie in order of size class, so that each class is sampled evenly
and the words taken come near the target even with a few very long texts.

A running sum over a whole source would be one task's work.  Each source is
therefore cut into cells (size class, hash of the id); counts per cell give
every cell's start, and positions are only numbered within cells.  A source
with a third of all rows has thousands of cells.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.columns import by_position, with_names

WORD = r"[^\x20\x09-\x0D]+"
SOURCE = ["no_source", "source"]
CELL = [*SOURCE, "size_class", "part"]
#: Parts of each size class; positions are numbered within one part.
PARTS = 64


def word_count(text: Column) -> Column:
    """Number of words: runs of characters that are no ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   max_repeat: float) -> DataFrame:
    """Target words per source from its size: one row per source in, one out.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``share`` times all words by them.  No target exceeds
    ``max_repeat`` times its source's size; what is above that is shared
    again by weight among the others.

    That sharing ends at one level: a source gets level x weight or its
    limit, whichever is less.  With the sources in order of limit / weight,
    running sums give the level at which each would stop, and the first
    source that isn't full fixes it.
    """
    by_name, everything = Window.orderBy(*SOURCE), Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    sources = sizes.withColumn("weight", weight).withColumn(
        "limit", F.col("source_size") * F.lit(float(max_repeat)))
    fill = Window.orderBy(F.col("limit") / F.col("weight"), *SOURCE)
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    left = total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.col("level")
    return (
        sources.withColumn("level", left / open_weight)
        .withColumn("full", F.col("limit") <= level * F.col("weight"))
        .withColumn("level", F.max(F.when(~F.col("full"), level)).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("limit"))
                    .otherwise(F.least("limit", level * F.col("weight"))))
        .select(*SOURCE, "source_size", "target"))


def mix_plan(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
             max_repeat: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` with the number of ``copies`` of each that the mix takes.

    Needs ``doc_id``, ``text`` and ``source``; keeps every row and column and
    adds ``size`` (words of the text), ``source_size``, ``target`` (of its
    source) and ``copies``.  No document is taken more than
    ``ceil(max_repeat)`` times.  The same rows and ``seed`` give the same mix.

    Null sources are one source of their own.  Null and empty texts have size
    0; they are sampled like the others and add no words.  A source without
    any words has target 0 and is not taken.
    """
    frame, at = by_position(docs, "doc_id", "text", "source")
    size = F.col("size")
    frame = frame.withColumns({
        "size": word_count(F.col(at["text"])), "doc": F.col(at["doc_id"]),
        "no_source": F.col(at["source"]).isNull(),
        "source": F.coalesce(F.col(at["source"]).cast("string"), F.lit(""))})
    # Classes of sizes within an eighth of each other: log2 in steps of 1/8.
    frame = frame.withColumns({
        "size_class": F.floor(F.log2(size + 1) * 8).cast("int"),
        "part": F.pmod(F.xxhash64("doc"), F.lit(PARTS)).cast("int")})

    cells = frame.groupBy(*CELL).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    sources = cells.groupBy(*SOURCE).agg(F.sum("words").alias("source_size"))
    targets = source_targets(sources, weights, share, max_repeat)
    earlier = (Window.partitionBy(*SOURCE).orderBy("size_class", "part")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (
        cells.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .drop("n", "words").join(targets, SOURCE))

    # The offset and the rate are multiples of 2^-20 and 2^-24: sums stay
    # exact, and a rate of exactly 2 gives every document 2 copies.
    offset = F.pmod(F.xxhash64(F.lit(seed), *SOURCE), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rate = F.when(F.col("source_size") > 0, F.round(
        F.col("target") / F.col("source_size") * F.lit(float(1 << 24))) / F.lit(float(1 << 24))
    ).otherwise(F.lit(0.0))
    place = F.col("start") + F.row_number().over(Window.partitionBy(*CELL).orderBy("size", "doc"))
    placed = (
        frame.join(starts, CELL)
        .withColumns({"place": place, "rate": rate, "offset": offset}))
    crossed = lambda n: F.floor(F.col("offset") + F.col("rate") * n)
    return with_names(
        placed, docs.columns, size=size, source_size=F.col("source_size"),
        target=F.col("target"),
        copies=(crossed(F.col("place")) - crossed(F.col("place") - 1)).cast("int"))


def mix_sources(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_plan`` takes it."""
    frame, at = by_position(mix_plan(docs, **how), "copies")
    repeated = frame.where(F.col(at["copies"]) > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col(at["copies"]))))
    names = mix_plan_columns(docs)
    return repeated.select(*[f"_{i}" for i in range(len(names))]).toDF(*names)


def mix_plan_columns(docs: DataFrame) -> list[str]:
    """The columns of ``docs`` that ``mix_plan`` keeps, in its order."""
    added = {"size", "source_size", "target", "copies"}
    return [n for n in docs.columns if n.lower() not in added]
