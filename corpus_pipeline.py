"""From raw documents to training tokens, stage by stage.

Each stage reads what the one before wrote: toxic documents go, then lines that
many documents share, then near duplicates; the rest is mixed by source and
encoded.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.bpe import Tokenizer
from linemill.llm.line_dedup import drop_common_lines
from linemill.llm.mixing import mix_sources
from linemill.llm.near_dedup import mark_near_duplicates
from linemill.llm.toxicity import score_toxicity, train
from linemill.session import new_work_dir
from linemill.sources.tables import read_table


#: Columns that the stages work with; any others only pass through.
WORKED_ON = ("doc_id", "text", "source", "n_chars")


def passing_through(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage`` over ``docs``, whose other columns can't clash with those it adds."""
    apart = [name if name in WORKED_ON else f"passing_{i}" for i, name in enumerate(docs.columns)]
    return stage(docs.toDF(*apart)).select(*apart).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts; it is trained on labelled input documents."""
    model = train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return passing_through(docs, lambda d: score_toxicity(d, model).where("predicted = 0"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    n_chars = F.when(F.col("n_dropped") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return passing_through(docs, lambda d: drop_common_lines(d).withColumn("n_chars", n_chars))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, once if its row is repeated; rows without id stay."""
    # What tells rows without id apart; the others are told apart by their id.
    other = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return passing_through(docs, lambda d: mark_near_duplicates(d).where("kept").withColumn("other", other)
                           .dropDuplicates(["doc_id", "other"]))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return passing_through(docs, mix_sources)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a check that they decode to its text."""
    encoded = Tokenizer(spark).encode_and_decode(docs.select("doc_id", "source", "text"))
    return encoded.select(
        "doc_id", "source", "tokens", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("mix", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
