"""The operators applied to whole tables of a data folder.

Each function takes the session and the folder and returns one compact row
per document or vector, with check sums in place of long texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.bpe import Tokenizer
from linemill.llm.columns import only
from linemill.llm.forest import link_near_vectors
from linemill.llm.line_dedup import drop_common_lines
from linemill.llm.mixing import mix_plan
from linemill.llm.near_dedup import mark_near_duplicates
from linemill.llm.nearest import nearest_neighbours
from linemill.llm.pieces import PieceTokenizer
from linemill.llm.repeats import drop_repeats
from linemill.llm.toxicity import held_out, score_toxicity, train
from linemill.llm.vector_codes import VectorCoder
from linemill.sources.tables import read_table


def common_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per document, how many went as boilerplate, and the SHA-256 of the rest."""
    docs = only(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that a mix by source weights takes, repeats counted."""
    docs = only(read_table(spark, data_dir, "documents"), "doc_id", "text", "source")
    return mix_plan(docs).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def byte_bpe_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, SHA-256 of its ids and of the decoded bytes."""
    docs = only(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return Tokenizer(spark).encode_and_decode(docs).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, from a model that never saw held-out labels."""
    docs = only(read_table(spark, data_dir, "documents"), "doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document and whether it stays."""
    docs = only(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return mark_near_duplicates(docs).select("doc_id", "group_id", "kept")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each vector to others of cosine 0.9 or more, and its component."""
    vectors = only(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return link_near_vectors(vectors).select("vec_id", "n_links", "component_id", "kept")


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that repeat earlier text, and the SHA-256 of the rest."""
    docs = only(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return drop_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece count of each document, SHA-256 of its ids and of the decoded text."""
    docs = only(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return PieceTokenizer(spark).encode_and_decode(docs).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code and error, the error of its whole label, and the SHA-256 of the codebooks."""
    coder = VectorCoder(only(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label"))
    coded = coder.encode()
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    books = ",".join(map(str, coder.codebooks.ravel().tolist()))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(books.encode()).hexdigest()).alias("codebooks_sha256"))
