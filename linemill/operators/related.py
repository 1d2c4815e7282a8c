"""Labels that are often found on the same rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.session import require_checkpoint_dir

#: Rows with more labels than this are crowded: their labels aren't paired one by one.
CROWDED = 100


def _best(order: list[Column], by: list[str], count: int, df: DataFrame) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", place).where(F.col("rank") <= count)


def related_labels(labelled: DataFrame, top: int = 10, crowded: int = CROWDED) -> DataFrame:
    """``tag, rank, related_tag, n_shared, similarity`` from rows ``tag, row_key``.

    Two labels are related if at least two row keys carry both; the similarity is
    that number over the row keys carrying either.  Each label gets its ``top`` most
    similar ones, ties in code-point order.  Repeated rows and nulls change nothing.

    Pairing all labels of a row that carries a large share of them would take the
    square of their number.  Such crowded rows are few, and most labels are on the
    same few of them.  So labels are grouped by the crowded rows they are on, and
    the groups are paired.  Labels of one group that are on equally many rows are
    equally similar to any label they share only crowded rows with, so the first of
    them by name stand for all.
    """
    require_checkpoint_dir(labelled.sparkSession)
    placed = labelled.select("tag", "row_key").dropna().distinct()
    # A label on one row is related to nothing.
    known = placed.groupBy("tag").agg(F.count("*").alias("n_rows")).where("n_rows > 1")
    placed = placed.join(known, "tag")
    sizes = placed.groupBy("row_key").agg((F.count("*") > crowded).alias("full"))
    placed = placed.join(sizes, "row_key").checkpoint()
    full = placed.where("full")

    # A group of labels is named by hashes of the crowded rows they are on.
    groups = full.groupBy("tag", "n_rows").agg(F.struct(
        F.bit_xor(F.xxhash64("row_key")).alias("one"), F.bit_xor(F.xxhash64(F.lit(1), "row_key")).alias("two"),
        F.count("*").alias("rows")).alias("grp")).checkpoint()
    on = full.join(groups.groupBy("grp").agg(F.min("tag").alias("tag")), "tag").select("grp", "row_key")
    together = (
        on.join(on.withColumnRenamed("grp", "other_grp"), "row_key")
        .groupBy("grp", "other_grp").agg(F.count("*").alias("both")).checkpoint())

    # Labels that share a row which isn't crowded are paired one by one.
    plain = placed.where("not full").join(groups.select("tag", "grp"), "tag", "left").select(
        "row_key", "tag", "n_rows", "grp")
    other = plain.select("row_key", *[F.col(c).alias(f"other_{c}") for c in ("tag", "n_rows", "grp")])
    keys = ["tag", "n_rows", "grp", "other_tag", "other_n_rows", "other_grp"]
    pairs = (
        plain.join(other, "row_key").where("tag < other_tag").groupBy(*keys).agg(F.count("*").alias("n"))
        .join(together, ["grp", "other_grp"], "left")
        .withColumn("n_shared", F.col("n") + F.coalesce("both", F.lit(0))).where("n_shared > 1"))
    columns = ["tag", "n_rows", "other_tag", "other_n_rows", "n_shared"]
    turned = pairs.select(F.col("other_tag").alias("tag"), F.col("other_n_rows").alias("n_rows"),
                          F.col("tag").alias("other_tag"), F.col("n_rows").alias("other_n_rows"), "n_shared")

    similarity = F.col("n_shared") / (F.col("n_rows") + F.col("other_n_rows") - F.col("n_shared"))
    order = [F.col("similarity").desc(), F.col("other_tag")]
    # One more than asked for: a label isn't related to itself.
    first = _best([F.col("tag")], ["grp", "n_rows"], top + 1, groups).select(
        F.col("grp").alias("other_grp"), F.col("n_rows").alias("other_n_rows"), F.col("tag").alias("other_tag"))
    likely = _best(order, ["grp", "n_rows"], top + 1, (
        groups.select("grp", "n_rows").distinct()
        .join(together.where("both > 1").withColumnRenamed("both", "n_shared"), "grp").join(first, "other_grp")
        .withColumn("similarity", similarity)))
    crowd = groups.join(likely.drop("rank"), ["grp", "n_rows"]).where("tag != other_tag")

    found = (
        pairs.select(columns).unionByName(turned).unionByName(crowd.select(columns))
        .groupBy("tag", "n_rows", "other_tag", "other_n_rows").agg(F.max("n_shared").alias("n_shared"))
        .withColumn("similarity", similarity))
    return _best(order, ["tag"], top, found).select(
        "tag", "rank", F.col("other_tag").alias("related_tag"), "n_shared", "similarity")
