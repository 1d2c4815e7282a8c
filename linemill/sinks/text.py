"""Text output: ``key<TAB>value`` lines, no header, quoting or escaping.

Writing goes through three steps:

1. ``check_no_overlap`` refuses an output that equals, contains or lies
   inside any input - before anything is written, so an input can never
   be destroyed by a rerun.
2. The result is written completely into a fresh staging folder next to
   the output (its name starts with ``_`` so readers of the parent skip
   it).
3. Only then is the previous output replaced by the staged one, so a
   failing job (for example a strict parse error) leaves the old output
   untouched.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class OutputOverlapError(ValueError):
    """The output folder equals, contains or lies inside an input."""


def key_value_line(key: Column | str, value: Column | str, sep: str = "\t") -> Column:
    """``key<sep>value`` text; raises on a null key or value.

    Values are written as they are (numbers in plain decimal), with no
    quoting or escaping, even if they hold quotes, commas or tabs.
    """
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    text = F.concat(k.cast("string"), F.lit(sep), v.cast("string"))
    return F.when(k.isNull() | v.isNull(),
                  F.raise_error(F.lit("null key or value in text output"))).otherwise(text)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return jvm, fs, p


def _qualified(spark: SparkSession, path: str) -> list[str]:
    """Fully qualified paths matched by ``path`` (globs expanded)."""
    jvm, fs, p = _jvm_fs(spark, path)
    statuses = fs.globStatus(p)
    if statuses:
        return [str(s.getPath()) for s in statuses]
    return [str(fs.makeQualified(p))]


def _inside(child: str, parent: str) -> bool:
    c, q = child.rstrip("/"), parent.rstrip("/")
    return c == q or c.startswith(q + "/")


def check_no_overlap(spark: SparkSession, output: str, inputs: Sequence[str]) -> None:
    """Raise ``OutputOverlapError`` if ``output`` overlaps any input path.

    Relative paths, ``file:`` URIs and globs are resolved by the file
    system before comparing.
    """
    out = _qualified(spark, output)[0]
    for inp in inputs:
        for q in _qualified(spark, inp):
            if _inside(q, out) or _inside(out, q):
                raise OutputOverlapError(f"output {output!r} overlaps input {inp!r}")


def _replace(spark: SparkSession, staged: str, output: str) -> None:
    """Put ``staged`` in the place of ``output``; a failed move keeps the old output."""
    jvm, fs, out = _jvm_fs(spark, output)
    src = jvm.org.apache.hadoop.fs.Path(staged)
    old = jvm.org.apache.hadoop.fs.Path(_staging_path(output))
    replaces = fs.exists(out)
    if replaces and not fs.rename(out, old):
        raise IOError(f"could not move the previous output {output!r} aside")
    parent = out.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not (fs.exists(src) and fs.rename(src, out)):
        if replaces:
            fs.rename(old, out)
        raise IOError(f"could not move staged output {staged!r} to {output!r}")
    if replaces:
        fs.delete(old, True)


def replace_output(df: DataFrame, output: str, inputs: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet to ``output``, replacing it when complete."""
    check_no_overlap(df.sparkSession, output, inputs)
    staged = _staging_path(output)
    df.write.parquet(staged)
    _replace(df.sparkSession, staged, output)


def _staging_path(output: str) -> str:
    """A fresh hidden sibling of ``output`` (same folder, name starting with ``_``)."""
    base = output.rstrip("/")
    head, sep, name = base.rpartition("/")
    return f"{head}{sep}_{name}.staging-{uuid.uuid4().hex}"


def write_lines(df: DataFrame, line: Column, output: str, inputs: Sequence[str] = (),
                order: Sequence[Column | str] = (), band: str | None = None,
                compression: str | None = None) -> None:
    """Write one text line per row to ``output``, replacing it when complete.

    * ``order``: total order of the lines; part files numbered in order, so
      reading them in name order gives the lines in order.
    * ``band``: one sub-folder ``<band>=N`` per value (nothing for an
      absent value); every file holds one band and is sorted by ``order``.
      Rows are range-partitioned on (band, order), so a crowded band is
      written by many tasks in parallel, each file still sorted.
    """
    spark = df.sparkSession
    check_no_overlap(spark, output, inputs)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if band is not None:
        keyed = [F.col(band)] + order_cols
        # Adaptive execution sizes the range exchange to the data.
        shaped = (df.repartitionByRange(*keyed).sortWithinPartitions(*keyed)
                  .select(F.col(band), line.alias("value")))
    elif order_cols:
        shaped = df.orderBy(*order_cols).select(line.alias("value"))
    else:
        shaped = df.select(line.alias("value"))
    writer = shaped.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    if band is not None:
        writer = writer.partitionBy(band)
    staged = _staging_path(output)
    writer.text(staged)
    _replace(spark, staged, output)


def write_band_files(df: DataFrame, line: Column, output: str, band: str, num_bands: int,
                     order: Sequence[Column | str] = (), inputs: Sequence[str] = ()) -> None:
    """Write band N to the single file ``part-0000N`` (flat layout), sorted by ``order``.

    Every row of a band goes to one task, so use this only for outputs
    whose size is bounded (such as one winner per group); large outputs
    belong in ``write_lines(..., band=...)``, which splits a crowded band.
    Bands must be integers in ``[0, num_bands)``.
    """
    spark = df.sparkSession
    check_no_overlap(spark, output, inputs)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    shaped = (df.repartitionById(num_bands, F.col(band).cast("int"))
              .sortWithinPartitions(*order_cols).select(line.alias("value")))
    staged = _staging_path(output)
    shaped.write.mode("errorifexists").text(staged)
    _replace(spark, staged, output)


def write_key_value(df: DataFrame, output: str, key: str, value: str,
                    inputs: Sequence[str] = (), order: Sequence[Column | str] | None = None,
                    band: str | None = None) -> None:
    """Write ``key<TAB>value`` lines, ordered by key unless ``order`` is given."""
    write_lines(df, key_value_line(key, value), output, inputs=inputs,
                order=[key] if order is None else order, band=band)
