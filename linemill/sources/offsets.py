"""Text lines with the byte offset at which each starts in its file.

Files are cut into blocks and read in parallel, so a task knows where its block
begins but not where its first line does: the start of the block may lie inside
a line that belongs to the task before.  Lines are therefore cut at LF only,
which keeps every other byte, and each task adds up the bytes from its first line
on.  The bytes of a file's earlier blocks, one number per block, give the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.operators.ordering import _arrow_run_starts
from linemill.session import require_checkpoint_dir, ship_package
from linemill.sinks.text import _inside, _qualified

#: Blocks whose start may be broadcast: some tens of MB.  More are joined by a shuffle.
BROADCAST_BLOCKS = 200_000
#: Bytes of a UTF-8 byte-order mark, which readers skip.
MARK_BYTES = 3
COMPRESSED = r"\.(gz|bz2|deflate|snappy|lz4|zst|xz)$"


def _separate_scans(spark: SparkSession, paths: tuple[str, ...]) -> list[list[str]]:
    """Inputs dealt to scans so that none reads a file twice."""
    scans: list[tuple[list[str], list[str]]] = []
    for path in paths:
        roots = _qualified(spark, path)
        for chosen, taken in scans:
            if not any(_inside(a, b) or _inside(b, a) for a in roots for b in taken):
                break
        else:
            chosen, taken = [], []
            scans.append((chosen, taken))
        chosen.append(path)
        taken += roots
    return [chosen for chosen, _ in scans]


def _starts_in_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch with the bytes between the first line of the block and each line, and where blocks begin."""
    previous, carry = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        new = _arrow_run_starts(batch, ["file_path", "block"], previous)
        sizes = batch.column("size").to_numpy()
        starts = sizes.cumsum() - sizes
        begins = np.maximum.accumulate(np.where(new, starts, -carry))
        starts = starts - begins
        carry = int(starts[-1] + sizes[-1])
        previous = tuple(batch.column(k)[-1].as_py() for k in ("file_path", "block"))
        yield batch, starts, new


def _bytes_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a task has read of each block so far, once per block and batch; the largest counts."""
    for batch, starts, new in _starts_in_block(batches):
        last = np.append(np.flatnonzero(new[1:]), batch.num_rows - 1)
        ends = starts[last] + batch.column("size").to_numpy()[last]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(k).take(pa.array(last)) for k in ("file_path", "block", "file_size")), pa.array(ends)],
            names=["file_path", "block", "file_size", "bytes"])


def _lines_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with their place in the block; a CR inside ends a line, too."""
    for batch, starts, _ in _starts_in_block(batches):
        lines, rows = batch.column("line"), np.arange(batch.num_rows)
        if pc.any(pc.match_substring(lines, "\r")).as_py():
            pieces = [line.split(b"\r") for line in lines.to_pylist()]
            rows = np.repeat(rows, [len(p) for p in pieces])
            lines = pa.array([piece for p in pieces for piece in p], pa.binary())
            sizes = pc.binary_length(lines).to_numpy().astype(np.int64) + 1
            before = sizes.cumsum() - sizes
            first = np.searchsorted(rows, rows)
            starts = starts[rows] + before - before[first]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(k).take(pa.array(rows)) for k in ("file_path", "block")), pa.array(starts), lines],
            names=["file_path", "block", "start", "line"])


def _scan(spark: SparkSession, paths: list[str], recursive: bool) -> DataFrame:
    reader = spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", str(recursive).lower())
    value = F.col("value").cast("binary")
    size = F.octet_length(value)
    ended = F.substring(value, -1, 1) == F.lit(b"\r")  # CRLF is one end
    raw = reader.load(paths).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"), (size + 1).cast("long").alias("size"),
        F.when(ended, F.expr("substring(cast(value AS binary), 1, octet_length(value) - 1)")).otherwise(value).alias("line"))

    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_path")
    # Readers skip a byte-order mark: then the lines are shorter than the file.
    marked = ~F.lower("file_path").rlike(COMPRESSED) & (F.sum("bytes").over(whole) < F.col("file_size"))
    blocks = (
        raw.select("file_path", "block", "file_size", "size")
        .mapInArrow(_bytes_of_blocks, "file_path string, block bigint, file_size bigint, bytes bigint")
        .groupBy("file_path", "block").agg(F.max("file_size").alias("file_size"), F.max("bytes").alias("bytes"))
        .select("file_path", "block", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before"),
                F.when(marked, MARK_BYTES).otherwise(0).alias("mark"))
        .where("before > 0 OR mark > 0").checkpoint())
    small = blocks.count() <= BROADCAST_BLOCKS
    lines = raw.select("file_path", "block", "size", "line").mapInArrow(
        _lines_of_blocks, "file_path string, block bigint, start bigint, line binary")
    start = F.col("start") + F.coalesce("before", F.lit(0))
    return lines.join(F.broadcast(blocks) if small else blocks, ["file_path", "block"], "left").select(
        "file_path", F.when(start > 0, start + F.coalesce("mark", F.lit(0))).otherwise(0).alias("offset"),
        F.make_valid_utf8(F.col("line").cast("string")).alias("line"))


def read_lines_with_offsets(spark: SparkSession, *paths: str, recursive: bool = False) -> DataFrame:
    """One row per line of every input: ``file_path, offset, line``.

    ``offset`` is the number of bytes in the file before the line, however the
    file is split for reading.  LF, CR and CRLF end a line.  A leading byte-order
    mark isn't part of the first line, which starts at 0 all the same.  In a
    compressed file offsets count the unpacked bytes, without such a mark.
    Invalid UTF-8 becomes U+FFFD.  A path given twice is read twice.

    The sizes of all lines are read first, then the lines themselves.  A file that
    uses CR alone can't be split; it is read as one value of at most 2 GB.
    """
    if not paths:
        raise ValueError("read_lines_with_offsets needs at least one input path")
    ship_package(spark)
    require_checkpoint_dir(spark)
    return reduce(DataFrame.unionByName, [_scan(spark, scan, recursive) for scan in _separate_scans(spark, paths)])
