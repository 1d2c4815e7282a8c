"""Word counts maintained across repeated batch runs.

Each run merges the lines it has not merged before into a counts table.
A line is identified by (file_path, byte_offset), so a repeated delivery
of an already merged line adds nothing.  The table is merge-on-read: a
run writes only the counts of its new lines (a delta), so its cost grows
with the new lines, not with the vocabulary; readers add the committed
deltas to the latest compacted base, and ``compact`` folds them into a
new base.  Layout under ``state_dir``::

    counts/run=N/attempt=A/   delta counts of run N, or a full base
    seen/run=N/attempt=A/     ids of the lines merged by run N
    commits/run=N/            one row: the attempt that committed run N
                              and whether it is a delta or a base

A run writes its attempt folders first and its commit row last.  A run
that fails before committing leaves folders that readers ignore, and a
rerun simply writes a new attempt, so counts stay exact whatever fails or
is repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators.wordcount import dedup_deliveries, word_count
from linemill.session import new_work_dir

LINE_ID = ("file_path", "byte_offset")
DELTA, BASE = "delta", "base"


class IncrementalWordCount:
    """A counts table under ``state_dir`` that runs merge new lines into."""

    def __init__(self, state_dir: str):
        self.state_dir = state_dir.rstrip("/")

    def _exists(self, spark: SparkSession, path: str) -> bool:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))

    def _committed(self, spark: SparkSession) -> list[tuple[int, str, str]]:
        """(run, attempt, kind) of every committed run, in run order."""
        if not self._exists(spark, f"{self.state_dir}/commits"):
            return []
        # One small row per committed run.
        rows = spark.read.schema("run INT, kind STRING, attempt STRING").parquet(
            f"{self.state_dir}/commits").collect()
        return sorted((r["run"], r["attempt"], r["kind"]) for r in rows)

    def _commit(self, spark: SparkSession, run: int, attempt: str, kind: str) -> None:
        # A folder of its own for each attempt: one that broke off holds no row and is in nobody's way.
        spark.createDataFrame([(run, kind)], "run INT, kind STRING").coalesce(1).write.parquet(
            f"{self.state_dir}/commits/attempt={attempt}")

    def counts(self, spark: SparkSession) -> DataFrame:
        """Current counts: the latest base plus every later delta, summed per word."""
        committed = self._committed(spark)
        if not committed:
            return spark.createDataFrame([], "word STRING, cnt BIGINT")
        start = max([i for i, c in enumerate(committed) if c[2] == BASE], default=0)
        paths = [f"{self.state_dir}/counts/run={r}/attempt={a}" for r, a, _ in committed[start:]]
        parts = spark.read.schema("word STRING, cnt BIGINT").parquet(*paths)
        return parts.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))

    def merge(self, spark: SparkSession, lines: DataFrame) -> int:
        """Merge the not-yet-merged lines of ``lines``; returns the new run number."""
        committed = self._committed(spark)
        run = committed[-1][0] + 1 if committed else 1
        attempt = uuid.uuid4().hex
        fresh = lines.select(*LINE_ID, "line")
        if committed:
            seen_paths = [f"{self.state_dir}/seen/run={r}/attempt={a}" for r, a, _ in committed
                          if self._exists(spark, f"{self.state_dir}/seen/run={r}/attempt={a}")]
            if seen_paths:
                seen = spark.read.schema("file_path STRING, byte_offset BIGINT").parquet(*seen_paths)
                fresh = fresh.join(seen, list(LINE_ID), "left_anti")
        # Stored once, the new lines give both the ids and the counts, so the two agree
        # and the text is shuffled a single time.
        stage = f"{new_work_dir(spark, 'merged-lines')}/lines"
        dedup_deliveries(fresh).write.parquet(stage)
        staged = spark.read.schema("file_path STRING, byte_offset BIGINT, line STRING").parquet(stage)
        staged.select(*LINE_ID).write.parquet(f"{self.state_dir}/seen/run={run}/attempt={attempt}")
        delta = word_count(staged)
        delta.write.parquet(f"{self.state_dir}/counts/run={run}/attempt={attempt}")
        self._commit(spark, run, attempt, DELTA)
        return run

    def compact(self, spark: SparkSession) -> int:
        """Fold the base and its deltas into a new base run; returns its number.

        Merged line ids are kept, so later runs still skip repeats.
        """
        committed = self._committed(spark)
        run = committed[-1][0] + 1 if committed else 1
        attempt = uuid.uuid4().hex
        self.counts(spark).write.parquet(f"{self.state_dir}/counts/run={run}/attempt={attempt}")
        self._commit(spark, run, attempt, BASE)
        return run
