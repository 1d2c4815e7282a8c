"""Incremental word counts: slices, repeated deliveries, reruns and failed runs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from linemill.operators.wordcount import dedup_deliveries, word_count
from linemill.plans.incremental import IncrementalWordCount


def _lines(spark):
    # Made-up lines for the test; the last rows repeat earlier deliveries.
    rows = [(f"/f{i % 4}", i, f"a{i % 9} b c{i % 2}") for i in range(200)]
    return spark.createDataFrame(rows + rows[150:], "file_path STRING, byte_offset BIGINT, line STRING")


def _counts(df):
    return {r["word"]: r["cnt"] for r in df.collect()}


def test_slices_and_reruns_give_deduplicated_counts(spark, scratch_dir):
    lines = _lines(spark)
    job = IncrementalWordCount(os.path.join(scratch_dir, "state"))
    job.merge(spark, lines.where("byte_offset < 70"))
    job.merge(spark, lines.where("byte_offset >= 70 AND byte_offset < 180"))
    job.merge(spark, lines.where("byte_offset >= 150"))
    job.merge(spark, lines.where("byte_offset >= 150"))
    assert _counts(job.counts(spark)) == _counts(word_count(dedup_deliveries(lines)))


def test_uncommitted_attempt_is_ignored(spark, scratch_dir):
    lines = _lines(spark)
    state = os.path.join(scratch_dir, "state")
    job = IncrementalWordCount(state)
    job.merge(spark, lines.where("byte_offset < 100"))
    # Leftovers of a run that failed before committing (made up for the test).
    spark.createDataFrame([("a1", 10**6)], "word STRING, cnt BIGINT").write.parquet(
        os.path.join(state, "counts", "run=2", "attempt=dead"))
    spark.createDataFrame([("/f0", 150)], "file_path STRING, byte_offset BIGINT").write.parquet(
        os.path.join(state, "seen", "run=2", "attempt=dead"))
    job.merge(spark, lines)
    assert _counts(job.counts(spark)) == _counts(word_count(dedup_deliveries(lines)))


def test_compaction_keeps_counts_and_later_merges(spark, scratch_dir):
    lines = _lines(spark)
    job = IncrementalWordCount(os.path.join(scratch_dir, "state"))
    job.merge(spark, lines.where("byte_offset < 80"))
    job.merge(spark, lines.where("byte_offset >= 60 AND byte_offset < 120"))
    job.compact(spark)
    job.merge(spark, lines)
    job.compact(spark)
    job.merge(spark, lines.where("byte_offset >= 150"))
    assert _counts(job.counts(spark)) == _counts(word_count(dedup_deliveries(lines)))


def test_a_broken_off_commit_does_not_block_the_next_merge(spark, scratch_dir):
    state = IncrementalWordCount(f"{scratch_dir}/state")
    lines = spark.createDataFrame([("f", 0, "a b")], "file_path STRING, byte_offset BIGINT, line STRING")
    os.makedirs(f"{scratch_dir}/state/commits/attempt=broken/_temporary")
    assert state.merge(spark, lines) == 1
    os.makedirs(f"{scratch_dir}/state/commits/attempt=later/_temporary")
    more = spark.createDataFrame([("f", 4, "b")], lines.schema)
    assert state.merge(spark, more) == 2
    assert {(r["word"], r["cnt"]) for r in state.counts(spark).collect()} == {("a", 1), ("b", 2)}


def test_a_merge_reads_its_lines_once(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        read.add(1)
        return line

    job = IncrementalWordCount(f"{scratch_dir}/state")
    lines = spark.createDataFrame(
        [("a", i, f"w{i % 3} x") for i in range(20)], "file_path STRING, byte_offset BIGINT, line STRING")
    job.merge(spark, lines.where("byte_offset < 5"))
    job.merge(spark, lines.withColumn("line", counted("line")))
    assert read.value <= 20
    assert {r["word"]: r["cnt"] for r in job.counts(spark).collect()} == {"w0": 7, "w1": 7, "w2": 6, "x": 20}
