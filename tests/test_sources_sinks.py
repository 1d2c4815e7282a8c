"""Line reading, repeated inputs, text output, overwrite and banded output."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from linemill.operators.wordcount import word_count
from linemill.plans.jobs import lookup_job, read_key_value_output, word_count_job, write_records_by_band
from linemill.sinks.text import OutputOverlapError, key_value_line, write_key_value
from linemill.sources.score_records import read_score_files
from linemill.sources.text_files import read_lines


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_line_endings_bom_and_hidden_files(spark, scratch_dir):
    # Made-up file with a byte-order mark and mixed line ends.
    d = os.path.join(scratch_dir, "in")
    _write(os.path.join(d, "a.txt"), b"\xef\xbb\xbfa b\r\nc\rd\n\ne")
    _write(os.path.join(d, "_h"), b"hidden\n")
    _write(os.path.join(d, ".h"), b"hidden\n")
    lines = sorted(r["line"] for r in read_lines(spark, d).collect())
    assert lines == sorted(["a b", "c", "d", "", "e"])


def test_gzip_by_extension(spark, scratch_dir):
    d = os.path.join(scratch_dir, "in")
    _write(os.path.join(d, "a.txt.gz"), gzip.compress(b"x y\nz\n"))
    assert sorted(r["line"] for r in read_lines(spark, d).collect()) == ["x y", "z"]


def test_invalid_utf8_becomes_replacement_char(spark, scratch_dir):
    # Deliberately corrupted bytes, made up for the test.
    p = os.path.join(scratch_dir, "bad.txt")
    _write(p, b"a\xffb\na\xfeb")
    counts = {r["word"]: r["cnt"] for r in word_count(read_lines(spark, p)).collect()}
    assert counts == {"a�b": 2}


def test_repeated_path_counts_twice(spark, scratch_dir):
    p = os.path.join(scratch_dir, "w.txt")
    _write(p, b"x y x")
    once = {r["word"]: r["cnt"] for r in word_count(read_lines(spark, p)).collect()}
    twice = {r["word"]: r["cnt"] for r in word_count(read_lines(spark, p, p)).collect()}
    assert twice == {k: 2 * v for k, v in once.items()}


def test_counts_are_64_bit(spark):
    df = spark.createDataFrame([("k", 2147483647), ("k", 1)], "key STRING, value INT")
    total = df.groupBy("key").agg(F.sum(F.col("value").cast("bigint")).alias("s")).first()["s"]
    assert total == 2147483648


def _text(folder):
    return b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(folder, "part-*"))))


def test_text_output_is_not_quoted(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    write_key_value(spark.createDataFrame([('"q"', 1)], "k STRING, v BIGINT"), out, "k", "v")
    assert _text(out) == b'"q"\t1\n'


def test_null_key_or_value_fails(spark, scratch_dir):
    df = spark.createDataFrame([(None, 1)], "k STRING, v BIGINT")
    with pytest.raises(Exception):
        df.select(key_value_line("k", "v")).collect()


def test_second_write_replaces_first(spark, scratch_dir):
    src1 = os.path.join(scratch_dir, "a.txt")
    src2 = os.path.join(scratch_dir, "b.txt")
    _write(src1, b"only first")
    _write(src2, b"second second")
    out = os.path.join(scratch_dir, "out")
    word_count_job(spark, src1, out)
    word_count_job(spark, src2, out)
    got = {r["word"]: r["cnt"] for r in read_key_value_output(spark, out).collect()}
    assert got == {"second": 2}
    assert not [p for p in os.listdir(scratch_dir) if "staging" in p]


@pytest.mark.parametrize("where", ["same", "inside", "above"])
def test_overlapping_output_is_refused(spark, scratch_dir, where):
    d = os.path.join(scratch_dir, "data", "in")
    _write(os.path.join(d, "a.txt"), b"keep me")
    out = {"same": d, "inside": os.path.join(d, "out"), "above": os.path.join(scratch_dir, "data")}[where]
    with pytest.raises(OutputOverlapError):
        word_count_job(spark, d, out)
    assert open(os.path.join(d, "a.txt"), "rb").read() == b"keep me"


def test_overlap_guard_resolves_globs_and_uris(spark, scratch_dir):
    d = os.path.join(scratch_dir, "in")
    _write(os.path.join(d, "a.txt"), b"x")
    with pytest.raises(OutputOverlapError):
        word_count_job(spark, os.path.join(scratch_dir, "i*"), "file://" + d)


def test_failed_job_keeps_old_output(spark, scratch_dir):
    from linemill.plans.jobs import top_scorer_job

    good = os.path.join(scratch_dir, "good")
    bad = os.path.join(scratch_dir, "bad")
    _write(os.path.join(good, "a.csv"), b"a,30,f,5\n")
    _write(os.path.join(bad, "a.csv"), b"a,30,f,5\nname,age,sex,score\n")
    out = os.path.join(scratch_dir, "out")
    top_scorer_job(spark, good, out)
    before = _text(os.path.join(out, "band=1"))
    with pytest.raises(Exception):
        top_scorer_job(spark, bad, out, strict=True)
    assert _text(os.path.join(out, "band=1")) == before


def test_quarantine_holds_bad_lines(spark, scratch_dir):
    from linemill.plans.jobs import top_scorer_job

    src = os.path.join(scratch_dir, "in")
    _write(os.path.join(src, "a.csv"), b"a,30,f,5\nname,age,sex,score\n\n")
    q = os.path.join(scratch_dir, "q")
    top_scorer_job(spark, src, os.path.join(scratch_dir, "out"), quarantine=q)
    bad = spark.read.parquet(q).collect()
    assert sorted((r["offset"], r["line"]) for r in bad) == [(9, "name,age,sex,score"), (28, "")]
    assert all(r["file_path"].endswith("a.csv") for r in bad)


def test_banded_files_hold_one_band_sorted_by_sex(spark, scratch_dir):
    import random

    rng = random.Random(7)
    rows = [(f"n{i}", rng.choice([5, 25, 70]), rng.choice(["m", "f", "x", "F"]), rng.randint(-5, 50))
            for i in range(3000)]
    recs = spark.createDataFrame(rows, "name STRING, age INT, sex STRING, score INT")
    out = os.path.join(scratch_dir, "out")
    write_records_by_band(recs, out)
    bands = sorted(os.listdir(out))
    assert [b for b in bands if b.startswith("band=")] == ["band=0", "band=1", "band=2"]
    total = 0
    for b in ("band=0", "band=1", "band=2"):
        band_sexes = []
        for part in sorted(glob.glob(os.path.join(out, b, "part-*"))):
            sexes = [l.rsplit(",sex-", 1)[1].split(",score-")[0]
                     for l in open(part, encoding="utf-8").read().splitlines()]
            assert sexes == sorted(sexes)
            band_sexes += sexes
        assert band_sexes == sorted(band_sexes)
        total += len(band_sexes)
    assert total == len(rows)


def test_sum_by_key_widens_to_64_bit(spark):
    from linemill.operators.wordcount import sum_by_key

    df = spark.createDataFrame([("k", 2147483647), ("k", 1), ("j", -3)], "key STRING, value INT")
    got = {r["key"]: r["total"] for r in sum_by_key(df, "key", "value").collect()}
    assert got == {"k": 2147483648, "j": -3}


def test_line_table_job_quarantines_with_offsets(spark, scratch_dir):
    from linemill.plans.jobs import read_report_output, top_scorer_lines_job

    lines = spark.createDataFrame(
        [("/s.csv", 0, "a,30,f,5"), ("/s.csv", 9, "a, 5,f,7"), ("/s.csv", 18, "b,70,m,8")],
        "file_path STRING, byte_offset BIGINT, line STRING")
    out, q = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "q")
    top_scorer_lines_job(lines, out, quarantine=q)
    got = sorted(tuple(r) for r in read_report_output(spark, out).collect())
    assert got == [(1, "a", 30, "f", 5), (2, "b", 70, "m", 8)]
    bad = [(r["file_path"], r["byte_offset"], r["reason"]) for r in spark.read.parquet(q).collect()]
    assert bad == [("/s.csv", 9, "bad_integer")]


def test_command_line_word_count(spark, scratch_dir):
    from linemill.plans.jobs import main

    src = os.path.join(scratch_dir, "in.txt")
    _write(src, b"b a b")
    out = os.path.join(scratch_dir, "out")
    assert main(["wordcount", src, out]) == 0
    assert _text(out) == b"a\t1\nb\t2\n"
    assert main(["unknown"]) == 2


def test_open_cells_by_table_name(spark):
    from linemill.operators.cells import lookup_row
    from linemill.sources.cells import open_cells

    spark.createDataFrame(
        [("blog3", "post", "title", 1, "x", "extra")],
        "row_key STRING, family STRING, qualifier STRING, version BIGINT, value STRING, more STRING",
    ).createOrReplaceTempView("blog")
    cells = open_cells(spark, "blog")
    assert cells.columns == ["row_key", "family", "qualifier", "version", "value"]
    assert [tuple(r) for r in lookup_row(cells, "blog3").collect()] == [("blog3", "post", "title", 1, "x")]


def test_recursive_reading_descends_into_folders(spark, scratch_dir):
    d = os.path.join(scratch_dir, "in")
    _write(os.path.join(d, "top.txt"), b"a")
    _write(os.path.join(d, "sub", "deep.txt"), b"b")
    flat = sorted(r["line"] for r in read_lines(spark, d).collect())
    deep = sorted(r["line"] for r in read_lines(spark, d, recursive=True).collect())
    assert flat == ["a"] and deep == ["a", "b"]


def test_staging_folder_is_a_hidden_sibling_of_the_output():
    from linemill.sinks.text import _staging_path

    assert _staging_path("out").startswith("_out.staging-")
    assert _staging_path("a/out/").startswith("a/_out.staging-")
    assert _staging_path("/x/out").startswith("/x/_out.staging-")
    assert _staging_path("hdfs://nn/x/out").startswith("hdfs://nn/x/_out.staging-")


def test_quarantine_over_its_input_is_refused(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    os.makedirs(source)
    with open(os.path.join(source, "a.csv"), "w") as f:
        f.write("ann,20,female,5\nbad\n")
    for quarantine in (source, scratch_dir, os.path.join(source, "bad")):
        with pytest.raises(OutputOverlapError):
            read_score_files(spark, source, quarantine=quarantine)
    assert read_score_files(spark, source).count() == 1


def test_lookup_job_replaces_its_output(spark, scratch_dir):
    cells = os.path.join(scratch_dir, "cells")
    spark.createDataFrame([("r", "f", "q", 1, "v")],
                          "row_key STRING, family STRING, qualifier STRING, version BIGINT, value STRING"
                          ).write.parquet(cells)
    for _ in range(2):
        lookup_job(spark, cells, "r", os.path.join(scratch_dir, "out"))
    assert spark.read.parquet(os.path.join(scratch_dir, "out")).count() == 1
