"""Score records: parsing, strictness, bands, ties and low scores."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from linemill.operators.scores import best_record_per_name, top_scorers
from linemill.sources.score_records import invalid_records, valid_records


def _lines(spark, lines):
    return spark.createDataFrame([(f"f{i}", i, l) for i, l in enumerate(lines)],
                                 "file_path STRING, byte_offset BIGINT, line STRING")


def _records(spark, rows):
    return spark.createDataFrame(rows, "name STRING, age INT, sex STRING, score INT")


@pytest.mark.parametrize("line,record", [
    ("a,+5,f,007", ("a", 5, "f", 7)),
    ("a,5,f,7,extra", ("a", 5, "f", 7)),
    (",5,,7", ("", 5, "", 7)),
])
def test_valid_lines(spark, line, record):
    rows = valid_records(_lines(spark, [line])).collect()
    assert [tuple(r) for r in rows] == [record]


# Deliberately malformed record lines, made up for the test.
@pytest.mark.parametrize("line,reason", [
    ("", "missing_field"), ("a,5,f", "missing_field"), ("a,5,f,", "bad_integer"),
    ("name,age,sex,score", "bad_integer"), ("a, 5,f,7", "bad_integer"),
    ("a,1.5,f,7", "bad_integer"), ("a,5,f,2147483648", "bad_integer"),
    ('"a,b",5,f,7', "bad_integer"), ("a;5;f;7", "missing_field"), ("a,٥,f,7", "bad_integer"),
])
def test_invalid_lines_and_reasons(spark, line, reason):
    df = _lines(spark, [line])
    assert valid_records(df).count() == 0
    assert [r["reason"] for r in invalid_records(df).collect()] == [reason]


def test_valid_and_invalid_partition_the_input(spark, small_dir):
    from linemill.sources.tables import read_table

    lines = read_table(spark, small_dir, "score_lines")
    assert valid_records(lines).count() + invalid_records(lines).count() == lines.count()


@pytest.mark.parametrize("line", ["a,1.5,f,7", "a, 5,f,7", "name,age,sex,score", ""])
def test_strict_mode_fails_even_when_only_name_is_selected(spark, line):
    df = _lines(spark, ["ok,5,f,7", line])
    with pytest.raises(Exception, match="invalid score record"):
        valid_records(df, strict=True).select("name").collect()
    with pytest.raises(Exception, match="invalid score record"):
        valid_records(df, strict=True).where(F.col("score") > 100).count()


def test_strict_mode_passes_clean_input(spark):
    assert valid_records(_lines(spark, ["a,1,f,2"]), strict=True).count() == 1


def _winners(df):
    return {(r["band"], r["sex"]): (r["name"], r["age"], r["score"]) for r in df.collect()}


def test_band_edges(spark):
    recs = _records(spark, [("a", 19, "f", 1), ("b", 20, "f", 2), ("c", 50, "f", 3), ("d", 51, "f", 4)])
    assert _winners(top_scorers(recs)) == {(0, "f"): ("a", 19, 1), (1, "f"): ("c", 50, 3),
                                           (2, "f"): ("d", 51, 4)}


def test_negative_age_is_band_zero(spark):
    assert _winners(top_scorers(_records(spark, [("a", -1, "f", 1)]))) == {(0, "f"): ("a", -1, 1)}


def test_ties_in_any_input_order(spark):
    rows = [("z", 30, "m", 9), ("y", 31, "m", 9), ("y", 30, "m", 9)]
    for perm in itertools.permutations(rows):
        assert _winners(top_scorers(_records(spark, list(perm)))) == {(1, "m"): ("y", 30, 9)}


def test_groups_without_positive_score_give_no_row(spark):
    recs = _records(spark, [("a", 30, "f", 5), ("b", 30, "m", 0), ("c", 30, "m", -4)])
    assert _winners(top_scorers(recs)) == {(1, "f"): ("a", 30, 5)}


def test_sex_is_case_sensitive(spark):
    recs = _records(spark, [("a", 30, "F", 5), ("b", 30, "f", 6)])
    assert set(_winners(top_scorers(recs))) == {(1, "F"), (1, "f")}


def test_best_record_per_name_has_no_floor(spark):
    recs = _records(spark, [("a", 30, "m", -4), ("a", 20, "m", -4), ("a", 20, "f", -4),
                            ("b", 1, "x", 0)])
    got = {tuple(r) for r in best_record_per_name(recs).collect()}
    assert got == {("a", 20, "f", -4), ("b", 1, "x", 0)}


def test_top_three_ranks(spark):
    recs = _records(spark, [(c, 30, "f", s) for c, s in zip("abcde", [5, 9, 9, 1, 7])])
    got = [(r["rank"], r["name"]) for r in top_scorers(recs, n=3, rank="rank").orderBy("rank").collect()]
    assert got == [(1, "b"), (2, "c"), (3, "e")]


def test_key_by_third_field_quarantines_short_lines(spark, scratch_dir):
    import os

    from linemill.sources.score_records import key_by_field

    df = _lines(spark, ["a,b,c,d", "a,b", "", ",,", "x,y,,z", None])
    q = os.path.join(scratch_dir, "short")
    got = [(r["key"], r["value"]) for r in key_by_field(df, 3, keep=("byte_offset",), quarantine=q)
           .orderBy("byte_offset").collect()]
    assert got == [("c", "a,b,c,d"), ("", ",,"), ("", "x,y,,z")]
    quarantined = ["<null>" if r["line"] is None else r["line"] for r in spark.read.parquet(q).collect()]
    assert sorted(quarantined) == ["", "<null>", "a,b"]


def test_single_file_job_takes_exactly_one_input(spark, scratch_dir):
    import os

    from linemill.plans.jobs import single_file_word_count_job

    p = os.path.join(scratch_dir, "a.txt")
    with open(p, "w") as f:
        f.write("x x")
    with pytest.raises(ValueError):
        single_file_word_count_job(spark, p, p, os.path.join(scratch_dir, "out"))
    single_file_word_count_job(spark, p, os.path.join(scratch_dir, "out"))
    assert open(glob_one(os.path.join(scratch_dir, "out"))).read() == "x\t2\n"


def glob_one(folder):
    import glob
    import os

    parts = [p for p in glob.glob(os.path.join(folder, "part-*")) if os.path.getsize(p)]
    assert len(parts) == 1
    return parts[0]


def test_read_score_files_strict_and_quarantine(spark, scratch_dir):
    import os

    from linemill.sources.score_records import read_score_files

    d = os.path.join(scratch_dir, "in")
    os.makedirs(d)
    with open(os.path.join(d, "s.csv"), "w") as f:
        f.write("a,1,f,2\nname,age,sex,score\n")
    q = os.path.join(scratch_dir, "q")
    rows = read_score_files(spark, d, quarantine=q).collect()
    assert [tuple(r) for r in rows] == [("a", 1, "f", 2)]
    assert [r["line"] for r in spark.read.parquet(q).collect()] == ["name,age,sex,score"]
    with pytest.raises(Exception, match="invalid score record"):
        read_score_files(spark, d, strict=True).select("name").collect()


def test_null_line_is_invalid(spark):
    df = spark.createDataFrame([("f", 0, None), ("f", 1, "a,1,f,2")],
                               "file_path STRING, byte_offset BIGINT, line STRING")
    assert valid_records(df).count() == 1
    assert [(r["byte_offset"], r["reason"]) for r in invalid_records(df, keep=("byte_offset",)).collect()] \
        == [(0, "missing_field")]
    with pytest.raises(Exception, match="invalid score record"):
        valid_records(df, strict=True).collect()
