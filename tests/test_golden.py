"""Golden cases: the classic word-count and top-scorer samples, byte for byte."""

from __future__ import annotations

import glob
import hashlib
import os

from linemill.plans.jobs import top_scorer_job, word_count_job

# The classic word-count sample: six lines, no final newline.
WORD_COUNT_SAMPLE = "hadoop spark\nhadoop hive\nhbase flume\nsqoop hadoop\njava php\nspark hbase"
WORD_COUNT_EXPECTED = ("flume\t1\nhadoop\t3\nhbase\t2\nhive\t1\n"
                       "java\t1\nphp\t1\nspark\t2\nsqoop\t1\n")
WORD_COUNT_MD5 = "9c6a063886e6360a5efe7219968275de"

# The classic top-scorer sample: name,age,sex,score records.
AGE_SAMPLE = """Alice,23,female,45
Bob,34,male,89
Chris,67,male,97
Kristine,38,female,53
Connor,25,male,27
Daniel,78,male,95
James,34,male,79
Alex,52,male,69
Nance,7,female,98
Adam,9,male,37
Jacob,7,male,23
Mary,6,female,93
Clara,87,female,72
Monica,56,female,92
"""
# Expected MD5 of each band's output file, bands 0, 1, 2.
BAND_MD5 = {
    0: "2a07bec93189a13da4ceb4f521f54de6",
    1: "f82bad082984aaf47bb0f81d39161098",
    2: "64def30595b09fbc1f2c33e8259ca00f",
}


def _read_parts(folder: str) -> bytes:
    parts = sorted(p for p in glob.glob(os.path.join(folder, "part-*")))
    return b"".join(open(p, "rb").read() for p in parts)


def test_word_count_golden(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    with open(os.path.join(src, "wordCount.txt"), "w") as f:
        f.write(WORD_COUNT_SAMPLE)
    out = os.path.join(scratch_dir, "out")
    word_count_job(spark, src, out)
    data = _read_parts(out)
    assert data.decode() == WORD_COUNT_EXPECTED
    assert hashlib.md5(data).hexdigest() == WORD_COUNT_MD5


def test_top_scorer_golden(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    with open(os.path.join(src, "age.txt"), "w") as f:
        f.write(AGE_SAMPLE)
    out = os.path.join(scratch_dir, "out")
    top_scorer_job(spark, src, out)
    for band, md5 in BAND_MD5.items():
        data = _read_parts(os.path.join(out, f"band={band}"))
        assert hashlib.md5(data).hexdigest() == md5, (band, data)
    first = _read_parts(os.path.join(out, "band=0")).decode().splitlines()
    assert first == ["Nance\tNance,age-7,sex-female,score-98", "Adam\tAdam,age-9,sex-male,score-37"]


def test_top_scorer_golden_flat_files(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    with open(os.path.join(src, "age.txt"), "w") as f:
        f.write(AGE_SAMPLE)
    out = os.path.join(scratch_dir, "out")
    top_scorer_job(spark, src, out, flat=True)
    for band, md5 in BAND_MD5.items():
        part = glob.glob(os.path.join(out, f"part-{band:05d}-*"))
        assert len(part) == 1
        assert hashlib.md5(open(part[0], "rb").read()).hexdigest() == md5
