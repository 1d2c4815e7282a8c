"""Histories, compacted tables, phrase search, score deliveries and user steps against plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction

import duckdb
import pytest
from pyspark.sql import functions as F

from linemill.operators import cells as co
from linemill.operators.history import row_history
from linemill.operators.phrases import find_phrases, write_phrase_index
from linemill.operators.wordcount import word_collocations
from linemill.plans import cell_queries, job_queries, text_queries
from linemill.plans.deliveries import ScoreDeliveries

CELLS = "row_key STRING, family STRING, qualifier STRING, version BIGINT, value STRING"


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return {"small": small_dir, "odd": odd_dir}[request.param]


def table(data_dir: str, name: str) -> list[dict]:
    found = duckdb.connect().execute(f"SELECT * FROM '{os.path.join(data_dir, name)}.parquet'")
    names = [d[0] for d in found.description]
    return [dict(zip(names, row)) for row in found.fetchall()]


def test_history_does_not_depend_on_the_slices(spark):
    writes = [("a", "x", 5, "1"), ("a", "y", 7, "1"), ("a", "x", 7, "1"), ("a", "x", 9, None), ("a", "y", 30, "2"),
              ("a", "x", 31, None), ("a", "x", 50, "3"), ("a", "x", 50, "3"), ("b", "y", 1, None), ("b", "z", 0, "other")]
    df = spark.createDataFrame([(r, "f", q, v, value) for r, q, v, value in writes], CELLS)
    want = {("a", 5, 7, "1", None), ("a", 7, 9, "1", "1"), ("a", 9, 30, None, "1"), ("a", 30, 50, None, "2"),
            ("a", 50, None, "3", "2"), ("b", 1, None, None, None)}
    for slice_ms in (1, 10, 1000):
        got = row_history(df, {"x": ("f", "x"), "y": ("f", "y")}, slice_ms).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want


def test_compacting_keeps_the_current_state_and_lookups_in_place(spark, data_dir):
    compact = cell_queries.compact_keyed_table(spark, data_dir)
    current = lambda cells: Counter(map(tuple, co.latest_cells(cells).collect()))
    assert current(compact) == current(spark.read.parquet(f"{data_dir}/blog_cells.parquet"))
    assert Counter(map(tuple, co.compact_cells(compact).collect())) == Counter(map(tuple, compact.collect()))

    name = spark.sql("SHOW TABLES").where("tableName LIKE 'blog_compact_%'").first()["tableName"]
    requests = spark.createDataFrame([("blog3",), ("blog3",), ("nowhere",), (None,)], "row_key STRING")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = co.stored_rows(requests, name)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One exchange, of the requested keys; the cells are joined and compared where they lie.
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert {r.row_key for r in found.collect()} == {"blog3"}


def find_plainly(lines: list[dict], phrases: set[tuple]) -> dict:
    found = Counter()
    for line in {(r["file_path"], r["byte_offset"]): r for r in lines}.values():
        words = [w.lower() for w in split(line["line"])]
        for phrase in phrases:
            n = sum(tuple(words[i:i + len(phrase)]) == phrase for i in range(len(words) - len(phrase) + 1))
            if n:
                found[" ".join(phrase), line["file_path"], line["byte_offset"]] = n
    return found


def split(text: str) -> list[str]:
    for blank in "\t\n\r\f":
        text = text.replace(blank, " ")
    return [word for word in text.split(" ") if word]


def test_phrases_of_tags(spark, data_dir):
    phrases = {tuple(w.lower() for w in split(r["term"])) for r in table(data_dir, "tag_terms") if r["term"]}
    want = find_plainly(table(data_dir, "text_lines"), {p for p in phrases if len(p) > 1})
    got = text_queries.search_tag_phrases(spark, data_dir).collect()
    assert {tuple(r)[:3]: r.n for r in got} == want and len(got) == len(want)


def test_overlapping_and_short_phrases(spark, scratch_dir):
    lines = [{"file_path": "f", "byte_offset": i, "line": t} for i, t in enumerate(
        ["a a A a", "x\ta  b", "b a", "", "the end a b a b", "a a A a"])]
    df = spark.createDataFrame([(r["file_path"], r["byte_offset"], r["line"]) for r in lines * 2],
                               "file_path STRING, byte_offset BIGINT, line STRING")
    write_phrase_index(df, f"{scratch_dir}/index")
    asked = ["a a", " A\tB ", "b a b", "a", "a missing", "", None, "a b"]
    got = find_phrases(spark, f"{scratch_dir}/index", spark.createDataFrame([(p,) for p in asked], "phrase STRING"))
    want = find_plainly(lines, {tuple(split(p.lower())) for p in asked if p})
    assert {tuple(r)[:3]: r.n for r in got.collect()} == want


def test_a_search_joins_only_places_of_asked_pairs(spark, scratch_dir):
    lines = [("f", i, "a x b y " * 20 + ("a b" if i == 7 else "")) for i in range(50)]
    write_phrase_index(spark.createDataFrame(lines, "file_path STRING, byte_offset BIGINT, line STRING"), f"{scratch_dir}/index")
    got = find_phrases(spark, f"{scratch_dir}/index", spark.createDataFrame([("a b",)], "phrase STRING"))
    assert [tuple(r) for r in got.collect()] == [("a b", "f", 7, 1)]
    # Both words are in every line, but next to each other only once.
    assert sum(spark.read.parquet(file).count() for file in got.inputFiles()) <= 2


def test_collocations(spark, data_dir):
    pairs = Counter()
    for line in {(r["file_path"], r["byte_offset"]): r["line"] for r in table(data_dir, "text_lines")}.values():
        words = [w.lower() for w in split(line)]
        pairs.update(zip(words, words[1:]))
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    got = {(r.first_word, r.second_word): r for r in text_queries.word_collocations(spark, data_dir).collect()}
    assert {pair: r.cnt for pair, r in got.items()} == pairs
    for (a, b), r in got.items():
        assert r.lift == pytest.approx(r.cnt * pairs.total() / (first[a] * second[b]), rel=1e-12)
    assert word_collocations(spark.createDataFrame([("one",), ("",), (None,)], "line STRING")).count() == 0


def test_refused_delivery_keeps_what_was_published(spark, scratch_dir):
    def lines(path, good, bad):
        return [(path, i, f"n{i},{i},x,{good}") for i in range(good)] + [(path, 1000 + i, "bad") for i in range(bad)]

    kind = "file_path STRING, byte_offset BIGINT, line STRING"
    job = ScoreDeliveries(f"{scratch_dir}/scores", f"{scratch_dir}/bad")
    assert job.load(spark.createDataFrame(lines("a/1 é.csv", 3, 0) + lines("2026", 150, 1), kind), "one").collect()[0][0] == "2026"
    assert job.load(spark.createDataFrame(lines("2026", 199, 1) * 2, kind), "two").count() == 0
    report = job.load(spark.createDataFrame(lines("2026", 5, 2) + lines("a/1 é.csv", 4, 0), kind), "three").collect()
    assert [tuple(r) for r in report] == [("2026", 7, 2)]
    published = Counter((r.file_path, r.score) for r in job.records(spark).collect())
    assert published == {("2026", 199): 199, ("a/1 é.csv", 4): 4}
    bad = spark.read.parquet(f"{scratch_dir}/bad/three").collect()
    assert {tuple(r) for r in bad} == {("2026", 1000 + i, "bad", "missing_field") for i in range(2)}


def test_cache_hits(spark, data_dir):
    stored, want = {}, {}
    for r in sorted(table(data_dir, "lookup_keys"), key=lambda r: (r["requested_at"], r["request_id"])):
        key, at = r["row_key"], r["requested_at"]
        if key is not None:
            hit = key in stored and at - stored[key] < timedelta(days=1)
            stored[key] = stored[key] if hit else at
            want[r["request_id"], key, hit] = 1
    assert Counter(map(tuple, job_queries.lookup_cache_hits(spark, data_dir).collect())) == want


def test_score_trend(spark, data_dir):
    points = defaultdict(list)
    lines = {(r["file_path"], r["byte_offset"]): r["line"] for r in table(data_dir, "score_lines")}
    records = spark.createDataFrame([(line,) for line in lines.values()], "line STRING")
    from linemill.sources.score_records import valid_records

    for r in valid_records(records).collect():
        points[r.sex].append((r.age, r.score))
    got = {r.sex: r for r in job_queries.score_trend_by_sex(spark, data_dir).collect()}
    assert got.keys() == points.keys()
    for sex, some in points.items():
        n, mean = len(some), Fraction(sum(x for x, _ in some), len(some))
        spread = sum((x - mean) ** 2 for x, _ in some)
        slope = sum((x - mean) * y for x, y in some) / spread if spread else None
        start = None if slope is None else Fraction(sum(y for _, y in some), n) - slope * mean
        assert (got[sex].n, got[sex].slope, got[sex].intercept) == (
            n, None if slope is None else float(slope), None if start is None else float(start))
