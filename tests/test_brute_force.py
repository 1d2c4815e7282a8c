"""Queries without reference SQL, checked against plain-Python brute force.

Python's ``str.lower`` applies the Unicode default full lower-case mapping
(final sigma included), independent of locale, so it is an independent
check of the lower-casing queries.  Approximate queries are checked
against exact counts within their stated bounds.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from linemill.plans import approx_queries, cell_queries, job_queries, text_queries

TOKEN = re.compile(r"[^ \t\n\r\f]+")


def _table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_lower_case_lines(spark, data_dir):
    want = Counter((r["file_path"], r["byte_offset"], r["line"].lower())
                   for r in _table(data_dir, "text_lines"))
    got = Counter(tuple(r) for r in text_queries.lower_case_lines(spark, data_dir).collect())
    assert got == want


def test_sql_lower_function(spark, data_dir):
    want = {r["term_id"]: (None if r["term"] is None else r["term"].lower())
            for r in _table(data_dir, "tag_terms")}
    got = {r["term_id"]: r["lowered"] for r in cell_queries.sql_lower_function(spark, data_dir).collect()}
    assert got == want


def test_tag_term_counts_case_folded(spark, data_dir):
    groups: dict = {}
    for r in _table(data_dir, "tag_terms"):
        if r["term"] is not None:
            n, keys = groups.get(r["term"].lower(), (0, set()))
            groups[r["term"].lower()] = (n + 1, keys | {r["row_key"]})
    want = {k: (n, len(keys)) for k, (n, keys) in groups.items()}
    got = {r["term_lower"]: (r["n"], r["n_rows"])
           for r in cell_queries.tag_term_counts_case_folded(spark, data_dir).collect()}
    assert got == want


def _tokens(data_dir):
    return [t for r in _table(data_dir, "text_lines") for t in TOKEN.findall(r["line"])]


def test_word_count_case_folded(spark, data_dir):
    want = Counter(t.lower() for t in _tokens(data_dir))
    got = {r["word"]: r["cnt"] for r in text_queries.word_count_case_folded(spark, data_dir).collect()}
    assert got == dict(want)


def test_approx_distinct_words(spark, data_dir):
    exact = len(set(_tokens(data_dir)))
    est = approx_queries.approx_distinct_words(spark, data_dir).first()["estimate"]
    assert abs(est - exact) <= 0.02 * exact


def test_approx_heavy_hitter_words(spark, data_dir):
    counts = Counter(_tokens(data_dir))
    n = sum(counts.values())
    got = {r["word"]: r["est_cnt"] for r in approx_queries.approx_heavy_hitter_words(spark, data_dir).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * n} <= set(got)
    assert all(counts[w] >= 0.0009 * n and abs(got[w] - counts[w]) <= 0.01 * counts[w] for w in got)


def _valid_records(data_dir):
    out = []
    for r in _table(data_dir, "score_lines"):
        f = r["line"].split(",")
        ints = []
        for v in (f[1:2] + f[3:4]) if len(f) >= 4 else []:
            ok = re.fullmatch(r"[+-]?[0-9]+", v, flags=re.ASCII) and -2**31 <= int(v) < 2**31
            ints.append(int(v) if ok else None)
        if len(f) >= 4 and None not in ints:
            age, score = ints
            band = 0 if age < 20 else 1 if age <= 50 else 2
            out.append((f[0], age, f[2], score, band))
    return out


def test_approx_score_quantiles(spark, data_dir):
    groups: dict = {}
    for name, age, sex, score, band in _valid_records(data_dir):
        groups.setdefault((band, sex), []).append(score)
    rows = approx_queries.approx_score_quantiles(spark, data_dir).collect()
    assert {(r["band"], r["sex"]) for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[(r["band"], r["sex"])])
        n = len(values)
        assert r["n"] == n
        tol = max(1, math.ceil(0.01 * n))
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(p * n)
            assert any(abs(i + 1 - target) <= tol for i, v in enumerate(values) if v == got)


def test_approx_distinct_names_per_band(spark, data_dir):
    names: dict = {}
    for name, age, sex, score, band in _valid_records(data_dir):
        names.setdefault(band, set()).add(name)
    got = {r["band"]: r["est_names"]
           for r in approx_queries.approx_distinct_names_per_band(spark, data_dir).collect()}
    assert set(got) == set(names)
    assert all(abs(got[b] - len(names[b])) <= 0.02 * len(names[b]) for b in names)


def test_module_template_is_empty(spark, data_dir):
    df = job_queries.module_map_reduce_template(spark, data_dir)
    assert df.count() == 0 and df.columns == ["key", "value"]
