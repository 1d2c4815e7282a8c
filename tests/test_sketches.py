"""Approximate aggregates stay within their stated bounds (brute-force checks)."""

from __future__ import annotations

import math
import random
from collections import Counter

from linemill.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters


def test_heavy_hitters_exact_membership(spark):
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(1.1))}" for _ in range(60000)]
    df = spark.createDataFrame([(w,) for w in words], "word STRING").repartition(6)
    got = {r["word"]: r["est_cnt"] for r in heavy_hitters(df, "word", 0.001).collect()}
    counts = Counter(words)
    n = len(words)
    must = {w for w, c in counts.items() if c >= 0.001 * n}
    assert must <= set(got)
    assert all(counts[w] >= 0.0009 * n for w in got)
    assert all(abs(got[w] - counts[w]) <= 0.01 * counts[w] for w in got)


def test_approx_distinct_within_two_percent(spark):
    df = spark.range(0, 50000).selectExpr("CAST(id % 20011 AS STRING) AS w")
    est = approx_distinct(df, "w", rsd=0.007).first()["estimate"]
    assert abs(est - 20011) <= 0.02 * 20011


def test_quantiles_within_rank_tolerance(spark):
    rng = random.Random(2)
    rows = [(g, rng.randint(-10, 100)) for g in ("a", "b") for _ in range(3000)]
    df = spark.createDataFrame(rows, "g STRING, score INT")
    for r in approx_quantiles(df, "score", ["g"]).collect():
        values = sorted(s for g, s in rows if g == r["g"])
        n = len(values)
        assert r["n"] == n
        tol = max(1, math.ceil(0.01 * n))
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - target) <= tol for k in ranks), (p, got)
