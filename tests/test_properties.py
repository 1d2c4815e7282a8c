"""Properties: counts add up, and results do not depend on row order or partitioning."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linemill.operators.scores import top_scorers
from linemill.operators.wordcount import distinct_word_total, file_line_stats, word_count

TOKEN = re.compile(r"[^ \t\n\r\f]+")

# Separators mixed with characters that belong to tokens (vertical tab,
# no-break space, zero-width space, replacement character, Greek, emoji).
ALPHABET = [" ", "\t", "\f", "\x0b", "\xa0", "​", "�", "a", "B", ",", "Σ", "é", "\U0001f600"]
lines_strategy = st.lists(
    st.tuples(st.sampled_from(["/f1", "/f2", "/hot"]),
              st.text(alphabet=st.sampled_from(ALPHABET), max_size=25)),
    min_size=0, max_size=40)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=lines_strategy)
def test_word_count_adds_up_and_ignores_partitioning(spark, rows):
    df = spark.createDataFrame(rows, "file_path STRING, line STRING")
    want = Counter(t for _, line in rows for t in TOKEN.findall(line))
    one = {r["word"]: r["cnt"] for r in word_count(df.coalesce(1)).collect()}
    many = {r["word"]: r["cnt"] for r in word_count(df.repartition(5)).collect()}
    assert one == many == dict(want)
    totals = distinct_word_total(df).first()
    assert (totals["n_lines"], totals["n_tokens"], totals["n_distinct"]) == (
        len(rows), sum(want.values()), len(want))
    per_file = file_line_stats(df).collect()
    assert sum(r["n_tokens"] for r in per_file) == sum(want.values())
    assert sum(r["n_bytes"] for r in per_file) == sum(len(l.encode("utf-8")) for _, l in rows)


records_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", ""]), st.integers(-5, 90),
              st.sampled_from(["f", "m", "F"]), st.integers(-3, 6)),
    min_size=0, max_size=30)


@SETTINGS
@given(rows=records_strategy, seed=st.integers(0, 3))
def test_top_scorers_ignore_row_order(spark, rows, seed):
    import random

    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    schema = "name STRING, age INT, sex STRING, score INT"
    a = sorted(map(tuple, top_scorers(spark.createDataFrame(rows, schema)).collect()))
    b = sorted(map(tuple, top_scorers(spark.createDataFrame(shuffled, schema).repartition(3)).collect()))
    assert a == b
    want = {}
    for name, age, sex, score in rows:
        if score > 0:
            band = 0 if age < 20 else 1 if age <= 50 else 2
            best = want.get((band, sex))
            if best is None or (-score, name, age) < (-best[2], best[0], best[1]):
                want[(band, sex)] = (name, age, score)
    assert a == sorted((band, sex) + v for (band, sex), v in want.items())
