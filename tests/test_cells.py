"""Keyed cells: newest version per column, exact keys, as-of and batch lookups."""

from __future__ import annotations

import pytest

from linemill.operators import cells as co

SCHEMA = "row_key STRING, family STRING, qualifier STRING, version BIGINT, value STRING"
CELLS = [
    ("blog3", "post", "title", 1, "Draft"),
    ("blog3", "post", "title", 2, "Final"),
    ("blog3", "post", "title", 2, "Final"),  # exact repeat
    ("blog3", "meta", "title", 1, "Notes"),
    ("blog3", "meta", "lang", 5, None),     # newest value is null
    ("blog3", "meta", "lang", 3, "el"),
    ("blog30", "post", "title", 9, "Other"),
    ("Blog3", "post", "title", 9, "Case"),
    ("blog3 ", "post", "title", 9, "Blank"),
]


def _cells(spark):
    return spark.createDataFrame(CELLS, SCHEMA)


def test_lookup_row(spark):
    got = {tuple(r) for r in co.lookup_row(_cells(spark), "blog3").collect()}
    assert got == {("blog3", "post", "title", 2, "Final"), ("blog3", "meta", "title", 1, "Notes"),
                   ("blog3", "meta", "lang", 5, None)}


def test_lookup_missing_row(spark):
    assert co.lookup_row(_cells(spark), "blog4").count() == 0


def test_lookup_as_of(spark):
    got = {tuple(r) for r in co.lookup_row_as_of(_cells(spark), "blog3", 3).collect()}
    assert got == {("blog3", "post", "title", 2, "Final"), ("blog3", "meta", "title", 1, "Notes"),
                   ("blog3", "meta", "lang", 3, "el")}
    assert co.lookup_row_as_of(_cells(spark), "blog3", 0).count() == 0


def test_batch_lookups_and_missing_keys(spark):
    req = spark.createDataFrame(
        [(1, "blog3"), (2, "blog3"), (3, "BLOG3"), (4, None), (5, " blog3"), (6, "blog30")],
        "request_id BIGINT, row_key STRING")
    got = co.lookup_rows(req, _cells(spark))
    per_request = {}
    for r in got.collect():
        per_request.setdefault(r["request_id"], set()).add((r["family"], r["qualifier"], r["version"]))
    assert set(per_request) == {1, 2, 6}
    assert per_request[1] == per_request[2] == {("post", "title", 2), ("meta", "title", 1),
                                                ("meta", "lang", 5)}
    missing = {tuple(r) for r in co.missing_keys(req, _cells(spark)).collect()}
    assert missing == {(3, "BLOG3"), (4, None), (5, " blog3")}


def test_point_in_time_equals_brute_force(spark):
    import datetime as dt

    base = dt.datetime(1970, 1, 1)
    times = [0, 1, 2, 3, 4, 5, 6]
    req = spark.createDataFrame(
        [(i, "blog3", base + dt.timedelta(milliseconds=t, microseconds=999))
         for i, t in enumerate(times)] + [(99, None, base)],
        "request_id BIGINT, row_key STRING, requested_at TIMESTAMP_NTZ")
    got = {tuple(r) for r in co.lookup_rows_as_of(req, _cells(spark)).collect()}
    want = set()
    for i, t in enumerate(times):
        best = {}
        for rk, fam, q, v, val in CELLS:
            if rk == "blog3" and v <= t and ((fam, q) not in best or v > best[(fam, q)][0]):
                best[(fam, q)] = (v, val)
        want |= {(i, fam, q, v, val) for (fam, q), (v, val) in best.items()}
    assert got == want


def test_stats_and_width(spark):
    stats = {(r["row_key"], r["family"], r["qualifier"]): (r["n_versions"], r["n_rows"])
             for r in co.cell_version_stats(_cells(spark)).collect()}
    assert stats[("blog3", "post", "title")] == (2, 3)
    width = {r["row_key"]: tuple(r)[1:] for r in co.row_width(_cells(spark)).collect()}
    assert width["blog3"] == (3, 5, 2, 5)
    assert co.dedupe_cells(_cells(spark)).count() == len(CELLS) - 1


def test_written_cell_table_is_clustered_by_key(spark, scratch_dir):
    import os

    from pyspark.sql import functions as F

    rows = [(f"r{i % 50:02d}", "f", f"q{i % 7}", i, str(i)) for i in range(2000)]
    path = os.path.join(scratch_dir, "cells")
    co.write_cell_table(spark.createDataFrame(rows, SCHEMA), path, num_partitions=4)
    back = spark.read.parquet(path)
    assert back.count() == len(rows)
    ranges = (back.groupBy(F.input_file_name().alias("f"))
              .agg(F.min("row_key").alias("lo"), F.max("row_key").alias("hi"))
              .orderBy("lo").collect())
    assert len(ranges) > 1
    assert all(a["hi"] <= b["lo"] for a, b in zip(ranges, ranges[1:]))


def test_cells_of_a_hot_row_are_aggregated_by_column(spark):
    cells = spark.createDataFrame([("hot", "f", f"q{i % 30}", i, f"v{i}") for i in range(300)], SCHEMA)
    req = spark.createDataFrame([(1, "hot"), (2, "none"), (3, None)], "request_id BIGINT, row_key STRING")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = co.lookup_rows(req, cells)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert any("hashpartitioning(row_key" in x and "family" in x and "qualifier" in x
                   for x in plan.splitlines() if "Exchange" in x)
        assert found.count() == 30
        assert {r.request_id for r in co.missing_keys(req, cells).collect()} == {2, 3}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_lookup_command(spark, scratch_dir):
    import os

    from linemill.plans.jobs import main

    src = os.path.join(scratch_dir, "cells.parquet")
    _cells(spark).write.parquet(src)
    out = os.path.join(scratch_dir, "row")
    assert main(["lookup", src, "blog3", out]) == 0
    assert {(r["family"], r["qualifier"], r["version"]) for r in spark.read.parquet(out).collect()} == {
        ("post", "title", 2), ("meta", "title", 1), ("meta", "lang", 5)}
    assert main(["lookup", src]) == 2


def test_tag_popularity_counts_each_row_once_per_tag(spark, small_dir):
    from linemill.plans import cell_queries as cq

    posts = {r.row_key: r for r in cq.flatten_blog_posts(spark, small_dir).collect()}
    tagged = {}
    for r in spark.read.parquet(f"{small_dir}/tag_terms.parquet").where("term IS NOT NULL").collect():
        tagged.setdefault(r.term.lower(), set()).add(r.row_key)
    number = lambda key, name: (posts[key][name] or 0) if key in posts else 0
    expected = {(tag, len(keys - {None}), sum(number(k, "views") for k in keys), sum(number(k, "likes") for k in keys))
                for tag, keys in tagged.items()}
    assert {tuple(r) for r in cq.tag_popularity(spark, small_dir).collect()} == expected


def test_user_function_makes_slugs(spark, small_dir):
    from linemill.plans import cell_queries as cq

    assert cq.user_sql_function(spark, small_dir).where("slug LIKE '% %'").isEmpty()
    row = spark.sql("SELECT tag_slug('  Big  RED-fox '), tag_slug('  '), tag_slug(NULL), tag_slug('a\tb')").first()
    assert tuple(row) == ("big-red-fox", "", None, "a\tb")


@pytest.mark.parametrize("crowded", [100, 4])
def test_related_labels_equal_brute_force(spark, small_dir, crowded):
    import random
    from collections import Counter
    from itertools import combinations

    from linemill.operators.related import related_labels

    chance = random.Random(7)
    # Made-up labels: three rows carry most of them, the others a few.
    rows = {(f"t{t}", f"hot{h}") for t in range(60) for h in range(3) if chance.random() < 0.7}
    rows |= {(f"t{chance.randrange(60)}", f"r{k}") for k in range(40) for _ in range(4)}
    carried, labels = {}, Counter(tag for tag, _ in rows)
    for tag, key in rows:
        carried.setdefault(key, set()).add(tag)
    shared = Counter(pair for tags in carried.values() for pair in combinations(sorted(tags), 2))
    wanted = set()
    for tag in labels:
        near = [(-n / (labels[a] + labels[b] - n), b if a == tag else a, n)
                for (a, b), n in shared.items() if n > 1 and tag in (a, b)]
        wanted |= {(tag, i, other, n, -minus) for i, (minus, other, n) in enumerate(sorted(near)[:10], 1)}
    table = spark.createDataFrame([*rows, *list(rows)[:9], (None, "r1"), ("t1", None)], "tag string, row_key string")
    assert {tuple(r) for r in related_labels(table, crowded=crowded).collect()} == wanted
    assert related_labels(table.limit(0), crowded=crowded).count() == 0


def test_answers_with_the_same_value_follow_one_another(spark):
    cells = spark.createDataFrame([("hot", "f", f"q{i}", 1, f"v{i}") for i in range(30)], SCHEMA)
    req = spark.range(200).selectExpr("id AS request_id", "'hot' AS row_key")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        values = [r["value"] for r in co.lookup_rows(req, cells, tasks=2).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(values) == 200 * 30
    # Each column's value is handed out once for each of the two lists of requests.
    assert sum(a != b for a, b in zip(values, values[1:])) < 2 * 30


def test_requests_do_not_multiply_what_is_sorted_by_time(spark, monkeypatch):
    sorted_rows = []

    def counted(events, *args, fill=co.fill_forward_within_groups, **named):
        sorted_rows.append(events.count())
        return fill(events, *args, **named)

    monkeypatch.setattr(co, "fill_forward_within_groups", counted)
    monkeypatch.setattr(co, "TIME_LIST", 16, raising=False)
    cells = [("hot", "f", f"q{i % 5}", 1000 * (i + 1), None if i == 7 else f"v{i}") for i in range(40)]
    asked = [(i, "hot", 250 * i) for i in range(200)]
    req = spark.createDataFrame(asked, "request_id BIGINT, row_key STRING, ms BIGINT").selectExpr(
        "request_id", "row_key", "timestamp_millis(ms) AS requested_at")
    got = co.lookup_rows_as_of(req, spark.createDataFrame(cells, SCHEMA), tasks=3).collect()
    want = set()
    for i, _, ms in asked:
        newest = {q: (f, q, version, value) for _, f, q, version, value in cells if version <= ms}
        want |= {(i, *answer) for answer in newest.values()}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert sorted_rows[0] <= 2 * len(cells)
