"""Positions within groups and secondary sort, checked against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from linemill.operators.ordering import map_sorted_groups, positions_within_groups


def _brute(rows):
    """Expected (group, pos, score, name) multiset: score desc, name asc."""
    out = []
    groups = {}
    for g, s, n in rows:
        groups.setdefault(g, []).append((s, n))
    for g, items in groups.items():
        items.sort(key=lambda t: (-t[0], t[1]))
        out += [(g, i + 1, s, n) for i, (s, n) in enumerate(items)]
    return sorted(out, key=repr)


def test_positions_on_a_hot_group_match_brute_force(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.6 else rng.choice(["a", "b", None, ""]),
             rng.randint(0, 5), rng.choice(["x", "y", "z", "w"])) for _ in range(5000)]
    df = spark.createDataFrame(rows, "g STRING, s INT, n STRING")
    got = positions_within_groups(df, ["g"], [F.col("s").desc(), F.col("n")], num_partitions=16)
    got_rows = sorted(((r["g"], r["pos"], r["s"], r["n"]) for r in got.collect()), key=repr)
    assert got_rows == _brute(rows)


def test_hot_group_is_split_across_tasks(spark):
    df = spark.range(0, 20000).select(F.lit("hot").alias("g"), (F.col("id") % 97).alias("s"))
    got = positions_within_groups(df, ["g"], [F.col("s")], num_partitions=8)
    per_task = got.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1
    assert max(r["count"] for r in per_task) < 20000
    assert sorted(r["pos"] for r in got.select("pos").collect()) == list(range(1, 20001))


def test_positions_without_groups_are_a_global_order(spark):
    df = spark.createDataFrame([(w,) for w in ["b", "a", "c", "ä", "B"]], "w STRING")
    got = sorted((r["pos"], r["w"]) for r in positions_within_groups(df, [], ["w"]).collect())
    assert got == [(1, "B"), (2, "a"), (3, "b"), (4, "c"), (5, "ä")]


def test_secondary_sort_delivers_groups_contiguously_in_order(spark):
    rng = random.Random(5)
    rows = [(rng.choice("pqr"), rng.randint(0, 1000)) for _ in range(4000)]
    df = spark.createDataFrame(rows, "k STRING, v INT")

    def consumer(key, chunks):
        values = [v for pdf in chunks for v in pdf["v"].tolist()]
        yield (key[0], len(values), values == sorted(values))

    out = map_sorted_groups(df, ["k"], [F.col("v")], consumer,
                            "k STRING, n BIGINT, ordered BOOLEAN", num_partitions=2)
    got = {r["k"]: (r["n"], r["ordered"]) for r in out.collect()}
    want = {k: sum(1 for kk, _ in rows if kk == k) for k in "pqr"}
    assert got == {k: (n, True) for k, n in want.items()}


def test_positions_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(0, 5000).select(F.lit("hot").alias("g"), (F.col("id") % 13).alias("s"))
        got = positions_within_groups(df, ["g"], [F.col("s")], num_partitions=8)
        assert sorted(r["pos"] for r in got.select("pos").collect()) == list(range(1, 5001))
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")


def test_sort_by_key_is_byte_order(spark):
    from linemill.operators.ordering import sort_by_key

    words = ["b", "a", "Z", "é", "e", "aa", ""]
    df = spark.createDataFrame([(w,) for w in words], "w STRING").repartition(3)
    got = [r["w"] for r in sort_by_key(df, "w").collect()]
    assert got == sorted(words, key=lambda w: w.encode("utf-8"))


def _brute_fill(rows):
    """rows: (g, t, flag, v); latest flagged v at or before each row, per group."""
    out = []
    by_g = {}
    for r in rows:
        by_g.setdefault(r[0], []).append(r)
    for g, items in by_g.items():
        items.sort(key=lambda r: (r[1], not r[2]))
        last = None
        found = False
        for gg, t, flag, v in items:
            if flag:
                last, found = v, True
            out.append((gg, t, flag, v, last if found else None))
    return sorted(out, key=repr)


def test_fill_forward_on_a_hot_group_matches_brute_force(spark):
    from linemill.operators.ordering import fill_forward_within_groups

    rng = random.Random(9)
    rows = []
    for i in range(6000):
        g = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "c"])
        flag = rng.random() < 0.05
        rows.append((g, i, flag, (f"v{i}" if rng.random() < 0.9 else None) if flag else None))
    df = spark.createDataFrame(rows, "g STRING, t BIGINT, flag BOOLEAN, v STRING")
    got = fill_forward_within_groups(df, ["g"], [F.col("t"), (~F.col("flag")).cast("int")],
                                     "flag", ["v"], num_partitions=16)
    got_rows = sorted(((r["g"], r["t"], r["flag"], r["v"], r["last_v"]) for r in got.collect()),
                      key=repr)
    assert got_rows == _brute_fill(rows)


def test_positions_keep_wide_nullable_integers(spark):
    big = 2**62 + 1
    df = spark.createDataFrame([("g", big, 1), ("g", None, 2), ("h", -big, 3)],
                               "g STRING, v BIGINT, o INT")
    got = {(r["g"], r["o"]): (r["v"], r["pos"]) for r in positions_within_groups(df, ["g"], ["o"]).collect()}
    assert got == {("g", 1): (big, 1), ("g", 2): (None, 2), ("h", 3): (-big, 1)}


def test_package_is_shipped_once_per_context(spark):
    from linemill.session import _SHIPPED, ship_package

    ship_package(spark)
    ship_package(spark)
    assert spark.sparkContext.applicationId in _SHIPPED
    # Workers import the package (from the shipped archive if nothing else).
    df = spark.range(0, 10).select(F.lit("g").alias("g"), F.col("id").alias("v"))
    assert sorted(r["pos"] for r in positions_within_groups(df, ["g"], ["v"]).collect()) == list(range(1, 11))


def test_default_partitioning_with_adaptive_coalescing(spark):
    from linemill.operators.ordering import fill_forward_within_groups

    settings = {
        "spark.sql.shuffle.partitions": "64",
        # Small targets, so coalescing yields several partitions, not one.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1024",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rng = random.Random(21)
        rows = [("hot" if rng.random() < 0.5 else rng.choice(["a", "b"]), rng.randint(0, 9),
                 rng.choice(["x", "y"])) for _ in range(8000)]
        df = spark.createDataFrame(rows, "g STRING, s INT, n STRING")
        got = positions_within_groups(df, ["g"], [F.col("s").desc(), F.col("n")])
        hot_tasks = got.where("g = 'hot'").select(F.spark_partition_id()).distinct().count()
        assert hot_tasks > 1
        got_rows = sorted(((r["g"], r["pos"], r["s"], r["n"]) for r in got.collect()), key=repr)
        assert got_rows == _brute(rows)
        frows = [(g, i, i % 17 == 0, f"v{i}" if i % 17 == 0 else None) for i, (g, _, _) in enumerate(rows)]
        fdf = spark.createDataFrame(frows, "g STRING, t BIGINT, flag BOOLEAN, v STRING")
        filled = fill_forward_within_groups(fdf, ["g"], [F.col("t")], "flag", ["v"])
        assert sorted(((r["g"], r["t"], r["flag"], r["v"], r["last_v"]) for r in filled.collect()),
                      key=repr) == _brute_fill(frows)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_arrow_run_starts_with_nulls_and_batch_boundaries():
    import pyarrow as pa

    from linemill.operators.ordering import _arrow_run_starts

    rb = pa.RecordBatch.from_arrays(
        [pa.array(["a", "a", None, None, "b", "b"]), pa.array([1, 1, 1, 1, 2, 3])],
        names=["k", "j"])
    assert _arrow_run_starts(rb, ["k", "j"], None).tolist() == [True, False, True, False, True, True]
    # The first row continues the previous batch's run only if every key matches.
    assert _arrow_run_starts(rb, ["k", "j"], ("a", 1)).tolist()[0] is False
    assert _arrow_run_starts(rb, ["k", "j"], ("a", 2)).tolist()[0] is True
    assert _arrow_run_starts(rb, [], ("x",)).tolist() == [False] * 6


def test_positions_survive_coalesce_and_union(spark):
    rows = spark.range(20_000, numPartitions=8).selectExpr("id % 3 AS g", "id")
    placed = positions_within_groups(rows, ["g"], ["id"], num_partitions=8)
    wanted = {(r["g"], r["id"], r["pos"]) for r in placed.collect()}
    assert len({(g, p) for g, _, p in wanted}) == 20_000
    for again in (placed.coalesce(1), placed.coalesce(3), placed.unionByName(placed.limit(0))):
        assert {(r["g"], r["id"], r["pos"]) for r in again.collect()} == wanted


def test_consumers_get_slices_of_groups_in_order(spark):
    import pyarrow as pa

    from linemill.operators.ordering import map_group_slices

    big = 2**62 + 1
    rows = [("hot", i * 7 % 3000 + big) for i in range(3000)] + [(None, 5), (None, None), ("small", 1)]
    df = spark.createDataFrame(rows, "g string, n bigint").repartition(5)

    def summary(key, first, chunks):
        values = [v for rb in chunks for v in rb.column("n").to_pylist()]
        assert values[0] is None or values == sorted(values)
        yield pa.RecordBatch.from_pydict({"g": pa.array([key[0]], pa.string()), "first": [first],
                                          "least": pa.array([values[0]], pa.int64()), "size": [len(values)]})

    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        got = map_group_slices(df, ["g"], ["n"], summary, "g string, first bigint, least bigint, size bigint",
                               num_partitions=8).collect()
    finally:
        spark.conf.set(name, before)
    hot = sorted((r["first"], r["least"], r["size"]) for r in got if r["g"] == "hot")
    assert len(hot) > 2 and sum(size for _, _, size in hot) == 3000
    assert all(least == big + first - 1 for first, least, _ in hot)
    assert sum(r["size"] for r in got if r["g"] is None) == 2
