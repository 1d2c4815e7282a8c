"""User map/reduce operator: empty template, Column and Python reducers, hooks."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from linemill.operators.mapreduce import (
    combine_pairs,
    map_pairs,
    map_reduce,
    reduce_mergeable,
    reduce_pairs,
    register_map_step,
    register_reduce_step,
)
from linemill.operators.wordcount import word_count

TOKEN = re.compile(r"[^ \t\n\r\f]+")


def _lines(spark):
    return spark.createDataFrame(
        [("a b a",), ("b c",), ("",), (None,), ("a\x0bb a",)] * 50, "line STRING").repartition(4)


def _mapper(line):
    return [(t, 1) for t in TOKEN.findall(line or "")]


def test_mapper_that_emits_nothing(spark):
    out = map_reduce(_lines(spark), lambda line: (), "key STRING, value BIGINT", ["key"],
                     lambda k, vs: (), out_schema="key STRING, value BIGINT")
    assert out.count() == 0
    assert out.schema.simpleString() == "struct<key:string,value:bigint>"


def test_column_reducer_equals_word_count(spark):
    got = map_reduce(_lines(spark), _mapper, "word STRING, one BIGINT", ["word"],
                     {"cnt": F.sum("one")})
    want = word_count(_lines(spark))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan


def test_python_reducer_with_combiner_equals_word_count(spark):
    def reducer(key, values):
        yield (key[0], sum(values))

    got = map_reduce(_lines(spark), _mapper, "word STRING, one BIGINT", ["word"], reducer,
                     out_schema="word STRING, one BIGINT", combiner=reducer)
    want = word_count(_lines(spark))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_partitioner_sort_and_grouping(spark):
    rows = [(k, v) for k in ("x", "y", "z") for v in range(20)]
    df = spark.createDataFrame(rows, "k STRING, v INT")

    def reducer(key, values):
        vals = list(values)
        yield (key[0], ",".join(str(v) for v in vals))

    out = map_reduce(df, lambda k, v: [(k, v)], "k STRING, v INT", ["k"], reducer,
                     out_schema="k STRING, vals STRING",
                     partitioner=F.when(F.col("k") == "x", 0).otherwise(1),
                     sort=[F.col("v").desc()], num_partitions=2)
    got = {r["k"]: r["vals"] for r in out.collect()}
    assert got == {k: ",".join(str(v) for v in range(19, -1, -1)) for k in "xyz"}


def test_large_group_streams_through_reducer(spark):
    df = spark.range(0, 200000).select(F.lit("hot").alias("k"), F.col("id").alias("v"))

    def reducer(key, values):
        n = 0
        for _ in values:
            n += 1
        yield (key[0], n)

    out = map_reduce(df, lambda k, v: [(k, v)], "k STRING, v BIGINT", ["k"], reducer,
                     out_schema="k STRING, n BIGINT")
    assert [tuple(r) for r in out.collect()] == [("hot", 200000)]


def test_mapper_gets_exact_integers_and_none(spark):
    big = 2**62 + 1
    df = spark.createDataFrame([(big,), (None,)], "v BIGINT")
    got = map_pairs(df, lambda v: [(str(v), v)], "k STRING, v BIGINT").collect()
    assert {tuple(r) for r in got} == {(str(big), big), ("None", None)}


def test_grouping_keeps_full_key_order(spark):
    df = spark.createDataFrame([("a", 2), ("a", 3), ("a", 1)], "k STRING, v BIGINT")
    got = reduce_pairs(df, ["k", "v"], lambda key, values: [(key[0], ",".join(str(v) for v in values))],
                       "k STRING, seen STRING", grouping=["k"]).collect()
    assert [tuple(r) for r in got] == [("a", "1,2,3")]


BIG = 2**62 + 1


def test_reducers_and_combiners_get_exact_integers_and_none(spark):
    df = spark.createDataFrame([("k", BIG), ("k", None), ("k", BIG), (None, 3)], "k STRING, v BIGINT").coalesce(1)
    seen = "k STRING, seen STRING"
    listed = lambda key, values: [(key[0], str(sorted(values, key=str)))]
    want = {("k", str([BIG, BIG, None])), (None, "[3]")}
    assert {tuple(r) for r in reduce_pairs(df, ["k"], listed, seen).collect()} == want
    same = lambda key, values: [(*key, v) for v in values]
    assert {tuple(r) for r in reduce_pairs(combine_pairs(df, ["k"], same), ["k"], listed, seen).collect()} == want


def test_not_a_number_is_one_key(spark):
    df = spark.createDataFrame([(float("nan"), 1), (1.0, 1), (float("nan"), 1)], "k DOUBLE, v BIGINT")
    total = lambda key, values: [(key[0], sum(values))]
    got = reduce_pairs(combine_pairs(df.coalesce(1), ["k"], total), ["k"], total, "k DOUBLE, v BIGINT").collect()
    assert sorted(r.v for r in got) == [1, 2]


def test_frequent_key_leaves_a_task_a_few_times(spark):
    # One task, far more keys than the combiner holds, and every other pair of one key.
    df = spark.range(0, 300_000, numPartitions=1).select(
        F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("k"), F.lit(1).cast("bigint").alias("v"))
    combined = combine_pairs(df, ["k"], lambda key, values: [(key[0], sum(values))])
    hot = [r.v for r in combined.where("k = -1").collect()]
    assert sum(hot) == 150_000 and len(hot) <= 2
    assert combined.count() == 150_000 + len(hot)


def test_many_tasks_share_a_large_group(spark):
    df = spark.range(0, 100_000, numPartitions=16).select(F.lit("hot").alias("k"), F.col("id").alias("v"), F.lit(0).alias("calls"))

    def merge(key, values):
        held = list(values)
        yield key[0], sum(v for v, _ in held), max(c for _, c in held) + 1

    got = reduce_mergeable(df, ["k"], merge, lambda key, values: [(key[0], sum(v for v, _ in values))], "k STRING, v BIGINT")
    assert [tuple(r) for r in got.collect()] == [("hot", sum(range(100_000)))]
    assert combine_pairs(df, ["k"], merge).count() == 16


def test_steps_called_from_sql(spark):
    spark.createDataFrame([("a b a", 1), (None, 2), ("b", 3)], "line STRING, at INT").createOrReplaceTempView("said")
    register_map_step(spark, "words_at", lambda line, at: [(w, at) for w in (line or "").split()], "word STRING, at INT")

    def gap(last, word, at):
        return at, [] if last is None else [(word, at - last)]

    register_reduce_step(spark, "gaps_between", gap, "word STRING, gap INT", end=lambda last: [("end", last)])
    got = spark.sql("""
        SELECT * FROM gaps_between(
          TABLE(SELECT w.word, w.at FROM said, LATERAL words_at(line, at) AS w) PARTITION BY word ORDER BY at DESC)""")
    assert sorted(map(tuple, got.collect())) == [("a", 0), ("b", -2), ("end", 1), ("end", 1)]
