"""Physical plans: partial aggregation, early top-k, pushdown, pruning, no Python."""

from __future__ import annotations

from linemill.operators.scores import top_scorers
from linemill.operators.wordcount import word_count
from linemill.plans import cell_queries, text_queries
from linemill.sources import read_table, valid_records


def _plan(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + qe.sparkPlan().toString()


def test_word_count_combines_before_the_shuffle(spark, small_dir):
    plan = _plan(word_count(read_table(spark, small_dir, "text_lines")))
    assert "partial_count" in plan
    assert "Python" not in plan and "MapInPandas" not in plan


def test_word_count_reads_only_the_line_column(spark, small_dir):
    plan = _plan(word_count(read_table(spark, small_dir, "text_lines")))
    assert "ReadSchema: struct<line:string>" in plan


def test_top_scorer_limits_each_group_early(spark, small_dir):
    plan = _plan(top_scorers(valid_records(read_table(spark, small_dir, "score_lines"))))
    assert plan.count("WindowGroupLimit") >= 2
    assert "Python" not in plan


def test_row_lookup_pushes_the_key_to_parquet(spark, small_dir):
    plan = _plan(cell_queries.row_lookup_blog3(spark, small_dir))
    assert "PushedFilters: [IsNotNull(row_key), EqualTo(row_key,blog3)]" in plan


def test_single_file_filter_reaches_parquet(spark, small_dir):
    plan = _plan(word_count(text_queries._file_lines(spark, small_dir, text_queries.SHARED_LOG)))
    assert "EqualTo(file_path,/data/wordcount/shared/common.log)" in plan


def test_sql_function_query_runs_in_the_jvm(spark, small_dir):
    plan = _plan(cell_queries.sql_lower_function(spark, small_dir))
    assert "Python" not in plan and "lower(" in plan


def test_group_positions_are_read_from_stored_slices(spark):
    from pyspark.sql import functions as F

    from linemill.operators.ordering import positions_within_groups

    df = spark.range(0, 3000).select(F.lit("hot").alias("g"), (F.col("id") % 7).alias("s"))
    got = positions_within_groups(df, ["g"], [F.col("s")], num_partitions=8)
    # The exchange ran once, when the slices were stored, so no later plan can deal them anew.
    assert "rangepartitioning" not in _plan(got)
    want = list(range(1, 3001))
    assert sorted(r.pos for r in got.collect()) == want
    assert sorted(r.pos for r in got.coalesce(2).union(got).collect()) == sorted(2 * want)
