"""Queries that run whole jobs: writes, reruns and user map/reduce steps.

Outputs go to a fresh folder under the session's checkpoint folder (a
shared file system), and are read back from there.
"""

from __future__ import annotations

import re
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.records import BAND_STARTS
from linemill.functions.text import TOKEN_PATTERN
from linemill.operators.mapreduce import map_reduce, reduce_mergeable, register_map_step, register_reduce_step
from linemill.operators.wordcount import dedup_deliveries
from linemill.plans.jobs import (
    KEY_VALUE_SCHEMA,
    read_key_value_output,
    read_report_output,
    write_key_value,
    write_records_by_band as write_banded,
    write_word_count,
)
from linemill.plans.record_queries import _PARSED
from linemill.plans.text_queries import SHARED_LOG
from linemill.session import new_work_dir
from linemill.sinks.text import OutputOverlapError
from linemill.sources.score_records import valid_records
from linemill.sources.tables import read_table, table_path


def rerun_overwrite_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count written twice to one path: the second run replaces the first.

    Run 1 counts the shared log only, run 2 all lines.  Also checks that an
    output inside the input is refused before anything is written.
    """
    inputs = [table_path(data_dir, "text_lines")]
    lines = read_table(spark, data_dir, "text_lines")
    out = new_work_dir(spark, "rerun") + "/wordcount"
    write_word_count(lines.where(F.col("file_path") == SHARED_LOG), out, inputs)
    write_word_count(lines, out, inputs)
    try:
        write_word_count(lines, inputs[0] + "/counts", inputs)
    except OutputOverlapError:
        pass
    else:
        raise AssertionError("an output inside an input was not refused")
    return read_key_value_output(spark, out, "word", "cnt")


WRITE_RECORDS_BY_BAND_SQL = f"""
WITH {_PARSED}
SELECT band, name, age, sex, score FROM banded
"""


def write_records_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid records written one folder per age band, read back."""
    out = new_work_dir(spark, "bands") + "/records"
    records = valid_records(read_table(spark, data_dir, "score_lines"))
    write_banded(records, out, inputs=[table_path(data_dir, "score_lines")])
    return read_report_output(spark, out)


# The job template as shipped: its mapper and reducer emit nothing.
def _silent_mapper(line):
    return ()


def _silent_reducer(key, values):
    return ()


def module_map_reduce_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """The empty template job over all lines: an empty ``key, value`` result.

    The output folder is written (empty) and replaced like any job output.
    """
    lines = read_table(spark, data_dir, "text_lines")
    result = map_reduce(lines, _silent_mapper, KEY_VALUE_SCHEMA, ["key"], _silent_reducer,
                        out_schema=KEY_VALUE_SCHEMA, columns=["line"])
    out = new_work_dir(spark, "template") + "/out"
    write_key_value(result, out, "key", "value", inputs=[table_path(data_dir, "text_lines")])
    return result


_TOKEN_RE = re.compile(TOKEN_PATTERN)


def _token_mapper(line):
    """User mapper: (token, 1) for each whitespace-separated token of a line."""
    if line is None:
        return ()
    return ((tok, 1) for tok in _TOKEN_RE.findall(line))


def _total(key, values):
    """User reducer and combiner: the sum of a key's values."""
    yield (*key, sum(values))


def custom_map_reduce_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count through user map and reduce functions, summed in each task before the shuffle."""
    pairs = "word STRING, cnt BIGINT"
    return map_reduce(read_table(spark, data_dir, "text_lines"), _token_mapper, pairs, ["word"], _total,
                      out_schema=pairs, combiner=_total, columns=["line"])


DAY = timedelta(days=1)


def _cache_request(request_id, row_key, requested_at):
    """User map step: requests without a key ask for nothing."""
    return [] if row_key is None else [(row_key, requested_at, request_id)]


def _ask_cache(stored_at, row_key, requested_at, request_id):
    """User reduce step: a miss stores the answer for a day; the state is when that was."""
    hit = stored_at is not None and requested_at - stored_at < DAY
    return stored_at if hit else requested_at, [(request_id, row_key, hit)]


def lookup_cache_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lookups a one-day cache would answer, by user steps called from SQL."""
    register_map_step(spark, "cache_requests", _cache_request, "row_key STRING, requested_at TIMESTAMP_NTZ, request_id BIGINT")
    register_reduce_step(spark, "ask_cache", _ask_cache, "request_id BIGINT, row_key STRING, hit BOOLEAN")
    read_table(spark, data_dir, "lookup_keys").createOrReplaceTempView("lookup_keys")
    return spark.sql("""
        SELECT * FROM ask_cache(
          TABLE(SELECT r.* FROM lookup_keys k, LATERAL cache_requests(k.request_id, k.row_key, k.requested_at) AS r)
          PARTITION BY row_key ORDER BY (requested_at, request_id))""")


def _add_sums(key, values):
    """User combiner: sums over the points of a group, exact whatever their size."""
    yield (*key, *[sum(map(int, column)) for column in zip(*values)])


def _fit_line(key, values):
    """User reducer: the least-squares line through all points, from their sums."""
    n, x, y, xx, xy = (sum(map(int, column)) for column in zip(*values))
    spread = n * xx - x * x
    slope = float(Fraction(n * xy - x * y, spread)) if spread else None
    yield (*key, n, slope, float(Fraction(y * xx - x * xy, spread)) if spread else None)


def score_trend_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """How scores change with age, per sex; partial sums of a large group come from many tasks."""
    lines = dedup_deliveries(read_table(spark, data_dir, "score_lines"))
    age, score = F.col("age").cast("bigint"), F.col("score").cast("bigint")
    points = valid_records(lines).select(
        "sex", F.lit(1).cast("bigint").alias("n"), age.alias("x"), score.alias("y"),
        (age * age).cast("decimal(38,0)").alias("xx"), (age * score).cast("decimal(38,0)").alias("xy"))
    return reduce_mergeable(points, ["sex"], _add_sums, _fit_line, "sex STRING, n BIGINT, slope DOUBLE, intercept DOUBLE")


def _record_mapper(name, age, sex, score):
    """User mapper: key a positive-score record by (band, sex)."""
    if score <= 0:
        return ()
    band = sum(1 for start in BAND_STARTS if age >= start)
    return ((band, sex, name, age, score),)


def _best_reducer(key, values):
    """User reducer: values arrive sorted best first; keep the first."""
    for name, age, score in values:
        yield (key[0], key[1], name, int(age), int(score))
        return


def _best_combiner(key, values):
    """User combiner: keep the best record of each key within a batch."""
    best = min(values, key=lambda v: (-v[2], v[0], v[1]))
    yield (key[0], key[1], best[0], best[1], best[2])


def user_map_reduce_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-scorer job written with every hook of the user map/reduce operator.

    Mapper keys records by (band, sex); a combiner keeps each batch's best
    per key before the shuffle; the partitioner routes by band; values are
    sorted by score descending, name, age; the reducer keeps the first.
    The result equals the best scorer per (band, sex).
    """
    records = valid_records(read_table(spark, data_dir, "score_lines"))
    pair_schema = "band INT, sex STRING, name STRING, age INT, score INT"
    return map_reduce(
        records, _record_mapper, pair_schema, ["band", "sex"], _best_reducer,
        out_schema=pair_schema, combiner=_best_combiner, partitioner=F.col("band"),
        sort=[F.col("score").desc(), F.col("name"), F.col("age")],
        columns=["name", "age", "sex", "score"], num_partitions=len(BAND_STARTS) + 1)
