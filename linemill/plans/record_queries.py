"""Queries over comma-separated person records (table ``score_lines``).

A line splits on every comma (no quoting or trimming).  It is valid when
it has at least four fields and age (field 2) and score (field 4) are
strict 32-bit integers: an optional sign and ASCII digits only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.records import age_band, field, format_report, split_fields, strict_int
from linemill.operators import scores as sc
from linemill.operators.ordering import map_group_slices, numbered_rows, positions_within_groups
from linemill.plans.deliveries import ScoreDeliveries
from linemill.plans.jobs import read_report_output, top_scorer_lines_job
from linemill.session import new_work_dir
from linemill.sources.offsets import read_lines_with_offsets
from linemill.sources.score_records import invalid_records, key_by_field, valid_records
from linemill.sources.tables import read_table, table_path

_KEEP = ("file_path", "byte_offset")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_lines")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_records(_lines(spark, data_dir), keep=_KEEP)


def _write_winners(spark: SparkSession, data_dir: str) -> str:
    """Run the top-scorer job over the table: text per band, invalid lines in a quarantine."""
    work = new_work_dir(spark, "top-scorer")
    return top_scorer_lines_job(_lines(spark, data_dir), f"{work}/winners", [table_path(data_dir, "score_lines")],
                                quarantine=f"{work}/quarantine")


# Parsing rules shared by the SQL checks below.
_PARSED = """
parsed AS (
  SELECT file_path, byte_offset, line, len(f) AS n_fields,
         f[1] AS name, f[3] AS sex,
         CASE WHEN regexp_full_match(coalesce(f[2], ''), '[+-]?[0-9]+')
              THEN TRY_CAST(f[2] AS INTEGER) END AS age,
         CASE WHEN regexp_full_match(coalesce(f[4], ''), '[+-]?[0-9]+')
              THEN TRY_CAST(f[4] AS INTEGER) END AS score
  FROM (SELECT *, string_split(line, ',') AS f FROM score_lines)
),
valid AS (
  SELECT * FROM parsed WHERE n_fields >= 4 AND age IS NOT NULL AND score IS NOT NULL
),
banded AS (
  SELECT *, CAST(CASE WHEN age < 20 THEN 0 WHEN age <= 50 THEN 1 ELSE 2 END AS INTEGER) AS band
  FROM valid
)"""


PARSE_SCORE_RECORDS_SQL = f"""
WITH {_PARSED}
SELECT file_path, byte_offset, name, age, sex, score FROM valid
"""


def parse_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the valid lines; the others are written to a quarantine."""
    invalid_records(_lines(spark, data_dir), keep=_KEEP).write.parquet(f"{new_work_dir(spark, 'records')}/quarantine")
    return _records(spark, data_dir)


VALIDATE_SCORE_LINES_SQL = f"""
WITH {_PARSED}
SELECT file_path, byte_offset, line,
       CASE WHEN n_fields < 4 THEN 'missing_field' ELSE 'bad_integer' END AS reason
FROM parsed WHERE NOT (n_fields >= 4 AND age IS NOT NULL AND score IS NOT NULL)
"""


def validate_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected line with the kind of failure."""
    return invalid_records(_lines(spark, data_dir), keep=_KEEP)


SPLIT_RECORD_FIELDS_SQL = """
SELECT file_path, byte_offset, CAST(len(f) AS INTEGER) AS n_fields,
       f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4
FROM (SELECT *, string_split(line, ',') AS f FROM score_lines)
"""


def split_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split on commas: field count and fields 1 to 4."""
    fields = split_fields("line")
    return _lines(spark, data_dir).select(
        *_KEEP, F.size(fields).alias("n_fields"),
        *[field(fields, i).alias(f"f{i}") for i in range(1, 5)])


PARSE_RECORD_INTEGERS_SQL = f"""
WITH {_PARSED}
SELECT file_path, byte_offset, age, score FROM parsed
"""


def parse_record_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and score of every line parsed strictly; null where not an integer."""
    fields = split_fields("line")
    return _lines(spark, data_dir).select(
        *_KEEP, strict_int(field(fields, 2)).alias("age"),
        strict_int(field(fields, 4)).alias("score"))


KEY_LINES_BY_THIRD_FIELD_SQL = """
SELECT file_path, byte_offset, f[3] AS key, line AS value
FROM (SELECT *, string_split(line, ',') AS f FROM score_lines)
WHERE len(f) >= 3
"""


def key_lines_by_third_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line keyed by its third field; lines with fewer fields are written to a quarantine."""
    return key_by_field(_lines(spark, data_dir), 3, keep=_KEEP, quarantine=f"{new_work_dir(spark, 'keyed')}/quarantine")


AGE_BAND_OF_RECORDS_SQL = f"""
WITH {_PARSED}
SELECT file_path, byte_offset, name, age, band FROM banded
"""


def age_band_of_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid record with its age band."""
    return _records(spark, data_dir).select(*_KEEP, "name", "age", age_band("age").alias("band"))


FORMAT_SCORE_REPORTS_SQL = f"""
WITH {_PARSED}
SELECT file_path, byte_offset, name,
       name || ',age-' || CAST(age AS VARCHAR) || ',sex-' || sex || ',score-' || CAST(score AS VARCHAR)
         AS report
FROM valid
"""


def format_score_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid record rendered as the top-scorer report text."""
    return _records(spark, data_dir).select(
        *_KEEP, "name", format_report("name", "age", "sex", "score").alias("report"))


POSITIVE_SCORE_RECORDS_SQL = f"""
WITH {_PARSED}
SELECT file_path, byte_offset, name, age, sex, score FROM valid WHERE score > 0
"""


def positive_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records with a score above zero."""
    return sc.positive_scores(_records(spark, data_dir))


SUM_SCORE_BY_NAME_SQL = f"""
WITH {_PARSED}
SELECT name, CAST(sum(score) AS BIGINT) AS total, count(*) AS n FROM valid GROUP BY name
"""


def sum_score_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name: 64-bit score total and record count."""
    return sc.sum_score_by_name(_records(spark, data_dir))


BEST_RECORD_PER_NAME_SQL = f"""
WITH {_PARSED}
SELECT name, age, sex, score FROM valid
QUALIFY row_number() OVER (PARTITION BY name ORDER BY score DESC, age, sex) = 1
"""


def best_record_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, the highest-scoring record (no floor); ties by age, then sex."""
    return sc.best_record_per_name(_records(spark, data_dir))


SCORES_SORTED_WITHIN_SEX_SQL = f"""
WITH {_PARSED}
SELECT sex, row_number() OVER (PARTITION BY sex ORDER BY score DESC, name, age) AS pos,
       name, age, score
FROM valid
"""


def scores_sorted_within_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secondary sort: position of each record within its sex, by score desc.

    A consumer numbers the records of each sex as it gets them in order; a
    sex value holding half of all records reaches it in slices from many tasks.
    """
    recs = _records(spark, data_dir).select("name", "age", "sex", "score")
    return map_group_slices(
        recs, ["sex"], [F.col("score").desc(), F.col("name"), F.col("age")], numbered_rows,
        "name string, age int, sex string, score int, pos bigint").select("sex", "pos", "name", "age", "score")


BAND_SEX_SCORE_SUMMARY_SQL = f"""
WITH {_PARSED}
SELECT band, sex, count(*) AS n, CAST(sum(score) AS BIGINT) AS total,
       min(score) AS min_score, max(score) AS max_score,
       count(*) FILTER (WHERE score > 0) AS n_positive
FROM banded GROUP BY band, sex
"""


def band_sex_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (band, sex): count, total, min, max and positive count."""
    return sc.band_sex_summary(_records(spark, data_dir))


TOP_SCORER_BY_BAND_SEX_SQL = f"""
WITH {_PARSED}
SELECT band, sex, name, age, score FROM banded WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY band, sex ORDER BY score DESC, name, age) = 1
"""


def top_scorer_by_band_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best scorer per (age band, sex), one text output per band; ties to smallest name, then age."""
    return read_report_output(spark, _write_winners(spark, data_dir)).select("band", "sex", "name", "age", "score")


TOP_THREE_SCORERS_PER_BAND_SEX_SQL = f"""
WITH {_PARSED}, once AS (SELECT DISTINCT file_path, byte_offset, band, sex, name, age, score
                         FROM banded WHERE score > 0)
SELECT band, sex, CAST(rank AS INTEGER) AS rank, name, age, score FROM (
  SELECT *, row_number() OVER (PARTITION BY band, sex ORDER BY score DESC, name, age) AS rank
  FROM once) WHERE rank <= 3
"""


def top_three_scorers_per_band_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three best records per (band, sex); a repeated line counts once."""
    # Copies of a line are identical: distinct keeps one per (file, offset).
    lines = _lines(spark, data_dir).select(*_KEEP, "line").distinct()
    return sc.top_scorers(valid_records(lines), n=3, rank="rank")


TOP_SCORER_TEXT_OUTPUT_SQL = f"""
WITH {_PARSED}, winners AS (
  SELECT band, sex, name, age, score FROM banded WHERE score > 0
  QUALIFY row_number() OVER (PARTITION BY band, sex ORDER BY score DESC, name, age) = 1)
SELECT band, CAST(row_number() OVER (PARTITION BY band ORDER BY sex) AS INTEGER) AS pos,
       name || chr(9) || name || ',age-' || CAST(age AS VARCHAR) || ',sex-' || sex
         || ',score-' || CAST(score AS VARCHAR) AS line
FROM winners
"""


def top_scorer_text_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that the top-scorer job writes, numbered as they stand in each band's files."""
    written = read_lines_with_offsets(spark, _write_winners(spark, data_dir), recursive=True).withColumn(
        "band", F.regexp_extract("file_path", "/band=([0-9]+)/", 1).cast("int"))
    return positions_within_groups(written, ["band"], ["file_path", "offset"]).select(
        "band", F.col("pos").cast("int").alias("pos"), "line")


SCORE_FILE_QUALITY_SQL = f"""
WITH {_PARSED}
SELECT file_path, count(*) AS n_lines,
       count(*) FILTER (WHERE n_fields >= 4 AND age IS NOT NULL AND score IS NOT NULL) AS n_valid,
       count(*) FILTER (WHERE NOT (n_fields >= 4 AND age IS NOT NULL AND score IS NOT NULL))
         AS n_invalid,
       count(*) FILTER (WHERE n_fields >= 4 AND age IS NOT NULL AND score IS NOT NULL
                        AND score > 0) AS n_positive
FROM parsed GROUP BY file_path
"""


def score_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per score file: lines, valid, invalid and positive-scoring lines."""
    return sc.score_file_quality(_lines(spark, data_dir))



QUARANTINE_SUMMARY_SQL = f"""
WITH {_PARSED}
SELECT file_path, CASE WHEN n_fields < 4 THEN 'missing_field' ELSE 'bad_integer' END AS reason,
       count(*) AS n_lines
FROM parsed WHERE NOT (n_fields >= 4 AND age IS NOT NULL AND score IS NOT NULL)
GROUP BY ALL
"""


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per score file and failure reason, how many lines the parser sets aside."""
    bad = invalid_records(_lines(spark, data_dir), keep=("file_path",))
    return bad.groupBy("file_path", "reason").agg(F.count(F.lit(1)).alias("n_lines"))


LOAD_SCORES_WITHIN_ERROR_BUDGET_SQL = f"""
WITH {_PARSED}, lines AS (SELECT DISTINCT * FROM parsed), refused AS (
  SELECT file_path FROM lines GROUP BY file_path
  HAVING 200 * count(*) FILTER (NOT (n_fields >= 4 AND age IS NOT NULL AND score IS NOT NULL)) > count(*))
SELECT DISTINCT file_path, byte_offset, name, age, sex, score
FROM valid WHERE file_path NOT IN (FROM refused)
"""


def load_scores_within_error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the files of which at most one line in 200 is invalid, from the published table."""
    work = new_work_dir(spark, "scores")
    deliveries = ScoreDeliveries(f"{work}/scores", f"{work}/quarantine")
    deliveries.load(_lines(spark, data_dir), "first").write.parquet(f"{work}/refused")
    return deliveries.records(spark)
