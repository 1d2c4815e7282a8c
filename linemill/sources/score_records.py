"""Comma-separated person records ``name,age,sex,score``.

A line is split on every comma with no quoting, trimming or header
skipping.  It is a valid record when it has at least four fields and both
age (field 2) and score (field 4) are strict 32-bit integers.  Invalid
lines are either set aside with their reason (quarantine) or, in strict
mode, fail the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.records import field_of, separator_count

RECORD_SCHEMA = "name STRING, age INT, sex STRING, score INT"

MISSING_FIELD = "missing_field"
BAD_INTEGER = "bad_integer"


# A whole record line in one pass: at least four comma-separated fields,
# fields 2 (age) and 4 (score) an optional sign and ASCII digits.
RECORD_PATTERN = r"\A[^,]*,[+-]?[0-9]+,[^,]*,[+-]?[0-9]+(?:,|\z)"


def parse_record_fields(line: str = "line") -> dict:
    """Columns derived from a raw line: field count, typed values, validity, reason.

    Validity is one anchored pattern over the line (field count and
    integer syntax together) followed by ``try_cast`` for the 32-bit
    range; ``try_cast`` only ever sees digit strings, because the pattern
    test comes first and ``AND`` short-circuits.  Fields are cut out of
    the line in place (``substring_index``), so no array is built per row.
    """
    c = F.col(line)
    syntax = c.rlike(RECORD_PATTERN)
    age = field_of(line, 2).try_cast("int")
    score = field_of(line, 4).try_cast("int")
    # A null line is never valid (it has no fields at all).
    valid = F.coalesce(syntax & age.isNotNull() & score.isNotNull(), F.lit(False))
    n_fields = separator_count(line) + 1
    reason = (F.when(valid, F.lit(None).cast("string"))
              .when(c.isNull() | (n_fields < 4), F.lit(MISSING_FIELD))
              .otherwise(F.lit(BAD_INTEGER)))
    return {
        "n_fields": n_fields,
        "name": field_of(line, 1),
        "age": F.when(syntax, age),
        "sex": field_of(line, 3),
        "score": F.when(syntax, score),
        # Casts without the pattern guard: only for rows already known valid.
        "age_checked": age,
        "score_checked": score,
        "valid": valid,
        "reason": reason,
    }


def _strict_guard(valid, line: str, where_cols: list[str]):
    where = [F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in where_cols]
    msg = F.concat(F.lit("invalid score record "), *sum(([w, F.lit(" ")] for w in where), []),
                   F.lit(": "), F.coalesce(F.col(line), F.lit("<null line>")))
    return F.when(valid, F.lit(True)).otherwise(F.raise_error(msg))


def valid_records(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = (),
                  strict: bool = False) -> DataFrame:
    """Typed records ``keep + (name, age, sex, score)`` of the valid lines.

    Invalid lines are dropped; with ``strict`` the first invalid line
    raises instead.  The validity test is a filter over the whole record,
    so selecting only some columns later never changes which lines count
    as invalid (column pruning cannot remove it).
    """
    p = parse_record_fields(line)
    cond = _strict_guard(p["valid"], line, list(keep)) if strict else p["valid"]
    return (lines.where(cond)
            .select(*keep, p["name"].alias("name"), p["age_checked"].alias("age"),
                    p["sex"].alias("sex"), p["score_checked"].alias("score")))


def invalid_records(lines: DataFrame, line: str = "line",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines the record parser rejects: ``keep + (line, reason)``.

    ``reason`` is ``missing_field`` for fewer than four fields, otherwise
    ``bad_integer``.  Together with ``valid_records`` this partitions the
    input exactly.
    """
    p = parse_record_fields(line)
    return lines.where(~p["valid"]).select(*keep, F.col(line), p["reason"].alias("reason"))


def read_score_files(spark: SparkSession, *paths: str, quarantine: str | None = None,
                     strict: bool = False, recursive: bool = False) -> DataFrame:
    """Read headerless score files with the fixed schema name, age, sex, score.

    With ``quarantine`` the invalid lines are written there (Parquet, with
    file path, byte offset and line) before the records are returned; with ``strict``
    any invalid line fails the job.
    """
    from linemill.sinks.text import check_no_overlap
    from linemill.sources.offsets import read_lines_with_offsets
    from linemill.sources.text_files import read_lines

    if quarantine is not None:
        check_no_overlap(spark, quarantine, paths)
    lines = read_lines(spark, *paths, recursive=recursive)
    if quarantine is not None and not strict:
        placed = read_lines_with_offsets(spark, *paths, recursive=recursive)
        (invalid_records(placed, keep=("file_path", "offset"))
         .write.mode("overwrite").parquet(quarantine))
    return valid_records(lines, strict=strict, keep=("file_path",)).drop("file_path")


def key_by_field(lines: DataFrame, position: int = 3, line: str = "line",
                 keep: tuple[str, ...] = (), quarantine: str | None = None) -> DataFrame:
    """Key each line by its field at ``position``; the whole line is the value.

    Lines with fewer than ``position`` fields have no key: they are left
    out, and with ``quarantine`` they are first written there (Parquet,
    with the ``keep`` columns and the line).
    """
    has_field = F.coalesce(separator_count(line) >= position - 1, F.lit(False))
    if quarantine is not None:
        lines.where(~has_field).select(*keep, line).write.mode("overwrite").parquet(quarantine)
    return lines.where(has_field).select(
        *keep, field_of(line, position).alias("key"), F.col(line).alias("value"))
