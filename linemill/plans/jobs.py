"""End-to-end jobs: text files in, key<TAB>value text out.

* ``word_count_job``: inputs first, output path last.  Counts every token
  of every line, writes ``word<TAB>cnt`` sorted by word in UTF-8 byte
  order.
* ``top_scorer_job``: best scorer per (age band, sex) from headerless
  comma-separated score files, one output folder per band, each sorted by
  sex, lines ``name<TAB>name,age-A,sex-S,score-N``.  Invalid lines go to a
  quarantine (with file path and byte offset) or, in strict mode, fail the job before
  anything is written.
* ``template_job``: the map/reduce job template whose steps emit nothing.
* ``lookup_job``: the current columns of one row of a cell table.

Every job refuses an output that overlaps an input and replaces an older
output only once the new one is complete.

Command line::

    python -m linemill.plans.jobs wordcount IN [IN ...] OUT
    python -m linemill.plans.jobs topscorer [--strict] [--flat] [--quarantine Q] IN [IN ...] OUT
    python -m linemill.plans.jobs lookup TABLE ROW_KEY OUT
"""

from __future__ import annotations

import re
import sys
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.records import BAND_STARTS, format_report
from linemill.operators.mapreduce import map_reduce
from linemill.operators.scores import top_scorers, with_band
from linemill.operators.wordcount import word_count
from linemill.sinks.text import (
    check_no_overlap,
    key_value_line,
    write_band_files,
    write_key_value,
    write_lines,
    replace_output,
)
from linemill.sources.offsets import read_lines_with_offsets
from linemill.sources.score_records import invalid_records, valid_records
from linemill.sources.text_files import read_lines

KEY_VALUE_SCHEMA = "key STRING, value BIGINT"


def write_word_count(lines: DataFrame, output: str, inputs: Sequence[str] = ()) -> None:
    """Count the tokens of ``lines`` and write ``word<TAB>cnt`` sorted by word."""
    write_key_value(word_count(lines), output, "word", "cnt", inputs=inputs)


def word_count_job(spark: SparkSession, *args: str) -> str:
    """``word_count_job(spark, in1, [in2, ...], out)``; returns the output path.

    Inputs may be files, folders or globs; a path given twice counts twice;
    names starting with ``_`` or ``.`` are skipped; compressed files are
    read by extension.
    """
    if len(args) < 2:
        raise ValueError("usage: word_count_job(spark, input [input ...], output)")
    *inputs, output = args
    check_no_overlap(spark, output, inputs)
    write_word_count(read_lines(spark, *inputs, with_path=False), output, inputs)
    return output


def single_file_word_count_job(spark: SparkSession, *args: str) -> str:
    """``single_file_word_count_job(spark, input, output)``: exactly one input.

    The single-input form of the word count; anything but one input and
    one output is refused before reading.
    """
    if len(args) != 2:
        raise ValueError("usage: single_file_word_count_job(spark, input, output)")
    return word_count_job(spark, *args)


def write_top_scorers(records: DataFrame, output: str, inputs: Sequence[str] = (),
                      flat: bool = False) -> None:
    """Write the best scorer per (band, sex), each band sorted by sex.

    By default one ``band=N`` folder per band; with ``flat`` band N is the
    single file ``part-0000N`` (the winners are one row per group, so a
    file per band stays small).
    """
    winners = top_scorers(records)
    line = key_value_line(F.col("name"), format_report("name", "age", "sex", "score"))
    if flat:
        write_band_files(winners, line, output, "band", len(BAND_STARTS) + 1, order=["sex"],
                         inputs=inputs)
    else:
        write_lines(winners, line, output, inputs=inputs, order=["sex"], band="band")


def top_scorer_job(spark: SparkSession, *args: str, quarantine: str | None = None,
                   strict: bool = False, flat: bool = False) -> str:
    """``top_scorer_job(spark, in1, [in2, ...], out)``; returns the output path.

    With ``quarantine`` invalid lines are written there with their file
    path and byte offset; with ``strict`` any invalid line fails the job and the previous
    output stays as it was.
    """
    if len(args) < 2:
        raise ValueError("usage: top_scorer_job(spark, input [input ...], output)")
    *inputs, output = args
    check_no_overlap(spark, output, inputs)
    if quarantine is not None:
        check_no_overlap(spark, quarantine, [*inputs, output])
    if quarantine is not None and not strict:
        invalid_records(read_lines_with_offsets(spark, *inputs), keep=("file_path", "offset")).write.mode(
            "overwrite").parquet(quarantine)
    records = valid_records(read_lines(spark, *inputs), strict=strict, keep=("file_path",))
    write_top_scorers(records, output, inputs, flat=flat)
    return output


def top_scorer_lines_job(lines: DataFrame, output: str, inputs: Sequence[str] = (),
                         quarantine: str | None = None, strict: bool = False) -> str:
    """Top-scorer job over a table of raw lines (``file_path, byte_offset, line``).

    Like ``top_scorer_job``; the quarantine has the offsets that the table states.
    """
    check_no_overlap(lines.sparkSession, output, inputs)
    keep = ("file_path", "byte_offset")
    if quarantine is not None and not strict:
        check_no_overlap(lines.sparkSession, quarantine, [*inputs, output])
        invalid_records(lines, keep=keep).write.mode("overwrite").parquet(quarantine)
    write_top_scorers(valid_records(lines, strict=strict, keep=keep), output, inputs)
    return output


def write_records_by_band(records: DataFrame, output: str, inputs: Sequence[str] = ()) -> None:
    """Write every record into one folder per age band, each file sorted by sex.

    Name, age and score extend the range key so a crowded sex value is
    split across tasks; each file still holds one band in sex order.
    """
    banded = with_band(records)
    line = key_value_line(F.col("name"), format_report("name", "age", "sex", "score"))
    write_lines(banded, line, output, inputs=inputs, order=["sex", "name", "age", "score"],
                band="band")


# The job template as shipped: its mapper and reducer emit nothing.
def _template_mapper(line):
    return ()


def _template_reducer(key, values):
    return ()


def template_job(spark: SparkSession, *args: str) -> DataFrame:
    """Run the empty map/reduce template; writes an empty output and returns it.

    The result has the declared schema ``key STRING, value BIGINT`` and no
    rows.
    """
    *inputs, output = args
    check_no_overlap(spark, output, inputs)
    lines = read_lines(spark, *inputs, with_path=False)
    result = map_reduce(lines, _template_mapper, KEY_VALUE_SCHEMA, ["key"], _template_reducer,
                        out_schema=KEY_VALUE_SCHEMA, columns=["line"])
    write_key_value(result, output, "key", "value", inputs=inputs)
    return result


def read_key_value_output(spark: SparkSession, path: str, key: str = "word",
                          value: str = "cnt", value_type: str = "bigint") -> DataFrame:
    """Read ``key<TAB>value`` lines written by a job back into typed columns.

    The value is the text after the last tab, so keys holding tabs survive.
    """
    lines = spark.read.text(path)
    idx = F.length("value") - F.locate("\t", F.reverse("value")) + 1
    return lines.select(
        F.substring(F.col("value"), F.lit(1), idx - 1).alias(key),
        F.substring(F.col("value"), idx + 1, F.lit(1 << 30)).cast(value_type).alias(value))


# Trailing part of a report line: ,age-A,sex-S,score-N (sex holds no comma).
_REPORT_TAIL = r",age-(-?[0-9]+),sex-([^,]*),score-(-?[0-9]+)\z"


def read_report_output(spark: SparkSession, path: str) -> DataFrame:
    """Read banded report output back as ``band, name, age, sex, score``.

    A line is ``name<TAB>name,age-A,sex-S,score-N``; the name is recovered
    from the repeated prefix, so names holding tabs or spaces survive.
    """
    lines = spark.read.text(path)
    head = F.regexp_replace(F.col("value"), _REPORT_TAIL, "")
    name = F.substring(head, F.lit(1), ((F.length(head) - 1) / 2).cast("int"))
    return lines.select(
        F.col("band").cast("int").alias("band"), name.alias("name"),
        F.regexp_extract("value", _REPORT_TAIL, 1).cast("int").alias("age"),
        F.regexp_extract("value", _REPORT_TAIL, 2).alias("sex"),
        F.regexp_extract("value", _REPORT_TAIL, 3).cast("int").alias("score"))


def lookup_job(spark: SparkSession, table: str, row_key: str, output: str) -> str:
    """Write the current columns of one row of a cell table to ``output`` (Parquet).

    ``table`` is a catalog table name or a Parquet path holding
    ``row_key, family, qualifier, version, value`` rows.  A missing key
    writes an empty result.
    """
    from linemill.operators.cells import lookup_row
    from linemill.sources.cells import open_cells

    named = re.fullmatch(r"\w+(\.\w+)*", table) and spark.catalog.tableExists(table)
    inputs = [] if named else [table]
    replace_output(lookup_row(open_cells(spark, table), row_key), output, inputs)
    return output


def main(argv: Sequence[str]) -> int:
    if not argv or argv[0] not in ("wordcount", "topscorer", "lookup"):
        print(__doc__)
        return 2
    spark = SparkSession.builder.appName(f"linemill-{argv[0]}").getOrCreate()
    args = list(argv[1:])
    if argv[0] == "wordcount":
        word_count_job(spark, *args)
        return 0
    if argv[0] == "lookup":
        if len(args) != 3:
            print(__doc__)
            return 2
        lookup_job(spark, *args)
        return 0
    strict = "--strict" in args
    if strict:
        args.remove("--strict")
    flat = "--flat" in args
    if flat:
        args.remove("--flat")
    quarantine = None
    if "--quarantine" in args:
        i = args.index("--quarantine")
        quarantine = args[i + 1]
        del args[i:i + 2]
    top_scorer_job(spark, *args, quarantine=quarantine, strict=strict, flat=flat)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
