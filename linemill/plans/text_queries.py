"""Queries over lines of text files (table ``text_lines``).

Every query tokenizes on space, tab, LF, CR and form feed only, keeping
case, punctuation and code points; all counts are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import lower_case, tokens
from linemill.operators import wordcount as wc
from linemill.operators.phrases import find_phrases, write_phrase_index
from linemill.operators.ordering import positions_within_groups
from linemill.plans.jobs import read_key_value_output, write_word_count
from linemill.session import new_work_dir
from linemill.sinks.text import key_value_line
from linemill.sources.offsets import read_lines_with_offsets
from linemill.sources.tables import read_table, table_path
from linemill.sources.text_files import union_inputs

# The single shared log file that several jobs read on its own.
SHARED_LOG = "/data/wordcount/shared/common.log"

_TOKENS = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def _write_counts(spark: SparkSession, data_dir: str, lines: DataFrame) -> str:
    """Write the word count of ``lines`` as sorted text to a new shared folder."""
    output = f"{new_work_dir(spark, 'word-count')}/counts"
    write_word_count(lines, output, [table_path(data_dir, "text_lines")])
    return output


def _file_lines(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    # Equality on a stored column: pushed to the Parquet reader.
    return read_table(spark, data_dir, "text_lines").where(F.col("file_path") == path)


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest({_TOKENS}) AS word FROM text_lines)
GROUP BY word
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token over all lines, written as text; repeated rows count again."""
    return read_key_value_output(spark, _write_counts(spark, data_dir, _lines(spark, data_dir)))


WORD_COUNT_SINGLE_FILE_SQL = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest({_TOKENS}) AS word FROM text_lines
      WHERE file_path = '{SHARED_LOG}')
GROUP BY word
"""


def word_count_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count over exactly one input file (the shared log), written as text."""
    return read_key_value_output(spark, _write_counts(spark, data_dir, _file_lines(spark, data_dir, SHARED_LOG)))


WORD_COUNT_REPEATED_PATHS_SQL = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest({_TOKENS}) AS word FROM text_lines
      UNION ALL
      SELECT unnest({_TOKENS}) AS word FROM text_lines WHERE file_path = '{SHARED_LOG}')
GROUP BY word
"""


def word_count_repeated_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count when the shared log is listed twice among the inputs."""
    all_lines = read_table(spark, data_dir, "text_lines").select("file_path", "byte_offset", "line")
    again = _file_lines(spark, data_dir, SHARED_LOG).select("file_path", "byte_offset", "line")
    return wc.word_count(union_inputs(all_lines, again))


UNION_INPUTS_KEEP_DUPLICATES_SQL = f"""
SELECT file_path, byte_offset, line FROM text_lines
UNION ALL
SELECT file_path, byte_offset, line FROM text_lines WHERE file_path = '{SHARED_LOG}'
"""


def union_inputs_keep_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines followed by the shared log's lines again, nothing de-duplicated."""
    cols = ("file_path", "byte_offset", "line")
    return union_inputs(read_table(spark, data_dir, "text_lines").select(*cols),
                        _file_lines(spark, data_dir, SHARED_LOG).select(*cols))


WORD_COUNT_TEXT_OUTPUT_SQL = f"""
SELECT row_number() OVER (ORDER BY word) AS pos, word || chr(9) || CAST(cnt AS VARCHAR) AS line
FROM ({WORD_COUNT_SQL})
"""


def word_count_text_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that the word count writes, numbered as they stand in its files."""
    written = read_lines_with_offsets(spark, _write_counts(spark, data_dir, _lines(spark, data_dir)))
    return positions_within_groups(written, [], ["file_path", "offset"]).select("pos", "line")


TOKENIZE_LINES_SQL = f"""
SELECT file_path, byte_offset, CAST(unnest(range(1, len(toks) + 1)) AS INTEGER) AS pos,
       unnest(toks) AS token
FROM (SELECT file_path, byte_offset, {_TOKENS} AS toks FROM text_lines)
"""


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token with its line's file, offset and 1-based position."""
    return wc.token_rows(_lines(spark, data_dir), keep=("file_path", "byte_offset"),
                         position="pos", word="token")


def lower_case_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line lower-cased by the locale-independent Unicode mapping."""
    lines = read_table(spark, data_dir, "text_lines")
    return lines.select("file_path", "byte_offset", lower_case("line").alias("lowered"))


FILE_LINE_STATS_SQL = f"""
SELECT file_path, count(*) AS n_lines, CAST(sum(len({_TOKENS})) AS BIGINT) AS n_tokens,
       CAST(sum(octet_length(encode(line))) AS BIGINT) AS n_bytes
FROM text_lines GROUP BY file_path
"""


def file_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, tokens and UTF-8 bytes."""
    return wc.file_line_stats(_lines(spark, data_dir))


DISTINCT_WORD_TOTAL_SQL = f"""
SELECT (SELECT count(*) FROM text_lines) AS n_lines,
       (SELECT CAST(coalesce(sum(len({_TOKENS})), 0) AS BIGINT) FROM text_lines) AS n_tokens,
       (SELECT count(*) FROM ({WORD_COUNT_SQL})) AS n_distinct
"""


def distinct_word_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: number of lines, tokens and distinct tokens."""
    return wc.distinct_word_total(_lines(spark, data_dir))


WORD_FILE_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT file_path) AS n_files
FROM (SELECT file_path, unnest({_TOKENS}) AS word FROM text_lines)
GROUP BY word
"""


def word_file_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token, in how many distinct files it occurs."""
    return wc.word_file_frequency(_lines(spark, data_dir))


WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_path, word, count(*) AS cnt
FROM (SELECT file_path, unnest({_TOKENS}) AS word FROM text_lines)
GROUP BY file_path, word
"""


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token within each file."""
    return wc.word_count(_lines(spark, data_dir), by=("file_path",))


WORD_COUNT_DEDUP_DELIVERIES_SQL = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest({_TOKENS}) AS word
      FROM (SELECT DISTINCT file_path, byte_offset, line FROM text_lines))
GROUP BY word
"""


def word_count_dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count counting each (file_path, byte_offset) line once."""
    lines = read_table(spark, data_dir, "text_lines")
    return wc.word_count(wc.dedup_deliveries(lines))


WORD_COUNT_HOURLY_SQL = f"""
SELECT date_trunc('hour', ingest_ts) AS hour_start, word, count(*) AS cnt
FROM (SELECT ingest_ts, unnest({_TOKENS}) AS word FROM text_lines WHERE ingest_ts IS NOT NULL)
GROUP BY ALL
"""


def word_count_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per hour of collection time; null times left out."""
    return wc.hourly_word_count(_lines(spark, data_dir))


def word_count_case_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count after lower-casing each token (Unicode full mapping)."""
    return wc.case_folded_word_count(_lines(spark, data_dir))


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM ({WORD_COUNT_SQL})
ORDER BY cnt DESC, word
LIMIT 100
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent tokens, ties by word."""
    return wc.top_words(wc.word_count(_lines(spark, data_dir)), n=100)


FILE_KEYWORDS_SQL = f"""
WITH counts AS (
  SELECT file_path, word, count(*) AS cnt
  FROM (SELECT file_path, unnest({_TOKENS}) AS word
        FROM (SELECT DISTINCT file_path, byte_offset, line FROM text_lines))
  GROUP BY file_path, word),
weighed AS (
  SELECT *, round(cnt * ln((SELECT count(DISTINCT file_path) FROM text_lines) / n_files), 6) AS weight
  FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n_files FROM counts))
SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY weight DESC, word) AS INTEGER) AS rank,
       word, cnt, n_files, weight
FROM weighed QUALIFY rank <= 10
"""


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each file apart from the others."""
    return wc.file_keywords(read_table(spark, data_dir, "text_lines"))


def search_tag_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that mentions a tag of several words, found from a stored index alone."""
    index = f"{new_work_dir(spark, 'phrases')}/index"
    write_phrase_index(_lines(spark, data_dir), index)
    tags = read_table(spark, data_dir, "tag_terms").where(F.size(tokens("term")) > 1)
    return find_phrases(spark, index, tags, "term")


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of neighbouring words with how much more often than chance they meet."""
    return wc.word_collocations(wc.dedup_deliveries(_lines(spark, data_dir)))
