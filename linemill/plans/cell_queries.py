"""Queries over the versioned keyed table ``blog`` (table ``blog_cells``).

Keys are compared exactly: case and blanks matter, so ``Blog3``,
``blog3 `` and ``blog30`` are rows other than ``blog3``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.sql import register_sql_function, register_sql_functions
from linemill.functions.text import lower_case
from linemill.operators import cells as co
from linemill.operators.history import row_history
from linemill.operators.ordering import map_group_slices, numbered_rows
from linemill.operators.related import related_labels
from linemill.session import new_work_dir
from linemill.sources.cells import open_cells
from linemill.sources.tables import read_table, table_path

# The row the lookup job fetches, and the time of the as-of lookup
# (2026-02-15 00:00:00 UTC in epoch milliseconds).
BLOG_ROW = "blog3"
AS_OF_MS = 1771113600000
# End of the exported changes, which start at AS_OF_MS (2026-03-15 00:00:00 UTC).
UNTIL_MS = 1773532800000
# Columns of the analysis table of posts: family, qualifier and type.
POST_COLUMNS = {
    "title": ("post", "title", "string"),
    "body": ("post", "body", "string"),
    "author": ("post", "author", "string"),
    "tags": ("post", "tags", "string"),
    "status": ("post", "status", "string"),
    "lang": ("meta", "lang", "string"),
    "created": ("meta", "created", "bigint"),
    "views": ("stats", "views", "int"),
    "likes": ("stats", "likes", "int"),
}


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_cells(spark, table_path(data_dir, "blog_cells"))


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a result as a table in a new shared folder and read it back."""
    path = f"{new_work_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_LATEST = """
SELECT row_key, family, qualifier, max(version) AS version, arg_max(struct_pack(v := value), version).v AS value
FROM blog_cells {where}
GROUP BY row_key, family, qualifier
"""

ROW_LOOKUP_BLOG3_SQL = _LATEST.format(where=f"WHERE row_key = '{BLOG_ROW}'")


def row_lookup_blog3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current columns of row ``blog3``."""
    return co.lookup_row(_cells(spark, data_dir), BLOG_ROW)


ROW_LOOKUP_AS_OF_SQL = _LATEST.format(
    where=f"WHERE row_key = '{BLOG_ROW}' AND version <= {AS_OF_MS}")


def row_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row ``blog3`` as it stood at 2026-02-15 00:00 UTC."""
    return co.lookup_row_as_of(_cells(spark, data_dir), BLOG_ROW, AS_OF_MS)


CELLS_LATEST_SNAPSHOT_SQL = _LATEST.format(where="")


def cells_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of every column of every row, written as a table."""
    return _written(co.latest_cells(_cells(spark, data_dir)).select(
        "row_key", "family", "qualifier", "version", "value"), "snapshot")


MULTI_ROW_LOOKUP_SQL = """
WITH latest AS (
  SELECT row_key, family, qualifier, max(version) AS version, arg_max(struct_pack(v := value), version).v AS value
  FROM blog_cells GROUP BY row_key, family, qualifier)
SELECT k.request_id, k.row_key, l.family, l.qualifier, l.version, l.value
FROM lookup_keys k JOIN latest l ON k.row_key = l.row_key
"""


def multi_row_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, the current columns of the requested row."""
    return co.lookup_rows(read_table(spark, data_dir, "lookup_keys"), _cells(spark, data_dir))


LOOKUP_MISSING_KEYS_SQL = """
SELECT request_id, row_key FROM lookup_keys k
WHERE row_key IS NULL OR NOT EXISTS (SELECT 1 FROM blog_cells c WHERE c.row_key = k.row_key)
"""


def lookup_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose key is null or names no row."""
    return co.missing_keys(read_table(spark, data_dir, "lookup_keys"), _cells(spark, data_dir))


POINT_IN_TIME_LOOKUP_SQL = """
WITH req AS (
  SELECT request_id, row_key, epoch_ms(requested_at) AS t FROM lookup_keys
  WHERE row_key IS NOT NULL)
SELECT r.request_id, c.family, c.qualifier, max(c.version) AS version,
       arg_max(struct_pack(v := c.value), c.version).v AS value
FROM req r JOIN blog_cells c ON c.row_key = r.row_key AND c.version <= r.t
GROUP BY r.request_id, c.family, c.qualifier
"""


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's row as it stood at the request time."""
    return co.lookup_rows_as_of(read_table(spark, data_dir, "lookup_keys"),
                                _cells(spark, data_dir))


CELL_VERSION_STATS_SQL = """
SELECT row_key, family, qualifier, count(DISTINCT version) AS n_versions, count(*) AS n_rows,
       min(version) AS first_version, max(version) AS last_version
FROM blog_cells GROUP BY row_key, family, qualifier
"""


def cell_version_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: versions, stored rows, first and last version."""
    return co.cell_version_stats(_cells(spark, data_dir))


ROW_WIDTH_SQL = """
SELECT row_key, count(DISTINCT (family, qualifier)) AS n_columns,
       count(DISTINCT (family, qualifier, version)) AS n_cells,
       count(DISTINCT family) AS n_families, max(version) AS last_version
FROM blog_cells GROUP BY row_key
"""


def row_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row key: columns, cells, families and last version."""
    return co.row_width(_cells(spark, data_dir))


DEDUPE_CELLS_SQL = """
SELECT DISTINCT row_key, family, qualifier, version, value FROM blog_cells
"""


def dedupe_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored cell version, written as a table."""
    return _written(co.dedupe_cells(_cells(spark, data_dir)), "cells")


CELL_HISTORY_BY_ROW_SQL = """
SELECT row_key,
       row_number() OVER (PARTITION BY row_key ORDER BY family, qualifier, version DESC) AS pos,
       family, qualifier, version, value
FROM (SELECT DISTINCT row_key, family, qualifier, version, value FROM blog_cells)
"""


def cell_history_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's distinct cells numbered by column, newest version first.

    A consumer numbers each row's cells as it gets them in order; the hot
    row reaches it in slices from many tasks.
    """
    cells = co.dedupe_cells(_cells(spark, data_dir)).select("row_key", "family", "qualifier", "version", "value")
    return map_group_slices(
        cells, ["row_key"], [F.col("family"), F.col("qualifier"), F.col("version").desc()], numbered_rows,
        "row_key string, family string, qualifier string, version bigint, value string, pos bigint",
    ).select("row_key", "pos", "family", "qualifier", "version", "value")


def sql_lower_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``to_lower`` and apply it to every tag term in plain SQL."""
    register_sql_functions(spark)
    read_table(spark, data_dir, "tag_terms").createOrReplaceTempView("tag_terms")
    return spark.sql("SELECT term_id, to_lower(term) AS lowered FROM tag_terms")


def tag_term_counts_case_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag terms grouped by their lower-cased value, through the SQL function."""
    register_sql_functions(spark)
    read_table(spark, data_dir, "tag_terms").createOrReplaceTempView("tag_terms")
    return spark.sql("""
        SELECT to_lower(term) AS term_lower, count(*) AS n, count(DISTINCT row_key) AS n_rows
        FROM tag_terms WHERE term IS NOT NULL
        GROUP BY to_lower(term)""")


# Share of all stored cells above which a row key counts as hot.
HOT_ROW_SHARE = 0.01

HOT_ROW_KEYS_SQL = f"""
SELECT row_key, count(*) AS n_cells, count(*) / (SELECT count(*) FROM blog_cells) AS share
FROM blog_cells GROUP BY row_key
HAVING count(*) > {HOT_ROW_SHARE} * (SELECT count(*) FROM blog_cells)
"""


def hot_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys holding more than 1% of all stored cells, with their share.

    These are the keys worth salting in lookups and joins.  The total is
    one number (a global count, combined across tasks); the per-key counts
    are a partial aggregation, and at most 100 keys can pass the filter.
    """
    cells = _cells(spark, data_dir)
    total = cells.count()
    per_key = cells.groupBy("row_key").agg(F.count(F.lit(1)).alias("n_cells"))
    shares = per_key.select("row_key", "n_cells",
                            (F.col("n_cells") / F.lit(float(max(total, 1)))).alias("share"))
    return shares.where(F.col("share") > HOT_ROW_SHARE)


_NUMBER = "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS {1}) END"
_POST_VALUES = ", ".join(
    (text if kind == "string" else _NUMBER.format(text, kind)) + f" AS {name}"
    for name, (family, qualifier, kind) in POST_COLUMNS.items()
    for text in [f"max(value) FILTER (family = '{family}' AND qualifier = '{qualifier}')"])

FLATTEN_BLOG_POSTS_SQL = f"""
SELECT row_key, {_POST_VALUES},
       count(*) FILTER (family = 'comment') AS n_comments, max(version) AS last_version
FROM ({CELLS_LATEST_SNAPSHOT_SQL}) GROUP BY row_key
"""


def flatten_blog_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed record per blog row, written as a table for analysis."""
    return _written(co.rows_as_records(_cells(spark, data_dir), POST_COLUMNS), "posts")


EXPORT_CELL_CHANGES_SQL = f"""
SELECT n.row_key, n.family, n.qualifier, o.version AS old_version, o.value AS old_value,
       n.version AS new_version, n.value AS new_value
FROM ({_LATEST.format(where=f"WHERE version <= {UNTIL_MS}")}) n
LEFT JOIN ({_LATEST.format(where=f"WHERE version <= {AS_OF_MS}")}) o USING (row_key, family, qualifier)
WHERE n.version > {AS_OF_MS}
"""


def export_cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns written from 2026-02-15 to 2026-03-15 with old and new state, as a table."""
    return _written(co.changes_between(_cells(spark, data_dir), AS_OF_MS, UNTIL_MS), "changes")


LOOKUP_LATENCY_BUCKETS_SQL = """
SELECT date_trunc('hour', requested_at) AS hour_start,
       CASE WHEN first_version IS NULL THEN 'missing key'
            WHEN first_version > epoch_ms(requested_at) THEN 'no version yet' ELSE 'found' END AS outcome,
       count(*) AS n
FROM lookup_keys LEFT JOIN (
  SELECT row_key, min(version) AS first_version FROM blog_cells GROUP BY row_key) USING (row_key)
GROUP BY ALL
"""


def lookup_latency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup requests per hour and outcome: found, missing key or no version yet."""
    return co.lookup_outcomes(read_table(spark, data_dir, "lookup_keys"), _cells(spark, data_dir))


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and likes of the rows that carry each tag, whatever the tag's case.

    A row counts once per tag; rows without a number of views or likes add 0.
    """
    register_sql_functions(spark)
    read_table(spark, data_dir, "tag_terms").createOrReplaceTempView("tag_terms")
    stats = {name: POST_COLUMNS[name] for name in ("views", "likes")}
    co.rows_as_records(_cells(spark, data_dir).where("family = 'stats'"), stats).createOrReplaceTempView("post_stats")
    return spark.sql("""
        SELECT tag, count(row_key) AS n_rows,
               sum(coalesce(CAST(views AS BIGINT), 0)) AS views, sum(coalesce(CAST(likes AS BIGINT), 0)) AS likes
        FROM (SELECT DISTINCT to_lower(term) AS tag, row_key FROM tag_terms WHERE term IS NOT NULL)
        LEFT JOIN post_stats USING (row_key)
        GROUP BY tag""")


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tag, whatever its case, the ten tags most often found on the same rows."""
    terms = read_table(spark, data_dir, "tag_terms")
    return related_labels(terms.select(lower_case("term").alias("tag"), "row_key"))


def user_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slugs of all tag terms through a SQL function of the user's own."""
    register_sql_functions(spark)
    register_sql_function(spark, "tag_slug", "s STRING", "STRING",
                          "regexp_replace(trim(BOTH ' ' FROM to_lower(s)), ' +', '-')")
    read_table(spark, data_dir, "tag_terms").createOrReplaceTempView("tag_terms")
    return spark.sql("SELECT term_id, tag_slug(term) AS slug FROM tag_terms")


BLOG_POST_HISTORY_SQL = """
WITH writes AS (
  SELECT row_key, version, max(struct_pack(v := value)) FILTER (qualifier = 'title') AS t,
         max(struct_pack(v := value)) FILTER (qualifier = 'author') AS a,
         max(struct_pack(v := value)) FILTER (qualifier = 'status') AS s
  FROM blog_cells WHERE family = 'post' AND qualifier IN ('title', 'author', 'status') GROUP BY ALL
), states AS (
  SELECT row_key, version, (last_value(t IGNORE NULLS) OVER w).v AS title,
         (last_value(a IGNORE NULLS) OVER w).v AS author, (last_value(s IGNORE NULLS) OVER w).v AS status
  FROM writes WINDOW w AS (PARTITION BY row_key ORDER BY version)
), changes AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY row_key ORDER BY version)
  QUALIFY lag((title, author, status)) OVER w IS DISTINCT FROM (title, author, status) OR row_number() OVER w = 1
)
SELECT row_key, version AS valid_from, lead(version) OVER (PARTITION BY row_key ORDER BY version) AS valid_to,
       title, author, status
FROM changes
"""


def blog_post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, author and status of every post that were current together, as a table."""
    columns = {name: POST_COLUMNS[name][:2] for name in ("title", "author", "status")}
    return _written(row_history(_cells(spark, data_dir), columns), "history")


COMPACT_KEYED_TABLE_SQL = """
SELECT row_key, family, qualifier, version, value
FROM (SELECT DISTINCT row_key, family, qualifier, version, value FROM blog_cells)
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) <= 3
"""


def compact_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three newest versions of every column, stored in buckets by row key."""
    table = f"blog_compact_{uuid.uuid4().hex}"
    co.write_bucketed_cells(co.compact_cells(_cells(spark, data_dir)), table, f"{new_work_dir(spark, 'compact')}/blog")
    return spark.table(table)
