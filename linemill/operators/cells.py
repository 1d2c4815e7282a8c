"""Operators over versioned cell tables (row_key, family, qualifier, version, value).

The current value of a column is the value at its largest version.  All
lookups are filters plus aggregations, so an equality filter on
``row_key`` reaches the Parquet reader and only matching row groups are
read.  Repeated identical cells never add rows.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.records import strict_int
from linemill.functions.text import epoch_millis, hour_start
from linemill.operators.ordering import fill_forward_within_groups, positions_within_groups
from linemill.operators.skew import SALT, hot_keys, repeat, salted_join, spread

COLUMN_KEY = ("row_key", "family", "qualifier")
#: Most requests in a list that is looked up as of their times together.
TIME_LIST = 1024


def latest_cells(cells: DataFrame, keys: tuple[str, ...] = COLUMN_KEY) -> DataFrame:
    """Newest version of every column: one row per ``keys`` with version and value.

    ``max_by(value, version)`` keeps the value stored at the largest
    version even when it is empty or null.  Partial aggregation collapses
    the versions of a column inside each task before the shuffle.
    """
    return cells.groupBy(*keys).agg(
        F.max("version").alias("version"),
        F.max_by("value", "version").alias("value"),
    )


def lookup_row(cells: DataFrame, row_key: str) -> DataFrame:
    """Current columns of one row; no rows for a missing key."""
    row = cells.where(F.col("row_key") == F.lit(row_key))
    return latest_cells(row).select("row_key", "family", "qualifier", "version", "value")


def lookup_row_as_of(cells: DataFrame, row_key: str, as_of_ms: int) -> DataFrame:
    """Columns of one row as they stood at ``as_of_ms`` (newest version <= it)."""
    row = cells.where((F.col("row_key") == F.lit(row_key)) & (F.col("version") <= F.lit(as_of_ms)))
    return latest_cells(row).select("row_key", "family", "qualifier", "version", "value")


def _requested_cells(req: DataFrame, cells: DataFrame, hot_rows: Mapping) -> DataFrame:
    """Cells of the requested rows; the cells of a hot row stay spread over many tasks."""
    return salted_join(cells, req.select("row_key").distinct(), "row_key",
                       ["family", "qualifier", "version"], hot_rows, "left_semi")


def _lists_with_columns(lists: DataFrame, columns: DataFrame, hot_requests: Mapping, hot_rows: Mapping,
                        matching: Column | None = None) -> DataFrame:
    """Lists of requests (``row_key``, ``__list``, ...) joined with the columns of their row.

    A hot key's answers are requests times columns, so both are dealt out: each
    task gets some of its lists and a slice of its columns.
    """
    dealt = repeat(lists, "row_key", hot_rows).withColumnRenamed(SALT, "__slice")
    sliced = spread(columns, "row_key", hot_rows, ["family", "qualifier"]).withColumnRenamed(SALT, "__slice")
    sliced = repeat(sliced, "row_key", hot_requests).withColumnRenamed(SALT, "__list")
    # A merge join takes list after list, and for each one column after column.
    met = dealt.join(sliced.hint("merge"), ["row_key", "__list", "__slice"])
    return met if matching is None else met.where(matching)


def answer_requests(req: DataFrame, snapshot: DataFrame, hot_requests: Mapping, hot_rows: Mapping,
                    request_id: str = "request_id") -> DataFrame:
    """Each request (``request_id, row_key``) with all current columns of its row.

    Requests for a key travel and are joined as lists, and are told apart last.
    Answers with the same value then follow one another, and a columnar file
    stores the value once for all of them.
    """
    lists = (spread(req, "row_key", hot_requests, [request_id]).withColumnRenamed(SALT, "__list")
             .groupBy("row_key", "__list").agg(F.collect_list(F.struct(request_id)).alias("__requests")))
    return (_lists_with_columns(lists, snapshot, hot_requests, hot_rows)
            .select(F.explode("__requests").alias("__r"), "row_key", "family", "qualifier", "version", "value")
            .select(F.col("__r")[request_id].alias(request_id), "row_key", "family", "qualifier", "version", "value"))


def lookup_rows(requests: DataFrame, cells: DataFrame, request_id: str = "request_id",
                key: str = "row_key", tasks: int | None = None) -> DataFrame:
    """Batch lookup: for each request, the current columns of its row.

    The snapshot is restricted to requested keys with a semi join before it
    is aggregated, then joined to the requests.  Requests for the same key
    each get the full set; null or unknown keys get nothing.  Keys that
    have more than one task's fair share of the requests or of the cells
    are salted (see ``linemill.operators.skew``), so many tasks produce
    one hot key's answers.  Finding them counts the keys of both tables
    when the plan is built.  See ``answer_requests`` for the order of the answers.
    """
    req = requests.where(F.col(key).isNotNull()).select(request_id, F.col(key).alias("row_key"))
    hot_rows = hot_keys(cells, "row_key", tasks)
    snapshot = latest_cells(_requested_cells(req, cells, hot_rows))
    return answer_requests(req, snapshot, hot_keys(req, "row_key", tasks), hot_rows, request_id)


def missing_keys(requests: DataFrame, cells: DataFrame, request_id: str = "request_id",
                 key: str = "row_key", tasks: int | None = None) -> DataFrame:
    """Requests whose key is null or names no row of the cell table.

    The cells of a row shrink to one key inside each task before the
    shuffle, and requests for a hot key are salted.
    """
    req = requests.select(request_id, F.col(key).alias("row_key"))
    present = cells.select("row_key").distinct()
    return salted_join(req, present, "row_key", [request_id], hot_keys(req, "row_key", tasks),
                       "left_anti").select(request_id, "row_key")


def write_cell_table(cells: DataFrame, path: str, keys: Sequence[str] = COLUMN_KEY,
                     num_partitions: int | None = None) -> None:
    """Write cells as a Parquet table clustered by key.

    Rows are range-partitioned and sorted by ``keys``, so every file and
    row group covers a narrow key range: an equality lookup on
    ``row_key`` skips almost all row groups by their min/max statistics.
    """
    cols = [F.col(k) for k in keys]
    ranged = (cells.repartitionByRange(num_partitions, *cols) if num_partitions
              else cells.repartitionByRange(*cols))
    ranged.sortWithinPartitions(*cols).write.mode("errorifexists").parquet(path)


def lookup_rows_as_of(requests: DataFrame, cells: DataFrame, at: str = "requested_at",
                      request_id: str = "request_id", key: str = "row_key",
                      tasks: int | None = None) -> DataFrame:
    """Point-in-time lookup: each request sees its row as of its own time.

    The request time is truncated to whole epoch milliseconds.  Neither side is
    multiplied before the answers are made:

    1. each version gets the time of the next version of its column, by a
       skew-safe forward fill (``fill_forward_within_groups``), so that no
       column's history is funnelled through a single task;
    2. the requests for a row are numbered by time and cut into lists of at most
       ``TIME_LIST`` neighbours;
    3. a list meets the versions that were current at some time in it.  Most were
       so for all of it and answer the list as it is; the others answer the
       requests made while they were current.

    Work grows with the answers and the versions, never with requests x versions.
    """
    req = (requests.where(F.col(key).isNotNull())
           .select(request_id, F.col(key).alias("row_key"), epoch_millis(at).alias("__t"))
           .where(F.col("__t").isNotNull()))
    hot_rows, hot_requests = hot_keys(cells, "row_key", tasks), hot_keys(req, "row_key", tasks)
    versions = (_requested_cells(req, cells, hot_rows).where(F.col("version").isNotNull())
                .groupBy(*COLUMN_KEY, "version").agg(F.max("value").alias("value")))
    # Newest first, a version asks for the one before it in this order.
    events = versions.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("__known")).withColumn(
        "__next", F.when(F.col("__known"), F.col("version"))).withColumn(
        "value", F.when(~F.col("__known"), F.col("value")))
    spans = fill_forward_within_groups(
        events, list(COLUMN_KEY), [F.col("version").desc(), F.col("__known").cast("int")], "__known",
        ["__next"], prefix="__last_").where(~F.col("__known")).select(
        *COLUMN_KEY, "version", "value", F.col("__last___next").alias("__until"))

    place = F.floor((F.col("__pos") - 1) / TIME_LIST)
    numbered = positions_within_groups(req, ["row_key"], [F.col("__t")], "__pos").withColumn("__place", place)
    lists = spread(
        numbered.groupBy("row_key", "__place").agg(
            F.min("__t").alias("__from"), F.max("__t").alias("__to"),
            F.collect_list(F.struct("__t", request_id)).alias("__requests")),
        "row_key", hot_requests, ["__place"]).withColumnRenamed(SALT, "__list")
    until = F.coalesce("__until", F.lit(2 ** 63 - 1))
    met = _lists_with_columns(lists, spans, hot_requests, hot_rows,
                              (F.col("version") <= F.col("__to")) & (until > F.col("__from")))
    whole = (F.col("version") <= F.col("__from")) & (until > F.col("__to"))
    asked = F.when(whole, F.col("__requests")).otherwise(
        F.filter("__requests", lambda r: (r["__t"] >= F.col("version")) & (r["__t"] < until)))
    return (met.select(F.explode(asked).alias("__r"), "family", "qualifier", "version", "value")
            .select(F.col("__r")[request_id].alias(request_id), "family", "qualifier", "version", "value"))


def dedupe_cells(cells: DataFrame) -> DataFrame:
    """One row per (row_key, family, qualifier, version).

    Copies of a cell version are identical, so a ``distinct`` over the
    cell columns keeps one per key; it plans as a hash aggregation that
    drops copies inside each task before the shuffle.
    """
    return cells.select(*COLUMN_KEY, "version", "value").distinct()


def cell_version_stats(cells: DataFrame) -> DataFrame:
    """Per column: distinct versions, stored rows, first and last version."""
    return cells.groupBy(*COLUMN_KEY).agg(
        F.countDistinct("version").alias("n_versions"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
    )


def row_width(cells: DataFrame) -> DataFrame:
    """Per row key: columns, distinct cells, families and last version.

    Two aggregation levels: per column first (its distinct versions), then
    per row, so a wide or hot row is summed from per-column partials.
    """
    per_column = cells.groupBy(*COLUMN_KEY).agg(
        F.countDistinct("version").alias("__cells"),
        F.max("version").alias("__last"),
    )
    return per_column.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.sum("__cells").cast("bigint").alias("n_cells"),
        F.countDistinct("family").alias("n_families"),
        F.max("__last").alias("last_version"),
    )


def rows_as_records(cells: DataFrame, columns: Mapping[str, tuple[str, str, str]]) -> DataFrame:
    """One typed record per row key from the current values of its cells.

    ``columns`` maps an output name to (family, qualifier, type); the type is
    ``string``, ``int`` or ``bigint``.  A missing cell, or text that is no such
    number, gives null.  ``n_comments`` counts the columns of family
    ``comment``, ``last_version`` is the row's newest version.  Columns are
    reduced first, so a wide or hot row is put together from partial records.
    """
    def value(family: str, qualifier: str, kind: str):
        wanted = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        text = F.max(F.when(wanted, F.col("value")))
        return text if kind == "string" else strict_int(text, kind)

    return latest_cells(cells).groupBy("row_key").agg(
        *(value(*source).alias(name) for name, source in columns.items()),
        F.count_if(F.col("family") == "comment").alias("n_comments"),
        F.max("version").alias("last_version"))


def changes_between(cells: DataFrame, after_ms: int, until_ms: int) -> DataFrame:
    """Columns written after one time and not after another, with old and new state.

    One aggregation gives both states: the newest version up to each time.  A
    column that did not exist at ``after_ms`` has null as its old version.
    """
    before = F.when(F.col("version") <= after_ms, F.col("version"))
    return cells.where(F.col("version") <= until_ms).groupBy(*COLUMN_KEY).agg(
        F.max(before).alias("old_version"), F.max_by("value", before).alias("old_value"),
        F.max("version").alias("new_version"), F.max_by("value", "version").alias("new_value"),
    ).where(F.col("new_version") > after_ms)


def lookup_outcomes(requests: DataFrame, cells: DataFrame, tasks: int | None = None) -> DataFrame:
    """Requests per hour and outcome: ``found``, ``missing key`` or ``no version yet``.

    A row exists from its first version on, so each row's cells shrink to one
    time before they meet the requests; requests for a hot key are salted.
    Null keys are missing and don't take part in the join.
    """
    req = requests.select("request_id", "row_key", "requested_at")
    first = cells.groupBy("row_key").agg(F.min("version").alias("first_version"))
    keyed = salted_join(req.where(F.col("row_key").isNotNull()), first, "row_key", ["request_id"],
                        hot_keys(req, "row_key", tasks), "left")
    outcome = (F.when(F.col("first_version").isNull(), "missing key")
               .when(F.col("first_version") > epoch_millis("requested_at"), "no version yet")
               .otherwise("found"))
    return (
        keyed.select("requested_at", outcome.alias("outcome"))
        .unionByName(req.where(F.col("row_key").isNull()).select(
            "requested_at", F.lit("missing key").alias("outcome")))
        .groupBy(hour_start("requested_at").alias("hour_start"), "outcome")
        .agg(F.count(F.lit(1)).alias("n")))


def compact_cells(cells: DataFrame, versions: int = 3) -> DataFrame:
    """The newest ``versions`` of every column; repeats of a version count once."""
    newest = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("version").desc())
    return dedupe_cells(cells).withColumn("__n", F.row_number().over(newest)).where(
        F.col("__n") <= versions).drop("__n")


def write_bucketed_cells(cells: DataFrame, table: str, path: str, buckets: int | None = None) -> None:
    """Store cells as catalog table ``table`` in ``path``, dealt to buckets by row key.

    Later joins and aggregations by ``row_key`` read each bucket where it lies,
    without a shuffle of the cells.  Each bucket is one file, sorted by column and
    version.  By default there are as many as the session has shuffle partitions.
    """
    buckets = buckets or int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (cells.select(*COLUMN_KEY, "version", "value").repartition(buckets, "row_key")
     .write.bucketBy(buckets, "row_key").sortBy(*COLUMN_KEY, "version").option("path", path).saveAsTable(table))


def stored_rows(requests: DataFrame, table: str, key: str = "row_key") -> DataFrame:
    """Current columns of all requested rows of a bucketed table, each row once.

    Only the distinct keys travel; the cells stay in their buckets, also while
    their versions are compared.
    """
    asked = requests.select(F.col(key).alias("row_key")).where("row_key IS NOT NULL").distinct()
    cells = requests.sparkSession.table(table)
    return latest_cells(cells.join(asked, "row_key", "left_semi")).select(*COLUMN_KEY, "version", "value")
