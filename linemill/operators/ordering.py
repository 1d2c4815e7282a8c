"""Sorting operators: total order, secondary sort and positions within groups.

``positions_within_groups`` numbers the rows of each group in a given
order without ever putting a whole group into one task.  A plain
``row_number()`` window hashes every group to a single task, which is a
straggler (or a spill storm) when one group holds a large share of the
rows.  Here the rows are range-partitioned on (group, order), so a hot
group is cut into many sorted slices; each task numbers its slice
locally, and a tiny per-task summary (at most one row per task) supplies
the offset of each slice inside its group.

``sorted_groups`` / ``map_sorted_groups`` are the classic secondary sort:
each group is delivered contiguously, in order, to one consumer call.
"""

from __future__ import annotations

from typing import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linemill.session import require_checkpoint_dir, ship_package


def _sort_exprs(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def sort_by_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Total order by ``keys`` (range-partitioned sort).

    String keys sort in UTF-8 byte order, which equals code-point order.
    Output partitions are numbered in key order, so files written from the
    result and read back in name order preserve the order.
    """
    return df.orderBy(*_sort_exprs(keys))


def sorted_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = (),
                  num_partitions: int | None = None) -> DataFrame:
    """Secondary sort: all rows of a group in one partition, contiguous, in ``order``.

    This is the shape a per-group consumer needs.  A group is never split,
    so the consumer must stream its rows (see ``map_sorted_groups``)
    rather than hold them.
    """
    parts = [F.col(k) for k in keys]
    df = df.repartition(num_partitions, *parts) if num_partitions else df.repartition(*parts)
    return df.sortWithinPartitions(*parts, *_sort_exprs(order))


def _same(a, b):
    """Element-wise equality that treats two nulls as equal."""
    return (a == b) | (a.isna() & b.isna())


def _run_starts(pdf, keys: Sequence[str], previous):
    """Boolean array: True where a row starts a new group within this batch.

    ``previous`` is the last key tuple of the preceding batch of the same
    partition (or None).
    """
    import numpy as np

    n = len(pdf)
    starts = np.zeros(n, dtype=bool)
    if n == 0:
        return starts
    if not keys:
        starts[0] = previous is None
        return starts
    change = np.zeros(n, dtype=bool)
    for k in keys:
        col = pdf[k]
        change |= ~_same(col, col.shift(1)).to_numpy()
    if previous is None:
        change[0] = True
    else:
        first_same = all(
            (pdf[k].iloc[0] == previous[i]) or (_isnull(pdf[k].iloc[0]) and _isnull(previous[i]))
            for i, k in enumerate(keys)
        )
        change[0] = not first_same
    return change


def _isnull(v) -> bool:
    import pandas as pd

    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _arrow_run_starts(rb, keys: Sequence[str], previous):
    """Like ``_run_starts`` but straight on an Arrow batch (no pandas copy).

    Two nulls count as equal.  ``previous`` is the last key tuple of the
    preceding batch of the same task (or None).
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    n = rb.num_rows
    starts = np.zeros(n, dtype=bool)
    if n == 0:
        return starts
    if not keys:
        starts[0] = previous is None
        return starts
    change = np.zeros(n, dtype=bool)
    for k in keys:
        col = rb.column(k)
        if n > 1:
            cur, prev = col.slice(1), col.slice(0, n - 1)
            same = pc.or_kleene(pc.equal(cur, prev),
                                pc.and_(pc.is_null(cur), pc.is_null(prev)))
            change[1:] |= ~np.asarray(same.fill_null(False).to_numpy(zero_copy_only=False),
                                      dtype=bool)
    if previous is None:
        change[0] = True
    else:
        first = tuple(_plain_arrow(rb.column(k)[0]) for k in keys)
        change[0] = first != tuple(previous)
    return change


def _plain_arrow(scalar):
    """Python value of an Arrow scalar (None for null)."""
    return scalar.as_py()


def _local_positions(keys: Sequence[str], pid_col: str, lpos_col: str, seq_col: str):
    """mapInArrow function: position of each row within its group's run in this task.

    Columns pass through as Arrow arrays (types and nulls untouched); run
    starts are found by comparing each key with the previous row in Arrow.
    """

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        previous = None
        carry = 0
        seen = 0
        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            starts = _arrow_run_starts(rb, keys, previous)
            idx = np.arange(n, dtype=np.int64)
            seq = idx + seen
            seen += n
            start_idx = np.maximum.accumulate(np.where(starts, idx, -1))
            lpos = idx - start_idx + 1
            # Rows before the first start continue the previous batch's run.
            cont = start_idx < 0
            lpos[cont] = idx[cont] + 1 + carry
            carry = int(lpos[-1])
            previous = tuple(_plain_arrow(rb.column(k)[n - 1]) for k in keys)
            yield pa.RecordBatch.from_arrays(
                list(rb.columns) + [pa.array(np.full(n, pid, dtype=np.int32)), pa.array(lpos),
                                    pa.array(seq)],
                names=list(rb.schema.names) + [pid_col, lpos_col, seq_col])

    return run


def _range_sorted(df: DataFrame, sort_cols: list[Column], num_partitions: int | None) -> DataFrame:
    """Range-partition and sort by ``sort_cols``.

    Without ``num_partitions`` the exchange uses the session's shuffle
    partitions and adaptive execution may coalesce neighbouring ranges to
    fit the data; coalescing keeps ranges contiguous and is computed once
    from the exchange's statistics, so every read of the (reused) exchange
    sees the same task layout.  An explicit count is kept as given.
    """
    if num_partitions:
        ranged = df.repartitionByRange(num_partitions, *sort_cols)
    else:
        ranged = df.repartitionByRange(*sort_cols)
    return ranged.sortWithinPartitions(*sort_cols)


def _carry_into_tasks(per_task: DataFrame, pid_col: str, value: str, combine: str,
                      out: str) -> DataFrame:
    """Per task, what its first group carries in from the tasks before it.

    ``per_task`` has one row per task: ``first_g``, ``last_g`` and the
    task's ``value`` for its last group.  The rows of a task's first group
    that precede it sit in the maximal run of immediately preceding tasks
    whose last group is that group (sorted order forces every task inside
    that run to hold only that group).  Over that run the values are
    summed (``combine="sum"``) or the latest non-null one is taken
    (``combine="last"``).  Returns ``(__cpid, __cg, out)`` for tasks that
    receive a carry.  The windows run over at most one row per task.
    """
    w = Window.orderBy(pid_col)
    chain = per_task.withColumn(
        "__break", F.when(F.col("last_g").eqNullSafe(F.lag("last_g").over(w)), 0).otherwise(1))
    chain = chain.withColumn(
        "__seg", F.sum("__break").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    wseg = Window.partitionBy("__seg").orderBy(pid_col).rowsBetween(Window.unboundedPreceding, 0)
    run = F.sum(value) if combine == "sum" else F.last(value, ignorenulls=True)
    chain = chain.withColumn("__run", run.over(wseg))
    chain = chain.withColumn("__prev_g", F.lag("last_g").over(w)).withColumn(
        "__prev_run", F.lag("__run").over(w))
    return chain.where(F.col("__prev_g").eqNullSafe(F.col("first_g"))
                       & F.col("__prev_run").isNotNull()).select(
        F.col(pid_col).alias("__cpid"), F.col("first_g").alias("__cg"),
        F.col("__prev_run").alias(out))


def positions_within_groups(df: DataFrame, groups: Sequence[str],
                            order: Sequence[Column | str], pos: str = "pos",
                            num_partitions: int | None = None) -> DataFrame:
    """Add ``pos``: the 1-based position of each row within its group in ``order``.

    Rows equal in all group and order columns get distinct, interchangeable
    positions.  Skew-safe and single-shuffle:

    1. one range exchange on (group, order, row hash);
    2. an Arrow pass numbers the rows of each group within each task, and
       the numbered rows are stored in the shared checkpoint folder;
    3. an aggregate over the stored rows summarises each task by its first
       group, last group and the size of the last group: at most one row
       per task;
    4. a window over that summary gives the offset of each slice inside
       its group, broadcast back (its size is bounded by the task count).
    """
    spark = df.sparkSession
    ship_package(spark)
    # A hash of the whole row ends the range key: rows tied on group and
    # order then spread over several tasks instead of one.
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns])
    sort_cols = [F.col(g) for g in groups] + _sort_exprs(order) + [tiebreak]
    ranged = _range_sorted(df, sort_cols, num_partitions)

    pid_col, lpos_col, seq_col = "__pid", "__lpos", "__seq"
    schema = T.StructType(list(df.schema.fields) + [
        T.StructField(pid_col, T.IntegerType(), False),
        T.StructField(lpos_col, T.LongType(), False),
        T.StructField(seq_col, T.LongType(), False),
    ])
    local = ranged.mapInArrow(_local_positions(list(groups), pid_col, lpos_col, seq_col), schema)
    # Both uses of ``local`` below must see the same slices.  Stored once, they
    # do, whatever a later coalesce or union makes of the plan.
    require_checkpoint_dir(spark)
    local = local.checkpoint(eager=True)

    gkey = F.struct(*[F.col(g) for g in groups]) if groups else F.struct(F.lit(0).alias("_"))
    # Per task: its first group, its last group and how many of its rows
    # belong to the last group - the local position on the task's last row.
    per_task = local.groupBy(pid_col).agg(
        F.min(gkey).alias("first_g"),
        F.max_by(F.struct(gkey.alias("g"), F.col(lpos_col).alias("n")), F.col(seq_col)).alias("last"),
    ).select(pid_col, "first_g", F.col("last.g").alias("last_g"), F.col("last.n").alias("last_n"))
    offsets = _carry_into_tasks(per_task, pid_col, "last_n", "sum", "__offset")

    joined = local.withColumn("__g", gkey).join(
        F.broadcast(offsets),
        (F.col(pid_col) == F.col("__cpid")) & F.col("__g").eqNullSafe(F.col("__cg")),
        "left")
    names = [f.name for f in df.schema.fields]
    return joined.select(
        *[F.col(c) for c in names],
        (F.col(lpos_col) + F.coalesce(F.col("__offset"), F.lit(0))).alias(pos))


def _segments(batches: Iterator, keys: Sequence[str]) -> Iterator:
    """Split Arrow batches into runs of equal key: ``(key_tuple, pandas slice)``."""
    for pdf in batches:
        if len(pdf) == 0:
            continue
        starts = _run_starts(pdf, keys, None)
        cut = list(starts.nonzero()[0]) + [len(pdf)]
        for a, b in zip(cut[:-1], cut[1:]):
            key = tuple(_plain(pdf[k].iloc[a]) for k in keys)
            yield key, pdf.iloc[a:b]


def _plain(v):
    """A hashable, comparable Python value (nulls become None)."""
    if _isnull(v):
        return None
    return v.item() if hasattr(v, "item") else v


def stream_groups(batches: Iterator, keys: Sequence[str], consumer, names: Sequence[str],
                  batch_rows: int = 10000) -> Iterator:
    """Feed each contiguous group of sorted batches to ``consumer(key, chunks)``.

    ``chunks`` lazily pulls the group's slices from the input, so a group
    larger than memory streams through; a group split across batches is
    seen as one.  The consumer yields tuples or pandas DataFrames; output
    is re-batched into DataFrames of about ``batch_rows`` rows.
    """
    import itertools

    import pandas as pd

    buf: list = []
    for key, segs in itertools.groupby(_segments(batches, keys), key=lambda s: s[0]):
        for item in consumer(key, (seg for _, seg in segs)) or ():
            if isinstance(item, pd.DataFrame):
                if buf:
                    yield pd.DataFrame(buf, columns=list(names))
                    buf = []
                yield item[list(names)]
            else:
                buf.append(tuple(item))
                if len(buf) >= batch_rows:
                    yield pd.DataFrame(buf, columns=list(names))
                    buf = []
    if buf:
        yield pd.DataFrame(buf, columns=list(names))


def map_sorted_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                      consumer: Callable[[tuple, Iterator], Iterable], schema,
                      num_partitions: int | None = None) -> DataFrame:
    """Call ``consumer(key, chunks)`` once per group with its rows in ``order``.

    ``chunks`` is an iterator of pandas DataFrames holding the group's rows
    in order; the consumer yields output tuples or pandas DataFrames
    matching ``schema``.  Groups arrive contiguously because of
    ``sorted_groups``; a large group is streamed slice by slice and is
    never materialised whole.
    """
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = out_schema.fieldNames()
    keys = list(keys)

    def run(batches: Iterator) -> Iterator:
        yield from stream_groups(batches, keys, consumer, names)

    ship_package(df.sparkSession)
    grouped = sorted_groups(df, keys, order, num_partitions)
    return grouped.mapInPandas(run, out_schema)


def map_group_slices(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str],
                     consumer: Callable[[tuple, int, Iterator], Iterable], schema,
                     num_partitions: int | None = None) -> DataFrame:
    """Call ``consumer(key, first, chunks)`` with the rows of each group in ``order``.

    ``chunks`` is an iterator of Arrow batches, so values keep their exact
    types; the consumer yields Arrow batches matching ``schema``.  A group
    within one task's range arrives in one call with ``first`` = 1.  A larger
    one arrives in consecutive slices from several tasks, each told the
    position of its first row, so no task gets a hot group whole.  Use
    ``map_sorted_groups`` where a consumer must see a whole group in one call.
    """
    keys, at = list(groups), "__first"

    def run(batches: Iterator) -> Iterator:
        import itertools

        def runs() -> Iterator:
            previous, number = None, 0
            for rb in batches:
                if rb.num_rows == 0:
                    continue
                cuts = _arrow_run_starts(rb, keys, previous).nonzero()[0].tolist()
                previous = tuple(_plain_arrow(rb.column(k)[rb.num_rows - 1]) for k in keys)
                if not cuts or cuts[0]:
                    # The batch goes on with the group of the one before.
                    cuts.insert(0, 0)
                    number -= 1
                for a, b in zip(cuts, cuts[1:] + [rb.num_rows]):
                    number += 1
                    yield number, rb.slice(a, b - a)

        for _, parts in itertools.groupby(runs(), key=lambda part: part[0]):
            head = next(parts)[1]
            key = tuple(_plain_arrow(head.column(k)[0]) for k in keys)
            chunks = (rb.drop_columns([at]) for rb in itertools.chain([head], (part[1] for part in parts)))
            yield from consumer(key, head.column(at)[0].as_py(), chunks)

    return positions_within_groups(df, keys, order, at, num_partitions).mapInArrow(run, schema)


def numbered_rows(key: tuple, first: int, chunks: Iterator) -> Iterator:
    """Consumer for ``map_group_slices``: each row with its position ``pos`` in its group."""
    import numpy as np
    import pyarrow as pa

    for rb in chunks:
        yield rb.append_column("pos", pa.array(np.arange(first, first + rb.num_rows)))
        first += rb.num_rows


def _forward_fill(keys: Sequence[str], flag: str, values: Sequence[str], pid_col: str,
                  lpos_col: str, found_col: str, prefix: str):
    """mapInArrow function: latest flagged row's values within each group run of a task."""

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pandas as pd
        import pyarrow as pa
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        previous = None
        carry = None  # one-row table of the last flagged values of the open group
        seen = 0
        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            starts = _arrow_run_starts(rb, keys, previous)
            run_id = np.cumsum(starts)
            flagged = np.asarray(rb.column(flag).fill_null(False).to_numpy(zero_copy_only=False),
                                 dtype=bool)
            marks = np.where(flagged, np.arange(1, n + 1), 0)
            filled = pd.Series(marks).groupby(run_id).cummax().to_numpy()
            head = carry if carry is not None else pa.Table.from_batches(
                [pa.RecordBatch.from_arrays(
                    [pa.nulls(1, rb.schema.field(v).type) for v in values], names=list(values))])
            table = pa.concat_tables([head, pa.Table.from_batches([rb.select(list(values))])])
            use_carry = (run_id == 0) & (filled == 0) & (carry is not None)
            idx = np.where(filled > 0, filled, np.where(use_carry, 0, -1))
            taken = table.take(pa.array(idx, mask=idx < 0))
            if filled[-1] > 0:
                carry = table.slice(int(filled[-1]), 1)
            elif run_id[-1] != 0:
                carry = None
            previous = tuple(_plain_arrow(rb.column(k)[n - 1]) for k in keys)
            cols = list(rb.columns) + [pa.array(np.full(n, pid, dtype=np.int32)),
                                       pa.array(np.arange(seen, seen + n, dtype=np.int64)),
                                       pa.array(idx >= 0)]
            names = list(rb.schema.names) + [pid_col, lpos_col, found_col]
            for v in values:
                cols.append(taken.column(v).combine_chunks())
                names.append(prefix + v)
            seen += n
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return run


def fill_forward_within_groups(df: DataFrame, groups: Sequence[str],
                               order: Sequence[Column | str], flag: str,
                               values: Sequence[str], prefix: str = "last_",
                               num_partitions: int | None = None) -> DataFrame:
    """For every row, the ``values`` of the latest flagged row of its group.

    "Latest" is in ``order``, up to and including the row itself; rows
    before any flagged row of their group get nulls.  This is the core of
    an as-of join: flag the fact rows, add probe rows, fill forward.

    Skew-safe like ``positions_within_groups``: one range exchange splits a
    large group over many tasks, an Arrow pass fills forward within each
    task, and the last flagged values of each task's final group are
    carried into the following tasks through a summary of at most one row
    per task (broadcast).  Output columns: the input columns plus
    ``prefix + v`` for every value column.
    """
    spark = df.sparkSession
    ship_package(spark)
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns])
    sort_cols = [F.col(g) for g in groups] + _sort_exprs(order) + [tiebreak]
    ranged = _range_sorted(df, sort_cols, num_partitions)

    pid_col, lpos_col, found_col = "__pid", "__lpos", "__found"
    fields = list(df.schema.fields) + [
        T.StructField(pid_col, T.IntegerType(), False),
        T.StructField(lpos_col, T.LongType(), False),
        T.StructField(found_col, T.BooleanType(), False),
    ] + [T.StructField(prefix + v, df.schema[v].dataType, True) for v in values]
    local = ranged.mapInArrow(
        _forward_fill(list(groups), flag, list(values), pid_col, lpos_col, found_col, prefix),
        T.StructType(fields))
    require_checkpoint_dir(spark)
    local = local.checkpoint(eager=True)

    gkey = F.struct(*[F.col(g) for g in groups]) if groups else F.struct(F.lit(0).alias("_"))
    filled = F.struct(*[F.col(prefix + v).alias(v) for v in values])
    # Per task: first group, last group, and whether (and with which values)
    # its last row found a flagged row of that group inside the task.
    per_task = local.groupBy(pid_col).agg(
        F.min(gkey).alias("first_g"),
        F.max_by(F.struct(gkey.alias("g"), filled.alias("v"), F.col(found_col).alias("f")),
                 F.col(lpos_col)).alias("last"),
    ).select(pid_col, "first_g", F.col("last.g").alias("last_g"),
             F.when(F.col("last.f"), F.struct(F.col("last.v").alias("v"))).alias("last_v"))
    carries = _carry_into_tasks(per_task, pid_col, "last_v", "last", "__carry")
    carries = carries.withColumn("__carry", F.col("__carry.v"))

    joined = local.withColumn("__g", gkey).join(
        F.broadcast(carries),
        (F.col(pid_col) == F.col("__cpid")) & F.col("__g").eqNullSafe(F.col("__cg")),
        "left")
    # A row that found no flagged row before it inside its task takes the
    # carry, which exists only for the first group of the task.
    out = [F.col(c) for c in df.columns]
    for v in values:
        out.append(F.when(F.col(found_col), F.col(prefix + v))
                   .otherwise(F.col("__carry." + v)).alias(prefix + v))
    return joined.select(*out)
