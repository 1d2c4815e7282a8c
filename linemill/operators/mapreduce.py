"""User-supplied map and reduce steps inside a Spark plan.

``map_reduce`` runs a user's flat-map over input rows, groups the emitted
pairs by key and runs a user's reducer per key - the classic job shape -
with the optional hooks of that model:

* ``combiner``: a reducer whose results can be reduced again.  It runs over
  the pairs of a whole task before the shuffle, so a very frequent key ships
  a few partial rows per task instead of every occurrence.
* ``partitioner``: a Column expression giving each pair's reduce
  partition number (for example an age band); pairs are routed by that
  number and each partition is reduced separately.
* ``sort``: secondary order of the values inside a group.
* ``grouping``: the key columns that delimit a reduce call when it should
  be coarser than the sort (grouping comparator).

Reducers come in two forms.  A dict of Column aggregates (``{"cnt":
F.sum("value")}``) is planned by Spark itself, with partial aggregation
before the shuffle and no Python.  A Python function
``reducer(key, values)`` receives the key tuple and an iterator over the
values in order (streamed batch by batch, never materialised) and yields
output tuples.

User functions get and give plain Python values: integers stay exact and
nulls are ``None``, whatever else a column holds.

``reduce_mergeable`` is for groups that no single task should reduce: its
combiner merges partial results in three steps, per task, per slice of the
tasks and per key.  ``register_map_step`` and ``register_reduce_step`` make
steps callable from SQL.
"""

from __future__ import annotations

import math
from itertools import groupby, islice
from typing import Any, Callable, Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linemill.operators.ordering import sorted_groups
from linemill.session import ship_package

Mapper = Callable[..., Iterable[tuple]]
Reducer = Callable[[tuple, Iterator], Iterable[tuple]]

#: Keys and values that a combiner holds per task, and values of one key it collects before it runs.
HELD_KEYS, HELD_VALUES, RUN_VALUES = 50_000, 500_000, 100
#: Rows of a result handed to Spark at once.
BATCH_ROWS = 10_000
#: Stands for every NaN, so that all of them are one key.
NAN = float("nan")


def _schema(s) -> T.StructType:
    return T._parse_datatype_string(s) if isinstance(s, str) else s


def _rows(batches: Iterator) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples of plain Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows: Iterable[tuple], schema: T.StructType) -> Iterator:
    """Tuples as Arrow batches of ``schema``."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    rows = iter(rows)
    while some := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*some), arrow)], schema=arrow)


def _keyed(width: int) -> Callable[[tuple], tuple]:
    """The first ``width`` values of a row; any NaN among them equals any other."""
    return lambda row: tuple([NAN if value != value else value for value in row[:width]])


def _values(rows: Iterable[tuple], width: int) -> Iterator:
    """What follows the key in each row: a single value by itself, several as a tuple."""
    return (row[width] if len(row) == width + 1 else row[width:] for row in rows)


def map_pairs(df: DataFrame, mapper: Mapper, schema, columns: Sequence[str] | None = None) -> DataFrame:
    """Flat-map every input row through ``mapper(*values)`` into ``schema`` rows.

    The mapper may emit zero or more tuples per row.
    """
    out = _schema(schema)

    def run(batches: Iterator) -> Iterator:
        return _in_batches((pair for row in _rows(batches) for pair in mapper(*row) or ()), out)

    ship_package(df.sparkSession)
    return df.select(*(columns or df.columns)).mapInArrow(run, out)


class _Combined:
    """Pairs of one task on their way through a combiner, with bounded memory.

    Values wait under their key until there are enough of them to combine.  If
    too much waits, all keys but the busiest leave for the shuffle.
    """

    def __init__(self, combiner: Reducer, width: int):
        self.combiner, self.width = combiner, width
        self.waiting: dict[tuple, list] = {}
        self.enough: dict[tuple, int] = {}
        self.seen: dict[tuple, int] = {}
        self.values = 0

    def combine(self, key: tuple) -> Iterator[tuple]:
        """Reduce what waits under ``key``; pairs that got another key leave at once."""
        held = self.waiting[key]
        self.values -= len(held)
        kept = []
        for pair in self.combiner(key, iter(held)) or ():
            if pair[:self.width] == key:
                kept.append(next(_values([pair], self.width)))
            else:
                yield pair
        self.waiting[key] = kept
        self.values += len(kept)
        # A combiner that doesn't shrink its values is called ever more rarely.
        self.enough[key] = max(RUN_VALUES, 2 * len(kept))

    def leave(self, keys: Iterable[tuple]) -> Iterator[tuple]:
        for key in keys:
            yield from self.combine(key)
            held = self.waiting.pop(key)
            self.values -= len(held)
            self.enough.pop(key, None)
            self.seen.pop(key)
            for value in held:
                yield (*key, value) if self.single else (*key, *value)

    def run(self, rows: Iterable[tuple], columns: int) -> Iterator[tuple]:
        self.single = columns == self.width + 1
        key_of = _keyed(self.width)
        for row in rows:
            key = key_of(row)
            held = self.waiting.setdefault(key, [])
            held.append(row[self.width] if self.single else row[self.width:])
            self.values += 1
            self.seen[key] = self.seen.get(key, 0) + 1
            if len(held) >= self.enough.get(key, RUN_VALUES):
                yield from self.combine(key)
            if len(self.waiting) > HELD_KEYS or self.values > HELD_VALUES:
                by_use = sorted(self.seen, key=self.seen.get)
                yield from self.leave(by_use[:-(len(by_use) // 10) or None])
                self.seen = dict.fromkeys(self.seen, 0)
                if self.values > HELD_VALUES // 2:
                    yield from self.leave(list(self.waiting))
        yield from self.leave(list(self.waiting))


def combine_pairs(pairs: DataFrame, keys: Sequence[str], combiner: Reducer) -> DataFrame:
    """Apply ``combiner`` to the pairs of each key within each task.

    A narrow step (no shuffle): it only shrinks what the shuffle carries.  The
    combiner must emit pairs of the same schema as its input, key first, and may
    run any number of times over its own results.
    """
    ordered = pairs.select(*keys, *[c for c in pairs.columns if c not in keys])
    schema, width = ordered.schema, len(keys)

    def run(batches: Iterator) -> Iterator:
        return _in_batches(_Combined(combiner, width).run(_rows(batches), len(schema)), schema)

    ship_package(pairs.sparkSession)
    return ordered.mapInArrow(run, schema)


def reduce_pairs(pairs: DataFrame, keys: Sequence[str],
                 reducer: Reducer | Mapping[str, Column], schema=None,
                 sort: Sequence[Column | str] = (), grouping: Sequence[str] | None = None,
                 partitioner: Column | None = None, num_partitions: int | None = None) -> DataFrame:
    """Group ``pairs`` by key and reduce each group.

    Column-aggregate reducers become ``groupBy(keys).agg(...)``.  Python
    reducers run over a secondary sort: pairs are routed by
    ``partitioner`` (or hashed on the grouping keys), sorted by
    (grouping, sort) inside each partition, and each group is streamed to
    one reducer call.
    """
    keys = list(keys)
    if isinstance(reducer, Mapping):
        if partitioner is not None or sort or grouping:
            raise ValueError("partitioner, sort and grouping need a Python reducer")
        return pairs.groupBy(*keys).agg(*[c.alias(n) for n, c in reducer.items()])
    if schema is None:
        raise ValueError("a Python reducer needs an output schema")
    group_keys = list(grouping or keys)
    out, width = _schema(schema), len(group_keys)
    # Within a group the rest of the full key comes first in the order.
    sort = [*[k for k in keys if k not in group_keys], *sort]

    def run(batches: Iterator) -> Iterator:
        groups = groupby(_rows(batches), _keyed(width))
        return _in_batches((row for key, rows in groups for row in reducer(key, _values(rows, width)) or ()), out)

    if partitioner is None:
        routed = sorted_groups(pairs, group_keys, sort, num_partitions)
    else:
        n = num_partitions or pairs.sparkSession.sparkContext.defaultParallelism
        routed = pairs.repartitionById(n, partitioner.cast("int")).sortWithinPartitions(*group_keys, *sort)
    ship_package(pairs.sparkSession)
    return routed.select(*group_keys, *[c for c in pairs.columns if c not in group_keys]).mapInArrow(run, out)


def reduce_mergeable(pairs: DataFrame, keys: Sequence[str], combiner: Reducer, reducer: Reducer, schema) -> DataFrame:
    """Reduce groups of any size by merging partial results.

    ``combiner`` merges pairs of one key into fewer, in any order and division.
    It runs in every task over the pairs that lie there, so many tasks share the
    work on a large group; then over the results of some tasks each, about as
    many as there are such slices; ``reducer`` gets what is left of a key.
    """
    partial = combine_pairs(pairs, keys, combiner)
    slices = math.isqrt(max(1, int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")))) + 1
    slice_ = F.pmod(F.spark_partition_id(), F.lit(slices))
    dealt = partial.withColumn("__slice", slice_).repartition(*keys, "__slice").drop("__slice")
    return reduce_pairs(combine_pairs(dealt, keys, combiner), keys, reducer, schema)


def register_map_step(spark: SparkSession, name: str, mapper: Mapper, schema: str) -> None:
    """Make a mapper callable from SQL: ``SELECT ... FROM t, LATERAL name(t.a, t.b)``.

    ``mapper(a, b)`` yields the rows that one input row gives, as in ``map_pairs``.
    """
    class MapStep:
        def eval(self, *values):
            yield from mapper(*values) or ()

    ship_package(spark)
    spark.udtf.register(name, F.udtf(MapStep, returnType=schema))


def register_reduce_step(spark: SparkSession, name: str, step: Callable[..., tuple[Any, Iterable[tuple]]],
                         schema: str, end: Callable[[Any], Iterable[tuple]] | None = None) -> None:
    """Make a reducer callable from SQL, with groups and order stated there::

        SELECT * FROM name(TABLE(SELECT ...) PARTITION BY a ORDER BY (b, c))

    ``step(state, *row)`` gets one row after the other and returns the new state
    and the rows to emit; ``state`` is ``None`` at the start of a group.
    ``end(state)`` may emit rows after a group's last one.  So only the state is
    held in memory, however large the group.
    """
    class ReduceStep:
        def __init__(self):
            self.state = None

        def eval(self, row):
            self.state, rows = step(self.state, *row)
            yield from rows

        def terminate(self):
            if end is not None:
                yield from end(self.state)

    ship_package(spark)
    spark.udtf.register(name, F.udtf(ReduceStep, returnType=schema))


def map_reduce(df: DataFrame, mapper: Mapper, map_schema, keys: Sequence[str],
               reducer: Reducer | Mapping[str, Column], out_schema=None,
               combiner: Reducer | None = None, partitioner: Column | None = None,
               sort: Sequence[Column | str] = (), grouping: Sequence[str] | None = None,
               columns: Sequence[str] | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Map every row with ``mapper``, then reduce the pairs per key.

    ``map_schema`` declares the emitted pairs; ``out_schema`` the reducer's
    rows (not needed for Column aggregates).  A mapper that emits nothing
    gives an empty result with the declared schema.
    """
    pairs = map_pairs(df, mapper, map_schema, columns)
    if combiner is not None:
        pairs = combine_pairs(pairs, keys, combiner)
    return reduce_pairs(pairs, keys, reducer, out_schema, sort=sort, grouping=grouping,
                        partitioner=partitioner, num_partitions=num_partitions)
