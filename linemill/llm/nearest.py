"""Nearest neighbours by a block matrix join.

Candidates are dealt into groups of bounded size and every query visits every
group: a task holds one group and streams the queries past it.  Vectors are
compared as 8-bit integers first.  The product of two rounded vectors is off by
at most what their rounding errors allow, so it gives an upper and a lower
bound of the true product.  Only candidates whose upper bound reaches the k-th
best lower bound are computed again from the original vectors.  The result is
exact.

A query gets one short sorted list per group, and a heap merges them.
"""

from __future__ import annotations

import heapq
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.vectors import matrix, usable_vectors
from linemill.session import ship_package

#: Candidates per group, and pairs computed again at once.
GROUP, PAIRS = 8192, 1 << 17


class Block:
    """Vectors, their 8-bit form, and how much that form is off."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.codes = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        rounded = self.codes * self.scale[:, None]
        self.error = np.linalg.norm(vectors - rounded, axis=1)
        self.length = np.linalg.norm(vectors, axis=1)
        self.rounded_length = np.linalg.norm(rounded, axis=1)


def product_bounds(a: Block, b: Block) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all inner products of two blocks."""
    # Products of 8-bit integers add up exactly in doubles, and fast.
    tile = a.codes.astype(np.float64) @ b.codes.T.astype(np.float64)
    tile *= a.scale[:, None] * b.scale
    off = a.error[:, None] * b.rounded_length + a.length[:, None] * b.error
    off += 1e-12 * a.length[:, None] * b.length
    return tile - off, tile + off


def nearest_in_block(queries: Block, block: Block, k: int):
    """For each query the ``k`` best of a block: ``(-score, id)`` pairs in order."""
    low, high = product_bounds(queries, block)
    own = queries.ids[:, None] == block.ids
    low[own] = high[own] = -np.inf
    if k < len(block.ids):
        reach = np.partition(low, -k, axis=1)[:, -k]
        left = (high >= reach[:, None]) & ~own
    else:
        left = ~own
    query, found = np.nonzero(left)
    scores = np.concatenate([np.zeros(0)] + [
        np.einsum("ij,ij->i", queries.vectors[query[i:i + PAIRS]], block.vectors[found[i:i + PAIRS]])
        for i in range(0, len(query), PAIRS)])
    order = np.lexsort((block.ids[found], -scores, query))
    query, ids, scores = query[order], block.ids[found][order], scores[order]
    starts = np.searchsorted(query, np.arange(len(queries.ids) + 1))
    for i, (a, b) in enumerate(zip(starts, starts[1:])):
        b = min(b, a + k)
        yield int(queries.ids[i]), scores[a:b].tolist(), ids[a:b].tolist()


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``; vectors without a direction
    take no part, and no vector is its own neighbour.  Returns ``query_id,
    rank`` (from 1), ``vec_id, score``; equal scores go by the smaller id.  Only
    vectors of equal length are compared.
    """
    ship_package(queries.sparkSession)
    queries, candidates = usable_vectors(queries), usable_vectors(candidates)
    groups = max(1, -(-candidates.count() // GROUP))
    dims = F.size("embedding").alias("dims")
    dealt = candidates.select(
        dims, F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("part"),
        F.lit(False).alias("asks"), "vec_id", "embedding")
    asked = queries.select(
        dims, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"),
        F.lit(True).alias("asks"), "vec_id", "embedding")
    # In each group the candidates come first, then the queries stream past.
    tiles = (dealt.unionByName(asked).repartition(groups, "dims", "part")
             .sortWithinPartitions("dims", "part", "asks"))

    def compare(batches):
        at, held, block = None, [], None
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("dims", "part", "asks"))))
            first = 0
            for key, run in groupby(keys):
                size = sum(1 for _ in run)
                rows = batch.slice(first, size)
                first += size
                part = rows.column("vec_id").to_numpy(), matrix(rows.column("embedding"))
                if key[:2] != at:
                    at, held, block = key[:2], [], None
                if not key[2]:
                    held.append(part)
                    continue
                if block is None and held:
                    block = Block(*map(np.concatenate, zip(*held)))
                if block is not None:
                    for i in range(0, size, 512):
                        found = list(nearest_in_block(Block(part[0][i:i + 512], part[1][i:i + 512]), block, k))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, t) for x, t in zip(zip(*found), (
                                pa.int64(), pa.list_(pa.float64()), pa.list_(pa.int64())))],
                            names=["query_id", "scores", "ids"])

    def merge(batches):
        lists = ((row["query_id"], [(-s, i) for s, i in zip(row["scores"], row["ids"])])
                 for batch in batches for row in batch.to_pylist())
        for query, found in groupby(lists, itemgetter(0)):
            best: list = []
            for _, more in found:
                best = list(islice(heapq.merge(best, more), k))
            if best:
                yield pa.RecordBatch.from_pydict({
                    "query_id": [query] * len(best), "rank": pa.array(range(1, len(best) + 1), pa.int32()),
                    "vec_id": [i for _, i in best], "score": [-s for s, _ in best]})

    found = tiles.mapInArrow(compare, "query_id long, scores array<double>, ids array<long>")
    return (found.repartition("query_id").sortWithinPartitions("query_id")
            .mapInArrow(merge, "query_id long, rank int, vec_id long, score double"))
