"""Near-duplicate documents by consistent weighted sampling.

A document is a weighted set of five-word shingles: how often a shingle occurs
in it times how rare it is in the corpus.  Two documents are linked when the
weighted Jaccard similarity of their sets is at least 0.8.

Candidates.  Improved consistent weighted sampling draws one shingle of a
document such that two documents draw the same one with a probability equal to
their similarity.  Bands of three draws are compared; with eight bands, two
documents of similarity 0.8 share one with probability 0.997.

Verification.  Documents with equal sets are one from the start.  The members
of a bucket are first compared with its smallest one only, which links most
groups of copies, however large, in linear time.  What is left are members
unlike that leader.  They are compared with all others of the same leader, in
tiles of bounded size: a tile is one matrix product over the shingles that its
documents share, and gives back one row per linked document, not one per pair.

Rarity.  Documents per shingle are counted in a table of fixed size, whatever
the corpus: what is spread evenly over the table is the share of rare shingles
and is taken off.  A shingle in less than about one of a thousand documents
counts as rare.  The rarest weigh half as much again as the most frequent,
so that an edit doesn't outweigh the text around it in a large group of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.columns import by_position, only, with_names
from linemill.llm.components import connected_components
from linemill.llm.shingles import mix, shingle_counts
from linemill.llm.vectors import spread_least
from linemill.session import new_work_dir, ship_package

BANDS, DRAWS = 8, 3
#: Counters of the table of document frequencies, and of one part of it.
SLOTS, PART = 1 << 20, 1 << 14
#: Text bytes handled at once in a task, about.
AT_ONCE = 1 << 18
#: Documents on one side of a tile, and shingles per matrix product.
BLOCK, COLUMNS = 2048, 1024
#: Ranges of hashes by which a tile is compared: one for each value of their first four bits.
RANGES = 16


def chunks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``AT_ONCE`` characters, each with its first index."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= AT_ONCE or i + 1 == len(texts):
            yield first, texts[first:i + 1]
            first, size = i + 1, 0


def texts_by_size(column: pa.ChunkedArray) -> Iterator[tuple[int, list[str]]]:
    """Like ``chunks``, but only the texts of one run are Python strings at a time."""
    runs = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy()) // AT_ONCE
    starts = np.flatnonzero(np.diff(runs, prepend=-1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(runs)]):
        yield start, [x or "" for x in column.slice(start, end - start).to_pylist()]


def slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def texts_in(batch: pa.RecordBatch, column: str) -> list[str]:
    return [x.as_py() or "" for x in batch.column(column)]


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """Weight of each slot of shingles, from 1 (in every document) to 1.5 (rare)."""
    def count(batches):
        counts, rows = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, texts in chunks(texts_in(batch, "text")):
                counts += np.bincount(slot(shingle_counts(texts)[0]), minlength=SLOTS)
        parts = [counts[i:i + PART].tobytes() for i in range(0, SLOTS, PART)]
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array(range(len(parts)), pa.int32()), "counts": parts,
             "docs": pa.array([rows] * len(parts), pa.int64())})

    def add(batches):
        sums: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                total = sums.setdefault(row["part"], [np.zeros(PART, np.int64), 0])
                total[0] += np.frombuffer(row["counts"], np.int64)
                total[1] += row["docs"]
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array(sums, pa.int32()), "counts": [s[0].tobytes() for s in sums.values()],
             "docs": pa.array([s[1] for s in sums.values()], pa.int64())},
            schema=pa.schema([("part", pa.int32()), ("counts", pa.binary()), ("docs", pa.int64())]))

    form = "part int, counts binary, docs long"
    # Always the same 64 rows, whatever the corpus.
    rows = (docs.select("text").mapInArrow(count, form)
            .repartition(SLOTS // PART, "part").mapInArrow(add, form).orderBy("part").collect())
    if not rows:
        return np.full(SLOTS, 1.5, np.float32)
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in rows]).astype(np.float64)
    total = max(rows[0]["docs"], 2)
    # Slots hold many rare shingles each; the median is what those add up to.
    rare = np.median(counts)
    least = max(1.0, 4 * np.sqrt(rare), total / 1000)
    share = np.clip((counts - rare) / total, least / total, 1)
    return (1 + 0.5 * np.log(share) / np.log(least / total + 1e-12)).astype(np.float32) \
        if least < total else np.full(SLOTS, 1.5, np.float32)


def gamma_quantiles(count: int = 1 << 16) -> np.ndarray:
    """Evenly spaced quantiles of the Gamma(2, 1) distribution."""
    x = np.concatenate([np.geomspace(1e-5, 1, 200_000), np.linspace(1, 30, 400_000)[1:]])
    return np.interp((np.arange(count) + 0.5) / count, 1 - (1 + x) * np.exp(-x), x)


GAMMA = gamma_quantiles().astype(np.float32)
LOG_GAMMA = np.log(GAMMA)


def draws(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Keys of the bands of each weighted set; sets must not be empty.

    For each draw a shingle of weight w gets r, c ~ Gamma(2, 1) and a uniform
    b from its hash.  With t = floor(ln w / r + b), the shingle with the least
    ln c - r (t - b) - r is drawn, together with its t.
    """
    low, log_weight = np.uint64(0xFFFF), np.log(weights)
    keys = np.empty((len(starts), BANDS), np.uint64)
    with np.errstate(over="ignore"):
        for band in range(BANDS):
            key = np.full(len(starts), band, np.uint64)
            for draw in range(DRAWS):
                x = (hashes + np.uint64(2 * (band * DRAWS + draw) + 1)) * np.uint64(0xD6E8FEB86659FD93)
                x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
                x ^= x >> np.uint64(32)
                r = GAMMA[x & low]
                b = ((x >> np.uint64(16)) & low).astype(np.float32) / np.float32(65536)
                t = np.floor(log_weight / r + b)
                value = LOG_GAMMA[(x >> np.uint64(32)) & low] - r * (t - b + 1)
                # Floats in integer order above, the drawn (shingle, t) below.
                bits = value.view(np.int32).astype(np.int64)
                bits ^= (bits >> 31) & 0x7FFFFFFF
                name = ((x >> np.uint64(24)).astype(np.int64) + t.astype(np.int64) * 40503) & 0xFFFFFFFF
                least = np.minimum.reduceat((bits << 32) | name, starts)
                key = mix(key * np.uint64(31) + (least & 0xFFFFFFFF).astype(np.uint64))
            keys[:, band] = key
    return keys


def weighted_sets(texts: list[str], rarity: np.ndarray):
    hashes, counts, starts = shingle_counts(texts)
    return hashes, counts.astype(np.float32) * rarity[slot(hashes)], starts


def signatures(docs: DataFrame, rarity) -> DataFrame:
    """``doc_id``, ``same`` (digest of the weighted set) and ``keys``; no row without words."""
    def sign(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for first, texts in chunks(texts_in(batch, "text")):
                hashes, weights, starts = weighted_sets(texts, rarity.value)
                full = np.flatnonzero(np.diff(starts))
                if not len(full):
                    continue
                keys = draws(hashes, weights, starts[full]).view(np.int64)
                same = [hashlib.blake2b(
                    hashes[a:b].tobytes() + weights[a:b].tobytes(), digest_size=16).digest()
                    for a, b in zip(starts[full], starts[full + 1])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids.take(pa.array(full + first)), "same": same,
                    "keys": pa.ListArray.from_arrays(
                        np.arange(0, keys.size + 1, BANDS, np.int32), keys.ravel())})

    return docs.mapInArrow(sign, "doc_id long, same binary, keys array<long>")


def similarities(pairs: DataFrame, texts: DataFrame, rarity) -> DataFrame:
    """``pairs (a, b)`` with the weighted Jaccard similarity of their texts."""
    def compare(batches):
        for batch in batches:
            left, right = texts_in(batch, "text_a"), texts_in(batch, "text_b")
            found = np.zeros(len(left))
            for first, some in chunks(left):
                # Neighbours often share the text they are compared with.
                others = list(dict.fromkeys(right[first:first + len(some)]))
                place = {t: i for i, t in enumerate(others)}
                ha, wa, sa = weighted_sets(some, rarity.value)
                hb, wb, sb = weighted_sets(others, rarity.value)
                for i in range(len(some)):
                    j = place[right[first + i]]
                    a, b = slice(sa[i], sa[i + 1]), slice(sb[j], sb[j + 1])
                    at = np.minimum(np.searchsorted(hb[b], ha[a]), sb[j + 1] - sb[j] - 1)
                    both = hb[b][at] == ha[a]
                    common = np.minimum(wa[a], wb[b][at])[both].sum(dtype=np.float64)
                    found[first + i] = common / (wa[a].sum(dtype=np.float64) + wb[b].sum(dtype=np.float64) - common)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(found)], names=["a", "b", "similarity"])

    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInArrow(compare, "a long, b long, similarity double"))


def compare_crowd(rarity, threshold: float):
    """Links between different groups among the documents of one tile."""
    def compare(table: pa.Table) -> pa.Table:
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        ids, group = table.column("doc_id").to_numpy(), table.column("component").to_numpy()
        block, alone = table.column("block").to_numpy(), table.column("alone").to_numpy()
        links = {"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)}
        if len(np.unique(group)) < 2 or not alone.any():
            return pa.table(links)
        total = np.zeros(len(ids))
        ranges = [[] for _ in range(RANGES)]
        for first, texts in texts_by_size(table.column("text")):
            hashes, counts, starts = shingle_counts(texts)
            owner = np.repeat(np.arange(len(texts), dtype=np.int32) + first, np.diff(starts))
            weight = rarity.value[slot(hashes)]
            total += np.bincount(owner, counts * weight, len(ids))
            # A shingle that occurs n times is n shingles.
            again = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            with np.errstate(over="ignore"):
                hashes = np.repeat(hashes, counts) + again.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            owner, weight = np.repeat(owner, counts), np.repeat(np.sqrt(weight), counts)
            place = hashes >> np.uint64(60)
            for k in range(RANGES):
                here = place == k
                ranges[k].append((hashes[here], owner[here], weight[here]))

        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        common = np.zeros((len(a), len(b)))
        while ranges:  # one range of hashes after the other, so that only one is sorted at a time
            hashes, owner, weight = map(np.concatenate, zip(*ranges.pop()))
            if not len(hashes):
                continue
            # Those of one document alone link nothing; each of the others is a column.
            order = np.argsort(hashes, kind="stable")
            hashes = hashes[order]
            repeats = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
            shared = repeats[:-1] | repeats[1:]
            order, column = order[shared], np.cumsum(~repeats[:-1][shared]) - 1
            owner, weight = owner[order], weight[order]
            for first in range(0, column.max(initial=-1) + 1, COLUMNS):
                part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
                has = np.zeros((len(ids), COLUMNS), np.float32)
                has[owner[part], column[part] - first] = weight[part]
                common += has[a] @ has[b].T
        # common >= threshold * (total of a + total of b - common), in place.
        common *= 1 + threshold
        common -= threshold * total[a][:, None]
        common -= threshold * total[b]
        near = common >= -1e-4
        del common
        near &= (alone[a][:, None] | alone[b]) & (group[a][:, None] != group[b])
        root = ids.copy()
        linked = spread_least(root, a, b, near)
        return pa.table({"a": ids[linked], "b": root[linked]})
    return compare


def duplicate_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, group_id)`` of the documents that have a near duplicate.

    ``docs`` has a unique integer ``doc_id`` and ``text``.  A group is what
    links of at least ``threshold`` connect, named by its smallest id.  Null
    and empty texts and null ids are in no group.  Repeated rows of one id
    count once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = only(docs, "doc_id", "text").where(F.col("doc_id").isNotNull())
    rarity = spark.sparkContext.broadcast(shingle_rarity(docs))
    folder = new_work_dir(spark, "near-dedup")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(signatures(docs, rarity), "signatures")
    first = signed.groupBy("same").agg(F.min("doc_id").alias("b"))
    copies = signed.join(first, "same").select(F.col("doc_id").alias("a"), "b")
    placed = (
        signed.join(first.select(F.col("b").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", F.posexplode("keys").alias("band", "key")))
    leaders = (
        placed.groupBy("band", "key").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n"))
        .where("n > 1").drop("n"))
    # A bucket is told apart from others by its leader and its key.
    members = stored(placed.join(leaders, ["band", "key"]), "members")
    # The ids grow with the corpus: they are merged with the texts, never broadcast.
    wanted = members.select("doc_id").distinct().hint("merge")
    texts = stored(docs.join(wanted, "doc_id", "left_semi")
                   .dropDuplicates(["doc_id"]), "texts")

    to_leader = members.where("doc_id != leader").select(
        F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
    led = stored(similarities(to_leader, texts, rarity), "led")
    near = F.col("similarity") >= threshold
    links = copies.unionByName(led.where(near).select("a", "b"))
    groups = connected_components(links)

    # Members unlike their leader, against the others of the same leader.
    group = groups.select(F.col("node").alias("doc_id"), "component")
    own = F.coalesce("component", "doc_id")
    alone = F.col("similarity") < threshold
    crowd = (
        led.select(F.col("a").alias("doc_id"), F.col("b").alias("leader"), "similarity")
        .join(group, "doc_id", "left").withColumns({"component": own, "alone": alone})
        .join(led.groupBy(F.col("b").alias("leader")).agg(
            F.count("*").alias("n"), F.count_if(F.col("similarity") < threshold).alias("n_alone"))
            .where("n > 1 and n_alone > 0"), "leader")
        .withColumn("blocks", F.ceil(F.col("n") / F.lit(BLOCK)).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    more = stored(
        crowd.select("leader", "low", "high", "block", "doc_id", "component", "alone")
        .join(texts, "doc_id").groupBy("leader", "low", "high")
        .applyInArrow(compare_crowd(rarity, threshold), "a long, b long"), "more")
    if not more.isEmpty():
        groups = connected_components(groups.select(
            F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    return groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group_id"))


def mark_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with ``group_id`` (smallest id of the near-duplicate group) and ``kept``.

    A document without near duplicates is its own group.  One document of each
    group, that of the smallest id, has ``kept`` true.
    """
    frame, at = by_position(docs, "doc_id")
    own = F.col(at["doc_id"])
    groups = duplicate_groups(docs, threshold).select(F.col("doc_id").alias("member"), "group_id")
    group = F.coalesce(F.col("group_id"), own)
    return with_names(frame.join(groups, own == F.col("member"), "left"), docs.columns,
                      group_id=group, kept=F.coalesce(group == own, F.lit(True)))
