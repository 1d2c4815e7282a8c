"""Remove byte strings that occurred earlier in the corpus.

Every byte covered by a string of 100 bytes that also starts earlier (in a
document of smaller id, or earlier in the same one) is removed.

Comparing all suffixes of a corpus would move each byte a hundred times.  So
each window of 100 bytes is filed under its anchor, the 32-byte string inside it
with the least hash.  Equal windows have equal anchors at the same place.
Neighbouring windows mostly share their anchor and travel as one run.

* Runs are sorted by anchor and content.  Runs equal to an earlier one are repeats,
  and an anchor with one run repeats nothing.  Only hashes are moved for that.
* Where runs of an anchor differ, at the edges of repeated passages, the text of
  each different run is moved and its windows are sorted as suffixes, deep-shallow:
  a multikey quicksort on eight bytes at a time orders them to a shallow depth, and
  what still shares a prefix there goes into blind tries, which look only at bytes
  where strings part.  Equal windows end up in one leaf.
* A passage that very many documents share has very many runs of one anchor at its
  edge.  They are sorted in slices by the text after the anchor, so a window meets
  its equals in other slices only if its text there is also that of the slice's first
  or last run.  Such windows are sorted again by the text before the anchor.  The few
  that both orders leave open then meet by a digest.

All steps deal sorted ranges to the tasks, so an anchor, a run or a window may
be as common as it likes.  What a border between tasks leaves open, a later step settles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.arrow import add_columns
from linemill.llm.columns import by_position, only, with_names
from linemill.llm.shingles import _BASE, _INVERSE, mix, powers
from linemill.session import new_work_dir, ship_package

#: Length of a repeated string, of an anchor, and windows per anchor at most.
LENGTH, ANCHOR = 100, 32
CHOICE = LENGTH - ANCHOR + 1
#: Bytes handled at once; bytes of runs sorted together; bytes ordered by quicksort.
AT_ONCE, SLICE, SHALLOW = 1 << 20, 1 << 22, 24


def byte_chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``AT_ONCE`` bytes, each with its first index."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= AT_ONCE or i + 1 == len(texts):
            yield first, texts[first:i + 1]
            first, size = i + 1, 0


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each window of ``width``; windows past the end are cut short."""
    count = len(values)
    padded = np.full(-(-(count + width) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:count] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def anchored_runs(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: hashes, text, place, number of windows and bytes before the anchor."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - [len(t) for t in texts]
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return dict.fromkeys(("anchor", "run", "text", "start", "windows", "lead"), none)
    with np.errstate(over="ignore"):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
            (data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)))])
        back = powers(_INVERSE, len(data))
        anchors = mix((total[ANCHOR:] - total[:-ANCHOR]) * back[:len(data) - ANCHOR + 1])
        place = np.arange(len(anchors), dtype=np.uint64) & np.uint64((1 << 28) - 1)
        least = sliding_least((anchors & ~np.uint64((1 << 28) - 1)) | place, CHOICE)
        owner = np.repeat(np.arange(len(texts)), ends - begins)[:len(least)]
        starts = np.flatnonzero(np.arange(len(least)) + LENGTH <= ends[owner])
        if not len(starts):
            return dict.fromkeys(("anchor", "run", "text", "start", "windows", "lead"), none)
        chosen, text = least[starts], owner[starts]
        new = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])]))
        first, windows = starts[new], np.diff(new, append=len(starts))
        offset = (chosen[new] - first.astype(np.uint64)) & np.uint64((1 << 28) - 1)
        last = first + windows + LENGTH - 1
        run = mix((total[last] - total[first]) * back[first] + offset * np.uint64(LENGTH) + windows.astype(np.uint64))
    return {"anchor": anchors[first + offset.astype(np.int64)].view(np.int64), "run": run.view(np.int64),
            "text": text[new], "start": first - begins[text[new]], "windows": windows,
            "lead": offset.astype(np.int64)}


def texts_of(batch: pa.RecordBatch) -> list[bytes]:
    return [(x.as_py() or "").encode("utf-8", "replace") for x in batch.column("text")]


def insert(trie, data: bytes, start: int):
    """Put one string into a blind trie; returns the trie and the first equal string.

    An inner node is ``(depth, children by byte)``, a leaf the start of its
    string.  The way down reads one byte per node; only the leaf is compared in
    full, and that tells where the strings part.
    """
    text, node = data[start:start + LENGTH], trie
    while not isinstance(node, int):
        depth, children = node
        node = children.get(text[depth], next(iter(children.values())))
    other = data[node:node + LENGTH]
    if text == other:
        return trie, node
    parting = next(i for i, (a, b) in enumerate(zip(text, other)) if a != b)
    above, node = None, trie
    while not isinstance(node, int) and node[0] < parting:
        above, node = node, node[1][text[node[0]]]
    if not isinstance(node, int) and node[0] == parting:
        node[1][text[parting]] = start
        return trie, start
    fork = (parting, {other[parting]: node, text[parting]: start})
    if above is None:
        return fork, start
    above[1][text[above[0]]] = fork
    return trie, start


def first_equal(data: bytes, starts: np.ndarray) -> np.ndarray:
    """For each window the place in ``starts`` of the first one with the same bytes."""
    found = np.arange(len(starts))
    padded = np.frombuffer(data + bytes(8), np.uint8)
    left, group = found, np.zeros(len(starts), np.int64)
    for depth in range(0, SHALLOW, 8):
        word = np.zeros(len(left), np.uint64)
        for k in range(8):
            word = (word << np.uint64(8)) | padded[starts[left] + depth + k]
        order = np.lexsort((word, group))
        left, word, group = left[order], word[order], group[order]
        new = np.ones(len(left) + 1, bool)
        new[1:-1] = (word[1:] != word[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new[:-1])
        shared = ~(new[:-1] & new[1:])
        left, group = left[shared], group[shared]
    place = {}
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1)).tolist()
    members, at = left.tolist(), starts[left].tolist()
    for a, b in zip(edges, edges[1:]):
        trie = at[a]
        place[trie] = members[a]
        for i in range(a + 1, b):
            trie, same = insert(trie, data, at[i])
            if same == at[i]:
                place[same] = members[i]
            found[members[i]] = place[same]
    return found


def after_previous(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Batches of whole numbers as matrices, each headed by the row before its first.

    The first one is headed by a row that differs from its first row everywhere.
    """
    last = None
    for batch in batches:
        if batch.num_rows:
            rows = np.column_stack([column.to_numpy() for column in batch.columns])
            rows = np.concatenate([~rows[:1] if last is None else last, rows])
            yield rows
            last = rows[-1:]


def compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs that repeat an earlier one, and the first of each content where an anchor has several.

    The first and the last content of a task may go on in its neighbours, so they count as such.
    """
    def found(rows: np.ndarray, repeated: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "anchor": rows[:, 0], "doc_id": rows[:, 2], "start": rows[:, 3],
            "stop": rows[:, 3] + rows[:, 4] + LENGTH - 1, "lead": rows[:, 5], "repeated": np.full(len(rows), repeated)})

    held, open_ended = np.zeros((0, 6), np.int64), True
    for rows in after_previous(batches):
        same = rows[1:] == rows[:-1]
        rows, equal = rows[1:], same[:, 0] & same[:, 1]
        # A repeated row is the same document.
        yield found(rows[equal & ~(same[:, 2] & same[:, 3])], True)
        firsts = np.concatenate([held, rows[~equal]])
        beside = firsts[1:, 0] == firsts[:-1, 0]
        several = np.append(beside, False) | np.insert(beside, 0, open_ended)
        yield found(firsts[:-1][several[:-1]], False)
        held, open_ended = firsts[-1:], bool(several[-1])
    yield found(held, False)


def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each document's listed runs."""
    for batch in batches:
        ids, lists = batch.column("doc_id").to_pylist(), batch.column("runs")
        for i, text in enumerate(texts_of(batch)):
            runs = lists[i].values
            anchors, starts, stops, leads = (runs.field(k).to_numpy() for k in range(4))
            # Another text under the same id may end before a run does.
            inside = stops <= len(text)
            starts, stops = starts[inside], stops[inside]
            yield pa.RecordBatch.from_pydict({
                "anchor": anchors[inside], "doc_id": np.full(len(starts), ids[i]), "start": starts,
                "lead": leads[inside],
                "bytes": pa.array([text[a:b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary())})


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Runs to sort together, and their anchors that may go on in another slice."""
    held, size, open_anchor = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if open_anchor is None:
            open_anchor = batch.column("anchor")[0].as_py()
        held.append(batch)
        size += batch.column("bytes").nbytes
        if size >= SLICE:
            rows = pa.Table.from_batches(held)
            names = rows.column("anchor").to_numpy()
            # The last anchor may go on in the next batch; one that fills the slice is sorted in several.
            cut = int(np.searchsorted(names, names[-1]))
            if not cut:
                cut, open_anchor = len(names), int(names[-1])
            yield rows.slice(0, cut), [open_anchor]
            held = rows.slice(cut).to_batches()
            size = sum(b.column("bytes").nbytes for b in held)
    if held:
        rows = pa.Table.from_batches(held)
        yield rows, [open_anchor, rows.column("anchor")[-1].as_py()]


class SortedWindows:
    """All windows of some runs, which stand in order of their places, and the first equal one of each."""

    def __init__(self, rows: pa.Table):
        self.texts = rows.column("bytes").to_pylist()
        lengths = np.array([len(t) for t in self.texts], np.int64)
        windows = lengths - LENGTH + 1
        begins = np.cumsum(lengths) - lengths
        self.row = np.repeat(np.arange(len(self.texts)), windows)
        self.inside = np.arange(len(self.row)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.data, self.at = b"".join(self.texts), begins[self.row] + self.inside
        same = first_equal(self.data, self.at)
        self.ids = rows.column("doc_id").to_numpy()[self.row]
        self.start = rows.column("start").to_numpy()[self.row] + self.inside
        self.first = same == np.arange(len(same))
        self.repeated = (self.ids != self.ids[same]) | (self.start != self.start[same])

    def stretches(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last window of each unbroken stretch of chosen windows of a run."""
        chosen = np.flatnonzero(chosen)
        new = np.ones(len(chosen) + 1, bool)
        new[1:-1] = (np.diff(chosen) != 1) | (np.diff(self.row[chosen]) != 0)
        return chosen[new[:-1]], chosen[new[1:]]


def shared_with_ends(rows: pa.Table, open_anchors: list[int], ahead: bool) -> np.ndarray:
    """Bytes that each run has in common with the first or last run of its anchor, and -1 where that is not open.

    They are counted from the anchor on, or backwards from it.  As the runs are sorted
    by these bytes, a run in another slice has no more of them in common.
    """
    names, shared = rows.column("anchor").to_numpy(), np.full(len(rows), -1)
    for name in set(open_anchors):
        a, b = np.searchsorted(names, name), np.searchsorted(names, name, "right")
        if a == b:
            continue
        some = rows.slice(a, b - a)
        pairs = zip(some.column("bytes").to_pylist(), some.column("lead").to_pylist())
        sides = [text[lead:] if ahead else text[:lead][::-1] for text, lead in pairs]
        lengths = np.array([len(side) for side in sides])
        table = np.frombuffer(b"".join(side.ljust(LENGTH, b"\0") for side in sides), np.uint8).reshape(-1, LENGTH)
        for end in (0, -1):
            equal = np.logical_and.accumulate(table == table[end], axis=1).sum(axis=1)
            shared[a:b] = np.maximum(shared[a:b], np.minimum(equal, np.minimum(lengths, lengths[end])))
    return shared


def settle_windows(ahead: bool):
    """Windows that repeat one of the same slice, and the parts of runs that may have equals in another slice.

    The runs of an anchor come in order of their text from the anchor on, or of
    that before it, read backwards.  What is left of a run keeps its bytes.
    """
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, open_anchors in slices(batches):
            rows = rows.append_column("shared", pa.array(shared_with_ends(rows, open_anchors, ahead))).sort_by(
                [("doc_id", "ascending"), ("start", "ascending")])
            found = SortedWindows(rows)
            anchors, leads, shared = (rows.column(c).to_numpy() for c in ("anchor", "lead", "shared"))
            before = leads[found.row] - found.inside
            left = found.first & ((LENGTH - before if ahead else before) <= shared[found.row])
            (a, b), (c, d) = found.stretches(found.repeated), found.stretches(left)
            none = pa.nulls(len(a), pa.int64())
            yield pa.RecordBatch.from_pydict({
                "anchor": pa.concat_arrays([none, pa.array(anchors[found.row[c]])]),
                "doc_id": np.concatenate([found.ids[a], found.ids[c]]),
                "start": np.concatenate([found.start[a], found.start[c]]),
                "stop": np.concatenate([found.start[b], found.start[d]]) + LENGTH,
                "lead": pa.concat_arrays([none, pa.array(before[c])]),
                "bytes": pa.array([None] * len(a) + [
                    found.data[i:j + LENGTH] for i, j in zip(found.at[c].tolist(), found.at[d].tolist())], pa.binary())})

    return settle


def sort_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that repeat one of the same slice, and the first ones of anchors that go on in another slice."""
    for rows, open_anchors in slices(batches):
        yield repeats_among(rows, open_anchors)


def repeats_among(rows: pa.Table, open_anchors: list[int]) -> pa.RecordBatch:
    """Spans of repeated windows, without a digest, and first windows of ``open_anchors``, with one."""
    found = SortedWindows(rows)
    a, b = found.stretches(found.repeated)
    left = np.flatnonzero(found.first & np.isin(rows.column("anchor").to_numpy(), open_anchors)[found.row])
    digests = np.frombuffer(b"".join(
        hashlib.blake2b(found.data[i:i + LENGTH], digest_size=16).digest() for i in found.at[left].tolist()), np.int64)
    none = pa.nulls(len(a), pa.int64())
    return pa.RecordBatch.from_pydict({
        "one": pa.concat_arrays([none, pa.array(digests[::2])]),
        "two": pa.concat_arrays([none, pa.array(digests[1::2])]),
        "doc_id": np.concatenate([found.ids[a], found.ids[left]]),
        "start": np.concatenate([found.start[a], found.start[left]]),
        "stop": np.concatenate([found.start[b], found.start[left]]) + LENGTH})


def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted windows whose content the row before has, and the first and last row of the task."""
    from pyspark import TaskContext

    def places(rows: np.ndarray, edge: int | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {name: rows[:, k] for k, name in enumerate(("one", "two", "doc_id", "start"))}
            | {"edge": pa.array([edge] * len(rows), pa.int64())})

    task, last = 2 * TaskContext.get().partitionId(), None
    for rows in after_previous(batches):
        if last is None:
            yield places(rows[1:2], task)
        same = rows[1:] == rows[:-1]
        yield places(rows[1:][same[:, 0] & same[:, 1] & ~(same[:, 2] & same[:, 3])], None)
        last = rows[-1:]
    if last is not None:
        yield places(last, task + 1)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, start, stop`` of byte ranges that repeat earlier text; they may overlap."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = only(docs, "doc_id", "text").where(F.col("doc_id").isNotNull())
    folder = new_work_dir(spark, "repeats")

    def hashes(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, texts in byte_chunks(texts_of(batch)):
                runs = anchored_runs(texts)
                yield pa.RecordBatch.from_pydict({
                    "anchor": runs["anchor"], "run": runs["run"], "doc_id": ids[runs["text"] + first],
                    "start": runs["start"], "windows": runs["windows"], "lead": runs["lead"]})

    def in_order(frame: DataFrame, *columns: str | Column) -> DataFrame:
        return frame.repartitionByRange(*columns).sortWithinPartitions(*columns)

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    runs = docs.mapInArrow(hashes, "anchor long, run long, doc_id long, start long, windows long, lead long")
    runs = stored(in_order(runs, "anchor", "run", "doc_id", "start").mapInArrow(
        compare_runs, "anchor long, doc_id long, start long, stop long, lead long, repeated boolean"), "runs")
    different = runs.where("not repeated").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "stop", "lead")).alias("runs"))
    pieces = docs.join(different.hint("merge"), "doc_id").mapInArrow(
        cut_runs, "anchor long, doc_id long, start long, lead long, bytes binary")
    settled = []
    # Hexadecimal digits, as only strings can be reversed.
    for name, side in (("after", "substring(bytes, lead + 1)"), ("before", "reverse(hex(substring(bytes, 1, lead)))")):
        rows = stored(in_order(pieces, "anchor", F.expr(side), "doc_id", "start").mapInArrow(
            settle_windows(name == "after"),
            "anchor long, doc_id long, start long, stop long, lead long, bytes binary"), name)
        settled.append(rows.where("anchor is null").select("doc_id", "start", "stop"))
        pieces = rows.where("anchor is not null").drop("stop")
    windows = stored(in_order(pieces, "anchor", "doc_id", "start").mapInArrow(
        sort_windows, "one long, two long, doc_id long, start long, stop long"), "windows")
    left = windows.where("one is not null").drop("stop")
    compared = stored(in_order(left, "one", "two", "doc_id", "start").mapInArrow(
        compare_windows, "one long, two long, doc_id long, start long, edge long"), "compared")

    # Two rows per task: its first window is a repeat if the task before ends with the same content.
    before = F.lag(F.struct("one", "two", F.struct("doc_id", "start").alias("place"))).over(Window.orderBy("edge"))
    borders = (
        compared.where("edge is not null").withColumn("before", before)
        .where("edge % 2 = 0 and before.one = one and before.two = two and before.place != struct(doc_id, start)"))
    later = compared.where("edge is null").unionByName(borders.drop("before"))
    return (
        runs.where("repeated").select("doc_id", "start", "stop")
        .unionByName(settled[0]).unionByName(settled[1])
        .unionByName(windows.where("one is null").select("doc_id", "start", "stop"))
        .unionByName(later.select("doc_id", "start", (F.col("start") + LENGTH).alias("stop"))))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the bytes of ``text`` that no earlier text has, and where others were.

    Adds ``kept`` (binary: a cut may fall inside a character), ``n_bytes``
    (before), ``n_removed`` and ``n_spans`` (maximal removed runs).  Null texts
    are empty, and texts under 100 bytes stay whole.  Strings are judged on the
    input, not on what is left.  Rows without ``doc_id`` stay whole; rows that
    repeat one are the same document.
    """
    frame, at = by_position(docs, "doc_id", "text")
    spans = repeated_spans(docs).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")).hint("merge")
    joined = frame.join(spans, F.col(at["doc_id"]) == F.col("doc_id"), "left").drop("doc_id")
    text = at["text"]

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        kept, counts = [], []
        spans = batch.column("spans")
        edges = spans.flatten()
        starts, stops = edges.field("start").to_numpy(), edges.field("stop").to_numpy()
        ends = np.cumsum([len(s) if s.is_valid else 0 for s in spans])
        for i, value in enumerate(batch.column(text)):
            data = (value.as_py() or "").encode("utf-8", "replace")
            a, b = (ends[i - 1] if i else 0), ends[i]
            if a == b:
                kept.append(data)
                counts.append((len(data), 0, 0))
                continue
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, np.minimum(starts[a:b], len(data)), 1)
            np.add.at(depth, np.minimum(stops[a:b], len(data)), -1)
            gone = np.cumsum(depth)[:-1] > 0
            kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            counts.append((len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())))
        return [pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*counts))]

    made = add_columns(joined, "kept binary, n_bytes long, n_removed long, n_spans long", cut)
    return with_names(made, docs.columns, **{
        c: F.col(c) for c in ("kept", "n_bytes", "n_removed", "n_spans")})
