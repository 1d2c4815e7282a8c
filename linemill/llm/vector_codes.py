"""Compress vectors to one short code per part, with metric trees over the parts.

Vectors become integers, are cut into parts, and each part is replaced by the
number of the nearest entry of its codebook.  Codebooks are learnt in rounds:
assign every part, then move each entry to the mean of its parts.

Each task builds balls over the parts it holds, from the middle out: first some
anchors far from each other, then smaller balls inside each anchor's and larger
ones that join them.  A ball knows the sum and the number of its parts.  In a
round it inherits its parent's list of entries that may still own something
inside and strikes off those that are too far; once one entry is left, the whole
ball goes to it without a look at its parts.  All results are exact integers, so
they don't depend on how the vectors are dealt to tasks.

The trees are stored once.  A round reads them and sends back a sum and a count
per entry, the codebooks are that small whatever the data.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from linemill.llm.columns import by_position
from linemill.llm.vectors import matrix
from linemill.session import require_checkpoint_dir, ship_package

#: One unit of a component in integers, and the largest integer allowed, so that squares can be added up.
SCALE, LARGEST = 4096, 1 << 26
#: Vectors in one set of trees, and parts in a ball that is not cut further.
GROVE, LEAF = 4096, 32


@dataclass
class PartTree:
    """Balls over one part of some vectors: arrays with a value per ball, the whole first."""

    points: np.ndarray  #: integer parts, ordered so that each ball is a run
    order: np.ndarray  #: where each of them stood before
    first: np.ndarray
    last: np.ndarray
    children: np.ndarray  #: two balls, or -1 twice
    sums: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def anchors(points: np.ndarray) -> list[np.ndarray]:
    """Deal points to about as many anchors as each will own; fewer if the points coincide.

    The next anchor is the point furthest from its own one.  It can only win
    points that are further from their anchor than half the way between the two.
    """
    pivots, owner = [0], np.zeros(len(points), np.int64)
    away = np.linalg.norm(points - points[0], axis=1)
    while len(pivots) ** 2 < len(points) and away.max() > 0:
        new = int(away.argmax())
        between = np.linalg.norm(points[pivots] - points[new], axis=1)
        near = np.flatnonzero(2 * away >= between[owner])
        distance = np.linalg.norm(points[near] - points[new], axis=1)
        won = distance < away[near]
        away[near[won]], owner[near[won]] = distance[won], len(pivots)
        pivots.append(new)
    return [np.flatnonzero(owner == k) for k in range(len(pivots))]


def grow(points: np.ndarray, members: np.ndarray) -> tuple:
    """The ball over ``members``: (members in order, its two balls or None)."""
    groups = anchors(points[members]) if len(members) > LEAF else []
    if len(groups) < 2:
        return members, None
    balls = [grow(points, members[group]) for group in groups]
    spans = [span(points[ball[0]]) for ball in balls]
    centres, radii = np.array([c for c, _ in spans]), np.array([r for _, r in spans])
    joint = (np.linalg.norm(centres[:, None] - centres, axis=2) + radii[:, None] + radii) / 2
    np.fill_diagonal(joint, np.inf)
    for _ in range(len(balls) - 1):  # join the two balls that fit into the smallest one
        a, b = np.unravel_index(joint.argmin(), joint.shape)
        balls[a] = np.concatenate([balls[a][0], balls[b][0]]), (balls[a], balls[b])
        centres[a], radii[a] = span(points[balls[a][0]])
        gone = np.isinf(joint[a]) & (np.arange(len(balls)) != a)
        joint[a] = (np.linalg.norm(centres - centres[a], axis=1) + radii + radii[a]) / 2
        joint[a, gone | (np.arange(len(balls)) == a)] = np.inf
        joint[:, a] = joint[a]
        joint[b] = joint[:, b] = np.inf
    return balls[a]


def span(points: np.ndarray) -> tuple[np.ndarray, float]:
    """Mean of some points and the largest distance from it."""
    centre = points.mean(0)
    return centre, float(np.linalg.norm(points - centre, axis=1).max())


def plant(points: np.ndarray) -> PartTree:
    """The tree of balls over integer points."""
    whole = grow(points.astype(np.float64), np.arange(len(points)))
    runs, children, waiting = [], [], [(whole, 0, -1, 0)]
    while waiting:
        (members, parts), first, parent, side = waiting.pop()
        if parent >= 0:
            children[parent][side] = len(runs)
        if parts:
            waiting += [(parts[0], first, len(runs), 0), (parts[1], first + len(parts[0][0]), len(runs), 1)]
        runs.append((first, first + len(members)))
        children.append([-1, -1])
    first, last = np.array(runs).T
    points = points[whole[0]]
    until = np.concatenate([np.zeros_like(points[:1]), points.cumsum(0)])
    spans = [span(points[a:b]) for a, b in runs]
    return PartTree(points, whole[0], first, last, np.array(children), until[last] - until[first],
                    np.array([c for c, _ in spans]), np.array([r for _, r in spans]))


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to each entry."""
    return np.stack([((points - entry) ** 2).sum(1) for entry in entries], axis=1)


def share_out(tree: PartTree, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Give every part to its nearest entry, of equals the first.

    Yields (balls, their entries, None) for balls that one entry owns wholly,
    and (places, their entries, squared distances) for parts compared one by one.
    """
    between = np.linalg.norm(entries[:, None].astype(np.float64) - entries, axis=2)
    balls, open_ = np.zeros(1, np.int64), np.ones((1, len(entries)), bool)
    while len(balls):
        away = ((tree.centres[balls][:, None] - entries) ** 2).sum(2)
        away[~open_] = np.inf
        best = away.argmin(1)
        least = away[np.arange(len(balls)), best][:, None]
        # Anywhere in the ball the best entry is nearer by this much at least; the rest allows for rounding.
        nearer = away - least - 2 * tree.radii[balls][:, None] * between[best]
        open_ &= ~(nearer > 1e-9 * (1 + np.where(open_, away, 0) + least))
        owned = open_.sum(1) == 1
        yield balls[owned], best[owned], None
        leaf = ~owned & (tree.children[balls, 0] < 0)
        if leaf.any():
            sizes = (tree.last - tree.first)[balls[leaf]]
            places = np.concatenate([np.arange(tree.first[b], tree.last[b]) for b in balls[leaf]])
            distance = squared_distances(tree.points[places], entries)
            distance[~np.repeat(open_[leaf], sizes, axis=0)] = np.iinfo(np.int64).max
            nearest = distance.argmin(1)
            yield places, nearest, distance[np.arange(len(places)), nearest]
        inner = ~owned & ~leaf
        balls, open_ = tree.children[balls[inner]].ravel(), np.repeat(open_[inner], 2, axis=0)


def totals(tree: PartTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the parts that each entry owns."""
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    for which, owner, distance in share_out(tree, entries):
        np.add.at(sums, owner, tree.sums[which] if distance is None else tree.points[which])
        np.add.at(counts, owner, (tree.last - tree.first)[which] if distance is None else 1)
    return sums, counts


def codes(tree: PartTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of each part, in the order the parts once had."""
    owners, errors = np.empty(len(tree.points), np.int64), np.empty(len(tree.points), np.int64)
    for which, owner, distance in share_out(tree, entries):
        if distance is not None:
            owners[tree.order[which]], errors[tree.order[which]] = owner, distance
            continue
        for ball, entry in zip(which, owner):
            run = slice(tree.first[ball], tree.last[ball])
            owners[tree.order[run]] = entry
            errors[tree.order[run]] = ((tree.points[run] - entries[entry]) ** 2).sum(1)
    return owners, errors


def whole_numbers(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as integers, cut: (vector, part, position)."""
    lengths = set(np.diff(column.offsets.to_numpy()).tolist())
    if len(lengths) > 1 or min(lengths) % parts or min(lengths) == 0:
        raise ValueError(f"vectors need one length that {parts} divides, not {sorted(lengths)}")
    scaled = np.floor(matrix(column) * SCALE)
    if np.abs(scaled).max() > LARGEST:
        raise ValueError(f"a component is beyond {LARGEST // SCALE}")
    return scaled.astype(np.int64).reshape(len(column), parts, -1)


class VectorCoder:
    """Codebooks for a table of vectors, and the codes of its rows.

    ``table`` needs ``vec_id`` and ``embedding``.  Rows whose vector is null or
    holds a null or non-finite component are left out.  All others need one
    length that ``parts`` divides.  Repeated rows count as often as they occur.
    An empty table gives no codebook entries and no codes.
    """

    def __init__(self, table: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6):
        self.parts, self.columns = parts, table.columns
        frame, at = by_position(table, "vec_id", "embedding")
        finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
        vectors = frame.where(F.coalesce(F.forall(at["embedding"], finite), F.lit(False))).select(
            F.struct(*[c for c in frame.columns if c != at["embedding"]]).alias("row"),
            F.col(at["embedding"]).alias("embedding"))
        # The first entries are the vectors of the smallest ids.
        seeds = vectors.orderBy(
            F.col("row")[at["vec_id"]].asc_nulls_last(), "embedding").select("embedding").limit(entries).toArrow()
        self.codebooks = np.zeros((parts, 0, 0), np.int64)
        if seeds.num_rows:
            self.codebooks = whole_numbers(seeds["embedding"].combine_chunks(), parts).swapaxes(0, 1)
        ship_package(table.sparkSession)
        require_checkpoint_dir(table.sparkSession)
        self.row = vectors.schema["row"].dataType
        stored = StructType().add("rows", ArrayType(self.row)).add("trees", BinaryType())
        self.trees = vectors.mapInArrow(self._plant, stored).checkpoint()
        for _ in range(rounds if seeds.num_rows else 0):
            self._move_entries()

    @property
    def _plant(self):
        parts = self.parts

        def plant_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, rows = [], 0

            def grove() -> pa.RecordBatch:
                table = pa.Table.from_batches(held).combine_chunks()
                points = whole_numbers(table["embedding"].chunk(0), parts)
                trees = pickle.dumps([plant(points[:, part]) for part in range(parts)])
                rows = pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table["row"].chunk(0))
                return pa.RecordBatch.from_arrays([rows, pa.array([trees], pa.binary())], names=["rows", "trees"])

            for batch in batches:
                for start in range(0, batch.num_rows, GROVE):
                    piece = batch.slice(start, GROVE)
                    if rows + piece.num_rows > GROVE:
                        yield grove()
                        held, rows = [], 0
                    held.append(piece)
                    rows += piece.num_rows
            if rows:
                yield grove()

        return plant_all

    def _move_entries(self) -> None:
        """One round: every entry goes to the mean of its parts, rounded down; unused ones stay."""
        books = self.codebooks

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for stored in batch.column("trees"):
                    for part, tree in enumerate(pickle.loads(stored.as_py())):
                        more, seen = totals(tree, books[part])
                        sums[part] += more
                        counts[part] += seen
            place = np.arange(books.size)
            each = np.repeat(counts.ravel(), books.shape[2])
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()), pa.array(each)],
                                             names=["place", "total", "n"])

        moved = (self.trees.mapInArrow(add_up, "place bigint, total bigint, n bigint")
                 .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0"))
        new = books.ravel().copy()
        for place, total, n in moved.collect():  # a row per component of the codebooks
            new[place] = total // n
        self.codebooks = new.reshape(books.shape)

    def encode(self) -> DataFrame:
        """The vectors' rows with ``code``, two hex digits per part, and ``error``, the squared distance in all.

        The column ``embedding`` is left out, as are others of the added names.
        """
        books = self.codebooks

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, stored in zip(batch.column("rows"), batch.column("trees")):
                    found = [codes(tree, books[part]) for part, tree in enumerate(pickle.loads(stored.as_py()))]
                    digits = np.stack([owner for owner, _ in found], axis=1).astype(np.uint8)
                    yield pa.RecordBatch.from_arrays(
                        [rows.values, pa.array([row.tobytes().hex() for row in digits]),
                         pa.array(sum(error for _, error in found))], names=["row", "code", "error"])

        coded = self.trees.mapInArrow(
            look_up, StructType().add("row", self.row).add("code", "string").add("error", "long"))
        kept = [F.col("row")[f"_{i}"].alias(name) for i, name in enumerate(self.columns)
                if name.lower() not in ("embedding", "code", "error")]
        return coded.select(*kept, "code", "error")
