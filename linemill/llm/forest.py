"""Near-duplicate embeddings by a forest of random-projection trees.

A tree cuts the vectors in two by their product with a random direction, and
each part again, until the parts are small.  Vectors near a cut go to both
sides, so most close pairs stay together; several trees with other directions
catch the rest.  Vectors are compared within leaves only.

Cuts are fitted on a sample of each part, and every vector is then sent down by
a join with its part's cuts.  One round cuts each part into up to sixteen, so
the number of rounds follows the logarithm of the table's size.

A cut looks for a gap.  A part that has none, a crowd of near copies, stays
whole however large it is.  It is then compared in tiles, each a task's work, so
no link is lost.  Equal vectors are one vector with a count from the start.

A pair that meets in several leaves is counted in the first one: each vector
knows all its leaves.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.columns import by_position, with_names
from linemill.llm.components import connected_components
from linemill.llm.vectors import spread_least, unit_vectors, usable_vectors
from linemill.session import require_checkpoint_dir, ship_package

TREES, LEVELS = 4, 6
#: Most vectors in a leaf or in one side of a tile, and in a sample to fit cuts.
LEAF, SAMPLE = 4096, 4000
#: Rows of a tile that are compared at a time.
STRIPE = 256


def direction(tree: int, cell: str, attempt: int, dims: int) -> np.ndarray:
    """Unit direction of a cut, the same wherever it is computed."""
    seed = zlib.crc32(f"{tree}/{cell}/{attempt}".encode())
    r = np.random.default_rng(seed).standard_normal(dims)
    return r / np.linalg.norm(r)


def overlap(threshold: float, dims: int) -> float:
    """Half the width of the strip that goes to both sides of a cut.

    Half the typical difference, along a random direction, of two unit vectors
    whose cosine is the threshold.
    """
    return 0.5 * np.sqrt(max(2 - 2 * threshold, 0) / dims)


def fit_cuts(vectors: np.ndarray, tree: int, cell: str, rows: float, threshold: float) -> list[dict]:
    """Cuts of one part and of the parts they make, for ``rows`` vectors like these.

    A part that needs more cuts in another round is listed without a place.
    """
    dims, cuts, parts = vectors.shape[1], [], [(cell, vectors, rows)]
    strip = overlap(threshold, dims)
    while parts:
        name, some, size = parts.pop()
        if size <= LEAF:
            continue
        if len(some) < 32 or len(name) - len(cell) == LEVELS:
            cuts.append({"cell": name, "attempt": 0, "at": None})
            continue
        best = None
        for attempt in range(4):
            along = np.sort(some @ direction(tree, name, attempt, dims))
            for at in np.quantile(along, np.linspace(0.3, 0.7, 9)):
                a, b = np.searchsorted(along, [at - strip, at + strip])
                if best is None or b - a < best[0]:
                    best = int(b - a), max(int(b), len(along) - int(a)), attempt, float(at)
        if best[1] > 0.85 * len(some):
            continue  # a crowd of near copies
        cuts.append({"cell": name, "attempt": best[2], "at": best[3]})
        along = some @ direction(tree, name, best[2], dims)
        for side, inside in (("0", along <= best[3] + strip), ("1", along >= best[3] - strip)):
            parts.append((name + side, some[inside], size * inside.mean()))
    return cuts


def plant(vectors: DataFrame, threshold: float) -> DataFrame:
    """``tree, cell, vec_id`` of every leaf that each vector is in."""
    kind = vectors.schema["embedding"].dataType.simpleString()
    cut = pa.struct([("cell", pa.string()), ("attempt", pa.int32()), ("at", pa.float64())])

    def fit(key, table):
        tree, cell = (k.as_py() for k in key)
        cuts = fit_cuts(unit_vectors(table.column("embedding")), tree, cell,
                        table.column("n")[0].as_py(), threshold)
        return pa.table({"tree": pa.array([tree], pa.int32()), "cell": [cell],
                         "cuts": pa.array([cuts], pa.list_(cut))})

    def send(batches):
        for batch in batches:
            ids, vectors = batch.column("vec_id"), batch.column("embedding")
            runs: dict[tuple[int, str], list[int]] = {}
            for row, key in enumerate(zip(*(batch.column(c).to_pylist() for c in ("tree", "cell")))):
                runs.setdefault(key, []).append(row)
            for (tree, cell), rows in runs.items():
                cuts = {c["cell"]: c for c in batch.column("cuts")[rows[0]].as_py() or ()}
                rows = np.array(rows)
                some = unit_vectors(vectors.take(pa.array(rows)))
                strip = overlap(threshold, some.shape[1])
                parts = [(cell, np.arange(len(rows)))]
                while parts:
                    name, inside = parts.pop()
                    known = cuts.get(name)
                    if known and known["at"] is not None:
                        along = some[inside] @ direction(tree, name, known["attempt"], some.shape[1])
                        parts += [(name + "0", inside[along <= known["at"] + strip]),
                                  (name + "1", inside[along >= known["at"] - strip])]
                        continue
                    at = pa.array(rows[inside], pa.int64())
                    # Only parts that need more cuts carry their vectors on.
                    kept = vectors.take(at) if known else pa.nulls(len(at), vectors.type)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([tree] * len(at), pa.int32()), pa.array([name] * len(at), pa.string()),
                         ids.take(at), kept], names=["tree", "cell", "vec_id", "embedding"])

    parts = vectors.select(
        F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"),
        F.concat(F.size("embedding").cast("string"), F.lit(":")).alias("cell"), "vec_id", "embedding")
    leaves = None
    while True:
        sizes = parts.groupBy("tree", "cell").agg(F.count("*").alias("n"))
        drawn = (
            parts.join(sizes.where(F.col("n") > LEAF), ["tree", "cell"])
            .where(F.pmod(F.xxhash64("vec_id", "cell"), F.col("n")) < SAMPLE))
        cuts = drawn.select("tree", "cell", "n", "embedding").groupBy("tree", "cell").applyInArrow(
            fit, "tree int, cell string, cuts array<struct<cell string, attempt int, at double>>")
        sent = parts.join(cuts, ["tree", "cell"], "left").mapInArrow(
            send, f"tree int, cell string, vec_id long, embedding {kind}").checkpoint()
        ended = sent.where(F.col("embedding").isNull()).drop("embedding")
        leaves = ended if leaves is None else leaves.unionByName(ended)
        parts = sent.where(F.col("embedding").isNotNull())
        if parts.isEmpty():
            return leaves


def compare_tile(threshold: float):
    """Links within one tile: per vector how many there are and a node they lead to."""
    def compare(key, table):
        tree, here, low, high = (k.as_py() for k in key)
        block = table.column("block").to_numpy()
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        units = unit_vectors(table.column("embedding"))
        # The leaves before this one, as columns of a 0/1 matrix.
        leaves = table.column("leaves").combine_chunks()
        owner = np.repeat(np.arange(len(ids)), np.diff(leaves.offsets.to_numpy()))
        leaf = leaves.flatten()
        trees, names = leaf.field("tree").to_numpy(), leaf.field("leaf").to_numpy()
        earlier = (trees < tree) | ((trees == tree) & (names < here))
        _, column = np.unique(names[earlier], return_inverse=True)
        met = np.zeros((len(ids), column.max(initial=-1) + 1), bool)
        met[owner[earlier], column] = True

        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        short = units.astype(np.float32)
        margin = (units.shape[1] + 2) * 2.0 ** -23  # more than rounding can take from a product
        near, links = np.zeros((len(a), len(b)), bool), np.zeros(len(ids), np.int64)
        for start in range(0, len(a), STRIPE):
            some = a[start:start + STRIPE]
            likely = short[some] @ short[b].T >= threshold - margin
            if low == high:
                np.fill_diagonal(likely[:, start:], False)
            # Few vectors have links: only those are compared precisely and looked up in other leaves.
            rows, columns = np.flatnonzero(likely.any(1)), np.flatnonzero(likely.any(0))
            if not len(rows):
                continue
            x, y = some[rows], b[columns]
            close = (units[x] @ units[y].T >= threshold) & likely[np.ix_(rows, columns)]
            near[np.ix_(start + rows, columns)] = close
            fresh = (close & (met[x].astype(np.float32) @ met[y].astype(np.float32).T == 0)).astype(np.float64)
            links[x] += (fresh @ copies[y]).astype(np.int64)
            if low != high:
                links[y] += (copies[x] @ fresh).astype(np.int64)
        root = ids.copy()
        linked = spread_least(root, a, b, near)
        return pa.table({"vec_id": ids[linked], "root": root[linked], "links": links[linked]})
    return compare


def link_near_vectors(table: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``table`` with the links of each vector to others of cosine ``threshold`` or more.

    Needs ``vec_id`` and ``embedding``.  Adds ``n_links`` (vectors linked
    directly), ``component_id`` (least id that links lead to, itself included)
    and ``kept`` (whether that is its own).  Vectors without a direction have no
    links.  Of repeated ids one vector is compared and each row gets its result.
    """
    spark = table.sparkSession
    ship_package(spark)
    require_checkpoint_dir(spark)
    vectors = usable_vectors(table)
    same = vectors.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    members = vectors.join(same, "embedding").select("vec_id", "first", "copies")
    distinct = same.select(F.col("first").alias("vec_id"), "copies", "embedding").checkpoint()

    leaves = plant(distinct.select("vec_id", "embedding"), threshold)
    sizes = leaves.groupBy("tree", "cell").agg(
        F.ceil(F.count("*") / F.lit(LEAF)).cast("int").alias("blocks"))
    placed = leaves.join(sizes, ["tree", "cell"]).groupBy("vec_id").agg(F.collect_list(F.struct(
        "tree", F.xxhash64("tree", "cell").alias("leaf"), "blocks")).alias("places"))
    at = F.col("at")
    block = F.pmod(F.xxhash64("vec_id"), F.col("at.blocks")).cast("int")
    tiles = (
        distinct.join(placed, "vec_id")
        .withColumn("leaves", F.transform("places", lambda p: F.struct(p["tree"], p["leaf"])))
        .withColumn("at", F.explode("places")).withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("at.blocks") - 1)))
        .select(at["tree"].alias("tree"), at["leaf"].alias("leaf"), F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"), "block", "vec_id", "copies", "embedding", "leaves"))
    found = tiles.groupBy("tree", "leaf", "low", "high").applyInArrow(
        compare_tile(threshold), "vec_id long, root long, links long").checkpoint()

    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    results = (
        members.join(counts.withColumnRenamed("vec_id", "first"), "first", "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select(F.col("vec_id").alias("member"), F.coalesce("component", "first").alias("component"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    frame, names = by_position(table, "vec_id")
    own = F.col(names["vec_id"])
    component = F.coalesce("component", own)
    return with_names(
        frame.join(results, own == F.col("member"), "left"), table.columns,
        n_links=F.coalesce("links", F.lit(0)).cast("long"), component_id=component,
        kept=F.coalesce(component == own, F.lit(True)))
