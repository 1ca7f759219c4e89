"""Near-duplicate vectors by counting collisions on many one-dimensional projections.

Two vectors of high cosine lie near each other on nearly every random line, and
others only on some. On each line a window around a vector holds its near
neighbours; pairs that collide on enough lines are compared exactly. Window
and count are chosen so that a pair right at the threshold is missed less than
once in a hundred thousand times.

The first two lines also deal out the work: they are cut into cells, a vector
is stored in one cell and looks into all cells that its windows touch. Full
cells are cut into pieces of bounded size, so that a task never holds more than
two pieces, whatever share of all vectors is alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.llm.components import connected
from entwine.llm.scratch import written

SIMILAR = 0.98
LINES = 16
#: Lines on which a pair must collide, and half the windows' width as a multiple of the distance at the threshold.
COLLISIONS = 12
REACH = 2.5
#: The same for the two lines that deal out the work: all pairs but one in a million collide there.
DEALING_REACH = 5.0
#: Vectors of a cell that one task compares with as many others.
PIECE = 4096
SEED = 11


def _lines(size: int) -> np.ndarray:
    return np.random.default_rng(SEED).standard_normal((size, LINES + 2))


def _prepare(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, unit ``vector`` in double precision and ``dealt``, its places on the first two lines."""

    def run(batches):
        for batch in batches:
            ids, labels, units, places = [], [], [], []
            for i, label, v in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "label", "vector"))):
                if label is None or not v or None in v:
                    continue
                x = np.array(v, np.float64)
                largest = np.abs(x).max()
                if not np.isfinite(largest) or largest == 0:
                    continue
                x /= largest
                x /= np.sqrt(x @ x)
                ids.append(i), labels.append(label), units.append(x), places.append(x @ _lines(len(x))[:, :2])
            arrays = [pa.array(ids, pa.int64()), pa.array(labels, pa.string())]
            kind = pa.list_(pa.float64())
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(units, kind), pa.array(places, kind)], ["vec_id", "label", "vector", "dealt"]
            )

    return vectors.mapInArrow(run, "vec_id bigint, label string, vector array<double>, dealt array<double>")


def close_pairs(a: np.ndarray, b: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of unit vectors from ``a`` and ``b`` with a cosine of at least ``similar``.

    ``b`` is sorted along the first line, where each row of ``a`` has a window
    of candidates; their collisions on the other lines are counted, and the
    pairs with enough of them are compared.
    """
    lines = _lines(a.shape[1])[:, 2:]
    reach = REACH * np.sqrt(2 - 2 * similar)
    pa_, pb = a @ lines, b @ lines
    # All but one pair in a million lie in the first line's window, which is the wider one.
    wide = DEALING_REACH / REACH * reach
    order = np.argsort(pb[:, 0], kind="stable")
    low = np.searchsorted(pb[order, 0], pa_[:, 0] - wide)
    high = np.searchsorted(pb[order, 0], pa_[:, 0] + wide, side="right")
    left, right = [], []
    step = max(1, 2_000_000 // max(1, len(b)))
    for i in range(0, len(a), step):
        n = (high - low)[i : i + step]
        x = np.repeat(np.arange(i, i + len(n)), n)
        y = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[i : i + step], n)]
        missed = np.zeros(len(x), np.int8)
        for line in range(LINES):
            missed += np.abs(pa_[x, line] - pb[y, line]) > reach
            keep = missed <= LINES - COLLISIONS
            x, y, missed = x[keep], y[keep], missed[keep]
        near = np.einsum("ij,ij->i", a[x], b[y]) >= similar
        left.append(x[near]), right.append(y[near])
    return np.concatenate([*left, np.empty(0, np.int64)]), np.concatenate([*right, np.empty(0, np.int64)])


def _cells(place: Column, width: float, reach: float) -> Column:
    return F.sequence(F.floor((place - reach) / width), F.floor((place + reach) / width))


def link_vectors(vectors: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` and ``component_id``, the smallest id reachable by links.

    ``vectors`` has ``vec_id``, ``vector`` and ``label``. Only vectors of one
    label and length link; those that are NULL, empty or zero, or hold NULL or
    non-finite numbers, link with nothing, as do those without a label. Ids
    should be unique; rows that share one count as one vector with the links of all.
    """
    reach = DEALING_REACH * float(np.sqrt(2 - 2 * similar))
    width = 2 * reach
    ready = written(_prepare(vectors), "vectors")
    at = lambda i: F.col("dealt")[i]
    cell = ["label", "size", "x", "y"]
    sized = ready.withColumn("size", F.size("vector"))
    stored = sized.withColumn("x", F.floor(at(0) / width)).withColumn("y", F.floor(at(1) / width))
    pieces = stored.groupBy(cell).agg(F.ceil(F.count(F.lit(1)) / PIECE).alias("pieces"))
    asking = sized.withColumn("x", F.explode(_cells(at(0), width, reach))).withColumn("y", F.explode(_cells(at(1), width, reach)))

    # A piece of the asking vectors is as large as a piece of the stored ones.
    asked = asking.groupBy(cell).agg(F.ceil(F.count(F.lit(1)) / PIECE).alias("parts"))
    plan = written(pieces.join(asked, cell), "cells")
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    side = lambda rows, piece, part, asks: rows.join(plan, cell).select(
        *cell, piece.alias("piece"), "parts", "pieces", "vec_id", "vector", F.lit(asks).alias("asks")
    ).withColumn("part", part).drop("parts", "pieces")
    rows = side(stored, own("pieces"), every("parts"), False).unionByName(
        side(asking.join(plan.select(cell), cell, "left_semi"), every("pieces"), own("parts"), True)
    )

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids = table.column("vec_id").to_numpy()
        flat = table.column("vector").combine_chunks().flatten().to_numpy()
        unit = flat.reshape(len(ids), -1)
        x, y = close_pairs(unit[asks], unit[~asks], similar)
        x, y = ids[asks][x], ids[~asks][y]
        x, y = x[x != y], y[x != y]
        # One row for each vector that found others: how many, and the first of them and of what they found.
        who, first, n = np.unique(x, return_index=True, return_counts=True)
        root = {}
        def find(i):
            while root.setdefault(i, i) != i:
                root[i] = i = root[root[i]]
            return i
        for i, j in zip(x.tolist(), y.tolist()):
            i, j = find(i), find(j)
            if i != j:
                root[max(i, j)] = min(i, j)
        nodes = np.array(list(root), np.int64)
        found = dict(zip(who.tolist(), n.tolist()))
        return pa.table(
            {
                "vec_id": pa.array(nodes, pa.int64()),
                "n": pa.array([found.get(i, 0) for i in nodes.tolist()], pa.int64()),
                "near": pa.array([find(i) for i in nodes.tolist()], pa.int64()),
            }
        )

    keys = [*cell, "piece", "part"]
    found = written(rows.groupBy(keys).applyInArrow(compare, "vec_id bigint, n bigint, near bigint"), "found")
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    # Hashes as nodes keep the number of rounds small.
    nodes = found.select(F.xxhash64("vec_id").alias("a"), F.xxhash64("near").alias("b"))
    groups = connected(nodes, "a", "b")
    named = links.withColumn("node", F.xxhash64("vec_id")).join(groups, "node")
    least = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    linked = named.join(least, "component").select("vec_id", "n_links", "component_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings; the first vector of each group is kept."""
    rows = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    vectors = rows.select("vec_id", F.col("embedding").alias("vector"), F.col("label").cast("string").alias("label"))
    return link_vectors(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))
