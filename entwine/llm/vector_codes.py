"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Vectors are compared as integers, so results are exact and the same on every
cluster. The nearest entry is found by equal-average search: entries are sorted
by the sum of their components, and candidates are tried outward from the
part's own sum. Two points whose sums differ by g are at least g^2 / dimension
apart in squared distance, which ends the search after a few entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.llm.pieces import small_runs
from entwine.llm.scratch import written

#: Steps between neighbouring integers and 1.0.
SCALE = 256
#: Components beyond it count as this much, so that all sums of squares fit in 64 bits.
FARTHEST = 4096.0
PARTS, ENTRIES, ROUNDS = 16, 64, 2
NO_ENTRY = np.int64(2**62)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each point, the lower of equals, and the squared distance to it."""
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums = entries[order].sum(axis=1)
    # Gaps to the ends are so wide that they are never tried.
    padded = np.r_[-NO_ENTRY, sums, NO_ENTRY]
    own = points.sum(axis=1)
    right = np.searchsorted(sums, own) + 1
    left = right - 1
    best, index = np.full(len(points), NO_ENTRY), np.full(len(points), len(entries))
    open_ = np.arange(len(points))
    for _ in range(len(entries)):
        below, above = own[open_] - padded[left[open_]], padded[right[open_]] - own[open_]
        go_left = below <= above
        gap = np.minimum(np.where(go_left, below, above), 2**31)
        more = -(-(gap * gap) // points.shape[1]) <= best[open_]
        open_, go_left = open_[more], go_left[more]
        if not len(open_):
            break
        at = order[np.where(go_left, left[open_], right[open_]) - 1]
        distance = np.square(points[open_] - entries[at]).sum(axis=1)
        closer = (distance < best[open_]) | ((distance == best[open_]) & (at < index[open_]))
        best[open_[closer]], index[open_[closer]] = distance[closer], at[closer]
        left[open_[go_left]] -= 1
        right[open_[~go_left]] += 1
    return index, best


def whole_vectors(vectors: DataFrame, vector_col: str = "vector") -> DataFrame:
    """The rows whose vector holds no NULL and no infinite or undefined component, with it as integers in ``steps``."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    near = lambda c: F.greatest(F.least(c, F.lit(FARTHEST)), F.lit(-FARTHEST))
    steps = F.transform(x, lambda c: F.floor(SCALE * near(c)).cast("int"))
    return vectors.filter(x.isNotNull() & finite).withColumn("steps", steps)


def _parts_of(batch: pa.RecordBatch, codebooks: np.ndarray) -> np.ndarray:
    """Vectors of a batch as an array of (vector, part, component), cut or filled up with zeros to the codebooks' length."""
    n_parts, _, width = codebooks.shape
    steps = batch.column("steps")
    values, lengths = steps.flatten().to_numpy(), np.diff(steps.offsets.to_numpy())
    if (lengths == n_parts * width).all():
        return values.astype(np.int64).reshape(-1, n_parts, width)
    whole = np.zeros((len(lengths), n_parts * width), np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    fits = place < whole.shape[1]
    whole[row[fits], place[fits]] = values[fits]
    return whole.reshape(-1, n_parts, width)


def learn_codebooks(
    whole: DataFrame, id_col: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks as an array of (part, entry, component), in steps.

    They start as the parts of the ``entries`` vectors with the smallest ids
    (of all, if there are fewer; NULL ids come last). In each round every entry
    moves to the mean, rounded down, of the parts nearest to it. Only the
    codebooks and as many sums come to the driver. The longest of the first
    vectors sets the length of all, filled up to a multiple of ``parts``.
    """
    first = [r.steps for r in whole.orderBy(F.col(id_col).asc_nulls_last(), "steps").select("steps").limit(entries).collect()]
    width = -(-max([1, *map(len, first)]) // parts)
    starts = np.zeros((len(first), parts * width), np.int64)
    for row, steps in zip(starts, first):
        row[: len(steps)] = steps
    codebooks = starts.reshape(-1, parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):
        codebooks = _moved(whole, codebooks)
    return codebooks


def _moved(whole: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the mean of its parts; entries without any stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for run in small_runs(batch, "steps"):
                points = _parts_of(run, codebooks)
                for part, book in enumerate(codebooks):
                    at, _ = nearest(points[:, part], book)
                    np.add.at(sums[part], at, points[:, part])
                    counts[part] += np.bincount(at, minlength=len(book))
        cells = np.flatnonzero(np.broadcast_to(counts[:, :, None], sums.shape))
        n = np.repeat(counts.ravel(), codebooks.shape[2])[cells]
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n), pa.array(sums.ravel()[cells])], ["cell", "n", "total"])

    added = whole.select("steps").mapInArrow(add_up, "cell bigint, n bigint, total bigint")
    moved = codebooks.copy().ravel()
    for r in added.groupBy("cell").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        moved[r.cell] = r.total // r.n
    return moved.reshape(codebooks.shape)


def encode_vectors(whole: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``whole`` with ``code``, one byte for each part, and ``error``, the squared distance in steps, in place of ``steps``."""
    others = [f for f in whole.schema.fields if f.name not in ("steps", "code", "error")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in small_runs(batch, "steps"):
                points = _parts_of(run, codebooks)
                found = [nearest(points[:, part], book) for part, book in enumerate(codebooks)]
                codes = np.stack([at for at, _ in found], axis=1).astype(np.uint8)
                error = sum(distance for _, distance in found)
                columns = [run.column(f.name) for f in others]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(map(bytes, codes), pa.binary()), pa.array(error)],
                    [*(f.name for f in others), "code", "error"],
                )

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return whole.select(*[f"`{f.name}`" for f in others], "steps").mapInArrow(encode, f"{schema}code binary, error bigint")


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers joined by commas, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Codes of all whole vectors (``vec_id``, ``vector``, ``label``) with the errors that they cause.

    Returns ``vec_id``, ``code`` (two hexadecimal digits for each part),
    ``error``, ``label_error`` (of all vectors with an equal label, NULLs
    together) and ``codebooks_sha256``. Vectors that are NULL or hold NULL,
    infinite or undefined components have no row. Repeated rows all count and
    all stay. Vectors of another length than the first ones are cut or filled
    up with zeros, components beyond 4,096 count as 4,096, other columns are
    ignored, and an empty table gives no rows.
    """
    whole = written(whole_vectors(vectors.select("vec_id", "vector", "label")).drop("vector"), "steps")
    codebooks = learn_codebooks(whole)
    coded = written(encode_vectors(whole, codebooks), "codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256")
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings."""
    rows = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return compress_vectors(rows.select("vec_id", F.col("embedding").alias("vector"), "label"))
