"""Groups of texts whose sets of word sequences are nearly equal, by an index of count vectors.

The sequences (shingles) of a text are hashed into groups, and the counts of
its groups are its point. The index has two levels. The upper one has a region
for each of very many fine groups; a set lies in the regions of the first few
of its groups, in an order that puts common groups last. These are so many that
the rest is too small to make two sets similar, so similar sets share a region.
In a region, points of coarse groups are held against each other: two sets
overlap by at most the sum of the smaller counts.

Large regions are not paired off. A first round finds just enough pairs to join
all sets that may be similar by this bound. What these pairs join is a group, and
similar sets are always in the same one. A second round compares the sets of each
group exactly, inside tasks, and again hands on just enough pairs to join those
that are similar. So pairs grow with the sets, not with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entwine.llm.components import connected
from entwine.llm.pieces import small_runs
from entwine.llm.scratch import written
from entwine.operators.joins import broadcast_if_small

#: Percent of the union that two sets must share.
SIMILAR = 90
WIDTH = 3
#: Groups in the points that bound overlaps.
GROUPS = 128
#: Fine groups in more sets than this are common; at most so many of them are told to the tasks. Any order of the groups
#: gives the same result, so neither number can lose a pair.
COMMON = 100
MOST_COMMON = 500_000
#: Points of a region that one task holds against as many others, and points of small regions that it handles together.
PIECE = 2048
TOGETHER = 20_000
#: Elements that a task holds of a group whose sets it compares exactly. A small set counts as this many more, as its pairs take time.
ROOM = 1_000_000
LEAST_ROOM = 500
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower case and white space by byte, and a random number for each byte."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    white = np.zeros(256, bool)
    white[[32, *range(9, 14)]] = True
    return lower, white, _mix(np.arange(1, 257, dtype=np.uint64) * ODD)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    base = 0xD6E8FEB86659FD93
    inverse = pow(base, -1, 2**64)
    up = np.full(size, base, np.uint64)
    down = np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def shingle_sets(texts: pa.StringArray, width: int = WIDTH) -> list[np.ndarray]:
    """The sorted, distinct shingle hashes of each text; NULL counts as empty.

    Words end at ASCII white space, and A to Z count as a to z. A text of fewer
    than ``width`` words has one shingle, all its words; one without words has
    none. Works on the bytes of all texts at once: a word's hash is the
    difference of two running sums.
    """
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return []
    edges = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))]
    data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    lower, white, numbers = _tables()
    data = lower[data]
    word = ~white[data]
    start = word & np.r_[True, ~word[:-1]][: len(word)]
    inner = edges[1:-1][edges[1:-1] < len(data)]
    start[inner] |= word[inner]
    starts = np.flatnonzero(start)
    stop = word & np.r_[~word[1:], True][: len(word)]
    stop[inner - 1] |= word[inner - 1]
    stops = np.flatnonzero(stop) + 1
    up, down = _powers(1 << max(16, int(len(data) + 1).bit_length()))
    total = np.r_[np.uint64(0), np.cumsum(numbers[data] * up[: len(data)], dtype=np.uint64)]
    hashes = _mix((total[stops] - total[starts]) * down[starts] + (stops - starts).astype(np.uint64))
    bounds = np.searchsorted(starts, edges)
    weights = [np.uint64((2 * i + 3) * int(ODD) % 2**64) for i in range(width)]
    n = max(0, len(hashes) - width + 1)
    runs = _mix(sum((hashes[i : i + n] * w for i, w in enumerate(weights)), np.zeros(n, np.uint64)))
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(runs[a : b - width + 1]))
        elif b > a:
            few = sum((int(h) * int(w) for h, w in zip(hashes[a:b], weights)), b - a) % 2**64
            out.append(_mix(np.array([few], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def regions(elements: np.ndarray, common: np.ndarray, similar: int = SIMILAR) -> np.ndarray:
    """The fine groups whose regions a set lies in: its first ones in the common order.

    A similar set shares at least ``similar`` percent of the elements. With one
    more than the others, the first elements cannot all be missing from it.
    """
    if not len(elements):
        return elements
    n = len(elements) + (-similar * len(elements)) // 100 + 1
    late = common[np.minimum(np.searchsorted(common, elements), len(common) - 1)] == elements if len(common) else None
    return elements[:n] if late is None else np.concatenate([elements[~late], elements[late]])[:n]


def _longs(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.r_[0, np.cumsum([len(a) for a in arrays])].astype(np.int32)
    flat = np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def index_sets(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``set_id`` (equal for equal sets; NULL if empty) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_runs(batch, "text"):
                sets = shingle_sets(part.column("text"), width)
                counts = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), counts, pa.array(map(_set_id, sets), pa.int64())],
                    ["doc_id", "text_hash", "n_shingles", "set_id"],
                )

    rows = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, "doc_id bigint, text_hash bigint, n_shingles bigint, set_id bigint")


def _set_id(elements: np.ndarray) -> int | None:
    total = elements.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(elements))
    return int(_mix(total).view(np.int64)[0]) if len(elements) else None


def _regions(docs: DataFrame, common: list[int], similar: int, width: int) -> DataFrame:
    """``set_id`` and ``leaf``, one row for each region that a document's set lies in."""
    late = np.sort(np.array(common, np.int64).view(np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_runs(batch, "text"):
                sets = [s for s in shingle_sets(part.column("text"), width) if len(s)]
                found = [regions(s, late, similar) for s in sets]
                ids = np.repeat(np.array([_set_id(s) for s in sets], np.int64), [len(f) for f in found])
                leaf = np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(leaf)], ["set_id", "leaf"])

    return docs.select("text").mapInArrow(run, "set_id bigint, leaf bigint")


def _shared_places(places: DataFrame) -> DataFrame:
    """The places (``set_id``, ``leaf``) of sets that share a region with another set, each once.

    Equal sets are merged first, so that many copies of a text do not meet in the task of a region.
    """
    whole = Window.partitionBy("leaf")
    once = places.select("leaf", "set_id").distinct()
    shared = once.withColumn("low", F.min("set_id").over(whole)).withColumn("high", F.max("set_id").over(whole))
    return shared.filter("low != high").select("leaf", "set_id")


def _passes(shared, sizes, similar: int):
    """Whether two sets with so many shared elements and these sizes, summed, are similar."""
    return (100 + similar) * shared >= similar * sizes


def _counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements of each set are in each coarse group."""
    rows = [np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets]
    return np.array(rows, np.int32).reshape(-1, GROUPS)


def _points(sets: list[np.ndarray]) -> pa.Array:
    """Counts of the coarse groups, in one byte each where they fit."""
    return pa.array([c.astype("u1" if c.max() < 256 else "<i4").tobytes() for c in _counts(sets)], pa.binary())


def _of_sets(texts: DataFrame, ids: DataFrame, width: int, name: str) -> DataFrame:
    """``set_id`` and either the ``point`` or the ``elements`` of each wanted set, from one document that has it.

    ``texts`` has ``doc_id``, ``text``; ``ids`` has ``doc_id``, ``text_hash`` and ``set_id``. Ids may be NULL or stand
    for several texts, so the hash tells which text is meant.
    """
    make, kind = {"point": (_points, "binary"), "elements": (_longs, "array<bigint>")}[name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_runs(batch, "text"):
                new = make(shingle_sets(part.column("text"), width))
                yield pa.RecordBatch.from_arrays([part.column("set_id"), new], ["set_id", name])

    ids = ids.select("set_id", F.col("doc_id").alias("_doc_id"), "text_hash")
    same = texts["doc_id"].eqNullSafe(ids["_doc_id"]) & (F.xxhash64(texts["text"]) == ids["text_hash"])
    rows = texts.join(broadcast_if_small(ids), same).select("set_id", "text")
    return written(rows.mapInArrow(run, f"set_id bigint, {name} {kind}").dropDuplicates(["set_id"]), name)


def _pairs_within_bound(members: DataFrame, points: DataFrame, similar: int) -> DataFrame:
    """Pairs (``a``, ``b``) that join all sets of one region whose points allow them to be similar.

    A task leaves out pairs that those before have joined already. A region of many
    points is cut into pieces, and a task gets two of them.
    """
    sizes = members.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / PIECE).alias("pieces"))
    bundles = members.count() // TOGETHER + 1
    dealt = _dealt(members.join(sizes, "leaf"), "leaf", bundles).join(points, "set_id")

    def compare(table: pa.Table) -> pa.Table:
        # Regions hold their sets in one order, so that most of them find the same pairs.
        table = table.sort_by([("leaf", "ascending"), ("set_id", "ascending")])
        leaf, ids, own = (table.column(c).to_numpy() for c in ("leaf", "set_id", "own"))
        points = table.column("point").to_pylist()
        points = np.stack([np.frombuffer(p, "u1" if len(p) == GROUPS else "<i4") for p in points]).astype(np.int32)
        return _joining_pairs(leaf, ids, own, _apart(table), points, similar)

    return dealt.groupBy("bundle", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def _dealt(rows: DataFrame, group: str, bundles: int) -> DataFrame:
    """``rows`` (``set_id``, ``group``, ``pieces``, ...) dealt so that every two sets of a group meet under one ``bundle``, ``i``, ``j``.

    Groups of one piece share bundles. Each set of a larger one goes to the tasks of its ``own`` piece with every other.
    """
    return (
        rows.withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("pieces")))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1)))
        .withColumn("bundle", F.when(F.col("pieces") == 1, F.pmod(F.xxhash64(group), F.lit(bundles))).otherwise(F.col(group)))
        .withColumn("i", F.least("own", "_other"))
        .withColumn("j", F.greatest("own", "_other"))
        .drop("_other", "pieces")
    )


def _apart(table: pa.Table) -> bool:
    """Whether a task has two pieces of a group, whose sets only meet those of the other piece."""
    return table.column("i")[0].as_py() != table.column("j")[0].as_py()


def _joining_pairs(
    group: np.ndarray,
    ids: np.ndarray,
    own: np.ndarray,
    apart: bool,
    points: np.ndarray,
    similar: int,
    sets: list[np.ndarray] | None = None,
) -> pa.Table:
    """Pairs that join all sets of a group that are similar: by their points alone, or exactly if ``sets`` are given.

    Rows are in the order of ``group``. No group has more pairs than sets.
    """
    sizes, component = points.sum(axis=1), np.arange(len(ids))
    edges = [*np.flatnonzero(np.r_[True, group[1:] != group[:-1]]).tolist(), len(ids)]
    found = {}
    for start, stop in zip(edges, edges[1:]):
        joined = component[start:stop]
        for x in range(start, stop - 1):
            y = np.arange(x + 1, stop)
            y = y[(component[y] != component[x]) & ((own[y] != own[x]) | (not apart))]
            y = y[_passes(np.minimum(sizes[y], sizes[x]), sizes[y] + sizes[x], similar)]
            y = y[_passes(np.minimum(points[y], points[x]).sum(axis=1), sizes[y] + sizes[x], similar)]
            if sets is not None and len(y):
                y = y[_passes(_shared(sets[x], [sets[k] for k in y]), sizes[y] + sizes[x], similar)]
            while len(y):
                found[int(ids[x]), int(ids[y[0]])] = None
                joined[joined == component[y[0]]] = component[x]
                y = y[component[y] != component[x]]
    return pa.table([pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _shared(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many elements each of the other sets shares with one; none is empty."""
    flat = np.concatenate(others)
    hit = one[np.minimum(np.searchsorted(one, flat), len(one) - 1)] == flat
    return np.add.reduceat(hit, np.cumsum([0, *map(len, others[:-1])]), dtype=np.int64)


def _links(groups: DataFrame, texts: DataFrame, first: DataFrame, similar: int, width: int) -> DataFrame:
    """Pairs (``a``, ``b``) of similar sets that join all similar ones of each group (``set_id``, ``component``)."""
    sets = _of_sets(texts, first.join(groups.select("set_id"), "set_id"), width, "elements").join(groups, "set_id")
    room = F.sum(F.size("elements") + LEAST_ROOM)
    sizes = broadcast_if_small(written(sets.groupBy("component").agg(F.ceil(room / ROOM).alias("pieces")), "sizes"))
    bundles = max((sets.agg(room).first()[0] or 0) // ROOM + 1, 4 * texts.sparkSession.sparkContext.defaultParallelism)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("component")
        component, ids, own = (table.column(c).to_numpy() for c in ("component", "set_id", "own"))
        sets = [x.values.to_numpy().view(np.uint64) for x in table.column("elements")]
        return _joining_pairs(component, ids, own, _apart(table), _counts(sets), similar, sets)

    dealt = _dealt(sets.join(sizes, "component"), "component", bundles)
    return written(dealt.groupBy("bundle", "i", "j").applyInArrow(compare, "a bigint, b bigint"), "links")


def join_similar(docs: DataFrame, similar: int = SIMILAR, width: int = WIDTH) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link if ``100 * shared >= similar * union`` for their sets of
    ``width``-word shingles; the component is the smallest id reachable by
    links, the document's own included. Empty sets link with nothing. Repeated
    rows each get a row, and NULL ids stay NULL unless they link to another id.
    """
    index = written(index_sets(docs, width), "index")
    counts = _regions(docs, [], similar, width).groupBy("leaf").agg(F.count(F.lit(1)).alias("n"))
    common = counts.filter(F.col("n") > COMMON).orderBy(F.desc("n"), "leaf").limit(MOST_COMMON).select("leaf")
    places = _regions(docs, [r[0] for r in common.collect()], similar, width)
    members = written(_shared_places(places), "members")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = index.groupBy("set_id").agg(F.min(place).alias("place")).select("set_id", "place.doc_id", "place.text_hash")
    first = written(first.join(members.select("set_id").distinct(), "set_id"), "first")
    points = _of_sets(texts, first, width, "point")

    near = written(_pairs_within_bound(members, points, similar).distinct(), "near")
    links = _links(connected(near, "a", "b").withColumnRenamed("node", "set_id"), texts, first, similar, width)

    named = index.join(connected(links, "a", "b").withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    least = named.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def joined_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of nearly equal documents in the whole corpus."""
    return join_similar(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
