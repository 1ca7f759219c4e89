"""Token ids of texts, put together from the ids of their pieces.

Words repeat far more often than texts do, so each Python worker encodes a
piece when it first meets it and afterwards only looks it up. Ids are kept as
little-endian 32-bit bytes: the ids of a text are the plain concatenation of
those of its pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: The characters of Unicode's White_Space property, as a regular expression class body.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Pieces a worker remembers; beyond that it forgets all but those in use, which changes its speed only.
REMEMBERED = 250_000
#: Bytes of text, or ids, that a task works on at a time.
RUN = 1_000_000


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies use for each of the 256 bytes."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return {b: chr(b) if b in plain else chr(next(others)) for b in range(256)}


class PieceIds:
    """``encode_all`` gives the id bytes of each of a list of distinct pieces."""

    def __init__(self, encode_all: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED):
        self.encode_all = encode_all
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def of_texts(self, texts: list[list[str]]) -> list[bytes]:
        """Id bytes of texts that are given as lists of pieces."""
        used = set(chain.from_iterable(texts))
        pieces = list(used.difference(self.known))
        if len(self.known) + len(pieces) > self.remembered:
            self.known = {p: self.known[p] for p in used.intersection(self.known)}
        self.known.update(zip(pieces, self.encode_all(pieces)))
        return [b"".join(map(self.known.__getitem__, t)) for t in texts]


def id_lists(blobs: list[bytes]) -> pa.ListArray:
    """An Arrow column of id lists from id bytes."""
    offsets = np.zeros(len(blobs) + 1, np.int32)
    np.cumsum([len(b) // 4 for b in blobs], out=offsets[1:])
    values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(blobs))])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def small_runs(batch: pa.RecordBatch, column: str, run_bytes: int = RUN) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts or lists in ``column`` take about ``run_bytes`` together, one row at least."""
    values = batch.column(column)
    is_list = pa.types.is_list(values.type)
    size = pc.fill_null(pc.list_value_length(values) if is_list else pc.binary_length(values), 0)
    run = np.cumsum(size.to_numpy(zero_copy_only=False), dtype=np.int64) * (4 if is_list else 1) // run_bytes
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(values)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def with_column(
    df: DataFrame, source: str, name: str, kind: str, make: Callable[[], Callable[[pa.Array], pa.Array]]
) -> DataFrame:
    """``df`` with a last column ``name`` of SQL type ``kind``, computed from column ``source``.

    ``make`` is called once per task and returns a function from an Arrow
    array to one of equal length; it gets a few megabytes at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = make()
        for batch in batches:
            for part in small_runs(batch, source):
                new = f(part.column(source))
                yield pa.RecordBatch.from_arrays([*part.columns, new], [*part.schema.names, name])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return df.mapInArrow(run, f"{schema}, `{name}` {kind}")
