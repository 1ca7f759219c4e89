"""Contiguous row numbers in a global order, without moving every row to one task.

A window with no partition sends the whole table through one task. Instead,
the rows are range-partitioned, sorted and written once, each with its partition
(upper 31 bits of ``monotonically_increasing_id``) and its place in it (lower 33
bits). A count per partition then gives the partitions' offsets, and a row's
number is its offset plus its place.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entwine.storage import stored

_LOW_BITS = (1 << 33) - 1


def with_row_index(df: DataFrame, order: list[Column], name: str = "index", start: int = 0) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... following ``order`` (ties in any order).

    ``order`` should make rows distinct unless tied rows are interchangeable.
    Keeps one copy of the sorted rows in the shared folder.
    """
    placed = stored(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright("_mid", 33).cast("int")
    sizes = {r["_p"]: r["count"] for r in placed.groupBy(part.alias("_p")).count().collect()}
    offsets = [*accumulate((sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=start)]
    offset = F.get(F.lit(offsets).cast("array<bigint>"), part)
    return placed.withColumn(name, offset + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).drop("_mid")
