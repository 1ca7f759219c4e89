"""Shards of nearly equal size that keep groups of rows together.

Longest-processing-time scheduling: units are taken from the largest to the
smallest, and each goes to the shard with the least load so far, which a heap
gives. A group that is large against the whole is a unit of its own; the many
small ones are first gathered into a fixed number of units by a hash of their
key. The driver therefore schedules a bounded number of units at any scale.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entwine.llm.scratch import written

#: Units that small groups are gathered into.
UNITS = 8192
#: Parts of a shard that are numbered independently of each other.
PARTS = 1024


def schedule(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of each unit: the largest first, always to the shard with the least load."""
    heap = [(0, s) for s in range(shards)]
    out = {}
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        out[unit] = shard
        heapq.heappush(heap, (load + size, shard))
    return out


def assign_shards(rows: DataFrame, group: str, size: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``); rows with an equal ``group`` share one.

    Shards differ by about one unit in total ``size``, unless one group alone
    outweighs a shard. ``group`` is a hash (bigint) without NULLs. An empty
    table stays empty. Reruns over the same rows give the same shards.
    """
    units = F.pmod(F.xxhash64(group), F.lit(UNITS))
    total = rows.agg(F.sum(size)).first()[0] or 0
    # At most UNITS groups can reach this size.
    large = rows.groupBy(group).agg(F.sum(size).alias("_n")).filter(F.col("_n") > F.lit(total // UNITS))
    names = {r[0]: (UNITS + i, r[1]) for i, r in enumerate(sorted(large.collect()))}
    own = rows.sparkSession.createDataFrame(
        [(g, u) for g, (u, _) in names.items()], f"`{group}` bigint, _own bigint"
    )
    united = rows.join(F.broadcast(own), group, "left").withColumn("_unit", F.coalesce("_own", units)).drop("_own")
    sizes = {r[0]: r[1] for r in united.groupBy("_unit").agg(F.sum(size)).collect()}
    placed = rows.sparkSession.createDataFrame(list(schedule(sizes, shards).items()), "_unit bigint, shard int")
    return united.join(F.broadcast(placed), "_unit").drop("_unit")


def number_rows(rows: DataFrame, within: str, key: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: their number inside each value of column ``within``, from 0 without gaps.

    Few values may hold all rows, so each is dealt by a hash of ``key`` into
    ``PARTS`` parts, which are numbered apart and then moved up by the rows of
    the parts before them. ``key`` should tell rows apart.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(key, F.lit(7)), F.lit(PARTS)))
    before = (
        dealt.groupBy(within, "_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.sum("_n").over(Window.partitionBy(within).orderBy("_part")) - F.col("_n"))
        .drop("_n")
    )
    place = F.row_number().over(Window.partitionBy(within, "_part").orderBy(key)) - 1
    return (
        dealt.withColumn("_place", place)
        .join(before, [within, "_part"])
        .withColumn(name, F.col("_place") + F.col("_before"))
        .drop("_part", "_place", "_before")
    )


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal documents into shards of nearly equal bytes; documents with equal texts stay together.

    Size is the text's UTF-8 bytes plus 1; a NULL text counts as empty.
    ``slot`` numbers the documents of a shard from 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text, F.octet_length(text), F.crc32(text)).alias("text_key"),
        ),
        "sizes",
    )
    dealt = number_rows(assign_shards(rows, "text_key", "size", shards), "shard", F.col("doc_id"), "slot")
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into eight shards of nearly equal bytes."""
    return shard_documents(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
