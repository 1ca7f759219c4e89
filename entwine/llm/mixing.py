"""A training mix with a target weight for each source, dealt to output shards.

Every source is cut into blocks of whole documents. Its target decides how
often the source is read: whole passes take every block, and a last, partial
pass takes blocks in a random order until the target is met to the word. The
taken blocks then go down a splitting tree: each node deals a random half of
its blocks to either side, so the blocks of a source on one side follow the
multivariate hypergeometric law and the quotas of a node are met exactly.
At the leaves, the output shards, documents are shuffled locally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entwine.llm.scratch import written

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCKS = 64
LEVELS = 3
WORDS = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Words of a text, split at ASCII white space only; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Target words of each source; ``sizes`` has one row per ``source`` with its ``source_size``.

    Sources in order of their code points, NULL last, weigh ``weights`` in
    turn and share the words of all. No target exceeds ``most`` times its
    source; what is cut off is shared among the others by weight until none
    is above. That ends with ``target = min(most * size, share * weight)`` for
    one ``share``. In the order in which sources reach their limit, the shares
    computed below rise up to the right one and fall after it. Empty sources
    get 0.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limit = F.lit(most) * F.col("source_size")
    by_limit = Window.orderBy("_reach", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # The share if all sources before this one are at their limit and this one and those after it are not.
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0))) / F.sum(
        "_weight"
    ).over(after)
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_limit", limit)
        .withColumn("_reach", F.col("_limit") / F.col("_weight"))
        .withColumn("_share", share)
        .withColumn("_share", F.max("_share").over(everything))
        .withColumn("target", F.least(F.col("_limit").cast("double"), F.col("_share") * F.col("_weight")))
        .select("source", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"))
    )


def _order(*what: str | int) -> Column:
    """A random but repeatable order."""
    return F.xxhash64(*[F.lit(x) if isinstance(x, int) else F.col(x) for x in what])


def _split(blocks: DataFrame, levels: int) -> DataFrame:
    """Deal blocks down a binary tree; ``shard`` is the leaf."""
    out = blocks.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        place = F.row_number().over(node.orderBy(_order("source", "block", "pass", level), "source", "block", "pass"))
        out = out.withColumn("_place", place).withColumn("_all", F.count(F.lit(1)).over(node))
        out = out.withColumn("shard", F.col("shard") * 2 + (F.col("_place") * 2 > F.col("_all")).cast("int"))
    return out.drop("_place", "_all")


def mix_sources(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """What the mix takes of each document.

    Columns: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words
    the mix should take of the source), ``taken`` (words it takes of the
    document, repeats counted) and ``copies``, an array of (``shard``,
    ``place``, ``words``) with one entry per repeat; sorting a shard by
    ``place`` shuffles it. The document at the edge of a target is taken up to
    that word. Documents without words have no copies. Ids should be unique:
    rows that repeat an id and a source are still counted one by one, in an
    order that is fixed only if their sizes are equal. Reruns agree.
    """
    rows = written(
        docs.select(F.col(id_col).alias("doc_id"), "source", n_words(F.col("text")).alias("size")).withColumn(
            "block", F.pmod(_order("doc_id", 1), F.lit(BLOCKS)).cast("int")
        ),
        "words",
    )
    sized = written(
        rows.groupBy("source", "block").agg(F.sum("size").alias("block_size")), "blocks"
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("block_size").alias("source_size")))
    targets = written(targets.withColumn("target_words", F.round("target").cast("bigint")), "targets")

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    passes = (
        sized.join(targets, same(sized, targets))
        .drop(targets["source"])
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1))))
    )
    # Words that blocks before this one take in the source's run through its passes.
    run = Window.partitionBy("source").orderBy("pass", _order("source", "block", "pass"), "block")
    left = F.col("target_words") - (F.sum("block_size").over(run) - F.col("block_size"))
    taken = passes.withColumn("left", left).filter((F.col("left") > 0) & (F.col("block_size") > 0))
    placed = written(
        _split(taken, LEVELS).select("source", "block", "pass", "left", "block_size", "shard"), "placed"
    )

    whole = placed.filter("left >= block_size").groupBy("source", "block").agg(
        F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("whole")
    )
    part = placed.filter("left < block_size").select("source", "block", "left", F.struct("pass", "shard").alias("part"))
    plan = written(
        whole.withColumnRenamed("source", "_s").withColumnRenamed("block", "_b").join(
            part, F.col("_s").eqNullSafe(part["source"]) & (F.col("_b") == part["block"]), "full"
        ).select(
            F.coalesce("_s", "source").alias("_source"), F.coalesce("_b", "block").alias("_block"), "whole", "part", "left"
        ),
        "plan",
    )
    planned = rows.join(
        plan, rows["source"].eqNullSafe(plan["_source"]) & (rows["block"] == plan["_block"]), "left"
    ).drop("_source", "_block")
    # Only blocks at the edge of a target look at the order of their documents: one in each source.
    edge = Window.partitionBy("source", "block").orderBy(_order("doc_id", 2), "doc_id", "size")
    cut = F.greatest(F.lit(0), F.least(F.col("size"), F.col("left") - (F.sum("size").over(edge) - F.col("size"))))
    words = planned.filter("part is null").withColumn("cut", F.lit(0).cast("bigint")).unionByName(
        planned.filter("part is not null").withColumn("cut", cut)
    )
    place = lambda p: _order("doc_id", 3) if p is None else F.xxhash64(F.col("doc_id"), p["pass"], F.lit(3))
    copy = lambda p, n: F.struct(p["shard"].alias("shard"), place(p).alias("place"), n.alias("words"))
    copies = F.concat(
        F.when((F.col("size") > 0) & F.col("whole").isNotNull(), F.transform("whole", lambda p: copy(p, F.col("size"))))
        .otherwise(F.array()),
        F.when(F.col("cut") > 0, F.array(copy(F.col("part"), F.col("cut")))).otherwise(F.array()),
    )
    return (
        words.withColumn("copies", copies)
        .withColumn("taken", F.aggregate("copies", F.lit(0).cast("bigint"), lambda n, c: n + c["words"]))
        .join(F.broadcast(targets.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "size", "source_size", "target", "taken", "copies")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as often as the mix takes them, shard by shard and shuffled in each.

    A document at the edge of a target keeps the words up to it. Repeated ids
    share what the mix takes of one of them. Further columns may have any name
    without a leading underscore. An empty table gives an empty mix.
    """
    plan = mix_sources(docs).select(F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.explode("copies").alias("_copy"))
    plan = plan.select("_id", "_size", *[F.col("_copy")[c].alias(f"_{c}") for c in ("shard", "place", "words")])
    plan = plan.dropDuplicates(["_id", "_shard", "_place"])
    parts = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    text = F.when(F.col("_words") < F.col("_size"), F.array_join(F.slice(parts, 1, F.col("_words").cast("int")), ""))
    return (
        docs.join(plan, docs["doc_id"].eqNullSafe(plan["_id"]))
        .withColumn("text", text.otherwise(F.col("text")))
        .repartitionByRange("_shard", "_place")
        .sortWithinPartitions("_shard", "_place")
        .select(docs.columns)
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: what it takes of each, against the target of its source."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    return mix_sources(docs)
