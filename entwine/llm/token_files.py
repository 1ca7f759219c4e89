"""Token ids of a corpus as ORC files that readers can open stripe by stripe.

Documents are range-partitioned and sorted by id, encoded, and written with
run-length encoded integers, row indexes and a Bloom filter on the document
id. Readers split files at stripes, skip stripes and row groups by the index,
and find single documents through the Bloom filter.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entwine.llm.pieces import WHITE, PieceIds, byte_letters, id_lists, small_runs
from entwine.llm.scratch import new_folder, tokenizer_file

#: A word with the white space character before it, or the rest of a longer run of white space. A byte-level
#: tokenizer that splits before words never joins characters across these pieces.
UNIT = re.compile(f"[{WHITE}]?[^{WHITE}]+|[{WHITE}]+(?=[{WHITE}][^{WHITE}])|[{WHITE}]+")
END_ID = 2
STRIPE_BYTES = 64 * 1024 * 1024


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to id bytes with the given byte-level BPE tokenizer; kept by the worker between tasks."""
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer, words = Tokenizer.from_str(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    for t in (tokenizer, words):
        t.no_truncation()
        t.no_padding()
    words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    letters = byte_letters()
    # Tokens that start with a space: in words with one space in front, each starts a word.
    opening = np.zeros(tokenizer.get_vocab_size() + 1, bool)
    opening[[i for t, i in tokenizer.get_vocab().items() if t.startswith(letters[32])]] = True
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def encode_words(pieces: list[str]) -> list[bytes]:
        # Written in byte letters, which are never white space, many words can go through the library as one text.
        text = " ".join(pieces).encode().decode("latin-1").translate(letters).replace(letters[32] * 2, " " + letters[32])
        ids = np.array(words.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<i4")
        edges = [*(4 * np.flatnonzero(opening[ids])).tolist(), 4 * len(ids)]
        blob = ids.tobytes()
        return [blob[a:b] for a, b in zip(edges, edges[1:])]

    def encode(pieces: list[str]) -> list[bytes]:
        # A space and letters are one word to the tokenizer; it splits all other pieces by its own rules.
        plain = [p for p in pieces if p[0] == " " and p[1:].isalpha()] if all(pieces) else []
        known = dict(zip(plain, encode_words(plain))) if plain else {}
        others = [p for p in pieces if p not in known]
        encoded = tokenizer.encode_batch_fast(others, add_special_tokens=False)
        known.update((p, array("i", e.ids).tobytes()) for p, e in zip(others, encoded))
        return [known[p] for p in pieces]

    ids = PieceIds(encode)

    def pieces_of(text: str) -> list[str]:
        # A special token's own string may span pieces: such a text is one piece.
        return [text] if any(s in text for s in special) else UNIT.findall(text)

    return lambda texts: ids.of_texts([pieces_of(t) for t in texts])


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> None:
    """Write one row per document to ORC files under ``path``, in ascending order of its id.

    Columns: ``doc_id``, ``position`` (of the row in its file, from 0) and
    ``ids`` (token ids, then ``end_id``). A NULL text counts as empty and holds
    the end id alone; NULL document ids come first; rows with equal ids all
    stay, in an order that their text decides. Other columns are ignored, and
    an empty table gives files without rows.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    end = array("i", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, position = _encoder(tokenizer_json), 0
        for batch in batches:
            for part in small_runs(batch, "text"):
                blobs = [ids + end for ids in encode_texts(part.column("text").to_pylist())]
                places = pa.array(range(position, position + len(blobs)), pa.int64())
                position += len(blobs)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), places, id_lists(blobs)], ["doc_id", "position", "ids"]
                )

    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(encode, "doc_id bigint, position bigint, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.stripe.size", str(STRIPE_BYTES))
        .option("orc.create.index", "true")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows: ``doc_id``, ``position`` and ``ids``; filters on ``doc_id`` skip stripes."""
    return spark.read.schema("doc_id bigint, position bigint, ids array<int>").orc(path)


def token_spans(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the corpus, read from its files.

    Columns: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit
    integers). Offsets come from running sums inside each file plus the totals
    of the files before it, so no task sees more than one file's documents.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            offsets = ids.offsets.to_pylist()
            flat = memoryview(ids.values.buffers()[1] or b"").cast("B")
            base = ids.values.offset
            crc = [zlib.crc32(flat[4 * (base + a) : 4 * (base + b)]) for a, b in zip(offsets, offsets[1:])]
            counts = [b - a for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("file", "position", "doc_id")),
                    pa.array(counts, pa.int64()),
                    pa.array(crc, pa.int64()),
                ],
                ["file", "position", "doc_id", "n_tokens", "ids_crc32"],
            )

    # Spark numbers the files of a write in the order of their partitions.
    number = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("bigint")
    rows = (
        read_token_files(spark, path)
        .select(number.alias("file"), "position", "doc_id", "ids")
        .mapInArrow(measure, "file bigint, position bigint, doc_id bigint, n_tokens bigint, ids_crc32 bigint")
        .withColumn("upto", F.sum("n_tokens").over(Window.partitionBy("file").orderBy("position")))
    )
    totals = (
        read_token_files(spark, path)
        .select(number.alias("file"), F.size("ids").cast("bigint").alias("n"))
        .groupBy("file")
        .agg(F.sum("n").alias("n"))
        .withColumn("before", F.sum("n").over(Window.orderBy("file")) - F.col("n"))
    )
    return rows.join(totals.select("file", "before"), "file").select(
        "doc_id", (F.col("before") + F.col("upto") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"
    )


def corpus_token_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, write their token files, and report each document's place in them."""
    path = f"{new_folder(spark, 'tokens')}/orc"
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"))
    return token_spans(spark, path)
