"""Byte-level byte-pair encoding in two tiers, and decoding.

Most words of a text that the vocabulary holds whole need no merging: a minimal
perfect hash finds their ids for all distinct words of a batch at once. The
other words are merged one by one, with a heap of possible merges over a linked
list of their bytes, which takes time in proportion to n log n for n bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.llm.pieces import WHITE, with_column
from entwine.llm.scratch import tokenizer_file

#: Each match is encoded separately. White space is spelled out, as Python counts four control characters more.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
#: Merged words that a worker remembers, at least those it has met last. This changes its speed only.
REMEMBERED = 400_000


class PerfectHash:
    """Gives each of ``n`` distinct, non-empty byte strings a number of its own from 0 to ``n - 1``.

    The strings are dealt over twice as many slots. Those alone in their slot
    are numbered there, the others are dealt again on the next level.
    """

    def __init__(self, keys: list[bytes], seed: int = 1):
        self.longest = max(map(len, keys), default=0)
        self.factors = np.random.default_rng(seed).integers(1, 2**63, self.longest, np.uint64) | np.uint64(1)
        self.levels: list[np.ndarray] = []
        left, placed = self._hashes(keys), 0
        while len(left):
            slots = self._slots(left, len(self.levels), 2 * len(left))
            alone = np.bincount(slots, minlength=2 * len(left)) == 1
            self.levels.append(np.where(alone, placed + np.cumsum(alone) - 1, -1))
            placed += int(alone.sum())
            left = left[~alone[slots]]

    def _hashes(self, keys: list[bytes]) -> np.ndarray:
        lengths = np.fromiter(map(len, keys), np.int64, len(keys))
        starts = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(keys), np.uint8).astype(np.uint64) + np.uint64(1)
        place = np.arange(len(letters)) - np.repeat(starts, lengths)
        return np.add.reduceat(letters * self.factors[place], starts) if keys else np.zeros(0, np.uint64)

    @staticmethod
    def _slots(hashes: np.ndarray, level: int, n: int) -> np.ndarray:
        mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * level)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(n)).astype(np.int64)

    def numbers(self, strings: list[bytes]) -> np.ndarray:
        """The number of each string. One that is not a key gets any number, or -1, so compare it with the key."""
        found = np.full(len(strings), -1)
        left = np.array([i for i, s in enumerate(strings) if 0 < len(s) <= self.longest], np.int64)
        hashes = self._hashes([strings[i] for i in left])
        for level, table in enumerate(self.levels):
            at = table[self._slots(hashes, level, len(table))]
            found[left] = at
            left, hashes = left[at < 0], hashes[at < 0]
        return found


def merge(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Tokens of ``word``: two neighbouring parts with the lowest rank are joined, the first of equals, until none can be."""
    n, rank_of = len(word), ranks.get
    # The end of the part that starts at each place, 0 inside a part, and the start of the part before it.
    ends, before = list(range(1, n + 2)), list(range(-1, n))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(word[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue  # one of the two parts has changed since
        ends[start], ends[middle] = end, 0
        if end < n:
            before[end] = start
            after = ends[end]
            if (rank := rank_of(word[start:after])) is not None:
                heappush(heap, (rank, start, after))
        if start:
            left = before[start]
            if (rank := rank_of(word[left:end])) is not None:
                heappush(heap, (rank, left, end))
    out, start = [], 0
    while start < n:
        end = ends[start]
        out.append(word[start:end])
        start = end
    return out


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids, which are also the ranks of merges, from a file of base64 tokens and numbers."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class ByteBpe:
    """Encodes lists of texts. ``remembered`` bounds the merged words that are kept from one list to the next."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = REMEMBERED):
        import regex

        self.ranks = ranks
        self.split = regex.compile(SPLIT).findall
        self.id_bytes = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.hash = PerfectHash(list(ranks))
        self.tokens = [b""] * (len(ranks) + 1)
        for number, token in zip(self.hash.numbers(list(ranks)).tolist(), ranks):
            self.tokens[number] = token
        self.remembered = remembered
        # Words met since the first of the two was last emptied, and those met before.
        self.merged: dict[str, bytes] = {}
        self.merged_before: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids, as little-endian 32-bit bytes, of distinct non-empty words."""
        spelled = [w.encode() for w in words]
        known, id_bytes = {}, self.id_bytes
        for word, letters, number in zip(words, spelled, self.hash.numbers(spelled).tolist()):
            if self.tokens[number] == letters:
                known[word] = id_bytes[letters]
                continue
            ids = self.merged.get(word)
            if ids is None:
                ids = self.merged_before.get(word)
                if ids is None:
                    ids = b"".join([id_bytes[token] for token in merge(letters, self.ranks)])
                if 2 * len(self.merged) >= self.remembered:
                    self.merged, self.merged_before = {}, self.merged
                self.merged[word] = ids
            known[word] = ids
        return known

    def encode(self, texts: list[str | None]) -> list[bytes]:
        words = [self.split(t or "") for t in texts]
        known = self.encode_words(list(set(chain.from_iterable(words))))
        return [b"".join(map(known.__getitem__, w)) for w in words]


@lru_cache(maxsize=2)
def _encoder(ranks: tuple[tuple[bytes, int], ...]) -> ByteBpe:
    """Kept by the worker between tasks, with the words that it has merged."""
    return ByteBpe(dict(ranks))


def encode(df: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``df`` with the token ids of a text column as a last column: little-endian 32-bit integers in one binary value.

    No text is read as a special token. A NULL or empty text has an empty
    value. A column of ``df`` that is already named ``ids_col`` is replaced;
    all others stay as they are.
    """
    ranks = tuple(read_ranks(ranks_path).items())

    def make() -> Callable[[pa.Array], pa.Array]:
        bpe = _encoder(ranks)
        return lambda texts: pa.array(bpe.encode(texts.to_pylist()), pa.binary())

    return with_column(_without(df, ids_col, text_col), text_col, ids_col, "binary", make)


def decode(df: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``df`` with the bytes that a column of encoded ids stands for as a last column.

    They are the UTF-8 bytes of the encoded text. NULL gives no bytes, and ids
    that the vocabulary lacks are left out. A column of ``df`` that is already
    named ``bytes_col`` is replaced.
    """
    ranks = read_ranks(ranks_path)
    tokens = [b""] * (max(ranks.values(), default=-1) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token

    def text(ids: bytes | None) -> bytes:
        numbers = np.minimum(np.frombuffer(ids or b"", "<u4"), len(tokens) - 1)
        return b"".join(map(tokens.__getitem__, numbers.tolist()))

    def make() -> Callable[[pa.Array], pa.Array]:
        return lambda ids: pa.array(map(text, ids.to_pylist()), pa.binary())

    return with_column(_without(df, bytes_col, ids_col), ids_col, bytes_col, "binary", make)


def _without(df: DataFrame, new: str, source: str) -> DataFrame:
    if new.lower() == source.lower():
        raise ValueError(f"the new column needs another name than {source}")
    return df.drop(*[c for c in df.columns if c.lower() == new.lower()])


def encoded_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode all documents: number of tokens and digests of the ids and of the decoded bytes."""
    ids = encode(docs.select("doc_id", "text"), ranks_path).select("doc_id", "ids")
    digests = ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "ids",
    )
    return decode(digests, ranks_path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def corpus_byte_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the byte-level ranks and decoded again, as digests."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    return encoded_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
