"""Byte-pair encoding of words by speculation and verification, and decoding.

A greedy longest match proposes the tokens of each word. A proposal is the
word's true encoding exactly if every two neighbours in it keep their border
when the merge rules run over the two alone, and that is tested for all
neighbours of a batch at once. Only words with a failing pair go through the
merge rules one by one.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.llm.pieces import WHITE, PieceIds, byte_letters, id_lists, with_column
from entwine.llm.scratch import tokenizer_file

#: Added to the code of a word's last letter, which other tokens than those of word ends then cannot match.
LAST = 0xE000
NEVER = np.int64(2**40)
#: Letters that the merge rules work on at a time.
TABLE = 50_000


def _ended(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + LAST)


class WordBpe:
    """The vocabulary and merge rules of a word-level BPE file, ready for whole batches of words."""

    def __init__(self, tokenizer_json: str):
        import ahocorasick

        spec = json.loads(tokenizer_json)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        self.names = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        vocab = model["vocab"]
        self.letters = byte_letters()

        # How each token comes about: by the merge of `left` and `right` at `rank`; single letters by none.
        n = max(self.names) + 1
        self.left, self.right = np.full(n, -1, np.int64), np.full(n, -1, np.int64)
        self.rank = np.full(n, -1, np.int64)
        keys, tokens = np.empty(len(merges), np.int64), np.empty(len(merges), np.int64)
        for rank, (a, b) in enumerate(merges):
            x, y = vocab[a], vocab[b]
            keys[rank] = x << 32 | y
            # A string that several rules make is reached by the first of them only if that is its own encoding.
            token = vocab[a[: -len(suffix)] + b if a.endswith(suffix) else a + b]
            tokens[rank] = token
            if self.rank[token] < 0:
                self.left[token], self.right[token], self.rank[token] = x, y, rank
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks, self.pair_tokens = keys[order], order.astype(np.int64), tokens[order]
        # Tokens of single letters, inside a word and at its end.
        self.singles = np.full((2, 512), -1, np.int64)
        for letter in self.letters.values():
            self.singles[:, ord(letter)] = vocab[letter], vocab[letter + suffix]

        made = np.flatnonzero(self.rank >= 0)
        sound = np.ones(n, bool)
        sound[made] = self._apart(self.left[made], self.right[made], self.rank[made])
        for token in made[np.argsort(self.rank[made])]:  # a token is sound only if its parts are
            sound[token] &= sound[self.left[token]] and sound[self.right[token]]
        self.lengths = np.zeros(n, np.int64)
        self.finder = ahocorasick.Automaton()
        for token, i in vocab.items():
            if i not in self.special.values() and sound[i]:
                text = _ended(token[: -len(suffix)]) if token.endswith(suffix) else token
                self.finder.add_word(text, i)
                self.lengths[i] = len(text)
        self.finder.make_automaton()

    def _apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """For each pair of tokens: do the merge rules leave the border between them alone?

        Goes back in time from the finished tokens: of the two tokens at the
        border, the one made last is replaced by its part at the border. At no
        time may a rule join the two earlier than the next merge changes them.
        ``before`` bounds the time that is looked at.
        """
        x, y = a.copy(), b.copy()
        limit = np.full(len(x), NEVER) if before is None else before.copy()
        apart, open_ = np.ones(len(x), bool), np.arange(len(x))
        while len(open_):
            key = x[open_] << 32 | y[open_]
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            joined = (self.pair_keys[at] == key) & (self.pair_ranks[at] < limit[open_])
            apart[open_[joined]] = False
            open_ = open_[~joined]
            rx, ry = self.rank[x[open_]], self.rank[y[open_]]
            later_left = rx > ry
            more = np.maximum(rx, ry) >= 0
            go_left, go_right = open_[more & later_left], open_[more & ~later_left]
            # Of two equal pairs the left one merges first: so a tie at the right token's merge joins the border.
            limit[go_left], limit[go_right] = self.rank[x[go_left]], self.rank[y[go_right]] + 1
            x[go_left], y[go_right] = self.right[x[go_left]], self.left[y[go_right]]
            open_ = open_[more]
        return apart

    def _rule(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the rule that joins each two tokens, ``NEVER`` if none does, and the token that it makes."""
        key = x << 32 | y
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        known = (self.pair_keys[at] == key) & (x >= 0) & (y >= 0)
        return np.where(known, self.pair_ranks[at], NEVER), self.pair_tokens[at]

    def merge(self, words: list[str]) -> list[np.ndarray]:
        """Ids of words, given in byte letters, by the merge rules themselves.

        All words take a step at a time: each joins the first of its pairs with
        the lowest rank. Words should be of similar length.
        """
        lengths = np.array([len(w) for w in words])
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        last = np.zeros(len(letters), np.int64)
        last[np.cumsum(lengths) - 1] = 1
        # One column more than letters, which stays empty.
        ids = np.full((len(words), lengths.max() + 1), -1, np.int64)
        ids[np.arange(ids.shape[1]) < lengths[:, None]] = self.singles[last, letters]
        ranks = self._rule(ids[:, :-1], ids[:, 1:])[0]
        out, rows, columns = ids.copy(), np.arange(len(words)), np.arange(ids.shape[1])
        while len(rows):
            at = ranks.argmin(axis=1)
            going = ranks[np.arange(len(rows)), at] < NEVER
            out[rows[~going]] = ids[~going]
            rows, ids, ranks, at = rows[going], ids[going], ranks[going], at[going]
            here = np.arange(len(rows))
            made = self._rule(ids[here, at], ids[here, at + 1])[1]
            after = columns > at[:, None]
            ids = np.where(after, np.c_[ids[:, 1:], np.full(len(rows), -1)], ids)
            ranks = np.where(after[:, :-1], np.c_[ranks[:, 1:], np.full(len(rows), NEVER)], ranks)
            ids[here, at] = made
            ranks[here, at] = self._rule(made, ids[here, at + 1])[0]
            inner = here[at > 0]
            left = at[inner] - 1
            ranks[inner, left] = self._rule(ids[inner, left], made[inner])[0]
        return [row[row >= 0] for row in out]

    def encode_words(self, words: list[str]) -> tuple[list[bytes], int]:
        """Id bytes of distinct, non-empty words in byte letters, and how many needed exact merging."""
        if not words:
            return [], 0
        ends = np.cumsum([len(w) for w in words])
        found = np.array(list(self.finder.iter_long("".join(map(_ended, words)))), np.int64).reshape(-1, 2)
        last, ids = found[:, 0], found[:, 1]
        word = np.searchsorted(ends, last, side="right")
        bounds = np.searchsorted(word, np.arange(len(words) + 1))
        covered = np.bincount(word, self.lengths[ids], len(words)) == np.diff(ends, prepend=0)
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(ids[inner] << 32 | ids[inner + 1], return_inverse=True)
        bad = ~self._apart(pairs >> 32, pairs & 0xFFFFFFFF)[which]
        right = covered
        right[word[inner[bad]]] = False
        blob, edges = ids.astype("<i4").tobytes(), (4 * bounds).tolist()
        out = [blob[a:b] for a, b in zip(edges, edges[1:])]
        failing = sorted(np.flatnonzero(~right).tolist(), key=lambda i: len(words[i]))
        start = 0
        while start < len(failing):
            # As many words as fill a table of bounded size with the longest of them.
            stop = start + 1
            while stop < len(failing) and (stop - start) * len(words[failing[stop]]) < TABLE:
                stop += 1
            for i, ids in zip(failing[start:stop], self.merge([words[i] for i in failing[start:stop]])):
                out[i] = ids.astype("<i4").tobytes()
            start = stop
        return out, len(failing)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> Callable[[list[str | None]], list[bytes]]:
    """A function from texts to id bytes; the worker keeps it, with the words it has met, between tasks."""
    import regex

    bpe = WordBpe(tokenizer_json)
    word = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}]+|[\p{{N}}]|[^{WHITE}\p{{L}}\p{{N}}]+")
    chunk = re.compile(f"[^{WHITE}]+")
    special = re.compile("(" + "|".join(map(re.escape, bpe.special)) + ")")

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        # A special token's key starts with a space, which no chunk of a text holds.
        parts = [[] if c[0] == " " else word.findall(c) for c in chunks]
        names = list({w for p in parts for w in p})
        letters = ["".join(map(bpe.letters.__getitem__, w.encode())) for w in names]
        ids = dict(zip(names, bpe.encode_words(letters)[0]))
        return [
            np.array([bpe.special[c[1:]]], "<i4").tobytes() if c[0] == " " else b"".join(map(ids.__getitem__, p))
            for c, p in zip(chunks, parts)
        ]

    known = PieceIds(encode_chunks)

    def chunks_of(text: str) -> list[str]:
        # Lower case letter by letter: a capital sigma at a word's end is no special case here.
        plain = lambda t: chunk.findall(unicodedata.normalize("NFC", t).replace("Σ", "σ").lower())
        if "<|" not in text:
            return plain(text)
        return [c for i, t in enumerate(special.split(text)) for c in ([" " + t] if i % 2 else plain(t))]

    return lambda texts: known.of_texts([chunks_of(t or "") for t in texts])


def encode(df: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``df`` with the token ids of a text column as a last column, an array of integers.

    The ids are those of the tokenizer file (lower case, white space dropped,
    a mark at word ends) without added special tokens. A NULL or empty text
    has no ids. Names of other columns must differ from ``ids_col``.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def make() -> Callable[[pa.Array], pa.Array]:
        encode_texts = _encoder(tokenizer_json)
        return lambda texts: id_lists(encode_texts(texts.to_pylist()))

    return with_column(df, text_col, ids_col, "array<int>", make)


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``df`` with the text of a column of token ids as a last column.

    The vocabulary names no decoder, so the text is its tokens with one space
    between them. NULL or no ids give an empty text; unknown ids are left out.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = json.load(f)
    names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}

    def make() -> Callable[[pa.Array], pa.Array]:
        return lambda ids: pa.array([" ".join([names[i] for i in x or () if i in names]) for x in ids.to_pylist()])

    return with_column(df, ids_col, text_col, "string", make)


def encoded_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode all documents: number of tokens and digests of the ids and of the decoded text."""
    ids = encode(docs.select("doc_id", "text"), tokenizer_path).select("doc_id", "ids")
    digests = ids.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        "ids",
    )
    return decode(digests, tokenizer_path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded"), 256).alias("decoded_sha256")
    )


def corpus_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the word-level vocabulary and decoded again, as digests."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    return encoded_documents(docs, tokenizer_file("word_bpe_49k.json"))
