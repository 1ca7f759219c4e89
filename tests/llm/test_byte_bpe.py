"""Byte-level BPE against the tiktoken library. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from array import array

import pytest
import tiktoken

from entwine.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rnd = random.Random(1)
    letters = "abcdefghij éßñü中文字日本語 \t\n.,-'’0123٣ΑΣ\x1c\x85 "
    noise = ["".join(rnd.choices(letters, k=rnd.randrange(200))) for _ in range(200)]
    odd = [None, "", " ", "  \n\n ", "don't  stop, they'll\r\n", "<|endoftext|> is text", "same text", "same text"]
    return [*odd, *noise, "a" * 50_000, "xyz" * 20_000, "long words here " * 20_000]


def test_ids_and_bytes_agree_with_the_library(spark, path, library, texts):
    # The table has columns of its own with the names of the new ones.
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, decoded string").repartition(3)
    found = byte_bpe.decode(byte_bpe.encode(docs, path), path).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        assert array("I", bytes(row.ids)).tolist() == library.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()


def test_digests(spark, path, library, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: tuple(r)[1:] for r in byte_bpe.encoded_documents(docs, path).collect()}
    sha = lambda data: hashlib.sha256(data).hexdigest()
    ids = [array("I", library.encode_ordinary(t or "")) for t in texts]
    assert found == {i: (len(x), sha(x.tobytes()), sha((texts[i] or "").encode())) for i, x in enumerate(ids)}
    assert byte_bpe.encoded_documents(docs.limit(0), path).count() == 0


def test_every_vocabulary_word_has_its_own_number(path):
    words = list(byte_bpe.read_ranks(path))
    numbers = byte_bpe.PerfectHash(words).numbers(words)
    assert sorted(numbers.tolist()) == list(range(len(words)))
    assert byte_bpe.PerfectHash([]).numbers([b"a", b""]).tolist() == [-1, -1]


def test_forgotten_words_are_merged_again(path, library, texts):
    small = byte_bpe.ByteBpe(byte_bpe.read_ranks(path), remembered=4)
    for text in texts[:150] * 2:
        assert array("I", small.encode([text])[0]).tolist() == library.encode_ordinary(text or "")
    assert len(small.merged) <= 4
