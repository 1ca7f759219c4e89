"""Language of texts by rank-order profiles of their most frequent letter sequences.

A profile lists the most frequent sequences of one to three letters, word
edges included, by falling frequency. A text belongs to the language whose
profile is nearest: each sequence counts the places between its rank in the
text and its rank in the profile, and the whole list if the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entwine.llm.pieces import small_runs

PROFILE = 300
UNKNOWN = "und"
BITS = 21  # of a code point
SPACE = np.int64(32)
#: Bytes of text whose sequences a task holds before it counts them; they take many times that room.
COUNTED = 200_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """True at the code points of letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def sequences(text: str) -> np.ndarray:
    """Codes of all sequences of one to three letters in a text; a word's edges count as one space each."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    points = np.where(_letters()[points], points, SPACE)
    c = points[np.flatnonzero((points != SPACE) | np.r_[True, points[:-1] != SPACE])]
    if len(c) < 3:
        return np.empty(0, np.int64)
    pairs = c[:-1] << BITS | c[1:]
    return np.concatenate([c[c != SPACE], pairs, pairs[:-1] << BITS | c[2:]])


def _counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = np.sort(codes)
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]]) if len(codes) else np.empty(0, np.int64)
    return codes[first], np.diff(first, append=len(codes))


def learn_profiles(docs: DataFrame, lang_col: str = "lang", size: int = PROFILE) -> list[tuple[str, list[int]]]:
    """The profile of each language in ``docs``, from all texts with a language.

    Sequences are counted in the tasks before they are summed up. What comes
    back is ``size`` numbers per language; equal counts are ordered by code.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_runs(batch, "text", COUNTED):
                texts: dict[str, list[np.ndarray]] = {}
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    texts.setdefault(lang, []).append(sequences(text))
                for lang, codes in texts.items():
                    code, n = _counts(np.concatenate(codes))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(code), pa.string()), pa.array(code), pa.array(n.astype(np.int64))],
                        ["lang", "code", "n"],
                    )

    labelled = docs.select(F.col(lang_col).alias("lang"), "text").filter("lang is not null and text is not null")
    counts = labelled.mapInArrow(count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for lang, code, _ in sorted(top.select("lang", "code", "rank").collect(), key=lambda r: (r[0], r[2])):
        profiles.setdefault(lang, []).append(code)
    return sorted(profiles.items())


def predict(docs: DataFrame, profiles: list[tuple[str, list[int]]], size: int = PROFILE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole ``text`` alone.

    The score is 1 for a text that ranks its sequences as the profile does and
    0 for one that shares none with it. Texts that are NULL or have no letter
    are ``und`` with score 0, as are all texts if there is no profile. Of
    equally near languages the first by name wins. Columns of ``docs`` that have
    these two names already are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    names = [name for name, _ in profiles]
    known = np.unique(np.array([c for _, codes in profiles for c in codes], np.int64))
    ranks = np.full((len(known) + 1, len(names)), -1, np.int64)  # the last row is for unknown sequences
    for i, (_, codes) in enumerate(profiles):
        ranks[np.searchsorted(known, codes), i] = np.arange(len(codes))

    def one(text: str | None) -> tuple[str, float]:
        code, n = _counts(sequences(text or ""))
        if not len(code) or not names:
            return UNKNOWN, 0.0
        top = code[np.argsort(-n, kind="stable")[:size]]
        at = np.searchsorted(known, top)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != top)] = len(known)
        row = ranks[at]
        distance = np.where(row < 0, size, np.abs(row - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(distance.argmin())
        return names[best], 1 - float(distance[best]) / (size * len(top))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_runs(batch, "text"):
                found = [one(t) for t in part.column("text").to_pylist()]
                new = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{schema}, lang_pred string, score double")


def score_limits(scored: DataFrame, lang_col: str = "lang") -> DataFrame:
    """``lang`` and ``least``, the score below which a text is not taken for one in that language.

    ``scored`` comes from ``predict``. The limit is half of what all but a
    hundredth of the texts labelled with the language score, so that it lies
    below those of ordinary texts.
    """
    labelled = scored.filter(F.col(lang_col).isNotNull() & (F.col("lang_pred") != UNKNOWN))
    low = F.percentile_approx("score", 0.01, 10_000) / 2
    return labelled.groupBy(F.col(lang_col).alias("lang")).agg(low.alias("least"))


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that no profile learns from, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """Learn from the documents that are not held out and predict the language of all of them."""
    profiles = learn_profiles(docs.filter(~held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return predict(rows, profiles).drop("text")


def languages_of_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
