"""Probabilities for every row from models that have not seen the row's own answer.

Rows are dealt into folds by a hash of their key. A logistic regression is
fitted for each fold on the rows of all others and scores the rows of its own.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entwine.functions.columns import col, is_text
from entwine.functions.missing import present
from entwine.operators.scaling import fit_standard
from entwine.storage import materialise

FOLDS = 5
#: Width of the hashed features; it does not grow with the number of categories.
BUCKETS = 1 << 12
REGULARISATION = 0.01
MAX_ITERATIONS = 50


def hashed_features(df: DataFrame, features: list[str], keep: list[str], buckets: int = BUCKETS) -> DataFrame:
    """``keep`` and one sparse vector ``features`` for each row.

    Numbers are standardised and a missing one counts as the mean. Text
    columns are categories, hashed into ``buckets``; a missing one is none.
    """
    numbers = [f for f in features if not is_text(df.schema[f].dataType)]
    texts = [f for f in features if is_text(df.schema[f].dataType)]
    known = df.select(
        *[col(c) for c in keep],
        *[F.when(present(col(c), df.schema[c].dataType), col(c).cast("double")).alias(f"_n{i}") for i, c in enumerate(numbers)],
        *[col(c).alias(f"_t{i}") for i, c in enumerate(texts)],
    )
    names = [f"_n{i}" for i in range(len(numbers))]
    scaler = fit_standard(known, names)
    ready = known.withColumns({n: F.coalesce(scaler.column(i), F.lit(0.0)) for i, n in enumerate(names)})
    hasher = FeatureHasher(inputCols=[*names, *[f"_t{i}" for i in range(len(texts))]], outputCol="features", numFeatures=buckets)
    return hasher.transform(ready).select(*[col(c) for c in keep], "features")


def cross_fitted(df: DataFrame, key: str, answer: str, features: list[str], folds: int = FOLDS) -> DataFrame:
    """``key``, ``answer`` and ``probability``: the chance that the answer (0 or 1) is 1, estimated without it.

    Rows that share a key share a fold. Rows without an answer are scored but
    fit no model. Where the other folds know one answer only, that answer is
    certain; where they know none, the chance is one half.
    """
    fold = F.pmod(F.xxhash64(col(key)), F.lit(folds)).cast("int")
    rows = materialise(
        hashed_features(df, features, [key, answer]).select("*", fold.alias("_fold"), col(answer).cast("double").alias("_label"))
    )
    counts = {
        r["_fold"]: (r["n"], r["ones"] or 0.0)
        for r in rows.groupBy("_fold").agg(F.count("_label").alias("n"), F.sum("_label").alias("ones")).collect()
    }
    scored = None
    for own in sorted(counts):
        n = sum(c for f, (c, _) in counts.items() if f != own)
        ones = sum(c for f, (_, c) in counts.items() if f != own)
        mine = rows.filter(F.col("_fold") == own)
        if 0 < ones < n:
            fit = LogisticRegression(labelCol="_label", regParam=REGULARISATION, maxIter=MAX_ITERATIONS)
            model = fit.fit(rows.filter((F.col("_fold") != own) & F.col("_label").isNotNull()))
            mine = model.transform(mine)
            chance = vector_to_array("probability")[1]
        else:
            chance = F.lit(ones / n if n else 0.5)
        part = mine.select(col(key), col(answer), chance.alias("probability"))
        scored = part if scored is None else scored.unionByName(part)
    return scored if scored is not None else rows.select(col(key), col(answer), F.lit(0.5).alias("probability"))
