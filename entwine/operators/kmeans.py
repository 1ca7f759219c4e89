"""MLlib k-means with a seeded random start, and a sweep over k.

The feature table is persisted once for all fits of a sweep and released
afterwards. MLlib keeps the k centres on the driver and broadcasts them each
iteration, which is bounded by k times the feature dimension.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42
MAX_ITER = 20


def fit_kmeans(df: DataFrame, features_col: str, k: int, seed: int = SEED, max_iter: int = MAX_ITER) -> KMeansModel:
    """Euclidean k-means with the k-means|| start, at most ``max_iter`` iterations."""
    return KMeans(featuresCol=features_col, predictionCol="cluster", k=k, seed=seed, maxIter=max_iter).fit(df)


def label(model: KMeansModel, df: DataFrame) -> DataFrame:
    """Add ``cluster``: the index of the nearest fitted centre."""
    return model.transform(df).withColumn("cluster", F.col("cluster").cast("int"))


@dataclass
class SweepRow:
    k: int
    model: KMeansModel
    labelled: DataFrame
    wssse: float


def sweep(df: DataFrame, features_col: str, ks: range, seed: int = SEED, max_iter: int = MAX_ITER) -> list[SweepRow]:
    """Fit one model per k over a persisted copy of ``df``."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = []
    for k in ks:
        model = fit_kmeans(cached, features_col, k, seed, max_iter)
        out.append(SweepRow(k, model, label(model, cached), float(model.summary.trainingCost)))
    return out
