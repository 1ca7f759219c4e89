"""Side-by-side merge of career profiles and companies, then clustering of complete numeric rows.

Rows meet by position: the p-th career profile (by ``profile_id``) beside
the p-th company (by ``rank``; repeated rows are separate rows). Each side is
sorted and stored once with its positions, and the sides meet in a full outer
join on them. The merge itself is not kept in memory: later steps join again, but
only the few columns they need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.functions.columns import col, numeric_columns
from entwine.functions.missing import present
from entwine.operators import kmeans
from entwine.operators.joins import concat_by_position, join_inner
from entwine.operators.lloyd import lloyd_dense
from entwine.operators.scaling import Scaler, assemble, fit_standard
from entwine.operators.silhouette import silhouette_dense
from entwine.sources.csv import write_csv
from entwine.sources.tables import read_table, table_path
from entwine.storage import job_dir, stored

K = 3


def side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    left = read_table(spark, data_dir, "career_profiles")
    right = read_table(spark, data_dir, "companies")
    return concat_by_position(left, right, [F.col("profile_id")], [F.col("rank")])


def side_by_side_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career profiles and companies side by side by row order, the shorter side padded with NULLs."""
    return side_by_side(spark, data_dir)


def complete(df: DataFrame, features: list[str]) -> Column:
    cond = F.lit(True)
    for c in features:
        cond = cond & present(col(c), df.schema[c].dataType)
    return cond


@dataclass
class Prepared:
    merged: DataFrame
    features: list[str]
    scaled: DataFrame  # position + z columns, clustered rows only
    scaler: Scaler


def prepare(spark: SparkSession, data_dir: str, job: str) -> Prepared:
    """Merge, save the merge as CSV, keep complete numeric rows and standardise them."""
    merged = side_by_side(spark, data_dir)
    write_csv(merged, f"{job_dir(spark, job, data_dir)}/merged_csv", mode="overwrite")
    features = numeric_columns(merged, exclude=("position",))
    rows = stored(merged.filter(complete(merged, features)).select("position", *[col(c) for c in features]))
    scaler = fit_standard(rows, features)
    names = [f"z{i}" for i in range(len(features))]
    scaled = scaler.transform(rows, names, keep=["position"])
    return Prepared(merged, names, scaled, scaler)


def _labelled(prepared: Prepared, labels: DataFrame) -> DataFrame:
    out = prepared.merged.select("position", "profile_id", "company_id").join(labels, "position", "left")
    return out.select(
        "position", "profile_id", "company_id", F.col("cluster").isNotNull().alias("clustered"), F.col("cluster").cast("int")
    )


def _mllib_labels(prepared: Prepared, k: int, seed: int) -> DataFrame:
    points = assemble(prepared.scaled, prepared.features)
    model = kmeans.fit_kmeans(points, "features", k, seed)
    return kmeans.label(model, points).drop("features")


def merge_and_cluster(spark: SparkSession, data_dir: str, k: int = K, seed: int = kmeans.SEED) -> DataFrame:
    """Merge by row order, save the merge, and label complete rows with seeded k-means on standardised values."""
    prepared = prepare(spark, data_dir, "merge_and_cluster")
    labels = _mllib_labels(prepared, k, seed).select("position", "cluster")
    return _labelled(prepared, labels)


def merge_and_cluster_lloyd(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """As ``merge_and_cluster`` but with the reproducible k-means started at the first complete positions."""
    prepared = prepare(spark, data_dir, "merge_and_cluster_lloyd")
    start = [
        [float(r[f]) for f in prepared.features]
        for r in prepared.scaled.orderBy("position").limit(k).collect()
    ]
    result = lloyd_dense(prepared.scaled, prepared.features, start)
    return _labelled(prepared, result.assignments.select("position", "cluster"))


def cluster_points_career(spark: SparkSession, data_dir: str, k: int = K, seed: int = kmeans.SEED) -> DataFrame:
    """Per clustered position: the first two standardised features (profile_id, age) and the cluster."""
    prepared = prepare(spark, data_dir, "merge_and_cluster")
    labelled = _mllib_labels(prepared, k, seed)
    return labelled.select("position", F.col("z0").alias("x"), F.col("z1").alias("y"), "cluster")


NOT_FEATURES = ("profile_id", "likely_to_change")


def silhouette_given_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the change label separates complete career profiles: mean silhouette on standardised answers."""
    career = read_table(spark, data_dir, "career_profiles")
    features = numeric_columns(career, exclude=NOT_FEATURES)
    rows = career.filter(complete(career, features)).select("likely_to_change", *features)
    names = [f"z{i}" for i in range(len(features))]
    scaled = fit_standard(rows, features).transform(rows, names, keep=["likely_to_change"]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    n = scaled.count()
    sil = silhouette_dense(scaled, names, label="likely_to_change")
    scaled.unpersist()
    return spark.createDataFrame([(n, sil)], "n_rows bigint, silhouette double")


def merge_on_shared_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their labels: rows of both tables that share a document id."""
    documents, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    return join_inner(documents, labels, ["doc_id"])
