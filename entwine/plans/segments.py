"""Job-seeker segmentation: scaling, k-means (seeded MLlib and reproducible Lloyd) and scoring.

Features are ``enrollee_id`` and ``city_development_index`` as doubles, the
pair the original analysis clustered on. Scaling statistics are one
aggregation; every clustering pass is a distributed aggregate against k
centres held as literals.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.operators import kmeans
from entwine.operators.lloyd import DenseResult, first_points, lloyd_dense, lloyd_dense_many, nearest_sql
from entwine.operators.scaling import Scaler, assemble, fit_standard, fit_unit_variance
from entwine.operators.silhouette import silhouette_dense, silhouette_dense_many
from entwine.sources.tables import read_table

FEATURES = ["enrollee_id", "city_development_index"]
POINTS = ["f0", "f1"]
SWEEP_KS = range(2, 8)


def enrollee_scaler(spark: SparkSession, data_dir: str) -> Scaler:
    return fit_unit_variance(read_table(spark, data_dir, "enrollees"), FEATURES)


def scaled_points(spark: SparkSession, data_dir: str, scaler: Scaler | None = None) -> DataFrame:
    """``(enrollee_id, f0, f1)``: features divided by their sample standard deviations."""
    enrollees = read_table(spark, data_dir, "enrollees")
    scaler = scaler or fit_unit_variance(enrollees, FEATURES)
    return scaler.transform(enrollees, POINTS, keep=["enrollee_id"])


def scale_unit_variance_enrollees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job-seeker features scaled to unit sample variance, not centred."""
    return scaled_points(spark, data_dir)


def standardize_enrollees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job-seeker features centred on the mean and divided by the population standard deviation."""
    enrollees = read_table(spark, data_dir, "enrollees")
    return fit_standard(enrollees, FEATURES).transform(enrollees, ["z0", "z1"], keep=["enrollee_id"])


def kmeans_enrollees(spark: SparkSession, data_dir: str, k: int = 3, seed: int = kmeans.SEED) -> DataFrame:
    """Seeded MLlib k-means (k=3) on the scaled features; one label per enrollee."""
    points = assemble(scaled_points(spark, data_dir), POINTS)
    model = kmeans.fit_kmeans(points, "features", k, seed)
    return kmeans.label(model, points).select("enrollee_id", "cluster")


def lloyd_run(points: DataFrame, k: int) -> DenseResult:
    return lloyd_dense(points, POINTS, first_points(points, "enrollee_id", POINTS, k))


def _lloyd(spark: SparkSession, data_dir: str, k: int = 3) -> DenseResult:
    points = scaled_points(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return lloyd_run(points, k)


def kmeans_enrollees_lloyd(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Reproducible k-means (k=3) started at the points of the smallest ids; label and distance per enrollee."""
    return _lloyd(spark, data_dir, k).assignments.select("enrollee_id", "cluster", "dist")


def kmeans_centers_lloyd(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Final centres and sizes of the reproducible clustering, one row per centre and dimension."""
    result = _lloyd(spark, data_dir, k)
    rows = [(j, d, float(result.centers[j][d]), int(result.sizes[j])) for j in range(k) for d in range(len(POINTS))]
    return spark.createDataFrame(rows, "cluster int, dim int, value double, n_rows bigint")


def _score(result: DenseResult, k: int) -> tuple[int, float | None, float, int]:
    assigned = result.assignments
    wssse = assigned.agg(F.sum(F.col("dist") * F.col("dist"))).first()[0] or 0.0
    n_clusters = sum(1 for s in result.sizes if s > 0)
    sil = silhouette_dense(assigned, POINTS) if n_clusters >= 2 else None
    return k, sil, float(wssse), n_clusters


def silhouette_lloyd_enrollees(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Silhouette and within-cluster squared error of the reproducible clustering."""
    kk, sil, wssse, _ = _score(_lloyd(spark, data_dir, k), k)
    return spark.createDataFrame([(kk, sil, wssse)], "k int, silhouette double, wssse double")


def segment_sweep_lloyd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible k-means for k = 2..7, all runs advanced together over one persisted copy of the points."""
    points = scaled_points(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    starts = first_points(points, "enrollee_id", POINTS, max(SWEEP_KS))
    results = lloyd_dense_many(points, POINTS, [starts[:k] for k in SWEEP_KS])
    scored = silhouette_dense_many(points, POINTS, [r.centers for r in results])
    rows = [
        (k, sil, wssse, sum(1 for s in r.sizes if s > 0))
        for k, r, (sil, wssse) in zip(SWEEP_KS, results, scored)
    ]
    points.unpersist()
    return spark.createDataFrame(rows, "k int, silhouette double, wssse double, n_clusters int")


def segment_sweep(spark: SparkSession, data_dir: str, seed: int = kmeans.SEED) -> DataFrame:
    """Seeded MLlib k-means for k = 2..7, each scored by silhouette and within-cluster squared error.

    The six fits share one persisted copy of the points; the six scorings
    share two passes (labels follow the fitted centres, nearest first).
    """
    points = scaled_points(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    fits = kmeans.sweep(assemble(points, POINTS), "features", SWEEP_KS, seed)
    centers = [[list(map(float, c)) for c in fit.model.clusterCenters()] for fit in fits]
    scored = silhouette_dense_many(points, POINTS, centers)
    sizes = _cluster_sizes(points, centers)
    rows = [
        (fit.k, sil, wssse, sum(1 for n in sz if n > 0))
        for fit, (sil, wssse), sz in zip(fits, scored, sizes)
    ]
    points.unpersist()
    return spark.createDataFrame(rows, "k int, silhouette double, wssse double, n_clusters int")


def _cluster_sizes(points: DataFrame, centers: list[list[list[float]]]) -> list[list[int]]:
    labels = points.selectExpr(*[f"{nearest_sql(POINTS, c)} AS _c{r}" for r, c in enumerate(centers)])
    row = labels.agg(
        *[F.count_if(F.col(f"_c{r}") == j).alias(f"_n{r}_{j}") for r, c in enumerate(centers) for j in range(len(c))]
    ).first()
    return [[row[f"_n{r}_{j}"] for j in range(len(c))] for r, c in enumerate(centers)]
