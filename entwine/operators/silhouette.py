"""Mean silhouette under squared Euclidean distance, without a pairwise join.

For a point ``x`` and a cluster ``C`` with ``n`` members, member sum ``S``
and sum of squared norms ``Q``, the mean squared distance from ``x`` to the
members is ``|x|^2 - 2 x.S / n + Q / n``. For the point's own cluster the
same sum excludes ``x`` itself by scaling with ``n / (n - 1)``. So per-cluster
sums (k rows) are all that is needed: the work is linear in the points.

Per point: ``a`` = mean distance to the other members of its cluster, ``b`` =
the least mean distance to another non-empty cluster, score = ``(b - a) /
max(a, b)``; 0 for a lone member or when both are 0. The silhouette is the
mean score; NULL when fewer than two clusters are non-empty.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entwine.functions.columns import col
from entwine.operators.joins import BROADCAST_MAX_ROWS
from entwine.operators.lloyd import dot_products, least_distance_sql, nearest_sql, num, quoted, sums_by_term
from entwine.storage import stored


def _score(label: Column, labels: list, sizes: list[int], means: list[Column]) -> Column:
    """Silhouette score of one point given its mean distance to every cluster."""
    idx = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])[label]
    n_own = F.element_at(F.array(*[F.lit(n) for n in sizes]), idx + 1)
    own_mean = F.element_at(F.array(*means), idx + 1)
    a = F.greatest(own_mean * n_own / (n_own - F.lit(1)), F.lit(0.0))
    b = F.least(*[F.when(idx != F.lit(i), F.greatest(m, F.lit(0.0))) for i, m in enumerate(means)])
    top = F.greatest(a, b)
    return F.when(n_own <= 1, F.lit(0.0)).when(top == 0, F.lit(0.0)).otherwise((b - a) / top)


def silhouette_dense(assigned: DataFrame, features: list[str], label: str = "cluster") -> float | None:
    """Mean silhouette of labelled dense points held in feature columns."""
    sq = sum((col(f) * col(f) for f in features), F.lit(0.0))
    stats = (
        assigned.groupBy(col(label).alias("_l"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(sq).alias("_q"),
            *[F.sum(col(f)).alias(f"_s{i}") for i, f in enumerate(features)],
        )
        .collect()
    )
    if len(stats) < 2:
        return None
    labels = [r["_l"] for r in stats]
    sizes = [r["_n"] for r in stats]
    means = []
    for r in stats:
        dot = sum((col(f) * F.lit(r[f"_s{i}"]) for i, f in enumerate(features)), F.lit(0.0))
        means.append(sq - F.lit(2.0) * dot / F.lit(float(r["_n"])) + F.lit(r["_q"] / r["_n"]))
    return assigned.agg(F.avg(_score(col(label), labels, sizes, means))).first()[0]


def silhouette_dense_many(
    points: DataFrame, features: list[str], centers: list[list[list[float]]]
) -> list[tuple[float | None, float]]:
    """Silhouette and within-cluster squared error of several clusterings of the same points.

    Clustering ``r`` assigns each point to its nearest centre in
    ``centers[r]`` (ties to the smaller number). One grouped pass gathers
    the per-cluster sums of every clustering, a second scores every point
    under every clustering.
    """
    sq = " + ".join(f"{quoted(f)} * {quoted(f)}" for f in features)
    labelled = points.selectExpr(
        *[quoted(f) for f in features],
        f"{sq} AS _sq",
        *[f"{nearest_sql(features, c)} AS _c{r}" for r, c in enumerate(centers)],
        *[f"{least_distance_sql(features, c)} AS _d{r}" for r, c in enumerate(centers)],
    ).persist(StorageLevel.MEMORY_AND_DISK)
    fields = ", ".join(f"{quoted(f)} AS x{i}" for i, f in enumerate(features))
    rows = labelled.selectExpr(
        "inline(array("
        + ", ".join(f"struct({r} AS run, _c{r} AS cluster, _d{r} AS d, _sq AS sq, {fields})" for r in range(len(centers)))
        + "))"
    )
    stats = {
        (r["run"], r["cluster"]): r
        for r in rows.groupBy("run", "cluster")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("sq").alias("q"),
            F.sum("d").alias("w"),
            *[F.sum(f"x{i}").alias(f"s{i}") for i in range(len(features))],
        )
        .collect()
    }
    scores, plan = [], []
    for r, c in enumerate(centers):
        live = [j for j in range(len(c)) if (r, j) in stats]
        if len(live) < 2:
            plan.append(None)
            continue
        means = []
        for j in live:
            st = stats[(r, j)]
            dot = " + ".join(f"{quoted(f)} * {num(st[f's{i}'])}" for i, f in enumerate(features))
            means.append(F.expr(f"_sq - 2.0D * ({dot}) / {num(st['n'])} + {num(st['q'] / st['n'])}"))
        plan.append(len(scores))
        scores.append(F.avg(_score(F.col(f"_c{r}"), live, [stats[(r, j)]["n"] for j in live], means)))
    values = labelled.agg(*[x.alias(f"_x{i}") for i, x in enumerate(scores)]).first() if scores else None
    labelled.unpersist()
    wssse = [float(sum(stats[(r, j)]["w"] for j in range(len(c)) if (r, j) in stats)) for r, c in enumerate(centers)]
    return [(None if p is None else values[f"_x{p}"], wssse[r]) for r, p in enumerate(plan)]


def silhouette_sparse_many(entries: DataFrame, labels: DataFrame, ks: list[int]) -> list[float | None]:
    """Mean silhouettes of several labellings of the same sparse points, in shared passes.

    ``labels`` is ``(doc_id, _c0, _c1, ...)`` with labelling ``r`` using
    clusters ``0 .. ks[r] - 1``. One grouped pass gathers every cluster's size
    and squared-norm sum, one the per-term sums of every cluster, and one
    scores every point under every labelling.
    """
    runs = range(len(ks))
    norms = entries.groupBy("doc_id").agg(F.sum(F.col("w") * F.col("w")).alias("sq"))
    base = labels.select("doc_id", *[f"_c{r}" for r in runs]).join(norms, "doc_id", "left").select(
        "doc_id", *[f"_c{r}" for r in runs], F.coalesce(F.col("sq"), F.lit(0.0)).alias("sq")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    offsets = [sum(ks[:r]) for r in runs]
    cid = ", ".join(f"struct({r} AS run, _c{r} + {offsets[r]} AS cid)" for r in runs)
    long = base.selectExpr("doc_id", "sq", f"inline(array({cid}))")
    stats = {
        r["cid"]: (r["n"], r["q"])
        for r in long.groupBy("cid").agg(F.count(F.lit(1)).alias("n"), F.sum("sq").alias("q")).collect()
    }
    cids = [list(range(offsets[r], offsets[r] + ks[r])) for r in runs]
    sums = stored(sums_by_term(entries, base, cids, [f"_c{r}" for r in runs]).withColumnRenamed("s", "v"))
    dots = dot_products(entries, sums, sorted(stats), sums.count() <= BROADCAST_MAX_ROWS)
    full = base.join(dots, "doc_id", "left")
    scores, plan = [], []
    for r in runs:
        live = [j for j in range(ks[r]) if offsets[r] + j in stats]
        if len(live) < 2:
            plan.append(None)
            continue
        means = []
        for j in live:
            n, q = stats[offsets[r] + j]
            means.append(
                F.expr(f"sq - 2.0D * coalesce(_p{offsets[r] + j}, 0.0D) / {num(float(n))} + {num(q / n)}")
            )
        plan.append(len(scores))
        scores.append(F.avg(_score(F.col(f"_c{r}"), live, [stats[offsets[r] + j][0] for j in live], means)))
    values = full.agg(*[x.alias(f"_x{i}") for i, x in enumerate(scores)]).first() if scores else None
    base.unpersist()
    return [None if p is None else values[f"_x{p}"] for p in plan]
