"""Joins between entity tables: by key (with hot keys split), by row position, and label write-back.

Hot keys are the main risk at scale: one place or one cluster label may hold a
third of a table. ``pairs_by_key`` measures the pairs each key will produce
and spreads every hot key over a grid of tasks, so no task receives more than a
bounded share of the output and no row is sent more than a few times. Small lookup sides are broadcast only after their row count has been
checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entwine.functions.columns import col
from entwine.operators.ordering import with_row_index
from entwine.storage import stored

# A broadcast side must have at most this many rows.
BROADCAST_MAX_ROWS = 1_000_000
# Pairs one task should produce for a single key before the key is split, and the most tasks of a key.
PAIRS_PER_TASK = 2_000_000
TASKS_PER_KEY = 256
# Rows of one key that travel together.
BUNDLE_ROWS = 1_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows; unchanged otherwise.

    The count is an action on ``df``; use it for derived lookup tables whose
    size is not known in advance (label counts, centres, hot-key lists).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def pairs_by_key(
    left: DataFrame,
    right: DataFrame,
    key: str,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on ``key``, splitting hot keys.

    For a key with ``nl`` left and ``nr`` right rows the join emits ``nl * nr``
    rows. Keys above ``pairs_per_task`` are dealt out as a grid of at most
    ``TASKS_PER_KEY`` cells: rows of one side go to one row of the grid, rows of the
    other to one column. So each row is sent a bounded number of times, however many
    pairs it is in. Rows travel in bundles of about ``BUNDLE_ROWS``, and only bundles
    are joined. Pairs come out bundle by bundle, which columnar files store in
    little space. Rows of one side should be distinct (copies share a bundle).
    """
    lc = left.groupBy(col(key)).agg(F.count(F.lit(1)).alias("_nl"))
    rc = right.groupBy(col(key)).agg(F.count(F.lit(1)).alias("_nr"))
    nl, nr = F.col("_nl").cast("double"), F.col("_nr").cast("double")
    cells = F.least(F.ceil(nl * nr / F.lit(float(pairs_per_task))), F.lit(TASKS_PER_KEY))
    # Cuts in proportion to the sides send the fewest rows.
    cuts = lambda own, other: F.greatest(F.least(F.ceil(F.sqrt(cells * own / other)), own, cells), F.lit(1)).cast("int")
    shared = broadcast_if_small(stored(lc.join(rc, key).select(col(key), "_nl", "_nr", cuts(nl, nr).alias("_cl"), cuts(nr, nl).alias("_cr"))))

    def bundles(side: DataFrame, n: str, own: str, other: str, name: str) -> DataFrame:
        values = [c for c in side.columns if c != key]
        place = F.xxhash64(*[col(c) for c in side.columns])
        # Each cut of the grid has bundles of its own.
        number = F.pmod(place, F.col(own) * F.ceil(F.col(n) / F.col(own) / F.lit(BUNDLE_ROWS)))
        rows = side.join(shared, key).select(
            col(key), own, other, number.alias("_bundle"), F.struct(*[col(c) for c in values]).alias("_row")
        )
        packed = rows.groupBy(col(key), own, other, "_bundle").agg(F.collect_list("_row").alias(name))
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        dealt = packed.select(col(key), F.pmod("_bundle", own).cast("int").alias(f"{own}_at"), every.alias(f"{other}_at"), name)
        return dealt.repartition(tasks, *[col(c) for c in cell])

    cell = [key, "_cl_at", "_cr_at"]
    # Bundles are small and their pairs are many: a fixed number keeps tasks from being merged by the size of their input.
    spark = left.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 8 * spark.sparkContext.defaultParallelism)
    met = bundles(left, "_nl", "_cl", "_cr", "_left").join(bundles(right, "_nr", "_cr", "_cl", "_right"), cell)
    pairs = met.select(col(key), F.explode("_left").alias("_l"), "_right").select(col(key), "_l", F.explode("_right").alias("_r"))
    fields = lambda side, df: [F.col(side)[c].alias(c) for c in df.columns if c != key]
    return pairs.select(col(key), *fields("_l", left), *fields("_r", right))


def concat_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: list,
    right_order: list,
    position: str = "position",
) -> DataFrame:
    """Place the p-th row of each side (by its order) on row p, from 1; pad the shorter side with NULLs.

    Row numbers come from ``with_row_index`` (no single-task window), and the
    sides meet in a full outer join on the position, which is uniformly
    distributed. Clashing column names must be renamed by the caller.
    """
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"both sides have columns {sorted(clash)}; rename them first")
    lpos = with_row_index(left, left_order, "_lp", start=1)
    rpos = with_row_index(right, right_order, "_rp", start=1)
    joined = lpos.join(rpos, lpos["_lp"] == rpos["_rp"], "full")
    return joined.select(
        F.coalesce(F.col("_lp"), F.col("_rp")).alias(position),
        *[col(c) for c in left.columns],
        *[col(c) for c in right.columns],
    )


def join_inner(left: DataFrame, right: DataFrame, on: list[str], null_safe: bool = True) -> DataFrame:
    """Inner equi-join on shared key columns, which appear once and first.

    NULL keys match each other unless ``null_safe`` is off. Other columns that
    both sides have get the suffix ``_x`` on the left and ``_y`` on the right.
    """
    shared = (set(left.columns) & set(right.columns)) - set(on)
    names = lambda df, end: [(c, c + end if c in shared else c) for c in df.columns if c not in on]
    a = left.select(*[col(k) for k in on], *[col(c).alias(n) for c, n in names(left, "_x")])
    b = right.select(*[col(k).alias(f"_key{i}") for i, k in enumerate(on)], *[col(c).alias(n) for c, n in names(right, "_y")])
    same = [a[k].eqNullSafe(b[f"_key{i}"]) if null_safe else a[k] == b[f"_key{i}"] for i, k in enumerate(on)]
    return a.join(b, same, "inner").drop(*[f"_key{i}" for i in range(len(on))])
