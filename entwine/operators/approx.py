"""Approximate profiles: distinct counts and quantiles within stated error bounds.

Both use mergeable sketches (HyperLogLog++ and the Greenwald-Khanna summary
behind ``percentile_approx``) that aggregate partially on every task, so
memory per task is fixed by the accuracy, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entwine.functions.columns import col, is_float, is_int_like
from entwine.functions.missing import present

# Relative standard deviation of the HyperLogLog++ sketch. A 5% bound on all
# columns at once with 95% confidence is five standard deviations at 1%.
DISTINCT_RSD = 0.01
# Columns whose estimate is at or below this are recounted exactly.
EXACT_BELOW = 1500


def distinct_profile(df: DataFrame, table_name: str, rsd: float = DISTINCT_RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """``(table_name, column_name, n_distinct_est)`` for every column.

    One sketch pass estimates every column; columns with a small estimate are
    then counted exactly in a second pass, whose grouping stays small
    because those columns have few values.
    """
    names = df.columns
    est = df.agg(*[F.approx_count_distinct(col(c), rsd).alias(f"_e{i}") for i, c in enumerate(names)]).first()
    small = [i for i, _ in enumerate(names) if est[f"_e{i}"] <= exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(col(names[i])).alias(f"_x{i}") for i in small]).first()
        exact = {i: row[f"_x{i}"] for i in small}
    values = [float(exact.get(i, est[f"_e{i}"])) for i in range(len(names))]
    # The values are a handful of numbers per column, already on the driver.
    return df.sparkSession.createDataFrame(
        [(table_name, c, v) for c, v in zip(names, values)],
        "table_name string, column_name string, n_distinct_est double",
    )


QUANTILES = (0.25, 0.5, 0.75, 0.9)


def column_quantiles(
    df: DataFrame, table_name: str, qs: tuple[float, ...] = QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """``(table_name, column_name, q, value)`` for every int, bigint or double column.

    Values are taken over present cells (not NULL, not NaN); the rank error of
    each value is at most ``1 / accuracy`` of the count.
    """
    cols = [f.name for f in df.schema.fields if is_int_like(f.dataType) or is_float(f.dataType)]
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    aggs = [
        F.percentile_approx(F.when(present(col(c), df.schema[c].dataType), col(c).cast("double")), qarr, accuracy).alias(f"_q{i}")
        for i, c in enumerate(cols)
    ]
    agg_row = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.lit(float(q)).alias("q"),
            F.col(f"_q{i}")[j].alias("value"),
        )
        for i, c in enumerate(cols)
        for j, q in enumerate(qs)
    ]
    return agg_row.select(F.inline(F.array(*rows)))
