"""Feature scaling as column expressions over statistics from one aggregation.

The statistics row (two numbers per feature) is small and fixed by the
number of features, so it comes back to the driver and is applied as
literals: the scaled columns are then a plain projection with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entwine.functions.columns import col


@dataclass
class Scaler:
    """Per-feature centre and divisor; a zero or undefined divisor maps the feature to 0."""

    features: list[str]
    centre: list[float]
    divisor: list[float | None]

    def column(self, i: int, source: Column | None = None) -> Column:
        x = (source if source is not None else col(self.features[i])).cast("double")
        d = self.divisor[i]
        if d is None or d == 0 or d != d:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(self.centre[i])) / F.lit(d)

    def transform(self, df: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
        return df.select(*[col(c) for c in keep], *[self.column(i).alias(n) for i, n in enumerate(names)])


def fit_unit_variance(df: DataFrame, features: list[str]) -> Scaler:
    """Divide by the sample standard deviation (n - 1) without centring."""
    row = df.agg(*[F.stddev_samp(col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(features)]).first()
    return Scaler(features, [0.0] * len(features), [row[f"_s{i}"] for i in range(len(features))])


def fit_standard(df: DataFrame, features: list[str]) -> Scaler:
    """Centre on the mean and divide by the population standard deviation (n)."""
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.avg(col(c).cast("double")).alias(f"_m{i}"), F.stddev_pop(col(c).cast("double")).alias(f"_s{i}")]
    row = df.agg(*aggs).first()
    n = len(features)
    return Scaler(features, [row[f"_m{i}"] or 0.0 for i in range(n)], [row[f"_s{i}"] for i in range(n)])


def assemble(df: DataFrame, features: list[str], output: str = "features", handle_invalid: str = "error") -> DataFrame:
    """Pack numeric columns into one MLlib vector column (NULL or NaN raise unless told otherwise)."""
    return VectorAssembler(inputCols=features, outputCol=output, handleInvalid=handle_invalid).transform(df)
