"""Least squares from moments that Spark adds up and that can be merged.

Counts, means and covariances of features and label are all that a least-squares fit needs. They are taken per
group in one pass over the rows. The moments of several groups merge into those of their union, so fits
on many unions of groups (all seasons up to some year, say) cost no further pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class LinearModel:
    features: list[str]
    coefficients: list[float]
    intercept: float

    def prediction(self, values: Mapping[str, Column] | None = None) -> Column:
        """The fitted value, null if a feature is; ``values`` maps features to columns of other names."""
        terms = [(values[f] if values else F.col(f)) * F.lit(float(c))
                 for f, c in zip(self.features, self.coefficients, strict=True)]
        return sum(terms, F.lit(float(self.intercept)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the terms in order, replacing any previous model at ``path``."""
        rows = [(0, None, float(self.intercept))]
        rows += [(i, f, float(c)) for i, (f, c) in enumerate(zip(self.features, self.coefficients, strict=True), 1)]
        spark.createDataFrame(rows, "position int, feature string, coefficient double").coalesce(1).write.mode(
            "overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> LinearModel:
        first, *rest = spark.read.parquet(path).orderBy("position").collect()
        return LinearModel([r.feature for r in rest], [r.coefficient for r in rest], first.coefficient)


@dataclass
class Moments:
    """Row count, means, and sums of products of deviations; the label comes last."""

    rows: int
    means: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        if not self.rows or not other.rows:
            return other if other.rows else self
        rows, gap = self.rows + other.rows, other.means - self.means
        return Moments(rows, self.means + gap * other.rows / rows,
                       self.products + other.products + np.outer(gap, gap) * self.rows * other.rows / rows)

    def fit(self, features: Sequence[str]) -> LinearModel:
        """Ordinary least squares with an intercept; the shortest solution if features are collinear."""
        scale = np.sqrt(np.diag(self.products)[:-1])
        scale[scale == 0] = 1.0
        solved, *_ = np.linalg.lstsq(self.products[:-1, :-1] / np.outer(scale, scale), self.products[:-1, -1] / scale)
        coefficients = solved / scale
        return LinearModel(list(features), coefficients.tolist(),
                           float(self.means[-1] - coefficients @ self.means[:-1]))


def moments(df: DataFrame, features: Sequence[str], label: str, by: str | None = None) -> dict[object, Moments]:
    """Moments of the rows of each value of ``by``, or of all rows under None; one small row a group is collected.

    Features and label must not be null.
    """
    columns = [*features, label]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    rows = df.groupBy(*[by] if by else []).agg(
        F.count(F.lit(1)).alias("rows"), F.array(*[F.avg(c) for c in columns]).alias("means"),
        F.array(*[F.covar_pop(F.col(columns[i]).cast("double"), F.col(columns[j]).cast("double"))
                  for i, j in pairs]).alias("covariances")).where("rows > 0").collect()
    found = {}
    for row in rows:
        products = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, row["covariances"], strict=True):
            products[i, j] = products[j, i] = value * row["rows"]
        found[row[by] if by else None] = Moments(row["rows"], np.array(row["means"]), products)
    return found
