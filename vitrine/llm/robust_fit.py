"""Per-group minimum covariance determinant (MCD) estimation using only native Spark expressions.

The MCD estimate is the mean and covariance of the half of a group's points with the smallest covariance
determinant. It is approximated by concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) from two fixed
initializations: the classical estimate and a ball around the median. The better result is reweighted once.

Each step is a single aggregation that sums the points' moments by group and fine-grained distance bin. The
nearest half is selected from a bounded number of bins, so a group is never sorted or collected into one task.
"""

import math
from collections.abc import Mapping
from itertools import product, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    struct,
    transform,
    when,
)

from vitrine.llm.workspace import Materializer
from vitrine.operators.lookup import Dimension
from vitrine.operators.ranking import first_per_group

BINS_PER_DOUBLING = 32
INLIER_SHARE = 0.975
# A fit has converged when a step reduces its log-determinant by less than this.
TOLERANCE = 0.02


class RobustFit:
    """MCD estimator for points with a ``group`` column and one feature column per key of ``floors``.

    Each floor is a standard deviation whose square is added to the estimated variance. It keeps the covariance
    nonsingular when half of a group has identical values, and sets the scale below which differences are negligible.
    ``squared_distance`` is the squared Mahalanobis distance between a point and the model in the same row.
    """

    def __init__(self, floors: Mapping[str, float]):
        self._names = list(floors)
        self._floors = list(floors.values())
        self._size = len(floors)
        cells = list(product(range(self._size), repeat=2))
        columns = [f"`{name}`" for name in floors]
        pairs = [(i, j) for i, j in cells if i <= j]
        moments = {"weight": "1d"} | {
            f"sum_{i}": column for i, column in enumerate(columns)
        }
        moments |= {f"sum_{i}_{j}": f"{columns[i]} * {columns[j]}" for i, j in pairs}
        self._sums = [
            expr(f"sum({moment}) AS {name}") for name, moment in moments.items()
        ]
        self._shared_sums = [expr(f"sum({name} * share) AS {name}") for name in moments]

        def covariance_sql(i: int, j: int) -> str:
            empirical = (
                f"sum_{min(i, j)}_{max(i, j)} / weight - center[{i}] * center[{j}]"
            )
            return f"scale * ({empirical}) + {(i == j) * self._floors[i] ** 2}d"

        self._center = expr(
            f"array({', '.join(f'sum_{i} / weight' for i in range(self._size))})"
        )
        self._inverse = invert(
            expr(f"array({', '.join(starmap(covariance_sql, cells))})"), self._size
        )
        deltas = [f"({column} - center[{i}])" for i, column in enumerate(columns)]
        terms = (
            f"{1 + (i != j)} * precision[{i * self._size + j}] * {deltas[i]} * {deltas[j]}"
            for i, j in pairs
        )
        self.squared_distance = expr(" + ".join(terms))

    def fit(self, points: DataFrame, materialize: Materializer) -> DataFrame:
        """Fit each group's ``center``, flattened ``precision`` and ``log_determinant`` from materialized points."""
        models = active = materialize(
            self._starts(points).withColumn("log_determinant", lit(math.inf))
        )
        while not (model_lookup := Dimension(active, ["group", "attempt"])).is_empty:
            with_models = model_lookup.attach_to(
                _per_attempt(points), self._names
            ).dropna(subset=["center"])
            updated = materialize(self._concentrate(with_models))
            models = models.unionByName(updated.drop("earlier"))
            active = updated.filter(
                col("log_determinant") < col("earlier") - TOLERANCE
            ).drop("earlier")

        best_models = materialize(
            first_per_group(models, ["group"], ["log_determinant", "attempt"])
        )
        with_models = Dimension(best_models, ["group"]).attach_to(points, self._names)
        inliers = with_models.filter(
            self.squared_distance <= chi_square_quantile(INLIER_SHARE, self._size)
        )
        return self._estimate(
            inliers.groupBy("group").agg(*self._sums), ["group"], INLIER_SHARE
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        medians = array(*(percentile_approx(name, 0.5) for name in self._names)).alias(
            "medians"
        )
        classical = self._estimate(
            points.groupBy("group").agg(medians, *self._sums), ["group", "medians"], 1.0
        )
        diag_precision = lit(
            [
                (i == j) / self._floors[i] ** 2
                for i, j in product(range(self._size), repeat=2)
            ]
        )
        attempt = col("attempt")
        center = array("center", "medians")[attempt]
        precision = array("precision", diag_precision)[attempt]
        return _per_attempt(classical).select(
            "group", attempt, center.alias("center"), precision.alias("precision")
        )

    def _concentrate(self, points: DataFrame) -> DataFrame:
        """Run one C-step: refit each model on the half of its group that is nearest to the current estimate."""
        keys = ["group", "attempt", "earlier"]
        distance_bin = floor(
            log2(self.squared_distance + 2**-10) * BINS_PER_DOUBLING
        ).alias("bin")
        bins = (
            points.withColumnRenamed("log_determinant", "earlier")
            .groupBy(*keys, distance_bin)
            .agg(*self._sums)
        )
        weight = col("weight")
        window = Window.partitionBy(*keys)
        half = floor((F.sum(weight).over(window) + self._size + 1) / 2)
        n_closer = F.sum(weight).over(window.orderBy("bin")) - weight
        support = bins.withColumn(
            "share", least((half - n_closer) / weight, lit(1.0))
        ).filter(col("share") > 0)
        return self._estimate(support.groupBy(*keys).agg(*self._shared_sums), keys, 0.5)

    def _estimate(
        self, moments: DataFrame, keys: list[str], fraction: float
    ) -> DataFrame:
        """Estimate models from the moments of the central ``fraction`` of points, scaled for Gaussian consistency."""
        scale = (
            fraction
            / chi_square_cdf(chi_square_quantile(fraction, self._size), self._size + 2)
            if fraction < 1
            else 1.0
        )
        with_center = moments.withColumns({"center": self._center, "scale": lit(scale)})
        return with_center.select(*keys, "center", inline(array(self._inverse)))


def _per_attempt(df: DataFrame) -> DataFrame:
    return df.withColumn("attempt", explode(lit([0, 1])))


def invert(matrix: Column, size: int) -> Column:
    """Compute the inverse (``precision``) and ``log_determinant`` of a flattened positive definite matrix."""

    def eliminate(state: Column, k: Column) -> Column:
        cells = state["precision"]
        pivot = cells[k * size + k]

        def update_cell(value: Column, index: Column) -> Column:
            row = (index / size).cast("int")
            column = index % size
            return (
                when(row == k, when(column == k, 1.0).otherwise(value) / pivot)
                .when(column == k, -value / pivot)
                .otherwise(
                    value - cells[row * size + k] * cells[k * size + column] / pivot
                )
            )

        return _inverse_struct(
            transform(cells, update_cell), state["log_determinant"] + log(pivot)
        )

    return aggregate(
        lit(list(range(size))), _inverse_struct(matrix, lit(0.0)), eliminate
    )


def _inverse_struct(cells: Column, log_determinant: Column) -> Column:
    return struct(cells.alias("precision"), log_determinant.alias("log_determinant"))


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``value`` using the series expansion of the incomplete gamma function."""
    shape, half = dof / 2, value / 2
    powers = (shape + k for k in range(int(value) + 60))
    return math.fsum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high
