"""Combine several models' forecasts for each bar using logistic regression (stacking).

The intercept is regularized along with the weights, so the optimum is unique even for single-class
data. MLlib does not regularize the intercept, so this module uses Newton's method instead, which
needs only a few aggregations.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_position,
    col,
    collect_list,
    exp,
    explode,
    get,
    greatest,
    inline,
    lit,
    log1p,
    sort_array,
    struct,
    transform,
)

MAX_MODELS = 1_000

_MIN_STEP_SIZE = 1e-7
_MAX_ITERATIONS = 200
# Relative loss increases below this tolerance are treated as rounding error.
_LOSS_TOLERANCE = 1e-11


def build_samples(predictions: DataFrame) -> DataFrame:
    """Build one row per scored bar, with `target` and `inputs` (each model's `p_up` minus 0.5)."""
    inputs = collect_list(struct("model_name", (col("p_up") - 0.5).alias("value")))
    return predictions.groupBy("symbol", "ts").agg(
        sort_array(inputs).alias("inputs"), F.max("target").alias("target")
    )


@dataclass(frozen=True)
class Ensemble:
    """A logistic regression over the forecasts of `models`.

    `coefficients` holds the intercept, then one weight per model. Unknown models have weight 0.
    """

    models: tuple[str, ...]
    coefficients: np.ndarray

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Ensemble":
        """Fit the ensemble on the materialized output of `build_samples`.

        Minimizes the summed log loss plus an L2 penalty of half the sum of squared coefficients.
        """
        model_names = (
            train_df.select(explode("inputs.model_name"))
            .distinct()
            .take(MAX_MODELS + 1)
        )
        if len(model_names) > MAX_MODELS:
            raise ValueError(f"an ensemble combines at most {MAX_MODELS} models")
        best = cls(
            tuple(sorted(name for (name,) in model_names)),
            np.zeros(len(model_names) + 1),
        )
        loss, step = best._loss_and_step(train_df)
        for _ in range(_MAX_ITERATIONS):
            candidate = cls(best.models, best.coefficients + step)
            if np.abs(step).max() < _MIN_STEP_SIZE:
                return candidate
            candidate_loss, next_step = candidate._loss_and_step(train_df)
            if candidate_loss <= loss * (1 + _LOSS_TOLERANCE):
                best = candidate
                loss = candidate_loss
                step = next_step
            else:
                step = step / 2
        raise RuntimeError(
            f"the ensemble's weights did not settle in {_MAX_ITERATIONS} steps"
        )

    def probability(self) -> Column:
        """Return the combined probability of a price increase for each `build_samples` row."""
        return 1 / (1 + exp(-self._margin(self._terms())))

    def _terms(self) -> Column:
        """Return the coefficient index (`place`) and `value` of each input and the intercept."""
        models = lit(list(self.models)).cast("array<string>")

        def build_term(index: Column, value: Column) -> Column:
            return struct(index.cast("int").alias("place"), value.alias("value"))

        input_terms = transform(
            "inputs",
            lambda x: build_term(array_position(models, x.model_name), x.value),
        )
        return array_append(
            F.filter(input_terms, lambda x: x.place > 0), build_term(lit(0), lit(1.0))
        )

    def _margin(self, terms: Column) -> Column:
        weights = lit(self.coefficients.tolist())
        return aggregate(
            terms, lit(0.0), lambda acc, x: acc + get(weights, x.place) * x.value
        )

    def _loss_and_step(self, train_df: DataFrame) -> tuple[float, np.ndarray]:
        """Compute the regularized loss and the Newton step in a single pass.

        Collects at most one row per pair of coefficients to the driver.
        """
        z, p = col("z"), 1 / (1 + exp(-col("z")))
        log_loss = greatest(z, lit(0.0)) + log1p(exp(-F.abs(z))) - z * col("target")
        sums = (
            train_df.select("target", self._terms().alias("terms"))
            .withColumn("z", self._margin(col("terms")))
            .select("*", inline("terms").alias("row", "x"))
            .select("*", inline("terms").alias("column", "y"))
            .groupBy("row", "column")
            .agg(
                F.sum(log_loss).alias("loss"),
                F.sum((p - col("target")) * col("x")).alias("slope"),
                F.sum(p * (1 - p) * col("x") * col("y")).alias("curvature"),
            )
            .toArrow()
        )
        loss, gradient, hessian = totals = np.zeros((3, *2 * self.coefficients.shape))
        row_indices, column_indices, *values = (
            column.to_numpy() for column in sums.columns
        )
        totals[:, row_indices, column_indices] = values
        step = -np.linalg.solve(
            hessian + np.eye(len(hessian)), gradient[:, 0] + self.coefficients
        )
        return loss[0, 0] + self.coefficients @ self.coefficients / 2, step
