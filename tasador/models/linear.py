"""Least squares, ridge, lasso and elastic net, fitted from a single aggregation.

Means and covariances are sufficient statistics for these models. Spark computes them per fold in one pass; each
combination of hyperparameters and fold then reduces to a system with one equation per feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tasador.functions.literals import quoted
from tasador.models.model_set import LINEAR, ModelSet, PriceModel
from tasador.models.record import FitCache
from tasador.models.training import FitSpec, InsufficientRowsError, TrainingSet
from tasador.steps import Fitter

STRIP_WIDTH = 12
MAX_SWEEPS = 5_000
TOLERANCE = 1e-13
# Directions with less than this fraction of the largest variance are treated as exactly collinear.
COLLINEARITY_TOLERANCE = 1e-11


class Moments(NamedTuple):
    """Row count, means, population covariances and ranges of the features, with the label as the last entry."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def pooled(cls, parts: Sequence[Moments]) -> Moments:
        if not parts:
            raise InsufficientRowsError("There are no rows to fit a model on.")
        n = sum(part.n for part in parts)
        mean = sum(part.mean * (part.n / n) for part in parts)
        covariance = sum(
            (p.covariance + np.outer(p.mean - mean, p.mean - mean)) * (p.n / n)
            for p in parts
        )
        return cls(
            n,
            mean,
            covariance,
            np.min([p.low for p in parts], axis=0),
            np.max([p.high for p in parts], axis=0),
        )


def fold_moments(data: TrainingSet, folds: int = 1) -> dict[int, Moments]:
    """Compute the moments of every non-empty fold.

    Each aggregation group yields up to ``STRIP_WIDTH`` entries of one covariance matrix row, which keeps Spark's
    generated code small regardless of the number of features.
    """
    columns = [quoted(name) for name in (*data.features, "label")]
    num_columns = len(columns)
    strips = ", ".join(
        f"struct({row}, {start})"
        for row in range(num_columns)
        for start in range(0, num_columns, STRIP_WIDTH)
    )
    covariances = (
        f"covar_pop(cells[row], get(cells, first + {offset}))"
        for offset in range(min(num_columns, STRIP_WIDTH))
    )
    agg_exprs = (
        "count(*) AS n",
        "avg(cells[row]) AS mean",
        f"array_compact(array({', '.join(covariances)})) AS strip",
        "min(cells[row]) AS low",
        "max(cells[row]) AS high",
    )
    stats_df = (
        data.with_folds(folds)
        .selectExpr("fold", f"array({', '.join(columns)}) AS cells")
        .selectExpr("*", f"inline(array({strips})) AS (row, first)")
        .groupBy("fold", "row", "first")
        .agg(*map(F.expr, agg_exprs))
    )

    def build_moments(rows: Sequence[Row]) -> Moments:
        mean, low, high = np.transpose(
            [(row.mean, row.low, row.high) for row in rows if row.first == 0]
        )
        return Moments(
            rows[0].n,
            mean,
            np.concatenate([row.strip for row in rows]).reshape(
                num_columns, num_columns
            ),
            low,
            high,
        )

    return {
        fold: build_moments(list(rows))
        for fold, rows in groupby(sorted(stats_df.collect()), lambda row: row.fold)
    }


class LinearSolution(NamedTuple):
    """The coefficients of a linear fit and the objective value they attain."""

    intercept: float
    weights: list[float]
    objective: float

    def as_model(self, name: str, features: Sequence[str]) -> PriceModel:
        return PriceModel(
            name, LINEAR, self.intercept, dict(zip(features, self.weights))
        )


def _coordinate_descent(
    gram: np.ndarray, target: np.ndarray, l1_penalty: np.ndarray
) -> np.ndarray:
    """Run coordinate descent with soft thresholding (Friedman, Hastie and Tibshirani 2010)."""
    weights = np.zeros(len(target))
    for _ in range(MAX_SWEEPS):
        previous_weights = weights.copy()
        for j, row in enumerate(gram):
            rho = target[j] - row @ weights + row[j] * weights[j]
            weights[j] = (rho - np.clip(rho, -l1_penalty[j], l1_penalty[j])) / row[j]
        if (
            np.abs(weights - previous_weights).max()
            <= TOLERANCE * np.abs(weights).max()
        ):
            break
    return weights


def solve(
    moments: Moments, alpha: float = 0.0, l1_ratio: float | None = None
) -> LinearSolution:
    """Minimise the penalised squared error with an unpenalised intercept. Constant features get weight 0.

    Without ``l1_ratio`` this is ridge, SSE + alpha * sum(w^2), which is least squares at alpha 0. With it, this is the
    elastic net, SSE / 2n + alpha * (l1_ratio * sum(|w|) + (1 - l1_ratio) / 2 * sum(w^2)), which is lasso at l1_ratio 1.
    The ``objective`` is always reported on the elastic net scale.
    """
    l1, l2 = (
        (0.0, alpha / moments.n)
        if l1_ratio is None
        else (alpha * l1_ratio, alpha * (1 - l1_ratio))
    )
    weights = np.zeros(len(moments.mean) - 1)
    non_constant = np.flatnonzero(
        ((moments.low < moments.high) & (moments.covariance.diagonal() > 0))[:-1]
    )
    if non_constant.size:
        # Standardise to unit variance so that features on very different scales are solved with equal precision.
        scale = np.sqrt(moments.covariance.diagonal()[non_constant])
        gram = moments.covariance[np.ix_(non_constant, non_constant)] / np.outer(
            scale, scale
        ) + np.diag(l2 / scale**2)
        target = moments.covariance[non_constant, -1] / scale
        if l1:
            weights[non_constant] = (
                _coordinate_descent(gram, target, l1 / scale) / scale
            )
        else:
            weights[non_constant] = (
                np.linalg.lstsq(
                    gram, target, rcond=None if l2 else COLLINEARITY_TOLERANCE
                )[0]
                / scale
            )
    residual_coefs = np.append(-weights, 1.0)
    objective = (
        residual_coefs @ moments.covariance @ residual_coefs + l2 * weights @ weights
    ) / 2 + l1 * np.abs(weights).sum()
    return LinearSolution(
        float(residual_coefs @ moments.mean), weights.tolist(), float(objective)
    )


def _cached_fold_moments(data: TrainingSet, folds: int) -> dict[int, Moments]:
    """Return :func:`fold_moments`, which determine every linear fit, reusing an earlier run's cached result if any."""
    cache = FitCache(data, folds)
    cache_key = {"family": LINEAR, "folds": folds}
    if not (entry := cache.get(cache_key)):
        computed = fold_moments(data, folds).items()
        entry = cache.put(
            cache_key,
            moments=[
                [fold, n, *(array.tolist() for array in arrays)]
                for fold, (n, *arrays) in computed
            ],
        )
    return {
        fold: Moments(n, *map(np.array, stats)) for fold, n, *stats in entry["moments"]
    }


def fit_linear(data: TrainingSet, fits: Sequence[FitSpec], folds: int = 1) -> ModelSet:
    """Fit one linear model per spec. Each spec's ``setting`` holds the keyword arguments for :func:`solve`."""
    moments_by_fold = (_cached_fold_moments if data.record else fold_moments)(
        data, folds
    )
    models = []
    for fit in fits:
        moments = Moments.pooled(
            [stats for fold, stats in moments_by_fold.items() if fold != fit.held_out]
        )
        models.append(solve(moments, **fit.setting).as_model(fit.name, data.features))
    return ModelSet(data.features, models)


@dataclass(eq=False)
class Ridge(Fitter):
    """Ridge regression on the log price, as the final pipeline stage. Empty input yields an untrained model."""

    features: Sequence[str]
    alpha: float = 1.0
    name: str = "ridge"

    def _fit(self, df: DataFrame) -> ModelSet:
        try:
            fitted = fit_linear(
                TrainingSet(df, self.features),
                [FitSpec(self.name, {"alpha": self.alpha})],
            )
        except InsufficientRowsError:
            return ModelSet.untrained(self.name, self.features)
        return fitted.with_models(
            model._replace(deployed=True) for model in fitted.models
        )
