"""Logistic regression with balanced classes, fitted by Newton's method.

Every step is one aggregation: the cluster adds up the loss, its gradient and its second derivatives
over all rows, and a system of equations with one unknown per feature gives the next coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 0.005  # weight of the sum of the squared coefficients
MOST_STEPS = 50


def balanced_rows(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame | None:
    """``x`` (1 and the standardized features), ``y`` and ``weight`` of every row; None unless both labels occur.

    Mean and population deviation are those of all rows; a zero deviation divides by 1.
    """
    real = [F.col(f).cast("double") for f in features]
    moments = rows.agg(
        F.count("*"), F.count_if(F.col(label) == 1), *[m(x) for x in real for m in (F.avg, F.stddev_pop)]).first()
    n, ones = moments[:2]
    if not 0 < ones < n:
        return None
    scaled = [(x - F.lit(moments[2 + 2 * i])) / F.lit(moments[3 + 2 * i] or 1.0) for i, x in enumerate(real)]
    weight = F.when(F.col(label) == 1, n / (2 * ones)).otherwise(n / (2 * (n - ones)))
    return rows.select(F.array(F.lit(1.0), *scaled).alias("x"), (F.col(label) == 1).cast("double").alias("y"), weight.alias("weight"))


def derivatives(rows: DataFrame, beta: np.ndarray, penalty: float = PENALTY) -> tuple[float, np.ndarray, np.ndarray]:
    """The penalized mean loss at ``beta``, its gradient and its second derivatives."""
    k = len(beta)
    x = [F.col("x")[i] for i in range(k)]
    z = sum((b * v for b, v in zip(beta.tolist(), x)), F.lit(0.0))
    p = 1 / (1 + F.exp(-F.col("z")))
    # log(1 + e^z) without overflow
    loss = F.greatest("z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("z"))) - F.col("y") * F.col("z")
    w = F.col("weight")
    told = rows.select("x", "y", "weight", z.alias("z"))
    sums = told.agg(
        F.avg(w * loss), *[F.avg(w * (p - F.col("y")) * v) for v in x],
        *[F.avg(w * p * (1 - p) * x[i] * x[j]) for i in range(k) for j in range(i, k)]).first()
    shrunk = np.append(0.0, beta[1:])  # the intercept isn't penalized
    second = np.zeros((k, k))
    second[np.triu_indices(k)] = sums[1 + k :]
    second += np.triu(second, 1).T + 2 * penalty * np.diag(np.append(0.0, np.ones(k - 1)))
    return sums[0] + penalty * float(shrunk @ shrunk), np.array(sums[1 : 1 + k]) + 2 * penalty * shrunk, second


def fit_logistic(rows: DataFrame, penalty: float = PENALTY) -> np.ndarray:
    """Intercept and coefficients that minimize the penalized loss over :func:`balanced_rows`; the minimum is unique."""
    width = rows.select(F.size("x")).first()[0]
    beta = np.zeros(width)
    loss, gradient, second = derivatives(rows, beta, penalty)
    for _ in range(MOST_STEPS):
        if np.abs(gradient).max() < 1e-12:
            break
        step = np.linalg.solve(second, gradient)
        new = derivatives(rows, beta - step, penalty)
        while new[0] > loss + 1e-12 and np.abs(step).max() > 1e-12:  # too far
            step = step / 2
            new = derivatives(rows, beta - step, penalty)
        beta, (loss, gradient, second) = beta - step, new
        if np.abs(step).max() < 1e-12:
            break
    return beta
