"""Many logistic regressions at once, one per group, by Newton's method on Spark.

Each iteration is a single grouped aggregation: the executors sum the
gradient, the Hessian and the log-likelihood per group; only those few
numbers per group reach the driver, which solves the small systems. No group
is ever gathered into one task, so a group holding every row is fine.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class _State:
    beta: np.ndarray
    prev_beta: np.ndarray | None = None
    prev_ll: float = -math.inf
    step: float = 1.0
    done: bool = False
    finite: bool = True
    iterations: int = 0
    flat: int = 0


#: Steps in a row that move the coefficients but no longer raise the likelihood, after which
#: it has no finite maximum: towards a finite one, such steps shrink at once.
FLAT_STEPS = 4


def _sums(data: DataFrame, coefs: DataFrame, group: str, features: Sequence[str]) -> dict:
    n = F.col("n")
    x = [F.lit(1.0), *[F.col(f) for f in features]]
    eta = sum((F.col(f"b{i}") * v for i, v in enumerate(x[1:], 1)), F.col("b0"))
    p = 1.0 / (1.0 + F.exp(-eta))
    w = n * p * (1.0 - p)
    r = n * (F.col("y") - p)
    # log-likelihood written with log1p(exp(-|eta|)) so it never overflows
    ll = n * (F.col("y") * eta - (F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))))
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    agg = data.join(coefs, group).groupBy(group).agg(  # one coefficient row per group still being fitted
        F.sum(n).alias("n"), *[F.sum(r * v).alias(f"g{i}") for i, v in enumerate(x)],
        *[F.sum(w * x[i] * x[j]).alias(f"h{i}_{j}") for i, j in pairs], F.sum(ll).alias("ll"),
        F.sum(F.when((p >= 0.5) == (F.col("y") == 1.0), n).otherwise(0)).alias("hits"))
    return {r[group]: r for r in agg.collect()}


def fit_logistic_by_group(data: DataFrame, group: str, features: Sequence[str] = ("x1", "x2"), max_iter: int = 200,
                          tol: float = 1e-6, max_coef: float = 1e6) -> DataFrame:
    """Unpenalised logistic fit of ``y`` on the columns ``features`` for every ``group``.

    ``data`` holds the group, the features and ``y`` with no NULLs. Identical rows are
    first collapsed into one weighted row (the likelihood is unchanged), so
    each iteration reads at most one row per distinct combination; with
    bounded feature domains that no longer grows with the number of rows. Returns the group,
    ``intercept, coef1, coef2, …, rows, score, loss, iterations, finite``. Newton steps converge quadratically, so
    once a step is below ``tol`` (relative) the coefficients after it are
    accurate to about ``tol`` squared. A group whose likelihood has no finite
    maximum (separable outcomes, one outcome only, a flat feature) is reported
    with ``finite = false``. Raises ``ArithmeticError`` if any other group has
    not converged after ``max_iter`` evaluations.
    """
    spark = data.sparkSession
    parts = spark.sparkContext.defaultParallelism
    data = (data.groupBy(group, *features, "y").agg(F.count(F.lit(1)).cast("double").alias("n"))
            .coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK))
    # Start each group at the log-odds of its mean outcome (the best
    # intercept-only model); that saves about one Newton step.
    starts = data.groupBy(group).agg((F.sum(F.col("n") * F.col("y")) / F.sum("n")).alias("m")).collect()
    states = {}
    for r in starts:
        m = min(max(r["m"], 1e-6), 1 - 1e-6)
        states[r[group]] = _State(beta=np.array([math.log(m / (1 - m)), *[0.0] * len(features)]))
    width = len(features) + 1
    schema = f"`{group}` string, " + ", ".join(f"b{i} double" for i in range(width))
    for _ in range(max_iter):
        active = [g for g, s in states.items() if not s.done]
        if not active:
            break
        coefs = spark.createDataFrame([(g, *map(float, states[g].beta)) for g in active], schema)
        sums = _sums(data, coefs, group, features)
        for g in active:
            s = states[g]
            s.iterations += 1
            row = sums.get(g)
            if row is None:
                s.done, s.finite = True, False
                continue
            ll = row["ll"]
            if s.prev_beta is not None and ll < s.prev_ll - 1e-12 * max(1.0, abs(s.prev_ll)):
                # The step overshot: go back halfway and evaluate again.
                s.step /= 2.0
                s.beta = s.prev_beta + (s.beta - s.prev_beta) / 2.0
                if s.step < 1e-8:
                    s.done, s.finite = True, False
                continue
            gain = ll - s.prev_ll
            s.flat = s.flat + 1 if gain <= 1e-9 + 1e-12 * abs(ll) else 0
            grad = np.array([row[f"g{i}"] for i in range(width)])
            hess = np.array([[row[f"h{min(i, j)}_{max(i, j)}"] for j in range(width)] for i in range(width)])
            try:
                delta = np.linalg.solve(hess, grad)
            except np.linalg.LinAlgError:
                s.done, s.finite = True, False
                continue
            if not np.all(np.isfinite(delta)):
                s.done, s.finite = True, False
                continue
            s.prev_beta, s.prev_ll, s.step = s.beta.copy(), ll, 1.0
            s.beta = s.beta + delta
            if np.max(np.abs(s.beta)) > max_coef:
                s.done, s.finite = True, False
            elif np.max(np.abs(delta)) <= tol * max(1.0, float(np.max(np.abs(s.beta)))):
                s.done = True
            elif s.flat >= FLAT_STEPS:
                s.done, s.finite = True, False
    final = [g for g, s in states.items() if s.done and s.finite]
    unconverged = [g for g, s in states.items() if not s.done]
    if unconverged:
        data.unpersist()
        raise ArithmeticError(f"no convergence after {max_iter} steps: {unconverged}")
    rows = []
    if final:
        coefs = spark.createDataFrame([(g, *map(float, states[g].beta)) for g in final], schema)
        sums = _sums(data, coefs, group, features)
        for g in final:
            r = sums[g]
            n = r["n"]
            rows.append((g, *map(float, states[g].beta), int(n), float(r["hits"]) / n, -r["ll"] / n,
                         states[g].iterations, True))
    for g, s in states.items():
        if not s.finite:
            rows.append((g, *[None] * (width + 3), s.iterations, False))
    data.unpersist()
    coefficients = ", ".join(["intercept double", *[f"coef{i} double" for i in range(1, width)]])
    out_schema = f"`{group}` string, {coefficients}, rows bigint, score double, loss double, iterations int, finite boolean"
    return spark.createDataFrame(rows, out_schema)
