"""Revenue models on the training table: Ridge, Lasso, folds and feature elimination.

Ridge and Lasso need only sufficient statistics. One pass over the training rows sums
``z zᵀ`` for ``z = [1, x, y]`` per fold on the executors (NumPy inside each task, partial
sums combined by a Spark aggregate); the driver receives one ``(p + 2)²`` summary per fold
and never the rows. Any training set that is a union of folds is the sum of their
summaries, so every fold's fit and every elimination round is a small dense solve.
Scores go back to the executors: fitted weights are broadcast and residuals are summed
with built-in array expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ordering import contiguous_folds, positions

RIDGE_ALPHA = 1.0
LASSO_ALPHA = 0.1


@dataclass
class Moments:
    """Sums over a set of rows: count, Σx, Σy, Σxxᵀ, Σxy and Σy²."""

    gram: np.ndarray  # (p + 2) x (p + 2) Gram matrix of [1, x, y]

    @property
    def p(self) -> int:
        return self.gram.shape[0] - 2

    @property
    def n(self) -> float:
        return float(self.gram[0, 0])

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.gram + other.gram)

    def centred(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Means of x, mean of y, centred Σ(x - x̄)(x - x̄)ᵀ and Σ(x - x̄)(y - ȳ)."""
        g, n, p = self.gram, self.n, self.p
        sx, sy = g[0, 1 : p + 1], g[0, p + 1]
        xbar, ybar = sx / n, sy / n
        cxx = g[1 : p + 1, 1 : p + 1] - n * np.outer(xbar, xbar)
        cxy = g[1 : p + 1, p + 1] - n * xbar * ybar
        return xbar, ybar, cxx, cxy


@dataclass
class Fit:
    """Coefficients in the units of the features, and the intercept."""

    weights: np.ndarray
    intercept: float


def with_folds(train: DataFrame, k: int = 5) -> tuple[DataFrame, int]:
    """Add ``fold`` (1..k): contiguous, unshuffled folds in city order."""
    placed, n = positions(train, "city")
    folded = train.join(placed, "city").withColumn("fold", contiguous_folds("position", n, k))
    return folded.drop("position"), n


def fold_moments(folded: DataFrame, p: int) -> dict[int, Moments]:
    """Per-fold Gram matrices of ``[1, features, label]``, summed on the executors."""
    size = p + 2
    upper = np.triu_indices(size)

    def partial(batches):
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["features"].to_numpy()).astype(float)
            z = np.column_stack([np.ones(len(pdf)), x, pdf["label"].to_numpy(float)])
            for fold, idx in pdf.groupby("fold").indices.items():
                zf = z[idx]
                acc[int(fold)] = acc.get(int(fold), 0) + zf.T @ zf
        for fold, g in acc.items():
            yield pd.DataFrame(
                {"fold": fold, "i": upper[0], "j": upper[1], "s": g[upper]}
            )

    sums = (
        folded.select("fold", "features", "label")
        .mapInPandas(partial, "fold int, i int, j int, s double")
        .groupBy("fold", "i", "j")
        .agg(F.sum("s").alias("s"))
        .collect()
    )
    grams: dict[int, np.ndarray] = {}
    for r in sums:
        g = grams.setdefault(r["fold"], np.zeros((size, size)))
        g[r["i"], r["j"]] = r["s"]
        g[r["j"], r["i"]] = r["s"]
    return {fold: Moments(g) for fold, g in grams.items()}


def _scaled(m: Moments, active: np.ndarray):
    xbar, ybar, cxx, cxy = m.centred()
    diag = np.clip(np.diag(cxx), 0.0, None)
    scale = np.sqrt(diag)
    # A feature constant on these rows has no spread and gets coefficient 0.
    tiny = 1e-12 * np.maximum(np.diag(m.gram)[1 : m.p + 1], 1e-300)
    usable = active & (diag > tiny)
    idx = np.flatnonzero(usable)
    s = scale[idx]
    g = cxx[np.ix_(idx, idx)] / np.outer(s, s)
    q = cxy[idx] / s
    return xbar, ybar, idx, s, g, q


def _finish(m: Moments, xbar, ybar, idx, s, v) -> Fit:
    w = np.zeros(m.p)
    w[idx] = v / s
    return Fit(w, float(ybar - xbar @ w))


def ridge(
    m: Moments, active: np.ndarray | None = None, alpha: float = RIDGE_ALPHA, near: Fit | None = None
) -> Fit:
    """Minimise Σ(yc - Xc w)² + alpha Σ (s_j w_j)², s_j the column norm of centred x_j.

    ``near`` is not used: one solve gives the fit.
    """
    active = np.ones(m.p, bool) if active is None else active
    xbar, ybar, idx, s, g, q = _scaled(m, active)
    v = np.linalg.solve(g + alpha * np.eye(len(idx)), q) if len(idx) else np.zeros(0)
    return _finish(m, xbar, ybar, idx, s, v)


def lasso(
    m: Moments, active: np.ndarray | None = None, alpha: float = LASSO_ALPHA, near: Fit | None = None
) -> Fit:
    """Minimise (1/2n) Σ(yc - Xc w)² + alpha Σ s_j |w_j| exactly.

    In scaled coordinates ``v = s w`` this is ``½ vᵀGv - qᵀv + λ|v|₁`` with ``λ = n·alpha``.
    The solution path in λ is piecewise linear; it is followed exactly from the largest
    useful λ down to the requested one, adding a feature when its correlation with the
    residual reaches the bound and dropping one when its coefficient returns to zero.
    This also covers more features than rows, where the active set stays within rank.

    ``near`` is a fit of almost the same features. Its signs usually still hold, and then one solve takes the
    place of the path.
    """
    active = np.ones(m.p, bool) if active is None else active
    xbar, ybar, idx, s, g, q = _scaled(m, active)
    v = None if near is None else _lasso_with_signs(g, q, m.n * alpha, np.sign(near.weights[idx]))
    if v is None:
        v = _lasso_path(g, q, m.n * alpha)
    return _finish(m, xbar, ybar, idx, s, v)


def _lasso_with_signs(g: np.ndarray, q: np.ndarray, lam: float, sign: np.ndarray, tries: int = 10) -> np.ndarray | None:
    """The optimum if its signs are close to ``sign``: signs that don't hold are corrected a few times.

    A result fulfils the optimality conditions; None if none of the tries does.
    """
    for _ in range(tries):
        act = np.flatnonzero(sign)
        v = np.zeros(len(q))
        try:
            v[act] = np.linalg.solve(g[np.ix_(act, act)], q[act] - lam * sign[act])
        except np.linalg.LinAlgError:
            return None
        slope = q - g @ v
        wrong = act[v[act] * sign[act] <= 0]
        missing = np.flatnonzero((sign == 0) & (np.abs(slope) > lam * (1 + 1e-10)))
        if not len(wrong) and not len(missing):
            return v if np.allclose(slope[act], lam * sign[act], rtol=0, atol=1e-9 * np.abs(q).max()) else None
        sign = sign.copy()
        sign[wrong] = 0
        sign[missing] = np.sign(slope[missing])
    return None


def _lasso_path(g: np.ndarray, q: np.ndarray, lam: float, max_steps: int = 100_000):
    k = len(q)
    v = np.zeros(k)
    if k == 0:
        return v
    c = q.copy()  # correlations with the residual: q - G v
    level = float(np.max(np.abs(c)))
    if level <= lam:
        return v
    first = int(np.argmax(np.abs(c)))
    act = [first]
    sign = np.zeros(k)
    sign[first] = np.sign(c[first])
    eps = 1e-12
    for _ in range(max_steps):
        ga = g[np.ix_(act, act)]
        direction = np.linalg.lstsq(ga, sign[act], rcond=None)[0]
        rate = g[:, act] @ direction
        best, kind, who = level - lam, "stop", -1
        inactive = np.ones(k, bool)
        inactive[act] = False
        out = np.flatnonzero(inactive)
        for gap, speed in ((level - c[out], 1.0 - rate[out]), (level + c[out], 1.0 + rate[out])):
            step = np.divide(gap, speed, out=np.full(len(out), np.inf), where=speed > eps)
            step[step <= eps] = np.inf
            if len(step) and step.min() < best:
                best, kind, who = float(step.min()), "join", int(out[step.argmin()])
        for pos, j in enumerate(act):
            if direction[pos] != 0.0:
                step = -v[j] / direction[pos]
                if eps < step < best:
                    best, kind, who = step, "drop", j
        v[act] += best * direction
        c -= best * rate
        level -= best
        if kind == "stop":
            return v
        if kind == "join":
            act.append(who)
            sign[who] = np.sign(c[who])
        else:
            act.remove(who)
            v[who] = 0.0
            sign[who] = 0.0
    raise RuntimeError("lasso path did not reach the requested penalty")


Solver = Callable[..., Fit]
SOLVERS: dict[str, Solver] = {"ridge": ridge, "lasso": lasso}


def weakest(active: np.ndarray, fit: Fit) -> int:
    """The active feature with the smallest squared coefficient, ties to the smaller name."""
    squared = np.where(active, fit.weights**2, np.inf)
    return int(squared.argmin())


def elimination_path(m: Moments, solver: Solver) -> Iterator[tuple[np.ndarray, Fit]]:
    """Fits on all features, then without the weakest, and so on down to one; with each fit's features."""
    active, fit = np.ones(m.p, bool), None
    while active.any():
        fit = solver(m, active, near=fit)
        yield active.copy(), fit
        active[weakest(active, fit)] = False


def r2_from_moments(m: Moments, fit: Fit) -> float | None:
    """R² of a fit on the rows that ``m`` sums up; None if all their labels are equal."""
    xbar, ybar, cxx, cxy = m.centred()
    total = float(m.gram[-1, -1] - m.n * ybar**2)
    if total <= 1e-12 * m.gram[-1, -1]:
        return None
    w, missed = fit.weights, ybar - fit.intercept - xbar @ fit.weights
    return 1.0 - float(total - 2 * w @ cxy + w @ cxx @ w + m.n * missed**2) / total


def eliminate(
    m: Moments, solver: Solver, keep: int
) -> tuple[np.ndarray, np.ndarray]:
    """Recursive feature elimination down to ``keep`` features.

    Refit on the remaining features and drop the one with the smallest squared
    coefficient (ties to the earlier, i.e. smaller, name). Returns the kept mask and the
    rank of every feature: 1 when kept, 2 for the last one removed, and so on upwards.
    """
    p = m.p
    active, order = np.ones(p, bool), []
    for active, fit in elimination_path(m, solver):
        if active.sum() <= keep:
            break
        order.append(weakest(active, fit))
    rank = np.ones(p, int)
    for step, feature in enumerate(order):
        rank[feature] = 1 + len(order) - step
    return active, rank


def score(folded: DataFrame, fits: list[tuple[str, int, Fit]]) -> DataFrame:
    """R² of each (model, fold) fit on its evaluation rows: fold 0 means every row.

    Fits are a short list (models times folds); they are broadcast and joined on the
    evaluation fold, each row taking part once for fold 0 and once for its own fold.
    """
    spark = folded.sparkSession
    table = spark.createDataFrame(
        [(name, fold, float(f.intercept), [float(x) for x in f.weights]) for name, fold, f in fits],
        "model string, eval_fold int, intercept double, weights array<double>",
    )
    rows = folded.select(
        "features", "label", F.explode(F.array(F.lit(0), F.col("fold"))).alias("eval_fold")
    )
    pred = F.col("intercept") + F.aggregate(
        F.zip_with("features", "weights", lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b
    )
    scored = rows.join(F.broadcast(table), "eval_fold").withColumn("err", F.col("label") - pred)
    sums = scored.groupBy("model", "eval_fold").agg(
        F.sum(F.col("err") * F.col("err")).alias("sse"),
        (F.var_pop("label") * F.count(F.lit(1))).alias("sst"),
    )
    return sums.select(
        "model",
        F.col("eval_fold").cast("int").alias("fold"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"),
    )


def prediction(fit: Fit, features: str = "features") -> Column:
    """What a fit predicts for a row of features."""
    w = F.array(*[F.lit(float(x)) for x in fit.weights])
    return F.lit(float(fit.intercept)) + F.aggregate(
        F.zip_with(features, w, lambda x, c: x * c), F.lit(0.0), lambda a, b: a + b
    )


def predictions(train: DataFrame, fit: Fit) -> DataFrame:
    """Prediction and residual per city for one fit."""
    return train.select("city", "label", prediction(fit).alias("prediction")).withColumn(
        "residual", F.col("label") - F.col("prediction")
    )


def coefficient_table(names: list[str], fit: Fit) -> list[tuple[str, float]]:
    """(term, coefficient) rows, features first and then '(intercept)'."""
    return [*zip(names, map(float, fit.weights)), ("(intercept)", float(fit.intercept))]
