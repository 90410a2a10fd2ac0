"""Support vector regression trained in the primal, with passes over the data on executors.

The objective is ``½|w|² + C Σ max(0, |y - b - x·w| - ε)``. Its loss is not smooth, so it
is replaced by a Huber-like version whose kink is rounded over a width ``h``; Newton steps
on the smoothed objective converge in a few passes, and ``h`` is shrunk geometrically
until the rounded zone is far below the label scale (Chapelle, "Training a Support Vector
Machine in the Primal", 2007).

Only rows near a kink decide where the optimum is. A row far from both stays on its side of them, where its
loss is a straight line, so all far rows together are one sum. The steps therefore run on the nearest rows and
that sum, one task per model being trained (the full data and every fold's complement). A pass over all rows then
tells whether any far row has changed sides: if none has, the fit is the optimum over all rows; otherwise the
nearest rows are chosen anew (Portnoy and Koenker, "The Gaussian Hare and the Laplacian Tortoise", 1997).
Should that not settle, every Newton step is a pass over all rows, whose partial gradients and Hessians a Spark
aggregate sums.

The Gaussian kernel is approximated with Nyström features built from landmark cities
picked by a hash of their name (Williams and Seeger, 2001); with every city a landmark the
kernel is represented exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from marquee.operators.models import Fit
from marquee.session import ship_package

C_DEFAULT = 1.0
EPSILON_DEFAULT = 0.2
#: Width of the rounded kink, relative to the labels' spread, at which a warm start begins.
WARM = 1e-4
#: Rows nearest to a kink that one task holds to train a model.
NEAREST_ROWS = 20_000
#: How often the nearest rows are chosen anew before all rows take part in every step.
CHOICES = 10
#: Newton steps on the nearest rows.
MOST_STEPS = 1_000
#: What an objective may exceed its lower bound by, relative to it.
PROVEN = 1e-8


@dataclass
class Spec:
    """One model to train: rows outside ``without`` (all rows when None), some features."""

    key: object
    without: int | None
    active: np.ndarray
    theta: np.ndarray = field(default=None)  # w (p) then b
    trial: np.ndarray = field(default=None)
    objective: float = np.inf
    grad: np.ndarray = field(default=None)
    hess: np.ndarray = field(default=None)
    damping: float = 1e-6
    settled: bool = False
    done: bool = False
    seen_from: np.ndarray = field(default=None)  # theta by which rows were told near or far
    width: float = np.inf  # how far from a kink near rows are, at most

    def propose(self, p: int) -> None:
        """Damped Newton step from the stored gradient and Hessian at ``theta``."""
        idx = np.append(np.flatnonzero(self.active), p)
        h = self.hess[np.ix_(idx, idx)]
        scale = np.maximum(np.diag(h), 1.0)
        step = np.linalg.solve(h + self.damping * np.diag(scale), -self.grad[idx])
        full = np.zeros(p + 1)
        full[idx] = step
        self.trial = self.theta + full
        self.settled = np.abs(full).max() <= 1e-11 * (1.0 + np.abs(self.theta).max())


def _smoothed(z: np.ndarray, y: np.ndarray, theta: np.ndarray, h: float, c: float, eps: float):
    """Smoothed loss of the rows ``z`` (features and a one), its gradient and its Hessian."""
    r = y - z @ theta
    u = np.abs(r) - eps
    loss = np.where(u <= 0, 0.0, np.where(u < h, u * u / (2 * h), u - h / 2))
    slope = np.sign(r) * np.clip(u / h, 0.0, 1.0)
    zz = z[(u > 0) & (u < h)]
    return c * loss.sum(), -c * (z.T @ slope), (c / h) * (zz.T @ zz)


def _pass(folded: DataFrame, specs: list[Spec], h: float, c: float, eps: float, p: int):
    """Smoothed objective, gradient and Hessian of the loss part at each spec's trial point."""
    thetas = np.array([s.trial for s in specs])
    excluded = [(-1 if s.without is None else s.without) for s in specs]
    size = p + 1
    upper = np.triu_indices(size)

    def partial(batches):
        acc = None
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["features"].to_numpy()).astype(float)
            z = np.column_stack([x, np.ones(len(pdf))])
            y = pdf["label"].to_numpy(float)
            fold = pdf["fold"].to_numpy()
            if acc is None:
                acc = [[0.0, np.zeros(size), np.zeros((size, size))] for _ in thetas]
            for k, theta in enumerate(thetas):
                rows = fold != excluded[k]
                zk, yk = z[rows], y[rows]
                for total, part in enumerate(_smoothed(zk, yk, theta, h, c, eps)):
                    acc[k][total] += part
        if acc is None:
            return
        for k, (loss, grad, hess) in enumerate(acc):
            yield pd.DataFrame({"m": k, "i": -1, "j": -1, "s": [loss]})
            yield pd.DataFrame({"m": k, "i": np.arange(size), "j": -1, "s": grad})
            yield pd.DataFrame({"m": k, "i": upper[0], "j": upper[1], "s": hess[upper]})

    # Spark adds up the tasks' partial sums, so (p + 1)² / 2 numbers per model reach the driver
    # however many tasks there are.
    rows = (
        folded.select("features", "label", "fold")
        .mapInPandas(partial, "m int, i int, j int, s double")
        .groupBy("m", "i", "j")
        .agg(F.sum("s").alias("s"))
        .toPandas()
    )
    out = [[0.0, np.zeros(size), np.zeros((size, size))] for _ in specs]
    for k, part in rows.groupby("m"):
        loss = part[part["i"] == -1]["s"].sum()
        grads = part[(part["i"] >= 0) & (part["j"] == -1)].groupby("i")["s"].sum()
        cells = part[part["j"] >= 0].groupby(["i", "j"])["s"].sum()
        out[k][0] = float(loss)
        out[k][1][grads.index.to_numpy()] = grads.to_numpy()
        ii = cells.index.get_level_values(0).to_numpy()
        jj = cells.index.get_level_values(1).to_numpy()
        out[k][2][ii, jj] = cells.to_numpy()
        out[k][2][jj, ii] = cells.to_numpy()
    return out


def _descend(specs: list[Spec], evaluate, p: int, h: float, h_min: float, shrink: float, max_passes: int) -> bool:
    """Newton steps from each spec's theta, at ever sharper losses; whether all of them have converged.

    ``evaluate(specs, h)`` gives the loss part at each trial point. Steps are damped (Levenberg-Marquardt): an
    accepted step lowers the damping, a step that raises the smoothed objective is retried with more damping,
    computed from the stored gradient and Hessian, so only accepted points cost an evaluation.
    """
    for s in specs:
        s.trial = s.theta.copy()
        s.objective, s.done, s.settled, s.damping = np.inf, False, False, 1e-6
    for _ in range(max_passes):
        live = [s for s in specs if not s.done]
        if not live:
            break
        pending = [s for s in live if not s.settled]
        if pending:
            for s, (loss, grad_loss, hess_loss) in zip(pending, evaluate(pending, h)):
                w = s.trial[:p]
                objective = 0.5 * float(w @ w) + loss
                if objective <= s.objective * (1 + 1e-14) or s.objective == np.inf:
                    grad = grad_loss.copy()
                    grad[:p] += w
                    hess = hess_loss.copy()
                    hess[np.arange(p), np.arange(p)] += 1.0
                    s.theta, s.objective, s.grad, s.hess = s.trial.copy(), objective, grad, hess
                    s.damping = max(s.damping / 10.0, 1e-12)
                else:
                    s.damping *= 10.0
                s.propose(p)
                if s.damping > 1e12:
                    s.settled = True
        if all(s.settled for s in live):
            if h <= h_min:
                for s in live:
                    s.done = True
            else:
                h = max(h * shrink, h_min)
                for s in live:
                    s.objective, s.trial, s.settled, s.damping = np.inf, s.theta.copy(), False, 1e-6
    return all(s.done for s in specs)


def _batches(batches, specs: list[Spec]):
    """Per batch and spec: the spec's position, and its rows with a one after the features, and their labels."""
    for batch in batches:
        if batch.num_rows:
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            z = np.column_stack([x, np.ones(batch.num_rows)])
            y, fold = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("label", "fold"))
            for k, s in enumerate(specs):
                rows = slice(None) if s.without is None else fold != s.without
                yield k, s, z[rows], y[rows]


def _fit_nearest(rows: DataFrame, specs: list[Spec], p: int, h: float, h_min: float, shrink: float, c: float, eps: float) -> None:
    """Train each spec in one task, on its rows near a kink and the sum of its far ones."""

    def split(batches):
        for k, s, z, y in _batches(batches, specs):
            r = y - z @ s.seen_from
            near = np.abs(np.abs(r) - eps) <= s.width
            side = np.where(near | (np.abs(r) <= eps), 0.0, np.sign(r))
            far = [*(side @ z), side @ y, np.abs(side).sum()]
            table = np.column_stack([z[near], y[near], np.zeros(near.sum())])
            cells = pa.array(np.vstack([table, far]).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 2) * (p + 3), pa.int32()), cells)
            is_near = pa.array(np.arange(len(table) + 1) < len(table))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(lists), k, np.int32)), is_near, lists], ["m", "near", "row"])

    def train(pdf):
        k, near = int(pdf["m"].iloc[0]), pdf["near"].to_numpy(bool)
        table = np.vstack(pdf["row"].to_numpy())
        z, y, far = table[near, : p + 1], table[near, p + 1], table[~near].sum(0)

        def evaluate(pending, h):
            for s in pending:
                loss, grad, hess = _smoothed(z, y, s.trial, h, c, eps)
                straight = far[p + 1] - far[: p + 1] @ s.trial - (eps + h / 2) * far[p + 2]
                yield loss + c * straight, grad - c * far[: p + 1], hess

        done = _descend([specs[k]], evaluate, p, h, h_min, shrink, MOST_STEPS)
        return pd.DataFrame({"m": [k], "theta": [specs[k].theta], "done": [done]})

    found = (
        rows.select("features", "label", "fold")
        .mapInArrow(split, "m int, near boolean, row array<double>")
        .repartition(4 * len(specs), "m")
        .groupBy("m")
        .applyInPandas(train, "m int, theta array<double>, done boolean")
        .collect()
    )
    for row in found:
        specs[row["m"]].theta, specs[row["m"]].done = np.array(row["theta"]), row["done"]


def _look(folded: DataFrame, specs: list[Spec], h_min: float, eps: float) -> None:
    """Undo ``done`` where a far row has changed sides, and choose each spec's nearest rows from its theta."""

    def partial(batches):
        for k, s, z, y in _batches(batches, specs):
            r = y - z @ s.theta
            u = np.abs(r) - eps
            before = y - z @ s.seen_from
            far, outside = np.abs(np.abs(before) - eps) > s.width, np.abs(before) > eps
            stays = np.where(outside, (u >= h_min) & (np.sign(r) == np.sign(before)), u <= 0)
            # Distances are counted by their size, in steps of a fifth.
            steps, many = np.unique(np.ceil(4 * np.log2(np.maximum(np.abs(u), h_min))), return_counts=True)
            yield pd.DataFrame({"m": k, "step": [*steps, np.nan], "n": [*many, (far & ~stays).sum()]})

    def run(batches):
        for pdf in partial(batches):
            yield pa.RecordBatch.from_pandas(pdf.astype({"m": "int32", "n": "int64"}), preserve_index=False)

    counts = (
        folded.select("features", "label", "fold")
        .mapInArrow(run, "m int, step double, n long")
        .groupBy("m", "step").agg(F.sum("n").alias("n")).toPandas()
    )
    for k, part in counts.groupby("m"):
        s, moved = specs[k], part["step"].isna()
        s.done = s.done and not part.loc[moved, "n"].sum()
        if not s.done:
            sizes = part[~moved].sort_values("step")
            fitting = sizes["step"][sizes["n"].cumsum() <= NEAREST_ROWS]
            s.seen_from, s.width = s.theta.copy(), 2.0 ** (fitting.max() / 4) if len(fitting) else 0.0


def fit_many(
    folded: DataFrame,
    p: int,
    specs: list[Spec],
    c: float = C_DEFAULT,
    eps: float = EPSILON_DEFAULT,
    shrink: float = 0.01,
    rel_h_min: float = 1e-9,
    max_passes: int = 150,
    start: dict[object, Fit] | None = None,
) -> dict[object, Fit]:
    """Train every spec at once; returns the fitted weights and intercept per key.

    ``start`` holds fits that are close already, such as those of nearly the same features. Without it,
    training begins with a fit on a sample, which only serves to tell near rows from far ones. Raises when
    ``max_passes`` with all rows don't suffice.
    """
    ship_package(folded.sparkSession)
    stats = folded.agg(F.stddev_pop("label").alias("sd"), F.avg("label").alias("mean"), F.count("*").alias("n")).first()
    scale = float(stats["sd"] or 1.0) or 1.0
    h_min = rel_h_min * scale
    for s in specs:
        s.theta = np.append(np.zeros(p), float(stats["mean"] or 0.0))
        if start:
            s.theta = np.append(start[s.key].weights * s.active, start[s.key].intercept)
        s.seen_from, s.width, s.done = s.theta.copy(), np.inf, False
    few = stats["n"] <= NEAREST_ROWS
    if not few and not start:
        share = NEAREST_ROWS / stats["n"]
        sample = folded.where(F.pmod(F.xxhash64("city"), F.lit(1 << 30)) < int(share * (1 << 30)))
        _fit_nearest(sample, specs, p, scale, WARM * scale, shrink, c / share, eps)
        for s in specs:
            s.done = False
    for _ in range(CHOICES):
        if not few:
            _look(folded, specs, h_min, eps)
        live = [s for s in specs if not s.done and s.width > 4 * h_min]
        if not live:
            break
        _fit_nearest(folded, live, p, scale * (WARM if start else 1.0 if few else 0.01), h_min, shrink, c, eps)
        if few:
            break
    else:
        _look(folded, specs, h_min, eps)
    rest = [s for s in specs if not s.done]
    if rest and not _descend(rest, lambda pending, h: _pass(folded, pending, h, c, eps, p), p, scale, h_min, shrink, max_passes):
        raise RuntimeError(f"support vector regression has not converged in {max_passes} passes")
    return {s.key: Fit(s.theta[:p].copy(), float(s.theta[p])) for s in specs}


def prove(
    folded: DataFrame,
    p: int,
    fits: dict[int, Fit],
    c: float = C_DEFAULT,
    eps: float = EPSILON_DEFAULT,
    rel_width: float = 1e-9,
) -> dict[int, tuple[Fit, float]]:
    """Each fit with its middle intercept and its objective, proven to be the least up to ``PROVEN``.

    ``fits`` has the fold that each was trained without, 0 for none. A row's pull on the fit is a feasible point of
    the dual problem, whose value is a lower bound of every objective; a fit that isn't that close to
    its bound raises. For given weights the loss is least where as many of the points ``y - x·w ± epsilon`` lie
    below the intercept as above, so any median of them is optimal, and the middle one is taken.
    """
    ship_package(folded.sparkSession)
    width = rel_width * float(folded.agg(F.stddev_pop("label")).first()[0] or 1.0)
    folds, weights = list(fits), np.array([fit.weights for fit in fits.values()]).reshape(len(fits), p)
    pulled_from = np.array([fit.intercept for fit in fits.values()])
    at = pulled_from.copy()

    def partial(batches, at):
        for pdf in batches:
            x = np.vstack([np.empty((0, p)), *pdf["features"].to_numpy()]).astype(float)
            y, fold = pdf["label"].to_numpy(float), pdf["fold"].to_numpy()
            for k, left_out in enumerate(folds):
                rows = fold != left_out if left_out else np.ones(len(y), bool)
                xk, yk = x[rows], y[rows]
                r = yk - xk @ weights[k]
                points = np.concatenate([r - eps, r + eps])
                below, above = points[points < at[k] - 4 * width], points[points > at[k] + 4 * width]
                off = r - pulled_from[k]
                edge, side = (np.abs(off) - eps) / width, np.sign(off)
                part = np.clip(edge, 0.0, 1.0)
                pull = c * side * part
                # How far rows at an edge could pull less, and more, without leaving what the dual problem allows.
                room = np.where([side > 0, side < 0], 1.0, 1.0 - part) * (np.abs(edge - 0.5) < 5)
                sums = [len(yk), len(below), len(above), c * np.maximum(np.abs(r - at[k]) - eps, 0).sum(), pull.sum(), pull @ yk - eps * np.abs(pull).sum()]
                sums += [*room.sum(1), *(room @ yk), *(pull @ xk), *(room @ xk).ravel()]
                yield pd.DataFrame({"m": k, "i": np.arange(len(sums)), "s": sums, "most": np.nan})
                yield pd.DataFrame({"m": k, "i": [-1, -2], "s": 0.0, "most": [below.max(initial=-np.inf), -above.min(initial=np.inf)]})

    for _ in range(50):
        found = (
            folded.select("features", "label", "fold")
            .mapInPandas(lambda batches, at=at.copy(): partial(batches, at), "m int, i int, s double, most double")
            .groupBy("m", "i").agg(F.sum("s").alias("s"), F.max("most").alias("most")).orderBy("m", "i").toPandas()
        )
        moved, out = at.copy(), {}
        for k, part in found.groupby("m"):
            (highest_above, highest_below), sums = part["most"].to_numpy()[:2], part["s"].to_numpy()[2:]
            rows, below, above, loss, excess, dual = sums[:6]
            low = highest_below if below >= rows else at[k] if above <= rows else -highest_above
            high = -highest_above if above >= rows else at[k] if below <= rows else highest_below
            moved[k] = (low + high) / 2
            objective = 0.5 * float(weights[k] @ weights[k]) + loss
            # Pulls must cancel out; rows at an edge take the rounding error on.
            way = 0 if excess > 0 else 1
            room, room_y, pulls, room_x = sums[6 + way], sums[8 + way], sums[10 : 10 + p], sums[10 + p * (1 + way) : 10 + p * (2 + way)]
            share = excess / room if room else excess
            pulls = pulls - share * room_x
            bound = dual - share * room_y - eps * abs(share) * room - 0.5 * float(pulls @ pulls) if abs(share) < c else -np.inf
            out[folds[k]] = (Fit(weights[k], float(at[k])), float(objective), float(bound))
        if np.abs(moved - at).max(initial=0.0) <= 4 * width:
            break
        at = moved
    else:
        raise RuntimeError("no middle intercept found")
    for fold, (_, objective, bound) in out.items():
        if objective - bound > PROVEN * abs(objective):
            raise RuntimeError(f"fit without fold {fold} has objective {objective}, but only {bound} is proven")
    return {fold: (fit, objective) for fold, (fit, objective, _) in out.items()}


def eliminate_many(
    folded: DataFrame, p: int, keys: list[tuple[object, int | None]], keep: int, start: dict[object, Fit] | None = None, **kw
) -> dict[object, tuple[Fit, np.ndarray]]:
    """Recursive feature elimination for several trainings at once (smallest w² dropped).

    ``start`` holds fits on all features, if there are any yet.
    """
    active = {key: np.ones(p, bool) for key, _ in keys}
    fits = start or fit_many(folded, p, [Spec(key, without, active[key]) for key, without in keys], **kw)
    for _ in range(p - keep):
        for key, kept in active.items():
            cand = np.flatnonzero(kept)
            sq = fits[key].weights[cand] ** 2
            kept[cand[np.flatnonzero(sq == sq.min())[0]]] = False
        fits = fit_many(folded, p, [Spec(key, without, active[key]) for key, without in keys], start=fits, **kw)
    return {key: (fits[key], active[key]) for key, _ in keys}


def nystroem(
    folded: DataFrame, p: int, gamma: float | None = None, landmarks: int = 512
) -> DataFrame:
    """Replace ``features`` with Nyström features of the Gaussian kernel.

    Landmarks are the cities with the smallest hash of their name, at most ``landmarks``
    of them, so the choice is deterministic and independent of partitioning.
    """
    spark = folded.sparkSession
    ship_package(spark)
    gamma = (1.0 / p) if gamma is None else gamma
    picked = (
        folded.select("city", "features")
        .withColumn("_h", F.xxhash64("city"))
        .orderBy("_h", "city")
        .limit(landmarks)
        .collect()
    )
    anchors = np.array([r["features"] for r in picked], dtype=float)

    def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        d2 = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
        return np.exp(-gamma * np.clip(d2, 0.0, None))

    vals, vecs = np.linalg.eigh(kernel(anchors, anchors))
    keep = vals > 1e-12 * vals.max()
    mapping = vecs[:, keep] / np.sqrt(vals[keep])
    b_anchors = spark.sparkContext.broadcast(anchors)
    b_mapping = spark.sparkContext.broadcast(mapping)

    def transform(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["features"].to_numpy()).astype(float)
            phi = kernel(x, b_anchors.value) @ b_mapping.value
            out = pdf.drop(columns=["features"])
            out["features"] = list(phi)
            yield out

    schema = folded.drop("features").schema.add("features", ArrayType(DoubleType()))
    return folded.mapInPandas(transform, schema), int(keep.sum())
