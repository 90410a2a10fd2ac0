"""Solvers against NumPy brute force, on data built here with awkward columns."""

import numpy as np
import pytest

from marquee.operators import models
from marquee.operators.ordering import contiguous_folds, positions


def _moments(x, y):
    z = np.column_stack([np.ones(len(y)), x, y])
    return models.Moments(z.T @ z)


def _data(n, p, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    x[:, 1] = x[:, 0] * 0.7 + 0.01 * rng.normal(size=n)  # nearly collinear pair
    x[:, 2] = 3.0  # constant column
    y = x[:, :4] @ np.array([2.0, -1.0, 0.0, 0.5]) + 0.2 * rng.normal(size=n) + 50.0
    return x, y


@pytest.mark.parametrize("n, p", [(40, 8), (12, 30)])
def test_ridge_matches_normal_equations(n, p):
    x, y = _data(n, p, 1)
    fit = models.ridge(_moments(x, y))
    xc, yc = x - x.mean(0), y - y.mean()
    s2 = (xc**2).sum(0)
    keep = s2 > 1e-12
    w = np.zeros(p)
    a = xc[:, keep]
    w[keep] = np.linalg.solve(a.T @ a + np.diag(s2[keep]), a.T @ yc)
    assert np.allclose(fit.weights, w, rtol=1e-8, atol=1e-10)
    assert fit.weights[2] == 0.0
    assert fit.intercept == pytest.approx(y.mean() - x.mean(0) @ w)


@pytest.mark.parametrize("n, p", [(40, 8), (12, 30), (25, 25)])
def test_lasso_satisfies_optimality(n, p):
    x, y = _data(n, p, 2)
    alpha = 0.1
    fit = models.lasso(_moments(x, y), alpha=alpha)
    xc, yc = x - x.mean(0), y - y.mean()
    s = np.sqrt((xc**2).sum(0))
    grad = xc.T @ (yc - xc @ fit.weights) / n
    for j in range(p):
        if s[j] < 1e-9:
            assert fit.weights[j] == 0.0
        elif fit.weights[j] != 0.0:
            assert grad[j] == pytest.approx(alpha * s[j] * np.sign(fit.weights[j]), abs=1e-9)
        else:
            assert abs(grad[j]) <= alpha * s[j] + 1e-9


def test_elimination_matches_brute_force():
    x, y = _data(30, 10, 3)
    m = _moments(x, y)
    kept, rank = models.eliminate(m, models.ridge, 6)
    active, order = np.ones(10, bool), []
    while active.sum() > 6:
        w = models.ridge(m, active).weights
        cand = np.flatnonzero(active)
        drop = cand[np.argmin(w[cand] ** 2)]
        active[drop] = False
        order.append(drop)
    assert (kept == active).all()
    assert rank[order[-1]] == 2 and rank[order[0]] == 1 + len(order)
    assert set(rank[kept]) == {1}


@pytest.mark.parametrize("n, k", [(57, 5), (5, 5), (3, 5), (11, 4)])
def test_contiguous_folds(spark, n, k):
    # City names with accents and blanks sort in code point order.
    cities = [f"C{i:03d}" if i % 3 else f"Çity {i:03d} " for i in range(n)]
    df = spark.createDataFrame([(c,) for c in cities], "city string").repartition(3)
    placed, total = positions(df, "city")
    got = {r["city"]: r["fold"] for r in placed.withColumn(
        "fold", contiguous_folds("position", total, k)).collect()}
    assert total == n
    order = sorted(cities)
    q, extra = divmod(n, k)
    sizes = [q + 1 if i < extra else q for i in range(k)]
    expected, start = {}, 0
    for fold, size in enumerate(sizes, start=1):
        for c in order[start:start + size]:
            expected[c] = fold
        start += size
    assert got == expected


def _refitted(x, y, model, alpha):
    """Removes one feature after the other, fitting anew each time; yields kept features and weights."""
    kept = list(range(x.shape[1]))
    while kept:
        fit = getattr(models, model)(_moments(x[:, kept], y), alpha=alpha)
        yield list(kept), fit
        kept.remove(kept[int(np.argmin(fit.weights**2))])


@pytest.mark.parametrize("model, alpha", [("ridge", 1.0), ("lasso", 0.1), ("lasso", 0.02)])
@pytest.mark.parametrize("n", [60, 14])
def test_elimination_path_equals_refitting_every_size(model, alpha, n):
    x, y = _data(n, 16, 5)
    held_x, held_y = _data(25, 16, 6)
    solver = {"ridge": models.ridge, "lasso": lambda m, active, near: models.lasso(m, active, alpha, near)}[model]
    found = list(models.elimination_path(_moments(x, y), solver))
    assert len(found) == 16
    for (active, fit), (kept, expected) in zip(found, _refitted(x, y, model, alpha)):
        assert list(np.flatnonzero(active)) == kept
        assert np.allclose(fit.weights[kept], expected.weights, atol=1e-8)
        missed = held_y - held_x @ fit.weights - fit.intercept
        r2 = 1 - (missed**2).sum() / ((held_y - held_y.mean()) ** 2).sum()
        assert models.r2_from_moments(_moments(held_x, held_y), fit) == pytest.approx(r2, abs=1e-8)


def test_equal_labels_have_no_r2():
    x, y = _data(10, 4, 1)
    assert models.r2_from_moments(_moments(x, y * 0 + 3.0), models.ridge(_moments(x, y))) is None
