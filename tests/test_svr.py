"""Linear SVR on the worked example: five cities, one normalised feature."""

import numpy as np
import pytest

from marquee.operators import models, svr


def test_linear_svr_worked_example(spark):
    x = [-0.5, -0.25, 0.0, 0.25, 0.5]
    y = [2.0, 4.0, 6.0, 8.0, 10.0]
    df = spark.createDataFrame(
        [(f"c{i}", [x[i]], y[i], 1) for i in range(5)],
        "city string, features array<double>, label double, fold int",
    )
    fit = svr.fit_many(df, 1, [svr.Spec("all", None, np.ones(1, bool))])["all"]
    assert fit.weights[0] == pytest.approx(1.5, rel=1e-4)
    assert 5.8 - 1e-6 <= fit.intercept <= 6.2 + 1e-6
    at_six = models.Fit(fit.weights, 6.0)
    r2 = models.score(df, [("svr", 0, at_six)]).first()["r2"]
    assert r2 == pytest.approx(0.339844, rel=1e-5)


def _rows(spark, x, y, folds=1):
    rows = [(f"c{i:03}", row.tolist(), float(label), i % folds + 1) for i, (row, label) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "city string, features array<double>, label double, fold int").repartition(3)


def _objective(x, y, w, b):
    return 0.5 * w @ w + np.maximum(np.abs(y - x @ w - b) - svr.EPSILON_DEFAULT, 0).sum()


def test_middle_intercept_and_objective_of_the_worked_example(spark):
    x = np.array([[-0.5], [-0.25], [0.0], [0.25], [0.5]])
    y = np.array([2.0, 4.0, 6.0, 8.0, 10.0])
    df = _rows(spark, x, y)
    fit, objective = svr.prove(df, 1, svr.fit_many(df, 1, [svr.Spec(0, None, np.ones(1, bool))]))[0]
    assert fit.intercept == pytest.approx(6.0, abs=1e-6)
    assert objective == pytest.approx(_objective(x, y, np.array([1.5]), 6.0), rel=1e-7)


def test_proven_fits_with_many_features(spark):
    """More features than rows; no move away from the fit lowers the objective, and a worse fit is refused."""
    pick = np.random.default_rng(4)
    x, p = pick.uniform(-0.5, 0.5, size=(40, 95)), 95
    y = np.exp(10 + x[:, 0] + pick.normal(size=40))  # spread like revenues
    df = _rows(spark, x, y, folds=2)
    fits = svr.fit_many(df, p, [svr.Spec(fold, fold or None, np.ones(p, bool)) for fold in (0, 2)])
    for fold, (fit, objective) in svr.prove(df, p, fits).items():
        used = np.arange(40) % 2 != 1 if fold else np.ones(40, bool)
        assert objective == pytest.approx(_objective(x[used], y[used], fit.weights, fit.intercept), rel=1e-12)
        for _ in range(50):
            w, b = fit.weights + 0.01 * pick.normal(size=p), fit.intercept + pick.normal()
            assert _objective(x[used], y[used], w, b) >= objective * (1 - svr.PROVEN)
    with pytest.raises(RuntimeError, match="proven"):
        svr.prove(df, p, {0: models.Fit(fits[0].weights * 1.01, fits[0].intercept)})


def test_fit_from_the_rows_near_a_kink_is_the_optimum_over_all_rows(spark, monkeypatch):
    """A table larger than what one task holds needs no Newton steps over all of its rows."""
    pick = np.random.default_rng(7)
    x, p = pick.uniform(-0.5, 0.5, size=(900, 3)), 3
    y = np.exp(10 + x[:, 0] + pick.normal(size=900))  # spread like revenues
    df = _rows(spark, x, y, folds=3).cache()
    monkeypatch.setattr(svr, "NEAREST_ROWS", 250)
    monkeypatch.setattr(svr, "_pass", lambda *_: pytest.fail("a Newton step over all rows"))
    fits = svr.fit_many(df, p, [svr.Spec(fold, fold or None, np.ones(p, bool)) for fold in (0, 2)])
    assert set(svr.prove(df, p, fits)) == {0, 2}
    fewer = svr.eliminate_many(df, p, [(0, None), (2, 2)], 2, start=fits)
    assert [int(kept.sum()) for _, kept in fewer.values()] == [2, 2]


def test_more_equal_rows_at_a_kink_than_one_task_holds(spark, monkeypatch):
    x, y = np.repeat([[-0.5], [0.0], [0.5]], 20, 0), np.repeat([2.0, 6.0, 10.0], 20)
    df = _rows(spark, x, y).cache()
    monkeypatch.setattr(svr, "NEAREST_ROWS", 10)
    fit, _ = svr.prove(df, 1, svr.fit_many(df, 1, [svr.Spec(0, None, np.ones(1, bool))]))[0]
    assert fit.weights[0] == pytest.approx(7.6, rel=1e-4)
