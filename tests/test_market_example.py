"""The worked market example: five cities, one store measure, repeated rows that must lose."""

import math

import pytest

from marquee.operators import market as market_ops
from marquee.plans import market
from tests.tables import write_tables


@pytest.fixture(scope="module")
def folder(spark):
    pop = {"A": 1.0, "B": 2.0, "C": 3.0, "D": 4.0, "E": 5.0}
    income = {"A": 4.0, "B": 5.0, "D": 1.0, "E": 2.0}
    revenue = {"A": 2.0, "B": 4.0, "C": 6.0, "D": 8.0, "E": 10.0}
    cities, stores, seq = [], [], 0
    for city in "ABCDE":
        if city == "A":
            # An earlier value for (A, pop); the later row must win.
            cities.append((seq, "A", "pop", "src", 99.0))
            seq += 1
        if city == "C":
            # A later repeat of B's store block; the first row must win.
            stores.append((seq, "B", "Faturamento", 99.0))
            seq += 1
        cities.append((seq, city, "pop", "src", pop[city]))
        seq += 1
        if city in income:
            cities.append((seq, city, "income", "src", income[city]))
            seq += 1
        cities.append((seq, city, "flat", "src", 7.0))
        seq += 1
        stores.append((seq, city, "Faturamento", revenue[city]))
        seq += 1
    return write_tables(spark, {"city_statistics": cities, "store_measures": stores})


def test_ranked_correlations(spark, folder):
    run = market.MarketPipeline(spark, folder, n_vars=1)
    ranked = {r["label"]: r for r in market_ops.ranked_correlations(run.pairs).collect()}
    assert ranked["Faturamento vs. pop"]["r"] == pytest.approx(1.0)
    assert ranked["Faturamento vs. income"]["r"] == pytest.approx(-0.8)
    assert ranked["Faturamento vs. flat"]["r"] is None
    assert [ranked[k]["rank"] for k in ["Faturamento vs. pop", "Faturamento vs. income",
                                        "Faturamento vs. flat"]] == [1, 2, 3]


def test_features(spark, folder):
    run = market.MarketPipeline(spark, folder, n_vars=1)
    assert [r["statistic"] for r in run.incomplete.collect()] == ["income"]
    pop = {r["city"]: r["value"] for r in run.normalized.collect() if r["statistic"] == "pop"}
    assert [pop[c] for c in "ABCDE"] == pytest.approx([-0.5, -0.25, 0.0, 0.25, 0.5])
    assert run.feature_names == ["pop"]
    labels = {r["city"]: r["label"] for r in run.training.collect()}
    assert labels["B"] == 4.0


@pytest.mark.parametrize(
    "model, coefficient, r2",
    [("ridge", 4.0, 0.75), ("lasso", 7.367544, 0.99375)],
)
def test_models(spark, folder, model, coefficient, r2):
    run = market.ModelRun(spark, folder, n_vars=1)
    fit = run.fit(model)
    assert fit.weights[0] == pytest.approx(coefficient, rel=1e-6)
    assert fit.intercept == pytest.approx(6.0, rel=1e-9)
    from marquee.operators import models

    scores = {r["model"]: r["r2"] for r in models.score(run.folded, [(model, 0, fit)]).collect()}
    assert math.isclose(scores[model], r2, rel_tol=1e-5)
