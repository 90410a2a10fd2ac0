"""Revenue forecast for cities without a store."""

import numpy as np
import pytest

from marquee.plans import market


def test_forecast_covers_exactly_the_cities_without_revenue(spark, sf001):
    forecast = {row.city: row.prediction for row in market.new_city_revenue_forecast(spark, sf001).collect()}
    trained = {row.city for row in market.training_table(spark, sf001).collect()}
    normalized = market.mean_normalized_features(spark, sf001).where("value is not null").collect()
    assert forecast.keys() & trained == set() and forecast.keys() | trained == {row.city for row in normalized}
    weights = {row.term: row.coefficient for row in market.ridge_fit(spark, sf001).collect()}
    for city, predicted in forecast.items():
        expected = weights["(intercept)"] + sum(row.value * weights[row.statistic] for row in normalized if row.city == city)
        assert predicted == pytest.approx(expected, rel=1e-6) and np.isfinite(predicted)


def test_one_number_of_features_is_selected_per_model(spark, sf001):
    rows = market.feature_count_selection(spark, sf001).collect()
    for model in ("ridge", "lasso"):
        own = {row.features: row for row in rows if row.model == model}
        assert sorted(own) == list(range(1, len(own) + 1))
        best = max(own.values(), key=lambda row: (round(row.mean_r2, 6), -row.features))
        assert [row for row in own.values() if row.selected] == [best]
