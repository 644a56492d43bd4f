"""House price models: quality limits, scorecards and diagnostics."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from tablework.plans import houses


def r2(label, prediction):
    return 1 - ((label - prediction) ** 2).sum() / ((label - label.mean()) ** 2).sum()


def prices(spark, folder):
    return houses.with_split(houses.load(spark, folder)).select(
        "house_id", "price", "is_test").toPandas().set_index("house_id")


def test_tree_models_reach_their_quality(spark, sf_small):
    known = prices(spark, sf_small)
    test = known[known["is_test"]]["price"]
    seen = known[~known["is_test"]]["price"]
    got = houses.fit_tree_models(spark, sf_small).toPandas()
    for model, least in {"tree": 0.75, "forest": 0.85, "boosting": 0.85}.items():
        guess = got[got["model"] == model].set_index("house_id")["prediction"]
        assert set(guess.index) == set(test.index) and np.isfinite(guess).all()
        assert r2(test, guess.loc[test.index]) >= least
        if model != "boosting":
            assert guess.between(seen.min() - 1e-6, seen.max() + 1e-6).all()


def test_size_is_among_the_most_important_features(spark, sf_small):
    rows = houses.tree_importance(spark, sf_small).orderBy("rank").collect()
    values = [r["importance"] for r in rows]
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 15
    assert values == sorted(values, reverse=True) and min(values) >= 0 and sum(values) <= 1 + 1e-9
    assert "sqft" in [r["feature"] for r in rows[:3]]


def test_scorecard_follows_from_the_predictions(spark, sf_small):
    known = prices(spark, sf_small)
    card = houses.model_comparison(spark, sf_small).toPandas().set_index("model")
    fits = {"linear": houses.fit_linear_regression, "ridge": houses.fit_ridge_regression,
            "lasso": houses.fit_lasso_regression}
    assert set(card.index) == set(fits)
    for model, fit in fits.items():
        guess = fit(spark, sf_small).toPandas().set_index("house_id")["prediction"]
        label = known.loc[guess.index, "price"]
        assert card.loc[model, "rmse"] == pytest.approx(math.sqrt(((label - guess) ** 2).mean()),
                                                        rel=1e-6)
        assert card.loc[model, "r2"] == pytest.approx(r2(label, guess), rel=1e-6)
    assert list(card.sort_values("rank")["r2"]) == sorted(card["r2"], reverse=True)
    assert card["is_best"].sum() == 1 and card["rmse"].idxmin() == card["is_best"].idxmax()
    base = card.loc["linear", "rmse"]
    assert list(card["gain_pct"]) == pytest.approx(list(100 * (base - card["rmse"]) / base))


def test_residual_quantiles_and_bands(spark, sf_small):
    known = prices(spark, sf_small)
    guess = houses.fit_linear_regression(spark, sf_small).toPandas().set_index("house_id")["prediction"]
    residual = np.sort((known.loc[guess.index, "price"] - guess).to_numpy())
    n = len(residual)
    p = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    p[-1] = 0.5 ** (1 / n)
    p[0] = 1 - p[-1]
    normal = np.array([NormalDist().inv_cdf(v) for v in p])
    qq = houses.normal_qq(spark, sf_small).orderBy("position").toPandas()
    assert qq["ordered"].to_numpy() == pytest.approx(residual, rel=1e-6, abs=1e-3)
    assert qq["theoretical"].to_numpy() == pytest.approx(normal, abs=1e-6)
    slope, intercept = np.polyfit(normal, residual, 1)
    assert qq["slope"].unique() == pytest.approx([slope], rel=1e-5)
    assert qq["intercept"].unique() == pytest.approx([intercept], rel=1e-4, abs=1e-2)

    sigma = residual.std(ddof=1)
    band = houses.prediction_band(spark, sf_small).toPandas().set_index("house_id")
    at = guess.loc[band.index]
    assert band["pct_low"].to_numpy() == pytest.approx(0.93 * at.to_numpy())
    assert band["sd_low"].to_numpy() == pytest.approx(np.maximum(0, at - sigma).to_numpy(), abs=0.01)
    assert band["sd_high"].to_numpy() == pytest.approx((at + sigma).to_numpy())
