"""Regression, scoring and persistence checked against closed forms and round trips."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablework.operators import features as fe, models
from tablework.plans import houses, retail
from tablework.sources.csv import read_csv, write_csv


def _design(spark, folder, standardize=False):
    train, test = houses._imputed_split(spark, folder)
    if standardize:
        sc = fe.fit_scaler(train, houses.LINEAR_FEATURES)
        train, test = fe.standardize(train, sc), fe.standardize(test, sc)
    cols = houses.LINEAR_FEATURES
    tr = train.select("house_id", *cols, "price").toPandas()
    te = test.select("house_id", *cols).toPandas()
    return tr[cols].to_numpy(float), tr["price"].to_numpy(float), te


def _predict(te, cols, beta, b0):
    return dict(zip(te["house_id"], te[cols].to_numpy(float) @ beta + b0))


def test_linear_regression_is_least_squares(spark, sf_tiny):
    X, y, te = _design(spark, sf_tiny)
    A = np.column_stack([np.ones(len(X)), X])
    coef = np.linalg.lstsq(A, y, rcond=None)[0]
    want = _predict(te, houses.LINEAR_FEATURES, coef[1:], coef[0])
    got = {r["house_id"]: r["prediction"]
           for r in houses.fit_linear_regression(spark, sf_tiny).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6)


def test_ridge_matches_closed_form(spark, sf_tiny):
    X, y, te = _design(spark, sf_tiny, standardize=True)
    xm, ym = X.mean(axis=0), y.mean()
    Xc, yc = X - xm, y - ym
    beta = np.linalg.solve(Xc.T @ Xc + 10.0 * np.eye(X.shape[1]), Xc.T @ yc)
    want = _predict(te, houses.LINEAR_FEATURES, beta, ym - xm @ beta)
    got = {r["house_id"]: r["prediction"]
           for r in houses.fit_ridge_regression(spark, sf_tiny).collect()}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6)


def _lasso_cd(X, y, alpha, iters=20000):
    n, p = X.shape
    xm, ym = X.mean(axis=0), y.mean()
    Xc, yc = X - xm, y - ym
    beta = np.zeros(p)
    norms = (Xc ** 2).sum(axis=0) / n
    for _ in range(iters):
        old = beta.copy()
        for j in range(p):
            r = yc - Xc @ beta + Xc[:, j] * beta[j]
            rho = Xc[:, j] @ r / n
            beta[j] = np.sign(rho) * max(abs(rho) - alpha, 0.0) / norms[j]
        if np.max(np.abs(beta - old)) < 1e-10:
            break
    return beta, ym - xm @ beta


def test_lasso_reaches_the_optimum(spark, sf_tiny):
    X, y, te = _design(spark, sf_tiny, standardize=True)
    beta, b0 = _lasso_cd(X, y, 100.0)
    want = _predict(te, houses.LINEAR_FEATURES, beta, b0)
    got = {r["house_id"]: r["prediction"]
           for r in houses.fit_lasso_regression(spark, sf_tiny).collect()}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-3)


def test_regression_metrics_small_case(spark):
    df = spark.createDataFrame([("m", 1.0, 2.0), ("m", 2.0, 2.0), ("m", 3.0, 2.0),
                                ("m", 0.0, 1.0)], "model string, label double, prediction double")
    r = models.regression_metrics(df).first()
    e = np.array([-1.0, 0.0, 1.0, -1.0])
    y = np.array([1.0, 2.0, 3.0, 0.0])
    assert r["rmse"] == pytest.approx(np.sqrt((e ** 2).mean()))
    assert r["mae"] == pytest.approx(np.abs(e).mean())
    assert r["r2"] == pytest.approx(1 - (e ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert r["mape_pct"] == pytest.approx(100 * np.mean([1.0, 0.0, 1 / 3]))
    assert r["accuracy"] == pytest.approx(min(100, 100 * r["r2"]))


def test_cross_validation_from_gram_matches_refits(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=200)
    y = 3 * x + rng.normal(size=200)
    f = np.arange(200) % 5
    df = spark.createDataFrame([(float(a), float(b), int(c)) for a, b, c in zip(x, y, f)],
                               "x double, y double, fold int")
    got = dict(models.cv_linear_rmse(df, ["x"], "y", "fold"))
    for k in range(5):
        tr, te = f != k, f == k
        A = np.column_stack([np.ones(tr.sum()), x[tr]])
        c = np.linalg.lstsq(A, y[tr], rcond=None)[0]
        want = np.sqrt(np.mean((y[te] - c[0] - c[1] * x[te]) ** 2))
        assert got[k] == pytest.approx(want, rel=1e-9)


def test_permutation_drop_expectation(spark):
    rng = np.random.default_rng(4)
    n = 3000
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    y = 2 * x1 + 0.5 * x2 + rng.normal(size=n)
    df = spark.createDataFrame([(i, float(a), float(b), float(c))
                                for i, (a, b, c) in enumerate(zip(x1, x2, y))],
                               "id long, x1 double, x2 double, y double")
    model = models.pipeline(["x1", "x2"], models.linear("y")).fit(df)
    drops = models.permutation_drops(model, df, "id", ["x1", "x2"], "y", repeats=5)
    got = {r["feature"]: r["m"] for r in drops.groupBy("feature").agg(F.avg("drop").alias("m"))
           .collect()}
    vy = y.var()
    assert got["x1"] == pytest.approx(2 * 4 * x1.var() / vy, rel=0.1)
    assert got["x2"] == pytest.approx(2 * 0.25 * x2.var() / vy, rel=0.15)


@pytest.mark.parametrize("size,block", [(1, 5), (3, 5), (57, 5), (57, 1000)])
def test_next_rows_form_one_circle(spark, size, block):
    df = spark.range(size).select("id", (F.col("id") * 10).alias("x"))
    rows = models.next_rows(df, "id", ["x"], 5, seed=3, block=block).collect()
    after = {r["id"]: [n["x"] // 10 for n in r["_next"]] for r in rows}
    assert sorted(after) == list(range(size))
    circle, at = [], 0
    for _ in range(size):
        circle.append(at)
        at = after[at][0]
    assert at == 0 and sorted(circle) == list(range(size))
    for i, row in enumerate(circle):
        assert after[row][:size] == [circle[(i + j) % size] for j in range(1, min(size, 5) + 1)]


def test_shuffling_a_feature_that_a_tree_ignores_changes_nothing(spark):
    rng = np.random.default_rng(6)
    df = spark.createDataFrame([(i, float(a), float(b), float(a > 0)) for i, (a, b) in
                                enumerate(rng.normal(size=(400, 2)))],
                               "id long, used double, ignored double, y double")
    model = models.pipeline(["used", "ignored"], models.tree("y", depth=1)).fit(df)
    drops = models.permutation_drops(model, df, "id", ["used", "ignored"], "y", repeats=3)
    got = {(r["feature"], r["rep"]): r["drop"] for r in drops.collect()}
    assert [got["ignored", r] for r in (1, 2, 3)] == [0, 0, 0]
    assert min(got["used", r] for r in (1, 2, 3)) > 1
    assert drops.count() == 6


def test_rows_are_predicted_again_only_with_another_value(spark):
    df = spark.range(200).select("id", (F.col("id") % 2).cast("double").alias("flag"),
                                 F.lit(1.0).alias("same"), (F.col("id") % 2 * 3.0).alias("y"))
    fitted = models.pipeline(["flag", "same"], models.tree("y", depth=1)).fit(df)
    predicted = spark.sparkContext.accumulator(0)

    class Counting:
        def transform(self, rows):
            def seen(value):
                predicted.add(1)
                return value
            return fitted.transform(rows.withColumn("flag", F.udf(seen, "double")("flag")))

    drops = models.permutation_drops(Counting(), df, "id", ["flag", "same"], "y", repeats=10).collect()
    assert len(drops) == 20 and all(r["drop"] == 0 for r in drops if r["feature"] == "same")
    # Each row once as it is and once with the other flag.
    assert 200 < predicted.value <= 400


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up names with commas, quotes, non-ASCII letters and an empty string.
    rows = [(1, 'Chair, "Deluxe"', "José Müller", 1.5), (2, None, "Ann", None),
            (3, "", "Ōta", 2.25)]
    schema = "id bigint, product string, person string, price double"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    write_csv(df, path)
    back = sorted(read_csv(spark, path, schema).collect(), key=lambda r: r["id"])
    assert [tuple(r) for r in back][0] == rows[0]
    assert back[1]["product"] is None and back[1]["price"] is None
    with open(next(os.path.join(path, f) for f in sorted(os.listdir(path))
                   if f.endswith(".csv")), encoding="utf-8") as fh:
        assert fh.readline().strip() == "id,product,person,price"


def test_seeded_sample_is_layout_independent(spark, sf_small):
    a = {r["row_id"] for r in retail.seeded_row_sample(spark, sf_small).collect()}
    b = {r["row_id"] for r in retail.seeded_row_sample(spark, sf_small, seed=7).collect()}
    assert len(a) == 3000 and a != b
    lines = retail.load(spark, sf_small).repartition(5)
    from tablework.functions.columns import seeded_hash
    again = {r["row_id"] for r in lines.dropDuplicates().withColumn(
        "_h", seeded_hash(42, F.col("row_id"))).orderBy("_h", "row_id").limit(3000).collect()}
    assert a == again
