"""Jobs that watch forecasts, models and arriving sales, against direct computations."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablework.operators import models
from tablework.operators.forecast import arima_112_like
from tablework.plans import houses, prices, retail
from tablework.sources.tables import schema_of
from tablework.streaming import sales
from test_small_cases import write_prices


def test_backtest_scores_held_out_sessions_only(spark, tmp_path):
    rng = np.random.default_rng(8)
    walk = [float(x) for x in 50 + np.cumsum(rng.normal(size=200))]
    gaps = list(walk)
    gaps[100], gaps[170] = None, None
    write_prices(spark, tmp_path, {"GAPS": gaps, "NEW": walk[:40], "BARE": [None] * 90 + [5.0]})
    got = {(r["ticker"], r["method"]): r
           for r in prices.forecast_backtest(spark, str(tmp_path)).collect()}
    assert len(got) == 6

    train = walk[:100] + [walk[99]] + walk[101:140]
    actual = np.array(walk[140:170] + walk[171:])
    steps = [i for i in range(60) if i != 30]
    for method, forecast in {"mean": np.full(60, np.mean(train[-30:])),
                             "arima": arima_112_like(np.array(train))[0]}.items():
        error, row = actual - forecast[steps], got["GAPS", method]
        assert (row["n"], row["status"]) == (59, "ok")
        assert row["rmse"] == pytest.approx(np.sqrt(np.mean(error ** 2)), rel=1e-6)
        assert row["mae"] == pytest.approx(np.mean(np.abs(error)), rel=1e-6)
        assert row["mape_pct"] == pytest.approx(100 * np.mean(np.abs(error) / actual), rel=1e-6)
    best = min(("mean", "arima"), key=lambda m: got["GAPS", m]["rmse"])
    assert [m for m in ("mean", "arima") if got["GAPS", m]["is_best"]] == [best]
    for ticker in ("NEW", "BARE"):
        for method in ("mean", "arima"):
            row = got[ticker, method]
            assert (row["n"], row["rmse"], row["is_best"]) == (0, None, False)
            assert row["status"] == "too_short"


def test_sales_stream_counts_late_copies_once_and_resumes(spark, sf_tiny, tmp_path):
    lines = retail.load(spark, sf_tiny)
    source, out = str(tmp_path / "in"), str(tmp_path / "out")

    def arrive(df, files):
        df.repartition(files).write.mode("append").parquet(source)
        sales.start_monthly_sales(spark, source, out, max_files_per_trigger=1).awaitTermination()
        return {tuple(r) for r in sales.current_totals(spark, out).collect()}

    early = F.col("row_id") % 2 == 0
    first = arrive(lines.where(early), 2)
    assert first == {tuple(r) for r in sales.monthly_totals(lines.where(early)).collect()}
    # The second delivery repeats lines of the first.
    both = arrive(lines.where(~early | (F.col("row_id") % 3 == 0)), 3)
    assert both == {tuple(r) for r in sales.monthly_totals(lines).collect()}
    assert arrive(lines.limit(0), 1) == both


def test_drift_of_a_small_month(spark, tmp_path):
    house = dict.fromkeys(houses.BASE_NUMERIC, 1.0) | {
        "neighborhood": "Oak", "condition": "Good", "style": "Ranch"}
    known = [house | {"house_id": 1, "price": 1.0, "sqft": 10.0},
             house | {"house_id": 2, "price": 1.0, "sqft": 30.0}]
    day = dt.datetime(2022, 6, 5)
    asked = [house | {"request_id": i, "received_at": day, "sqft": v, "neighborhood": n}
             for i, (v, n) in enumerate([(40.0, "oak"), (20.0, "Oak"), (None, None), (30.0, "Oak")])]
    for name, rows in (("houses", known), ("house_requests", asked)):
        spark.createDataFrame(rows, schema_of(name)).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    got = {r["attribute"]: r for r in houses.request_drift_job(spark, str(tmp_path)).collect()}
    assert len(got) == 13 and {r["month"] for r in got.values()} == {dt.date(2022, 6, 1)}
    third = pytest.approx(100 / 3)
    assert tuple(got["sqft"])[2:] == (4, 25.0, 0.0, third, 1.0)
    assert tuple(got["neighborhood"])[2:] == (4, 25.0, 0.0, third, None)
    assert tuple(got["floors"])[2:] == (4, 0.0, 0.0, 0.0, None)
