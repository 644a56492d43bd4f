"""Windows over a series cut into parts, against plain windows over invented values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import duck, same_rows
from tablework.operators import longseries
from tablework.plans import retail


@pytest.mark.parametrize("size,part_rows", [(0, 5), (1, 5), (40, 7), (41, 4), (41, 1000)])
def test_parts_give_the_same_as_one_window(spark, size, part_rows):
    values = [((i * 37) % 11 - 5.0) * (-1) ** i for i in range(size)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, x double").repartition(3)
    parts = longseries.in_parts(df, [F.col("id")], before=3, part_rows=part_rows)
    out = longseries.with_running_sum(parts, "x", "sum", "high").withColumn(
        "mean", longseries.trailing_mean("x", 4)).where("_own")
    got = {r["id"]: r for r in out.collect()}
    assert len(got) == size
    for i in range(size):
        sums = [sum(values[:j + 1]) for j in range(i + 1)]
        assert got[i]["entry"] == i + 1
        assert (got[i]["sum"], got[i]["high"]) == pytest.approx((sums[-1], max(sums)))
        assert got[i]["mean"] == (None if i < 3 else pytest.approx(sum(values[i - 3:i + 1]) / 4))


def test_running_sums_shuffle_the_rows_once(spark):
    df = spark.range(40).selectExpr("id", "CAST(id AS double) AS x")
    parts = longseries.in_parts(df, [F.col("id")], before=3, part_rows=7)
    parts = parts.withColumn("mean", longseries.trailing_mean("x", 4))
    out = longseries.with_running_sum(parts, "x", "sum", "high")
    assert "Exchange hash" not in out._jdf.queryExecution().executedPlan().toString()


def test_ledger_of_odd_lines(spark, tmp_path):
    at = dt.datetime(2022, 1, 1)
    lines = [(3, at, 5.0), (1, at, None), (2, None, -2.0), (1, at, None), (3, at, 5.0)]
    spark.createDataFrame(lines, "row_id long, loaded_at timestamp_ntz, sales double").write.parquet(
        str(tmp_path / "retail_orders.parquet"))
    out = retail.sales_ledger(spark, str(tmp_path)).orderBy("entry")
    assert [tuple(r) for r in out.collect()] == [
        (2, 1, None, -2.0, -2.0, -2.0, None), (1, 2, at, 0.0, -2.0, -2.0, None),
        (3, 3, at, 5.0, 3.0, 3.0, None)]


def test_ledger_in_many_parts(spark, sf_tiny):
    got = retail.sales_ledger(spark, sf_tiny, part_rows=1000).toPandas()
    ok, message = same_rows(got, duck(retail.SALES_LEDGER_SQL, sf_tiny), rel=1e-7, abs_tol=1e-7)
    assert ok, message
