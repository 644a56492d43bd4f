"""Small tables with expected values written by hand."""

import datetime as dt

import pytest

from tablework.operators import profile, timeseries
from tablework.operators.quantiles import exact_quantiles
from tablework.plans import catalog, houses, passengers, prices, retail
from oracle import check
from tablework.sources.csv import read_csv, write_csv


def write_prices(spark, folder, sessions):
    rows = [(t, dt.date(2020, 1, 1) + dt.timedelta(days=i), c, c, c, c, 1)
            for t, closes in sessions.items() for i, c in enumerate(closes)]
    spark.createDataFrame(rows, "ticker string, trade_date date, open double, high double, "
                                "low double, close double, volume long").write.parquet(
        str(folder / "daily_prices.parquet"))


def test_growth_starts_at_one(spark, tmp_path):
    write_prices(spark, tmp_path, {"AAAA": [None, 4.0, 6.0]})
    out = prices.price_series_analysis_job(spark, str(tmp_path), str(tmp_path / "out"))
    assert [r["cum_return"] for r in out.orderBy("trade_date").collect()] == [1.0, 1.0, 1.5]


def test_ticker_without_a_fit_keeps_its_status(spark, tmp_path):
    write_prices(spark, tmp_path, {"AAAA": [float(i) for i in range(1, 11)]})
    rows = prices.price_forecast_job(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {r["status"] for r in rows} == {"too_short"}
    assert {r["mean_forecast"] for r in rows} <= {5.5, None} and len(rows) == 60


def test_csv_keeps_blanks_and_empty_text(spark, tmp_path):
    # Invented values that a careless reader would change.
    rows = [(1, " lead"), (2, ""), (3, None), (4, "trail "), (5, ' "a", b ')]
    write_csv(spark.createDataFrame(rows, "id long, name string"), str(tmp_path / "t"))
    back = read_csv(spark, str(tmp_path / "t"), "id long, name string")
    assert sorted(map(tuple, back.collect())) == rows


def test_group_without_values_is_described(spark):
    table = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None), (None, 2.0)],
                                  "g string, x double")
    got = {r["g"]: (r["n"], r["mean"]) for r in profile.describe_numeric(table, ["x"], ["g"])
           .collect()}
    assert got == {"a": (2, 2.0), "b": (0, None), None: (1, 2.0)}


def test_crosstab_has_no_limit_on_values(spark):
    table = spark.range(10_001).selectExpr("CAST(id % 2 AS string) AS r", "CAST(id AS string) AS c")
    out = catalog.crosstab_long(table.union(spark.createDataFrame([("x", None)], "r string, c string")),
                                "r", "c")
    assert out.count() == 3 * 10_001
    assert {tuple(r) for r in out.groupBy("r", "row_total").sum("n").collect()} == {
        ("0", 5001, 5001), ("1", 5000, 5000), ("x", 0, 0)}


def test_histogram_of_a_whole_table_needs_no_join_of_rows(spark):
    table = spark.createDataFrame([(0.0,), (1.0,), (4.0,), (None,)], "x double")
    out = timeseries.equal_width_bins(table, [], "x", 4)
    assert [(r["lower"], r["count"], r["n"]) for r in out.orderBy("bin").collect()] == [
        (0.0, 1, 3), (1.0, 1, 3), (2.0, 0, 3), (3.0, 1, 3)]
    assert "CartesianProduct" not in out._jdf.queryExecution().toString()
    assert timeseries.equal_width_bins(table.limit(0), [], "x", 4).count() == 0


def test_preparation_takes_any_level_name(spark, sf_tiny):
    prep = houses.fit_prep(houses.load(spark, sf_tiny))
    prep.neighborhoods = ["Queen's Park", "Back\\slash"]
    prep.styles = ["Cape Cod", "Mid-Century"]
    rows = (houses.load(spark, sf_tiny).limit(1).drop("neighborhood", "style", "condition")
            .selectExpr("*", "\"Queen's Park\" AS neighborhood", "'Mid-Century' AS style",
                        "'Unheard of' AS condition"))
    row = houses.prep_stage(prep, scoring=True).transform(rows).first()
    assert (row["neighborhood_index"], row["unseen"], row["condition_code"]) == (0, False, 2)


@pytest.mark.parametrize("sketch_size", [8, 200])
def test_quantiles_narrow_until_they_fit(spark, sketch_size):
    values = spark.range(3000).selectExpr("CAST(id AS double) AS x")
    got = exact_quantiles(values, ["x"], [0.5], sketch_size=sketch_size, most_ranked=5, small=5)
    assert [r["value"] for r in got.collect()] == [1499.5]


def test_raw_passenger_file_is_cleaned(spark, sf_small, tmp_path):
    write_csv(passengers.load(spark, sf_small), str(tmp_path / "raw"))
    out = passengers.clean_passenger_file(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    check(out, passengers.PASSENGER_CLEANING_SQL, sf_small)
    assert spark.read.parquet(str(tmp_path / "out" / "preview")).count() == 5


def test_missing_tokens_are_filled_and_rules_reported(spark, tmp_path):
    # An invented file: one repeated row, missing cells in several spellings, one bad age.
    lines = ["passenger_id,survived,pclass,name,sex,age,sibsp,parch,ticket,fare,cabin,embarked",
             "1,0,3,A,male,20,0,0,T1,7.5,N/A,S", "1,0,3,A,male,20,0,0,T1,7.5,N/A,S",
             "2,1,1,B,female,NaN,0,0,T2,8,C 1,<NA>", "3,1,2,n/a ,female,130,1,0,T3,9,,Q"]
    (tmp_path / "raw.csv").write_text("\n".join(lines), encoding="utf-8")
    out = passengers.clean_passenger_file(spark, str(tmp_path / "raw.csv"), str(tmp_path / "o"))
    rows = [(r["passenger_id"], r["name"], r["age"], r["cabin"], r["embarkation_port"])
            for r in out.orderBy("passenger_id").collect()]
    assert rows == [(1, "A", 20.0, "C 1", "S"), (2, "B", 20.0, "C 1", "S"),
                    (3, "n/a ", 130.0, "C 1", "Q")]
    broken = spark.read.parquet(str(tmp_path / "o" / "violations")).where("violations > 0")
    assert [r["rule"] for r in broken.collect()] == ["age_range"]
    assert spark.read.parquet(str(tmp_path / "o" / "repeats")).first()[0] == 1


def test_fact_sheet_words_the_summary(spark, sf_small):
    text = {r["label"]: r["text"] for r in retail.sales_fact_sheet(spark, sf_small).collect()}
    known = retail.sales_summary(spark, sf_small).first()
    assert len(text) == 10
    assert text["Total Revenue"] == f"${known['total_sales']:,.0f}"
    assert text["Overall Margin"] == f"{known['margin_pct']:.2f}%"
    assert text["Best sub-category"].startswith(known["best_sub_category"] + " ($")
    assert text["Lagging region"].startswith(known["worst_region"] + " (Profit $")
    assert text["Peak revenue month"].startswith(f"{known['peak_month']:%Y-%m} ($")
