"""Operators checked on small inputs built here, with answers worked out by hand or NumPy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablework.functions.columns import first_number, month_abbr, seeded_hash
from tablework.functions.dates import next_weekdays, parse_free_date, parse_mdy
from tablework.operators import clean, features as fe, profile, quantiles
from tablework.operators import segment, timeseries as ts
from tablework.operators.forecast import (AdfAccumulator, adf_pvalue, adf_test,
                                          adf_tests, arima_112_like, fit_arma_css)


def _values(spark, xs, name="x"):
    return spark.createDataFrame([(float(x) if x is not None else None,) for x in xs],
                                 f"{name} double")


def test_exact_quantiles_interpolate_like_numpy(spark):
    df = _values(spark, [1, 2, 3, 10])
    got = {r["q"]: r["value"] for r in quantiles.exact_quantiles(df, ["x"], [0.25, 0.995])
           .collect()}
    assert got[0.25] == pytest.approx(1.75)
    assert got[0.995] == pytest.approx(9.895)


def test_exact_quantiles_refinement_rounds_agree_with_numpy(spark):
    rng = np.random.default_rng(7)
    xs = np.concatenate([rng.normal(size=3000), np.full(2000, 0.25), rng.integers(0, 5, 500)])
    groups = rng.integers(0, 3, len(xs))
    df = spark.createDataFrame([(int(g), float(x)) for g, x in zip(groups, xs)],
                               "g int, x double")
    probs = [0.0, 0.1, 0.5, 0.9, 1.0]
    # A tiny per-task limit forces several narrowing rounds.
    rows = quantiles.exact_quantiles(df, ["x"], probs, by=["g"], sketch_size=200, most_ranked=40,
                                     small=10).collect()
    for r in rows:
        want = np.quantile(xs[groups == r["g"]], r["q"])
        assert r["value"] == pytest.approx(want, abs=1e-12)
    assert len(rows) == 3 * len(probs)


def test_skew_matches_bias_corrected_formula(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 1.0), (10.0, None)],
                               "x double, c double")
    got = {r["column_name"]: r["skew"] for r in profile.skew_profile(df).collect()}
    assert got["x"] == pytest.approx(1.7636326148)
    assert got["c"] == 0.0


def test_skew_is_null_under_three_values(spark):
    df = _values(spark, [1, 2, None])
    assert profile.skew_profile(df).first()["skew"] is None


def test_pairwise_correlation_uses_complete_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 5.0), (None, 9.0)],
                               "a double, b double")
    rows = {(r["col_a"], r["col_b"]): r for r in profile.correlations(df, ["a", "b"]).collect()}
    assert rows[("a", "b")]["r"] == pytest.approx(0.7205766921)
    assert rows[("b", "a")]["r"] == pytest.approx(0.7205766921)
    assert rows[("a", "a")]["r"] == 1.0
    assert rows[("a", "b")]["n_pairs"] == 3


def test_constant_group_histogram_is_widened(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 1.0)], "k string, x double")
    rows = sorted(ts.equal_width_bins(df, ["k"], "x", 2).collect(), key=lambda r: r["bin"])
    assert [r["lower"] for r in rows] == [0.5, 1.0]
    assert rows[-1]["upper"] == 1.5
    assert [r["count"] for r in rows] == [0, 2]


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,)], "t string")
    assert clean.mode_values(df, ["t"])["t"] == "a"
    filled = clean.fill_mode(df, ["t"]).collect()
    assert sorted(r["t"] for r in filled) == ["a", "a", "b", "c"]


def test_median_fill_before_and_after_dedupe(spark):
    df = _values(spark, [1, 1, 3, 5, None])
    assert clean.median_values(df, ["x"])["x"] == 2.0
    assert clean.median_values(clean.dedupe(df), ["x"])["x"] == 3.0


def test_validate_counts_each_rule(spark):
    # Made-up passenger rows for the test: one NULL age, one bad fare and a repeated id.
    df = spark.createDataFrame([(1, 0, 30.0, 10.0), (2, 1, None, -1.0), (2, 3, 130.0, 5.0),
                                (4, None, 5.0, 1.0)],
                               "id long, survived long, age double, fare double")
    rules = [("no_nulls", "no_nulls", None), ("age_range", "range", ("age", 0, 120)),
             ("fare_non_negative", "non_negative", "fare"),
             ("survived_allowed", "allowed", ("survived", [0, 1])),
             ("unique_id", "unique", "id")]
    got = {r["rule"]: r for r in clean.validate(df, rules).collect()}
    assert got["no_nulls"]["violations"] == 2
    assert got["age_range"]["violations"] == 1
    assert got["fare_non_negative"]["violations"] == 1
    assert got["survived_allowed"]["violations"] == 2
    assert got["unique_id"]["violations"] == 1
    assert {r["failed_rules"] for r in got.values()} == {5}


def test_cap_values_keeps_nulls(spark):
    df = _values(spark, [1, 2, 3, 10, None])
    capped, caps = clean.cap_values(df, ["x"], 0.995)
    assert caps["x"] == pytest.approx(9.895)
    got = sorted((r["x"] for r in capped.collect()), key=lambda v: (v is None, v))
    assert got[:4] == pytest.approx([1, 2, 3, 9.895]) and got[4] is None


def test_one_hot_drops_first_level(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,)], "s string")
    levels = fe.fit_levels(df, "s")
    assert levels == ["a", "b", "c"]
    flags = fe.one_hot(F.col("s"), levels, "s")
    assert sorted(flags) == ["s_b", "s_c"]
    rows = df.select("s", *[c.alias(n) for n, c in flags.items()]).collect()
    none_row = next(r for r in rows if r["s"] is None)
    assert none_row["s_b"] == 0.0 and none_row["s_c"] == 0.0


def test_many_levels_are_numbered_in_order(spark):
    # Made-up levels: far more than a plan could hold, one of them with letters beyond ASCII.
    df = spark.range(100_000).select(F.format_string("n%06d", "id").alias("place")).unionByName(
        spark.createDataFrame([("é",), (None,), ("n000000",), ("N000001",)], "place string"))
    levels = fe.numbered_levels(df, "place", "at")
    assert levels.count() == 100_002
    got = {r["place"]: r["at"] for r in levels.where("at < 3 OR at > 99999").collect()}
    assert got == {"N000001": 0, "n000000": 1, "n000001": 2, "n099999": 100_000,
                   "é": 100_001}


def test_age_band_is_right_closed(spark):
    df = _values(spark, [0, 10, 11, 100, 101], "age")
    got = [r[0] for r in df.select(fe.age_band(F.col("age"))).collect()]
    assert got == [None, 3, 2, 0, None]


def test_fill_gaps_forward_then_backward(spark):
    rows = [("t", i, v) for i, v in enumerate([None, 2.0, None, 5.0, None])]
    df = spark.createDataFrame(rows, "k string, d int, x double")
    got = [r["x"] for r in ts.fill_gaps(df, ["k"], "d", ["x"]).orderBy("d").collect()]
    assert got == [2.0, 2.0, 2.0, 5.0, 5.0]


def test_moving_average_and_partial_smooth(spark):
    df = spark.createDataFrame([("t", i, float(v)) for i, v in enumerate([3, 6, 9, 12])],
                               "k string, d int, x double")
    out = df.withColumns({
        "ma": ts.moving_average("x", ["k"], "d", 3),
        "sm": F.avg("x").over(ts.trailing(["k"], "d", 3))}).orderBy("d").collect()
    assert [r["ma"] for r in out] == [None, None, 6.0, 9.0]
    assert [r["sm"] for r in out] == [3.0, 4.5, 6.0, 9.0]


def test_growth_is_null_on_first_row(spark):
    df = spark.createDataFrame([("t", i, float(v)) for i, v in enumerate([10, 11, 12])],
                               "k string, d int, x double")
    got = [r["g"] for r in df.withColumn("g", ts.growth("x", ["k"], "d")).orderBy("d").collect()]
    assert got[0] is None and got[1:] == pytest.approx([1.1, 1.2])


def test_global_row_number_across_partitions(spark):
    from tablework.operators.relational import global_row_number
    rng = np.random.default_rng(4)
    rows = [(int(n), f"v{i:04d}") for i, n in enumerate(rng.integers(1, 6, 500))]
    df = spark.createDataFrame(rows, "n long, value string")
    got = global_row_number(df, [F.desc("n"), F.asc("value")], "rank", partitions=7).collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r["n"], r["value"]) for r in sorted(got, key=lambda r: r["rank"])] == want
    assert sorted(r["rank"] for r in got) == list(range(1, 501))


def test_global_row_number_leaves_stored_rows_in_place(spark):
    from tablework.operators.relational import global_row_number
    df = spark.createDataFrame([("b",), (None,), ("a",), ("a",), ("",)], "value string")
    out = global_row_number(df, [F.col("value")], "_place", partitions=3)
    assert [(r["_place"], r["value"]) for r in out.orderBy("_place").collect()] == [
        (1, None), (2, ""), (3, "a"), (4, "a"), (5, "b")]
    assert "row_number" not in out._jdf.queryExecution().executedPlan().toString()
    assert global_row_number(df.limit(0), [F.col("value")]).count() == 0


def test_table_profile_counts_typed_values(spark):
    import decimal
    rows = [(1, 0.0, decimal.Decimal("1.10"), "a"), (1, -0.0, decimal.Decimal("1.1"), "b"),
            (2, float("nan"), decimal.Decimal("1.10"), "b"), (None, float("nan"), None, None),
            (3, 2.5, decimal.Decimal("2.00"), "a")]
    df = spark.createDataFrame(rows, "i long, x double, m decimal(4,2), s string")
    got = {r["column_name"]: r for r in profile.table_profile(df).collect()}
    assert got["i"]["distinct_values"] == 3 and got["i"]["missing"] == 1
    assert got["x"]["distinct_values"] == 3      # 0.0 and -0.0 are one value, NaN is one
    assert got["m"]["distinct_values"] == 2      # decimals keep their scale: 1.10 and 2.00
    assert got["s"]["distinct_values"] == 2 and got["s"]["top_value"] == "a"
    assert got["s"]["top_pct"] == pytest.approx(50.0)


def test_all_missing_strategies_equal_each_strategy(spark):
    rows = [(1, 2.0, "a", 5), (2, None, "b", 6), (3, float("nan"), "c", None),
            (None, 4.0, None, 7), (5, 1.0, "e", 8)]
    df = spark.createDataFrame(rows, "k long, x double, t string, other long")
    cols = ["k", "x", "t"]
    got = sorted(clean.all_missing_strategies(df, cols).collect(), key=str)
    want = []
    for s in clean.STRATEGIES:
        part = clean.handle_missing(df, s).select(F.lit(s).alias("strategy"), *cols)
        want += [r for r in part.collect()]

    def norm(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else
                     (float(v) if isinstance(v, int) else v) for v in r)
    assert sorted(map(norm, got), key=str) == sorted(map(norm, want), key=str)


def test_row_and_key_extras_in_one_pass(spark):
    rows = [(1, "a", 1.0), (1, "a", 1.0), (1, "b", 2.0), (2, None, None), (2, None, None),
            (None, "c", 3.0), (None, "d", 4.0), (3, "e", float("nan")), (3, "e", float("nan"))]
    df = spark.createDataFrame(rows, "k long, t string, x double")
    for keys in (["k"], ["k", "t"]):
        got = clean.extra_rows_by_row_and_key(df, keys).first()
        assert got["row_extra"] == clean.extra_rows(df).first()["extra_rows"] == 3
        assert got["key_extra"] == clean.extra_rows(df, keys).first()["extra_rows"]


def test_table_profile_numbers_match_numpy(spark):
    rng = np.random.default_rng(12)
    xs = rng.gamma(2.0, 3.0, size=301)
    rows = [(float(x), 0.1, (float(i) if i < 2 else None), int(i % 7)) for i, x in enumerate(xs)]
    rows.append((float("nan"), 0.1, None, 3))
    df = spark.createDataFrame(rows, "x double, c double, few double, k long")
    got = {r["column_name"]: r for r in profile.table_profile(df).collect()}

    def skew(v):
        n, d = len(v), v - v.mean()
        g1 = math.sqrt(n) * (d ** 3).sum() / ((d ** 2).sum() ** 1.5)
        return g1 * math.sqrt(n * (n - 1)) / (n - 2)
    ks = np.array([r[3] for r in rows], dtype=float)
    assert got["x"]["mean"] == pytest.approx(xs.mean(), rel=1e-12)
    assert got["x"]["median"] == pytest.approx(float(np.median(xs)), rel=1e-12)
    assert got["x"]["skew"] == pytest.approx(skew(xs), rel=1e-9)
    assert got["k"]["skew"] == pytest.approx(skew(ks), rel=1e-9)
    assert got["k"]["median"] == float(np.median(ks))
    assert got["c"]["skew"] == 0.0 and got["c"]["distinct_values"] == 1
    assert got["few"]["skew"] is None and got["few"]["missing"] == len(rows) - 2


def test_describe_numeric_groups_match_numpy(spark):
    rng = np.random.default_rng(21)
    rows = [(g, float(v)) for g, v in zip(rng.choice(["a", "b", None], 200), rng.normal(5, 2, 200))]
    rows += [("one", 3.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in profile.describe_numeric(df, ["x"], by=["g"]).collect()}
    assert set(got) == {"a", "b", None, "one"}
    for g in ("a", "b", None):
        v = np.array([x for k, x in rows if k == g and x is not None])
        r = got[g]
        assert r["n"] == len(v)
        assert r["mean"] == pytest.approx(v.mean(), rel=1e-12)
        assert r["std"] == pytest.approx(v.std(ddof=1), rel=1e-10)
        assert (r["min"], r["max"]) == (v.min(), v.max())
        assert [r["q1"], r["median"], r["q3"]] == pytest.approx(
            list(np.quantile(v, [0.25, 0.5, 0.75])), rel=1e-12)
    assert got["one"]["std"] is None and got["one"]["skew"] is None and got["one"]["n"] == 1


def test_quantiles_keep_a_null_group_when_narrowing(spark):
    rng = np.random.default_rng(8)
    rows = [(g, float(v)) for g, v in zip(rng.choice(["a", None], 400), rng.normal(size=400))]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r["g"], r["q"]): r["value"] for r in
           quantiles.exact_quantiles(df, ["x"], [0.1, 0.5, 0.9], by=["g"], sketch_size=200,
                                     most_ranked=8, small=10).collect()}
    for g in ("a", None):
        v = np.array([x for k, x in rows if k == g])
        for q in (0.1, 0.5, 0.9):
            assert got[(g, q)] == pytest.approx(float(np.quantile(v, q)), rel=1e-12)


def test_silhouette_of_two_clear_clusters(spark):
    df = spark.createDataFrame([(i, float(x), 0.0, c) for i, (x, c) in
                                enumerate([(0, 0), (1, 0), (4, 1), (5, 1)])],
                               "id long, x double, y double, cluster int")
    s, n = segment.silhouette(df, ["x", "y"], "id")
    assert n == 4 and s == pytest.approx(0.7460317460)


def _brute_silhouette(pts, labels):
    pts = np.asarray(pts, dtype=float)
    labels = np.asarray(labels)
    total = 0.0
    for i in range(len(pts)):
        dist = np.sqrt(((pts - pts[i]) ** 2).sum(axis=1))
        own = labels == labels[i]
        if own.sum() == 1:
            continue
        a = dist[own].sum() / (own.sum() - 1)
        b = min(dist[labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        total += (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    return total / len(pts)


def test_silhouette_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = [(i, float(x), float(y), int(c)) for i, (x, y, c) in
            enumerate(zip(rng.normal(size=60), rng.normal(size=60), rng.integers(0, 3, 60)))]
    rows += [rows[0], rows[0], rows[5]]          # copies of whole rows
    rows += [(100, 9.0, 9.0, 7)]                  # a row alone in its cluster
    df = spark.createDataFrame(rows, "id long, x double, y double, cluster int")
    want = _brute_silhouette([(r[1], r[2]) for r in rows], [r[3] for r in rows])
    score, used = segment.silhouette(df, ["x", "y"], "id")
    assert used == len(rows)
    assert score == pytest.approx(want, abs=1e-12)


def test_merged_points_keep_silhouettes_and_centres(spark):
    rng = np.random.default_rng(11)
    middle = np.array([(0, 0), (4, 1), (1, 5), (6, 6)])
    own = rng.integers(0, 4, 2500)
    pts = middle[own] + rng.normal(size=(2500, 2))
    df = spark.createDataFrame([(i, float(x), float(y), int(c), int(c > 1)) for i, ((x, y), c) in
                                enumerate(zip(pts, own))],
                               "id long, x double, y double, a int, b int")
    exact, _ = segment.silhouettes(df, ["x", "y"], "id", ["a", "b"])
    assert exact[0] == pytest.approx(_brute_silhouette(pts, own), abs=1e-9)
    near, used = segment.silhouettes(df, ["x", "y"], "id", ["a", "b"], most=900)
    assert used == 2500 and near == pytest.approx(exact, abs=0.02)
    whole, cells = (segment.kmeans_centres(df, ["x", "y"], [4], 5, most=most)[4]
                    for most in (20_000, 400))
    assert sorted(map(tuple, cells.round(6))) == sorted(map(tuple, whole.round(6)))


def test_inertia_matches_numpy(spark):
    pts = [(0.0, 0.0, 0), (2.0, 0.0, 0), (10.0, 1.0, 1), (10.0, 3.0, 1)]
    df = spark.createDataFrame(pts, "x double, y double, cluster int")
    r = segment.inertia(df, ["x", "y"]).first()
    assert r["inertia"] == pytest.approx(2.0 + 2.0) and r["clusters"] == 2


def test_segment_names_follow_thresholds(spark):
    df = spark.createDataFrame([(60.0, 60.0), (45.0, 60.0), (44.9, 39.9)], "i double, s double")
    got = [r[0] for r in df.select(segment.segment_name(F.col("i"), F.col("s"))).collect()]
    assert got == ["High Income / High Spend", "Average", "Low Income / Low Spend"]


def test_next_weekdays_skip_weekends(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5),), (dt.date(2024, 1, 6),)], "d date")
    rows = df.select("d", F.inline(next_weekdays(F.col("d"), 6))).collect()
    fri = [r["forecast_date"] for r in rows if r["d"] == dt.date(2024, 1, 5)]
    sat = [r["forecast_date"] for r in rows if r["d"] == dt.date(2024, 1, 6)]
    assert fri == [dt.date(2024, 1, d) for d in (8, 9, 10, 11, 12, 15)]
    assert sat[0] == dt.date(2024, 1, 8)
    assert all(d.weekday() < 5 for d in fri + sat)


def test_date_parsing_rejects_bad_input(spark):
    # Made-up date strings in the formats a catalogue export contains.
    df = spark.createDataFrame([(s,) for s in [" 9/3/2017 ", "13/45/2019", "2/30/2019",
                                               "June 5, 2016", "june 5, 2016", "unknown", None]],
                               "s string")
    rows = df.select(parse_mdy(F.col("s")).alias("a"), parse_free_date(F.col("s")).alias("b")
                     ).collect()
    assert [r["a"] for r in rows] == [dt.date(2017, 9, 3)] + [None] * 6
    assert [r["b"] for r in rows] == [dt.date(2017, 9, 3), None, None, dt.date(2016, 6, 5),
                                      dt.date(2016, 6, 5), None, None]


def test_first_number_and_month_names(spark):
    df = spark.createDataFrame([("97 min", 1), ("3 Seasons", 12), ("n/a", 7), (None, 2)],
                               "d string, m int")
    rows = df.select(first_number(F.col("d")).alias("n"), month_abbr(F.col("m")).alias("a")
                     ).collect()
    assert [r["n"] for r in rows] == [97, 3, None, None]
    assert [r["a"] for r in rows] == ["Jan", "Dec", "Jul", "Feb"]


def test_seeded_hash_ignores_layout(spark):
    df = spark.range(2000).withColumn("h", seeded_hash(42, F.col("id")))
    a = {r["id"]: r["h"] for r in df.collect()}
    b = {r["id"]: r["h"] for r in df.repartition(7).collect()}
    assert a == b
    share = np.mean([fe_flag for fe_flag in (v < 0.2 * 2 ** 32 for v in a.values())])
    assert abs(share - 0.2) < 0.03


def test_adf_p_value_near_five_percent_point():
    assert adf_pvalue(-2.86) == pytest.approx(0.05, abs=0.003)
    assert adf_pvalue(5.0) == 1.0


def test_adf_separates_random_walk_from_noise():
    rng = np.random.default_rng(11)
    noise = rng.normal(size=800)
    walk = np.cumsum(noise)
    assert adf_test(noise)[1] < 0.01
    assert adf_test(walk)[1] > 0.05


def test_adf_accumulator_equals_array_test_for_any_batching():
    rng = np.random.default_rng(5)
    for n in (10, 57, 400):
        x = np.cumsum(rng.normal(size=n)) + 50
        want = adf_test(x)
        for cuts in ([], [1], [3, 4, 30], list(range(1, n))):
            acc = AdfAccumulator(n)
            for part in np.split(x, [c for c in cuts if c < n]):
                acc.feed(part)
            got = acc.result()
            assert got[2:] == want[2:]
            assert got[0] == pytest.approx(want[0], rel=1e-7, abs=1e-9)


def test_adf_tests_per_series_match_array_test(spark):
    rng = np.random.default_rng(9)
    start = dt.date(2020, 1, 1)
    rows, series = [], {}
    for tick, n in (("WALK", 300), ("NOISE", 120), ("SHORT", 6), ("HOLES", 80)):
        x = (np.cumsum(rng.normal(size=n)) + 100) if tick != "NOISE" else rng.normal(size=n)
        vals = [float(v) for v in x]
        if tick == "HOLES":
            vals[3] = None
            vals[10] = float("nan")
        rows += [(tick, start + dt.timedelta(days=i), v) for i, v in enumerate(vals)]
        series[tick] = np.array([v for v in vals if v is not None and v == v])
    rows += [("EMPTY", start, None), ("EMPTY", start + dt.timedelta(days=1), None)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "ticker string, d date, close double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {(r["ticker"], r["series"]): r for r in adf_tests(df, "ticker", "d", "close").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == 10
    for tick, x in series.items():
        for kind, values in (("levels", x), ("differences", np.diff(x))):
            r = got[(tick, kind)]
            if len(values) < 10:
                assert r["status"] == "too_short" and r["n_obs"] == len(values)
                continue
            stat, pv, lag, nobs = adf_test(values)
            assert r["status"] == "ok" and (r["used_lag"], r["n_obs"]) == (lag, nobs)
            assert r["adf_stat"] == pytest.approx(stat, rel=1e-7)
            assert r["p_value"] == pytest.approx(pv, rel=1e-6, abs=1e-12)
    assert got[("EMPTY", "levels")]["status"] == "too_short"
    assert got[("EMPTY", "differences")]["n_obs"] == 0


def test_arima_recovers_trendless_walk_forecast():
    rng = np.random.default_rng(5)
    e = rng.normal(size=600)
    y = np.zeros(600)
    for t in range(2, 600):
        y[t] = 0.5 * y[t - 1] - 0.2 * y[t - 2] + e[t]
    levels = 100 + np.cumsum(y)
    fc, lo, hi, aic = arima_112_like(levels, 2, 2, 60)
    assert len(fc) == 60 and np.all(lo < fc) and np.all(fc < hi)
    assert np.all(np.diff(hi - lo) >= -1e-9)
    assert math.isfinite(aic)
    assert abs(fc[-1] - levels[-1]) < 10


def test_arma_fit_finds_the_coefficients_behind_a_series():
    rng = np.random.default_rng(3)
    e = rng.normal(size=5002)
    y = np.zeros(5002)
    for t in range(2, 5002):
        y[t] = 0.5 * y[t - 1] - 0.4 * y[t - 2] + e[t] + 0.6 * e[t - 1] + 0.3 * e[t - 2]
    params, variance = fit_arma_css(y[2:], 2, 2)
    assert params == pytest.approx([0.5, -0.4, 0.6, 0.3], abs=0.08)
    assert variance == pytest.approx(1.0, abs=0.08)


def test_relational_helpers(spark):
    from tablework.operators import relational as rel
    df = spark.createDataFrame([(1, "a", 2.5, "x"), (2, None, -1234.567, "7"), (3, "b", None, "y")],
                               "id long, k string, v double, t string")
    assert rel.select_by_type(df, "numeric").columns == ["id", "v"]
    assert rel.select_by_type(df, "other").columns == ["k", "t"]
    assert rel.project(df, keep=["id", "k"], rename=["key", "kind"]).columns == ["key", "kind"]
    assert rel.project(df, drop=["t"], rename={"v": "value"}).columns == ["id", "k", "value"]
    cast = rel.cast_columns(df, {"t": "int", "k": "category", "missing": "int"})
    assert [r["t"] for r in cast.orderBy("id").collect()] == [None, 7, None]
    assert cast.schema["k"].metadata == {"nominal": True}
    assert rel.filter_values(df, "k", ["a"]).count() == 1
    assert rel.filter_values(df, "k", ["a"], negate=True).count() == 2
    assert rel.filter_range(df, "v", lo=0).count() == 1
    assert rel.filter_range(df, "v").count() == 2
    assert rel.append(df, df).count() == 6
    labels = rel.format_measures(df, {"v": "currency"}).orderBy("id").collect()
    assert [r["v_label"] for r in labels] == ["$2.50", "-$1,234.57", None]
    top = rel.top_k(df, [F.desc("id")], 2)
    assert [r["id"] for r in rel.ranked(top, [F.desc("id")]).orderBy("rank").collect()] == [3, 2]


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_group_figures_reach_every_row(spark, limit):
    from tablework.operators.relational import attach_groups
    rows = spark.createDataFrame([(i, "hot" if i % 3 else None, float(i)) for i in range(300)]
                                 + [(300, "other", None)], "id long, k string, v double")
    groups = spark.createDataFrame([("hot", 1), (None, 2)], "k string, n int")
    got = attach_groups(rows, groups, ["k"], ["id", "v"], "left", limit)
    assert got.columns == ["id", "k", "v", "n"]
    assert {r["id"]: r["n"] for r in got.collect()} == {
        **{i: 1 if i % 3 else 2 for i in range(300)}, 300: None}
    assert attach_groups(rows, groups, ["k"], ["id"], limit=limit).count() == 300
