"""Frequent values, row fingerprints and numeric summaries against plain Python."""

import random
from collections import Counter

import numpy as np
import pytest

from tablework.functions.columns import numeric_columns
from tablework.operators import clean, profile, quantiles
from tablework.operators.frequent import most_frequent
from tablework.operators.relational import cast_columns


@pytest.mark.parametrize("tracked", [16, 4096])
def test_most_frequent_values_equal_a_full_count(spark, tracked):
    draw = random.Random(tracked)
    rows = [(draw.choice(["b", "a", "", None]) if draw.random() < 0.3 else f"v{i}",
             draw.choice(["x", "y"]), f"only {i}", None, i % 3) for i in range(3000)]
    rows += [("tie 1", "x", "z", None, 0), ("tie 1", "y", None, None, 0)]
    df = spark.createDataFrame(rows, "hot string, even string, single string, none string, n int")
    got = {r["column_name"]: (r["value"], r["n"], r["non_null"])
           for r in most_frequent(df, df.columns, tracked).collect()}
    for i, name in enumerate(df.columns):
        counts = Counter(str(r[i]) for r in rows if r[i] is not None)
        if not counts:
            assert name not in got
            continue
        value = min(counts, key=lambda v: (-counts[v], v))
        assert got[name] == (value, counts[value], sum(counts.values()))


def test_fingerprints_keep_null_empty_and_moved_values_apart(spark):
    rows = [("", None), (None, ""), (None, None), ("", ""), ("a", None), (None, "a"),
            ("ab", "c"), ("a", "bc"), ("a", None)]
    df = spark.createDataFrame(rows, "x string, y string")
    assert clean.extra_rows(df).first()[0] == 1
    assert tuple(clean.extra_rows_by_row_and_key(df, ["x"]).first()) == (1, 5)
    assert clean.extra_rows(df.limit(0)).first()[0] == 0


def test_summary_of_values_beyond_one_sketch(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SMALL_GROUP", 10)
    values = np.random.default_rng(5).normal(size=20_000)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    row = profile.describe_numeric(df).first()
    assert [row["q1"], row["median"], row["q3"]] == pytest.approx(
        list(np.quantile(values, [0.25, 0.5, 0.75])), rel=1e-12)
    assert row["std"] == pytest.approx(values.std(ddof=1))


def test_categories_stay_out_of_numeric_summaries(spark):
    df = spark.createDataFrame([(1, 2.0), (3, 4.0)], "code int, x double")
    assert numeric_columns(cast_columns(df, {"code": "category"}).schema) == ["x"]
