"""Every job that SQL can state is compared with its DuckDB statement.

The comparison runs on the 0.01 scale tables and, for the jobs that clean dirty input, on
the tables with nulls, repeated rows and repeated keys when they are available.
"""

from __future__ import annotations

import os

import pytest

from oracle import duck, same_rows
from tablework.plans import (blocks, catalog, houses, passengers, prices, quality, retail,
                             shoppers)
from tablework.streaming import sales

MODULES = [retail, catalog, prices, passengers, quality, houses, blocks, shoppers, sales]


def _cases():
    for mod in MODULES:
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = name[:-4].lower()
                if hasattr(mod, fn):
                    yield pytest.param(mod, fn, getattr(mod, name),
                                       id=f"{mod.__name__.rsplit('.', 1)[-1]}.{fn}")


@pytest.mark.parametrize("mod,fn,sql", list(_cases()))
def test_matches_sql(spark, sf_small, mod, fn, sql):
    got = getattr(mod, fn)(spark, sf_small).toPandas()
    want = duck(sql, sf_small)
    assert len(want.columns) == len(got.columns)
    want.columns = list(got.columns)
    ok, msg = same_rows(got, want, rel=1e-7, abs_tol=1e-7)
    assert ok, msg


DIRTY = ["exact_dedupe", "order_lines_ingest", "profit_by_dimension", "catalog_cleaning_job",
         "fill_price_gaps", "seasonal_decomposition", "fill_mode_text", "duplicate_count",
         "missing_value_policy", "upper_tail_capping", "percentile_position",
         "monthly_sales_stream", "request_drift_job"]


@pytest.mark.parametrize("mod,fn,sql", [c for c in _cases() if c.values[1] in DIRTY])
def test_matches_sql_on_dirty_tables(spark, data_root, mod, fn, sql):
    folder = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no dirty tables next to the scale folders")
    got = getattr(mod, fn)(spark, folder).toPandas()
    want = duck(sql, folder)
    want.columns = list(got.columns)
    ok, msg = same_rows(got, want, rel=1e-7, abs_tol=1e-7)
    assert ok, msg
