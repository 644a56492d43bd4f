"""Cleaning and validation: fills, de-duplication, capping, rule checks, cleaning reports.

Fill values and caps are table-wide statistics: one aggregate computes them all, the single
resulting row is brought to the driver (it is bounded by the number of columns) and applied
as literals, so the table itself is never shuffled to fill it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tablework.functions.columns import null_cells, numeric_columns
from tablework.operators.frequent import most_frequent
from tablework.operators.quantiles import exact_quantiles

STRATEGIES = ("drop", "zero", "median", "keep")


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def dedupe(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) kept once.

    ``dropDuplicates`` aggregates partially before its shuffle, so a row repeated in a third
    of the table collapses on the map side.
    """
    return df.dropDuplicates()


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables where rows sharing the key are exact copies.

    On such tables this equals :func:`dedupe`, but the shuffle is keyed by ``keys`` only and
    Catalyst can prune every column the caller does not use, so a job that needs three
    columns reads three columns instead of the whole row. Copies are combined on the map
    side, so a key repeated in a third of the table does not reach one task.
    """
    return df.dropDuplicates(list(keys))


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs of the named columns by constants."""
    return df.withColumns({c: F.coalesce(_q(c), F.lit(v)) for c, v in values.items()})


def quantile_values(df: DataFrame, columns: Sequence[str], q: float) -> dict[str, float | None]:
    """Exact interpolated ``q`` quantile of each column, as a small dict on the driver."""
    rows = exact_quantiles(df, columns, [q]).select("column_name", "value").collect()
    found = {r["column_name"]: r["value"] for r in rows}
    return {c: found.get(c) for c in columns}


def median_values(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column (NULL when the column has no values)."""
    return quantile_values(df, columns, 0.5)


def mode_values(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-NULL value of each column as text; ties go to the smallest value.

    Only candidates are counted where a column has a frequent value; see :mod:`frequent`.
    """
    found = {r["column_name"]: r["value"] for r in most_frequent(df, columns).collect()}
    return {c: found.get(c) for c in columns}


def fill_with(df: DataFrame, fills: Mapping[str, object], widen: bool = True) -> DataFrame:
    """Coalesce each named column with its fill value; with ``widen`` columns become double."""
    out = {}
    for c, v in fills.items():
        if widen:
            out[c] = F.coalesce(_q(c).cast("double"), F.lit(v).cast("double"))
        else:
            typ = df.schema[c].dataType
            out[c] = F.coalesce(_q(c), F.lit(v).cast(typ))
    return df.withColumns(out) if out else df


def fill_median(df: DataFrame, columns: Sequence[str] | None = None,
                fit_on: DataFrame | None = None) -> DataFrame:
    """Fill NULLs of numeric columns with the exact median of ``fit_on`` (default ``df``).

    Filled columns become double. A column with no values stays NULL.
    """
    cols = list(columns) if columns is not None else numeric_columns(df.schema)
    source = fit_on if fit_on is not None else df
    return fill_with(df, median_values(source, cols))


def fill_mode(df: DataFrame, columns: Sequence[str],
              fit_on: DataFrame | None = None) -> DataFrame:
    """Fill NULLs of text columns with their most frequent value, ties to the smallest."""
    source = fit_on if fit_on is not None else df
    return fill_with(df, mode_values(source, columns), widen=False)


def handle_missing(df: DataFrame, strategy: str) -> DataFrame:
    """One switch for missing values: ``drop`` rows, fill ``zero``, fill ``median`` or ``keep``.

    Fills touch numeric columns only.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    if strategy == "drop":
        return df.na.drop()
    if strategy == "keep":
        return df
    nums = numeric_columns(df.schema)
    if strategy == "zero":
        return df.withColumns({c: F.coalesce(_q(c), F.lit(0).cast(df.schema[c].dataType))
                               for c in nums})
    return fill_median(df, nums)


def all_missing_strategies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every strategy of :func:`handle_missing` applied to ``df``, stacked with ``strategy``.

    Equal to the union of ``handle_missing(df, s)`` for each strategy (restricted to
    ``columns``), but read in one scan: each row is fanned out to the strategies, ``drop``
    keeps it only when no column of ``df`` is NULL or NaN, and the fills are column
    expressions. Only the medians need a pass of their own.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    nums = [c for c in numeric_columns(df.schema) if c in set(columns)]
    medians = median_values(df, nums)
    missing = [_q(c).isNull() | F.isnan(_q(c)) if isinstance(t, (FloatType, DoubleType))
               else _q(c).isNull() for c, t in fields.items()]
    any_missing = F.lit(False)
    for m in missing:
        any_missing = any_missing | m
    strategy = F.col("strategy")

    def value(c):
        if c not in nums:
            return _q(c).alias(c)
        return (F.when(strategy == "zero", F.coalesce(_q(c), F.lit(0).cast(fields[c])))
                .when(strategy == "median", F.coalesce(_q(c).cast("double"),
                                                       F.lit(medians[c]).cast("double")))
                .otherwise(_q(c)).alias(c))

    fanned = df.select(*[_q(c) for c in columns], any_missing.alias("_missing"),
                       F.explode(F.array(*[F.lit(s) for s in STRATEGIES])).alias("strategy"))
    kept = fanned.where(~((strategy == "drop") & F.col("_missing")))
    return kept.select("strategy", *[value(c) for c in columns])


def row_fingerprint(columns: Sequence[str]) -> Column:
    """128 bits that stand for the values of a row: 16 bytes to shuffle in place of the row.

    Which columns are NULL is part of it, so NULL differs from empty text and from a value in
    another column.
    """
    values = [_q(c) for c in columns]
    nulls = F.concat(*[v.isNull().cast("int").cast("string") for v in values])
    return F.struct(F.xxhash64(nulls, *values).alias("a"),
                    F.xxhash64(F.lit("second"), *reversed(values), nulls).alias("b"))


def extra_rows(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One row ``extra_rows``: rows beyond the first per whole row, or per key when given.

    Rows compare NULL equal to NULL. They are grouped by fingerprint, and partially on the map
    side, so copies and hot keys shrink before the shuffle.
    """
    grouped = df.groupBy(row_fingerprint(keys or df.columns).alias("_row")).count()
    return grouped.agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("extra_rows"))


def extra_rows_by_row_and_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row ``(row_extra, key_extra)``: rows beyond the first per whole row and per key.

    Same counts as :func:`extra_rows` without and with ``keys``, from one scan: fingerprints of
    whole rows are counted first, and the per-key counts are sums over that table.
    """
    per_row = df.select(row_fingerprint(df.columns).alias("_row"), row_fingerprint(keys)
                        .alias("_key")).groupBy("_key", "_row").count()
    per_key = per_row.groupBy("_key").agg(
        F.sum("count").alias("_rows"), F.sum(F.col("count") - 1).alias("_copies"))
    return per_key.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("row_extra"),
        F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("long").alias("key_extra"))


def cap_values(df: DataFrame, columns: Sequence[str], q: float = 0.995,
               fit_on: DataFrame | None = None) -> tuple[DataFrame, dict[str, float | None]]:
    """Clip the upper tail of ``columns`` at their exact interpolated ``q`` quantile.

    Returns the capped table and the caps used. Values above a cap become the cap; NULLs and
    other values are unchanged.
    """
    source = fit_on if fit_on is not None else df
    caps = quantile_values(source, columns, q)
    out = df.withColumns({
        c: F.when(_q(c) > F.lit(caps[c]), F.lit(caps[c])).otherwise(_q(c))
        for c in columns if caps[c] is not None})
    return out, caps


def validate(df: DataFrame, rules: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Check rules and report ``(rule, violations, passed, failed_rules)`` without raising.

    Each rule is ``(name, kind, arg)`` with kind one of ``no_nulls`` (NULL cells over all
    columns), ``range`` (arg ``(column, lo, hi)``; NULL passes), ``non_negative`` (arg column),
    ``allowed`` (arg ``(column, values)``; NULL fails) and ``unique`` (arg key column).
    All but ``unique`` are evaluated in one aggregate pass.
    """
    aggs, unique_rules, order = [], [], []
    for name, kind, arg in rules:
        order.append(name)
        if kind == "no_nulls":
            expr = F.sum(null_cells(df.schema))
        elif kind == "range":
            col, lo, hi = arg
            expr = F.count_if((_q(col) < lo) | (_q(col) > hi))
        elif kind == "non_negative":
            expr = F.count_if(_q(arg) < 0)
        elif kind == "allowed":
            col, values = arg
            expr = F.count_if(~F.coalesce(_q(col).isin(list(values)), F.lit(False)))
        elif kind == "unique":
            unique_rules.append((name, arg))
            continue
        else:
            raise ValueError(f"unknown rule kind {kind!r}")
        aggs.append(F.coalesce(expr, F.lit(0)).cast("long").alias(name))
    parts = []
    if aggs:
        names = [a for a, k, _ in rules if k != "unique"]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n in names]))))
    for name, key in unique_rules:
        parts.append(extra_rows(df, [key]).select(F.lit(name).alias("rule"),
                                                  F.col("extra_rows").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # The report has one row per rule, so a window over all of it is tiny.
    everything = Window.partitionBy()
    return out.select(
        "rule", "violations", (F.col("violations") == 0).alias("passed"),
        F.sum((F.col("violations") > 0).cast("int")).over(everything).cast("int")
        .alias("failed_rules"))
