"""Profiling: shape, missing values, numeric and categorical summaries, correlations, facets.

Every summary over many columns is computed in one aggregate pass (wide ``agg``) or over an
unpivoted ``(column, value)`` table, never with one job per column.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, NumericType

from tablework.functions.columns import null_cells, numeric_columns, string_columns
from tablework.operators.frequent import most_frequent, text_values
from tablework.operators.quantiles import long_values, quantiles_of, summarize
from tablework.operators.relational import global_row_number
from tablework.session import materialize


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def overview(df: DataFrame) -> DataFrame:
    """``(position, column_name, spark_type, rows, columns, missing_cells)`` per column."""
    stats = df.agg(F.count(F.lit(1)).alias("rows"),
                   F.coalesce(F.sum(null_cells(df.schema)), F.lit(0)).alias("missing_cells"))
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("spark_type"))
               for i, f in enumerate(df.schema.fields)]
    return stats.select(F.inline(F.array(*structs)), "rows",
                        F.lit(len(df.columns)).alias("columns"), "missing_cells")


def missing_counts(df: DataFrame) -> DataFrame:
    """``(position, column_name, missing, rows)`` for every column, in one pass."""
    aggs = [F.count_if(_q(c).isNull()).alias(f"missing__{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    return wide.select("rows", F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.col(f"missing__{i}").alias("missing"))
        for i, c in enumerate(df.columns)])))


def missing_report(df: DataFrame, only_missing: bool = True) -> DataFrame:
    """``(column_name, missing, missing_pct)``; columns without NULLs are left out by default."""
    out = missing_counts(df).select(
        "position", "column_name", "missing",
        (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("missing_pct"))
    return out.where(F.col("missing") > 0) if only_missing else out


def skew_expr(col: Column) -> Column:
    """Bias-corrected sample skewness; 0 for a constant column, NULL under 3 values."""
    n = F.count(col)
    g1 = F.skewness(col)
    corrected = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(F.stddev_pop(col) == 0, F.lit(0.0))
            .otherwise(corrected))


def shape_label(skew: Column) -> Column:
    """'right-skewed' above 0.5, 'left-skewed' below -0.5, else 'symmetric' (NULL stays)."""
    return (F.when(skew > 0.5, "right-skewed").when(skew < -0.5, "left-skewed")
            .when(skew.isNotNull(), "symmetric"))


def moments(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``(by..., position, column_name, n, mean, std, min, max, skew)`` in one pass.

    The columns are unpivoted to ``(by..., column_name, value)`` and aggregated per column
    (and group), which keeps the aggregate small and code-generated whatever the width.
    """
    cols = list(columns)
    long = long_values(df, cols, by)
    x = F.col("value")
    g = long.groupBy(*[_q(b) for b in by], "column_name").agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"), skew_expr(x).alias("skew"))
    # One row per column: the position table is tiny and bounded by the width.
    pos = df.sparkSession.createDataFrame([(i + 1, c) for i, c in enumerate(cols)],
                                          "position int, column_name string")
    if by:
        out = g.join(F.broadcast(pos), "column_name")
    else:
        out = pos.join(g, "column_name", "left")
    return out.select(*[_q(b) for b in by], "position", "column_name",
                      F.coalesce(F.col("n"), F.lit(0)).alias("n"), "mean", "std", "min", "max",
                      "skew")


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition of ``left``'s keys with ``right``'s ``_k0, _k1...``, NULL equal NULL."""
    cond = None
    for i, k in enumerate(keys):
        c = left[k].eqNullSafe(right[f"_k{i}"])
        cond = c if cond is None else cond & c
    return cond


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None,
                     by: Sequence[str] = (), probs: Sequence[float] = (0.25, 0.5, 0.75)
                     ) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column (and group).

    One pass computes the moments together with the sketches that bound the quartiles, a second
    one the quartiles; no table of the values is kept. Other ``probs`` give columns q1, q2...
    in place of q1, median and q3. Columns marked as categories are left out by default.
    """
    cols = list(columns) if columns is not None else numeric_columns(df.schema, by)
    keys = [*by, "column_name"]
    names = (["q1", "median", "q3"] if tuple(probs) == (0.25, 0.5, 0.75)
             else [f"q{i + 1}" for i in range(len(probs))])
    long, x = long_values(df, cols, by), F.col("value")
    summary = summarize(long, keys, [
        F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
        F.max(x).alias("max"), skew_expr(x).alias("skew")])
    qs = quantiles_of(long, summary, keys, probs).withColumnsRenamed(
        {f"q{i}": f"_q{i}" for i in range(len(probs))} | {k: f"_k{i}" for i, k in enumerate(keys)})
    stats = summary.join(qs, _null_safe_on(summary, qs, keys), "left").select(
        *keys, "n", "mean", "std", "min",
        *[F.col(f"_q{i}").alias(name) for i, name in enumerate(names)], "max", "skew")
    # One row per column: the position table is tiny and bounded by the width.
    pos = df.sparkSession.createDataFrame([(i + 1, c) for i, c in enumerate(cols)],
                                          "position int, column_name string")
    if by:
        # A group whose values are all missing has its row too, with n = 0.
        groups = df.select(*[_q(b) for b in by]).distinct().select("*", F.inline(F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"))
            for i, c in enumerate(cols)])))
        known = stats.withColumnsRenamed({k: f"_k{i}" for i, k in enumerate(keys)})
        out = groups.join(known, _null_safe_on(groups, known, keys), "left")
    else:
        out = pos.join(stats, "column_name", "left")
    return out.select(*[_q(b) for b in by], "position", "column_name",
                      F.coalesce(F.col("n"), F.lit(0)).alias("n"), "mean", "std", "min", *names,
                      "max", "skew")


def skew_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, skew, shape)`` for each numeric column."""
    cols = list(columns) if columns is not None else numeric_columns(df.schema)
    return moments(df, cols).select("position", "column_name", "skew",
                                    shape_label(F.col("skew")).alias("shape"))


def categorical_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, n)`` for non-NULL values, as stored, of each column."""
    return text_values(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))


def typed_value_counts(df: DataFrame, columns: Sequence[str],
                       with_rows: bool = False) -> DataFrame:
    """``(column_name, whole, real, text, n)``: count of each non-NULL value of each column.

    With ``with_rows`` one more entry with a NULL ``column_name`` holds the table's row
    count, so shape and per-column counts come from the same scan.

    Integer columns are compared as BIGINT (``whole``), float and double columns as DOUBLE
    (``real``; -0.0 equals 0.0 and NaN equals NaN, as in SQL grouping) and every other
    column, decimals included, as its stored text (``text``); the two unused fields of a row are NULL. Grouping on typed
    values avoids formatting every number as text, which dominates the cost of wide tables.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    structs = []
    for c in columns:
        t = fields[c]
        whole = isinstance(t, IntegralType)
        real = isinstance(t, (FloatType, DoubleType))
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            (_q(c).cast("long") if whole else F.lit(None).cast("long")).alias("whole"),
            (_q(c).cast("double") if real else F.lit(None).cast("double")).alias("real"),
            (F.lit(None).cast("string") if whole or real else _q(c).cast("string"))
            .alias("text"),
            _q(c).isNotNull().alias("_present")))
    if with_rows:
        structs.append(F.struct(F.lit(None).cast("string").alias("column_name"),
                                F.lit(None).cast("long").alias("whole"),
                                F.lit(None).cast("double").alias("real"),
                                F.lit(None).cast("string").alias("text"),
                                F.lit(True).alias("_present")))
    long = df.select(F.inline(F.array(*structs))).where(F.col("_present"))
    return long.groupBy("column_name", "whole", "real", "text").agg(
        F.count(F.lit(1)).alias("n"))


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct count, top value (ties to smallest), its percent of non-NULL rows, missing."""
    cols = list(columns) if columns is not None else string_columns(df.schema)
    counts = categorical_counts(df, cols)
    top = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum("n").alias("non_null"),
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("k"), F.col("value")))
        .alias("top"))
    miss = missing_counts(df.select(*[_q(c) for c in cols]))
    return miss.join(top, "column_name", "left").select(
        "position", "column_name",
        F.coalesce(F.col("distinct_values"), F.lit(0)).alias("distinct_values"),
        F.col("top.value").alias("top_value"),
        (F.lit(100.0) * F.col("top.n") / F.col("non_null")).alias("top_pct"),
        "missing")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """``(value, n, share_pct, rank)`` of a column, NULLs excluded, ranked by n then value."""
    counts = df.where(_q(column).isNotNull()).groupBy(_q(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    # The count table has one row per distinct value, which is unbounded for a free-text
    # or key column: the total is a scalar and the ranking a distributed row number.
    total = counts.agg(F.sum("n")).first()[0]
    out = counts.withColumn("share_pct", F.lit(100.0) * F.col("n") / F.lit(total))
    ranked = global_row_number(out, [F.desc("n"), F.asc("value")], "rank")
    return ranked.select("value", "n", "share_pct", "rank")


def _pair_r(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pearson r and pair count per key of a long ``(keys..., x, y)`` table of complete pairs.

    Covariance over the product of population standard deviations; NULL for fewer than 2
    pairs or a constant side (a plain ``corr`` raises on a constant column under ANSI mode).
    """
    return pairs_df.groupBy(*keys).agg(
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("r"),
        F.count(F.lit(1)).alias("n_pairs"))


def _pair_sums(columns: Sequence[str], centre: Sequence[float]):
    """Sums over the complete rows of every ordered column pair, one row per pair and task.

    NULLs become zeros of the value matrix and of the mask, so products of the two matrices leave
    them out. Values are taken from the column's mean, which keeps the sums exact enough.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(columns)
        total = np.zeros((4, width, width))
        for batch in batches:
            # NULL arrives as NaN, and NaN counts as missing.
            values = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False)
                                      for i in range(width)]).astype(float) - centre
            mask = (~np.isnan(values)).astype(float)
            values = np.where(mask > 0, values, 0.0)
            sums, squares = values.T @ mask, (values ** 2).T @ mask
            total += np.array([mask.T @ mask, sums, squares, values.T @ values])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(columns, width)), pa.array(np.tile(columns, width)),
             *[pa.array(part.ravel()) for part in total]],
            ["col_a", "col_b", "n", "x", "xx", "xy"])
    return run


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair on pairwise-complete rows: ``(col_a, col_b, r, n_pairs)``.

    Each task multiplies its value and NULL-mask matrices, and only these small products are
    added up, so no row is copied per pair. r is NULL under 2 pairs or when a side is constant;
    r(a, a) is 1 whenever it is defined.
    """
    cols = list(columns)
    numbers = df.select(*[_q(c).cast("double").alias(f"_{i}") for i, c in enumerate(cols)])
    centre = [m or 0.0 for m in numbers.agg(*[
        F.avg(F.when(~F.isnan(c), F.col(c))) for c in numbers.columns]).first()]
    sums = numbers.mapInArrow(
        _pair_sums(cols, centre),
        "col_a string, col_b string, n double, x double, xx double, xy double").groupBy(
        "col_a", "col_b").agg(*[F.sum(c).alias(c) for c in ("n", "x", "xx", "xy")])
    # The same sums with the sides exchanged; one row per pair.
    other = sums.select(F.col("col_a").alias("_b"), F.col("col_b").alias("_a"),
                        F.col("x").alias("y"), F.col("xx").alias("yy"))
    both = sums.join(other, (F.col("col_a") == F.col("_a")) & (F.col("col_b") == F.col("_b")))
    means = F.create_map(*[x for c, m in zip(cols, centre) for x in (F.lit(c), F.lit(float(m)))])

    def variance(total: str, squares: str, column: str) -> Column:
        """Population variance; NULL for a constant, whose sums differ by rounding only."""
        square = F.try_divide(F.col(squares), F.col("n"))
        out = square - F.try_divide(F.col(total), F.col("n")) ** 2
        return F.when((out > 1e-12 * square) & (square > 1e-24 * means[F.col(column)] ** 2), out)

    covariance = F.try_divide(F.col("xy"), F.col("n")) - F.try_divide(
        F.col("x") * F.col("y"), F.col("n") ** 2)
    r = covariance / F.sqrt(variance("x", "xx", "col_a") * variance("y", "yy", "col_b"))
    r = F.when(F.col("n") < 2, F.lit(None)).when(
        (F.col("col_a") == F.col("col_b")) & r.isNotNull(), F.lit(1.0)).otherwise(r)
    return both.select("col_a", "col_b", r.alias("r"), F.col("n").cast("long").alias("n_pairs"))


def target_correlations(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Pearson r of each column with ``target`` on pairwise-complete rows, in one pass:
    ``(column_name, r, n_pairs)``; NULL when undefined."""
    structs = [F.struct(F.lit(c).alias("column_name"), _q(c).cast("double").alias("x"),
                        _q(target).cast("double").alias("y")) for c in columns]
    long = df.select(F.inline(F.array(*structs))).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    return _pair_r(long, ["column_name"])


def kpis(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(position, column_name, mean, median)`` for the given columns, from one scan."""
    out = describe_numeric(df, columns)
    return out.select("position", "column_name", "mean", "median")


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: kind, missing, non-NULL, distinct, numeric or categorical summary.

    Distinct and top values come from typed counts (see :func:`typed_value_counts`), which are
    summed up as they arrive and not stored; the numeric summary is that of
    :func:`describe_numeric`, NaN left out.
    """
    nums = numeric_columns(df.schema)
    counts = typed_value_counts(df, df.columns, with_rows=True)
    per_col = materialize(counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.sum("n").alias("nn"),
        F.min_by(F.struct(F.col("text").alias("value"), "n"),
                 F.struct((-F.col("n")).alias("k"), F.col("text"))).alias("top")))
    rows = per_col.where(F.col("column_name").isNull()).select("nn").first()
    numeric = F.col("column_name").isin(nums)
    per_col = per_col.select(
        "column_name", "distinct_values", "nn", F.when(~numeric, F.col("top.value"))
        .alias("top_value"), F.when(~numeric, F.lit(100.0) * F.col("top.n") / F.col("nn"))
        .alias("top_pct"))
    # One row per column of the input: its position in the schema.
    pos = df.sparkSession.createDataFrame([(i + 1, c) for i, c in enumerate(df.columns)],
                                          "position int, column_name string")
    parts = pos.join(per_col, "column_name", "left")
    if nums:
        parts = parts.join(describe_numeric(df, nums, probs=[0.5]).select(
            "column_name", "mean", F.col("q1").alias("median"), "skew"), "column_name", "left")
    else:
        parts = parts.select("*", *[F.lit(None).cast("double").alias(c)
                                    for c in ("mean", "median", "skew")])
    nn = F.coalesce(F.col("nn"), F.lit(0)).cast("long")
    return parts.select(
        "position", "column_name", F.when(numeric, "numeric").otherwise("other").alias("kind"),
        (F.lit(rows["nn"] if rows else 0).cast("long") - nn).alias("missing"),
        nn.alias("non_null"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).alias("distinct_values"),
        "mean", "median", "skew", "top_value", "top_pct")


def auto_insights(df: DataFrame, n_numeric: int = 3, n_text: int = 2) -> DataFrame:
    """Findings ``(kind, column_name, label, value)``: shape, missing cells, skew, top values."""
    nums = numeric_columns(df.schema)[:n_numeric]
    texts = string_columns(df.schema)[:n_text]
    head = df.agg(F.count(F.lit(1)).alias("rows"),
                  F.coalesce(F.sum(null_cells(df.schema)), F.lit(0)).alias("cells"))

    def finding(kind, label, value):
        return F.struct(F.lit(kind).alias("kind"),
                        F.lit(None).cast("string").alias("column_name"),
                        F.lit(label).alias("label"), value.cast("double").alias("value"))

    out = head.select(F.inline(F.array(
        finding("shape", "rows", F.col("rows")),
        finding("shape", "columns", F.lit(len(df.columns))),
        finding("missing", "cells", F.col("cells")))))
    if nums:
        out = out.unionByName(moments(df, nums).select(
            F.lit("skew").alias("kind"), "column_name",
            shape_label(F.col("skew")).alias("label"), F.col("skew").alias("value")))
    if texts:
        # Columns without any value give no finding.
        out = out.unionByName(most_frequent(df, texts).select(
            F.lit("top").alias("kind"), "column_name", F.col("value").alias("label"),
            (F.lit(100.0) * F.col("n") / F.col("non_null")).alias("value")))
    return out


def facet_domains(df: DataFrame, n_text: int = 4, max_values: int = 30,
                  n_numeric: int = 3) -> DataFrame:
    """Filter choices: value lists of low-cardinality text columns, ranges of numeric ones.

    Value facets come from the first ``n_text`` string columns with at most ``max_values``
    distinct non-NULL values; range facets from the first ``n_numeric`` numeric columns whose
    min differs from their max. Cardinality is checked before any value list is built.
    """
    texts = string_columns(df.schema)[:n_text]
    nums = numeric_columns(df.schema)[:n_numeric]
    parts = []
    if texts:
        # A sketch screens out high-cardinality columns; exact counts only for the rest.
        approx = df.agg(*[F.approx_count_distinct(_q(c), 0.01).alias(c) for c in texts]
                        ).first().asDict()
        maybe = [c for c in texts if approx[c] <= 2 * max_values + 10]
        card = (df.agg(*[F.count_distinct(_q(c)).alias(c) for c in maybe]).first().asDict()
                if maybe else {})
        keep = [c for c in maybe if card[c] <= max_values]
        if keep:
            counts = categorical_counts(df, keep)
            parts.append(counts.select("column_name", F.lit("values").alias("facet"), "value",
                                       F.lit(None).cast("double").alias("lo"),
                                       F.lit(None).cast("double").alias("hi")))
    if nums:
        ranges = df.agg(*[F.struct(F.min(_q(c)).cast("double").alias("lo"),
                                   F.max(_q(c)).cast("double").alias("hi")).alias(f"r__{i}")
                          for i, c in enumerate(nums)])
        ranges = ranges.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"r__{i}.lo").alias("lo"),
                     F.col(f"r__{i}.hi").alias("hi")) for i, c in enumerate(nums)])))
        parts.append(ranges.where(F.col("lo") != F.col("hi")).select(
            "column_name", F.lit("range").alias("facet"),
            F.lit(None).cast("string").alias("value"), "lo", "hi"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def facet_predicate(values: Mapping[str, Sequence[object]] | None = None,
                    ranges: Mapping[str, tuple[object, object]] | None = None,
                    exclude: Mapping[str, Sequence[object]] | None = None) -> Column:
    """AND of value facets (IN; NULL fails), range facets (inclusive) and NOT IN facets.

    An empty selection for a column filters nothing; NULL passes a NOT IN facet.
    """
    cond = F.lit(True)
    for c, vals in (values or {}).items():
        if vals:
            cond = cond & F.coalesce(_q(c).isin(list(vals)), F.lit(False))
    for c, (lo, hi) in (ranges or {}).items():
        if lo is not None:
            cond = cond & F.coalesce(_q(c) >= lo, F.lit(False))
        if hi is not None:
            cond = cond & F.coalesce(_q(c) <= hi, F.lit(False))
    for c, vals in (exclude or {}).items():
        if vals:
            cond = cond & ~F.coalesce(_q(c).isin(list(vals)), F.lit(False))
    return cond


def is_numeric_type(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, NumericType)
