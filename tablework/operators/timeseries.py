"""Many time series at once: gap filling, returns, rolling statistics, resampling, seasonality.

A series is identified by ``keys`` and ordered by ``ts``; ``(keys, ts)`` must be unique. Every
rolling operator uses the same ``Window.partitionBy(keys).orderBy(ts)`` specification, so a
chain of them costs a single shuffle by key and a single sort. Frames count rows, not time.
Work parallelises across series; one series is one task, which is bounded by its history
(a trading day series grows by about 250 rows a year).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablework.functions.columns import month_abbr
from tablework.operators.relational import attach_groups
from tablework.session import materialize


def series_window(keys: Sequence[str], ts: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(ts)


def trailing(keys: Sequence[str], ts: str, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return series_window(keys, ts).rowsBetween(1 - n, 0)


def fill_gaps(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str]) -> DataFrame:
    """Fill NULLs forward in time order, then leading NULLs backward; adds no rows.

    A series whose column has no value at all stays NULL.
    """
    w = series_window(keys, ts)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    return df.withColumns({
        c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(upto),
                      F.first(F.col(c), ignorenulls=True).over(
                          whole.orderBy(ts).rowsBetween(Window.unboundedPreceding,
                                                        Window.unboundedFollowing)))
        for c in cols})


def pct_change(col: str, keys: Sequence[str], ts: str) -> Column:
    """``100 * (x / previous x - 1)``; NULL on the first row or when the previous x is 0."""
    prev = F.lag(col).over(series_window(keys, ts))
    return F.lit(100.0) * (F.try_divide(F.col(col), F.when(prev != 0, prev)) - 1)


def difference(col: str, keys: Sequence[str], ts: str) -> Column:
    return F.col(col) - F.lag(col).over(series_window(keys, ts))


def moving_average(col: str, keys: Sequence[str], ts: str, n: int) -> Column:
    """Trailing mean over exactly ``n`` rows; NULL until the window is full."""
    w = trailing(keys, ts, n)
    return F.when(F.count(F.lit(1)).over(w) == n, F.avg(col).over(w))


def rolling_std(col: str, keys: Sequence[str], ts: str, n: int,
                need_values: bool = True) -> Column:
    """Trailing sample std over ``n`` rows; NULL unless ``n`` values (or rows) are present."""
    w = trailing(keys, ts, n)
    have = F.count(col).over(w) if need_values else F.count(F.lit(1)).over(w)
    return F.when(have == n, F.stddev_samp(col).over(w))


def growth(col: str, keys: Sequence[str], ts: str) -> Column:
    """Value relative to the series' first value; NULL on the first row."""
    w = series_window(keys, ts)
    first = F.first(col).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.when(F.row_number().over(w) > 1, F.try_divide(F.col(col), first))


def last_n(df: DataFrame, keys: Sequence[str], ts: str, n: int) -> DataFrame:
    """The ``n`` latest rows of each series (all rows if fewer).

    ``row_number() <= n`` over a descending window is planned with a per-partition group
    limit, so only ``n`` rows per series survive to the final sort.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc(ts))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def extremes(df: DataFrame, keys: Sequence[str], ts: str, col: str) -> DataFrame:
    """Rows holding each series' max and min of ``col`` (earliest ``ts`` on ties):
    ``(keys..., which, ts, col)``. NULLs are ignored."""
    g = df.where(F.col(col).isNotNull()).groupBy(*keys).agg(
        F.min_by(F.struct(F.col(ts), F.col(col)), F.struct((-F.col(col)).alias("k"), F.col(ts)))
        .alias("mx"),
        F.min_by(F.struct(F.col(ts), F.col(col)), F.struct(F.col(col).alias("k"), F.col(ts)))
        .alias("mn"))
    return g.select(*keys, F.inline(F.array(
        F.struct(F.lit("max").alias("which"), F.col(f"mx.{ts}").alias(ts),
                 F.col(f"mx.{col}").alias(col)),
        F.struct(F.lit("min").alias("which"), F.col(f"mn.{ts}").alias(ts),
                 F.col(f"mn.{col}").alias(col)))))


def month_calendar(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Every calendar month from each series' first to last month: ``(keys..., month)``."""
    span = df.groupBy(*keys).agg(F.trunc(F.min(ts), "month").alias("m0"),
                                 F.trunc(F.max(ts), "month").alias("m1"))
    return span.select(*keys, F.explode(F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH")))
                       .alias("month"))


def monthly_mean(df: DataFrame, keys: Sequence[str], ts: str, col: str,
                 complete: bool = True) -> DataFrame:
    """Mean of ``col`` per calendar month: ``(keys..., month, period_end, value)``.

    With ``complete`` every month between a series' first and last month is present, with
    NULL where the month has no rows.
    """
    means = df.groupBy(*keys, F.trunc(ts, "month").alias("month")).agg(F.avg(col).alias("value"))
    if complete:
        cal = month_calendar(df, keys, ts)
        means = cal.join(means, list(keys) + ["month"], "left")
    return means.withColumn("period_end", F.last_day("month"))


def year_end_values(df: DataFrame, keys: Sequence[str], ts: str, col: str) -> DataFrame:
    """Value on each year's last row per series: ``(keys..., year, value)``."""
    return df.groupBy(*keys, F.year(ts).alias("year")).agg(
        F.max_by(col, ts).alias("value"))


def calendar_means(df: DataFrame, keys: Sequence[str], ts: str, col: str) -> DataFrame:
    """Mean per ``(keys, year, month)`` present, with the month's English abbreviation."""
    g = df.groupBy(*keys, F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.avg(col).alias("mean"))
    return g.withColumn("month_abbr", month_abbr(F.col("month")))


def rank_both_ways(df: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """Adds ``best_rank`` (1 = highest value) and ``worst_rank`` (1 = lowest); ties by ``order``."""
    best = Window.partitionBy(*keys).orderBy(F.desc(value), F.asc(order))
    worst = Window.partitionBy(*keys).orderBy(F.asc(value), F.asc(order))
    return df.withColumns({"best_rank": F.row_number().over(best),
                           "worst_rank": F.row_number().over(worst)})


def centred_ma_2x12(col: str, keys: Sequence[str], ts: str) -> Column:
    """Centred 2x12 moving average; NULL for the six rows at each end of a series."""
    w = series_window(keys, ts)
    full = w.rowsBetween(-6, 6)
    ends = (F.lag(col, 6).over(w) + F.lead(col, 6).over(w)) / 2
    return F.when(F.count(col).over(full) == 13, (F.sum(col).over(full) - ends) / 12)


def decompose_multiplicative(monthly: DataFrame, keys: Sequence[str], ts: str,
                             col: str, period: int = 12) -> DataFrame:
    """Split ``col`` into trend, seasonal and residual factors (multiplicative).

    trend is the centred 2x12 average, seasonal is the mean ratio to trend at each position
    ``i mod period`` normalised to mean 1, and residual is the remaining factor.
    """
    w = series_window(keys, ts)
    x = monthly.withColumns({"trend": centred_ma_2x12(col, keys, ts),
                             "pos": F.pmod(F.row_number().over(w) - 1, F.lit(period))})
    x = x.withColumn("ratio", F.col(col) / F.col("trend"))
    pos_means = x.groupBy(*keys, "pos").agg(F.avg("ratio").alias("pm"))
    norm = pos_means.groupBy(*keys).agg(F.avg("pm").alias("pm_mean"))
    seas = pos_means.join(norm, list(keys)).select(
        *keys, "pos", (F.col("pm") / F.col("pm_mean")).alias("seasonal"))
    out = x.join(seas, list(keys) + ["pos"], "left")
    return out.withColumn("residual", F.col(col) / (F.col("trend") * F.col("seasonal")))


def _plain_bins(vals: DataFrame, col: str, bins: int) -> DataFrame:
    """:func:`equal_width_bins` of a whole table: three numbers go into the plan as literals."""
    low, high, n = vals.agg(F.min(col), F.max(col), F.count(F.lit(1))).first()
    if n and low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins if n else 1.0
    low = float(low or 0.0)
    place = F.least(F.greatest(F.floor((F.col(col) - low) / width), F.lit(0)), F.lit(bins - 1))
    counts = vals.groupBy(place.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = vals.sparkSession.range(bins if n else 0).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin", (low + F.col("bin") * width).alias("lower"),
        (low + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).alias("count"), F.lit(n).alias("n"),
        F.lit(float(width)).alias("width"))


def equal_width_bins(df: DataFrame, by: Sequence[str], col: str, bins: int) -> DataFrame:
    """Equal-width histogram per group over the group's own min..max, empty bins kept.

    Bins are left-closed, the last also closed on the right; a constant group is widened by
    0.5 each way. Returns ``(by..., bin, lower, upper, count, n, width)``.
    """
    if not by:
        return _plain_bins(df.where(F.col(col).isNotNull() & ~F.isnan(col)), col, bins)
    vals = df.where(F.col(col).isNotNull() & ~F.isnan(col))
    stats = vals.groupBy(*by).agg(F.min(col).alias("lo0"), F.max(col).alias("hi0"),
                                  F.count(F.lit(1)).alias("n"))
    stats = stats.withColumns({
        "lo": F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")),
        "hi": F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0"))})
    # One row per group, read for the binning and for the grid of bins.
    stats = materialize(stats.withColumn("width", (F.col("hi") - F.col("lo")) / bins))
    tagged = attach_groups(vals, stats.select(*by, "lo", "width"), by, [col])
    tagged = tagged.withColumn("bin", F.least(F.greatest(
        F.floor((F.col(col) - F.col("lo")) / F.col("width")), F.lit(0)), F.lit(bins - 1))
        .cast("int"))
    counts = tagged.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(*by, "lo", "width", "n",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [grid[k].eqNullSafe(counts[k]) for k in [*by, "bin"]], "left").select(
        grid["*"], "count")
    return out.select(*by, "bin", (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
                      (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).alias("count"), "n", "width")
