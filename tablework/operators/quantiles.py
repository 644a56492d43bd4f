"""Exact and approximate quantiles that scale past one task's memory.

``percentile`` in Spark keeps every distinct value of a group in one aggregation buffer, which
fails for a median over billions of values. :func:`exact_quantiles` reads the table twice instead.
The first pass builds one mergeable sketch per group, which bounds where each wanted rank lies. The
second one counts what lies below and between the bounds, and ranks only the values between them.
Where all groups are small, the second pass sorts them as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.operators.relational import attach_groups
from tablework.session import materialize

SKETCH_SIZE = 4096
# Equal shares of the values at which a sketch is asked.
CUTS = 1024
# A group of up to this many values is sorted as a whole.
SMALL_GROUP = 200_000
# Errors allowed on each side of a wanted rank; one beyond that leads to another pass.
SAFETY = 3
# Values between two bounds that one task may rank; more are narrowed down by another pass.
MOST_RANKED = 2_000_000


def long_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` to ``(by..., column_name, value double)``, dropping NULL and NaN."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value"))
             for c in columns]
    out = df.select(*[F.col(f"`{b}`") for b in by], F.inline(F.array(*pairs)))
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def rank_error(sketch_size: int) -> float:
    """Published error of a rank in a sketch, as a share of the values, at 99% confidence."""
    return 2.296 / sketch_size ** 0.9723


def summarize(long: DataFrame, keys: Sequence[str], also: Sequence[Column] = (),
              sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """One stored row per group of ``(keys..., value)``: n, sketch and ``also``, from one pass."""
    return materialize(long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", sketch_size)
        .alias("sketch"), *also))


def _bounds(sketch: Column, rank: Column, n: Column, error: float) -> tuple[Column, Column]:
    """Values that surely lie at or before a 0-based rank (fractions allowed), and at or after.

    Sketches are asked at fixed shares only, so a rank lies between two of them.
    """
    shares = F.expr(f"array({', '.join(f'{i / CUTS}D' for i in range(CUTS + 1))})")
    cuts = F.kll_sketch_get_quantile_double(sketch, shares)
    low = F.floor(((F.floor(rank) + 0.5) / n - error) * CUTS).cast("int")
    high = F.ceil(((F.ceil(rank) + 0.5) / n + error) * CUTS).cast("int")
    return (F.get(cuts, F.greatest(low, F.lit(0))), F.get(cuts, F.least(high, F.lit(CUTS))))


def _between(low: Column, high: Column, position: Column) -> Column:
    return low + (position - F.floor(position)) * (high - low)


def quantiles_of(long: DataFrame, summary: DataFrame, keys: Sequence[str],
                 probs: Sequence[float], sketch_size: int = SKETCH_SIZE,
                 most_ranked: int = MOST_RANKED, small: int | None = None,
                 safety: float = SAFETY) -> DataFrame:
    """Exact quantiles ``(keys..., q0, q1...)`` of ``(keys..., value)``, one column per probability.

    ``summary`` comes from :func:`summarize` over the same rows. A task ranks at most about
    ``most_ranked`` different values per probability.
    """
    error = rank_error(sketch_size) * safety
    keys, count = list(keys), range(len(probs))
    n = F.col("n")
    position = [F.lit(float(q)) * (n - 1) for q in probs]
    largest = summary.agg(F.max("n")).first()[0] or 0
    if largest <= (SMALL_GROUP if small is None else small):
        values = F.percentile("value", F.array(*[F.lit(float(q)) for q in probs]))
        return long.groupBy(*keys).agg(values.alias("all")).select(
            *keys, *[F.get("all", i).alias(f"q{i}") for i in count])

    bounds = summary.select(*keys, *[
        column.alias(f"{name}{i}") for i, p in enumerate(position)
        for name, column in zip(("low", "high"), _bounds(F.col("sketch"), p, n, error))])
    share = 2 * (error + 1 / CUTS)
    between = share * largest
    while between > most_ranked and share < 0.5:
        bounds = _narrow(long, bounds, keys, probs, sketch_size, error)
        between *= share

    # Values outside all bounds count at the nearest bound below them.
    value = F.col("value")
    inside = F.lit(False)
    for i in count:
        inside = inside | value.between(F.col(f"low{i}"), F.col(f"high{i}"))
    below = [F.when(value > F.col(f"high{i}"), F.col(f"high{i}")) for i in count]
    below = F.greatest(*below) if len(below) > 1 else below[0]
    placed = attach_groups(long, materialize(bounds), keys, ["value"]).select(
        *keys, inside.alias("inside"), F.when(inside, value).otherwise(below).alias("value"))
    counts = placed.groupBy(*keys, "value", "inside").agg(F.count(F.lit(1)).alias("cnt"))
    group = Window.partitionBy(*keys)
    ordered = group.orderBy(F.asc_nulls_first("value"), F.desc("inside")).rowsBetween(
        Window.unboundedPreceding, 0)
    ranked = counts.select(*keys, "inside", "value", "cnt", F.sum("cnt").over(ordered).alias("end"),
                           F.sum("cnt").over(group).alias("n"))

    def pick(rank: Column) -> Column:
        return F.max(F.when(F.col("inside") & (rank < F.col("end"))
                            & (rank >= F.col("end") - F.col("cnt")), F.col("value")))

    picked = ranked.groupBy(*keys).agg(F.max("n").alias("n"), *[column for i, p in enumerate(
        position) for column in (pick(F.floor(p)).alias(f"a{i}"), pick(F.ceil(p)).alias(f"b{i}"))])
    out = materialize(picked.select(*keys, *[_between(F.col(f"a{i}"), F.col(f"b{i}"), p)
                                             .alias(f"q{i}") for i, p in enumerate(position)]))
    missed = F.lit(False)
    for i in count:
        missed = missed | F.col(f"q{i}").isNull()
    if out.where(missed).isEmpty():
        return out
    return quantiles_of(long, summary, keys, probs, sketch_size, most_ranked, small, safety * 4)


def _narrow(long: DataFrame, bounds: DataFrame, keys: list[str], probs: Sequence[float],
            sketch_size: int, error: float) -> DataFrame:
    """Closer bounds, from sketches of only the values between the present ones."""
    value, aggregates = F.col("value"), []
    for i in range(len(probs)):
        low, high = F.col(f"low{i}"), F.col(f"high{i}")
        held = F.when(value.between(low, high), value)
        aggregates += [F.count_if(value < low).alias(f"before{i}"), F.count(held).alias(f"in{i}"),
                       F.kll_sketch_agg_double(held, sketch_size).alias(f"sketch{i}")]
    found = materialize(attach_groups(long, materialize(bounds), keys, ["value"]).groupBy(*keys)
                        .agg(F.count(F.lit(1)).alias("n"), *aggregates))
    closer = []
    for i, q in enumerate(probs):
        rank = F.lit(float(q)) * (F.col("n") - 1) - F.col(f"before{i}")
        low, high = _bounds(F.col(f"sketch{i}"), rank, F.col(f"in{i}"), error)
        closer += [low.alias(f"low{i}"), high.alias(f"high{i}")]
    return found.select(*keys, *closer)


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    by: Sequence[str] = (), sketch_size: int = SKETCH_SIZE,
                    most_ranked: int = MOST_RANKED, small: int | None = None) -> DataFrame:
    """Exact interpolated quantiles: ``(by..., column_name, q, value)``.

    ``value`` at probability ``q`` is the order statistic at position ``q * (n - 1)`` with
    linear interpolation between neighbours, matching pandas and NumPy's default. Groups with
    no values give no rows.
    """
    keys = [*by, "column_name"]
    long = long_values(df, columns, by)
    wide = quantiles_of(long, summarize(long, keys, sketch_size=sketch_size), keys, probs,
                        sketch_size, most_ranked, small)
    return wide.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(float(q)).alias("q"), F.col(f"q{i}").alias("value"))
        for i, q in enumerate(probs)])))


def exact_median_table(df: DataFrame, columns: Sequence[str],
                       by: Sequence[str] = ()) -> DataFrame:
    """``(by..., column_name, median)`` of each column."""
    return (exact_quantiles(df, columns, [0.5], by)
            .select(*by, "column_name", F.col("value").alias("median")))


def medians_row(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with each column's exact median under the column's own name (NULL if empty).

    The row is tiny and is meant to be broadcast back onto the table it came from.
    """
    med = exact_median_table(df, columns)
    agg = [F.max(F.when(F.col("column_name") == c, F.col("median"))).alias(c) for c in columns]
    return med.agg(*agg)


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Sketch quantiles ``(by..., column_name, q, value)``; rank error about ``n / accuracy``."""
    keys = list(by) + ["column_name"]
    long = long_values(df, columns, by)
    arr = F.array(*[F.lit(float(q)) for q in probs])
    agg = long.groupBy(*keys).agg(F.percentile_approx("value", arr, accuracy).alias("vals"))
    return agg.select(*keys, F.posexplode("vals").alias("i", "value")).select(
        *keys, F.element_at(arr, F.col("i") + 1).alias("q"), "value")
