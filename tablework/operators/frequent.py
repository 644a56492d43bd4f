"""The most frequent value of each column, without counting every value.

A first pass keeps a bounded summary of frequent values per column. A value it left out has at most
a known share of the rows, so when the best candidate's exact count, from a second pass, lies above
that share, it is the most frequent value of all. Columns without such a value are counted in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.operators.relational import attach_groups
from tablework.session import materialize

# Values that the summary of a column keeps track of.
TRACKED = 4096


def left_out(tracked: int) -> float:
    """Largest share of the rows that a value missing from the summary can have.

    Counters are kept in a table of a power of two of slots, filled to three quarters. Counts are
    off by at most 3.5 rows per slot and row; values that may be off by their whole count are left
    out too, which doubles that.
    """
    slots = 1 << (int(tracked / 0.75) - 1).bit_length()
    return 7 / slots


def text_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` of the non-NULL values of each column, as text."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
             for c in columns]
    return df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull())


def _top(counts: DataFrame) -> DataFrame:
    """The value with the highest count per column, ties to the smallest value."""
    return counts.groupBy("column_name").agg(F.min_by(
        F.struct("value", "n"), F.struct((-F.col("n")).alias("k"), "value")).alias("top")).select(
        "column_name", "top.*")


def most_frequent(df: DataFrame, columns: Sequence[str], tracked: int = TRACKED) -> DataFrame:
    """``(column_name, value, n, non_null)``: exact most frequent value of each column, as text.

    Ties go to the smallest value in code-point order. Columns without values have no row.
    """
    long = text_values(df, columns)
    summary = materialize(long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("non_null"),
        F.expr(f"approx_top_k(value, {tracked}, {tracked})").alias("found")))
    # Only candidates that could beat the best one, given the error of both counts, are counted.
    reach = F.array_max(F.transform("found", lambda c: c["count"])) - F.ceil(
        F.col("non_null") * left_out(tracked) / 2)
    candidates = materialize(summary.select("column_name", reach.alias("_reach"), F.inline("found"))
                             .where(F.col("count") >= F.col("_reach"))
                             .select("column_name", F.col("item").alias("value")))
    counted = attach_groups(long, candidates, ["column_name", "value"], ["value"]).groupBy(
        "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = materialize(summary.select("column_name", "non_null").join(
        F.broadcast(_top(counted)), "column_name", "left"))
    sure = F.coalesce(F.col("n") > F.col("non_null") * left_out(tracked), F.lit(False))
    # One row per column of the table.
    open_ = [r["column_name"] for r in best.where(~sure).collect()]
    if not open_:
        return best.select("column_name", "value", "n", "non_null")
    full = _top(text_values(df, open_).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")))
    rest = best.select("column_name", "non_null").join(full, "column_name")
    return best.where(sure).unionByName(rest).select("column_name", "value", "n", "non_null")
