"""Windows over one very long series, in several tasks.

A window without a partition puts the whole series in one task. Here the series is cut into parts
of consecutive rows. Each part gets the rows before it that its trailing windows reach, and running
values start from what the parts before add up to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.operators.relational import attach_groups, global_row_number
from tablework.session import materialize

PART_ROWS = 500_000


def in_parts(df: DataFrame, order: Sequence[Column], before: int,
             part_rows: int = PART_ROWS) -> DataFrame:
    """Number the rows from 1 in ``entry`` and cut them into parts.

    ``_part`` is the part a row is sent to. ``_own`` is false for the copies of the last ``before``
    rows of the part before. The order should be total, so that reruns agree.
    """
    part_rows = max(part_rows, before)
    numbered = global_row_number(df, order, "entry", kind="long")
    place = F.col("entry") - 1
    part = F.floor(place / part_rows)
    ahead = F.when(place % part_rows >= part_rows - before, F.struct(
        (part + 1).alias("part"), F.lit(False).alias("own")))
    sent = numbered.withColumn("_to", F.explode(F.array_compact(F.array(
        F.struct(part.alias("part"), F.lit(True).alias("own")), ahead))))
    return sent.withColumns({"_part": F.col("_to.part"), "_own": F.col("_to.own")}).drop("_to")


def trailing_mean(value: str, rows: int) -> Column:
    """Mean of a row's value and those of the ``rows - 1`` rows before; NULL until there are some.

    The parts must have been made with at least ``rows - 1`` rows before them.
    """
    window = Window.partitionBy("_part").orderBy("entry").rowsBetween(1 - rows, 0)
    return F.when(F.col("entry") >= rows, F.avg(value).over(window))


def with_running_sum(parts: DataFrame, value: str, total: str, high: str) -> DataFrame:
    """Add the sum of ``value`` up to each row, and the highest such sum up to there.

    Only a part's own rows count. One row per part carries sums and highs over to the next ones.
    The rows are shuffled into their parts once and stored with the sums inside them. Other windows
    over the parts share that shuffle if they are added to ``parts`` before.
    """
    inside = Window.partitionBy("_part").orderBy("entry").rowsBetween(
        Window.unboundedPreceding, 0)
    local = parts.withColumn("_sum", F.sum(F.when(F.col("_own"), F.col(value))).over(inside))
    local = materialize(local.withColumn("_high", F.max("_sum").over(inside)))
    ends = local.where("_own").groupBy("_part").agg(
        F.sum(value).alias("_total"), F.max("_high").alias("_top"))
    # One row per part: a window over all of them is small.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0.0)))
    carried = materialize(carried.withColumn(
        "_highest", F.max(F.col("_before") + F.col("_top")).over(earlier)).select(
        "_part", "_before", "_highest"))
    joined = attach_groups(local, carried, ["_part"], ["entry"])
    return joined.withColumns({
        total: F.col("_before") + F.col("_sum"),
        high: F.greatest("_highest", F.col("_before") + F.col("_high"))}).drop(
        "_sum", "_high", "_before", "_highest")
