"""Relational helpers: projection, casts, value and range filters, appends, ordered reports
and display formatting.

These are thin, plan-friendly compositions of DataFrame calls: filters stay simple column
predicates so Catalyst pushes them into the Parquet scan, and projections prune columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablework.session import materialize


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Numeric (integer and floating) or non-numeric columns, in schema order."""
    want_numeric = kind == "numeric"
    cols = [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) == want_numeric]
    return df.select(*[_q(c) for c in cols])


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | Sequence[str] | None = None) -> DataFrame:
    """Keep and drop columns, then rename by a mapping or by position (a full name list)."""
    out = df.select(*[_q(c) for c in keep]) if keep is not None else df
    out = out.drop(*drop) if drop else out
    if isinstance(rename, Mapping):
        out = out.withColumnsRenamed(dict(rename))
    elif rename is not None:
        out = out.toDF(*rename)
    return out


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns with ``try_cast`` (bad values become NULL); absent columns are skipped.

    The type ``category`` keeps the values as text and marks the column as nominal in its
    metadata, so numeric summaries leave it out.
    """
    out = {}
    for c, t in types.items():
        if c not in df.columns:
            continue
        if t == "category":
            out[c] = _q(c).cast("string").alias(c, metadata={"nominal": True})
        else:
            out[c] = _q(c).try_cast(t)
    return df.withColumns(out) if out else df


def filter_values(df: DataFrame, column: str, values: Sequence[object],
                  negate: bool = False) -> DataFrame:
    """Rows whose value is in ``values`` (NULL fails), or not in them (NULL passes)."""
    hit = F.coalesce(_q(column).isin(list(values)), F.lit(False))
    return df.where(~hit if negate else hit)


def filter_range(df: DataFrame, column: str, lo: object = None, hi: object = None) -> DataFrame:
    """Rows with ``lo <= value <= hi`` (either end optional); NULL values fail."""
    cond = _q(column).isNotNull()
    if lo is not None:
        cond = cond & (_q(column) >= lo)
    if hi is not None:
        cond = cond & (_q(column) <= hi)
    return df.where(cond)


def append(df: DataFrame, other: DataFrame) -> DataFrame:
    """Union by column name that keeps duplicates."""
    return df.unionByName(other)


def ranked(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of a small report in the given order (1-based).

    The numbering window has no partition, so this is meant for reports that are already
    aggregated to a handful of rows; use :func:`top_k` to cut a large table first.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_row_number(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                      partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Number the rows of a table of any size in the given order (1-based, no gaps).

    The numbers are of type ``kind``; beyond two billion rows that has to be ``long``.

    The rows are range-partitioned on the full order (sampled bounds, so partitions are
    balanced), sorted there and written once to the checkpoint folder with their partition and
    place in it. Per-partition row counts give offsets (one row per partition), so the rows are
    numbered where they lie. The order should be total (unique keys) for a stable numbering.
    """
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = materialize(df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
                         .withColumn("_id", F.monotonically_increasing_id()))
    # The upper bits of the id are the row's partition, the lower 33 its place there, from 0.
    spread = spread.withColumn("_part", F.shiftright("_id", 33))
    sizes = spread.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the prefix sum over partitions is a tiny single-partition window.
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    place = F.col("_id").bitwiseAND((1 << 33) - 1)
    out = spread.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_offset") + place + 1).cast(kind))
    return out.drop("_id", "_part", "_offset")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``, planned as a per-partition top-k then a merge."""
    return df.orderBy(*order).limit(k)


def format_measures(df: DataFrame, formats: Mapping[str, str]) -> DataFrame:
    """Add display columns ``<column>_label``: 'currency' ($1,234.57), 'thousands' (1,235),
    'percent' (12.3%) or 'round2' (half-even to 2 decimals)."""
    out = {}
    for c, kind in formats.items():
        x = _q(c)
        if kind == "currency":
            out[f"{c}_label"] = F.concat(F.when(x < 0, "-").otherwise(""), F.lit("$"),
                                         F.format_number(F.abs(x), 2))
        elif kind == "thousands":
            out[f"{c}_label"] = F.format_number(x, 0)
        elif kind == "percent":
            out[f"{c}_label"] = F.concat(F.format_number(x, 1), F.lit("%"))
        elif kind == "round2":
            out[f"{c}_label"] = F.bround(x, 2)
        else:
            raise ValueError(f"unknown format {kind!r}")
    return df.withColumns(out)


# Largest table, in bytes of its values, that is sent whole to every executor.
BROADCAST_BYTES = 32 << 20
# Shares into which a larger table's partners are split, so that no key fills one task.
SHARES = 32


def attach_groups(df: DataFrame, groups: DataFrame, keys: Sequence[str], spread: Sequence[str],
                  how: str = "inner", limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add the other columns of ``groups``, a stored table with one row per key, to ``df``.

    Up to ``limit`` bytes ``groups`` is broadcast and the rows stay where they are. Beyond it,
    each key's rows are split into shares by a hash of their ``spread`` columns. NULL keys match.
    """
    width = F.lit(16 * len(groups.columns))
    for name, kind in groups.dtypes:
        if kind == "string":
            width = width + F.coalesce(F.octet_length(F.col(name)), F.lit(0))
    size = groups.agg(F.sum(width)).first()[0] or 0
    named = groups.withColumnsRenamed({k: f"_key{i}" for i, k in enumerate(keys)})
    match = [df[k].eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    if size <= limit:
        named = F.broadcast(named)
    else:
        df = df.withColumn("_share", F.pmod(F.xxhash64(*spread), F.lit(SHARES)).cast("int"))
        named = named.withColumn("_of", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
        match.append(F.col("_share") == F.col("_of"))
    return df.join(named, match, how).drop("_share", "_of", *[f"_key{i}" for i in range(len(keys))])
