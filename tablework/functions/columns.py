"""Column-level helpers shared by the operators.

Everything here builds Catalyst expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

# English three-letter month abbreviations, January first.
MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def split_columns_spec(spec: str) -> list[tuple[str, str]]:
    """Split ``"a bigint, b struct<x:double,y:double>"`` into ``[(name, type), ...]``."""
    parts, depth, cur = [], 0, []
    for ch in spec:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur).strip())
    out = []
    for p in parts:
        name, typ = p.split(None, 1)
        out.append((name, typ.strip()))
    return out


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Select the columns named in ``spec`` in that order, cast to the declared types."""
    cols = []
    for name, typ in split_columns_spec(spec):
        cols.append(F.col(f"`{name}`").cast(typ).alias(name))
    return df.select(*cols)


def numeric_columns(schema: StructType, exclude: Iterable[str] = ()) -> list[str]:
    """Names of integer and floating columns in schema order.

    Booleans, dates and columns marked as categories (``nominal`` in their metadata) are left out.
    """
    skip = set(exclude)
    return [f.name for f in schema.fields if isinstance(f.dataType, NumericType)
            and f.name not in skip and not f.metadata.get("nominal")]


def string_columns(schema: StructType, exclude: Iterable[str] = ()) -> list[str]:
    """Names of string columns in schema order."""
    skip = set(exclude)
    return [f.name for f in schema.fields
            if isinstance(f.dataType, StringType) and f.name not in skip]


def other_columns(schema: StructType, exclude: Iterable[str] = ()) -> list[str]:
    """Names of non-numeric columns in schema order."""
    skip = set(exclude)
    return [f.name for f in schema.fields
            if not isinstance(f.dataType, NumericType) and f.name not in skip]


def ratio_pct(num: Column, den: Column) -> Column:
    """``100 * num / den``; NULL when the denominator is 0 or NULL."""
    return F.lit(100.0) * F.try_divide(num.cast("double"), den.cast("double"))


def month_abbr(month: Column) -> Column:
    """English three-letter month name from a month number 1..12."""
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTH_ABBR]), month.cast("int"))


def first_number(text: Column) -> Column:
    """First run of ASCII digits as a BIGINT; NULL when there is none."""
    digits = F.regexp_extract(text, r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def seeded_hash(seed: int, *keys: Column) -> Column:
    """A portable 32-bit hash of ``seed:key`` as BIGINT in [0, 2^32).

    It depends on the seed and the key values only, never on partitioning or row order, and
    can be recomputed with the same result in any engine with MD5.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_unit(seed: int, *keys: Column) -> Column:
    """:func:`seeded_hash` scaled to a double in [0, 1)."""
    return seeded_hash(seed, *keys) / F.lit(4294967296.0)


def split_items(text: Column, sep: str = ",") -> Column:
    """Split a delimited field into trimmed, non-empty items."""
    items = F.split(text, re.escape(sep))
    return F.filter(F.transform(items, lambda s: F.trim(s)), lambda s: s != "")


def null_cells(schema: StructType) -> Column:
    """Number of NULL cells in a row, over all columns."""
    return sum((F.col(f"`{f.name}`").isNull().cast("long") for f in schema.fields), F.lit(0))


def nan_to_null(col: Column) -> Column:
    """Turn NaN into NULL so that missing values have one representation."""
    return F.when(~F.isnan(col), col)
