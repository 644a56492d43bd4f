"""Column helpers specific to retail order lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical product categories, as written in clean output.
CATEGORIES = ["Furniture", "Office Supplies", "Technology"]


def canonical_category(col: Column) -> Column:
    """Trim and match a category case-insensitively to its canonical spelling.

    Values that match none of the known categories are returned trimmed.
    """
    key = F.lower(F.trim(col))
    expr = F.trim(col)
    for name in reversed(CATEGORIES):
        expr = F.when(key == name.lower(), F.lit(name)).otherwise(expr)
    return expr


def money_sum(col: Column) -> Column:
    """Exact, order-independent sum of money amounts (fixed-point), returned as double."""
    return F.sum(col.cast("decimal(28,10)")).cast("double")
