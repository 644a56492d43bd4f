"""Feature preparation: encodings, scaling, seeded splits and folds, derived features.

Everything learned from data (levels, medians, means) is fitted on one table and applied as
literals to others, so training and scoring share a single definition. Only a model's own levels,
which become its features, are brought to the driver; :func:`numbered_levels` has no such bound.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.columns import seeded_hash
from tablework.operators.relational import global_row_number
from tablework.session import materialize

# Ordinal codes of house condition, worst to best.
CONDITION_ORDER = {"Poor": 0, "Fair": 1, "Good": 2, "Excellent": 3}


def ordinal(col: Column, mapping: Mapping[str, int], default: int | None = None) -> Column:
    """Map text to its ordinal code (exact match); other values and NULL become ``default``."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    code = F.try_element_at(m, col)
    return F.coalesce(code, F.lit(default)).cast("int") if default is not None else code.cast("int")


def fit_levels(df: DataFrame, col: str) -> list[str]:
    """Distinct non-NULL values of ``col`` in code-point order."""
    rows = df.where(F.col(col).isNotNull()).select(col).distinct().collect()
    return sorted(r[0] for r in rows)


def numbered_levels(df: DataFrame, col: str, index: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` with their place in code-point order, from 0.

    The levels stay a table, so there may be any number of them.
    """
    levels = df.where(F.col(col).isNotNull()).select(col).distinct()
    return materialize(global_row_number(levels, [F.col(col)], index)
                       .withColumn(index, F.col(index) - 1))


def level_index(col: Column, levels: Sequence[str]) -> Column:
    """Position of ``col`` among fitted ``levels``; NULL for unseen values (case matters)."""
    if not levels:
        return F.lit(None).cast("int")
    m = F.create_map(*[x for i, v in enumerate(levels) for x in (F.lit(v), F.lit(i))])
    return F.try_element_at(m, col).cast("int")


def flag_name(prefix: str, level: str) -> str:
    return f"{prefix}_{level}".replace(" ", "_")


def one_hot(col: Column, levels: Sequence[str], prefix: str) -> dict[str, Column]:
    """0/1 columns for every fitted level but the first; NULL or unseen values give 0."""
    return {flag_name(prefix, lv): F.coalesce((col == F.lit(lv)).cast("double"), F.lit(0.0))
            for lv in levels[1:]}


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population std per column (a zero or undefined std becomes 1)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    out = {}
    for c in cols:
        s = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], s if s not in (None, 0.0) else 1.0)
    return out


def standardize(df: DataFrame, scaler: Mapping[str, tuple[float, float]],
                suffix: str = "") -> DataFrame:
    """Replace (or add with ``suffix``) z-scores ``(x - mean) / std``; NULL stays NULL."""
    return df.withColumns({f"{c}{suffix}": (F.col(c) - F.lit(m)) / F.lit(s)
                           for c, (m, s) in scaler.items()})


def unstandardize(col: Column, mean: float, std: float) -> Column:
    return col * F.lit(std) + F.lit(mean)


def test_flag(key: Column, seed: int = 42, test_share: float = 0.2) -> Column:
    """Seeded, layout-independent train/test assignment: True for test rows.

    A function of the seed and the key only, so every partitioning and row order gives the
    same split.
    """
    return seeded_hash(seed, key) < F.lit(int(test_share * 4294967296))


def fold_of(key: Column, k: int = 5, seed: int = 42) -> Column:
    """Seeded fold 0..k-1, salted differently from :func:`test_flag`."""
    return F.pmod(seeded_hash(seed, F.lit("fold"), key), F.lit(k)).cast("int")


def age_band(age: Column) -> Column:
    """Right-closed bands (0,10] 3, (10,25] 2, (25,45] 1, (45,100] 0; anything else NULL."""
    return (F.when((age > 0) & (age <= 10), 3).when((age > 10) & (age <= 25), 2)
            .when((age > 25) & (age <= 45), 1).when((age > 45) & (age <= 100), 0)
            .cast("int"))


def house_derived(df: DataFrame) -> DataFrame:
    """Total rooms, age band, quality score (0.6 condition + 0.4 renovated)."""
    return df.withColumns({
        "total_rooms": F.col("bedrooms") + F.col("bathrooms"),
        "age_band": age_band(F.col("age")),
        "quality_score": 0.6 * F.col("condition_code") + 0.4 * F.col("renovated"),
    })


def align(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Long ``(key, position, feature, value)`` in training order; absent features are 0."""
    have = set(df.columns)
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("feature"),
                        (F.coalesce(F.col(f).cast("double"), F.lit(0.0)) if f in have
                         else F.lit(0.0)).alias("value"))
               for i, f in enumerate(features)]
    return df.select(key, F.inline(F.array(*structs)))
