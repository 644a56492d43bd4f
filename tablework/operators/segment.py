"""Segmentation: k-means with restarts, inertia, Euclidean silhouette, profiles and names.

Rows are first merged into weighted points, at most ``MOST_POINTS`` of them: equal rows become one
point, and if that doesn't do, rows of one cell of a grid. K-means starts and silhouettes of any
number of labellings then work on these points, which cover every row and have a fixed size. The
silhouette uses plain (not squared) Euclidean distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.columns import seeded_hash
from tablework.session import materialize

MOST_POINTS = 20_000
# Passes over all rows that may improve centres found on merged points.
MOST_PASSES = 30


def weighted_points(df: DataFrame, features: Sequence[str], labels: Sequence[str] = (),
                    most: int = MOST_POINTS) -> tuple[DataFrame, bool]:
    """Points ``(_f0..., _c0..., _w)`` that stand for all rows, and whether they are exact.

    Up to ``most`` different rows keep their places. Beyond that the space is cut into at most
    ``most`` equal cells, and rows of a cell with equal labels are put at their mean, so no
    distance is off by more than the diagonal of two cells.
    """
    names, kinds = [f"_f{i}" for i in range(len(features))], [f"_c{i}" for i in range(len(labels))]
    merged = materialize(df.groupBy(
        *[F.col(f).cast("double").alias(n) for f, n in zip(features, names)],
        *[F.col(c).cast("int").alias(n) for c, n in zip(labels, kinds)]).agg(
        F.count(F.lit(1)).cast("double").alias("_w")))
    if merged.count() <= most:
        return merged, True
    ends = merged.agg(*[f(n).alias(f"{n}{f.__name__}") for n in names for f in (F.min, F.max)])
    ends, sides = ends.first(), max(int(most ** (1 / len(names))), 1)
    cells = [F.floor((F.col(n) - ends[f"{n}min"]) * sides
                     / ((ends[f"{n}max"] - ends[f"{n}min"]) * (1 + 1e-9) or 1.0)).alias(f"_g{n}")
             for n in names]
    means = [(F.sum(F.col(n) * F.col("_w")) / F.sum("_w")).alias(n) for n in names]
    return materialize(merged.groupBy(*cells, *kinds).agg(*means, F.sum("_w").alias("_w")).select(
        *names, *kinds, "_w")), False


def _start(points: np.ndarray, weight: np.ndarray, k: int, seed: int) -> tuple[float, np.ndarray]:
    """Weighted k-means to convergence from points drawn far from each other."""
    draw = np.random.default_rng(seed)
    chance = weight / weight.sum()
    centres = points[draw.choice(len(points), 1, p=chance)]
    while len(centres) < k:
        near = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1) * weight
        chance = near / near.sum() if near.sum() else weight / weight.sum()
        centres = np.vstack([centres, points[draw.choice(len(points), 1, p=chance)]])
    while True:
        distance = ((points[:, None] - centres) ** 2).sum(axis=2)
        member = np.eye(k)[distance.argmin(axis=1)] * weight[:, None]
        size = member.sum(axis=0)[:, None]
        moved = np.where(size > 0, member.T @ points / np.maximum(size, 1e-300), centres)
        if np.allclose(moved, centres, rtol=0, atol=1e-12):
            return float((distance.min(axis=1) * weight).sum()), centres
        centres = moved


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Number of the nearest centre, the first one of several."""
    return F.array_min(F.array(*[F.struct(
        sum(((F.col(f) - float(x)) ** 2 for f, x in zip(features, centre)), F.lit(0.0)).alias("d"),
        F.lit(i).alias("i")) for i, centre in enumerate(centres)]))["i"]


def _settle(df: DataFrame, features: Sequence[str], centres: np.ndarray) -> np.ndarray:
    """Move centres to the means of their rows until they stand still."""
    for _ in range(MOST_PASSES):
        rows = df.groupBy(nearest_centre(features, centres).alias("c")).agg(
            *[F.avg(f) for f in features]).collect()
        moved = centres.copy()
        for row in rows:
            moved[row[0]] = row[1:]
        if np.allclose(moved, centres, rtol=0, atol=1e-9):
            break
        centres = moved
    return centres


def kmeans_centres(df: DataFrame, features: Sequence[str], ks: Sequence[int], restarts: int = 20,
                   seed: int = 42, most: int = MOST_POINTS) -> dict[int, np.ndarray]:
    """Centres of the best of ``restarts`` k-means fits for each k, all fitted in one job."""
    table, exact = weighted_points(df, features, (), most)
    # At most ``most`` rows; the order makes reruns agree.
    cloud = table.toPandas().sort_values([f"_f{i}" for i in range(len(features))])
    points, weight = cloud.iloc[:, :-1].to_numpy(float), cloud["_w"].to_numpy()
    if not len(points):
        return {k: np.zeros((0, len(features))) for k in ks}

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in batch["id"]:
                k, number = ks[i // restarts], int(i % restarts)
                cost, centres = _start(points, weight, k, seed + number)
                yield pd.DataFrame({"k": [k], "cost": [cost], "number": [number],
                                    "centres": [centres.ravel()]})

    count = len(ks) * restarts
    fits = df.sparkSession.range(0, count, 1, min(count, 64)).mapInPandas(
        fit, "k int, cost double, number int, centres array<double>")
    best = fits.groupBy("k").agg(F.min_by("centres", F.struct("cost", "number"))).collect()
    found = {k: np.array(centres).reshape(k, -1) for k, centres in best}
    return found if exact else {k: _settle(df, features, c) for k, c in found.items()}


def kmeans_labels(df: DataFrame, features: Sequence[str], k: int, restarts: int = 20,
                  seed: int = 42) -> tuple[DataFrame, float]:
    """Best of ``restarts`` k-means fits: (df with ``cluster``, its inertia).

    Fits run to convergence, so final centres are member means and every row is assigned
    to its nearest centre.
    """
    centres = kmeans_centres(df, features, [k], restarts, seed)[k]
    if not len(centres):
        return df.withColumn("cluster", F.lit(None).cast("int")), 0.0
    out = df.withColumn("cluster", nearest_centre(features, centres))
    return out, float(inertia(out, features).first()["inertia"] or 0.0)


def inertia(df: DataFrame, features: Sequence[str], cluster: str = "cluster") -> DataFrame:
    """Within-cluster sum of squared distances to the cluster means: ``(inertia, clusters, rows)``."""
    per = df.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("n"),
        *[(F.sum(F.col(f) * F.col(f)) - F.sum(f) * F.sum(f) / F.count(F.lit(1))).alias(f"ss_{i}")
          for i, f in enumerate(features)])
    total = sum((F.col(f"ss_{i}") for i in range(len(features))), F.lit(0.0))
    return per.agg(F.sum(total).alias("inertia"), F.count(F.lit(1)).cast("int").alias("clusters"),
                   F.sum("n").alias("rows"))


def silhouettes(df: DataFrame, features: Sequence[str], key: str, labels: Sequence[str],
                anchors: int | None = None, seed: int = 42, most: int = MOST_POINTS
                ) -> tuple[list[float | None], int]:
    """Mean silhouette of each labelling over anchor rows, and the number of anchors.

    All rows are anchors when ``anchors`` is None or larger than the table; else those with the
    smallest seeded hash of ``key``. A row alone in its cluster scores 0. Each task measures some
    anchors against all weighted points, once for all labellings; the work grows with the number
    of points, which is bounded, not with that of pairs of rows.
    """
    table, _ = weighted_points(df, features, labels, most)
    if anchors is None:
        picked = table
    else:
        picked, _ = weighted_points(df.withColumn("_h", seeded_hash(seed, F.col(key)))
                                    .orderBy("_h", key).limit(anchors), features, labels, anchors)
    cloud, width = table.toPandas(), len(features)
    places, weight = cloud.iloc[:, :width].to_numpy(float), cloud["_w"].to_numpy()
    members = []
    for i in range(len(labels)):
        kinds, member = np.unique(cloud[f"_c{i}"], return_inverse=True)
        members.append((kinds, np.eye(len(kinds))[member] * weight[:, None]))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Anchors are measured in slices, so that the distances of a slice stay near 16 MB.
            step = max(1, 2_000_000 // max(len(places), 1))
            for first in range(0, len(batch), step):
                part = batch.iloc[first:first + step]
                at = part.iloc[:, :width].to_numpy(float)
                distance = np.sqrt(sum((at[:, [j]] - places[:, j]) ** 2 for j in range(width)))
                for i, (kinds, member) in enumerate(members):
                    own = np.searchsorted(kinds, part[f"_c{i}"])
                    line, size = np.arange(len(part)), member.sum(axis=0)
                    sums = distance @ member
                    # The anchor is among its own cluster's rows at distance 0.
                    within = sums[line, own] / np.maximum(size[own] - 1, 1)
                    sums = sums / size
                    sums[line, own] = np.inf
                    nearest = sums.min(axis=1)
                    widest = np.maximum(within, nearest)
                    some = (size[own] > 1) & np.isfinite(nearest) & (widest > 0)
                    score = np.where(some, (nearest - within) / np.where(some, widest, 1), 0.0)
                    yield pd.DataFrame({"i": [i], "score": [(score * part["_w"]).sum()]})

    used = int(picked.agg(F.sum("_w")).first()[0] or 0)
    if not used:
        return [None] * len(labels), 0
    slices = picked.repartition(df.sparkSession.sparkContext.defaultParallelism)
    total = dict(slices.mapInPandas(measure, "i int, score double").groupBy("i").agg(
        F.sum("score")).collect())
    return [total[i] / used for i in range(len(labels))], used


def silhouette(df: DataFrame, features: Sequence[str], key: str, cluster: str = "cluster",
               anchors: int | None = None, seed: int = 42,
               most: int = MOST_POINTS) -> tuple[float | None, int]:
    """Mean silhouette of one labelling, and the number of anchors; see :func:`silhouettes`."""
    (score,), used = silhouettes(df, features, key, [cluster], anchors, seed, most)
    return score, used


def segment_name(income, score, hi_inc: float = 60, lo_inc: float = 45, hi_sc: float = 60,
                 lo_sc: float = 40):
    """Name of a segment from its (rounded) mean income and score."""
    return (F.when((income >= hi_inc) & (score >= hi_sc), "High Income / High Spend")
            .when((income >= hi_inc) & (score < lo_sc), "High Income / Low Spend")
            .when((income < lo_inc) & (score >= hi_sc), "Low Income / High Spend")
            .when((income < lo_inc) & (score < lo_sc), "Low Income / Low Spend")
            .otherwise("Average"))
