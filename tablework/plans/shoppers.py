"""Shopper jobs over ``shoppers``: distributions by class, trend lines, densities and
customer segmentation (k-means on z-scored income and spending score).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.columns import conform
from tablework.operators import clean, distribution, features as fe, profile, segment
from tablework.session import scratch_path
from tablework.sources.tables import read_table

TABLE = "shoppers"
MEASURES = ["age", "annual_income_k", "spending_score"]
XY = ["annual_income_k", "spending_score"]
ZXY = ["z_income", "z_score"]


def load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def complete_z(df: DataFrame) -> DataFrame:
    """Rows with income and score, plus their z-scores (population std of those rows)."""
    full = df.where(F.col("annual_income_k").isNotNull() & F.col("spending_score").isNotNull())
    sc = fe.fit_scaler(full, XY)
    return full.withColumns({
        "z_income": (F.col("annual_income_k") - sc["annual_income_k"][0]) / sc["annual_income_k"][1],
        "z_score": (F.col("spending_score") - sc["spending_score"][0]) / sc["spending_score"][1]})


def rule_clusters(df: DataFrame) -> DataFrame:
    """A fixed labelling by income: 0 below 45, 1 below 75, else 2 (complete rows only)."""
    return complete_z(df).withColumn(
        "cluster", F.when(F.col("annual_income_k") < 45, 0)
        .when(F.col("annual_income_k") < 75, 1).otherwise(2).cast("int"))


# --------------------------------------------------------------------------- distributions

def class_distribution_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per gender and measure: count, mean, std, min, exact quartiles and max."""
    df = load(spark, folder).where(F.col("gender").isNotNull())
    out = profile.describe_numeric(df, MEASURES, by=["gender"]).withColumnRenamed(
        "column_name", "measure")
    return conform(out, "gender string, measure string, n bigint, mean double, std double, "
                        "min double, q1 double, median double, q3 double, max double")


CLASS_DISTRIBUTION_REPORT_SQL = " UNION ALL ".join(
    f"SELECT gender, '{c}' AS measure, count({c})::BIGINT AS n, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std, min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, max({c})::DOUBLE AS max "
    f"FROM shoppers WHERE gender IS NOT NULL AND {c} IS NOT NULL GROUP BY gender" for c in MEASURES)


def linear_trend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of spending score on income per gender, on a 100-point grid."""
    out = distribution.linear_trend(load(spark, folder), "annual_income_k", "spending_score",
                                    ["gender"])
    return conform(out, "gender string, point int, n bigint, slope double, intercept double, "
                        "x double, fitted double")


LINEAR_TREND_LINES_SQL = """
WITH f AS (SELECT gender, count(*) AS n, regr_slope(spending_score, annual_income_k) AS slope,
                  regr_intercept(spending_score, annual_income_k) AS intercept,
                  min(annual_income_k) AS lo, max(annual_income_k) AS hi
           FROM shoppers WHERE annual_income_k IS NOT NULL AND spending_score IS NOT NULL
           GROUP BY gender HAVING count(*) >= 2 AND max(annual_income_k) > min(annual_income_k)),
g AS (SELECT *, unnest(range(0, 100)) AS point FROM f)
SELECT gender, point::INT AS point, n::BIGINT AS n, slope, intercept,
       lo + point * (hi - lo) / 99.0 AS x, intercept + slope * (lo + point * (hi - lo) / 99.0) AS fitted
FROM g
"""


def gaussian_density(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of spending score per gender on a 200-point grid."""
    out = distribution.gaussian_kde(load(spark, folder), "spending_score", ["gender"], points)
    return conform(out, "gender string, point int, x double, density double")


GAUSSIAN_DENSITY_SQL = """
WITH v AS (SELECT gender, spending_score::DOUBLE AS v FROM shoppers WHERE spending_score IS NOT NULL),
s AS (SELECT gender, count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi,
             1.06 * stddev_samp(v) * pow(count(*), -0.2) AS h FROM v GROUP BY 1
      HAVING count(*) >= 2 AND stddev_samp(v) > 0),
g AS (SELECT *, unnest(range(0, 200)) AS point FROM s),
x AS (SELECT gender, point, lo - (hi - lo) / 2 + point * 2 * (hi - lo) / 199 AS x, n, h FROM g)
SELECT x.gender, x.point::INT AS point, x.x,
       sum(exp(-0.5 * pow((x.x - v.v) / x.h, 2)) / sqrt(2 * pi())) / (any_value(x.n) * any_value(x.h)) AS density
FROM x JOIN v ON x.gender IS NOT DISTINCT FROM v.gender GROUP BY x.gender, x.point, x.x
"""


# --------------------------------------------------------------------------- rule labelling

def cluster_inertia(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster sum of squares of the income-rule labelling in z units."""
    out = segment.inertia(rule_clusters(load(spark, folder)), ZXY)
    return conform(out, "inertia double, clusters int, rows bigint")


def silhouette_score(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean Euclidean silhouette of the income-rule labelling (every row an anchor)."""
    s, m = segment.silhouette(rule_clusters(load(spark, folder)), ZXY, "customer_id")
    return spark.createDataFrame([(s, m)], "silhouette double, anchors bigint")


def approx_silhouette(spark: SparkSession, folder: str, anchors: int = 2000) -> DataFrame:
    """Silhouette of the income-rule labelling from a seeded sample of anchor rows."""
    s, m = segment.silhouette(rule_clusters(load(spark, folder)), ZXY, "customer_id",
                              anchors=anchors)
    return spark.createDataFrame([(s, m)], "silhouette double, anchors bigint")


def profile_clusters(labelled: DataFrame) -> DataFrame:
    """Size, share, mean age, income, score and percent female per cluster."""
    # One row per cluster: the share window spans a handful of rows.
    total = Window.partitionBy()
    g = labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.avg("age").alias("mean_age"),
        F.avg("annual_income_k").alias("mean_income"), F.avg("spending_score").alias("mean_score"),
        (F.lit(100.0) * F.avg((F.col("gender") == "Female").cast("double"))).alias("female_pct"))
    return g.withColumn("share_pct", F.lit(100.0) * F.col("size") / F.sum("size").over(total))


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the income-rule labelling."""
    out = profile_clusters(rule_clusters(load(spark, folder)))
    return conform(out, "cluster int, size bigint, share_pct double, mean_age double, "
                        "mean_income double, mean_score double, female_pct double")


CLUSTER_PROFILE_SQL = """
WITH l AS (SELECT *, CASE WHEN annual_income_k < 45 THEN 0 WHEN annual_income_k < 75 THEN 1 ELSE 2 END AS cluster
           FROM shoppers WHERE annual_income_k IS NOT NULL AND spending_score IS NOT NULL)
SELECT cluster::INT AS cluster, count(*)::BIGINT AS size, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct,
       avg(age) AS mean_age, avg(annual_income_k) AS mean_income, avg(spending_score) AS mean_score,
       100.0 * avg((gender = 'Female')::INT) AS female_pct
FROM l GROUP BY cluster
"""


def named(labelled: DataFrame) -> DataFrame:
    """Attach segment names from each cluster's rounded mean income and score."""
    prof = profile_clusters(labelled).select(
        "cluster", segment.segment_name(F.bround("mean_income", 1), F.bround("mean_score", 1))
        .alias("segment"))
    # The profile has one row per cluster, so it is broadcast to the members.
    return labelled.join(F.broadcast(prof), "cluster")


def name_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment names of the income-rule clusters attached to every labelled shopper."""
    out = named(rule_clusters(load(spark, folder)))
    return conform(out, "customer_id bigint, cluster int, segment string")


NAME_SEGMENTS_SQL = """
WITH l AS (SELECT *, CASE WHEN annual_income_k < 45 THEN 0 WHEN annual_income_k < 75 THEN 1 ELSE 2 END AS cluster
           FROM shoppers WHERE annual_income_k IS NOT NULL AND spending_score IS NOT NULL),
p AS (SELECT cluster, round_even(avg(annual_income_k), 1) AS i, round_even(avg(spending_score), 1) AS s
      FROM l GROUP BY 1),
n AS (SELECT cluster, CASE WHEN i >= 60 AND s >= 60 THEN 'High Income / High Spend'
                          WHEN i >= 60 AND s < 40 THEN 'High Income / Low Spend'
                          WHEN i < 45 AND s >= 60 THEN 'Low Income / High Spend'
                          WHEN i < 45 AND s < 40 THEN 'Low Income / Low Spend'
                          ELSE 'Average' END AS segment FROM p)
SELECT customer_id, cluster::INT AS cluster, segment FROM l JOIN n USING (cluster)
"""


def segment_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers by segment and gender over all named segments and observed genders."""
    from tablework.plans.catalog import crosstab_long
    shoppers = load(spark, folder)
    seg = named(rule_clusters(shoppers)).select("customer_id", "segment")
    joined = seg.join(shoppers.select("customer_id", "gender"), "customer_id")
    out = crosstab_long(joined, "segment", "gender")
    return conform(out, "segment string, gender string, n bigint")


SEGMENT_CROSSTAB_SQL = f"""
WITH s AS ({NAME_SEGMENTS_SQL}),
j AS (SELECT s.segment, sh.gender FROM s JOIN shoppers sh USING (customer_id)),
g AS (SELECT a.segment, b.gender FROM (SELECT DISTINCT segment FROM j) a,
                                      (SELECT DISTINCT gender FROM j WHERE gender IS NOT NULL) b)
SELECT g.segment, g.gender, count(j.segment)::BIGINT AS n
FROM g LEFT JOIN j ON g.segment = j.segment AND g.gender = j.gender GROUP BY g.segment, g.gender
"""


# --------------------------------------------------------------------------- k-means

def kmeans_segments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """K-means (best of 20 seeded starts) on z-scored income and score, with centroids."""
    labelled, _ = segment.kmeans_labels(complete_z(load(spark, folder)), ZXY, k)
    cents = labelled.groupBy("cluster").agg(F.avg("annual_income_k").alias("centroid_income"),
                                            F.avg("spending_score").alias("centroid_score"))
    out = labelled.join(F.broadcast(cents), "cluster")
    return conform(out, "customer_id bigint, cluster int, centroid_income double, "
                        "centroid_score double")


def k_sweep(data: DataFrame, ks=range(2, 11)) -> tuple[list, dict]:
    """Inertia and silhouette over all rows per k; returns (rows, labellings by k)."""
    ks = list(ks)
    centres = segment.kmeans_centres(data, ZXY, ks)
    if not len(centres[ks[0]]):
        return [], {}
    labelled = data.withColumns({f"_k{k}": segment.nearest_centre(ZXY, centres[k]) for k in ks})
    scores, _ = segment.silhouettes(labelled, ZXY, "customer_id", [f"_k{k}" for k in ks])
    labels = {k: data.withColumn("cluster", segment.nearest_centre(ZXY, centres[k])) for k in ks}
    costs = {k: segment.inertia(labels[k], ZXY).first()["inertia"] for k in ks}
    best = max(zip(scores, (-k for k in ks)))
    return [(k, costs[k], s, (s, -k) == best) for k, s in zip(ks, scores)], labels


def choose_cluster_count(spark: SparkSession, folder: str) -> DataFrame:
    """Inertia and silhouette for k = 2..10 with the chosen k (highest silhouette)."""
    rows, _ = k_sweep(complete_z(load(spark, folder)))
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double, chosen boolean")


def shopper_segmentation_job(spark: SparkSession, folder: str,
                             output_dir: str | None = None) -> DataFrame:
    """Fill, standardise, choose k by silhouette, cluster, name and write labelled shoppers.

    Writes ``<output>/k_sweep`` (inertia and silhouette per k), ``<output>/profile`` and
    ``<output>/members``; returns the members.
    """
    out_dir = output_dir or scratch_path(spark, "shopper_segments")
    shoppers = load(spark, folder)
    filled = clean.fill_with(shoppers, clean.median_values(shoppers, ["annual_income_k", "age"]))
    data = complete_z(filled)
    rows, labels = k_sweep(data)
    spark.createDataFrame(rows, "k int, inertia double, silhouette double, chosen boolean") \
        .write.parquet(os.path.join(out_dir, "k_sweep"))
    best = next(r[0] for r in rows if r[3])
    lab = labels[best]
    profile_clusters(lab).write.parquet(os.path.join(out_dir, "profile"))
    members = conform(named(lab), "customer_id bigint, cluster int, segment string")
    members.write.parquet(os.path.join(out_dir, "members"))
    return spark.read.parquet(os.path.join(out_dir, "members"))


# --------------------------------------------------------------------------- pair grids

SEGMENT_PAIR_GRIDS_SQL = """
WITH l AS (SELECT *, CASE WHEN annual_income_k < 45 THEN 0 WHEN annual_income_k < 75 THEN 1 ELSE 2
                     END AS cluster
           FROM shoppers WHERE annual_income_k IS NOT NULL AND spending_score IS NOT NULL),
v AS (SELECT customer_id, cluster, unnest([1, 2, 3]) AS i,
             unnest(['age', 'annual_income_k', 'spending_score']) AS m,
             unnest([age, annual_income_k, spending_score]) AS v FROM l),
e AS (SELECT i, min(v) - CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS lo,
             max(v) + CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS hi FROM v GROUP BY i),
b AS (SELECT v.*, least(floor((v - lo) * 20 / (hi - lo)), 19)::INT AS bin
      FROM v JOIN e USING (i) WHERE v IS NOT NULL)
SELECT x.cluster::INT AS cluster, x.m AS x_measure, y.m AS y_measure, x.bin AS bx, y.bin AS "by",
       count(*)::BIGINT AS count
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.i < y.i GROUP BY ALL
"""


def segment_pair_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Joint counts of age, income and score per income-rule cluster, for a scatter matrix."""
    from tablework.operators.distribution import pair_grids
    out = pair_grids(rule_clusters(load(spark, folder)), ["cluster"],
                     ["age", "annual_income_k", "spending_score"])
    return conform(out, "cluster int, x_measure string, y_measure string, bx int, by int, "
                        "count bigint")
