"""Housing block jobs over ``housing_blocks``: cleaning with outlier caps, distributions,
position against the population, and the block value model (training and scoring).

Cleaning: rows equal in every column are kept once, four heavy-tailed measures are capped
at their exact 99.5th percentile, and the label is expressed in dollars.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.columns import conform, null_cells
from tablework.operators import clean, distribution, features as fe, models, profile
from tablework.operators.timeseries import equal_width_bins
from tablework.sources.published import latest_version, publish, published_versions
from tablework.sources.tables import read_table

TABLE = "housing_blocks"
CAPPED = ["ave_rooms", "ave_bedrms", "population", "ave_occup"]
FEATURES = ["med_inc", "house_age", "ave_rooms", "ave_bedrms", "population", "ave_occup",
            "latitude", "longitude"]
LABEL = "value"
BAND_WIDTH = 150_000.0


def load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def distinct_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks with exact repeats removed (rows sharing a ``block_id`` are copies)."""
    return clean.drop_copies(load(spark, folder), ["block_id"])


def clean_blocks(df: DataFrame, caps: dict | None = None) -> tuple[DataFrame, dict]:
    """De-duplicate, cap the four heavy-tailed measures and add ``value`` in dollars."""
    rows = clean.drop_copies(df, ["block_id"])
    if caps is None:
        capped, caps = clean.cap_values(rows, CAPPED, 0.995)
    else:
        capped = rows.withColumns({
            c: F.when(F.col(c) > cap, F.lit(cap)).otherwise(F.col(c))
            for c, cap in caps.items() if cap is not None})
    return capped.withColumn(LABEL, F.col("med_house_val") * 100000.0), caps


def upper_tail_capping(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct blocks with four measures capped at their exact 99.5th percentile."""
    capped, caps = clean.cap_values(distinct_blocks(spark, folder), CAPPED, 0.995)
    out = capped.withColumns({f"cap_{c}": F.lit(caps[c]).cast("double") for c in CAPPED})
    return conform(out, "block_id bigint, ave_rooms double, ave_bedrms double, "
                        "population double, ave_occup double, cap_ave_rooms double, "
                        "cap_ave_bedrms double, cap_population double, cap_ave_occup double")


UPPER_TAIL_CAPPING_SQL = """
WITH d AS (SELECT DISTINCT * FROM housing_blocks),
c AS (SELECT quantile_cont(ave_rooms, 0.995) AS r, quantile_cont(ave_bedrms, 0.995) AS b,
             quantile_cont(population, 0.995) AS p, quantile_cont(ave_occup, 0.995) AS o FROM d)
SELECT block_id, CASE WHEN ave_rooms > r THEN r ELSE ave_rooms END AS ave_rooms,
       CASE WHEN ave_bedrms > b THEN b ELSE ave_bedrms END AS ave_bedrms,
       CASE WHEN population > p THEN p ELSE population END AS population,
       CASE WHEN ave_occup > o THEN o ELSE ave_occup END AS ave_occup,
       r AS cap_ave_rooms, b AS cap_ave_bedrms, p AS cap_population, o AS cap_ave_occup
FROM d, c
"""


def cleaning_summary(raw: DataFrame) -> dict:
    """Rows loaded, NULL cells, duplicates removed, capped columns and rows kept."""
    per_row = raw.groupBy(clean.row_fingerprint(raw.columns).alias("_row")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(null_cells(raw.schema)).alias("cells"))
    found = per_row.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(
        F.sum("cells"), F.lit(0)).alias("cells"), F.count(F.lit(1)).alias("distinct")).first()
    return {"rows_loaded": found["rows"], "missing_cells": found["cells"],
            "duplicates_removed": found["rows"] - found["distinct"],
            "capped_columns": list(CAPPED), "rows_clean": found["distinct"]}


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row report of the block cleaning run."""
    s = cleaning_summary(load(spark, folder))
    return spark.createDataFrame([tuple(s.values())], CLEANING_REPORT_COLUMNS)


CLEANING_REPORT_COLUMNS = ("rows_loaded bigint, missing_cells bigint, "
                           "duplicates_removed bigint, capped_columns array<string>, "
                           "rows_clean bigint")

CLEANING_REPORT_SQL = """
SELECT count(*)::BIGINT AS rows_loaded,
       sum((block_id IS NULL)::INT + (med_inc IS NULL)::INT + (house_age IS NULL)::INT
           + (ave_rooms IS NULL)::INT + (ave_bedrms IS NULL)::INT + (population IS NULL)::INT
           + (ave_occup IS NULL)::INT + (latitude IS NULL)::INT + (longitude IS NULL)::INT
           + (med_house_val IS NULL)::INT)::BIGINT AS missing_cells,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM housing_blocks)))::BIGINT AS duplicates_removed,
       ['ave_rooms', 'ave_bedrms', 'population', 'ave_occup'] AS capped_columns,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM housing_blocks))::BIGINT AS rows_clean
FROM housing_blocks
"""


def skew_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Bias-corrected skew and shape label of every numeric column."""
    out = profile.skew_profile(load(spark, folder))
    return conform(out, "column_name string, skew double, shape string")


SKEW_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"CASE WHEN count({c}) < 3 THEN NULL WHEN stddev_pop({c}) = 0 THEN 0 ELSE skewness({c}) END AS skew, "
    f"CASE WHEN count({c}) < 3 THEN NULL WHEN stddev_pop({c}) = 0 THEN 'symmetric' "
    f"WHEN skewness({c}) > 0.5 THEN 'right-skewed' WHEN skewness({c}) < -0.5 THEN 'left-skewed' "
    f"ELSE 'symmetric' END AS shape FROM housing_blocks"
    for c in ["block_id", "med_inc", "house_age", "ave_rooms", "ave_bedrms", "population",
              "ave_occup", "latitude", "longitude", "med_house_val"])


def equal_width_histogram(spark: SparkSession, folder: str, bins: int = 40) -> DataFrame:
    """Median income in 40 equal-width bins for old (age >= 30) and newer blocks."""
    df = load(spark, folder).withColumn("old", F.col("house_age") >= 30)
    h = equal_width_bins(df.where(F.col("old").isNotNull()), ["old"], "med_inc", bins)
    out = h.withColumn("density", F.col("count") / (F.col("n") * F.col("width")))
    return conform(out, "old boolean, bin int, lower double, upper double, count bigint, "
                        "density double")


EQUAL_WIDTH_HISTOGRAM_SQL = """
WITH v AS (SELECT house_age >= 30 AS old, med_inc FROM housing_blocks
           WHERE med_inc IS NOT NULL AND house_age IS NOT NULL),
s AS (SELECT old, count(*) AS n,
             CASE WHEN min(med_inc) = max(med_inc) THEN min(med_inc) - 0.5 ELSE min(med_inc) END AS lo,
             CASE WHEN min(med_inc) = max(med_inc) THEN max(med_inc) + 0.5 ELSE max(med_inc) END AS hi
      FROM v GROUP BY 1),
b AS (SELECT v.old, least(greatest(floor((med_inc - lo) / ((hi - lo) / 40)), 0), 39)::INT AS bin,
             count(*) AS c FROM v JOIN s USING (old) GROUP BY ALL),
g AS (SELECT old, n, lo, hi, unnest(range(0, 40)) AS bin FROM s)
SELECT g.old, g.bin::INT AS bin, lo + g.bin * (hi - lo) / 40 AS lower,
       lo + (g.bin + 1) * (hi - lo) / 40 AS upper, coalesce(b.c, 0)::BIGINT AS count,
       coalesce(b.c, 0) / (n * (hi - lo) / 40) AS density
FROM g LEFT JOIN b USING (old, bin)
"""


def geo_grid_values(spark: SparkSession, folder: str, cell: float = 0.5) -> DataFrame:
    """Blocks, mean value and mean income per half-degree cell."""
    out = distribution.grid_cells(distinct_blocks(spark, folder), "latitude", "longitude", cell,
                                  {"mean_value": "med_house_val", "mean_income": "med_inc"})
    return conform(out, "cell_lat bigint, cell_lon bigint, blocks bigint, mean_value double, "
                        "mean_income double")


GEO_GRID_VALUES_SQL = """
SELECT floor(latitude / 0.5)::BIGINT AS cell_lat, floor(longitude / 0.5)::BIGINT AS cell_lon,
       count(*)::BIGINT AS blocks, avg(med_house_val) AS mean_value, avg(med_inc) AS mean_income
FROM (SELECT DISTINCT * FROM housing_blocks) GROUP BY ALL
"""


def percentile_position(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of all block values strictly below half of each block's median income."""
    blocks = distinct_blocks(spark, folder)
    probes = blocks.select("block_id", (F.col("med_inc") * 0.5).alias("probe"))
    pos = distribution.count_below(probes, "probe", blocks, "med_house_val")
    out = pos.withColumn("pct_below", F.lit(100.0) * F.col("below") / F.col("pop_n"))
    return conform(out, "block_id bigint, probe double, pct_below double")


PERCENTILE_POSITION_SQL = """
WITH d AS (SELECT DISTINCT * FROM housing_blocks),
pop AS (SELECT med_house_val AS v FROM d WHERE med_house_val IS NOT NULL)
SELECT block_id, med_inc * 0.5 AS probe,
       100.0 * (SELECT count(*) FROM pop WHERE v < d.med_inc * 0.5) / (SELECT count(*) FROM pop) AS pct_below
FROM d
"""


def price_band(value) -> object:
    """Left-closed bands ``BAND_WIDTH`` wide numbered 0..3, the last open-ended."""
    return F.when(value.isNotNull(), F.least(F.greatest(F.floor(value / BAND_WIDTH), F.lit(0)),
                                             F.lit(3))).cast("int")


def context(values: DataFrame, value_col: str, population: DataFrame, pop_col: str
            ) -> DataFrame:
    """Band, percent versus the population mean, percentile and price-to-income ratio."""
    mean = population.agg(F.avg(pop_col)).first()[0]
    pos = distribution.count_below(values, value_col, population, pop_col)
    v = F.col(value_col)
    return pos.withColumns({
        "band": price_band(v),
        "pct_vs_mean": F.lit(100.0) * (v / F.lit(mean) - 1),
        "percentile": F.lit(100.0) * F.col("below") / F.col("pop_n"),
        "price_to_income": F.try_divide(v, F.when(F.col("med_inc") != 0,
                                                 F.col("med_inc") * 10000.0)),
    })


def prediction_context(spark: SparkSession, folder: str) -> DataFrame:
    """Context of every block's value against all block values."""
    blocks = distinct_blocks(spark, folder).withColumn("value", F.col("med_house_val") * 100000.0)
    out = context(blocks.select("block_id", "value", "med_inc"), "value", blocks, "value")
    return conform(out, "block_id bigint, value double, band int, pct_vs_mean double, "
                        "percentile double, price_to_income double")


PREDICTION_CONTEXT_SQL = """
WITH d AS (SELECT *, med_house_val * 100000.0 AS value FROM (SELECT DISTINCT * FROM housing_blocks))
SELECT block_id, value, least(greatest(floor(value / 150000), 0), 3)::INT AS band,
       100 * (value / (SELECT avg(value) FROM d) - 1) AS pct_vs_mean,
       100.0 * (SELECT count(*) FROM d p WHERE p.value < d.value)
         / (SELECT count(value) FROM d) AS percentile,
       CASE WHEN med_inc <> 0 THEN value / (med_inc * 10000) END AS price_to_income
FROM d
"""


# --------------------------------------------------------------------------- the block model

def block_model_home(spark: SparkSession, folder: str) -> str:
    """Where the block model trained on the tables in ``folder`` is kept by default."""
    from tablework.plans.houses import model_home
    return os.path.join(model_home(spark, "block_value"), os.path.basename(folder.rstrip("/")))


def block_value_training_job(spark: SparkSession, folder: str,
                             model_dir: str | None = None) -> DataFrame:
    """Clean blocks, train forest, boosting and linear models, save the best.

    Each training publishes a new version under ``model_dir``: the scorecard, the cleaning
    report, the best model, its feature list with the sample std of training residuals, and the
    test residual table.
    """
    raw = load(spark, folder)
    report = cleaning_summary(raw)
    data, caps = clean_blocks(raw)
    data = data.withColumn("is_test", fe.test_flag(F.col("block_id"))).cache()
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    cands = {
        "forest": models.pipeline(FEATURES, models.forest(LABEL, 150, 15), scale=True),
        "boosting": models.pipeline(FEATURES, models.boosting(LABEL, 150, 0.1, 5), scale=True),
        "linear": models.pipeline(FEATURES, models.linear(LABEL), scale=True),
    }
    fitted = models.fit_many(cands, train, parallelism=2)
    preds = None
    for name, m in fitted.items():
        p = m.transform(test).select(F.lit(name).alias("model"), "block_id",
                                     F.col(LABEL).alias("label"), "prediction")
        preds = p if preds is None else preds.unionByName(p)
    metrics = models.regression_metrics(preds)
    card = metrics.withColumn("is_best", F.row_number().over(
        Window.orderBy(F.asc_nulls_last("rmse"), "model")) == 1)
    card = conform(card, "model string, rmse double, mae double, r2 double, is_best boolean")
    rows = card.collect()
    best = next(r["model"] for r in rows if r["is_best"])
    model = fitted[best]
    resid_sd = (model.transform(train).agg(F.stddev_samp(F.col(LABEL) - F.col("prediction")))
                .first()[0])
    meta = {"best_model": best, "features": FEATURES, "caps": caps, "residual_std": resid_sd}

    def save(path: str) -> None:
        model.write().save(os.path.join(path, "model"))
        spark.createDataFrame([(json.dumps(meta), json.dumps(report))],
                              "meta string, report string").write.json(os.path.join(path, "meta"))
        preds.where(F.col("model") == best).withColumn(
            "residual", F.col("label") - F.col("prediction")).write.parquet(
            os.path.join(path, "residuals"))
        spark.createDataFrame(rows, card.schema).coalesce(1).write.parquet(
            os.path.join(path, "scorecard"))

    home = model_dir or block_model_home(spark, folder)
    version = publish(spark, home, save)
    data.unpersist()
    return spark.read.parquet(os.path.join(published_versions(spark, home)[version], "scorecard"))


def load_block_model(spark: SparkSession, model_dir: str) -> tuple[PipelineModel, dict]:
    """The block model in use and its notes; raises FileNotFoundError when none is trained."""
    _, path = latest_version(spark, model_dir)
    meta = json.loads(spark.read.json(os.path.join(path, "meta")).first()["meta"])
    return PipelineModel.load(os.path.join(path, "model")), meta


def block_value_scoring_job(spark: SparkSession, folder: str, model_dir: str | None = None
                            ) -> DataFrame:
    """Score cleaned blocks with the saved model: band, context and price-to-income."""
    model, meta = load_block_model(spark, model_dir or block_model_home(spark, folder))
    data, _ = clean_blocks(load(spark, folder), meta["caps"])
    scored = model.transform(data).withColumnRenamed("prediction", "predicted_value")
    sd = meta["residual_std"] or 0.0
    ctx = context(scored.select("block_id", "predicted_value", "med_inc"), "predicted_value",
                  data, LABEL)
    p = F.col("predicted_value")
    out = ctx.withColumns({"band_low": F.greatest(F.lit(0.0), p - F.lit(sd)),
                           "band_high": p + F.lit(sd), "price_band": F.col("band")})
    return conform(out, "block_id bigint, predicted_value double, band_low double, "
                        "band_high double, price_band int, pct_vs_mean double, "
                        "percentile double, price_to_income double")
