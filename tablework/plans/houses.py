"""House price jobs over ``houses`` (training data) and ``house_requests`` (scoring):
profiling, encodings, splits, regressors, diagnostics, training and scoring.

Every preparation step is fitted on training rows only (a seeded hash of ``house_id`` picks
the 20% test rows) and applied as literals, so the same definition prepares training rows,
test rows and incoming requests. Fitted levels and medians are a handful of values.
"""

from __future__ import annotations

import json
import os
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.columns import conform, numeric_columns
from tablework.operators import clean, distribution, features as fe, models, profile
from tablework.operators.linear import SummedLinear
from tablework.operators.relational import attach_groups
from tablework.session import materialize, scratch_path
from tablework.sources.published import latest_version, publish, published_versions
from tablework.sources.tables import read_table

LABEL = "price"
IMPUTED = ["sqft", "bedrooms", "bathrooms", "garage_cars", "age"]
LINEAR_FEATURES = ["sqft", "bedrooms", "bathrooms", "garage_cars", "age", "lot_size"]
BASE_NUMERIC = ["sqft", "bedrooms", "bathrooms", "garage_cars", "age", "lot_size", "floors",
                "pool", "fireplace", "renovated"]
DERIVED = ["total_rooms", "age_band", "quality_score"]
FOLDS = 5


def load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "houses")


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "house_requests")


def with_split(df: DataFrame, seed: int = 42) -> DataFrame:
    return df.withColumn("is_test", fe.test_flag(F.col("house_id"), seed))


# --------------------------------------------------------------------------- fitted preparation

@dataclass
class HousePrep:
    """Everything the preparation learns from training rows."""
    medians: dict[str, float | None]
    neighborhoods: list[str]
    styles: list[str]
    condition_map: dict[str, int] = field(default_factory=lambda: dict(fe.CONDITION_ORDER))

    @property
    def style_flags(self) -> list[str]:
        return [fe.flag_name("style", s) for s in self.styles[1:]]

    def to_json(self) -> str:
        return json.dumps(asdict(self))


def fit_prep(train: DataFrame) -> HousePrep:
    return HousePrep(medians=clean.median_values(train, IMPUTED),
                     neighborhoods=fe.fit_levels(train, "neighborhood"),
                     styles=fe.fit_levels(train, "style"))


def prepare(df: DataFrame, prep: HousePrep, scoring: bool = False) -> DataFrame:
    """Impute, encode and derive features with fitted values.

    Condition outside the four levels is NULL for training rows and 2 ('Good') for scoring.
    ``unseen`` marks a neighborhood or style value that was not seen in training.
    """
    out = clean.fill_with(df, {c: v for c, v in prep.medians.items() if v is not None})
    out = out.withColumns({
        "condition_code": fe.ordinal(F.col("condition"), prep.condition_map,
                                     2 if scoring else None),
        "neighborhood_index": fe.level_index(F.col("neighborhood"), prep.neighborhoods),
        **fe.one_hot(F.col("style"), prep.styles, "style"),
    })
    out = fe.house_derived(out)
    unseen = ((F.col("neighborhood").isNotNull() & F.col("neighborhood_index").isNull())
              | (F.col("style").isNotNull() & ~F.col("style").isin(prep.styles)))
    return out.withColumn("unseen", F.coalesce(unseen, F.lit(False)))


def prepare_sql(prep: HousePrep, scoring: bool) -> str:
    """The model's preparation as a ``SQLTransformer`` statement, saved with the model.

    It matches :func:`prepare` except that the age band includes age 0 in the newest band
    and puts ages above 100 in the oldest, so that every imputed row has a band; imputed
    columns are added with a ``_f`` suffix next to the raw ones.
    """
    def lit(v):
        return "NULL" if v is None else repr(float(v))

    def text(v):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"

    cond = " ".join(f"WHEN condition = {text(k)} THEN {v}" for k, v in prep.condition_map.items())
    cond_else = "2" if scoring else "NULL"
    nb = " ".join(f"WHEN neighborhood = {text(v)} THEN {i}" for i, v in enumerate(prep.neighborhoods))
    flags = ", ".join(f"CAST(coalesce(style = {text(s)}, false) AS DOUBLE) AS "
                      f"`{fe.flag_name('style', s)}`" for s in prep.styles[1:])
    styles = ", ".join(text(s) for s in prep.styles) or "NULL"
    keep = ", ".join(f"coalesce(CAST(t.{c} AS DOUBLE), {lit(v)}) AS {c}_f"
                     for c, v in prep.medians.items())
    return (
        "SELECT *, bedrooms_f + bathrooms_f AS total_rooms, "
        "CASE WHEN age_f <= 10 THEN 3 WHEN age_f <= 25 THEN 2 WHEN age_f <= 45 THEN 1 "
        "WHEN age_f IS NOT NULL THEN 0 END AS age_band, "
        "0.6 * condition_code + 0.4 * renovated AS quality_score, "
        "coalesce((neighborhood IS NOT NULL AND neighborhood_index IS NULL) OR "
        f"(style IS NOT NULL AND style NOT IN ({styles})), false) AS unseen "
        f"FROM (SELECT t.*, {keep}, CASE {cond} ELSE {cond_else} END AS condition_code, "
        f"CASE {nb} ELSE NULL END AS neighborhood_index" + (f", {flags}" if flags else "")
        + " FROM __THIS__ t)")


def prep_stage(prep: HousePrep, scoring: bool) -> SQLTransformer:
    return SQLTransformer(statement=prepare_sql(prep, scoring))


def feature_name_in_stage(f: str) -> str:
    """Column holding feature ``f`` after :func:`prep_stage` (imputed columns get ``_f``)."""
    return f"{f}_f" if f in IMPUTED else f


def split_prepared(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, HousePrep]:
    houses = with_split(load(spark, folder))
    train = houses.where(~F.col("is_test"))
    prep = fit_prep(train)
    return prepare(train, prep), prepare(houses.where(F.col("is_test")), prep), prep


# --------------------------------------------------------------------------- profiling

def fill_median_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs of every numeric column filled with the column's exact median."""
    df = load(spark, folder)
    out = clean.fill_median(df)
    return conform(out, HOUSE_COLUMNS)


HOUSE_COLUMNS = ("house_id bigint, sqft double, bedrooms double, bathrooms double, "
                 "garage_cars double, age double, lot_size double, floors double, pool double, "
                 "fireplace double, renovated double, neighborhood string, condition string, "
                 "style string, price double")

_MED = ", ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in
                 ["sqft", "bedrooms", "bathrooms", "garage_cars", "age", "lot_size", "floors",
                  "pool", "fireplace", "renovated", "price"])

FILL_MEDIAN_NUMERIC_SQL = f"""
WITH m AS (SELECT {_MED} FROM houses)
SELECT h.house_id, coalesce(h.sqft, m.sqft) AS sqft, coalesce(h.bedrooms, m.bedrooms) AS bedrooms,
       coalesce(h.bathrooms, m.bathrooms) AS bathrooms,
       coalesce(h.garage_cars, m.garage_cars) AS garage_cars, coalesce(h.age, m.age) AS age,
       coalesce(h.lot_size, m.lot_size) AS lot_size, coalesce(h.floors, m.floors) AS floors,
       coalesce(h.pool, m.pool) AS pool, coalesce(h.fireplace, m.fireplace) AS fireplace,
       coalesce(h.renovated, m.renovated) AS renovated, h.neighborhood, h.condition, h.style,
       coalesce(h.price, m.price) AS price
FROM houses h, m
"""

POLICY_COLUMNS = ("strategy string, house_id bigint, sqft double, bedrooms double, "
                  "bathrooms double, garage_cars double, age double, price double")


def missing_value_policy(spark: SparkSession, folder: str) -> DataFrame:
    """The four missing-value strategies applied to the houses, stacked with a label."""
    df = load(spark, folder)
    cols = [c.split()[0] for c in POLICY_COLUMNS.split(", ")][1:]
    return conform(clean.all_missing_strategies(df, cols), POLICY_COLUMNS)


MISSING_VALUE_POLICY_SQL = f"""
WITH m AS (SELECT {_MED} FROM houses)
SELECT 'drop' AS strategy, house_id, sqft, bedrooms, bathrooms, garage_cars, age, price
FROM houses WHERE house_id IS NOT NULL AND sqft IS NOT NULL AND bedrooms IS NOT NULL
  AND bathrooms IS NOT NULL AND garage_cars IS NOT NULL AND age IS NOT NULL
  AND lot_size IS NOT NULL AND floors IS NOT NULL AND pool IS NOT NULL AND fireplace IS NOT NULL
  AND renovated IS NOT NULL AND neighborhood IS NOT NULL AND condition IS NOT NULL
  AND style IS NOT NULL AND price IS NOT NULL
UNION ALL
SELECT 'zero', house_id, coalesce(sqft, 0), coalesce(bedrooms, 0), coalesce(bathrooms, 0),
       coalesce(garage_cars, 0), coalesce(age, 0), coalesce(price, 0) FROM houses
UNION ALL
SELECT 'median', h.house_id, coalesce(h.sqft, m.sqft), coalesce(h.bedrooms, m.bedrooms),
       coalesce(h.bathrooms, m.bathrooms), coalesce(h.garage_cars, m.garage_cars),
       coalesce(h.age, m.age), coalesce(h.price, m.price) FROM houses h, m
UNION ALL
SELECT 'keep', house_id, sqft, bedrooms, bathrooms, garage_cars, age, price FROM houses
"""


def kpi_mean_median(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and exact median of the first four numeric columns after the key."""
    df = load(spark, folder)
    cols = numeric_columns(df.schema)[1:5]
    return conform(profile.kpis(df, cols), "column_name string, mean double, median double")


KPI_MEAN_MEDIAN_SQL = """
SELECT * FROM (
  SELECT 'sqft' AS column_name, avg(sqft) AS mean, quantile_cont(sqft, 0.5) AS median FROM houses
  UNION ALL SELECT 'bedrooms', avg(bedrooms), quantile_cont(bedrooms, 0.5) FROM houses
  UNION ALL SELECT 'bathrooms', avg(bathrooms), quantile_cont(bathrooms, 0.5) FROM houses
  UNION ALL SELECT 'garage_cars', avg(garage_cars), quantile_cont(garage_cars, 0.5) FROM houses)
"""


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of every numeric column."""
    out = profile.describe_numeric(load(spark, folder))
    return conform(out, "column_name string, n bigint, mean double, std double, min double, "
                        "q1 double, median double, q3 double, max double")


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std, min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, max({c})::DOUBLE AS max "
    "FROM houses"
    for c in ["house_id"] + BASE_NUMERIC + ["price"])


def pairwise_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns (key excluded), pairwise complete."""
    df = load(spark, folder)
    out = profile.correlations(df, numeric_columns(df.schema, ["house_id"]))
    return conform(out, "col_a string, col_b string, r double, n_pairs bigint")


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of price per neighborhood."""
    out = distribution.box_stats(load(spark, folder), LABEL, ["neighborhood"])
    return conform(out, "neighborhood string, n bigint, q1 double, median double, q3 double, "
                        "whisker_low double, whisker_high double, outliers bigint")


BOX_STATS_SQL = """
WITH q AS (SELECT neighborhood, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
                  quantile_cont(price, 0.75) AS q3 FROM houses WHERE price IS NOT NULL GROUP BY 1)
SELECT h.neighborhood, count(*)::BIGINT AS n, any_value(q1) AS q1, any_value(median) AS median,
       any_value(q3) AS q3,
       min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM houses h JOIN q ON h.neighborhood IS NOT DISTINCT FROM q.neighborhood
WHERE price IS NOT NULL GROUP BY h.neighborhood
"""


def group_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median price per neighborhood, ranked ascending (ties by name)."""
    from tablework.operators.quantiles import exact_quantiles
    df = load(spark, folder)
    med = exact_quantiles(df, [LABEL], [0.5], ["neighborhood"]).select(
        "neighborhood", F.col("value").alias("median_price"))
    n = df.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("n"))
    # A NULL neighborhood is one like any other.
    out = med.join(n, med["neighborhood"].eqNullSafe(n["neighborhood"])).drop(n["neighborhood"])
    # One row per neighborhood: ranking the small result in one task is cheap.
    out = out.withColumn("rank", F.row_number().over(
        Window.orderBy("median_price", "neighborhood")))
    return conform(out, "neighborhood string, median_price double, n bigint, rank int")


GROUP_MEDIAN_SQL = """
SELECT neighborhood, quantile_cont(price, 0.5) AS median_price, count(*)::BIGINT AS n,
       (row_number() OVER (ORDER BY quantile_cont(price, 0.5), neighborhood))::INT AS rank
FROM houses GROUP BY neighborhood
"""


# --------------------------------------------------------------------------- encodings and splits

def derived_house_features(spark: SparkSession, folder: str) -> DataFrame:
    """Total rooms, age band, quality score and price per square foot of every house."""
    df = load(spark, folder).withColumn(
        "condition_code", fe.ordinal(F.col("condition"), fe.CONDITION_ORDER))
    out = fe.house_derived(df).withColumn(
        "price_per_sqft", F.try_divide(F.col("price"), F.when(F.col("sqft") != 0, F.col("sqft"))))
    return conform(out, "house_id bigint, total_rooms double, age_band int, "
                        "quality_score double, price_per_sqft double")


_COND_SQL = ("CASE condition WHEN 'Poor' THEN 0 WHEN 'Fair' THEN 1 WHEN 'Good' THEN 2 "
             "WHEN 'Excellent' THEN 3 END")

DERIVED_HOUSE_FEATURES_SQL = f"""
SELECT house_id, bedrooms + bathrooms AS total_rooms,
       (CASE WHEN age > 0 AND age <= 10 THEN 3 WHEN age > 10 AND age <= 25 THEN 2
             WHEN age > 25 AND age <= 45 THEN 1 WHEN age > 45 AND age <= 100 THEN 0 END)::INT AS age_band,
       0.6 * ({_COND_SQL}) + 0.4 * renovated AS quality_score,
       CASE WHEN sqft <> 0 THEN price / sqft END AS price_per_sqft
FROM houses
"""


def ordinal_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Condition codes 0..3 of training rows (unknown NULL) and scoring rows (unknown 2)."""
    train = load(spark, folder).select(F.lit("train").alias("source"),
                                       F.col("house_id").alias("id"),
                                       fe.ordinal(F.col("condition"), fe.CONDITION_ORDER)
                                       .alias("condition_code"))
    score = requests(spark, folder).select(F.lit("score").alias("source"),
                                           F.col("request_id").alias("id"),
                                           fe.ordinal(F.col("condition"), fe.CONDITION_ORDER, 2)
                                           .alias("condition_code"))
    return conform(train.unionByName(score), "source string, id bigint, condition_code int")


ORDINAL_ENCODING_SQL = f"""
SELECT 'train' AS source, house_id AS id, ({_COND_SQL})::INT AS condition_code FROM houses
UNION ALL
SELECT 'score', request_id, coalesce({_COND_SQL}, 2)::INT FROM house_requests
"""


def label_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Neighborhood index fitted alphabetically on houses, applied to requests."""
    levels = fe.numbered_levels(load(spark, folder), "neighborhood", "neighborhood_index")
    asked = requests(spark, folder).select("request_id", "neighborhood")
    out = attach_groups(asked, levels, ["neighborhood"], ["request_id"], "left").withColumn(
        "unseen", F.col("neighborhood_index").isNull())
    return conform(out, "request_id bigint, neighborhood_index int, unseen boolean")


LABEL_ENCODING_SQL = """
WITH l AS (SELECT neighborhood, (row_number() OVER (ORDER BY neighborhood COLLATE C) - 1)::INT AS idx
           FROM (SELECT DISTINCT neighborhood FROM houses WHERE neighborhood IS NOT NULL))
SELECT r.request_id, l.idx AS neighborhood_index, l.idx IS NULL AS unseen
FROM house_requests r LEFT JOIN l ON r.neighborhood = l.neighborhood
"""


def one_hot_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Style flags for every fitted level but the alphabetically first, per request."""
    levels = fe.numbered_levels(load(spark, folder), "style", "position").where("position > 0")
    # One key for all: the result itself has a row for each request and level.
    levels = levels.select(F.lit(0).alias("every"), F.col("style").alias("level"))
    asked = requests(spark, folder).select("request_id", "style", F.lit(0).alias("every"))
    out = attach_groups(asked, levels, ["every"], ["request_id"]).withColumn(
        "flag", F.coalesce((F.col("style") == F.col("level")).cast("double"), F.lit(0.0)))
    return conform(out, "request_id bigint, level string, flag double")


ONE_HOT_ENCODING_SQL = """
WITH l AS (SELECT style AS level FROM (SELECT DISTINCT style FROM houses WHERE style IS NOT NULL)
           ORDER BY style COLLATE C OFFSET 1)
SELECT r.request_id, l.level, coalesce((r.style = l.level)::DOUBLE, 0.0) AS flag
FROM house_requests r, l
"""

SCALED = ["sqft", "lot_size", "age"]


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """z-scores of request features with means and population std fitted on houses."""
    scaler = fe.fit_scaler(load(spark, folder), SCALED)
    z = fe.standardize(requests(spark, folder), scaler, suffix="_z")
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_z").alias("z"),
                        fe.unstandardize(F.col(f"{c}_z"), *scaler[c]).alias("restored"))
               for c in SCALED]
    out = z.select("request_id", F.inline(F.array(*structs)))
    return conform(out, "request_id bigint, column_name string, z double, restored double")


STANDARDIZE_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT r.request_id, '{c}' AS column_name, (r.{c} - s.m) / s.s AS z, "
    f"(r.{c} - s.m) / s.s * s.s + s.m AS restored FROM house_requests r, "
    f"(SELECT avg({c}) AS m, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1 "
    f"ELSE stddev_pop({c}) END AS s FROM houses) s" for c in SCALED)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 assignment by house_id: ``is_test`` for the 20%."""
    return conform(with_split(load(spark, folder)), "house_id bigint, is_test boolean")


_TEST_SQL = ("(('0x' || substr(md5('42:' || house_id::VARCHAR), 1, 8))::BIGINT "
             "< CAST(0.2 * 4294967296 AS BIGINT))")

TRAIN_TEST_SPLIT_SQL = f"SELECT house_id, {_TEST_SQL} AS is_test FROM houses"


def fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded five-fold assignment of the training houses."""
    train = with_split(load(spark, folder)).where(~F.col("is_test"))
    return conform(train.withColumn("fold", fe.fold_of(F.col("house_id"))),
                   "house_id bigint, fold int")


FOLD_ASSIGNMENT_SQL = f"""
SELECT house_id, (('0x' || substr(md5('42:fold:' || house_id::VARCHAR), 1, 8))::BIGINT % 5)::INT AS fold
FROM houses WHERE NOT {_TEST_SQL}
"""


def training_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Missing house numbers filled with medians of the training rows, in train and test."""
    houses = with_split(load(spark, folder))
    med = clean.median_values(houses.where(~F.col("is_test")), IMPUTED)
    out = clean.fill_with(houses, med)
    return conform(out, "house_id bigint, is_test boolean, sqft double, bedrooms double, "
                        "bathrooms double, garage_cars double, age double")


TRAINING_MEDIAN_IMPUTE_SQL = f"""
WITH h AS (SELECT *, {_TEST_SQL} AS is_test FROM houses),
m AS (SELECT quantile_cont(sqft, 0.5) AS sqft, quantile_cont(bedrooms, 0.5) AS bedrooms,
             quantile_cont(bathrooms, 0.5) AS bathrooms, quantile_cont(garage_cars, 0.5) AS garage_cars,
             quantile_cont(age, 0.5) AS age FROM h WHERE NOT is_test)
SELECT h.house_id, h.is_test, coalesce(h.sqft, m.sqft) AS sqft, coalesce(h.bedrooms, m.bedrooms) AS bedrooms,
       coalesce(h.bathrooms, m.bathrooms) AS bathrooms, coalesce(h.garage_cars, m.garage_cars) AS garage_cars,
       coalesce(h.age, m.age) AS age
FROM h, m
"""


def select_features(train: DataFrame, candidates: list[str], threshold: float = 0.02
                    ) -> DataFrame:
    """Candidates with |r| against price above ``threshold``, strongest first."""
    corr = profile.target_correlations(train, LABEL, candidates)
    kept = corr.where(F.abs("r") > threshold).select(F.col("column_name").alias("feature"), "r")
    # One row per candidate feature: the ranking window sorts a handful of rows.
    return kept.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc(F.abs("r")), "feature")))


def encoded_candidates(prep: HousePrep) -> list[str]:
    return BASE_NUMERIC + ["condition_code", "neighborhood_index"] + prep.style_flags


def correlation_feature_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded training features whose absolute correlation with price exceeds 0.02."""
    train, _, prep = split_prepared(spark, folder)
    out = select_features(train, encoded_candidates(prep))
    return conform(out, "feature string, r double, rank int")


def selected_features(spark: SparkSession, folder: str, with_derived: bool = False
                      ) -> tuple[list[str], HousePrep, DataFrame, DataFrame]:
    train, test, prep = split_prepared(spark, folder)
    cands = encoded_candidates(prep) + (DERIVED if with_derived else [])
    rows = select_features(train, cands).orderBy("rank").collect()
    return [r["feature"] for r in rows], prep, train, test


def feature_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Requests arranged to the selected training features in training order (absent = 0)."""
    feats, prep, _, _ = selected_features(spark, folder)
    req = prepare(requests(spark, folder), prep, scoring=True)
    return conform(fe.align(req, "request_id", feats),
                   "request_id bigint, position int, feature string, value double")


# --------------------------------------------------------------------------- models

def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of two fixed pricing rules against the house prices."""
    h = load(spark, folder)
    preds = (h.where(F.col("sqft").isNotNull()).select(
        F.lit("rule_a").alias("model"), F.col("price").alias("label"),
        (120 * F.col("sqft") + 50000).alias("prediction"))
        .unionByName(h.select(F.lit("rule_b").alias("model"), F.col("price").alias("label"),
                              (3 * F.col("lot_size") + 100000).alias("prediction"))))
    out = models.regression_metrics(preds)
    return conform(out, "model string, n bigint, rmse double, mae double, r2 double, "
                        "mape_pct double, accuracy double")


REGRESSION_METRICS_SQL = """
WITH p AS (SELECT 'rule_a' AS model, price AS label, 120 * sqft + 50000 AS prediction FROM houses
           WHERE sqft IS NOT NULL
           UNION ALL SELECT 'rule_b', price, 3 * lot_size + 100000 FROM houses)
SELECT model, count(*)::BIGINT AS n, sqrt(avg((label - prediction) ^ 2)) AS rmse,
       avg(abs(label - prediction)) AS mae,
       1 - sum((label - prediction) ^ 2) / (var_pop(label) * count(*)) AS r2,
       100 * avg(CASE WHEN label <> 0 THEN abs(label - prediction) / abs(label) END) AS mape_pct,
       least(100, 100 * (1 - sum((label - prediction) ^ 2) / (var_pop(label) * count(*)))) AS accuracy
FROM p WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY model
"""


def _imputed_split(spark: SparkSession, folder: str):
    houses = with_split(load(spark, folder))
    med = clean.median_values(houses.where(~F.col("is_test")), IMPUTED)
    full = clean.fill_with(houses, med)
    return full.where(~F.col("is_test")), full.where(F.col("is_test"))


def _linear_fit(train: DataFrame, feats: list[str], label: str, reg: float = 0.0,
                l1: bool = False, scaler=None) -> PipelineModel:
    return models.pipeline(feats, models.linear(label, reg, l1)).fit(train)


def _standardized_split(spark, folder):
    train, test = _imputed_split(spark, folder)
    scaler = fe.fit_scaler(train, LINEAR_FEATURES)
    return fe.standardize(train, scaler), fe.standardize(test, scaler)


def fit_linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares price model on six numeric features; predictions for test houses."""
    train, test = _imputed_split(spark, folder)
    model = _linear_fit(train, LINEAR_FEATURES, LABEL)
    return conform(model.transform(test), "house_id bigint, prediction double")


def fit_ridge_regression(spark: SparkSession, folder: str, alpha: float = 10.0) -> DataFrame:
    """Ridge (SSE + alpha ||w||^2) on z-scored features; predictions for test houses."""
    train, test = _standardized_split(spark, folder)
    st = train.agg(F.stddev_pop(LABEL).alias("s"), F.count(LABEL).alias("n")).first()
    model = _linear_fit(train, LINEAR_FEATURES, LABEL,
                        models.ridge_param(alpha, st["s"], st["n"]))
    return conform(model.transform(test), "house_id bigint, prediction double")


def fit_lasso_regression(spark: SparkSession, folder: str, alpha: float = 100.0) -> DataFrame:
    """Lasso ((1/2n) SSE + alpha ||w||_1) on z-scored features; test predictions."""
    train, test = _standardized_split(spark, folder)
    model = _linear_fit(train, LINEAR_FEATURES, LABEL, alpha, l1=True)
    return conform(model.transform(test), "house_id bigint, prediction double")


TREE_FEATURES_EXTRA = ["condition_code", "neighborhood_index"]


def _tree_inputs(spark, folder):
    train, test, prep = split_prepared(spark, folder)
    feats = BASE_NUMERIC + TREE_FEATURES_EXTRA + prep.style_flags
    return train.cache(), test, feats


def tree_candidates(feats: list[str]) -> dict:
    return {"tree": models.pipeline(feats, models.tree(LABEL)),
            "forest": models.pipeline(feats, models.forest(LABEL)),
            "boosting": models.pipeline(feats, models.boosting(LABEL))}


def fit_tree_models(spark: SparkSession, folder: str) -> DataFrame:
    """Tree (depth 8), forest (200 x depth 12) and boosting (200 rounds, 0.08, depth 5)."""
    train, test, feats = _tree_inputs(spark, folder)
    fitted = models.fit_many(tree_candidates(feats), train, parallelism=3)
    train.unpersist()
    parts = [m.transform(test).select(F.lit(name).alias("model"), "house_id", "prediction")
             for name, m in fitted.items()]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return conform(out, "model string, house_id bigint, prediction double")


def tree_importance(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """Impurity importance of the forest's features, top ``k``."""
    train, _, feats = _tree_inputs(spark, folder)
    forest = models.pipeline(feats, models.forest(LABEL)).fit(train)
    train.unpersist()
    rows = models.importances(forest.stages[-1], feats, k)
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def cross_validated_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Per-fold and mean RMSE of price on sqft by least squares over five training folds."""
    train, _ = _imputed_split(spark, folder)
    train = train.withColumn("fold", fe.fold_of(F.col("house_id")))
    folds = models.cv_linear_rmse(train, ["sqft"], LABEL, "fold")
    rows = folds + [(-1, sum(r for _, r in folds) / len(folds))]
    return spark.createDataFrame(rows, "fold int, rmse double")


def _linear_test_predictions(spark, folder):
    train, test = _imputed_split(spark, folder)
    model = _linear_fit(train, LINEAR_FEATURES, LABEL)
    return model, train, test, model.transform(test)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecard of linear, ridge and lasso on the same split."""
    train, test = _standardized_split(spark, folder)
    st = train.agg(F.stddev_pop(LABEL).alias("s"), F.count(LABEL).alias("n")).first()
    cands = {"linear": models.pipeline(LINEAR_FEATURES, models.linear(LABEL)),
             "ridge": models.pipeline(LINEAR_FEATURES, models.linear(
                 LABEL, models.ridge_param(10.0, st["s"], st["n"]))),
             "lasso": models.pipeline(LINEAR_FEATURES, models.linear(LABEL, 100.0, l1=True))}
    fitted = models.fit_many(cands, train, parallelism=3)
    preds = None
    for name, m in fitted.items():
        p = m.transform(test).select(F.lit(name).alias("model"), F.col(LABEL).alias("label"),
                                     "prediction")
        preds = p if preds is None else preds.unionByName(p)
    card = models.scorecard(models.regression_metrics(preds))
    return conform(card, "model string, rmse double, mae double, r2 double, mape_pct double, "
                         "rank int, gain_pct double, is_best boolean")


def permutation_importance(spark: SparkSession, folder: str, repeats: int = 10) -> DataFrame:
    """Mean and spread of the test R2 drop when one feature is shuffled.

    For the linear model and for the best tree model, the one with the lowest test RMSE.
    """
    linear, _, linear_test, _ = _linear_test_predictions(spark, folder)
    train, test, feats = _tree_inputs(spark, folder)
    fitted = models.fit_many(tree_candidates(feats), train, parallelism=3)
    train.unpersist()

    def rmse(name: str) -> float:
        error = F.col(LABEL) - F.col("prediction")
        return fitted[name].transform(test).agg(F.sqrt(F.avg(error ** 2))).first()[0]

    best = fitted[min(sorted(fitted), key=rmse)]
    drops = None
    for name, model, rows, features in (("linear", linear, linear_test, LINEAR_FEATURES),
                                        ("tree", best, test, feats)):
        part = models.permutation_drops(model, rows, "house_id", features, LABEL, repeats)
        part = part.withColumn("model", F.lit(name))
        drops = part if drops is None else drops.unionByName(part)
    out = drops.groupBy("model", "feature").agg(F.avg("drop").alias("mean_drop"),
                                                F.stddev_pop("drop").alias("std_drop"))
    return conform(out, "model string, feature string, mean_drop double, std_drop double")


def _residuals(spark, folder):
    _, _, _, pred = _linear_test_predictions(spark, folder)
    return pred.withColumn("residual", F.col(LABEL) - F.col("prediction"))


def residual_diagnostics(spark: SparkSession, folder: str, bins: int = 60) -> DataFrame:
    """Summary and 60-bin histogram of the linear model's test residuals."""
    from tablework.operators.timeseries import equal_width_bins
    res = _residuals(spark, folder)
    summary = res.agg(F.lit("summary").alias("kind"), F.lit(None).cast("int").alias("bin"),
                      F.count("residual").alias("n"), F.avg("residual").alias("mean"),
                      F.stddev_samp("residual").alias("std"),
                      F.lit(None).cast("double").alias("lower"),
                      F.lit(None).cast("long").alias("count"))
    hist = equal_width_bins(res, [], "residual", bins).select(
        F.lit("bin").alias("kind"), "bin", F.lit(None).cast("long").alias("n"),
        F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("std"),
        "lower", "count")
    return conform(summary.unionByName(hist), "kind string, bin int, n bigint, mean double, "
                                              "std double, lower double, count bigint")


def normal_qq(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered test residuals against normal quantiles with the fitted line and r."""
    # Predicted once; the ranking reads the residuals several times.
    out = distribution.normal_qq(materialize(_residuals(spark, folder).select("residual")),
                                 "residual")
    return conform(out, "position bigint, theoretical double, ordered double, slope double, "
                        "intercept double, r double")


def prediction_band(spark: SparkSession, folder: str) -> DataFrame:
    """Plus or minus 7 percent, and plus or minus one residual std (floored at 0)."""
    res = _residuals(spark, folder)
    sigma = res.agg(F.stddev_samp("residual")).first()[0]
    p = F.col("prediction")
    out = res.select("house_id", "prediction", (0.93 * p).alias("pct_low"),
                     (1.07 * p).alias("pct_high"),
                     F.greatest(F.lit(0.0), p - F.lit(sigma)).alias("sd_low"),
                     (p + F.lit(sigma)).alias("sd_high"))
    return conform(out, "house_id bigint, prediction double, pct_low double, pct_high double, "
                        "sd_low double, sd_high double")


# --------------------------------------------------------------------------- training and scoring

def default_model_dir(spark: SparkSession, folder: str) -> str:
    """Where the house model trained on the tables in ``folder`` is kept by default."""
    return os.path.join(model_home(spark, "house_price"), os.path.basename(folder.rstrip("/")))


def model_home(spark: SparkSession, name: str) -> str:
    """Default location of a saved model below the session's checkpoint folder."""
    from tablework.session import ensure_checkpoint_dir
    return os.path.join(ensure_checkpoint_dir(spark), "tablework-models", name)


def house_price_training_job(spark: SparkSession, folder: str,
                             model_dir: str | None = None) -> DataFrame:
    """Train six regressors on prepared houses, compare them and save the best.

    Each training publishes a new version under ``model_dir``, so jobs that score meanwhile keep
    the version they have loaded. A version holds ``model`` (a PipelineModel including the
    scoring preparation), ``manifest`` (best model, ordered features, rounded metrics,
    neighborhood levels, ordinal map and the preparation), ``importance`` (best tree model) and
    ``scorecard``.
    """
    feats, prep, train, test = selected_features(spark, folder, with_derived=True)
    train = train.cache()
    fcols = [feature_name_in_stage(f) for f in feats]
    n = train.count()
    s = train.agg(F.stddev_pop(LABEL)).first()[0]
    # One rule for unknown conditions: what is measured here is what later scores requests.
    stage = prep_stage(prep, scoring=True)
    cands = {
        "linear": Pipeline(stages=[stage, SummedLinear(fcols, LABEL)]),
        "ridge": Pipeline(stages=[stage, SummedLinear(
            fcols, LABEL, ridge=models.ridge_param(10.0, s, n))]),
        "lasso": Pipeline(stages=[stage, SummedLinear(fcols, LABEL, lasso=100.0)]),
        "tree": models.pipeline(fcols, models.tree(LABEL), prep=[stage]),
        "forest": models.pipeline(fcols, models.forest(LABEL), prep=[stage]),
        "boosting": models.pipeline(fcols, models.boosting(LABEL), prep=[stage]),
    }
    raw_train = with_split(load(spark, folder)).where(~F.col("is_test")).withColumn(
        "fold", fe.fold_of(F.col("house_id"))).cache()
    raw_test = with_split(load(spark, folder)).where(F.col("is_test"))
    # Five-fold CV on training rows: each candidate is fitted once on all and once without each fold.
    by_fold = models.fit_folds(cands, raw_train, "fold", FOLDS)
    fitted = {name: of_name[0] for name, of_name in by_fold.items()}

    def predicted(number: int, fold: int | None, rows: DataFrame) -> DataFrame:
        """What model ``number`` of each candidate predicts; rows are read and prepared once."""
        out = stage.transform(rows).select(LABEL, *fcols)
        for name, of_name in by_fold.items():
            model = PipelineModel(of_name[number].stages[1:])
            out = model.transform(out).select(*out.columns, F.col("prediction").alias(f"by_{name}"))
        return out.select(F.lit(fold).cast("int").alias("fold"), F.col(LABEL).alias("label"),
                          F.inline(F.array(*[F.struct(F.lit(name).alias("model"), F.col(
                              f"by_{name}").alias("prediction")) for name in by_fold])))

    # Test rows have no fold.
    metrics = models.regression_metrics(reduce(DataFrame.unionByName, [
        predicted(0, None, raw_test), *[predicted(k + 1, k, raw_train.where(F.col("fold") == k))
                                        for k in range(FOLDS)]]), by=("model", "fold"))
    metrics = materialize(metrics)
    cv = metrics.where("fold IS NOT NULL").groupBy("model").agg(F.avg("rmse").alias("cv_rmse"))
    card = metrics.where("fold IS NULL").join(cv, "model", "left").withColumn(
        "is_best", F.row_number().over(Window.orderBy(F.asc_nulls_last("rmse"), "model")) == 1)
    card = conform(card, "model string, rmse double, mae double, r2 double, mape_pct double, "
                         "cv_rmse double, is_best boolean")
    rows = card.collect()
    best = next(r for r in rows if r["is_best"])
    manifest = {
        "best_model": best["model"], "features": feats,
        "metrics": {"rmse": round(best["rmse"], 2), "mae": round(best["mae"], 2),
                    "r2": round(best["r2"], 6), "mape": round(best["mape_pct"], 4)},
        "neighborhood_classes": prep.neighborhoods, "condition_map": prep.condition_map,
    }
    tree_names = [r["model"] for r in sorted(rows, key=lambda r: r["rmse"])
                  if r["model"] in ("forest", "boosting", "tree")]
    imp = models.importances(fitted[tree_names[0]].stages[-1], fcols)

    def save(path: str) -> None:
        fitted[best["model"]].write().save(os.path.join(path, "model"))
        spark.createDataFrame([(json.dumps(manifest), prep.to_json())],
                              "manifest string, prep string") \
            .write.json(os.path.join(path, "manifest"))
        spark.createDataFrame([(feats[fcols.index(f)], v, k) for f, v, k in imp],
                              "feature string, importance double, rank int") \
            .write.parquet(os.path.join(path, "importance"))
        spark.createDataFrame(rows, card.schema).coalesce(1).write.parquet(
            os.path.join(path, "scorecard"))

    home = model_dir or default_model_dir(spark, folder)
    version = publish(spark, home, save)
    for cached in (train, raw_train):
        cached.unpersist()
    return spark.read.parquet(os.path.join(published_versions(spark, home)[version], "scorecard"))


def load_house_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """The house price model in use; raises FileNotFoundError when none has been trained.

    Where no version is published, this is the one saved as ``model`` right under ``model_dir``.
    """
    try:
        _, path = latest_version(spark, model_dir)
    except FileNotFoundError as missing:
        path = model_dir
        try:
            spark.read.text(os.path.join(path, "model", "metadata"))
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
            raise missing from None
    return PipelineModel.load(os.path.join(path, "model"))


def model_manifest(spark: SparkSession, folder: str, model_dir: str | None = None
                   ) -> DataFrame:
    """The manifest saved with the best house model, as one typed row."""
    _, path = latest_version(spark, model_dir or default_model_dir(spark, folder))
    manifest = json.loads(spark.read.json(os.path.join(path, "manifest")).first()["manifest"])
    m = manifest["metrics"]
    row = [(manifest["best_model"], manifest["features"],
            (float(m["rmse"]), float(m["mae"]), float(m["r2"]), float(m["mape"])),
            manifest["neighborhood_classes"], manifest["condition_map"])]
    return spark.createDataFrame(row, MANIFEST_COLUMNS)


MANIFEST_COLUMNS = ("best_model string, features array<string>, "
                    "metrics struct<rmse:double,mae:double,r2:double,mape:double>, "
                    "neighborhood_classes array<string>, condition_map map<string,int>")


def score_requests(model: PipelineModel, reqs: DataFrame) -> DataFrame:
    """Apply the saved model to raw requests: prediction, 7% band and status."""
    scored = model.transform(reqs)
    ok = ~F.col("unseen") & ~F.isnan("prediction")
    pred = F.when(ok, F.col("prediction"))
    return scored.select(
        "request_id", "received_at", pred.alias("predicted_price"),
        (pred * 0.93).alias("low"), (pred * 1.07).alias("high"),
        F.when(F.col("unseen"), "unseen_level").when(F.isnan("prediction"), "invalid_input")
        .otherwise("ok").alias("status"))


def house_price_scoring_job(spark: SparkSession, folder: str, model_dir: str | None = None,
                            output_dir: str | None = None) -> DataFrame:
    """Score every request with the saved model and write the scored requests."""
    model = load_house_model(spark, model_dir or default_model_dir(spark, folder))
    out = conform(score_requests(model, requests(spark, folder)),
                  "request_id bigint, predicted_price double, low double, high double, "
                  "status string")
    path = output_dir or scratch_path(spark, "scored_requests")
    out.write.parquet(path)
    return spark.read.parquet(path)


def prediction_error_grids(spark: SparkSession, folder: str, model_dir: str | None = None,
                           bins: int = 20) -> DataFrame:
    """Where the saved model's predictions go wrong on the test rows, as counts on two grids.

    ``actual_predicted`` puts both prices on one scale, so exact predictions lie on the
    diagonal; ``predicted_residual`` shows the error (price minus prediction) by prediction.
    Only bins with rows are returned, with their lower edges.
    """
    model = load_house_model(spark, model_dir or default_model_dir(spark, folder))
    test = with_split(load(spark, folder)).where("is_test")
    pred = materialize(model.transform(test).select(
        F.col(LABEL).alias("actual"), "prediction", (F.col(LABEL) - F.col("prediction"))
        .alias("residual")))
    ends = pred.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in pred.columns
                      for f in (F.min, F.max)]).first()
    if ends["min_prediction"] is None:
        return spark.createDataFrame([], ERROR_GRID_COLUMNS)
    price = distribution.bin_range(min(ends["min_actual"], ends["min_prediction"]),
                                   max(ends["max_actual"], ends["max_prediction"]))
    predicted = distribution.bin_range(ends["min_prediction"], ends["max_prediction"])
    residual = distribution.bin_range(ends["min_residual"], ends["max_residual"])

    def cell(pair, x, x_range, y, y_range):
        place = {"bx": (x, x_range), "by": (y, y_range)}
        return F.struct(F.lit(pair).alias("pair"), *[
            distribution.bin_of(F.col(c), *r, bins).alias(b) for b, (c, r) in place.items()], *[
            F.lit(v).alias(n) for n, v in (("x_low", x_range[0]), ("y_low", y_range[0]),
                                           ("x_width", (x_range[1] - x_range[0]) / bins),
                                           ("y_width", (y_range[1] - y_range[0]) / bins))])

    cells = pred.select(F.inline(F.array(
        cell("actual_predicted", "actual", price, "prediction", price),
        cell("predicted_residual", "prediction", predicted, "residual", residual))))
    out = cells.groupBy(*cells.columns).agg(F.count(F.lit(1)).alias("count")).withColumns({
        "x_lower": F.col("x_low") + F.col("bx") * F.col("x_width"),
        "y_lower": F.col("y_low") + F.col("by") * F.col("y_width")})
    return conform(out, ERROR_GRID_COLUMNS)


ERROR_GRID_COLUMNS = ("pair string, bx int, by int, x_lower double, y_lower double, "
                      "count bigint")


# --------------------------------------------------------------------------- drift

TEXT_ATTRIBUTES = ["neighborhood", "condition", "style"]

REQUEST_DRIFT_JOB_SQL = " UNION ALL ".join([f"""
SELECT date_trunc('month', r.received_at)::DATE AS month, '{c}' AS attribute,
       count(*)::BIGINT AS requests, 100.0 * count(*) FILTER (r.{c} IS NULL) / count(*) AS missing_pct,
       any_value(h.missing) AS baseline_missing_pct,
       100.0 * count(*) FILTER (r.{c} < h.low OR r.{c} > h.high) / nullif(count(r.{c}), 0)
       AS outside_pct,
       (avg(r.{c}) - any_value(h.mean)) / nullif(any_value(h.std), 0) AS mean_shift
FROM house_requests r, (
  SELECT min({c}) AS low, max({c}) AS high, avg({c}) AS mean, stddev_pop({c}) AS std,
         100.0 * count(*) FILTER ({c} IS NULL) / count(*) AS missing FROM houses) h GROUP BY 1
""" for c in BASE_NUMERIC] + [f"""
SELECT date_trunc('month', received_at)::DATE, '{c}', count(*)::BIGINT,
       100.0 * count(*) FILTER ({c} IS NULL) / count(*),
       (SELECT 100.0 * count(*) FILTER ({c} IS NULL) / count(*) FROM houses),
       100.0 * count(*) FILTER ({c} IS NOT NULL AND {c} NOT IN
                                (SELECT {c} FROM houses WHERE {c} IS NOT NULL))
       / nullif(count({c}), 0), NULL
FROM house_requests GROUP BY 1
""" for c in TEXT_ATTRIBUTES])


def request_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each month's requests still look like the houses the price model learned from.

    One row per month and attribute: percent missing (and among the houses), percent of values
    that no house covers (outside the range, or a text that no house has), and for numbers the
    shift of the mean in standard deviations of the houses. A percent or mean over no values is
    NULL, and so is a shift against a constant attribute.
    """
    houses, reqs = load(spark, folder), requests(spark, folder).withColumn(
        "month", F.trunc("received_at", "month"))
    nulls = {c: F.count_if(F.col(c).isNull()) for c in BASE_NUMERIC + TEXT_ATTRIBUTES}
    base = houses.agg(F.count(F.lit(1)).alias("n"), *[n.alias(f"{c}_nulls") for c, n in nulls.items()],
                      *[f(c).alias(f"{c}_{f.__name__}") for c in BASE_NUMERIC
                        for f in (F.min, F.max, F.avg, F.stddev_pop)]).first()

    def missing_before(c):
        return F.lit(100.0 * base[f"{c}_nulls"] / base["n"] if base["n"] else None).cast("double")

    def numbers(c):
        low, high, mean, std = (F.lit(base[f"{c}_{f}"]).cast("double")
                                for f in ("min", "max", "avg", "stddev_pop"))
        return F.struct(
            F.lit(c).alias("attribute"), F.count(F.lit(1)).alias("requests"),
            nulls[c].alias("nulls"), missing_before(c).alias("baseline_missing_pct"),
            F.count_if((F.col(c) < low) | (F.col(c) > high)).alias("outside"),
            ((F.avg(c) - mean) / F.when(std != 0, std)).alias("mean_shift"))

    measured = reqs.groupBy("month").agg(F.array(*map(numbers, BASE_NUMERIC)).alias("rows")) \
        .select("month", F.inline("rows"))

    def values(df, *keys):
        return df.select(*keys, F.inline(F.array(*[
            F.struct(F.lit(c).alias("attribute"), missing_before(c).alias("baseline_missing_pct"),
                     F.col(c).alias("value")) for c in TEXT_ATTRIBUTES])))

    # Requests are counted by value first, so a frequent value is one row in the join.
    known = values(houses).select("attribute", "value").distinct().withColumn("known", F.lit(True))
    counts = values(reqs, "month").groupBy("month", "attribute", "baseline_missing_pct", "value") \
        .agg(F.count(F.lit(1)).alias("n"))
    absent, n = F.col("value").isNull(), F.col("n")
    worded = counts.join(known, ["attribute", "value"], "left").groupBy(
        "month", "attribute", "baseline_missing_pct").agg(
        F.sum(n).alias("requests"), F.sum(F.when(absent, n).otherwise(0)).alias("nulls"),
        F.sum(F.when(~absent & F.col("known").isNull(), n).otherwise(0)).alias("outside"),
        F.lit(None).cast("double").alias("mean_shift"))
    filled = F.col("requests") - F.col("nulls")
    out = measured.unionByName(worded).withColumns({
        "missing_pct": 100.0 * F.col("nulls") / F.col("requests"),
        "outside_pct": 100.0 * F.col("outside") / F.when(filled > 0, filled)})
    return conform(out, "month date, attribute string, requests bigint, missing_pct double, "
                        "baseline_missing_pct double, outside_pct double, mean_shift double")


_TRAIN_SQL = f"""
h AS (SELECT *, {_TEST_SQL} AS is_test,
             (('0x' || substr(md5('42:fold:' || house_id::VARCHAR), 1, 8))::BIGINT % 5)::INT AS fold
      FROM houses),
m AS (SELECT quantile_cont(sqft, 0.5) AS sqft, quantile_cont(bedrooms, 0.5) AS bedrooms,
             quantile_cont(bathrooms, 0.5) AS bathrooms, quantile_cont(garage_cars, 0.5) AS garage_cars,
             quantile_cont(age, 0.5) AS age FROM h WHERE NOT is_test),
t AS (SELECT h.* REPLACE (coalesce(h.sqft, m.sqft) AS sqft, coalesce(h.bedrooms, m.bedrooms) AS bedrooms,
                          coalesce(h.bathrooms, m.bathrooms) AS bathrooms,
                          coalesce(h.garage_cars, m.garage_cars) AS garage_cars,
                          coalesce(h.age, m.age) AS age)
      FROM h, m WHERE NOT h.is_test)
"""

CROSS_VALIDATED_RMSE_SQL = f"""
WITH {_TRAIN_SQL},
d AS (SELECT fold, sqft AS x, price AS y FROM t WHERE price IS NOT NULL AND sqft IS NOT NULL),
f AS (SELECT k.fold, regr_slope(d.y, d.x) AS b, regr_intercept(d.y, d.x) AS a
      FROM (SELECT DISTINCT fold FROM d) k JOIN d ON d.fold <> k.fold GROUP BY k.fold),
r AS (SELECT d.fold, sqrt(avg(pow(d.y - (f.a + f.b * d.x), 2))) AS rmse FROM d JOIN f USING (fold)
      GROUP BY d.fold)
SELECT fold::INT AS fold, rmse FROM r UNION ALL SELECT -1, avg(rmse) FROM r
"""

CORRELATION_FEATURE_SELECTION_SQL = f"""
WITH {_TRAIN_SQL},
nb AS (SELECT neighborhood, (row_number() OVER (ORDER BY neighborhood COLLATE C) - 1) AS idx
       FROM (SELECT DISTINCT neighborhood FROM t WHERE neighborhood IS NOT NULL)),
st AS (SELECT style, row_number() OVER (ORDER BY style COLLATE C) AS rn
       FROM (SELECT DISTINCT style FROM t WHERE style IS NOT NULL)),
e AS (SELECT t.*, ({_COND_SQL})::DOUBLE AS condition_code, nb.idx::DOUBLE AS neighborhood_index
      FROM t LEFT JOIN nb ON t.neighborhood = nb.neighborhood),
long AS (
  SELECT price, 'sqft' AS feature, sqft AS v FROM e
  UNION ALL SELECT price, 'bedrooms', bedrooms FROM e
  UNION ALL SELECT price, 'bathrooms', bathrooms FROM e
  UNION ALL SELECT price, 'garage_cars', garage_cars FROM e
  UNION ALL SELECT price, 'age', age FROM e
  UNION ALL SELECT price, 'lot_size', lot_size FROM e
  UNION ALL SELECT price, 'floors', floors FROM e
  UNION ALL SELECT price, 'pool', pool FROM e
  UNION ALL SELECT price, 'fireplace', fireplace FROM e
  UNION ALL SELECT price, 'renovated', renovated FROM e
  UNION ALL SELECT price, 'condition_code', condition_code FROM e
  UNION ALL SELECT price, 'neighborhood_index', neighborhood_index FROM e
  UNION ALL SELECT e.price, 'style_' || replace(st.style, ' ', '_'),
                   coalesce((e.style = st.style)::DOUBLE, 0.0)
  FROM e, st WHERE st.rn > 1),
c AS (SELECT feature, corr(v, price) AS r FROM long WHERE v IS NOT NULL AND price IS NOT NULL
      GROUP BY feature HAVING var_pop(v) > 0 AND var_pop(price) > 0)
SELECT feature, r, (row_number() OVER (ORDER BY abs(r) DESC, feature))::INT AS rank
FROM c WHERE abs(r) > 0.02
"""

FEATURE_ALIGNMENT_SQL = f"""
WITH sel AS ({CORRELATION_FEATURE_SELECTION_SQL}),
{_TRAIN_SQL},
nb AS (SELECT neighborhood, (row_number() OVER (ORDER BY neighborhood COLLATE C) - 1) AS idx
       FROM (SELECT DISTINCT neighborhood FROM t WHERE neighborhood IS NOT NULL)),
st AS (SELECT style, row_number() OVER (ORDER BY style COLLATE C) AS rn
       FROM (SELECT DISTINCT style FROM t WHERE style IS NOT NULL)),
q AS (SELECT r.request_id, coalesce(r.sqft, m.sqft) AS sqft, coalesce(r.bedrooms, m.bedrooms) AS bedrooms,
             coalesce(r.bathrooms, m.bathrooms) AS bathrooms,
             coalesce(r.garage_cars, m.garage_cars) AS garage_cars, coalesce(r.age, m.age) AS age,
             r.lot_size, r.floors, r.pool, r.fireplace, r.renovated,
             coalesce(CASE r.condition WHEN 'Poor' THEN 0 WHEN 'Fair' THEN 1 WHEN 'Good' THEN 2
                      WHEN 'Excellent' THEN 3 END, 2)::DOUBLE AS condition_code,
             nb.idx::DOUBLE AS neighborhood_index, r.style
      FROM house_requests r CROSS JOIN m LEFT JOIN nb ON r.neighborhood = nb.neighborhood),
long AS (
  SELECT request_id, 'sqft' AS feature, sqft AS v FROM q
  UNION ALL SELECT request_id, 'bedrooms', bedrooms FROM q
  UNION ALL SELECT request_id, 'bathrooms', bathrooms FROM q
  UNION ALL SELECT request_id, 'garage_cars', garage_cars FROM q
  UNION ALL SELECT request_id, 'age', age FROM q
  UNION ALL SELECT request_id, 'lot_size', lot_size FROM q
  UNION ALL SELECT request_id, 'floors', floors FROM q
  UNION ALL SELECT request_id, 'pool', pool FROM q
  UNION ALL SELECT request_id, 'fireplace', fireplace FROM q
  UNION ALL SELECT request_id, 'renovated', renovated FROM q
  UNION ALL SELECT request_id, 'condition_code', condition_code FROM q
  UNION ALL SELECT request_id, 'neighborhood_index', neighborhood_index FROM q
  UNION ALL SELECT q.request_id, 'style_' || replace(st.style, ' ', '_'),
                   coalesce((q.style = st.style)::DOUBLE, 0.0)
  FROM q, st WHERE st.rn > 1)
SELECT q.request_id, sel.rank AS position, sel.feature, coalesce(long.v, 0.0) AS value
FROM (SELECT DISTINCT request_id FROM q) q CROSS JOIN sel
LEFT JOIN long ON long.request_id = q.request_id AND long.feature = sel.feature
"""

_CORR_COLUMNS = BASE_NUMERIC + ["price"]

PAIRWISE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0 THEN "
    + ("1.0" if a == b else f"corr({a}, {b})") +
    f" END AS r, count(*)::BIGINT AS n_pairs FROM houses WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a in _CORR_COLUMNS for b in _CORR_COLUMNS)
