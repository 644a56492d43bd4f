"""Regression: MLlib trainers, metrics, cross-validation, scorecards and diagnostics.

Trainers return ``PipelineModel`` objects so training and scoring share one code path and
models persist with ``save``/``load``. Linear least squares and its cross-validation can
also be computed from per-fold sufficient statistics (Gram matrices), which is one
aggregate pass over the data and exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.functions.columns import seeded_hash
from tablework.operators.ensembles import Boosting, Ensemble, Forest
from tablework.operators.relational import global_row_number
from tablework.session import ensure_checkpoint_dir, materialize

FEATURES = "features"

# Settings of the candidate regressors.
TREE_DEPTH = 8
FOREST_TREES, FOREST_DEPTH = 200, 12
BOOST_ROUNDS, BOOST_RATE, BOOST_DEPTH = 200, 0.08, 5


def assembler(features: Sequence[str], out: str = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep")


def linear(label: str, reg: float = 0.0, l1: bool = False, features_col: str = FEATURES
           ) -> LinearRegression:
    """Least squares with intercept; ``reg`` is MLlib's regParam (see :func:`ridge_param`)."""
    if l1:
        return LinearRegression(featuresCol=features_col, labelCol=label, regParam=reg,
                                elasticNetParam=1.0, standardization=False, maxIter=2000,
                                tol=1e-12)
    return LinearRegression(featuresCol=features_col, labelCol=label, regParam=reg,
                            elasticNetParam=0.0, standardization=False, solver="normal")


def ridge_param(alpha: float, label_std_pop: float, n: int) -> float:
    """MLlib regParam equivalent to minimising SSE + alpha * ||w||^2.

    MLlib minimises (1/2n) SSE + (regParam / 2) ||w||^2 on a label scaled by its std, which
    makes the equivalent ``alpha * std(y) / n``.
    """
    return alpha * label_std_pop / n


def tree(label: str, depth: int = TREE_DEPTH, seed: int = 42) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(featuresCol=FEATURES, labelCol=label, maxDepth=depth,
                                 maxBins=64, seed=seed)


def forest(label: str, trees: int = FOREST_TREES, depth: int = FOREST_DEPTH,
           seed: int = 42) -> Forest:
    return Forest(FEATURES, label, trees, depth, seed)


def boosting(label: str, rounds: int = BOOST_ROUNDS, rate: float = BOOST_RATE,
             depth: int = BOOST_DEPTH, seed: int = 42) -> Boosting:
    return Boosting(FEATURES, label, rounds, rate, depth, seed)


def pipeline(features: Sequence[str], estimator, scale: bool = False,
             prep: Sequence = ()) -> Pipeline:
    """Preparation stages, assembler, optional standard scaling, then the estimator."""
    stages = list(prep) + [assembler(features, "raw_features" if scale else FEATURES)]
    if scale:
        stages.append(StandardScaler(inputCol="raw_features", outputCol=FEATURES,
                                     withMean=True, withStd=True))
    stages.append(estimator)
    return Pipeline(stages=stages)


def fit_many(pipelines: Mapping[str, Pipeline], train: DataFrame, parallelism: int = 4
             ) -> dict[str, PipelineModel]:
    """Fit several pipelines concurrently (each fit is its own set of Spark jobs).

    Iterative learners checkpoint their intermediate state to the session's checkpoint
    folder, so a lost executor costs at most the rounds since the last checkpoint.
    """
    ensure_checkpoint_dir(train.sparkSession)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(p.fit, train) for name, p in pipelines.items()}
        return {name: f.result() for name, f in futures.items()}


def fit_folds(pipelines: Mapping[str, Pipeline], train: DataFrame, fold: str, folds: int = 5
              ) -> dict[str, list[PipelineModel]]:
    """Each pipeline fitted on all rows, then without each fold: ``folds + 1`` models.

    Learners with a ``fit_folds`` of their own get the rows once for all models. Stages before the
    learner must not learn from the rows. Ensembles come last: beside them, each of the many short
    jobs of the other learners would wait for tasks that grow many trees.
    """
    left_out = [None, *range(folds)]

    def fit(candidate: Pipeline) -> list[PipelineModel]:
        *before, last = candidate.getStages()
        ready = PipelineModel(before).transform(train)
        if hasattr(last, "fit_folds"):
            fitted = last.fit_folds(ready, fold, left_out)
        else:
            ready = ready.select(last.getFeaturesCol(), last.getLabelCol(), fold).cache()
            with ThreadPoolExecutor(max_workers=len(left_out)) as each:
                fitted = list(each.map(lambda k: last.fit(
                    ready if k is None else ready.where(F.col(fold) != k)), left_out))
            ready.unpersist()
        return [PipelineModel([*before, model]) for model in fitted]

    ensure_checkpoint_dir(train.sparkSession)
    out = {}
    for ensembles in (False, True):
        names = [name for name, candidate in pipelines.items()
                 if isinstance(candidate.getStages()[-1], Ensemble) == ensembles]
        with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
            out |= zip(names, pool.map(fit, [pipelines[name] for name in names]))
    return {name: out[name] for name in pipelines}


# --------------------------------------------------------------------------- metrics

def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction",
                       by: Sequence[str] = ("model",)) -> DataFrame:
    """n, RMSE, MAE, R2 = 1 - SSE/SST, MAPE % over non-zero labels, capped accuracy."""
    e = F.col(label) - F.col(prediction)
    g = pred.where(F.col(label).isNotNull() & F.col(prediction).isNotNull()).groupBy(*by)
    m = g.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"),
              F.avg(F.abs(e)).alias("mae"), F.sum(e * e).alias("sse"),
              (F.var_pop(label) * F.count(F.lit(1))).alias("sst"),
              (F.lit(100.0) * F.avg(F.when(F.col(label) != 0,
                                           F.abs(e) / F.abs(F.col(label))))).alias("mape_pct"))
    m = m.withColumn("r2", 1 - F.try_divide(F.col("sse"), F.col("sst")))
    return m.withColumn("accuracy", F.least(F.lit(100.0), 100 * F.col("r2"))).drop("sse", "sst")


def scorecard(metrics: DataFrame, baseline: str = "linear") -> DataFrame:
    """Rank by R2 (ties by name), RMSE gain over ``baseline`` and best by lowest RMSE."""
    # One row per model: these windows sort a handful of rows.
    all_rows = Window.partitionBy()
    base = F.max(F.when(F.col("model") == baseline, F.col("rmse"))).over(all_rows)
    return metrics.withColumns({
        "rank": F.row_number().over(Window.orderBy(F.desc_nulls_last("r2"), "model")),
        "gain_pct": F.lit(100.0) * (base - F.col("rmse")) / base,
        "is_best": F.row_number().over(Window.orderBy(F.asc_nulls_last("rmse"), "model")) == 1,
    })


# --------------------------------------------------------------------------- exact least squares

def gram_by_group(df: DataFrame, features: Sequence[str], label: str, group: str | None
                  ) -> dict:
    """Per group sums of [1, x] outer products and [1, x] * y (one aggregate pass)."""
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    aggs = []
    k = len(cols)
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"g_{i}_{j}"))
        aggs.append(F.sum(cols[i] * y).alias(f"b_{i}"))
    aggs.append(F.sum(y * y).alias("yy"))
    ok = F.col(label).isNotNull()
    for f in features:
        ok = ok & F.col(f).isNotNull()
    src = df.where(ok)
    rows = (src.groupBy(group).agg(*aggs) if group else src.agg(*aggs)).collect()
    out = {}
    for r in rows:
        G = np.zeros((k, k))
        b = np.zeros(k)
        for i in range(k):
            for j in range(i, k):
                G[i, j] = G[j, i] = r[f"g_{i}_{j}"] or 0.0
            b[i] = r[f"b_{i}"] or 0.0
        out[r[group] if group else None] = (G, b, r["yy"] or 0.0)
    return out


def cv_linear_rmse(df: DataFrame, features: Sequence[str], label: str, fold: str
                   ) -> list[tuple[int, float]]:
    """Per-fold RMSE of least squares fitted on the other folds, from Gram matrices."""
    grams = gram_by_group(df, features, label, fold)
    G_all = sum(g[0] for g in grams.values())
    b_all = sum(g[1] for g in grams.values())
    out = []
    for f, (G, b, yy) in sorted(grams.items()):
        beta = np.linalg.lstsq(G_all - G, b_all - b, rcond=None)[0]
        sse = yy - 2 * beta @ b + beta @ G @ beta
        out.append((int(f), float(np.sqrt(max(sse, 0.0) / G[0, 0]))))
    return out


# --------------------------------------------------------------------------- diagnostics

def importances(model, features: Sequence[str], k: int = 15) -> list[tuple[str, float, int]]:
    """Top ``k`` impurity importances of a fitted tree ensemble: (feature, importance, rank)."""
    imp = model.featureImportances.toArray()
    order = sorted(range(len(features)), key=lambda i: (-imp[i], features[i]))[:k]
    return [(features[i], float(imp[i]), r + 1) for r, i in enumerate(order)]


# Rows of a block in which shuffled values are looked up.
SHUFFLE_BLOCK = 100_000
# Predictions of one task when features are shuffled.
PREDICTED_AT_ONCE = 500_000


def next_rows(rows: DataFrame, key: str, columns: Sequence[str], count: int, seed: int,
              block: int = SHUFFLE_BLOCK) -> DataFrame:
    """Add ``_next``: ``columns`` of the ``count`` rows after each one in a seeded random order.

    The order is a circle and depends on ``seed`` and ``key`` only. Rows are numbered once and
    sorted in blocks; the first rows of a block are also sent to the block before it.
    """
    numbered = global_row_number(rows, [seeded_hash(seed, F.col(key)), F.col(key)], "_place",
                                 kind="long").withColumn("_place", F.col("_place") - 1)
    size = rows.count()
    blocks = max(size // max(block, count), 1)

    def block_of(place: Column) -> Column:
        return F.floor(place * blocks / max(size, 1))

    own = F.struct(block_of(F.col("_place")).alias("block"), F.col("_place").alias("at"),
                   F.lit(True).alias("own"))
    wraps = F.col("_place") < count
    ahead = F.when(wraps | (block_of(F.col("_place") - count) < own["block"]), F.struct(
        F.when(wraps, blocks - 1).otherwise(own["block"] - 1).alias("block"),
        F.when(wraps, F.col("_place") + size).otherwise(F.col("_place")).alias("at"),
        F.lit(False).alias("own")))
    sent = numbered.withColumn("_to", F.explode(F.array_compact(F.array(own, ahead))))
    after = Window.partitionBy("_to.block").orderBy("_to.at").rowsBetween(1, count)
    found = F.collect_list(F.struct(*columns)).over(after)
    return sent.withColumn("_next", found).where("_to.own").drop("_to", "_place")


def permutation_drops(model, test: DataFrame, key: str, features: Sequence[str], label: str,
                      repeats: int = 10, seed: int = 42) -> DataFrame:
    """Drop in R2 when one feature is shuffled, for any fitted model: ``(feature, rep, drop)``.

    The test rows are put in a seeded random order once. In repeat r each row takes the feature's
    value from the row r places on, so rows are shuffled once, not once per feature and repeat;
    the copies to predict are made and summed up where the rows are.
    """
    error = (F.col(label) - F.col("prediction")) ** 2
    rows = materialize(model.transform(test.select(key, label, *features)).select(
        key, label, *features, error.alias("_error")))
    ready = materialize(next_rows(rows, key, features, repeats, seed))
    n, variance = rows.agg(F.count(F.lit(1)), F.var_pop(label)).first()
    # With few rows the circle is shorter than the number of repeats.
    places = F.array(*[F.lit(r % max(min(n - 1, repeats), 1)) for r in range(repeats)])

    def trials(feature: str) -> Column:
        """Each other value that the row takes for ``feature``, with the repeats in which it does."""
        taken = F.transform(places, lambda at: F.get("_next", at)[feature])
        numbered = F.transform(taken, lambda value, i: F.struct(value.alias("value"), (i + 1).alias("rep")))
        return F.transform(
            F.filter(F.array_distinct(taken), lambda value: ~value.eqNullSafe(F.col(feature))),
            lambda value: F.struct(F.lit(feature).alias("_feature"), value.cast("double").alias("_value"),
                                   F.transform(F.filter(numbered, lambda t: t["value"].eqNullSafe(value)),
                                               lambda t: t["rep"]).alias("_reps")))

    types = dict(ready.dtypes)
    # One row becomes many to predict, so rows are spread by that number and not by their size.
    tasks = n * len(features) * repeats // PREDICTED_AT_ONCE + 1
    tried = ready.repartition(tasks).select(label, "_error", *features, F.inline(F.concat(*map(trials, features)))).select(
        "_feature", "_reps", "_error", label, *[
            F.when(F.col("_feature") == f, F.col("_value").cast(types[f])).otherwise(F.col(f)).alias(f)
            for f in features])
    # A row that takes its own value adds exactly nothing, so it isn't predicted again. Sums of
    # fractions depend on their order beyond the digits kept.
    found = model.transform(tried).select("_feature", (error - F.col("_error")).alias("worse"),
                                          F.explode("_reps").alias("rep"))
    every = rows.sparkSession.createDataFrame(
        [(f, r) for f in features for r in range(1, repeats + 1)], "feature string, rep int")
    worse = every.join(found.groupBy(F.col("_feature").alias("feature"), "rep").agg(
        F.sum("worse").alias("worse")), ["feature", "rep"], "left").withColumn(
        "worse", F.coalesce("worse", F.lit(0.0)))
    return worse.select("feature", "rep", F.round(F.try_divide(
        F.col("worse"), F.lit((variance or 0.0) * n)), 10).alias("drop"))
