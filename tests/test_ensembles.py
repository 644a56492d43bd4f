"""Forests and boosted trees: one result however the rows are spread, in few jobs."""

import threading

import numpy as np
import pytest

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tablework.operators import  models


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=600), rng.integers(0, 4, 600)
    y = np.where(a > 0.3, 40.0, 0.0) + 5.0 * b + rng.normal(size=600)
    return spark.createDataFrame([(float(p), float(q), float(r), i % 3) for i, (p, q, r)
                                  in enumerate(zip(a, b, y))], "a double, b double, y double, fold int")


def predicted(model, rows):
    return np.array([r[0] for r in model.transform(rows).orderBy("y").select("prediction").collect()])


def test_folds_are_left_out(rows):
    fit = models.pipeline(["a", "b"], models.boosting("y", 4, 0.5, 3))
    got = models.fit_folds({"boosting": fit}, rows, "fold", 3)["boosting"]
    assert len(got) == 4
    assert predicted(got[0], rows) == pytest.approx(predicted(fit.fit(rows), rows))
    odd = rows.selectExpr("a", "b", "IF(fold = 1, 1e3, y) AS y", "fold")
    # Labels of the fold left out change nothing but the unit of sums.
    again = models.fit_folds({"boosting": fit}, odd, "fold", 3)["boosting"]
    assert predicted(again[2], rows) == pytest.approx(predicted(got[2], rows), abs=1e-6)


def test_boosting_takes_few_jobs(spark, rows):
    context = spark.sparkContext
    context.setJobGroup("boosting-jobs", "boosting")
    models.pipeline(["a", "b"], models.boosting("y", 50, 0.1, 3)).fit(rows)
    jobs = context.statusTracker().getJobIdsForGroup("boosting-jobs")
    context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 50


def test_boosting_some_more_rows_takes_no_more_jobs(spark):
    rows = spark.range(60_000).select((F.col("id") % 97).cast("double").alias("a"),
                                      (F.col("id") % 31 + F.col("id") % 97).cast("double").alias("y"))
    context = spark.sparkContext
    context.setJobGroup("more-boosting-jobs", "boosting")
    models.pipeline(["a"], models.boosting("y", 20, 0.1, 3)).fit(rows)
    jobs = context.statusTracker().getJobIdsForGroup("more-boosting-jobs")
    context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 20


def test_a_saved_forest_is_small_and_predicts_the_same(rows, tmp_path):
    fitted = models.pipeline(["a", "b"], models.forest("y", 20, 8)).fit(rows)
    fitted.write().save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert (predicted(loaded, rows) == predicted(fitted, rows)).all()
    forest = loaded.stages[-1]
    assert forest.featureImportances.toArray().sum() == pytest.approx(1)
    nodes = sum(len(left) for _, _, _, left, _ in forest.trees)
    held = sum(part.nbytes for tree in forest.trees for part in tree[1:])
    assert nodes > 1000 and held <= 20 * nodes


def test_a_saved_boosted_model_predicts_the_same(rows, tmp_path):
    fitted = models.pipeline(["a", "b"], models.boosting("y", 20, 0.2, 4)).fit(rows)
    fitted.write().save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert (predicted(loaded, rows) == predicted(fitted, rows)).all()
    assert loaded.stages[-1].featureImportances.toArray().sum() == pytest.approx(1)
