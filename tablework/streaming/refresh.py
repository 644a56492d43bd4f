"""Retrain and publish the house price model while requests are being scored."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablework.functions.columns import conform
from tablework.operators import models
from tablework.plans import houses
from tablework.sources.published import latest_version, publish
from tablework.sources.tables import schema_of

SCORED = ("request_id bigint, batch bigint, model_version int, predicted_price double, "
          "status string")


def publish_price_model(spark: SparkSession, folder: str, home: str, seed: int = 42) -> int:
    """Train a ridge regression on the houses, save it with its test R2 and put it in use.

    ``seed`` chooses the test houses. Returns the number of the new version.
    """
    rows = houses.with_split(houses.load(spark, folder), seed)
    train, test = rows.where("NOT is_test"), rows.where("is_test")
    prep = houses.fit_prep(train)
    features = [houses.feature_name_in_stage(f) for f in
                [*houses.BASE_NUMERIC, *houses.TREE_FEATURES_EXTRA, *prep.style_flags]]
    spread, count = train.agg(F.stddev_pop(houses.LABEL), F.count(houses.LABEL)).first()
    model = models.pipeline(
        features, models.linear(houses.LABEL, models.ridge_param(1.0, spread, count)), scale=True,
        prep=[houses.prep_stage(prep, scoring=True)]).fit(train)
    scored = model.transform(test).select(F.lit("ridge").alias("model"), F.col(houses.LABEL)
                                          .alias("label"), "prediction")

    def save(path: str) -> None:
        models.regression_metrics(scored).write.json(os.path.join(path, "metrics"))
        model.write().save(os.path.join(path, "model"))

    return publish(spark, home, save)


def start_published_scoring(spark: SparkSession, source_dir: str, home: str, output_dir: str,
                            files_per_batch: int = 1) -> StreamingQuery:
    """Score requests arriving as Parquet files in ``source_dir`` with the version in use.

    Each batch looks up the version once. Its rows go to a folder named for the batch, which a
    batch repeated after a restart writes anew, so no request is lost or scored twice.
    """
    stream = (spark.readStream.schema(schema_of("house_requests"))
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))

    def score(requests: DataFrame, number: int) -> None:
        version, path = latest_version(spark, home)
        scored = houses.score_requests(PipelineModel.load(os.path.join(path, "model")), requests)
        (scored.select("request_id", F.lit(version).alias("model_version"), "predicted_price",
                       "status")
         .write.mode("overwrite").parquet(os.path.join(output_dir, "table", f"batch={number}")))

    return (stream.writeStream.foreachBatch(score)
            .option("checkpointLocation", os.path.join(output_dir, "checkpoint")).start())


def scored_requests(spark: SparkSession, output_dir: str) -> DataFrame:
    """All requests scored so far, with batch and model version."""
    return conform(spark.read.parquet(os.path.join(output_dir, "table")), SCORED)
