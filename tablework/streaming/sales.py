"""Structured Streaming: monthly sales per category, kept current while order lines arrive.

The query remembers the ``row_id`` of every line it has counted, so a copy counts once however
late it comes. Its state grows with the number of lines and is therefore kept on disk (RocksDB)
with changes saved to the query's checkpoint. Each batch appends the new totals of the months it
touched, marked with the batch number; the current table is the latest row of each month and
category. A batch repeated after a failure appends equal rows, which changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.columns import conform
from tablework.functions.retail import canonical_category, money_sum
from tablework.plans.retail import _LINES_SQL
from tablework.session import scratch_path
from tablework.sources.tables import schema_of, table_path

KEYS = ["order_month", "category"]
TOTALS = ("order_month date, category string, lines bigint, sales double, profit double, "
          "quantity bigint, last_loaded_at timestamp_ntz")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

MONTHLY_SALES_STREAM_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, category, count(*)::BIGINT AS lines,
       sum(sales::DECIMAL(28,10))::DOUBLE AS sales, sum(profit::DECIMAL(28,10))::DOUBLE AS profit,
       sum(quantity)::BIGINT AS quantity, max(loaded_at) AS last_loaded_at
FROM {_LINES_SQL} GROUP BY 1, 2
"""


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Totals per order month and category of a table or stream of order lines, copies once."""
    once = lines.select("row_id", "order_date", "category", "sales", "profit", "quantity",
                        "loaded_at").dropDuplicates(["row_id"])
    return once.groupBy(F.trunc("order_date", "month").alias("order_month"),
                        canonical_category(F.col("category")).alias("category")).agg(
        F.count(F.lit(1)).alias("lines"), money_sum(F.col("sales")).alias("sales"),
        money_sum(F.col("profit")).alias("profit"), F.sum("quantity").alias("quantity"),
        F.max("loaded_at").alias("last_loaded_at"))


def start_monthly_sales(spark: SparkSession, source_dir: str, output_dir: str,
                        file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start keeping totals of the order-line files arriving in ``source_dir``.

    ``source_dir`` may be a pattern that matches several files and folders of files.
    Starting again with the same ``output_dir`` goes on after the last finished batch. Returns
    the running ``StreamingQuery``; :func:`current_totals` reads its result at any time.
    """
    reader = spark.readStream.schema(schema_of("retail_orders")).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def append(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(
            os.path.join(output_dir, "changes"))

    writer = (monthly_totals(reader.parquet(source_dir)).writeStream.outputMode("update")
              .option("checkpointLocation", os.path.join(output_dir, "checkpoint"))
              .foreachBatch(append))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def current_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest totals of each month and category."""
    changes = spark.read.schema(TOTALS + ", batch bigint").parquet(
        os.path.join(output_dir, "changes"))
    values = [c for c in changes.columns if c not in (*KEYS, "batch")]
    latest = changes.groupBy(*KEYS).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
    return conform(latest.select(*KEYS, "latest.*"), TOTALS)


def monthly_sales_stream(spark: SparkSession, folder: str,
                         output_dir: str | None = None) -> DataFrame:
    """Bring the totals up to date with all order lines in ``folder`` and return them."""
    out = output_dir or scratch_path(spark, "monthly_sales")
    start_monthly_sales(spark, table_path(folder, "retail_orders*"), out).awaitTermination()
    return current_totals(spark, out)
