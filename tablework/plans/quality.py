"""Cross-table data quality: repeated rows and repeated keys of every raw table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.columns import conform
from tablework.operators import clean
from tablework.sources.tables import read_table

# Key columns of each raw table checked for repeats.
TABLE_KEYS = {
    "retail_orders": ["row_id"],
    "titles": ["show_id"],
    "passengers": ["passenger_id"],
    "daily_prices": ["ticker", "trade_date"],
    "housing_blocks": ["block_id"],
}


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows beyond the first per whole row ('row') and per key ('key') for each table."""
    parts = []
    for table, keys in TABLE_KEYS.items():
        both = clean.extra_rows_by_row_and_key(read_table(spark, folder, table), keys)
        parts.append(both.select(F.lit(table).alias("table_name"), F.inline(F.array(
            F.struct(F.lit("row").alias("basis"), F.col("row_extra").alias("extra_rows")),
            F.struct(F.lit("key").alias("basis"), F.col("key_extra").alias("extra_rows"))))))
    out = reduce(DataFrame.unionByName, parts)
    return conform(out, "table_name string, basis string, extra_rows bigint")


DUPLICATE_COUNT_SQL = """
SELECT 'retail_orders' AS table_name, 'row' AS basis,
       (SELECT count(*) FROM retail_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_orders)) AS extra_rows
UNION ALL SELECT 'retail_orders', 'key', count(*) - count(DISTINCT row_id) FROM retail_orders
UNION ALL SELECT 'titles', 'row',
       (SELECT count(*) FROM titles) - (SELECT count(*) FROM (SELECT DISTINCT * FROM titles))
UNION ALL SELECT 'titles', 'key', count(*) - count(DISTINCT show_id) FROM titles
UNION ALL SELECT 'passengers', 'row',
       (SELECT count(*) FROM passengers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM passengers))
UNION ALL SELECT 'passengers', 'key', count(*) - count(DISTINCT passenger_id) FROM passengers
UNION ALL SELECT 'daily_prices', 'row',
       (SELECT count(*) FROM daily_prices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_prices))
UNION ALL SELECT 'daily_prices', 'key',
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT ticker, trade_date FROM daily_prices))
FROM daily_prices
UNION ALL SELECT 'housing_blocks', 'row',
       (SELECT count(*) FROM housing_blocks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM housing_blocks))
UNION ALL SELECT 'housing_blocks', 'key', count(*) - count(DISTINCT block_id) FROM housing_blocks
"""
