"""Declared schemas of the raw tables and readers that apply them.

Every job reads its inputs through :func:`read_table`, so the schema is fixed by code rather
than inferred, columns are pruned by Catalyst at the Parquet scan, and filters are pushed down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas of the raw tables, in stored column order.
SCHEMAS: dict[str, str] = {
    "retail_orders": (
        "row_id BIGINT, order_id STRING, order_date DATE, ship_date DATE, ship_mode STRING, "
        "customer_id STRING, customer_name STRING, segment STRING, region STRING, "
        "product_id STRING, category STRING, sub_category STRING, product_name STRING, "
        "sales DOUBLE, quantity BIGINT, discount DOUBLE, profit DOUBLE, loaded_at TIMESTAMP_NTZ"
    ),
    "titles": (
        "show_id STRING, type STRING, title STRING, director STRING, cast_members STRING, "
        "country STRING, date_added STRING, release_year BIGINT, rating STRING, "
        "duration STRING, listed_in STRING, description STRING"
    ),
    "passengers": (
        "passenger_id BIGINT, survived BIGINT, pclass BIGINT, name STRING, sex STRING, "
        "age DOUBLE, sibsp BIGINT, parch BIGINT, ticket STRING, fare DOUBLE, cabin STRING, "
        "embarked STRING"
    ),
    "shoppers": (
        "customer_id BIGINT, gender STRING, age BIGINT, annual_income_k BIGINT, "
        "spending_score BIGINT"
    ),
    "daily_prices": (
        "ticker STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
        "volume BIGINT"
    ),
    "houses": (
        "house_id BIGINT, sqft DOUBLE, bedrooms DOUBLE, bathrooms DOUBLE, garage_cars DOUBLE, "
        "age DOUBLE, lot_size DOUBLE, floors DOUBLE, pool DOUBLE, fireplace DOUBLE, "
        "renovated DOUBLE, neighborhood STRING, condition STRING, style STRING, price DOUBLE"
    ),
    "house_requests": (
        "request_id BIGINT, received_at TIMESTAMP_NTZ, sqft DOUBLE, bedrooms DOUBLE, "
        "bathrooms DOUBLE, garage_cars DOUBLE, age DOUBLE, lot_size DOUBLE, floors DOUBLE, "
        "pool DOUBLE, fireplace DOUBLE, renovated DOUBLE, neighborhood STRING, "
        "condition STRING, style STRING"
    ),
    "housing_blocks": (
        "block_id BIGINT, med_inc DOUBLE, house_age DOUBLE, ave_rooms DOUBLE, "
        "ave_bedrms DOUBLE, population DOUBLE, ave_occup DOUBLE, latitude DOUBLE, "
        "longitude DOUBLE, med_house_val DOUBLE"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared ``StructType`` of a raw table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    """Location of one table inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table from ``folder`` with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(folder, name))
