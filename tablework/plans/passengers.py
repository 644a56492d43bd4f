"""Passenger manifest jobs over ``passengers``: text fills and data-rule validation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.columns import conform
from tablework.operators import clean, profile
from tablework.operators.relational import cast_columns, top_k
from tablework.session import materialize, scratch_path
from tablework.sources.csv import read_csv_text_nulls
from tablework.sources.tables import read_table, schema_of

TABLE = "passengers"
TEXT_COLUMNS = ["name", "sex", "ticket", "cabin", "embarked"]


def load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


FILL_MODE_TEXT_SQL = """
WITH m AS (SELECT
  (SELECT name FROM passengers WHERE name IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS name,
  (SELECT sex FROM passengers WHERE sex IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS sex,
  (SELECT ticket FROM passengers WHERE ticket IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS ticket,
  (SELECT cabin FROM passengers WHERE cabin IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS cabin,
  (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS embarked)
SELECT p.passenger_id, coalesce(p.name, m.name) AS name, coalesce(p.sex, m.sex) AS sex,
       coalesce(p.ticket, m.ticket) AS ticket, coalesce(p.cabin, m.cabin) AS cabin,
       coalesce(p.embarked, m.embarked) AS embarked
FROM passengers p, m
"""


def fill_mode_text(spark: SparkSession, folder: str) -> DataFrame:
    """Fill NULL text cells with each column's most frequent value (ties to the smallest)."""
    out = clean.fill_mode(load(spark, folder), TEXT_COLUMNS)
    return conform(out, "passenger_id bigint, name string, sex string, ticket string, "
                        "cabin string, embarked string")


RULES = [
    ("no_nulls", "no_nulls", None),
    ("age_range", "range", ("age", 0, 120)),
    ("fare_non_negative", "non_negative", "fare"),
    ("survived_allowed", "allowed", ("survived", [0, 1])),
    ("unique_id", "unique", "passenger_id"),
]

RULE_VALIDATION_SQL = """
WITH v AS (
  SELECT 'no_nulls' AS rule,
         sum((passenger_id IS NULL)::INT + (survived IS NULL)::INT + (pclass IS NULL)::INT
             + (name IS NULL)::INT + (sex IS NULL)::INT + (age IS NULL)::INT
             + (sibsp IS NULL)::INT + (parch IS NULL)::INT + (ticket IS NULL)::INT
             + (fare IS NULL)::INT + (cabin IS NULL)::INT + (embarked IS NULL)::INT) AS violations
  FROM passengers
  UNION ALL SELECT 'age_range', count(*) FILTER (WHERE age < 0 OR age > 120) FROM passengers
  UNION ALL SELECT 'fare_non_negative', count(*) FILTER (WHERE fare < 0) FROM passengers
  UNION ALL SELECT 'survived_allowed', count(*) FILTER (WHERE survived IS NULL OR survived NOT IN (0, 1))
  FROM passengers
  UNION ALL SELECT 'unique_id', count(*) - count(DISTINCT passenger_id) FROM passengers)
SELECT rule, violations::BIGINT AS violations, violations = 0 AS passed,
       (count(*) FILTER (WHERE violations > 0) OVER ())::INT AS failed_rules
FROM v
"""


def rule_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check the manifest against five rules and report violations without failing."""
    out = clean.validate(load(spark, folder), RULES)
    return conform(out, "rule string, violations bigint, passed boolean, failed_rules int")


# --------------------------------------------------------------------------- cleaning a raw file

RENAMED = {"pclass": "ticket_class", "sibsp": "siblings_spouses", "parch": "parents_children",
           "ticket": "ticket_number", "embarked": "embarkation_port"}
CLEANED_COLUMNS = (
    "passenger_id bigint, survived bigint, ticket_class bigint, name string, sex string, "
    "age double, siblings_spouses bigint, parents_children bigint, ticket_number string, "
    "fare double, cabin string, embarkation_port string")

PASSENGER_CLEANING_SQL = """
SELECT DISTINCT passenger_id, survived, pclass AS ticket_class, name, sex,
       coalesce(age, (SELECT median(age) FROM passengers)) AS age, sibsp AS siblings_spouses,
       parch AS parents_children, ticket AS ticket_number, fare,
       coalesce(cabin, (SELECT cabin FROM passengers WHERE cabin IS NOT NULL
                        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS cabin,
       coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL
                           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS embarkation_port
FROM passengers
"""


def filled_rows(raw: DataFrame) -> DataFrame:
    """Missing numbers as their column's median and missing text as its most frequent value."""
    return clean.fill_with(raw, {**clean.median_values(raw, profile.numeric_columns(raw.schema)),
                                 **clean.mode_values(raw, TEXT_COLUMNS)}, widen=False)


def clean_passenger_file(spark: SparkSession, path: str, output_dir: str | None = None) -> DataFrame:
    """Clean a raw passenger list in CSV and write it with reports on the way.

    Missing numbers become their column's median and missing text its most frequent value, both
    over all rows; then repeated rows go. Written under ``output_dir``: ``profile``,
    ``missing``, ``numbers`` (before cleaning), ``violations``, ``preview`` and ``summary`` (after
    it), ``repeats`` (rows removed) and ``passengers``, which is returned. Broken rules are
    reported and remove nothing.
    """
    out_dir = output_dir or scratch_path(spark, "passengers")
    raw = materialize(read_csv_text_nulls(spark, path, schema_of(TABLE)))
    numbers = profile.numeric_columns(raw.schema)
    filled = filled_rows(raw)
    kept = materialize(clean.dedupe(filled))
    renamed = kept.withColumnsRenamed(RENAMED)
    reports = {
        "profile": profile.overview(raw), "missing": profile.missing_report(raw),
        "numbers": profile.describe_numeric(raw, numbers),
        "repeats": clean.extra_rows(filled), "violations": clean.validate(kept, RULES),
        "summary": profile.describe_numeric(renamed),
        "preview": top_k(renamed, [F.col("passenger_id")], 5),
        "passengers": conform(renamed, CLEANED_COLUMNS)}
    for name, table in reports.items():
        table.write.parquet(os.path.join(out_dir, name))
    return spark.read.parquet(os.path.join(out_dir, "passengers"))


# --------------------------------------------------------------------------- codebook

# Columns that hold codes, though two of them are numbers.
CODED = ["survived", "ticket_class", "sex", "embarkation_port"]

PASSENGER_CODEBOOK_SQL = f"""
WITH c AS ({PASSENGER_CLEANING_SQL}),
l AS (SELECT unnest(['survived', 'ticket_class', 'sex', 'embarkation_port']) AS column_name,
             unnest([survived::VARCHAR, ticket_class::VARCHAR, sex, embarkation_port]) AS level
      FROM c),
v AS (SELECT unnest(['passenger_id', 'age', 'siblings_spouses', 'parents_children', 'fare'])
             AS column_name,
             unnest([passenger_id, age, siblings_spouses, parents_children, fare]::DOUBLE[]) AS v
      FROM c)
SELECT column_name, 'category' AS role, level, count(*)::BIGINT AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_pct,
       NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q1,
       NULL::DOUBLE AS median, NULL::DOUBLE AS q3, NULL::DOUBLE AS max
FROM l WHERE level IS NOT NULL GROUP BY column_name, level
UNION ALL
SELECT column_name, 'number', NULL, count(v)::BIGINT, NULL, avg(v), stddev_samp(v), min(v),
       quantile_cont(v, 0.25), quantile_cont(v, 0.5), quantile_cont(v, 0.75), max(v)
FROM v GROUP BY column_name
"""


def passenger_codebook(spark: SparkSession, folder: str) -> DataFrame:
    """What each column of the cleaned list means: levels of categories, statistics of numbers.

    The coded columns are cast to categories first, so the numeric summary leaves them out.
    """
    cleaned = materialize(clean.dedupe(filled_rows(load(spark, folder)))
                          .withColumnsRenamed(RENAMED))
    typed = cast_columns(cleaned, dict.fromkeys(CODED, "category"))
    of_column = Window.partitionBy("column_name")
    levels = profile.categorical_counts(typed, CODED).select(
        "column_name", F.lit("category").alias("role"), F.col("value").alias("level"), "n",
        (F.lit(100.0) * F.col("n") / F.sum("n").over(of_column)).alias("share_pct"))
    numbers = profile.describe_numeric(typed).withColumn("role", F.lit("number"))
    return conform(levels.unionByName(numbers, allowMissingColumns=True),
                   "column_name string, role string, level string, n bigint, share_pct double, "
                   "mean double, std double, min double, q1 double, median double, q3 double, "
                   "max double")
