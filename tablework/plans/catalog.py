"""Title catalogue jobs over ``titles``: cleaning, date and duration parsing, tag and
calendar reports.

Multi-valued fields (countries, genre tags) are split into arrays and exploded, so tag counts
are ordinary grouped aggregates. Zero-filled two-way tables are built with ``pivot`` over the
observed (bounded) domain instead of a cross product.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.columns import conform, first_number, month_abbr, split_items
from tablework.functions.dates import date_parts, parse_free_date, parse_mdy
from tablework.operators import clean, profile
from tablework.operators.quantiles import exact_quantiles
from tablework.session import materialize, scratch_path
from tablework.sources.tables import read_table

TABLE = "titles"


def load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles with exact repeats removed (rows sharing a ``show_id`` are copies)."""
    return clean.drop_copies(load(spark, folder), ["show_id"])


# --------------------------------------------------------------------------- cleaning

CATALOG_COLUMNS = (
    "show_id string, type string, title string, director string, cast_members string, "
    "country string, date_added string, release_year bigint, rating string, duration string, "
    "listed_in string, description string, date_added_date date, year_added bigint, "
    "month_added bigint, duration_value bigint")


def clean_catalog(titles: DataFrame) -> DataFrame:
    """De-duplicate, fill gaps, parse added dates (M/D/YYYY only) and durations.

    director and cast_members NULL become 'Unknown'; country NULL becomes the most frequent
    whole country string of the de-duplicated rows; date_added NULL becomes '01/01/2000'.
    """
    rows = clean.drop_copies(titles, ["show_id"])
    top_country = clean.mode_values(rows, ["country"])["country"]
    filled = clean.fill_constant(rows, {"director": "Unknown", "cast_members": "Unknown",
                                        "date_added": "01/01/2000"})
    if top_country is not None:
        filled = filled.withColumn("country", F.coalesce(F.col("country"), F.lit(top_country)))
    d = parse_mdy(F.col("date_added"))
    out = filled.withColumns({"date_added_date": d, "year_added": F.year(d),
                              "month_added": F.month(d),
                              "duration_value": first_number(F.col("duration"))})
    return conform(out, CATALOG_COLUMNS)


def catalog_cleaning_job(spark: SparkSession, folder: str,
                         output_dir: str | None = None) -> DataFrame:
    """Clean the catalogue and write it with a cleaning report.

    ``<output>/catalog`` holds the enriched titles; ``<output>/report`` lists the rows removed
    as repeats and the NULL count of every input column before cleaning.
    """
    titles = load(spark, folder)
    out_dir = output_dir or scratch_path(spark, "catalog")
    stats = profile.missing_counts(titles)
    rows = titles.count()
    distinct = clean.dedupe(titles).count()
    report = stats.select(F.lit("missing").alias("metric"), "column_name",
                          F.col("missing").alias("value")).unionByName(
        spark.range(1).select(F.lit("repeats_removed").alias("metric"),
                              F.lit(None).cast("string").alias("column_name"),
                              F.lit(rows - distinct).cast("long").alias("value")))
    report.write.parquet(os.path.join(out_dir, "report"))
    path = os.path.join(out_dir, "catalog")
    clean_catalog(titles).write.parquet(path)
    return spark.read.parquet(path)


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return clean_catalog(load(spark, folder))


CATALOG_CLEANING_JOB_SQL = """
WITH d AS (SELECT DISTINCT * FROM titles),
top AS (SELECT country FROM d WHERE country IS NOT NULL GROUP BY country
        ORDER BY count(*) DESC, country LIMIT 1),
f AS (SELECT show_id, type, title, coalesce(director, 'Unknown') AS director,
             coalesce(cast_members, 'Unknown') AS cast_members,
             coalesce(country, (SELECT country FROM top)) AS country,
             coalesce(date_added, '01/01/2000') AS date_added, release_year, rating, duration,
             listed_in, description FROM d),
p AS (SELECT *, CASE WHEN regexp_matches(trim(date_added), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                     THEN try_strptime(trim(date_added), '%m/%d/%Y')::DATE END AS date_added_date
      FROM f)
SELECT *, year(date_added_date)::BIGINT AS year_added, month(date_added_date)::BIGINT AS month_added,
       CASE WHEN regexp_extract(duration, '[0-9]+') <> ''
            THEN regexp_extract(duration, '[0-9]+')::BIGINT END AS duration_value
FROM p
"""


# --------------------------------------------------------------------------- parsing

PARSE_CATALOG_DATES_SQL = """
WITH t AS (SELECT show_id, trim(date_added) AS s FROM titles),
p AS (SELECT show_id,
        coalesce(
          CASE WHEN regexp_matches(s, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
               THEN try_strptime(s, '%m/%d/%Y')::DATE END,
          CASE WHEN regexp_matches(s, '^(january|february|march|april|may|june|july|august|september|october|november|december) [0-9]{1,2}, [0-9]{4}$', 'i')
               THEN try_strptime(s, '%B %d, %Y')::DATE END) AS added
      FROM t)
SELECT show_id, added, year(added)::INT AS year, month(added)::INT AS month,
       strftime(added, '%b') AS month_abbr, strftime(added, '%Y-%m') AS year_month
FROM p
"""


def parse_catalog_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse free-text added dates (M/D/YYYY or 'Month D, YYYY') with calendar parts."""
    titles = load(spark, folder)
    d = parse_free_date(F.col("date_added"))
    out = titles.select("show_id", d.alias("added")).withColumns(date_parts(F.col("added")))
    return conform(out, "show_id string, added date, year int, month int, month_abbr string, "
                        "year_month string")


DURATION_NUMBERS_SQL = """
WITH v AS (SELECT type, CASE WHEN regexp_extract(duration, '[0-9]+') <> ''
                             THEN regexp_extract(duration, '[0-9]+')::BIGINT END AS value
           FROM (SELECT DISTINCT * FROM titles))
SELECT type, count(value)::BIGINT AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       min(value) AS min, max(value) AS max
FROM v GROUP BY type
"""


def duration_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric duration per title summarised per type (minutes and seasons kept apart)."""
    titles = distinct_titles(spark, folder).select(
        "type", first_number(F.col("duration")).alias("value"))
    stats = titles.groupBy("type").agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                                       F.min("value").alias("min"), F.max("value").alias("max"))
    med = exact_quantiles(titles, ["value"], [0.5], by=["type"]).select(
        "type", F.col("value").alias("median"))
    out = stats.join(med, stats["type"].eqNullSafe(med["type"]), "left").select(
        stats["type"], "n", "mean", "median", "min", "max")
    return conform(out, "type string, n bigint, mean double, median double, min bigint, "
                        "max bigint")


# --------------------------------------------------------------------------- reports

CROSSTAB_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM titles),
c AS (SELECT type, rating, count(*) AS n FROM d WHERE rating IS NOT NULL GROUP BY ALL),
grid AS (SELECT t.type, r.rating FROM (SELECT DISTINCT type FROM d) t,
                                      (SELECT DISTINCT rating FROM d WHERE rating IS NOT NULL) r)
SELECT g.type, g.rating, coalesce(c.n, 0)::BIGINT AS n,
       (sum(coalesce(c.n, 0)) OVER (PARTITION BY g.type))::BIGINT AS row_total
FROM grid g LEFT JOIN c ON g.type IS NOT DISTINCT FROM c.type AND g.rating = c.rating
"""


def crosstab_long(df: DataFrame, row: str, col: str) -> DataFrame:
    """Zero-filled two-way counts ``(row, col, n, row_total)`` over observed values.

    The table is counted once; every observed row value meets every observed non-NULL column
    value, which is the result's own size. Rows whose ``col`` is NULL are not counted.
    """
    counts = materialize(df.groupBy(row, col).agg(F.count(F.lit(1)).alias("n")))
    grid = counts.select(row).distinct().crossJoin(
        counts.where(F.col(col).isNotNull()).select(col).distinct())
    known = counts.select(F.col(row).alias("_row"), F.col(col).alias("_col"), "n")
    long = grid.join(known, F.col(row).eqNullSafe(F.col("_row")) & (F.col(col) == F.col("_col")),
                     "left").select(row, col, F.coalesce("n", F.lit(0)).alias("n"))
    totals = known.where("_col IS NOT NULL").groupBy("_row").agg(F.sum("n").alias("row_total"))
    return long.join(totals, F.col(row).eqNullSafe(F.col("_row")), "left").select(
        row, col, "n", F.coalesce("row_total", F.lit(0)).alias("row_total"))


def crosstab_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Titles by type and rating, every observed pair present (0 when it never occurs)."""
    out = crosstab_long(distinct_titles(spark, folder), "type", "rating")
    return conform(out, "type string, rating string, n bigint, row_total bigint")


COUNTS_BY_YEAR_SQL = f"""
SELECT year_added, type, count(*)::BIGINT AS n FROM ({CATALOG_CLEANING_JOB_SQL})
WHERE year_added >= 2010 GROUP BY ALL
"""


def dated_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles with the year and month in which they were added."""
    day = parse_mdy(F.coalesce("date_added", F.lit("01/01/2000")))
    return distinct_titles(spark, folder).select(
        "type", F.year(day).alias("year_added"), F.month(day).alias("month_added"))


def counts_by_year(spark: SparkSession, folder: str, since: int = 2010) -> DataFrame:
    """Titles added per year and type from ``since``; NULL years left out."""
    out = (dated_titles(spark, folder).where(F.col("year_added") >= since).groupBy("year_added", "type")
           .agg(F.count(F.lit(1)).alias("n")))
    return conform(out, "year_added bigint, type string, n bigint")


CALENDAR_COUNTS_SQL = f"""
WITH c AS (SELECT * FROM ({CATALOG_CLEANING_JOB_SQL}) WHERE year_added >= 2014),
y AS (SELECT DISTINCT year_added FROM c),
m AS (SELECT unnest(range(1, 13)) AS month),
n AS (SELECT year_added, month_added, count(*) AS n FROM c GROUP BY ALL)
SELECT y.year_added, m.month::INT AS month,
       strftime(make_date(2000, m.month::INT, 1), '%b') AS month_name,
       coalesce(n.n, 0)::BIGINT AS n
FROM y, m LEFT JOIN n ON n.year_added = y.year_added AND n.month_added = m.month
"""


def calendar_counts(spark: SparkSession, folder: str, since: int = 2014) -> DataFrame:
    """Month-by-year counts of added titles from ``since``, zero filled, month names."""
    cat = dated_titles(spark, folder).where(F.col("year_added") >= since)
    months = list(range(1, 13))
    wide = cat.groupBy("year_added").pivot("month_added", months).count()
    long = wide.select("year_added", F.inline(F.array(*[
        F.struct(F.lit(m).alias("month"), F.coalesce(F.col(f"`{m}`"), F.lit(0)).alias("n"))
        for m in months])))
    out = long.withColumn("month_name", month_abbr(F.col("month")))
    return conform(out, "year_added bigint, month int, month_name string, n bigint")


TOP_TAGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM titles),
items AS (
  SELECT 'listed_in' AS field, show_id, trim(unnest(string_split(listed_in, ','))) AS item FROM d
  UNION ALL
  SELECT 'country', show_id, trim(unnest(string_split(country, ','))) FROM d),
c AS (SELECT field, item, count(*) AS n FROM (SELECT DISTINCT field, show_id, item FROM items
      WHERE item <> '') GROUP BY ALL),
r AS (SELECT field, item, n, row_number() OVER (PARTITION BY field ORDER BY n DESC, item) AS rank
      FROM c)
SELECT field, rank::INT AS rank, item, n::BIGINT AS n FROM r WHERE rank <= 12
"""


def tag_counts(df: DataFrame, fields, sep: str = ",") -> DataFrame:
    """``(field, item, n)``: number of rows carrying each trimmed item of each field."""
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.array_distinct(split_items(F.col(f), sep))
                 .alias("items")) for f in fields])))
    items = stacked.select("field", F.explode("items").alias("item"))
    return items.groupBy("field", "item").agg(F.count(F.lit(1)).alias("n"))


def top_tags(spark: SparkSession, folder: str, k: int = 12) -> DataFrame:
    """The ``k`` most frequent genre tags and countries after splitting on commas."""
    counts = tag_counts(distinct_titles(spark, folder), ["listed_in", "country"])
    # Distributed top-k per field: Spark plans rank filters with a window group limit.
    w = Window.partitionBy("field").orderBy(F.desc("n"), F.asc("item"))
    out = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return conform(out, "field string, rank int, item string, n bigint")


CATALOG_REPORT_JOB_SQL = f"""
WITH c AS ({CATALOG_CLEANING_JOB_SQL}),
tags AS (SELECT trim(unnest(string_split(listed_in, ', '))) AS tag FROM c)
SELECT count(*)::BIGINT AS titles,
       100.0 * count(*) FILTER (WHERE type = 'Movie') / count(*) AS movie_share_pct,
       (SELECT country FROM c WHERE country IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1
        LIMIT 1) AS top_country,
       (SELECT tag FROM tags WHERE tag IS NOT NULL AND tag <> '' GROUP BY 1
        ORDER BY count(*) DESC, 1 LIMIT 1) AS top_tag,
       (SELECT rating FROM c WHERE rating IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1
        LIMIT 1) AS top_rating,
       (SELECT year_added FROM c WHERE year_added >= 2010 GROUP BY 1 ORDER BY count(*) DESC, 1
        LIMIT 1) AS peak_year_added,
       (SELECT quantile_cont(duration_value, 0.5) FROM c
        WHERE type = 'Movie' AND duration_value IS NOT NULL) AS median_movie_minutes
FROM c
"""


def catalog_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-row headline facts of the cleaned catalogue.

    Movie share, most frequent country, tag and rating, peak year added from 2010, and the
    exact median movie length; every 'most frequent' ties to the smallest value.
    """
    # Cleaned once; each fact reads the result.
    cat = materialize(cleaned(spark, folder).select(
        "type", "country", "listed_in", "rating", "year_added", "duration_value"))
    tags = cat.select(F.explode(F.filter(F.transform(F.split(F.col("listed_in"), ", "), F.trim),
                                         lambda s: s != "")).alias("tag"))

    def top_of(df, col):
        return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.min_by(col, F.struct((-F.col("n")).alias("k"), F.col(col))).alias(col))
                .first()[0])

    head = cat.agg(F.count(F.lit(1)).alias("titles"),
                   F.count_if(F.col("type") == "Movie").alias("movies")).first()
    peak = top_of(cat.where(F.col("year_added") >= 2010), "year_added")
    movies = cat.where(F.col("type") == "Movie")
    med = exact_quantiles(movies, ["duration_value"], [0.5]).first()
    facts = [(head["titles"],
              100.0 * head["movies"] / head["titles"] if head["titles"] else None,
              top_of(cat, "country"), top_of(tags, "tag"), top_of(cat, "rating"), peak,
              med["value"] if med else None)]
    out = spark.createDataFrame(facts, "titles bigint, movie_share_pct double, "
                                       "top_country string, top_tag string, top_rating string, "
                                       "peak_year_added bigint, median_movie_minutes double")
    return out


# --------------------------------------------------------------------------- profiling

TABLE_OVERVIEW_SQL = """
SELECT position::INT AS position, column_name, spark_type, rows::BIGINT AS rows,
       columns::INT AS columns, missing_cells::BIGINT AS missing_cells
FROM (VALUES (1, 'show_id', 'string'), (2, 'type', 'string'), (3, 'title', 'string'),
             (4, 'director', 'string'), (5, 'cast_members', 'string'), (6, 'country', 'string'),
             (7, 'date_added', 'string'), (8, 'release_year', 'bigint'), (9, 'rating', 'string'),
             (10, 'duration', 'string'), (11, 'listed_in', 'string'),
             (12, 'description', 'string')) s(position, column_name, spark_type),
     (SELECT count(*) AS rows, 12 AS columns,
             sum((show_id IS NULL)::INT + (type IS NULL)::INT + (title IS NULL)::INT
                 + (director IS NULL)::INT + (cast_members IS NULL)::INT
                 + (country IS NULL)::INT + (date_added IS NULL)::INT
                 + (release_year IS NULL)::INT + (rating IS NULL)::INT
                 + (duration IS NULL)::INT + (listed_in IS NULL)::INT
                 + (description IS NULL)::INT) AS missing_cells FROM titles)
"""


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and missing cells of the catalogue with each column's type."""
    out = profile.overview(load(spark, folder))
    return conform(out, "position int, column_name string, spark_type string, rows bigint, "
                        "columns int, missing_cells bigint")


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count and percent of rows of every catalogue column that has NULLs."""
    out = profile.missing_report(load(spark, folder))
    return conform(out, "column_name string, missing bigint, missing_pct double")


def describe_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct count, top value, its share and NULL count of every text column."""
    out = profile.describe_categorical(load(spark, folder))
    return conform(out, "column_name string, distinct_values bigint, top_value string, "
                        "top_pct double, missing bigint")


VALUE_COUNTS_SQL = """
WITH c AS (SELECT rating, count(*) AS n FROM titles WHERE rating IS NOT NULL GROUP BY 1)
SELECT rating, n::BIGINT AS n, 100.0 * n / sum(n) OVER () AS share_pct,
       (row_number() OVER (ORDER BY n DESC, rating))::INT AS rank
FROM c
"""


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency, share and rank of each rating value as stored."""
    out = profile.value_counts(load(spark, folder), "rating").withColumnRenamed("value", "rating")
    return conform(out, "rating string, n bigint, share_pct double, rank int")


MISSING_REPORT_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT "
    f"AS missing, 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing_pct "
    f"FROM titles) WHERE missing > 0"
    for c in ["show_id", "type", "title", "director", "cast_members", "country", "date_added",
              "release_year", "rating", "duration", "listed_in", "description"])

_TEXT_COLUMNS = ["show_id", "type", "title", "director", "cast_members", "country", "date_added",
                 "rating", "duration", "listed_in", "description"]

DESCRIBE_CATEGORICAL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT count(DISTINCT {c}) FROM titles)::BIGINT AS distinct_values, "
    f"(SELECT {c} FROM titles WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_value, "
    f"100.0 * (SELECT count(*) FROM titles WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
    f" / (SELECT count({c}) FROM titles) AS top_pct, "
    f"(SELECT count(*) FROM titles WHERE {c} IS NULL)::BIGINT AS missing"
    for c in _TEXT_COLUMNS)
