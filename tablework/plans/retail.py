"""Retail sales jobs over ``retail_orders``: ingest, reports, summaries and exports.

Common preparation: exact repeated rows are removed with a map-side combined
``dropDuplicates``; categories are trimmed and matched to their canonical spelling; money is
summed in fixed point so totals do not depend on partitioning. Every report groups on its own
keys; the largest accounts hold a tenth of the lines, which partial aggregation absorbs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.columns import conform, ratio_pct, seeded_hash
from tablework.functions.retail import canonical_category, money_sum
from tablework.operators import clean, longseries, profile
from tablework.operators.quantiles import approx_quantiles
from tablework.session import materialize, scratch_path
from tablework.sources.csv import read_csv, write_csv
from tablework.sources.tables import read_table

TABLE = "retail_orders"


def load(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines as loaded, with the declared schema."""
    return read_table(spark, folder, TABLE)


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with exact repeats removed and the category normalised.

    Lines that share a ``row_id`` are copies of one line, so one row per ``row_id`` is kept.
    """
    df = clean.drop_copies(load(spark, folder), ["row_id"])
    return df.withColumn("category", canonical_category(F.col("category")))


# --------------------------------------------------------------------------- cleaning

EXACT_DEDUPE_SQL = "SELECT DISTINCT * FROM retail_orders"


def exact_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order line once (rows equal in every column, NULL equal to NULL)."""
    return clean.dedupe(load(spark, folder))


def order_lines_ingest(spark: SparkSession, folder: str,
                       output_dir: str | None = None) -> DataFrame:
    """Clean line table: one row per row_id, canonical category, bad rows quarantined.

    A line is bad when sales or profit is NULL, it ships before it was ordered, or its
    discount lies outside 0..1. Bad lines are written to ``<output>/quarantine`` with a reason;
    good lines, with ``margin_pct`` and ``order_month``, to ``<output>/lines``.
    """
    out_dir = output_dir or scratch_path(spark, "order_lines")
    lines = distinct_lines(spark, folder)
    reason = (F.when(F.col("sales").isNull(), "sales missing")
              .when(F.col("profit").isNull(), "profit missing")
              .when(F.col("ship_date") < F.col("order_date"), "ships before order")
              .when((F.col("discount") < 0) | (F.col("discount") > 1), "discount out of range"))
    tagged = lines.withColumn("reason", reason)
    tagged.where(F.col("reason").isNotNull()).write.parquet(
        os.path.join(out_dir, "quarantine"))
    good = tagged.where(F.col("reason").isNull()).withColumns({
        "margin_pct": ratio_pct(F.col("profit"), F.col("sales")),
        "order_month": F.trunc("order_date", "month"),
    })
    clean_lines = conform(good, ORDER_LINES_COLUMNS)
    path = os.path.join(out_dir, "lines")
    clean_lines.write.parquet(path)
    return spark.read.parquet(path)


ORDER_LINES_COLUMNS = (
    "row_id bigint, order_id string, order_date date, order_month date, ship_date date, "
    "ship_mode string, customer_id string, segment string, region string, product_id string, "
    "category string, sub_category string, sales double, quantity bigint, discount double, "
    "profit double, margin_pct double")

_CANON_SQL = ("CASE lower(trim(category)) WHEN 'furniture' THEN 'Furniture' "
              "WHEN 'office supplies' THEN 'Office Supplies' "
              "WHEN 'technology' THEN 'Technology' ELSE trim(category) END")

_LINES_SQL = (f"(SELECT * REPLACE ({_CANON_SQL} AS category) "
              "FROM (SELECT DISTINCT * FROM retail_orders))")

ORDER_LINES_INGEST_SQL = f"""
SELECT row_id, order_id, order_date, date_trunc('month', order_date)::DATE AS order_month,
       ship_date, ship_mode, customer_id, segment, region, product_id, category, sub_category,
       sales, quantity, discount, profit,
       CASE WHEN sales = 0 THEN NULL ELSE 100 * profit / sales END AS margin_pct
FROM {_LINES_SQL}
WHERE sales IS NOT NULL AND profit IS NOT NULL
  AND NOT coalesce(ship_date < order_date, FALSE)
  AND discount BETWEEN 0 AND 1
"""


# --------------------------------------------------------------------------- reports

MONTHLY_REVENUE_SQL = f"""
WITH m AS (
  SELECT date_trunc('month', order_date)::DATE AS month,
         sum(sales::DECIMAL(18,6))::DOUBLE AS sales
  FROM {_LINES_SQL} GROUP BY 1)
SELECT month, sales,
       avg(sales) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS smooth
FROM m
"""


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per observed month and its trailing three-month mean (partial windows allowed)."""
    lines = distinct_lines(spark, folder)
    months = lines.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        money_sum(F.col("sales")).alias("sales"))
    # One row per calendar month: ordering this aggregate in one task is cheap.
    w = Window.orderBy("month").rowsBetween(-2, 0)
    out = months.withColumn("smooth", F.avg("sales").over(w))
    return conform(out, "month date, sales double, smooth double")


PROFIT_BY_DIMENSION_SQL = f"""
WITH g AS (
  SELECT CASE WHEN GROUPING(sub_category) = 0 THEN 'sub_category'
              WHEN GROUPING(category) = 0 THEN 'category' ELSE 'region' END AS level,
         category, sub_category, region,
         sum(sales::DECIMAL(18,6))::DOUBLE AS sales, sum(profit::DECIMAL(18,6))::DOUBLE AS profit,
         sum(quantity) AS quantity
  FROM {_LINES_SQL}
  GROUP BY GROUPING SETS ((category), (category, sub_category), (region)))
SELECT level, category, sub_category, region, sales, profit, quantity::BIGINT AS quantity,
       CASE WHEN sales = 0 THEN NULL ELSE 100 * profit / sales END AS margin_pct,
       (row_number() OVER (PARTITION BY level ORDER BY profit DESC NULLS LAST,
                           category NULLS FIRST, sub_category NULLS FIRST,
                           region NULLS FIRST))::INT AS rank
FROM g
"""


def profit_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit, quantity and margin by category, category and sub-category, and region.

    All three levels come from one scan with grouping sets.
    """
    lines = distinct_lines(spark, folder)
    g = (lines.groupingSets([["category"], ["category", "sub_category"], ["region"]],
                            "category", "sub_category", "region")
         .agg(money_sum(F.col("sales")).alias("sales"), money_sum(F.col("profit")).alias("profit"),
              F.sum("quantity").alias("quantity"),
              F.grouping("category").alias("g_cat"), F.grouping("sub_category").alias("g_sub")))
    level = (F.when(F.col("g_sub") == 0, "sub_category").when(F.col("g_cat") == 0, "category")
             .otherwise("region"))
    g = g.withColumn("level", level)
    # Each level has one row per group member, so ranking within a level is a small sort.
    w = Window.partitionBy("level").orderBy(
        F.desc_nulls_last("profit"), F.asc_nulls_first("category"),
        F.asc_nulls_first("sub_category"), F.asc_nulls_first("region"))
    out = g.withColumns({"margin_pct": ratio_pct(F.col("profit"), F.col("sales")),
                         "rank": F.row_number().over(w)})
    return conform(out, "level string, category string, sub_category string, region string, "
                        "sales double, profit double, quantity bigint, margin_pct double, "
                        "rank int")


ANNUAL_TOTALS_SQL = f"""
WITH y AS (
  SELECT year(order_date)::INT AS year, sum(sales::DECIMAL(18,6))::DOUBLE AS sales,
         sum(profit::DECIMAL(18,6))::DOUBLE AS profit, count(DISTINCT order_id) AS orders
  FROM {_LINES_SQL} GROUP BY 1)
SELECT year, sales, profit, orders::BIGINT AS orders,
       CASE WHEN lag(year) OVER (ORDER BY year) = year - 1
            THEN 100 * (sales / lag(sales) OVER (ORDER BY year) - 1) END AS growth_pct
FROM y
"""


def annual_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit and distinct orders per order year, with growth on the previous year."""
    lines = distinct_lines(spark, folder)
    y = lines.groupBy(F.year("order_date").alias("year")).agg(
        money_sum(F.col("sales")).alias("sales"), money_sum(F.col("profit")).alias("profit"),
        F.count_distinct("order_id").alias("orders"))
    w = Window.orderBy("year")
    growth = F.when(F.lag("year").over(w) == F.col("year") - 1,
                    F.lit(100.0) * (F.try_divide(F.col("sales"), F.lag("sales").over(w)) - 1))
    out = y.withColumn("growth_pct", growth)
    return conform(out, "year int, sales double, profit double, orders bigint, growth_pct double")


SHARE_OF_SALES_SQL = f"""
WITH l AS (SELECT * FROM {_LINES_SQL}),
d AS (
  SELECT 'segment' AS dimension, segment AS member, sum(sales::DECIMAL(18,6))::DOUBLE AS sales
  FROM l GROUP BY segment
  UNION ALL
  SELECT 'category', category, sum(sales::DECIMAL(18,6))::DOUBLE FROM l GROUP BY category)
SELECT dimension, member, sales, 100 * sales / sum(sales) OVER (PARTITION BY dimension) AS share_pct
FROM d
"""


def share_of_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each segment's and category's percent of total sales."""
    lines = distinct_lines(spark, folder)
    stacked = lines.select(F.inline(F.array(
        F.struct(F.lit("segment").alias("dimension"), F.col("segment").alias("member"),
                 F.col("sales").alias("sales")),
        F.struct(F.lit("category").alias("dimension"), F.col("category").alias("member"),
                 F.col("sales").alias("sales")))))
    d = stacked.groupBy("dimension", "member").agg(money_sum(F.col("sales")).alias("sales"))
    w = Window.partitionBy("dimension")
    out = d.withColumn("share_pct", ratio_pct(F.col("sales"), F.sum("sales").over(w)))
    return conform(out, "dimension string, member string, sales double, share_pct double")


TOP_PRODUCTS_SQL = f"""
WITH p AS (
  SELECT product_id, any_value(product_name) AS product_name,
         sum(sales::DECIMAL(18,6))::DOUBLE AS sales, sum(profit::DECIMAL(18,6))::DOUBLE AS profit,
         sum(quantity)::BIGINT AS quantity
  FROM {_LINES_SQL} GROUP BY product_id)
SELECT (row_number() OVER (ORDER BY sales DESC NULLS LAST, product_id))::INT AS rank,
       product_id, product_name, sales, profit, quantity,
       CASE WHEN sales = 0 THEN NULL ELSE 100 * profit / sales END AS margin_pct
FROM p ORDER BY sales DESC NULLS LAST, product_id LIMIT 10
"""


def top_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest summed sales, with profit, quantity and margin."""
    lines = distinct_lines(spark, folder)
    p = lines.groupBy("product_id").agg(
        F.min("product_name").alias("product_name"),
        money_sum(F.col("sales")).alias("sales"), money_sum(F.col("profit")).alias("profit"),
        F.sum("quantity").alias("quantity"))
    # A top-k is the feature: Spark plans ``orderBy + limit`` as a per-partition top-k.
    top = p.orderBy(F.desc_nulls_last("sales"), "product_id").limit(k)
    w = Window.orderBy(F.desc_nulls_last("sales"), "product_id")
    out = top.withColumns({"rank": F.row_number().over(w),
                           "margin_pct": ratio_pct(F.col("profit"), F.col("sales"))})
    return conform(out, "rank int, product_id string, product_name string, sales double, "
                        "profit double, quantity bigint, margin_pct double")


MARGIN_VS_BENCHMARK_SQL = f"""
WITH s AS (
  SELECT sub_category,
         round_even(100 * sum(profit::DECIMAL(18,6))::DOUBLE / sum(sales::DECIMAL(18,6))::DOUBLE, 1)
           AS margin_pct
  FROM {_LINES_SQL} GROUP BY sub_category)
SELECT sub_category, margin_pct, avg(margin_pct) OVER () AS benchmark,
       margin_pct >= avg(margin_pct) OVER () AS at_or_above
FROM s
"""


def margin_vs_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Sub-category margins (rounded half-even to 1 dp) against their plain mean."""
    lines = distinct_lines(spark, folder)
    s = lines.groupBy("sub_category").agg(
        F.bround(ratio_pct(money_sum(F.col("profit")), money_sum(F.col("sales"))), 1)
        .alias("margin_pct"))
    # One row per sub-category: the benchmark window spans a tiny aggregate.
    w = Window.partitionBy()
    out = s.withColumn("benchmark", F.avg("margin_pct").over(w)).withColumn(
        "at_or_above", F.col("margin_pct") >= F.col("benchmark"))
    return conform(out, "sub_category string, margin_pct double, benchmark double, "
                        "at_or_above boolean")


SALES_SUMMARY_SQL = f"""
WITH l AS (SELECT * FROM {_LINES_SQL}),
m AS (SELECT date_trunc('month', order_date)::DATE AS month,
             sum(sales::DECIMAL(18,6))::DOUBLE AS s FROM l GROUP BY 1),
sc AS (SELECT sub_category, sum(profit::DECIMAL(18,6))::DOUBLE AS p FROM l GROUP BY 1),
rg AS (SELECT region, sum(profit::DECIMAL(18,6))::DOUBLE AS p FROM l
       WHERE region IS NOT NULL GROUP BY 1)
SELECT sum(sales::DECIMAL(18,6))::DOUBLE AS total_sales,
       sum(profit::DECIMAL(18,6))::DOUBLE AS total_profit,
       100 * sum(profit::DECIMAL(18,6))::DOUBLE / sum(sales::DECIMAL(18,6))::DOUBLE AS margin_pct,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       min(order_date) AS first_date, max(order_date) AS last_date,
       (SELECT month FROM m ORDER BY s DESC NULLS LAST, month LIMIT 1) AS peak_month,
       (SELECT sub_category FROM sc ORDER BY p DESC NULLS LAST, sub_category LIMIT 1)
         AS best_sub_category,
       (SELECT sub_category FROM sc ORDER BY p ASC NULLS LAST, sub_category LIMIT 1)
         AS worst_sub_category,
       (SELECT region FROM rg ORDER BY p DESC NULLS LAST, region LIMIT 1) AS best_region,
       (SELECT region FROM rg ORDER BY p ASC NULLS LAST, region LIMIT 1) AS worst_region
FROM l
"""


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary: totals, margin, orders, customers, date range, peak month, extremes.

    Two passes: one grand-total aggregate (with the two distinct counts), and one
    grouping-sets aggregate of plain sums for months, sub-categories and regions, which
    combines on the map side so its shuffle carries one row per group and task. A final
    aggregate over those few subtotal rows picks the peak and the best and worst members
    (ties to the earliest month or smallest name). Both results are single rows.
    """
    lines = distinct_lines(spark, folder).withColumn("month", F.trunc("order_date", "month"))
    totals = lines.agg(
        money_sum(F.col("sales")).alias("total_sales"),
        money_sum(F.col("profit")).alias("total_profit"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date")).first()
    g = (lines.groupingSets([["month"], ["sub_category"], ["region"]],
                            "month", "sub_category", "region")
         .agg(money_sum(F.col("sales")).alias("s"), money_sum(F.col("profit")).alias("p"),
              F.grouping_id().alias("gid")))
    is_month = (F.col("gid") == 3) & F.col("s").isNotNull()
    is_sub = (F.col("gid") == 5) & F.col("p").isNotNull()
    is_region = (F.col("gid") == 6) & F.col("region").isNotNull() & F.col("p").isNotNull()

    def pick(key, cond, order):
        return F.min_by(key, F.when(cond, F.struct(order.alias("m"), F.col(key))))

    picks = g.agg(
        pick("month", is_month, -F.col("s")).alias("peak_month"),
        pick("sub_category", is_sub, -F.col("p")).alias("best_sub_category"),
        pick("sub_category", is_sub, F.col("p")).alias("worst_sub_category"),
        pick("region", is_region, -F.col("p")).alias("best_region"),
        pick("region", is_region, F.col("p")).alias("worst_region")).first()
    sales, profit = totals["total_sales"], totals["total_profit"]
    margin = 100.0 * profit / sales if sales not in (None, 0) and profit is not None else None
    row = [(sales, profit, margin, totals["orders"], totals["customers"], totals["first_date"],
            totals["last_date"], picks["peak_month"], picks["best_sub_category"],
            picks["worst_sub_category"], picks["best_region"], picks["worst_region"])]
    return spark.createDataFrame(row, SALES_SUMMARY_COLUMNS)


SALES_SUMMARY_COLUMNS = (
    "total_sales double, total_profit double, margin_pct double, orders bigint, "
    "customers bigint, first_date date, last_date date, peak_month date, "
    "best_sub_category string, worst_sub_category string, best_region string, "
    "worst_region string")


SERIES_BY_POINT_SQL = """
SELECT ship_mode, segment, sum(quantity)::BIGINT AS quantity, count(*)::BIGINT AS rows
FROM retail_orders GROUP BY ship_mode, segment
"""


def series_by_point(spark: SparkSession, folder: str) -> DataFrame:
    """Total quantity and rows per ship mode (NULL as its own x) and segment."""
    df = load(spark, folder)
    out = df.groupBy("ship_mode", "segment").agg(F.sum("quantity").alias("quantity"),
                                                 F.count(F.lit(1)).alias("rows"))
    return conform(out, "ship_mode string, segment string, quantity bigint, rows bigint")


FACET_FILTER_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'none' AS setting, count(*) AS kept, count(*) AS total FROM retail_orders
  UNION ALL
  SELECT 'all_regions', count(*) FILTER (WHERE region IN ('Central', 'East', 'South', 'West')),
         count(*) FROM retail_orders
  UNION ALL
  SELECT 'west_discounted',
         count(*) FILTER (WHERE region = 'West' AND discount BETWEEN 0.1 AND 0.5), count(*)
  FROM retail_orders
  UNION ALL
  SELECT 'not_central', count(*) FILTER (WHERE region IS NULL OR region <> 'Central'), count(*)
  FROM retail_orders)
"""

REGIONS = ["Central", "East", "South", "West"]


def facet_filter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept and total rows for several facet settings, all counted in one pass."""
    df = load(spark, folder)
    settings = {
        "none": profile.facet_predicate(),
        "all_regions": profile.facet_predicate(values={"region": REGIONS}),
        "west_discounted": profile.facet_predicate(values={"region": ["West"]},
                                                   ranges={"discount": (0.1, 0.5)}),
        "not_central": profile.facet_predicate(exclude={"region": ["Central"]}),
    }
    wide = df.agg(F.count(F.lit(1)).alias("total"),
                  *[F.count_if(p).alias(f"k_{i}") for i, p in enumerate(settings.values())])
    out = wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("setting"), F.col(f"k_{i}").alias("kept"),
                 F.col("total").alias("total"))
        for i, name in enumerate(settings)])))
    return conform(out, "setting string, kept bigint, total bigint")


CUSTOMER_ORDER_STATS_SQL = f"""
WITH c AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
         sum(sales::DECIMAL(18,6))::DOUBLE AS sales, sum(profit::DECIMAL(18,6))::DOUBLE AS profit,
         min(order_date) AS first_order, max(order_date) AS last_order
  FROM {_LINES_SQL} GROUP BY customer_id)
SELECT customer_id, orders::BIGINT AS orders, lines::BIGINT AS lines, sales, profit,
       first_order, last_order,
       100 * sales / (SELECT sum(sales::DECIMAL(18,6))::DOUBLE FROM {_LINES_SQL}) AS share_pct
FROM c
"""


def customer_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: distinct orders, lines, sales, profit, first and last order, sales share.

    One account holds about a tenth of all lines. The distinct-order count is planned as a
    two-level aggregate (first on ``(customer, order)``, which spreads the hot account over
    many tasks, then per customer with map-side partial counts), and the grand total is
    the sum over customers, applied as a literal, so no task ever holds the hot account's lines.
    """
    lines = distinct_lines(spark, folder)
    c = materialize(lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        money_sum(F.col("sales")).alias("sales"), money_sum(F.col("profit")).alias("profit"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order")))
    total = c.agg(money_sum(F.col("sales"))).first()[0]
    out = c.withColumn("share_pct", ratio_pct(F.col("sales"), F.lit(total)))
    return conform(out, "customer_id string, orders bigint, lines bigint, sales double, "
                        "profit double, first_order date, last_order date, share_pct double")


PAIR_BIN_COUNTS_SQL = f"""
WITH l AS (SELECT * FROM {_LINES_SQL} WHERE discount IS NOT NULL AND profit IS NOT NULL),
r AS (SELECT min(discount) AS x0, max(discount) AS x1, min(profit) AS y0, max(profit) AS y1
      FROM l)
SELECT category,
       least(greatest(floor((discount - x0) / ((x1 - x0) / 20)), 0), 19)::INT AS bx,
       least(greatest(floor((profit - y0) / ((y1 - y0) / 20)), 0), 19)::INT AS "by",
       count(*)::BIGINT AS count
FROM l, r GROUP BY ALL
"""


def _bin_index(x, lo, hi, bins: int):
    """Equal-width, left-closed bin of ``x`` over [lo, hi], the last bin closed on the right."""
    width = (hi - lo) / bins
    raw = F.floor((x - lo) / width)
    idx = F.when(width == 0, F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)),
                                                          F.lit(bins - 1)))
    return idx.cast("int")


def pair_bin_counts(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """2-D equal-width bin counts of discount against profit per category."""
    lines = distinct_lines(spark, folder).where(
        F.col("discount").isNotNull() & F.col("profit").isNotNull())
    r = lines.agg(F.min("discount").alias("x0"), F.max("discount").alias("x1"),
                  F.min("profit").alias("y0"), F.max("profit").alias("y1")).first()
    if r["x0"] is None:
        return conform(lines.limit(0).select(
            "category", F.lit(0).alias("bx"), F.lit(0).alias("by"), F.lit(0).alias("count")),
            PAIR_COLUMNS)
    binned = lines.select(
        "category",
        _bin_index(F.col("discount"), F.lit(r["x0"]), F.lit(r["x1"]), bins).alias("bx"),
        _bin_index(F.col("profit"), F.lit(r["y0"]), F.lit(r["y1"]), bins).alias("by"))
    out = binned.groupBy("category", "bx", "by").agg(F.count(F.lit(1)).alias("count"))
    return conform(out, PAIR_COLUMNS)


PAIR_COLUMNS = "category string, bx int, by int, count bigint"


# --------------------------------------------------------------------------- profiling

def auto_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of the order table: shape, missing cells, skew and top values."""
    out = profile.auto_insights(load(spark, folder))
    return conform(out, "kind string, column_name string, label string, value double")


def facet_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Filter choices of the order table."""
    out = profile.facet_domains(load(spark, folder))
    return conform(out, "column_name string, facet string, value string, lo double, hi double")


FACET_DOMAINS_SQL = """
WITH v AS (
  SELECT 'order_id' AS column_name, order_id AS value FROM retail_orders
  UNION ALL SELECT 'ship_mode', ship_mode FROM retail_orders
  UNION ALL SELECT 'customer_id', customer_id FROM retail_orders
  UNION ALL SELECT 'customer_name', customer_name FROM retail_orders),
card AS (SELECT column_name, count(DISTINCT value) AS d FROM v GROUP BY 1)
SELECT column_name, 'values' AS facet, value, NULL::DOUBLE AS lo, NULL::DOUBLE AS hi
FROM (SELECT DISTINCT column_name, value FROM v WHERE value IS NOT NULL)
WHERE column_name IN (SELECT column_name FROM card WHERE d <= 30)
UNION ALL
SELECT * FROM (
  SELECT 'row_id' AS column_name, 'range' AS facet, NULL AS value, min(row_id)::DOUBLE AS lo,
         max(row_id)::DOUBLE AS hi FROM retail_orders
  UNION ALL SELECT 'sales', 'range', NULL, min(sales), max(sales) FROM retail_orders
  UNION ALL SELECT 'quantity', 'range', NULL, min(quantity)::DOUBLE, max(quantity)::DOUBLE
  FROM retail_orders) WHERE lo <> hi
"""


def table_profile_job(spark: SparkSession, folder: str,
                      output_dir: str | None = None) -> DataFrame:
    """Automatic profile of the order table, one row per column, written as a report."""
    out = conform(profile.table_profile(load(spark, folder)), TABLE_PROFILE_COLUMNS)
    path = output_dir or scratch_path(spark, "table_profile")
    out.write.parquet(path)
    return spark.read.parquet(path)


TABLE_PROFILE_COLUMNS = (
    "column_name string, kind string, missing bigint, non_null bigint, distinct_values bigint, "
    "mean double, median double, skew double, top_value string, top_pct double")


def explorer_session(spark: SparkSession, folder: str,
                     output_dir: str | None = None) -> DataFrame:
    """Explore the order table: median null policy, region and discount facets, key figures.

    The policy is applied before any filter; the kept rows are exported as UTF-8 CSV with a
    header. Returns per numeric column the kept and total rows, mean and exact median.
    """
    df = load(spark, folder)
    # Only these two have missing numbers; whole numbers stay whole in the export.
    filled = clean.fill_with(df, clean.median_values(df, ["sales", "profit"]))
    cond = profile.facet_predicate(values={"region": ["East", "West"]},
                                   ranges={"discount": (0.0, 0.3)})
    kept = filled.where(cond)
    export = output_dir or scratch_path(spark, "explorer_export")
    write_csv(kept, export)
    nums = [c for c in ("row_id", "sales", "quantity", "discount", "profit")]
    # Both row counts in one pass: the policy neither adds nor removes rows here.
    counts = filled.agg(F.count(F.lit(1)).alias("total"),
                        F.count_if(F.coalesce(cond, F.lit(False))).alias("kept")).first()
    total, kept_rows = counts["total"], counts["kept"]
    stats = profile.kpis(kept, nums)
    out = stats.select("column_name", F.lit(kept_rows).alias("kept_rows"),
                       F.lit(total).alias("total_rows"), F.col("mean").alias("mean_value"),
                       F.col("median").alias("median_value"))
    return conform(out, "column_name string, kept_rows bigint, total_rows bigint, "
                        "mean_value double, median_value double")


# --------------------------------------------------------------------------- the standard report

def _level(name: str, member) -> object:
    return F.struct(F.lit(name).alias("level"), member.alias("member"))


def sales_report(lines: DataFrame, top_k: int = 10) -> DataFrame:
    """Long report ``(level, member, sales, profit, quantity, margin_pct)`` over clean lines.

    Levels: total, category, sub_category ('Category / Sub'), region, month ('YYYY-MM') and
    the ``top_k`` products by sales. NULL measures count as 0.
    """
    base = lines.select(
        "category", "sub_category", "region", "product_name",
        F.date_format("order_date", "yyyy-MM").alias("month"),
        F.coalesce(F.col("sales"), F.lit(0.0)).alias("sales"),
        F.coalesce(F.col("profit"), F.lit(0.0)).alias("profit"),
        F.coalesce(F.col("quantity"), F.lit(0)).alias("quantity"))
    stacked = base.select(
        "sales", "profit", "quantity",
        F.inline(F.array(
            F.struct(F.lit("total").alias("level"), F.lit("all").alias("member")),
            _level("category", F.col("category")),
            _level("sub_category", F.concat_ws(" / ", F.col("category"), F.col("sub_category"))),
            _level("region", F.col("region")),
            _level("month", F.col("month")),
            _level("product", F.col("product_name")))))
    # One row per level member; both the product top-k and the other levels read it, so it
    # is computed once instead of scanning the order lines twice.
    agg = materialize(stacked.groupBy("level", "member").agg(
        money_sum(F.col("sales")).alias("sales"), money_sum(F.col("profit")).alias("profit"),
        F.sum("quantity").alias("quantity")))
    products = agg.where(F.col("level") == "product")
    top = products.orderBy(F.desc("sales"), F.asc("member")).limit(top_k)
    rest = agg.where(F.col("level") != "product")
    out = rest.unionByName(top).withColumn(
        "margin_pct", ratio_pct(F.col("profit"), F.col("sales")))
    return conform(out, SALES_REPORT_COLUMNS)


SALES_REPORT_COLUMNS = ("level string, member string, sales double, profit double, "
                        "quantity bigint, margin_pct double")


def sales_report_job(spark: SparkSession, folder: str,
                     output_dir: str | None = None) -> DataFrame:
    """Read and de-duplicate order lines, build the standard report and write it."""
    report = sales_report(distinct_lines(spark, folder))
    path = output_dir or scratch_path(spark, "sales_report")
    report.write.parquet(path)
    return spark.read.parquet(path)


SALES_REPORT_JOB_SQL = f"""
WITH l AS (SELECT category, sub_category, region, product_name,
                  strftime(order_date, '%Y-%m') AS month,
                  coalesce(sales, 0)::DECIMAL(18,6) AS sales,
                  coalesce(profit, 0)::DECIMAL(18,6) AS profit, coalesce(quantity, 0) AS quantity
           FROM {_LINES_SQL}),
s AS (
  SELECT 'total' AS level, 'all' AS member, sum(sales) AS sales, sum(profit) AS profit,
         sum(quantity) AS quantity FROM l
  UNION ALL SELECT 'category', category, sum(sales), sum(profit), sum(quantity) FROM l GROUP BY 2
  UNION ALL SELECT 'sub_category', concat_ws(' / ', category, sub_category), sum(sales),
         sum(profit), sum(quantity) FROM l GROUP BY 2
  UNION ALL SELECT 'region', region, sum(sales), sum(profit), sum(quantity) FROM l GROUP BY 2
  UNION ALL SELECT 'month', month, sum(sales), sum(profit), sum(quantity) FROM l GROUP BY 2
  UNION ALL SELECT * FROM (
    SELECT 'product', product_name, sum(sales), sum(profit), sum(quantity) FROM l GROUP BY 2
    ORDER BY 3 DESC, 2 LIMIT 10))
SELECT level, member, sales::DOUBLE AS sales, profit::DOUBLE AS profit,
       quantity::BIGINT AS quantity,
       CASE WHEN sales = 0 THEN NULL ELSE 100 * profit::DOUBLE / sales::DOUBLE END AS margin_pct
FROM s
"""


# --------------------------------------------------------------------------- large-table tools

def approx_quantile_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch quartiles and 99.5th percentile of the money and quantity measures."""
    df = load(spark, folder)
    out = approx_quantiles(df, ["sales", "profit", "quantity", "discount"],
                           [0.25, 0.5, 0.75, 0.995])
    return conform(out.withColumnRenamed("column_name", "measure"),
                   "measure string, q double, value double")


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimates of distinct customers, products and orders per month."""
    df = load(spark, folder)
    out = df.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", 0.01).alias("customers"),
        F.approx_count_distinct("product_id", 0.01).alias("products"),
        F.approx_count_distinct("order_id", 0.01).alias("orders"))
    return conform(out, "month date, customers bigint, products bigint, orders bigint")


SEEDED_ROW_SAMPLE_COLUMNS = "row_id bigint, sales double, profit double"


def seeded_row_sample(spark: SparkSession, folder: str, n: int = 3000,
                      seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct lines chosen by a seeded hash of ``row_id``.

    The choice depends on the seed and the data only: rows are ordered by
    ``(hash(seed, row_id), row_id)`` and the first ``n`` kept, planned as a distributed top-k.
    """
    lines = clean.drop_copies(load(spark, folder), ["row_id"])
    h = seeded_hash(seed, F.col("row_id"))
    picked = lines.withColumn("_h", h).orderBy("_h", "row_id", "sales", "profit").limit(n)
    return conform(picked, SEEDED_ROW_SAMPLE_COLUMNS)


FILTERED_CSV_EXPORT_COLUMNS = ("row_id bigint, order_id string, customer_name string, "
                               "product_name string, sales double")


def filtered_csv_export(spark: SparkSession, folder: str,
                        output_dir: str | None = None) -> DataFrame:
    """Write West-region lines as one UTF-8 CSV folder with a header, then read it back."""
    df = load(spark, folder).where(F.col("region") == "West")
    cols = conform(df, FILTERED_CSV_EXPORT_COLUMNS)
    path = output_dir or scratch_path(spark, "west_lines_csv")
    write_csv(cols, path)
    return read_csv(spark, path, schema=FILTERED_CSV_EXPORT_COLUMNS)


def _skew_sql(c: str) -> str:
    return (f"SELECT 'skew' AS kind, '{c}' AS column_name, "
            f"CASE WHEN count({c}) < 3 THEN NULL WHEN stddev_pop({c}) = 0 THEN 'symmetric' "
            f"WHEN skewness({c}) > 0.5 THEN 'right-skewed' WHEN skewness({c}) < -0.5 "
            f"THEN 'left-skewed' ELSE 'symmetric' END AS label, "
            f"CASE WHEN count({c}) < 3 THEN NULL WHEN stddev_pop({c}) = 0 THEN 0 "
            f"ELSE skewness({c}) END AS value FROM retail_orders")


def _top_sql(c: str) -> str:
    return (f"SELECT * FROM (SELECT 'top' AS kind, '{c}' AS column_name, {c} AS label, "
            f"100.0 * count(*) / (SELECT count({c}) FROM retail_orders) AS value "
            f"FROM retail_orders WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1)")


AUTO_INSIGHTS_SQL = " UNION ALL ".join([
    "SELECT 'shape' AS kind, NULL AS column_name, 'rows' AS label, count(*)::DOUBLE AS value "
    "FROM retail_orders",
    "SELECT 'shape', NULL, 'columns', 18.0",
    "SELECT 'missing', NULL, 'cells', sum((row_id IS NULL)::INT + (order_id IS NULL)::INT "
    "+ (order_date IS NULL)::INT + (ship_date IS NULL)::INT + (ship_mode IS NULL)::INT "
    "+ (customer_id IS NULL)::INT + (customer_name IS NULL)::INT + (segment IS NULL)::INT "
    "+ (region IS NULL)::INT + (product_id IS NULL)::INT + (category IS NULL)::INT "
    "+ (sub_category IS NULL)::INT + (product_name IS NULL)::INT + (sales IS NULL)::INT "
    "+ (quantity IS NULL)::INT + (discount IS NULL)::INT + (profit IS NULL)::INT "
    "+ (loaded_at IS NULL)::INT)::DOUBLE FROM retail_orders",
    _skew_sql("row_id"), _skew_sql("sales"), _skew_sql("quantity"),
    _top_sql("order_id"), _top_sql("ship_mode")])

_NUMERIC = ["row_id", "sales", "quantity", "discount", "profit"]

EXPLORER_SESSION_SQL = (
    "WITH m AS (SELECT " + ", ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in _NUMERIC)
    + " FROM retail_orders), "
    "f AS (SELECT r.region, " + ", ".join(f"coalesce(r.{c}, m.{c}) AS {c}" for c in _NUMERIC)
    + " FROM retail_orders r, m), "
    "k AS (SELECT * FROM f WHERE region IN ('East', 'West') AND discount BETWEEN 0 AND 0.3) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, (SELECT count(*) FROM k)::BIGINT AS kept_rows, "
        f"(SELECT count(*) FROM retail_orders)::BIGINT AS total_rows, avg({c}) AS mean_value, "
        f"quantile_cont({c}, 0.5) AS median_value FROM k" for c in _NUMERIC))

SEEDED_ROW_SAMPLE_SQL = """
SELECT row_id, sales, profit FROM (SELECT DISTINCT * FROM retail_orders)
ORDER BY ('0x' || substr(md5('42:' || row_id::VARCHAR), 1, 8))::BIGINT, row_id LIMIT 3000
"""

FILTERED_CSV_EXPORT_SQL = """
SELECT row_id, order_id, customer_name, product_name, sales FROM retail_orders WHERE region = 'West'
"""


# --------------------------------------------------------------------------- cohorts, fact sheet

CUSTOMER_COHORTS_SQL = """
WITH l AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS m, sales
           FROM (SELECT DISTINCT * FROM retail_orders)),
f AS (SELECT customer_id, min(m) AS c FROM l GROUP BY 1),
s AS (SELECT c, count(*) AS size FROM f GROUP BY 1)
SELECT c AS cohort_month, date_diff('month', c, m)::INT AS months_since,
       count(DISTINCT l.customer_id)::BIGINT AS customers, any_value(size)::BIGINT AS cohort_size,
       100.0 * count(DISTINCT l.customer_id) / any_value(size) AS retention_pct, sum(sales) AS sales
FROM l JOIN f USING (customer_id) JOIN s USING (c) GROUP BY c, m
"""


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each first-order month's customers order again later, and their sales.

    Lines are summed per customer and month first, so an account that holds much of the table is
    a few rows when its first month is looked up.
    """
    monthly = distinct_lines(spark, folder).groupBy(
        "customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum(F.col("sales").cast("decimal(28,10)")).alias("sales"))
    marked = monthly.withColumn("cohort_month", F.min("month").over(
        Window.partitionBy("customer_id")))
    since = (F.months_between("month", "cohort_month")).cast("int")
    counts = marked.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("sales").cast("double").alias("sales"))
    # Every customer of a cohort has lines in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    out = counts.withColumn("cohort_size", size).withColumn(
        "retention_pct", 100.0 * F.col("customers") / F.col("cohort_size"))
    return conform(out, "cohort_month date, months_since int, customers bigint, "
                        "cohort_size bigint, retention_pct double, sales double")


def sales_fact_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The retail summary as ten labelled lines with money, percents and counts for reading.

    One total row and one row of best and worst members reach the driver, which words them. A
    line with an undefined value has no text.
    """
    lines = distinct_lines(spark, folder).withColumn("month", F.trunc("order_date", "month"))
    total = lines.agg(money_sum(F.col("sales")), money_sum(F.col("profit")),
                      F.count_distinct("order_id"), F.min("order_date"),
                      F.max("order_date")).first()
    groups = (lines.groupingSets([["month"], ["sub_category"], ["region"]],
                                 "month", "sub_category", "region")
              .agg(money_sum(F.col("sales")).alias("s"), money_sum(F.col("profit")).alias("p"),
                   F.grouping_id().alias("gid")))

    def pick(key: str, group: int, order: Column, by: str) -> Column:
        known = (F.col("gid") == group) & F.col(key).isNotNull() & F.col(by).isNotNull()
        return F.min_by(F.struct(F.col(key).alias("name"), "s", "p"),
                        F.when(known, F.struct(order.alias("o"), F.col(key))))

    peak, best, worst, first, last = groups.agg(
        pick("month", 3, -F.col("s"), "s"), pick("sub_category", 5, -F.col("p"), "p"),
        pick("sub_category", 5, F.col("p"), "p"), pick("region", 6, -F.col("p"), "p"),
        pick("region", 6, F.col("p"), "p")).first()
    sales, profit, orders, start, end = total

    def money(x: float | None) -> str | None:
        return None if x is None else f"${x:,.0f}"

    def percent(part: float | None, whole: float | None, digits: int) -> str | None:
        return f"{100 * part / whole:.{digits}f}%" if whole and part is not None else None

    def region(r: Row | None) -> str | None:
        margin = r and percent(r["p"], r["s"], 1)
        return f"{r['name']} (Profit {money(r['p'])}, Margin {margin})" if margin else None

    rows = [
        ("Total Revenue", money(sales)), ("Total Profit", money(profit)),
        ("Overall Margin", percent(profit, sales, 2)), ("Total Orders", f"{orders:,}"),
        ("Date Range", start and f"{start} \u2192 {end}"),
        ("Peak revenue month", peak and f"{peak['name']:%Y-%m} ({money(peak['s'])})"),
        ("Best sub-category", best and f"{best['name']} ({money(best['p'])})"),
        ("Worst sub-category", worst and f"{worst['name']} ({money(worst['p'])})"),
        ("Best region", region(first)), ("Lagging region", region(last))]
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)],
                                 "position int, label string, text string")


# --------------------------------------------------------------------------- ledger

SALES_LEDGER_SQL = """
WITH d AS (SELECT DISTINCT row_id, loaded_at, coalesce(sales, 0) AS amount FROM retail_orders),
n AS (SELECT *, row_number() OVER w AS entry, sum(amount) OVER w AS balance,
             avg(amount) OVER (ORDER BY loaded_at, row_id ROWS 999 PRECEDING) AS mean
      FROM d WINDOW w AS (ORDER BY loaded_at, row_id ROWS UNBOUNDED PRECEDING))
SELECT row_id, entry, loaded_at, amount, balance,
       max(balance) OVER (ORDER BY entry ROWS UNBOUNDED PRECEDING) AS high_balance,
       CASE WHEN entry >= 1000 THEN mean END AS mean_1000
FROM n
"""


def sales_ledger(spark: SparkSession, folder: str,
                 part_rows: int = longseries.PART_ROWS) -> DataFrame:
    """All order lines as one series in order of loading: entry, balance, its high, trailing mean.

    The series isn't split by any column, so it is cut into parts of consecutive entries.
    """
    lines = clean.drop_copies(load(spark, folder), ["row_id"]).select(
        "row_id", "loaded_at", F.coalesce("sales", F.lit(0.0)).alias("amount"))
    parts = longseries.in_parts(lines, [F.col("loaded_at"), F.col("row_id")], 999, part_rows)
    parts = parts.withColumn("mean_1000", longseries.trailing_mean("amount", 1000))
    out = longseries.with_running_sum(parts, "amount", "balance", "high_balance").where("_own")
    return conform(out, "row_id bigint, entry bigint, loaded_at timestamp_ntz, amount double, "
                        "balance double, high_balance double, mean_1000 double")
