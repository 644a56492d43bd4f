"""Daily price jobs over ``daily_prices``: repair, indicators, resampling, seasonality,
reports and forecasts for every ticker at once.

Preparation shared by all jobs: exact repeated rows are removed, then each ticker's prices
are filled forward in date order and leading gaps backward. All indicators are evaluated on
one ``partitionBy(ticker).orderBy(trade_date)`` window, i.e. one shuffle and one sort.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.columns import conform
from tablework.functions.dates import next_weekdays
from tablework.operators import clean
from tablework.operators import timeseries as ts
from tablework.session import materialize, scratch_path
from tablework.sources.tables import read_table

TABLE = "daily_prices"
KEYS = ["ticker"]
T = "trade_date"
PRICES = ["open", "high", "low", "close"]


def load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Price rows with exact repeats removed: rows sharing ticker and day are copies."""
    return clean.drop_copies(load(spark, folder), KEYS + [T])


def filled(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with every price filled forward, then backward, per ticker."""
    return ts.fill_gaps(sessions(spark, folder), KEYS, T, PRICES)


def indicators(df: DataFrame) -> DataFrame:
    """Add returns, moving averages, volatility, bands and growth to filled sessions."""
    out = df.withColumns({
        "ret_pct": ts.pct_change("close", KEYS, T),
        "diff": ts.difference("close", KEYS, T),
        "ma7": ts.moving_average("close", KEYS, T, 7),
        "ma30": ts.moving_average("close", KEYS, T, 30),
        "ma90": ts.moving_average("close", KEYS, T, 90),
        "ma200": ts.moving_average("close", KEYS, T, 200),
        "sd30": ts.rolling_std("close", KEYS, T, 30, need_values=False),
        "cum_return": ts.growth("close", KEYS, T),
    })
    return out.withColumns({
        "up": F.coalesce(F.col("ret_pct") > 0, F.lit(False)),
        "vol30": ts.rolling_std("ret_pct", KEYS, T, 30),
        "upper": F.col("ma30") + 2 * F.col("sd30"),
        "lower": F.col("ma30") - 2 * F.col("sd30"),
    })


# SQL form of the preparation, shared by the checks below.
_FILLED_SQL = """
(SELECT ticker, trade_date, volume,
        coalesce(open, last_value(open IGNORE NULLS) OVER w, first_value(open IGNORE NULLS) OVER a) AS open,
        coalesce(high, last_value(high IGNORE NULLS) OVER w, first_value(high IGNORE NULLS) OVER a) AS high,
        coalesce(low, last_value(low IGNORE NULLS) OVER w, first_value(low IGNORE NULLS) OVER a) AS low,
        coalesce(close, last_value(close IGNORE NULLS) OVER w, first_value(close IGNORE NULLS) OVER a) AS close,
        close IS NULL AS was_null
 FROM (SELECT DISTINCT * FROM daily_prices)
 WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        a AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
"""

_IND_SQL = f"""
(SELECT *, coalesce(ret_pct > 0, FALSE) AS up,
        CASE WHEN count(ret_pct) OVER r30 = 30 THEN stddev_samp(ret_pct) OVER r30 END AS vol30
 FROM (SELECT *,
         CASE WHEN lag(close) OVER w <> 0 THEN 100 * (close / lag(close) OVER w - 1) END AS ret_pct,
         close - lag(close) OVER w AS diff,
         CASE WHEN count(*) OVER r7 = 7 THEN avg(close) OVER r7 END AS ma7,
         CASE WHEN count(*) OVER r30 = 30 THEN avg(close) OVER r30 END AS ma30,
         CASE WHEN count(*) OVER r90 = 90 THEN avg(close) OVER r90 END AS ma90,
         CASE WHEN count(*) OVER r200 = 200 THEN avg(close) OVER r200 END AS ma200,
         CASE WHEN count(*) OVER r30 = 30 THEN stddev_samp(close) OVER r30 END AS sd30,
         CASE WHEN row_number() OVER w > 1 THEN close / first_value(close) OVER w END AS cum_return
       FROM {_FILLED_SQL}
       WINDOW w AS (PARTITION BY ticker ORDER BY trade_date),
              r7 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
              r30 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
              r90 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW),
              r200 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW))
 WINDOW r30 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
"""


# --------------------------------------------------------------------------- the enriched series

SERIES_COLUMNS = ("ticker string, trade_date date, close double, ret_pct double, up boolean, "
                  "ma7 double, ma30 double, ma90 double, ma200 double, vol30 double, "
                  "upper double, lower double, cum_return double")


def price_series_analysis_job(spark: SparkSession, folder: str,
                              output_dir: str | None = None) -> DataFrame:
    """Repair gaps and add every daily indicator; write the enriched series by ticker."""
    first = F.first("close").over(Window.partitionBy(*KEYS).orderBy(T))
    out = conform(indicators(filled(spark, folder)).withColumn(
        "cum_return", F.col("close") / first), SERIES_COLUMNS)
    path = output_dir or scratch_path(spark, "price_series")
    out.write.parquet(path)
    return spark.read.parquet(path)


PRICE_SERIES_ANALYSIS_JOB_SQL = f"""
SELECT ticker, trade_date, close, ret_pct, up, ma7, ma30, ma90, ma200, vol30,
       ma30 + 2 * sd30 AS upper, ma30 - 2 * sd30 AS lower,
       close / first_value(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS cum_return
FROM {_IND_SQL}
"""

FILL_PRICE_GAPS_SQL = f"""
SELECT ticker, trade_date, close, was_null AND close IS NOT NULL AS filled FROM {_FILLED_SQL}
"""


def fill_price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Closes filled forward then backward per ticker; ``filled`` marks repaired rows."""
    raw = sessions(spark, folder).withColumn("was_null", F.col("close").isNull())
    out = ts.fill_gaps(raw, KEYS, T, ["close"]).withColumn(
        "filled", F.col("was_null") & F.col("close").isNotNull())
    return conform(out, "ticker string, trade_date date, close double, filled boolean")


DAILY_RETURNS_SQL = f"SELECT ticker, trade_date, ret_pct, diff, up FROM {_IND_SQL}"


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Percent change, first difference and up flag per ticker and day."""
    out = filled(spark, folder).withColumns({
        "ret_pct": ts.pct_change("close", KEYS, T), "diff": ts.difference("close", KEYS, T)})
    out = out.withColumn("up", F.coalesce(F.col("ret_pct") > 0, F.lit(False)))
    return conform(out, "ticker string, trade_date date, ret_pct double, diff double, up boolean")


MOVING_AVERAGES_SQL = f"SELECT ticker, trade_date, ma7, ma30, ma90, ma200 FROM {_IND_SQL}"


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 7, 30, 90 and 200-row means of close, NULL until each window is full."""
    out = filled(spark, folder).withColumns(
        {f"ma{n}": ts.moving_average("close", KEYS, T, n) for n in (7, 30, 90, 200)})
    return conform(out, "ticker string, trade_date date, ma7 double, ma30 double, ma90 double, "
                        "ma200 double")


ROLLING_VOLATILITY_BANDS_SQL = f"""
SELECT ticker, trade_date, vol30, ma30 AS mid, ma30 + 2 * sd30 AS upper, ma30 - 2 * sd30 AS lower
FROM {_IND_SQL}
"""


def rolling_volatility_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-row volatility of returns and Bollinger bands (mean +- 2 sample std) of close."""
    out = indicators(filled(spark, folder)).withColumnRenamed("ma30", "mid")
    return conform(out, "ticker string, trade_date date, vol30 double, mid double, "
                        "upper double, lower double")


CUMULATIVE_RETURN_SQL = f"SELECT ticker, trade_date, cum_return AS growth FROM {_IND_SQL}"


def cumulative_return(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of one unit invested at the first close; NULL on the first row."""
    out = filled(spark, folder).withColumn("growth", ts.growth("close", KEYS, T))
    return conform(out, "ticker string, trade_date date, growth double")


# --------------------------------------------------------------------------- resampling

MONTHLY_RESAMPLE_SQL = f"""
WITH f AS {_FILLED_SQL},
span AS (SELECT ticker, date_trunc('month', min(trade_date)) AS m0,
                date_trunc('month', max(trade_date)) AS m1 FROM f GROUP BY 1),
cal AS (SELECT ticker, unnest(generate_series(m0, m1, INTERVAL 1 MONTH))::DATE AS month FROM span),
mm AS (SELECT ticker, date_trunc('month', trade_date)::DATE AS month, avg(close) AS value
       FROM f GROUP BY ALL)
SELECT c.ticker, 'M' AS freq, last_day(c.month) AS period_end, mm.value
FROM cal c LEFT JOIN mm USING (ticker, month)
UNION ALL
SELECT ticker, 'Y', make_date(year(trade_date)::INT, 12, 31), arg_max(close, trade_date)
FROM f GROUP BY ticker, year(trade_date)
"""


def monthly_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean close (every month of the span, empty ones NULL) and year-end close."""
    # One pass over the daily rows: per month the mean and the close of its last session.
    per_month = materialize(filled(spark, folder).groupBy(
        "ticker", F.trunc(T, "month").alias("month")).agg(
        F.avg("close").alias("value"), F.max_by("close", T).alias("last_close")))
    cal = per_month.groupBy("ticker").agg(F.min("month").alias("m0"), F.max("month").alias("m1"))
    cal = cal.select("ticker", F.explode(F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH")))
                     .alias("month"))
    months = cal.join(per_month, ["ticker", "month"], "left").select(
        "ticker", F.lit("M").alias("freq"), F.last_day("month").alias("period_end"), "value")
    # The year-end close is the last close of the year's latest month with sessions.
    years = per_month.groupBy("ticker", F.year("month").alias("year")).agg(
        F.max_by("last_close", "month").alias("value")).select(
        "ticker", F.lit("Y").alias("freq"), F.make_date(F.col("year"), F.lit(12), F.lit(31))
        .alias("period_end"), "value")
    return conform(months.unionByName(years),
                   "ticker string, freq string, period_end date, value double")


CALENDAR_MEANS_SQL = f"""
SELECT ticker, year(trade_date)::INT AS year, month(trade_date)::INT AS month,
       strftime(make_date(2000, month(trade_date)::INT, 1), '%b') AS month_abbr,
       avg(close) AS mean_close
FROM {_FILLED_SQL} GROUP BY ALL
"""


def calendar_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean close per ticker, year and month present, with month abbreviations."""
    out = ts.calendar_means(filled(spark, folder), KEYS, T, "close").withColumnRenamed(
        "mean", "mean_close")
    return conform(out, "ticker string, year int, month int, month_abbr string, "
                        "mean_close double")


MONTH_SEASONALITY_SQL = f"""
WITH m AS (SELECT ticker, month(trade_date)::INT AS month, avg(ret_pct) AS mean_ret
           FROM {_IND_SQL} WHERE ret_pct IS NOT NULL GROUP BY ALL),
r AS (SELECT *, (row_number() OVER (PARTITION BY ticker ORDER BY mean_ret DESC, month))::INT AS best_rank,
             (row_number() OVER (PARTITION BY ticker ORDER BY mean_ret ASC, month))::INT AS worst_rank
      FROM m)
SELECT ticker, month, mean_ret, best_rank, worst_rank,
       CASE WHEN best_rank <= 2 THEN 'best' WHEN worst_rank <= 2 THEN 'worst' END AS flag
FROM r
"""


def month_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily return per calendar month per ticker; two best and two worst months."""
    r = daily_returns(spark, folder).where(F.col("ret_pct").isNotNull())
    m = r.groupBy("ticker", F.month(T).alias("month")).agg(F.avg("ret_pct").alias("mean_ret"))
    out = ts.rank_both_ways(m, KEYS, "month", "mean_ret").withColumn(
        "flag", F.when(F.col("best_rank") <= 2, "best").when(F.col("worst_rank") <= 2, "worst"))
    return conform(out, "ticker string, month int, mean_ret double, best_rank int, "
                        "worst_rank int, flag string")


ANNUAL_RETURNS_SQL = f"""
WITH y AS (SELECT ticker, year(trade_date)::INT AS year, arg_max(close, trade_date) AS c
           FROM {_FILLED_SQL} GROUP BY ALL),
r AS (SELECT ticker, year, CASE WHEN lag(c) OVER (PARTITION BY ticker ORDER BY year) <> 0
                   THEN 100 * (c / lag(c) OVER (PARTITION BY ticker ORDER BY year) - 1) END AS ret_pct,
             row_number() OVER (PARTITION BY ticker ORDER BY year) AS rn FROM y),
k AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ret_pct DESC NULLS LAST, year) AS b,
             row_number() OVER (PARTITION BY ticker ORDER BY ret_pct ASC NULLS LAST, year) AS w
      FROM r WHERE rn > 1)
SELECT ticker, year, ret_pct, b = 1 AND ret_pct IS NOT NULL AS is_best,
       w = 1 AND ret_pct IS NOT NULL AS is_worst FROM k
"""


def annual_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Change between consecutive year-end closes per ticker, best and worst year marked."""
    y = ts.year_end_values(filled(spark, folder), KEYS, T, "close")
    w = Window.partitionBy("ticker").orderBy("year")
    prev = F.lag("value").over(w)
    r = y.withColumns({"ret_pct": F.lit(100.0) * (F.try_divide(F.col("value"),
                                                                F.when(prev != 0, prev)) - 1),
                       "rn": F.row_number().over(w)}).where(F.col("rn") > 1)
    b = Window.partitionBy("ticker").orderBy(F.desc_nulls_last("ret_pct"), "year")
    wo = Window.partitionBy("ticker").orderBy(F.asc_nulls_last("ret_pct"), "year")
    out = r.withColumns({
        "is_best": (F.row_number().over(b) == 1) & F.col("ret_pct").isNotNull(),
        "is_worst": (F.row_number().over(wo) == 1) & F.col("ret_pct").isNotNull()})
    return conform(out, "ticker string, year int, ret_pct double, is_best boolean, "
                        "is_worst boolean")


SEASONAL_DECOMPOSITION_SQL = f"""
WITH f AS {_FILLED_SQL},
span AS (SELECT ticker, date_trunc('month', min(trade_date)) AS m0,
                date_trunc('month', max(trade_date)) AS m1 FROM f GROUP BY 1),
cal AS (SELECT ticker, unnest(generate_series(m0, m1, INTERVAL 1 MONTH))::DATE AS month FROM span),
mm AS (SELECT ticker, date_trunc('month', trade_date)::DATE AS month, avg(close) AS value
       FROM f GROUP BY ALL),
m AS (SELECT c.ticker, last_day(c.month) AS period_end, mm.value FROM cal c LEFT JOIN mm USING (ticker, month)),
ok AS (SELECT ticker FROM m GROUP BY 1 HAVING count(*) >= 24 AND count(value) = count(*)
       AND min(value) > 0),
t AS (SELECT m.*, (row_number() OVER w - 1) % 12 AS pos,
             CASE WHEN count(value) OVER c13 = 13
                  THEN (sum(value) OVER c13 - (lag(value, 6) OVER w + lead(value, 6) OVER w) / 2) / 12
             END AS trend
      FROM m WHERE ticker IN (SELECT ticker FROM ok)
      WINDOW w AS (PARTITION BY ticker ORDER BY period_end),
             c13 AS (PARTITION BY ticker ORDER BY period_end ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)),
p AS (SELECT ticker, pos, avg(value / trend) AS pm FROM t GROUP BY ALL),
s AS (SELECT ticker, pos, pm / avg(pm) OVER (PARTITION BY ticker) AS seasonal FROM p)
SELECT t.ticker, t.period_end, t.value, t.trend, s.seasonal, t.value / (t.trend * s.seasonal) AS residual
FROM t JOIN s USING (ticker, pos)
"""


def seasonal_decomposition(spark: SparkSession, folder: str, min_points: int = 24) -> DataFrame:
    """Multiplicative trend, seasonal and residual factors of monthly mean closes.

    Tickers with fewer than ``min_points`` months, a month without rows or a non-positive
    mean are left out.
    """
    # The monthly table is about 1/21 of the daily rows and every later step reads it.
    m = materialize(ts.monthly_mean(filled(spark, folder), KEYS, T, "close"))
    ok = m.groupBy("ticker").agg(
        ((F.count(F.lit(1)) >= min_points) & (F.count("value") == F.count(F.lit(1)))
         & (F.min("value") > 0)).alias("ok")).where("ok").select("ticker")
    m = m.join(ok, "ticker", "left_semi")
    out = ts.decompose_multiplicative(m, KEYS, "period_end", "value")
    return conform(out, "ticker string, period_end date, value double, trend double, "
                        "seasonal double, residual double")


# --------------------------------------------------------------------------- recent rows, reports

LAST_N_ROWS_SQL = """
SELECT ticker, trade_date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn
  FROM (SELECT DISTINCT * FROM daily_prices)) WHERE rn <= 30
"""


def last_n_rows(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """The ``n`` latest sessions of each ticker, every column kept."""
    out = ts.last_n(sessions(spark, folder), KEYS, T, n)
    return conform(out, "ticker string, trade_date date, open double, high double, low double, "
                        "close double, volume bigint")


EXTREME_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM daily_prices WHERE close IS NOT NULL)
SELECT ticker, 'max' AS which, arg_min(trade_date, (-close, trade_date)) AS trade_date, max(close) AS close
FROM d GROUP BY ticker
UNION ALL
SELECT ticker, 'min', arg_min(trade_date, (close, trade_date)), min(close) FROM d GROUP BY ticker
"""


def extreme_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Date and close of each ticker's highest and lowest close (earliest date on ties)."""
    out = ts.extremes(sessions(spark, folder), KEYS, T, "close")
    return conform(out, "ticker string, which string, trade_date date, close double")


RECENT_CANDLES_SQL = f"""
SELECT ticker, trade_date, open, high, low, close, volume,
       CASE WHEN close IS NULL THEN NULL ELSE least(open, close) END AS body_base,
       abs(close - open) AS body, high - low AS wick, close >= open AS rising, ma30
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn
      FROM {_IND_SQL}) WHERE rn <= 60
"""


def recent_candles(spark: SparkSession, folder: str, n: int = 60) -> DataFrame:
    """Last ``n`` sessions with candle body, wick and direction; ma30 from full history."""
    full = filled(spark, folder).withColumn("ma30", ts.moving_average("close", KEYS, T, 30))
    cut = ts.last_n(full, KEYS, T, n)
    out = cut.withColumns({
        "body_base": F.when(F.col("close").isNotNull() & F.col("open").isNotNull(),
                            F.least("open", "close")),
        "body": F.abs(F.col("close") - F.col("open")),
        "wick": F.col("high") - F.col("low"),
        "rising": F.col("close") >= F.col("open")})
    return conform(out, "ticker string, trade_date date, open double, high double, low double, "
                        "close double, volume bigint, body_base double, body double, "
                        "wick double, rising boolean, ma30 double")


TREND_REGIME_SQL = f"""
SELECT ticker, arg_max(ma30, trade_date) AS last_ma30, arg_max(ma200, trade_date) AS last_ma200,
       arg_max(ma30, trade_date) > arg_max(ma200, trade_date) AS uptrend,
       arg_max(vol30, trade_date) AS last_vol30, avg(vol30) AS mean_vol30,
       arg_max(vol30, trade_date) > avg(vol30) AS elevated
FROM {_IND_SQL} GROUP BY ticker
"""


def _latest(col: str):
    """Value of ``col`` on the latest date (NULL stays NULL)."""
    return F.max_by(F.col(col), F.col(T))


def trend_regime(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: latest MA30, MA200 and volatility; uptrend and elevated-volatility flags."""
    ind = indicators(filled(spark, folder))
    g = ind.groupBy("ticker").agg(
        _latest("ma30").alias("last_ma30"), _latest("ma200").alias("last_ma200"),
        _latest("vol30").alias("last_vol30"), F.avg("vol30").alias("mean_vol30"))
    out = g.withColumns({"uptrend": F.col("last_ma30") > F.col("last_ma200"),
                         "elevated": F.col("last_vol30") > F.col("mean_vol30")})
    return conform(out, "ticker string, last_ma30 double, last_ma200 double, uptrend boolean, "
                        "last_vol30 double, mean_vol30 double, elevated boolean")


SERIES_REPORT_JOB_SQL = f"""
SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(*)::BIGINT AS rows, arg_min(close, trade_date) AS first_close,
       arg_max(close, trade_date) AS last_close, min(close) AS min_close,
       100 * (arg_max(close, trade_date) / arg_min(close, trade_date) - 1) AS total_return_pct,
       max(close) AS ath_close, arg_min(trade_date, (-close, trade_date)) FILTER (WHERE close IS NOT NULL) AS ath_date,
       arg_min(trade_date, (-ret_pct, trade_date)) FILTER (WHERE ret_pct IS NOT NULL) AS best_day,
       arg_min(trade_date, (ret_pct, trade_date)) FILTER (WHERE ret_pct IS NOT NULL) AS worst_day,
       avg(volume) AS mean_volume, avg(vol30) AS mean_vol30,
       arg_max(vol30, trade_date) FILTER (WHERE vol30 IS NOT NULL) AS last_vol30,
       arg_max(ma30, trade_date) > arg_max(ma200, trade_date) AS uptrend,
       arg_max(vol30, trade_date) FILTER (WHERE vol30 IS NOT NULL) > avg(vol30) AS elevated
FROM {_IND_SQL} GROUP BY ticker
"""


def series_report(ind: DataFrame) -> DataFrame:
    """One row per ticker summarising an enriched series (see :func:`indicators`)."""
    g = ind.groupBy("ticker").agg(
        F.min(T).alias("first_date"), F.max(T).alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.min_by("close", T).alias("first_close"), F.max_by("close", T).alias("last_close"),
        F.min("close").alias("min_close"), F.max("close").alias("ath_close"),
        F.min_by(T, F.when(F.col("close").isNotNull(),
                           F.struct((-F.col("close")).alias("k"), F.col(T)))).alias("ath_date"),
        F.min_by(T, F.when(F.col("ret_pct").isNotNull(),
                           F.struct((-F.col("ret_pct")).alias("k"), F.col(T)))).alias("best_day"),
        F.min_by(T, F.when(F.col("ret_pct").isNotNull(),
                           F.struct(F.col("ret_pct").alias("k"), F.col(T)))).alias("worst_day"),
        F.avg("volume").alias("mean_volume"), F.avg("vol30").alias("mean_vol30"),
        F.max_by("vol30", F.when(F.col("vol30").isNotNull(), F.col(T))).alias("last_vol30"),
        _latest("ma30").alias("last_ma30"), _latest("ma200").alias("last_ma200"))
    return g.withColumns({
        "total_return_pct": F.lit(100.0) * (F.try_divide(F.col("last_close"),
                                                         F.col("first_close")) - 1),
        "uptrend": F.col("last_ma30") > F.col("last_ma200"),
        "elevated": F.col("last_vol30") > F.col("mean_vol30")})


def series_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker text-free report: span, closes, return, high, best and worst day, regime."""
    out = series_report(indicators(filled(spark, folder)))
    return conform(out, "ticker string, first_date date, last_date date, rows bigint, "
                        "first_close double, last_close double, min_close double, "
                        "total_return_pct double, ath_close double, ath_date date, "
                        "best_day date, worst_day date, mean_volume double, mean_vol30 double, "
                        "last_vol30 double, uptrend boolean, elevated boolean")


# --------------------------------------------------------------------------- distributions

RETURN_HISTOGRAM_SQL = f"""
WITH r AS (SELECT ticker, ret_pct FROM {_IND_SQL} WHERE ret_pct IS NOT NULL),
s AS (SELECT ticker, CASE WHEN min(ret_pct) = max(ret_pct) THEN min(ret_pct) - 0.5 ELSE min(ret_pct) END AS lo,
             CASE WHEN min(ret_pct) = max(ret_pct) THEN max(ret_pct) + 0.5 ELSE max(ret_pct) END AS hi
      FROM r GROUP BY 1),
b AS (SELECT r.ticker, least(greatest(floor((ret_pct - lo) / ((hi - lo) / 50)), 0), 49)::INT AS bin,
             count(*) AS n FROM r JOIN s USING (ticker) GROUP BY ALL),
g AS (SELECT ticker, lo, hi, unnest(range(0, 50)) AS bin FROM s)
SELECT g.ticker, g.bin::INT AS bin, lo + g.bin * (hi - lo) / 50 AS lower,
       lo + (g.bin + 1) * (hi - lo) / 50 AS upper, coalesce(b.n, 0)::BIGINT AS count
FROM g LEFT JOIN b USING (ticker, bin)
"""


def return_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Daily returns per ticker in ``bins`` equal-width bins, empty bins included."""
    r = daily_returns(spark, folder)
    out = ts.equal_width_bins(r, KEYS, "ret_pct", bins)
    return conform(out, "ticker string, bin int, lower double, upper double, count bigint")


NORMAL_FIT_CURVE_SQL = f"""
WITH r AS (SELECT ticker, ret_pct FROM {_IND_SQL} WHERE ret_pct IS NOT NULL),
s AS (SELECT ticker, avg(ret_pct) AS mean, stddev_samp(ret_pct) AS std, min(ret_pct) AS lo,
             max(ret_pct) AS hi FROM r GROUP BY 1 HAVING count(*) >= 2 AND stddev_samp(ret_pct) > 0),
g AS (SELECT *, unnest(range(0, 300)) AS point FROM s)
SELECT ticker, point::INT AS point, mean, std, lo + point * (hi - lo) / 299 AS x,
       exp(-0.5 * pow((lo + point * (hi - lo) / 299 - mean) / std, 2)) / (std * sqrt(2 * pi())) AS density
FROM g
"""


def normal_fit_curve(spark: SparkSession, folder: str, points: int = 300) -> DataFrame:
    """Normal density with each ticker's return mean and sample std on a min..max grid."""
    r = daily_returns(spark, folder).where(F.col("ret_pct").isNotNull())
    s = r.groupBy("ticker").agg(F.avg("ret_pct").alias("mean"),
                                F.stddev_samp("ret_pct").alias("std"),
                                F.min("ret_pct").alias("lo"), F.max("ret_pct").alias("hi"),
                                F.count(F.lit(1)).alias("n"))
    s = s.where((F.col("n") >= 2) & (F.col("std") > 0))
    g = s.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    g = g.withColumn("x", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo"))
                     / (points - 1))
    z = (F.col("x") - F.col("mean")) / F.col("std")
    out = g.withColumn("density", F.exp(-0.5 * z * z) / (F.col("std") * F.sqrt(F.lit(2 * math.pi))))
    return conform(out, "ticker string, point int, mean double, std double, x double, "
                        "density double")


# --------------------------------------------------------------------------- forecasts

NEXT_BUSINESS_DAYS_SQL = """
WITH l AS (SELECT ticker, max(trade_date) AS d FROM daily_prices GROUP BY 1),
c AS (SELECT ticker, d, unnest(generate_series(d + 1, d + 100, INTERVAL 1 DAY))::DATE AS day FROM l),
w AS (SELECT ticker, day, row_number() OVER (PARTITION BY ticker ORDER BY day) AS step
      FROM c WHERE isodow(day) <= 5)
SELECT ticker, step::INT AS step, day AS forecast_date FROM w WHERE step <= 60
"""


def business_days(last: DataFrame, n: int) -> DataFrame:
    """``(ticker, step, forecast_date)``: the ``n`` weekdays after each ticker's last date."""
    return last.select("ticker", F.inline(next_weekdays(F.col("last"), n)))


def next_business_days(spark: SparkSession, folder: str, n: int = 60) -> DataFrame:
    """The next ``n`` Monday-to-Friday dates after each ticker's last session."""
    last = load(spark, folder).groupBy("ticker").agg(F.max(T).alias("last"))
    return conform(business_days(last, n), "ticker string, step int, forecast_date date")


MEAN_FORECAST_SQL = f"""
WITH f AS {_FILLED_SQL},
lv AS (SELECT ticker, avg(close) AS level, max(trade_date) AS d FROM (
         SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn FROM f)
       WHERE rn <= 30 GROUP BY 1),
c AS (SELECT ticker, level, unnest(generate_series(d + 1, d + 100, INTERVAL 1 DAY))::DATE AS day FROM lv),
w AS (SELECT ticker, level, day, row_number() OVER (PARTITION BY ticker ORDER BY day) AS step
      FROM c WHERE isodow(day) <= 5)
SELECT ticker, step::INT AS step, day AS forecast_date, level AS forecast FROM w WHERE step <= 60
"""


def mean_forecast(spark: SparkSession, folder: str, lookback: int = 30,
                  horizon: int = 60) -> DataFrame:
    """Mean of the last ``lookback`` closes repeated over the next ``horizon`` weekdays."""
    recent = ts.last_n(filled(spark, folder), KEYS, T, lookback)
    lv = recent.groupBy("ticker").agg(F.avg("close").alias("forecast"), F.max(T).alias("last"))
    out = lv.select("ticker", "forecast", F.inline(next_weekdays(F.col("last"), horizon)))
    return conform(out, "ticker string, step int, forecast_date date, forecast double")


def arima_forecast(spark: SparkSession, folder: str, lookback: int = 500,
                   horizon: int = 60) -> DataFrame:
    """ARIMA(2,1,2) per ticker on the last ``lookback`` closes, ``horizon`` weekdays ahead."""
    from tablework.operators.forecast import arima_forecasts
    recent = ts.last_n(filled(spark, folder), KEYS, T, lookback)
    return arima_forecasts(recent, "ticker", T, "close", horizon=horizon)


def stationarity_test(spark: SparkSession, folder: str) -> DataFrame:
    """Augmented Dickey-Fuller test of closes and of their first differences per ticker."""
    from tablework.operators.forecast import adf_tests
    return adf_tests(filled(spark, folder), "ticker", T, "close")


def price_forecast_job(spark: SparkSession, folder: str,
                       output_dir: str | None = None) -> DataFrame:
    """Trailing-mean and ARIMA(2,1,2) forecasts of the next 60 weekdays, written per ticker.

    Returns ``(ticker, step, forecast_date, mean_forecast, arima_forecast, lower, upper,
    status)``; ``lower`` and ``upper`` bound the 90% interval of the ARIMA forecast.
    """
    mean = mean_forecast(spark, folder)
    arima = materialize(arima_forecast(spark, folder))
    # A ticker that cannot be fitted has a status but no steps.
    out = mean.join(arima.select("ticker", "step", F.col("forecast").alias("arima_forecast"),
                                 "lower", "upper"), ["ticker", "step"], "left").join(
        arima.select("ticker", "status").distinct(), "ticker", "left")
    out = out.select("ticker", "step", "forecast_date", F.col("forecast").alias("mean_forecast"),
                     "arima_forecast", "lower", "upper", "status")
    path = output_dir or scratch_path(spark, "price_forecast")
    out.write.parquet(path)
    return spark.read.parquet(path)


def forecast_backtest(spark: SparkSession, folder: str, held_out: int = 60,
                      mean_of: int = 30, lookback: int = 500) -> DataFrame:
    """How well both forecasts would have met each ticker's last ``held_out`` sessions.

    The forecasts see only the earlier sessions, whose gaps are filled from themselves. One row
    per ticker and method ('mean', 'arima') with the number of sessions scored, RMSE, mean
    absolute error, mean percent error and a status; ``is_best`` marks the lower RMSE.
    Sessions without a close are not scored, and a close of 0 has no percent error. A ticker
    without earlier closes gets the status 'too_short', no scores and no best method.
    """
    from tablework.operators.forecast import arima_forecasts
    latest_first = Window.partitionBy("ticker").orderBy(F.desc(T))
    back, size = F.col("back"), F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    marked = sessions(spark, folder).select("ticker", T, "close", F.col("close").alias("actual")) \
        .withColumns({"back": F.row_number().over(latest_first), "size": size}) \
        .withColumn("held", back <= held_out)
    # At most held_out + lookback sessions of a ticker are kept for the steps below.
    recent = materialize(ts.fill_gaps(marked, ["ticker", "held"], T, ["close"])
                         .where(back <= held_out + max(mean_of, lookback)))
    held, train = recent.where("held"), recent.where("NOT held")
    level = train.where(back <= held_out + mean_of).groupBy("ticker").agg(
        F.avg("close").alias("mean"))
    fits = materialize(arima_forecasts(train.where(back <= held_out + lookback), "ticker", T,
                                       "close", horizon=held_out))
    steps = fits.where("step IS NOT NULL").select("ticker", "step", F.col("forecast").alias("arima"))
    state = fits.select("ticker", F.col("status").alias("fit")).distinct()

    paired = held.select("ticker", "actual", (F.least("size", F.lit(held_out)) - back + 1)
                         .cast("int").alias("step")) \
        .join(level, "ticker", "left").join(steps, ["ticker", "step"], "left") \
        .select("ticker", "actual", F.inline(F.array(*[
            F.struct(F.lit(m).alias("method"), F.col(m).alias("forecast"))
            for m in ("mean", "arima")])))
    error = F.col("actual") - F.col("forecast")
    scores = paired.groupBy("ticker", "method").agg(
        F.count(error).alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        (100 * F.avg(F.abs(error) / F.when(F.col("actual") != 0, F.col("actual"))))
        .alias("mape_pct"),
        F.count("forecast").alias("forecasts"))
    per_ticker = Window.partitionBy("ticker").orderBy(F.asc_nulls_last("rmse"), F.desc("method"))
    out = scores.join(state, "ticker", "left").withColumns({
        "status": F.when(F.col("forecasts") > 0, "ok").when(F.col("method") == "mean", "too_short")
        .otherwise(F.coalesce("fit", F.lit("too_short"))),
        "is_best": F.col("rmse").isNotNull() & (F.row_number().over(per_ticker) == 1)})
    return conform(out, "ticker string, method string, n bigint, rmse double, mae double, "
                        "mape_pct double, is_best boolean, status string")


# --------------------------------------------------------------------------- market

MARKET_BETA_SQL = f"""
WITH r AS (SELECT ticker, trade_date, ret_pct, avg(ret_pct) OVER (PARTITION BY trade_date) AS market
           FROM {_IND_SQL} WHERE ret_pct IS NOT NULL)
SELECT ticker, count(*)::BIGINT AS n, avg(ret_pct) AS mean_ret, avg(market) AS market_mean_ret,
       CASE WHEN count(*) > 1 AND min(market) < max(market) AND min(ret_pct) < max(ret_pct)
            THEN corr(ret_pct, market) END AS correlation,
       CASE WHEN count(*) > 1 AND min(market) < max(market)
            THEN covar_pop(ret_pct, market) / var_pop(market) END AS beta
FROM r GROUP BY ticker
"""


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """How each ticker's daily returns move with the mean return of all tickers.

    The market's mean per date is a small table, joined back to the returns. Correlation and
    beta are NULL under two returns or for a market that stands still.
    """
    returns = daily_returns(spark, folder).where("ret_pct IS NOT NULL").select(
        "ticker", T, "ret_pct")
    market = returns.groupBy(T).agg(F.avg("ret_pct").alias("market"))
    moves = (F.count(F.lit(1)) > 1) & (F.min("market") < F.max("market"))
    out = returns.join(market, T).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), F.avg("ret_pct").alias("mean_ret"),
        F.avg("market").alias("market_mean_ret"),
        F.when(moves & (F.min("ret_pct") < F.max("ret_pct")), F.corr("ret_pct", "market"))
        .alias("correlation"),
        F.when(moves, F.covar_pop("ret_pct", "market") / F.var_pop("market")).alias("beta"))
    return conform(out, "ticker string, n bigint, mean_ret double, market_mean_ret double, "
                        "correlation double, beta double")
