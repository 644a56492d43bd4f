"""Per-series model fits that need a small numerical solve: ARIMA forecasts and ADF tests.

Spark groups rows by series key and hands each bounded series (its last ``lookback`` rows for
ARIMA, its history for the ADF test) to a pandas function through ``applyInPandas``; the
numerical work is NumPy inside the task. A failed or impossible fit gives a status row
instead of failing the job.

ARIMA(p, 1, q) is estimated by conditional least squares: Hannan-Rissanen start values,
then Gauss-Newton steps on the conditional residuals, with stationarity and invertibility
enforced by shrinking roots. Forecast intervals come from the psi weights of the integrated
model. The ADF regression uses a constant, AIC lag selection on a common sample and
MacKinnon's (1994) response-surface p-values.
"""

from __future__ import annotations

import math
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablework.functions.dates import weekday_after

Z90 = 1.6448536269514722  # standard normal quantile at 0.95 (two-sided 90% interval)


# --------------------------------------------------------------------------- ARIMA

def _lagged(x: np.ndarray, k: int) -> np.ndarray:
    """``x`` shifted ``k`` steps later; values before the sample are 0."""
    return np.r_[np.zeros(min(k, len(x))), x[:len(x) - k]] if k else x


def _shock_weights(theta: np.ndarray, n: int) -> np.ndarray:
    """Weights that turn a moving-average series of length ``n`` back into its shocks.

    They fade for an invertible model and end where they no longer change a float.
    """
    back = [-float(c) for c in theta]
    recent, weights = [1.0] + [0.0] * (len(back) - 1), [1.0]
    while len(weights) < n and any(abs(w) > 1e-20 for w in recent):
        weights.append(sum(map(mul, back, recent)))
        recent = [weights[-1], *recent[:-1]]
    return np.array(weights)


def _residuals(y: np.ndarray, phi: np.ndarray, theta: np.ndarray,
               slopes: bool = False):
    """Conditional residuals of an ARMA(p, q) without constant; pre-sample values are 0.

    With ``slopes`` also their derivatives by each parameter, which pass through the same
    weights as the residuals themselves.
    """
    n = len(y)
    weights = _shock_weights(theta, n)
    unexplained = y - sum((c * _lagged(y, i + 1) for i, c in enumerate(phi)), np.zeros(n))
    e = np.convolve(weights, unexplained)[:n]
    if not slopes:
        return e
    sources = [_lagged(y, i + 1) for i in range(len(phi))] + \
              [_lagged(e, j + 1) for j in range(len(theta))]
    return e, np.column_stack([-np.convolve(weights, x)[:n] for x in sources])


def _stable(coefs: np.ndarray, sign: float) -> bool:
    """True when the lag polynomial 1 - sign * sum(c_i z^i) has all roots outside the unit circle."""
    if len(coefs) == 0 or not np.any(coefs):
        return True
    poly = np.r_[1.0, -sign * coefs][::-1]
    roots = np.roots(poly)
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6))


def _hannan_rissanen(y: np.ndarray, p: int, q: int) -> np.ndarray:
    """Start values: long AR for innovations, then least squares on lagged y and innovations."""
    n = len(y)
    m = min(max(p + q + 2, int(round(math.log(n) ** 2))), n // 3)
    if m < 1 or n - m <= p + q + 2:
        return np.zeros(p + q)
    X = np.column_stack([y[m - k - 1:n - k - 1] for k in range(m)])
    a, *_ = np.linalg.lstsq(X, y[m:], rcond=None)
    e = np.zeros(n)
    e[m:] = y[m:] - X @ a
    start = m + max(p, q)
    cols = [y[start - i - 1:n - i - 1] for i in range(p)] + \
           [e[start - j - 1:n - j - 1] for j in range(q)]
    if not cols:
        return np.zeros(0)
    Z = np.column_stack(cols)
    b, *_ = np.linalg.lstsq(Z, y[start:], rcond=None)
    return b


def fit_arma_css(y: np.ndarray, p: int, q: int, iters: int = 50) -> tuple[np.ndarray, float]:
    """Conditional least squares ARMA(p, q) fit; returns (params, sigma2)."""
    params = _hannan_rissanen(y, p, q)
    if not (_stable(params[:p], 1.0) and _stable(params[p:], -1.0)):
        params = np.zeros(p + q)

    e, slopes = _residuals(y, params[:p], params[p:], slopes=True)
    best = float(e @ e)
    for _ in range(iters):
        step, *_ = np.linalg.lstsq(slopes, -e, rcond=None)
        improved = False
        scale = 1.0
        for _ in range(20):
            cand = params + scale * step
            if _stable(cand[:p], 1.0) and _stable(cand[p:], -1.0):
                shocks = _residuals(y, cand[:p], cand[p:])
                if float(shocks @ shocks) < best:
                    params, improved = cand, True
                    break
            scale /= 2
        if not improved:
            break
        e, slopes = _residuals(y, params[:p], params[p:], slopes=True)
        best = float(e @ e)
        if np.max(np.abs(scale * step)) < 1e-10:
            break
    return params, best / len(y)


def psi_weights(phi: np.ndarray, theta: np.ndarray, d: int, horizon: int) -> np.ndarray:
    """MA(infinity) weights of an ARIMA(p, d, q) up to ``horizon`` terms."""
    ar = np.r_[1.0, -phi]
    for _ in range(d):
        ar = np.convolve(ar, [1.0, -1.0])
    psi = np.zeros(horizon)
    for j in range(horizon):
        v = 1.0 if j == 0 else (theta[j - 1] if j - 1 < len(theta) else 0.0)
        for i in range(1, min(j, len(ar) - 1) + 1):
            v -= ar[i] * psi[j - i]
        psi[j] = v
    return psi


def arima_112_like(closes: np.ndarray, p: int = 2, q: int = 2, horizon: int = 60):
    """Fit ARIMA(p, 1, q) to levels; return (forecast, lower, upper, aic)."""
    y = np.diff(closes)
    params, sigma2 = fit_arma_css(y, p, q)
    phi, theta = params[:p], params[p:]
    e = _residuals(y, phi, theta)
    hist_y, hist_e = list(y), list(e)
    fc = []
    for _ in range(horizon):
        ar = sum(phi[i] * hist_y[-1 - i] for i in range(p))
        ma = sum(theta[j] * hist_e[-1 - j] for j in range(q))
        nxt = ar + ma
        fc.append(nxt)
        hist_y.append(nxt)
        hist_e.append(0.0)
    level = closes[-1] + np.cumsum(fc)
    psi = psi_weights(phi, theta, 1, horizon)
    se = np.sqrt(sigma2 * np.cumsum(psi ** 2))
    n = len(y)
    k = p + q + 1
    aic = n * (math.log(2 * math.pi * sigma2) + 1) + 2 * k
    return level, level - Z90 * se, level + Z90 * se, aic


ARIMA_SCHEMA = ("ticker string, step int, forecast double, lower double, upper double, "
                "aic double, n_obs int, status string")


def _arima_group(pdf: pd.DataFrame, key: str, ts: str, col: str, horizon: int,
                 p: int, q: int) -> pd.DataFrame:
    pdf = pdf.sort_values(ts)
    tick = pdf[key].iloc[0]
    closes = pdf[col].to_numpy(dtype=float)
    closes = closes[~np.isnan(closes)]
    base = {"ticker": tick, "n_obs": len(closes), "last": pdf[ts].max()}
    if len(closes) < max(30, 3 * (p + q + 2)):
        return pd.DataFrame([{**base, "step": None, "forecast": None, "lower": None,
                              "upper": None, "aic": None, "status": "too_short"}])
    try:
        fc, lo, hi, aic = arima_112_like(closes, p, q, horizon)
        if not np.all(np.isfinite(fc)):
            raise FloatingPointError("non-finite forecast")
    except (np.linalg.LinAlgError, FloatingPointError, ValueError):
        return pd.DataFrame([{**base, "step": None, "forecast": None, "lower": None,
                              "upper": None, "aic": None, "status": "fit_failed"}])
    return pd.DataFrame({"ticker": tick, "step": np.arange(1, horizon + 1), "forecast": fc,
                         "lower": lo, "upper": hi, "aic": aic, "n_obs": len(closes),
                         "last": base["last"], "status": "ok"})


def arima_forecasts(df: DataFrame, key: str, ts: str, col: str, horizon: int = 60,
                    p: int = 2, q: int = 2) -> DataFrame:
    """ARIMA(p, 1, q) per series with a ``horizon``-weekday forecast and 90% interval.

    ``df`` should already be cut to the rows to fit (e.g. the last 500 per series). Output:
    ``(ticker, step, forecast_date, forecast, lower, upper, aic, n_obs, status)``; a series
    that cannot be fitted gives one row with NULL step and its status.
    """
    # Each group also reports its last date, so the forecast calendar needs no second pass.
    pdf_schema = ARIMA_SCHEMA + ", last date"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _arima_group(pdf, key, ts, col, horizon, p, q)

    fits = (df.select(F.col(key).alias(key), ts, col)
            .groupBy(key).applyInPandas(run, pdf_schema))
    return fits.select("ticker", "step", weekday_after(F.col("last"), F.col("step"))
                       .alias("forecast_date"), "forecast", "lower", "upper", "aic", "n_obs",
                       "status")


# --------------------------------------------------------------------------- ADF

# MacKinnon (1994) response-surface coefficients for the constant-only ADF regression
# (one variable): bounds of the statistic, the switch point between the two polynomials,
# and the small-p and large-p polynomial coefficients in increasing powers.
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALLP = [2.1659, 1.4412, 0.038269]
ADF_LARGEP = [1.7339, 0.93202, -0.12745, -0.010368]


def _norm_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def adf_pvalue(stat: float) -> float:
    """Approximate p-value of an ADF statistic (constant, no trend)."""
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coefs = ADF_SMALLP if stat <= ADF_TAU_STAR else ADF_LARGEP
    return _norm_cdf(sum(c * stat ** i for i, c in enumerate(coefs)))


def _ols(X: np.ndarray, y: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    n, k = X.shape
    ssr = float(resid @ resid)
    sigma2 = ssr / (n - k)
    cov = sigma2 * np.linalg.inv(X.T @ X)
    llf = -n / 2 * (math.log(2 * math.pi) + math.log(ssr / n) + 1)
    return beta, np.sqrt(np.diag(cov)), llf


def adf_test(x: np.ndarray, maxlag: int | None = None) -> tuple[float, float, int, int]:
    """ADF statistic, p-value, chosen lag and observations for a constant-only regression."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    if maxlag is None:
        maxlag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
        maxlag = min(n // 2 - 2, maxlag)
    if maxlag < 0 or n < 10:
        raise ValueError("series too short")
    dx = np.diff(x)

    def design(lag: int, start: int):
        rows = np.arange(start, len(dx))
        cols = [np.ones(len(rows)), x[rows]]
        cols += [dx[rows - i] for i in range(1, lag + 1)]
        return np.column_stack(cols), dx[rows]

    start = maxlag
    best_lag, best_aic = 0, math.inf
    for lag in range(maxlag + 1):
        X, y = design(lag, start)
        _, _, llf = _ols(X, y)
        aic = -2 * llf + 2 * X.shape[1]
        if aic < best_aic - 1e-12:
            best_aic, best_lag = aic, lag
    X, y = design(best_lag, best_lag)
    beta, se, _ = _ols(X, y)
    stat = float(beta[1] / se[1])
    return stat, adf_pvalue(stat), best_lag, len(y)


ADF_SCHEMA = ("ticker string, series string, adf_stat double, p_value double, used_lag int, "
              "n_obs int, stationary boolean, status string")


def adf_maxlag(n: int) -> int:
    """Largest lag tried by the AIC search for a series of ``n`` values."""
    return min(n // 2 - 2, int(math.ceil(12.0 * (n / 100.0) ** 0.25)))


class AdfAccumulator:
    """ADF test of one series fed in order, in batches, with memory bounded by the lag order.

    The series length ``n`` is known up front, which fixes the largest lag ``L``. Each
    regression row ``t`` is the vector ``(1, x_t, dx_{t-1}, ..., dx_{t-L}, dx_t)``. Rows with
    ``t >= L`` (the common sample of the lag search) are summed into one Gram matrix; the at
    most ``L`` earlier rows are kept, since the final regression at the chosen lag ``p`` also
    uses rows ``p <= t < L``. Only the last ``L + 1`` values are carried between batches.
    Every regression is then solved from the normal equations.
    """

    def __init__(self, n: int):
        self.n = n
        self.lag = adf_maxlag(n)
        self.usable = n >= 10 and self.lag >= 0
        width = max(self.lag, 0) + 3
        self.gram = np.zeros((width, width))
        self.head: list[np.ndarray] = []
        self.carry = np.empty(0)
        self.seen = 0

    def feed(self, values: np.ndarray) -> None:
        if not self.usable or len(values) == 0:
            self.seen += len(values)
            return
        L = self.lag
        full = np.concatenate([self.carry, np.asarray(values, dtype=float)])
        g0 = self.seen - len(self.carry)
        end = self.seen + len(values)
        t = np.arange(max(self.seen - 1, 0), end - 1)
        if len(t):
            dx = np.diff(full)
            loc = t - g0
            lags = loc[:, None] - np.arange(1, L + 1)[None, :]
            lagged = np.where(lags >= 0, dx[np.maximum(lags, 0)], np.nan)
            z = np.column_stack([np.ones(len(t)), full[loc], lagged, dx[loc]])
            tail = t >= L
            if tail.any():
                zt = z[tail]
                self.gram += zt.T @ zt
            self.head.extend(z[~tail])
        self.seen = end
        self.carry = full[-(L + 1):]

    @staticmethod
    def _solve(gram: np.ndarray, k: int, nobs: int):
        cols = list(range(k))
        xtx = gram[np.ix_(cols, cols)]
        xty = gram[cols, -1]
        beta = np.linalg.solve(xtx, xty)
        ssr = float(gram[-1, -1] - beta @ xty)
        if not ssr > 0 or nobs <= k:
            raise ValueError("degenerate regression")
        llf = -nobs / 2 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1)
        return beta, ssr, xtx, llf

    def result(self) -> tuple[float, float, int, int]:
        """(statistic, p-value, chosen lag, observations) as ``adf_test`` gives them."""
        if not self.usable or self.seen != self.n:
            raise ValueError("series too short")
        L = self.lag
        last = self.gram.shape[0] - 1
        best_lag, best_aic = 0, math.inf
        for lag in range(L + 1):
            sub = self.gram[np.ix_(list(range(lag + 2)) + [last], list(range(lag + 2)) + [last])]
            _, _, _, llf = self._solve(sub, lag + 2, self.n - 1 - L)
            aic = -2 * llf + 2 * (lag + 2)
            if aic < best_aic - 1e-12:
                best_aic, best_lag = aic, lag
        keep = list(range(best_lag + 2)) + [last]
        sub = self.gram[np.ix_(keep, keep)].copy()
        for z in self.head[best_lag:]:
            zk = z[keep]
            sub += np.outer(zk, zk)
        nobs = self.n - 1 - best_lag
        k = best_lag + 2
        beta, ssr, xtx, _ = self._solve(sub, k, nobs)
        se = math.sqrt(ssr / (nobs - k) * np.linalg.inv(xtx)[1, 1])
        stat = float(beta[1] / se)
        return stat, adf_pvalue(stat), best_lag, nobs


def _adf_row(tick, name: str, acc: AdfAccumulator) -> dict:
    try:
        stat, pv, lag, nobs = acc.result()
        return {"ticker": tick, "series": name, "adf_stat": stat, "p_value": pv,
                "used_lag": lag, "n_obs": nobs, "stationary": pv < 0.05, "status": "ok"}
    except (ValueError, np.linalg.LinAlgError):
        return {"ticker": tick, "series": name, "adf_stat": None, "p_value": None,
                "used_lag": None, "n_obs": acc.n, "stationary": None, "status": "too_short"}


def _adf_stream(key: str, col: str):
    """Per partition: rows clustered by key and sorted by time, with the series' count of
    values in ``_n``; a series may span many batches, and only its two accumulators are held.
    Missing values (NaN after Arrow conversion) are skipped."""
    def run(batches):
        current, levels, diffs, last_x = None, None, None, None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key].to_numpy()
            xs = pdf[col].to_numpy(dtype=float)
            ns = pdf["_n"].to_numpy()
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            bounds = list(starts) + [len(keys)]
            out = []
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                if keys[lo] != current:
                    if current is not None:
                        out += [_adf_row(current, "levels", levels),
                                _adf_row(current, "differences", diffs)]
                    current = keys[lo]
                    n = int(ns[lo])
                    levels, diffs, last_x = AdfAccumulator(n), AdfAccumulator(max(n - 1, 0)), None
                seg = xs[lo:hi]
                seg = seg[~np.isnan(seg)]
                if len(seg) == 0:
                    continue
                levels.feed(seg)
                prev = seg if last_x is None else np.r_[last_x, seg]
                diffs.feed(np.diff(prev))
                last_x = seg[-1:]
            if out:
                yield pd.DataFrame(out, columns=ADF_COLUMNS)
        if current is not None:
            yield pd.DataFrame([_adf_row(current, "levels", levels),
                                _adf_row(current, "differences", diffs)], columns=ADF_COLUMNS)
    return run


ADF_COLUMNS = ["ticker", "series", "adf_stat", "p_value", "used_lag", "n_obs", "stationary",
               "status"]


def adf_tests(df: DataFrame, key: str, ts: str, col: str) -> DataFrame:
    """ADF test of levels and first differences per series: one row per (series, kind).

    NULL and NaN values are left out of a series; a series without any value reports
    ``too_short`` for both kinds. One window over the series gives each row its series'
    value count and leaves rows clustered by key and sorted by time (the window buffer
    spills like a sort); the rows are then streamed through an accumulator per series, so
    no series is ever held whole in memory.
    """
    value = F.col(col).cast("double")
    value = F.when(value.isNotNull() & ~F.isnan(value), value)
    whole = (Window.partitionBy(key).orderBy(ts)
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rows = df.select(key, ts, value.alias(col)).withColumn("_n", F.count(col).over(whole))
    return rows.sortWithinPartitions(key, ts).mapInPandas(_adf_stream(key, col), ADF_SCHEMA)
