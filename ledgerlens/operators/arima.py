"""Seasonal ARIMA forecasts of many hourly series at once.

The model is of order (2,1,2)x(1,1,1) with a season of a day. Its six coefficients minimise the sum of squared
one-step errors by Gauss-Newton steps. A step needs only a 6x6 matrix per series, which is summed over chunks of hours,
so the chunks of all series are worked on in parallel and no task holds a whole series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..session import written
from .series import with_halo

DOUBLES = ArrayType(DoubleType())
SEASON = 24
DIFFERENCED = SEASON + 1  # hours lost to the daily and the hourly difference
WARM_UP_HOURS = 4000  # earlier hours that a chunk reads, for the moving average to forget its start
MIN_HOURS = 14 * SEASON
FIRST_GUESS = [0.3, 0.0, 0.1, -0.3, 0.0, -0.8]  # hourly AR (2), daily AR, hourly MA (2), daily MA
K = len(FIRST_GUESS)
FFT_POINTS = 1 << 16  # long enough for any admissible filter to die out


def _seasonal(c: float) -> np.ndarray:
    return np.concatenate([[1.0], np.zeros(SEASON - 1), [c]])


def _polynomials(theta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    a1, a2, sa, m1, m2, sm = theta
    return np.array([1.0, -a1, -a2]), _seasonal(-sa), np.array([1.0, m1, m2]), _seasonal(sm)


def _times(x: np.ndarray, poly: np.ndarray) -> np.ndarray:
    return np.convolve(x, poly)[:len(x)]


def _spectrum(x: np.ndarray) -> np.ndarray:
    return np.fft.rfft(x, FFT_POINTS)


def _series(spectrum: np.ndarray, n: int) -> np.ndarray:
    return np.fft.irfft(spectrum, FFT_POINTS)[:n]


def _errors(y: np.ndarray, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-step errors of the differenced series, and their derivatives by each coefficient."""
    ar, sar, ma, sma = _polynomials(theta)
    z = _times(_times(y, np.array([1.0, -1.0])), _seasonal(-1.0))[DIFFERENCED:]
    hourly, daily = _spectrum(ma), _spectrum(sma)
    w = _series(_spectrum(z) / hourly / daily, len(z))
    by_hour, by_day = _times(w, sar), _times(w, ar)
    e = _times(by_hour, ar)
    errors = _spectrum(e)
    e_hour, e_day = _series(errors / hourly, len(e)), _series(errors / daily, len(e))
    lagged = [(by_hour, 1), (by_hour, 2), (by_day, SEASON), (e_hour, 1), (e_hour, 2), (e_day, SEASON)]
    return e, -np.column_stack([np.concatenate([np.zeros(k), x])[:len(x)] for x, k in lagged])


def _admissible(theta: np.ndarray, limit: float = 0.99) -> np.ndarray:
    """The nearest coefficients, one by one, for which the model is stationary and invertible."""
    a1, a2, sa, m1, m2, sm = theta
    a2, sa, m2, sm = np.clip([a2, sa, m2, sm], -limit, limit)
    return np.array([np.clip(a1, -limit * (1 - a2), limit * (1 - a2)), a2, sa,
                     np.clip(m1, -limit * (1 + m2), limit * (1 + m2)), m2, sm])


@F.pandas_udf(DOUBLES)
def _equations(values: pd.Series, own: pd.Series, state: pd.Series) -> pd.Series:
    """Squared error, gradient and matrix of one chunk at the coefficients to try."""
    out = []
    for y, n, s in zip(values, own, state):
        e, d = _errors(y, s[:K])
        start = max(len(e) - n, 2 * DIFFERENCED)
        e, d = e[start:], d[start:]
        out.append(np.concatenate([[e @ e], d.T @ e, (d.T @ d).ravel()]))
    return pd.Series(out)


@F.pandas_udf(DOUBLES)
def _step(sums: pd.Series, state: pd.Series) -> pd.Series:
    """Next coefficients to try. A state holds these, the damping, and the best coefficients with their sums."""
    out = []
    for new, s in zip(sums, state):
        damping, best = s[K], s[K + 1:]
        if new[0] < best[K]:
            damping, best = damping / 5, np.concatenate([s[:K], new])
        else:
            damping *= 10
        gradient, matrix = best[K + 1:2 * K + 1], best[2 * K + 1:].reshape(K, K)
        move = np.linalg.lstsq(matrix + damping * np.diag(np.diag(matrix)), gradient, rcond=None)[0]
        out.append(np.concatenate([_admissible(best[:K] - move), [damping], best]))
    return pd.Series(out)


@F.pandas_udf(DOUBLES)
def _continue(values: pd.Series, state: pd.Series, hours: pd.Series) -> pd.Series:
    """The series after its last value, with no further errors."""
    out = []
    for y, s, n in zip(values, state, hours):
        if len(y) < MIN_HOURS:
            out.append(np.resize(y[-SEASON:], n))
            continue
        theta = s[K + 1:2 * K + 1]
        ar, sar, ma, sma = _polynomials(theta)
        past = -np.convolve(np.convolve(ar, sar), np.convolve([1.0, -1.0], _seasonal(-1.0)))[:0:-1]
        shocks = np.convolve(ma, sma)[:0:-1]
        e = np.concatenate([_errors(y, theta)[0][-len(shocks):], np.zeros(n)])
        x = np.concatenate([y[-len(past):], np.zeros(n)])
        for t in range(n):
            x[len(past) + t] = past @ x[t:t + len(past)] + shocks @ e[t:t + len(shocks)]
        out.append(x[len(past):])
    return pd.Series(out)


def arima_forecast(series: DataFrame, key: str, h: str, value: str, horizon: int, passes: int = 6) -> DataFrame:
    """The ``horizon`` hours after each series: (key, h, predicted).

    ``series`` has one row per key and hour without gaps or NULLs. Series of less than two weeks, too short for the
    model, repeat their last day.
    """
    spark = series.sparkSession
    chunks = with_halo(series.select(key, h, value), key, h, WARM_UP_HOURS, 0).groupBy(key, "_c").agg(
        F.array_sort(F.collect_list(F.struct(h, value))).getField(value).alias("_values"),
        F.count_if("_home").alias("_own"), F.max(h).alias("_until")).where(F.col("_own") > 0)
    chunks = written(spark, chunks, "arima_chunks")
    start = [*FIRST_GUESS, 0.001, *FIRST_GUESS, float("inf"), *[0.0] * (K + K * K)]
    fits = chunks.select(key).distinct().withColumn("_state", F.array(*[F.lit(x) for x in start]))
    for _ in range(passes):
        parts = chunks.where(F.size("_values") >= MIN_HOURS).join(fits, key).select(
            key, _equations("_values", "_own", "_state").alias("_part"))
        sums = parts.groupBy(key).agg(F.array(*[F.sum(F.get("_part", F.lit(i))) for i in range(1 + K + K * K)]).alias("_sums"))
        fits = written(spark, fits.join(sums, key, "left").select(
            key, F.when(F.col("_sums").isNull(), F.col("_state")).otherwise(
                _step(F.coalesce("_sums", F.array(*[F.lit(0.0)] * (1 + K + K * K))), "_state")).alias("_state")), "arima_fits")
    last = chunks.groupBy(key).agg(F.max_by("_values", "_c").alias("_values"), F.max("_until").alias("_until"))
    # A series is a small row but long work, so the number of partitions is fixed.
    each = last.join(fits, key).repartition(spark.sparkContext.defaultParallelism, key)
    ahead = each.select(key, "_until", F.posexplode(_continue("_values", "_state", F.lit(horizon))).alias(
        "_i", "predicted"))
    return ahead.select(key, (F.col("_until") + F.col("_i") + 1).alias(h), "predicted")
