"""Hourly electricity load per zone: regularisation, resampling, seasonality, anomalies, decomposition and forecasts.

Most jobs start from the *regular load*: each zone's readings on a complete
hourly grid, repeated hours averaged and missing hours interpolated. Windows
over a zone run in chunks of hours with halos (see ``operators.series``), and
per-zone model fits aggregate sufficient statistics across tasks, so no task
holds a whole zone history.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import calendar_features
from ..functions.numeric import round_half_even
from ..operators.arima import arima_forecast
from ..operators.boosting import fit_boosted_trees
from ..operators.ordered import exact_quantiles
from ..operators.relational import union_tagged
from ..operators.robust import robust_decomposition
from ..operators.series import at_offset, chunk_window, hour_index, hour_ts, regular_hours, with_halo, with_past
from ..session import fresh_subdir, reusable, written
from ..sources.tables import read_table

HOLDOUT_HOURS = 720
PERIODS = (24, 168)
FEATURES = ["hour", "weekday", "month", "year", "quarter", "day_of_year", "iso_week", "is_weekend", "lag_24",
            "lag_168", "mean_prev_24", "mean_prev_168"]
# At a learning rate of 0.05, later trees change the load by less than a hundredth of its spread.
BOOSTED_TREES = 80
NAIVE_MODELS = {"last_value": 1, "seasonal_24": 24, "seasonal_168": 168}
AR_TRAIN_HOURS = 2 * 365 * 24
NORMAL_2SD_SHARE = 0.9545


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_hourly")


def regular_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular load keyed by (zone, h), h the hour index; see ``load_regularize``."""
    return regular_hours(raw_load(spark, data_dir), "zone", "ts", "load_mw")


def load_regularity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours that the raw readings repeat, and hours of each zone's grid without any reading."""
    reg = regular_load(spark, data_dir)
    issues = F.array_compact(F.array(F.when(F.col("readings") > 1, F.lit("repeated")),
                                     F.when(F.col("observed").isNull(), F.lit("missing"))))
    return reg.select("zone", hour_ts("h").alias("ts"), F.explode(issues).alias("issue"), F.col("readings").cast("long"))


def load_regularize(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Complete hourly series per zone from its first to its last reading.

    Writes the repeated- and missing-hour report to ``report_dir``, or to a new
    folder under the session's shared checkpoint folder.
    """
    load_regularity_report(spark, data_dir).write.mode("overwrite").parquet(
        report_dir or fresh_subdir(spark, "load_regularity_report"))
    return regular_load(spark, data_dir).select("zone", hour_ts("h").alias("ts"), "observed", "load_mw", "filled")


def load_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = regular_load(spark, data_dir).withColumn("d", F.to_date(hour_ts("h")))
    days = reg.groupBy("zone", "d").agg(F.sum("load_mw").alias("s"), F.count("load_mw").alias("c"),
                                        F.count(F.lit(1)).alias("hours"))
    ends = {"day": F.col("d"), "month": F.last_day("d"), "year": F.make_date(F.year("d"), F.lit(12), F.lit(31))}
    rows = F.array(*[F.struct(F.lit(g).alias("grain"), e.alias("period_end")) for g, e in ends.items()])
    per = days.select("zone", "s", "c", "hours", F.inline(rows)).groupBy("zone", "grain", "period_end").agg(
        F.sum("s").alias("s"), F.sum("c").alias("c"), F.sum("hours").alias("hours"))
    return per.select("zone", "grain", "period_end", F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("mean_load"),
                      F.col("hours").cast("long"))


def _calendar(reg: DataFrame) -> DataFrame:
    ts = hour_ts("h")
    return reg.select("*", *[c.alias(n) for n, c in calendar_features(ts).items()])


def load_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _calendar(regular_load(spark, data_dir).where(F.col("load_mw").isNotNull()))
    parts = F.array(*[F.struct(F.lit(p).alias("part"), F.col(p).cast("int").alias("value"))
                      for p in ("hour", "weekday", "month")])
    long = reg.select("zone", "load_mw", F.inline(parts))
    by = ["zone", "part", "value"]
    means = long.groupBy(*by).agg(F.avg("load_mw").alias("mean"))
    q = exact_quantiles(long, by, "load_mw", [0.25, 0.5, 0.75])
    qs = q.groupBy(*by).agg(*[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(n)
                              for n, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))])
    w = Window.partitionBy("zone", "part")
    j = means.join(qs, by)
    peak = F.row_number().over(w.orderBy(F.col("mean").desc(), "value")) == 1
    trough = F.row_number().over(w.orderBy(F.col("mean").asc(), "value")) == 1
    return j.select(*by, "mean", "q25", "q50", "q75", peak.alias("is_peak"), trough.alias("is_trough"))


def load_seasonal_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _calendar(regular_load(spark, data_dir).where(F.col("load_mw").isNotNull()))
    rows = F.array(F.struct(F.lit("year_hour").alias("matrix"), F.col("year").cast("int").alias("row_value")),
                   F.struct(F.lit("weekday_hour").alias("matrix"), F.col("weekday").cast("int").alias("row_value")))
    return reg.select("zone", F.col("hour").cast("int").alias("hour"), "load_mw", F.inline(rows)).groupBy(
        "zone", "matrix", "row_value", "hour").agg(F.avg("load_mw").alias("mean_load"))


def _zone_moments(raw: DataFrame) -> DataFrame:
    """Mean and deviation per zone, stored so that the planner knows their size and joins them without a shuffle."""
    return written(raw.sparkSession, raw.where(F.col("load_mw").isNotNull()).groupBy("zone").agg(
        F.avg("load_mw").alias("_mean"), F.stddev_samp("load_mw").alias("_sd")), "zone_moments")


def load_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_load(spark, data_dir)
    j = raw.where(F.col("load_mw").isNotNull()).join(_zone_moments(raw), "zone")
    z = (F.col("load_mw") - F.col("_mean")) / F.col("_sd")
    return j.where((F.col("_sd") > 0) & (F.abs(z) > 3)).select("zone", "ts", "load_mw", z.alias("z"))


def load_clip_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_load(spark, data_dir)
    j = raw.join(_zone_moments(raw), "zone", "left")
    lo, hi = F.col("_mean") - 3 * F.col("_sd"), F.col("_mean") + 3 * F.col("_sd")
    clipped = F.when(F.col("_sd").isNull() | F.col("load_mw").isNull(), F.col("load_mw")).otherwise(F.least(F.greatest("load_mw", lo), hi))
    return j.select("zone", "ts", "load_mw", clipped.alias("clipped"))


def _complete_zones(reg: DataFrame) -> DataFrame:
    """Regular load of zones without any NULL load, with each zone's first hour."""
    ok = reg.groupBy("zone").agg(F.count_if(F.col("load_mw").isNull()).alias("_nulls"), F.min("h").alias("_h0"))
    return reg.join(ok.where(F.col("_nulls") == 0).drop("_nulls"), "zone")


def decomposition(reg: DataFrame) -> DataFrame:
    """Classical additive decomposition for daily and weekly periods: (zone, period, h, load_mw, trend, seasonal,
    remainder)."""
    z = _complete_zones(reg).select("zone", "h", "load_mw", "_h0")
    half = max(PERIODS) // 2
    w = chunk_window("zone", "h")
    x = with_halo(z, "zone", "h", half, half)
    cols = []
    for p in PERIODS:
        k = p // 2
        frame = w.rangeBetween(-k, k)
        full = F.count("load_mw").over(frame) == p + 1
        ends = at_offset("load_mw", w, -k) + at_offset("load_mw", w, k)
        cols.append(F.when(full, (F.sum("load_mw").over(frame) - 0.5 * ends) / p).alias(f"t{p}"))
    x = x.select("zone", "h", "load_mw", "_h0", "_home", *cols).where("_home")
    long = x.select("zone", "h", "load_mw", "_h0", F.inline(F.array(*[
        F.struct(F.lit(p).alias("period"), F.col(f"t{p}").alias("trend")) for p in PERIODS])))
    long = long.withColumn("phase", F.pmod(F.col("h") - F.col("_h0"), F.col("period")))
    phase = long.groupBy("zone", "period", "phase").agg(F.avg(F.col("load_mw") - F.col("trend")).alias("_pm"))
    level = phase.groupBy("zone", "period").agg(F.avg("_pm").alias("_lvl"))
    seas = phase.join(level, ["zone", "period"]).select("zone", "period", "phase",
                                                        (F.col("_pm") - F.col("_lvl")).alias("seasonal"))
    out = long.join(seas, ["zone", "period", "phase"], "left")
    return out.select("zone", F.col("period").cast("int").alias("period"), "h", "load_mw", "trend", "seasonal",
                      (F.col("load_mw") - F.col("trend") - F.col("seasonal")).alias("remainder"))


def load_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    d = decomposition(regular_load(spark, data_dir))
    return d.select("zone", "period", hour_ts("h").alias("ts"), "load_mw", "trend", "seasonal", "remainder")


def load_robust_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, season and remainder that single spikes don't distort. The regular load has gaps only before a zone's first
    and after its last known hour, so that what remains without them is complete."""
    reg = regular_load(spark, data_dir).where("load_mw IS NOT NULL")
    d = robust_decomposition(reg, "zone", "h", "load_mw", PERIODS)
    return d.select("zone", "period", hour_ts("h").alias("ts"), "load_mw", "trend", "seasonal", "remainder")


def load_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    d = decomposition(regular_load(spark, data_dir)).where(F.col("remainder").isNotNull())
    s = d.groupBy("zone", "period").agg(F.count(F.lit(1)).alias("n"), F.avg("remainder").alias("mean"),
                                        F.stddev_samp("remainder").alias("std"), F.min("remainder").alias("min"),
                                        F.max("remainder").alias("max"))
    j = d.join(s, ["zone", "period"])
    share = j.groupBy("zone", "period").agg(
        (F.count_if(F.abs(F.col("remainder") - F.col("mean")) <= 2 * F.col("std")) / F.count(F.lit(1))).alias("share"))
    return s.join(share, ["zone", "period"]).select(
        "zone", "period", "n", "mean", "std", "min", "max",
        F.when(F.col("std").isNotNull(), F.col("share")).alias("share_within_2sd"),
        F.lit(NORMAL_2SD_SHARE).alias("normal_share"))


def lag_features(reg: DataFrame) -> DataFrame:
    """Calendar, lag and trailing-mean features on the regular grid, keyed by (zone, h)."""
    x = with_past(reg, "zone", "h", "load_mw", PERIODS)
    cal = {n: (c.cast("int") if n != "is_weekend" else c) for n, c in calendar_features(hour_ts("h")).items()}
    return x.select("zone", "h", "load_mw", *[c.alias(n) for n, c in cal.items()], "lag_24", "lag_168",
                    "mean_prev_24", "mean_prev_168")


def load_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    f = lag_features(regular_load(spark, data_dir))
    return f.select("zone", hour_ts("h").alias("ts"), *[c for c in f.columns if c not in ("zone", "h")])


def with_holdout(reg: DataFrame, horizon: int = HOLDOUT_HOURS) -> DataFrame:
    """Flag each zone's last ``horizon`` grid hours; ``_hlt`` is the zone's last training hour."""
    ends = reg.groupBy("zone").agg((F.max("h") - horizon).alias("_hlt"))
    return reg.join(ends, "zone").withColumn("holdout", F.col("h") > F.col("_hlt"))


def naive_predictions(reg: DataFrame, horizon: int = HOLDOUT_HOURS) -> DataFrame:
    """(zone, model, h, actual, predicted) for the three baseline forecasts over the holdout."""
    x = with_holdout(reg, horizon)
    hold = x.where("holdout").select("zone", "h", F.col("load_mw").alias("actual"), "_hlt")
    src = F.array(*[F.struct(F.lit(m).alias("model"),
                             (F.col("_hlt") - (p - 1) + F.pmod(F.col("h") - (F.col("_hlt") - (p - 1)), F.lit(p)))
                             .alias("src")) for m, p in NAIVE_MODELS.items()])
    q = hold.select("zone", "h", "actual", F.inline(src))
    values = reg.select("zone", F.col("h").alias("src"), F.col("load_mw").alias("predicted"))
    return q.join(values, ["zone", "src"], "left").select("zone", "model", "h", "actual", "predicted")


def forecast_errors(pred: DataFrame) -> DataFrame:
    """MAE, RMSE and MAPE per (zone, model) over rows with an actual value; rank by MAE, ties by model."""
    p = pred.where(F.col("actual").isNotNull())
    err = F.col("predicted") - F.col("actual")
    g = p.groupBy("zone", "model").agg(
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        (100.0 * F.avg(F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual"))))).alias("mape"))
    rank = F.row_number().over(Window.partitionBy("zone").orderBy(F.col("mae").asc_nulls_last(), "model"))
    return g.select("zone", "model", "mae", "rmse", "mape", rank.cast("int").alias("rank"))


def load_naive_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_errors(naive_predictions(regular_load(spark, data_dir)))


def boosted_predictions(spark: SparkSession, reg: DataFrame, trees: int, seed: int, out_dir: str | None) -> DataFrame:
    feats = reusable(spark, with_holdout(lag_features(reg)).withColumn("is_weekend", F.col("is_weekend").cast("int")))
    complete = F.greatest(*[F.col(c).isNull() for c in [*FEATURES, "load_mw"]]) == F.lit(False)
    train = feats.where(~F.col("holdout") & complete)
    hold = feats.where(F.col("holdout") & F.col("load_mw").isNotNull())
    model = fit_boosted_trees(train, FEATURES, "load_mw", trees, seed=seed)
    model.save(spark, out_dir or fresh_subdir(spark, "load_boosted_model"))
    return hold.select("zone", "h", F.col("load_mw").alias("actual"), model.predict().alias("predicted"))


def load_boosted_forecast(spark: SparkSession, data_dir: str, trees: int = BOOSTED_TREES, seed: int = 11,
                          out_dir: str | None = None) -> DataFrame:
    """One-step-ahead boosted-tree forecast of each zone's holdout, from all hours before it with complete features.
    Importances and the model go to ``out_dir`` (default: a new folder under the shared checkpoint folder)."""
    p = boosted_predictions(spark, regular_load(spark, data_dir), trees, seed, out_dir)
    return p.select("zone", hour_ts("h").alias("ts"), "actual", "predicted")


def seasonal_ar_predictions(reg: DataFrame, horizon: int = HOLDOUT_HOURS,
                            train_hours: int = AR_TRAIN_HOURS) -> DataFrame:
    """(zone, h, actual, predicted) over the holdout, from at most ``train_hours`` hours before it."""
    x = with_holdout(reg, horizon)
    train = x.where(~F.col("holdout") & (F.col("h") > F.col("_hlt") - train_hours) & F.col("load_mw").isNotNull())
    hold = x.where("holdout").where(F.col("load_mw").isNotNull()).select("zone", "h", F.col("load_mw").alias("actual"))
    return hold.join(arima_forecast(train, "zone", "h", "load_mw", horizon), ["zone", "h"], "left")


def load_seasonal_ar_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA forecast of each zone's holdout, all hours of it from training data alone."""
    p = seasonal_ar_predictions(regular_load(spark, data_dir))
    return p.select("zone", hour_ts("h").alias("ts"), "actual", "predicted")


HARMONICS = {24.0: 6, 168.0: 4, 8766.0: 8}
TREND_KNOTS = 8


def _design(t: np.ndarray, h: np.ndarray, knots: np.ndarray) -> np.ndarray:
    cols = [np.ones_like(t), t] + [np.maximum(t - k, 0.0) for k in knots]
    for period, order in HARMONICS.items():
        for k in range(1, order + 1):
            ang = 2 * math.pi * k * (h % period) / period
            cols += [np.sin(ang), np.cos(ang)]
    return np.column_stack(cols)


def _design_inputs(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    span = np.maximum(pdf._h1.to_numpy(float) - pdf._h0.to_numpy(float), 1.0)
    t = (pdf.h.to_numpy(float) - pdf._h0.to_numpy(float)) / span
    return t, pdf.h.to_numpy(float)


_KNOTS = np.linspace(0.0, 0.8, TREND_KNOTS + 2)[1:-1]
_K = 2 + len(_KNOTS) + 2 * sum(HARMONICS.values())


def harmonic_predictions(spark: SparkSession, reg: DataFrame, horizon: int = HOLDOUT_HOURS,
                         ridge: float = 1e-6) -> DataFrame:
    """Per zone, least squares of log load on a piecewise-linear trend and Fourier terms.

    Each task folds its rows into per-zone partial normal equations; only those
    small matrices are shuffled, summed and solved, then applied to the holdout.
    """
    x = with_holdout(reg, horizon)
    bounds = x.where(~F.col("holdout")).groupBy("zone").agg(F.min("h").alias("_h0"), F.max("h").alias("_h1"))
    x = x.join(bounds, "zone")
    train = x.where(~F.col("holdout") & (F.col("load_mw") > 0)).select("zone", "h", "_h0", "_h1", F.log("load_mw")
                                                                       .alias("y"))
    k = _K

    def partial(batches):
        acc: dict[str, list] = {}
        for pdf in batches:
            for zone, g in pdf.groupby("zone"):
                X = _design(*_design_inputs(g), _KNOTS)
                yv = g.y.to_numpy(float)
                a = acc.setdefault(zone, [np.zeros((k, k)), np.zeros(k), 0.0, 0])
                a[0] += X.T @ X
                a[1] += X.T @ yv
                a[2] += float(yv @ yv)
                a[3] += len(yv)
        rows = [{"zone": z, "gram": a[0].ravel().tolist(), "xy": a[1].tolist(), "yy": a[2], "n": a[3]}
                for z, a in acc.items()]
        yield pd.DataFrame(rows, columns=["zone", "gram", "xy", "yy", "n"])

    part_schema = "zone string, gram array<double>, xy array<double>, yy double, n long"
    parts = train.mapInPandas(partial, part_schema)
    cells = parts.select("zone", F.posexplode(F.concat("gram", "xy", F.array("yy", F.col("n").cast("double")))).alias("i", "v"))
    sums = cells.groupBy("zone", "i").agg(F.sum("v").alias("v")).groupBy("zone").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "v"))), lambda c: c["v"]).alias("v"))
    summed = sums.select("zone", F.slice("v", 1, k * k).alias("gram"), F.slice("v", k * k + 1, k).alias("xy"),
                         F.get("v", F.lit(k * k + k)).alias("yy"), F.get("v", F.lit(k * k + k + 1)).alias("n"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            G = np.array(r.gram).reshape(k, k)
            xy = np.array(r.xy)
            scale = np.sqrt(np.maximum(np.diag(G), 1e-12))
            Gs = G / np.outer(scale, scale) + ridge * np.eye(k)
            beta = np.linalg.solve(Gs, xy / scale) / scale
            sse = max(float(r.yy - 2 * beta @ xy + beta @ G @ beta), 0.0)
            sigma = math.sqrt(sse / max(int(r.n) - k, 1))
            rows.append({"zone": r.zone, "coef": beta.tolist(), "sigma": sigma})
        return pd.DataFrame(rows, columns=["zone", "coef", "sigma"])

    fits = summed.groupBy("zone").applyInPandas(solve, "zone string, coef array<double>, sigma double")
    hold = x.where(F.col("holdout") & F.col("load_mw").isNotNull()).select(
        "zone", "h", "_h0", "_h1", F.col("load_mw").alias("actual")).join(fits, "zone")

    def predict(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            X = _design(*_design_inputs(pdf), _KNOTS)
            coef = np.vstack(pdf.coef.to_numpy())
            mu = np.einsum("ij,ij->i", X, coef)
            s = pdf.sigma.to_numpy(float)
            yield pd.DataFrame({"zone": pdf.zone, "h": pdf.h, "actual": pdf.actual, "predicted": np.exp(mu),
                                "lower": np.exp(mu - 1.959964 * s), "upper": np.exp(mu + 1.959964 * s)})

    return hold.mapInPandas(predict, "zone string, h long, actual double, predicted double, lower double, "
                                     "upper double")


def load_harmonic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    p = harmonic_predictions(spark, regular_load(spark, data_dir))
    return p.select("zone", hour_ts("h").alias("ts"), "actual", "predicted", "lower", "upper")


YEAR_HOURS = 364 * 24  # whole weeks, so that weekdays meet
LEVEL_HOURS = 28 * 24


def next_hours(reg: DataFrame, horizon: int) -> DataFrame:
    """Load of the ``horizon`` hours after each zone's grid: (zone, h, predicted).

    The load of the same weekday and hour a year earlier, moved by how much the last four weeks differ from theirs.
    A zone without that history gets the mean of the hour of day in its last observed week, or else its overall mean.
    Zones without any reading have no forecast.
    """
    reg = written(reg.sparkSession, reg.select("zone", "h", "load_mw"), "regular_load")
    seen = F.when(F.col("load_mw").isNotNull(), F.col("h"))
    ends = written(reg.sparkSession, reg.groupBy("zone").agg(
        F.max("h").alias("_end"), F.max(seen).alias("_seen"), F.avg("load_mw").alias("_mean")).where(
        F.col("_seen").isNotNull()), "zone_ends")
    known = reg.where(F.col("load_mw").isNotNull()).join(ends, "zone")
    age = F.col("_seen") - F.col("h")
    now = F.when(age < LEVEL_HOURS, F.col("load_mw"))
    then = F.when((age >= YEAR_HOURS) & (age < YEAR_HOURS + LEVEL_HOURS), F.col("load_mw"))
    moved = known.groupBy("zone").agg(
        F.when(F.count(then) == LEVEL_HOURS, F.avg(now) - F.avg(then)).alias("_moved"))
    daily = known.where(age < 7 * 24).groupBy("zone", F.pmod("h", F.lit(24)).alias("_hour")).agg(
        F.avg("load_mw").alias("_typical"))
    year_ago = known.where(age < YEAR_HOURS).select("zone", (F.col("h") + YEAR_HOURS).alias("h"),
                                                    F.col("load_mw").alias("_year_ago"))
    ahead = ends.select("zone", "_mean", F.explode(F.sequence(F.col("_end") + 1, F.col("_end") + horizon)).alias("h"))
    out = ahead.withColumn("_hour", F.pmod("h", F.lit(24))).join(year_ago, ["zone", "h"], "left").join(
        moved, "zone", "left").join(daily, ["zone", "_hour"], "left")
    return out.select("zone", "h", F.coalesce(F.col("_year_ago") + F.col("_moved"), "_typical", "_mean").alias("predicted"))


def load_next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's load in the 720 hours after its last reading; see ``next_hours``."""
    return next_hours(regular_load(spark, data_dir), HOLDOUT_HOURS).select("zone", hour_ts("h").alias("ts"), "predicted")


def forecast_leaderboard(spark: SparkSession, data_dir: str, stored: dict[str, DataFrame] | None = None,
                         trees: int = BOOSTED_TREES, seed: int = 11) -> DataFrame:
    """Errors of every forecast model over the holdout, ranked per zone.

    ``stored`` may hold results of the forecast jobs by model name (``boosted``, ``seasonal_ar``, ``harmonic``, or any
    other); only the models that it lacks are fitted.
    """
    reg = reusable(spark, regular_load(spark, data_dir))
    fits = {"boosted": lambda: boosted_predictions(spark, reg, trees, seed, None), "seasonal_ar": lambda: seasonal_ar_predictions(reg),
            "harmonic": lambda: harmonic_predictions(spark, reg)}
    own = {name: p.withColumn("h", hour_index("ts")) for name, p in (stored or {}).items()}
    own |= {name: fit() for name, fit in fits.items() if name not in own}
    preds = naive_predictions(reg).unionByName(union_tagged({m: p.select("zone", "h", "actual", "predicted") for m, p in own.items()}, "model"))
    e = forecast_errors(preds)
    return e.select("zone", "model", round_half_even("mae", 2).alias("mae"), round_half_even("rmse", 2).alias("rmse"),
                    round_half_even("mape", 2).alias("mape"), "rank")


# ---------------------------------------------------------------- DuckDB twins used as tests

REGULAR_LOAD_SQL = """
WITH raw AS (SELECT zone, CAST(floor(epoch(ts) / 3600) AS BIGINT) AS h, load_mw FROM load_hourly
             WHERE zone IS NOT NULL AND ts IS NOT NULL),
obs AS (SELECT zone, h, avg(load_mw) AS observed FROM raw GROUP BY ALL),
span AS (SELECT zone, min(h) AS lo, max(h) AS hi FROM obs GROUP BY ALL),
grid AS (SELECT zone, unnest(range(lo, hi + 1)) AS h FROM span),
g AS (SELECT grid.zone, grid.h, obs.observed FROM grid LEFT JOIN obs USING (zone, h)),
n AS (SELECT *,
        max(CASE WHEN observed IS NOT NULL THEN h END) OVER (PARTITION BY zone ORDER BY h
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ph,
        min(CASE WHEN observed IS NOT NULL THEN h END) OVER (PARTITION BY zone ORDER BY h
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nh FROM g),
v AS (SELECT n.*, p.observed AS pv, q.observed AS nv FROM n
      LEFT JOIN obs p ON p.zone = n.zone AND p.h = n.ph LEFT JOIN obs q ON q.zone = n.zone AND q.h = n.nh)
SELECT zone, h, observed,
       CASE WHEN observed IS NOT NULL THEN observed
            WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * (h - ph) / (nh - ph) END AS load_mw
FROM v
"""

LOAD_REGULARIZE_SQL = f"""
SELECT zone, make_timestamp(h * 3600 * 1000000) AS ts, observed, load_mw, observed IS NULL AS filled
FROM ({REGULAR_LOAD_SQL})
"""

LOAD_RESAMPLE_SQL = f"""
WITH r AS (SELECT zone, CAST(make_timestamp(h * 3600 * 1000000) AS DATE) AS d, load_mw FROM ({REGULAR_LOAD_SQL})),
g AS (SELECT zone, 'day' AS grain, d AS period_end, load_mw FROM r
      UNION ALL SELECT zone, 'month', last_day(d), load_mw FROM r
      UNION ALL SELECT zone, 'year', make_date(year(d), 12, 31), load_mw FROM r)
SELECT zone, grain, period_end, avg(load_mw) AS mean_load, count(*) AS hours FROM g GROUP BY ALL
"""

_CAL_SQL = f"""
SELECT zone, load_mw, CAST(hour(t) AS INTEGER) AS hour, CAST(isodow(t) - 1 AS INTEGER) AS weekday,
       CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year
FROM (SELECT zone, load_mw, make_timestamp(h * 3600 * 1000000) AS t FROM ({REGULAR_LOAD_SQL}))
WHERE load_mw IS NOT NULL
"""

LOAD_SEASONAL_PROFILE_SQL = f"""
WITH c AS ({_CAL_SQL}),
l AS (SELECT zone, 'hour' AS part, hour AS value, load_mw FROM c UNION ALL
      SELECT zone, 'weekday', weekday, load_mw FROM c UNION ALL SELECT zone, 'month', month, load_mw FROM c),
s AS (SELECT zone, part, value, avg(load_mw) AS mean, quantile_cont(load_mw, 0.25) AS q25,
             quantile_cont(load_mw, 0.5) AS q50, quantile_cont(load_mw, 0.75) AS q75 FROM l GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY zone, part ORDER BY mean DESC, value) = 1 AS is_peak,
          row_number() OVER (PARTITION BY zone, part ORDER BY mean ASC, value) = 1 AS is_trough FROM s
"""

LOAD_SEASONAL_MATRIX_SQL = f"""
WITH c AS ({_CAL_SQL})
SELECT zone, 'year_hour' AS matrix, year AS row_value, hour, avg(load_mw) AS mean_load FROM c GROUP BY ALL
UNION ALL
SELECT zone, 'weekday_hour', weekday, hour, avg(load_mw) FROM c GROUP BY ALL
"""

LOAD_ZSCORE_ANOMALIES_SQL = """
WITH s AS (SELECT zone, avg(load_mw) AS m, stddev_samp(load_mw) AS sd FROM load_hourly WHERE load_mw IS NOT NULL
           GROUP BY zone)
SELECT l.zone, l.ts, l.load_mw, (l.load_mw - s.m) / s.sd AS z
FROM load_hourly l JOIN s USING (zone)
WHERE l.load_mw IS NOT NULL AND s.sd > 0 AND abs((l.load_mw - s.m) / s.sd) > 3
"""

LOAD_CLIP_SIGMA_SQL = """
WITH s AS (SELECT zone, avg(load_mw) AS m, stddev_samp(load_mw) AS sd FROM load_hourly WHERE load_mw IS NOT NULL
           GROUP BY zone)
SELECT l.zone, l.ts, l.load_mw,
       CASE WHEN s.sd IS NULL OR l.load_mw IS NULL THEN l.load_mw ELSE least(greatest(l.load_mw, s.m - 3 * s.sd), s.m + 3 * s.sd) END
         AS clipped
FROM load_hourly l LEFT JOIN s USING (zone)
"""

LOAD_LAG_FEATURES_SQL = f"""
WITH r AS ({REGULAR_LOAD_SQL}),
f AS (SELECT zone, h, load_mw,
        max(load_mw) OVER (PARTITION BY zone ORDER BY h RANGE BETWEEN 24 PRECEDING AND 24 PRECEDING) AS lag_24,
        max(load_mw) OVER (PARTITION BY zone ORDER BY h RANGE BETWEEN 168 PRECEDING AND 168 PRECEDING) AS lag_168,
        count(load_mw) OVER (PARTITION BY zone ORDER BY h RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING) AS c24,
        avg(load_mw) OVER (PARTITION BY zone ORDER BY h RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING) AS a24,
        count(load_mw) OVER (PARTITION BY zone ORDER BY h RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING) AS c168,
        avg(load_mw) OVER (PARTITION BY zone ORDER BY h RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING) AS a168
      FROM r),
t AS (SELECT *, make_timestamp(h * 3600 * 1000000) AS ts FROM f)
SELECT zone, ts, load_mw, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
       CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year, CAST(quarter(ts) AS INTEGER) AS quarter,
       CAST(dayofyear(ts) AS INTEGER) AS day_of_year, CAST(weekofyear(ts) AS INTEGER) AS iso_week,
       isodow(ts) >= 6 AS is_weekend, lag_24, lag_168,
       CASE WHEN c24 = 24 THEN a24 END AS mean_prev_24, CASE WHEN c168 = 168 THEN a168 END AS mean_prev_168
FROM t
"""

LOAD_NAIVE_ERRORS_SQL = f"""
WITH r AS ({REGULAR_LOAD_SQL}),
e AS (SELECT zone, max(h) - 720 AS hlt FROM r GROUP BY zone),
hold AS (SELECT r.zone, r.h, r.load_mw AS actual, e.hlt FROM r JOIN e USING (zone) WHERE r.h > e.hlt),
m AS (SELECT * FROM (VALUES ('last_value', 1), ('seasonal_24', 24), ('seasonal_168', 168)) t(model, p)),
q AS (SELECT hold.zone, m.model, hold.actual, hold.hlt - (m.p - 1) + ((hold.h - (hold.hlt - (m.p - 1))) % m.p) AS src
      FROM hold, m),
p AS (SELECT q.zone, q.model, q.actual, r.load_mw AS predicted FROM q LEFT JOIN r ON r.zone = q.zone AND r.h = q.src
      WHERE q.actual IS NOT NULL),
g AS (SELECT zone, model, avg(abs(predicted - actual)) AS mae, sqrt(avg((predicted - actual) ^ 2)) AS rmse,
             100.0 * avg(CASE WHEN actual <> 0 THEN abs(predicted - actual) / abs(actual) END) AS mape
      FROM p GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY zone ORDER BY mae ASC NULLS LAST, model) AS INTEGER) AS rank FROM g
"""
