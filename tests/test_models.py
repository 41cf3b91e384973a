"""Checks for queries whose result is statistical: brute-force recomputation, held-out accuracy and error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import churn


def _rentals(d):
    return pd.read_parquet(f"{d}/rental_days.parquet")


def test_churn_drivers_rank_every_attribute(spark, sf_dir):
    out = churn.churn_drivers(spark, sf_dir).toPandas().sort_values("rank")
    assert len(out) == 19
    assert list(out["rank"]) == list(range(1, 20))
    assert out.importance.is_monotonic_decreasing
    assert out.importance.sum() == pytest.approx(1.0, abs=1e-6)


def _naive_mae(spark, d, model):
    from ledgerlens.plans import load
    e = load.load_naive_errors(spark, d).toPandas()
    return e[e.model == model].set_index("zone").mae


def _pooled_mae(pdf):
    return (pdf.predicted - pdf.actual).abs().mean()


def test_harmonic_forecast_quality(spark, sf_dir):
    from ledgerlens.plans import load
    out = load.load_harmonic_forecast(spark, sf_dir).toPandas()
    assert (out.lower <= out.predicted).all() and (out.predicted <= out.upper).all()
    assert ((out.actual >= out.lower) & (out.actual <= out.upper)).mean() >= 0.8
    assert _pooled_mae(out) < _naive_mae(spark, sf_dir, "seasonal_24").mean()


def test_next_month_beats_the_last_day(spark, sf_dir, tmp_path):
    from ledgerlens.plans import load
    raw = load.raw_load(spark, sf_dir)
    ends = raw.groupBy("zone").agg(F.max("ts").alias("end"))
    raw.join(ends, "zone").where(F.col("ts") <= F.col("end") - F.expr("INTERVAL 720 HOURS")).drop("end").write.parquet(
        str(tmp_path / "load_hourly.parquet"))
    out = load.load_next_month_forecast(spark, str(tmp_path)).toPandas()
    assert out.predicted.notna().all()
    both = out.merge(raw.toPandas().dropna(), on=["zone", "ts"])
    assert (both.predicted - both.load_mw).abs().mean() < _naive_mae(spark, sf_dir, "seasonal_24").mean()


def test_seasonal_ar_forecast_quality(spark, sf_dir):
    from ledgerlens.plans import load
    out = load.load_seasonal_ar_forecast(spark, sf_dir).toPandas()
    assert out.groupby("zone").size().max() <= 720
    assert _pooled_mae(out) < _naive_mae(spark, sf_dir, "seasonal_24").mean()


def test_boosted_forecast_quality_and_artifacts(spark, sf_dir, tmp_path):
    from ledgerlens.plans import load
    out = load.load_boosted_forecast(spark, sf_dir, trees=30, out_dir=str(tmp_path / "boosted")).toPandas()
    assert _pooled_mae(out) < _naive_mae(spark, sf_dir, "seasonal_168").mean()
    imp = pd.read_parquet(tmp_path / "boosted" / "feature_importances")
    assert sorted(imp.feature) == sorted(load.FEATURES)
    assert (tmp_path / "boosted" / "model").is_dir()


def test_boosted_trees_match_those_of_spark(spark, tmp_path):
    """Without sampling, and with fewer values than bins, both grow the same trees."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor
    from ledgerlens.operators.boosting import BoostedTrees, fit_boosted_trees
    rng = np.random.default_rng(5)
    x = pd.DataFrame({"a": rng.integers(0, 24, 3000), "b": rng.integers(0, 7, 3000) / 2, "c": rng.integers(0, 2, 3000)})
    x["y"] = 50 * np.sin(x.a / 4) + x.b ** 2 * (1 + x.c) + rng.normal(0, 3, 3000)
    rows = spark.createDataFrame(x).repartition(5).checkpoint()
    features = ["a", "b", "c"]
    model = fit_boosted_trees(rows, features, "y", 12, depth=3, sampled=1.0)
    model.save(spark, str(tmp_path))
    again = BoostedTrees.load(spark, str(tmp_path), features)
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    other = GBTRegressor(labelCol="y", maxIter=12, stepSize=0.05, maxDepth=3, maxBins=64).fit(vectors)
    out = other.transform(vectors).select("prediction", model.predict().alias("own"), again.predict().alias("again")).toPandas()
    np.testing.assert_allclose(out.own, out.prediction, rtol=1e-9, atol=1e-9)
    np.testing.assert_array_equal(out.again, out.own)
    np.testing.assert_allclose(model.importances, other.featureImportances.toArray(), atol=1e-9)
    with pytest.raises(ValueError, match="no rows"):
        fit_boosted_trees(rows.where("a < 0"), features, "y", 1)


def test_decomposition_against_brute_force(spark, small_dir):
    from ledgerlens.plans import load
    out = load.load_decompose(spark, small_dir).toPandas()
    raw = pd.read_parquet(f"{small_dir}/load_hourly.parquet")
    for zone, g in raw.groupby("zone"):
        s = g.groupby("ts").load_mw.mean()
        s = s.reindex(pd.date_range(s.index.min(), s.index.max(), freq="h")).interpolate(limit_area="inside")
        if s.isna().any():
            assert zone not in set(out.zone)
            continue
        for p in (24, 168):
            w = np.r_[0.5, np.ones(p - 1), 0.5] / p
            trend = pd.Series(np.convolve(s.to_numpy(), w, mode="same"), index=s.index)
            trend.iloc[: p // 2] = np.nan
            trend.iloc[-(p // 2):] = np.nan
            det = s - trend
            phase = np.arange(len(s)) % p
            pm = det.groupby(phase).mean()
            seasonal = pd.Series((pm - pm.mean()).to_numpy()[phase], index=s.index)
            got = out[(out.zone == zone) & (out.period == p)].set_index("ts").sort_index()
            np.testing.assert_allclose(got.trend.to_numpy(), trend.to_numpy(), rtol=1e-9, atol=1e-6)
            np.testing.assert_allclose(got.seasonal.to_numpy(), seasonal.to_numpy(), rtol=1e-9, atol=1e-6)
