"""Jobs and operators on small made-up tables whose answers are written out here."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.distributions import betainc, gammainc_upper
from ledgerlens.plans import load
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming.weather_stream import weather_stream_gate_log, weather_stream_upsert


def store(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_tails_of_large_counts():
    assert gammainc_upper(1e8, 1e8) == pytest.approx(0.5, abs=1e-3)
    assert gammainc_upper(3, 2) == pytest.approx(math.exp(-2) * 5)
    assert betainc(1e7, 1e7, 0.5) == pytest.approx(0.5, abs=1e-6)


def test_clipping_keeps_missing_readings(spark, tmp_path):
    hours = [("z", None, 10.0 + i % 2) for i in range(30)] + [("z", None, None), ("z", None, 1000.0)]
    store(spark, tmp_path, "load_hourly", hours)
    found = [r.clipped for r in load.load_clip_sigma(spark, str(tmp_path)).collect()]
    assert found.count(None) == 1 and 500 < max(v for v in found if v is not None) < 1000


PAYLOADS = [
    '{"city_id": 7, "city": "A", "observed_at": "2024-01-01T00:00:00Z", "main": {"temp_c": 3, "humidity": 50}, "wind_ms": 1.5}',
    '{"city_id": 7} trailing', '{"city_id": "7", "city": 5, "main": {"temp_c": "NaN"}, "conditions": {"a": 1}}', "[1]", '{"a": 1}, {"a": 2}', None,
]


def feed_rows():
    return [(i, "b1", "live", None, p) for i, p in enumerate(PAYLOADS)]


def test_stream_reads_a_folder_of_files(spark, tmp_path):
    store(spark, tmp_path, "weather_feed", feed_rows())
    assert [r.city_id for r in weather_stream_upsert(spark, str(tmp_path)).collect()] == [7]
    log = weather_stream_gate_log(spark, str(tmp_path)).collect()
    assert sum(r.records for r in log) == 6 and sum(r.quarantined for r in log) == 5 and sum(r.loaded for r in log) == 1


def test_repeated_and_missing_hours(spark, tmp_path):
    from datetime import datetime

    hours = [0, 0, 3, 4, 4]
    loads = [1.0, 1.0, 2.0, None, None]
    store(spark, tmp_path, "load_hourly", [("z", datetime(2017, 1, 1, h), v) for h, v in zip(hours, loads)])
    found = sorted((r.ts.hour, r.issue, r.readings) for r in load.load_regularity_report(spark, str(tmp_path)).collect())
    assert found == [(0, "repeated", 2), (1, "missing", 0), (2, "missing", 0), (4, "missing", 2), (4, "repeated", 2)]


def test_leavers_rank_above_stayers(spark, sf_dir):
    from ledgerlens.plans import churn
    from ledgerlens.sources.tables import read_table

    known = read_table(spark, sf_dir, "subscribers").select("customer_id", "churn", "contract").toPandas()
    found = churn.churn_alerts(spark, sf_dir).toPandas().merge(known, on="customer_id")
    assert len(found) == len(known) and found.churn_risk.between(0, 1).all()
    stay = found[found.churn != "Yes"].sort_values(["churn_risk", "customer_id"], ascending=[False, True])
    assert stay.risk_rank.tolist() == list(range(1, len(stay) + 1))
    assert found[found.churn == "Yes"].risk_rank.isna().all()

    def chance(score):
        ranks, left = score.rank(), found.churn == "Yes"
        return (ranks[left].sum() - left.sum() * (left.sum() + 1) / 2) / left.sum() / (~left).sum()

    by_contract = (found.churn == "Yes").groupby(found.contract).transform("mean")
    assert chance(found.churn_risk) > chance(by_contract)


def test_study_chooses_its_test(spark, sf_dir):
    from ledgerlens.plans import steps

    ranks = {r.platform: r.p_value for r in steps.step_wilcoxon(spark, sf_dir).collect()}
    for r in steps.step_impact_study(spark, sf_dir).collect():
        assert r.test == ("paired_t" if r.shapiro_p is not None and r.shapiro_p > 0.05 else "wilcoxon")
        assert r.test == "paired_t" or r.p_value == ranks[r.platform]
        assert r.significant == (r.p_value is not None and r.p_value < 0.05)


def test_dashboard_agrees_with_its_parts(spark, sf_dir):
    from ledgerlens.plans import marketing

    found = {(r.panel, r.item, r.metric): r.value for r in marketing.dashboard_report(spark, sf_dir).collect()}
    for panel in ("ad_source", "platform", "country"):
        revenue = sum(v for (p, _, m), v in found.items() if (p, m) == (panel, "revenue"))
        assert revenue == pytest.approx(found["headline", "all", "total_revenue"])
    assert {i for p, i, _ in found if p == "platform"} <= {"ios", "android"}
    assert sum(v for (p, _, m), v in found.items() if (p, m) == ("trend", "revenue")) == pytest.approx(found["headline", "all", "total_revenue"])


def test_rates_reverse_when_pooled(spark):
    from ledgerlens.plans import churn

    published = spark.createDataFrame(
        [("monthly", "senior", 87, "7%"), ("monthly", "other", 270, "13%"), ("yearly", "senior", 263, "27%"),
         ("yearly", "other", 80, "31%")], "contract string, age_group string, customers long, churn_rate string")
    rows = {r.contract: r for r in churn.rates_paradox(published).collect()}
    assert [(rows[c].senior_churned, rows[c].other_churned, rows[c].leader) for c in ("monthly", "yearly", "all")] == [
        (6, 35, "other"), (71, 25, "other"), (77, 60, "senior")]
    assert rows["all"].senior_rate == pytest.approx(77 / 350) and all(r.reversal for r in rows.values())
    assert not any(r.reversal for r in churn.rates_paradox(published.where("contract = 'monthly'")).collect())
    assert churn.rates_paradox(published.limit(0)).count() == 0


def test_short_zones_have_a_next_month(spark, tmp_path):
    from datetime import datetime

    rows = [("day", datetime(2017, 1, 1, h), float(h)) for h in range(24)] + [
        ("hour", datetime(2017, 1, 1), 5.0), ("gone", datetime(2017, 1, 1), 7.0), ("gone", datetime(2017, 1, 2), None),
        ("silent", datetime(2017, 1, 1), None)]
    store(spark, tmp_path, "load_hourly", rows)
    found = load.load_next_month_forecast(spark, str(tmp_path)).toPandas()
    assert found.groupby("zone").size().to_dict() == {"day": 720, "hour": 720, "gone": 720}
    assert (found[found.zone == "day"].ts.dt.hour == found[found.zone == "day"].predicted).all()
    assert (found[found.zone == "hour"].predicted == 5.0).all() and (found[found.zone == "gone"].predicted == 7.0).all()
    assert found[found.zone == "gone"].ts.min() == datetime(2017, 1, 2, 1)


def test_arima_continues_a_regular_series(spark):
    from ledgerlens.operators.arima import arima_forecast

    hours = spark.range(0, 6000).select(F.lit("long").alias("zone"), F.col("id").alias("h")).union(
        spark.range(0, 30).select(F.lit("short"), "id"))
    level = F.when(F.col("zone") == "long", F.col("h") * 0.5).otherwise(F.lit(0.0))
    series = hours.withColumn("mw", level + F.pmod("h", F.lit(24)) * 10.0)
    found = {(r.zone, r.h): r.predicted for r in arima_forecast(series, "zone", "h", "mw", 100).collect()}
    assert found == pytest.approx({("long", h): h * 0.5 + h % 24 * 10.0 for h in range(6000, 6100)} | {
        ("short", h): h % 24 * 10.0 for h in range(30, 130)}, abs=1e-3)


def test_quantiles_by_narrow_ranges(spark, monkeypatch):
    """Against sorted lists, with ties, NULLs, a constant group and one that holds most rows."""
    import random

    from ledgerlens.operators import ordered

    monkeypatch.setattr(ordered, "WHOLE_GROUP", 500)
    rng = random.Random(7)
    groups = {"large": [rng.gauss(0, 9) for _ in range(40_000)], "ties": [float(rng.randrange(5)) for _ in range(9_000)], "one": [2.5],
              "constant": [7.0] * 3_000, None: [rng.random() ** 9 for _ in range(2_000)], "few": [3.0, 1.0]}
    rows = [(g, v) for g, own in groups.items() for v in [*own, None]] + [("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs = [0.0, 0.001, 0.25, 0.5, 0.95, 1.0]
    found = {(r.g, r.p): (r["quantile"], r.n) for r in ordered.exact_quantiles(df, ["g"], "v", probs).collect()}
    assert len(found) == len(groups) * len(probs)
    for g, own in groups.items():
        own = sorted(own)
        for p in probs:
            h = p * (len(own) - 1)
            low = own[math.floor(h)]
            assert found[g, p] == (pytest.approx(low + (h - math.floor(h)) * (own[math.ceil(h)] - low)), len(own))
    ladder = ordered.near_wanted_ranks(df, ["g"], "v", [0.5]).groupBy("g").count().collect()
    assert {r.g: r["count"] for r in ladder}["large"] < 200
