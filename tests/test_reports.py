"""Reports recomputed with pandas and plain loops, from the tables or from reports that SQL checks elsewhere."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.distributions import normal_sf_value
from ledgerlens.plans import churn, leads, load, marketing, orderbook, subscriptions
from ledgerlens.sources.tables import read_table


def u_test(a, b):
    """Mann-Whitney by comparing all pairs: U of ``b``, p-value and effect size."""
    u = sum((y > x) + 0.5 * (y == x) for x, y in product(a, b))
    n, ties = len(a) + len(b), pd.Series([*a, *b]).value_counts()
    spread = len(a) * len(b) / 12 * (n + 1 - (ties ** 3 - ties).sum() / (n * (n - 1)))
    away = max(u, len(a) * len(b) - u) - len(a) * len(b) / 2 - 0.5
    return u, min(1.0, 2 * normal_sf_value(away / math.sqrt(spread))) if spread > 0 else None, 1 - 2 * u / (len(a) * len(b))


def test_split_tests(spark, sf_dir):
    lines = read_table(spark, sf_dir, "ad_rows").where(F.col("export_file").isin("split_control.csv", "split_variant.csv")).toPandas()
    found = {(r.campaign_id, r.metric): r for r in marketing.split_test_report(spark, sf_dir).collect()}
    lines["campaign_id"] = lines.campaign_id.str.strip()
    assert len(found) == 8 * lines.campaign_id.nunique()
    for (campaign, metric), row in found.items():
        own = lines[lines.campaign_id == campaign]
        a, b = (own[own.export_file == f][metric].dropna().astype(float) for f in ("split_control.csv", "split_variant.csv"))
        assert (row.n_control, row.n_variant) == (len(a), len(b))
        assert (row.mean_variant, row.median_diff, row.std_control) == pytest.approx((b.mean(), b.median() - a.median(), a.std(ddof=0)))
        assert (row.u_variant, row.p_value, row.effect_size) == pytest.approx(u_test(a, b))


def test_estimates_and_sample(spark, sf_dir):
    p = marketing.purchases(spark, sf_dir).toPandas()
    p["month"] = p.purchase_ts.dt.date.map(lambda d: d.replace(day=1) if pd.notna(d) else None)
    exact = p.dropna(subset=["month", "ad_source"]).groupby(["ad_source", "month"]).user_id.agg(["nunique", "size"])
    rows = marketing.approx_distinct_buyers(spark, sf_dir).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n, size = exact.loc[r.ad_source, r.month_start]
        assert r["rows"] == size and abs(r.buyers_est - n) <= (0 if n < 10 else 0.05 * n)
    for r in marketing.approx_amount_quantiles(spark, sf_dir).collect():
        own = p[p.ad_source == r.ad_source].amount.to_numpy()
        assert r["rows"] == len(own)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (own == v).any() and (own < v).sum() - 0.01 * len(own) <= q * len(own) <= (own <= v).sum() + 0.01 * len(own) + 1
    raw = read_table(spark, sf_dir, "purchases")
    few = marketing.purchase_sample(spark, sf_dir, n=500)
    assert few.columns == raw.columns and few.count() == 500 and few.exceptAll(raw).count() == 0
    again = marketing.purchase_sample(spark, sf_dir, n=500)
    assert few.exceptAll(again).count() == 0 and few.exceptAll(marketing.purchase_sample(spark, sf_dir, n=500, seed=1)).count() > 400
    assert marketing.purchase_sample(spark, sf_dir, n=10 ** 9).count() == raw.count()


def test_display_texts(spark, small_dir):
    plain = {(r.dimension, r.value): r for r in marketing.segment_economics(spark, small_dir).collect()}

    def money(v):
        if v is None:
            return "-"
        size, unit = next(((s, u) for s, u in ((1e9, "B"), (1e6, "M"), (1e3, "K")) if abs(v) >= s), (None, ""))
        return ("-" if v < 0 else "") + "$" + (f"{abs(v) / size:.2f}{unit}" if size else f"{abs(v):,.0f}")

    rows = marketing.segment_economics_display(spark, small_dir).collect()
    assert len(rows) == len(plain)
    for r in rows:
        own = plain[r.dimension, r.value]
        assert (r.spend_text, r.avg_cac_text, r.revenue_text, r.avg_ltv_text, r.profit_text) == tuple(
            money(own[c]) for c in ("spend", "avg_cac", "revenue", "avg_ltv", "profit"))
        assert r.ltv_cac_text == ("-" if own.ltv_cac is None else f"{own.ltv_cac:.2f}x") and (r.customers, r.users) == (own.customers, own.users)


def test_exports_that_can_be_loaded(spark, sf_dir):
    raw, found = read_table(spark, sf_dir, "ad_rows").toPandas(), {r.export_file: r for r in marketing.ad_export_intake(spark, sf_dir).collect()}
    loaded = marketing.ads(spark, sf_dir).toPandas().groupby("export_file").spend_usd.sum()
    assert set(found) == set(raw.export_file)
    for file, own in raw.groupby("export_file"):
        row, affiliate = found[file], own[["affiliate_name", "affiliate_id"]].notna().any().any()
        assert (row.lines, row.has_spend, row.layout) == (len(own), own.spend.notna().any(), "affiliate" if affiliate else "network")
        assert row.accepted == (affiliate or row.has_spend) and (not row.accepted or row.spend_usd == pytest.approx(loaded[file]))


def test_plan_revenue(spark, sf_dir):
    own = subscriptions.clean_invoices(spark, sf_dir).toPandas()
    own["month"] = own.transaction_date.map(lambda d: d.replace(day=1))
    found = {(r.month_start, r.plan_duration): r for r in subscriptions.plan_revenue(spark, sf_dir).collect()}
    cells = {key: g for key, g in own.groupby(["month", "plan_duration"])} | {(m, "Total"): g for m, g in own.groupby("month")}
    assert set(found) == set(cells)
    for key, g in cells.items():
        assert (found[key].invoices, found[key].revenue) == (len(g), pytest.approx(g.amount_paid.sum()))
        assert found[key].prices == sorted(g.subscription_price.dropna().unique())


def test_lead_report_covers_all_leads(spark, sf_dir):
    raw = read_table(spark, sf_dir, "leads").toPandas()
    rows = leads.lead_score_report(spark, sf_dir).toPandas()
    every = rows[rows.segment == "all"]
    assert set(every.score) == {"low", "medium", "high"} and len(set(rows.segment)) > 1
    assert every.deals_share.sum() == pytest.approx(1) and every.deals.sum() <= raw.deals.sum()
    parts = rows[rows.segment != "all"].groupby("score").deals.sum()
    assert all(parts[r.score] <= r.deals for r in every.itertuples())


def test_numbers_stored_as_text(spark, small_dir):
    found = {(r.table_name, r.column_name): r for r in churn.type_drift_report(spark, small_dir).collect()}
    assert set(found) == {("subscribers", "total_charges"), ("book_messages", "px_sell_7")}
    for (table, column), r in found.items():
        own = read_table(spark, small_dir, table).toPandas()[column].dropna()
        bad = own[~own.str.strip(" ").str.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")]
        assert (r["values"], r.uncastable, r.example, r.stored_type) == (len(own), len(bad), bad.min() if len(bad) else None, "string")


def test_book_summary_counts_what_it_writes(spark, sf_dir, tmp_path):
    rows = {r.check: r for r in orderbook.book_audit_summary(spark, sf_dir, str(tmp_path)).collect()}
    raw = read_table(spark, sf_dir, "book_messages").toPandas()
    assert rows["missing_values"].affected == raw.isna().any(axis=1).sum()
    nulls = raw.isna().sum()
    assert rows["missing_values"].worst_column == min(nulls[nulls == nulls.max()].index)
    assert rows["duplicate_rows"].affected == raw.duplicated().sum() and rows["type_mismatch"].affected == 1
    sides = orderbook.book_level_monotonicity(spark, sf_dir).toPandas().side.value_counts()
    expected = {"sequence_violations": orderbook.book_sequence_gaps(spark, sf_dir).count(), "crossed_book": orderbook.book_crossed(spark, sf_dir).count(),
                "clock_skew": orderbook.book_clock_skew(spark, sf_dir).count(), "bid_monotonicity": sides.get("bid", 0), "ask_monotonicity": sides.get("ask", 0),
                "negative_trade_cnt": (raw.trade_cnt < 0).sum(), "negative_trade_amt": (raw.trade_amt < 0).sum(),
                "amount_without_count": ((raw.trade_amt > 0) & (raw.trade_cnt == 0)).sum()}
    assert {k: rows[k].affected for k in expected} == expected and len(rows) == 11
    assert spark.read.parquet(f"{tmp_path}/sequence_violations").count() == expected["sequence_violations"]


def test_residuals(spark, small_dir):
    rest = load.load_decompose(spark, small_dir).toPandas().dropna(subset=["remainder"])
    for r in load.load_residual_diagnostics(spark, small_dir).collect():
        own = rest[(rest.zone == r.zone) & (rest.period == r.period)].remainder
        assert (r.n, r["std"], r["min"], r["max"]) == (len(own), *map(pytest.approx, (own.std(), own.min(), own.max())))
        assert r["mean"] == pytest.approx(own.mean(), abs=1e-6)
        assert r.share_within_2sd == pytest.approx(((own - own.mean()).abs() <= 2 * own.std()).mean(), abs=1e-4)


def test_leaderboard_takes_stored_forecasts(spark, small_dir):
    """Forecasts that are always right, or wrong by 10, in place of the fitted models."""
    hold = load.with_holdout(load.regular_load(spark, small_dir)).where("holdout AND load_mw IS NOT NULL").select(
        "zone", load.hour_ts("h").alias("ts"), F.col("load_mw").alias("actual"))
    stored = {m: hold.withColumn("predicted", F.col("actual") + d) for m, d in (("boosted", 0), ("seasonal_ar", 10), ("harmonic", -10), ("own", 0))}
    board = load.forecast_leaderboard(spark, small_dir, stored).toPandas().set_index(["zone", "model"])
    plain = load.load_naive_errors(spark, small_dir).toPandas().set_index(["zone", "model"])
    for zone in hold.toPandas().zone.unique():
        own = board.loc[zone]
        assert own.mae[["boosted", "own", "seasonal_ar", "harmonic"]].tolist() == [0, 0, 10, 10] and own["rank"]["boosted"] == 1 and own["rank"]["own"] == 2
        for model in ("last_value", "seasonal_24", "seasonal_168"):
            assert own.mae[model] == pytest.approx(plain.mae[zone, model], abs=0.0051)


def test_the_cohort_month_of_every_user_is_never_broadcast(spark, capsys):
    days = [("a", "2024-01-31"), ("a", "2024-03-01"), ("b", "2024-03-02")]
    clean = spark.createDataFrame(days, "user_id string, day string").select(
        "user_id", F.lit("Monthly").alias("plan_duration"), F.to_date("day").alias("transaction_date"))
    found = subscriptions.monthly_activity(clean)
    assert sorted((r.user_id, str(r.cohort_month), r.age) for r in found.collect()) == [
        ("a", "2024-01-01", 0), ("a", "2024-01-01", 2), ("b", "2024-03-01", 0)]
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
