"""Distribution fits, busy intervals, return curves, robust trends and constraint suites on invented data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.distributions import below_value
from ledgerlens.operators.constraints import Holds, Refers, Unique, accepted, constraint_suite, not_null
from ledgerlens.plans import marketing, measures, orderbook


def test_chances_of_counts_sum_up():
    for k in range(9):
        assert below_value("binomial", 0.3, 7, k) == pytest.approx(sum(math.comb(7, i) * 0.3 ** i * 0.7 ** (7 - i) for i in range(k)))
        assert below_value("poisson", 2.5, None, k) == pytest.approx(sum(math.exp(-2.5) * 2.5 ** i / math.factorial(i) for i in range(k)))


def test_busy_minutes_by_a_plain_loop(spark):
    rng = random.Random(2)
    start = datetime(2024, 1, 1, 9)
    times = [("a", start + timedelta(seconds=rng.uniform(0, 7200))) for _ in range(400)]
    times += [("a", start + timedelta(minutes=50, seconds=rng.uniform(0, 59))) for _ in range(25)] + [("b", start), ("b", None), (None, start)]
    found = orderbook.busy_intervals(spark.createDataFrame(times, "feed string, t timestamp"), ["feed"], "t").collect()
    minutes = Counter(t.replace(second=0, microsecond=0) for f, t in times if f == "a")
    length = int((max(minutes) - min(minutes)).total_seconds() / 60) + 1
    usual = sum(minutes.values()) / length
    k = next(k for k in range(99) if 1 - below_value("poisson", usual, None, k) <= 1e-4)
    assert {(r.feed, r.window_start, r.events) for r in found} == {("a", m, n) for m, n in minutes.items() if n >= k}
    assert (found[0].threshold, found[0].intervals) == (k, length) and found[0].usual == pytest.approx(usual)


def test_book_minutes(spark, sf_dir):
    rows = orderbook.book_busy_minutes(spark, sf_dir).toPandas()
    assert list(rows.columns) == ["feed_id", "window_start", "events", "intervals", "usual", "threshold", "chance"]
    assert (rows.events >= rows.threshold).all() and (rows.chance <= 1e-4).all()


def test_return_curve_by_hand_and_loop(spark):
    """The buyers are made up for the test."""
    rng = random.Random(3)
    rows = [(f"u{u}", rng.choice(["x", "y"]), datetime(2024, 1, 1) + timedelta(hours=rng.randrange(24 * 60))) for u in range(60) for _ in range(rng.randrange(1, 6))]
    rows = [(u, s, t + timedelta(seconds=i)) for i, (u, s, t) in enumerate(rows)]
    end, own, spans = max(t for _, _, t in rows), defaultdict(list), defaultdict(list)
    for u, s, t in rows:
        own[u].append((t, s))
    for buys in own.values():
        buys.sort()
        for (t, s), later in zip(buys, [*buys[1:], None]):
            spans[s].append((((later or (end,))[0] - t).days, later is not None))
    expected = {}
    for s, every in spans.items():
        left = 1.0
        for day in sorted({d for d, _ in every}):
            waiting, back = sum(d >= day for d, _ in every), every.count((day, True))
            left *= 1 - back / waiting
            expected[s, day] = (waiting, back, pytest.approx(left))
    found = marketing.return_curve(spark.createDataFrame(rows, "user_id string, ad_source string, purchase_ts timestamp")).collect()
    assert {(r.ad_source, r.day): (r.waiting, r.returned, r.not_returned) for r in found} == expected


def test_rules_count_their_failures(spark):
    people = spark.createDataFrame([(1, "it's"), (1, "b"), (None, "b"), (None, "c"), (3, None)], "id long, kind string")
    visits = spark.createDataFrame([(1, 5), (2, 5), (None, -1), (3, None)], "id long, n long")
    rules = [Unique("ids", "people", ["id"]), not_null("id_known", "people", "id", "kind"), accepted("kinds", "people", "kind", ["it's", "b"]),
             Holds("positive", "visits", "n > 0"), Refers("known", "visits", ["id"], "people")]
    found = {r.test: (r.failures, r.passed) for r in constraint_suite({"people": people, "visits": visits}, rules).collect()}
    assert found == {"ids": (2, False), "id_known": (3, False), "kinds": (1, False), "positive": (2, False), "known": (2, False)}


def test_conforming_reports_what_it_met(spark, small_dir, tmp_path):
    rows = marketing.purchase_conform(spark, small_dir, f"{tmp_path}/p")
    undated = rows.where(F.col("purchase_ts").isNull()).count()
    assert undated and spark.read.parquet(f"{tmp_path}/p/unparsed_dates").first()[0] == undated
    marketing.cac_report(spark, small_dir, f"{tmp_path}/cac", f"{tmp_path}/dates")
    assert spark.read.parquet(f"{tmp_path}/dates/unparsed_dates").first()[0] == undated
    lines = marketing.ad_spend_conform(spark, small_dir, f"{tmp_path}/ads").count()
    assert spark.read.parquet(f"{tmp_path}/ads/export_lines").agg(F.sum("lines")).first()[0] == lines
    marketing.read_table(spark, small_dir, "ad_rows").limit(0).write.parquet(f"{tmp_path}/none/ad_rows.parquet")
    with pytest.raises(ValueError, match="no ad export lines"):
        marketing.ad_spend_conform(spark, f"{tmp_path}/none")


def test_distances_by_brute_force(spark):
    """Shares of values up to x against chances, with x on a fine grid and just below each value."""
    rng = np.random.default_rng(6)
    drawn = {"counts": rng.binomial(6, 0.4, 300).astype(float), "times": rng.exponential(3, 200), "same": np.full(5, 0.1)}
    rows = [(m, float(v), int(w)) for m, own in drawn.items() for v, w in zip(*np.unique(own, return_counts=True))]
    found = measures.fitted_distances(spark, spark.createDataFrame(rows, "m string, v double, w long"), ["m"], "v", "w", 6).collect()
    assert {(r.m, r.family) for r in found} == {("counts", f) for f in ("normal", "uniform", "exponential", "poisson", "binomial")} | {
        ("times", f) for f in ("normal", "uniform", "exponential")} | {("same", "exponential")}
    for r in found:
        own = drawn[r.m]
        grid = np.concatenate([own, own - 1e-9, np.linspace(-2, own.max() + 9, 4000)])
        chance = {"normal": lambda x: 0.5 * math.erfc((r.a - x) / r.b / math.sqrt(2)), "uniform": lambda x: min(1, max(0, (x - r.a) / (r.b - r.a))),
                  "exponential": lambda x: 1 - math.exp(-max(x, 0) / r.a),
                  "poisson": lambda x: sum(math.exp(-r.a) * r.a ** k / math.factorial(k) for k in range(math.floor(x) + 1)),
                  "binomial": lambda x: sum(math.comb(6, k) * r.a ** k * (1 - r.a) ** (6 - k) for k in range(min(6, math.floor(x)) + 1))}[r.family]
        assert r.n == len(own) and r.distance == pytest.approx(max(abs((own <= x).mean() - chance(x)) for x in grid), abs=1e-6)


def test_measures_of_the_tables(spark, small_dir):
    rows = measures.measure_distributions(spark, small_dir).toPandas()
    assert list(rows.columns) == ["measure", "family", "n", "a", "b", "distance", "best"]
    assert (rows[rows.best].measure.value_counts() == 1).all() and rows.measure.nunique() == 5
    once = pd.read_parquet(f"{small_dir}/book_messages.parquet").drop_duplicates()
    seconds = once.groupby("feed_id").exch_host_time.agg(lambda t: t.max() // 10 ** 9 - t.min() // 10 ** 9 + 1).sum()
    poisson = rows[(rows.measure == "message_count") & (rows.family == "poisson")].iloc[0]
    assert poisson.n == seconds and poisson.a == pytest.approx(len(once) / seconds)
    assert set(rows[rows.measure == "message_gap"].n) == {len(once) - once.feed_id.nunique()}
