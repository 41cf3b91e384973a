"""Market-data audit of level-10 order-book messages: eleven error types, each as a row-level check.

Sequence and timing checks order messages within a feed. A feed can hold most
of the messages, so ordering is done inside value buckets that are stitched at
their edges (see ``previous_in_order``), never as one window over the feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..functions.distributions import poisson_sf, poisson_threshold
from ..functions.numeric import parse_plain_decimal
from ..operators.ordered import previous_in_order
from ..operators.relational import join_null_safe
from ..session import fresh_subdir, written
from ..sources.feather import scan_feather
from ..sources.tables import SCHEMAS, read_table, table_path

LEVELS = 10
SEQ_BLOCK = 4096
NS_PER_MINUTE = 60_000_000_000
CLOCK_LIMIT_NS = 1_000_000_000


def book(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_messages")


def sequence_gaps_from(msgs: DataFrame) -> DataFrame:
    x = msgs.select("feed_id", "msg_seq_num")
    x = previous_in_order(x, ["feed_id"], "msg_seq_num", F.floor(F.col("msg_seq_num") / SEQ_BLOCK), "prev_seq_num")
    step = F.col("msg_seq_num") - F.col("prev_seq_num")
    return x.where(F.col("prev_seq_num").isNotNull() & (step != 1)).select(
        "feed_id", "msg_seq_num", "prev_seq_num", step.alias("step"),
        F.when(step == 0, "duplicate").otherwise("gap").alias("kind"))


def book_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence_gaps_from(book(spark, data_dir))


def _price(side: str, k: int):
    c = f"px_{side}_{k}"
    return parse_plain_decimal(c) if (side, k) == ("sell", 7) else F.col(c)


def level_monotonicity_from(msgs: DataFrame) -> DataFrame:
    pairs = []
    for side, name, worse in (("buy", "bid", lambda a, b: b > a), ("sell", "ask", lambda a, b: b < a)):
        for k in range(1, LEVELS):
            a, b = _price(side, k), _price(side, k + 1)
            pairs.append(F.struct(F.lit(name).alias("side"), F.lit(k).alias("level"), a.alias("price_k"),
                                  b.alias("price_next"), F.coalesce(worse(a, b), F.lit(False)).alias("bad")))
    x = msgs.select("feed_id", "msg_seq_num", F.inline(F.array(*pairs)))
    return x.where("bad").drop("bad")


def book_level_monotonicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_monotonicity_from(book(spark, data_dir))


def crossed_from(msgs: DataFrame) -> DataFrame:
    bid, ask = F.col("px_buy_1"), _price("sell", 1)
    return msgs.where(bid > ask).select("feed_id", "msg_seq_num", "exch_host_time", bid.alias("bid"), ask.alias("ask"),
                                        (bid - ask).alias("overlap"))


def book_crossed(spark: SparkSession, data_dir: str) -> DataFrame:
    return crossed_from(book(spark, data_dir))


def clock_skew_from(msgs: DataFrame) -> DataFrame:
    diff = F.col("adapter_time") - F.col("exch_host_time")
    return msgs.where(F.abs(diff) > CLOCK_LIMIT_NS).select("feed_id", "msg_seq_num", "exch_host_time", "adapter_time",
                                                           diff.alias("diff_ns"))


def book_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return clock_skew_from(book(spark, data_dir))


def negative_count() -> F.Column:
    return F.col("trade_cnt") < 0


def negative_amount() -> F.Column:
    return F.col("trade_amt") < 0


def amount_without_count() -> F.Column:
    return (F.col("trade_amt") > 0) & (F.col("trade_cnt") == 0)


def book_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    anyv = F.coalesce(negative_count(), F.lit(False)) | F.coalesce(negative_amount(), F.lit(False)) | F.coalesce(amount_without_count(), F.lit(False))
    return book(spark, data_dir).groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(negative_count()).alias("negative_cnt"),
        F.count_if(negative_amount()).alias("negative_amt"), F.count_if(amount_without_count()).alias("amount_without_count"),
        F.count_if(anyv).alias("any_violation"))


def book_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inter-message times per (feed, type) over distinct messages, against the exponential model."""
    x = book(spark, data_dir).dropDuplicates().select("feed_id", "msg_type", "exch_host_time")
    x = previous_in_order(x, ["feed_id", "msg_type"], "exch_host_time",
                          F.floor(F.col("exch_host_time") / NS_PER_MINUTE), "prev_t")
    gaps = x.where(F.col("prev_t").isNotNull()).select(
        "feed_id", "msg_type", (F.col("exch_host_time") - F.col("prev_t")).cast("double").alias("gap"))
    stats = gaps.groupBy("feed_id", "msg_type").agg(
        F.count(F.lit(1)).alias("n_gaps"), F.avg("gap").alias("mean_gap_ns"), F.stddev_samp("gap").alias("std_gap_ns"),
        F.max("gap").alias("max_gap_ns"))
    stats = written(spark, stats, "book_gap_means")  # of known size, so the join needn't shuffle the gaps
    above = gaps.join(stats.select("feed_id", "msg_type", "mean_gap_ns"), ["feed_id", "msg_type"]).groupBy(
        "feed_id", "msg_type").agg(F.count_if(F.col("gap") > 2 * F.col("mean_gap_ns")).alias("_above"))
    return stats.join(above, ["feed_id", "msg_type"]).select(
        "feed_id", "msg_type", "n_gaps", "mean_gap_ns", "std_gap_ns", "max_gap_ns",
        (F.col("_above") / F.col("n_gaps")).alias("share_above_2mean"), F.exp(F.lit(-2.0)).alias("expected_share"))


def busy_intervals(events: DataFrame, by: list[str], ts: str, interval: str = "1 minute", alpha: float = 1e-4) -> DataFrame:
    """Intervals with more events than a steady stream would bring in a share ``alpha`` of them.

    Returns ``by + [window_start, events, intervals, usual, threshold, chance]``: ``usual`` is the mean number of events
    over all ``intervals`` between the first and the last event, empty ones included; from ``threshold`` events on an
    interval is busy, and ``chance`` is the share of intervals that a Poisson process would bring there.
    """
    seconds = F.unix_seconds(F.lit("1970-01-01 00:00:00").cast("timestamp") + F.expr(f"INTERVAL {interval}"))
    each = events.where(F.col(ts).isNotNull()).groupBy(*by, F.window(ts, interval).alias("_w")).agg(F.count(F.lit(1)).alias("events"))
    start = F.unix_seconds("_w.start")
    usual = each.groupBy(*by).agg(F.sum("events").alias("_all"), ((F.max(start) - F.min(start)) / seconds + 1).cast("long").alias("intervals"))
    usual = usual.withColumn("usual", F.col("_all") / F.col("intervals")).withColumn("threshold", poisson_threshold("usual", F.lit(alpha)))
    usual = usual.withColumn("chance", poisson_sf(F.col("threshold").cast("double"), "usual"))
    return join_null_safe(each, usual, by).where("events >= threshold").select(
        *by, F.col("_w.start").alias("window_start"), "events", "intervals", "usual", "threshold", "chance")


def clock_time(c: str) -> F.Column:
    """Nanoseconds since 1970 as a timestamp, rounded down to microseconds. Such numbers are too long for a double."""
    return F.timestamp_micros(F.expr(f"({c} - pmod({c}, 1000L)) div 1000"))


def book_busy_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes in which a feed sent unusually many messages."""
    return busy_intervals(book(spark, data_dir).select("feed_id", clock_time("exch_host_time").alias("sent")), ["feed_id"], "sent")


def feed_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds in which a feed sent more messages than a steady one would in 99 of 100; repeated rows count once."""
    sent = book(spark, data_dir).dropDuplicates().select("feed_id", clock_time("exch_host_time").alias("sent"))
    return busy_intervals(sent, ["feed_id"], "sent", "1 second", 0.01).select(
        "feed_id", F.col("window_start").alias("second_start"), F.col("events").alias("messages"), F.col("usual").alias("lambda"), "threshold")


def load_book_export(spark: SparkSession, path: str) -> DataFrame:
    """Typed order-book messages from Feather exports of any size, with both clocks as timestamps and the delay between
    them in seconds. The one price that exports hold as text becomes a number, or NULL if it isn't one."""
    return scan_feather(spark, path, SCHEMAS["book_messages"]).withColumn("px_sell_7", parse_plain_decimal("px_sell_7")).withColumns({
        "exch_host_ts": clock_time("exch_host_time"), "adapter_ts": clock_time("adapter_time"),
        "delay_s": (F.col("adapter_time") - F.col("exch_host_time")) / 1e9})


def stored_text_columns(spark: SparkSession, data_dir: str, table: str, expected_numeric) -> list[str]:
    """Columns the file stores as non-numeric although they should be numbers."""
    schema = spark.read.parquet(table_path(data_dir, table)).schema
    return [f.name for f in schema.fields if expected_numeric(f.name) and not isinstance(f.dataType, NumericType)]


def _book_numeric(name: str) -> bool:
    return name.startswith(("px_", "amt_", "trade_"))


def book_audit_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts of the eleven error types; the violating rows of each row-level check are written to ``out_dir``."""
    msgs = book(spark, data_dir)
    mismatched = stored_text_columns(spark, data_dir, "book_messages", _book_numeric)
    cols = msgs.columns

    def check(name: str, unit: str, affected: F.Column, worst: F.Column | None = None) -> F.Column:
        return F.struct(F.lit(name).alias("check"), F.lit(unit).alias("unit"), affected.cast("long").alias("affected"),
                        (worst if worst is not None else F.lit(None).cast("string")).alias("worst_column"))

    out_dir = out_dir or fresh_subdir(spark, "book_audit")
    violations = {"sequence_violations": sequence_gaps_from(msgs), "crossed_book": crossed_from(msgs), "clock_skew": clock_skew_from(msgs),
                  "level_monotonicity": level_monotonicity_from(msgs),
                  "trade_rules": msgs.where(negative_count() | negative_amount() | amount_without_count())}
    for name, rows in violations.items():
        rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    stored = {name: spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}") for name, rows in violations.items()}
    n = F.count(F.lit(1))
    missing = F.array_min(F.array(*[F.struct((-F.count_if(F.col(c).isNull())).alias("k"), F.lit(c).alias("c")) for c in cols]))
    parts = [
        msgs.agg(F.count_if(F.greatest(*[F.col(c).isNull() for c in cols])).alias("n"), missing["c"].alias("worst")).select(F.inline(F.array(
            check("type_mismatch", "columns", F.lit(len(mismatched))), check("missing_values", "rows", F.col("n"), F.col("worst"))))),
        msgs.groupBy(*cols).agg(n.alias("k")).agg((F.coalesce(F.sum("k"), F.lit(0)) - n).alias("n")).select(
            F.inline(F.array(check("duplicate_rows", "rows", F.col("n"))))),
        stored["trade_rules"].agg(F.count_if(negative_count()).alias("c"), F.count_if(negative_amount()).alias("a"),
                                  F.count_if(amount_without_count()).alias("w")).select(F.inline(F.array(
            check("negative_trade_cnt", "rows", F.col("c")), check("negative_trade_amt", "rows", F.col("a")),
            check("amount_without_count", "rows", F.col("w"))))),
        stored["level_monotonicity"].agg(F.count_if(F.col("side") == "bid").alias("b"), F.count_if(F.col("side") == "ask").alias("a")).select(
            F.inline(F.array(check("bid_monotonicity", "rows", F.col("b")), check("ask_monotonicity", "rows", F.col("a"))))),
        *[stored[name].agg(n.alias("n")).select(F.inline(F.array(check(name, "rows", F.col("n")))))
          for name in ("sequence_violations", "crossed_book", "clock_skew")],
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- DuckDB twins used as tests

BOOK_SEQUENCE_GAPS_SQL = """
WITH x AS (SELECT feed_id, msg_seq_num, lag(msg_seq_num) OVER (PARTITION BY feed_id ORDER BY msg_seq_num) AS prev_seq_num
           FROM book_messages)
SELECT feed_id, msg_seq_num, prev_seq_num, msg_seq_num - prev_seq_num AS step,
       CASE WHEN msg_seq_num = prev_seq_num THEN 'duplicate' ELSE 'gap' END AS kind
FROM x WHERE prev_seq_num IS NOT NULL AND msg_seq_num - prev_seq_num <> 1
"""

_PX_SELL_7 = ("(CASE WHEN regexp_full_match(trim(px_sell_7), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
              "THEN TRY_CAST(trim(px_sell_7) AS DOUBLE) END)")


def _px(side: str, k: int) -> str:
    return _PX_SELL_7 if (side, k) == ("sell", 7) else f"px_{side}_{k}"


BOOK_LEVEL_MONOTONICITY_SQL = " UNION ALL ".join(
    f"SELECT feed_id, msg_seq_num, '{name}' AS side, {k} AS level, {_px(side, k)} AS price_k, "
    f"{_px(side, k + 1)} AS price_next FROM book_messages WHERE {_px(side, k + 1)} {op} {_px(side, k)}"
    for side, name, op in (("buy", "bid", ">"), ("sell", "ask", "<")) for k in range(1, LEVELS))

BOOK_CROSSED_SQL = """
SELECT feed_id, msg_seq_num, exch_host_time, px_buy_1 AS bid, px_sell_1 AS ask, px_buy_1 - px_sell_1 AS overlap
FROM book_messages WHERE px_buy_1 > px_sell_1
"""

BOOK_CLOCK_SKEW_SQL = """
SELECT feed_id, msg_seq_num, exch_host_time, adapter_time, adapter_time - exch_host_time AS diff_ns
FROM book_messages WHERE abs(adapter_time - exch_host_time) > 1000000000
"""

BOOK_RULE_VIOLATIONS_SQL = """
SELECT feed_id, count(*) AS messages, count(*) FILTER (WHERE trade_cnt < 0) AS negative_cnt,
       count(*) FILTER (WHERE trade_amt < 0) AS negative_amt,
       count(*) FILTER (WHERE trade_amt > 0 AND trade_cnt = 0) AS amount_without_count,
       count(*) FILTER (WHERE coalesce(trade_cnt < 0, false) OR coalesce(trade_amt < 0, false)
                        OR coalesce(trade_amt > 0 AND trade_cnt = 0, false)) AS any_violation
FROM book_messages GROUP BY feed_id
"""

BOOK_WAITING_TIMES_SQL = """
WITH d AS (SELECT DISTINCT * FROM book_messages),
g AS (SELECT feed_id, msg_type, (exch_host_time - lag(exch_host_time) OVER (PARTITION BY feed_id, msg_type
             ORDER BY exch_host_time))::DOUBLE AS gap FROM d),
s AS (SELECT feed_id, msg_type, count(*) AS n_gaps, avg(gap) AS mean_gap_ns, stddev_samp(gap) AS std_gap_ns,
             max(gap) AS max_gap_ns FROM g WHERE gap IS NOT NULL GROUP BY ALL)
SELECT s.*, (SELECT count(*) FROM g WHERE g.feed_id = s.feed_id AND g.msg_type = s.msg_type
             AND g.gap > 2 * s.mean_gap_ns) / n_gaps AS share_above_2mean, exp(-2.0) AS expected_share
FROM s
"""

FEED_SURGE_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM book_messages),
c AS (SELECT feed_id, exch_host_time // 1000000000 AS s, count(*) AS messages FROM d WHERE exch_host_time IS NOT NULL GROUP BY ALL),
l AS (SELECT feed_id, sum(messages) / (max(s) - min(s) + 1) AS "lambda" FROM c GROUP BY ALL),
k AS (SELECT feed_id, "lambda", k, 1 - coalesce(sum(exp(k * ln("lambda") - "lambda" - lgamma(k + 1))) OVER (
               PARTITION BY feed_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS tail
      FROM l, range(0, 2 * ceil("lambda")::BIGINT + 50) t(k)),
t AS (SELECT feed_id, "lambda", min(k) AS threshold FROM k WHERE tail <= 0.01 GROUP BY ALL)
SELECT c.feed_id, make_timestamp(s * 1000000) AS second_start, messages, "lambda", threshold
FROM c JOIN t ON c.feed_id IS NOT DISTINCT FROM t.feed_id WHERE messages >= threshold
"""
