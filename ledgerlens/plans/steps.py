"""Before/after study of daily step counts around each user's registration.

A user's anchor is their earliest registration date; the anchor day counts as
"after". Repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import is_weekend, weekday_name
from ..functions.numeric import safe_div
from ..functions.distributions import t_two_sided_p
from ..operators.stats import shapiro_wilk, wilcoxon_signed_rank
from ..session import reusable
from ..sources.tables import read_table

STEP_COLUMNS = ["user_id", "platform", "reg_date", "steps_date", "steps"]


def with_anchor(rows: DataFrame) -> DataFrame:
    anchors = rows.groupBy("user_id").agg(F.min("reg_date").alias("anchor"))
    return rows.join(anchors, "user_id", "inner")


def distinct_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "step_logs").select(*STEP_COLUMNS).dropDuplicates()


def step_observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    x = with_anchor(distinct_steps(spark, data_dir))
    g = x.groupBy("user_id", "anchor").agg(
        F.min("steps_date").alias("first_date"), F.max("steps_date").alias("last_date"),
        F.count_distinct(F.when(F.col("steps_date") < F.col("anchor"), F.col("steps_date"))).alias("days_before"),
        F.count_distinct(F.when(F.col("steps_date") >= F.col("anchor"), F.col("steps_date"))).alias("days_after"))
    return g.select(
        "user_id", "anchor", "first_date", "last_date", "days_before", "days_after",
        F.greatest(F.datediff("anchor", "first_date"), F.lit(0)).alias("span_before"),
        F.when(F.col("last_date") < F.col("anchor"), "before").when(F.col("last_date") == F.col("anchor"), "on")
        .otherwise("after").alias("last_position"))


def panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows with steps, each flagged before (strictly earlier than the anchor) or after."""
    x = with_anchor(distinct_steps(spark, data_dir)).where(F.col("steps").isNotNull())
    return x.withColumn("before", F.col("steps_date") < F.col("anchor"))


def panel_from(rows: DataFrame) -> DataFrame:
    g = rows.groupBy("user_id").agg(
        F.min("platform").alias("platform"),
        F.count_if(F.col("before")).alias("n_before"), F.count_if(~F.col("before")).alias("n_after"),
        F.count_if(F.col("steps_date") > F.col("anchor")).alias("_strictly_after"),
        F.avg(F.when(F.col("before"), F.col("steps"))).alias("before_mean"),
        F.avg(F.when(~F.col("before"), F.col("steps"))).alias("after_mean"))
    g = g.where((F.col("_strictly_after") > 0) & (F.col("n_before") > 0) & (F.col("before_mean") != 0))
    return g.select("user_id", "platform", "n_before", "n_after", "before_mean", "after_mean",
                    ((F.col("after_mean") - F.col("before_mean")) / F.col("before_mean")).alias("change"))


def step_pre_post_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_from(panel_rows(spark, data_dir))


def step_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = panel_rows(spark, data_dir)
    users = panel_from(rows).select("user_id")
    r = rows.join(users, "user_id", "left_semi")
    groups = F.array(
        F.struct(F.lit("all").alias("grouping"), F.lit("all").alias("value")),
        F.struct(F.lit("weekend").alias("grouping"),
                 F.when(is_weekend("steps_date"), "true").otherwise("false").alias("value")),
        F.struct(F.lit("weekday").alias("grouping"), weekday_name("steps_date").alias("value")))
    r = r.withColumn("_g", F.explode(groups)).select("_g.grouping", "_g.value", "before", "steps")
    g = r.groupBy("grouping", "value").agg(
        F.count_if(F.col("before")).alias("before_rows"), F.count_if(~F.col("before")).alias("after_rows"),
        F.avg(F.when(F.col("before"), F.col("steps"))).alias("before_mean"),
        F.avg(F.when(~F.col("before"), F.col("steps"))).alias("after_mean"))
    return g.select("*", (1 - safe_div("before_mean", "after_mean")).alias("growth_vs_after"),
                    (safe_div("after_mean", "before_mean") - 1).alias("growth_vs_before"))


def change_bands(spark: SparkSession) -> DataFrame:
    """The 22 left-closed bands of percent change: ten-point bands from -100 to 100, then [100, 200) and [200, inf)."""
    lows = [float(x) for x in range(-100, 100, 10)] + [100.0, 200.0]
    highs = lows[1:] + [None]
    return spark.createDataFrame(list(zip(lows, highs)), "band_low double, band_high double")


def step_change_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    pct = step_pre_post_panel(spark, data_dir).select((F.col("change") * 100.0).alias("pct"))
    low = F.when(F.col("pct") >= 200, F.lit(200.0)).when(F.col("pct") >= 100, F.lit(100.0)).otherwise(
        F.greatest(F.floor(F.col("pct") / 10.0) * 10.0, F.lit(-100.0)))
    counts = pct.groupBy(low.alias("band_low")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("pct") >= 0).alias("_up"))
    totals = pct.agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("pct") >= 0).alias("_rise"),
                     F.count_if(F.col("pct") < 0).alias("_fall")).withColumn("_k", F.lit(1))
    b = change_bands(spark).join(counts, "band_low", "left").withColumn("_k", F.lit(1)).join(totals, "_k")
    users = F.coalesce(F.col("users"), F.lit(0)).cast("long")
    return b.select("band_low", "band_high", users.alias("users"), safe_div(users * 100.0, "_n").alias("share_pct"),
                    safe_div(F.col("_rise") * 100.0, "_n").alias("rising_pct"),
                    safe_div(F.col("_fall") * 100.0, "_n").alias("falling_pct"))


def paired_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel user's means and their difference ``d``, under 'all' and under the user's platform."""
    p = step_pre_post_panel(spark, data_dir).withColumn("d", F.col("after_mean") - F.col("before_mean"))
    groups = F.explode(F.array_compact(F.array(F.lit("all"), F.col("platform"))))
    return p.select(groups.alias("platform"), "before_mean", "after_mean", "d")


def step_wilcoxon(spark: SparkSession, data_dir: str) -> DataFrame:
    return wilcoxon_signed_rank(paired_changes(spark, data_dir), ["platform"], "d")


def step_impact_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did registration change how much people walk? The test fits the differences: a paired t-test if they look normal,
    else the signed-rank test."""
    p = reusable(spark, paired_changes(spark, data_dir))
    means = p.groupBy("platform").agg(
        F.count("*").alias("users"), F.avg("before_mean").alias("before_mean"), F.avg("after_mean").alias("after_mean"),
        F.avg("d").alias("_d"), F.stddev_samp("d").alias("_sd"))
    shape = shapiro_wilk(p, ["platform"], "d").select("platform", "w", F.col("p_value").alias("shapiro_p"))
    ranks = wilcoxon_signed_rank(p, ["platform"], "d").select("platform", F.col("p_value").alias("_rank_p"))
    t = F.try_divide(F.col("_d") * F.sqrt("users"), F.col("_sd"))
    paired = F.when(t.isNotNull(), t_two_sided_p(F.coalesce(t, F.lit(0.0)), F.greatest(F.col("users") - 1, F.lit(1)).cast("double")))
    x = means.join(shape, "platform", "left").join(ranks, "platform", "left").withColumn("_t_p", paired)
    normal = F.coalesce(F.col("shapiro_p") > 0.05, F.lit(False))
    x = x.withColumn("test", F.when(normal, "paired_t").otherwise("wilcoxon")).withColumn(
        "p_value", F.when(normal, F.col("_t_p")).otherwise(F.col("_rank_p")))
    return x.select("platform", "users", "before_mean", "after_mean", "w", "shapiro_p", "test", "p_value",
                    F.coalesce(F.col("p_value") < 0.05, F.lit(False)).alias("significant"))


def step_missing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "step_logs")
    zero_users = raw.groupBy("user_id").agg(F.bool_and(F.col("steps") == 0).alias("z")).where("z").select(
        "user_id", F.lit(True).alias("_zero_user"))
    x = raw.join(zero_users, "user_id", "left")
    conds = {
        "steps_null": F.col("steps").isNull(),
        "steps_zero": F.coalesce(F.col("steps") == 0, F.lit(False)),
        "platform_null": F.col("platform").isNull(),
        "all_zero_user": F.coalesce(F.col("_zero_user"), F.lit(False)),
    }
    aggs = [F.count(F.lit(1)).alias("_all")]
    for i, c in enumerate(conds.values()):
        aggs += [F.count_if(c).alias(f"r{i}"), F.count_distinct(F.when(c, F.col("user_id"))).alias(f"u{i}"),
                 F.count_distinct(F.when(c, F.col("steps_date"))).alias(f"d{i}")]
    one = x.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("condition"), F.col(f"r{i}").alias("rows"), F.col(f"u{i}").alias("users"),
                              F.col(f"d{i}").alias("days")) for i, name in enumerate(conds)])
    return one.select("_all", F.inline(rows)).select(
        "condition", "rows", "users", "days", safe_div(F.col("rows") * 100.0, "_all").alias("row_share_pct"))


def registration_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    g = read_table(spark, data_dir, "step_logs").groupBy("user_id").agg(
        F.count_distinct("reg_date").alias("reg_dates"), F.min("reg_date").alias("first_reg"),
        F.max("reg_date").alias("last_reg"), F.count(F.lit(1)).alias("rows"))
    return g.where(F.col("reg_dates") > 1)


# ---------------------------------------------------------------- DuckDB twins used as tests

_PANEL_SQL = """
d AS (SELECT DISTINCT user_id, platform, reg_date, steps_date, steps FROM step_logs),
a AS (SELECT user_id, min(reg_date) AS anchor FROM d GROUP BY user_id),
r AS (SELECT d.*, a.anchor, d.steps_date < a.anchor AS before FROM d JOIN a USING (user_id) WHERE d.steps IS NOT NULL),
pg AS (SELECT user_id, min(platform) AS platform, count(*) FILTER (WHERE before) AS n_before,
              count(*) FILTER (WHERE NOT before) AS n_after, count(*) FILTER (WHERE steps_date > anchor) AS strictly_after,
              avg(steps) FILTER (WHERE before) AS before_mean, avg(steps) FILTER (WHERE NOT before) AS after_mean
       FROM r GROUP BY user_id),
panel AS (SELECT user_id, platform, n_before, n_after, before_mean, after_mean,
                 (after_mean - before_mean) / before_mean AS change
          FROM pg WHERE strictly_after > 0 AND n_before > 0 AND before_mean <> 0)
"""

STEP_OBSERVATION_WINDOW_SQL = """
WITH d AS (SELECT DISTINCT user_id, platform, reg_date, steps_date, steps FROM step_logs),
a AS (SELECT user_id, min(reg_date) AS anchor FROM d GROUP BY user_id),
g AS (SELECT user_id, anchor, min(steps_date) AS first_date, max(steps_date) AS last_date,
             count(DISTINCT steps_date) FILTER (WHERE steps_date < anchor) AS days_before,
             count(DISTINCT steps_date) FILTER (WHERE steps_date >= anchor) AS days_after
      FROM d JOIN a USING (user_id) GROUP BY ALL)
SELECT user_id, anchor, first_date, last_date, days_before, days_after,
       CAST(greatest(anchor - first_date, 0) AS INTEGER) AS span_before,
       CASE WHEN last_date < anchor THEN 'before' WHEN last_date = anchor THEN 'on' ELSE 'after' END AS last_position
FROM g
"""

STEP_PRE_POST_PANEL_SQL = f"WITH {_PANEL_SQL} SELECT * FROM panel"

STEP_UPLIFT_SQL = f"""
WITH {_PANEL_SQL},
pr AS (SELECT * FROM r SEMI JOIN panel USING (user_id)),
x AS (SELECT 'all' AS grouping, 'all' AS value, before, steps FROM pr UNION ALL
      SELECT 'weekend', CASE WHEN isodow(steps_date) >= 6 THEN 'true' ELSE 'false' END, before, steps FROM pr UNION ALL
      SELECT 'weekday', dayname(steps_date), before, steps FROM pr),
g AS (SELECT grouping, value, count(*) FILTER (WHERE before) AS before_rows, count(*) FILTER (WHERE NOT before) AS after_rows,
             avg(steps) FILTER (WHERE before) AS before_mean, avg(steps) FILTER (WHERE NOT before) AS after_mean
      FROM x GROUP BY ALL)
SELECT *, 1 - CASE WHEN after_mean <> 0 THEN before_mean / after_mean END AS growth_vs_after,
       CASE WHEN before_mean <> 0 THEN after_mean / before_mean END - 1 AS growth_vs_before
FROM g
"""

STEP_CHANGE_DISTRIBUTION_SQL = f"""
WITH {_PANEL_SQL},
b AS (SELECT (range * 10)::DOUBLE AS band_low, (range * 10 + 10)::DOUBLE AS band_high FROM range(-10, 10)
      UNION ALL SELECT 100.0, 200.0 UNION ALL SELECT 200.0, NULL),
p AS (SELECT change * 100.0 AS pct FROM panel),
c AS (SELECT CASE WHEN pct >= 200 THEN 200.0 WHEN pct >= 100 THEN 100.0 ELSE greatest(floor(pct / 10.0) * 10.0, -100.0) END
             AS band_low, count(*) AS users FROM p GROUP BY ALL),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE pct >= 0) AS rise, count(*) FILTER (WHERE pct < 0) AS fall FROM p)
SELECT b.band_low, b.band_high, coalesce(c.users, 0) AS users,
       CASE WHEN n <> 0 THEN coalesce(c.users, 0) * 100.0 / n END AS share_pct,
       CASE WHEN n <> 0 THEN rise * 100.0 / n END AS rising_pct, CASE WHEN n <> 0 THEN fall * 100.0 / n END AS falling_pct
FROM b LEFT JOIN c USING (band_low), t
"""

STEP_MISSING_IMPACT_SQL = """
WITH z AS (SELECT user_id FROM step_logs GROUP BY user_id HAVING bool_and(steps = 0)),
x AS (SELECT s.*, z.user_id IS NOT NULL AS zero_user FROM step_logs s LEFT JOIN z USING (user_id)),
n AS (SELECT count(*) AS total FROM step_logs),
c AS (SELECT 'steps_null' AS condition, count(*) AS rows, count(DISTINCT user_id) AS users,
             count(DISTINCT steps_date) AS days FROM x WHERE steps IS NULL
      UNION ALL SELECT 'steps_zero', count(*), count(DISTINCT user_id), count(DISTINCT steps_date) FROM x WHERE steps = 0
      UNION ALL SELECT 'platform_null', count(*), count(DISTINCT user_id), count(DISTINCT steps_date) FROM x WHERE platform IS NULL
      UNION ALL SELECT 'all_zero_user', count(*), count(DISTINCT user_id), count(DISTINCT steps_date) FROM x WHERE zero_user)
SELECT condition, rows, users, days, CASE WHEN total <> 0 THEN rows * 100.0 / total END AS row_share_pct FROM c, n
"""

REGISTRATION_CONFLICTS_SQL = """
SELECT user_id, count(DISTINCT reg_date) AS reg_dates, min(reg_date) AS first_reg, max(reg_date) AS last_reg,
       count(*) AS rows FROM step_logs GROUP BY user_id HAVING count(DISTINCT reg_date) > 1
"""
