"""Subscription invoices: cleaning, monthly cohorts, retention, LTV, plan revenue, discounts and fees.

Money arrives as text like ``$12,00`` (comma decimal mark). Cohorts are built
on monthly plans: a user's cohort is the month of their first invoice and the
age of an invoice is the whole calendar months since that cohort month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_index, month_start
from ..functions.numeric import mean_of_cents, parse_money, percent, round_half_even, safe_div
from ..operators.ordered import quantile_columns
from ..operators.relational import join_null_safe
from ..session import fresh_subdir
from ..sources.tables import read_table

RAW_INVOICE_COLUMNS = [
    "invoice_id", "user_id", "plan_id", "plan_duration", "transaction_date",
    "subscription_price", "discount_applied", "fees_charged", "amount_paid",
]
REFUND_FEE = -30.0


def _duration(c):
    low = F.lower(F.trim(F.col(c)))
    return F.when(low == "monthly", F.lit("Monthly")).when(low == "annual", F.lit("Annual")).otherwise(F.col(c))


def conform_invoices(raw: DataFrame) -> DataFrame:
    """Clean invoices: distinct raw rows, dated and with a user, refund-fee rows removed, money parsed."""
    distinct = raw.select(*RAW_INVOICE_COLUMNS).dropDuplicates()
    typed = distinct.select(
        "invoice_id",
        "user_id",
        "plan_id",
        _duration("plan_duration").alias("plan_duration"),
        "transaction_date",
        parse_money("subscription_price").alias("subscription_price"),
        F.coalesce(parse_money("discount_applied"), F.lit(0.0)).alias("discount_applied"),
        parse_money("fees_charged").alias("fees_charged"),
        parse_money("amount_paid").alias("amount_paid"),
    )
    return typed.where(
        F.col("user_id").isNotNull()
        & F.col("transaction_date").isNotNull()
        & ~F.coalesce(F.col("fees_charged") == F.lit(REFUND_FEE), F.lit(False))
    )


def invoice_drop_report(raw: DataFrame) -> DataFrame:
    """Rows dropped by cleaning, per reason, in one pass over the distinct rows."""
    distinct = raw.select(*RAW_INVOICE_COLUMNS).groupBy(*RAW_INVOICE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    undated = F.col("user_id").isNull() | F.col("transaction_date").isNull()
    refund = ~undated & F.coalesce(parse_money("fees_charged") == F.lit(REFUND_FEE), F.lit(False))
    row = distinct.agg(
        F.sum(F.col("copies") - 1).alias("repeated"),
        F.count_if(undated).alias("blank_or_undated"),
        F.count_if(refund).alias("refund_fee"),
    )
    row = row.select(F.coalesce("repeated", F.lit(0)).cast("long").alias("repeated"),
                     F.col("blank_or_undated").cast("long"), F.col("refund_fee").cast("long"))
    return row.unpivot([], ["repeated", "blank_or_undated", "refund_fee"], "reason", "rows")


def clean_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_invoices(read_table(spark, data_dir, "invoices"))


def invoice_conform(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean invoices, written to ``out_path`` as ``invoices``, next to ``dropped``: the rows dropped for each reason."""
    out_path = out_path or fresh_subdir(spark, "invoice_conform")
    invoice_drop_report(read_table(spark, data_dir, "invoices")).write.mode("overwrite").parquet(f"{out_path}/dropped")
    clean_invoices(spark, data_dir).write.mode("overwrite").parquet(f"{out_path}/invoices")
    return spark.read.parquet(f"{out_path}/invoices")


def monthly_activity(clean: DataFrame) -> DataFrame:
    """Monthly-plan invoices with the user's cohort month and the invoice's age in months.

    There is a cohort month per user, more than a driver can hold, so that table is never broadcast, however small
    the planner takes it for.
    """
    monthly = clean.where(F.col("plan_duration") == "Monthly")
    firsts = monthly.groupBy("user_id").agg(month_start(F.min("transaction_date")).alias("cohort_month"))
    return monthly.join(firsts.hint("merge"), "user_id", "inner").withColumn(
        "age", (month_index("transaction_date") - month_index("cohort_month")).cast("int")
    )


def retention_cells(clean: DataFrame) -> DataFrame:
    """Distinct active users per (cohort, age) divided by the cohort's size."""
    act = monthly_activity(clean)
    cells = act.groupBy("cohort_month", "age").agg(F.count_distinct("user_id").alias("active_users"))
    sizes = act.groupBy("cohort_month").agg(F.count_distinct("user_id").alias("cohort_users"))
    return cells.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "age", "active_users", "cohort_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_cells(clean_invoices(spark, data_dir))


COHORT_RETENTION_SQL = """
WITH clean AS ({clean}),
m AS (SELECT * FROM clean WHERE plan_duration = 'Monthly'),
f AS (SELECT user_id, date_trunc('month', min(transaction_date))::DATE AS cohort_month FROM m GROUP BY user_id),
a AS (SELECT m.user_id, f.cohort_month,
             CAST((year(m.transaction_date) * 12 + month(m.transaction_date))
                  - (year(f.cohort_month) * 12 + month(f.cohort_month)) AS INTEGER) AS age
      FROM m JOIN f USING (user_id)),
cells AS (SELECT cohort_month, age, count(DISTINCT user_id) AS active_users FROM a GROUP BY ALL),
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM a GROUP BY ALL)
SELECT cohort_month, age, active_users, cohort_users, active_users / cohort_users AS retention
FROM cells JOIN sizes USING (cohort_month)
"""

CLEAN_INVOICES_SQL = """
WITH d AS (SELECT DISTINCT invoice_id, user_id, plan_id, plan_duration, transaction_date,
                  subscription_price, discount_applied, fees_charged, amount_paid FROM invoices),
p AS (SELECT invoice_id, user_id, plan_id,
             CASE lower(trim(plan_duration)) WHEN 'monthly' THEN 'Monthly' WHEN 'annual' THEN 'Annual'
                  ELSE plan_duration END AS plan_duration,
             transaction_date,
             {money_price} AS subscription_price,
             coalesce({money_discount}, 0.0) AS discount_applied,
             {money_fee} AS fees_charged,
             {money_paid} AS amount_paid
      FROM d)
SELECT * FROM p
WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL AND coalesce(fees_charged = -30.0, false) = false
"""


def money_sql(col: str) -> str:
    t = f"replace(replace(trim({col}), ',', '.'), '$', '')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END)"


INVOICE_CONFORM_SQL = CLEAN_INVOICES_SQL.format(
    money_price=money_sql("subscription_price"),
    money_discount=money_sql("discount_applied"),
    money_fee=money_sql("fees_charged"),
    money_paid=money_sql("amount_paid"),
)
COHORT_RETENTION_SQL = COHORT_RETENTION_SQL.format(clean=INVOICE_CONFORM_SQL)


def retention_curve_from(cells: DataFrame) -> DataFrame:
    per_age = cells.groupBy("age").agg(
        F.count(F.lit(1)).alias("cohorts"), round_half_even(F.avg("retention"), 2).alias("mean_retention")
    )
    return per_age.withColumn("overall_mean", F.avg("mean_retention").over(Window.partitionBy()))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean retention per age across cohorts; the overall mean is over the small per-age table."""
    return retention_curve_from(cohort_retention(spark, data_dir))


RETENTION_CURVE_SQL = f"""
WITH cells AS ({COHORT_RETENTION_SQL}),
g AS (SELECT age, count(*) AS cohorts, round_even(avg(retention) * 100.0, 0) / 100.0 AS mean_retention
      FROM cells GROUP BY age)
SELECT age, cohorts, mean_retention, avg(mean_retention) OVER () AS overall_mean FROM g
"""


def ltv_cells(clean: DataFrame) -> DataFrame:
    act = monthly_activity(clean)
    buyers = act.groupBy("cohort_month").agg(F.count_distinct("user_id").alias("n_buyers"))
    # money is summed as an exact decimal so the rounded LTV does not depend on summation order
    rev = act.groupBy("cohort_month", "age").agg(
        F.sum(F.col("amount_paid").cast("decimal(38,6)")).cast("double").alias("revenue"))
    cells = rev.join(buyers, "cohort_month", "inner").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0.0))
    ).withColumn("ltv", round_half_even(F.col("revenue") / F.col("n_buyers"), 2))
    w = Window.partitionBy("cohort_month").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return cells.select("cohort_month", "age", "n_buyers", "revenue", "ltv", F.sum("ltv").over(w).alias("cum_ltv"))


def cohort_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per cohort buyer per age, rounded, then accumulated over the cohort's ages."""
    return ltv_cells(clean_invoices(spark, data_dir))


COHORT_LTV_SQL = f"""
WITH clean AS ({INVOICE_CONFORM_SQL}),
m AS (SELECT * FROM clean WHERE plan_duration = 'Monthly'),
f AS (SELECT user_id, date_trunc('month', min(transaction_date))::DATE AS cohort_month FROM m GROUP BY user_id),
a AS (SELECT m.user_id, m.amount_paid, f.cohort_month,
             CAST((year(m.transaction_date) * 12 + month(m.transaction_date))
                  - (year(f.cohort_month) * 12 + month(f.cohort_month)) AS INTEGER) AS age
      FROM m JOIN f USING (user_id)),
b AS (SELECT cohort_month, count(DISTINCT user_id) AS n_buyers FROM a GROUP BY ALL),
r AS (SELECT cohort_month, age, coalesce(CAST(sum(CAST(amount_paid AS DECIMAL(38,6))) AS DOUBLE), 0.0) AS revenue
      FROM a GROUP BY ALL),
c AS (SELECT cohort_month, age, n_buyers, revenue,
             round_even(revenue / n_buyers * 100.0, 0) / 100.0 AS ltv FROM r JOIN b USING (cohort_month))
SELECT *, sum(ltv) OVER (PARTITION BY cohort_month ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_ltv
FROM c
"""


def ltv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = cohort_ltv(spark, data_dir)
    per_age = cells.groupBy("age").agg(F.count(F.lit(1)).alias("cohorts"), mean_of_cents("cum_ltv").alias("mean_cum_ltv"))
    overall = per_age.agg(mean_of_cents("mean_cum_ltv").alias("overall_mean"))
    return per_age.join(F.broadcast(overall), how="cross")


_CENTS_MEAN_SQL = """(CASE WHEN 2 * (s - floor(s / n) * n) > n THEN floor(s / n) + 1
        WHEN 2 * (s - floor(s / n) * n) = n THEN floor(s / n) + (CAST(floor(s / n) AS BIGINT) % 2)
        ELSE floor(s / n) END) / 100.0"""

LTV_CURVE_SQL = f"""
WITH cells AS ({COHORT_LTV_SQL}),
c AS (SELECT age, count(*) AS cohorts, sum(CAST(round(cum_ltv * 100) AS BIGINT)) AS s, count(*) AS n
      FROM cells GROUP BY age),
g AS (SELECT age, cohorts, {_CENTS_MEAN_SQL} AS mean_cum_ltv FROM c),
o AS (SELECT sum(CAST(round(mean_cum_ltv * 100) AS BIGINT)) AS s, count(*) AS n FROM g)
SELECT age, cohorts, mean_cum_ltv, (SELECT {_CENTS_MEAN_SQL} FROM o) AS overall_mean FROM g
"""


def simple_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average receipt x average invoices per user, both rounded first."""
    monthly = clean_invoices(spark, data_dir).where(F.col("plan_duration") == "Monthly")
    per_user = monthly.groupBy("user_id").agg(F.count(F.lit(1)).alias("k"))
    receipts = monthly.agg(F.count(F.lit(1)).alias("invoices"), mean_of_cents("amount_paid").alias("avg_receipt"))
    users = per_user.agg(F.count(F.lit(1)).alias("users"), round_half_even(F.avg("k"), 2).alias("avg_invoices"))
    return receipts.join(users, how="inner").select(
        "users", "invoices", "avg_receipt", "avg_invoices",
        round_half_even(F.col("avg_receipt") * F.col("avg_invoices"), 2).alias("simple_ltv"),
    )


SIMPLE_LTV_SQL = f"""
WITH clean AS ({INVOICE_CONFORM_SQL}),
m AS (SELECT * FROM clean WHERE plan_duration = 'Monthly'),
r0 AS (SELECT count(*) AS invoices, sum(CAST(round(amount_paid * 100) AS BIGINT)) AS s, count(amount_paid) AS n FROM m),
r AS (SELECT invoices, {_CENTS_MEAN_SQL} AS avg_receipt FROM r0),
u AS (SELECT count(*) AS users, round_even(avg(k) * 100.0, 0) / 100.0 AS avg_invoices
      FROM (SELECT user_id, count(*) AS k FROM m GROUP BY user_id))
SELECT users, invoices, avg_receipt, avg_invoices,
       round_even(avg_receipt * avg_invoices * 100.0, 0) / 100.0 AS simple_ltv FROM r, u
"""


def plan_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, revenue and price list per (month, duration) plus a 'Total' row per month (a rollup)."""
    clean = clean_invoices(spark, data_dir).withColumn("month_start", month_start("transaction_date"))
    rolled = clean.rollup("month_start", "plan_duration").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum("amount_paid"), F.lit(0.0)).alias("revenue"),
        F.array_sort(F.collect_set("subscription_price")).alias("prices"),
        F.grouping("plan_duration").alias("_g"),
    )
    return rolled.where(F.col("month_start").isNotNull()).where(
        (F.col("_g") == 1) | F.col("plan_duration").isNotNull()
    ).select(
        "month_start",
        F.when(F.col("_g") == 1, F.lit("Total")).otherwise(F.col("plan_duration")).alias("plan_duration"),
        "invoices", "revenue", "prices",
    )


def discount_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of discounted invoices, discount as a share of list price, and the most common discount."""
    clean = clean_invoices(spark, data_dir).withColumn("month_start", month_start("transaction_date"))
    keys = ["plan_duration", "month_start"]
    disc = F.col("discount_applied") > 0
    base = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(disc).alias("discounted"),
        F.sum(F.when(disc, F.col("discount_applied"))).alias("_dsum"),
        F.sum(F.when(disc, F.col("subscription_price"))).alias("_psum"),
    )
    freq = clean.where(disc).groupBy(*keys, "discount_applied").agg(F.count(F.lit(1)).alias("_k"))
    top = freq.groupBy(*keys).agg(F.max_by("discount_applied", F.struct("_k", "discount_applied")).alias("top_discount"))
    return join_null_safe(base, top, keys, "left").select(
        *keys, "invoices", "discounted",
        round_half_even(percent("discounted", "invoices"), 2).alias("discounted_pct"),
        F.when(F.col("discounted") > 0, safe_div(F.col("_dsum") * 100.0, F.col("_psum"))).alias("discount_share_pct"),
        "top_discount",
    )


DISCOUNT_USAGE_SQL = f"""
WITH clean AS ({INVOICE_CONFORM_SQL}),
c AS (SELECT *, date_trunc('month', transaction_date)::DATE AS month_start FROM clean),
b AS (SELECT plan_duration, month_start, count(*) AS invoices, count(*) FILTER (WHERE discount_applied > 0) AS discounted,
             sum(discount_applied) FILTER (WHERE discount_applied > 0) AS dsum,
             sum(subscription_price) FILTER (WHERE discount_applied > 0) AS psum
      FROM c GROUP BY ALL),
f AS (SELECT plan_duration, month_start, discount_applied, count(*) AS k FROM c WHERE discount_applied > 0 GROUP BY ALL),
t AS (SELECT plan_duration, month_start, arg_max(discount_applied, (k, discount_applied)) AS top_discount FROM f GROUP BY ALL)
SELECT b.plan_duration, b.month_start, invoices, discounted,
       round_even(100.0 * discounted / invoices * 100.0, 0) / 100.0 AS discounted_pct,
       CASE WHEN discounted > 0 AND psum <> 0 THEN dsum * 100.0 / psum END AS discount_share_pct,
       top_discount
FROM b LEFT JOIN t ON b.plan_duration IS NOT DISTINCT FROM t.plan_duration AND b.month_start = t.month_start
"""


def plan_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with invoices under both durations, the direction of their switch and their invoice count."""
    clean = clean_invoices(spark, data_dir)
    per_user = clean.groupBy("user_id").agg(
        F.max(F.when(F.col("plan_duration") == "Monthly", F.col("transaction_date"))).alias("last_monthly"),
        F.max(F.when(F.col("plan_duration") == "Annual", F.col("transaction_date"))).alias("last_annual"),
        F.count_distinct("plan_id").alias("plans"),
        F.count(F.lit(1)).alias("invoices"),
    )
    return per_user.where(F.col("last_monthly").isNotNull() & F.col("last_annual").isNotNull()).select(
        "user_id", "last_monthly", "last_annual",
        F.when(F.col("last_annual") > F.col("last_monthly"), F.lit("monthly_to_annual"))
        .when(F.col("last_monthly") > F.col("last_annual"), F.lit("annual_to_monthly"))
        .alias("direction"),
        "plans", "invoices",
    )


PLAN_SWITCHES_SQL = f"""
WITH clean AS ({INVOICE_CONFORM_SQL}),
u AS (SELECT user_id,
             max(transaction_date) FILTER (WHERE plan_duration = 'Monthly') AS last_monthly,
             max(transaction_date) FILTER (WHERE plan_duration = 'Annual') AS last_annual,
             count(DISTINCT plan_id) AS plans, count(*) AS invoices
      FROM clean GROUP BY user_id)
SELECT user_id, last_monthly, last_annual,
       CASE WHEN last_annual > last_monthly THEN 'monthly_to_annual'
            WHEN last_monthly > last_annual THEN 'annual_to_monthly' END AS direction,
       plans, invoices
FROM u WHERE last_monthly IS NOT NULL AND last_annual IS NOT NULL
"""


def fee_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fee invoices valued at the duration's median charged fee."""
    clean = clean_invoices(spark, data_dir)
    zero = clean.groupBy("plan_duration").agg(F.count_if(F.col("fees_charged") == 0).alias("zero_fee_invoices"))
    charged = clean.where(
        F.when(F.col("plan_duration") == "Monthly", F.col("fees_charged") > 0).otherwise(F.col("fees_charged") != 0)
    )
    typical = quantile_columns(charged, ["plan_duration"], "fees_charged", {"typical_fee": 0.5})
    out = join_null_safe(zero.where(F.col("zero_fee_invoices") > 0), typical, ["plan_duration"], "left").withColumn(
        "missed_revenue", F.col("zero_fee_invoices") * F.col("typical_fee")
    )
    return out.select(
        "plan_duration", "zero_fee_invoices", "typical_fee", "missed_revenue",
        round_half_even(F.sum("missed_revenue").over(Window.partitionBy()), 2).alias("total_missed"),
    )


FEE_LEAKAGE_SQL = f"""
WITH clean AS ({INVOICE_CONFORM_SQL}),
z AS (SELECT plan_duration, count(*) FILTER (WHERE fees_charged = 0) AS zero_fee_invoices FROM clean GROUP BY ALL),
t AS (SELECT plan_duration, quantile_cont(fees_charged, 0.5) AS typical_fee FROM clean
      WHERE CASE WHEN plan_duration = 'Monthly' THEN fees_charged > 0 ELSE fees_charged <> 0 END GROUP BY ALL),
o AS (SELECT z.plan_duration, zero_fee_invoices, typical_fee, zero_fee_invoices * typical_fee AS missed_revenue
      FROM z LEFT JOIN t ON z.plan_duration IS NOT DISTINCT FROM t.plan_duration WHERE zero_fee_invoices > 0)
SELECT *, round_even(sum(missed_revenue) OVER () * 100.0, 0) / 100.0 AS total_missed FROM o
"""


def plan_duration_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plan with its distinct durations; a plan with more than one breaks the plan -> duration dependency."""
    clean = clean_invoices(spark, data_dir)
    per_plan = clean.groupBy("plan_id").agg(
        F.count_distinct("plan_duration").alias("durations"),
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("plan_duration") == "Monthly").alias("monthly_invoices"),
        F.count_if(F.col("plan_duration") == "Annual").alias("annual_invoices"),
    )
    return per_plan.withColumn("conflict", F.col("durations") > 1)


PLAN_DURATION_CONFLICTS_SQL = f"""
WITH clean AS ({INVOICE_CONFORM_SQL})
SELECT plan_id, count(DISTINCT plan_duration) AS durations, count(*) AS invoices,
       count(*) FILTER (WHERE plan_duration = 'Monthly') AS monthly_invoices,
       count(*) FILTER (WHERE plan_duration = 'Annual') AS annual_invoices,
       count(DISTINCT plan_duration) > 1 AS conflict
FROM clean GROUP BY plan_id
"""


def upgrade_offers(spark: SparkSession, data_dir: str, longest: int = 6) -> DataFrame:
    """Monthly subscribers that have paid in every month since they came, 1 to ``longest`` months before the current one.

    The current month is that of the latest invoice. ``plan_id`` is the user's latest plan, and ``paid`` all they paid.
    """
    clean = clean_invoices(spark, data_dir)
    users = clean.groupBy("user_id").agg(
        F.min("transaction_date").alias("_first"), F.count_distinct(month_index("transaction_date")).alias("_active"),
        F.bool_and(F.coalesce(F.col("plan_duration") == "Monthly", F.lit(False))).alias("_monthly"),
        F.max(F.struct("transaction_date", "plan_id")).alias("_latest"),
        F.coalesce(F.sum(F.col("amount_paid").cast("decimal(38,9)")), F.lit(0)).cast("double").alias("paid"))
    now = clean.agg(month_index(F.max("transaction_date")).alias("_now"))
    months = F.col("_now") - month_index("_first")
    return users.crossJoin(F.broadcast(now)).where(F.col("_monthly") & months.between(1, longest) & (F.col("_active") == months + 1)).select(
        "user_id", month_start("_first").alias("first_month"), months.cast("int").alias("months"), F.col("_latest.plan_id").alias("plan_id"), "paid")


UPGRADE_OFFERS_SQL = f"""
WITH c AS (SELECT *, year(transaction_date) * 12 + month(transaction_date) AS m FROM ({INVOICE_CONFORM_SQL})),
u AS (SELECT user_id, date_trunc('month', min(transaction_date))::DATE AS first_month, ((SELECT max(m) FROM c) - min(m))::INTEGER AS months,
             count(DISTINCT m) AS active, count(*) FILTER (WHERE plan_duration IS DISTINCT FROM 'Monthly') AS other,
             coalesce(sum(amount_paid::DECIMAL(38, 9)), 0)::DOUBLE AS paid FROM c GROUP BY user_id),
l AS (SELECT user_id, plan_id FROM c QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY transaction_date DESC, plan_id DESC NULLS LAST) = 1)
SELECT user_id, first_month, months, plan_id, paid FROM u JOIN l USING (user_id) WHERE other = 0 AND months BETWEEN 1 AND 6 AND active = months + 1
"""
