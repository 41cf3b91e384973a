"""Marketing unit economics: conformed purchases and ad spend, first-touch CAC, LTV and dashboard queries.

Attribution is first touch: each user's earliest purchase (NULL dates last,
ties broken on the segment columns) names the segment that acquired them.
Money is summed as decimals so the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_flexible_date, parse_iso_timestamp, period_start
from ..functions.numeric import parse_plain_decimal, round_half_even, safe_div, zero_div
from ..functions.text import KNOWN_SOURCES, canonical_source, is_blank, lower_trim, upper_trim
from ..functions.formatting import currency_text, multiple_text
from ..operators.ordered import previous_in_order
from ..operators.relational import join_null_safe
from ..session import fresh_subdir, written
from ..sources.files import sink_csv
from ..sources.tables import SCHEMAS, read_table

SEGMENT = ["ad_source", "platform", "country"]
RAW_PURCHASE_COLUMNS = [f.name for f in SCHEMAS["purchases"].fields]
SPLIT_FILES = {"split_control.csv": "control", "split_variant.csv": "variant"}
FUNNEL_METRICS = ["spend", "impressions", "reach", "website_clicks", "searches", "view_content", "add_to_cart", "purchases"]


def money_sum(c) -> F.Column:
    """Sum as a decimal (order-independent), returned as double."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("decimal(38,9)")).cast("double")


def _null_last(*cols: str) -> list:
    out = []
    for c in cols:
        out += [F.col(c).isNull(), F.col(c)]
    return out


# ---------------------------------------------------------------- conformance

def conform_purchases(raw: DataFrame, bad_dates: Observation | None = None) -> DataFrame:
    """Typed, canonical purchase rows; ``bad_dates`` (if given) counts rows whose date did not parse."""
    out = raw.select(
        F.trim("user_id").alias("user_id"),
        parse_iso_timestamp("purchase_date").alias("purchase_ts"),
        lower_trim("platform").alias("platform"),
        canonical_source("ad_source").alias("ad_source"),
        upper_trim("country").alias("country"),
        F.coalesce(parse_plain_decimal("purchase_amount"), F.lit(0.0)).alias("amount"),
        "affiliate_id", "affiliate_name", "campaign", "campaign_id",
    )
    if bad_dates is not None:
        out = out.observe(bad_dates, F.count_if(F.col("purchase_ts").isNull()).alias("unparsed_dates"))
    return out


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_purchases(read_table(spark, data_dir, "purchases"))


def purchase_conform(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Conformed purchases, written to ``out_path`` as ``purchases``, next to ``unparsed_dates``: how many rows have no
    readable date. Those rows stay."""
    out_path = out_path or fresh_subdir(spark, "purchase_conform")
    bad_dates = Observation()
    conform_purchases(read_table(spark, data_dir, "purchases"), bad_dates).write.mode("overwrite").parquet(f"{out_path}/purchases")
    report_bad_dates(spark, bad_dates, out_path)
    return spark.read.parquet(f"{out_path}/purchases")


def report_bad_dates(spark: SparkSession, bad_dates: Observation, out_path: str) -> None:
    """Write the count that an action on conformed purchases has left."""
    spark.range(1).select(F.lit(bad_dates.get.get("unparsed_dates", 0)).cast("long").alias("unparsed_dates")).write.mode(
        "overwrite").parquet(f"{out_path}/unparsed_dates")


def affiliate_files(raw_ads: DataFrame) -> DataFrame:
    """Export files with at least one affiliate line (a small per-file aggregate)."""
    return raw_ads.groupBy("export_file").agg(
        F.bool_or(F.col("affiliate_name").isNotNull() | F.col("affiliate_id").isNotNull()).alias("is_affiliate")
    )


def conform_ads(raw_ads: DataFrame) -> DataFrame:
    """One spend schema for every export line; the network comes from the file name when a line lacks it."""
    files = affiliate_files(raw_ads)
    x = raw_ads.join(files, "export_file", "left")
    stem = F.regexp_replace(
        F.regexp_replace(F.regexp_replace(F.lower(F.col("export_file")), r"\.csv$", ""), "_ads_2025$", ""), "_ads$", ""
    )
    source = F.when(F.col("is_affiliate"), F.lit("affiliate")).otherwise(
        canonical_source(F.coalesce(F.col("source"), stem))
    )
    start_text = F.when(F.col("is_affiliate"), F.col("campaign_start_date")).otherwise(
        F.coalesce(F.col("campaign_start_date"), F.col("date_day"))
    )
    return x.select(
        "export_file",
        source.alias("ad_source"),
        F.coalesce(lower_trim("platform"), F.lit("unknown")).alias("platform"),
        F.coalesce(upper_trim("country"), F.lit("UNKNOWN")).alias("country"),
        F.coalesce(lower_trim("campaign"), F.lit("unknown")).alias("campaign"),
        F.coalesce(F.trim("campaign_id"), F.lit("unknown")).alias("campaign_id"),
        parse_flexible_date(start_text).alias("campaign_start_date"),
        F.trim("affiliate_name").alias("affiliate_name"),
        F.trim("affiliate_id").alias("affiliate_id"),
        F.coalesce(parse_plain_decimal("spend"), F.lit(0.0)).alias("spend_usd"),
        F.coalesce(F.col("conversions"), F.lit(0.0)).alias("conversions"),
    )


def ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_ads(read_table(spark, data_dir, "ad_rows"))


def ad_spend_conform(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Conformed ad lines, with the number of lines of each export in ``out_path`` as ``export_lines``. Without any line,
    the job fails."""
    raw = read_table(spark, data_dir, "ad_rows")
    out_path = out_path or fresh_subdir(spark, "ad_spend_conform")
    raw.groupBy("export_file").agg(F.count(F.lit(1)).alias("lines")).write.mode("overwrite").parquet(f"{out_path}/export_lines")
    if spark.read.parquet(f"{out_path}/export_lines").isEmpty():
        raise ValueError("no ad export lines found")
    return conform_ads(raw)


def ad_export_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each export can be loaded: a network export needs spend, an affiliate export may lack it."""
    raw = read_table(spark, data_dir, "ad_rows")
    spend = F.col("spend").isNotNull()
    files = raw.groupBy("export_file").agg(
        F.count("*").alias("lines"), F.bool_or(F.col("affiliate_name").isNotNull() | F.col("affiliate_id").isNotNull()).alias("affiliate"),
        F.bool_or(spend).alias("has_spend"), F.count_if(spend & parse_plain_decimal("spend").isNull()).alias("bad_spend"))
    loaded = conform_ads(raw).groupBy("export_file").agg(
        F.count_if(F.col("campaign_start_date").isNull()).alias("undated"), money_sum("spend_usd").alias("spend_usd"))
    accepted = F.col("has_spend") | F.col("affiliate")
    return files.join(loaded, "export_file").select(
        "export_file", "lines", F.when(F.col("affiliate"), "affiliate").otherwise("network").alias("layout"), "has_spend",
        accepted.alias("accepted"), "bad_spend", "undated", F.when(accepted, F.col("spend_usd")).alias("spend_usd"))


# ---------------------------------------------------------------- attribution

def first_touch(purch: DataFrame, tie_break: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Each user's earliest purchase row (NULL dates last, then ``tie_break`` NULLs last) as one whole row.

    A partial aggregate (``min_by``) per user, so a user holding a large share of
    rows is combined map-side instead of landing whole in one task.
    """
    order = F.struct(*_null_last("purchase_ts", *tie_break))
    row = F.struct(*[F.col(c) for c in keep])
    return purch.groupBy("user_id").agg(F.min_by(row, order).alias("_r"), F.count(F.lit(1)).alias("purchases")).select(
        "user_id", "_r.*", "purchases"
    )


def acquired_customers(purch: DataFrame) -> DataFrame:
    """First purchase of each user whose segment is known."""
    firsts = first_touch(purch, SEGMENT, ["purchase_ts", *SEGMENT])
    return firsts.where(F.col("ad_source").isNotNull() & F.col("platform").isNotNull() & F.col("country").isNotNull())


def cac_from(purch: DataFrame, ad_lines: DataFrame) -> DataFrame:
    customers = acquired_customers(purch).groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.min(F.to_date("purchase_ts")).alias("first_purchase_date"),
        F.max(F.to_date("purchase_ts")).alias("last_purchase_date"),
    )
    spend = ad_lines.where(
        F.col("ad_source").isNotNull() & F.col("platform").isNotNull() & F.col("country").isNotNull()
    ).groupBy(*SEGMENT).agg(money_sum("spend_usd").alias("_spend"))
    j = customers.join(spend, SEGMENT, "full")
    n = F.coalesce(F.col("new_customers"), F.lit(0)).cast("long")
    s = F.coalesce(F.col("_spend"), F.lit(0.0))
    return j.select(
        *SEGMENT,
        n.alias("new_customers"),
        round_half_even(s, 2).alias("total_spend_usd"),
        F.when(n > 0, round_half_even(s / n, 2)).alias("cac_usd"),
        "first_purchase_date", "last_purchase_date",
    )


def cac_report(spark: SparkSession, data_dir: str, out_path: str | None = None, report_path: str | None = None) -> DataFrame:
    """Acquisition cost per (source, platform, country), also written as a header CSV sorted by the key. As in all
    reports here, the folder defaults to a new one under the session's shared folder. ``report_path`` gets the count of
    unreadable purchase dates."""
    bad_dates = Observation()
    purch = conform_purchases(read_table(spark, data_dir, "purchases"), bad_dates)
    result = with_csv(cac_from(purch, ads(spark, data_dir)), out_path, "cac_report", *SEGMENT)
    report_bad_dates(spark, bad_dates, report_path or fresh_subdir(spark, "cac_report_dates"))
    return result


def with_csv(result: DataFrame, path: str | None, name: str, *order: str) -> DataFrame:
    """Write a report as CSV and return it, computed once."""
    spark = result.sparkSession
    result = written(spark, result, name)
    sink_csv(result.orderBy(*order), path or fresh_subdir(spark, f"{name}_csv"))
    return result


def affiliate_cac_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    keys = ["affiliate_name", "affiliate_id", "campaign", "country", "platform"]
    aff_ads = ads(spark, data_dir).where(F.col("ad_source") == "affiliate")
    spend = aff_ads.where(F.greatest(*[F.col(k).isNull() for k in keys]) == F.lit(False)).groupBy(*keys).agg(
        money_sum("spend_usd").alias("_spend")
    )
    aff_p = purchases(spark, data_dir).where(F.col("ad_source") == "affiliate")
    firsts = first_touch(aff_p, ["affiliate_id"], ["affiliate_id", "country", "platform"])
    cust = firsts.groupBy("affiliate_id", "country", "platform").agg(F.count(F.lit(1)).alias("_n"))
    j = spend.join(cust, ["affiliate_id", "country", "platform"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return with_csv(j.select(
        *keys, n.alias("new_customers"), round_half_even("_spend", 2).alias("total_spend_usd"),
        F.when(n > 0, round_half_even(F.col("_spend") / n, 2)).alias("cac_usd"),
    ), out_path, "affiliate_cac_report", *keys)


def ltv_by(purch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Revenue, purchase count, date range and repeat-multiplier LTV per key."""
    valid = purch
    for k in keys:
        valid = valid.where(F.col(k).isNotNull())
    g = valid.groupBy(*keys).agg(
        round_half_even(money_sum("amount"), 2).alias("total_revenue"),
        F.count(F.lit(1)).alias("purchase_count"),
        F.min(F.to_date("purchase_ts")).alias("first_purchase_date"),
        F.max(F.to_date("purchase_ts")).alias("last_purchase_date"),
    )
    return g.withColumn(
        "ltv_usd", round_half_even(F.col("total_revenue") * (1 + 0.5 * (F.col("purchase_count") - 1)), 2)
    )


def user_ltv_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    return with_csv(ltv_by(purchases(spark, data_dir), ["user_id", *SEGMENT]), out_path, "user_ltv_report", "user_id", "first_purchase_date")


def campaign_ltv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ltv_by(purchases(spark, data_dir), ["user_id", "ad_source", "campaign", "campaign_id", "platform", "country"])


def campaign_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign start from ad exports over the shared keys, falling back to the first purchase date."""
    keys = ["ad_source", "campaign_id", "campaign", "country", "platform"]
    p = purchases(spark, data_dir)
    for k in keys:
        p = p.where(F.col(k).isNotNull())
    groups = p.groupBy(*keys).agg(F.min(F.to_date("purchase_ts")).alias("_first"))
    starts = ads(spark, data_dir).groupBy(*keys).agg(F.min("campaign_start_date").alias("ad_start_date"))
    j = groups.join(starts, keys, "left")
    return j.select(
        *keys, "ad_start_date", F.coalesce("ad_start_date", "_first").alias("campaign_start_date"),
        F.col("ad_start_date").isNotNull().alias("matched"),
    )


# ---------------------------------------------------------------- dashboard

def _in_year(c: str, year: int) -> F.Column:
    return (F.col(c) >= F.lit(f"{year}-01-01").cast("date")) & (F.col(c) < F.lit(f"{year + 1}-01-01").cast("date"))


def _ts_in_year(c: str, year: int) -> F.Column:
    return (F.col(c) >= F.lit(f"{year}-01-01 00:00:00").cast("timestamp")) & (
        F.col(c) < F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp"))


def _dimension_rows(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
    return df.withColumn("_d", F.explode(pairs)).select("*", "_d.dimension", "_d.value").drop("_d")


def segment_economics_from(cac: DataFrame, purch: DataFrame, year: int = 2025) -> DataFrame:
    c = _dimension_rows(cac.where(_in_year("first_purchase_date", year)), SEGMENT).where(F.col("value").isNotNull())
    c = c.groupBy("dimension", "value").agg(
        F.sum("total_spend_usd").alias("spend"), F.sum("new_customers").alias("customers")
    )
    p = _dimension_rows(purch.where(_ts_in_year("purchase_ts", year)), SEGMENT).where(F.col("value").isNotNull())
    p = p.groupBy("dimension", "value").agg(
        money_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_id").alias("users"),
    )
    j = c.join(p, ["dimension", "value"], "full")
    spend, cust = F.coalesce("spend", F.lit(0.0)), F.coalesce("customers", F.lit(0)).cast("long")
    rev, pur, usr = F.coalesce("revenue", F.lit(0.0)), F.coalesce("purchases", F.lit(0)), F.coalesce("users", F.lit(0))
    avg_cac, avg_ltv = safe_div(spend, cust), safe_div(rev, usr)
    return j.select(
        "dimension", "value", spend.alias("spend"), cust.alias("customers"), avg_cac.alias("avg_cac"),
        rev.alias("revenue"), pur.cast("long").alias("purchases"), usr.cast("long").alias("users"),
        avg_ltv.alias("avg_ltv"), safe_div(avg_ltv, avg_cac).alias("ltv_cac"), (rev - spend).alias("profit"),
    )


def segment_economics(spark: SparkSession, data_dir: str, year: int = 2025, ad_source: Sequence[str] | None = None,
                      platform: Sequence[str] | None = None, country: Sequence[str] | None = None) -> DataFrame:
    """Economics of each ad source, platform and country within the selected segments and year."""
    sel = {"ad_source": ad_source, "platform": platform, "country": country}
    purch = purchases(spark, data_dir)
    cac = cac_from(purch, ads(spark, data_dir))
    return segment_economics_from(filter_segments(cac, sel), filter_segments(purch, sel), year)


def segment_economics_display(spark: SparkSession, data_dir: str) -> DataFrame:
    s = segment_economics(spark, data_dir)
    return s.select(
        "dimension", "value", currency_text("spend").alias("spend_text"), "customers",
        currency_text("avg_cac").alias("avg_cac_text"), currency_text("revenue").alias("revenue_text"), "users",
        currency_text("avg_ltv").alias("avg_ltv_text"), multiple_text("ltv_cac").alias("ltv_cac_text"),
        currency_text("profit").alias("profit_text"),
    )


def filter_segments(df: DataFrame, selections: dict[str, Sequence[str] | None]) -> DataFrame:
    """AND of IN-lists over dimensions; a NULL value never matches a list."""
    for col, values in selections.items():
        if values is not None:
            df = df.where(F.col(col).isin(list(values)))
    return df


def headline_kpis(spark: SparkSession, data_dir: str, ad_source: Sequence[str] | None = None,
                  platform: Sequence[str] | None = None, country: Sequence[str] | None = None,
                  year: int = 2025) -> DataFrame:
    """One row of totals for the selected segments and year."""
    sel = {"ad_source": ad_source, "platform": platform, "country": country}
    purch = purchases(spark, data_dir)
    cac = filter_segments(cac_from(purch, ads(spark, data_dir)).where(_in_year("first_purchase_date", year)), sel)
    p = filter_segments(purch.where(_ts_in_year("purchase_ts", year)), sel)
    a = cac.agg(F.coalesce(F.sum("total_spend_usd"), F.lit(0.0)).alias("total_spend"),
                F.coalesce(F.sum("new_customers"), F.lit(0)).cast("long").alias("new_customers")).withColumn("_k", F.lit(1))
    b = p.agg(F.coalesce(money_sum("amount"), F.lit(0.0)).alias("total_revenue"),
              F.count_distinct("user_id").alias("paying_users")).withColumn("_k", F.lit(1))
    j = a.join(b, "_k")
    cac_v, ltv_v = safe_div("total_spend", "new_customers"), safe_div("total_revenue", "paying_users")
    return j.select("total_spend", "total_revenue", "new_customers", "paying_users", cac_v.alias("cac"),
                    ltv_v.alias("ltv"), safe_div(ltv_v, cac_v).alias("ltv_cac"))


def cost_revenue_trend(spark: SparkSession, data_dir: str, grain: str = "month", ad_source: Sequence[str] | None = None,
                       platform: Sequence[str] | None = None, country: Sequence[str] | None = None) -> DataFrame:
    """Cost and revenue per period within the selected segments."""
    sel = {"ad_source": ad_source, "platform": platform, "country": country}
    cost = filter_segments(ads(spark, data_dir), sel).where(F.col("campaign_start_date").isNotNull()).groupBy(
        period_start("campaign_start_date", grain).alias("period_start")).agg(money_sum("spend_usd").alias("cost"))
    rev = filter_segments(purchases(spark, data_dir), sel).where(F.col("purchase_ts").isNotNull()).groupBy(
        period_start("purchase_ts", grain).alias("period_start")).agg(money_sum("amount").alias("revenue"))
    j = cost.join(rev, "period_start", "full").select(
        "period_start", F.coalesce("cost", F.lit(0.0)).alias("cost"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    return j.unpivot(["period_start"], ["cost", "revenue"], "metric", "amount")


def dashboard_report(spark: SparkSession, data_dir: str, ad_source: Sequence[str] = ("google", "facebook", "instagram"),
                     platform: Sequence[str] = ("ios", "android"), country: Sequence[str] = ("US", "DE", "GB", "FR"),
                     year: int = 2025) -> DataFrame:
    """Every figure of the dashboard for one selection, in long form: headline totals, the monthly trend, and the
    economics of each ad source, platform and country."""
    sel = {"ad_source": ad_source, "platform": platform, "country": country}

    def long(df: DataFrame, panel: F.Column, item: F.Column, skip: Sequence[str] = ()) -> DataFrame:
        figures = [c for c in df.columns if c not in skip]
        return df.select(panel.alias("panel"), item.alias("item"), *[F.col(c).cast("double") for c in figures]).unpivot(
            ["panel", "item"], figures, "metric", "value")

    trend = cost_revenue_trend(spark, data_dir, "month", **sel).where(_in_year("period_start", year)).select(
        F.lit("trend").alias("panel"), F.date_format("period_start", "yyyy-MM-dd").alias("item"), "metric",
        F.col("amount").alias("value"))
    segments = segment_economics(spark, data_dir, year, **sel)
    return long(headline_kpis(spark, data_dir, **sel, year=year), F.lit("headline"), F.lit("all")).unionByName(trend).unionByName(
        long(segments, F.col("dimension"), F.col("value"), ("dimension", "value")))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    purch = purchases(spark, data_dir)
    cac = cac_from(purch, ads(spark, data_dir)).select(*SEGMENT)
    ltv = ltv_by(purch, ["user_id", *SEGMENT]).select(*SEGMENT)
    vals = _dimension_rows(cac.unionByName(ltv), SEGMENT).where(F.col("value").isNotNull()).select(
        "dimension", "value").distinct()
    return vals.withColumn("position", F.row_number().over(Window.partitionBy("dimension").orderBy("value")))


# ---------------------------------------------------------------- split tests

def split_test_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "ad_rows").where(F.col("export_file").isin(list(SPLIT_FILES)))
    arm = F.create_map(*[F.lit(x) for kv in SPLIT_FILES.items() for x in kv])[F.col("export_file")]
    return raw.withColumn("arm", arm).withColumn("spend", F.coalesce(parse_plain_decimal("spend"), F.lit(0.0)))


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = split_test_lines(spark, data_dir)
    return lines.groupBy("campaign_id", "arm").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(zero_div("purchases", "website_clicks")).alias("mean_conversion"),
        F.avg(zero_div("spend", "website_clicks")).alias("mean_cpc"),
        F.avg(zero_div("spend", "purchases")).alias("mean_cpa"),
        F.avg(zero_div("website_clicks", "impressions")).alias("mean_ctr"),
    )


def split_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.stats import mann_whitney, two_arm_describe

    lines = split_test_lines(spark, data_dir).select(
        "campaign_id", "arm", *[F.col(m).cast("double").alias(m) for m in FUNNEL_METRICS])
    long = lines.unpivot(["campaign_id", "arm"], FUNNEL_METRICS, "metric", "value").where(F.col("value").isNotNull())
    desc = two_arm_describe(long, ["campaign_id", "metric"], "value", "arm", ("control", "variant"))
    mw = mann_whitney(long, ["campaign_id", "metric"], "value", "arm", ("control", "variant"))
    j = desc.join(mw, ["campaign_id", "metric"], "left")
    return j.select(
        "campaign_id", "metric", "n_control", "n_variant", "mean_control", "mean_variant", "median_control",
        "median_variant", "std_control", "std_variant",
        (F.col("median_variant") - F.col("median_control")).alias("median_diff"),
        F.col("u_second").alias("u_variant"), "p_value", "effect_size",
        (F.col("p_value") < 0.05).alias("significant"),
    )


# ---------------------------------------------------------------- audits of the export

def source_alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_table(spark, data_dir, "purchases").groupBy(F.col("ad_source").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows")).withColumn("origin", F.lit("purchases"))
    a = read_table(spark, data_dir, "ad_rows").groupBy(F.col("source").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows")).withColumn("origin", F.lit("ad_rows"))
    u = p.unionByName(a)
    canon = canonical_source("raw_value")
    return u.select("origin", "raw_value", "rows", canon.alias("canonical"),
                    F.coalesce(canon.isin(list(KNOWN_SOURCES)), F.lit(False)).alias("recognised"))


def first_touch_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    tie = ["ad_source", "platform", "country", "amount", "campaign"]
    f = first_touch(purchases(spark, data_dir), tie, ["purchase_ts", *tie])
    return f.select("user_id", F.col("purchase_ts").alias("first_purchase_ts"), "ad_source", "platform", "country",
                    "amount", "campaign", "purchases")


def _copies_summary(counts: DataFrame, check: str) -> DataFrame:
    return counts.agg(
        F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(F.col("k") > 1).alias("keys_repeated"),
        F.coalesce(F.max("k"), F.lit(0)).cast("long").alias("max_copies"),
    ).select(F.lit(check).alias("check"), "rows", "distinct", (F.col("rows") - F.col("distinct")).alias("surplus"),
             "keys_repeated", "max_copies")


def purchase_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "purchases")
    whole = raw.groupBy(*RAW_PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("k"))
    keyed = raw.where(F.col("purchase_date").isNotNull()).groupBy(F.trim("user_id"), "purchase_date").agg(
        F.count(F.lit(1)).alias("k"))
    return _copies_summary(whole, "whole_row").unionByName(_copies_summary(keyed, "user_time"))


def purchase_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "purchases")
    cols = RAW_PURCHASE_COLUMNS
    missing_any = F.greatest(*[F.col(c).isNull() | is_blank(c) for c in cols])
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(missing_any).alias("rows_any_missing")]
    for c in cols:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n__{c}"), F.count_if(is_blank(c)).alias(f"b__{c}")]
    one = raw.agg(*aggs)
    long = one.select("rows", "rows_any_missing", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("null_count"), F.col(f"b__{c}").alias("blank_count"))
        for c in cols])))
    long = long.withColumn("missing_pct", safe_div((F.col("null_count") + F.col("blank_count")) * 100.0, "rows"))
    rank = F.row_number().over(Window.orderBy(F.col("missing_pct").desc_nulls_last(), "column_name")).cast("int")
    return long.select("column_name", "rows", "null_count", "blank_count", "missing_pct", rank.alias("rank"),
                       "rows_any_missing")


def approx_distinct_buyers(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Distinct buyers per source and month from mergeable HLL sketches (exact while the sketch is in list mode)."""
    p = purchases(spark, data_dir).where(F.col("purchase_ts").isNotNull() & F.col("ad_source").isNotNull())
    g = p.groupBy("ad_source", F.trunc(F.to_date("purchase_ts"), "month").alias("month_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("buyers_est"),
        F.count(F.lit(1)).alias("rows"))
    return g


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    p = purchases(spark, data_dir).where(F.col("ad_source").isNotNull())
    g = p.groupBy("ad_source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("ad_source", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def purchase_sample(spark: SparkSession, data_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Seeded sample of exactly min(n, rows) raw rows: a top-n on a seeded hash (partitioning-independent)."""
    raw = read_table(spark, data_dir, "purchases")
    key = F.xxhash64(F.lit(seed), *[F.coalesce(F.col(c), F.lit("\u0000null")) for c in RAW_PURCHASE_COLUMNS])
    keyed = raw.withColumn("_h", key)
    # Twice the rows that the sample needs lie below this hash; only they are sorted.
    rows = raw.count()
    if rows <= n:
        return raw
    if rows > 4 * n:
        low = keyed.where(F.col("_h") <= int(2 * n / rows * 2**64) - 2**63)
        keyed = low if low.count() >= n else keyed
    return keyed.orderBy("_h", *[F.col(c).asc_nulls_first() for c in RAW_PURCHASE_COLUMNS]).limit(n).drop("_h")


def purchase_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between a user's consecutive purchases, stitched across day buckets so a hot user is split."""
    p = purchases(spark, data_dir).where(F.col("purchase_ts").isNotNull()).select(
        "user_id", "ad_source", F.unix_micros("purchase_ts").alias("t_us"))
    p = previous_in_order(p, ["user_id"], "t_us", F.floor(F.col("t_us") / F.lit(86_400_000_000)), "prev_us",
                          tie_break=["ad_source"])
    gaps = p.where(F.col("prev_us").isNotNull() & F.col("ad_source").isNotNull()).select(
        "ad_source", ((F.col("t_us") - F.col("prev_us")) / 1e6).alias("gap"))
    stats = gaps.groupBy("ad_source").agg(
        F.count(F.lit(1)).alias("n_gaps"), F.avg("gap").alias("mean_gap_s"), F.stddev_samp("gap").alias("std_gap_s"),
        F.max("gap").alias("max_gap_s"))
    stats = written(spark, stats, "purchase_gap_means")  # of known size, so the join needn't shuffle the gaps
    above = gaps.join(stats.select("ad_source", "mean_gap_s"), "ad_source").groupBy("ad_source").agg(
        F.count_if(F.col("gap") > F.col("mean_gap_s")).alias("_above"))
    return stats.join(above, "ad_source").select(
        "ad_source", "n_gaps", "mean_gap_s", "std_gap_s", "max_gap_s",
        (F.col("_above") / F.col("n_gaps")).alias("share_above_mean"), F.exp(F.lit(-1.0)).alias("expected_share"))


DAY_US = 86_400_000_000


def return_curve(purch: DataFrame) -> DataFrame:
    """Share of buyers that have not bought again so many days after a purchase, per ad source of that purchase.

    A buyer's last purchase has no next one yet. It counts as long as it has been watched, up to the last purchase of
    all (the product-limit estimate), so recent buyers don't look lost. ``waiting`` purchases reach the day without a
    next one, ``returned`` have it on that day, and ``open`` were watched no longer.
    """
    own = purch.where(F.col("purchase_ts").isNotNull()).select("user_id", "ad_source", (-F.unix_micros("purchase_ts")).alias("back"))
    own = previous_in_order(own, ["user_id"], "back", F.floor(F.col("back") / DAY_US), "next_back", tie_break=["ad_source"])
    end = own.agg(F.min("back").alias("_end"))
    waited = F.floor((F.col("back") - F.coalesce("next_back", "_end")) / DAY_US).cast("int")
    days = own.join(F.broadcast(end), how="cross").where("ad_source IS NOT NULL").groupBy("ad_source", waited.alias("day")).agg(
        F.count("next_back").alias("returned"), F.count_if(F.col("next_back").isNull()).alias("open"))
    by_source = Window.partitionBy("ad_source")
    waiting = F.sum(F.col("returned") + F.col("open")).over(by_source.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0))
    left = F.product(1 - F.col("returned") / F.col("waiting")).over(by_source.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("waiting", waiting).select("ad_source", "day", "waiting", "returned", "open", left.alias("not_returned"))


def purchase_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long buyers of each ad source take to buy again; see ``return_curve``."""
    return return_curve(purchases(spark, data_dir))


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers take to buy again, per ad source of the purchase that they come back from.

    What a user buys at one moment is one purchase, so repeated rows change nothing. See ``return_curve`` for those who
    haven't come back yet.
    """
    visits = purchases(spark, data_dir).where("purchase_ts IS NOT NULL").groupBy("user_id", "purchase_ts").agg(F.min("ad_source").alias("ad_source"))
    return return_curve(visits).where("returned > 0").select(
        "ad_source", F.col("day").alias("days"), F.col("waiting").alias("at_risk"), F.col("returned").alias("ended"),
        F.col("not_returned").alias("still_waiting"))


def payback(purch: DataFrame, cac: DataFrame, months: int = 12) -> DataFrame:
    """Revenue per customer in the first months, against what the customer cost, per ad source.

    Only customers that have been there for so many months count for a month. Purchases are first summed by the age of
    the customer and of the purchase, so that the months are added up from a few rows for each source.
    """
    month_us = 30 * DAY_US
    dated = purch.where("purchase_ts IS NOT NULL").select("user_id", F.unix_micros("purchase_ts").alias("_t"), "amount")
    end = dated.agg(F.max("_t").alias("_end"))
    customers = acquired_customers(purch).where("purchase_ts IS NOT NULL").withColumn("_first", F.unix_micros("purchase_ts")).crossJoin(
        F.broadcast(end)).select("user_id", "ad_source", "_first", F.least(F.floor((F.col("_end") - F.col("_first")) / month_us), F.lit(months)).alias("_age"))
    bought = F.floor((F.col("_t") - F.col("_first")) / month_us)
    revenue = join_null_safe(dated, customers, ["user_id"]).where(bought < F.col("_age")).groupBy("ad_source", "_age", bought.alias("_bought")).agg(
        F.sum(F.col("amount").cast("decimal(38,9)")).alias("_revenue"))
    month = F.explode(F.sequence(F.lit(1), F.col("_age").cast("int"))).alias("month")
    counts = customers.where("_age > 0").groupBy("ad_source", "_age").agg(F.count(F.lit(1)).alias("_n")).select("ad_source", month, "_n").groupBy(
        "ad_source", "month").agg(F.sum("_n").alias("customers"))
    sums = revenue.select("ad_source", "_bought", "_revenue", month).where("_bought < month").groupBy("ad_source", "month").agg(
        F.sum("_revenue").cast("double").alias("_revenue"))
    cost = cac.groupBy("ad_source").agg(safe_div(money_sum("total_spend_usd"), F.sum("new_customers")).alias("cac"))
    each = F.coalesce("_revenue", F.lit(0.0)) / F.col("customers")
    return counts.join(sums, ["ad_source", "month"], "left").join(cost, "ad_source").select(
        "ad_source", "month", "customers", "cac", each.alias("revenue_per_customer"), (each >= F.col("cac")).alias("paid_back"))


def acquisition_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many months it takes until the customers of an ad source have repaid what they cost."""
    purch = purchases(spark, data_dir)
    return payback(purch, cac_from(purch, ads(spark, data_dir)))


# ---------------------------------------------------------------- DuckDB twins used as tests

PLAIN_NUMBER_SQL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"


def plain_number_sql(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({expr}), {PLAIN_NUMBER_SQL}) THEN TRY_CAST(trim({expr}) AS DOUBLE) END)"


def canonical_source_sql(expr: str) -> str:
    low = f"lower(trim({expr}))"
    return (f"(CASE WHEN {low} IN ('google', 'googleads', 'google_ads') THEN 'google' "
            f"WHEN {low} = 'facebook_ads' THEN 'facebook' WHEN {low} = 'instagram_ads' THEN 'instagram' "
            f"WHEN {low} = 'tiktok_ads' THEN 'tiktok' WHEN {low} = 'twitter_ads' THEN 'twitter' "
            f"WHEN {low} IN ('affiliate_ads', 'affiliate_ads_2025') THEN 'affiliate' ELSE {low} END)")


def flexible_date_sql(expr: str) -> str:
    t = f"trim({expr})"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE "
            f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') THEN try_strptime({t}, '%d.%m.%Y')::DATE END)")


def round2_sql(expr: str) -> str:
    return f"(round_even(({expr}) * 100.0, 0) / 100.0)"


PURCHASE_CONFORM_SQL = f"""
SELECT trim(user_id) AS user_id,
       CASE WHEN regexp_full_match(trim(purchase_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(trim(purchase_date), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(trim(purchase_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN try_strptime(trim(purchase_date), '%Y-%m-%d') END AS purchase_ts,
       lower(trim(platform)) AS platform,
       {canonical_source_sql('ad_source')} AS ad_source,
       upper(trim(country)) AS country,
       coalesce({plain_number_sql('purchase_amount')}, 0.0) AS amount,
       affiliate_id, affiliate_name, campaign, campaign_id
FROM purchases
"""

_STEM = "regexp_replace(regexp_replace(regexp_replace(lower(export_file), '\\.csv$', ''), '_ads_2025$', ''), '_ads$', '')"

AD_SPEND_CONFORM_SQL = f"""
WITH f AS (SELECT export_file, bool_or(affiliate_name IS NOT NULL OR affiliate_id IS NOT NULL) AS is_aff
           FROM ad_rows GROUP BY export_file),
x AS (SELECT a.*, f.is_aff FROM ad_rows a LEFT JOIN f USING (export_file))
SELECT export_file,
       CASE WHEN is_aff THEN 'affiliate' ELSE {canonical_source_sql('coalesce(source, ' + _STEM + ')')} END AS ad_source,
       coalesce(lower(trim(platform)), 'unknown') AS platform,
       coalesce(upper(trim(country)), 'UNKNOWN') AS country,
       coalesce(lower(trim(campaign)), 'unknown') AS campaign,
       coalesce(trim(campaign_id), 'unknown') AS campaign_id,
       {flexible_date_sql('CASE WHEN is_aff THEN campaign_start_date ELSE coalesce(campaign_start_date, date_day) END')}
         AS campaign_start_date,
       trim(affiliate_name) AS affiliate_name, trim(affiliate_id) AS affiliate_id,
       coalesce({plain_number_sql('spend')}, 0.0) AS spend_usd,
       coalesce(conversions, 0.0) AS conversions
FROM x
"""

_CAC_BODY = f"""
p AS ({PURCHASE_CONFORM_SQL}),
a AS ({AD_SPEND_CONFORM_SQL}),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY purchase_ts NULLS LAST,
             ad_source NULLS LAST, platform NULLS LAST, country NULLS LAST) AS rn FROM p) WHERE rn = 1),
c AS (SELECT ad_source, platform, country, count(*) AS new_customers,
             min(purchase_ts::DATE) AS first_purchase_date, max(purchase_ts::DATE) AS last_purchase_date
      FROM f WHERE ad_source IS NOT NULL AND platform IS NOT NULL AND country IS NOT NULL GROUP BY ALL),
s AS (SELECT ad_source, platform, country, sum(spend_usd::DECIMAL(38, 9))::DOUBLE AS spend FROM a
      WHERE ad_source IS NOT NULL AND platform IS NOT NULL AND country IS NOT NULL GROUP BY ALL),
j AS (SELECT coalesce(c.ad_source, s.ad_source) AS ad_source, coalesce(c.platform, s.platform) AS platform,
             coalesce(c.country, s.country) AS country, coalesce(new_customers, 0) AS n, coalesce(spend, 0.0) AS spend,
             first_purchase_date, last_purchase_date
      FROM c FULL JOIN s ON c.ad_source = s.ad_source AND c.platform = s.platform AND c.country = s.country),
cac AS (SELECT ad_source, platform, country, n AS new_customers, {round2_sql('spend')} AS total_spend_usd,
               CASE WHEN n > 0 THEN {round2_sql('spend / n')} END AS cac_usd, first_purchase_date, last_purchase_date
        FROM j)
"""

CAC_REPORT_SQL = f"WITH {_CAC_BODY} SELECT * FROM cac"

AFFILIATE_CAC_REPORT_SQL = f"""
WITH p AS ({PURCHASE_CONFORM_SQL}), a AS ({AD_SPEND_CONFORM_SQL}),
s AS (SELECT affiliate_name, affiliate_id, campaign, country, platform, sum(spend_usd::DECIMAL(38, 9))::DOUBLE AS spend
      FROM a WHERE ad_source = 'affiliate' AND affiliate_name IS NOT NULL AND affiliate_id IS NOT NULL
        AND campaign IS NOT NULL AND country IS NOT NULL AND platform IS NOT NULL GROUP BY ALL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY purchase_ts NULLS LAST,
             affiliate_id NULLS LAST) AS rn FROM p WHERE ad_source = 'affiliate') WHERE rn = 1),
c AS (SELECT affiliate_id, country, platform, count(*) AS k FROM f GROUP BY ALL)
SELECT s.affiliate_name, s.affiliate_id, s.campaign, s.country, s.platform, coalesce(c.k, 0) AS new_customers,
       {round2_sql('spend')} AS total_spend_usd, CASE WHEN c.k > 0 THEN {round2_sql('spend / c.k')} END AS cac_usd
FROM s LEFT JOIN c ON s.affiliate_id = c.affiliate_id AND s.country = c.country AND s.platform = c.platform
"""


def _ltv_sql(keys: list[str]) -> str:
    k = ", ".join(keys)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    return f"""
WITH p AS ({PURCHASE_CONFORM_SQL}),
g AS (SELECT {k}, {round2_sql('sum(amount::DECIMAL(38, 9))::DOUBLE')} AS total_revenue, count(*) AS purchase_count,
             min(purchase_ts::DATE) AS first_purchase_date, max(purchase_ts::DATE) AS last_purchase_date
      FROM p WHERE {nn} GROUP BY ALL)
SELECT *, {round2_sql('total_revenue * (1 + 0.5 * (purchase_count - 1))')} AS ltv_usd FROM g
"""


USER_LTV_REPORT_SQL = _ltv_sql(["user_id", "ad_source", "platform", "country"])
CAMPAIGN_LTV_REPORT_SQL = _ltv_sql(["user_id", "ad_source", "campaign", "campaign_id", "platform", "country"])

CAMPAIGN_START_DATES_SQL = f"""
WITH p AS ({PURCHASE_CONFORM_SQL}), a AS ({AD_SPEND_CONFORM_SQL}),
g AS (SELECT ad_source, campaign_id, campaign, country, platform, min(purchase_ts::DATE) AS first_date FROM p
      WHERE ad_source IS NOT NULL AND campaign_id IS NOT NULL AND campaign IS NOT NULL AND country IS NOT NULL
        AND platform IS NOT NULL GROUP BY ALL),
s AS (SELECT ad_source, campaign_id, campaign, country, platform, min(campaign_start_date) AS ad_start_date FROM a GROUP BY ALL)
SELECT g.ad_source, g.campaign_id, g.campaign, g.country, g.platform, s.ad_start_date,
       coalesce(s.ad_start_date, g.first_date) AS campaign_start_date, s.ad_start_date IS NOT NULL AS matched
FROM g LEFT JOIN s ON g.ad_source = s.ad_source AND g.campaign_id = s.campaign_id AND g.campaign = s.campaign
                  AND g.country = s.country AND g.platform = s.platform
"""

_SEGMENT_BODY = f"""
{_CAC_BODY},
cy AS (SELECT * FROM cac WHERE first_purchase_date >= DATE '2025-01-01' AND first_purchase_date < DATE '2026-01-01'),
py AS (SELECT * FROM p WHERE purchase_ts >= TIMESTAMP '2025-01-01' AND purchase_ts < TIMESTAMP '2026-01-01'),
cl AS (SELECT 'ad_source' AS dimension, ad_source AS value, * FROM cy UNION ALL
       SELECT 'platform', platform, * FROM cy UNION ALL SELECT 'country', country, * FROM cy),
pl AS (SELECT 'ad_source' AS dimension, ad_source AS value, * FROM py UNION ALL
       SELECT 'platform', platform, * FROM py UNION ALL SELECT 'country', country, * FROM py),
cg AS (SELECT dimension, value, sum(total_spend_usd) AS spend, sum(new_customers) AS customers FROM cl
       WHERE value IS NOT NULL GROUP BY ALL),
pg AS (SELECT dimension, value, sum(amount::DECIMAL(38, 9))::DOUBLE AS revenue, count(*) AS purchases,
              count(DISTINCT user_id) AS users FROM pl WHERE value IS NOT NULL GROUP BY ALL),
z AS (SELECT coalesce(cg.dimension, pg.dimension) AS dimension, coalesce(cg.value, pg.value) AS value,
             coalesce(spend, 0.0) AS spend, coalesce(customers, 0)::BIGINT AS customers,
             coalesce(revenue, 0.0) AS revenue, coalesce(purchases, 0)::BIGINT AS purchases,
             coalesce(users, 0)::BIGINT AS users
      FROM cg FULL JOIN pg ON cg.dimension = pg.dimension AND cg.value = pg.value),
seg AS (SELECT dimension, value, spend, customers,
               CASE WHEN customers <> 0 THEN spend / customers END AS avg_cac, revenue, purchases, users,
               CASE WHEN users <> 0 THEN revenue / users END AS avg_ltv,
               CASE WHEN users <> 0 AND customers <> 0 AND spend <> 0 THEN (revenue / users) / (spend / customers) END AS ltv_cac,
               revenue - spend AS profit FROM z)
"""

SEGMENT_ECONOMICS_SQL = f"WITH {_SEGMENT_BODY} SELECT * FROM seg"

HEADLINE_KPIS_SQL = f"""
WITH {_CAC_BODY},
cy AS (SELECT * FROM cac WHERE first_purchase_date >= DATE '2025-01-01' AND first_purchase_date < DATE '2026-01-01'),
py AS (SELECT * FROM p WHERE purchase_ts >= TIMESTAMP '2025-01-01' AND purchase_ts < TIMESTAMP '2026-01-01'),
x AS (SELECT coalesce(sum(total_spend_usd), 0.0) AS total_spend, coalesce(sum(new_customers), 0)::BIGINT AS new_customers FROM cy),
y AS (SELECT coalesce(sum(amount::DECIMAL(38, 9))::DOUBLE, 0.0) AS total_revenue, count(DISTINCT user_id) AS paying_users FROM py)
SELECT total_spend, total_revenue, new_customers, paying_users,
       CASE WHEN new_customers <> 0 THEN total_spend / new_customers END AS cac,
       CASE WHEN paying_users <> 0 THEN total_revenue / paying_users END AS ltv,
       CASE WHEN new_customers <> 0 AND paying_users <> 0 AND total_spend <> 0
            THEN (total_revenue / paying_users) / (total_spend / new_customers) END AS ltv_cac
FROM x, y
"""

COST_REVENUE_TREND_SQL = f"""
WITH p AS ({PURCHASE_CONFORM_SQL}), a AS ({AD_SPEND_CONFORM_SQL}),
c AS (SELECT date_trunc('month', campaign_start_date)::DATE AS period_start, sum(spend_usd::DECIMAL(38, 9))::DOUBLE AS cost
      FROM a WHERE campaign_start_date IS NOT NULL GROUP BY ALL),
r AS (SELECT date_trunc('month', purchase_ts)::DATE AS period_start, sum(amount::DECIMAL(38, 9))::DOUBLE AS revenue
      FROM p WHERE purchase_ts IS NOT NULL GROUP BY ALL),
j AS (SELECT coalesce(c.period_start, r.period_start) AS period_start, coalesce(cost, 0.0) AS cost,
             coalesce(revenue, 0.0) AS revenue FROM c FULL JOIN r ON c.period_start = r.period_start)
SELECT period_start, 'cost' AS metric, cost AS amount FROM j UNION ALL SELECT period_start, 'revenue', revenue FROM j
"""

FILTER_OPTIONS_SQL = f"""
WITH {_CAC_BODY},
l AS ({USER_LTV_REPORT_SQL.replace('WITH p AS', 'WITH p2 AS').replace('FROM p WHERE', 'FROM p2 WHERE')}),
u AS (SELECT ad_source, platform, country FROM cac UNION ALL SELECT ad_source, platform, country FROM l),
v AS (SELECT DISTINCT 'ad_source' AS dimension, ad_source AS value FROM u WHERE ad_source IS NOT NULL UNION
      SELECT 'platform', platform FROM u WHERE platform IS NOT NULL UNION
      SELECT 'country', country FROM u WHERE country IS NOT NULL)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position FROM v
"""

_SPLIT_LINES_SQL = f"""
SELECT *, CASE export_file WHEN 'split_control.csv' THEN 'control' ELSE 'variant' END AS arm,
       coalesce({plain_number_sql('spend')}, 0.0) AS spend_v
FROM ad_rows WHERE export_file IN ('split_control.csv', 'split_variant.csv')
"""


def _zero_div_sql(n: str, d: str) -> str:
    return f"(CASE WHEN {n} IS NOT NULL AND {d} IS NOT NULL AND {d} <> 0 THEN {n}::DOUBLE / {d} ELSE 0.0 END)"


CAMPAIGN_FUNNEL_SQL = f"""
WITH l AS ({_SPLIT_LINES_SQL})
SELECT campaign_id, arm, count(*) AS days,
       avg({_zero_div_sql('purchases', 'website_clicks')}) AS mean_conversion,
       avg({_zero_div_sql('spend_v', 'website_clicks')}) AS mean_cpc,
       avg({_zero_div_sql('spend_v', 'purchases')}) AS mean_cpa,
       avg({_zero_div_sql('website_clicks', 'impressions')}) AS mean_ctr
FROM l GROUP BY ALL
"""

SOURCE_ALIAS_AUDIT_SQL = f"""
WITH u AS (SELECT 'purchases' AS origin, ad_source AS raw_value, count(*) AS rows FROM purchases GROUP BY ALL
           UNION ALL SELECT 'ad_rows', source, count(*) FROM ad_rows GROUP BY ALL)
SELECT origin, raw_value, rows, {canonical_source_sql('raw_value')} AS canonical,
       coalesce({canonical_source_sql('raw_value')} IN ('google', 'facebook', 'instagram', 'tiktok', 'twitter', 'affiliate'), false)
         AS recognised
FROM u
"""

FIRST_TOUCH_ATTRIBUTES_SQL = f"""
WITH p AS ({PURCHASE_CONFORM_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY purchase_ts NULLS LAST, ad_source NULLS LAST,
             platform NULLS LAST, country NULLS LAST, amount NULLS LAST, campaign NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY user_id) AS purchases FROM p)
SELECT user_id, purchase_ts AS first_purchase_ts, ad_source, platform, country, amount, campaign, purchases
FROM r WHERE rn = 1
"""

PURCHASE_DUPLICATES_SQL = """
WITH w AS (SELECT count(*) AS k FROM purchases GROUP BY ALL_COLUMNS_PLACEHOLDER),
k AS (SELECT count(*) AS k FROM purchases WHERE purchase_date IS NOT NULL GROUP BY trim(user_id), purchase_date),
s AS (SELECT 'whole_row' AS "check", sum(k)::BIGINT AS rows, count(*) AS "distinct", count(*) FILTER (WHERE k > 1) AS keys_repeated,
             max(k)::BIGINT AS max_copies FROM w
      UNION ALL
      SELECT 'user_time', sum(k)::BIGINT, count(*), count(*) FILTER (WHERE k > 1), max(k)::BIGINT FROM k)
SELECT "check", rows, "distinct", rows - "distinct" AS surplus, keys_repeated, max_copies FROM s
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(RAW_PURCHASE_COLUMNS))


def _missing_sql() -> str:
    parts = []
    for c in RAW_PURCHASE_COLUMNS:
        parts.append(f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
                     f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) = '') AS blank_count FROM purchases")
    any_missing = " OR ".join(f"{c} IS NULL OR trim({c}) = ''" for c in RAW_PURCHASE_COLUMNS)
    return f"""
WITH m AS ({' UNION ALL '.join(parts)}),
a AS (SELECT count(*) FILTER (WHERE {any_missing}) AS rows_any_missing FROM purchases),
x AS (SELECT *, CASE WHEN rows <> 0 THEN (null_count + blank_count) * 100.0 / rows END AS missing_pct FROM m)
SELECT column_name, rows, null_count, blank_count, missing_pct,
       CAST(row_number() OVER (ORDER BY missing_pct DESC NULLS LAST, column_name) AS INTEGER) AS rank, rows_any_missing
FROM x, a
"""


PURCHASE_MISSING_PROFILE_SQL = _missing_sql()

PURCHASE_WAITING_TIMES_SQL = f"""
WITH p AS ({PURCHASE_CONFORM_SQL}),
g AS (SELECT ad_source, (epoch_us(purchase_ts) - lag(epoch_us(purchase_ts)) OVER (PARTITION BY user_id
             ORDER BY purchase_ts, ad_source NULLS FIRST)) / 1e6 AS gap FROM p WHERE purchase_ts IS NOT NULL),
s AS (SELECT ad_source, count(*) AS n_gaps, avg(gap) AS mean_gap_s, stddev_samp(gap) AS std_gap_s, max(gap) AS max_gap_s
      FROM g WHERE gap IS NOT NULL AND ad_source IS NOT NULL GROUP BY ALL)
SELECT s.ad_source, n_gaps, mean_gap_s, std_gap_s, max_gap_s,
       (SELECT count(*) FROM g WHERE g.ad_source = s.ad_source AND g.gap > s.mean_gap_s) / n_gaps AS share_above_mean,
       exp(-1.0) AS expected_share
FROM s
"""

REPURCHASE_CURVE_SQL = f"""
WITH p AS ({PURCHASE_CONFORM_SQL}),
v AS (SELECT user_id, purchase_ts, min(ad_source) AS ad_source FROM p WHERE purchase_ts IS NOT NULL GROUP BY ALL),
n AS (SELECT *, lead(purchase_ts) OVER (PARTITION BY user_id ORDER BY purchase_ts) AS later, max(purchase_ts) OVER () AS last FROM v),
w AS (SELECT ad_source, ((epoch_us(coalesce(later, last)) - epoch_us(purchase_ts)) // 86400000000)::INTEGER AS days,
             later IS NOT NULL AS came_back FROM n WHERE ad_source IS NOT NULL),
d AS (SELECT ad_source, days, count(*) AS waits, count(*) FILTER (WHERE came_back) AS ended FROM w GROUP BY ALL),
r AS (SELECT ad_source, days, ended, sum(waits) OVER (PARTITION BY ad_source ORDER BY days DESC)::BIGINT AS at_risk FROM d)
SELECT ad_source, days, at_risk, ended,
       (SELECT product(1 - e.ended / e.at_risk) FROM r e WHERE e.ad_source = r.ad_source AND e.days <= r.days) AS still_waiting
FROM r WHERE ended > 0
"""

ACQUISITION_PAYBACK_SQL = f"""
WITH {_CAC_BODY},
cost AS (SELECT ad_source, sum(total_spend_usd::DECIMAL(38, 9))::DOUBLE / sum(new_customers) AS cac FROM cac GROUP BY ad_source),
u AS (SELECT user_id, ad_source, purchase_ts AS joined FROM f WHERE ad_source IS NOT NULL AND platform IS NOT NULL AND country IS NOT NULL
        AND purchase_ts IS NOT NULL),
m AS (SELECT u.*, month FROM u, range(1, 13) t(month) WHERE joined + to_days((30 * month)::INTEGER) <= (SELECT max(purchase_ts) FROM p)),
x AS (SELECT m.ad_source, m.month::INTEGER AS month, count(DISTINCT coalesce(m.user_id, '(none)')) AS customers,
             coalesce(sum(p.amount::DECIMAL(38, 9)), 0)::DOUBLE AS revenue
      FROM m LEFT JOIN p ON p.user_id IS NOT DISTINCT FROM m.user_id AND p.purchase_ts < m.joined + to_days((30 * m.month)::INTEGER)
      GROUP BY ALL)
SELECT ad_source, month, customers, cac, revenue / customers AS revenue_per_customer, revenue / customers >= cac AS paid_back
FROM x JOIN cost USING (ad_source)
"""
