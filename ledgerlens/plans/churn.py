"""Telecom churn snapshot: churn by attribute and tenure band, add-on adoption, drivers and distributions.

``total_charges`` arrives as text (blank for brand-new customers) and is read
as a number wherever it is used; unreadable text is missing.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import parse_percent, parse_plain_decimal, percent, round_half_even, safe_div
from ..operators.ordered import quantile_columns
from ..operators.relational import join_null_safe
from ..operators.stats import correlation_pairs
from ..session import fresh_subdir, reusable, written
from ..sources.tables import SCHEMAS, read_table, table_path

SNAPSHOT_COLUMNS = [f.name for f in SCHEMAS["subscribers"].fields]
NUMERIC = {"senior_citizen", "tenure", "monthly_charges", "total_charges"}
TEXT_FEATURES = [c for c in SNAPSHOT_COLUMNS if c not in NUMERIC and c not in ("customer_id", "churn")]
SEGMENT_FEATURES = [c for c in SNAPSHOT_COLUMNS
                    if c not in ("customer_id", "churn", "tenure", "monthly_charges", "total_charges")]
ADD_ONS = ["online_security", "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies"]
# Tenure bands in months: (label, inclusive upper bound); anything above the last bound is "25+".
TENURE_BANDS = [("0-3", 3), ("4-6", 6), ("7-12", 12), ("13-24", 24)]


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def total_charges_number() -> F.Column:
    return parse_plain_decimal("total_charges")


def tenure_band(c: str = "tenure") -> F.Column:
    expr = None
    for label, upper in TENURE_BANDS:
        expr = F.when(F.col(c) <= upper, F.lit(label)) if expr is None else expr.when(F.col(c) <= upper, F.lit(label))
    return F.when(F.col(c).isNull(), F.lit(None)).otherwise(expr.otherwise(F.lit("25+")))


def _churned() -> F.Column:
    return F.col("churn") == "Yes"


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    s = subscribers(spark, data_dir).withColumn("senior_citizen", F.col("senior_citizen").cast("string"))
    long = s.unpivot(["churn"], SEGMENT_FEATURES, "feature", "level")
    g = long.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("customers"), F.count_if(_churned()).alias("churned"))
    total = s.agg(F.count(F.lit(1)).alias("_all")).withColumn("_k", F.lit(1))
    j = g.withColumn("_k", F.lit(1)).join(total, "_k")
    return j.select("feature", "level", "customers", "churned", percent("churned", "customers").alias("churn_pct"),
                    percent("customers", "_all").alias("level_share_pct"))


def tenure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = subscribers(spark, data_dir)
    return s.groupBy(tenure_band().alias("band")).agg(
        F.count(F.lit(1)).alias("customers"), (F.count_if(_churned()) * 100.0 / F.count(F.lit(1))).alias("churn_pct"),
        F.avg("monthly_charges").alias("mean_monthly_charges"), F.avg(total_charges_number()).alias("mean_total_charges"))


def churn_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    s = subscribers(spark, data_dir)
    g = s.groupBy("tenure").agg(F.count_if(F.col("churn") == "No").alias("retained"),
                                F.count_if(_churned()).alias("churned"))
    return g.select("tenure", tenure_band().alias("band"), "retained", "churned",
                    safe_div("churned", F.col("retained") + F.col("churned")).alias("churn_rate"))


def published_churn_rates(s: DataFrame) -> DataFrame:
    """Churn the way a press release prints it: per contract and age group, the customers and a whole percentage as
    text. Contracts that lack one of the groups are left out."""
    group = F.when(F.col("senior_citizen") == 1, F.lit("senior")).otherwise(F.lit("other"))
    rates = s.groupBy("contract", group.alias("age_group")).agg(
        F.count("*").alias("customers"), round_half_even(F.count_if(_churned()) * 100.0 / F.count("*"), 0).alias("_pct"))
    groups = F.count("*").over(Window.partitionBy("contract"))
    return rates.withColumn("_groups", groups).where(F.col("_groups") == 2).select(
        "contract", "age_group", "customers", F.concat(F.col("_pct").cast("long").cast("string"), F.lit("%")).alias("churn_rate"))


def rates_paradox(published: DataFrame) -> DataFrame:
    """Churned customers recovered from published percentages, per contract and over all of them (contract ``all``).

    ``reversal`` tells whether the group that leads over all contracts trails in every single one.
    """
    rate = parse_percent("churn_rate")
    churned = round_half_even(F.col("customers") * F.rint(rate * 100) / 100, 0).cast("long")
    values = {"customers": F.col("customers"), "churned": churned, "rate": rate}
    strata = published.groupBy("contract").agg(*[
        F.max(F.when(F.col("age_group") == g, v)).alias(f"{g}_{n}") for g in ("senior", "other") for n, v in values.items()])
    leader = F.when(F.col("senior_rate") > F.col("other_rate"), F.lit("senior")).when(
        F.col("senior_rate") < F.col("other_rate"), F.lit("other")).otherwise(F.lit("tie"))
    strata = strata.withColumn("leader", leader)
    counts = [f"{g}_{n}" for g in ("senior", "other") for n in ("customers", "churned")]
    pooled = strata.agg(*[F.sum(c).alias(c) for c in counts], F.count("*").alias("_n"),
                        *[F.count_if(F.col("leader") == g).alias(f"_{g}_leads") for g in ("senior", "other")])
    pooled = pooled.where(F.col("_n") > 0).select(
        F.lit("all").alias("contract"), "*", *[(F.col(f"{g}_churned") / F.col(f"{g}_customers")).alias(f"{g}_rate")
                                               for g in ("senior", "other")]).withColumn("leader", leader)
    reversal = ((F.col("leader") == "senior") & (F.col("_other_leads") == F.col("_n"))) | (
        (F.col("leader") == "other") & (F.col("_senior_leads") == F.col("_n")))
    rows = strata.unionByName(pooled.select(strata.columns))
    return rows.crossJoin(pooled.select(reversal.alias("reversal"))).select(
        "contract", "senior_customers", "senior_churned", "senior_rate", "other_customers", "other_churned", "other_rate",
        "leader", "reversal")


def published_rates_paradox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether published churn rates of seniors and others reverse when the contracts are pooled."""
    return rates_paradox(published_churn_rates(subscribers(spark, data_dir)))


def service_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    s = subscribers(spark, data_dir).where(_churned() & (F.col("internet_service") != "No"))
    long = s.select(*ADD_ONS).unpivot([], ADD_ONS, "service", "value")
    g = long.groupBy("service").agg(F.count_if(F.col("value") == "Yes").alias("holders"),
                                    F.count_if(F.col("value") == "No").alias("non_holders"))
    full = spark.createDataFrame([(x,) for x in ADD_ONS], "service string")
    g = full.join(g, "service", "left").select(
        "service", F.coalesce("holders", F.lit(0)).alias("holders"), F.coalesce("non_holders", F.lit(0)).alias("non_holders"))
    return g.withColumn("holder_pct", percent("holders", F.col("holders") + F.col("non_holders")))


#: Stands for unreadable charges: below every real one, so that a split can set them apart.
MISSING = -1.0


def churn_features(s: DataFrame) -> DataFrame:
    return s.withColumn("total_charges", F.coalesce(total_charges_number(), F.lit(MISSING))).withColumn(
        "label", _churned().cast("double"))


def fit_churn_forest(s: DataFrame, trees: int = 100, seed: int = 42):
    """Random forest on all snapshot attributes; text coded alphabetically. Returns the fitted pipeline model."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}__code", stringOrderType="alphabetAsc", handleInvalid="keep")
                for c in TEXT_FEATURES]
    features = [c for c in SNAPSHOT_COLUMNS if c not in ("customer_id", "churn")]
    cols = [f"{c}__code" if c in TEXT_FEATURES else c for c in features]
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees, seed=seed)
    return Pipeline(stages=[*indexers, assembler, forest]).fit(churn_features(s)), features


def churn_drivers(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    model, features = fit_churn_forest(subscribers(spark, data_dir))
    model.write().overwrite().save(model_path or fresh_subdir(spark, "churn_model"))
    imp = model.stages[-1].featureImportances.toArray().tolist()
    rows = spark.createDataFrame(list(zip(features, [float(x) for x in imp])), "feature string, importance double")
    return rows.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), "feature")).cast("int"))


def churn_alerts(spark: SparkSession, data_dir: str, trees: int = 50, seed: int = 42) -> DataFrame:
    """Each customer's risk of leaving, and the rank of those still there.

    Customers are split in two by a hash of their id, and each half is scored by a forest fitted on the other.
    """
    s = subscribers(spark, data_dir).withColumn("_half", F.pmod(F.xxhash64("customer_id"), F.lit(2)))
    scored = []
    for half in (0, 1):
        model, _ = fit_churn_forest(s.where(F.col("_half") != half), trees, seed)
        risk = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
        scored.append(model.transform(churn_features(s.where(F.col("_half") == half))).select(
            "customer_id", risk.alias("churn_risk"), _churned().alias("_left")))
    risks = written(spark, scored[0].unionByName(scored[1]), "churn_risks")
    left = F.coalesce("_left", F.lit(False))
    # Sorted partitions number their own rows; the sizes of the partitions before complete the rank.
    order = reusable(spark, risks.where(~left).orderBy(F.desc("churn_risk"), "customer_id").select(
        "customer_id", "churn_risk", F.monotonically_increasing_id().alias("_at")))
    part, row = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = order.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = order.withColumn("_part", part).join(F.broadcast(sizes), "_part").select(
        "customer_id", "churn_risk", (F.col("_before") + row + 1).alias("risk_rank"))
    return ranked.unionByName(risks.where(left).select("customer_id", "churn_risk", F.lit(None).cast("long").alias("risk_rank")))


def coded_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations after coding text columns by first appearance in customer_id order."""
    s = subscribers(spark, data_dir)
    coded_cols = TEXT_FEATURES + ["churn"]
    long = s.select("customer_id", *coded_cols).unpivot(["customer_id"], coded_cols, "col", "value").where(
        F.col("value").isNotNull())
    firsts = long.groupBy("col", "value").agg(F.min("customer_id").alias("_first"))
    codes = firsts.withColumn("code", (F.row_number().over(Window.partitionBy("col").orderBy("_first")) - 1).cast("double"))
    maps = codes.groupBy("col").agg(F.map_from_entries(F.collect_list(F.struct("value", "code"))).alias("m"))
    wide = maps.groupBy().pivot("col", coded_cols).agg(F.first("m")).withColumn("_k", F.lit(1))
    x = s.withColumn("_k", F.lit(1)).join(wide.select(*[F.col(c).alias(f"_m_{c}") for c in coded_cols], "_k"), "_k")
    cols = [c for c in SNAPSHOT_COLUMNS if c != "customer_id"]
    exprs = []
    for c in cols:
        if c in coded_cols:
            exprs.append(F.element_at(F.col(f"_m_{c}"), F.col(c)).alias(c))
        elif c == "total_charges":
            exprs.append(total_charges_number().alias(c))
        else:
            exprs.append(F.col(c).cast("double").alias(c))
    return correlation_pairs(written(spark, x.select(*exprs), "coded_subscribers"), [], cols)


def _metric_values(s: DataFrame) -> DataFrame:
    vals = s.select("churn", F.col("tenure").cast("double").alias("tenure"), "monthly_charges",
                    total_charges_number().alias("total_charges"))
    return vals.unpivot(["churn"], ["tenure", "monthly_charges", "total_charges"], "metric", "value").where(
        F.col("value").isNotNull())


def charge_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _metric_values(subscribers(spark, data_dir))
    q = quantile_columns(v, ["metric", "churn"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    j = join_null_safe(v, q, ["metric", "churn"], "inner")
    iqr = F.col("q3") - F.col("q1")
    w = j.groupBy("metric", "churn").agg(
        F.count(F.lit(1)).alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("value") >= F.col("q1") - 1.5 * iqr, F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("q3") + 1.5 * iqr, F.col("value"))).alias("whisker_high"))
    o = join_null_safe(v, w.select("metric", "churn", "whisker_low", "whisker_high"), ["metric", "churn"], "inner").groupBy(
        "metric", "churn").agg(F.count_if((F.col("value") < F.col("whisker_low")) |
                                         (F.col("value") > F.col("whisker_high"))).alias("outliers"))
    return join_null_safe(w, o, ["metric", "churn"], "inner")


def tenure_kde(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian KDE (Scott's rule) per churn value, summed over distinct tenure values with their counts."""
    s = subscribers(spark, data_dir).where(F.col("tenure").isNotNull())
    stats = s.groupBy("churn").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("tenure").alias("sd"),
                                   F.min("tenure").alias("lo"), F.max("tenure").alias("hi"))
    stats = stats.where((F.col("n") >= 2) & (F.col("sd") > 0)).withColumn(
        "bandwidth", F.col("sd") * F.pow(F.col("n"), -0.2))
    start, stop = F.col("lo") - 3 * F.col("bandwidth"), F.col("hi") + 3 * F.col("bandwidth")
    grid = stats.select("churn", "n", "bandwidth", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                        start.alias("_a"), stop.alias("_b"))
    grid = grid.withColumn("x", F.col("_a") + F.col("point") * (F.col("_b") - F.col("_a")) / (points - 1))
    counts = s.groupBy("churn", "tenure").agg(F.count(F.lit(1)).alias("k"))
    j = join_null_safe(grid, counts, ["churn"], "inner")
    kern = F.col("k") * F.exp(-0.5 * F.pow((F.col("x") - F.col("tenure")) / F.col("bandwidth"), 2))
    d = j.groupBy("churn", "point", "x", "n", "bandwidth").agg(F.sum(kern).alias("_s"))
    return d.select("churn", F.col("point").cast("int").alias("point"), "x",
                    (F.col("_s") / (F.col("n") * F.col("bandwidth") * math.sqrt(2 * math.pi))).alias("density"),
                    "bandwidth")


def subscriber_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    s = subscribers(spark, data_dir)
    vals = s.select(F.col("senior_citizen").cast("double").alias("senior_citizen"),
                    F.col("tenure").cast("double").alias("tenure"), "monthly_charges",
                    total_charges_number().alias("total_charges"))
    long = vals.unpivot([], ["senior_citizen", "tenure", "monthly_charges", "total_charges"], "column_name", "value")
    long = long.where(F.col("value").isNotNull())
    base = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
                                           F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                                           F.max("value").alias("max"))
    q = quantile_columns(long, ["column_name"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return base.join(q, "column_name", "left").select("column_name", "count", "mean", "std", "min", "q25", "q50",
                                                      "q75", "max")


def type_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns expected numeric but stored as text, with how many values will not convert."""
    from .orderbook import stored_text_columns

    expected = {"subscribers": lambda c: c == "total_charges",
                "book_messages": lambda c: c.startswith(("px_", "amt_", "trade_"))}
    parts = []
    for table, rule in expected.items():
        raw = spark.read.parquet(table_path(data_dir, table))
        for col in stored_text_columns(spark, data_dir, table, rule):
            stored = raw.schema[col].dataType.simpleString().lower()
            bad = F.col(col).isNotNull() & parse_plain_decimal(col).isNull()
            parts.append(raw.agg(
                F.count(col).alias("values"), F.count_if(bad).alias("uncastable"),
                F.min(F.when(bad, F.col(col))).alias("example")).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(stored).alias("stored_type"),
                "values", "uncastable", "example"))
    if not parts:
        return spark.createDataFrame([], "table_name string, column_name string, stored_type string, values bigint, "
                                         "uncastable bigint, example string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- DuckDB twins used as tests

_TOTAL_NUM = ("(CASE WHEN regexp_full_match(trim(total_charges), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
              "THEN TRY_CAST(trim(total_charges) AS DOUBLE) END)")
_BAND = ("CASE WHEN tenure IS NULL THEN NULL WHEN tenure <= 3 THEN '0-3' WHEN tenure <= 6 THEN '4-6' "
         "WHEN tenure <= 12 THEN '7-12' WHEN tenure <= 24 THEN '13-24' ELSE '25+' END")

CHURN_BY_SEGMENT_SQL = "WITH l AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS level, churn FROM subscribers" for c in SEGMENT_FEATURES) + """),
t AS (SELECT count(*) AS total FROM subscribers)
SELECT feature, level, count(*) AS customers, count(*) FILTER (WHERE churn = 'Yes') AS churned,
       count(*) FILTER (WHERE churn = 'Yes') * 100.0 / count(*) AS churn_pct, count(*) * 100.0 / any_value(total) AS level_share_pct
FROM l, t GROUP BY feature, level
"""

TENURE_COHORTS_SQL = f"""
SELECT {_BAND} AS band, count(*) AS customers, count(*) FILTER (WHERE churn = 'Yes') * 100.0 / count(*) AS churn_pct,
       avg(monthly_charges) AS mean_monthly_charges, avg({_TOTAL_NUM}) AS mean_total_charges
FROM subscribers GROUP BY ALL
"""

CHURN_CURVE_SQL = f"""
SELECT tenure, any_value({_BAND}) AS band, count(*) FILTER (WHERE churn = 'No') AS retained,
       count(*) FILTER (WHERE churn = 'Yes') AS churned,
       CASE WHEN count(*) FILTER (WHERE churn IN ('Yes', 'No')) > 0
            THEN count(*) FILTER (WHERE churn = 'Yes') / count(*) FILTER (WHERE churn IN ('Yes', 'No')) END AS churn_rate
FROM subscribers GROUP BY tenure
"""

PUBLISHED_RATES_PARADOX_SQL = """
WITH g AS (SELECT contract, senior_citizen IS NOT DISTINCT FROM 1 AS senior, count(*) AS n,
                  CAST(round_even(count(*) FILTER (WHERE churn = 'Yes') * 100.0 / count(*), 0) AS BIGINT) AS pct
           FROM subscribers GROUP BY ALL),
s AS (SELECT a.contract, a.n AS sn, CAST(round_even(a.n * a.pct / 100.0, 0) AS BIGINT) AS sc, a.pct / 100.0 AS sr,
             b.n AS n, CAST(round_even(b.n * b.pct / 100.0, 0) AS BIGINT) AS c, b.pct / 100.0 AS r
      FROM g a JOIN g b ON a.contract IS NOT DISTINCT FROM b.contract AND a.senior AND NOT b.senior),
u AS (SELECT * FROM s UNION ALL
      SELECT 'all', sum(sn), sum(sc), sum(sc) / sum(sn), sum(n), sum(c), sum(c) / sum(n) FROM s HAVING count(*) > 0),
p AS (SELECT (SELECT sum(sc) / sum(sn) - sum(c) / sum(n) FROM s) AS gap, max(sr - r) AS hi, min(sr - r) AS lo FROM s)
SELECT contract, CAST(sn AS BIGINT) AS senior_customers, CAST(sc AS BIGINT) AS senior_churned, sr AS senior_rate,
       CAST(n AS BIGINT) AS other_customers, CAST(c AS BIGINT) AS other_churned, r AS other_rate,
       CASE WHEN sr > r THEN 'senior' WHEN sr < r THEN 'other' ELSE 'tie' END AS leader,
       (gap > 0 AND hi < 0) OR (gap < 0 AND lo > 0) AS reversal
FROM u, p
"""

SERVICE_ADOPTION_SQL = "WITH c AS (SELECT * FROM subscribers WHERE churn = 'Yes' AND internet_service <> 'No'), l AS (" + \
    " UNION ALL ".join(f"SELECT '{c}' AS service, count(*) FILTER (WHERE {c} = 'Yes') AS holders, "
                       f"count(*) FILTER (WHERE {c} = 'No') AS non_holders FROM c" for c in ADD_ONS) + """)
SELECT service, holders, non_holders,
       CASE WHEN holders + non_holders > 0 THEN holders * 100.0 / (holders + non_holders) END AS holder_pct FROM l
"""

_METRIC_VALUES_SQL = f"""
v AS (SELECT 'tenure' AS metric, churn, tenure::DOUBLE AS value FROM subscribers UNION ALL
      SELECT 'monthly_charges', churn, monthly_charges FROM subscribers UNION ALL
      SELECT 'total_charges', churn, {_TOTAL_NUM} FROM subscribers),
vv AS (SELECT * FROM v WHERE value IS NOT NULL)
"""

CHARGE_BOX_STATS_SQL = f"""
WITH {_METRIC_VALUES_SQL},
q AS (SELECT metric, churn, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM vv GROUP BY ALL),
w AS (SELECT q.*, min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM q JOIN vv USING (metric, churn) GROUP BY ALL)
SELECT w.*, (SELECT count(*) FROM vv WHERE vv.metric = w.metric AND vv.churn = w.churn
             AND (vv.value < w.whisker_low OR vv.value > w.whisker_high)) AS outliers
FROM w
"""

TENURE_KDE_SQL = """
WITH s AS (SELECT churn, count(*) AS n, stddev_samp(tenure) AS sd, min(tenure) AS lo, max(tenure) AS hi
           FROM subscribers WHERE tenure IS NOT NULL GROUP BY churn),
b AS (SELECT *, sd * pow(n, -0.2) AS bandwidth FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT churn, n, bandwidth, p.range AS point,
             (lo - 3 * bandwidth) + p.range * ((hi + 3 * bandwidth) - (lo - 3 * bandwidth)) / 199 AS x
      FROM b, range(0, 200) p),
k AS (SELECT churn, tenure, count(*) AS k FROM subscribers WHERE tenure IS NOT NULL GROUP BY ALL)
SELECT g.churn, CAST(g.point AS INTEGER) AS point, g.x,
       sum(k.k * exp(-0.5 * pow((g.x - k.tenure) / g.bandwidth, 2))) / (g.n * g.bandwidth * sqrt(2 * pi())) AS density,
       g.bandwidth
FROM g JOIN k USING (churn) GROUP BY g.churn, g.point, g.x, g.n, g.bandwidth
"""

SUBSCRIBER_DESCRIBE_SQL = f"""
WITH l AS (SELECT 'senior_citizen' AS column_name, senior_citizen::DOUBLE AS value FROM subscribers UNION ALL
           SELECT 'tenure', tenure::DOUBLE FROM subscribers UNION ALL
           SELECT 'monthly_charges', monthly_charges FROM subscribers UNION ALL
           SELECT 'total_charges', {_TOTAL_NUM} FROM subscribers)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM l WHERE value IS NOT NULL GROUP BY ALL
"""


def _coded_correlation_sql() -> str:
    coded = TEXT_FEATURES + ["churn"]
    cols = [c for c in SNAPSHOT_COLUMNS if c != "customer_id"]
    ctes = []
    for c in coded:
        ctes.append(f"c_{c} AS (SELECT {c} AS v, (row_number() OVER (ORDER BY f) - 1)::DOUBLE AS code "
                    f"FROM (SELECT {c}, min(customer_id) AS f FROM subscribers WHERE {c} IS NOT NULL GROUP BY {c}))")
    sel = []
    joins = []
    for c in cols:
        if c in coded:
            sel.append(f"c_{c}.code AS {c}")
            joins.append(f"LEFT JOIN c_{c} ON s.{c} = c_{c}.v")
        elif c == "total_charges":
            sel.append(f"{_TOTAL_NUM.replace('total_charges', 's.total_charges')} AS total_charges")
        else:
            sel.append(f"s.{c}::DOUBLE AS {c}")
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    unions = " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
        f"corr({a}, {b}) AS r FROM x" for a, b in pairs)
    return (f"WITH {', '.join(ctes)}, x AS (SELECT {', '.join(sel)} FROM subscribers s {' '.join(joins)}) "
            f"SELECT col_a, col_b, n, CASE WHEN isnan(r) THEN NULL ELSE r END AS r FROM ({unions})")


CODED_CORRELATION_SQL = _coded_correlation_sql()
