"""Is a lead-scoring model good enough? Shares of deals, meetings and payments by score, with pass criteria.

Input rows are lead outcomes: ``score`` ('low', 'medium', 'high'), an optional
segment, and counts of ``deals``, ``meetings`` and ``payments``. The model
passes when medium and high scores together hold at least 70% of meetings and
of payments, the high score converts deals to payments at least five times as
well as the low score, and the medium rate lies between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

MIN_TOP_SHARE = 0.70
MIN_HIGH_OVER_LOW = 5.0


def lead_score_evaluation(leads: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per score with its shares and conversion, and the model-level criteria repeated on each row; with ``by``,
    once for each of its groups."""
    per = leads.groupBy(*by, "score").agg(*[F.sum(c).cast("double").alias(c) for c in ("deals", "meetings", "payments")])
    whole = Window.partitionBy(*by)
    shares = per.select(
        *by, "score", "deals", "meetings", "payments",
        *[(F.col(c) / F.sum(c).over(whole)).alias(f"{c}_share") for c in ("deals", "meetings", "payments")],
        F.when(F.col("deals") > 0, F.col("payments") / F.col("deals")).alias("conversion"))
    top = F.col("score").isin("medium", "high")
    crit = shares.groupBy(*by).agg(
        F.sum(F.when(top, F.col("meetings_share"))).alias("top_meeting_share"),
        F.sum(F.when(top, F.col("payments_share"))).alias("top_payment_share"),
        F.max(F.when(F.col("score") == "low", F.col("conversion"))).alias("_low"),
        F.max(F.when(F.col("score") == "medium", F.col("conversion"))).alias("_mid"),
        F.max(F.when(F.col("score") == "high", F.col("conversion"))).alias("_high"))
    crit = crit.select(
        *by,
        "top_meeting_share", "top_payment_share",
        ((F.col("top_meeting_share") >= MIN_TOP_SHARE) & (F.col("top_payment_share") >= MIN_TOP_SHARE))
        .alias("allocation_pass"),
        ((F.col("_high") >= MIN_HIGH_OVER_LOW * F.col("_low")) & (F.col("_mid") >= F.col("_low"))
         & (F.col("_mid") <= F.col("_high"))).alias("separation_pass"))
    joined = shares.join(crit, list(by)) if by else shares.crossJoin(crit)
    return joined.withColumn(
        "model_pass", F.coalesce(F.col("allocation_pass") & F.col("separation_pass"), F.lit(False)))


def lead_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the questionnaire's score tell good leads from bad ones, over all leads ('all') and in each segment?

    Scores other than low, medium and high are left out, and repeated rows count once.
    """
    leads = read_table(spark, data_dir, "leads").distinct().withColumn("score", F.lower(F.trim("score")))
    segments = F.array_compact(F.array(F.lit("all"), F.nullif(F.lower(F.trim("segment")), F.lit(""))))
    rows = leads.where(F.col("score").isin("low", "medium", "high")).select(
        F.explode(segments).alias("segment"), "score", "deals", "meetings", "payments")
    return lead_score_evaluation(rows, ["segment"])
