"""Which standard distribution describes each business measure, so that alerts and tests rest on the right model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.distributions import family_cdf
from ..operators.ordered import previous_in_order, value_ladder
from ..operators.relational import join_null_safe
from ..session import written
from ..sources.tables import read_table
from .churn import ADD_ONS, subscribers
from .orderbook import NS_PER_MINUTE, book
from .rentals import family_fits

NS_PER_SECOND = 1_000_000_000
COUNTS = ("poisson", "binomial")


def fitted_distances(spark: SparkSession, df: DataFrame, by: list[str], value: str, weight: str, trials: int) -> DataFrame:
    """Distributions fitted to each group, with the largest ``distance`` between the shares of values up to any number
    and their chances (Kolmogorov-Smirnov): ``by + [family, n, a, b, distance]``.

    A row stands for ``weight`` equal values. Between two neighbouring values the distance is largest next to one of
    them, so both sides of each value are compared.
    """
    ladder = written(spark, value_ladder(df, by, value, weight=weight), "value_ladder")
    fits = family_fits(ladder.drop("n"), by, value, trials, weight="cnt")
    each = join_null_safe(ladder.drop("n"), fits, by)
    v = F.col(value).cast("double")
    upto = family_cdf("family", "a", "b", F.when(F.col("family").isin(*COUNTS), v + 1).otherwise(v))
    apart = F.greatest(F.abs(family_cdf("family", "a", "b", v) - F.col("below") / F.col("n")),
                       F.abs(upto - (F.col("below") + F.col("cnt")) / F.col("n")))
    return each.groupBy(*by, "family", "n", "a", "b").agg(F.max(apart).alias("distance"))


def business_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """``measure, value, weight``: revenue of orders; tenure and add-ons of subscribers, the latter of those online; time
    between a feed's messages in nanoseconds, and their number in each second, where silent seconds are one row."""
    people = subscribers(spark, data_dir)
    held = reduce(F.Column.__add__, [F.when(F.col(c) == "Yes", 1).otherwise(0) for c in ADD_ONS])
    sent = written(spark, book(spark, data_dir).dropDuplicates().where("exch_host_time IS NOT NULL").select("feed_id", "exch_host_time"), "messages_once")
    gaps = previous_in_order(sent, ["feed_id"], "exch_host_time", F.floor(F.col("exch_host_time") / NS_PER_MINUTE), "_before")
    second = F.expr(f"(exch_host_time - pmod(exch_host_time, {NS_PER_SECOND}L)) div {NS_PER_SECOND}")
    busy = sent.groupBy("feed_id", second.alias("_s")).agg(F.count(F.lit(1)).alias("v"))
    silent = busy.groupBy("feed_id").agg((F.max("_s") - F.min("_s") + 1 - F.count(F.lit(1))).alias("weight")).where("weight > 0")
    parts = [("order_value", read_table(spark, data_dir, "ab_orders"), F.col("revenue"), F.lit(1)),
             ("tenure", people, F.col("tenure"), F.lit(1)),
             ("add_ons", people.where("internet_service <> 'No'"), held, F.lit(1)),
             ("message_gap", gaps.where("_before IS NOT NULL"), F.col("exch_host_time") - F.col("_before"), F.lit(1)),
             ("message_count", busy, F.col("v"), F.lit(1)), ("message_count", silent, F.lit(0), F.col("weight"))]
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("measure"), v.cast("double").alias("value"), w.cast("long").alias("weight"))
                                          for name, df, v, w in parts])


def measure_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each family that a measure could follow, how far it is off, and whether it is the ``best``.

    ``a`` and ``b`` are mean and deviation (normal), mean (exponential, Poisson), both ends (uniform), or number of
    trials and chance (binomial). Families of counts are left out for amounts and times.
    """
    fits = fitted_distances(spark, business_measures(spark, data_dir), ["measure"], "value", "weight", len(ADD_ONS))
    binomial = F.col("family") == "binomial"
    possible = ~((F.col("family") == "poisson") & F.col("measure").isin("order_value", "message_gap")) & (
        ~binomial | ((F.col("measure") == "add_ons") & (F.col("a") > 0) & (F.col("a") < 1)))
    first = F.row_number().over(Window.partitionBy("measure").orderBy("distance", "family")) == 1
    return fits.where(possible).select("measure", "family", "n", F.when(binomial, F.col("b")).otherwise(F.col("a")).alias("a"),
                                       F.when(binomial, F.col("a")).otherwise(F.col("b")).alias("b"), "distance", first.alias("best"))
