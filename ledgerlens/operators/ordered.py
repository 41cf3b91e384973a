"""Order statistics that stay distributed when one group holds most rows.

A window partitioned only by the group key would put a hot group into one
task. Instead the values are first collapsed to (group, value, count), then
cut into value ranges using an approximate quantile sketch (bounded memory,
partially aggregated). Prefix offsets are computed on the tiny per-range
table, and the exact running counts are windowed inside each range. The
results are exact; the sketch only decides where the ranges are cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .relational import join_null_safe

_ONE = "_one_group"
# Accuracy of the quantile sketch: its ranks are off by one in so many at most. Groups of up to so many values need none.
SKETCH, WHOLE_GROUP = 10_000, 50_000


def _keys(by: Sequence[str]) -> list[str]:
    return list(by) if by else [_ONE]


def _with_key(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.withColumn(_ONE, F.lit(0))


def value_ladder(df: DataFrame, by: Sequence[str], value: str, ranges: int = 64, weight: str | None = None) -> DataFrame:
    """Distinct non-NULL values per group with their counts. With ``weight``, a row counts that many times.

    Returns ``by + [value, cnt, below, n]``: ``below`` is how many of the
    group's values are strictly smaller, ``n`` the group's non-NULL count.
    """
    keys = _keys(by)
    base = _with_key(df, by).where(F.col(value).isNotNull())
    counts = base.groupBy(*keys, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("cnt"))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = counts.groupBy(*keys).agg(F.percentile_approx(value, probs, 10000).alias("_cuts"))
    ranged = join_null_safe(counts, cuts, keys, "inner").withColumn(
        "_rng", F.size(F.filter("_cuts", lambda c: c < F.col(value)))
    ).drop("_cuts")
    per_range = ranged.groupBy(*keys, "_rng").agg(F.sum("cnt").alias("_rc"))
    w_groups = Window.partitionBy(*keys).orderBy("_rng")
    per_range = per_range.select(
        *keys,
        "_rng",
        F.coalesce(F.sum("_rc").over(w_groups.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_rc").over(Window.partitionBy(*keys)).alias("n"),
    )
    w_in = Window.partitionBy(*keys, "_rng").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    out = join_null_safe(ranged, per_range, keys + ["_rng"], "inner").select(
        *keys,
        value,
        "cnt",
        (F.col("_off") + F.coalesce(F.sum("cnt").over(w_in), F.lit(0))).alias("below"),
        "n",
    )
    return out if by else out.drop(_ONE)


def midranks(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Mid-rank (1-based, ties averaged) of every distinct value in its group.

    Returns ``by + [value, cnt, rank, n]``.
    """
    lad = value_ladder(df, by, value)
    return lad.select(*by, value, "cnt", (F.col("below") + (F.col("cnt") + 1) / 2.0).alias("rank"), "n")


def near_wanted_ranks(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Values per group in order, those far from any wanted rank only as counts.

    A first pass estimates each quantile by a sketch, whose error in ranks is bounded, and so gives a narrow range that
    must hold the wanted values. A second pass keeps the distinct values in these ranges, and counts the rows between
    them. Only this short table is ordered. Groups of up to ``WHOLE_GROUP`` values are kept as they are.

    Returns ``by + [value, cnt, below, n]`` like ``value_ladder``, with NULL for the values that were only counted.
    """
    keys = _keys(by)
    base = _with_key(df, by).where(F.col(value).isNotNull())
    margin = 4.0 / SKETCH
    edges = sorted({min(1.0, max(0.0, p + side)) for p in probs for side in (-margin, margin)})
    stats = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(value, edges, SKETCH).alias("_edges"))
    ranges = F.array(*[F.struct(*[F.get("_edges", F.lit(edges.index(min(1.0, max(0.0, p + side))))).alias(name)
                                  for name, side in (("low", -margin), ("high", margin))]) for p in probs])
    near = (F.col("n") <= WHOLE_GROUP) | F.exists("_ranges", lambda r: F.col(value).between(r["low"], r["high"]))
    part = F.when(F.col("n") > WHOLE_GROUP, F.size(F.filter("_edges", lambda e: e < F.col(value)))).otherwise(0)
    counts = join_null_safe(base.select(*keys, value), stats.withColumn("_ranges", ranges), keys, "inner").groupBy(
        *keys, "n", part.alias("_part"), F.when(near, F.col(value)).alias(value)).agg(F.count(F.lit(1)).alias("cnt"))
    before = Window.partitionBy(*keys).orderBy("_part", F.col(value).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    out = counts.select(*keys, value, "cnt", F.coalesce(F.sum("cnt").over(before), F.lit(0)).alias("below"), "n")
    return out if by else out.drop(_ONE)


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Returns one row per (group, p): ``by + ["p", "quantile", "n"]``. Matches
    the usual definition x[floor(h)] + frac(h) * (x[floor(h)+1] - x[floor(h)])
    with h = p * (n - 1).
    """
    lad = near_wanted_ranks(df, by, value, probs)
    h = F.col("p") * (F.col("n") - 1)
    top = F.col("below") + F.col("cnt")
    x = lad.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
    x = x.withColumn("_lo", F.floor(h)).withColumn("_hi", F.ceil(h))

    def at(rank: str) -> Column:
        holds = (F.col("below") <= F.col(rank)) & (F.col(rank) < top)
        missed = F.raise_error(F.lit(f"a wanted rank of {value} lies outside its estimated range"))
        return F.max(F.when(holds, F.coalesce(F.col(value), missed.cast(df.schema[value].dataType))))

    agg = x.groupBy(*by, "p").agg(at("_lo").alias("_vlo"), at("_hi").alias("_vhi"), F.first("n").alias("n"))
    frac = F.col("p") * (F.col("n") - 1) - F.floor(F.col("p") * (F.col("n") - 1))
    return agg.select(
        *by, "p", (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))).alias("quantile"), "n"
    )


def quantile_columns(df: DataFrame, by: Sequence[str], value: str, named: dict[str, float]) -> DataFrame:
    """Exact quantiles pivoted to one column per name, one row per group."""
    q = exact_quantiles(df, by, value, list(named.values()))
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("quantile"))).alias(name) for name, p in named.items()]
    return q.groupBy(*by).agg(*aggs) if by else q.agg(*aggs)


def previous_in_order(
    df: DataFrame, by: Sequence[str], order: str, bucket: Column, prev_name: str = "prev",
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add the previous row's ``order`` value within each group, rows sorted by ``order``.

    ``bucket`` must be a monotone function of ``order`` (a day, a block of
    sequence numbers). Rows are windowed per (group, bucket); the first row of
    a bucket takes the largest value of the group's previous non-empty bucket.
    The group's first row gets NULL. ``tie_break`` columns order rows with
    equal ``order`` values, so which of them comes first is deterministic.
    """
    keys = _keys(by)
    x = _with_key(df, by).withColumn("_bk", bucket)
    w = Window.partitionBy(*keys, "_bk").orderBy(order, *tie_break)
    x = x.withColumn("_p_in", F.lag(order).over(w))
    edges = x.groupBy(*keys, "_bk").agg(F.max(order).alias("_bmax"))
    edges = edges.select(*keys, "_bk", F.lag("_bmax").over(Window.partitionBy(*keys).orderBy("_bk")).alias("_p_edge"))
    out = join_null_safe(x, edges, keys + ["_bk"], "inner").withColumn(prev_name, F.coalesce("_p_in", "_p_edge"))
    out = out.drop("_p_in", "_p_edge", "_bk")
    return out if by else out.drop(_ONE)
