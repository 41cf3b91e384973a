"""Joins and set operations that keep NULL keys where grouping kept them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the output carries each key once (left's, else right's)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    j = left.join(r, cond, how)
    if how in ("full", "outer", "full_outer", "right", "right_outer"):
        j = j.select(*[F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys],
                     *[left[c] for c in left.columns if c not in keys],
                     *[r[c] for c in r.columns if not c.startswith("_r_")])
    else:
        j = j.drop(*[f"_r_{k}" for k in keys])
    return j


def union_tagged(frames: dict[str, DataFrame], label: str) -> DataFrame:
    """Stack tables by column name with a label column naming each one's origin."""
    out = None
    for name, df in frames.items():
        d = df.withColumn(label, F.lit(name))
        out = d if out is None else out.unionByName(d, allowMissingColumns=True)
    return out
