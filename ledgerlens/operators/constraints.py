"""Tests that tables must pass before others use them: unique keys, rules on rows, and references between tables.

A suite is a list of rules over named tables. All rules on the rows and keys of a table are counted in one scan of it;
every reference takes an anti join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Unique:
    """No two rows of ``table`` agree in all ``columns``. Counts the surplus rows. NULL equals NULL, unless rows with a
    NULL are to be skipped."""

    name: str
    table: str
    columns: Sequence[str]
    skip_nulls: bool = False

    def failures(self) -> Column:
        key = F.struct(*self.columns)
        if self.skip_nulls:
            key = F.when(all_known(self.columns), key)
        return F.count(key) - F.count_distinct(key)


@dataclass(frozen=True)
class Holds:
    """``condition``, in SQL, is true for every row of ``table``. Counts the rows for which it is false or NULL."""

    name: str
    table: str
    condition: str

    def failures(self) -> Column:
        return F.count_if(~F.coalesce(F.expr(self.condition), F.lit(False)))


@dataclass(frozen=True)
class Refers:
    """Every row of ``table`` has a row in ``other`` with the same ``columns``, there called ``other_columns`` if given.
    Counts those without; rows with a NULL are among them, unless they are to be skipped."""

    name: str
    table: str
    columns: Sequence[str]
    other: str
    other_columns: Sequence[str] = ()
    skip_nulls: bool = False


def all_known(columns: Sequence[str]) -> Column:
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])


def not_null(name: str, table: str, *columns: str) -> Holds:
    return Holds(name, table, " AND ".join(f"`{c}` IS NOT NULL" for c in columns))


def accepted(name: str, table: str, column: str, values: Sequence[str]) -> Holds:
    """Only the given texts, or NULL, stand in a column."""
    listed = ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)
    return Holds(name, table, f"`{column}` IS NULL OR `{column}` IN ({listed})")


def constraint_suite(tables: dict[str, DataFrame], rules: Sequence[Unique | Holds | Refers]) -> DataFrame:
    """One row per rule: ``test`` (its name), ``failures`` and ``passed``."""
    results = []
    for name, table in tables.items():
        own = [r for r in rules if r.table == name and not isinstance(r, Refers)]
        if own:
            counts = table.agg(*[r.failures().cast("long").alias(f"c{i}") for i, r in enumerate(own)])
            results.append(counts.select(F.inline(F.array(*[
                F.struct(F.lit(r.name).alias("test"), F.col(f"c{i}").alias("failures")) for i, r in enumerate(own)]))))
    for r in rules:
        if isinstance(r, Refers):
            known = tables[r.other].select(*[F.col(o).alias(c) for c, o in zip(r.columns, r.other_columns or r.columns, strict=True)]).distinct()
            rows = tables[r.table].where(all_known(r.columns)) if r.skip_nulls else tables[r.table]
            lost = rows.join(known, list(r.columns), "left_anti")
            results.append(lost.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(r.name).alias("test"), "failures"))
    return reduce(DataFrame.unionByName, results).withColumn("passed", F.col("failures") == 0)
