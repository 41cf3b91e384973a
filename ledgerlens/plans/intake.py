"""Tests of the raw business tables before any report runs: repeated keys, missing and unknown values, lost references.

The tests are a list. Each names a table and its columns, so that a new table takes one more line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.constraints import Refers, Unique, accepted, constraint_suite, not_null
from ..sources.tables import read_table

UNIQUE = ["invoices.invoice_id", "leads.lead_id", "load_hourly.zone+ts"]
NOT_NULL = ["purchases.purchase_date", "ad_rows.spend", "invoices.user_id", "claims.claim_specialty"]
ACCEPTED = {"invoices.plan_duration": ["Monthly", "Annual"], "leads.score": ["low", "medium", "high"], "ab_orders.arm": ["A", "B"]}
RELATED = {"purchases.campaign_id": "ad_rows.campaign_id",
           "ab_orders.experiment_id+order_date+arm": "ab_visitors.experiment_id+visit_date+arm"}


def split_target(target: str) -> tuple[str, list[str]]:
    """Table and columns of ``table.column+column``."""
    table, columns = target.split(".", 1)
    return table, columns.split("+")


def target_tests(unique: list[str], filled: list[str], values: dict[str, list[str]], related: dict[str, str]) -> list:
    """Rules named ``test target``. Except in tests for missing values, rows with a NULL in the target are skipped."""
    rules: list = [Unique(f"unique {t}", *split_target(t), skip_nulls=True) for t in unique]
    for t in filled:
        table, columns = split_target(t)
        rules.append(not_null(f"not_null {t}", table, *columns))
    for t, listed in values.items():
        table, (column,) = split_target(t)
        rules.append(accepted(f"accepted {t}", table, column, listed))
    return rules + [Refers(f"related {t}", *split_target(t), *split_target(o), skip_nulls=True) for t, o in related.items()]


def raw_table_tests(spark: SparkSession, data_dir: str, rules: list | None = None) -> DataFrame:
    """``test, target, failures, passed`` for each rule of ``target_tests``, by default those listed above."""
    rules = rules if rules is not None else target_tests(UNIQUE, NOT_NULL, ACCEPTED, RELATED)
    names = dict.fromkeys(t for r in rules for t in (r.table, getattr(r, "other", r.table)))
    found = constraint_suite({name: read_table(spark, data_dir, name) for name in names}, rules)
    return found.select(F.split_part("test", F.lit(" "), F.lit(1)).alias("test"), F.split_part("test", F.lit(" "), F.lit(2)).alias("target"),
                        "failures", "passed")


RAW_TABLE_TESTS_SQL = """
WITH t AS (
  SELECT 'unique' AS test, 'invoices.invoice_id' AS target, count(invoice_id) - count(DISTINCT invoice_id) AS failures FROM invoices
  UNION ALL SELECT 'unique', 'leads.lead_id', count(lead_id) - count(DISTINCT lead_id) FROM leads
  UNION ALL SELECT 'unique', 'load_hourly.zone+ts', coalesce(sum(n - 1), 0)::BIGINT
    FROM (SELECT count(*) AS n FROM load_hourly WHERE zone IS NOT NULL AND ts IS NOT NULL GROUP BY zone, ts)
  UNION ALL SELECT 'not_null', 'purchases.purchase_date', count(*) FILTER (WHERE purchase_date IS NULL) FROM purchases
  UNION ALL SELECT 'not_null', 'ad_rows.spend', count(*) FILTER (WHERE spend IS NULL) FROM ad_rows
  UNION ALL SELECT 'not_null', 'invoices.user_id', count(*) FILTER (WHERE user_id IS NULL) FROM invoices
  UNION ALL SELECT 'not_null', 'claims.claim_specialty', count(*) FILTER (WHERE claim_specialty IS NULL) FROM claims
  UNION ALL SELECT 'accepted', 'invoices.plan_duration', count(*) FILTER (WHERE plan_duration NOT IN ('Monthly', 'Annual')) FROM invoices
  UNION ALL SELECT 'accepted', 'leads.score', count(*) FILTER (WHERE score NOT IN ('low', 'medium', 'high')) FROM leads
  UNION ALL SELECT 'accepted', 'ab_orders.arm', count(*) FILTER (WHERE arm NOT IN ('A', 'B')) FROM ab_orders
  UNION ALL SELECT 'related', 'purchases.campaign_id', count(*) FROM purchases p
    WHERE campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ad_rows a WHERE a.campaign_id = p.campaign_id)
  UNION ALL SELECT 'related', 'ab_orders.experiment_id+order_date+arm', count(*) FROM ab_orders o
    WHERE experiment_id IS NOT NULL AND order_date IS NOT NULL AND arm IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM ab_visitors v WHERE v.experiment_id = o.experiment_id AND v.visit_date = o.order_date AND v.arm = o.arm))
SELECT test, target, failures, failures = 0 AS passed FROM t
"""
