"""Declared schemas of the raw input tables and a reader that enforces them.

Values arrive as exported, so most dirty columns are text; typing happens in
the conform steps of each job, never by inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, I, DT, TS, B = StringType(), LongType(), DoubleType(), IntegerType(), DateType(), TimestampType(), BooleanType()

_BOOK_LEVELS = []
for _side in ("buy", "sell"):
    for _n in range(1, 11):
        _BOOK_LEVELS.append((f"px_{_side}_{_n}", S if (_side, _n) == ("sell", 7) else D))
        _BOOK_LEVELS.append((f"amt_{_side}_{_n}", D))

SCHEMAS: dict[str, StructType] = {
    "purchases": _schema(
        ("user_id", S), ("purchase_date", S), ("platform", S), ("ad_source", S), ("country", S),
        ("purchase_amount", S), ("affiliate_id", S), ("affiliate_name", S), ("campaign", S), ("campaign_id", S),
    ),
    "ad_rows": _schema(
        ("export_file", S), ("source", S), ("platform", S), ("country", S), ("campaign", S), ("campaign_id", S),
        ("campaign_start_date", S), ("date_day", S), ("spend", S), ("conversions", D), ("affiliate_name", S),
        ("affiliate_id", S), ("impressions", L), ("reach", L), ("website_clicks", L), ("searches", L),
        ("view_content", L), ("add_to_cart", L), ("purchases", L),
    ),
    "invoices": _schema(
        ("invoice_id", S), ("user_id", S), ("plan_id", S), ("plan_duration", S), ("transaction_date", DT),
        ("subscription_price", S), ("discount_applied", S), ("fees_charged", S), ("amount_paid", S),
    ),
    "ab_visitors": _schema(("experiment_id", S), ("visit_date", DT), ("arm", S), ("visitors", L)),
    "ab_orders": _schema(
        ("transaction_id", L), ("visitor_id", L), ("order_date", DT), ("revenue", D), ("arm", S), ("experiment_id", S),
    ),
    "subscribers": _schema(
        ("customer_id", S), ("gender", S), ("senior_citizen", I), ("partner", S), ("dependents", S), ("tenure", I),
        ("phone_service", S), ("multiple_lines", S), ("internet_service", S), ("online_security", S),
        ("online_backup", S), ("device_protection", S), ("tech_support", S), ("streaming_tv", S),
        ("streaming_movies", S), ("contract", S), ("paperless_billing", S), ("payment_method", S),
        ("monthly_charges", D), ("total_charges", S), ("churn", S),
    ),
    "claims": _schema(
        ("claim_id", S), ("month", I), ("service_category", S), ("claim_specialty", S), ("payer", S), ("paid_amount", D),
    ),
    "book_messages": _schema(
        ("feed_id", S), ("msg_seq_num", L), ("msg_type", S), ("exch_host_time", L), ("adapter_time", L),
        *_BOOK_LEVELS,
        ("trade_px", D), ("trade_amt", D), ("trade_cnt", D), ("more_trades_in_batch", B),
    ),
    "step_logs": _schema(("user_id", S), ("platform", S), ("reg_date", DT), ("steps_date", DT), ("steps", L)),
    "load_hourly": _schema(("zone", S), ("ts", TS), ("load_mw", D)),
    "rental_days": _schema(
        ("system_id", S), ("dteday", DT), ("season", I), ("yr", I), ("mnth", I), ("holiday", I), ("weekday", I),
        ("workingday", I), ("weathersit", I), ("temp", D), ("atemp", D), ("hum", D), ("windspeed", D),
        ("casual", I), ("registered", I), ("cnt", I),
    ),
    "leads": _schema(("lead_id", L), ("segment", S), ("score", S), ("deals", L), ("meetings", L), ("payments", L)),
    "weather_feed": _schema(("record_id", L), ("batch_id", S), ("source", S), ("fetched_at", TS), ("payload", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema (no inference)."""
    if name not in SCHEMAS:
        raise KeyError(f"no declared schema for table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
