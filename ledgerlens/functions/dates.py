"""Timestamp parsing, calendar periods and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_

_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_iso_timestamp(c: str | Column) -> Column:
    """Trimmed ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight); other text or impossible dates give NULL."""
    t = F.trim(col_(c))
    return (
        F.when(t.rlike(_DATETIME), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(t.rlike(_DATE), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")))
    )


def parse_flexible_date(c: str | Column) -> Column:
    """Trimmed ``yyyy-MM-dd`` or ``d.MM.yyyy`` text as a date, else NULL."""
    t = F.trim(col_(c))
    return (
        F.when(t.rlike(_DATE), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date"))
        .when(t.rlike(r"^[0-9]{1,2}\.[0-9]{2}\.[0-9]{4}$"), F.try_to_timestamp(t, F.lit("d.MM.yyyy")).cast("date"))
    )


def month_start(c: str | Column) -> Column:
    return F.trunc(col_(c), "month")


def period_start(c: str | Column, grain: str) -> Column:
    """First day of the day, week (Monday), month or quarter containing the value."""
    units = {"day": "day", "week": "week", "month": "month", "quarter": "quarter"}
    if grain not in units:
        raise ValueError(f"unknown grain {grain!r}")
    return F.date_trunc(units[grain], col_(c)).cast("date")


def month_index(c: str | Column) -> Column:
    """Calendar months since year 0, so differences are whole calendar months."""
    x = col_(c)
    return F.year(x) * 12 + F.month(x)


def weekday_monday0(c: str | Column) -> Column:
    """Day of week with Monday 0 .. Sunday 6."""
    return F.weekday(col_(c))


def is_weekend(c: str | Column) -> Column:
    return F.weekday(col_(c)) >= 5


def weekday_name(c: str | Column) -> Column:
    return F.date_format(col_(c), "EEEE")


def calendar_features(ts: str | Column) -> dict[str, Column]:
    """Hour, weekday (Monday 0), month, year, quarter, day of year, ISO week and weekend flag."""
    x = col_(ts)
    return {
        "hour": F.hour(x),
        "weekday": F.weekday(x),
        "month": F.month(x),
        "year": F.year(x),
        "quarter": F.quarter(x),
        "day_of_year": F.dayofyear(x),
        "iso_week": F.weekofyear(x),
        "is_weekend": F.weekday(x) >= 5,
    }
