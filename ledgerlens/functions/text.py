"""Label cleaning: canonical ad-source names and trimmed, case-folded dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_

# Raw spellings (after trim and lower-casing) that map to a canonical ad network.
# Every other spelling passes through lower-cased.
SOURCE_ALIASES = {
    "google": "google",
    "googleads": "google",
    "google_ads": "google",
    "facebook_ads": "facebook",
    "instagram_ads": "instagram",
    "tiktok_ads": "tiktok",
    "twitter_ads": "twitter",
    "affiliate_ads": "affiliate",
    "affiliate_ads_2025": "affiliate",
}

# The six ad networks the attribution model recognises.
KNOWN_SOURCES = ("google", "facebook", "instagram", "tiktok", "twitter", "affiliate")


def canonical_source(c: str | Column) -> Column:
    """Trim, lower-case, then map alias spellings to their network; NULL stays NULL."""
    low = F.lower(F.trim(col_(c)))
    mapping = F.create_map(*[F.lit(x) for kv in SOURCE_ALIASES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, low), low)


def lower_trim(c: str | Column) -> Column:
    return F.lower(F.trim(col_(c)))


def upper_trim(c: str | Column) -> Column:
    return F.upper(F.trim(col_(c)))


def is_blank(c: str | Column) -> Column:
    """Non-NULL text that is empty after trimming spaces."""
    x = col_(c)
    return x.isNotNull() & (F.trim(x) == "")
