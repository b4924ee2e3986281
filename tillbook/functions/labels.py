"""Column expressions for the business rules: discounts, returns, bands and tiers.

Each function maps columns to a column and stays inside Spark's generated
code; thresholds are keyword parameters with the business defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DISCOUNT = T.DecimalType(9, 6)

# Discount bands: upper bounds (inclusive) of the Low and Moderate bands.
LOW_DISCOUNT_MAX = "0.10"
MODERATE_DISCOUNT_MAX = "0.25"

# Product price tiers and their ranks.
TIER_RANKS = {"Premium": 3, "Mid-Market": 2, "Budget": 1}

# Lifetime net revenue thresholds (strictly above) of the customer value tiers.
PLATINUM_ABOVE = 25000
GOLD_ABOVE = 10000
SILVER_ABOVE = 3000

# Channels grouped as online by default.
ONLINE_CHANNELS = ("Online", "Mobile App", "Marketplace")

DEFAULT_AS_OF = dt.date(2024, 12, 31)


def normalize_discount(raw: Column) -> Column:
    """A raw discount above 1 is a percentage and is divided by 100; others pass.

    1 stays 1 (a 100% discount), 150 becomes 1.5, negatives pass; nothing is
    clamped.  The result is ``decimal(9,6)``.
    """
    d = raw.cast(T.DecimalType(38, 10))
    return F.when(d > 1, d / 100).otherwise(d).cast(DISCOUNT)


def is_returned(flag: Column, return_date: Column) -> Column:
    """True when the flag is exactly 'Y' or a return date exists; never NULL."""
    return F.coalesce(flag == F.lit("Y"), F.lit(False)) | return_date.isNotNull()


# What discount_band returns.
DISCOUNT_BANDS = ["No Discount", "Low", "Moderate", "Heavy"]


def discount_band(discount: Column) -> Column:
    """'No Discount', 'Low', 'Moderate' or 'Heavy'; tested in that order, NULL is 'Heavy'."""
    return (
        F.when(discount == 0, "No Discount")
        .when(discount <= F.lit(LOW_DISCOUNT_MAX).cast(DISCOUNT), "Low")
        .when(discount <= F.lit(MODERATE_DISCOUNT_MAX).cast(DISCOUNT), "Moderate")
        .otherwise("Heavy")
    )


def tenure_days_360(as_of: Column, joined: Column) -> Column:
    """Elapsed time on a 30/360 basis: 360 per year, 30 per month, plus days."""
    return (
        (F.year(as_of) - F.year(joined)) * 360
        + (F.month(as_of) - F.month(joined)) * 30
        + (F.dayofmonth(as_of) - F.dayofmonth(joined))
    )


def tenure_band(joined: Column, as_of: dt.date | str = DEFAULT_AS_OF) -> Column:
    """'New' under one year, 'Developing' under three, else 'Established'.

    Months count as 30 days, so 11 months and 30 days is a full year.  A NULL
    join date is 'Established'; a future one is 'New'.
    """
    n = tenure_days_360(F.lit(as_of).cast("date"), joined)
    return F.when(n < 360, "New").when(n < 1080, "Developing").otherwise("Established")


def tier_rank(tier: Column) -> Column:
    """3 for 'Premium', 2 for 'Mid-Market', 1 for 'Budget' (exact text), else NULL."""
    expr = None
    for name, rank in TIER_RANKS.items():
        expr = F.when(tier == name, F.lit(rank)) if expr is None else expr.when(tier == name, F.lit(rank))
    return expr.cast("int")


def is_premium(tier: Column) -> Column:
    return F.coalesce(tier == F.lit("Premium"), F.lit(False))


def customer_value_tier(
    lifetime_net: Column,
    platinum_above: float = PLATINUM_ABOVE,
    gold_above: float = GOLD_ABOVE,
    silver_above: float = SILVER_ABOVE,
) -> Column:
    """'Platinum', 'Gold', 'Silver' or 'Bronze' by strict thresholds; NULL is 'Bronze'."""
    return (
        F.when(lifetime_net > F.lit(platinum_above), "Platinum")
        .when(lifetime_net > F.lit(gold_above), "Gold")
        .when(lifetime_net > F.lit(silver_above), "Silver")
        .otherwise("Bronze")
    )


def channel_type(channel: Column, online_channels=ONLINE_CHANNELS) -> Column:
    """'Online' when the trimmed channel matches an online channel ignoring case,
    'In-Store' for any other non-NULL channel, NULL for NULL."""
    wanted = [c.strip().lower() for c in online_channels]
    normalized = F.lower(F.trim(channel))
    return F.when(channel.isNull(), F.lit(None).cast("string")).when(
        normalized.isin(wanted), "Online"
    ).otherwise("In-Store")
