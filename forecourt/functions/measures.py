"""Shared listing and ad metrics, defined once to keep reports consistent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices at or above this dollar amount are treated as data entry errors; a price of 0 means "unknown".
MAX_PRICE = 500_000
KILOMETRES_PER_MILE = 1.609344


def is_valid_price(col_name: str, max_price: float = MAX_PRICE) -> Column:
    """Check whether the price is strictly between 0 and ``max_price``."""
    price = F.col(col_name)
    return (price > 0) & (price < max_price)


def valid_price_or_null(col_name: str) -> Column:
    """Replace invalid prices with null to exclude them from averages."""
    return F.when(is_valid_price(col_name), F.col(col_name))


def days_listed() -> Column:
    """Return the number of days from ``firstSeen`` to ``lastSeen``."""
    return F.datediff("lastSeen", "firstSeen")


def has_ordered_dates() -> Column:
    """Check whether ``firstSeen`` is on or before ``lastSeen``; null if either is missing."""
    return F.col("firstSeen") <= F.col("lastSeen")


def discount_pct() -> Column:
    """Return the asking price's percentage discount from MSRP; null unless both prices are positive."""
    ask_price, msrp = F.col("askPrice"), F.col("msrp")
    return F.when(
        (ask_price > 0) & (msrp > 0), (1 - F.try_divide(ask_price, msrp)) * 100
    )


def age_when_listed() -> Column:
    """Return the vehicle's age when listed: the year of ``firstSeen`` minus the model year."""
    return F.year("firstSeen").cast("bigint") - F.col("vf_ModelYear")


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by 1 across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (24 * 60 * 60)).cast("int")
    )
