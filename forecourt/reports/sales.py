"""Sales reports: time to sell, discounts, price changes and days of supply."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.measures import (
    days_listed,
    discount_pct,
    has_ordered_dates,
    is_valid_price,
)
from forecourt.reports.volumes import REPORT_END, REPORT_START
from forecourt.schemas import LISTING_KEY


def time_to_sell(
    listings: DataFrame, years: tuple[int, int] = (2018, 2020)
) -> DataFrame:
    """Compute the mean number of days listed for each posting year in the inclusive range."""
    first_year, last_year = years
    return (
        listings.filter(
            F.col("firstSeen").between(
                f"{first_year:04}-01-01", f"{last_year:04}-12-31"
            )
        )
        .groupBy(F.year("firstSeen").alias("PostingYear"))
        .agg(F.round(F.avg(days_listed())).alias("AvgSellTimeDays"))
    )


def msrp_discount(listings: DataFrame) -> DataFrame:
    """Return one row with the mean discount from MSRP, rounded to a whole percent."""
    return listings.agg(F.round(F.avg(discount_pct())).alias("AvgPriceDiffPct"))


def sell_time_survival(listings: DataFrame) -> DataFrame:
    """Compute each brand's Kaplan-Meier estimate of the share of listings still unsold after each number of days.

    A plain mean understates the time to sell, because it treats listings still open at the end of the crawl as sold.
    Here they are right-censored: they count as at risk while observed, and never as sold.
    """
    # The number of cohorts is bounded by brands and calendar days, regardless of the number of listings.
    cohorts = (
        listings.filter(has_ordered_dates() & F.col("brandName").isNotNull())
        .groupBy("brandName", days_listed().alias("days"), "lastSeen")
        .count()
    )
    # Reference the count so both uses of the cohorts have the same plan and the listings are aggregated only once.
    crawl_end = cohorts.select(
        F.max(F.struct("lastSeen", "count"))["lastSeen"]
    ).scalar()
    durations = (
        cohorts.withColumn("sold", F.col("lastSeen") < crawl_end)
        .groupBy("brandName", "days")
        .agg(
            F.sum("count").alias("ended"),
            F.sum(F.when(F.col("sold"), F.col("count"))).alias("Sold"),
        )
    )
    brand_window = Window.partitionBy("brandName")
    return (
        durations.withColumn(
            "AtRisk", F.sum("ended").over(brand_window.orderBy(F.desc("days")))
        )
        .filter(F.col("Sold") > 0)
        .select("brandName", "days", "AtRisk", "Sold")
        .withColumn(
            "UnsoldShare",
            F.product(1 - F.col("Sold") / F.col("AtRisk")).over(
                brand_window.orderBy("days")
            ),
        )
    )


def listing_price_changes(sightings: DataFrame) -> DataFrame:
    """Return one row per change in a listing's asking price between consecutive sightings.

    Deduplication keeps only the latest price, which hides these changes. Sightings are ordered by ``lastSeen``.
    The order within a day is not recorded and is assumed to be by descending price.
    """
    valid_sightings = sightings.dropna(subset=[*LISTING_KEY, "lastSeen"]).filter(
        is_valid_price("askPrice")
    )
    prices = valid_sightings.select(
        *LISTING_KEY, "lastSeen", F.col("askPrice").alias("NewPrice")
    ).distinct()
    # Compute changes within and between days separately, so no window partition holds all prices of a placeholder VIN.
    intraday_window = Window.partitionBy(*LISTING_KEY, "lastSeen").orderBy(
        F.desc("NewPrice")
    )
    within_days = prices.withColumns(
        {"OldPrice": F.lag("NewPrice").over(intraday_window), "DaysBetween": F.lit(0)}
    )
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("lastSeen")
    between_days = prices.groupBy(*LISTING_KEY, "lastSeen").agg(
        F.lag(F.min("NewPrice")).over(listing_window).alias("OldPrice"),
        F.max("NewPrice").alias("NewPrice"),
        F.datediff("lastSeen", F.lag("lastSeen").over(listing_window)).alias(
            "DaysBetween"
        ),
    )
    changes = between_days.unionByName(within_days).filter("OldPrice <> NewPrice")
    return changes.withColumn(
        "ChangePct", (F.col("NewPrice") / F.col("OldPrice") - 1) * 100
    )


def days_of_supply(
    listings: DataFrame, start: date = REPORT_START, end: date = REPORT_END
) -> DataFrame:
    """Compute, per model and month, how many days the month-end ``Stock`` would last at that month's sales rate.

    A listing counts as ``Sold`` in the month it was last seen. ``DaysOfSupply`` is null if there are no sales. Only
    months that have stock or sales and begin between ``start`` and ``end`` are returned, but the stock includes
    earlier listings.
    """
    model_key = ["brandName", "modelName"]
    monthly_changes = (
        listings.filter(has_ordered_dates())
        .dropna(subset=model_key)
        .select(
            *model_key,
            F.posexplode(F.array("firstSeen", "lastSeen")).alias("leaves", "day"),
        )
        .groupBy(*model_key, F.trunc("day", "month").alias("month"))
        .agg(F.sum("leaves").alias("left"), F.sum(1 - F.col("leaves")).alias("arrived"))
        .filter(F.col("month") <= end)
    )
    model_window = Window.partitionBy(model_key).orderBy("month")
    stock = F.sum(F.col("arrived") - F.col("left")).over(model_window)
    unchanged_until = F.coalesce(
        F.date_sub(F.lead("month").over(model_window), 1), F.lit(end)
    )
    sold = F.when(F.col("MonthStart") == F.col("month"), F.col("left")).otherwise(0)
    return (
        monthly_changes.withColumns({"Stock": stock, "until": unchanged_until})
        .withColumn(
            "MonthStart",
            F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))),
        )
        .select(*model_key, "MonthStart", sold.alias("Sold"), "Stock")
        .filter((F.col("MonthStart") >= start) & (F.col("Sold") + F.col("Stock") > 0))
        .withColumn(
            "DaysOfSupply",
            F.try_divide(
                F.col("Stock") * F.dayofmonth(F.last_day("MonthStart")), "Sold"
            ),
        )
    )
