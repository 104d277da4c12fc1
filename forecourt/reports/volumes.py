"""Volume reports: ad, listing and vehicle counts over time and by brand."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.measures import (
    has_ordered_dates,
    month_index,
    valid_price_or_null,
)
from forecourt.operators.joins import lookup
from forecourt.operators.ordered import preceding_rows_window

# Inclusive date range with enough crawl coverage to compare months.
REPORT_START = date(2018, 6, 1)
REPORT_END = date(2020, 6, 30)

# 2**14 buckets: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14


def monthly_ad_counts(
    sightings: DataFrame, start: date = REPORT_START, end: date = REPORT_END
) -> DataFrame:
    """Count ads first seen between ``start`` and ``end``, per month."""
    return (
        sightings.filter(F.col("firstSeen").between(start, end))
        .groupBy(
            F.year("firstSeen").alias("PostingYear"),
            F.month("firstSeen").alias("PostingMonth"),
        )
        .agg(F.count("*").alias("NumberOfAds"))
        .withColumn("Month", F.format_string("%d-%d", "PostingYear", "PostingMonth"))
    )


def sort_by_busiest_month(monthly_counts: DataFrame) -> DataFrame:
    """Sort the result of ``monthly_ad_counts`` for display: highest count first, then chronologically."""
    return monthly_counts.orderBy(F.desc("NumberOfAds"), "PostingYear", "PostingMonth")


def top_brand_per_year(vehicles: DataFrame, same_year: bool = True) -> DataFrame:
    """Return the brands with the most vehicles in each posting year, including ties, newest year first.

    If ``same_year`` is false, each year's maximum is joined on the count alone, as in the batch report, so a brand
    may also be listed for a year in which it did not rank first.
    """
    counts = vehicles.groupBy(
        "brandName", F.year("firstSeen").alias("PostingYear")
    ).agg(F.count("*").alias("NumberOfAds"))
    if same_year:
        rank = F.rank().over(
            Window.partitionBy("PostingYear").orderBy(F.desc("NumberOfAds"))
        )
        top_brands = counts.withColumn("place", rank).filter(F.col("place") == 1)
    else:
        max_counts = counts.groupBy("PostingYear").agg(
            F.max("NumberOfAds").alias("NumberOfAds")
        )
        top_brands = lookup(counts.drop("PostingYear"), max_counts, ["NumberOfAds"])
    return top_brands.select(counts.columns).orderBy(
        F.desc_nulls_last("PostingYear"), "brandName"
    )


def daily_inventory(
    listings: DataFrame, start: date = REPORT_START, end: date = REPORT_END
) -> DataFrame:
    """Count active, started and ended listings per brand and day.

    Each listing emits a start and an end event instead of one row per day. Inventory is a running sum over the
    aggregated events, whose number is bounded by brands and calendar days.
    """
    first_seen = F.col("firstSeen")
    last_seen = F.col("lastSeen")
    event = F.posexplode(
        F.array(F.greatest(first_seen, F.lit(start)), last_seen)
    ).alias("closes", "changed_on")
    is_start_event = F.col("closes") == 0
    changes = (
        listings.filter(
            has_ordered_dates() & (first_seen <= end) & (last_seen >= start)
        )
        .select("brandName", first_seen, event)
        .filter(F.col("changed_on") <= end)
        .groupBy("brandName", "changed_on")
        .agg(
            F.count_if(is_start_event).alias("opened"),
            F.count_if(is_start_event & (first_seen >= start)).alias("Started"),
            F.count_if(~is_start_event).alias("Ended"),
        )
    )
    brand_window = Window.partitionBy("brandName").orderBy("changed_on")
    next_change = F.coalesce(
        F.lead("changed_on").over(brand_window), F.lit(end + timedelta(days=1))
    )
    inventory = changes.withColumns(
        {
            "overnight": F.sum(F.col("opened") - F.col("Ended")).over(brand_window),
            "until": F.date_sub(next_change, 1),
        }
    )

    def get_daily_count(column: str) -> Column:
        return F.when(F.col("day") == F.col("changed_on"), F.col(column)).otherwise(0)

    return (
        inventory.withColumn("day", F.explode(F.sequence("changed_on", "until")))
        .select(
            "brandName",
            "day",
            (F.col("overnight") + get_daily_count("Ended")).alias("Active"),
            get_daily_count("Started").alias("Started"),
            get_daily_count("Ended").alias("Ended"),
        )
        .filter(F.col("Active") > 0)
    )


def brand_share_trend(sightings: DataFrame) -> DataFrame:
    """Compute each brand's monthly ad count, share, rank, rolling three-month total and count 12 months earlier."""
    monthly_counts = (
        sightings.dropna(subset=["brandName"])
        .groupBy("brandName", F.trunc("firstSeen", "month").alias("MonthStart"))
        .agg(F.count("*").alias("NumberOfAds"))
        .dropna(subset=["MonthStart"])
    )
    month_window = Window.partitionBy("MonthStart")
    brand_window = Window.partitionBy("brandName").orderBy(month_index("MonthStart"))

    def sum_ads_between(start_offset: int, end_offset: int) -> Column:
        return F.coalesce(
            F.sum("NumberOfAds").over(
                brand_window.rangeBetween(start_offset, end_offset)
            ),
            F.lit(0),
        )

    return monthly_counts.withColumns(
        {
            "share": F.col("NumberOfAds") / F.sum("NumberOfAds").over(month_window),
            "place": F.rank().over(month_window.orderBy(F.desc("NumberOfAds"))),
            "AdsLast3Months": sum_ads_between(-2, 0),
            "AdsYearBefore": sum_ads_between(-12, -12),
        }
    )


def dashboard_subtotals(listings: DataFrame) -> DataFrame:
    """Compute listing count, distinct vehicles and mean price for every combination of the three dashboard filters.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for brand and 1 for new or used. A ``cube`` with
    a distinct count would replicate every vehicle eight times. Instead, each listing records bitmasks of the
    dimensions in which it differs from its vehicle's earlier listings. It counts as a distinct vehicle at levels
    where every mask includes a dimension that is not rolled up. Only the partial aggregates grouped by these masks
    are exploded to the eight levels.
    """
    dim_bits = {"PostingYear": 4, "brandName": 2, "isNew": 1}
    level, price = F.col("level"), F.col("price")

    def build_diff_mask(other: Column) -> Column:
        return sum(
            F.when(other[name].eqNullSafe(F.col(name)), 0).otherwise(bit)
            for name, bit in dim_bits.items()
        )

    earlier_dims = F.collect_set(F.struct(*dim_bits)).over(
        preceding_rows_window(["vin"], "PostingYear")
    )
    partials = (
        listings.withColumns(
            {
                "PostingYear": F.year("firstSeen"),
                "price": valid_price_or_null("askPrice"),
            }
        )
        .withColumn("earlier", earlier_dims)
        .groupBy(
            *dim_bits,
            F.sort_array(
                F.array_distinct(F.transform("earlier", build_diff_mask))
            ).alias("differences")
        )
        .agg(
            F.count("*").alias("listings"),
            F.count("vin").alias("with_vin"),
            F.sum(price).alias("price_sum"),
            F.count(price).alias("priced"),
        )
    )
    group_cols = [
        F.when(level.bitwiseAND(bit) == 0, F.col(name)).alias(name)
        for name, bit in dim_bits.items()
    ]
    is_first_occurrence = F.forall(
        "differences", lambda diff_mask: diff_mask.bitwiseOR(level) != level
    )
    return (
        partials.withColumn("level", F.explode(F.lit(list(range(2 ** len(dim_bits))))))
        .groupBy(level, *group_cols)
        .agg(
            F.sum("listings").alias("Listings"),
            F.sum(F.when(is_first_occurrence, F.col("with_vin")).otherwise(0)).alias(
                "Vehicles"
            ),
            F.try_divide(F.sum("price_sum"), F.sum("priced")).alias("AvgPrice"),
        )
    )


def monthly_vehicle_sketches(sightings: DataFrame) -> DataFrame:
    """Compute the ad count and a HyperLogLog sketch of VINs per brand and month."""
    return (
        sightings.dropna(subset=["vin", "brandName", "firstSeen"])
        .groupBy("brandName", F.trunc("firstSeen", "month").alias("MonthStart"))
        .agg(
            F.count("*").alias("NumberOfAds"),
            F.hll_sketch_agg("vin", SKETCH_BITS).alias("sketch"),
        )
    )


def vehicles_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into ad counts and distinct vehicle estimates per brand for each month, year and ``all``."""
    periods = F.array(
        F.date_format("MonthStart", "yyyy-MM"),
        F.date_format("MonthStart", "yyyy"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("brandName", "period")
        .agg(
            F.sum("NumberOfAds").alias("NumberOfAds"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("Vehicles"),
        )
    )
