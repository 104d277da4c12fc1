"""Reports on vehicles and their listing histories.

A vehicle has at most one listing per calendar day. A window partitioned by ``vin`` is therefore bounded by the number
of days, even for a placeholder VIN shared by a third of all sightings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.convert import to_double, to_int
from forecourt.functions.measures import has_ordered_dates
from forecourt.operators.joins import many_to_many_join
from forecourt.operators.listings import plausible_mileage
from forecourt.operators.ordered import preceding_rows_window

_DAYS_PER_PERIOD = 16


def _filter_valid_listings(listings: DataFrame) -> DataFrame:
    return plausible_mileage(listings).filter(F.col("msrp") > 0)


def relisting_counts(listings: DataFrame) -> DataFrame:
    """Count each vehicle's listings with a positive MSRP and plausible mileage, sorted by descending count."""
    return (
        _filter_valid_listings(listings)
        .groupBy("vin")
        .count()
        .orderBy(F.desc("count"), "vin")
    )


def vehicle_history(listings: DataFrame, vin: str | None = None) -> DataFrame:
    """Return the listings counted by ``relisting_counts`` for one vehicle, by default the most frequently listed."""
    valid_listings = _filter_valid_listings(listings)
    if vin is not None:
        return valid_listings.filter(F.col("vin") == vin)
    most_listed = relisting_counts(listings.filter(F.col("vin").isNotNull())).limit(1)
    return valid_listings.join(F.broadcast(most_listed), "vin", "left_semi")


def mileage_by_model_year(vehicles: DataFrame, before_year: int = 2021) -> DataFrame:
    """Compute the mean of plausible mileages per model year, newest first."""
    return (
        plausible_mileage(vehicles)
        .filter(F.col("vf_ModelYear") < before_year)
        .groupBy("vf_ModelYear")
        .agg(F.round(F.avg("mileage")).alias("AvgMileage"))
        .orderBy(F.desc("vf_ModelYear"))
    )


def seats_vs_births(vehicles: DataFrame, raw_births: DataFrame) -> DataFrame:
    """Join the mean seat count per posting year to each birth statistic for that year.

    ``raw_births`` must have the string columns ``Year`` and ``NumOfChildren``. Other columns are passed through.
    """
    seats = (
        vehicles.dropna(subset=["vf_Seats"])
        .groupBy(F.year("firstSeen").alias("PostingYear"))
        .agg(F.round(F.avg("vf_Seats"), 2).alias("AvgNumOfSeats"))
    )
    births = raw_births.withColumns(
        {
            "PostingYear": to_int(F.col("Year")),
            "NumOfChildren": to_double(F.col("NumOfChildren")),
        }
    )
    return seats.join(
        births.drop("Year").dropna(subset=["NumOfChildren"]), "PostingYear"
    )


def odometer_rollbacks(listings: DataFrame) -> DataFrame:
    """Find listings with a lower mileage than an earlier listing of the same vehicle."""
    return (
        plausible_mileage(listings)
        .dropna(subset=["vin", "firstSeen", "mileage"])
        .select("vin", "firstSeen", "dealerId", "mileage")
        .withColumn(
            "EarlierMax",
            F.max("mileage").over(preceding_rows_window(["vin"], "firstSeen")),
        )
        .filter(F.col("mileage") < F.col("EarlierMax"))
        .withColumn("MilesLost", F.col("EarlierMax") - F.col("mileage"))
    )


def previous_listing_value(column: str) -> Column:
    """Return the column's value in the same vehicle's previous listing."""
    return F.lag(column).over(Window.partitionBy("vin").orderBy("firstSeen"))


def relisting_changes(listings: DataFrame) -> DataFrame:
    """Compare each relisting's dealer, price and mileage with the vehicle's previous listing."""
    changes = listings.dropna(subset=["vin", "firstSeen"]).select(
        "vin",
        "firstSeen",
        "dealerId",
        previous_listing_value("firstSeen").alias("PrevFirstSeen"),
        previous_listing_value("dealerId").alias("PrevDealerId"),
        F.datediff("firstSeen", previous_listing_value("lastSeen")).alias("GapDays"),
        (F.col("askPrice") - previous_listing_value("askPrice")).alias("PriceChange"),
        (F.col("mileage") - previous_listing_value("mileage")).alias("MileageChange"),
    )
    return changes.dropna(subset=["PrevFirstSeen"])


def _previous_coverage_end() -> Column:
    """Return the latest ``lastSeen`` among the vehicle's earlier listings."""
    return F.max("lastSeen").over(preceding_rows_window(["vin"], "firstSeen"))


def vehicle_market_spells(listings: DataFrame) -> DataFrame:
    """Merge each vehicle's overlapping and adjacent listings, across dealers, into continuous on-market intervals."""
    is_contiguous = F.datediff("firstSeen", _previous_coverage_end()) <= 1
    return (
        listings.filter(has_ordered_dates() & F.col("vin").isNotNull())
        .withColumn("opens", F.when(is_contiguous, None).otherwise(F.col("firstSeen")))
        .withColumn(
            "SpellStart",
            F.max("opens").over(Window.partitionBy("vin").orderBy("firstSeen")),
        )
        .groupBy("vin", "SpellStart")
        .agg(
            F.max("lastSeen").alias("SpellEnd"),
            F.count("*").alias("Listings"),
            F.count_distinct("dealerId").alias("Dealers"),
        )
    )


def overlapping_listings(listings: DataFrame) -> DataFrame:
    """Find pairs of overlapping listings of the same vehicle at different dealers, where A is the earlier listing.

    This is a binned range join: B starts while A is active, so they match in the 16-day bin of B's start date.
    Listings far apart in time are never compared, and those with no overlap are filtered out before the join.
    """

    def bin_date(day: Column | str) -> Column:
        return F.floor(F.unix_date(day) / _DAYS_PER_PERIOD)

    vin_window = Window.partitionBy("vin")
    offers = (
        listings.dropna(subset=["vin", "dealerId"])
        .filter(has_ordered_dates())
        .withColumns(
            {
                "covered_until": _previous_coverage_end(),
                "next_start": F.lead("firstSeen").over(vin_window.orderBy("firstSeen")),
                "last_start": F.max("firstSeen").over(vin_window),
            }
        )
    )
    offer = F.struct("firstSeen", "lastSeen", "dealerId", "askPrice")
    candidate_bins = F.sequence(
        bin_date("next_start"), bin_date(F.least("lastSeen", "last_start"))
    )
    earlier = offers.filter(F.col("next_start") <= F.col("lastSeen")).select(
        "vin", F.explode(candidate_bins).alias("period"), offer.alias("a")
    )
    later = offers.filter(F.col("firstSeen") <= F.col("covered_until")).select(
        "vin", bin_date("firstSeen").alias("period"), offer.alias("b")
    )
    return (
        many_to_many_join(earlier, later, ["vin", "period"])
        .filter(
            "a.firstSeen < b.firstSeen AND b.firstSeen <= a.lastSeen AND a.dealerId <> b.dealerId"
        )
        .select(
            "vin",
            F.col("a.firstSeen").alias("FirstSeenA"),
            F.col("b.firstSeen").alias("FirstSeenB"),
            F.col("a.dealerId").alias("DealerA"),
            F.col("b.dealerId").alias("DealerB"),
            (F.datediff(F.least("a.lastSeen", "b.lastSeen"), "b.firstSeen") + 1).alias(
                "SharedDays"
            ),
            (F.col("b.askPrice") - F.col("a.askPrice")).alias("PriceGap"),
        )
    )
