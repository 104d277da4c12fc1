"""Comparisons of individual listings with others of the same model and model year.

The data is skewed: one model year may hold a third of all listings, so no group is sorted or collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.measures import is_valid_price
from forecourt.operators.joins import lookup
from forecourt.operators.ordered import (
    exact_quantiles,
    with_cumulative_weights,
    value_ranks,
)
from forecourt.operators.ranking import top_k_per_group
from forecourt.reports.price_curves import POINT_KEY, filter_priced_rows
from forecourt.schemas import LISTING_KEY
from forecourt.workspace import materialize


def listing_price_position(listings: DataFrame, curves: DataFrame) -> DataFrame:
    """Compute each listing's price ratio to its curve point's mean, and the share of cheaper listings in that group."""
    offers = (
        filter_priced_rows(listings)
        .dropna(subset=POINT_KEY)
        .select(*LISTING_KEY, *POINT_KEY, "askPrice")
    )
    price_ranks = lookup(
        value_ranks(offers, POINT_KEY, "askPrice"),
        curves.select(*POINT_KEY, "AvgPrice"),
        POINT_KEY,
    )
    return lookup(offers, price_ranks, [*POINT_KEY, "askPrice"]).select(
        *LISTING_KEY,
        "askPrice",
        "AvgPrice",
        F.try_divide("askPrice", "AvgPrice").alias("PriceRatio"),
        (F.col("below") / F.col("total")).alias("CheaperShare"),
    )


def price_outliers(listings: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Find listings priced more than ``iqr_multiplier`` IQRs outside the quartiles of their model and year."""
    price = F.col("askPrice")
    q1 = F.col("Q1")
    q3 = F.col("Q3")
    offers = (
        listings.filter(price > 0)
        .dropna(subset=POINT_KEY)
        .select(*LISTING_KEY, *POINT_KEY, "askPrice")
    )
    quartiles = exact_quantiles(
        offers, POINT_KEY, "askPrice", {"Q1": 0.25, "Q3": 0.75}
    ).drop("total")
    margin = iqr_multiplier * (q3 - q1)
    outlier_side = F.when(price < q1 - margin, "low").when(price > q3 + margin, "high")
    return (
        lookup(offers, quartiles, POINT_KEY)
        .withColumn("side", outlier_side)
        .dropna(subset=["side"])
    )


def _filter_comparable_used_cars(df: DataFrame) -> DataFrame:
    return df.filter(
        ~F.col("isNew") & (F.col("mileage") > 0) & is_valid_price("askPrice")
    ).dropna(subset=["vin", *POINT_KEY])


def comparable_vehicles(
    new_listings: DataFrame, vehicles: DataFrame, k: int = 5
) -> DataFrame:
    """For each incoming used-car listing, find the ``k`` other vehicles of its model and year nearest in mileage.

    Known mileages are dense-ranked per model and year (the ``rung`` column). Each listing searches ``k + 1`` ranks
    on either side of its own mileage, and each rank keeps its ``k + 1`` smallest VINs, since ties are broken by VIN.
    The extra candidate allows for excluding the listing's own vehicle, so the result is exact and the work per
    listing is constant.
    """
    mileage_key = ["mileage", *POINT_KEY]
    search_limit = k + 1
    targets = _filter_comparable_used_cars(new_listings).select(
        *LISTING_KEY, *mileage_key
    )
    known_cars = top_k_per_group(
        _filter_comparable_used_cars(vehicles), mileage_key, ["vin"], search_limit
    ).select(*mileage_key, F.struct("vin", "mileage", "askPrice").alias("car"))
    mileages = (
        known_cars.unionByName(targets.select(mileage_key), allowMissingColumns=True)
        .groupBy(mileage_key)
        .agg(
            F.collect_list("car").alias("cars"),
            F.least(F.count("car"), F.lit(1)).alias("weight"),
        )
    )
    mileage_ranks = materialize(
        with_cumulative_weights(mileages, POINT_KEY, "mileage"), "mileage-ladder"
    )
    cars_by_rank = mileage_ranks.filter(F.col("weight") > 0).select(
        *POINT_KEY, F.col("below").alias("rung"), "cars"
    )

    target_rank = F.col("below")
    search_ranks = lookup(
        targets, mileage_ranks.select(*mileage_key, "below"), mileage_key
    ).withColumn(
        "rung",
        F.explode(
            F.sequence(target_rank - search_limit, target_rank + search_limit - 1)
        ),
    )
    candidates = (
        lookup(search_ranks, cars_by_rank, [*POINT_KEY, "rung"])
        .withColumn("car", F.explode("cars"))
        .filter(F.col("car.vin") != F.col("vin"))
        .select(
            *LISTING_KEY,
            F.col("car.vin").alias("ComparableVin"),
            F.abs(F.col("car.mileage") - F.col("mileage")).alias("MileageGap"),
            F.col("car.askPrice").alias("ComparablePrice"),
        )
    )
    nearest = top_k_per_group(
        candidates, LISTING_KEY, ["MileageGap", "ComparableVin"], k, place="place"
    )
    return nearest.select(
        *LISTING_KEY, "place", "ComparableVin", "MileageGap", "ComparablePrice"
    )
