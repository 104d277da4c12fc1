"""Probabilistic record linkage between classified ads and earlier dealer listings.

The dealer ``vin`` is an opaque token, so the two sources share no join key. Linkage instead blocks on fixed attributes
(make, model, year, paint and fuel) and relies on mileage never decreasing. Each ad is linked to the vehicle in its
block whose dealer mileage, as of the posting date, is closest below the ad's. Missing paint or fuel in an ad acts as
a wildcard.

Large blocks produce false matches. Their rate is estimated from adjacent mileage bands (decoy bands), which cannot
contain the true match, and is factored into each link's confidence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.text import fold
from forecourt.operators.joins import find_hot_keys
from forecourt.operators.listings import clean_column
from forecourt.operators.messages import get_latest_us_ads, with_numeric_year
from forecourt.operators.ranges import BOUND_COLUMNS, search_ranges
from forecourt.operators.ranking import top_k_per_group
from forecourt.reports.model_names import with_dealer_model
from forecourt.schemas import LISTING_KEY
from forecourt.workspace import materialize

_BLOCKING_KEY = ("manufacturer", "matched_model", "year", "paint", "fuel")
_OPTIONAL, _ANY = ("paint", "fuel"), ""
# Map source-specific paint and fuel values to a canonical form.
_SYNONYMS = {
    "gasoline": "gas",
    "petrol": "gas",
    "gray": "grey",
    "other": _ANY,
    "custom": _ANY,
}
# An odometer reading in whole thousands may have been rounded down.
_ROUNDING_MILES = 1000
# Number of mileage bands used to count false matches: half below the ad's band, half above.
_DECOY_BANDS = 4


def _normalise_car_attributes(cars: DataFrame, mileage_col: str) -> DataFrame:
    """Keep cars with a make, model, year and positive mileage, and normalise their attributes across sources."""
    valid_cars = (
        cars.fillna(_ANY, list(_OPTIONAL))
        .dropna(subset=_BLOCKING_KEY)
        .filter(F.col(mileage_col) > 0)
    )
    normalised = valid_cars.withColumns(
        {name: fold(name) for name in _BLOCKING_KEY if name != "year"}
    )
    return normalised.replace(_SYNONYMS, subset=list(_OPTIONAL))


def _prepare_ads(messages: DataFrame, raw_listings: DataFrame) -> DataFrame:
    fields = [
        "price",
        "year",
        "manufacturer",
        "model",
        "odometer",
        "fuel",
        "paint_color",
        "posting_date",
    ]
    ads = materialize(
        with_numeric_year(get_latest_us_ads(messages, fields)), "current-ads"
    )
    ads = with_dealer_model(ads, raw_listings).withColumnRenamed("paint_color", "paint")
    return materialize(
        _normalise_car_attributes(ads, "odometer").drop("model"), "described-ads"
    )


def _prepare_dealer_listings(raw_listings: DataFrame) -> DataFrame:
    """Return each ``listing`` with its blocking key and the date it is ``superseded`` by the vehicle's next listing.

    Raw listings are required because only they include paint and fuel.
    """
    detail_cols = ["vin", "firstSeen", "lastSeen", "mileage", "askPrice", "dealerId"]
    blocking_cols = [
        "brandName",
        "modelName",
        clean_column("vf_ModelYear"),
        "color",
        "vf_FuelType",
    ]
    sightings = raw_listings.select(
        *map(clean_column, detail_cols), *blocking_cols
    ).toDF(*detail_cols, *_BLOCKING_KEY)
    latest_first = [F.desc_nulls_last(name) for name in sightings.columns[2:]]
    # Only hot VINs incur an extra shuffle, which deduplicates them to one row per VIN and first-seen date.
    hot_vins = find_hot_keys(sightings, ["vin"])
    valid_sightings = sightings.dropna(subset=LISTING_KEY)
    partially_deduped = hot_vins.outside(valid_sightings).unionByName(
        top_k_per_group(hot_vins.within(valid_sightings), LISTING_KEY, latest_first)
    )
    # In descending order, a row is its listing's latest sighting if the previous row has another date or is absent.
    vin_window = Window.partitionBy("vin").orderBy(F.desc("firstSeen"), *latest_first)
    listings = partially_deduped.withColumn(
        "superseded", F.lag("firstSeen").over(vin_window)
    )
    listings = listings.filter("superseded IS DISTINCT FROM firstSeen")
    listing = F.struct(
        "lastSeen", "firstSeen", "vin", "dealerId", "mileage", "askPrice"
    ).alias("listing")
    cars = _normalise_car_attributes(listings, "mileage").select(
        *_BLOCKING_KEY, listing, "superseded"
    )
    return materialize(cars, "described-cars")


def _find_closest_matches(
    ads: DataFrame, listings: DataFrame, band_miles: float
) -> DataFrame:
    """Return each ad with its ``candidates`` and ``decoys`` counts and the closest candidate's ``listing``.

    Only listings current as of the posting date are considered. Undated ads are treated as later than all listings.
    """
    offsets = [
        -band_miles * (1 + _DECOY_BANDS / 2),
        -band_miles,
        0,
        band_miles * _DECOY_BANDS / 2,
    ]
    odometer = F.col("odometer")
    max_mileage = odometer + F.when(
        odometer % _ROUNDING_MILES == 0, _ROUNDING_MILES / 2
    ).otherwise(0)
    probes = ads.withColumns(
        {bound: max_mileage + offset for bound, offset in zip(BOUND_COLUMNS, offsets)}
        | {name: F.nullif(name, F.lit(_ANY)) for name in _OPTIONAL}
    )
    matches = search_ranges(
        probes.withColumnRenamed("posting_date", "day"),
        listings.selectExpr(
            *_BLOCKING_KEY,
            "listing.mileage value",
            "listing.firstSeen since",
            "superseded until",
            "listing item"
        ),
        [name for name in _BLOCKING_KEY if name not in _OPTIONAL],
        _OPTIONAL,
        cell_width=max(band_miles * (1 + _DECOY_BANDS), _ROUNDING_MILES),
    ).toDF("id", "candidates", "decoys", "listing")
    ad_details = ads.select("id", "posting_date", "odometer", "price")
    return ad_details.join(matches, "id", "left").fillna(0, ["candidates", "decoys"])


def _estimate_match_prior(matches: DataFrame) -> float:
    """Estimate the share of ads with a true match from the excess of candidates over expected false matches.

    Ads in dense ranges get less weight because their counts are noisier. If false matches occur at random, their
    weighted count averages ``1 / _DECOY_BANDS`` per ad that has a decoy. The result is the lower bound of the 95%
    confidence interval, so noise is rarely mistaken for an excess.
    """
    decoys = F.col("decoys")
    weight = 1 / (1 + decoys)
    # Cap the count: only one candidate can be the true match, so a spike at a common mileage adds no evidence.
    capped_candidates = F.least("candidates", decoys + 3)
    excess = weight * capped_candidates - F.signum(decoys) / _DECOY_BANDS
    match_rate = matches.agg(
        (F.sum(excess) - 2 * F.sqrt(F.sum(excess * excess))) / F.sum(weight)
    ).first()[0]
    return min(max(match_rate or 0.0, 0.0), 1.0)


def _match_probability(prior: float) -> Column:
    """Return the posterior probability that a candidate is the true match, using Bayes' rule."""
    # Add a pseudocount of 0.5, since observing no decoys does not rule out a false match.
    expected_false_matches = (F.col("decoys") + 0.5) / _DECOY_BANDS
    return prior / (prior * F.col("candidates") + (1 - prior) * expected_false_matches)


def link_ads_to_listings(
    messages: DataFrame, raw_listings: DataFrame, max_miles_since: float = 3000
) -> DataFrame:
    """Return one row per matched US ad, with the dealer listing as of its posting date, miles added and both prices.

    ``candidates`` counts vehicles in the ad's block listed by that date with mileage up to ``max_miles_since`` lower.
    ``confidence`` is a conservative probability that the closest is the true match, and stays near 0 if the sources
    share no vehicles. ``is_link`` is true when it exceeds 0.5; other rows are only candidate matches.
    """
    matches = _find_closest_matches(
        _prepare_ads(messages, raw_listings),
        _prepare_dealer_listings(raw_listings),
        max_miles_since,
    )
    matches = materialize(matches, "closest-fits")
    confidence = _match_probability(_estimate_match_prior(matches))
    return matches.filter("candidates > 0").select(
        "id",
        "listing.vin",
        "listing.dealerId",
        "listing.firstSeen",
        "listing.lastSeen",
        "posting_date",
        (F.col("odometer") - F.col("listing.mileage")).alias("miles_since"),
        F.col("listing.askPrice").alias("dealer_price"),
        F.col("price").alias("ad_price"),
        "candidates",
        confidence.alias("confidence"),
        (confidence > 0.5).alias("is_link"),
    )
