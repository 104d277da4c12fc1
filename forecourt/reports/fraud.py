"""A review queue of potentially fraudulent US ads.

Scoring uses an interpretable noisy-OR model: each signal's weight is the probability that it alone indicates fraud,
and an ad's score is the probability that at least one of its signals does. The default weights are set manually and
can be fitted once moderators have reviewed some ads.
"""

from collections.abc import Mapping
from functools import reduce
from math import prod
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.measures import MAX_PRICE, is_valid_price
from forecourt.functions.text import empty_to_null, fold
from forecourt.functions.vin import identifying_vin, year_code, year_code_of_vin
from forecourt.operators.joins import lookup
from forecourt.operators.messages import get_latest_us_ads, with_numeric_year
from forecourt.operators.ordered import exact_quantiles
from forecourt.operators.ranking import top_k_per_group
from forecourt.reports.model_names import with_dealer_model
from forecourt.workspace import materialize

SIGNAL_WEIGHTS = {
    "no_vin": 0.05,
    "false_vin": 0.30,
    "vin_of_other_year": 0.35,
    "token_price": 0.25,
    "far_below_market": 0.45,
    "far_above_market": 0.15,
    "too_few_miles": 0.25,
    "too_many_miles": 0.10,
    "often_reposted": 0.15,
    "vin_in_several_states": 0.30,
    "vin_of_other_car": 0.40,
    "photo_of_other_car": 0.35,
}

_MAX_PLACEHOLDER_PRICE = 100
_NORMAL_PRICE_RATIO_RANGE = (0.35, 3.0)
_NORMAL_ANNUAL_MILES_RANGE = (4_000, 50_000)
_REPOST_THRESHOLD = 4
# Prior strength: each default weight counts as this many reviewed ads with that signal.
_PRIOR_REVIEWS = 10

_CAR_KEY = ("year", "manufacturer", "matched_model")


def _compute_market_prices(vehicles: DataFrame) -> DataFrame:
    """Compute the ``median`` dealer price and ``total`` count of used cars per year, make and model."""
    used_vehicles = vehicles.filter(~F.col("isNew") & is_valid_price("askPrice"))
    prices = used_vehicles.select(
        "vf_ModelYear", fold("brandName"), fold("modelName"), "askPrice"
    ).toDF(*_CAR_KEY, "askPrice")
    return exact_quantiles(prices, _CAR_KEY, "askPrice", {"median": 0.5}).dropna()


def _with_market_price(ads: DataFrame, market_prices: DataFrame) -> DataFrame:
    """Add ``market_price`` by year, make and model, falling back to year and make, then to year alone."""
    weighted_geometric_mean = F.exp(
        F.sum(F.col("total") * F.ln("median")) / F.sum("total")
    )
    ads = lookup(
        ads,
        market_prices.select(*_CAR_KEY, F.col("median").alias("market_price")),
        _CAR_KEY,
        "left",
    )
    for keys in (_CAR_KEY[:2], _CAR_KEY[:1]):
        ads = lookup(
            ads,
            market_prices.groupBy(*keys).agg(weighted_geometric_mean.alias("coarser")),
            keys,
            "left",
        )
        ads = ads.withColumn(
            "market_price", F.coalesce("market_price", "coarser")
        ).drop("coarser")
    return ads


def _summarise_identifier_reuse(ads: DataFrame, identifier_col: str) -> DataFrame:
    """Count the ads sharing each reused VIN or photo, and flag conflicting states or cars (make or year)."""

    def has_multiple_values(column: Column) -> Column:
        return F.min(column) != F.max(column)

    reuse_stats = F.struct(
        F.count("*").alias("ads"),
        has_multiple_values(empty_to_null(fold("state"))).alias("states_differ"),
        (
            has_multiple_values(empty_to_null(fold("manufacturer")))
            | has_multiple_values(F.col("year"))
        ).alias("cars_differ"),
    )
    return (
        ads.dropna(subset=[identifier_col])
        .groupBy(identifier_col)
        .agg(reuse_stats.alias(f"{identifier_col}_use"))
        .filter(f"{identifier_col}_use.ads > 1")
    )


def _fraud_signal_conditions() -> dict[str, Column]:
    has_vin = F.coalesce("VIN", F.lit("")) != ""
    price = F.col("price")
    odometer = F.col("odometer")
    price_ratio = price / F.col("market_price")
    age = F.year("posting_date").cast("bigint") - F.col("year")
    return {
        "no_vin": ~has_vin,
        "false_vin": has_vin & F.col("vehicle").isNull(),
        "vin_of_other_year": year_code_of_vin(F.col("vehicle"))
        != year_code(F.col("year")),
        "token_price": (price > 0) & (price <= _MAX_PLACEHOLDER_PRICE),
        "far_below_market": (price > 0) & (price_ratio < _NORMAL_PRICE_RATIO_RANGE[0]),
        "far_above_market": (price >= MAX_PRICE)
        | (price_ratio > _NORMAL_PRICE_RATIO_RANGE[1]),
        "too_few_miles": (age > 1) & (odometer < age * _NORMAL_ANNUAL_MILES_RANGE[0]),
        "too_many_miles": (age >= 0)
        & (odometer > (age + 1) * _NORMAL_ANNUAL_MILES_RANGE[1]),
        "often_reposted": F.greatest("vehicle_use.ads", "photo_use.ads")
        >= _REPOST_THRESHOLD,
        "vin_in_several_states": F.col("vehicle_use.states_differ"),
        "vin_of_other_car": F.col("vehicle_use.cars_differ"),
        "photo_of_other_car": F.col("photo_use.cars_differ"),
    }


def detect_fraud_signals(messages: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return each current US ad with its price, the dealer market price and its fraud signals as ``reasons``."""
    fields = [
        "price",
        "year",
        "manufacturer",
        "model",
        "odometer",
        "VIN",
        "image_url",
        "state",
        "posting_date",
    ]
    ads = with_numeric_year(get_latest_us_ads(messages, fields)).withColumns(
        {
            "vehicle": identifying_vin(F.col("VIN")),
            "photo": empty_to_null(F.col("image_url")),
        }
    )
    ads = materialize(ads.drop("image_url"), "current-ads")

    market_prices = materialize(_compute_market_prices(vehicles), "market-prices")
    dealer_models = market_prices.select("manufacturer", "matched_model").toDF(
        "brandName", "modelName"
    )
    enriched_ads = _with_market_price(
        with_dealer_model(ads, dealer_models), market_prices
    )
    for identifier_col in ("vehicle", "photo"):
        enriched_ads = lookup(
            enriched_ads,
            _summarise_identifier_reuse(ads, identifier_col),
            [identifier_col],
            "left",
        )

    reasons = F.concat_ws(
        ",",
        *[
            F.when(condition, name)
            for name, condition in _fraud_signal_conditions().items()
        ],
    )
    return enriched_ads.select("id", "price", "market_price", reasons.alias("reasons"))


def rank_ads(
    signals: DataFrame, weights: Mapping[str, float] = SIGNAL_WEIGHTS
) -> DataFrame:
    """Add a ``score`` from 0 to 1 to the output of ``detect_fraud_signals`` and sort by descending score."""
    non_fraud_probs = [
        F.when(F.find_in_set(F.lit(name), "reasons") > 0, 1 - weights[name]).otherwise(
            1.0
        )
        for name in weights
    ]
    return signals.withColumn("score", 1 - reduce(mul, non_fraud_probs)).orderBy(
        F.desc("score"), "id"
    )


def suspicious_ad_scores(messages: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return each current US ad with its ``score`` and ``reasons`` using the default weights, highest score first."""
    return rank_ads(detect_fraud_signals(messages, vehicles))


def with_latest_verdict(ads: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the ``verdict`` of each ad's latest ``fraud`` or ``genuine`` review, or null if there is none."""
    latest_verdicts = top_k_per_group(
        reviews.filter("verdict IN ('fraud', 'genuine')"), ["id"], [F.desc("review_id")]
    )
    return ads.join(latest_verdicts.select("id", "verdict"), "id", "left")


def fit_signal_weights(
    reviewed_ads: DataFrame, iterations: int = 50
) -> dict[str, float]:
    """Fit signal weights to predict ``verdict`` from ``reasons`` using expectation maximisation.

    Each iteration attributes every fraud case to its signals and a baseline (leak) term in proportion to their current
    weights. Only the counts per signal combination are collected, which is at most 4,096 rows.
    """
    counts = (
        reviewed_ads.groupBy("reasons")
        .agg(F.count("verdict"), F.count_if(F.col("verdict") == "fraud"))
        .collect()
    )
    signal_groups = [
        (sorted({"", *reasons.split(",")}), ad_count, fraud_count)
        for reasons, ad_count, fraud_count in sorted(counts)
    ]
    weights = prior = SIGNAL_WEIGHTS | {"": 0.01}
    for _ in range(iterations):
        attributed_frauds = {
            name: weight * _PRIOR_REVIEWS for name, weight in prior.items()
        }
        signal_counts = dict.fromkeys(prior, _PRIOR_REVIEWS)
        for signals, ad_count, fraud_count in signal_groups:
            fraud_prob = 1 - prod(1 - weights[name] for name in signals)
            for name in signals:
                attributed_frauds[name] += fraud_count * weights[name] / fraud_prob
                signal_counts[name] += ad_count
        weights = {
            name: attributed_frauds[name] / signal_counts[name] for name in prior
        }
    return {name: weights[name] for name in SIGNAL_WEIGHTS}
