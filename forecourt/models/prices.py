"""Price models for dealer listings and classified ads.

Both models predict the log of the ratio between the price and a baseline price, which is the MSRP when available. Each
feature therefore has a multiplicative effect on the price.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.convert import to_int
from forecourt.functions.measures import MAX_PRICE, age_when_listed, is_valid_price
from forecourt.functions.text import fold
from forecourt.models.hashed import (
    HASH_BUCKETS,
    Features,
    category,
    clamp,
    fit_regression,
    with_features,
)

AD_FEATURE_FIELDS = (
    "year",
    "manufacturer",
    "model",
    "condition",
    "odometer",
    "title_status",
)

_TYPICAL_PRICE = 20_000.0
# Placeholder prices such as $1 would dominate a log-scale fit, so training prices are clipped to this minimum.
_MIN_PRICE = 500.0
_MAX_MILES = 400_000
_MILES_PER_BUCKET = 20_000


def _list_price() -> Column:
    return F.when(F.col("msrp").between(_MIN_PRICE, MAX_PRICE), F.col("msrp"))


def _listing_baseline_price() -> Column:
    return F.coalesce(_list_price(), F.lit(_TYPICAL_PRICE))


def _mileage_bucket(miles: Column) -> Column:
    return F.when(miles.between(1, _MAX_MILES), F.floor(miles / _MILES_PER_BUCKET))


def _listing_features() -> Features:
    has_msrp = _list_price().isNotNull()
    age = clamp(age_when_listed(), -2, 40)
    mileage_bucket = _mileage_bucket(F.col("mileage"))
    return {
        "age": age,
        "miles": mileage_bucket,
        "known": category("isNew", has_msrp, age.isNull(), mileage_bucket.isNull()),
        # Without an MSRP, brand and model must determine the price level, so that case gets separate coefficients.
        "brand": category(has_msrp, fold("brandName")),
        "model": category(has_msrp, fold("brandName"), fold("modelName")),
    }


def _ad_features() -> Features:
    year = clamp(to_int(F.col("year")), 1985, 2100) - 2010
    mileage_bucket = _mileage_bucket(F.col("odometer"))
    # Sellers write the model name first, followed by the trim. The full string is a feature of its own, and an
    # unseen string still benefits from the first-token and trim features.
    tokens = F.regexp_extract_all(fold("model"), F.lit("[^ ,]+"), 0)
    return {
        "year": year,
        "miles": mileage_bucket,
        "known": category(year.isNull(), mileage_bucket.isNull()),
        "model": category(fold("manufacturer"), F.array_join(tokens, " ")),
        "family": category(fold("manufacturer"), F.get(tokens, 0)),
        "trim": F.array_join(F.filter(tokens, lambda _, index: index > 0), " "),
        **{name: fold(name) for name in ("manufacturer", "condition", "title_status")},
    }


def _fit(
    df: DataFrame, features: Features, baseline: Column, price_col: str, buckets: int
) -> PipelineModel:
    label = F.log(F.greatest(price_col, F.lit(_MIN_PRICE)) / baseline)
    return fit_regression(
        df.filter(is_valid_price(price_col)), features, label, buckets
    )


def _estimate(
    model: PipelineModel,
    df: DataFrame,
    features: Features,
    baseline: Column,
    output_col: str,
) -> DataFrame:
    price = F.least(
        F.greatest(baseline * F.exp("prediction"), F.lit(1.0)), F.lit(MAX_PRICE)
    )
    return model.transform(with_features(df, features)).select(
        *df.columns, price.alias(output_col)
    )


def fit_ask_price_model(
    listings: DataFrame, buckets: int = HASH_BUCKETS
) -> PipelineModel:
    """Fit an asking price model on dealer listings, using features available on a listing's first day."""
    return _fit(
        listings, _listing_features(), _listing_baseline_price(), "askPrice", buckets
    )


def estimate_ask_prices(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Add ``PredictedPrice``, which is positive and finite even when features are missing."""
    return _estimate(
        model,
        listings,
        _listing_features(),
        _listing_baseline_price(),
        "PredictedPrice",
    )


def fit_ad_price_model(ads: DataFrame, buckets: int = HASH_BUCKETS) -> PipelineModel:
    """Fit a price model on decoded US ads."""
    return _fit(ads, _ad_features(), F.lit(_TYPICAL_PRICE), "price", buckets)


def estimate_ad_prices(model: PipelineModel, ads: DataFrame) -> DataFrame:
    """Add ``fair_price``, which is positive and finite even when features are missing."""
    return _estimate(model, ads, _ad_features(), F.lit(_TYPICAL_PRICE), "fair_price")
