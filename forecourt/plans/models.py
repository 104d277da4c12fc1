"""Statistical and machine learning models. Predictive models are demonstrated on held-out data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.measures import is_valid_price
from forecourt.jobs import training
from forecourt.models import (
    condition,
    depreciation,
    forecast,
    prices,
    quick_sale,
    segments,
)
from forecourt.operators.messages import get_latest_us_ads
from forecourt.plans.dataset import Dataset
from forecourt.plans.streams import create_output
from forecourt.streaming.scoring import start_price_scoring
from forecourt.workspace import materialize, scratch_folder

_TEST_YEAR_START = date(2020, 1, 1)
_TEST_YEAR_END = date(2020, 12, 31)
_HOLDOUT_MODULUS = 5


def used_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a monthly used-car price index, holding the mix of models and ages constant."""
    return depreciation.used_price_index(
        Dataset(spark, folder).listings(upto="vf_ModelYear")
    )


def depreciation_rate_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the annual depreciation rate of each vehicle model."""
    return depreciation.depreciation_rate_fit(
        Dataset(spark, folder).listings(upto="vf_ModelYear")
    )


def monthly_ad_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual ad counts per brand for the six months after the monthly report ends."""
    return forecast.monthly_ad_forecast(Dataset(spark, folder).sightings())


def vehicle_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vehicles into eight market segments by price, mileage and model year."""
    return segments.vehicle_segments(
        Dataset(spark, folder).vehicles(upto="vf_ModelYear")
    )


def ask_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train an asking price model on pre-2020 listings, save it and predict prices for later listings."""
    listings = Dataset(spark, folder).listings().filter(is_valid_price("askPrice"))
    is_train = F.col("firstSeen") < _TEST_YEAR_START
    model = training.train_ask_price_model(
        listings.filter(is_train), scratch_folder(spark, "ask-price-model")
    )
    predictions = prices.estimate_ask_prices(model, listings.filter(~is_train))
    return predictions.select("vin", "firstSeen", "askPrice", "PredictedPrice")


def quick_sale_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on pre-2020 listings to predict a sale within thirty days, and score the 2020 listings."""
    listings = quick_sale.label_quick_sales(Dataset(spark, folder).listings())
    model = quick_sale.QuickSaleModel.fit(
        listings.filter(F.col("firstSeen") < _TEST_YEAR_START)
    )
    test_listings = listings.filter(
        F.col("firstSeen").between(_TEST_YEAR_START, _TEST_YEAR_END)
    )
    return model.estimate(test_listings).select(
        "vin", "firstSeen", "SoldFast", "probability"
    )


def ad_condition_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the vehicle condition for each US ad. Every fifth id is held out for testing."""
    ads = get_latest_us_ads(
        Dataset(spark, folder).messages(), ["condition", *condition.FEATURE_FIELDS]
    )
    features = materialize(condition.extract_condition_features(ads), "ad-terms")
    features = features.withColumn("held_out", F.col("id") % _HOLDOUT_MODULUS == 0)
    model = condition.fit_condition_model(features.filter(~F.col("held_out")))
    return condition.estimate_conditions(model, features)


def ad_price_scoring_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Train a price model on the US export, save it and score every ad on the US topic."""
    dataset = Dataset(spark, folder)
    model_path = scratch_folder(spark, "ad-price-model")
    training.train_ad_price_model(dataset.export_lines(), model_path)
    return start_price_scoring(
        dataset.stream(), model_path, *create_output(spark)
    ).finish()
