"""Test model fits against closed-form solutions and predictions against held-out data."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from forecourt.jobs.training import train_ask_price_model
from forecourt.models import condition
from forecourt.models.depreciation import used_price_index
from forecourt.models.forecast import monthly_ad_forecast
from forecourt.models.prices import (
    estimate_ad_prices,
    estimate_ask_prices,
    fit_ad_price_model,
)
from forecourt.models.quick_sale import QuickSaleModel, label_quick_sales
from forecourt.models.segments import vehicle_segments
from forecourt.operators.messages import decode_us_ads
from forecourt.plans import models
from forecourt.plans.dataset import Dataset
from forecourt.schemas import LISTING_COLUMNS
from tests.builders import make_listing, listings, make_message, messages
from tests.compare import assert_same_rows, collect_rows, query_statement

EDGE_CASE_LISTINGS = [
    dict.fromkeys(LISTING_COLUMNS),
    make_listing(brandName="Unseen", modelName="Unseen", dealerId="unseen"),
    make_listing(msrp=1e300, askPrice=1e-300, mileage=-1e300, vf_ModelYear=-(2**31)),
    make_listing(msrp=1e-300, askPrice=1e300, mileage=1e300, vf_ModelYear=2**31 - 1),
]


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_price_index_matches_full_least_squares_fit(spark):
    rng = random.Random(0)
    months = [date(2018, 11, 1), date(2018, 12, 1), date(2019, 1, 1), date(2019, 4, 1)]
    cars = [
        (rng.choice("abc"), rng.randrange(3), rng.choice(months), rng.uniform(5e3, 3e4))
        for _ in range(80)
    ]
    groups = sorted({car[:2] for car in cars})
    design_matrix = [
        [car[:2] == group for group in groups]
        + [car[2] == month for month in months[1:]]
        for car in cars
    ]
    effects = [
        0,
        *np.linalg.lstsq(
            np.array(design_matrix, float), np.log([car[3] for car in cars])
        )[0][len(groups) :],
    ]
    expected = [
        (m, sum(car[2] == m for car in cars), 100 * math.exp(effect))
        for m, effect in zip(months, effects)
    ]

    disconnected_cars = [("island", 1, date(2020, month, 1), 9e3) for month in (2, 3)]
    rows = [
        make_listing(
            modelName=m, vf_ModelYear=day.year - age, firstSeen=day, askPrice=p
        )
        for m, age, day, p in cars + disconnected_cars
    ]
    rows += [
        make_listing(isNew=True),
        make_listing(modelName=None),
        make_listing(firstSeen=date(2018, 5, 31)),
        make_listing(askPrice=0.0),
    ]
    assert_same_rows(
        used_price_index(listings(spark, rows)),
        expected + [(car[2], 1, None) for car in disconnected_cars],
    )


def test_ask_price_model_has_low_error_on_held_out_listings(spark, sample_folder):
    result = to_pandas(models.ask_price_model(spark, sample_folder))
    holdout_count_sql = "SELECT count(*) FROM stated WHERE year(firstSeen) >= 2020 AND askPrice > 0 AND askPrice < 500000"
    assert [(len(result),)] == query_statement(
        "dedupe_listings", sample_folder, holdout_count_sql
    )
    assert (result.PredictedPrice / result.askPrice - 1).abs().median() < 0.12


def test_saved_price_model_scores_edge_cases_without_target_column(
    spark, awkward_folder, tmp_path
):
    model = train_ask_price_model(
        Dataset(spark, awkward_folder).listings(), str(tmp_path / "model")
    )
    edge_cases = listings(spark, EDGE_CASE_LISTINGS)
    estimates = estimate_ask_prices(model, edge_cases).select("PredictedPrice")
    assert all(0 < price < math.inf for (price,) in collect_rows(estimates))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert_same_rows(
        estimate_ask_prices(
            loaded_model, edge_cases.drop("askPrice", "lastSeen")
        ).select("PredictedPrice"),
        estimates,
    )


def test_ad_price_model_interpolates_year_and_handles_edge_cases(spark):
    def make_ads(rows):
        return decode_us_ads(
            messages(
                spark,
                [make_message(offset, **fields) for offset, fields in enumerate(rows)],
            )
        )

    model = fit_ad_price_model(
        make_ads([{"year": 2010, "price": 5000}, {"year": 2020, "price": 20000}] * 100)
    )
    edge_cases = [
        {},
        {"year": 2 * 10**9, "odometer": 1e300},
        {"year": -2 * 10**9, "manufacturer": "unseen", "model": ","},
    ]
    estimates = dict(
        collect_rows(
            estimate_ad_prices(model, make_ads([{"year": 2015}, *edge_cases])).select(
                "msg_offset", "fair_price"
            )
        )
    )
    assert estimates[0] == pytest.approx(10000, rel=0.03)
    assert len(estimates) == 4 and all(
        0 < price < math.inf for price in estimates.values()
    )


def test_quick_sale_model_auc_and_calibration_on_held_out_listings(
    spark, sample_folder
):
    result = to_pandas(models.quick_sale_model(spark, sample_folder))
    positive_scores, negative_scores = (
        result.probability[result.SoldFast == label].to_numpy()
        for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.73
    assert result.probability.mean() == pytest.approx(result.SoldFast.mean(), abs=0.04)


def test_quick_sale_model_learns_dealer_effect_and_handles_edge_cases(spark):
    train_rows = [make_listing(dealerId="quick")] * 50 + [
        make_listing(dealerId="slow", lastSeen=date(2019, 9, 1))
    ] * 50
    model = QuickSaleModel.fit(label_quick_sales(listings(spark, train_rows)))
    test_df = listings(
        spark,
        [
            make_listing(dealerId="quick"),
            make_listing(dealerId="slow"),
            *EDGE_CASE_LISTINGS,
        ],
    ).drop("lastSeen")
    predictions = collect_rows(
        model.estimate(test_df).select("dealerId", "probability")
    )
    assert len(predictions) == 6 and all(
        0 <= probability <= 1 for _, probability in predictions
    )
    assert (
        dict(predictions)["quick"]
        > 0.75
        > dict(predictions)["unseen"]
        > 0.25
        > dict(predictions)["slow"]
    )


def test_condition_model_predicts_correct_labels_with_missing_classes(spark):
    filler = "our lot offers terms " * 2000
    samples = [(" Fair", f"{filler} rusty"), ("like new", f"{filler} spotless")] * 5 + [
        ("", "rusty"),
        ("odd", "spotless"),
    ]
    rows = [
        make_message(n, id=n, condition=label, description=text)
        for n, (label, text) in enumerate(samples)
    ]
    features_df = condition.extract_condition_features(
        decode_us_ads(
            messages(spark, rows), ["id", "condition", *condition.FEATURE_FIELDS]
        )
    )
    result = condition.estimate_conditions(
        condition.fit_condition_model(features_df), features_df
    )
    assert_same_rows(
        result.where("stated IS NULL"), [(10, None, "fair"), (11, None, "like new")]
    )


def test_segments_are_compact_and_ordered_by_price(spark, sample_folder):
    result = to_pandas(models.vehicle_segments(spark, sample_folder))
    features = result[["askPrice", "mileage", "vf_ModelYear"]]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(result.segment).mean()
    assert (
        list(centroids.index) == list(range(8))
        and centroids.askPrice.is_monotonic_increasing
    )
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() > 0.95
    assert (
        squared_distances[result.index, result.segment].sum()
        < 0.18 * (scaled_features**2).to_numpy().sum()
    )


def test_segments_handle_constant_features_and_few_vehicles(spark):
    rows = [
        make_listing(vin="a", askPrice=9000.0),
        make_listing(vin="b", askPrice=100.0),
        make_listing(vin="c", askPrice=100.0),
    ]
    result = vehicle_segments(
        listings(spark, [*rows, make_listing(vin=None), make_listing(mileage=0.0)])
    )
    assert_same_rows(result.select("vin", "segment"), [("a", 1), ("b", 0), ("c", 0)])


@pytest.mark.parametrize(("scale", "max_error"), [("sf0.01", 0.4), ("sf0.1", 0.15)])
def test_forecast_has_low_error_on_held_out_months(spark, data_root, scale, max_error):
    result = to_pandas(models.monthly_ad_forecast(spark, f"{data_root}/{scale}"))
    assert (
        result.forecast - result.NumberOfAds
    ).abs().sum() / result.NumberOfAds.sum() < max_error


def test_forecast_does_not_leak_future_data(spark, awkward_folder):
    sightings = Dataset(spark, awkward_folder).sightings()
    history = sightings.where(F.col("firstSeen") <= date(2020, 6, 30))
    assert_same_rows(
        *(monthly_ad_forecast(df).drop("NumberOfAds") for df in (sightings, history))
    )


def test_forecast_applies_seasonality_and_yearly_growth(spark):
    monthly_counts = {
        date(2018, 7, 1): 2,
        date(2019, 7, 1): 4,
        date(2019, 6, 1): 1,
        date(2020, 6, 1): 2,
        date(2020, 7, 1): 3,
    }
    rows = [
        make_listing(firstSeen=day)
        for day, count in monthly_counts.items()
        for _ in range(count)
    ]
    rows.append(make_listing(brandName="Newcomer", firstSeen=date(2020, 7, 1)))
    assert_same_rows(
        monthly_ad_forecast(listings(spark, rows), horizon=1),
        [("Acme", date(2020, 7, 1), 3, 8.0)],
    )


def test_forecast_weights_all_prior_years_by_recency(spark):
    """Each year has 256 ads, and the three Julys have weights 1, 2 and 4, so their geometric mean is 128 ** (1/7) = 2."""
    july_counts = {
        date(1970, 7, 1): 50,
        date(2017, 7, 1): 128,
        date(2018, 7, 1): 1,
        date(2019, 7, 1): 1,
    }
    monthly_counts = july_counts | {
        date(2018, 6, 1): 128,
        date(2019, 6, 1): 255,
        date(2020, 6, 1): 255,
    }
    rows = [
        make_listing(firstSeen=day)
        for day, count in monthly_counts.items()
        for _ in range(count)
    ]
    assert_same_rows(
        monthly_ad_forecast(listings(spark, rows), horizon=1),
        [("Acme", date(2020, 7, 1), 0, 2.0)],
    )


def test_ad_price_model_distinguishes_model_names_with_same_first_word(spark):
    prices = {"grand tour": 40_000, "grand mini": 8_000, "grand mini sport": 16_000}
    rows = [
        make_message(n, model=model, price=price)
        for n, (model, price) in enumerate([*prices.items()] * 100)
    ]
    ads = decode_us_ads(messages(spark, rows))
    estimates = estimate_ad_prices(fit_ad_price_model(ads, buckets=4096), ads).select(
        "model", "fair_price"
    )
    assert dict(estimates.collect()) == pytest.approx(prices, rel=0.05)
