"""Tests for the fraud review queue, using synthetic ads that cover genuine cases and every fraud signal."""

import math

import pytest

from forecourt.plans.ads import reviewed_ad_scores
from forecourt.reports.fraud import (
    SIGNAL_WEIGHTS,
    fit_signal_weights,
    suspicious_ad_scores,
    with_latest_verdict,
)
from forecourt.schemas import REVIEW_SCHEMA
from tests.builders import (
    make_df,
    make_listing,
    listings,
    make_message,
    messages,
    make_valid_vin,
)

CASES = [
    ({}, ""),
    ({"price": 0, "odometer": "", "year": "", "model": "unknown"}, ""),
    ({"VIN": ""}, "no_vin"),
    ({"VIN": "0" * 17}, "false_vin"),
    ({"VIN": make_valid_vin(900, "A")}, "vin_of_other_year"),
    ({"price": 2000, "model": "Corola sport"}, "far_below_market"),
    ({"price": 2000, "model": "unknown"}, "far_below_market"),
    ({"price": 2000, "manufacturer": "unknown"}, "far_below_market"),
    ({"price": 1, "year": ""}, "token_price"),
    ({"price": 90000}, "far_above_market"),
    ({"odometer": 150}, "too_few_miles"),
    ({"odometer": 999999}, "too_many_miles"),
    *[({"VIN": make_valid_vin(901)}, "often_reposted")] * 4,
    *[
        ({"VIN": make_valid_vin(902), "state": state}, "vin_in_several_states")
        for state in ("ca", "tx")
    ],
    *[
        ({"VIN": make_valid_vin(903), "state": state}, "")
        for state in ("ca", " CA", "")
    ],
    *[
        ({"VIN": make_valid_vin(904), "manufacturer": make}, "vin_of_other_car")
        for make in ("acme", "other")
    ],
    *[
        ({"image_url": "stock.jpg", "manufacturer": make}, "photo_of_other_car")
        for make in ("acme", "other")
    ],
    (
        {"VIN": "ask me", "price": 1, "odometer": 0},
        "false_vin,token_price,far_below_market,too_few_miles",
    ),
]


def test_reports_each_signal_and_ranks_ads_by_combined_score(spark):
    genuine_ad = {
        "manufacturer": "acme",
        "model": "corolla",
        "year": 2016,
        "price": 14000,
        "odometer": 60000,
        "state": "ca",
    }
    ads = [
        make_message(
            i,
            **{
                "id": i,
                "VIN": make_valid_vin(i),
                "image_url": f"{i}.jpg",
                "posting_date": "2021-04-01",
                **genuine_ad,
                **overrides,
            },
        )
        for i, (overrides, _) in enumerate(CASES)
    ]
    superseded_ad = make_message(100, seconds=-5, id=0, price=1)
    ad_without_id = make_message(101, price=1)
    listings_df = listings(spark, [make_listing()])

    review_queue = suspicious_ad_scores(
        messages(spark, [*ads, superseded_ad, ad_without_id]), listings_df
    ).collect()

    assert sorted((ad.id, ad.reasons) for ad in review_queue) == [
        (i, reasons) for i, (_, reasons) in enumerate(CASES)
    ]
    assert review_queue[0].id == len(CASES) - 1
    assert [ad.score for ad in review_queue] == sorted(
        (ad.score for ad in review_queue), reverse=True
    )
    for ad in review_queue:
        assert ad.score == pytest.approx(
            1
            - math.prod(
                1 - SIGNAL_WEIGHTS[signal] for signal in ad.reasons.split(",") if signal
            )
        )


def test_latest_verdict_ignores_undecided_reviews(spark):
    reviews = [
        (1, 0, "genuine"),
        (2, 0, "fraud"),
        (3, 0, "unsure"),
        (4, 1, None),
        (5, None, "fraud"),
    ]
    assert dict(
        with_latest_verdict(
            spark.range(2), make_df(spark, REVIEW_SCHEMA, reviews)
        ).collect()
    ) == {0: "fraud", 1: None}


def test_fit_recovers_weights_and_keeps_defaults_for_unseen_signals(spark):
    frauds_per_1000 = {
        "": 0,
        "no_vin": 0,
        "false_vin": 500,
        "false_vin,token_price": 900,
        "no_vin,token_price": 800,
    }
    rows = [
        (signals, "fraud" if i < fraud_count else "genuine")
        for signals, fraud_count in frauds_per_1000.items()
        for i in range(1000)
    ]
    fitted_weights = fit_signal_weights(
        make_df(
            spark,
            "reasons string, verdict string",
            [*rows, *[("false_vin", None)] * 500],
        )
    )
    assert fitted_weights == pytest.approx(
        SIGNAL_WEIGHTS | {"no_vin": 0, "false_vin": 0.5, "token_price": 0.8}, abs=0.01
    )


def test_held_out_frauds_rank_above_genuine_ads(spark, data_root):
    holdout_df = reviewed_ad_scores(spark, f"{data_root}/sf0.1").where(
        "held_out AND verdict IS NOT NULL"
    )
    holdout_df = holdout_df.toArrow().to_pandas()
    is_fraud = holdout_df.verdict == "fraud"
    roc_auc = (holdout_df.score.rank()[is_fraud].mean() - (is_fraud.sum() + 1) / 2) / (
        ~is_fraud
    ).sum()
    assert roc_auc > 0.78
