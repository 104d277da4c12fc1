import random
from datetime import date, timedelta
from statistics import fmean

import pytest

from forecourt.operators.messages import get_latest_us_ads
from forecourt.plans.ads import link_trade_ads
from forecourt.plans.dataset import Dataset
from forecourt.reports.linkage import link_ads_to_listings
from tests.awkward import RAW_SCHEMA
from tests.builders import make_df, make_listing, make_message, messages
from tests.compare import assert_same_rows
from tests.costs import measured


def make_raw_record(**overrides):
    values = {"color": "Gray", "vf_FuelType": "Gasoline", **make_listing(), **overrides}
    return {
        name: None if value is None else str(value) for name, value in values.items()
    }


def make_ad_message(ad_id, **overrides):
    defaults = {
        "manufacturer": "acme",
        "model": "corolla",
        "year": 2016,
        "fuel": "gas",
        "paint_color": "grey",
        "price": 9000,
    }
    return make_message(
        ad_id, **{"id": ad_id, "posting_date": "2021-04-01", **defaults, **overrides}
    )


def test_links_match_brute_force(spark):
    rng = random.Random(0)

    def random_date():
        return date(2020, 1, 1) + timedelta(rng.randrange(-3, 40))

    mileages = (rng.choice([5000, rng.randrange(1, 200) * 500]) for _ in range(200))
    cars = [
        (miles, random_date(), f"v{n:03}", rng.choice(["red", "blue", ""]))
        for n, miles in enumerate(mileages)
    ]
    ads = [
        (
            n,
            rng.choice(["red", "blue", "green", ""]),
            rng.randrange(1, 220) * 500,
            random_date(),
        )
        for n in range(400)
    ]
    expected = []
    for ad_id, color, odometer, posting_date in ads:
        max_mileage = odometer if odometer % 1000 else odometer + 500
        candidates = [
            car
            for car in cars
            if color in ("", car[3])
            and 0 <= max_mileage - car[0] <= 3000
            and car[1] <= posting_date
        ]
        if candidates:
            expected.append(
                (
                    ad_id,
                    max(candidates)[2],
                    float(odometer - max(candidates)[0]),
                    len(candidates),
                )
            )

    links = link_ads_to_listings(
        messages(
            spark,
            [
                make_ad_message(n, paint_color=color, odometer=miles, posting_date=day)
                for n, color, miles, day in ads
            ],
        ),
        make_df(
            spark,
            RAW_SCHEMA,
            [
                make_raw_record(
                    vin=vin, color=color.title(), mileage=miles, firstSeen=day
                )
                for miles, day, vin, color in cars
            ],
        ),
    )
    assert_same_rows(links.select("id", "vin", "miles_since", "candidates"), expected)


@pytest.mark.parametrize("true_share", [0.0, 0.5])
def test_link_confidence_is_calibrated(spark, true_share):
    rng = random.Random(1)

    def random_car():
        return (
            rng.randrange(1990, 2020),
            rng.choice(["red", "blue", "white"]),
            rng.randrange(1, 200_000),
        )

    cars = [random_car() for _ in range(3000)]
    ads = [
        (
            (year, color, miles + rng.randrange(3000))
            if rng.random() < true_share
            else random_car()
        )
        for year, color, miles in cars[:2000]
    ]
    dealer_rows = [
        make_raw_record(vin=n, vf_ModelYear=year, color=color, mileage=m)
        for n, (year, color, m) in enumerate(cars)
    ]
    ad_rows = [
        make_ad_message(n, year=year, paint_color=color, odometer=m)
        for n, (year, color, m) in enumerate(ads)
    ]
    links = link_ads_to_listings(
        messages(spark, ad_rows), make_df(spark, RAW_SCHEMA, dealer_rows)
    ).collect()
    assert len(links) > 500
    true_match_rate = fmean(link.vin == str(link.id) for link in links)
    assert fmean(link.confidence for link in links) == pytest.approx(
        true_match_rate, abs=0.08
    )
    accepted_link_labels = [link.vin == str(link.id) for link in links if link.is_link]
    assert (
        fmean(accepted_link_labels) > max(0.5, true_match_rate)
        if true_share
        else not accepted_link_labels
    )


def test_linkage_tolerates_spelling_variants_but_requires_earlier_listing(spark):
    cars = [
        make_raw_record(vin="resold", mileage=10000, firstSeen=date(2018, 1, 1)),
        make_raw_record(vin="resold", mileage=30000, dealerId="last"),
        make_raw_record(vin="listed later", mileage=50000, firstSeen=date(2021, 5, 1)),
        make_raw_record(vin=None, mileage=70000),
        make_raw_record(vin="unpainted", mileage=90000, color=None),
    ]
    ads = [
        make_ad_message(
            1, odometer=30100, manufacturer=" ACME", model="Corola LE", year="2016.0"
        )
    ]
    ads += [
        make_ad_message(miles, odometer=miles) for miles in (10000, 29999, 50000, 70000)
    ]
    ads += [
        make_ad_message(2, odometer=90000, paint_color=""),
        make_ad_message(3, odometer=""),
    ]
    links = link_ads_to_listings(messages(spark, ads), make_df(spark, RAW_SCHEMA, cars))
    expected = [
        (1, "resold", "last", 15000.0, 9000.0),
        (2, "unpainted", "1", 15000.0, 9000.0),
    ]
    assert_same_rows(
        links.select("id", "vin", "dealerId", "dealer_price", "ad_price"), expected
    )


def test_excludes_candidates_listed_after_posting_date(spark):
    cars = [
        make_raw_record(vin="eligible", mileage=30000),
        make_raw_record(vin="later", mileage=30050, firstSeen=date(2021, 4, 2)),
    ]
    ads = [
        make_ad_message(1, odometer=30100),
        make_ad_message(2, odometer=30100, posting_date="2021-04-02"),
        make_ad_message(3, odometer=30000, paint_color=""),
    ]
    links = link_ads_to_listings(messages(spark, ads), make_df(spark, RAW_SCHEMA, cars))
    assert_same_rows(
        links.select("id", "vin", "candidates"),
        [(1, "eligible", 1), (2, "later", 2), (3, "eligible", 1)],
    )


def test_matches_latest_listing_as_of_posting_date(spark):
    start_dates = [date(2020, 1, day) for day in (3, 4, 11, 29)]
    posting_dates = [date(2020, 1, 1) + timedelta(n) for n in range(25)]
    ads = [
        make_ad_message(n, odometer=30001, posting_date=day)
        for n, day in enumerate([*posting_dates, ""])
    ]
    links = link_ads_to_listings(
        messages(spark, ads),
        make_df(
            spark, RAW_SCHEMA, [make_raw_record(firstSeen=day) for day in start_dates]
        ),
    )
    expected = [
        (day, max(start for start in start_dates if start <= day), 1)
        for day in posting_dates[2:]
    ]
    assert_same_rows(
        links.select("posting_date", "firstSeen", "candidates"),
        [*expected, (None, start_dates[-1], 1)],
    )


def test_shuffle_size_does_not_grow_with_date_range(spark):
    def count_shuffled_rows(num_days):
        start_dates = [date(2015, 1, 1) + timedelta(n % num_days) for n in range(2000)]
        cars = [
            make_raw_record(vin=n, mileage=10 * n + 1, firstSeen=day)
            for n, day in enumerate(start_dates)
        ]
        ads = [
            make_ad_message(n, odometer=10 * n + 2, posting_date=day)
            for n, day in enumerate(start_dates)
        ]
        with measured(spark) as metrics:
            links = link_ads_to_listings(
                messages(spark, ads), make_df(spark, RAW_SCHEMA, cars)
            ).collect()
        assert sorted((link.id, link.vin) for link in links) == [
            (n, str(n)) for n in range(2000)
        ]
        return metrics.shuffled_rows

    assert count_shuffled_rows(num_days=2000) < 1.1 * count_shuffled_rows(num_days=2)


def test_listings_are_shuffled_once_by_vehicle_and_once_by_mileage(spark):
    cars = [make_raw_record(vin=n, mileage=n + 1) for n in range(5000)]
    with measured(spark) as metrics:
        links = link_ads_to_listings(
            messages(spark, [make_ad_message(1, odometer=101)]),
            make_df(spark, RAW_SCHEMA, cars),
        ).collect()
    assert [(link.vin, link.candidates) for link in links] == [("100", 101)]
    assert metrics.shuffled_rows < 2.1 * len(cars)


def test_skewed_vin_is_deduplicated_before_shuffle(spark):
    hot_key_rows = [
        make_raw_record(
            vin="crowded",
            firstSeen=date(2019, 1, first),
            lastSeen=date(2019, 2, last),
            mileage=30000 - first - last,
        )
        for first in (1, 2)
        for last in (1, 2, 3)
    ]
    cars = make_df(
        spark,
        RAW_SCHEMA,
        [*hot_key_rows * 10_000, make_raw_record(vin="rare", mileage=29000)],
    )
    with measured(spark) as metrics:
        links = link_ads_to_listings(
            messages(spark, [make_ad_message(1, odometer=30001)]), cars
        ).collect()
    actual = [
        (link.vin, link.firstSeen, link.lastSeen, link.candidates) for link in links
    ]
    assert actual == [("crowded", date(2019, 1, 2), date(2019, 2, 3), 2)]
    assert metrics.shuffled_rows < 2000


def test_trade_ad_link_precision_and_recall_against_held_out_stock_numbers(
    spark, sample_folder
):
    dataset = Dataset(spark, sample_folder)
    join_keys = ["dealerId", "stockNum"]
    labeled_ads = get_latest_us_ads(dataset.trade_messages(), join_keys).filter(
        "stockNum <> ''"
    )
    true_links = set(
        labeled_ads.join(spark.read.parquet(dataset.path("dealer_listings")), join_keys)
        .select("id", "vin")
        .collect()
    )
    predicted = set(
        link_trade_ads(spark, sample_folder)
        .filter("is_link")
        .join(labeled_ads, "id")
        .select("id", "vin")
        .collect()
    )
    assert len(predicted & true_links) > 0.9 * len(predicted) and len(
        predicted & true_links
    ) > 0.6 * len({ad_id for ad_id, _ in true_links})
