"""Query tests that compare results on small synthetic inputs with hand-calculated values."""

from datetime import date, timedelta

import pytest

from forecourt.plans.catalog import all_queries
from forecourt.schemas import EXPORT_LINE_SCHEMA, MESSAGE_SCHEMA
from tests.awkward import RAW_SCHEMA
from tests.builders import (
    make_listing,
    make_message,
    make_us_csv_line,
    make_valid_vin,
    write_parquet,
)
from tests.compare import assert_same_rows


def day(day_number):
    """Return the date for a day number, where day 1 is 2019-03-01."""
    return date(2019, 2, 28) + timedelta(day_number)


def make_seen_listing(vin, first_day, last_day, **overrides):
    return make_listing(
        vin=vin,
        firstSeen=first_day and day(first_day),
        lastSeen=last_day and day(last_day),
        **overrides,
    )


def make_priced_listings(prices, **overrides):
    """Build one listing per price, deriving each VIN from its index and the override values."""
    return [
        make_listing(
            vin=f"{i}{''.join(map(str, overrides.values()))}",
            askPrice=price,
            **overrides,
        )
        for i, price in enumerate(prices)
    ]


@pytest.fixture
def query(spark, tmp_path, request):
    """Return a runner for the catalog query whose name matches the test name without its `test_` prefix."""

    def run_query(listings=(), us=(), eu=(), lines=(), updates=()):
        for table, rows in (
            ("dealer_listings", listings),
            ("listing_updates", updates),
        ):
            raw_rows = [
                {
                    name: None if value is None else str(value)
                    for name, value in row.items()
                }
                for row in rows
            ]
            write_parquet(tmp_path / f"{table}.parquet", RAW_SCHEMA, raw_rows)
        for market, ads in (("us", us), ("eu", eu)):
            messages = [make_message(offset, **ad) for offset, ad in enumerate(ads)]
            write_parquet(
                tmp_path / f"{market}_ad_messages.parquet", MESSAGE_SCHEMA, messages
            )
        numbered_lines = [
            (line_id, "ads.csv", line) for line_id, line in enumerate(lines)
        ]
        write_parquet(
            tmp_path / "us_ad_lines.parquet", EXPORT_LINE_SCHEMA, numbered_lines
        )
        return all_queries()[request.node.name.removeprefix("test_")](
            spark, str(tmp_path)
        )

    return run_query


def test_listing_conversion_audit(query):
    result = query(
        [
            *make_priced_listings(
                ["\u00a05 ", "call", "call", "$9", "$9", "x", "\u00a0", None]
            ),
            make_listing(vin=""),
        ]
    )
    assert result.count() == 12
    assert_same_rows(
        result.filter("column_name IN ('askPrice', 'vin')"),
        [("askPrice", 2, 5, 2, "$9"), ("vin", 8, 0, 1, None)],
    )


def test_conflicting_vehicles(query):
    consistent = [
        make_seen_listing("same", 1, 2),
        make_seen_listing("same", 3, 4, brandName=" ACME"),
        make_seen_listing("same", 5, 6, modelName=None),
    ]
    conflicting = [
        make_seen_listing("mixed", 1, 2),
        make_seen_listing("mixed", 3, 4),
        make_seen_listing("mixed", 5, 6, vf_ModelYear=2017),
        make_seen_listing("mixed", 7, 8, modelName="X"),
    ]
    corrected = [
        make_seen_listing("corrected", 1, 2, modelName="X"),
        make_seen_listing("corrected", 1, 3),
        make_seen_listing("corrected", 5, 6),
    ]
    assert_same_rows(
        query([*consistent, *conflicting, *corrected]), [("mixed", 4, 3, 0.5)]
    )


def test_delivery_drift(query):
    result = query(
        make_priced_listings([1024, 2047, 2048, None]),
        updates=make_priced_listings([2048, 0]),
    )
    assert_same_rows(result.filter("Drift > 0"), [("askPrice", 0.75, "below 1", 0.5)])


def test_sell_time_survival(query):
    sold_listings = [
        make_seen_listing("a", 1, 1),
        make_seen_listing("b", 1, 6),
        make_seen_listing("c", 2, 7),
        make_seen_listing("d", 1, 10),
    ]
    edge_cases = [
        make_seen_listing("open", 15, 20),
        make_seen_listing("reversed", 30, 25),
        make_seen_listing("undated", 1, None),
        make_seen_listing("e", 1, 40, brandName=None),
    ]
    assert_same_rows(
        query(sold_listings + edge_cases),
        [("Acme", 0, 5, 1, 0.8), ("Acme", 5, 4, 2, 0.4), ("Acme", 9, 1, 1, 0.0)],
    )


def test_listing_price_changes(query):
    price_history = [
        (2, 100),
        (3, 100),
        (5, 80),
        (6, 0),
        (9, 100),
        (9, 100),
        (9, 50),
        (None, 7),
    ]
    rows = [
        *(
            make_seen_listing("a", 1, last_day, askPrice=price)
            for last_day, price in price_history
        ),
        make_seen_listing("a", 20, 21, askPrice=10),
    ]
    expected_changes = [
        (day(5), 100.0, 80.0, 2, -20.0),
        (day(9), 80.0, 100.0, 4, 25.0),
        (day(9), 100.0, 50.0, 0, -50.0),
    ]
    assert_same_rows(
        query(rows), [("a", day(1), *change) for change in expected_changes]
    )


def test_days_of_supply(query):
    rows = [
        make_seen_listing("a", 1, 31),
        make_seen_listing("b", 5, 62),
        make_seen_listing("c", 31, 93),
        make_seen_listing("d", 160, 160),
        make_seen_listing("e", 1, None),
    ]
    expected = [
        (3, 1, 2, 62.0),
        (4, 0, 2, None),
        (5, 1, 1, 31.0),
        (6, 1, 0, 0.0),
        (8, 1, 0, 0.0),
    ]
    assert_same_rows(
        query(rows),
        [
            ("Acme", "Corolla", date(2019, month, 1), *metrics)
            for month, *metrics in expected
        ],
    )


def test_odometer_rollbacks(query):
    rows = [
        make_seen_listing("a", n, n, mileage=miles)
        for n, miles in enumerate([500, 500, 300, 0, None, 400, 600], 1)
    ]
    result = query(
        [
            *rows,
            make_seen_listing("a", 8, 8, mileage=0, isNew=True),
            make_seen_listing("a", None, 9, mileage=1),
        ]
    )
    expected = [
        (3, 300.0, 500.0, 200.0),
        (6, 400.0, 500.0, 100.0),
        (8, 0.0, 600.0, 600.0),
    ]
    assert_same_rows(
        result,
        [("a", day(first_day), "1", *metrics) for first_day, *metrics in expected],
    )


def test_relisting_changes(query):
    rows = [
        make_seen_listing("a", 1, 4),
        make_seen_listing("a", 1, 10),
        make_seen_listing("a", 8, None, dealerId="2", askPrice=0),
        make_seen_listing("a", 20, 21, mileage=None),
    ]
    expected = [
        ("a", day(8), "2", day(1), "1", -2, -15000.0, 0.0),
        ("a", day(20), "1", day(8), "2", None, 15000.0, None),
    ]
    assert_same_rows(
        query(
            [
                *rows,
                make_seen_listing("A", 30, 31),
                make_seen_listing(None, 1, 2),
                make_seen_listing(None, 3, 4),
            ]
        ),
        expected,
    )


def test_vehicle_market_spells(query):
    rows = [
        make_seen_listing("a", 1, 10),
        make_seen_listing("a", 2, 3, dealerId="2"),
        make_seen_listing("a", 11, 12, dealerId=None),
        make_seen_listing("a", 14, 14, dealerId=None),
    ]
    assert_same_rows(
        query([*rows, make_seen_listing("a", 13, 12)]),
        [("a", day(1), day(12), 3, 2), ("a", day(14), day(14), 1, 0)],
    )


def test_overlapping_listings(query):
    rows = [
        make_seen_listing("a", 1, 10),
        make_seen_listing("a", 3, 5, dealerId="2", askPrice=14000),
        make_seen_listing("a", 10, 10, dealerId="3", askPrice=None),
    ]
    unmatched_rows = [
        make_seen_listing("a", 7, 8),
        make_seen_listing("a", 11, 12, dealerId="4"),
        make_seen_listing("a", 2, 9, dealerId=None),
    ]
    expected = [
        ("a", day(1), day(3), "1", "2", 3, -1000.0),
        ("a", day(1), day(10), "1", "3", 1, None),
    ]
    assert_same_rows(query(rows + unmatched_rows), expected)


def test_depreciation_by_model(query):
    price_by_year = {
        2021: 5000,
        2020: 1000,
        2019: 900,
        2018: 800,
        2016: 700,
        2015: 598,
        2014: 548,
    }
    rows = [
        make_listing(vf_ModelYear=year, askPrice=price)
        for year, price in price_by_year.items()
    ] + [make_listing(modelName=None)]
    assert_same_rows(
        query(rows),
        [
            ("Corolla", "Acme", 6, 1000.0, -101.0, -50.0),
            (None, "Acme", 1, 15000.0, None, None),
        ],
    )


def test_listing_price_position(query):
    rows = [
        *make_priced_listings([100, 100, 200, 300, 500000, None]),
        make_listing(vin="3", askPrice=300),
        *make_priced_listings([9], modelName=None),
    ]
    expected = [
        ("0", 100.0, 0.5, 0.0),
        ("1", 100.0, 0.5, 0.0),
        ("2", 200.0, 1.0, 0.5),
        ("3", 300.0, 1.5, 0.75),
    ]
    assert_same_rows(
        query(rows),
        [(vin, day(1), price, 200.0, *metrics) for vin, price, *metrics in expected],
    )


def test_price_outliers(query):
    boundary_rows = make_priced_listings([70, 100, 110, 120, 150], vf_ModelYear=2015)
    result = query(
        [
            *make_priced_listings([70, 100, 104, 118, 122, 900000, 0, None]),
            *boundary_rows,
        ]
    )
    expected = [("0", 70.0, 101.0, 121.0, "low"), ("5", 900000.0, 101.0, 121.0, "high")]
    assert_same_rows(result.select("vin", "askPrice", "Q1", "Q3", "side"), expected)


def test_daily_inventory(query):
    start_date = date(2018, 6, 1)
    end_date = date(2020, 6, 30)
    boundary_rows = [
        make_listing(firstSeen=date(2018, 1, 1), lastSeen=start_date),
        make_listing(firstSeen=end_date, lastSeen=date(2020, 9, 9)),
    ]
    result = query(
        [
            *boundary_rows,
            make_seen_listing("a", 1, 3),
            make_seen_listing("b", 3, 3),
            make_seen_listing("c", 2, 2, brandName=None),
            make_seen_listing("d", 2, None),
        ]
    )
    expected_acme = [
        (start_date, 1, 0, 1),
        (day(1), 1, 1, 0),
        (day(2), 1, 0, 0),
        (day(3), 2, 1, 2),
        (end_date, 1, 1, 0),
    ]
    assert_same_rows(
        result, [(None, day(2), 1, 1, 1), *(("Acme", *row) for row in expected_acme)]
    )


def test_brand_share_trend(query):
    previous_april = date(2018, 4, 1)
    january = date(2019, 1, 1)
    march = date(2019, 3, 1)
    april = date(2019, 4, 1)
    ads = [
        ("A", previous_april),
        ("A", january),
        ("A", day(31)),
        *[("A", april), ("B", april)] * 2,
        ("C", april),
        (None, april),
    ]
    expected = [
        ("A", previous_april, 1, 1.0, 1, 1, 0),
        ("A", january, 1, 1.0, 1, 1, 0),
        ("A", march, 1, 1.0, 1, 2, 0),
        ("A", april, 2, 0.4, 1, 3, 1),
        ("B", april, 2, 0.4, 1, 2, 0),
        ("C", april, 1, 0.2, 3, 1, 0),
    ]
    assert_same_rows(
        query(
            [
                make_listing(brandName=brand, firstSeen=first_seen)
                for brand, first_seen in ads
            ]
        ),
        expected,
    )


def test_dashboard_subtotals(query):
    result = query(
        [
            make_seen_listing("a", 1, 2, askPrice=10),
            make_seen_listing("a", 3, 4, askPrice=30),
            make_seen_listing(None, 1, 2, brandName=None, askPrice=500000),
        ]
    )
    acme = (2, 1, 20.0)
    null_brand = (1, 0, None)
    totals = (3, 1, 20.0)
    expected = [
        (0, 2019, "Acme", False, *acme),
        (0, 2019, None, False, *null_brand),
        (1, 2019, "Acme", None, *acme),
        (1, 2019, None, None, *null_brand),
        (2, 2019, None, False, *totals),
        (3, 2019, None, None, *totals),
        (4, None, "Acme", False, *acme),
        (4, None, None, False, *null_brand),
        (5, None, "Acme", None, *acme),
        (5, None, None, None, *null_brand),
        (6, None, None, False, *totals),
        (7, None, None, None, *totals),
    ]
    assert_same_rows(result, expected)


def test_dealer_scorecard(query):
    rows = [
        make_seen_listing("a", 1, 11),
        make_seen_listing("a", 20, 18, askPrice=10000),
        make_seen_listing("b", 1, 4, msrp=0),
        make_seen_listing(None, 1, 30, askPrice=None),
    ]
    result = query([*rows, make_seen_listing("c", 1, None, dealerId=None, msrp=None)])
    assert_same_rows(
        result, [("1", 4, 2, 10.0, 6.5, 37.5), (None, 1, 1, None, None, None)]
    )


def test_dealer_transfers(query):
    dealer_prices = [
        ("1", 100),
        (None, 5),
        ("2", 130),
        ("2", 500000),
        ("1", 100),
        ("2", 90),
    ]
    rows = [
        make_seen_listing("a", n, n, dealerId=dealer, askPrice=price)
        for n, (dealer, price) in enumerate(dealer_prices, 1)
    ]
    assert_same_rows(query(rows), [("1", "2", 2, 1, 10.0), ("2", "1", 1, 1, None)])


def test_reconcile_export_with_topic(query):
    us_ads = [
        dict(id=1, price=5),
        dict(id=1, price="7.0"),
        dict(id=2, price=9),
        dict(id=2, price=1, seconds=-1),
        dict(id=3),
        dict(id=4),
    ]
    lines = [
        make_us_csv_line(id=1, price=6),
        make_us_csv_line(id=1, price=7),
        make_us_csv_line(id=2),
        make_us_csv_line(id=3),
        make_us_csv_line(id=5, price=2),
        "6,cut",
    ]
    expected = [
        (1, 7.0, 7.0, "same"),
        (2, 9.0, None, "repriced"),
        (3, None, None, "same"),
        (4, None, None, "topic_only"),
        (5, None, 2.0, "export_only"),
    ]
    assert_same_rows(query(us=[*us_ads, dict(price=1)], lines=lines), expected)


def test_vin_failure_reasons(query):
    vins = ["1" * 17, "1" * 17, "1" * 17 + " ", "I" * 17, "1" * 16 + "2"]
    result = query(
        us=[
            *(dict(manufacturer="acme", VIN=vin) for vin in vins),
            dict(manufacturer="", VIN=""),
            {},
        ]
    )
    expected_acme = [
        ("valid", 2, 0.4),
        ("length", 1, 0.2),
        ("character", 1, 0.2),
        ("check_digit", 1, 0.2),
    ]
    assert_same_rows(
        result,
        [
            *(("acme", *row) for row in expected_acme),
            ("", "missing", 1, 1.0),
            (None, "missing", 1, 1.0),
        ],
    )


def test_vin_year_mismatches(query):
    valid_year_vin = make_valid_vin(1, "a")
    invalid_year_vin = make_valid_vin(2, "Z")
    ads = [
        (1, valid_year_vin, 1999),
        (1, valid_year_vin, 2010),
        (2, valid_year_vin, 1979),
        (3, valid_year_vin, "2009.0"),
        (4, invalid_year_vin, 1980),
        (5, valid_year_vin, ""),
    ]
    result = query(us=[dict(id=ad_id, VIN=vin, year=year) for ad_id, vin, year in ads])
    assert_same_rows(
        result,
        [(3, valid_year_vin, 2009, "9", "A"), (4, invalid_year_vin, 1980, "A", "Z")],
    )


def test_dealer_vs_classified_prices(query):
    dealer_listings = [
        *make_priced_listings([100, 200, 200, 900, 500000]),
        *make_priced_listings([1], isNew=None),
        *make_priced_listings([1], vf_ModelYear=2015),
    ]
    ads = [(1, 999), (1, 40), (2, 60), (3, 0)]
    result = query(
        dealer_listings,
        us=[
            dict(id=ad_id, price=price, manufacturer=" ACME", year="2016.0")
            for ad_id, price in ads
        ],
    )
    assert_same_rows(result, [("acme", 2016, 4, 2, 200.0, 50.0, 4.0)])


def test_us_eu_market_comparison(query):
    us_ads = [
        dict(manufacturer="Acme", year=2016, odometer=miles, price=price)
        for miles, price in [(10, 5), (0, 500000), (30, "")]
    ]
    eu_ads = [
        dict(maker="acme ", manufacture_year="2016.0", mileage=1609344, price_eur=7),
        dict(maker="zëta", manufacture_year=2016),
    ]
    result = query(
        us=[*us_ads, dict(manufacturer=" ", year=2016)],
        eu=[*eu_ads, dict(maker="acme")],
    )
    assert_same_rows(
        result,
        [
            ("acme", 2016, 3, 1, 20.0, 1e6, 5.0, 7.0),
            ("zëta", 2016, 0, 1, None, None, None, None),
        ],
    )


def test_depreciation_rate_fit(query):
    included_rows = [
        *make_priced_listings([2000, 8000], vf_ModelYear=2019),
        *make_priced_listings([1000, None], vf_ModelYear=2017),
    ]
    excluded_rows = [
        *make_priced_listings([7], vf_ModelYear=2020),
        *make_priced_listings([7], isNew=True),
        *make_priced_listings([5, 6], modelName="One age"),
    ]
    assert_same_rows(
        query(included_rows + excluded_rows), [("Acme", "Corolla", 3, 4000.0, 0.5)]
    )
