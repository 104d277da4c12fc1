"""Test report edge cases, parameters and row order against hand-calculated results."""

import random
from datetime import date, timedelta

from forecourt.operators.listings import dedupe_listings
from forecourt.operators.messages import decode_us_ads
from forecourt.reports import (
    alerts,
    live,
    price_curves,
    price_rivals,
    sales,
    vehicles,
    volumes,
)
from tests.builders import (
    START,
    make_df,
    make_listing,
    listings,
    make_message,
    messages,
    settings,
)
from tests.compare import assert_same_rows, collect_rows
from tests.costs import measured

MIDNIGHT = START.replace(tzinfo=None)


def curves(spark, rows, per_model=True):
    return price_curves.build_price_curves(
        price_curves.aggregate_price_totals(listings(spark, rows)), per_model
    )


def test_listings_are_deduplicated_before_filtering(spark):
    sightings = listings(
        spark, [make_listing(), make_listing(lastSeen=date(2019, 4, 1), msrp=0.0)]
    )
    assert collect_rows(sales.msrp_discount(dedupe_listings(sightings))) == [(None,)]


def test_time_to_sell_rounds_half_away_from_zero(spark):
    durations = {2018: (2, 3), 2019: (-2, -3), 2020: (4,)}
    rows = [
        make_listing(firstSeen=date(y, 1, 1), lastSeen=date(y, 1, 1) + timedelta(n))
        for y in durations
        for n in durations[y]
    ]
    assert_same_rows(
        sales.time_to_sell(listings(spark, rows), years=(2018, 2019)),
        [(2018, 3.0), (2019, -3.0)],
    )


def test_price_and_year_limits_are_exclusive(spark):
    rows = [
        make_listing(askPrice=0.0),
        make_listing(askPrice=500000.0),
        make_listing(vf_ModelYear=2021),
        make_listing(askPrice=None),
    ]
    assert curves(spark, rows).isEmpty()


def test_price_diff_crosses_models_only_when_per_model_is_false(spark):
    points = [("A", 2019, 100.0), ("A", 2020, 150.0), ("B", 2018, 40.0)]
    rows = [
        make_listing(modelName=model, vf_ModelYear=year, askPrice=price)
        for model, year, price in points
    ]
    for per_model, expected_diffs in (
        (True, [None, -50.0, None]),
        (False, [110.0, -50.0, None]),
    ):
        sorted_df = price_curves.sort_by_newest_year(curves(spark, rows, per_model))
        assert [row.PriceDiff for row in sorted_df.collect()] == expected_diffs


def test_depreciation_phases_exclude_newest_year_and_support_brand_filter(spark):
    prices = [100.0, 90.0, 80.0, 70.0, 60.0, 58.0, 55.0]
    rows = [
        make_listing(vf_ModelYear=2020 - age, askPrice=price)
        for age, price in enumerate(prices)
    ]
    age_curve = price_curves.model_age_curve(
        curves(spark, [*rows, make_listing(brandName="Other")]), brand="Acme"
    )
    assert collect_rows(price_curves.depreciation_phases(age_curve)) == [(-10.0, -3.0)]


def test_monthly_counts_use_inclusive_bounds_and_sort_by_count_descending(spark):
    days = [
        date(2018, 5, 31),
        date(2018, 6, 1),
        date(2020, 6, 30),
        date(2020, 6, 30),
        date(2020, 7, 1),
        None,
    ]
    monthly_counts = volumes.monthly_ad_counts(
        listings(spark, [make_listing(firstSeen=day) for day in days])
    )
    assert collect_rows(volumes.sort_by_busiest_month(monthly_counts)) == [
        (2020, 6, 2, "2020-6"),
        (2018, 6, 1, "2018-6"),
    ]


def test_matching_on_count_alone_includes_non_top_brand(spark):
    counts = [
        ("A", date(2019, 1, 1), 3),
        ("B", date(2019, 1, 1), 2),
        ("C", date(2020, 1, 1), 2),
        ("D", None, 1),
    ]
    cars = listings(
        spark,
        [
            make_listing(brandName=brand, firstSeen=day)
            for brand, day, n in counts
            for _ in range(n)
        ],
    )
    top_brands = [("C", 2020, 2), ("A", 2019, 3), ("D", None, 1)]
    assert collect_rows(volumes.top_brand_per_year(cars)) == top_brands
    assert collect_rows(volumes.top_brand_per_year(cars, same_year=False)) == [
        ("B", 2020, 2),
        *top_brands,
    ]


def test_history_defaults_to_most_listed_non_null_vin(spark):
    vins = [None, None, None, "b", "b", "a", "a", "c"]
    listings_df = listings(
        spark,
        [
            make_listing(vin=vin, firstSeen=date(2019, 1, day))
            for day, vin in enumerate(vins, 1)
        ],
    )
    assert collect_rows(vehicles.relisting_counts(listings_df)) == [
        (None, 3),
        ("a", 2),
        ("b", 2),
        ("c", 1),
    ]
    assert collect_rows(vehicles.vehicle_history(listings_df).select("vin")) == [
        ("a",),
        ("a",),
    ]
    assert collect_rows(vehicles.vehicle_history(listings_df, "c").select("vin")) == [
        ("c",)
    ]


def test_mileage_is_sorted_by_model_year_descending(spark):
    cars = listings(
        spark, [make_listing(vf_ModelYear=year) for year in (2015, 2021, 2020, None)]
    )
    assert collect_rows(vehicles.mileage_by_model_year(cars)) == [
        (2020, 30000.0),
        (2015, 30000.0),
    ]


def test_extra_births_columns_are_preserved(spark):
    cars = listings(spark, [make_listing(vf_Seats=seats) for seats in (5, 5, 4, None)])
    births = make_df(
        spark,
        "Year string, NumOfChildren string, Note string",
        [(" 2019", "7.0", "x"), ("2019", "8,000", "y")],
    )
    assert collect_rows(vehicles.seats_vs_births(cars, births)) == [
        (2019, 4.67, 7.0, "x")
    ]


def test_comparables_exclude_self_match_when_mileages_tie(spark):
    candidates = [make_listing(vin=f"v{n:02}") for n in range(50)]
    result = price_rivals.comparable_vehicles(
        listings(spark, [candidates[1]]), listings(spark, candidates), k=3
    )
    assert_same_rows(
        result.select("place", "ComparableVin"), [(1, "v00"), (2, "v02"), (3, "v03")]
    )


def test_message_on_window_boundary_falls_in_next_window(spark):
    counts = live.state_counts(
        decode_us_ads(messages(spark, [make_message(0, 30, state="ca")]), ["state"])
    )
    assert_same_rows(
        counts.select("window.start"),
        [(MIDNIGHT,), (MIDNIGHT + timedelta(seconds=30),)],
    )


def test_running_mileage_keeps_empty_year_and_drops_null_year(spark):
    rows = [
        make_message(0, year="", odometer=10),
        make_message(1, odometer=20),
        make_message(2, year=2015),
        make_message(3, year=2015.0),
    ]
    mileage_by_year = live.running_mileage_by_year(decode_us_ads(messages(spark, rows)))
    assert_same_rows(mileage_by_year, [("", 10.0), ("2015", None), ("2015.0", None)])


def test_session_gap_is_inclusive(spark):
    rows = [
        make_message(offset, seconds, region="ash")
        for offset, seconds in enumerate([0, 60, 120, 180.001, 181])
    ]
    sessions = live.sessionize_region_activity(
        live.region_activity(decode_us_ads(messages(spark, rows), ["region"])),
        min_ads=3,
    )
    assert collect_rows(sessions) == [
        ("ash", MIDNIGHT, MIDNIGHT + timedelta(seconds=120), 3)
    ]


def test_skewed_vin_across_buckets_emits_each_cross_state_pair_once(spark):
    rng = random.Random(0)
    events = [
        (
            n,
            rng.choice([0, 1, 1, 599, 600, 601, 1300]),
            rng.choice(["ca", "ca", "tx", "ny"]),
        )
        for n in range(1000)
    ]
    expected = [
        (a, b)
        for a, time_a, state_a in events
        for b, time_b, state_b in events[950:]
        if a < b and state_a != state_b and abs(time_a - time_b) <= 600
    ]
    rows = [
        (offset, START + timedelta(seconds=seconds), "hot", state)
        for offset, seconds, state in events
    ]
    schema = "msg_offset bigint, timestamp timestamp, VIN string, state string"
    batch_df = make_df(spark, schema, rows[950:])
    history_df = make_df(spark, schema, rows[:950])
    pairs = alerts.find_cross_state_pairs(batch_df, history_df, timedelta(minutes=10))
    assert_same_rows(pairs.select("offset_a", "offset_b"), expected)


def test_subtotals_do_not_duplicate_vehicles_in_memory_per_grouping_set(spark):
    def measure_memory(count):
        vins = spark.range(count, numPartitions=1).selectExpr(
            "sha2(string(id), 256) AS vin"
        )
        listings_df = vins.crossJoin(
            listings(spark, [make_listing()]).drop("vin").hint("broadcast")
        )
        with settings(spark, {"spark.sql.shuffle.partitions": "1"}), measured(
            spark
        ) as metrics:
            totals = volumes.dashboard_subtotals(listings_df).collect()
        assert [(row.Listings, row.Vehicles) for row in totals] == [(count, count)] * 8
        return metrics.memory

    num_vehicles, max_bytes_per_vehicle = 300_000, 400
    assert (
        measure_memory(num_vehicles) - measure_memory(10)
        < num_vehicles * max_bytes_per_vehicle
    )
