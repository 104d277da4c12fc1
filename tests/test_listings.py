import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from forecourt.operators.listings import (
    clean_listings,
    dedupe_listings,
    dedupe_vehicles,
    get_listing_upserts,
    plausible_mileage,
)
from forecourt.plans.dataset import Dataset
from forecourt.schemas import LISTING_COLUMNS
from tests.builders import make_listing, listings
from tests.compare import assert_same_rows


def test_clean_listings_is_idempotent(spark, awkward_folder):
    clean_df = Dataset(spark, awkward_folder).sightings()
    string_df = clean_df.select(
        [F.col(name).cast("string") for name in LISTING_COLUMNS]
    )
    assert_same_rows(clean_listings(string_df), clean_df)


def test_dedupe_keeps_entire_latest_record_with_nulls_last(spark):
    expected = make_listing(lastSeen=date(2019, 4, 1), msrp=5.0, askPrice=None)
    rows = [
        expected,
        make_listing(lastSeen=None, msrp=1.0),
        make_listing(msrp=1.0),
        make_listing(lastSeen=date(2019, 4, 1), msrp=None),
        make_listing(lastSeen=date(2019, 4, 1), msrp=6.0, askPrice=1.0),
    ] * 3
    random.Random(0).shuffle(rows)
    for num_partitions in (1, 7):
        assert_same_rows(
            dedupe_listings(listings(spark, rows).repartition(num_partitions)),
            [expected.values()],
        )


@pytest.mark.parametrize("dedupe", [dedupe_listings, dedupe_vehicles])
@pytest.mark.parametrize("upto", ["firstSeen", "lastSeen", "askPrice", "brandName"])
def test_pruning_trailing_columns_preserves_dedupe_result(
    spark, awkward_folder, dedupe, upto
):
    sightings = Dataset(spark, awkward_folder).sightings()
    pruned_df = dedupe(sightings, upto)
    assert pruned_df.columns[-1] == upto
    assert_same_rows(pruned_df, dedupe(sightings).select(pruned_df.columns))


def test_only_new_cars_may_have_zero_or_null_mileage(spark):
    rows = [
        make_listing(mileage=miles, isNew=is_new)
        for miles in (0.0, None, -5.0)
        for is_new in (True, False, None)
    ]
    valid_df = plausible_mileage(listings(spark, rows)).select("mileage", "isNew")
    assert_same_rows(
        valid_df, [(0.0, True), (None, True), (-5.0, True), (-5.0, False), (-5.0, None)]
    )


def test_upsert_ignores_stale_rows_and_matches_null_keys(spark):
    target_rows = [
        make_listing(vin=vin)
        for vin in ("stale", "undated", "same", "corrected", "absent", None)
    ]
    source_rows = [
        make_listing(vin="stale", lastSeen=date(2019, 3, 2), askPrice=1.0),
        make_listing(vin="undated", lastSeen=None, askPrice=1.0),
        make_listing(vin="same"),
        make_listing(vin="corrected", askPrice=None),
        make_listing(vin=None, lastSeen=date(2019, 5, 1), askPrice=2.0),
        make_listing(vin="new", askPrice=3.0),
    ]
    upserts = get_listing_upserts(
        listings(spark, target_rows), listings(spark, source_rows)
    )
    expected = [
        ("corrected", None, "updated"),
        (None, 2.0, "updated"),
        ("new", 3.0, "inserted"),
    ]
    assert_same_rows(upserts.select("vin", "askPrice", "action"), expected)
