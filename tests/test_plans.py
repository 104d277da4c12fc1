"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup
from forecourt.operators.listings import dedupe_listings
from forecourt.operators.messages import decode_us_ads
from forecourt.plans.catalog import all_queries
from forecourt.plans.dataset import Dataset
from forecourt.reports import price_curves, sales, vehicles
from forecourt.workspace import materialize
from tests.builders import settings

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def get_final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


@pytest.fixture(autouse=True)
def full_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


@pytest.fixture(scope="module")
def clean_table(spark, sample_folder):
    return materialize(Dataset(spark, sample_folder).sightings(), "clean")


def test_duplicates_are_dropped_before_the_shuffle(clean_table):
    pre_shuffle_plan = get_final_plan(dedupe_listings(clean_table)).split(
        "Exchange hashpartitioning(vin"
    )[1]
    assert re.search(r"WindowGroupLimit .* 1, Partial", pre_shuffle_plan)


def test_lookup_uses_skew_join_after_aggregation_or_join_on_same_key(spark):
    key = F.when(F.col("id") % 3 != 0, F.col("id")).alias("key")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        key, F.sha2(F.hex("id"), 256)
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        counts = skewed_df.groupBy("key").count()
        for lookup_df in (counts, lookup(counts, counts.toDF("key", "again"), ["key"])):
            assert "skew=true" in get_final_plan(
                lookup(skewed_df, lookup_df, ["key"], "left")
            )


def test_clean_table_scan_uses_predicate_pushdown_and_column_pruning(clean_table):
    plan = get_final_plan(
        sales.time_to_sell(dedupe_listings(clean_table, upto="lastSeen"))
    )
    assert "GreaterThanOrEqual(firstSeen,2018-01-01)" in plan
    assert "struct<vin:string,firstSeen:date,lastSeen:date>" in plan
    assert "LessThan(askPrice,500000.0)" in get_final_plan(
        price_curves.aggregate_price_totals(clean_table)
    )
    vin = vehicles.vehicle_history(dedupe_listings(clean_table)).first().vin
    assert f"EqualTo(vin,{vin})" in get_final_plan(
        vehicles.vehicle_history(dedupe_listings(clean_table), vin)
    )


def test_messages_are_parsed_once_with_multiple_filters(spark, sample_folder):
    ads = decode_us_ads(Dataset(spark, sample_folder).messages()).filter(
        "price > 0 AND state = 'ca' AND id IS NOT NULL"
    )
    assert get_final_plan(ads).count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "vehicle_history",
        "overlapping_listings",
        "price_outliers",
        "top_brand_count_match",
    ],
)
def test_reports_that_reuse_listings_scan_them_once(spark, sample_folder, name):
    plan = get_final_plan(all_queries()[name](spark, sample_folder))
    assert plan.count("FileScan") == 1
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", ["plausible_mileage", "decode_us_ads"])
def test_row_level_queries_do_not_shuffle(spark, sample_folder, name):
    assert "Exchange" not in get_final_plan(all_queries()[name](spark, sample_folder))
