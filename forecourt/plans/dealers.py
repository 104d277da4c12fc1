"""Queries for dealer performance and dealer-to-dealer relationships."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.listings import dedupe_listings
from forecourt.plans.dataset import Dataset
from forecourt.reports import dealers


def dealer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volume, time to sell and discount per dealer."""
    return dealers.dealer_scorecard(Dataset(spark, folder).listings())


def dealer_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize dealer-to-dealer vehicle transfers between listings."""
    return dealers.dealer_transfers(Dataset(spark, folder).listings())


def dealer_trade_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Find networks of dealers that regularly transfer vehicles to each other."""
    sightings = Dataset(spark, folder).sightings()
    return dealers.dealer_trade_networks(
        sightings, dealers.dealer_transfers(dedupe_listings(sightings))
    )


def dealer_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score dealers by their centrality as destinations in the vehicle transfer graph."""
    return dealers.dealer_flow_rank(dealer_transfers(spark, folder))


def approx_shared_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of dealers with largely overlapping inventory."""
    return dealers.shared_inventory(Dataset(spark, folder).sightings())
