"""Queries for time to sell, discounts and vehicle history."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.dataset import Dataset
from forecourt.reports import sales, vehicles


def time_to_sell(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean days on market of listings by posting year."""
    return sales.time_to_sell(Dataset(spark, folder).listings(upto="lastSeen"))


def msrp_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean percentage discount of dealer asking prices from MSRP."""
    return sales.msrp_discount(Dataset(spark, folder).listings(upto="askPrice"))


def sell_time_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a survival curve per brand: the share of listings still unsold by days on market."""
    return sales.sell_time_survival(Dataset(spark, folder).listings(upto="brandName"))


def listing_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every price change made while a listing was active."""
    return sales.listing_price_changes(Dataset(spark, folder).sightings())


def days_of_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days of inventory supply per model and month, at that month's sales rate."""
    return sales.days_of_supply(Dataset(spark, folder).listings(upto="modelName"))


def relisting_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each vehicle's listings that have a valid MSRP and mileage."""
    return vehicles.relisting_counts(Dataset(spark, folder).listings(upto="isNew"))


def vehicle_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid listings of the most frequently listed vehicle."""
    return vehicles.vehicle_history(Dataset(spark, folder).listings())


def mileage_by_model_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean mileage of dealer vehicles per model year."""
    return vehicles.mileage_by_model_year(
        Dataset(spark, folder).vehicles(upto="vf_ModelYear")
    )


def seats_vs_births(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the mean seat count of advertised vehicles with the number of births, by year."""
    dataset = Dataset(spark, folder)
    return vehicles.seats_vs_births(
        dataset.vehicles(upto="vf_Seats"), dataset.raw_births()
    )


def odometer_rollbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Find listings with lower mileage than an earlier listing of the same vehicle."""
    return vehicles.odometer_rollbacks(Dataset(spark, folder).listings())


def relisting_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dealer, price and mileage changes between consecutive listings of each vehicle."""
    return vehicles.relisting_changes(Dataset(spark, folder).listings())


def vehicle_market_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle's continuous periods on the market."""
    return vehicles.vehicle_market_spells(Dataset(spark, folder).listings())


def overlapping_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Find vehicles advertised by two dealers at the same time."""
    return vehicles.overlapping_listings(Dataset(spark, folder).listings())
