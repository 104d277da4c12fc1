"""Cleaning, validation and incremental updates of dealer listings."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import cleaning, deliveries
from forecourt.operators import listings
from forecourt.plans.dataset import Dataset
from forecourt.reports import quality
from forecourt.workspace import scratch_folder


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw listings and write the typed twelve-column table used by the reports."""
    raw_path = Dataset(spark, folder).path("dealer_listings")
    return cleaning.store_clean_listings(
        spark, raw_path, scratch_folder(spark, "clean-listings")
    )


def dedupe_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate listings, keeping the latest sighting of each."""
    return Dataset(spark, folder).listings()


def dedupe_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate vehicles, keeping the latest listing of each."""
    return Dataset(spark, folder).vehicles()


def plausible_mileage(spark: SparkSession, folder: str) -> DataFrame:
    """Filter sightings to cars that are new or report a positive mileage."""
    return listings.plausible_mileage(Dataset(spark, folder).sightings())


def clean_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export clean listings to CSV, read them back without a schema and report each column's type and completeness."""
    return cleaning.export_csv(
        Dataset(spark, folder).sightings(), scratch_folder(spark, "clean-csv")
    )


def quarantine_bad_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine raw listings that would be dropped from or distort the reports, and return them with the reasons."""
    raw_path = Dataset(spark, folder).path("dealer_listings")
    lake_path = scratch_folder(spark, "lake")
    quarantined = cleaning.quarantine_listings(
        spark, raw_path, f"{lake_path}/accepted", f"{lake_path}/quarantine"
    )
    return quarantined.select(
        "vin", "firstSeen", "lastSeen", "askPrice", "dealerId", "reasons"
    )


def listing_conversion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw values per column that are retained, nulled by cleaning or already missing."""
    return quality.conversion_audit(Dataset(spark, folder).raw_listings())


def merge_listing_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Load the listing table, upsert the next batch of updates and return each row's merge outcome."""
    dataset = Dataset(spark, folder)
    table = deliveries.ListingTable(spark, scratch_folder(spark, "listing-table"))
    table.merge(dataset.sightings())
    table.merge(dataset.delivery())
    return table.read()


def conflicting_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Find vehicle identifiers, such as placeholders, that map to multiple distinct cars."""
    return quality.conflicting_vehicles(
        Dataset(spark, folder).listings(upto="vf_ModelYear")
    )


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure distribution drift in price, mileage, age and brand between historical data and the next batch."""
    dataset = Dataset(spark, folder)
    return quality.delivery_drift(dataset.sightings(), dataset.delivery())
