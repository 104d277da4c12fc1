"""Query plans for ad, listing and vehicle volume reports."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import dashboard, deliveries
from forecourt.plans.dataset import Dataset
from forecourt.reports import volumes
from forecourt.sources.serving import FolderStore
from forecourt.workspace import scratch_folder


def publish_monthly_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the monthly ad counts table for the dashboard."""
    store = FolderStore(scratch_folder(spark, "serving"))
    return dashboard.publish_monthly_ads(Dataset(spark, folder).sightings(), store)


def top_brand_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the brands with the most vehicles in each posting year."""
    return volumes.top_brand_per_year(Dataset(spark, folder).vehicles(upto="brandName"))


def top_brand_count_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return the batch report's top brands: those with a yearly count equal to any year's maximum."""
    return volumes.top_brand_per_year(
        Dataset(spark, folder).vehicles(upto="brandName"), same_year=False
    )


def daily_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Count active, new and ended listings per brand and day."""
    return volumes.daily_inventory(Dataset(spark, folder).listings(upto="brandName"))


def brand_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each brand's monthly volume, share and rank, compared with the last quarter and the previous year."""
    return volumes.brand_share_trend(Dataset(spark, folder).sightings())


def dashboard_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute listing count, vehicle count and mean price for every combination of year, brand and new/used status."""
    return volumes.dashboard_subtotals(
        Dataset(spark, folder).listings(upto="brandName")
    )


def approx_distinct_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct vehicle counts per brand from stored sketches."""
    return deliveries.store_vehicle_sketches(
        Dataset(spark, folder).sightings(), scratch_folder(spark, "sketches")
    )
