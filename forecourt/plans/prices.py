"""Queries for price curves and for benchmarking individual listings against them."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import dashboard, deliveries
from forecourt.operators.listings import dedupe_listings
from forecourt.plans.dataset import Dataset
from forecourt.reports import price_curves, price_rivals
from forecourt.sources.serving import FolderStore
from forecourt.workspace import scratch_folder


def _build_price_curves(sightings: DataFrame, per_model: bool = True) -> DataFrame:
    return price_curves.build_price_curves(
        price_curves.aggregate_price_totals(sightings), per_model
    )


def publish_price_decline(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard table of asking prices per model and model year."""
    store = FolderStore(scratch_folder(spark, "serving"))
    return dashboard.publish_price_decline(Dataset(spark, folder).sightings(), store)


def model_price_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the price table, and read one model's curve from it as the dashboard does."""
    store = FolderStore(scratch_folder(spark, "serving"))
    dashboard.publish_price_decline(Dataset(spark, folder).sightings(), store)
    return dashboard.read_published_price_curve(spark, store)


def model_age_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return one model's rows from the dashboard price table, numbered by descending model year."""
    return price_curves.model_age_curve(
        _build_price_curves(Dataset(spark, folder).sightings(), per_model=False)
    )


def depreciation_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one model's mean year-over-year price change during and after its first five years."""
    return price_curves.depreciation_phases(model_age_curve(spark, folder))


def price_decline_per_model(spark: SparkSession, folder: str) -> DataFrame:
    """Build price curves for all models, with year-over-year changes computed within each model."""
    return price_curves.sort_by_newest_year(
        _build_price_curves(Dataset(spark, folder).sightings())
    )


def depreciation_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's year-over-year price change in its early and later years."""
    return price_curves.depreciation_by_model(
        _build_price_curves(Dataset(spark, folder).sightings())
    )


def refresh_price_decline(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the price curves, then refresh them incrementally from the next batch of updates."""
    dataset = Dataset(spark, folder)
    store = deliveries.PriceCurveStore(spark, scratch_folder(spark, "price-curves"))
    store.add(dataset.sightings(), "dealer_listings")
    store.add(dataset.delivery(), "listing_updates")
    return store.curves()


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lower, median and upper price quantiles per model and model year."""
    return price_curves.estimate_price_quantiles(Dataset(spark, folder).sightings())


def listing_price_position(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each listing's price with its price curve and with competing listings."""
    sightings = Dataset(spark, folder).sightings()
    return price_rivals.listing_price_position(
        dedupe_listings(sightings, upto="vf_ModelYear"), _build_price_curves(sightings)
    )


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find asking price outliers within each model and model year."""
    return price_rivals.price_outliers(
        Dataset(spark, folder).listings(upto="vf_ModelYear")
    )


def comparable_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five most similar known vehicles for each used car in the next batch of updates."""
    dataset = Dataset(spark, folder)
    new_listings = dedupe_listings(dataset.delivery(), upto="vf_ModelYear")
    return price_rivals.comparable_vehicles(
        new_listings, dataset.vehicles(upto="vf_ModelYear")
    )
