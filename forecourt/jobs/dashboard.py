"""Jobs that build, publish and query the two dashboard tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.measures import MAX_PRICE
from forecourt.reports import price_curves, volumes
from forecourt.sources.serving import ServingStore

PRICE_DECLINE_TABLE = "price_decline"
MONTHLY_ADS_TABLE = "num_of_ads"


@dataclass(frozen=True)
class ReportSettings:
    """Parameters for the batch reports."""

    model: str = price_curves.DEFAULT_MODEL
    brand: str | None = None
    vin: str | None = None
    max_price: float = MAX_PRICE
    before_year: int = 2021
    sell_years: tuple[int, int] = (2018, 2020)
    start: date = volumes.REPORT_START
    end: date = volumes.REPORT_END


def build_price_decline_table(
    sightings: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Build the dashboard's price decline table."""
    totals_df = price_curves.aggregate_price_totals(
        sightings, settings.max_price, settings.before_year
    )
    return price_curves.build_price_curves(totals_df, per_model=False)


def publish_price_decline(
    sightings: DataFrame,
    store: ServingStore,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Overwrite the table of asking prices per model and model year, and return it sorted by year descending."""
    store.replace(PRICE_DECLINE_TABLE, build_price_decline_table(sightings, settings))
    return price_curves.sort_by_newest_year(
        store.read(sightings.sparkSession, PRICE_DECLINE_TABLE)
    )


def publish_monthly_ads(
    sightings: DataFrame,
    store: ServingStore,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Overwrite the table of monthly ad counts, and return it sorted by count descending."""
    store.replace(
        MONTHLY_ADS_TABLE,
        volumes.monthly_ad_counts(sightings, settings.start, settings.end),
    )
    return volumes.sort_by_busiest_month(
        store.read(sightings.sparkSession, MONTHLY_ADS_TABLE)
    )


def read_published_price_curve(
    spark: SparkSession, store: ServingStore, model: str = price_curves.DEFAULT_MODEL
) -> DataFrame:
    """Read one model's price curve from the published table, as the dashboard does."""
    return price_curves.model_price_curve(store.read(spark, PRICE_DECLINE_TABLE), model)
