"""Nightly batch: all reports on the clean table, and the end-to-end pipeline from the raw zone to the dashboard."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.cleaning import ensure_clean_listings
from forecourt.jobs.dashboard import (
    MONTHLY_ADS_TABLE,
    PRICE_DECLINE_TABLE,
    ReportSettings,
    build_price_decline_table,
)
from forecourt.operators.listings import dedupe_listings, dedupe_vehicles
from forecourt.reports import price_curves, sales, vehicles, volumes
from forecourt.session import run_concurrently
from forecourt.sources.lake import read_raw, write_table
from forecourt.sources.serving import ServingStore
from forecourt.workspace import materialize

# Callback that writes named reports and returns the stored DataFrames, keyed by name.
_ReportWriter = Callable[..., dict[str, DataFrame]]

# Metrics in the run summary, as (report name, row label expressions, metric column).
_REPORT_METRICS = (
    ("time_to_sell", ["PostingYear"], "AvgSellTimeDays"),
    ("msrp_discount", ["'all'"], "AvgPriceDiffPct"),
    ("relisting_counts", ["vin"], "count"),
    ("vehicle_history", ["firstSeen"], "mileage"),
    ("publish_price_decline", ["modelName", "brandName", "vf_ModelYear"], "AvgPrice"),
    ("model_age_curve", ["id"], "PriceDiff"),
    ("depreciation_phases", ["'early'"], "AvgDeclineEarly"),
    ("depreciation_phases", ["'late'"], "AvgDeclineLate"),
    ("mileage_by_model_year", ["vf_ModelYear"], "AvgMileage"),
    ("publish_monthly_ads", ["Month"], "NumberOfAds"),
    ("top_brand_count_match", ["PostingYear", "brandName"], "NumberOfAds"),
    ("seats_vs_births", ["PostingYear"], "AvgNumOfSeats"),
)


@dataclass(frozen=True)
class Lake:
    """Paths to the batch pipeline's raw inputs and the transformation zone it writes to."""

    raw_listings: str
    raw_births: str
    transformation_zone: str

    @property
    def clean_listings(self) -> str:
        """Path to the typed listing table."""
        return f"{self.transformation_zone}/clean_listings"

    @property
    def reports(self) -> str:
        """Path to the directory containing one table per report."""
        return f"{self.transformation_zone}/reports"


def _build_listing_reports(
    sightings: DataFrame,
    raw_births: DataFrame,
    settings: ReportSettings,
    keep: _ReportWriter,
) -> dict[str, DataFrame]:
    """Build and write the listing and vehicle reports, deduplicating their shared inputs only once."""
    listings = materialize(dedupe_listings(sightings), "listings")
    vehicles_df = dedupe_vehicles(listings, upto="vf_Seats").drop(
        "vin", "lastSeen", "msrp", "askPrice", "modelName"
    )
    vehicles_df = materialize(vehicles_df, "vehicles")
    return keep(
        time_to_sell=sales.time_to_sell(listings, settings.sell_years),
        msrp_discount=sales.msrp_discount(listings),
        relisting_counts=vehicles.relisting_counts(listings),
        vehicle_history=vehicles.vehicle_history(listings, settings.vin),
        mileage_by_model_year=vehicles.mileage_by_model_year(
            vehicles_df, settings.before_year
        ),
        top_brand_count_match=volumes.top_brand_per_year(vehicles_df, same_year=False),
        seats_vs_births=vehicles.seats_vs_births(vehicles_df, raw_births),
    )


def _build_sighting_reports(
    sightings: DataFrame, settings: ReportSettings, keep: _ReportWriter
) -> dict[str, DataFrame]:
    """Build and write the two dashboard tables and the reports derived from the stored price table."""
    monthly_counts_df = volumes.monthly_ad_counts(
        sightings, settings.start, settings.end
    )
    tables = keep(
        publish_price_decline=price_curves.sort_by_newest_year(
            build_price_decline_table(sightings, settings)
        ),
        publish_monthly_ads=volumes.sort_by_busiest_month(monthly_counts_df),
    )
    age_curve = price_curves.model_age_curve(
        tables["publish_price_decline"], settings.model, settings.brand
    )
    return tables | keep(
        model_age_curve=age_curve,
        depreciation_phases=price_curves.depreciation_phases(age_curve),
    )


def run_reports(
    sightings: DataFrame,
    raw_births: DataFrame,
    reports_path: str,
    store: ServingStore,
    settings: ReportSettings = ReportSettings(),
    preview_rows: int = 20,
) -> dict[str, DataFrame]:
    """Write every report in full, publish the two dashboard tables, and print a preview of each report."""
    spark = sightings.sparkSession

    def write_reports(**reports: DataFrame) -> dict[str, DataFrame]:
        write_tasks = [
            partial(write_table, report, f"{reports_path}/{name}")
            for name, report in reports.items()
        ]
        return dict(zip(reports, run_concurrently(spark, write_tasks)))

    build_tasks = [
        partial(_build_listing_reports, sightings, raw_births, settings, write_reports),
        partial(_build_sighting_reports, sightings, settings, write_reports),
    ]
    stored_reports = {
        name: report
        for group in run_concurrently(spark, build_tasks)
        for name, report in group.items()
    }
    store.replace(PRICE_DECLINE_TABLE, stored_reports["publish_price_decline"])
    store.replace(MONTHLY_ADS_TABLE, stored_reports["publish_monthly_ads"])
    if preview_rows:
        for name, report in stored_reports.items():
            print(name)
            _restore_write_order(report).show(preview_rows, truncate=False)
    return stored_reports


def _restore_write_order(df: DataFrame) -> DataFrame:
    """Sort by file name and row index to restore the write order, since Spark reads files in order of size."""
    return df.orderBy("_metadata.file_name", "_metadata.row_index")


def summarize_report_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the main metric of every report row into one table with columns ``report``, ``item`` and ``value``."""

    def select_metric(name: str, label_exprs: list[str], metric_col: str) -> DataFrame:
        parts = ", ".join(f"coalesce(string({expr}), '')" for expr in label_exprs)
        return reports[name].selectExpr(
            f"'{name}' report",
            f"concat_ws('|', {parts}) item",
            f"double({metric_col}) value",
        )

    return reduce(DataFrame.union, [select_metric(*spec) for spec in _REPORT_METRICS])


def run_lake(
    spark: SparkSession,
    paths: Lake,
    store: ServingStore,
    settings: ReportSettings = ReportSettings(),
    force: bool = False,
    preview_rows: int = 20,
) -> DataFrame:
    """Build the clean table if missing, incomplete or forced, then run the reports. Safe to rerun if interrupted.

    Returns the ``row_count`` of each stored table and the number of source rows it represents.
    """
    sightings = ensure_clean_listings(
        spark, paths.raw_listings, paths.clean_listings, force
    )
    run_reports(
        sightings,
        read_raw(spark, paths.raw_births),
        paths.reports,
        store,
        settings,
        preview_rows,
    )

    def summarize_table(name: str, df: DataFrame, source_rows_expr: str) -> DataFrame:
        return df.selectExpr(
            f"'{name}' table_name",
            "count(*) row_count",
            f"coalesce({source_rows_expr}, 0) source_rows",
        )

    return (
        summarize_table("clean_listings", sightings, "count(*)")
        .union(
            summarize_table(
                PRICE_DECLINE_TABLE,
                store.read(spark, PRICE_DECLINE_TABLE),
                "sum(TotalCars)",
            )
        )
        .union(
            summarize_table(
                MONTHLY_ADS_TABLE,
                store.read(spark, MONTHLY_ADS_TABLE),
                "sum(NumberOfAds)",
            )
        )
    )
