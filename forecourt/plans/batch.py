"""End-to-end runs of the nightly batch pipeline."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import batch, cleaning
from forecourt.plans.dataset import Dataset
from forecourt.sources.serving import FolderStore
from forecourt.workspace import scratch_folder


def _create_empty_lake(dataset: Dataset) -> batch.Lake:
    transformation_path = scratch_folder(dataset.spark, "transformation")
    return batch.Lake(
        dataset.path("dealer_listings"),
        dataset.path("yearly_births"),
        transformation_path,
    )


def batch_reports_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all batch reports on the persisted clean table and return the main metric of each report row."""
    dataset = Dataset(spark, folder)
    lake = _create_empty_lake(dataset)
    store = FolderStore(scratch_folder(spark, "serving"))
    sightings = cleaning.store_clean_listings(
        spark, lake.raw_listings, lake.clean_listings
    )
    return batch.summarize_report_metrics(
        batch.run_reports(sightings, dataset.raw_births(), lake.reports, store)
    )


def batch_lake_run(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw listings, build the reports, publish to the dashboard and return the output row counts."""
    return batch.run_lake(
        spark,
        _create_empty_lake(Dataset(spark, folder)),
        FolderStore(scratch_folder(spark, "serving")),
    )
