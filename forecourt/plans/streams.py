"""Queries that run each streaming job until all stored messages are processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import dashboard
from forecourt.plans.dataset import Dataset
from forecourt.reports.live import flatten_window
from forecourt.sources.serving import FolderStore
from forecourt.sources.topics import Topic, open_topic
from forecourt.streaming import alerts, lake, monitors, reports
from forecourt.streaming.runs import StreamRun
from forecourt.workspace import scratch_folder


def create_output(spark: SparkSession) -> tuple[str, StreamRun]:
    """Return a new output path and a run that uses a fresh checkpoint and stops after processing the available data."""
    folder = scratch_folder(spark, "stream")
    return f"{folder}/output", StreamRun(f"{folder}/checkpoint")


def _create_topic(spark: SparkSession, name: str) -> tuple[Topic, StreamRun]:
    broker, run = create_output(spark)
    return open_topic(spark, broker, name), run


def _read_market_streams(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, folder)
    return dataset.stream("us"), dataset.stream("eu")


def vin_check_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the VIN in each US message and return the published results."""
    return reports.start_vin_check(
        Dataset(spark, folder).stream(), *_create_topic(spark, "vin_check")
    ).finish()


def avg_mileage_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest published mean odometer reading per model year."""
    return reports.start_avg_mileage(
        Dataset(spark, folder).stream(), *_create_topic(spark, "avg_mileage")
    ).finish()


def excellent_condition_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest published ranking of manufacturers by ads in excellent condition."""
    messages = Dataset(spark, folder).stream()
    return reports.start_condition_ranking(
        messages, *_create_topic(spark, "exc_condition")
    ).finish()


def ads_per_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest ad counts by state and one-minute sliding window."""
    job = reports.start_ads_per_state(
        Dataset(spark, folder).stream(), *_create_topic(spark, "ads_per_state")
    )
    return flatten_window(job.finish())


def stream_reports_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four continuous reports together and return the metrics from their output topics."""
    broker, run = create_output(spark)
    jobs = reports.run_continuous_reports(
        Dataset(spark, folder).stream(), partial(open_topic, spark, broker), run
    )
    return reports.read_topic_metrics(jobs)


def market_mileage_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest published mean odometer reading per market and model year."""
    return reports.start_market_mileage(
        *_read_market_streams(spark, folder), *_create_topic(spark, "market_mileage")
    ).finish()


def closed_window_states_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten states by ad count for each closed one-minute window."""
    return reports.start_closed_windows(
        Dataset(spark, folder).stream(), *create_output(spark)
    ).finish()


def combine_markets_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Union the US and European ad streams into one table."""
    return lake.start_combined_markets(
        *_read_market_streams(spark, folder), *create_output(spark)
    ).finish()


def us_ads_lake_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest US ads into the lake and count the stored messages per destination and posting date."""
    return lake.start_ad_lake(
        Dataset(spark, folder).stream(), *create_output(spark)
    ).finish()


def drop_redeliveries_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the US stream by dropping redelivered messages."""
    return lake.start_message_deduplication(
        Dataset(spark, folder).stream(), *create_output(spark)
    ).finish()


def current_ads_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert US ads and return the latest version of each."""
    return lake.start_current_ads(
        Dataset(spark, folder).stream(), *create_output(spark)
    ).finish()


def price_drop_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each price drop on a US ad."""
    return alerts.start_price_drops(
        Dataset(spark, folder).stream(), *create_output(spark)
    ).finish()


def bargain_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dealer price table, then flag US ads priced below half the mean dealer price."""
    dataset = Dataset(spark, folder)
    store = FolderStore(scratch_folder(spark, "serving"))
    dashboard.publish_price_decline(dataset.sightings(), store)
    return alerts.start_bargains(
        dataset.stream(), store, *create_output(spark)
    ).finish()


def cross_state_vin_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of messages that advertise the same vehicle in two states within ten minutes."""
    return alerts.start_cross_state_vins(
        Dataset(spark, folder).stream(), *create_output(spark)
    ).finish()


def region_bursts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bulk uploads as continuous bursts of US ads in one region."""
    return monitors.start_region_bursts(
        Dataset(spark, folder).stream(), *create_output(spark)
    ).finish()


def feed_health_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Report hourly volume, size and malformed message counts for both feeds."""
    return monitors.start_feed_health(
        *_read_market_streams(spark, folder), *create_output(spark)
    ).finish()


def approx_state_vehicles_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct vehicles advertised per state and day."""
    return monitors.start_state_vehicles(
        Dataset(spark, folder).stream(), *create_output(spark)
    ).finish()
