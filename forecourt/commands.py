"""CLI commands that wrap the jobs, taking paths, parameters and credentials instead of DataFrames."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Literal

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import (
    batch,
    cleaning,
    compaction,
    dashboard,
    deliveries,
    feeds,
    training,
)
from forecourt.jobs.cleaning import read_clean_listings
from forecourt.jobs.dashboard import ReportSettings
from forecourt.models.prices import estimate_ask_prices
from forecourt.operators.listings import clean_listings, dedupe_listings
from forecourt.plans.catalog import all_queries
from forecourt.schemas import EU_AD_FIELDS, EU_TOPIC, US_AD_FIELDS, US_TOPIC
from forecourt.sources import files
from forecourt.sources.lake import read_export_lines, read_raw
from forecourt.sources.serving import ServingStore, open_store
from forecourt.sources.topics import Topic, open_topic
from forecourt.streaming import alerts, lake, monitors, reports, scoring
from forecourt.streaming.runs import StreamRun

COMMANDS: dict[str, Callable] = {}


def _command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _load_options(json_path: str | None) -> dict[str, str]:
    return json.loads(Path(json_path).read_text(encoding="utf-8")) if json_path else {}


@dataclass(frozen=True)
class Serving:
    """Serving store for the dashboard tables: a JDBC URL or a directory. Credentials and other JDBC options are read
    from a JSON file to keep them out of the process list."""

    serving: str
    serving_options: str | None = None

    def open(self) -> ServingStore:
        """Open the serving store."""
        return open_store(self.serving, _load_options(self.serving_options))


@dataclass(frozen=True)
class Broker:
    """Message broker (kafka://host:port or a directory) and topic names. Options for Spark's Kafka or file source are
    read from a JSON file."""

    broker: str
    broker_options: str | None = None
    us_topic: str = US_TOPIC
    eu_topic: str = EU_TOPIC

    def topic(self, spark: SparkSession, name: str) -> Topic:
        """Open a topic by name."""
        return open_topic(spark, self.broker, name, _load_options(self.broker_options))

    def us(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of US messages."""
        return self.topic(spark, self.us_topic).subscribe()

    def eu(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of European messages."""
        return self.topic(spark, self.eu_topic).subscribe()


@dataclass(frozen=True)
class Export:
    """Classified ad export: CSV files or a Parquet table of their lines. Each CSV file's header determines its field
    names and line ending."""

    export: str

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the export as numbered records."""
        return read_export_lines(spark, self.export)


@dataclass(frozen=True)
class Result:
    """Output destination: a new Parquet table, or a console preview if no path is given."""

    output: str | None = None
    preview_rows: int = 20

    def deliver(self, df: DataFrame) -> None:
        """Write the DataFrame to Parquet or print a preview."""
        if self.output:
            df.write.parquet(self.output)
        else:
            df.show(self.preview_rows, truncate=False)


@_command
def query(spark: SparkSession, name: str, folder: str, result: Result) -> None:
    """Run a predefined query against a data directory."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(f"There is no query {name}. Choose from: {', '.join(queries)}")
    result.deliver(queries[name](spark, folder))


@_command
def read_table(
    spark: SparkSession,
    kind: Literal[
        "listings",
        "curves",
        "current-ads",
        "feed-health",
        "state-vehicles",
        "region-bursts",
        "ad-lake",
    ],
    table: str,
    result: Result,
) -> None:
    """Read the current snapshot of a versioned table."""
    readers = {
        "listings": lambda: deliveries.ListingTable(spark, table).read(),
        "curves": lambda: deliveries.PriceCurveStore(spark, table).curves(),
        "current-ads": lambda: lake.current_ads_table(spark, table).read(),
        "feed-health": lambda: monitors.feed_health_table(spark, table).read(),
        "state-vehicles": lambda: monitors.state_vehicles_table(spark, table).read(),
        "region-bursts": lambda: monitors.read_region_bursts(spark, table),
        "ad-lake": lambda: lake.ad_lake_table(spark, table).read(),
    }
    result.deliver(readers[kind]())


@_command
def clean(spark: SparkSession, raw_listings: str, clean_table: str) -> None:
    """Clean raw dealer listings and overwrite the typed table."""
    cleaning.store_clean_listings(spark, raw_listings, clean_table)


@_command
def quarantine(
    spark: SparkSession, raw_listings: str, accepted: str, rejected: str
) -> None:
    """Split raw listings into a typed table and a quarantine table with rejection reasons."""
    cleaning.quarantine_listings(spark, raw_listings, accepted, rejected)


@_command
def export_csv(spark: SparkSession, clean_table: str, output: str) -> None:
    """Export the clean table as CSV with a header, and print the column types inferred on read."""
    files.require_disjoint_paths(spark, clean_table, output)
    cleaning.export_csv(read_clean_listings(spark, clean_table), output).orderBy(
        "position"
    ).show()


@_command
def run_reports(
    spark: SparkSession,
    clean_table: str,
    raw_births: str,
    output: str,
    store: Serving,
    settings: ReportSettings,
) -> None:
    """Write and preview all batch reports, and publish the two dashboard tables."""
    sightings = read_clean_listings(spark, clean_table)
    births = read_raw(spark, raw_births)
    batch.run_reports(sightings, births, output, store.open(), settings)


@_command
def run_lake(
    spark: SparkSession,
    zones: batch.Lake,
    store: Serving,
    settings: ReportSettings,
    force: bool = False,
) -> None:
    """Run the batch pipeline: build the clean table if missing, incomplete or forced, then run and publish reports."""
    batch.run_lake(spark, zones, store.open(), settings, force).show()


@_command
def publish(
    spark: SparkSession, clean_table: str, store: Serving, settings: ReportSettings
) -> None:
    """Overwrite the two dashboard tables."""
    sightings = read_clean_listings(spark, clean_table)
    dashboard.publish_price_decline(sightings, store.open(), settings)
    dashboard.publish_monthly_ads(sightings, store.open(), settings)


@_command
def price_curve(
    spark: SparkSession, store: Serving, model: str, result: Result
) -> None:
    """Read one model's price curve from the published price table."""
    result.deliver(dashboard.read_published_price_curve(spark, store.open(), model))


@_command
def merge_delivery(spark: SparkSession, raw_listings: str, table: str) -> None:
    """Upsert a delivery into the listing table."""
    deliveries.ListingTable(spark, table).merge(
        clean_listings(read_raw(spark, raw_listings))
    )


@_command
def refresh_curves(
    spark: SparkSession, raw_listings: str, delivery_name: str, table: str
) -> None:
    """Merge a delivery into the stored price curves, unless a delivery with that name was already applied."""
    deliveries.PriceCurveStore(spark, table).add(
        clean_listings(read_raw(spark, raw_listings)), delivery_name
    )


@_command
def sketch_vehicles(spark: SparkSession, clean_table: str, sketches: str) -> None:
    """Write cardinality sketches for estimating distinct vehicle counts over any period."""
    files.require_disjoint_paths(spark, clean_table, sketches)
    deliveries.store_vehicle_sketches(
        read_clean_listings(spark, clean_table), sketches
    ).show()


@_command
def feed(
    spark: SparkSession,
    market: Literal["us", "eu"],
    source: Export,
    topics: Broker,
    rejects: Result,
) -> None:
    """Publish a market's CSV export to its topic as keyed JSON messages, and output the rejected records."""
    fields, topic = (
        (US_AD_FIELDS, topics.us_topic)
        if market == "us"
        else (EU_AD_FIELDS, topics.eu_topic)
    )
    rejects.deliver(
        feeds.publish_export(source.lines(spark), topics.topic(spark, topic), fields)
    )


@_command
def backfill(spark: SparkSession, source: Export, ads: str, rejects: str) -> None:
    """Backfill the typed ad table directly from a US export."""
    feeds.backfill_us_export(source.lines(spark), ads, rejects)


@_command
def train_ask_price(spark: SparkSession, clean_table: str, model: str) -> None:
    """Train an asking-price model on dealer listings and save it."""
    training.train_ask_price_model(
        dedupe_listings(read_clean_listings(spark, clean_table)), model
    )


@_command
def price_listings(
    spark: SparkSession, raw_listings: str, model: str, result: Result
) -> None:
    """Score a delivery's listings with a saved asking-price model."""
    listings = dedupe_listings(clean_listings(read_raw(spark, raw_listings)))
    result.deliver(estimate_ask_prices(PipelineModel.load(model), listings))


@_command
def train_ad_price(spark: SparkSession, source: Export, model: str) -> None:
    """Train an ad price model on a US export and save it."""
    training.train_ad_price_model(source.lines(spark), model)


@_command
def stream_reports(spark: SparkSession, topics: Broker, run: StreamRun) -> None:
    """Run the four streaming reports concurrently; on failure, stop all and report which query failed."""
    reports.run_continuous_reports(topics.us(spark), partial(topics.topic, spark), run)


@_command
def stream_vin_check(
    spark: SparkSession, topics: Broker, run: StreamRun, topic: str = "vin_check"
) -> None:
    """Publish the VIN validation result for each US ad."""
    reports.start_vin_check(topics.us(spark), topics.topic(spark, topic), run).wait()


@_command
def stream_avg_mileage(
    spark: SparkSession, topics: Broker, run: StreamRun, topic: str = "avg_mileage"
) -> None:
    """Publish the mean odometer reading per model year."""
    reports.start_avg_mileage(topics.us(spark), topics.topic(spark, topic), run).wait()


@_command
def stream_condition_ranking(
    spark: SparkSession,
    topics: Broker,
    run: StreamRun,
    topic: str = "exc_condition",
    condition: str = "excellent",
) -> None:
    """Publish manufacturers ranked by ad count for the given vehicle condition."""
    reports.start_condition_ranking(
        topics.us(spark), topics.topic(spark, topic), run, condition
    ).wait()


@_command
def stream_ads_per_state(
    spark: SparkSession,
    topics: Broker,
    run: StreamRun,
    topic: str = "ads_per_state",
    size: str = "1 minute",
    slide: str = "30 seconds",
    top: int = 10,
) -> None:
    """Publish the highest per-state ad counts over a sliding window."""
    reports.start_ads_per_state(
        topics.us(spark), topics.topic(spark, topic), run, size, slide, top
    ).wait()


@_command
def stream_market_mileage(
    spark: SparkSession, topics: Broker, run: StreamRun, topic: str = "market_mileage"
) -> None:
    """Publish the mean odometer reading per market and model year."""
    reports.start_market_mileage(
        topics.us(spark), topics.eu(spark), topics.topic(spark, topic), run
    ).wait()


@_command
def stream_closed_windows(
    spark: SparkSession,
    topics: Broker,
    run: StreamRun,
    output: str,
    lateness: str = "10 minutes",
    top: int = 10,
) -> None:
    """Append the top states by ad count for each finalized one-minute window to a CSV directory."""
    reports.start_closed_windows(topics.us(spark), output, run, lateness, top).wait()


@_command
def stream_combined_markets(
    spark: SparkSession, topics: Broker, run: StreamRun, output: str
) -> None:
    """Append ads from both markets to a single table."""
    lake.start_combined_markets(topics.us(spark), topics.eu(spark), output, run).wait()


@_command
def stream_ad_lake(
    spark: SparkSession, topics: Broker, run: StreamRun, output: str
) -> None:
    """Ingest US ads into the lake, partitioned by posting date, and quarantine malformed messages."""
    lake.start_ad_lake(topics.us(spark), output, run).wait()


@_command
def compact_ad_lake(
    spark: SparkSession, ad_lake: str, result: Result, target_mib: int = 128
) -> None:
    """Merge the small files that stream-ad-lake has left in its output into few large ones."""
    result.deliver(compaction.compact_ad_lake(spark, ad_lake, target_mib * 2**20))


@_command
def stream_first_deliveries(
    spark: SparkSession, topics: Broker, run: StreamRun, output: str
) -> None:
    """Append US messages to the output, deduplicating redeliveries."""
    lake.start_message_deduplication(topics.us(spark), output, run).wait()


@_command
def stream_current_ads(
    spark: SparkSession, topics: Broker, run: StreamRun, output: str
) -> None:
    """Maintain the latest version of every US ad."""
    lake.start_current_ads(topics.us(spark), output, run).wait()


@_command
def stream_price_drops(
    spark: SparkSession, topics: Broker, run: StreamRun, output: str
) -> None:
    """Alert when a seller lowers a price."""
    alerts.start_price_drops(topics.us(spark), output, run).wait()


@_command
def stream_bargains(
    spark: SparkSession,
    topics: Broker,
    store: Serving,
    run: StreamRun,
    output: str,
    max_ratio: float = 0.5,
) -> None:
    """Alert on ads priced far below the published mean dealer price."""
    alerts.start_bargains(topics.us(spark), store.open(), output, run, max_ratio).wait()


@_command
def stream_cross_state_vins(
    spark: SparkSession, topics: Broker, run: StreamRun, output: str
) -> None:
    """Alert when a vehicle is advertised in two states within ten minutes."""
    alerts.start_cross_state_vins(topics.us(spark), output, run).wait()


@_command
def stream_region_bursts(
    spark: SparkSession, topics: Broker, run: StreamRun, output: str
) -> None:
    """Maintain a table of bulk uploads, detected as continuous bursts of ads in one region."""
    monitors.start_region_bursts(topics.us(spark), output, run).wait()


@_command
def stream_feed_health(
    spark: SparkSession,
    topics: Broker,
    run: StreamRun,
    output: str,
    lateness: str | None = None,
) -> None:
    """Track hourly message volume, size and malformed message counts for both feeds."""
    monitors.start_feed_health(
        topics.us(spark), topics.eu(spark), output, run, lateness
    ).wait()


@_command
def stream_state_vehicles(
    spark: SparkSession,
    topics: Broker,
    run: StreamRun,
    output: str,
    lateness: str | None = None,
) -> None:
    """Track approximate distinct vehicle counts per state and day."""
    monitors.start_state_vehicles(topics.us(spark), output, run, lateness).wait()


@_command
def stream_price_scores(
    spark: SparkSession, topics: Broker, run: StreamRun, model: str, output: str
) -> None:
    """Score each US ad with a saved ad price model and append it to the output."""
    scoring.start_price_scoring(topics.us(spark), model, output, run).wait()
