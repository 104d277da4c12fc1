"""Batch queries over classified ads: exports, stored messages and the reports built on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import feeds
from forecourt.operators import messages
from forecourt.plans.dataset import Dataset
from forecourt.reports import classifieds, fraud, linkage, markets, model_names, quality
from forecourt.schemas import EU_AD_FIELDS, EU_TOPIC, US_AD_FIELDS, US_TOPIC
from forecourt.sources.topics import open_topic
from forecourt.workspace import materialize, scratch_folder


def _publish_and_read(
    lines: DataFrame, fields: Sequence[str], topic_name: str
) -> DataFrame:
    """Publish an export to a new topic and read it back. Because the topic is new, offsets equal line numbers."""
    topic = open_topic(
        lines.sparkSession, scratch_folder(lines.sparkSession, "topics"), topic_name
    )
    feeds.publish_export(lines, topic, fields)
    return topic.read().selectExpr(
        "msg_offset AS line_id", "string(key) AS key", "string(value) AS value"
    )


def us_ad_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the US export as JSON messages keyed by ad id."""
    return _publish_and_read(
        Dataset(spark, folder).export_lines("us"), US_AD_FIELDS, US_TOPIC
    )


def eu_ad_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the European export as JSON messages keyed by maker."""
    return _publish_and_read(
        Dataset(spark, folder).export_lines("eu"), EU_AD_FIELDS, EU_TOPIC
    )


def decode_us_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each US message into a typed ad record."""
    return messages.decode_us_ads(Dataset(spark, folder).messages("us"))


def decode_eu_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the odometer reading and model year from each European message."""
    return messages.decode_eu_ads(Dataset(spark, folder).messages("eu"))


def backfill_us_export(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the typed ad table from the US export, bypassing the topic."""
    lines = Dataset(spark, folder).export_lines()
    lake_path = scratch_folder(spark, "lake")
    return feeds.backfill_us_export(
        lines, f"{lake_path}/ads", f"{lake_path}/rejects"
    ).drop("file_name")


def reconcile_export_with_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the US export with the topic to find new, missing and repriced ads."""
    dataset = Dataset(spark, folder)
    return quality.reconcile_export(
        messages.decode_us_export(dataset.export_lines()), dataset.messages()
    )


def late_message_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find US messages that arrived more than a minute out of order."""
    return quality.find_late_messages(Dataset(spark, folder).messages())


def vin_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize VIN validation failures in US ads by manufacturer and reason."""
    return classifieds.vin_failure_reasons(Dataset(spark, folder).messages())


def vin_year_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find US ads whose model year does not match their VIN."""
    return classifieds.vin_year_mismatches(Dataset(spark, folder).messages())


def repost_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster US ads that are reposts of each other."""
    return classifieds.repost_clusters(Dataset(spark, folder).messages())


def nearby_rival_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Find competing ads within 50 kilometres of each US ad."""
    return classifieds.nearby_rival_ads(Dataset(spark, folder).messages())


def match_ad_models(spark: SparkSession, folder: str) -> DataFrame:
    """Match each free-text model name in the US ads to a dealer model."""
    dataset = Dataset(spark, folder)
    return model_names.match_ad_models(dataset.messages(), dataset.raw_listings())


def approx_frequent_models(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent make and model spellings using bounded memory."""
    return model_names.frequent_models(Dataset(spark, folder).messages())


def dealer_vs_classified_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compare median used-car prices in dealer listings and classified ads by brand and model year."""
    dataset = Dataset(spark, folder)
    return markets.dealer_vs_classified_prices(
        dataset.vehicles(upto="vf_ModelYear"), dataset.messages()
    )


def us_eu_market_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare US and European volume, mileage and prices by brand and model year."""
    dataset = Dataset(spark, folder)
    return markets.us_eu_market_comparison(
        dataset.messages("us"), dataset.messages("eu")
    )


def suspicious_ad_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank US ads by fraud signals based on VIN, price, mileage and reposts."""
    dataset = Dataset(spark, folder)
    return fraud.suspicious_ad_scores(
        dataset.messages(), dataset.vehicles(upto="vf_ModelYear")
    )


def reviewed_ad_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank US ads using fraud signal weights fitted to moderator reviews. Every fifth id is held out for testing."""
    dataset = Dataset(spark, folder)
    signals = fraud.detect_fraud_signals(
        dataset.messages(), dataset.vehicles(upto="vf_ModelYear")
    )
    reviewed = materialize(
        fraud.with_latest_verdict(signals, dataset.reviews()), "reviewed"
    ).selectExpr("*", "id % 5 = 0 held_out")
    return fraud.rank_ads(
        reviewed, fraud.fit_signal_weights(reviewed.filter("NOT held_out"))
    )


def link_ads_to_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Link US ads to dealer listings that are likely to be the same vehicle."""
    dataset = Dataset(spark, folder)
    return linkage.link_ads_to_listings(dataset.messages(), dataset.raw_listings())


def link_trade_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Link dealer-posted classified ads to listings of the same vehicle without using stock numbers."""
    dataset = Dataset(spark, folder)
    return linkage.link_ads_to_listings(
        dataset.trade_messages(), dataset.raw_listings(), max_miles_since=1000
    )
