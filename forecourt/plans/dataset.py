"""Readers for the raw tables in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.listings import (
    clean_listings,
    dedupe_listings,
    dedupe_vehicles,
)
from forecourt.schemas import (
    EXPORT_LINE_SCHEMA,
    LISTING_COLUMNS,
    MESSAGE_SCHEMA,
    RAW_LISTING_SCHEMA,
    REVIEW_SCHEMA,
)
from forecourt.sources.topics import FolderTopic


@dataclass(frozen=True)
class Dataset:
    """A folder containing ``dealer_listings``, ``listing_updates``, ``yearly_births``, ``us_trade_messages``,
    ``us_ad_reviews`` and, for the markets ``us`` and ``eu``, ``<market>_ad_messages`` and ``<market>_ad_lines``.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def raw_listings(self) -> DataFrame:
        """Read the dealer listings as string columns, including color and fuel type."""
        return self._read(
            "dealer_listings", f"{RAW_LISTING_SCHEMA}, color string, vf_FuelType string"
        )

    def sightings(self) -> DataFrame:
        """Return the cleaned dealer listings before deduplication."""
        return clean_listings(self.raw_listings())

    def listings(self, upto: str = LISTING_COLUMNS[-1]) -> DataFrame:
        """Return one row per listing, with the columns up to ``upto``."""
        return dedupe_listings(self.sightings(), upto)

    def vehicles(self, upto: str = LISTING_COLUMNS[-1]) -> DataFrame:
        """Return one row per vehicle, with the columns up to ``upto``."""
        return dedupe_vehicles(self.sightings(), upto)

    def delivery(self) -> DataFrame:
        """Read and clean the next incremental batch of listing updates."""
        return clean_listings(self._read("listing_updates", RAW_LISTING_SCHEMA))

    def raw_births(self) -> DataFrame:
        """Read the yearly birth counts as string columns."""
        return self.spark.read.schema("Year string, NumOfChildren string").parquet(
            self.path("yearly_births")
        )

    def export_lines(self, market: str = "us") -> DataFrame:
        """Read the records of a market's CSV export."""
        return self._read(f"{market}_ad_lines", EXPORT_LINE_SCHEMA)

    def messages(self, market: str = "us") -> DataFrame:
        """Read a market's topic messages as a batch."""
        return self._read(f"{market}_ad_messages", MESSAGE_SCHEMA)

    def trade_messages(self) -> DataFrame:
        """Read the messages for dealer-posted classified ads."""
        return self._read("us_trade_messages", MESSAGE_SCHEMA)

    def reviews(self) -> DataFrame:
        """Read the moderator verdicts on US ads."""
        return self._read("us_ad_reviews", REVIEW_SCHEMA)

    def stream(self, market: str = "us") -> DataFrame:
        """Read a market's topic messages as a stream."""
        return FolderTopic(self.spark, self.path(f"{market}_ad_messages")).subscribe()
