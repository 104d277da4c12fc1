"""Jobs that incrementally update stored tables from a new delivery of listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.listings import dedupe_listings, get_listing_upserts
from forecourt.reports import price_curves, volumes
from forecourt.schemas import LISTING_COLUMNS, LISTING_KEY
from forecourt.sources.lake import write_table
from forecourt.sources.tables import UpsertTable, VersionedTable
from forecourt.workspace import materialize


class ListingTable:
    """Upsert table of listings, keyed by ``vin`` and ``firstSeen``.

    A merge writes only changed rows, so its output is bounded by the delivery size. Commits are atomic: an interrupted
    merge leaves either the old or the new version. Every ``fan_in`` merge outputs are compacted into one.
    """

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 10):
        self._rows = UpsertTable(
            spark, path, LISTING_KEY, [F.desc("delivery")], fan_in=fan_in
        )

    def merge(self, sightings: DataFrame) -> None:
        """Upsert a delivery of clean sightings. The first merge creates the table."""
        batch_id = self._rows.last_batch() + 1
        if batch_id == 0:
            upserts_df = dedupe_listings(sightings).withColumn(
                "action", F.lit("inserted")
            )
        else:
            incoming_df = materialize(dedupe_listings(sightings), "delivery")
            upserts_df = get_listing_upserts(
                self._rows.read_keys(incoming_df), incoming_df
            )
        self._rows.write(upserts_df.withColumn("delivery", F.lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        """Return all listings with their ``action`` in the latest merge: ``inserted``, ``updated`` or ``kept``."""
        action = F.when(
            F.col("delivery") == self._rows.last_batch(), F.col("action")
        ).otherwise("kept")
        return self._rows.read().select(*LISTING_COLUMNS, action.alias("action"))


class PriceCurveStore:
    """Price curves that are updated incrementally, without rescanning the listing history.

    Each version stores the curves with their unrounded price sums. The delivery name is written first under the same
    version number, but only counts as applied once the curves are committed, which makes retries idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._totals = VersionedTable(spark, f"{path}/totals")
        self._deliveries = VersionedTable(spark, f"{path}/deliveries")

    def includes(self, delivery_name: str) -> bool:
        """Check whether the named delivery has already been applied."""
        versions = self._totals.complete()
        return (
            bool(versions)
            and not self._deliveries.read(versions)
            .filter(F.col("name") == delivery_name)
            .isEmpty()
        )

    def add(self, sightings: DataFrame, delivery_name: str) -> None:
        """Merge clean sightings into the price totals, unless a delivery with that name was already applied."""
        if self.includes(delivery_name):
            return
        incoming_df = price_curves.aggregate_price_totals(sightings)
        latest_version = self._totals.newest()
        existing_df = (
            self._totals.read([latest_version])
            if latest_version >= 0
            else incoming_df.limit(0)
        )
        self._deliveries.write(
            self._spark.sql("SELECT ? AS name", [delivery_name]), latest_version + 1
        )
        self._totals.write(
            price_curves.merge_price_totals(existing_df, incoming_df),
            latest_version + 1,
        )

    def curves(self) -> DataFrame:
        """Return the current price curves. ``AddedCars`` is the count added by the latest delivery."""
        curves_df = price_curves.build_price_curves(self._totals.read_newest())
        return curves_df.select(*curves_df.drop("AddedCars").columns, "AddedCars")


def store_vehicle_sketches(sightings: DataFrame, sketches_path: str) -> DataFrame:
    """Write cardinality sketches per brand and month, and use them to estimate distinct vehicles for every period."""
    return volumes.vehicles_per_period(
        write_table(volumes.monthly_vehicle_sketches(sightings), sketches_path)
    )
