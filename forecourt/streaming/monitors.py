"""Streaming jobs that maintain monitoring counters for the feeds.

Each batch upserts only the counters it changed. By default there is no watermark: late messages are always counted and
all past windows stay in the query state. With a ``lateness`` such as ``"2 days"``, older windows are evicted from state
but remain in the table, and further messages for them are dropped.

Message counts increase monotonically, so the version of a counter with the highest count is the latest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.messages import decode_us_ads
from forecourt.reports import live
from forecourt.sources.tables import UpsertTable
from forecourt.streaming.runs import StreamJob, StreamRun, start
from forecourt.streaming.sinks import cached, with_console_output, to_table

_BURST_SCHEMA = "region string, first_time timestamp, last_time timestamp, NumOfAds bigint, batch int"


def _with_optional_watermark(messages: DataFrame, lateness: str | None) -> DataFrame:
    return messages.withWatermark("timestamp", lateness) if lateness else messages


def feed_health_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> UpsertTable:
    """Return the output table of ``start_feed_health``."""
    return UpsertTable(
        spark, path, ["market", "hour_start"], [F.desc("messages")], schema
    )


def start_feed_health(
    us_messages: DataFrame,
    eu_messages: DataFrame,
    output: str,
    run: StreamRun,
    lateness: str | None = None,
) -> StreamJob:
    """Track hourly volume, message size and malformed message count for both feeds."""
    messages = us_messages.withColumn("market", F.lit("us")).unionByName(
        eu_messages.withColumn("market", F.lit("eu"))
    )
    metrics = live.feed_health(_with_optional_watermark(messages, lateness))
    return to_table(
        metrics,
        feed_health_table(metrics.sparkSession, output, metrics.schema),
        run,
        "update",
    )


def state_vehicles_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> UpsertTable:
    """Return the output table of ``start_state_vehicles``."""
    return UpsertTable(spark, path, ["state", "day"], [F.desc("NumOfAds")], schema)


def start_state_vehicles(
    messages: DataFrame, output: str, run: StreamRun, lateness: str | None = None
) -> StreamJob:
    """Track the approximate number of distinct vehicles advertised per state and day."""
    counts = live.estimate_vehicles_per_state(
        _with_optional_watermark(decode_us_ads(messages, ["state", "VIN"]), lateness)
    )
    return to_table(
        counts,
        state_vehicles_table(counts.sparkSession, output, counts.schema),
        run,
        "update",
    )


def _burst_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> UpsertTable:
    return UpsertTable(
        spark,
        path,
        ["region", "first_time"],
        [F.desc("batch"), F.desc("NumOfAds")],
        schema,
    )


def _read_large_bursts(table: UpsertTable, min_ads: int) -> DataFrame:
    return table.read().filter(F.col("NumOfAds") >= max(min_ads, 1)).drop("batch")


def read_region_bursts(spark: SparkSession, path: str, min_ads: int = 5) -> DataFrame:
    """Read bursts with at least ``min_ads`` messages from the output of ``start_region_bursts``."""
    return _read_large_bursts(_burst_table(spark, path), min_ads)


def start_region_bursts(
    messages: DataFrame,
    output: str,
    run: StreamRun,
    gap_seconds: int = 60,
    min_ads: int = 5,
) -> StreamJob:
    """Detect bulk uploads by sessionizing each region's ads into bursts.

    The table stores bursts of every size, since a small one may grow. Each batch merges its messages with nearby
    stored bursts and rewrites only those. When a late message merges a burst into an earlier one, the superseded
    burst is overwritten with a tombstone (a count of 0).
    """
    table = _burst_table(
        messages.sparkSession, output, StructType.fromDDL(_BURST_SCHEMA)
    )
    write = with_console_output(table.write, run)

    def upsert_bursts(batch: DataFrame, batch_id: int) -> None:
        with cached(live.region_activity(batch, gap_seconds)) as activity:
            stored = table.editions(before=batch_id)
            # Bursts only grow, so if an old version is near the new activity, the latest version is too.
            nearby = table.winners(
                live.filter_candidate_bursts(activity, stored, gap_seconds)
                if batch_id
                else stored
            )
            nearby = nearby.filter("NumOfAds > 0").drop("batch")
            merged = live.sessionize_region_activity(
                activity.unionByName(nearby), gap_seconds, min_ads=1
            )
            tombstones = nearby.withColumn("NumOfAds", F.lit(0))
            write(
                merged.unionByName(tombstones).withColumn("batch", F.lit(batch_id)),
                batch_id,
            )

    query = start(decode_us_ads(messages, ["region"]), upsert_bursts, run, output)
    return StreamJob(query, lambda: _read_large_bursts(table, min_ads))
