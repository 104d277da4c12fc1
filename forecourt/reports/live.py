"""Streaming reports over decoded ads. Each gives the same result on a stream as on stored messages.

All aggregations are partially aggregated before the shuffle, so a heavily skewed state or manufacturer sends only
one row per task to the partition that holds its total.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.measures import to_utc_date
from forecourt.functions.vin import is_valid_vin
from forecourt.operators.joins import KeySet
from forecourt.operators.messages import parse_messages
from forecourt.operators.ranking import top_k_per_group
from forecourt.reports.volumes import SKETCH_BITS

_GAPS_PER_PERIOD = 5


def vin_check(ads: DataFrame) -> DataFrame:
    """Flag whether each message's VIN has a valid check digit."""
    return ads.select(
        "msg_offset", "VIN", is_valid_vin(F.col("VIN")).alias("is_vin_valid")
    )


def _mean_mileage() -> Column:
    return F.round(F.avg("odometer")).alias("AvgMileage")


def running_mileage_by_year(ads: DataFrame) -> DataFrame:
    """Compute mean mileage per raw model year string, so ``2015.0`` and ``2015`` are separate groups."""
    return ads.dropna(subset=["year"]).groupBy("year").agg(_mean_mileage())


def market_mileage(ads: DataFrame) -> DataFrame:
    """Compute message count and mean mileage per model year, separately for each market because units differ."""
    return (
        ads.dropna(subset=["year"])
        .groupBy("market", "year")
        .agg(F.count("*").alias("NumOfAds"), _mean_mileage())
    )


def count_ads_in_condition(ads: DataFrame, condition: str = "excellent") -> DataFrame:
    """Count messages per manufacturer whose vehicle condition exactly matches ``condition``."""
    return (
        ads.filter(F.col("condition") == condition)
        .groupBy("manufacturer")
        .agg(F.count("*").alias("NumOfCars"))
    )


def state_counts(
    ads: DataFrame,
    window_duration: str = "1 minute",
    slide_duration: str = "30 seconds",
) -> DataFrame:
    """Count messages per state and sliding event-time ``window``."""
    return ads.groupBy(
        F.window("timestamp", window_duration, slide_duration), "state"
    ).agg(F.count("*").alias("NumOfAds"))


def _count_desc_order() -> list[Column]:
    return [F.desc("NumOfAds"), F.asc("window.start"), F.asc_nulls_last("state")]


def top_state_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of the given ``state_counts`` by message count."""
    return counts.orderBy(_count_desc_order()).limit(k)


def ads_per_state(
    ads: DataFrame,
    window_duration: str = "1 minute",
    slide_duration: str = "30 seconds",
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` ``state_counts`` across all windows."""
    return top_state_counts(state_counts(ads, window_duration, slide_duration), k)


def flatten_window(counts: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with leading ``window_start`` and ``window_end`` columns."""
    return counts.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )


def top_states_per_window(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` ``state_counts`` per window, with their rank as ``place``. Batch only."""
    ranked = top_k_per_group(counts, ["window"], _count_desc_order(), k, place="place")
    return flatten_window(ranked.select("window", "place", "state", "NumOfAds"))


def estimate_vehicles_per_state(ads: DataFrame) -> DataFrame:
    """Count valid-VIN messages per state and UTC day, and estimate distinct vehicles with a fixed-size HLL sketch."""
    approx_vehicle_count = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.upper("VIN"), SKETCH_BITS)
    )
    return (
        ads.filter(is_valid_vin(F.col("VIN")))
        .groupBy("state", F.window("timestamp", "1 day"))
        .agg(F.count("*").alias("NumOfAds"), approx_vehicle_count.alias("Vehicles"))
        .select(
            "state", to_utc_date("window.start").alias("day"), "NumOfAds", "Vehicles"
        )
    )


def feed_health(messages: DataFrame) -> DataFrame:
    """Compute raw message counts, payload sizes and parse failures per ``market`` and UTC hour."""
    payload_bytes = F.coalesce(F.length("value"), F.lit(0)).cast("bigint")
    return (
        parse_messages(messages, fields=[])
        .groupBy("market", F.window("timestamp", "1 hour").alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("ad").isNull()).alias("unreadable"),
            F.sum(payload_bytes).alias("total_bytes"),
            F.max(payload_bytes).alias("max_bytes"),
        )
        .withColumn("hour_start", F.col("hour_start.start"))
    )


def region_activity(ads: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Compute first and last event time and message count per region and tumbling window of ``gap_seconds``."""
    windowed_ads = ads.filter(F.col("region") != "").groupBy(
        "region", F.window("timestamp", f"{gap_seconds} seconds")
    )
    return windowed_ads.agg(
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count("*").alias("NumOfAds"),
    ).drop("window")


def _explode_periods(
    intervals: DataFrame, period_seconds: int, margin_seconds: int
) -> DataFrame:
    start = F.unix_seconds("first_time") - margin_seconds
    end = F.unix_seconds("last_time") + margin_seconds
    return intervals.withColumn(
        "period",
        F.explode(
            F.sequence(*(F.floor(bound / period_seconds) for bound in (start, end)))
        ),
    )


def filter_candidate_bursts(
    activity: DataFrame, bursts: DataFrame, gap_seconds: int = 60
) -> DataFrame:
    """Return a superset of the bursts ``activity`` could extend, without shuffling the rest. May contain duplicates."""
    period_seconds = _GAPS_PER_PERIOD * gap_seconds
    affected_keys = KeySet(
        _explode_periods(activity, period_seconds, gap_seconds), ["region", "period"]
    )
    cutoff_seconds = activity.agg(
        F.unix_seconds(F.min("first_time")) - gap_seconds
    ).first()[0]
    recent_bursts = bursts.filter(
        F.col("last_time") >= F.timestamp_seconds(F.lit(cutoff_seconds).cast("long"))
    )
    return affected_keys.within(
        _explode_periods(recent_bursts, period_seconds, 0)
    ).drop("period")


def sessionize_region_activity(
    intervals: DataFrame, gap_seconds: int = 60, min_ads: int = 5
) -> DataFrame:
    """Merge ``region_activity`` into bursts: sessions of at least ``min_ads`` messages with gaps up to ``gap_seconds``.

    A session window would send all of a region's messages to one task. No gap within a tumbling window can exceed
    ``gap_seconds``, so merging windows gives the same bursts from at most one row per region and window.
    ``intervals`` may include earlier bursts, which may overlap the windows. Batch only.
    """
    region_window = Window.partitionBy("region").orderBy("first_time")
    previous_max_end = F.max("last_time").over(
        region_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "breaks",
            F.unix_micros("first_time") - F.unix_micros(previous_max_end)
            > gap_seconds * 1_000_000,
        )
        .withColumn("burst", F.count_if("breaks").over(region_window))
        .groupBy("region", "burst")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("NumOfAds").alias("NumOfAds"),
        )
        .filter(F.col("NumOfAds") >= min_ads)
        .drop("burst")
    )
