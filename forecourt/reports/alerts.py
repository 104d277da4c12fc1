"""Detection rules for the alert streams, applied to a batch of decoded US ads."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import fold
from forecourt.functions.vin import identifying_vin
from forecourt.operators.joins import KeySet, lookup, many_to_many_join
from forecourt.operators.messages import with_numeric_year
from forecourt.operators.ordered import with_preceding_max
from forecourt.operators.ranking import top_k_per_group

_CAR_KEY = ("manufacturer", "model", "year")
_VIN_SLOT_KEY = ("VIN", "slot")
_MESSAGES_PER_BUCKET = 256


def detect_price_drops(new_offers: DataFrame, current_offers: DataFrame) -> DataFrame:
    """Return the new offers that lower an ad's price. ``current_offers`` holds each ad's offer before this batch.

    Offers are applied in arrival order, and only if sent after the current offer, so redeliveries and out-of-order
    updates raise no alert. The current offer is therefore a running maximum, which avoids iterating over messages.
    """
    price = F.col("price")
    all_offers = new_offers.withColumn("is_new", F.lit(True)).unionByName(
        current_offers.withColumn("is_new", F.lit(False))
    )
    repriced = (
        all_offers.groupBy("id")
        .agg((F.min(price) < F.max(price)).alias("repriced"))
        .filter("repriced")
    )
    # Break timestamp ties in favour of the lowest offset.
    precedence = F.struct(
        "timestamp", F.bitwise_not("msg_offset").alias("earliness"), price
    )
    updates = lookup(all_offers, repriced, ["id"]).withColumn("offer", precedence)
    old_price = F.col("valid.price")
    return (
        with_preceding_max(updates, ["id"], "msg_offset", "offer", "valid")
        .filter(
            F.col("is_new")
            & (F.col("timestamp") > F.col("valid.timestamp"))
            & (price < old_price)
        )
        .select(
            "msg_offset",
            "id",
            "timestamp",
            old_price.alias("old_price"),
            price,
            ((1 - price / old_price) * 100).alias("drop_pct"),
        )
    )


def detect_bargains(
    ads: DataFrame, price_curves: DataFrame, max_ratio: float = 0.5
) -> DataFrame:
    """Return ads priced below ``max_ratio`` times the mean dealer price for their brand, model and year.

    Name matching ignores case and padding. If the curves contain several spellings, the most frequent one is used.
    """
    curve_points = price_curves.withColumns(
        {
            "manufacturer": fold("brandName"),
            "model": fold("modelName"),
            "year": F.col("vf_ModelYear"),
        }
    ).filter("manufacturer <> '' AND model <> ''")
    avg_prices = top_k_per_group(
        curve_points, _CAR_KEY, [F.desc("TotalCars"), "AvgPrice"]
    ).select(*_CAR_KEY, "AvgPrice", "TotalCars")
    price = F.col("price")
    avg_price = F.col("AvgPrice")
    offers = with_numeric_year(ads.filter(price > 0)).withColumns(
        {name: fold(name) for name in _CAR_KEY[:2]}
    )
    return (
        lookup(offers, avg_prices, _CAR_KEY)
        .filter(price < max_ratio * avg_price)
        .select(
            "msg_offset",
            "id",
            price,
            avg_price,
            "TotalCars",
            (price / avg_price).alias("PriceRatio"),
        )
    )


def extract_vin_sightings(ads: DataFrame) -> DataFrame:
    """Return messages that have a state and an identifying VIN, with both fields normalised."""
    return (
        ads.filter(F.col("state") != "")
        .select(
            "msg_offset",
            "timestamp",
            identifying_vin(F.col("VIN")).alias("VIN"),
            fold("state").alias("state"),
        )
        .dropna(subset=["VIN"])
    )


def _time_slot(slot_duration: timedelta) -> Column:
    return F.floor(
        F.unix_micros("timestamp") / (slot_duration // timedelta(microseconds=1))
    )


def _explode_adjacent_slots(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "slot", F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
    )


def filter_candidate_sightings(
    batch: DataFrame, history: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Filter ``history`` to the VIN sightings that could pair with one in ``batch``, without shuffling the rest."""
    candidate_keys = KeySet(
        _explode_adjacent_slots(batch.withColumn("slot", _time_slot(max_gap))),
        _VIN_SLOT_KEY,
    )
    return candidate_keys.within(history.withColumn("slot", _time_slot(max_gap))).drop(
        "slot"
    )


def _assign_time_slots(
    sightings: DataFrame, is_new: bool, slot_duration: timedelta
) -> DataFrame:
    message = F.struct(
        "msg_offset",
        "state",
        F.unix_micros("timestamp").alias("sent"),
        F.lit(is_new).alias("is_new"),
    )
    return sightings.select(
        "VIN",
        _time_slot(slot_duration).alias("slot"),
        "state",
        message.alias("message"),
    )


def _plan_salt_buckets(slotted_sightings: DataFrame) -> DataFrame:
    """Return the most frequent state per VIN and slot, with salt bucket counts for that state and for the rest."""
    state_counts = slotted_sightings.groupBy(*_VIN_SLOT_KEY, "state").count()
    return state_counts.groupBy(*_VIN_SLOT_KEY).agg(
        F.max(F.struct("count", "state"))["state"].alias("main_state"),
        F.ceil(F.max("count") / _MESSAGES_PER_BUCKET).alias("main_buckets"),
        F.ceil((F.sum("count") - F.max("count")) / _MESSAGES_PER_BUCKET).alias(
            "other_buckets"
        ),
    )


def find_cross_state_pairs(
    batch: DataFrame, history: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Pair sightings of a VIN in different states at most ``max_gap`` apart, with at least one from ``batch``.

    Sightings are salted into small buckets per VIN and time slot, with the most frequent state in the first buckets.
    Each new message joins the buckets of its own and adjacent slots, skipping that state's buckets if it is from the
    same state. A hot VIN in a single state thus produces no pairs, and one in many states is spread across all tasks.
    """
    max_gap_micros = max_gap // timedelta(microseconds=1)
    new_sightings = _assign_time_slots(batch, True, max_gap)
    all_sightings = new_sightings.union(_assign_time_slots(history, False, max_gap))
    salt_plan = _plan_salt_buckets(all_sightings)

    in_main_state = F.col("state") == F.col("main_state")
    main_buckets = F.col("main_buckets")
    other_buckets = F.col("other_buckets")
    salt = F.xxhash64("message.msg_offset")
    bucket = F.when(in_main_state, F.pmod(salt, main_buckets)).otherwise(
        main_buckets + F.pmod(salt, other_buckets)
    )
    salted = lookup(all_sightings, salt_plan, _VIN_SLOT_KEY).select(
        *_VIN_SLOT_KEY, bucket.alias("bucket"), F.col("message").alias("other")
    )

    first_bucket = F.when(in_main_state, main_buckets).otherwise(0)
    last_bucket = main_buckets + other_buckets - 1
    replicated = (
        lookup(_explode_adjacent_slots(new_sightings), salt_plan, _VIN_SLOT_KEY)
        .filter(first_bucket <= last_bucket)
        .select(
            *_VIN_SLOT_KEY,
            F.explode(F.sequence(first_bucket, last_bucket)).alias("bucket"),
            "message"
        )
    )

    gap_micros = F.abs(F.col("message.sent") - F.col("other.sent"))
    first = F.least("message", "other")
    second = F.greatest("message", "other")
    return (
        many_to_many_join(replicated, salted, [*_VIN_SLOT_KEY, "bucket"])
        .filter(
            (F.col("message.state") != F.col("other.state"))
            & (gap_micros <= max_gap_micros)
        )
        .filter("NOT other.is_new OR other.msg_offset < message.msg_offset")
        .select(
            first["msg_offset"].alias("offset_a"),
            second["msg_offset"].alias("offset_b"),
            "VIN",
            first["state"].alias("state_a"),
            second["state"].alias("state_b"),
            (gap_micros / 1e6).alias("seconds_apart"),
        )
    )
