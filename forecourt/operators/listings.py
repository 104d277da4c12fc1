"""Clean raw dealer listings into sightings, and deduplicate those into listings and vehicles."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.convert import convert
from forecourt.functions.text import empty_to_null
from forecourt.operators.joins import lookup
from forecourt.operators.ranking import top_k_per_group
from forecourt.schemas import LISTING_COLUMNS, LISTING_KEY, LISTING_TYPES


@cache
def clean_column(name: str) -> Column:
    """Convert a raw listing column to its schema type, keeping its name."""
    data_type = LISTING_TYPES[name]
    return (
        empty_to_null(F.col(name))
        if data_type == "string"
        else convert(F.col(name), data_type)
    ).alias(name)


def clean_listings(raw: DataFrame) -> DataFrame:
    """Select and cast the twelve listing columns. Invalid values become null; no rows are dropped."""
    return raw.select(*map(clean_column, LISTING_COLUMNS))


def _deduplicate_sightings(
    sightings: DataFrame, keys: Sequence[str], upto: str
) -> DataFrame:
    columns = LISTING_COLUMNS[: LISTING_COLUMNS.index(upto) + 1]
    order = [
        (
            F.desc_nulls_last(name)
            if LISTING_TYPES[name] == "date"
            else F.asc_nulls_last(name)
        )
        for name in columns
        if name not in keys
    ]
    return (
        top_k_per_group(sightings.select(*columns), keys, order)
        if order
        else sightings.select(*keys).distinct()
    )


def dedupe_listings(sightings: DataFrame, upto: str = LISTING_COLUMNS[-1]) -> DataFrame:
    """Deduplicate sightings on ``vin`` and ``firstSeen``, keeping the row with the latest ``lastSeen``.

    Ties are broken by the remaining columns in schema order, ascending, and nulls always sort last, so the result is
    independent of input order and partitioning. A column never affects the values chosen for earlier columns, so
    callers can pass the last column they need as ``upto`` to avoid reading and shuffling the rest.
    """
    if upto == "lastSeen":
        return sightings.groupBy(*LISTING_KEY).agg(F.max("lastSeen").alias("lastSeen"))
    return _deduplicate_sightings(sightings, LISTING_KEY, upto)


def dedupe_vehicles(sightings: DataFrame, upto: str = LISTING_COLUMNS[-1]) -> DataFrame:
    """Keep the row with the latest ``firstSeen`` for each ``vin``, breaking ties as in ``dedupe_listings``."""
    return _deduplicate_sightings(sightings, ["vin"], upto)


def plausible_mileage(df: DataFrame) -> DataFrame:
    """Drop rows with null or zero mileage unless the vehicle is known to be new."""
    return df.filter(F.col("isNew") | (F.col("mileage") != 0))


def get_listing_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return new or changed incoming listings, with ``action`` set to ``inserted`` or ``updated``.

    An incoming listing replaces the existing row for its key unless its ``lastSeen`` is older. Null counts as oldest.
    """
    new_values = F.struct(
        *[name for name in LISTING_COLUMNS if name not in LISTING_KEY]
    )
    old_values = F.col("old")
    is_current = old_values["lastSeen"].isNull() | (
        F.col("lastSeen") >= old_values["lastSeen"]
    )
    action = F.when(old_values.isNull(), "inserted").when(
        is_current & (new_values != old_values), "updated"
    )
    joined = lookup(
        incoming,
        existing.select(*LISTING_KEY, new_values.alias("old")),
        LISTING_KEY,
        "left",
    )
    return joined.select(*LISTING_COLUMNS, action.alias("action")).dropna(
        subset=["action"]
    )
