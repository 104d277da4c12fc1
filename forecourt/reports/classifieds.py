"""Reports on stored US classified ads: VIN validation errors, reposts and local competition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.measures import is_valid_price
from forecourt.functions.text import empty_to_null
from forecourt.functions.vin import (
    identifying_vin,
    is_valid_vin,
    vin_verdict,
    year_code,
    year_code_of_vin,
)
from forecourt.operators.graph import connected_components
from forecourt.operators.joins import lookup
from forecourt.operators.messages import (
    decode_us_ads,
    get_latest_us_ads,
    with_numeric_year,
)
from forecourt.operators.proximity import aggregate_within_radius
from forecourt.workspace import materialize


def vin_failure_reasons(messages: DataFrame) -> DataFrame:
    """Count each manufacturer's messages by VIN validation result (valid, or the failure reason)."""
    return (
        decode_us_ads(messages, ["manufacturer", "VIN"])
        .groupBy("manufacturer", vin_verdict(F.col("VIN")).alias("verdict"))
        .agg(F.count("*").alias("NumOfAds"))
        .withColumn(
            "share",
            F.col("NumOfAds")
            / F.sum("NumOfAds").over(Window.partitionBy("manufacturer")),
        )
    )


def vin_year_mismatches(messages: DataFrame) -> DataFrame:
    """Return ads with a valid VIN whose encoded model year differs from the stated year."""
    vin = F.col("VIN")
    return (
        with_numeric_year(get_latest_us_ads(messages, ["VIN", "year"]))
        .withColumns(
            {
                "expected_code": year_code(F.col("year")),
                "found_code": year_code_of_vin(vin),
            }
        )
        .filter((F.col("expected_code") != F.col("found_code")) & is_valid_vin(vin))
    )


def repost_clusters(messages: DataFrame) -> DataFrame:
    """Cluster ads transitively linked by shared photos or VINs, using the smallest ad id as the cluster id.

    Each identifier (photo or VIN) is represented by the smallest ad id that uses it. An ad maps to the representative
    of one identifier and adds an edge to that of the other. The graph therefore has at most one edge per ad, however
    often a photo is reused, and none for a simple repost.
    """
    identifiers = F.array(
        empty_to_null(F.col("image_url")), identifying_vin(F.col("VIN"))
    )
    ads = materialize(
        get_latest_us_ads(messages, ["VIN", "image_url"]).select(
            "id", identifiers.alias("marks")
        ),
        "ad-marks",
    )
    ad_identifiers = ads.select(
        "id", F.posexplode("marks").alias("kind", "mark")
    ).dropna()
    shared_identifiers = (
        ad_identifiers.groupBy("kind", "mark")
        .agg(F.min("id").alias("first"), F.count("*").alias("ads"))
        .filter("ads > 1")
    )
    representatives = lookup(
        ad_identifiers, shared_identifiers, ["kind", "mark"]
    ).select("id", "first")
    edges = (
        representatives.unionByName(ads.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(F.coalesce(F.min("first"), "id").alias("a"), F.max("first").alias("b"))
    )
    edges = materialize(edges, "ad-links")
    clusters = connected_components(edges.select("id", F.col("a").alias("node")), edges)
    return clusters.select(
        "id",
        F.col("component").alias("cluster_id"),
        F.col("size").alias("cluster_size"),
    )


def nearby_rival_ads(messages: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """For each ad, return the count and price statistics of other ads of the same make and year within the radius."""
    ads = with_numeric_year(
        get_latest_us_ads(messages, ["price", "year", "manufacturer", "lat", "long"])
    ).filter(
        F.col("lat").between(-90, 90)
        & F.col("long").between(-180, 180)
        & is_valid_price("price")
        & F.col("year").isNotNull()
        & (F.col("manufacturer") != "")
    )
    competitor_stats = aggregate_within_radius(
        ads, ["manufacturer", "year"], "price", radius_km
    )
    return competitor_stats.toDF("id", "price", "rivals", "lowest_price", "avg_price")
