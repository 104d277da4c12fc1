"""Reports on dealer performance and on dealer relationships through shared inventory and vehicle transfers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.measures import days_listed, discount_pct, valid_price_or_null
from forecourt.operators.graph import connected_components, compute_pagerank
from forecourt.operators.similarity import find_similar_sets
from forecourt.reports.vehicles import previous_listing_value


def dealer_scorecard(listings: DataFrame) -> DataFrame:
    """Compute each dealer's listing count, distinct vehicle count, days to sell and discount from list price.

    The exact median keeps one counter per distinct number of days, so memory use is bounded by the date range
    regardless of dealer size.
    """
    is_first_at_dealer = (
        F.row_number().over(Window.partitionBy("vin", "dealerId").orderBy("firstSeen"))
        == 1
    )
    return (
        listings.withColumn(
            "new_vehicle", is_first_at_dealer & F.col("vin").isNotNull()
        )
        .groupBy("dealerId")
        .agg(
            F.count("*").alias("Listings"),
            F.count_if("new_vehicle").alias("Vehicles"),
            F.avg(days_listed()).alias("AvgSellDays"),
            F.median(days_listed()).alias("MedianSellDays"),
            F.avg(discount_pct()).alias("AvgPriceDiffPct"),
        )
    )


def dealer_transfers(listings: DataFrame) -> DataFrame:
    """Compute vehicle transfer counts and the mean price change per source and destination dealer."""
    transfers = (
        listings.dropna(subset=["vin", "firstSeen", "dealerId"])
        .withColumn("price", valid_price_or_null("askPrice"))
        .select(
            "vin",
            previous_listing_value("dealerId").alias("FromDealer"),
            F.col("dealerId").alias("ToDealer"),
            (F.col("price") - previous_listing_value("price")).alias("price_change"),
        )
        .filter(F.col("FromDealer") != F.col("ToDealer"))
    )
    # Listings are already partitioned by VIN, so pre-aggregating avoids the shuffle a distinct count would need.
    per_vehicle = transfers.groupBy("vin", "FromDealer", "ToDealer").agg(
        F.count("*").alias("moves"),
        F.sum("price_change").alias("change"),
        F.count("price_change").alias("priced"),
    )
    return per_vehicle.groupBy("FromDealer", "ToDealer").agg(
        F.sum("moves").alias("Moves"),
        F.count("*").alias("Vehicles"),
        F.try_divide(F.sum("change"), F.sum("priced")).alias("AvgPriceChange"),
    )


def dealer_trade_networks(
    sightings: DataFrame, transfers: DataFrame, min_vehicles: int = 3
) -> DataFrame:
    """Group dealers into connected components, with an edge where at least ``min_vehicles`` were transferred."""
    dealers = sightings.select(F.col("dealerId").alias("node")).dropna().distinct()
    edges = (
        transfers.filter(F.col("Vehicles") >= min_vehicles)
        .select("FromDealer", "ToDealer")
        .toDF("a", "b")
    )
    return connected_components(dealers, edges).toDF(
        "dealerId", "network_id", "network_size"
    )


def dealer_flow_rank(
    transfers: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score dealers by PageRank on the vehicle transfer graph, weighted by transfer count."""
    edges = transfers.select("FromDealer", "ToDealer", "Moves").toDF(
        "source", "target", "weight"
    )
    return compute_pagerank(edges, iterations, damping).withColumnRenamed(
        "node", "dealerId"
    )


def shared_inventory(sightings: DataFrame, min_overlap: float = 0.1) -> DataFrame:
    """Find dealer pairs, such as branches of a chain, whose inventories overlap by at least ``min_overlap``."""
    inventory = sightings.select("dealerId", "vin").toDF("owner", "item")
    return find_similar_sets(inventory, min_overlap).toDF(
        "DealerA", "DealerB", "overlap"
    )
