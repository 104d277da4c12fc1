"""Market comparisons: dealers versus classified ads, and the US versus Europe."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.convert import to_double
from forecourt.functions.measures import (
    KILOMETRES_PER_MILE,
    is_valid_price,
    valid_price_or_null,
)
from forecourt.functions.text import fold
from forecourt.operators.messages import (
    combine_markets,
    decode_eu_ads,
    decode_us_ads,
    get_latest_us_ads,
    with_numeric_year,
)
from forecourt.operators.ordered import exact_quantiles

_HAS_BRAND_AND_YEAR = "brand <> '' AND year IS NOT NULL"


def _when_market(market: str, value: Column) -> Column:
    return F.when(F.col("market") == market, value)


def dealer_vs_classified_prices(vehicles: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare median used-car prices at dealers and in US classified ads, per brand and model year present in both."""
    dealer_offers = vehicles.filter(~F.col("isNew")).select(
        F.lit("dealer"), fold("brandName"), "vf_ModelYear", "askPrice"
    )
    ads = with_numeric_year(
        get_latest_us_ads(messages, ["manufacturer", "year", "price"])
    )
    classified_offers = ads.select(
        F.lit("classified"), fold("manufacturer"), "year", "price"
    )
    offers = dealer_offers.union(classified_offers).toDF(
        "market", "brand", "year", "price"
    )
    offers = offers.filter(_HAS_BRAND_AND_YEAR).filter(is_valid_price("price"))
    return (
        exact_quantiles(offers, ["market", "brand", "year"], "price", {"median": 0.5})
        .groupBy("brand", "year")
        .agg(
            F.max(_when_market("dealer", F.col("total"))).alias("DealerCars"),
            F.max(_when_market("classified", F.col("total"))).alias("AdCars"),
            F.max(_when_market("dealer", F.col("median"))).alias("DealerMedian"),
            F.max(_when_market("classified", F.col("median"))).alias("AdMedian"),
        )
        .dropna()
        .withColumn("PriceRatio", F.col("DealerMedian") / F.col("AdMedian"))
    )


def us_eu_market_comparison(
    us_messages: DataFrame, eu_messages: DataFrame
) -> DataFrame:
    """Compare US and EU message counts, mean miles and mean prices (in source currency) per brand and model year."""
    us_ads = decode_us_ads(us_messages, ["manufacturer", "year", "odometer", "price"])
    eu_ads = decode_eu_ads(eu_messages, ["maker", "price_eur"]).withColumns(
        {"manufacturer": F.col("maker"), "price": to_double(F.col("price_eur"))}
    )
    positive_odometer = F.when(F.col("odometer") > 0, F.col("odometer"))
    return (
        combine_markets(us_ads, eu_ads)
        .withColumn("brand", fold("manufacturer"))
        .filter(_HAS_BRAND_AND_YEAR)
        .groupBy("brand", "year")
        .agg(
            F.count_if(F.col("market") == "us").alias("UsAds"),
            F.count_if(F.col("market") == "eu").alias("EuAds"),
            F.avg(_when_market("us", positive_odometer)).alias("UsAvgMiles"),
            (F.avg(_when_market("eu", positive_odometer)) / KILOMETRES_PER_MILE).alias(
                "EuAvgMiles"
            ),
            F.avg(_when_market("us", valid_price_or_null("price"))).alias("UsAvgPrice"),
            F.avg(_when_market("eu", valid_price_or_null("price"))).alias("EuAvgPrice"),
        )
    )
