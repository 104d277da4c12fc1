"""Frequency estimates for free-text model names in classified ads, and fuzzy matching to dealer models.

``dealer_models`` is any DataFrame with the dealer ``brandName`` and ``modelName`` columns.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import fold
from forecourt.operators.joins import lookup
from forecourt.operators.messages import decode_us_ads
from forecourt.operators.ranking import top_k_per_group
from forecourt.operators.similarity import fuzzy_match_names
from forecourt.workspace import materialize

NAME_KEY = ("manufacturer", "model")

_MERGE_GROUPS = 128


def _normalise_names(df: DataFrame, brand_col: str, model_col: str) -> DataFrame:
    """Select normalised ``manufacturer`` and ``model`` columns, dropping rows where either is null or empty."""
    return (
        df.select(fold(brand_col), fold(model_col))
        .toDF(*NAME_KEY)
        .filter("manufacturer <> '' AND model <> ''")
    )


def resolve_models(
    ad_models: DataFrame, dealer_models: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Add the dealer ``matched_model`` and its edit ``distance`` to distinct, normalised manufacturer/model pairs.

    Sellers append trim levels, so prefixes ending at a space or comma are also tried. Matches within a brand are ranked
    by lowest distance, then longest name. Both columns are null if no match is within ``max_edits``.
    """
    ad_models = materialize(ad_models, "spellings")
    catalogue = _normalise_names(
        dealer_models.select("brandName", "modelName").distinct(),
        "brandName",
        "modelName",
    )
    catalogue = materialize(
        catalogue.distinct().withColumnRenamed("model", "name"), "catalogue"
    )

    # Only generate prefixes whose length is within max_edits of a catalogue name's length; others cannot match.
    name_length = F.length("name")
    prefix_lengths = catalogue.select(
        "manufacturer",
        F.explode(F.sequence(name_length - max_edits, name_length + max_edits)).alias(
            "end"
        ),
    )
    prefixes = (
        lookup(ad_models.select(*NAME_KEY), prefix_lengths.distinct(), ["manufacturer"])
        .filter(F.col("end").between(0, F.length("model")))
        .filter(F.substring("model", F.col("end") + 1, 1).isin("", " ", ","))
        .select(*NAME_KEY, F.left("model", "end").alias("text"))
    )
    candidates = fuzzy_match_names(
        prefixes.select("manufacturer", "text").distinct(),
        catalogue,
        ["manufacturer"],
        max_edits,
    )
    match_order = ["distance", F.length("name").desc(), "name"]
    best_matches = top_k_per_group(
        lookup(prefixes, candidates, ["manufacturer", "text"]), NAME_KEY, match_order
    )
    matches = best_matches.select(
        *NAME_KEY, F.col("name").alias("matched_model"), "distance"
    )
    return lookup(ad_models, matches, NAME_KEY, "left")


def with_dealer_model(ads: DataFrame, dealer_models: DataFrame) -> DataFrame:
    """Normalise each ad's make and model, and add the dealer model name as ``matched_model`` (null if unmatched)."""
    ads = ads.withColumns({name: fold(name) for name in NAME_KEY})
    ad_models = ads.select(*NAME_KEY).filter("model <> ''").distinct()
    return lookup(
        ads, resolve_models(ad_models, dealer_models).drop("distance"), NAME_KEY, "left"
    )


def match_ad_models(
    messages: DataFrame, dealer_models: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each distinct make/model spelling in the US ads with its message count and matched dealer model."""
    names = _normalise_names(decode_us_ads(messages, NAME_KEY), *NAME_KEY)
    return resolve_models(
        names.groupBy(*NAME_KEY).agg(F.count("*").alias("NumOfAds")),
        dealer_models,
        max_edits,
    )


def frequent_models(
    messages: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return make/model spellings found in more than ``min_share`` of US messages, with approximate counts.

    The count error is less than ``max_error`` of all messages, and no item with a share below ``min_share - max_error``
    is reported. Each task keeps a fixed-size frequent-items sketch, so the long tail is never shuffled.
    """
    share_threshold = min_share - max_error / 2
    # The sketch overestimates by less than 3.5 / max_items_tracked of all messages, here half the allowed error.
    max_items_tracked = math.ceil(7 / max_error)
    names = _normalise_names(decode_us_ads(messages, NAME_KEY), *NAME_KEY)
    items = names.select(
        F.to_json(F.array(*NAME_KEY)).alias("item"),
        F.spark_partition_id().alias("task"),
    )
    # A two-stage merge bounds the final task's input, regardless of how many tasks read the topic.
    partial_sketches = items.groupBy(F.col("task") % _MERGE_GROUPS).agg(
        F.count("*").alias("messages"),
        F.expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
    )
    # Spark cannot combine zero sketches. Unlike a global aggregate, a constant group yields no row for an empty topic.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("messages").alias("messages"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    max_frequent_items = math.ceil(1 / (min_share - max_error))
    return (
        merged_sketch.select(
            "messages",
            F.expr(f"inline(approx_top_k_estimate(sketch, {max_frequent_items}))"),
        )
        .filter(F.col("count") > share_threshold * F.col("messages"))
        .withColumn("names", F.from_json("item", "array<string>"))
        .select(F.get("names", 0), F.get("names", 1), "count")
        .toDF(*NAME_KEY, "NumOfAds")
    )
