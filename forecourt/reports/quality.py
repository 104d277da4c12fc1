"""Data quality reports: invalid listings, conversion failures, late messages and source reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.measures import age_when_listed, is_valid_price
from forecourt.functions.records import evaluate_once
from forecourt.functions.text import fold, has_content
from forecourt.operators.listings import clean_column
from forecourt.operators.messages import get_latest_us_ads
from forecourt.operators.ordered import with_preceding_max
from forecourt.schemas import LISTING_COLUMNS, LISTING_TYPES


def validate_listings(raw: DataFrame) -> DataFrame:
    """Add each raw listing's typed values as the struct ``clean`` and failed checks as ``reasons`` (empty if valid)."""
    conversion_failures = [
        F.col(f"clean.{name}").isNull() & has_content(F.col(name))
        for name, dtype in LISTING_TYPES.items()
        if dtype != "string"
    ]
    checks = {
        "no_vin": F.col("clean.vin").isNull(),
        "no_first_seen": F.col("clean.firstSeen").isNull(),
        "unreadable_value": F.greatest(*conversion_failures),
        "dates_reversed": F.col("clean.lastSeen") < F.col("clean.firstSeen"),
        "price_range": ~is_valid_price("clean.askPrice"),
        "zero_mileage": (F.col("clean.mileage") == 0) & ~F.col("clean.isNew"),
    }
    typed = raw.withColumn(
        "clean", evaluate_once(F.struct(*map(clean_column, LISTING_COLUMNS)))
    )
    return typed.withColumn(
        "reasons",
        F.concat_ws(
            ",", *[F.when(failed, reason) for reason, failed in checks.items()]
        ),
    )


def conversion_audit(raw: DataFrame) -> DataFrame:
    """Count converted, failed and missing values per listing column, and report the most frequent failed value."""

    def build_outcome(name: str) -> Column:
        return F.struct(
            clean_column(name).isNotNull().alias("filled"), F.col(name).alias("text")
        )

    filled = F.col("filled")
    text = F.col("text")
    row_count = F.col("count")
    # Keep the raw text only for failures, so other values aggregate into two counts per column before the shuffle.
    outcomes = (
        raw.select(
            F.posexplode(F.array([build_outcome(name) for name in LISTING_COLUMNS]))
        )
        .select("pos", "col.*")
        .groupBy("pos", filled, F.when(~filled & has_content(text), text).alias("text"))
        .count()
    )
    # Add a placeholder row with a null count per column, so every column is reported even if the input is empty.
    placeholders = raw.sparkSession.range(
        len(LISTING_COLUMNS), numPartitions=1
    ).selectExpr("int(id) AS pos")
    outcomes = outcomes.unionByName(placeholders, allowMissingColumns=True)

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, row_count)), F.lit(0))

    failed = text.isNotNull()
    return outcomes.groupBy(
        F.get(F.lit(list(LISTING_COLUMNS)), "pos").alias("column_name")
    ).agg(
        count_rows_where(filled).alias("filled_rows"),
        count_rows_where(failed).alias("failed_rows"),
        count_rows_where(~filled & ~failed).alias("missing_rows"),
        F.min(F.when(failed, F.struct(-row_count, text)))["text"].alias(
            "top_failed_text"
        ),
    )


def find_late_messages(messages: DataFrame, tolerance_seconds: float = 60) -> DataFrame:
    """Find messages that lag the latest timestamp at earlier offsets by more than the tolerance, with their delay."""
    arrivals = with_preceding_max(
        messages.select("msg_offset", "timestamp"),
        [],
        "msg_offset",
        "timestamp",
        "newest_before",
    )
    delay = (F.unix_micros("newest_before") - F.unix_micros("timestamp")) / 1e6
    return arrivals.withColumn("late_seconds", delay).filter(
        F.col("late_seconds") > tolerance_seconds
    )


def reconcile_export(export_ads: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare each ad's latest price in an export with its latest price on the topic.

    ``status`` is ``same``, ``repriced``, ``export_only`` or ``topic_only``.
    """
    topic_prices = (
        get_latest_us_ads(messages, ["price"])
        .toDF("id", "topic_price")
        .withColumn("on_topic", F.lit(True))
    )
    export_prices = (
        export_ads.dropna(subset=["id"])
        .groupBy("id")
        .agg(
            F.max_by("price", "line_id").alias("export_price"),
            F.lit(True).alias("exported"),
        )
    )
    status = (
        F.when(F.col("on_topic").isNull(), "export_only")
        .when(F.col("exported").isNull(), "topic_only")
        .when(F.equal_null("topic_price", "export_price"), "same")
        .otherwise("repriced")
    )
    return topic_prices.join(export_prices, "id", "full").select(
        "id", "topic_price", "export_price", status.alias("status")
    )


def conflicting_vehicles(listings: DataFrame) -> DataFrame:
    """Find VINs whose listings describe different vehicles, such as placeholder or mistyped VINs.

    Such a VIN appears as one frequently relisted vehicle in every history report. ``Descriptions`` counts its distinct
    combinations of brand, model and year, ignoring case and padding. ``MainShare`` is the share of its listings with
    the most frequent combination.
    """
    # One shuffle by VIN serves both aggregations. Skew is bounded because a VIN has at most one listing per day.
    descriptions = (
        listings.dropna(subset=["vin", "brandName", "modelName", "vf_ModelYear"])
        .repartition("vin")
        .groupBy("vin", fold("brandName"), fold("modelName"), "vf_ModelYear")
        .count()
    )
    vin_stats = descriptions.groupBy("vin").agg(
        F.sum("count").alias("Listings"),
        F.count("*").alias("Descriptions"),
        (F.max("count") / F.sum("count")).alias("MainShare"),
    )
    return vin_stats.filter(F.col("Descriptions") > 1)


def delivery_drift(sightings: DataFrame, delivery: DataFrame) -> DataFrame:
    """Compute a delivery's distribution drift from history per measure, to detect a broken crawler before merging.

    ``Drift`` is the total variation distance: the share of the delivery's rows that would have to change buckets to
    match the historical distribution. ``Band`` is the bucket whose share changed most, and ``ShareChange`` is that
    change. Prices and mileages are bucketed by powers of two.
    """

    def bucket_by_log2(column: str) -> Column:
        return F.when(F.col(column) < 1, "below 1").otherwise(
            F.concat(F.lit("from 2^"), F.floor(F.log2(column)))
        )

    buckets = {
        "askPrice": bucket_by_log2("askPrice"),
        "msrp": bucket_by_log2("msrp"),
        "mileage": bucket_by_log2("mileage"),
        "age": age_when_listed(),
        "isNew": F.col("isNew"),
        "brandName": fold("brandName"),
    }
    labels = [
        F.coalesce(bucket.cast("string"), F.lit("missing")).alias(name)
        for name, bucket in buckets.items()
    ]
    combined = sightings.select(F.lit(False).alias("delivered"), *labels).union(
        delivery.select(F.lit(True), *labels)
    )
    counts = (
        combined.unpivot("delivered", list(buckets), "Measure", "Band")
        .groupBy("Measure", "Band")
        .agg(
            F.count_if("delivered").alias("new"),
            F.count_if(~F.col("delivered")).alias("old"),
        )
    )

    def compute_share(count_column: str) -> Column:
        return F.try_divide(
            count_column, F.sum(count_column).over(Window.partitionBy("Measure"))
        )

    abs_change = F.abs("ShareChange")
    return (
        counts.withColumn("ShareChange", compute_share("new") - compute_share("old"))
        .groupBy("Measure")
        .agg(
            (F.sum(abs_change) / 2).alias("Drift"),
            F.min(F.struct(-abs_change, "Band", "ShareChange")).alias("most"),
        )
        .select("Measure", "Drift", "most.Band", "most.ShareChange")
    )
