"""Price curves: asking prices by model and model year, and depreciation with age."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.measures import MAX_PRICE, is_valid_price
from forecourt.operators.ordered import with_global_lead

CURVE_KEY = ("modelName", "brandName")
POINT_KEY = (*CURVE_KEY, "vf_ModelYear")
DEFAULT_MODEL = "Corolla"


def filter_priced_rows(
    df: DataFrame, max_price: float = MAX_PRICE, before_year: int = 2021
) -> DataFrame:
    """Keep rows with a valid asking price and a model year earlier than ``before_year``."""
    return df.filter(
        is_valid_price("askPrice", max_price) & (F.col("vf_ModelYear") < before_year)
    )


def aggregate_price_totals(
    sightings: DataFrame, max_price: float = MAX_PRICE, before_year: int = 2021
) -> DataFrame:
    """Compute the min, max, sum and count of asking prices per model, brand and model year.

    Unlike means, these aggregates can be merged incrementally.
    """
    return (
        filter_priced_rows(sightings, max_price, before_year)
        .groupBy(*POINT_KEY)
        .agg(
            F.min("askPrice").alias("MinPrice"),
            F.max("askPrice").alias("MaxPrice"),
            F.sum("askPrice").alias("SumPrice"),
            F.count("*").alias("TotalCars"),
        )
    )


def merge_price_totals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge stored and incoming totals, reporting the incoming part of ``TotalCars`` as ``AddedCars``."""
    totals = stored.withColumn("AddedCars", F.lit(0)).unionByName(
        incoming.withColumn("AddedCars", F.col("TotalCars"))
    )
    return totals.groupBy(*POINT_KEY).agg(
        F.min("MinPrice").alias("MinPrice"),
        F.max("MaxPrice").alias("MaxPrice"),
        *[F.sum(name).alias(name) for name in ("SumPrice", "TotalCars", "AddedCars")],
    )


def build_price_curves(totals: DataFrame, per_model: bool = True) -> DataFrame:
    """Build curves with the rounded mean ``AvgPrice`` and its difference ``PriceDiff`` from the next model year.

    A negative difference means depreciation. With ``per_model``, the difference is null for each curve's newest year.
    Otherwise, rows are ordered globally by model, brand and year, so that year is compared with the first row of the
    next curve, as in the dashboard table.
    """
    avg_price = F.round(F.col("SumPrice") / F.col("TotalCars")).alias("AvgPrice")
    points = totals.select(
        [avg_price if name == "SumPrice" else name for name in totals.columns]
    )
    if per_model:
        curve_window = Window.partitionBy(*CURVE_KEY).orderBy("vf_ModelYear")
        points = points.withColumn("NextPrice", F.lead("AvgPrice").over(curve_window))
    else:
        points = with_global_lead(points, POINT_KEY, "AvgPrice", "NextPrice")
    return points.withColumn("PriceDiff", F.col("AvgPrice") - F.col("NextPrice")).drop(
        "NextPrice"
    )


def sort_by_newest_year(curves: DataFrame) -> DataFrame:
    """Sort curves for display: newest model year first, then by model and brand."""
    return curves.orderBy(F.desc("vf_ModelYear"), *CURVE_KEY)


def model_price_curve(curves: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Return the dashboard chart data: a model's mean price per model year, for each brand using that model name."""
    columns = [
        "brandName",
        "modelName",
        "vf_ModelYear",
        "AvgPrice",
        "PriceDiff",
        "TotalCars",
    ]
    return sort_by_newest_year(
        curves.filter(F.col("modelName") == model).select(columns).distinct()
    )


def model_age_curve(
    curves: DataFrame, model: str = DEFAULT_MODEL, brand: str | None = None
) -> DataFrame:
    """Return one model's curve points with a zero-based row number ``id``, starting from the newest year.

    If several brands use the model name, ``id`` counts rows rather than years. Pass ``brand`` to avoid this.
    """
    points = curves.filter(F.col("modelName") == model)
    if brand is not None:
        points = points.filter(F.col("brandName") == brand)
    age_window = Window.partitionBy("modelName").orderBy(
        F.desc("vf_ModelYear"), F.asc_nulls_last("brandName")
    )
    return points.withColumn("id", F.row_number().over(age_window).cast("bigint") - 1)


def _phase_mean_columns(split_age: int) -> list[Column]:
    def avg_price_diff(in_phase: Column) -> Column:
        return F.round(F.avg(F.when(in_phase, F.col("PriceDiff"))))

    return [
        avg_price_diff(F.col("id").between(1, split_age - 1)).alias("AvgDeclineEarly"),
        avg_price_diff(F.col("id") >= split_age).alias("AvgDeclineLate"),
    ]


def depreciation_phases(age_curve: DataFrame, split_age: int = 5) -> DataFrame:
    """Return one row with a ``model_age_curve``'s mean yearly price change before ``split_age`` and from then on."""
    return age_curve.agg(*_phase_mean_columns(split_age))


def depreciation_by_model(curves: DataFrame, split_age: int = 5) -> DataFrame:
    """Compute each curve's early and late mean yearly price change, model year count and newest year's price."""
    age_window = Window.partitionBy(*CURVE_KEY).orderBy(F.desc("vf_ModelYear"))
    return (
        curves.withColumn("id", F.row_number().over(age_window) - 1)
        .groupBy(*CURVE_KEY)
        .agg(
            F.count("*").alias("ModelYears"),
            F.min_by("AvgPrice", "id").alias("NewestPrice"),
            *_phase_mean_columns(split_age),
        )
    )


def estimate_price_quantiles(
    sightings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the P10, P50 and P90 prices of each curve point. Unlike the mean, these are robust to outliers."""
    quantiles = {"P10": 0.1, "P50": 0.5, "P90": 0.9}
    estimates = F.percentile_approx(
        "askPrice", list(quantiles.values()), int(1 / rank_error)
    )
    points = (
        filter_priced_rows(sightings)
        .groupBy(*POINT_KEY)
        .agg(F.count("*").alias("TotalCars"), estimates.alias("bands"))
    )
    return points.withColumns(
        {name: F.get("bands", index) for index, name in enumerate(quantiles)}
    ).drop("bands")
