"""Predict on a listing's first day whether it will sell quickly."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.measures import (
    age_when_listed,
    days_listed,
    discount_pct,
    has_ordered_dates,
)
from forecourt.functions.text import fold
from forecourt.models.hashed import (
    HASH_BUCKETS,
    Features,
    category,
    clamp,
    fit_classifier,
    with_features,
)
from forecourt.operators.joins import lookup
from forecourt.workspace import materialize

# Shrinks each dealer effect toward zero, like a prior of about twenty listings that sold at the typical rate.
_DEALER_SHRINKAGE = 4.0


def label_quick_sales(listings: DataFrame, days: int = 30) -> DataFrame:
    """Keep listings with valid dates and add the label ``SoldFast``, true if listed for at most ``days`` days."""
    return listings.filter(has_ordered_dates()).withColumn(
        "SoldFast", days_listed() <= days
    )


def _features() -> Features:
    # The discount from MSRP, combined with age, indicates whether the vehicle is underpriced.
    discount_bucket = F.round(clamp(discount_pct(), -20.0, 100.0) / 5)
    return {
        "brand": fold("brandName"),
        "model": category(fold("brandName"), fold("modelName")),
        "new": category("isNew", discount_bucket.isNull()),
        "discount": discount_bucket,
        "age": F.when(
            discount_bucket.isNotNull(),
            category("isNew", clamp(age_when_listed(), 0, 15)),
        ),
    }


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _with_log_odds(vehicle_model: PipelineModel, listings: DataFrame) -> DataFrame:
    scored = vehicle_model.transform(with_features(listings, _features()))
    return scored.select(
        *listings.columns, vector_to_array(F.col("rawPrediction"))[1].alias("log_odds")
    )


@dataclass(frozen=True)
class QuickSaleModel:
    """Logistic regression on vehicle features, plus a table of per-dealer log-odds offsets.

    Dealer cardinality grows with the data, so dealer effects are kept in a DataFrame rather than as model coefficients.
    """

    vehicle_model: PipelineModel
    dealer_effects: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame, buckets: int = HASH_BUCKETS) -> "QuickSaleModel":
        """Fit on ``SoldFast``. Each dealer effect is one damped Newton step on the vehicle model's residuals."""
        labelled = materialize(labelled.drop("vin"), "labelled-listings")
        vehicle_model = fit_classifier(
            labelled, _features(), F.col("SoldFast"), buckets
        )
        probability = _sigmoid(F.col("log_odds"))
        residual = F.col("SoldFast").cast("int") - probability
        hessian = probability * (1 - probability)
        dealer_effects = (
            _with_log_odds(vehicle_model, labelled)
            .groupBy("dealerId")
            .agg(
                (F.sum(residual) / (F.sum(hessian) + _DEALER_SHRINKAGE)).alias(
                    "dealer_effect"
                )
            )
        )
        return cls(vehicle_model, dealer_effects)

    def estimate(self, listings: DataFrame) -> DataFrame:
        """Add the ``probability`` of a quick sale."""
        scored = lookup(
            _with_log_odds(self.vehicle_model, listings),
            self.dealer_effects,
            ["dealerId"],
            "left",
        )
        log_odds = F.col("log_odds") + F.coalesce("dealer_effect", F.lit(0.0))
        return scored.select(*listings.columns, _sigmoid(log_odds).alias("probability"))
