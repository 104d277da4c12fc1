"""Predict a car's condition from its ad text, since many ads do not state one."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.convert import to_int
from forecourt.functions.text import fold
from forecourt.models.hashed import with_prior

# The conditions that a seller can choose from, best first.
CONDITIONS = ("new", "like new", "excellent", "good", "fair", "salvage")
FEATURE_FIELDS = ("description", "year", "odometer", "title_status")
# Description words have far higher cardinality than car names, so they need more buckets to limit hash collisions.
WORD_BUCKETS = 2**18

_SMOOTHING_WORDS = 1000


def extract_condition_features(ads: DataFrame) -> DataFrame:
    """Return each ad's ``id``, ``stated`` condition (null if unrecognized) and distinct feature ``terms``."""
    condition = fold("condition")
    words = F.regexp_extract_all(
        F.lower(F.coalesce("description", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    attributes = {
        "year": F.floor(to_int(F.col("year")) / 3),
        "miles": F.floor(F.log2("odometer")),
        "title": fold("title_status"),
    }
    terms = F.array_union(
        words,
        F.array(
            [F.concat_ws("=", F.lit(name), value) for name, value in attributes.items()]
        ),
    )
    return ads.select(
        "id",
        F.when(condition.isin(*CONDITIONS), condition).alias("stated"),
        terms.alias("terms"),
    )


def fit_condition_model(
    ad_features: DataFrame, n_buckets: int = WORD_BUCKETS
) -> PipelineModel:
    """Fit a naive Bayes classifier for the stated condition in a single pass, hashing terms into ``n_buckets``."""
    label = F.array_position(F.lit(list(CONDITIONS)), F.col("stated")) - 1.0
    examples = ad_features.dropna(subset=["stated"]).select(
        "terms", label.alias("label")
    )
    examples = with_prior(examples, [float(index) for index in range(len(CONDITIONS))])
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_buckets, binary=True
    )
    # Smoothing applies per bucket, so scale it to keep the total from dominating the word counts of rare classes.
    estimator = NaiveBayes(smoothing=_SMOOTHING_WORDS / n_buckets)
    return Pipeline(stages=[hasher, estimator]).fit(
        examples.withColumn("terms", F.coalesce("terms", F.array()))
    )


def estimate_conditions(model: PipelineModel, ad_features: DataFrame) -> DataFrame:
    """Add each ad's ``predicted`` condition and drop its ``terms``."""
    predicted = F.get(F.lit(list(CONDITIONS)), F.col("prediction").cast("int"))
    return model.transform(ad_features).select(
        *ad_features.drop("terms").columns, predicted.alias("predicted")
    )
