"""Linear models over hashed features.

Feature hashing keeps the model size fixed regardless of cardinality, needs no vocabulary pass, and lets unseen
categories contribute nothing. Scoring is a projection, so it also works on streaming DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.workspace import materialize

# Default model size. Colliding categories share a coefficient, so use far more buckets than categories.
HASH_BUCKETS = 2**16

Features = Mapping[str, Column]


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the given bounds so that outliers cannot cause extreme predictions. Nulls are preserved."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def category(*columns: Column | str) -> Column:
    """Cross several columns into one categorical feature, treating null as a distinct value."""
    return F.format_string("|".join(["%s"] * len(columns)), *columns)


def with_features(df: DataFrame, features: Features) -> DataFrame:
    """Add a model's feature columns. Numeric values are used as is, strings are categorical, and nulls are ignored."""
    return df.withColumns(
        {f"feature_{name}": value for name, value in features.items()}
    )


def with_prior(examples: DataFrame, labels: Sequence[float]) -> DataFrame:
    """Add a featureless pseudo-count per label, so fitting succeeds even with a missing class or empty input."""
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias("label")
    )
    return examples.unionByName(prior, allowMissingColumns=True)


def _fit(
    aggregated: DataFrame,
    estimator: LinearRegression | LogisticRegression,
    l2_penalty: float,
    n_buckets: int,
) -> PipelineModel:
    aggregated = materialize(
        aggregated.sortWithinPartitions(aggregated.columns), "training-cells"
    )
    feature_cols = aggregated.drop("label", "count").columns
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=n_buckets
    )
    n_examples = aggregated.agg(F.sum("count")).first()[0]
    estimator.setParams(
        weightCol="count",
        regParam=l2_penalty / n_examples,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    return PipelineModel([hasher, estimator.fit(hasher.transform(aggregated))])


def _build_training_examples(
    df: DataFrame, features: Features, label: Column, priors: Sequence[float]
) -> DataFrame:
    labelled = with_features(df, features).withColumn("label", label.cast("double"))
    return with_prior(labelled.drop(*df.columns), priors)


def fit_regression(
    df: DataFrame,
    features: Features,
    label: Column,
    n_buckets: int,
    l2_penalty: float = 3.0,
) -> PipelineModel:
    """Fit ridge regression. The penalty has the weight of ``l2_penalty`` rows, so it mainly shrinks rare categories.

    Features should have low cardinality. Rows with identical features are aggregated into one weighted row, which
    leaves the fit unchanged, so the data is read once and the cost per solver iteration is independent of input size.
    """
    examples = _build_training_examples(df, features, label, [0.0])
    aggregated = examples.groupBy(examples.drop("label").columns).agg(
        F.avg("label").alias("label"), F.count("*").alias("count")
    )
    return _fit(aggregated, LinearRegression(solver="l-bfgs"), l2_penalty, n_buckets)


def fit_classifier(
    df: DataFrame,
    features: Features,
    label: Column,
    n_buckets: int,
    l2_penalty: float = 4.0,
) -> PipelineModel:
    """Fit logistic regression to a boolean label, with row aggregation and regularization as in ``fit_regression``."""
    examples = _build_training_examples(df, features, label, [0.0, 1.0])
    return _fit(
        examples.groupBy(examples.columns).count(),
        LogisticRegression(family="binomial"),
        l2_penalty,
        n_buckets,
    )
