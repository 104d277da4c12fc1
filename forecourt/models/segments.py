"""Market segments: clusters of vehicles by price, mileage and model year."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.measures import is_valid_price
from forecourt.operators.listings import plausible_mileage
from forecourt.session import run_concurrently
from forecourt.workspace import materialize

_FEATURE_COLUMNS = ("askPrice", "mileage", "vf_ModelYear")
_CELLS_PER_STDDEV = 10


def _with_vector(points: DataFrame) -> DataFrame:
    return points.withColumn("features", array_to_vector(F.col("point")))


def _fit_best_kmeans(
    points: DataFrame, num_segments: int, num_runs: int
) -> KMeansModel:
    """Fit k-means on ``point`` with several seeds to avoid poor local optima, and return the lowest-cost model.

    Training uses the centroids of fine grid cells, weighted by point count, instead of the individual points. This
    keeps the cost per iteration roughly independent of the number of vehicles.
    """
    cell = F.transform("point", lambda z_score: F.floor(z_score * _CELLS_PER_STDDEV))
    centroid = F.array(
        [F.avg(F.get("point", axis)) for axis in range(len(_FEATURE_COLUMNS))]
    )
    cells = points.groupBy(cell.alias("cell")).agg(
        centroid.alias("point"), F.count("*").alias("weight")
    )
    # Sort so that a given seed picks the same initial centroids regardless of input partitioning.
    cells = _with_vector(materialize(cells.orderBy("cell"), "grid"))
    k = min(num_segments, cells.count())
    estimators = [
        KMeans(weightCol="weight", k=k, seed=seed, maxIter=40, tol=0.02)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        points.sparkSession, [partial(estimator.fit, cells) for estimator in estimators]
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def vehicle_segments(
    vehicles: DataFrame, num_segments: int = 8, num_runs: int = 4
) -> DataFrame:
    """Cluster vehicles on standardised features, numbering each ``segment`` from 0 by ascending mean price."""
    valid = (
        plausible_mileage(vehicles)
        .filter(is_valid_price("askPrice"))
        .select("vin", *_FEATURE_COLUMNS)
        .dropna()
    )
    valid = materialize(valid, "vehicle-measures")
    feature_stats = valid.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in _FEATURE_COLUMNS]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return valid.withColumn("segment", F.lit(0))
    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats)
    ]
    points = valid.withColumn("point", F.array(z_scores))
    clustered = _fit_best_kmeans(points, num_segments, num_runs).transform(
        _with_vector(points)
    )

    mean_prices = dict(clustered.groupBy("prediction").avg("askPrice").collect())
    clusters_by_price = F.lit(sorted(mean_prices, key=mean_prices.get))
    segment = (F.array_position(clusters_by_price, F.col("prediction")) - 1).cast("int")
    return clustered.select("vin", *_FEATURE_COLUMNS, segment.alias("segment"))
