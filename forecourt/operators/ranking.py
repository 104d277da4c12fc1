"""Top-k selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``. If given, ``place`` names a 1-based rank column to add.

    For ``k`` up to 1000, Spark applies the ``row_number`` limit both before and after the shuffle. Each task therefore
    shuffles at most ``k`` rows per key, so the rows of a skewed key are never all sent to a single task.
    """
    ranked = df.withColumn(
        "_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_k = ranked.filter(F.col("_place") <= k)
    return top_k.withColumnRenamed("_place", place) if place else top_k.drop("_place")
