"""Exact aggregates over all points within a radius, without an all-pairs join in dense areas.

Points with identical coordinates are first aggregated into a site. Sites are indexed in a hierarchical 3D grid, so the
poles and the date line need no special handling. Pairs of neighbouring cells are classified by their bounding boxes:
pairs fully within the radius use each other's aggregates, and pairs fully outside it are pruned. For the remaining
pairs, small cells compare their sites pairwise, and large cells are subdivided and classified again.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup
from forecourt.operators.ranking import top_k_per_group
from forecourt.workspace import materialize

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
# Each level splits a cell into four along each axis. The finest cells are a billionth of the search radius wide.
_SPLITS_PER_AXIS = 4
_MAX_LEVEL = 15
_TOTAL_COLUMNS = ("points", "total", "lowest")


def _combined_totals() -> list[Column]:
    return [
        F.sum("points").alias("points"),
        F.sum("total").alias("total"),
        F.min("lowest").alias("lowest"),
    ]


def _is_within_radius(offset_template: str) -> Column:
    """Check whether a vector, given as a per-axis SQL template, has a length of at most 1."""
    offsets = [offset_template.format(axis=axis) for axis in _AXES]
    return F.expr(
        " + ".join(f"({offset}) * ({offset})" for offset in offsets) + " <= 1"
    )


def _build_sites(
    points: DataFrame, site_keys: Sequence[str], value_col: str, radius_km: float
) -> DataFrame:
    """Aggregate points by group and location, adding 3D coordinates scaled so the search radius is a unit chord."""
    scale = 1 / (2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2))
    latitude = F.radians("lat")
    longitude = F.radians("long")
    totals = points.groupBy(*site_keys).agg(
        F.min("id").alias("site"),
        F.count("*").alias("points"),
        F.sum(value_col).alias("total"),
    )
    two_lowest = (
        top_k_per_group(points, site_keys, [value_col], k=2)
        .groupBy(*site_keys)
        .agg(F.min(value_col).alias("lowest"), F.max(value_col).alias("runner_up"))
    )
    return lookup(totals, two_lowest, site_keys).withColumns(
        {
            "x": F.cos(latitude) * F.cos(longitude) * scale,
            "y": F.cos(latitude) * F.sin(longitude) * scale,
            "z": F.sin(latitude) * scale,
        }
    )


def _cell_id(keys: Sequence[str], level: int) -> Column:
    grid_coords = [
        F.floor(F.col(axis) * _SPLITS_PER_AXIS**level).alias(axis) for axis in _AXES
    ]
    return F.struct(
        F.struct(*keys).alias("group"), F.lit(level).alias("level"), *grid_coords
    )


def _build_cells(sites: DataFrame, keys: Sequence[str], level: int) -> DataFrame:
    """Return the non-empty cells at ``level``, each as a ``cell`` struct with its id, totals and bounding box."""
    bounds = [F.min(axis).alias(f"low_{axis}") for axis in _AXES] + [
        F.max(axis).alias(f"high_{axis}") for axis in _AXES
    ]
    cells = sites.groupBy(
        _cell_id(keys, max(level - 1, 0)).alias("parent"),
        _cell_id(keys, level).alias("id"),
    ).agg(F.count("*").alias("sites"), *_combined_totals(), *bounds)
    return cells.select("parent", F.struct(*cells.columns[1:]).alias("cell"))


def _pair_adjacent_cells(sites: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair each non-empty top-level cell (``here``) with itself and its 26 adjacent cells (``there``)."""
    pairs = (
        sites.select(_cell_id(keys, 0).alias("here"))
        .distinct()
        .withColumn("there", F.col("here"))
    )
    for axis in _AXES:
        adjacent_cell = F.col("there").withField(
            axis, F.col("here")[axis] + F.col("step")
        )
        pairs = pairs.withColumn("step", F.explode(F.lit([-1, 0, 1]))).select(
            "here", adjacent_cell.alias("there")
        )
    return pairs


def _refine_cell_pairs(
    candidate_pairs: DataFrame, cells: DataFrame, max_comparisons: float
) -> DataFrame:
    """Expand candidate pairs into pairs of their child ``cells``, prune those out of range, and classify the rest."""
    pairs = lookup(candidate_pairs, cells.toDF("there", "b"), ["there"])
    pairs = lookup(pairs, cells.toDF("here", "a"), ["here"])
    maybe_in_range = _is_within_radius(
        "greatest(a.low_{axis} - b.high_{axis}, b.low_{axis} - a.high_{axis}, 0D)"
    )
    fully_in_range = _is_within_radius(
        "greatest(a.high_{axis} - b.low_{axis}, b.high_{axis} - a.low_{axis})"
    )
    # A cell never uses its own totals, because a point's own value cannot be removed from an aggregated minimum.
    action = (
        F.when(fully_in_range & (F.col("a.id") != F.col("b.id")), "take")
        .when(
            F.col("a.sites").cast("double") * F.col("b.sites") <= max_comparisons,
            "compare",
        )
        .otherwise("cut")
    )
    return pairs.filter(maybe_in_range).select(
        F.col("a.id").alias("here"),
        F.col("b.id").alias("there"),
        action.alias("verdict"),
        *[f"b.{name}" for name in _TOTAL_COLUMNS],
    )


def _compare_sites(pairs: DataFrame, cell_sites: DataFrame) -> DataFrame:
    """For each ``site`` in a ``here`` cell, aggregate the other sites within the radius in the paired ``there`` cells.

    Only small cells are compared, so each cell's sites are collected into one array and exploded after the join. The
    pairs need far more compute than their size suggests, so they are first repartitioned across all cores.
    """
    candidate_sites = lookup(cell_sites, pairs.select("here").distinct(), ["here"])
    site_arrays = materialize(
        candidate_sites.groupBy("here").agg(F.collect_list("a").alias("own")),
        "packed-cells",
    )
    pairs = pairs.repartition(
        pairs.sparkSession.sparkContext.defaultParallelism, "here"
    )
    return (
        lookup(
            lookup(pairs, site_arrays, ["here"]),
            site_arrays.toDF("there", "other"),
            ["there"],
        )
        .select(F.explode("own").alias("a"), "other")
        .select("a", F.explode("other").alias("b"))
        .filter(
            (F.col("a.site") != F.col("b.site"))
            & _is_within_radius("a.{axis} - b.{axis}")
        )
        .select("a.site", *[f"b.{name}" for name in _TOTAL_COLUMNS])
        .groupBy("site")
        .agg(*_combined_totals())
    )


def _aggregate_nearby_sites(
    sites: DataFrame, keys: Sequence[str], max_comparisons: int
) -> DataFrame:
    """For each ``site``, aggregate all other sites within the search radius."""
    pairs_by_level = []
    candidate_pairs = _pair_adjacent_cells(sites, keys)
    for level in range(_MAX_LEVEL + 1):
        limit = max_comparisons if level < _MAX_LEVEL else math.inf
        pairs_by_level.append(
            materialize(
                _refine_cell_pairs(
                    candidate_pairs, _build_cells(sites, keys, level), limit
                ),
                "cell-pairs",
            )
        )
        candidate_pairs = (
            pairs_by_level[-1].filter(F.col("verdict") == "cut").select("here", "there")
        )
        if candidate_pairs.isEmpty():
            break
    pairs = reduce(DataFrame.unionByName, pairs_by_level)
    cell_ids = F.explode(
        F.array([_cell_id(keys, level) for level in range(len(pairs_by_level))])
    )
    cell_sites = sites.select(
        cell_ids.alias("here"), F.struct("site", *_AXES, *_TOTAL_COLUMNS).alias("a")
    )

    full_cell_totals = (
        pairs.filter(F.col("verdict") == "take")
        .groupBy("here")
        .agg(*_combined_totals())
    )
    full_cell_totals = lookup(cell_sites, full_cell_totals, ["here"]).select(
        "a.site", *_TOTAL_COLUMNS
    )
    pairwise_totals = _compare_sites(
        pairs.filter(F.col("verdict") == "compare").select("here", "there"), cell_sites
    )
    return (
        full_cell_totals.unionByName(pairwise_totals)
        .groupBy("site")
        .agg(*_combined_totals())
    )


def aggregate_within_radius(
    points: DataFrame,
    keys: Sequence[str],
    value_col: str,
    radius_km: float,
    max_comparisons: int = 128 * 128,
) -> DataFrame:
    """Return each point's number of ``neighbours`` and their ``lowest`` and ``mean`` value.

    Points must have a unique ``id``, and ``lat`` and ``long`` in degrees. Neighbours are the other points with the same
    ``keys`` within a great-circle distance of ``radius_km``. ``max_comparisons`` is the number of site comparisons
    above which a pair of cells is subdivided; it affects performance only.
    """
    site_keys = [*keys, "lat", "long"]
    points = materialize(points.select("id", *site_keys, value_col), "points")
    sites = materialize(_build_sites(points, site_keys, value_col, radius_km), "sites")
    nearby_totals = _aggregate_nearby_sites(sites, keys, max_comparisons).select(
        "site", F.struct(*_TOTAL_COLUMNS).alias("others")
    )

    point_value = F.col(value_col)
    neighbour_count = F.col("points") - 1 + F.coalesce("others.points", F.lit(0))
    neighbour_sum = F.col("total") - point_value + F.coalesce("others.total", F.lit(0))
    colocated_min = F.when(point_value > F.col("lowest"), F.col("lowest")).when(
        F.col("points") > 1, F.col("runner_up")
    )
    return lookup(points, sites.join(nearby_totals, "site", "left"), site_keys).select(
        "id",
        value_col,
        neighbour_count.alias("neighbours"),
        F.least(colocated_min, "others.lowest").alias("lowest"),
        F.try_divide(neighbour_sum, neighbour_count).alias("mean"),
    )
