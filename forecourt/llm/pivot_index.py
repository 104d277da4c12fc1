"""Exact top-k inner product search over integer vectors, using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot (Jagadish et al., "iDistance", 2005). A pivot's
vectors are sorted by distance and stored in segments of bounded size. By the triangle inequality, the distance between
a query and a vector is at least the difference of their distances to the pivot. Since
2 q.x = |q|^2 + |x|^2 - |q - x|^2, this gives an upper bound on the score of a whole ring of vectors around the pivot.
A query first searches a nearby segment, and is then routed only to the segments that could still beat its k-th score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.sampling import hash_sample
from forecourt.operators.joins import lookup
from forecourt.operators.ranking import top_k_per_group
from forecourt.workspace import materialize

_RING_SIZE = 512
_QUERIES_PER_BLOCK = 1024
_KMEANS_ITERATIONS = 5
_VECTORS_SCHEMA = "ids array<long>, components array<long>"
_SEGMENTS_SCHEMA = f"segment long, pivot long, inner double, outer double, top_square double, {_VECTORS_SCHEMA}"
_PROBES_SCHEMA = f"pivot long, nearest double, farthest double, floors array<double>, {_VECTORS_SCHEMA}"


def quantize(embedding: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if any component is null or non-finite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class PivotIndex:
    """The ``pivots`` matrix, with one pivot per row, and the materialized ``segments`` table."""

    pivots: np.ndarray
    segments: DataFrame


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row: int, prefix: str = "") -> "_Vectors":
        ids, components = (
            batch[prefix + name][row].values.to_numpy()
            for name in ("ids", "components")
        )
        return cls(ids, components.reshape(len(ids), -1))

    def as_row(
        self, selection: np.ndarray | slice, **leading_cols: object
    ) -> pa.RecordBatch:
        values = leading_cols | {
            "ids": self.ids[selection],
            "components": self.matrix[selection].ravel(),
        }
        return pa.record_batch({name: [value] for name, value in values.items()})


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded or truncated to ``dimensions`` columns."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=float).sum(axis=-1)


def _distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(matrix)[:, None]
            - 2 * (matrix.astype(float) @ pivots.T)
            + _squared_norms(pivots),
            0,
        )
    )


def _choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Run a few k-means iterations, rounding the centroids to integers so equal vectors get exactly equal distances."""
    pivots = (
        np.unique(sample[:n_pivots], axis=0).astype(float)
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _distances(chunk, pivots).argmin(axis=1)
                for chunk in np.array_split(sample, 16)
            ]
        )
        for pivot in np.unique(assignments):
            pivots[pivot] = sample[assignments == pivot].mean(axis=0).round()
    return pivots


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid_vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )


def _build_segments(
    vectors: DataFrame, pivots: np.ndarray, segment_size: int
) -> DataFrame:
    """Sort vectors by pivot and distance, and materialize them as single-pivot rows of up to ``segment_size`` each."""
    dimensions = pivots.shape[1]

    @F.arrow_udf("pivot long, distance double")
    def find_nearest_pivot(batch: pa.Array) -> pa.Array:
        distances = _distances(_to_matrix(batch, dimensions), pivots)
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["pivot", "distance"]
        )

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segment_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            pivot = batch["pivot"].to_numpy()
            distance = batch["distance"].to_numpy()
            members = _Vectors(
                batch["vec_id"].to_numpy(), _to_matrix(batch["vector"], dimensions)
            )
            for lo, hi in pairwise(
                [0, *np.flatnonzero(np.diff(pivot)) + 1, len(batch)]
            ):
                for rows in (
                    slice(start, min(start + segment_size, hi))
                    for start in range(lo, hi, segment_size)
                ):
                    radii = {"inner": distance[rows][0], "outer": distance[rows][-1]}
                    max_sq_norm = _squared_norms(members.matrix[rows]).max()
                    yield members.as_row(
                        rows,
                        segment=next(segment_ids),
                        pivot=pivot[lo],
                        **radii,
                        top_square=max_sq_norm,
                    )

    # Including the id in the key lets range partitioning split a skewed pivot and any number of identical vectors.
    sort_cols = ["pivot", "distance", "vec_id"]
    keyed = vectors.withColumn("key", find_nearest_pivot("vector")).select(
        "key.*", "vec_id", "vector"
    )
    sorted_vectors = (
        keyed.repartitionByRange(*sort_cols).distinct().sortWithinPartitions(*sort_cols)
    )
    # Keep row groups small: Spark reads up to thousands of rows at once from a row group, and these rows are large.
    return materialize(
        sorted_vectors.mapInArrow(split_into_segments, _SEGMENTS_SCHEMA),
        "segments",
        **{"parquet.block.row.count.limit": "8"},
    )


def build_index(
    vectors: DataFrame,
    sample_size: int = 16_384,
    max_pivots: int = 512,
    segment_size: int = 4096,
) -> PivotIndex:
    """Index every ``vec_id`` and integer ``vector``. Only pivot selection uses a sample, of ``sample_size`` rows.

    The tuning parameters affect search speed but never the results. Rows with a null id, vector or component are
    dropped, identical rows are deduplicated, short vectors are zero-padded, and other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    n_vectors, dimensions = valid_vectors.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    sample = (
        hash_sample(valid_vectors, "vec_id", sample_size, n_vectors)
        .toArrow()["vector"]
        .combine_chunks()
    )
    pivots = _choose_pivots(
        _to_matrix(sample, dimensions), min(max_pivots, n_vectors // segment_size + 1)
    )
    return PivotIndex(pivots, _build_segments(valid_vectors, pivots, segment_size))


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using the much faster floating-point routines when they lose no precision."""
    upper_bound = np.sqrt(
        _squared_norms(queries).max() * _squared_norms(candidates).max()
    )
    if upper_bound >= 2.0**63:
        raise OverflowError(
            "The inner products of these vectors may not fit in 64 bits; quantize them more coarsely."
        )
    dtype = float if upper_bound < 2**52 else np.int64
    return (queries.astype(dtype) @ candidates.T.astype(dtype)).astype(np.int64)


def _score_upper_bounds(
    queries: np.ndarray, pivots: np.ndarray, max_sq_norms: np.ndarray
) -> np.ndarray:
    """Return the maximum score at distance 0 for each query and region, with a margin for distance rounding errors."""
    return (
        (_squared_norms(queries)[:, None] + max_sq_norms) * (0.5 + 1e-6)
        + _squared_norms(pivots) * 1e-6
        + 1
    )


class _Segment:
    """The vectors of a segment, grouped into concentric rings around their pivot."""

    def __init__(self, members: _Vectors, pivot: np.ndarray):
        self._members, self._pivot = members, pivot[None]
        self._starts = np.arange(0, len(members.ids), _RING_SIZE)
        distances = _distances(members.matrix, self._pivot)[:, 0]
        self._inner, self._outer = (
            ufunc.reduceat(distances, self._starts)
            for ufunc in (np.minimum, np.maximum)
        )
        self._top_squares = np.maximum.reduceat(
            _squared_norms(members.matrix), self._starts
        )

    def search(
        self, queries: _Vectors, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` matches scoring at least its threshold, and the updated thresholds.

        The matches array has three rows: query index, vector id and score. Rings are scanned best-first until no
        remaining ring could beat or tie any query's k-th score.
        """
        distances = _distances(queries.matrix, self._pivot)
        min_distances = np.maximum(
            np.maximum(self._inner - distances, distances - self._outer), 0
        )
        bounds = (
            _score_upper_bounds(queries.matrix, self._pivot, self._top_squares)
            - min_distances**2 / 2
        )
        matches = np.empty((3, 0), np.int64)
        thresholds = thresholds.copy()
        ring_order = np.argsort(-bounds.sum(axis=0))
        for n_visited, ring in enumerate(ring_order):
            if (bounds[:, ring_order[n_visited:]].max(axis=1) < thresholds).all():
                break
            if not len(active := np.flatnonzero(bounds[:, ring] >= thresholds)):
                continue
            ids, matrix = (
                array[self._starts[ring] :][:_RING_SIZE] for array in self._members
            )
            scores = _inner_products(queries.matrix[active], matrix)
            rows, columns = np.nonzero(
                (scores >= thresholds[active, None])
                & (queries.ids[active, None] != ids)
            )
            matches = np.hstack(
                [matches, np.stack([active[rows], ids[columns], scores[rows, columns]])]
            )
            matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
            rank = np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0])
            thresholds[matches[0, rank == k - 1]] = matches[2, rank == k - 1]
            matches = matches[:, rank < k]
        return matches, thresholds


def _with_nearest_segment(query_blocks: DataFrame, segments: DataFrame) -> DataFrame:
    """Left join each query block to the segment with the same pivot and the closest outer radius."""
    segment_meta = segments.select(
        "pivot", F.col("segment").alias("home"), F.col("outer").alias("home_outer")
    )
    candidates = lookup(
        query_blocks.select("segment", "pivot", "outer"), segment_meta, ["pivot"]
    )
    nearest = candidates.groupBy("segment").agg(
        F.min_by("home", F.abs(F.col("outer") - F.col("home_outer"))).alias("home")
    )
    segment_vectors = segments.select("segment", "ids", "components").toDF(
        "home", "home_ids", "home_components"
    )
    return lookup(
        lookup(query_blocks, nearest, ["segment"], "left"),
        segment_vectors,
        ["home"],
        "left",
    )


def plan_segment_probes(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return the queries that may have a top-k match in each ``segment``, with their score thresholds in ``floors``.

    The result has one row per query block and segment to probe.
    """
    pivots = index.pivots
    query_blocks = _build_segments(
        top_k_per_group(_filter_valid_vectors(queries), ["vec_id"], ["vector"]),
        pivots,
        _QUERIES_PER_BLOCK,
    )
    radii, max_sq_norms = np.zeros((2, len(pivots)))
    for pivot, radius, max_sq_norm in (
        index.segments.groupBy("pivot").max("outer", "top_square").collect()
    ):
        radii[pivot], max_sq_norms[pivot] = radius, max_sq_norm

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row in (
            (batch, row) for batch in batches for row in range(len(batch))
        ):
            queries = _Vectors.from_row(batch, row)
            thresholds = np.full(len(queries.ids), -np.inf)
            if batch["home_ids"][row].is_valid:
                nearest_segment = _Segment(
                    _Vectors.from_row(batch, row, "home_"),
                    pivots[batch["pivot"][row].as_py()],
                )
                _, thresholds = nearest_segment.search(queries, thresholds, k)
            slack = (
                _score_upper_bounds(queries.matrix, pivots, max_sq_norms)
                - thresholds[:, None]
            )
            distances = _distances(queries.matrix, pivots)
            search_radii = np.sqrt(2 * np.maximum(slack, 0))
            nearest = distances - search_radii
            farthest = distances + search_radii
            for pivot, probe_mask in enumerate(((slack >= 0) & (nearest <= radii)).T):
                if probe_mask.any():
                    bounds = {
                        "nearest": nearest[probe_mask, pivot].min(),
                        "farthest": farthest[probe_mask, pivot].max(),
                    }
                    yield queries.as_row(
                        probe_mask, pivot=pivot, **bounds, floors=thresholds[probe_mask]
                    )

    probes = _with_nearest_segment(query_blocks, index.segments).mapInArrow(
        route_queries, _PROBES_SCHEMA
    )
    segment_meta = index.segments.select("pivot", "segment", "inner", "outer")
    overlaps = (F.col("nearest") <= F.col("outer")) & (
        F.col("inner") <= F.col("farthest")
    )
    return (
        lookup(probes, segment_meta, ["pivot"])
        .filter(overlaps)
        .select("segment", "pivot", "ids", "components", "floors")
    )


def top_k(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` indexed vectors with the highest inner product for each query, or all if there are fewer.

    ``queries`` has ``vec_id`` and ``vector``, and may be of any size. The result has ``query_id``, a one-based
    ``rank``, ``vec_id`` and ``score``. A query never matches its own id, and ties are broken by the smaller id. Queries
    with nulls are dropped, and duplicate query ids keep the smallest vector. An empty index gives an empty result.
    """
    pivots = index.pivots

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each segment sorts before its probes, so any number of probes can be streamed against it.
        for batch, row in (
            (batch, row) for batch in batches for row in range(len(batch))
        ):
            vectors = _Vectors.from_row(batch, row)
            thresholds = batch["floors"][row]
            if not thresholds.is_valid:
                segment = _Segment(vectors, pivots[batch["pivot"][row].as_py()])
                continue
            (query_index, vec_id, score), _ = segment.search(
                vectors, thresholds.values.to_numpy(), k
            )
            yield pa.record_batch(
                {"query_id": vectors.ids[query_index], "vec_id": vec_id, "score": score}
            )

    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matches = (
        plan_segment_probes(index, queries, k)
        .unionByName(
            index.segments.select("segment", "pivot", "ids", "components"),
            allowMissingColumns=True,
        )
        .repartition(n_partitions, "segment")
        .sortWithinPartitions("segment", F.col("floors").isNotNull())
        .mapInArrow(search_segments, "query_id long, vec_id long, score long")
    )
    ranked = top_k_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
