import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecourt.llm import queries
from forecourt.llm.pivot_index import build_index, plan_segment_probes, top_k
from tests.compare import assert_same_rows
from tests.llm.corpus import query_statement

RNG = np.random.default_rng(0)
CLUSTERED = np.repeat(
    np.vstack([np.eye(8), -np.eye(8)]) * 1000, 150, axis=0
) + RNG.integers(-30, 30, (2400, 8))
DISTRIBUTIONS = {
    "clusters": (CLUSTERED, 40),
    "lengths of all sizes": (
        RNG.normal(size=(3000, 3)) * RNG.lognormal(3, 1.5, (3000, 1)),
        2000,
    ),
    "ties and a hot vector": (
        np.vstack([RNG.integers(-1, 2, (900, 4)), np.ones((600, 4))]),
        3,
    ),
    "beyond the digits of a double": (RNG.integers(-3, 3, (300, 2)) + 2**30, 50),
}


def make_vector_df(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "vector": pa.array(vectors, pa.list_(pa.int64())),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_top_k_matches_brute_force_search(spark, shape):
    matrix = DISTRIBUTIONS[shape][0].astype(np.int64)
    segment_size = DISTRIBUTIONS[shape][1]
    ids = np.random.default_rng(1).permutation(len(matrix)) - 100
    expected = []
    for query_id, vector in zip(ids.tolist(), matrix):
        if query_id % 25 == 0:
            ranked = sorted(
                (-score, vec_id)
                for vec_id, score in zip(ids.tolist(), (matrix @ vector).tolist())
                if vec_id != query_id
            )
            expected += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(ranked[:5], 1)
            ]
    vectors_df = make_vector_df(spark, list(zip(ids.tolist(), matrix.tolist())))
    index = build_index(
        vectors_df, sample_size=500, max_pivots=30, segment_size=segment_size
    )
    assert_same_rows(top_k(index, vectors_df.filter("vec_id % 25 = 0"), 5), expected)


def test_probe_plan_prunes_segments_of_other_clusters(spark):
    vectors_df = make_vector_df(spark, list(enumerate(CLUSTERED.astype(int).tolist())))
    index = build_index(vectors_df, segment_size=50)
    n_probes = (
        plan_segment_probes(index, vectors_df, 5).agg(F.sum(F.size("ids"))).first()[0]
    )
    assert n_probes < 0.15 * len(CLUSTERED) * index.segments.count()


def test_handles_nulls_duplicates_mixed_dimensions_unindexed_queries_and_empty_inputs(
    spark,
):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [3]),
        (2, []),
        (3, None),
        (4, [None, 9]),
        (None, [9, 9]),
    ]
    vectors_df = make_vector_df(spark, rows).withColumns(
        dict.fromkeys(["pivot", "score", "key"], F.lit("own"))
    )
    index = build_index(vectors_df)
    expected = [
        (0, 1, 1, 3),
        (0, 2, 2, 0),
        (1, 1, 0, 3),
        (1, 2, 2, 0),
        (2, 1, 0, 0),
        (2, 2, 1, 0),
    ]
    assert_same_rows(top_k(index, vectors_df, 5), expected)
    assert_same_rows(
        top_k(index, make_vector_df(spark, [(7, [-1, 5, 100])]), 2),
        [(7, 1, 0, 9), (7, 2, 2, 0)],
    )
    assert (
        top_k(index, vectors_df.limit(0), 5).collect()
        == top_k(build_index(vectors_df.limit(0)), vectors_df, 5).collect()
        == []
    )


def test_query_matches_reference_sql_on_sample_and_edge_case_embeddings(
    spark, sample_folder, tmp_path
):
    edge_cases = [
        [0.5, -0.001],
        None,
        [math.nan, 1],
        [math.inf, 1],
        [-math.inf, 1],
        [None, 1],
        [0, 0],
        [-0.3, 0.7],
        [0.5, -0.001],
    ]
    columns = {
        "vec_id": [50 * n for n in range(len(edge_cases))],
        "embedding": pa.array(edge_cases, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    for folder in (sample_folder, str(tmp_path)):
        assert_same_rows(
            queries.nearest_vectors(spark, folder),
            query_statement("nearest_vectors", folder, "embeddings"),
        )
