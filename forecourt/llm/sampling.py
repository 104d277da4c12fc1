"""Bounded-size sampling for fitting models and estimating boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, key: str, sample_size: int, n_rows: int) -> DataFrame:
    """Deterministically sample the ``sample_size`` rows with the smallest ``key`` hashes, ordered by hash.

    ``n_rows`` is the approximate input row count. It is used to prefilter rows whose hash is far too large to be
    selected; otherwise every task would return ``sample_size`` rows.
    """
    fraction = min((2 * sample_size + 100) / max(n_rows, 1), 1.0)
    key_hash = F.xxhash64(key)
    return (
        df.filter(key_hash <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(key_hash)
        .limit(sample_size)
    )
